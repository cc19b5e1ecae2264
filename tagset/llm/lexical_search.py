"""Rank documents for search texts by the words they share, with an exact top list.

The index is built in blocks of documents. A document's length enters its scores only
through a whole number, the normaliser ``m``; a block groups its documents into strata of
equal ``m`` and keeps each term's postings by stratum and, within it, by how often the
term occurs (``tf``). The part of a score that depends on ``m`` and ``tf`` is computed
once for each such pair. The highest ``tf`` of a term in a stratum bounds what any of its
documents can score: strata are visited from the highest bound down, until the bound
falls below the last place of the list. So the lists are exact.

Every block is searched where it lies and gives at most one short list for each search
text; Spark merges these lists. Only postings of terms that occur in the search texts are
written, and a large set of search texts is taken in parts of ``TEXTS_AT_ONCE``.

Defined results: a null or empty text has no terms; a search text without terms found
anywhere has no list. Search texts are told apart by id and text, so repeated rows give
one list. Each document row takes a place of its own, also if ids repeat; equal scores
are ordered by id, null first. Empty tables give no lists.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagset.llm.arrays import ranges
from tagset.llm.storage import stored

TOP = 20
#: Search texts whose terms and counts are sent to every executor at a time.
TEXTS_AT_ONCE = 5000
#: A block of the index is closed when it holds so many postings.
BLOCK_POSTINGS = 1 << 20
#: Strata visited first; each further visit takes twice as many.
FIRST_STRATA = 16

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
_LOWERED = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256)
)


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8; only A to Z are lower-cased."""
    return (text or "").encode().translate(_LOWERED).split(b" ") if text else []


def _counts(text: str | None) -> Counter:
    counts = Counter(terms_of(text))
    del counts[b""]
    return counts


def _index(documents: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """One row per block: its totals, documents with a known term, and their postings.

    ``terms`` are the known terms found, in order, and ``holders`` their numbers of
    documents; ``places`` (in ``doc_ids``) and ``tfs`` hold the postings term by term.
    """
    shared = documents.sparkSession.sparkContext.broadcast(known)
    numbers = T.ArrayType(T.LongType())
    lists = [T.StructField(n, numbers) for n in ("lengths", "terms", "holders", "places", "tfs")]
    schema = T.StructType(
        [
            T.StructField("n_documents", T.LongType()),
            T.StructField("n_terms", T.LongType()),
            T.StructField("doc_ids", T.ArrayType(documents.schema["doc_id"].dataType)),
            *lists,
        ]
    )

    def block(totals: list[int], ids: pa.Array, lengths: array, postings: array) -> pa.RecordBatch:
        term, place, tf = np.array(postings, np.int64).reshape(-1, 3).T
        order = np.argsort(term, kind="stable")
        found = [lengths, *np.unique(term, return_counts=True), place[order], tf[order]]
        columns = [ids, *(pa.array(np.array(values, np.int64)) for values in found)]
        return pa.RecordBatch.from_arrays(
            [pa.array([total], pa.int64()) for total in totals]
            + [pa.ListArray.from_arrays([0, len(values)], values) for values in columns],
            schema.names,
        )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, id_type = shared.value, pa.null()
        totals, ids, lengths, postings = [0, 0], [], array("q"), array("q")
        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = _counts(text.as_py())
                length = counts.total()
                totals[0] += length > 0
                totals[1] += length
                found = counts.keys() & known.keys()
                for term in found:
                    postings.extend((known[term], len(ids), counts[term]))
                if found:
                    ids.append(doc_id)
                    lengths.append(length)
                if len(postings) >= 3 * BLOCK_POSTINGS:
                    yield block(totals, pa.array(ids, id_type), lengths, postings)
                    totals, ids, lengths, postings = [0, 0], [], array("q"), array("q")
        if totals[0]:
            yield block(totals, pa.array(ids, id_type), lengths, postings)

    return documents.select(documents["doc_id"], documents["text"]).mapInArrow(build, schema)


class _Block:
    """The strata of one block, ready to be searched."""

    def __init__(self, row: dict[str, pa.Array], weights: np.ndarray, documents: int, terms: int):
        by_id = pc.array_sort_indices(row["doc_ids"], null_placement="at_start")
        self.doc_ids = row["doc_ids"].take(by_id)
        by_id = by_id.to_numpy()
        place_by_id = np.empty(len(by_id), np.int64)
        place_by_id[by_id] = np.arange(len(by_id))

        lengths, which = np.unique(row["lengths"].to_numpy(), return_inverse=True)
        # Python's whole numbers: the product can pass 64 bits for a very large corpus.
        m_of_length = np.array([75 + 25 * n * documents // terms for n in lengths.tolist()], np.int64)
        normalisers, stratum_of_length = np.unique(m_of_length, return_inverse=True)
        self._strata = len(normalisers)

        self._terms = row["terms"].to_numpy()
        term = np.repeat(np.arange(len(self._terms)), row["holders"].to_numpy())
        place, tf = row["places"].to_numpy(), row["tfs"].to_numpy()
        stratum = stratum_of_length[which][place]
        order = np.lexsort((tf, stratum, term))
        term, stratum, tf = term[order], stratum[order], tf[order]
        self._places = place_by_id[place[order]]

        # Impacts are computed once for each tf of a stratum.
        pairs, pair = np.unique(np.stack((stratum, tf)), axis=1, return_inverse=True)
        impacts = 1_000_000_000 * pairs[1] // (1000 * pairs[1] + 12 * normalisers[pairs[0]])
        self._scores = impacts[pair.ravel()] * weights[self._terms][term]

        # A run holds the postings of one term in one stratum; its last score is its highest.
        change = np.flatnonzero(np.diff(term * self._strata + stratum)) + 1
        self._run_start = np.r_[0, change]
        self._run_end = np.r_[change, len(term)]
        self._run_stratum = stratum[self._run_start]
        self._run_bound = self._scores[self._run_end - 1]
        self._first_run = np.searchsorted(term[self._run_start], np.arange(len(self._terms) + 1))

    def best(self, terms: np.ndarray, repeats: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents that may be among the best ``top``."""
        at = np.minimum(np.searchsorted(self._terms, terms), len(self._terms) - 1)
        present = self._terms[at] == terms
        at, repeats = at[present], repeats[present]
        first, last = self._first_run[at], self._first_run[at + 1]
        runs, repeats = ranges(first, last), np.repeat(repeats, last - first)
        bounds = np.zeros(self._strata, np.int64)
        np.add.at(bounds, self._run_stratum[runs], self._run_bound[runs] * repeats)

        order, scores = np.argsort(-bounds), np.zeros(len(self.doc_ids), np.int64)
        turn = np.empty(self._strata, np.int64)
        turn[order] = np.arange(self._strata)
        turn, begin, count, least = turn[self._run_stratum[runs]], 0, FIRST_STRATA, 1
        while begin < self._strata and bounds[order[begin]] >= least:
            visited = (turn >= begin) & (turn < begin + count)
            start, end = self._run_start[runs[visited]], self._run_end[runs[visited]]
            postings = ranges(start, end)
            gained = self._scores[postings] * np.repeat(repeats[visited], end - start)
            np.add.at(scores, self._places[postings], gained)
            if len(scores) > top:
                least = max(1, int(np.partition(scores, -top)[-top]))
            begin, count = begin + count, 2 * count
        places = np.flatnonzero(scores >= least)
        # Places follow the ids, and the sort keeps their order among equal scores.
        places = places[np.argsort(-scores[places], kind="stable")][:top]
        return places, scores[places]


def _search_part(documents: DataFrame, wanted: list[Row], top: int) -> DataFrame:
    """The lists of a bounded number of search texts."""
    spark = documents.sparkSession
    counts = [_counts(row.text) for row in wanted]
    known = {term: number for number, term in enumerate(sorted(set().union(*counts)))}
    index = stored(_index(documents, known), "search-index")
    totals = index.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    held = index.select(F.inline(F.arrays_zip("terms", "holders"))).groupBy("terms")
    weights = np.zeros(len(known), np.int64)
    for term, df in held.agg(F.sum("holders")).collect():
        weights[term] = math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * df + 1)))
    searches = [
        (np.array([known[term] for term in c], np.int64), np.array([*c.values()], np.int64))
        for c in counts
    ]
    shared = spark.sparkContext.broadcast((weights, searches, *totals))
    id_type = documents.schema["doc_id"].dataType
    schema = T.StructType(
        [
            T.StructField("text_number", T.LongType()),
            T.StructField("doc_id", id_type),
            T.StructField("score", T.LongType()),
        ]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, searches, n_documents, n_terms = shared.value
        for batch in batches:
            for row in range(len(batch)):
                lists = {name: batch.column(name)[row].values for name in batch.schema.names}
                if not len(lists["terms"]):
                    continue
                block = _Block(lists, weights, n_documents, n_terms)
                found = [block.best(*terms, top) for terms in searches]
                numbers = np.repeat(np.arange(len(found)), [len(places) for places, _ in found])
                places, scores = (np.concatenate(column) for column in zip(*found))
                columns = [pa.array(numbers), block.doc_ids.take(pa.array(places)), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    blocks = index.select("doc_ids", "lengths", "terms", "holders", "places", "tfs")
    found = blocks.mapInArrow(search, schema)
    order = Window.partitionBy("text_number").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best


def search(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    """
    spark = documents.sparkSession
    texts = items.select(items["item_id"], items["text"]).distinct()
    parts = max(1, math.ceil(texts.count() / TEXTS_AT_ONCE))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    lists = None
    for number in range(parts):
        wanted = texts.where(part == number).collect()
        ids = T.StructType([T.StructField("number", T.LongType()), texts.schema["item_id"]])
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(wanted)], ids)
        found = _search_part(documents, wanted, top)
        named = found.join(F.broadcast(names), found.text_number == names.number)
        named = named.select("item_id", "rank", "doc_id", "score")
        lists = named if lists is None else lists.union(named)
    return lists


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return search(
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        spark.read.parquet(f"{sf_dir}/benchmark.parquet"),
    )


#: The same lists for DuckDB, by joining every item with every document that shares a term.
BENCHMARK_SEARCH_SQL = r"""
WITH terms AS (
  SELECT doc_id, unnest(regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
),
postings AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
sizes AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM postings GROUP BY ALL),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS total FROM sizes),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM postings, totals GROUP BY term
),
wanted AS (
  SELECT item_id, unnest(regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
),
scored AS (
  SELECT item_id, doc_id,
         sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // total))))::BIGINT AS score
  FROM wanted JOIN weights USING (term) JOIN postings USING (term) JOIN sizes USING (doc_id), totals
  GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 20
"""
