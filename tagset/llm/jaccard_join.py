"""Exact Jaccard join of documents on word n-grams, by vertical partitioning.

The n-grams have one global order, that of their hashes, and it is cut into fragments.

1. Two linked sets differ in a bounded number of n-grams. With more fragments than that,
   at least one fragment is the same in both, so documents that share no whole fragment
   need no comparison. N-grams that stand in many documents come last in the order and
   are left out of the fragments, so a common passage brings no documents together.
2. Documents that share fragments, directly or through others, form a candidate group.
   Large ones are split into blocks. Each block is compared within itself and with a few
   pivots that all blocks of the group share, which joins most near copies at once.
3. Only documents that are still apart are then compared across blocks: those outside the
   largest part of their candidate group meet all others, those inside never meet each other.
4. A unit of work counts the overlap of its documents in one fragment after the other and
   adds the partial counts for each pair. It returns one link for each document, never the pairs.

Documents with equal sets are compared once. No link that joins two groups is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tagset.llm.components import connected_components
from tagset.llm.shingles import mixed, set_hash, shingle_set
from tagset.llm.storage import likely_matches, stored, without_matches

#: Documents, and n-grams in all, that a block of a group holds.
BLOCK_DOCUMENTS = 128
BLOCK_SHINGLES = 1 << 20
#: Documents of a group, at most, that are compared with all others before anything else.
PIVOTS = 8
#: Signatures of a task that are brought together before they are shuffled.
SIGNATURES_TOGETHER = 1 << 20
#: N-grams that are counted together before a task passes on those found more than once.
SHINGLES_TOGETHER = 1 << 22
#: N-grams counted so often are frequent; so many are remembered, the most frequent ones.
OFTEN = 16
MOST_FREQUENT = 1 << 20
#: Signatures of 48 bits take less room in a shuffle; equal ones are only candidates.
_SPARED_BITS = np.uint64(16)
#: N-grams counted at a time when a unit adds up overlaps.
COUNTED_TOGETHER = 4096


class Fragments:
    """Cuts the sets of documents of similar size into the same fragments.

    Sizes fall into levels. A document is cut for its own level and for each higher one
    in which it may have a partner. ``percent`` is the least Jaccard similarity and
    ``frequent`` a sorted array of n-grams; which ones it holds changes no result.
    """

    def __init__(self, percent: int, frequent: np.ndarray):
        self.percent = percent
        self._frequent = frequent if len(frequent) else np.zeros(1, np.uint64)
        self._edges = [1]
        while self._edges[-1] < 1 << 40:
            self._edges.append(max(self._edges[-1] + 1, self._edges[-1] * 3 // 2))

    def _levels(self, size: int) -> Iterator[tuple[int, int, int]]:
        """The levels of a set, the most n-grams in which linked sets differ there, and in
        which this set differs from a linked one."""
        level = int(np.searchsorted(self._edges, size, "right")) - 1
        partner = 100 * size // self.percent
        while self._edges[level] <= partner:
            largest = self._edges[level + 1] - 1
            most, own = 2 * largest, size + min(largest, partner)
            yield level, *(n * (100 - self.percent) // (100 + self.percent) for n in (most, own))
            level += 1

    def _cut(
        self, elements: np.ndarray, level: int, most: int, differing: int
    ) -> tuple[np.ndarray, bool]:
        """Hashes of fragments, and whether there are too many for all to differ."""
        cuts = most + 1 + (most + 1) // 2
        place = ((elements >> np.uint64(32)) * np.uint64(cuts)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(place, prepend=np.uint64(cuts)))
        if not len(starts):
            return elements, False
        name = (place[starts] << np.uint64(8)) + np.uint64(level)
        signatures = mixed(set_hash(elements, starts) + mixed(name))
        if len(starts) <= differing:
            return signatures, False
        # Small fragments are alike by chance. One more than ``differing`` of the largest, in
        # an order that all sets share, are enough: at least one is chosen in both sets.
        sizes = np.diff(starts, append=len(elements))
        return signatures[np.lexsort((signatures, sizes))[-differing - 1 :]], True

    def signatures(self, elements: np.ndarray) -> np.ndarray:
        """Values of which two linked sets have at least one in common.

        Frequent n-grams are left out of the fragments, so that a passage in many
        documents makes none of them alike. A set with little else is cut whole as well.
        """
        place = np.searchsorted(self._frequent[:-1], elements)
        frequent = self._frequent[place] == elements
        found = []
        for level, most, differing in self._levels(len(elements)):
            signatures, enough = self._cut(elements[~frequent], level, most, differing)
            found.append(signatures)
            if not enough:
                signatures, enough = self._cut(elements, level + 64, most, differing)
                found.append(signatures)
            if not enough:
                # Too many fragments are empty for a common one to be certain. The least
                # common n-gram of two such sets is among the first of both.
                ordered = np.concatenate([elements[~frequent], elements[frequent]])
                found.append(mixed(ordered[: differing + 1] + np.uint64(level)))
        return np.concatenate(found) >> _SPARED_BITS if found else elements


def _as_lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate([np.empty(0, np.uint64), *values]).view(np.int64)
    return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(flat)).cast(
        pa.list_(pa.int64())
    )


def _set_id(elements: np.ndarray) -> int | None:
    return int(set_hash(elements, np.zeros(1, int)).view(np.int64)[0]) if len(elements) else None


def _identity(words: int) -> Callable[[str], Column]:
    """A column function: the size of each text's set and an id that equal sets share."""

    @F.arrow_udf(T.StructType().add("n_shingles", T.LongType()).add("set_id", T.LongType()))
    def identity(texts: pa.Array) -> pa.Array:
        sets = (shingle_set(text.as_py() or "", words) for text in texts)
        rows = [(len(elements), _set_id(elements)) for elements in sets]
        columns = [pa.array([row[i] for row in rows], pa.int64()) for i in (0, 1)]
        return pa.StructArray.from_arrays(columns, names=["n_shingles", "set_id"])

    return identity


def _frequent_shingles(documents: DataFrame, words: int) -> np.ndarray:
    """The n-grams that stand in many documents.

    All documents are read. A task counts the n-grams of many documents at a time and passes
    on those that repeat there, so one that is missed stands once in each of these lots at most.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = [np.empty(0, np.uint64)], 0

        def repeated() -> pa.RecordBatch:
            shingles = np.sort(np.concatenate(sets))
            starts = np.flatnonzero(np.diff(shingles, prepend=~shingles[:1]))
            counts = np.diff(starts, append=len(shingles))
            again = counts > 1
            columns = [pa.array(shingles[starts[again]].view(np.int64)), pa.array(counts[again])]
            return pa.RecordBatch.from_arrays(columns, names=["shingle", "times"])

        for batch in batches:
            for text in batch.column(0):
                sets.append(shingle_set(text.as_py() or "", words))
                held += len(sets[-1])
                if held >= SHINGLES_TOGETHER:
                    yield repeated()
                    sets, held = sets[:1], 0
        yield repeated()

    counts = documents.select("text").mapInArrow(rows, "shingle long, times long")
    counts = counts.groupBy("shingle").agg(F.sum("times").alias("times"))
    most = counts.where(F.col("times") >= OFTEN).orderBy(F.desc("times"), "shingle").limit(MOST_FREQUENT).select("shingle")
    return np.sort(most.toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _condensed(owners: np.ndarray, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer signatures that connect the same sets.

    The first set with a signature keeps it. Each other one gets a signature that only the two
    share, whatever else they have in common. So a signature of very many sets does not end
    up in one task.
    """
    order = np.lexsort((owners, signatures))
    owners, signatures = owners[order], signatures[order]
    begins = np.diff(signatures, prepend=signatures[:1] + np.uint64(1)) != 0
    first = owners[begins][np.cumsum(begins) - 1]
    again = first != owners
    pairs = np.unique(np.stack([first[again], owners[again]]), axis=1)
    shared = mixed(mixed(pairs[0].view(np.uint64)) + pairs[1].view(np.uint64))
    owners = np.concatenate([owners[begins], pairs[0], pairs[1]])
    order = np.argsort(owners, kind="stable")  # runs of one set take less room in a shuffle
    shared >>= _SPARED_BITS
    return owners[order], np.concatenate([signatures[begins], shared, shared])[order]


def _signatures(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``set_id`` and ``signature``: sets with equal signatures may be linked.

    A task names the signatures of equal sets once, so copies add little to a shuffle.
    """

    frequent = documents.sparkSession.sparkContext.broadcast(_frequent_shingles(documents, words))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments, seen = Fragments(percent, frequent.value), {None}
        ids, signatures, held = [], [], 0

        def condensed() -> pa.RecordBatch:
            owners = np.repeat(np.array(ids, np.int64), [len(s) for s in signatures])
            owners, flat = _condensed(owners, np.concatenate([np.empty(0, np.uint64), *signatures]))
            columns = [pa.array(owners), pa.array(flat.view(np.int64))]
            return pa.RecordBatch.from_arrays(columns, names=["set_id", "signature"])

        for batch in batches:
            for text in batch.column(0):
                elements = shingle_set(text.as_py() or "", words)
                set_id = _set_id(elements)
                if set_id not in seen:
                    seen.add(set_id)
                    ids.append(set_id)
                    signatures.append(fragments.signatures(elements))
                    held += len(signatures[-1])
                if held >= SIGNATURES_TOGETHER:
                    yield condensed()
                    ids, signatures, held = [], [], 0
        yield condensed()

    return documents.select("text").mapInArrow(rows, "set_id long, signature long")


def _candidate_groups(signatures: DataFrame) -> DataFrame:
    """``set_id`` and ``group`` of the sets that share a signature with another one."""
    first = F.min("set_id").over(Window.partitionBy("signature"))
    edges = signatures.select(F.col("set_id").alias("a"), first.alias("b"))
    return connected_components(edges).select(
        F.col("node").alias("set_id"), F.col("component").alias("group")
    )


def _band(size: Column) -> Column:
    """A number that grows by one whenever a size grows by half."""
    return F.floor(F.log(size.cast("double")) / F.log(F.lit(1.5))).cast("int")


def _fit_blocks(counted: Column | None = None) -> Column:
    """The blocks that the documents of a group need, or the ``counted`` ones of them."""
    counted = F.lit(True) if counted is None else counted
    documents = F.count_if(counted) / BLOCK_DOCUMENTS
    shingles = F.coalesce(F.sum(F.when(counted, F.col("size"))), F.lit(0)) / BLOCK_SHINGLES
    return F.greatest(F.ceil(documents), F.ceil(shingles)).cast("int")


def _members(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The sets of each group, with the document to read for each, and the blocks they need.

    A group of more than one block is divided by size first, as linked sets have similar
    sizes. A set also visits the band above its own if larger partners may be there.
    """
    document = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    distinct = sets.groupBy("set_id").agg(
        F.min(document).alias("document"), F.first("n_shingles").alias("size")
    )
    distinct = distinct.select("set_id", "document.doc_id", "document.text_hash", "size")
    members = stored(distinct.join(groups, "set_id"), "members")
    whole = stored(members.groupBy("group").agg(_fit_blocks().alias("blocks")), "groups")
    own = _band(F.col("size"))
    bands = F.sequence(own, F.greatest(own, _band(F.col("size") * 100 / percent)))
    placed = stored(
        members.join(whole, "group").select(
            "set_id",
            "doc_id",
            "text_hash",
            "size",
            "group",
            F.when(F.col("blocks") > 1, own).otherwise(0).alias("own"),
            F.explode(F.when(F.col("blocks") > 1, bands).otherwise(F.array(F.lit(0)))).alias("band"),
        ),
        "bands",
    )
    slot = F.pmod(F.xxhash64("set_id"), F.lit(PIVOTS))
    pivots = F.array(*(F.min(F.when(slot == i, F.col("set_id"))) for i in range(PIVOTS)))
    counted = placed.groupBy("group", "band").agg(
        _fit_blocks().alias("blocks"), F.array_compact(pivots).alias("pivots")
    )
    counted = stored(counted, "blocks")
    return stored(placed.join(counted, ["group", "band"]), "placed")


def _by_document(placed: DataFrame, units: Column) -> DataFrame:
    """One row for each document to read, with all its units of work."""
    each = placed.select("set_id", "doc_id", "text_hash", units.alias("units"))
    return each.groupBy("doc_id", "text_hash", F.col("set_id").alias("expected")).agg(
        F.flatten(F.collect_list("units")).alias("units")  # of two bands at most
    )


def _units_of_blocks(members: DataFrame) -> DataFrame:
    """Each set meets its own block, and the pivots meet every block."""
    own = F.pmod(F.hash("set_id"), members.blocks)
    pivot = F.array_contains("pivots", members.set_id)
    unit = lambda block: F.struct(
        F.xxhash64("group", "band", block).alias("unit"),
        block.alias("block"),
        F.lit(True).alias("alone"),
        (members.band != members.own).alias("visits"),
    )
    met = F.when(pivot, F.sequence(F.lit(0), members.blocks - 1)).otherwise(F.array(own))
    return _by_document(members, F.transform(met, unit))


def _units_of_parts(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Pairs of blocks for the sets that ``joined`` leaves apart in groups of several blocks.

    Blocks of sets outside the largest part of the group come first and meet all blocks; the
    others meet only those.
    """
    parts = members.where("blocks > 1").drop("blocks", "pivots").join(
        joined.select(F.col("node").alias("set_id"), "component"), "set_id", "left"
    )
    parts = stored(parts.withColumn("part", F.coalesce("component", "set_id")), "parts")
    sizes = parts.groupBy("group", "band", "part").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("group", "band").agg(
        F.max(F.struct("members", "part")).part.alias("largest"), F.count("*").alias("parts")
    )
    apart = parts.join(largest.where("parts > 1"), ["group", "band"])
    apart = stored(apart.withColumn("outside", F.col("part") != F.col("largest")), "apart")
    counted = apart.groupBy("group", "band").agg(
        _fit_blocks(F.col("outside")).alias("first"), _fit_blocks(~F.col("outside")).alias("rest")
    )
    placed = apart.join(stored(counted, "part-blocks"), ["group", "band"])
    place = F.when(placed.outside, F.pmod(F.hash("set_id"), placed["first"])).otherwise(
        placed["first"] + F.pmod(F.hash("set_id"), placed.rest)
    )
    placed = placed.withColumn("block", place)
    unit = lambda other: F.struct(
        F.xxhash64("group", "band", F.least(placed.block, other), F.greatest(placed.block, other)).alias("unit"),
        placed.block.alias("block"),
        (other == placed.block).alias("alone"),
        (placed.band != placed.own).alias("visits"),
    )
    met = F.when(placed.outside, placed["first"] + placed.rest).otherwise(placed["first"])
    return _by_document(placed, F.transform(F.sequence(F.lit(0), met - 1), unit))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of every two sets.

    Elements are taken in their order, some thousands at a time; each part adds its
    own counts.
    """
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, holders = np.unique(flat, return_inverse=True, return_counts=True)
    common = holders > 1
    kept = common[place]
    owner, place = owner[kept], (np.cumsum(common) - 1)[place[kept]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    total = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(common.sum()), COUNTED_TOGETHER):
        low, high = np.searchsorted(place, (start, start + COUNTED_TOGETHER))
        width = int(place[high - 1]) - start + 1
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[low:high], place[low:high] - start] = 1
        total += (holds @ holds.T).astype(np.int64)
    return total


def _linked(ids: list, blocks: list, alone: bool, visits: list, sets: list, percent: int):
    """For each set of a unit: its id and the least set it is joined to."""
    _, first = np.unique(ids, return_index=True)
    ids, blocks, visits = (np.array(x)[first] for x in (ids, blocks, visits))
    sets = [sets[i] for i in first]
    sizes = np.array([len(s) for s in sets])
    common = overlaps(sets)
    links = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(links, False)
    links &= ~(visits[:, None] & visits)  # compared in their own band
    if not alone:
        links &= blocks[:, None] != blocks
    target = np.arange(len(ids))
    while True:
        least = np.minimum(target, np.where(links, target, len(ids)).min(1, initial=len(ids)))
        if (least == target).all():
            return ids, ids[target]
        target = least


def _compare(units: DataFrame, percent: int) -> DataFrame:
    """Compare the documents of each unit; its rows follow one another."""
    names = ["set_id", "other"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, held = None, []

        def compared() -> pa.RecordBatch:
            ids, blocks, alone, visits, sets = zip(*held)
            found = _linked(ids, blocks, alone[0], visits, sets, percent)
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=names)

        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(5)]
            for row, elements in zip(zip(*columns), batch.column(5)):
                if row[0] != unit and held:
                    yield compared()
                    held = []
                unit = row[0]
                held.append((*row[1:], elements.values.to_numpy().view(np.uint64)))
        if held:
            yield compared()

    together = units.repartition("unit").sortWithinPartitions("unit")
    return together.mapInArrow(rows, "set_id long, other long")


def _links(documents: DataFrame, units: DataFrame, words: int, percent: int) -> DataFrame:
    """``a`` and ``b``: sets that the units of work join."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def elements(texts: pa.Array) -> pa.Array:
        return _as_lists([shingle_set(text.as_py() or "", words) for text in texts])

    # Different texts may share an id or have none, so the text's hash has to match too.
    texts = documents.select(F.col("doc_id").alias("id"), "text", F.xxhash64("text").alias("hash"))
    texts = likely_matches(texts, texts.hash, units, "text_hash")
    same = units.doc_id.eqNullSafe(texts.id) & (units.text_hash == texts.hash)
    read = units.hint("shuffle_hash").join(texts, same)
    read = read.select("expected", "units", elements("text").alias("elements"))
    each = read.select("expected", "elements", F.inline("units"))
    each = each.select("unit", "expected", "block", "alone", "visits", "elements")
    compared = _compare(each, percent).where("set_id != other")
    return stored(compared.select(F.col("set_id").alias("a"), F.col("other").alias("b")), "links")


def _joined(documents: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of the sets that have a link."""
    links = _links(documents, stored(_units_of_blocks(members), "units"), words, percent)
    joined = connected_components(links)
    apart = stored(_units_of_parts(members, joined), "units")
    if apart.isEmpty():
        return joined
    return connected_components(links.union(_links(documents, apart, words, percent)))


def _grouped(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id``, ``component``, ``component_id``, ``n_documents``."""
    documents = documents.select(documents["doc_id"], documents["text"])
    text_hash = F.xxhash64("text").alias("text_hash")
    found = documents.select("doc_id", text_hash, _identity(words)("text").alias("found"))
    sets = stored(found.select("doc_id", "text_hash", "found.*"), "sets")
    known = sets.where("set_id is not null")
    groups = _candidate_groups(_signatures(documents, words, percent))
    joined = _joined(documents, _members(known, groups, percent), words, percent)

    least = known.groupBy("set_id").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    placed = stored(
        least.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
            "component", F.coalesce("component", "set_id")
        ),
        "components-of-sets",
    )
    ids = placed.groupBy("component").agg(
        F.min("least").alias("component_id"), F.sum("copies").alias("n_documents")
    )
    results = placed.join(ids, "component").select("set_id", "component", "component_id", "n_documents")
    own_id = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return sets.join(stored(results, "results"), "set_id", "left").select(
        "doc_id",
        "n_shingles",
        "set_id",
        "component",
        own_id.alias("component_id"),
        F.coalesce("n_documents", F.lit(1)).alias("n_documents"),
    )


def jaccard_components(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Link documents whose sets of word n-grams are similar, and group linked ones.

    ``documents`` has ``doc_id`` and ``text``. Two documents link when their sets have a
    Jaccard similarity of at least ``percent`` hundredths. Returns for every row
    ``doc_id``, ``n_shingles``, ``component_id`` (the least id that links lead to) and
    ``n_documents``, the number of documents in that group.

    A null or empty text has an empty set and links with nothing. A text shorter than
    ``words`` words is one n-gram. Repeated rows are copies and link with each other; a
    null id is larger than any other. An empty table gives an empty result.
    """
    grouped = _grouped(documents, words, percent)
    return grouped.select("doc_id", "n_shingles", "component_id", "n_documents")


def one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The row with the least id of each group of similar texts, with all its columns.

    Texts without words are similar to nothing and stay; of repeated rows one stays.
    """
    grouped = stored(_grouped(documents, words, percent), "grouped")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "set_id"))
    kept = grouped.where("set_id is not null").groupBy("component").agg(first.alias("kept"))
    wordless = grouped.where("set_id is null").select("doc_id", "set_id").distinct()
    kept = kept.select("kept.doc_id", "kept.set_id").union(wordless)
    rows = grouped.groupBy(F.col("doc_id").alias("id")).agg((F.count("*") > 1).alias("repeated"))
    kept = stored(
        kept.join(rows, kept.doc_id.eqNullSafe(rows.id)).select(
            F.struct("id", "set_id", "repeated").alias("kept_document")
        ),
        "kept",
    )
    once = kept.where("not kept_document.repeated").select("kept_document.id")
    left_out = stored(rows.join(once, rows.id.eqNullSafe(once.id), "left_anti").select("id"), "left-out")
    plain = without_matches(documents, documents["doc_id"], left_out, "id")
    # Where ids repeat, the text decides which row is meant.
    again = stored(kept.where("kept_document.repeated").select(F.col("kept_document.id").alias("again_id"), F.col("kept_document.set_id").alias("again_set")), "again")
    rows = likely_matches(documents, documents["doc_id"], again, "again_id")
    rows = rows.select(F.struct(*(rows[name] for name in documents.columns)).alias("row"))
    rows = rows.withColumn("found", _identity(words)("row.text"))
    same = rows["row.doc_id"].eqNullSafe(again.again_id) & rows["found.set_id"].eqNullSafe(again.again_set)
    chosen = rows.join(again, same).dropDuplicates(["again_id", "again_set"]).select("row.*")
    return plain.union(chosen)


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard_components(spark.read.parquet(f"{sf_dir}/documents.parquet"), 4, 85)
