"""Find benchmark items inside long documents by MinHash containment search.

A short item hardly changes the MinHash of a long document, so the search compares each
document's n-grams with sketches of the items instead. Items are partitioned by size. The
sketch of an item holds its least n-gram hashes, and each partition has a fixed sketch
length: one more than the n-grams that the largest item of the partition may lack. So a
document that contains enough of an item holds a hash of its sketch, whatever its length.
The pairs found are then verified by counting the item's n-grams in the document.

An item of fewer words than an n-gram is one n-gram of its own length. Documents are searched
for n-grams of exactly the lengths that the items have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagset.llm.storage import broadcast_if_short, likely_matches, stored

WORDS = 5
PERCENT = 80


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingle(words: Column, start: Column, length: int = WORDS) -> Column:
    """The hash of ``length`` words, or of those that are left; a hash skips nulls."""
    return F.xxhash64(*(F.get(words, start + place) for place in range(length)))


def _starts(words: Column, shortest: int) -> Column:
    return F.sequence(F.lit(0), F.size(words) - shortest)


def _worded(rows: DataFrame, shortest: int, *keys: str) -> DataFrame:
    """``keys`` and ``words`` of the rows that have at least ``shortest`` words."""
    worded = rows.select(*keys, _words(rows["text"]).alias("words"))
    return worded.where(F.size("words") >= shortest)


def _needed(size: Column) -> Column:
    """The n-grams that make up ``PERCENT`` of an item."""
    return F.ceil(size * PERCENT / 100)


def _items(benchmark: DataFrame, least_words: int) -> DataFrame:
    """``item_id``, sorted ``shingles``, their ``length`` and a ``content`` hash of each distinct item."""
    worded = _worded(benchmark, least_words, "item_id")
    length = F.least(F.size("words"), F.lit(WORDS))
    starts = F.sequence(F.lit(0), F.size("words") - length)
    hashes = F.transform(starts, lambda start: _shingle(worded.words, start))
    items = worded.select("item_id", F.array_sort(F.array_distinct(hashes)).alias("shingles"), length.alias("length"))
    return items.withColumn("content", F.xxhash64("shingles")).distinct()


def _sketches(items: DataFrame) -> DataFrame:
    """The least hashes of each item: ``shingle`` and ``content``."""
    size = F.size("shingles")
    largest = F.pow(2, F.floor(F.log2(size)) + 1) - 1  # of the item's partition
    length = (largest - F.floor(largest * PERCENT / 100) + 1).cast("int")
    least = F.explode(F.slice("shingles", 1, length)).alias("shingle")
    return items.select(least, "content").distinct()


def _contained(documents: DataFrame, benchmark: DataFrame, least_words: int) -> DataFrame:
    """Pairs of a text and an item in it; a text is known by ``doc_id`` and ``text_hash``.

    Different texts may share an id or have none.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    items = stored(_items(benchmark, least_words), "items")
    # At most WORDS values, and nearly always the last alone.
    lengths = sorted(row.length for row in items.select("length").distinct().collect()) or [WORDS]
    sketches = broadcast_if_short(stored(_sketches(items), "sketches"))

    worded = _worded(documents, lengths[0], "doc_id", "text_hash")
    starts = worded.select(
        "doc_id", "text_hash", "words", F.explode(_starts(worded.words, lengths[0])).alias("start")
    )
    each = [_shingle(starts.words, starts.start, length) for length in lengths]
    shingle = each[0] if len(each) == 1 else F.explode(F.array(*each))
    shingles = starts.select("doc_id", "text_hash", shingle.alias("shingle"))
    candidates = stored(
        shingles.join(sketches, "shingle").select("doc_id", "text_hash", "content").distinct(), "candidates"
    )

    texts = documents.withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    texts = _worded(likely_matches(texts, texts.hash, candidates, "text_hash"), lengths[0], "id", "hash")
    starts = _starts(texts.words, lengths[0])
    hashes = [F.transform(starts, lambda start: _shingle(texts.words, start, length)) for length in lengths]
    texts = texts.select("id", "hash", F.array_distinct(F.concat(*hashes)).alias("document_shingles"))
    wanted = candidates.join(broadcast_if_short(items, F.size("shingles")), "content")
    found = F.size(F.array_intersect("shingles", "document_shingles"))
    same = wanted.doc_id.eqNullSafe(texts.id) & (wanted.text_hash == texts.hash)
    pairs = texts.join(wanted, same).select(
        "doc_id", "text_hash", "item_id", F.size("shingles").alias("n_shingles"), found.alias("n_found")
    )
    return pairs.where(pairs.n_found >= _needed(pairs.n_shingles))


def contained_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    An item is contained if at least 80 % of its distinct five-word n-grams occur in the
    document, or the whole item if it has fewer words; case and punctuation don't matter. Returns ``doc_id``, ``item_id``,
    ``n_shingles`` of the item, ``n_found`` of them and their share, ``containment``.

    Texts that are null or have no words contain nothing and are found nowhere. Null ids are kept. Repeated documents or items give one pair, the fullest.
    Empty tables give no pairs.
    """
    pairs = _contained(documents, benchmark, least_words=1)
    fullest = F.max(F.struct((F.col("n_found") / F.col("n_shingles")).alias("containment"), "n_found", "n_shingles"))
    return (
        pairs.groupBy("doc_id", "item_id")
        .agg(fullest.alias("best"))
        .select("doc_id", "item_id", "best.n_shingles", "best.n_found", "best.containment")
    )


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame, least_words: int = WORDS) -> DataFrame:
    """The rows of ``documents`` that contain no benchmark item, with all their columns.

    Items of fewer than ``least_words`` words drop nothing, as such phrases also stand in clean
    documents. Null and empty texts stay, repeated rows stay or go together, and an empty
    benchmark drops nothing.
    """
    found = _contained(documents, benchmark, least_words).select(
        F.col("doc_id").alias("contaminated_id"), F.col("text_hash").alias("contaminated_hash")
    )
    found = stored(found.distinct(), "contaminated")
    same = documents["doc_id"].eqNullSafe(found["contaminated_id"])
    same &= F.xxhash64(documents["text"]) == found["contaminated_hash"]
    return documents.join(found, same, "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contained_items(
        spark.read.parquet(f"{sf_dir}/documents.parquet"),
        spark.read.parquet(f"{sf_dir}/benchmark.parquet"),
    )
