"""The training-set job: tag counts, label vocabulary, candidate items and manifest.

Flow (one lazy plan, the retained-tag set shared by its branches)::

    item_meta     -> explode -> count -> threshold -> index      = vocabulary
    tag_top_items -> semi join retained -> explode -> distinct    = candidates
    item_meta     -> explode -> semi join retained, candidates
                  -> regroup                                      = manifest rows
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tagset.functions.tags import is_tagged, tokens
from tagset.operators import keywords as KW
from tagset.operators import manifest as M
from tagset.operators import tags as T
from tagset.operators.indexing import broadcast_if_small
from tagset.operators.splitting import with_parts
from tagset.session import checkpointed, scratch_path
from tagset.sources.tables import read_table

THRESHOLD = T.DEFAULT_THRESHOLD
URL_PREFIX = M.DEFAULT_URL_PREFIX
SWEEP_THRESHOLDS = (50, 100, 300, 1000, 5000)


class Catalogue:
    """The catalogue tables of one data folder and the frames derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str, threshold: int = THRESHOLD,
                 url_prefix: str = URL_PREFIX):
        self.spark = spark
        self.threshold = threshold
        self.url_prefix = url_prefix
        self.item_meta = read_table(spark, data_dir, "image_meta")
        self.tag_top_items = read_table(spark, data_dir, "keyword_top_images")
        self._data_dir = data_dir
        self._retained = None
        self._vocabulary = None

    @property
    def pairs(self) -> DataFrame:
        return T.item_tag_pairs(self.item_meta)

    @property
    def retained(self) -> DataFrame:
        """Retained tags, checkpointed and broadcast when small.

        Taken from the vocabulary when it is already built (no second scan);
        otherwise counted directly, which skips the indexing.
        """
        if self._retained is None:
            if self._vocabulary is not None:
                tags = self._vocabulary.select("tag")
            else:
                retained = T.retained_tags(T.tag_counts(self.pairs), self.threshold)
                tags = checkpointed(retained.select("tag"))
            self._retained = broadcast_if_small(tags)
        return self._retained

    @property
    def vocabulary(self) -> DataFrame:
        if self._vocabulary is None:
            self._vocabulary = T.build_vocabulary(self.item_meta, self.threshold)
        return self._vocabulary

    def use_tag_counts(self, counts: DataFrame) -> None:
        """Take the retained tags from already materialised tag counts."""
        self._retained = broadcast_if_small(T.retained_tags(counts, self.threshold).select("tag"))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self._data_dir, name)

    def top_list_pairs(self) -> DataFrame:
        return M.top_list_pairs(self.tag_top_items, self.retained)

    def candidates(self) -> DataFrame:
        return M.candidate_items(self.top_list_pairs())

    def manifest(self) -> DataFrame:
        return M.training_manifest(self.item_meta, self.retained, self.candidates(), self.url_prefix)


# ---- the job -----------------------------------------------------------------

def write_vocabulary_files(vocabulary: DataFrame, vocabulary_path: str, label_map_path: str) -> None:
    """The vocabulary ``tag, count, index`` with a header and the label map
    ``index, tag`` without one, each as one tab-separated file in index order."""
    from tagset.sources import tsv

    tsv.write_tsv(vocabulary.select("tag", "count", "index"), vocabulary_path, header=True,
                  single_file=True, order=["index"])
    tsv.write_tsv(vocabulary.select("index", "tag"), label_map_path, header=False,
                  single_file=True, order=["index"])


def run_training_set_job(
    spark: SparkSession,
    item_meta: DataFrame,
    tag_top_items: DataFrame,
    tag_counts_path: str,
    vocabulary_path: str,
    label_map_path: str,
    manifest_path: str,
    url_prefix: str = URL_PREFIX,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Write tag counts, vocabulary, label map and manifest; return the manifest read back.

    Every target folder is overwritten. The small outputs are single tab-separated
    files; the manifest is written by all tasks in parallel (one file per task).
    """
    from tagset.sources import tsv

    pairs = T.item_tag_pairs(item_meta)
    # Counts feed both the count file and the vocabulary; keep them for the job.
    counts = T.tag_counts(pairs).persist(StorageLevel.MEMORY_AND_DISK)
    tsv.write_tsv(counts, tag_counts_path, header=True, single_file=True,
                  order=[F.col("count").desc(), F.col("tag").asc()])
    vocabulary = T.index_vocabulary(T.retained_tags(counts, threshold))
    counts.unpersist()
    write_vocabulary_files(vocabulary, vocabulary_path, label_map_path)
    retained = broadcast_if_small(vocabulary.select("tag"))
    candidates = M.candidate_items(M.top_list_pairs(tag_top_items, retained))
    manifest = M.training_manifest(item_meta, retained, candidates, url_prefix)
    tsv.write_tsv(manifest, manifest_path, header=True, single_file=False)
    return tsv.read_tsv_header(spark, manifest_path, ["item_id", "tags", "url"])


def split_manifest(manifest: DataFrame, train_path: str, validation_path: str) -> DataFrame:
    """Write the training and the validation manifest; return both as one table.

    Validation holds a tenth of every label's images. Both files have a header and replace
    those of an earlier run.
    """
    from tagset.sources import tsv

    divided = checkpointed(with_parts(manifest.select("item_id", "tags", "url")))
    for part, path in (("train", train_path), ("validation", validation_path)):
        rows = divided.where(F.col("part") == part).drop("part")
        tsv.write_tsv(rows, path, header=True, single_file=False)
    return divided


# ---- named queries -------------------------------------------------------------

def item_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item and comma token of the metadata, with the token's position."""
    return Catalogue(spark, data_dir).pairs


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token over the tagged metadata rows."""
    return T.tag_counts(Catalogue(spark, data_dir).pairs)


def tag_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items per token (the 'images per keyword' measure)."""
    return T.tag_item_counts(Catalogue(spark, data_dir).item_meta)


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens above the occurrence threshold, numbered as labels; the vocabulary
    and the label map are written as files on the way."""
    vocabulary = Catalogue(spark, data_dir).vocabulary
    base = scratch_path(spark, "vocabulary")
    write_vocabulary_files(vocabulary, f"{base}/vocabulary", f"{base}/label_map")
    return vocabulary


def build_vocabulary_by_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens whose distinct-item count passes the threshold, numbered as labels."""
    return T.build_vocabulary_by_items(Catalogue(spark, data_dir).item_meta, THRESHOLD)


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of retained tags."""
    cat = Catalogue(spark, data_dir)
    counts = T.retained_tags(T.tag_counts(cat.pairs), cat.threshold)
    return counts.agg(F.count(F.lit(1)).alias("labels"))


def vocabulary_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary size, retained pairs and covered rows per candidate threshold."""
    return T.vocabulary_threshold_sweep(Catalogue(spark, data_dir).item_meta, SWEEP_THRESHOLDS)


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent tokens."""
    return T.top_tags(T.tag_counts(Catalogue(spark, data_dir).pairs), 100)


def item_vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, how many of its tokens survive the vocabulary filter."""
    cat = Catalogue(spark, data_dir)
    return M.item_vocabulary_coverage(cat.item_meta, cat.retained)


def repeated_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item ids found in more than one metadata row."""
    return M.repeated_item_ids(Catalogue(spark, data_dir).item_meta)


def clean_item_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item's retained tags folded back into one list in source order."""
    cat = Catalogue(spark, data_dir)
    return M.clean_item_tags(cat.item_meta, cat.retained)


def top_list_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retained tags' top lists exploded into (tag, item_id) pairs."""
    return Catalogue(spark, data_dir).top_list_pairs()


def candidate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items listed under at least one retained tag."""
    return Catalogue(spark, data_dir).candidates()


def training_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training manifest: candidates with their retained tags and an asset URL.

    Runs the whole training-set job into new folders (tag counts, vocabulary,
    label map, manifest) and returns the manifest as written.
    """
    cat = Catalogue(spark, data_dir)
    base = scratch_path(spark, "training-set")
    return run_training_set_job(
        spark, cat.item_meta, cat.tag_top_items,
        tag_counts_path=f"{base}/tag_counts", vocabulary_path=f"{base}/vocabulary",
        label_map_path=f"{base}/label_map", manifest_path=f"{base}/manifest",
        url_prefix=cat.url_prefix, threshold=cat.threshold,
    )


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training manifest in two parts in which every label keeps its share."""
    base = scratch_path(spark, "split")
    return split_manifest(Catalogue(spark, data_dir).manifest(), f"{base}/train", f"{base}/validation")


def dropped_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates missing from the manifest, each with the reason."""
    cat = Catalogue(spark, data_dir)
    return M.dropped_candidates(cat.candidates(), cat.manifest(), cat.item_meta)


def manifest_label_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest tags encoded as label indexes."""
    cat = Catalogue(spark, data_dir)
    vocabulary = broadcast_if_small(cat.vocabulary)
    return M.manifest_label_ids(cat.manifest(), vocabulary)


def manifest_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training items and occurrences per label in the manifest."""
    cat = Catalogue(spark, data_dir)
    vocabulary = cat.vocabulary
    return M.manifest_label_distribution(cat.manifest(), vocabulary)


def tag_top_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: listed top items, those with metadata, those really carrying it."""
    cat = Catalogue(spark, data_dir)
    return M.top_list_coverage(cat.top_list_pairs(), cat.item_meta, cat.pairs)


def keyword_names_in_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary with dictionary names and parents attached."""
    cat = Catalogue(spark, data_dir)
    keywords = cat.table("keywords").select("tag", "name", "parent_tag")
    return cat.vocabulary.join(keywords, "tag", "left").select(
        "index", "tag", "count", "name", "parent_tag"
    )


def keyword_family_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images per keyword alone and together with all its narrower keywords."""
    cat = Catalogue(spark, data_dir)
    pairs = T.item_tag_sets(cat.item_meta).select("item_id", F.explode("tags").alias("tag"))
    return KW.family_counts(pairs, cat.table("keywords"))


def related_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each label the ten others that share its images most."""
    cat = Catalogue(spark, data_dir)
    return KW.related_tags(cat.item_meta, cat.retained)


def same_name_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords that share one name, and what counting them together would gain."""
    cat = Catalogue(spark, data_dir)
    counts = checkpointed(T.tag_counts(cat.pairs))
    cat.use_tag_counts(counts)
    return KW.same_names(cat.table("keywords"), counts, cat.retained, cat.threshold)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of every stage of the training-set and evaluation jobs, one row each.

    Tag counts are materialised once; the pair total, the distinct tags and the
    retained tags (which the manifest then uses) all come from them.
    """
    from tagset.plans import evaluation as E

    cat = Catalogue(spark, data_dir)
    counts = checkpointed(T.tag_counts(cat.pairs))
    cat.use_tag_counts(counts)
    meta = cat.item_meta.agg(
        F.count(F.lit(1)).alias("metadata_rows"),
        F.count_if(is_tagged(F.col("tags"))).cast("bigint").alias("tagged_rows"),
    )
    tag_totals = counts.agg(
        F.sum("count").cast("bigint").alias("item_tag_pairs"),
        F.count(F.lit(1)).alias("distinct_tags"),
    )
    vocabulary = cat.retained.agg(F.count(F.lit(1)).alias("vocabulary"))
    candidates = cat.candidates().agg(F.count(F.lit(1)).alias("candidates"))
    manifest = cat.manifest().agg(F.count(F.lit(1)).alias("manifest_rows"))
    evals = E.stage_totals(cat.table("evaluations"))
    parts = [meta, tag_totals, vocabulary, candidates, manifest, evals]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    names = [
        "metadata_rows", "tagged_rows", "item_tag_pairs", "distinct_tags", "vocabulary",
        "candidates", "manifest_rows", "evaluation_documents", "examples", "predictions",
    ]
    one_row = stacked.agg(*[F.max(n).alias(n) for n in names])
    return one_row.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("stage"),
                             F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("value"))
                    for n in names
                ]
            )
        ).alias("s")
    ).select("s.*")
