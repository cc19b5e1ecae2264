"""Row checks that split a table into a clean set and a quarantine with reasons.

Checks run in a fixed order and a row gets the first one it fails. Exact repeats
of otherwise passing rows are found by grouping on the whole row; one copy stays
clean and the others are emitted as quarantined copies without a per-group list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagset.functions.tags import DIGITS, has_bad_token, is_padded, is_tagged, tokens
from tagset.operators.aggregates import first_reason, replicate_rows
from tagset.operators.indexing import broadcast_if_small


def split_with_repeats(
    df: DataFrame,
    checks: Sequence[tuple[str, Column]],
    columns: Sequence[str] | None = None,
    repeat_reason: str = "repeated_row",
) -> tuple[DataFrame, DataFrame]:
    """Return ``(clean, quarantine)`` over ``columns`` (default: all of ``df``).

    Other columns of ``df`` may carry per-row facts the checks need (such as a
    lookup flag); they must depend only on the row, and are dropped from the output.
    The quarantine has ``columns`` and ``reason``.
    """
    cols = list(columns or df.columns)
    checked = df.withColumn("reason", first_reason(checks))
    failed = checked.where(F.col("reason").isNotNull()).select(*cols, "reason")
    groups = checked.where(F.col("reason").isNull()).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    clean = groups.select(*cols)
    extra = replicate_rows(groups.withColumn("_extra", F.col("_copies") - 1), cols, "_extra")
    repeats = extra.withColumn("reason", F.lit(repeat_reason))
    return clean, failed.unionByName(repeats)


def item_meta_checks() -> list[tuple[str, Column]]:
    item_id, tags = F.col("item_id"), F.col("tags")
    return [
        ("null_item_id", item_id.isNull()),
        ("padded_item_id", is_padded(item_id)),
        ("missing_tags", ~is_tagged(tags)),
        ("bad_token", has_bad_token(tags)),
    ]


def top_list_checks(known_tag: Column) -> list[tuple[str, Column]]:
    ids = F.col("item_ids")
    toks = tokens(ids)
    return [
        ("missing_list", ~is_tagged(ids)),
        ("unknown_tag", ~known_tag),
        ("bad_token", F.exists(toks, lambda t: ~t.rlike(DIGITS))),
        ("repeated_id", F.size(F.array_distinct(toks)) < F.size(toks)),
    ]


# A label key accepted by the evaluation checks: 0-1999, no sign, spaces or leading zeros.
LABEL_KEY_STRICT = r"^(0|[1-9][0-9]{0,3})\z"
MAX_LABEL = 1999


def evaluation_checks(restored: Column) -> list[tuple[str, Column]]:
    scores, truth = F.col("scores"), F.col("truth")
    labels = F.filter(truth, lambda x: x.isNotNull())
    bad_value = F.exists(
        F.map_values(scores), lambda v: v.isNull() | F.isnan(v) | (v < 0) | (v > 1)
    )
    bad_key = F.exists(
        F.map_keys(scores),
        lambda k: ~(k.rlike(LABEL_KEY_STRICT) & (F.coalesce(k.try_cast("int"), F.lit(MAX_LABEL + 1)) <= MAX_LABEL)),
    )
    return [
        ("null_scores", scores.isNull()),
        ("empty_scores", F.size(scores) == 0),
        ("invalid_score", bad_value),
        ("bad_label_key", bad_key),
        ("null_truth", truth.isNull()),
        ("empty_truth", F.size(truth) == 0),
        ("repeated_truth_label", F.size(F.array_distinct(labels)) < F.size(labels)),
        ("restored_copy", restored),
    ]


def flag_restored_copies(evaluations: DataFrame) -> DataFrame:
    """Add ``restored``: another document of the same run, step and item was stored
    first (earlier ``created_at``, then smaller ``eval_id``).

    Only ids and times are shuffled to find such copies. Unless there are very many, their list
    then goes to the documents, which stay where they were read.
    """
    keys = ["run_id", "step", "item_id"]
    stored = F.struct("created_at", "eval_id")
    narrow = evaluations.select(*keys, "created_at", "eval_id")
    firsts = narrow.groupBy(*keys).agg(F.min(stored).alias("_first"), F.count("*").alias("_documents"))
    firsts = firsts.where("_documents > 1").select(*[F.col(k).alias(f"_{k}") for k in keys], "_first")
    # Null-safe keys: a document with a missing key still gets its flag.
    same_key = [narrow[k].eqNullSafe(firsts[f"_{k}"]) for k in keys]
    later = narrow.join(firsts, same_key).where(stored != F.col("_first")).select(*narrow.columns).distinct()
    later = later.select(*[F.col(c).alias(f"_{c}") for c in later.columns], F.lit(True).alias("_later"))
    same = [evaluations[c].eqNullSafe(later[f"_{c}"]) for c in narrow.columns]
    flagged = evaluations.join(broadcast_if_small(later), same, "left")
    return flagged.select(*evaluations.columns, F.col("_later").isNotNull().alias("restored"))


_LAST_SEGMENT = r"[^/]*$"


def file_name(path: Column) -> Column:
    """The last segment of a path."""
    return F.regexp_extract(path, _LAST_SEGMENT, 0)


def image_id_of(path: Column) -> Column:
    """Digits of a '<digits>.jpg' file name (any letter case), else ''."""
    return F.regexp_extract(file_name(path), r"(?i)^([0-9]+)\.jpg\z", 1)


def item_of_file(path: Column) -> Column:
    """X for a file named 'X.jpg' in any letter case, else null."""
    name = file_name(path)
    return F.when(
        F.lower(name).endswith(".jpg") & (F.length(name) > 4),
        name.substr(F.lit(1), F.length(name) - 4),
    )
