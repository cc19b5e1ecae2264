"""Turn texts into fill-in-the-middle training examples, and back.

A text is a row of units: runs of letters, and single other characters. One match of the
repeated unit against the whole text keeps the end of every repetition, so the number of
units and the place of any cut are known without walking through the text again.

Two cuts drawn from a hash of the document's id divide the text into prefix, middle and
suffix. The order *psm* shows prefix and suffix before the middle, *spm* the suffix
first; some texts stay *plain*. Equal ids and texts give equal examples on every run.

Defined results: a null text counts as an empty one; empty texts, and texts that hold one
of the markers already, stay plain. Rows are independent, so repeated rows get equal
examples. A null id is drawn for like the text ``null``. An empty table gives no examples.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of a hundred texts so many become examples, and so many of these have the order spm.
CHANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20

_units = regex.compile(r"([A-Za-z]+|[^A-Za-z])*").fullmatch
_CUTS = T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")])


@F.arrow_udf(_CUTS)
def _cuts(texts: pa.Array, draws: pa.Array, more_draws: pa.Array) -> pa.Array:
    """Number of units, and how many characters lie before each of the two cuts.

    A cut may fall before any unit or after the last: a draw chooses among n + 1 places.
    """
    rows = np.zeros((len(texts), 3), np.int64)
    for row, text, *pair in zip(rows, texts, draws.to_pylist(), more_draws.to_pylist()):
        ends = _units(text.as_py()).ends(1)
        n = len(ends)
        places = sorted(draw % (n + 1) for draw in pair)
        row[:] = n, *(ends[place - 1] if place else 0 for place in places)
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], _CUTS.names)


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2 ** 32 from the hash of the seed and the id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("null")))
    digest = F.sha2(key, 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]


def infilling_examples(documents: DataFrame, seed: int = 1) -> DataFrame:
    """``doc_id``, ``n`` units, ``form``, the two lengths in characters and ``output``.

    ``prefix_chars`` and ``middle_chars`` are null for plain texts.
    """
    text = F.coalesce(documents["text"], F.lit(""))
    first, second, third, fourth = _draws(documents["doc_id"], seed)
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains(text, F.lit(marker))
    plain = (text == "") | marked | (third % 100 >= CHANGED_PERCENT)
    form = F.when(plain, "plain").when(fourth % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    cut = documents.select(
        documents["doc_id"].alias("doc_id"),
        text.alias("text"),
        form.alias("form"),
        # Else Spark would match each text again for every use of its cuts.
        _cuts.asNondeterministic()(text, first, second).alias("cut"),
    )
    at, then = cut.cut.first.cast("int"), cut.cut.second.cast("int")
    prefix = F.substring(cut.text, F.lit(1), at)
    middle = F.substring(cut.text, at + 1, then - at)
    suffix = F.substring(cut.text, then + 1, F.length(cut.text))
    psm = F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)
    spm = F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)
    changed = cut.form != "plain"
    return cut.select(
        "doc_id",
        cut.cut.n.alias("n"),
        "form",
        F.when(changed, cut.cut.first).alias("prefix_chars"),
        F.when(changed, cut.cut.second - cut.cut.first).alias("middle_chars"),
        F.when(cut.form == "psm", psm).when(cut.form == "spm", spm).otherwise(cut.text).alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    # A changed example begins with a marker, so the first part is empty.
    parts = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def document_infilling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cuts and digests of the example and of the restored text, for every document."""
    examples = infilling_examples(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return examples.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(examples.output, 256).alias("output_sha256"),
        F.sha2(restored_text(examples.output, examples.form), 256).alias("restored_sha256"),
    )
