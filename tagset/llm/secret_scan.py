"""Find secrets in texts, and link the parts of credentials that come in pieces.

Some patterns are evidence enough: assigned secrets, cloud access ids and long
hexadecimal keys. Others are weak: a user name, a short password, an unlabelled random
token or a server address means little alone. Weak parts are reported only if a
complementary part stands nearby: a secret beside an identifier or an endpoint, and an
identifier or an endpoint beside a secret. Parts are joined by intervals of text, so no
list of all pairs arises.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagset.llm.storage import stored

#: Characters between two parts that still belong to one credential.
SCOPE = 200
MASK = "[secret]"
_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
_SPANS = "array<struct<start: bigint, end: bigint, byte: bigint>>"
#: Matches whose places are added up together.
_TOGETHER = 256


@dataclass(frozen=True)
class Kind:
    """A pattern of ASCII characters; matches with too short a ``group`` are dropped."""

    name: str
    role: str
    pattern: str
    group: int = 0
    least: int = 1
    most: int = 1 << 30
    weak: bool = False


_SECRET_NAMES = r"(?i:(password|passwd|secret|token|api_?key))" + _ASSIGNED
KINDS = (
    Kind("assign", "secret", _SECRET_NAMES + r"([A-Za-z0-9+/_.=-]+)", group=2, least=12),
    Kind("access", "identifier", r"AKIA[A-Z0-9]{14,}"),
    Kind("hex", "secret", r"[0-9a-f]{16,}"),
    Kind(
        "user",
        "identifier",
        r"\b(?i:user(?:name|_?id)?|login|account|client_?id)" + _ASSIGNED + r"[A-Za-z0-9@_.-]+",
        weak=True,
    ),
    Kind("short", "secret", _SECRET_NAMES + r"([A-Za-z0-9+/_.=-]+)", 2, 4, 11, weak=True),
    Kind(
        "random",
        "secret",
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])"
        r"[A-Za-z0-9+/_-]{24,}",
        weak=True,
    ),
    Kind("endpoint", "endpoint", r"\b[a-z][a-z0-9+.:]{1,20}://[A-Za-z0-9_.:@/?&=%~+-]+", weak=True),
)
_ORDER = {kind.name: place for place, kind in enumerate(KINDS)}


def _places(text: Column, kind: Kind) -> Column:
    """Gaps before, and lengths of, all matches of a pattern, in order of the text."""
    pattern = F.lit(kind.pattern)
    gaps = F.transform(
        F.split(text, kind.pattern),
        lambda gap: F.struct(F.length(gap).alias("gap"), F.octet_length(gap).alias("bytes")),
    )
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    tested = F.transform(F.regexp_extract_all(text, pattern, F.lit(kind.group)), F.length)
    places = F.zip_with(
        F.slice(gaps, 1, F.size(whole)),
        F.arrays_zip(whole.alias("length"), tested.alias("tested")),
        lambda gap, match: F.struct(
            gap.gap.cast("long").alias("gap"),
            gap.bytes.cast("long").alias("bytes"),
            match["length"].cast("long").alias("length"),
            match["tested"].between(kind.least, kind.most).alias("valid"),
        ),
    )
    return F.when(F.regexp(text, pattern), places)


def _spans(places: Column) -> Column:
    """Start, end and first byte of the valid matches.

    Places are added up in groups, and the groups' totals likewise, so that a text with
    very many matches does not copy its list of spans for each of them.
    """
    add = lambda at, place: F.struct(
        (at["char"] + place.gap + place["length"]).alias("char"),
        (at["byte"] + place.bytes + place["length"]).alias("byte"),
    )
    origin = F.struct(F.lit(0).cast("long").alias("char"), F.lit(0).cast("long").alias("byte"))
    groups = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(places) - 1) / _TOGETHER).cast("int")),
        lambda group: F.slice(places, group * _TOGETHER + 1, F.lit(_TOGETHER)),
    )
    empty = F.array().cast("array<struct<at: struct<char: bigint, byte: bigint>, places: array<struct<gap: bigint, bytes: bigint, length: bigint, valid: boolean>>>>")
    begun = F.aggregate(
        groups,
        F.struct(origin.alias("at"), empty.alias("groups")),
        lambda done, group: F.struct(
            F.aggregate(group, done["at"], add).alias("at"),
            F.concat(
                done.groups, F.array(F.struct(done["at"].alias("at"), group.alias("places")))
            ).alias("groups"),
        ),
        lambda done: done.groups,
    )
    span = lambda at, place: F.struct(
        (at["char"] + place.gap).alias("start"),
        (at["char"] + place.gap + place["length"]).alias("end"),
        (at["byte"] + place.bytes).alias("byte"),
    )
    within = lambda group: F.aggregate(
        group.places,
        F.struct(group["at"].alias("at"), F.array().cast(_SPANS).alias("spans")),
        lambda done, place: F.struct(
            add(done["at"], place).alias("at"),
            F.when(place.valid, F.concat(done.spans, F.array(span(done["at"], place))))
            .otherwise(done.spans)
            .alias("spans"),
        ),
        lambda done: done.spans,
    )
    return F.coalesce(F.flatten(F.transform(begun, within)), F.array().cast(_SPANS))


def _parts(spans: dict[Kind, Column]) -> Column:
    """All spans of the given kinds in one array, by start and then by kind."""

    def parts(kind: Kind, column: Column) -> Column:
        order = F.lit(_ORDER[kind.name]).alias("order")
        return F.transform(
            column,
            lambda span: F.struct(
                span.start.alias("start"), order, span.end.alias("end"), span.byte.alias("byte")
            ),
        )

    return F.array_sort(F.concat(*(parts(kind, column) for kind, column in spans.items())))


def _linked(parts: DataFrame) -> DataFrame:
    """The weak parts with a complementary part at most ``SCOPE`` characters away.

    Text is cut into cells as long as a scope: what is near a part reaches into one of
    its cells or into one beside them.
    """
    names = F.array(*(F.lit(kind.role) for kind in KINDS))
    weak = F.array(*(F.lit(kind.weak) for kind in KINDS))
    each = parts.select("doc_id", "text_hash", F.inline("parts")).withColumn(
        "role", F.get(names, F.col("order"))
    )
    # A long part reaches over several cells.
    first, last = F.floor(F.col("start") / SCOPE), F.floor(F.col("end") / SCOPE)
    wanted = each.where(F.get(weak, F.col("order"))).withColumn(
        "cell", F.explode(F.sequence(first, last))
    )
    near = each.select(
        F.col("doc_id").alias("near_id"),
        F.col("text_hash").alias("near_hash"),
        F.col("start").alias("near_start"),
        F.col("end").alias("near_end"),
        F.col("role").alias("near_role"),
        F.explode(F.sequence(first - 1, last + 1)).alias("near_cell"),
    )
    together = (
        wanted.doc_id.eqNullSafe(near.near_id)
        & (wanted.text_hash == near.near_hash)
        & (wanted.cell == near.near_cell)
        & ((wanted.role == "secret") != (near.near_role == "secret"))
        & (near.near_start <= wanted.end + SCOPE)
        & (wanted.start <= near.near_end + SCOPE)
    )
    return wanted.join(near, together, "left_semi")


def find_secrets(documents: DataFrame) -> DataFrame:
    """Strong secrets and linked weak ones of every row of ``documents``.

    Returns ``doc_id``, ``text_hash``, and arrays ``strong`` and ``linked`` of structs:
    ``start`` and ``end`` in characters, ``order`` (the place in ``KINDS``) and the first
    ``byte``. A null text counts as an empty one. Repeated rows get equal results; null
    ids are kept; an empty table gives an empty result.
    """
    text = F.coalesce(documents["text"], F.lit(""))
    texts = documents.select(documents["doc_id"], text.alias("text"))
    placed = texts.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        *(_places(texts.text, kind).alias(kind.name) for kind in KINDS),
    )
    spans = placed.select(
        "doc_id",
        "text_hash",
        *(
            F.when(F.col(kind.name).isNull(), F.array().cast(_SPANS))
            .otherwise(_spans(F.col(kind.name)))
            .alias(kind.name)
            for kind in KINDS
        ),
    )
    of = lambda weak: _parts({kind: F.col(kind.name) for kind in KINDS if kind.weak == weak})
    scanned = stored(
        spans.select("doc_id", "text_hash", of(False).alias("strong"), of(True).alias("weak")),
        "secrets",
    )
    parts = scanned.where(F.size("weak") > 0).select(
        "doc_id", "text_hash", F.concat("strong", "weak").alias("parts")
    )
    linked = (
        _linked(parts)
        .groupBy(F.col("doc_id").alias("linked_id"), F.col("text_hash").alias("linked_hash"))
        .agg(F.array_sort(F.collect_set(F.struct("start", "order", "end", "byte"))).alias("linked"))
    )
    same = scanned.doc_id.eqNullSafe(linked.linked_id) & (scanned.text_hash == linked.linked_hash)
    return scanned.join(linked, same, "left").select(
        "doc_id",
        "text_hash",
        "strong",
        F.coalesce("linked", F.slice("strong", 1, 0)).alias("linked"),
    )


def mask_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``MASK``."""
    found = find_secrets(documents)
    found = found.select(
        F.col("doc_id").alias("secret_id"),
        F.col("text_hash").alias("secret_hash"),
        F.array_sort(F.concat("strong", "linked")).alias("secrets"),
    )
    found = stored(found.where(F.size("secrets") > 0).distinct(), "found")
    text = documents["text"]
    same = documents["doc_id"].eqNullSafe(found.secret_id) & (F.xxhash64(text) == found.secret_hash)
    piece = lambda start, end: F.array(F.struct(start.alias("start"), end.alias("end")))
    kept = F.aggregate(
        found.secrets,
        F.struct(
            F.lit(0).cast("long").alias("at"),
            F.array().cast("array<struct<start: bigint, end: bigint>>").alias("kept"),
        ),
        lambda done, secret: F.struct(
            F.greatest(done["at"], secret.byte + secret.end - secret.start).alias("at"),
            F.when(
                secret.byte >= done["at"], F.concat(done.kept, piece(done["at"], secret.byte))
            )
            .otherwise(done.kept)
            .alias("kept"),
        ),
        lambda done: F.concat(done.kept, piece(done["at"], F.octet_length(text).cast("long"))),
    )
    raw = text.cast("binary")
    pieces = F.transform(
        kept,
        lambda part: F.substring(
            raw, (part.start + 1).cast("int"), (part.end - part.start).cast("int")
        ).cast("string"),
    )
    masked = F.when(found.secret_hash.isNull(), text).otherwise(F.array_join(pieces, MASK))
    columns = [masked.alias("text") if name == "text" else documents[name] for name in documents.columns]
    return documents.join(found, same, "left").select(*columns)


def _written(parts: Column) -> Column:
    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    return F.array_join(
        F.transform(parts, lambda p: F.concat_ws(":", F.get(names, p.order), p.start, p.end)), ","
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets of every document."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    count = lambda name: F.size(F.filter("strong", lambda part: part.order == _ORDER[name]))
    return found.select(
        "doc_id",
        *(count(kind.name).cast("long").alias(f"n_{kind.name}") for kind in KINDS if not kind.weak),
        F.sha2(_written(found.strong), 256).alias("base_sha256"),
        _written(F.array_sort(F.concat("strong", "linked"))).alias("spans"),
        F.size("linked").cast("long").alias("n_linked"),
    )
