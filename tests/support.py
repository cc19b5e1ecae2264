"""Comparing Spark results with DuckDB expected-result SQL, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("image_meta", "keyword_top_images", "keywords", "evaluations", "image_files", "exam_marks")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(norm(x) for x in r))
    return out


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return repr(row)


def assert_same_rows(df, sql: str, data_dir: str, columns: list[str] | None = None):
    con = duck(data_dir)
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    if columns is not None:
        assert df.columns == columns, df.columns
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    if got_s != want_s:
        extra = [r for r in got_s if r not in want_s][:5]
        missing = [r for r in want_s if r not in got_s][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}\n"
            f"only in spark: {extra}\nonly in sql: {missing}"
        )


def plan_text(df, mode: str | None = None) -> str:
    """The physical plan as printed by ``DataFrame.explain``."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()
