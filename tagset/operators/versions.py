"""Results that replace each other as a whole, written by Spark's own writers.

Every write goes to a new numbered folder. Spark puts a ``_SUCCESS`` file into it when
the job has committed, and readers take the newest folder that has one: a write that
stops midway changes nothing for them. One writer at a time is expected.

Older versions stay until someone removes them; the newest complete one must be kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Versions:
    """The numbered folders under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _numbers(self) -> list[tuple[int, bool]]:
        """Number of every version, and whether it is complete."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        folder = hadoop.Path(self.path)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        done = lambda name: files.exists(hadoop.Path(f"{self.path}/{name}/_SUCCESS"))
        return sorted((int(name), done(name)) for name in names if name.isdigit())

    def number(self) -> int:
        """The newest complete version, 0 if there is none."""
        return max((number for number, complete in self._numbers() if complete), default=0)

    def latest(self) -> str | None:
        """The folder of the newest complete version."""
        number = self.number()
        return f"{self.path}/{number:09d}" if number else None

    def new(self) -> str:
        """The folder for the next version; unfinished ones keep their numbers."""
        return f"{self.path}/{max((n for n, _ in self._numbers()), default=0) + 1:09d}"

    def complete(self, folder: str) -> None:
        """Mark a version whose writer leaves no success file of its own."""
        done = self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
        done.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(done).close()

    def read(self) -> DataFrame | None:
        latest = self.latest()
        return None if latest is None else self.spark.read.parquet(latest)

    def write(self, frame: DataFrame) -> None:
        frame.write.mode("errorifexists").parquet(self.new())


def digests(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys of each row, and in ``row`` the SHA-256 of its other values."""
    values = F.to_json(F.struct(*[c for c in frame.columns if c not in keys]))
    return frame.select(*keys, F.unhex(F.sha2(values, 256)).alias("row"))


def merge_by_key(table: Versions, incoming: DataFrame, keys: Sequence[str]) -> dict[str, int]:
    """Make the table hold exactly ``incoming`` (one row per key); return the changes.

    New keys are inserted, changed rows updated and missing keys deleted. When nothing
    changes no version is written, so repeating a merge leaves the table untouched.
    Only keys and digests are shuffled to find the changes.
    """
    current = table.read()
    if current is None:
        table.write(incoming)
        return {"inserted": table.read().count(), "updated": 0, "deleted": 0, "unchanged": 0}
    old = digests(current.select(*incoming.columns), keys).alias("old")
    new = digests(incoming, keys).alias("new")
    change = (
        F.when(F.col("old.row").isNull(), "inserted")
        .when(F.col("new.row").isNull(), "deleted")
        .when(F.col("old.row") == F.col("new.row"), "unchanged")
        .otherwise("updated")
    )
    found = old.join(new, list(keys), "full_outer").groupBy(change.alias("change")).count().collect()
    counts = dict.fromkeys(("inserted", "updated", "deleted", "unchanged"), 0)
    counts |= {row["change"]: row["count"] for row in found}
    if sum(counts.values()) > counts["unchanged"]:
        table.write(incoming)
    return counts
