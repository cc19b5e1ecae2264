"""Best row per key: each student's best subject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagset.operators.aggregates import argmax_by_key
from tagset.sources.tables import read_table

BEST_MARK_PER_STUDENT_SQL = """
SELECT student, arg_max(subject, (score, subject)) AS subject, max(score) AS score
FROM exam_marks WHERE score IS NOT NULL GROUP BY student
"""


def best_mark_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each student, the subject with the highest mark (ties: greatest subject)."""
    marks = read_table(spark, data_dir, "exam_marks")
    return argmax_by_key(marks, "student", "score", "subject").select("student", "subject", "score")
