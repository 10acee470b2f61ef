"""Column checks on stored tables: not_null and unique, with a report and a summary.

A not_null check fails by the number of rows whose column is NULL. A unique check
fails by the number of distinct non-NULL values that occur more than once (NULLs
are ignored). Both pass on an empty table. All not_null checks of a table are one
aggregate over one scan; each unique check is one keyed aggregate with map-side
combine, so hot values never concentrate rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    kind: str
    column: str
    severity: str = "ERROR"

    def name(self, model: str) -> str:
        return f"{self.kind}_{model}_{self.column}"


def not_null(column: str) -> Check:
    return Check("not_null", column)


def unique(column: str) -> Check:
    return Check("unique", column)


REPORT_COLUMNS = ["check_name", "model", "column_name", "check_type", "failures", "passed", "severity", "message"]


def null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def _result(name: str, model: str, check: Check, failures) -> F.Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        F.lit(model).alias("model"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.kind).alias("check_type"),
        failures.cast("long").alias("failures"),
        F.lit(check.severity).alias("severity"),
    )


def run_checks(df: DataFrame, model: str, checks: Sequence[Check]) -> DataFrame:
    """One report row per check of ``model`` on ``df``."""
    parts: list[DataFrame] = []
    nn = [c for c in checks if c.kind == "not_null"]
    if nn:
        counts = df.agg(*[F.count_if(F.col(c.column).isNull()).alias(f"n{i}") for i, c in enumerate(nn)])
        parts.append(
            counts.select(
                F.inline(F.array(*[_result(c.name(model), model, c, F.col(f"n{i}")) for i, c in enumerate(nn)]))
            )
        )
    for c in checks:
        if c.kind == "unique":
            dup = duplicate_values(df.select(c.column), c.column).agg(F.count(F.lit(1)).alias("n"))
            parts.append(dup.select(F.inline(F.array(_result(c.name(model), model, c, F.col("n"))))))
        elif c.kind != "not_null":
            raise ValueError(f"unknown check kind {c.kind!r}")
    if not parts:
        raise ValueError("no checks given")
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return finish_report(report)


def finish_report(report: DataFrame) -> DataFrame:
    passed = F.col("failures") == 0
    what = F.when(F.col("check_type") == "not_null", F.lit("rows with NULL ")).otherwise(
        F.lit("values seen more than once in ")
    )
    message = F.when(passed, F.lit("pass")).otherwise(
        F.concat(F.lit("fail: "), F.col("failures").cast("string"), F.lit(" "), what, F.col("column_name"))
    )
    return report.select(
        "check_name", "model", "column_name", "check_type", "failures",
        passed.alias("passed"), "severity", message.alias("message"),
    )


def summarize(report: DataFrame) -> DataFrame:
    """Per model: checks run, checks passed and the failed check names joined by '; '."""
    failed = F.sort_array(F.collect_list(F.when(~F.col("passed"), F.col("check_name"))))
    return report.groupBy("model").agg(
        F.count(F.lit(1)).alias("test_count"),
        F.count_if(F.col("passed")).alias("tests_passed"),
        F.when(F.size(failed) > 0, F.array_join(failed, "; ")).alias("failed_checks"),
    )


class ChecksFailed(RuntimeError):
    """Raised after reporting when a stored table fails one of its checks."""
