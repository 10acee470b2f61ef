"""Analyses of job event logs: per-stage skew, retries, per-run summaries, slowest tasks.

Each log line is one listener event in JSON. Lines are parsed once with a
declared schema holding only the needed fields; a line that is not valid JSON is
kept with ``valid = false`` (counted, never fatal).
"""

from __future__ import annotations

from bisect import insort

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.sources import raw, storage

_L = T.LongType()
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("Event", T.StringType()),
        T.StructField("App Name", T.StringType()),
        T.StructField("Timestamp", _L),
        T.StructField("Stage ID", T.IntegerType()),
        T.StructField("Stage Attempt ID", T.IntegerType()),
        T.StructField("Task End Reason", T.StructType([T.StructField("Reason", T.StringType())])),
        T.StructField(
            "Task Info",
            T.StructType(
                [
                    T.StructField("Task ID", _L),
                    T.StructField("Executor ID", T.StringType()),
                    T.StructField("Launch Time", _L),
                    T.StructField("Finish Time", _L),
                    T.StructField("Failed", T.BooleanType()),
                ]
            ),
        ),
        T.StructField(
            "Task Metrics",
            T.StructType(
                [
                    T.StructField("Executor Run Time", _L),
                    T.StructField("Memory Bytes Spilled", _L),
                    T.StructField("Disk Bytes Spilled", _L),
                    T.StructField("Shuffle Read Metrics", T.StructType([T.StructField("Total Records Read", _L)])),
                ]
            ),
        ),
    ]
)

TASK_END = "SparkListenerTaskEnd"


def is_json(line: Column) -> Column:
    """Whether a text is one JSON value and nothing else.

    It then makes an array of one element alone and of two before another one. Stray
    text that closes the array early can't do both.
    """
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]")))
    return F.coalesce((alone == 1) & (followed == 2), F.lit(False))


def parse_events(log: DataFrame) -> DataFrame:
    """app_id, line_no, valid, and the needed event fields as flat columns."""
    p = log.select("app_id", "line_no", is_json(F.col("line")).alias("valid"), F.from_json("line", EVENT_SCHEMA).alias("e"))
    valid = F.col("valid")

    def ok(c):
        return F.when(valid, c)

    return p.select(
        "app_id",
        "line_no",
        "valid",
        ok(F.col("e.Event")).alias("event"),
        ok(F.col("e.`App Name`")).alias("app_name"),
        ok(F.col("e.Timestamp")).alias("event_ms"),
        ok(F.col("e.`Stage ID`")).alias("stage_id"),
        ok(F.col("e.`Stage Attempt ID`")).alias("stage_attempt_id"),
        ok(F.col("e.`Task Info`.`Task ID`")).alias("task_id"),
        ok(F.col("e.`Task Info`.`Executor ID`")).alias("executor_id"),
        ok(F.col("e.`Task Info`.`Launch Time`")).alias("launch_ms"),
        ok(F.col("e.`Task Info`.`Finish Time`")).alias("finish_ms"),
        ok(F.col("e.`Task Info`.Failed")).alias("failed"),
        ok(F.col("e.`Task End Reason`.Reason")).alias("reason"),
        ok(F.col("e.`Task Metrics`").isNotNull()).alias("has_metrics"),
        ok(F.col("e.`Task Metrics`.`Executor Run Time`")).alias("run_ms"),
        ok(F.col("e.`Task Metrics`.`Memory Bytes Spilled`")).alias("memory_spill"),
        ok(F.col("e.`Task Metrics`.`Disk Bytes Spilled`")).alias("disk_spill"),
        ok(F.col("e.`Task Metrics`.`Shuffle Read Metrics`.`Total Records Read`")).alias("records_read"),
    )


def task_ends(events: DataFrame) -> DataFrame:
    return events.where(F.col("valid") & (F.col("event") == TASK_END))


def stage_skew(events: DataFrame, factor: float = 5.0) -> DataFrame:
    """Per stage attempt: tasks, failures, median and max run time, shuffle rows, spill, long tail."""
    t = task_ends(events)
    m = F.col("has_metrics")
    g = t.groupBy("app_id", "stage_id", "stage_attempt_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("failed")).alias("failed_tasks"),
        F.count_if(m).alias("_measured"),
        F.median(F.when(m, F.col("run_ms"))).alias("median_run_ms"),
        F.max(F.when(m, F.col("run_ms"))).alias("max_run_ms"),
        F.sum(F.when(m, F.col("records_read"))).alias("shuffle_records"),
        F.sum(F.when(m, F.col("memory_spill"))).alias("memory_spill"),
        F.sum(F.when(m, F.col("disk_spill"))).alias("disk_spill"),
    )
    tail = (F.col("_measured") >= 2) & F.coalesce(F.col("max_run_ms") >= F.lit(factor) * F.col("median_run_ms"), F.lit(False))
    return g.select(
        "app_id", "stage_id", "stage_attempt_id", "tasks", "failed_tasks",
        F.col("median_run_ms").cast("double"), "max_run_ms", "shuffle_records", "memory_spill", "disk_spill",
        tail.alias("long_tail"),
    )


def stage_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per stage attempt of every logged job run: task time spread, shuffle rows, spill, long tail.

    Lines that aren't valid JSON are counted per log in ``audit.invalid_log_lines``.
    """
    log = raw.event_log(spark, folder)
    storage.materialize(invalid_lines(log), "audit.invalid_log_lines", storage.lakehouse_root(spark))
    return stage_skew(parse_events(log))


def invalid_lines(log: DataFrame) -> DataFrame:
    """Per log, its lines and how many of them aren't valid JSON."""
    return log.groupBy("app_id").agg(F.count(F.lit(1)).alias("lines"), F.count_if(~is_json(F.col("line"))).alias("invalid_lines"))


def stage_attempt_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Stages that ran more than one attempt, with failed tasks and the failure reasons seen."""
    t = task_ends(parse_events(raw.event_log(spark, folder)))
    reasons = F.array_sort(F.collect_set(F.when(F.col("failed"), F.col("reason"))))
    g = t.groupBy("app_id", "stage_id").agg(
        F.countDistinct("stage_attempt_id").alias("attempts"),
        F.count_if(F.col("failed")).alias("failed_tasks"),
        reasons.alias("_reasons"),
    )
    return g.where(F.col("attempts") > 1).select(
        "app_id", "stage_id", "attempts", "failed_tasks",
        F.when(F.size("_reasons") > 0, F.array_join("_reasons", ",")).alias("reasons"),
    )


def app_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per job run: model name, lines, invalid lines, completeness, tasks, failures, run time, spill, stages."""
    e = parse_events(raw.event_log(spark, folder))
    is_task = F.col("valid") & (F.col("event") == TASK_END)
    zero = F.lit(0).cast("long")
    return e.groupBy("app_id").agg(
        F.max(F.when(F.col("event") == "SparkListenerApplicationStart", F.col("app_name"))).alias("app_name"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("valid")).alias("invalid_lines"),
        F.coalesce(F.max(F.col("event") == "SparkListenerApplicationEnd"), F.lit(False)).alias("complete"),
        F.count_if(is_task).alias("tasks"),
        F.count_if(is_task & F.col("failed")).alias("failed_tasks"),
        F.coalesce(F.sum(F.when(is_task, F.col("run_ms"))), zero).alias("total_run_ms"),
        (
            F.coalesce(F.sum(F.when(is_task, F.col("memory_spill"))), zero)
            + F.coalesce(F.sum(F.when(is_task, F.col("disk_spill"))), zero)
        ).alias("spill_bytes"),
        F.countDistinct(F.when(is_task, F.col("stage_id"))).alias("stages"),
    )


def slowest_tasks(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` longest-running measured tasks of each run, with their share of the run's task time.

    The per-run top-n is a window limited to n rows (Spark keeps n rows per run
    before the shuffle); the run totals come from a separate keyed aggregate, so a
    run with millions of tasks never sits in one task.
    """
    t = task_ends(parse_events(raw.event_log(spark, folder))).where(F.col("has_metrics"))
    w = Window.partitionBy("app_id").orderBy(F.col("run_ms").desc_nulls_last(), F.col("task_id").asc_nulls_last())
    top = t.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    totals = t.groupBy("app_id").agg(F.sum("run_ms").alias("_total"))
    j = top.join(totals, "app_id", "left")
    share = F.when(F.col("_total") > 0, F.col("run_ms") / F.col("_total"))
    return j.select(
        "app_id", F.col("rank").cast("int"), "task_id", "stage_id", "stage_attempt_id", "run_ms", "records_read",
        share.alias("run_share"),
    )


def executor_busy_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per job run and executor: tasks, busy time and the share of the run's task span it was busy.

    Busy time sums Finish Time minus Launch Time of the executor's ended tasks;
    the run's span runs from its first task launch to its last task finish. An
    executor far below the others sat idle while a long task held the stage.
    """
    t = task_ends(parse_events(raw.event_log(spark, folder))).where(
        F.col("launch_ms").isNotNull() & F.col("finish_ms").isNotNull()
    )
    per_exec = t.groupBy("app_id", "executor_id").agg(
        F.count(F.lit(1)).alias("tasks"), F.sum(F.col("finish_ms") - F.col("launch_ms")).alias("busy_ms")
    )
    span = t.groupBy("app_id").agg((F.max("finish_ms") - F.min("launch_ms")).alias("_span"))
    j = per_exec.join(span, "app_id")
    share = F.when(F.col("_span") > 0, F.col("busy_ms") / F.col("_span"))
    return j.select("app_id", "executor_id", "tasks", "busy_ms", F.col("_span").alias("span_ms"), share.alias("busy_share"))


def finished_runs(events: DataFrame) -> DataFrame:
    """(app_id, app_name, started_ms, duration_ms, records) of every run whose start and end were logged."""
    started = (F.col("event") == "SparkListenerApplicationStart") & F.col("app_name").isNotNull() & F.col("event_ms").isNotNull()
    ended = (F.col("event") == "SparkListenerApplicationEnd") & F.col("event_ms").isNotNull()
    runs = events.groupBy("app_id").agg(
        F.min_by(F.struct("app_name", "event_ms"), F.when(started, F.col("line_no"))).alias("start"),
        F.min_by("event_ms", F.when(ended, F.col("line_no"))).alias("end_ms"),
        F.coalesce(F.sum(F.when(F.col("event") == TASK_END, F.col("records_read"))), F.lit(0)).cast("long").alias("records"),
    )
    return runs.where("start IS NOT NULL AND end_ms IS NOT NULL").select(
        "app_id", "start.app_name", F.col("start.event_ms").alias("started_ms"), (F.col("end_ms") - F.col("start.event_ms")).alias("duration_ms"), "records"
    )


def middle(ordered: list[int]) -> float | None:
    """The median of sorted numbers."""
    half = len(ordered) // 2
    return None if not ordered else (ordered[half] + ordered[-half - 1]) / 2


def with_usual(runs: pd.DataFrame) -> pd.DataFrame:
    """One model's runs with the number and medians of those that started strictly earlier."""
    runs = runs.sort_values("started_ms", kind="stable")
    durations, records, usual = [], [], []
    for _, together in runs.groupby("started_ms", sort=False):
        usual += [(len(durations), middle(durations), middle(records))] * len(together)
        for duration, read in zip(together["duration_ms"], together["records"]):
            insort(durations, duration)
            insort(records, read)
    return runs.assign(**{name: list(values) for name, values in zip(("earlier_runs", "usual_ms", "usual_records"), zip(*usual))})


def model_run_regressions(spark: SparkSession, folder: str, factor: float = 1.5) -> DataFrame:
    """Each finished job run next to the earlier runs of its model, and whether it took much longer than usual.

    A run is one small row by then, so a model's whole past fits one task; its medians grow by insertion.
    """
    runs = finished_runs(parse_events(raw.event_log(spark, folder)))
    kinds = "app_id string, app_name string, started_ms long, duration_ms long, records long, earlier_runs long, usual_ms double, usual_records double"
    compared = runs.groupBy("app_name").applyInPandas(with_usual, kinds)
    return compared.select(
        "app_id", "app_name", F.timestamp_millis("started_ms").alias("started_at"), "duration_ms", "records", "earlier_runs", "usual_ms", "usual_records",
        (F.col("duration_ms") >= factor * F.col("usual_ms")).alias("slower"),
    )
