"""Streaming jobs for scoring requests.

Each request is counted once, in its event-time hour or day, no matter how late it or a duplicate
arrives. A watermark would break that guarantee, so none is set: the state retains every request id,
plus one row per hour, day or subject.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridemill.functions.numeric import clipped, number, percent, quoted
from stridemill.layout import CLUSTER_ID
from stridemill.operators.features import Bounds
from stridemill.operators.scoring import ServingModel
from stridemill.operators.summaries import summarize_columns
from stridemill.plans.serving import predictions
from stridemill.sources.requests import (
    REQUEST_ID,
    accepted,
    rejected,
    validate,
    validate_once,
)
from stridemill.streaming.job import StreamJob
from stridemill.streaming.sinks import AppendTable, KeyedTable


def _with_event_time(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Derive ``event_time`` from the device timestamp, falling back to the arrival time."""
    return requests.select(
        REQUEST_ID,
        "body",
        F.coalesce("sent_at", "received_at").alias("event_time"),
        *extra_cols,
    )


def predict(requests: DataFrame, model: ServingModel, output_dir: str) -> StreamJob:
    """Append results for valid requests to ``predictions`` and rejection reasons for the rest to ``rejected``."""
    validated = validate_once(requests.select(REQUEST_ID, "body"))
    predictions_table = AppendTable(
        "predictions", lambda batch: predictions(batch, model)
    )
    return StreamJob(
        validated, output_dir, [predictions_table, AppendTable("rejected", rejected)]
    )


def hourly_alerts(
    requests: DataFrame, model: ServingModel, output_dir: str
) -> StreamJob:
    """Upsert prediction, anomaly and alert counts and the maximum score per hour and cluster into ``hours``."""
    # Build the timestamp from its fields because date_trunc would apply the session time zone.
    hour_expr = "make_timestamp_ntz(year(event_time), month(event_time), day(event_time), hour(event_time), 0, 0)"
    hourly_stats = (
        predictions(validate_once(_with_event_time(requests)), model, "event_time")
        .groupBy(F.expr(hour_expr).alias("hour_start"), CLUSTER_ID)
        .agg(
            F.count("*").alias("n"),
            F.count_if("is_anomaly").alias("anomalies"),
            F.count_if("alert").alias("alerts"),
            F.max("anomaly_score").alias("max_score"),
        )
    )
    return StreamJob(
        hourly_stats,
        output_dir,
        [KeyedTable("hours", ["hour_start", CLUSTER_ID])],
        "update",
    )


def fence_drift(requests: DataFrame, fences: Bounds, output_dir: str) -> StreamJob:
    """Upsert counts of incoming values outside the fences, per day and channel, into ``days``."""

    def build_agg_exprs(channel: str) -> dict[str, str]:
        lo, hi = fences[channel]
        return {
            "n": "count(1)",
            "n_below": f"count_if({quoted(channel)} < {number(lo)})",
            "n_above": f"count_if({quoted(channel)} > {number(hi)})",
            "clipped_mean": f"avg({clipped(channel, lo, hi)})",
        }

    readings = accepted(validate_once(_with_event_time(requests)))
    dated_readings = readings.withColumn("sent_day", F.col("event_time").cast("date"))
    daily_stats = (
        summarize_columns(
            dated_readings, list(fences), "channel", build_agg_exprs, ["sent_day"]
        )
        .withColumn("outliers", F.col("n_below") + F.col("n_above"))
        .withColumn("outlier_pct", F.expr(percent("outliers", "n")))
        .select(
            "sent_day",
            "channel",
            "n",
            "n_below",
            "n_above",
            "outlier_pct",
            "clipped_mean",
        )
    )
    return StreamJob(
        daily_stats, output_dir, [KeyedTable("days", ["sent_day", "channel"])], "update"
    )


def subject_status(
    requests: DataFrame, model: ServingModel, output_dir: str
) -> StreamJob:
    """Upsert each subject's latest valid request (by event time, then id) and its prediction into ``subjects``.

    The max aggregate is insensitive to arrival order and duplicates, so no deduplication state is needed.
    """
    subject_requests = _with_event_time(
        requests.where("subject IS NOT NULL"), "subject"
    )
    prediction_cols = (CLUSTER_ID, "anomaly_score", "is_anomaly")
    latest = (
        predictions(validate(subject_requests), model, "subject", "event_time")
        .groupBy("subject")
        .agg(
            F.max(F.struct("event_time", REQUEST_ID, *prediction_cols)).alias("latest")
        )
        .select(
            "subject",
            *(
                f"latest.{name}"
                for name in (REQUEST_ID, "event_time", *prediction_cols)
            ),
        )
    )
    return StreamJob(
        latest, output_dir, [KeyedTable("subjects", ["subject"])], "update"
    )
