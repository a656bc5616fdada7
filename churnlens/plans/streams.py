"""Streaming queries, run end to end over a replay of the stored logs.

Each function replays the stored table as a stream in its stored order
(arrival-time slices, one micro-batch each), runs the streaming job
until the replay is drained, and returns what its sink holds.  Checkpoints
and sinks live under the session's shared checkpoint folder.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.operators.monitoring import baseline_profile, baseline_stats, drift_from_baseline
from churnlens.operators.requests import REQUEST_COLUMNS
from churnlens.operators.responses import in_sample
from churnlens.operators.scoring import LinearModel
from churnlens.plans.monitoring import _thresholds, backfill_drift, judge_days
from churnlens.plans.serving import load_version
from churnlens.session import scratch_path, settings
from churnlens.sources.model_store import load_model
from churnlens.sources.tables import read_table
from churnlens.spec import CHURN
from churnlens.streaming import jobs
from churnlens.streaming.replay import ROWS_PER_FILE, read_slices, slice_files, stage_slices
from churnlens.streaming.sinks import read_sink

DEFAULT_VERSION = "2026-03-01"
REQUEST_SCHEMA = ("request_id string, client_id string, received_at timestamp, ingested_at timestamp, content_type string, "
                  "body string")


def _replay(spark: SparkSession, base_dir: str, table: str, order_col: str, run: str) -> tuple[DataFrame, int]:
    """The stored table as a stream, and how many files each of its micro-batches has."""
    df = read_table(spark, base_dir, table)
    folder = stage_slices(df, order_col, os.path.join(run, f"replay_{table}"))
    files = slice_files(spark, os.path.join(folder, "slice=00000"), df.schema)
    return read_slices(spark, folder, df.schema, files), files


def _state_settings(spark: SparkSession, files: int) -> dict[str, str]:
    """Session settings for a stream whose batches have ``files`` files of at most ROWS_PER_FILE rows or so.

    Every batch opens and commits the state of every partition, however few rows it
    has.  So there are as many partitions as a batch has files, but one per core at least.
    """
    return {"spark.sql.shuffle.partitions": str(max(spark.sparkContext.defaultParallelism, files))}


# Jobs that only remember request ids write nothing in a batch without rows: it would just clear old ids.
NO_EMPTY_BATCH = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def _drain(spark: SparkSession, files: int, start: Callable[[], StreamingQuery], conf: dict[str, str] | None = None) -> None:
    """Start a job, with the session settings ``conf``, and run it until its replay is used up."""
    with settings(spark, {**_state_settings(spark, files), **(conf or {})}):
        query = start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def score_request_stream(spark: SparkSession, base_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Every request answered exactly once by a stream job that survives restarts."""
    run = scratch_path(spark, "score_request_stream")
    model = load_version(spark, base_dir, model_version)
    stream, files = _replay(spark, base_dir, "scoring_requests", "ingested_at", run)
    sink = os.path.join(run, "responses")
    _drain(spark, files, lambda: jobs.score_requests_job(stream, model, CHURN, sink, os.path.join(run, "checkpoint")))
    return read_sink(spark, sink, "request_id string").select(
        "request_id", "http_status", "error_code", "predictions", "response_body")


def answer_new_requests(spark: SparkSession, landing: str, model_version: str, weights: DataFrame, responses: str,
                        checkpoint: str) -> DataFrame:
    """Answer the requests that came into ``landing`` since the last run with this checkpoint, then stop.

    Responses are appended to the table ``responses``, which outlives the runs.
    Returns one row: answered, accepted and rejected requests of this run.
    """
    model = load_model(weights, model_version, CHURN)
    stream = spark.readStream.schema(REQUEST_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
    query = jobs.score_requests_job(stream, model, CHURN, responses, checkpoint, until_caught_up=True)
    query.awaitTermination()
    batches = sorted({p["batchId"] for p in query.recentProgress})
    own = read_sink(spark, responses, "http_status int, batch_id long").filter(F.col("batch_id").isin(batches))
    return own.agg(F.count("*").alias("answered"), F.count_if(F.col("http_status") == 200).alias("accepted"),
                   F.count_if(F.col("http_status") != 200).alias("rejected"))


def daily_scoring_runs(spark: SparkSession, base_dir: str, model_version: str = DEFAULT_VERSION, responses: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Answer the log as a daily job does: each day's arrivals in a run of their own, and report every run.

    All runs share ``checkpoint`` and the table ``responses`` (default: in the
    checkpoint folder), so a request whose copies arrive on several days is answered once.
    """
    run = scratch_path(spark, "daily_scoring_runs")
    responses, checkpoint = responses or os.path.join(run, "responses"), checkpoint or os.path.join(run, "checkpoint")
    log = read_table(spark, base_dir, "scoring_requests").select(*REQUEST_COLUMNS)
    weights = read_table(spark, base_dir, "model_weights")
    arrived = F.to_date("ingested_at")
    days = log.groupBy(arrived.alias("run_day")).agg(F.count("*").alias("rows")).orderBy("run_day").collect()  # a row per day
    staged = os.path.join(run, "by_day")
    (log.withColumn("run_day", arrived).repartition("run_day", F.pmod(F.xxhash64("request_id"), F.lit(16)))
     .write.partitionBy("run_day").parquet(staged))
    conf = {**_state_settings(spark, math.ceil(max((rows for _, rows in days), default=0) / ROWS_PER_FILE)), **NO_EMPTY_BATCH}
    reports = []
    for day, rows in days:
        (spark.read.schema(log.schema).parquet(f"{staged}/run_day={day}")
         .write.parquet(os.path.join(run, "landing", f"arrived-{day}")))
        with settings(spark, conf):
            report = answer_new_requests(spark, os.path.join(run, "landing"), model_version, weights, responses, checkpoint).first()
        reports.append((day, rows, *report))
    return spark.createDataFrame(reports, "run_day date, rows long, answered long, accepted long, rejected long")


def stream_request_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected requests with their error code and raw body, each once."""
    run = scratch_path(spark, "stream_request_quarantine")
    stream, files = _replay(spark, base_dir, "scoring_requests", "ingested_at", run)
    sink = os.path.join(run, "quarantine")
    _drain(spark, files, lambda: jobs.quarantine_job(stream, CHURN, sink, os.path.join(run, "checkpoint")))
    return read_sink(spark, sink, "request_id string, client_id string, received_at timestamp, http_status int, "
                                  "error_code string, body string").select(
        "request_id", "client_id", "received_at", "http_status", "error_code", "body")


def write_prediction_log(spark: SparkSession, base_dir: str, model: LinearModel) -> str:
    """Replay the request log into a new prediction log and return its folder."""
    run = scratch_path(spark, "stream_prediction_log")
    stream, files = _replay(spark, base_dir, "scoring_requests", "ingested_at", run)
    sink = os.path.join(run, "prediction_log")
    _drain(spark, files, lambda: jobs.prediction_log_job(stream, model, CHURN, sink, os.path.join(run, "checkpoint")),
           NO_EMPTY_BATCH)
    return sink


def stream_prediction_log(spark: SparkSession, base_dir: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """The append-only prediction log, partitioned by day, each request once."""
    sink = write_prediction_log(spark, base_dir, load_version(spark, base_dir, model_version))
    return read_sink(spark, sink, "request_id string").select(
        "request_id", "position", "client_id", "received_at", "subscriber_id", "prediction", "probability_churn",
        *CHURN.names)


def stream_dedupe_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's first arriving row, written once even if copies arrive days apart."""
    run = scratch_path(spark, "stream_dedupe_requests")
    stream, files = _replay(spark, base_dir, "scoring_requests", "ingested_at", run)
    sink = os.path.join(run, "deduped")
    _drain(spark, files, lambda: jobs.dedupe_job(stream, sink, os.path.join(run, "checkpoint")))
    return read_sink(spark, sink, stream.schema).select(*stream.columns)


def stream_service_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service levels per closed 5-minute window of the response stream."""
    run = scratch_path(spark, "stream_service_levels")
    stream, files = _replay(spark, base_dir, "scoring_responses", "logged_at", run)
    sink = os.path.join(run, "levels")
    _drain(spark, files, lambda: jobs.service_levels_job(stream, sink, os.path.join(run, "checkpoint")))
    return read_sink(spark, sink, "window_start timestamp, responses bigint, http_failure_rate double, "
                                  "successes bigint, p95_latency_ms double, passed boolean")


def stream_error_rate_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts for closed 15-minute windows whose HTTP failure rate reaches 1%."""
    run = scratch_path(spark, "stream_error_rate_alerts")
    stream, files = _replay(spark, base_dir, "scoring_responses", "logged_at", run)
    sink = os.path.join(run, "alerts")
    _drain(spark, files, lambda: jobs.error_rate_alerts_job(stream, sink, os.path.join(run, "checkpoint")))
    return read_sink(spark, sink, "window_start timestamp, responses bigint, failures bigint, failure_rate double")


def stream_daily_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily served histograms emitted once per closed day."""
    run = scratch_path(spark, "stream_daily_histograms")
    stats = baseline_stats(read_table(spark, base_dir, "subscriber_features"), CHURN)
    stream, files = _replay(spark, base_dir, "scoring_requests", "ingested_at", run)
    _drain(spark, files, lambda: jobs.daily_histograms_job(stream, CHURN, stats, run, os.path.join(run, "checkpoint")),
           NO_EMPTY_BATCH)
    return read_sink(spark, os.path.join(run, "days"), "day date, feature string, bin int, rows bigint").select(
        "day", "feature", "bin", "rows")


def model_drift_backfill(spark: SparkSession, base_dir: str, first_day: str | None = None, last_day: str | None = None,
                         model_version: str = DEFAULT_VERSION, log: str | None = None, table: str | None = None) -> DataFrame:
    """Recompute drift and attribution drift for a range of days of the prediction log, to fill a gap in monitoring.

    ``log`` is the folder of a prediction log (default: one written now from the stored
    requests), ``table`` the monitoring table whose days are replaced.
    """
    run = scratch_path(spark, "model_drift_backfill")
    model = load_version(spark, base_dir, model_version)
    log = log or write_prediction_log(spark, base_dir, model)
    return backfill_drift(spark.read.parquet(log), read_table(spark, base_dir, "subscriber_features"), model,
                          table or os.path.join(run, "drift"), first_day, last_day)


def late_rows_side_output(spark: SparkSession, run: str) -> DataFrame:
    """Per day, the requests that a histogram or drift stream in folder ``run`` left out as late."""
    return (read_sink(spark, os.path.join(run, "late_rows"), "day date, late_rows bigint")
            .groupBy("day").agg(F.sum("late_rows").alias("late_rows")))


def drift_monitor_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming daily drift of sampled requests, each closed day judged once."""
    run = scratch_path(spark, "drift_monitor_stream")
    feats = read_table(spark, base_dir, "subscriber_features")
    stats = baseline_stats(feats, CHURN)
    profile = baseline_profile(feats, stats).checkpoint()  # a few rows per feature, read by every batch
    thresholds = _thresholds(spark, base_dir).checkpoint()
    stream, files = _replay(spark, base_dir, "scoring_requests", "ingested_at", run)

    def judge(days: DataFrame) -> DataFrame:
        return judge_days(drift_from_baseline(days, profile, ["day"], stats), thresholds)

    _drain(spark, files, lambda: jobs.daily_histograms_job(stream, CHURN, stats, run, os.path.join(run, "checkpoint"),
                                     only=in_sample(F.col("request_id")), finish=judge),
           NO_EMPTY_BATCH)
    return read_sink(spark, os.path.join(run, "days"), "day date, feature string, rows bigint, metric string, drift double, "
                                                       "threshold double, alert boolean").select(
        "day", "feature", "rows", "metric", "drift", "threshold", "alert")


def stream_request_response_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests paired with their first response within ten minutes, on two streams."""
    run = scratch_path(spark, "stream_request_response_join")
    req, req_files = _replay(spark, base_dir, "scoring_requests", "ingested_at", run)
    resp, resp_files = _replay(spark, base_dir, "scoring_responses", "logged_at", run)
    sink = os.path.join(run, "pairs")
    _drain(spark, req_files + resp_files, lambda: jobs.request_response_join_job(req, resp, sink, os.path.join(run, "checkpoint")))
    return jobs.first_responses(read_sink(
        spark, sink, "request_id string, client_id string, received_at timestamp, ingested_at timestamp, "
                     "responded_at timestamp, http_status int, latency_ms double"))


def stream_late_rows(spark: SparkSession, base_dir: str, delay_s: int = 3600) -> DataFrame:
    """Per UTC day: rows, and rows a 1-hour watermark would reject on arrival.

    A row is late when its received_at is more than ``delay_s`` behind the
    largest received_at of the rows stored strictly before it.  The running
    maximum in storage order is computed by range partitioning on
    ingested_at: per-partition maxima, a prefix maximum over partitions,
    and an in-partition running maximum, so no task holds the whole log.
    """
    from churnlens.session import checkpoint_root

    checkpoint_root(spark)
    log = read_table(spark, base_dir, "scoring_requests").select("received_at", "ingested_at")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    t = F.unix_micros("ingested_at")
    ranged = (log.repartitionByRange(n, "ingested_at").withColumn("_pid", F.spark_partition_id())
              .withColumn("_t", t).withColumn("_r", F.unix_micros("received_at"))).checkpoint(eager=True)
    per_part = ranged.groupBy("_pid").agg(F.max("_r").alias("_pmax"), F.min("_t").alias("_tmin"))
    prior = per_part.select("_pid", F.max("_pmax").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    w_in = Window.partitionBy("_pid").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    marked = (ranged.join(prior, "_pid")
              .withColumn("_w", F.greatest(F.col("_before"), F.max("_r").over(w_in)))
              .withColumn("_late", F.coalesce(F.col("_r") < F.col("_w") - F.lit(delay_s * 1_000_000), F.lit(False))))
    return (marked.groupBy(F.to_date("received_at").alias("day"))
            .agg(F.count("*").alias("rows"), F.count_if("_late").alias("late_rows")))
