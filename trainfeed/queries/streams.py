"""Streaming queries, each of which runs until it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.operators.labels import LabelDictionary
from trainfeed.plans.recipes import CHANNEL_LAST
from trainfeed.queries import inputs
from trainfeed.queries.inputs import SPLIT_SQL
from trainfeed.sources import folders, schemas
from trainfeed.streaming.monitors import EpochMonitor, SearchMonitor
from trainfeed.streaming.plumbing import read_stream
from trainfeed.streaming.uploads import UploadCache, UploadPredictions, UploadTensors

STREAM_CACHE_UPLOADS_SQL = f"""
    SELECT DISTINCT upload_id, photo_id, label, octet_length(content) AS n_bytes,
           {SPLIT_SQL} AS split
    FROM photo_uploads WHERE label IS NOT NULL AND content IS NOT NULL
"""


def stream_cache_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append deduplicated uploads to the training or validation cache and list its contents.

    All versions of a photo go to the same split to prevent train/validation leakage.
    """
    cache = UploadCache(spark, _new_job_dir(spark, "upload-cache"))
    cache.start(_read_upload_stream(spark, sf_dir)).awaitTermination()
    n_bytes = F.length("content").cast("long").alias("n_bytes")
    return cache.read().select("upload_id", "photo_id", "label", n_bytes, "split")


def stream_preprocess_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert deduplicated uploads to channel-last tensors.

    Each upload's status is ok, bad_content, no_label or unknown_label. Accepted uploads also get a
    tensor profile and a label index from the photo table's label dictionary.
    """
    job = UploadTensors(spark, _new_job_dir(spark, "upload-tensors"), CHANNEL_LAST)
    label_dictionary = LabelDictionary.build(inputs.photos(spark, sf_dir))
    job.start(_read_upload_stream(spark, sf_dir), label_dictionary).awaitTermination()
    return job.report()


def stream_classify_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify deduplicated uploads with the saved model and aggregate the results by UTC day.

    A day-over-day decline in accuracy or confidence indicates that the model needs retraining.
    """
    job = UploadPredictions(spark, _new_job_dir(spark, "upload-predictions"))
    model = inputs.load_saved_classifier(spark, sf_dir)
    job.start_classifying(_read_upload_stream(spark, sf_dir), model).awaitTermination()
    job.start_totalling().awaitTermination()
    return job.daily_totals()


STREAM_EPOCH_METRICS_SQL = """
    SELECT run_id, epoch, phase, count(*) AS n_batches, sum(batch_rows)::bigint AS n_rows,
           CASE WHEN bool_and(isfinite(mean_loss))
                THEN sum(mean_loss * batch_rows) / sum(batch_rows) END AS loss,
           sum(n_correct) / sum(batch_rows) AS accuracy, max(logged_at) AS last_logged_at
    FROM (SELECT DISTINCT * FROM step_log)
    WHERE mean_loss IS NOT NULL AND n_correct IS NOT NULL
    GROUP BY ALL
"""


def stream_epoch_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the step log and aggregate loss and accuracy by run, epoch and phase.

    In-progress epochs are included so that a diverging run can be detected and stopped early.
    """
    monitor = EpochMonitor(spark, _new_job_dir(spark, "epoch-monitor"))
    monitor.start(_read_table_stream(spark, sf_dir, "step_log")).awaitTermination()
    return monitor.read()


STREAM_BEST_TRIAL_SQL = """
    WITH reports AS (
        SELECT DISTINCT search_id, trial_id,
               make_timestamp(epoch_us(reported_at))::date AS report_day,
               CASE WHEN status = 'ok' AND isfinite(loss)
                    THEN {'loss': loss, 'trial_id': trial_id, 'lr': lr} END AS success
        FROM trials
    ), running AS (
        SELECT DISTINCT search_id, report_day, count(*) OVER so_far AS n_trials,
               count(success) OVER so_far AS n_ok, min(success) OVER so_far AS best
        FROM reports WINDOW so_far AS (PARTITION BY search_id ORDER BY report_day)
    )
    SELECT * EXCLUDE (best), best.trial_id AS best_trial_id, best.lr AS best_lr,
           best.loss AS best_loss
    FROM running
"""


def stream_best_trial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the trial reports and return the running best trial per search and day.

    A late-arriving report also updates the results for subsequent days.
    """
    monitor = SearchMonitor(spark, _new_job_dir(spark, "search-monitor"))
    monitor.start(_read_table_stream(spark, sf_dir, "trials")).awaitTermination()
    return monitor.read()


def _read_upload_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _read_table_stream(spark, sf_dir, "photo_uploads")


def _read_table_stream(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return read_stream(
        spark,
        inputs.table_path(sf_dir, table_name),
        schemas.SCHEMAS_BY_TABLE[table_name],
    )


def _new_job_dir(spark: SparkSession, job_name: str) -> str:
    return folders.new_dir_path(spark, job_name, folders.cache_root(spark))
