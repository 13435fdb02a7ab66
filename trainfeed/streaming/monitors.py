"""Streaming metrics for training runs and learning-rate searches, upserted into keyed tables.

Each job stores its table and checkpoint under one directory and resumes from there on restart.
Without a ``trigger_interval``, it processes all available data and stops.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trainfeed.functions.scalars import utc_date
from trainfeed.operators.run_metrics import BATCH_KEY, is_complete, null_if_diverged
from trainfeed.operators.tuning import best_successful, is_successful
from trainfeed.sources import folders
from trainfeed.sources.upserts import KeyedTable
from trainfeed.streaming.plumbing import deduplicate_by_key, start_update_query

_EPOCH_SCHEMA = """
    run_id bigint, epoch int, phase string, n_batches bigint, n_rows bigint,
    loss double, accuracy double, last_logged_at timestamp
"""
_SEARCH_SCHEMA = """
    search_id bigint, report_day date, n_trials bigint, n_ok bigint,
    best_trial_id bigint, best_lr double, best_loss double
"""


@dataclass(frozen=True)
class EpochMonitor:
    """Track loss and accuracy per run, epoch and phase, aggregated across workers."""

    spark: SparkSession
    folder: str

    def start(
        self, log_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start aggregating the workers' batch log into epoch metrics."""
        n_rows = F.sum("batch_rows")
        loss = F.sum(F.col("mean_loss") * F.col("batch_rows")) / n_rows
        metrics_df = (
            deduplicate_by_key(log_df.filter(is_complete()), BATCH_KEY)
            .groupBy(*self._table.key)
            .agg(
                F.count("*").alias("n_batches"),
                n_rows.alias("n_rows"),
                null_if_diverged(loss).alias("loss"),
                (F.sum("n_correct") / n_rows).alias("accuracy"),
                F.max("logged_at").alias("last_logged_at"),
            )
        )
        return start_update_query(
            metrics_df,
            self._table.upsert,
            f"{self.folder}/checkpoint",
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the current metrics, including incomplete epochs."""
        return self._table.read(_EPOCH_SCHEMA)

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/epochs", ["run_id", "epoch", "phase"]
        )


@dataclass(frozen=True)
class SearchMonitor:
    """Track each search's best trial to date, for every UTC day on which it has a report."""

    spark: SparkSession
    folder: str

    def start(
        self, reports_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start aggregating trial reports by day. The sink computes the cumulative metrics."""
        daily_df = (
            deduplicate_by_key(reports_df, ["trial_id"])
            .groupBy("search_id", utc_date("reported_at").alias("report_day"))
            .agg(
                F.count("*").alias("day_trials"),
                F.count_if(is_successful()).alias("day_ok"),
                best_successful().alias("day_best"),
            )
        )
        return start_update_query(
            daily_df, self._accumulate, f"{self.folder}/checkpoint", trigger_interval
        )

    def read(self) -> DataFrame:
        """Return each search's cumulative trial counts and best trial as of each day."""
        daily_df = self._table(self.spark).read(_SEARCH_SCHEMA)
        return daily_df.drop("day_trials", "day_ok", "day_best")

    def _table(self, spark: SparkSession) -> KeyedTable:
        return KeyedTable(spark, f"{self.folder}/searches", ["search_id", "report_day"])

    def _accumulate(self, batch_df: DataFrame) -> None:
        """Recompute cumulative metrics for updated searches, so late reports correct later days."""
        table = self._table(batch_df.sparkSession)
        if not table.exists():
            table.upsert(_with_cumulative_metrics(batch_df))
            return
        with folders.temporary_dir(batch_df.sparkSession, "changed-days") as temp_dir:
            updates_df = folders.write_and_read_back(batch_df, temp_dir)
            unchanged_df = (
                table.read()
                .select(*updates_df.columns)
                .join(
                    updates_df.select("search_id").distinct(), "search_id", "left_semi"
                )
                .join(updates_df.select(*table.key), list(table.key), "left_anti")
            )
            table.upsert(_with_cumulative_metrics(updates_df.unionByName(unchanged_df)))


def _with_cumulative_metrics(daily_df: DataFrame) -> DataFrame:
    """Add cumulative metrics. Window partitions have one row per day, regardless of trial count."""
    window = Window.partitionBy("search_id").orderBy("report_day")
    cumulative_cols = {
        "n_trials": F.sum("day_trials").over(window),
        "n_ok": F.sum("day_ok").over(window),
        "best": F.min("day_best").over(window),
    }
    best_trial_cols = {
        f"best_{name}": F.col("best")[name] for name in ("trial_id", "lr", "loss")
    }
    return (
        daily_df.withColumns(cumulative_cols).withColumns(best_trial_cols).drop("best")
    )
