"""Sample, evaluate and propose learning rates for any number of searches at once.

Trials are rows of ``search_id``, ``trial_id``, ``lr``, ``loss`` and ``status``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from trainfeed.functions.draws import DEFAULT_SEED, uniform
from trainfeed.functions.vectors import is_finite
from trainfeed.operators.lookup import Lookup
from trainfeed.operators.positions import number_by_columns
from trainfeed.runtime import map_batches
from trainfeed.sources import folders

OK, FAILED = "ok", "failed"
GRID_RATES = tuple(math.exp(power) for power in range(-10, -3))
MAX_WINDOW_TRIALS = 1 << 16
# Candidates within this factor of the best ratio count as tied.
TIED_RATIO = 0.999999

_TRIAL_RESULT_TYPE = pa.struct(
    {"loss": pa.float64(), "status": pa.string(), "error": pa.string()}
)
_RANK_ORDER = ("loss", "trial_id")


@dataclass(frozen=True)
class RateSpace:
    """A log-uniform learning rate search space with natural-log bounds ``low`` and ``high``."""

    low: float = -10.0
    high: float = -4.0

    def __post_init__(self) -> None:
        if not self.low < self.high:
            raise ValueError(f"the space is empty: {self}")

    def rate(self, log_rate: Column) -> Column:
        """Return ``exp(log_rate)``, clamped to the search space to guard against rounding error."""
        min_rate = F.lit(math.exp(self.low))
        max_rate = F.lit(math.exp(self.high))
        return F.greatest(min_rate, F.least(F.exp(log_rate), max_rate))


@dataclass(frozen=True)
class ParzenEstimator:
    """A tree-structured Parzen estimator over log learning rates (Bergstra et al., 2011).

    The top ``good_share`` of a search's trials form the good set and the rest the bad set. Each
    density mixes one Gaussian kernel per trial (standard deviation ``bandwidth``) with the uniform
    prior as one more component. Evenly spaced candidates are scored by good-to-bad density ratio.
    """

    space: RateSpace = RateSpace()
    good_share: float = 0.25
    bandwidth: float = 0.5
    n_candidates: int = 61

    def candidates(self) -> list[float]:
        """Return the grid of candidate learning rates in ascending order."""
        low = self.space.low
        span = self.space.high - self.space.low
        n_intervals = self.n_candidates - 1
        return [
            math.exp(low + span * i / n_intervals) for i in range(self.n_candidates)
        ]


def is_successful() -> Column:
    """Return whether a trial finished with a finite loss."""
    return F.col("status").eqNullSafe(OK) & is_finite("loss")


def best_successful() -> Column:
    """Aggregate to the lowest-loss trial's ``loss``, ``trial_id`` and ``lr``; lowest ID on ties."""
    return F.min(F.when(is_successful(), F.struct("loss", "trial_id", "lr")))


def deduplicate_trials(reports_df: DataFrame) -> DataFrame:
    """Remove duplicate reports of the same trial."""
    return reports_df.select("search_id", "trial_id", "lr", "loss", "status").distinct()


def best_trials(trials_df: DataFrame) -> DataFrame:
    """Return each search's ``n_ok`` and best successful trial (nulls if there is none)."""
    return (
        trials_df.groupBy("search_id")
        .agg(F.count_if(is_successful()).alias("n_ok"), best_successful().alias("best"))
        .select("search_id", "n_ok", "best.trial_id", "best.lr", "best.loss")
    )


def sample_rates(
    searches_df: DataFrame,
    n_rates: int,
    space: RateSpace = RateSpace(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``n_rates`` rows per search with ``candidate`` and an independently sampled ``lr``."""
    if n_rates < 1:
        raise ValueError(f"cannot draw {n_rates} rates")
    random_value = uniform("lr", seed, "search_id", "candidate")
    return searches_df.withColumn(
        "candidate", F.explode(F.sequence(F.lit(0), F.lit(n_rates - 1)))
    ).withColumn("lr", space.rate(space.low + (space.high - space.low) * random_value))


def run_trials(
    candidates_df: DataFrame, objective: Callable[[float], float], parallelism: int
) -> DataFrame:
    """Add ``loss`` and ``status`` by running a user-defined objective on each row's ``lr``.

    Trials run eagerly in ``parallelism`` tasks. A trial that raises or returns a non-finite loss
    gets a null loss and an ``error`` without stopping the others. The objective can read its data
    through a ``CachedDataset`` handle.
    """

    def run_trial(rate: float) -> dict:
        try:
            loss = float(objective(rate))
        except Exception as error:
            return {"status": FAILED, "error": repr(error)}
        if not math.isfinite(loss):
            return {"status": FAILED, "error": f"the loss is {loss}"}
        return {"loss": loss, "status": OK}

    def run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outcomes = pa.array(
                map(run_trial, batch["lr"].to_pylist()), _TRIAL_RESULT_TYPE
            )
            yield batch.append_column("outcome", outcomes)

    schema = StructType([*candidates_df.schema]).add(
        "outcome", from_arrow_type(_TRIAL_RESULT_TYPE)
    )
    results_df = map_batches(
        candidates_df.repartition(parallelism), run_batches, schema
    )
    return folders.checkpoint_table(
        results_df.select(*candidates_df.columns, "outcome.*"), "trials"
    )


def candidate_ratios(
    ranked_df: DataFrame, parzen: ParzenEstimator = ParzenEstimator()
) -> DataFrame:
    """Return each candidate's ``next_lr`` and ``density_ratio`` for searches with 2+ successes.

    Expects successful trials with their ``position`` by loss and their search's ``group_size``.
    Kernels are summed map-side, so each search shuffles one row per candidate and task.
    """
    low = parzen.space.low
    span = parzen.space.high - parzen.space.low
    n_ok, n_good = F.col("n_ok"), F.col("n_good")
    log_rate = low + span * F.col("candidate") / (parzen.n_candidates - 1)
    distance = (log_rate - F.col("tried")) / parzen.bandwidth
    kernel = F.exp(-distance * distance / 2) / (
        parzen.bandwidth * math.sqrt(2 * math.pi)
    )

    def estimate_density(is_member: Column, n_trials: Column) -> Column:
        return (1 / span + F.sum(F.when(is_member, kernel).otherwise(0.0))) / (
            n_trials + 1
        )

    is_good = F.col("position") < n_good
    next_lr = parzen.space.rate(log_rate).alias("next_lr")
    return (
        ranked_df.where(F.col("group_size") >= 2)
        .select(
            "search_id",
            "position",
            F.col("group_size").alias("n_ok"),
            F.ceil(F.col("group_size") * parzen.good_share).alias("n_good"),
            F.log("lr").alias("tried"),
        )
        .withColumn(
            "candidate", F.explode(F.sequence(F.lit(0), F.lit(parzen.n_candidates - 1)))
        )
        .groupBy("search_id", "n_ok", "n_good", "candidate")
        .agg(
            (
                estimate_density(is_good, n_good)
                / estimate_density(~is_good, n_ok - n_good)
            ).alias("density_ratio")
        )
        .select("search_id", "n_ok", "n_good", next_lr, "density_ratio")
    )


def propose_rates(
    reports_df: DataFrame, parzen: ParzenEstimator = ParzenEstimator()
) -> DataFrame:
    """Return each search's best candidate, breaking near-ties by the lowest learning rate.

    A small search is ranked and scored within a single task. Searches with more than
    ``MAX_WINDOW_TRIALS`` successful reports are ranked with a distributed sort.
    """
    successful_df = reports_df.where(is_successful())
    counts_df = successful_df.groupBy("search_id").count()
    large_searches = Lookup.measure(
        counts_df.where(F.col("count") > MAX_WINDOW_TRIALS), "search_id"
    )
    if not large_searches.n_rows:
        return _best_candidates(_rank_by_window(successful_df), parzen)

    joined_df = large_searches.join_to(successful_df)
    small_ranked_df = _rank_by_window(joined_df.where(F.col("count").isNull()))
    large_df = deduplicate_trials(joined_df.where(F.col("count").isNotNull()))
    large_ranked_df = number_by_columns(large_df, _RANK_ORDER, ["search_id"])
    return _best_candidates(small_ranked_df, parzen).unionByName(
        _best_candidates(large_ranked_df, parzen)
    )


def _rank_by_window(reports_df: DataFrame) -> DataFrame:
    """Deduplicate and rank trials. Later steps also key on search, so this is the only shuffle."""
    search_window = Window.partitionBy("search_id")
    rank_cols = {
        "position": F.row_number().over(search_window.orderBy(*_RANK_ORDER)) - 1,
        "group_size": F.count("*").over(search_window),
    }
    return deduplicate_trials(reports_df.repartition("search_id")).withColumns(
        rank_cols
    )


def _best_candidates(ranked_df: DataFrame, parzen: ParzenEstimator) -> DataFrame:
    return (
        candidate_ratios(ranked_df, parzen)
        .withColumn(
            "highest", F.max("density_ratio").over(Window.partitionBy("search_id"))
        )
        .where(F.col("density_ratio") >= TIED_RATIO * F.col("highest"))
        .groupBy("search_id", "n_ok", "n_good")
        .agg(
            F.min("next_lr").alias("next_lr"),
            F.min_by("density_ratio", "next_lr").alias("density_ratio"),
        )
    )
