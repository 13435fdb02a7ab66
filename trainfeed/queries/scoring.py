"""Scoring and evaluation queries for the saved classifier heads on the feature vectors table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.functions.vectors import is_valid_vector
from trainfeed.operators import scoring
from trainfeed.operators.batching import Schedule
from trainfeed.operators.fitting.full_batch import mean_gradient
from trainfeed.operators.heads import LinearHead, load_heads
from trainfeed.operators.positions import number_by_key
from trainfeed.operators.sampling import TRAIN, VAL, sample_by_key
from trainfeed.queries import inputs
from trainfeed.queries.inputs import VALID_VECTOR_SQL, uniform_sql
from trainfeed.runtime import limit_partitions_for_merge, create_local_dataframe

LOSS_EPSILON = 1e-6
SAMPLE_FRACTION = 0.1
PERCENTILES = (50, 90, 95, 99)

_HEADS_SQL = """
    SELECT head, list({'weights': weights, 'bias': bias} ORDER BY class_index) AS classes,
           list(label ORDER BY class_index) AS labels
    FROM classifier_heads GROUP BY head
"""
_SCORES_SQL = """
    list_transform(classes, lambda c: list_dot_product(c.weights, features::double[]) + c.bias)
"""
_SCORED_SQL = f"""
    SELECT *, list_max(scores) AS top_score,
           (list_position(scores, top_score) - 1)::int AS predicted_index,
           top_score + ln(list_sum(list_transform(scores, lambda z: exp(z - top_score))))
               AS log_total
    FROM (
        SELECT * EXCLUDE (classes), {_SCORES_SQL} AS scores
        FROM (
            SELECT *, unnest((SELECT list(h) FROM ({_HEADS_SQL}) h), max_depth := 2)
            FROM feature_vectors WHERE {VALID_VECTOR_SQL}
        )
    )
"""
_EVALUATED_SQL = f"""
    SELECT *, log_total - scores[label_index + 1] AS loss, predicted_index = label_index AS correct
    FROM ({_SCORED_SQL}) WHERE label_index BETWEEN 0 AND 29
"""

LINEAR_LOGITS_SQL = f"""
    SELECT sample_id, scores
    FROM feature_vectors
    LEFT JOIN (SELECT * FROM ({_SCORED_SQL}) WHERE head = 'current') USING (sample_id)
"""


def linear_logits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current head's logits for each vector, or null if the vector is invalid."""
    vectors_df = inputs.table(spark, sf_dir, "feature_vectors")
    scored_df = scoring.with_scores(vectors_df, inputs.load_saved_head(spark, sf_dir))
    return scored_df.select("sample_id", "scores")


PREDICT_CLASS_SQL = f"""
    SELECT sample_id, predicted_index, labels[predicted_index + 1] AS predicted_label, top_score
    FROM ({_SCORED_SQL}) WHERE head = 'current'
"""


def predict_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current head's predicted class, label and top score for each valid vector."""
    vectors_df = inputs.table(spark, sf_dir, "feature_vectors")
    valid_df = vectors_df.filter(is_valid_vector("features", inputs.FEATURE_DIM))
    predictions_df = scoring.with_predictions(
        valid_df, inputs.load_saved_head(spark, sf_dir)
    )
    return predictions_df.select(
        "sample_id", "predicted_index", "predicted_label", "top_score"
    )


CROSS_ENTROPY_SQL = f"""
    SELECT head, sample_id, CASE WHEN loss < 0.000001 THEN 0 ELSE loss END AS loss
    FROM ({_EVALUATED_SQL})
"""


def cross_entropy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cross-entropy per head and valid sample, zeroing losses below ``LOSS_EPSILON``."""
    samples_df = inputs.read_valid_samples(spark, sf_dir).select(
        "sample_id", "label_index", "features"
    )
    loss = F.when(F.col("loss") < LOSS_EPSILON, 0.0).otherwise(F.col("loss"))
    scored_df = scoring.score_heads(samples_df, _load_saved_heads(spark, sf_dir))
    return scored_df.select("head", "sample_id", loss.alias("loss"))


EVALUATE_HEADS_SQL = f"""
    SELECT head, split, count(*) AS n_rows, count(*) FILTER (correct) AS n_correct,
           avg(correct::int) AS accuracy, avg(loss) AS loss
    FROM ({_EVALUATED_SQL}) WHERE split IS NOT NULL GROUP BY ALL
"""


def evaluate_heads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute loss and accuracy per saved head and split, in one pass over the valid samples."""
    samples_df = inputs.read_valid_samples(spark, sf_dir).select(
        "split", "label_index", "features"
    )
    scored_df = scoring.score_heads(
        samples_df.filter(F.col("split").isNotNull()), _load_saved_heads(spark, sf_dir)
    )
    return scoring.evaluate(scored_df, ["head", "split"])


EVALUATE_SHARDED_SQL = f"""
    WITH numbered AS (
        SELECT head, loss, correct, count(*) OVER (PARTITION BY head) AS n,
               row_number() OVER (PARTITION BY head ORDER BY sample_id) - 1 AS position
        FROM ({_EVALUATED_SQL}) WHERE split = 'val'
    ), shards AS (
        SELECT head, workers, greatest(1, any_value(n) // (32 * workers)) AS val_steps,
               list({{'loss': loss, 'correct': correct}} ORDER BY position) AS held
        FROM (SELECT *, unnest([1, 2]) AS workers FROM numbered)
        WHERE n >= workers GROUP BY head, workers, position % workers
    ), reads AS (
        SELECT head, workers, val_steps,
               unnest(list_transform(range(val_steps * 32), lambda k: held[1 + k % len(held)])) AS r
        FROM shards
    )
    SELECT head, workers, val_steps, avg(r.loss) AS val_loss, avg(r.correct::int) AS val_acc
    FROM reads GROUP BY ALL
"""


def evaluate_sharded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each head's validation metrics as a training run would, with one and two workers.

    Training reads only full batches, so use these metrics when comparing against a run's log.
    """
    val_df = inputs.read_valid_samples(spark, sf_dir, VAL).drop("collection_id")
    numbered_df = number_by_key(val_df, "sample_id", ["split"]).drop(
        "split", "sample_id"
    )
    schedules = [Schedule(workers=1), Schedule(workers=inputs.WORKERS)]
    scored_df = scoring.score_heads(numbered_df, _load_saved_heads(spark, sf_dir))
    return scoring.evaluate_in_batches(scored_df, schedules).drop("batch_size")


CONFUSION_MATRIX_SQL = f"""
    SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY label_index) AS share
    FROM (
        SELECT label_index, predicted_index, labels[label_index + 1] AS label,
               labels[predicted_index + 1] AS predicted_label, count(*) AS n_rows
        FROM ({_EVALUATED_SQL}) WHERE split = 'val' AND head = 'current' GROUP BY ALL
    )
"""


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the current head's confusion matrix on the validation set.

    Each (true class, predicted class) pair has a row count and its share of the true class. On the
    diagonal, that share is the per-class accuracy.
    """
    head = inputs.load_saved_head(spark, sf_dir)
    predictions_df = scoring.with_predictions(
        inputs.read_valid_samples(spark, sf_dir, VAL), head
    )
    return scoring.confusion_counts(predictions_df, head)


APPROX_VALIDATION_SQL = f"""
    SELECT head, count(correct) AS n_sampled, count(*) FILTER (correct) AS n_correct,
           avg(correct::int) AS accuracy
    FROM (SELECT DISTINCT head FROM classifier_heads)
    LEFT JOIN (
        SELECT head, correct FROM ({_EVALUATED_SQL}) WHERE {uniform_sql("sample", "sample_id")} < 0.1
    ) USING (head)
    GROUP BY head
"""


def approx_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each head's accuracy cheaply, using the same random 10% sample of valid rows."""
    heads = _load_saved_heads(spark, sf_dir)
    sampled_df = sample_by_key(
        inputs.read_valid_samples(spark, sf_dir), "sample_id", SAMPLE_FRACTION
    )
    scored_df = scoring.score_heads(sampled_df.select("label_index", "features"), heads)
    return (
        create_local_dataframe(spark, zip(heads), "head string")
        .join(scoring.evaluate(scored_df, ["head"]), "head", "left")
        .fillna(0, ["n_rows", "n_correct"])
        .select("head", F.col("n_rows").alias("n_sampled"), "n_correct", "accuracy")
    )


def approx_loss_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of each head's per-row loss to show the tail of the distribution.

    Uses mergeable sketches instead of a sort, with a rank error of at most 0.05% of the row count.
    """
    samples_df = limit_partitions_for_merge(
        inputs.read_valid_samples(spark, sf_dir).select("label_index", "features")
    )
    loss_percentiles = F.percentile_approx(
        "loss", [pct / 100 for pct in PERCENTILES], accuracy=2_000
    )
    return (
        scoring.score_heads(samples_df, _load_saved_heads(spark, sf_dir))
        .groupBy("head")
        .agg(F.count("*").alias("n_rows"), loss_percentiles.alias("loss"))
        .withColumn("pct", F.lit(list(PERCENTILES)))
        .select("head", "n_rows", F.inline(F.arrays_zip("pct", "loss")))
        .select("head", "pct", "n_rows", "loss")
    )


HEAD_GRADIENT_SQL = f"""
    WITH errors AS (
        SELECT class_index, list_append(features::double[], 1) AS inputs,
               exp(scores[class_index + 1] - log_total) - (class_index = label_index)::int AS error
        FROM (
            SELECT *, unnest(range(30)) AS class_index
            FROM ({_EVALUATED_SQL}) WHERE split = 'train' AND head = 'previous'
        )
    )
    SELECT class_index::int AS class_index, feature_index::int AS feature_index,
           avg(error * input) AS gradient
    FROM (
        SELECT class_index, error, unnest(range(65)) AS feature_index, unnest(inputs) AS input
        FROM errors
    )
    GROUP BY ALL
"""


def head_gradient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the previous head's full-batch mean loss gradient over the training set.

    Returns one row per class and feature. The last feature index holds the bias gradient.
    """
    head = inputs.load_saved_head(spark, sf_dir, "previous")
    return mean_gradient(inputs.read_valid_samples(spark, sf_dir, TRAIN), head)


def _load_saved_heads(spark: SparkSession, sf_dir: str) -> dict[str, LinearHead]:
    return load_heads(inputs.table(spark, sf_dir, "classifier_heads"))
