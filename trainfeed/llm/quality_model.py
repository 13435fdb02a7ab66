"""An interpretable quality classifier: an additive model over a small set of text features.

The features are language-agnostic ratios and averages over the full text. Scoring sums table
lookups during the scan, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.kernels.arrays import to_lists, to_matrix
from trainfeed.llm import frames
from trainfeed.llm.additive import AdditiveModel, BoostingConfig, fit_additive
from trainfeed.llm.words import Words, unicode_categories, run_indices

THRESHOLD = 0.3

CHARACTER_CLASSES = (
    "symbol",
    "lower",
    "upper",
    "digit",
    "space",
    "stop",
    "comma",
    "exclamation",
)
FEATURES = (
    *(f"{char_class}_share" for char_class in CHARACTER_CLASSES),
    "log_words",
    "word_length",
    "short_word_share",
    "doubled_word_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_line_share",
    "log_words_per_line",
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 100_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a classifier on the 0/1 ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``.

    Training uses at most ``max_rows`` labelled documents, sampled by a hash of their ID. Features
    are computed on the executors; only this bounded numeric sample is collected to the driver.

    Null IDs, other label values and labels with no matching document are ignored. Rows are
    deduplicated, and conflicting labels for an ID resolve to 0. With no labels, every score is 0.5.
    """
    valid_labels = (
        labels.select(
            F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
        )
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    # Downsample first so the top-k input stays small regardless of the number of labels.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)
    candidates = valid_labels.filter(sample_key * valid_labels.count() < 2 * max_rows)
    sampled_labels = F.broadcast(
        candidates.orderBy(sample_key, "doc_id").limit(max_rows)
    )
    features = frames.apply_text_udf(
        docs.sparkSession,
        lambda texts: to_lists(extract_text_features(texts)),
        "array<double>",
    )
    sample = frames.collect_summary(
        frames.select_texts(docs)
        .join(sampled_labels, "doc_id")
        .select("doc_id", "label", features.alias("features"))
        .distinct()
        .orderBy("doc_id", "features")
        .limit(max_rows)
    )
    feature_matrix = to_matrix(sample["features"], len(FEATURES))
    return fit_additive(feature_matrix, sample["label"].to_numpy(), boosting)


def quality_score(spark: SparkSession, model: AdditiveModel) -> Column:
    """Return the predicted probability that the ``text`` column is high quality."""
    return frames.apply_text_udf(
        spark,
        lambda texts: pa.array(model.probabilities(extract_text_features(texts))),
        "double",
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` (1 if >= ``threshold``, else 0).

    Null or empty text is scored with all features 0. Identical texts get identical scores, even
    with null or duplicate IDs. Other columns are ignored, and empty input returns no rows.
    """
    scored = docs.select(
        "doc_id", quality_score(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_quality`` predicts as 1, preserving all columns."""
    return docs.filter(quality_score(docs.sparkSession, model) >= threshold)


def describe_model(model: AdditiveModel) -> list[tuple[str, float]]:
    """Return each term's feature names and log-odds range, largest range first."""
    term_ranges = [
        (" x ".join(FEATURES[idx] for idx in term.features), float(np.ptp(term.table)))
        for term in model.terms
    ]
    return sorted(term_ranges, key=lambda term_range: -term_range[1])


def extract_text_features(texts: Sequence[str]) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    words = Words(texts)
    n_texts = len(texts)
    n_classes = len(CHARACTER_CLASSES)
    n_words = np.maximum(words.counts, 1)
    text_lengths = np.diff(words.text_starts)

    bin_indices = run_indices(text_lengths) * n_classes + _character_class_table().take(
        words.codes[1:], mode="clip"
    )
    char_counts = np.bincount(bin_indices, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )
    char_counts[:, CHARACTER_CLASSES.index("space")] -= 1

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_of_word, values, n_texts) / n_words

    def count_duplicates(start_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Count the duplicate hashes in each text, excluding first occurrences."""
        text_idx = words.text_of_word[start_indices]
        keys = np.sort(text_idx << 40 | (hashes >> np.uint64(24)).astype(np.int64))
        return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=n_texts)

    word_lengths = words.ends - words.starts
    lines = words.blocks()
    bigram_starts, bigram_hashes = words.ngrams(2)
    adjacent_repeats = bigram_starts[
        words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
    ]
    n_lines = np.maximum(
        np.bincount(words.text_of_word[lines[0]], minlength=n_texts), 1
    )
    return np.column_stack(
        [
            char_counts / np.maximum(text_lengths - 1, 1)[:, None],
            np.log1p(words.counts),
            average_over_words(word_lengths),
            average_over_words(word_lengths <= 3),
            np.bincount(words.text_of_word[adjacent_repeats], minlength=n_texts)
            / n_words,
            count_duplicates(np.arange(len(word_lengths)), words.hashes) / n_words,
            count_duplicates(bigram_starts, bigram_hashes) / n_words,
            count_duplicates(lines[0], words.hash_words(*lines)) / n_lines,
            np.log1p(words.counts / n_lines),
        ]
    )


@cache
def _character_class_table() -> np.ndarray:
    """Map each code point to its ``CHARACTER_CLASSES`` index. Uncased letters count as lowercase."""
    major_category = unicode_categories().astype("U1")
    class_index = CHARACTER_CLASSES.index
    table = np.full(len(major_category), class_index("symbol"), np.uint8)
    table[(major_category == "L") | (major_category == "M")] = class_index("lower")
    table[unicode_categories() == "Lu"] = class_index("upper")
    table[major_category == "N"] = class_index("digit")
    table[major_category == "Z"] = class_index("space")
    overrides = {
        "space": "\t\n\v\f\r",
        "stop": ".?。？।",
        "comma": ",;:，、",
        "exclamation": "!！",
    }
    for name, characters in overrides.items():
        table[list(map(ord, characters))] = class_index(name)
    return table
