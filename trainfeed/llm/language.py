"""Word-based language identification with character n-gram backoff for unseen words.

For each language, the cost of an in-vocabulary word is its negative log frequency. The cost of an
out-of-vocabulary word is the mean cost of its known character n-grams, at the longest length with
any match. The prediction is the language with the lowest total cost over the text's words. See
Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trainfeed.llm import frames
from trainfeed.llm.words import (
    LETTERS,
    Words,
    unicode_categories,
    run_indices,
    concat_ranges,
)
from trainfeed.runtime import create_local_dataframe
from trainfeed.sources import folders

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
MAX_MODEL_ENTRIES = 1 << 24

_WORD_VOCAB_INDEX = 0
_COUNT_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary of words, or of n-grams of one length, across all languages.

    The entries for feature ``hashes[i]`` span ``bounds[i]:bounds[i + 1]``. Each entry holds a
    language and a saving: the unseen-feature penalty minus the feature's cost in that language.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    languages: np.ndarray
    savings: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the feature index of each hash, or -1 if it is out of vocabulary."""
        return self._index.get_indexer(hashes)

    def add(
        self,
        totals: np.ndarray,
        text_ids: np.ndarray,
        feature_ids: np.ndarray,
        weights: np.ndarray,
    ):
        """Add each feature's weighted savings to its text's row of ``totals``, in place."""
        counts = self.bounds[feature_ids + 1] - self.bounds[feature_ids]
        entries = concat_ranges(self.bounds[feature_ids], counts)
        positions = run_indices(counts)
        flat_indices = text_ids[positions] * totals.shape[1] + self.languages[entries]
        sums = np.bincount(
            flat_indices, self.savings[entries] * weights[positions], totals.size
        )
        totals += sums.reshape(totals.shape)


@dataclass(frozen=True)
class LanguageModel:
    """Language names and vocabularies, with words at index 0 and n-grams at index n."""

    languages: Sequence[str]
    vocabularies: Sequence[Vocabulary]

    def predict(self, texts: Sequence[str]) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            words = Words(texts, LETTERS)
            # Words are highly correlated, so evidence scales with the square root of the word count.
            logits = (
                self._savings(words) / np.sqrt(np.maximum(words.counts, 1))[:, None]
            )
            odds = np.exp(logits - logits.max(1, keepdims=True))
            is_letter = _build_letter_mask().take(words.codes, mode="clip")
            has_letters = np.logical_or.reduceat(is_letter, words.text_starts[:-1])
            predictions[has_letters] = np.array(self.languages, object)[
                logits.argmax(1)
            ][has_letters]
            scores[has_letters] = 1 / odds.sum(1)[has_letters]
        return pa.StructArray.from_arrays(
            [pa.array(predictions), scores], ["lang_pred", "score"]
        )

    def _savings(self, words: Words) -> np.ndarray:
        totals = np.zeros((len(words.counts), len(self.languages)))
        unmatched = np.arange(len(words.hashes))
        for length in [_WORD_VOCAB_INDEX, *range(len(self.vocabularies) - 1, 0, -1)]:
            word_positions, hashes = _features(words, unmatched, length)
            feature_ids = self.vocabularies[length].find(hashes)
            word_positions = word_positions[feature_ids >= 0]
            feature_ids = feature_ids[feature_ids >= 0]
            n_matches = np.bincount(word_positions, minlength=len(unmatched))
            text_ids = words.text_of_word[unmatched[word_positions]]
            self.vocabularies[length].add(
                totals, text_ids, feature_ids, 1 / n_matches[word_positions]
            )
            unmatched = unmatched[n_matches == 0]
        return totals


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    docs_per_language: int = 5_000,
    features_per_language: int = 50_000,
    max_ngram: int = 4,
    penalty: float = 16.0,
) -> LanguageModel:
    """Fit a model by counting words and character n-grams for each language in ``label_col``.

    A language with more than ``docs_per_language`` rows is downsampled to about that many, using a
    hash of id and text. For words and for each n-gram length, at most ``features_per_language`` of
    the most frequent features are kept; ties that cross the limit are all dropped. ``penalty`` is
    the cost, in nats, of a feature that is unseen in a language.

    Rows with a null label are ignored, and duplicate rows are each counted.
    """
    spark = docs.sparkSession
    labelled = docs.select(
        F.col(label_col).cast("string").alias("name"),
        frames.text_or_empty().alias("text"),
        (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) / (1 << 52)).alias(
            "draw"
        ),
    ).dropna(subset="name")
    doc_counts = sorted(labelled.groupBy("name").count().take(MAX_LANGUAGES + 1))
    n_entries = len(doc_counts) * features_per_language * (max_ngram + 1)
    if len(doc_counts) > MAX_LANGUAGES or n_entries > MAX_MODEL_ENTRIES:
        raise ValueError(
            "the model would be too large; use fewer languages or fewer features"
        )
    rates = [
        (name, index, docs_per_language / n_docs)
        for index, (name, n_docs) in enumerate(doc_counts)
    ]
    rates = F.broadcast(
        create_local_dataframe(spark, rates, "name string, language long, rate double")
    )
    sample = (
        labelled.join(rates, "name").where("draw < rate").select("language", "text")
    )

    def count_batch_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                yield from _count_features(
                    texts.to_pylist(), language.as_py(), max_ngram
                )

    schema = "language long, length long, hash long, count long"
    with folders.temporary_checkpointer(spark, "language-counts") as checkpoint:
        counts = checkpoint(
            frames.map_texts(sample, count_batch_features, schema, _COUNT_BATCH_BYTES)
            .groupBy("language", "length", "hash")
            .agg(F.sum("count").alias("count"))
        )
        entries = _select_top_features(counts, features_per_language).toArrow()
    entries_by_length = [
        entries.filter(pc.field("length") == length) for length in range(max_ngram + 1)
    ]
    vocabularies = [_build_vocabulary(table, penalty) for table in entries_by_length]
    return LanguageModel([name for name, _ in doc_counts], vocabularies)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a confidence ``score`` in [0, 1] for each input row.

    A text that is null or has no letters gets ``und`` and a score of 0, as does every text if the
    model has no languages. Ties go to the first language by name. Ids are passed through, even if
    null or duplicated. Other columns are ignored, and empty input produces no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = frames.apply_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        "struct<lang_pred: string, score: double>",
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def _features(
    words: Words, word_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extract word or n-gram features as parallel arrays of positions in ``word_ids`` and hashes.

    N-grams include one space of padding on each side of the word.
    """
    if length == _WORD_VOCAB_INDEX:
        return np.arange(len(word_ids)), words.hashes[word_ids]
    counts = np.maximum(words.ends[word_ids] - words.starts[word_ids] + 3 - length, 0)
    starts = concat_ranges(words.starts[word_ids] - 1, counts)
    return run_indices(counts), words.hash_characters(starts, starts + length)


def _count_features(
    texts: list[str], language: int, max_ngram: int
) -> Iterator[pa.RecordBatch]:
    words = Words(texts, LETTERS)
    _, unique_word_ids, word_counts = np.unique(
        words.hashes, return_index=True, return_counts=True
    )
    for length in range(max_ngram + 1):
        word_positions, hashes = _features(words, unique_word_ids, length)
        feature_ids, hashes = pd.factorize(hashes)
        yield pa.record_batch(
            {
                "language": np.full(len(hashes), language),
                "length": np.full(len(hashes), length),
                "hash": hashes.view(np.int64),
                "count": np.bincount(feature_ids, word_counts[word_positions]).astype(
                    np.int64
                ),
            }
        )


def _select_top_features(counts: DataFrame, limit: int) -> DataFrame:
    """Select the most frequent features and their ``cost``, using a count histogram to avoid a sort."""
    group_cols = ["language", "length"]
    window = Window.partitionBy(*group_cols)
    cutoffs = (
        counts.groupBy(*group_cols, "count")
        .agg(F.count("*").alias("features"))
        .withColumn("kept", F.sum("features").over(window.orderBy(F.desc("count"))))
        .groupBy(*group_cols)
        .agg(
            F.min(F.when(F.col("kept") <= limit, F.col("count"))).alias("least"),
            F.sum(F.col("count") * F.col("features")).alias("total"),
        )
    )
    top_features = counts.join(F.broadcast(cutoffs), group_cols).where("count >= least")
    return top_features.select(
        *group_cols, "hash", F.log(F.col("total") / F.col("count")).alias("cost")
    )


def _build_vocabulary(entries: pa.Table, penalty: float) -> Vocabulary:
    entries = entries.sort_by([("hash", "ascending"), ("language", "ascending")])
    hashes, offsets = np.unique(entries["hash"].to_numpy(), return_index=True)
    return Vocabulary(
        hashes.view(np.uint64),
        np.append(offsets, len(entries)).astype(np.int32),
        entries["language"].to_numpy().astype(np.int16),
        np.maximum(penalty - entries["cost"].to_numpy(), 0).astype(np.float32),
    )


@cache
def _build_letter_mask() -> np.ndarray:
    return unicode_categories().astype("U1") == "L"
