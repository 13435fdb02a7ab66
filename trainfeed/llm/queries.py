"""Predefined text jobs. Each takes a session and a data directory, and reads its tables in full."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.llm.additive import AdditiveModel
from trainfeed.llm.decontamination import find_contamination
from trainfeed.llm.jaccard_join import jaccard_join
from trainfeed.llm.language import fit_language_model, identify_languages
from trainfeed.llm.licenses import scan_licenses
from trainfeed.llm.packing import pack_documents
from trainfeed.llm.quality_model import fit_quality_model, score_quality
from trainfeed.llm.quality_rules import BASE, STANDARD, RuleResults, evaluate_rules
from trainfeed.llm.repeats import remove_repeats
from trainfeed.llm.token_store import write_token_store
from trainfeed.runtime import repartition_if_small

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}
END_ID = 1
# Holdout splits excluded from training, as (number of folds, held-out fold).
QUALITY_HOLDOUT = (5, 0)
LANGUAGE_HOLDOUT = (4, 2)

_TASK_BYTES = 4 << 20


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``sf_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{sf_dir.rstrip('/')}/{name}.parquet"
    )


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the corpus, repartitioning it if it is too small to use all cores."""
    return repartition_if_small(
        table(spark, sf_dir, "documents"), task_bytes=_TASK_BYTES
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{tokenizer_dir.rstrip('/')}/{name}"


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a row belongs to ``fold``, based on the CRC32 of ``doc_id`` as a string."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def train_quality_classifier(spark: SparkSession, sf_dir: str) -> AdditiveModel:
    """Train the quality classifier on the labels outside the holdout set."""
    labels = table(spark, sf_dir, "labels").filter(~is_held_out(*QUALITY_HOLDOUT))
    return fit_quality_model(documents(spark, sf_dir), labels)


def pack_and_checksum(docs: DataFrame) -> DataFrame:
    """Pack documents into windows of 2,048 byte-level tokens; return a checksummed row per piece."""
    packing = pack_documents(docs, get_tokenizer_path("byte_bpe_50k.json"), END_ID)
    pieces = packing.placed(F.crc32("ids")).withColumnRenamed("payload", "ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_and_checksum(documents(spark, sf_dir))


def store_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as a token store, then read each document back by key and checksum it."""
    docs = table(spark, sf_dir, "documents")
    store = write_token_store(docs, get_tokenizer_path("word_bpe_49k.json"), END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return store.fetch(docs).select("doc_id", "start", "n_tokens", checksum)


def classify_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality and flag the holdout rows."""
    scored = score_quality(
        documents(spark, sf_dir), train_quality_classifier(spark, sf_dir)
    )
    held_out = is_held_out(*QUALITY_HOLDOUT).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def apply_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the rule results, then check each document against the base and standard policies."""
    results = RuleResults.open(spark, evaluate_rules(documents(spark, sf_dir)).save())
    return results.verdicts(STANDARD).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~results.passes(BASE)).alias("base_failed"),
        *("kept", "failures", "policy", "reasons"),
    )


BASE_MEASUREMENTS_SQL = r"""
    WITH parts AS (
        SELECT doc_id, text,
            regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
            list_filter(
                string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
            ) AS lines
        FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
    ), words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
    ), windows AS (
        SELECT doc_id, place,
            word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
        FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    ), repeated AS (
        SELECT doc_id, count(DISTINCT place + shift) AS n
        FROM (
            SELECT doc_id, place FROM windows WHERE three IS NOT NULL
            QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
        ), range(3) AS shifts(shift)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM parts LEFT JOIN repeated USING (doc_id)
"""


def find_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each document's declared licences and their most restrictive category."""
    return scan_licenses(documents(spark, sf_dir))


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and flag the holdout rows."""
    docs = documents(spark, sf_dir)
    held_out = is_held_out(*LANGUAGE_HOLDOUT)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def join_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (word 5-grams, Jaccard 0.8)."""
    return jaccard_join(documents(spark, sf_dir)).classes()


def cut_repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate long lines and passages, keeping first occurrences, and report the removals."""
    return remove_repeats(documents(spark, sf_dir))


def flag_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report where it occurs."""
    return find_contamination(
        documents(spark, sf_dir), table(spark, sf_dir, "benchmark")
    )
