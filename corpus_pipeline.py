"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the ``labels`` and ``benchmark`` tables. All stages except
the last return only the ``documents`` columns. Null ``lang``, ``source`` and ``n_chars`` values are
passed through, no stage truncates long texts, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.llm import queries
from trainfeed.llm.decontamination import drop_contaminated
from trainfeed.llm.jaccard_join import jaccard_join, deduplicate_by_cluster
from trainfeed.llm.quality_model import filter_by_quality
from trainfeed.llm.repeats import deduplicate_text
from trainfeed.sources import folders

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    Rows are scored on their text only; null text is treated as an empty string.
    """
    return filter_by_quality(
        docs.select(*COLUMNS), queries.train_quality_classifier(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Rows sharing an ID are deduplicated to one. Rows with a null ID or no words are retained.
    """
    return deduplicate_by_cluster(docs.select(*COLUMNS), jaccard_join(docs).class_ids())


def remove_duplicate_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of long lines and passages, then recompute ``n_chars``.

    Documents that become empty are dropped. Null and empty texts are unchanged; null IDs sort last.
    """
    deduplicated_df = deduplicate_text(docs.select(*COLUMNS))
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a copy of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(*COLUMNS), queries.table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. Null or empty text yields only the EOS token."""
    return queries.pack_and_checksum(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("substring_dedup", remove_duplicate_substrings),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return one row per packed document chunk.

    Each stage's output is written to the shared directory as Parquet and read back, then deleted
    once the next output is written. A stage's temporary checkpoints are deleted when it finishes.
    """
    docs = queries.documents(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        output_dir = folders.new_dir_path(spark, name)
        with folders.temporary_checkpoints(spark):
            docs = folders.write_and_read_back(stage(spark, docs, sf_dir), output_dir)
        if previous_dir is not None:
            folders.remove_owned_dir(spark, previous_dir)
        previous_dir = output_dir
    return docs
