"""Streaming jobs for photo uploads. Each job deduplicates its input by ``upload_id``.

Each job stores its tables and checkpoint under one directory and resumes from there on restart.
Without a ``trigger_interval``, it processes all available data and stops.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trainfeed.functions.draws import DEFAULT_SEED
from trainfeed.functions.scalars import utc_date
from trainfeed.operators.labels import (
    NO_LABEL,
    UNKNOWN_LABEL,
    LabelDictionary,
    label_error_reason,
)
from trainfeed.operators.pictures.codecs import PNG, Codec, validate_photos
from trainfeed.operators.pictures.outputs import Output, Profile
from trainfeed.operators.pictures.stage import map_pictures
from trainfeed.operators.sampling import assign_split
from trainfeed.plans.classifier import Classifier
from trainfeed.plans.datasets import QUARANTINE
from trainfeed.plans.recipes import Recipe
from trainfeed.sources.schemas import PHOTO_UPLOADS
from trainfeed.sources.upserts import KeyedTable
from trainfeed.streaming.plumbing import (
    deduplicate_by_key,
    read_stream,
    start_append_query,
    start_update_query,
)

ACCEPTED, BAD_CONTENT = "ok", "bad_content"

_PREDICTION_SCHEMA = """
    upload_id bigint, label string, upload_day date,
    predicted_label string, confidence double, scored boolean
"""
_DAILY_METRICS_SCHEMA = """
    upload_day date, n_uploads bigint, n_scored bigint, n_labelled bigint, n_correct bigint,
    mean_confidence double
"""


@dataclass(frozen=True)
class UploadCache:
    """Incrementally build training and validation sets from uploads, without decoding images."""

    spark: SparkSession
    folder: str
    seed: int = DEFAULT_SEED

    def start(
        self, uploads_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start caching uploads, split by ``photo_id`` so all versions of a photo share a split."""
        split = assign_split("photo_id", seed=self.seed)
        split_df = validate_photos(
            deduplicate_by_key(uploads_df, ["upload_id"]), codec=None
        ).withColumn(
            "split", F.when(F.col("reason").isNull(), split).otherwise(QUARANTINE)
        )
        return start_append_query(
            split_df, self._path, f"{self.folder}/checkpoint", "split", trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the valid cached uploads. Filtering on ``split`` enables partition pruning."""
        return self._stored().filter(F.col("split") != QUARANTINE).drop("reason")

    def quarantine(self) -> DataFrame:
        """Return uploads missing a label or content, with the rejection ``reason``."""
        return self._stored().filter(F.col("split") == QUARANTINE).drop("split")

    @property
    def _path(self) -> str:
        return f"{self.folder}/uploads"

    def _stored(self) -> DataFrame:
        schema = f"{PHOTO_UPLOADS}, reason string, split string"
        return self.spark.read.schema(schema).parquet(self._path)


@dataclass(frozen=True)
class UploadTensors:
    """Convert incoming uploads to labelled tensors.

    ``stream`` returns the tensors for a custom sink, while ``start`` writes a table. Tensors are
    far larger than encoded images, so the table stores each upload's file, status and tensor profile.
    """

    spark: SparkSession
    folder: str
    recipe: Recipe
    codec: Codec = PNG

    def stream(
        self, uploads_df: DataFrame, label_dictionary: LabelDictionary
    ) -> DataFrame:
        """Return each upload's ``status`` and, if accepted, ``label_index`` and ``features``."""
        return self._declared(
            self._prepared(
                self._fresh(uploads_df), label_dictionary, self.recipe.tensor
            )
        )

    def start(
        self,
        uploads_df: DataFrame,
        label_dictionary: LabelDictionary,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start ingesting uploads, accepting those with a valid image and a known label."""
        deduped_df = self._fresh(uploads_df).withColumn("file", F.col("content"))
        profiled_df = self._prepared(deduped_df, label_dictionary, self._profile)
        output_df = profiled_df.drop("content").withColumnRenamed("file", "content")
        return start_append_query(
            output_df,
            self._path,
            f"{self.folder}/checkpoint",
            "status",
            trigger_interval,
        )

    def report(self) -> DataFrame:
        """Return each upload's ``status`` and, if accepted, its label index and tensor profile."""
        return self._stored().select(
            "upload_id", "status", "label_index", *self._profile.columns
        )

    def tensors(self) -> DataFrame:
        """Return the ``label_index`` and ``features`` of every accepted upload."""
        accepted_df = self._stored().filter(F.col("status") == ACCEPTED)
        images_df = accepted_df.select("upload_id", "label_index", "content")
        steps = self.recipe.eval_steps
        tensor = self.recipe.tensor
        return self._declared(
            map_pictures(images_df, steps, [tensor], codec=self.codec)
        )

    def quarantine(self) -> DataFrame:
        """Return rejected uploads with their raw bytes, ``status`` and detailed ``reason``."""
        rejected_df = self._stored().filter(F.col("status") != ACCEPTED)
        return rejected_df.select("upload_id", "label", "content", "status", "reason")

    @property
    def _path(self) -> str:
        return f"{self.folder}/uploads"

    @property
    def _profile(self) -> Profile:
        return Profile("rms", self.recipe.scaling)

    def _fresh(self, uploads_df: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            uploads_df.select("upload_id", "label", "content"), ["upload_id"]
        )

    def _prepared(
        self, deduped_df: DataFrame, label_dictionary: LabelDictionary, output: Output
    ) -> DataFrame:
        processed_df = map_pictures(
            label_dictionary.encode(deduped_df).withColumn(
                "reason", label_error_reason()
            ),
            self.recipe.eval_steps,
            [output],
            codec=self.codec,
            on_error="keep",
        )
        reason = F.col("reason")
        error_status = F.when(reason.isin(NO_LABEL, UNKNOWN_LABEL), reason).otherwise(
            BAD_CONTENT
        )
        return processed_df.withColumns(
            {
                "label_index": F.when(reason.isNull(), F.col("label_index")),
                "status": F.when(reason.isNull(), ACCEPTED).otherwise(error_status),
            }
        )

    def _declared(self, tensors_df: DataFrame) -> DataFrame:
        return self.recipe.features_field.declare(tensors_df)

    def _stored(self) -> DataFrame:
        profile_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in self._profile.columns.items()
        )
        schema = f"""
            upload_id bigint, label string, label_index int, {profile_ddl},
            reason string, content binary, status string
        """
        return self.spark.read.schema(schema).parquet(self._path)


@dataclass(frozen=True)
class UploadPredictions:
    """Classify incoming uploads and track the model's daily accuracy and confidence.

    Two queries are chained: the first appends predictions, and the second streams that table into
    daily aggregates. The aggregates can therefore be rebuilt without rerunning expensive inference.
    """

    spark: SparkSession
    folder: str

    def start_classifying(
        self,
        uploads_df: DataFrame,
        model: Classifier,
        codec: Codec = PNG,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start inference. ``upload_day`` is the UTC date of ``sent_at``, or else ``received_at``."""
        upload_day = utc_date(F.coalesce("sent_at", "received_at")).alias("upload_day")
        deduped_df = deduplicate_by_key(
            uploads_df.select("upload_id", "label", upload_day, "content"),
            ["upload_id"],
        )
        checkpoint_dir = f"{self.folder}/checkpoint/predictions"
        predictions_df = model.classify(deduped_df, codec)
        return start_append_query(
            predictions_df, self._path, checkpoint_dir, "scored", trigger_interval
        )

    def start_totalling(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start daily aggregation. Call ``start_classifying`` first to create the source table."""
        scored = F.col("scored")
        daily_df = (
            read_stream(self.spark, self._path, _PREDICTION_SCHEMA)
            .groupBy("upload_day")
            .agg(
                F.count("*").alias("n_uploads"),
                F.count_if(scored).alias("n_scored"),
                F.count_if(scored & F.col("label").isNotNull()).alias("n_labelled"),
                F.count_if(F.col("predicted_label") == F.col("label")).alias(
                    "n_correct"
                ),
                F.avg("confidence").alias("mean_confidence"),
            )
        )
        return start_update_query(
            daily_df,
            self._daily.upsert,
            f"{self.folder}/checkpoint/daily",
            trigger_interval,
        )

    def predictions(self) -> DataFrame:
        """Return one row per scored upload."""
        return (
            self.spark.read.schema(_PREDICTION_SCHEMA)
            .parquet(self._path)
            .filter("scored")
        )

    def daily_totals(self) -> DataFrame:
        """Return one row of metrics for each day with uploads."""
        return self._daily.read(_DAILY_METRICS_SCHEMA)

    @property
    def _path(self) -> str:
        return f"{self.folder}/predictions"

    @property
    def _daily(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/daily", ["upload_day"])
