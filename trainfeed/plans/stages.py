"""Checkpoint the stages of a long-running job so that a rerun skips the completed ones."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.sources import folders


@dataclass(frozen=True)
class StageCheckpoints:
    """Checkpoints stored as one committed directory per stage under ``output_dir``.

    ``settings`` identifies the input and everything else the results depend on, so a checkpoint
    written with different settings is rejected rather than resumed.
    """

    spark: SparkSession
    output_dir: str
    settings: str

    def run(self, name: str, stage_fn: Callable[[str], dict]) -> dict:
        """Return a stage's checkpointed result, running it in a new directory if there is none."""
        for stage_dir in folders.iter_committed_dirs(
            self.spark, self.output_dir, f"{name}-"
        ):
            manifest = folders.read_manifest(self.spark, stage_dir)
            if manifest["settings"] != self.settings:
                raise ValueError(
                    f"{stage_dir} belongs to another workflow: {manifest['settings']}"
                )
            return manifest["result"]
        stage_dir = folders.new_dir_path(self.spark, name, self.output_dir)
        result = stage_fn(stage_dir)
        folders.write_manifest(
            self.spark, stage_dir, {"settings": self.settings, "result": result}
        )
        return result


def table_fingerprint(df: DataFrame) -> str:
    """Fingerprint the rows regardless of order and file layout, in one scan with no row shuffle."""
    hash_sum = F.sum(F.xxhash64(*df.columns).cast("decimal(38, 0)"))
    n_rows, checksum = df.agg(F.count("*"), hash_sum).first()
    return f"{n_rows} rows, checksum {checksum}"
