"""Input table readers and SQL fragments shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainfeed.functions.vectors import is_valid_row
from trainfeed.operators.heads import LinearHead, load_head
from trainfeed.operators.networks import PatchNetwork
from trainfeed.plans.classifier import Classifier
from trainfeed.plans.recipes import CHANNEL_FIRST, Recipe
from trainfeed.sources import schemas
from trainfeed.sources.tables import read_labelled

# Shape of the feature table: vector dimension and number of classes.
FEATURE_DIM = 64
N_CLASSES = 30
WORKERS = 2
LARGE_BATCH_WORKERS = 8
CURRENT_HEAD = "current"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a table from ``sf_dir`` with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
        table_path(sf_dir, name)
    )


def table_path(sf_dir: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def photos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the photo table's ``photo_id``, ``content`` and ``label``, checking that they exist."""
    return read_labelled(spark, table_path(sf_dir, "photos"), "photo_id")


def read_valid_samples(spark: SparkSession, sf_dir: str, *splits: str) -> DataFrame:
    """Read the valid rows of ``feature_vectors``, optionally filtered to the given splits.

    A valid row has a vector of ``FEATURE_DIM`` finite values and a label in ``[0, N_CLASSES)``.
    """
    samples_df = table(spark, sf_dir, "feature_vectors")
    samples_df = (
        samples_df.filter(F.col("split").isin(*splits)) if splits else samples_df
    )
    return samples_df.filter(is_valid_row(FEATURE_DIM, N_CLASSES))


def network(spark: SparkSession, sf_dir: str, recipe: Recipe) -> PatchNetwork:
    """Load the frozen backbone that matches the recipe's tensor format."""
    return PatchNetwork.load(table(spark, sf_dir, "backbone_layers"), recipe.name)


def load_saved_head(
    spark: SparkSession, sf_dir: str, name: str = CURRENT_HEAD
) -> LinearHead:
    """Load a saved classifier head by name."""
    return load_head(table(spark, sf_dir, "classifier_heads"), name)


def load_saved_classifier(spark: SparkSession, sf_dir: str) -> Classifier:
    """Load a classifier made of the channel-first backbone and the current head."""
    backbone = network(spark, sf_dir, CHANNEL_FIRST)
    return Classifier(CHANNEL_FIRST, backbone, load_saved_head(spark, sf_dir))


def uniform_sql(salt: str, *key: str) -> str:
    """Build the SQL equivalent of ``draws.uniform`` with the default seed."""
    hash_input = f"concat_ws(':', '{salt}', '12345', {', '.join(key)})"
    return f"(('0x' || substr(md5({hash_input}), 1, 13))::bigint / 4503599627370496::double)"


VALID_VECTOR_SQL = """
    coalesce(len(features) = 64 AND len(list_filter(features, lambda x: isfinite(x))) = 64, false)
"""
VALID_SAMPLES_SQL = f"""
    SELECT * FROM feature_vectors WHERE label_index BETWEEN 0 AND 29 AND {VALID_VECTOR_SQL}
"""
DICTIONARY_SQL = """
    SELECT label, (row_number() OVER (ORDER BY label) - 1)::int AS label_index
    FROM (SELECT DISTINCT label FROM photos WHERE label IS NOT NULL)
"""
SPLIT_SQL = (
    f"CASE WHEN {uniform_sql('split', 'photo_id')} < 0.9 THEN 'train' ELSE 'val' END"
)
