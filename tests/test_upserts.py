import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from trainfeed.plans.refresh import create_photo_cache, merge_uploads
from trainfeed.queries.datasets import REFRESH_CACHE_SQL
from trainfeed.sources import upserts
from trainfeed.sources.upserts import KeyedTable


@pytest.mark.parametrize("broadcast_keys", [upserts.MAX_BROADCAST_KEYS, 0])
def test_upserts_keep_latest_row_per_key_across_compactions(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(upserts, "MAX_BROADCAST_KEYS", broadcast_keys)
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=2)
    expected = {}
    assert not table.exists()
    for version in range(8):
        table.upsert(
            spark.range(version, version + 3).withColumn("value", F.lit(version))
        )
        expected |= dict.fromkeys(range(version, version + 3), version)
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert len(list(tmp_path.iterdir())) < 8


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    df = spark.range(4)
    table.upsert(df.withColumn("value", F.lit("old")))
    failing_col = F.when(F.col("id") == 3, F.raise_error("stopped")).otherwise("new")
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(df.withColumn("value", failing_col))
    uncommitted_path = f"{tmp_path}/v999999999999-left"
    df.withColumn("value", F.lit("never finished")).write.parquet(uncommitted_path)
    assert [row.value for row in table.read().collect()] == ["old"] * 4
    table.upsert(df.withColumn("value", F.lit("new")))
    assert [row.value for row in table.read().collect()] == ["new"] * 4


def test_small_deltas_are_compacted_without_rewriting_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=2)
    table.upsert(spark.range(100).selectExpr("id", "0 AS value"))
    for value in range(1, 7):
        table.upsert(
            spark.range(1).selectExpr(f"id + {value % 4} AS id", f"{value} AS value")
        )
    assert dict(table.read().filter("value > 0").collect()) == {0: 4, 1: 5, 2: 6, 3: 3}
    assert table.read().count() == 100
    assert spark.read.parquet(*map(str, tmp_path.iterdir())).count() < 120
