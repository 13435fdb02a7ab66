import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_sorted_tuples
from trainfeed.llm import frames

N_ROWS = 30_000
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def sides(spark):
    """Return a skewed DataFrame and a lookup table to join it to.

    Half of the rows share a hot key, a quarter share an unmatched key, and a few have null keys.
    """
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN 1 WHEN id > 99 THEN id END"
    )
    skewed_df = spark.range(N_ROWS).selectExpr(f"{key_expr} AS key", "id")
    return skewed_df, spark.range(0, N_ROWS, 3).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(sides, how):
    skewed_df, lookup_df = sides
    salted_df = frames.join_salted(skewed_df, lookup_df, ["key"], how)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", how)
    )
    assert (
        frames.join_salted(skewed_df.limit(0), lookup_df, ["key"], how).collect() == []
    )


def test_non_broadcast_join_spreads_hot_keys_across_partitions(
    spark, sides, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 10)
    original_conf = {name: spark.conf.get(name) for name in SHUFFLE_JOIN_CONF}
    try:
        for name, value in SHUFFLE_JOIN_CONF.items():
            spark.conf.set(name, value)
        joined_df = frames.join_lookup(*sides, ["key"], "left")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
    assert sum(partition_sizes) == N_ROWS and max(partition_sizes) < N_ROWS / 6
