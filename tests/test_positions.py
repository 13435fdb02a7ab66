from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.errors import PySparkException

from trainfeed.operators import lookup, positions
from trainfeed.operators.positions import (
    number_by_key,
    number_randomly,
    number_by_columns,
)

RNG = Random(1)
KEYS = [
    *(-(2**63), 2**63 - 1, 2**40 - 1, 2**40),
    *range(-70_000, 140_000, 997),
    *(RNG.getrandbits(64) - 2**63 for _ in range(100)),
]
ROWS = [
    (RNG.choice("aaabc"), key, RNG.choice([0.5, 0.5, -1.0, RNG.random()]))
    for key in KEYS
]


@pytest.fixture(params=["few buckets", "too many buckets to collect"], autouse=True)
def buckets(request, monkeypatch):
    if request.param != "few buckets":
        monkeypatch.setattr(lookup, "BROADCAST_ROWS", 1)
        monkeypatch.setattr(positions, "MAX_BROADCAST_BYTES", 2_000)


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "team string, key bigint, loss double")


def expected_positions(sort_key):
    expected = set()
    sorted_rows = sorted(ROWS, key=lambda row: (row[0], sort_key(row)))
    for _, group in groupby(sorted_rows, lambda row: row[0]):
        group = list(group)
        expected |= {(*row, position, len(group)) for position, row in enumerate(group)}
    return expected


def collect_as_set(df):
    return set(map(tuple, df.collect()))


def test_number_by_key_handles_dense_sparse_and_extreme_keys(rows):
    assert collect_as_set(number_by_key(rows, "key", ["team"])) == expected_positions(
        lambda row: row[1]
    )
    ungrouped = number_by_key(rows, "key").orderBy("position").collect()
    assert [(row.position, row.key) for row in ungrouped] == list(
        enumerate(sorted(KEYS))
    )


def test_number_by_columns_handles_multiple_partitions_and_ties(spark, rows):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = collect_as_set(number_by_columns(rows, ["loss", "key"], ["team"]))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert actual == expected_positions(lambda row: (row[2], row[1]))


def test_random_order_is_permutation_determined_by_seed(rows):
    baseline = collect_as_set(number_randomly(rows, "key", 1, ["team"]))
    assert {(row[0], *row[3:]) for row in baseline} == {
        (row[0], *row[3:]) for row in expected_positions(str)
    }
    assert (
        collect_as_set(number_randomly(rows.repartition(7), "key", 1, ["team"]))
        == baseline
    )
    assert (
        len(collect_as_set(number_randomly(rows, "key", 2, ["team"])) & baseline) < 15
    )


def test_random_order_is_independent_of_bucket_count(rows, monkeypatch):
    single_bucket_result = collect_as_set(number_randomly(rows, "key", 1, ["team"]))
    monkeypatch.setattr(positions, "BUCKET_ROWS", 16)
    assert (
        collect_as_set(number_randomly(rows, "key", 1, ["team"]))
        == single_bucket_result
    )


@pytest.mark.parametrize("odd_row", [(None, 1), ("a", None)])
def test_null_key_or_group_raises_instead_of_dropping_row(spark, odd_row):
    df = spark.createDataFrame([("a", 2), odd_row], "team string, key bigint")
    with pytest.raises(PySparkException, match="null key or group"):
        number_by_key(df, "key", ["team"]).collect()


def test_sparse_keys_are_bucketed_by_quantile(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", min(100, lookup.BROADCAST_ROWS))
    sparse_df = spark.range(2_000).selectExpr("xxhash64(id) AS key")
    bucketed_df = positions.with_key_offsets(sparse_df, "key", bucket_rows=128)
    offsets, sizes = zip(*sorted(bucketed_df.groupBy("offset").count().collect()))
    assert list(accumulate(sizes, initial=0)) == [*offsets, 2_000]
    assert len(sizes) < 20 and max(sizes) < 2 * 128


def test_even_chunks_are_aligned_to_given_multiple(rows, monkeypatch):
    monkeypatch.setattr(positions, "BUCKET_ROWS", 16)
    numbered_df = positions.number_in_even_chunks(rows, "key", "team", multiple=7)
    assert collect_as_set(numbered_df.drop("stretch")) == expected_positions(
        lambda row: row[1]
    )
    assert numbered_df.filter("stretch != position div 21").count() == 0
