import math
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from trainfeed.operators.sampling import assign_split, sample_by_key
from trainfeed.queries.datasets import repartition_rows


def splits(df, **options):
    return dict(df.select("id", assign_split("id", **options)).collect())


def test_split_depends_on_weights_and_seed_but_not_partitioning(spark):
    df = spark.range(8000)
    weights = {"a": 6, "never": 0, "b": 3, "c": 1, "nor this": 0}
    baseline = splits(df, weights=weights)
    sizes = Counter(baseline.values())
    assert sizes.keys() == {"a", "b", "c"}
    assert all(abs(size - 800 * weights[name]) < 180 for name, size in sizes.items())
    assert splits(df.repartition(7), weights=weights) == baseline
    assert splits(df, weights=weights, seed=1) != baseline


@pytest.mark.parametrize("weights", [(-1, 2), (0, 0), (math.nan, 1), (math.inf, 1), ()])
def test_split_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        assign_split("id", dict(zip("ab", weights)))


def test_split_rejects_null_key(spark):
    with pytest.raises(PySparkException, match="null id"):
        splits(spark.createDataFrame([(None,)], "id bigint"))


def test_sample_is_independent_of_split(spark):
    sizes = Counter(splits(sample_by_key(spark.range(20_000), "id", 0.1)).values())
    assert 1600 < sizes["train"] < 2000 and 140 < sizes["val"] < 260
