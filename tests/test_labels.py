from collections import Counter

import pytest
from pyspark.errors import PySparkException

from trainfeed.operators import lookup
from trainfeed.operators.labels import LabelDictionary
from trainfeed.settings import default_settings

SORTED_LABELS = [
    "",
    " a",
    "10",
    "2",
    "B",
    "a",
    "b",
    "e\u0301",
    "\u00e9",
    "\uff57",
    "\U0001f33c",
]


def create_labelled_df(spark, labels, label_type="string"):
    return spark.createDataFrame(list(enumerate(labels)), f"id int, label {label_type}")


def collect_label_indices(dictionary, df, **options):
    return [
        row.label_index
        for row in dictionary.encode(df, **options).orderBy("id").collect()
    ]


@pytest.mark.parametrize("broadcast_rows", [lookup.BROADCAST_ROWS, 3])
def test_labels_are_indexed_by_code_point_with_or_without_broadcast(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", broadcast_rows)
    labels = SORTED_LABELS[::-1] + ["b"] * 20 + [None] * 5
    df = create_labelled_df(spark, labels)
    original = LabelDictionary.build(df)
    for dictionary in (original, LabelDictionary.of(original.table)):
        assert dictionary.n_classes == len(SORTED_LABELS)
        assert dictionary.fits_broadcast == (broadcast_rows > 3)
        expected = [
            None if label is None else SORTED_LABELS.index(label) for label in labels
        ]
        assert collect_label_indices(dictionary, df) == expected


def test_skewed_label_is_not_shuffled_when_joining_large_dictionary(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 10)
    df = spark.range(0, 900, 1, 4).selectExpr("id", "if(id % 3 = 0, -1, id) AS label")
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        encoded_df = (
            LabelDictionary.build(df).encode(df).selectExpr("*", "spark_partition_id()")
        )
        rows_per_partition = Counter(
            partition for *_, index, partition in encoded_df.collect() if index == 0
        )
    assert sorted(rows_per_partition.values()) == [75] * 4


def test_long_labels_are_not_truncated_or_broadcast(spark):
    df = create_labelled_df(spark, ["z" * 5000 + "b", "a", "z" * 5000 + "a"])
    dictionary = LabelDictionary.build(df)
    assert not dictionary.fits_broadcast
    assert collect_label_indices(dictionary, df) == [2, 0, 1]


def test_numeric_labels_sort_as_numbers(spark):
    df = create_labelled_df(spark, [2, 10, 1], "int")
    assert collect_label_indices(LabelDictionary.build(df), df) == [1, 2, 0]


@pytest.mark.parametrize(
    ("label", "message"), [(None, "no_label"), ("A", "unknown_label: A")]
)
def test_strict_encoding_fails_on_null_or_unknown_label(spark, label, message):
    dictionary = LabelDictionary.build(create_labelled_df(spark, ["a"]))
    assert collect_label_indices(
        dictionary, create_labelled_df(spark, ["a"]), strict=True
    ) == [0]
    with pytest.raises(PySparkException, match=message):
        collect_label_indices(
            dictionary, create_labelled_df(spark, ["a", label]), strict=True
        )
