"""Gap-free surrogate keys equal a global row_number under any partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import rows_of
from skyledger.operators.keys import with_bounded_row_number, with_surrogate_key
from skyledger.sources import buckets


def reference_keys(df, key, order_by):
    cols = list(order_by) + [c for c in df.columns if c not in order_by]
    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in cols])
    return df.select(F.row_number().over(w).cast("long").alias(key), *df.columns)


def as_rows(df):
    return rows_of(df)


def test_distributed_keys_match_row_number(spark):
    rows = [(i % 7 if i % 11 else None, f"s{i % 5}", i % 3) for i in range(400)]
    df = spark.createDataFrame(rows, "a int, b string, c int")
    expected = as_rows(reference_keys(df, "k", ["a"]))
    for parts in (1, 3, 8):
        got = with_surrogate_key(df.repartition(parts), "k", ["a"], partitions=parts)
        assert as_rows(got) == expected


def test_hot_group_of_copies_is_split_across_partitions(spark):
    # one row repeated to a third of the input, plus distinct rows
    hot = [(1, "same")] * 300
    rest = [(i, f"v{i}") for i in range(2, 602)]
    df = spark.createDataFrame(hot + rest, "id int, v string")
    got = with_surrogate_key(df, "k", ["id"], partitions=6)
    keys = [r["k"] for r in got.collect()]
    assert sorted(keys) == list(range(1, 901))
    assert as_rows(got) == as_rows(reference_keys(df, "k", ["id"]))


def test_string_ids_sort_in_binary_order(spark):
    df = spark.createDataFrame([("A",), ("9",), ("10",)], "aircraft_id string")
    got = {r["aircraft_id"]: r["k"] for r in with_surrogate_key(df, "k", ["aircraft_id"]).collect()}
    assert got == {"10": 1, "9": 2, "A": 3}
    small = {r["aircraft_id"]: r["k"] for r in with_bounded_row_number(df, "k", ["aircraft_id"]).collect()}
    assert small == got


def test_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert with_surrogate_key(df, "k", ["a"]).count() == 0


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.sampled_from(["x", "y", None])), max_size=60),
    st.integers(1, 5),
)
def test_keys_property(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b string")
    got = with_surrogate_key(df.repartition(parts), "k", ["b"], partitions=parts)
    assert as_rows(got) == as_rows(reference_keys(df, "k", ["b"]))


def test_more_rows_are_sorted_by_more_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(buckets, "TASK_ROWS", 100)
    table = spark.range(2_000).select(((F.col("id") * 7) % 2_000).alias("id"))
    segments = buckets.write_buckets(table, scratch_dir + "/t", "v", 10_000, ["id"], size=2_000)
    assert len(segments) > 10 and max(s[4] for s in segments) < 400
    got = buckets.read_buckets(spark, scratch_dir + "/t", segments, table.schema, "key").collect()
    assert sorted(tuple(r) for r in got) == [(i + 1, i) for i in range(2_000)]
