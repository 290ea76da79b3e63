"""Packed columns keep their order and come back exactly."""

from pyspark.sql import functions as F

from compare import rows_of
from skyledger.operators import codes
from skyledger.sources import buckets

DDL = "id long, k long, day int, text string, never long, price int, last long"
VALUES = {"k": range(1, 1 << 40), "day": range(20240101, 20240132), "text": ["", "9 h", "é"], "never": range(0), "last": range(-5, 5)}


def made_up_rows():
    """Rows with many ties, NULLs and both ends of every range, made up for the test."""
    k, day, text, last = (1, (1 << 40) - 1, None), (20240101, 20240131, None), ("", "9 h", "é", None), (-5, 4, None)
    return [(i % 2, k[i % 3], day[i // 3 % 3], text[i // 9 % 4], None, i % 5 or None, last[i // 36 % 3]) for i in range(400)]


def test_packed_columns_are_restored_and_sort_alike(spark):
    df = spark.createDataFrame(made_up_rows(), DDL)
    narrow, restore = codes.pack(df, VALUES)
    assert len(narrow.columns) == 4  # id, one number for four columns, price, one number
    assert restore(narrow).schema.simpleString() == df.schema.simpleString() and rows_of(restore(narrow)) == rows_of(df)
    ordered = restore(narrow.orderBy(*[F.col(c).asc_nulls_last() for c in narrow.columns])).collect()
    assert ordered == df.orderBy(*[F.col(c).asc_nulls_last() for c in df.columns]).collect()


def test_columns_that_need_more_than_one_number(spark):
    df = spark.createDataFrame([(1, 2, 3), (None, 1 << 40, None)], "a long, b long, c long")
    narrow, restore = codes.pack(df, {c: range(1, (1 << 40) + 1) for c in df.columns})
    assert len(narrow.columns) == 3 and rows_of(restore(narrow)) == rows_of(df)


def test_texts_are_packed_only_if_few(spark, monkeypatch):
    df = spark.createDataFrame([("b", "x"), ("a", None), ("b", "x")], "s string, t string")
    assert codes.few_texts(df, ("s", "t")) == {"s": ["a", "b"], "t": ["x"]}
    monkeypatch.setattr(codes, "FEW_TEXTS", 2)
    assert codes.few_texts(df, ("s", "t")) == {}


def test_buckets_written_with_packed_columns_have_the_same_keys(spark, scratch_dir):
    df = spark.createDataFrame(made_up_rows(), DDL)
    tables = []
    for name, values in (("plain", None), ("packed", VALUES)):
        segments = buckets.write_buckets(df, f"{scratch_dir}/{name}", "v", 1, ["id"], values=values)
        tables.append(rows_of(buckets.read_buckets(spark, f"{scratch_dir}/{name}", segments, df.schema, "key")))
    assert tables[0] == tables[1]
