"""Date dimension edge cases."""

import datetime as dt

from skyledger.plans import warehouse
from skyledger.sources.catalog import source_schema


def flights(spark, dates):
    rows = [(1, "F1", "1A", None, 1, None, 1, 2, None, d, None, None, None, None) for d in dates]
    return spark.createDataFrame(rows, source_schema("flight_bookings"))


def stays(spark, pairs):
    rows = [(1, None, None, a, b, None, None, None) for a, b in pairs]
    return spark.createDataFrame(rows, source_schema("hotel_bookings"))


def by_date(df):
    return {r["full_date"]: r for r in df.collect()}


def test_iso_week_and_weekend(spark):
    d = by_date(warehouse.dim_date(flights(spark, [dt.date(2010, 1, 2)]), stays(spark, [])))
    r = d[dt.date(2010, 1, 2)]
    assert (r.date_key, r.day_of_week, r.week_of_year, r.year, r.is_weekend) == (20100102, 6, 53, 2010, True)


def test_sunday_and_name_padding(spark):
    d = by_date(warehouse.dim_date(flights(spark, [dt.date(2010, 5, 2)]), stays(spark, [])))
    r = d[dt.date(2010, 5, 2)]
    assert (r.day_of_week, r.day_name, r.month_name, r.quarter) == (0, "Sunday   ", "May      ", 2)


def test_leap_day_spine(spark):
    d = warehouse.dim_date(flights(spark, [dt.date(2012, 2, 28), dt.date(2012, 3, 1)]), stays(spark, []))
    assert sorted(by_date(d)) == [dt.date(2012, 2, 28), dt.date(2012, 2, 29), dt.date(2012, 3, 1)]


def test_one_table_empty_and_check_out_extends(spark):
    d = warehouse.dim_date(flights(spark, []), stays(spark, [(dt.date(2020, 1, 1), dt.date(2020, 1, 3))]))
    assert len(by_date(d)) == 3


def test_empty_or_inverted_gives_no_rows(spark):
    assert warehouse.dim_date(flights(spark, []), stays(spark, [])).count() == 0
    inverted = stays(spark, [(dt.date(2020, 1, 5), dt.date(2020, 1, 3))])
    assert warehouse.dim_date(flights(spark, []), inverted).count() == 0


def test_age_counts_birthdays_on_the_day_and_leap_birthdays_on_march_first(spark):
    from pyspark.sql import functions as F

    from skyledger.functions.calendar import age_in_years
    from skyledger.plans.analytics import age_band

    cases = [
        (dt.date(2000, 2, 29), dt.date(2001, 2, 28), 0),
        (dt.date(2000, 2, 29), dt.date(2001, 3, 1), 1),
        (dt.date(2000, 2, 29), dt.date(2004, 2, 29), 4),
        (dt.date(1990, 6, 15), dt.date(2008, 6, 15), 18),
        (dt.date(1990, 6, 15), dt.date(2008, 6, 14), 17),
    ]
    df = spark.createDataFrame([(b, o) for b, o, _ in cases], "b date, o date")
    got = [r[0] for r in df.select(age_in_years(F.col("b"), F.col("o"))).collect()]
    assert got == [a for _, _, a in cases]
    bands = spark.createDataFrame([(17,), (18,), (29,), (30,), (44,), (45,), (64,), (65,), (None,)], "a int")
    assert [r[0] for r in bands.select(age_band(F.col("a"))).collect()] == [
        "0-17", "18-29", "18-29", "30-44", "30-44", "45-64", "45-64", "65+", None
    ]
