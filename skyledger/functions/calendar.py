"""Calendar attributes of a date column, as the date dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_WIDTH = 9  # day and month names are blank-padded to the longest English name


def date_key(d: Column) -> Column:
    """Integer yyyymmdd key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week(d: Column) -> Column:
    """Weekday number with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(d) - 1).cast("int")


def day_name(d: Column) -> Column:
    """English weekday name padded with blanks to 9 characters ('Sunday   ')."""
    return F.rpad(F.date_format(d, "EEEE"), NAME_WIDTH, " ")


def month_name(d: Column) -> Column:
    """English month name padded with blanks to 9 characters ('May      ')."""
    return F.rpad(F.date_format(d, "MMMM"), NAME_WIDTH, " ")


def is_weekend(d: Column) -> Column:
    return day_of_week(d).isin(0, 6)


def month_start(d: Column) -> Column:
    """First day of the month of ``d``."""
    return F.trunc(d, "month")


def month_index(d: Column) -> Column:
    """Months since year 0, so consecutive months differ by one."""
    return (F.year(d) * 12 + F.month(d) - 1).cast("int")


def age_in_years(birth: Column, on: Column) -> Column:
    """Full years from ``birth`` to ``on``; a birthday counts on the day itself.

    A 29 February birthday is reached on 1 March in non-leap years, because
    (3, 1) is the first (month, day) after (2, 29).
    """
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))
    )
    return (F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def calendar_attributes(d: Column) -> list[Column]:
    """The date dimension's columns for a date column, in table order."""
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        day_of_week(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.month(d).cast("int").alias("month"),
        month_name(d).alias("month_name"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        is_weekend(d).alias("is_weekend"),
    ]
