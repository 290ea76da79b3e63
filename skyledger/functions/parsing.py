"""Parsing of free-text booking fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def duration_minutes(text: Column) -> Column:
    """Minutes in a flight duration written '2h 05m' or '125 min'; NULL otherwise."""
    t = F.lower(F.trim(text))
    hm = F.regexp_extract(t, r"^(\d+)\s*h\s*(\d+)\s*m$", 1)
    mm = F.regexp_extract(t, r"^(\d+)\s*h\s*(\d+)\s*m$", 2)
    mins = F.regexp_extract(t, r"^(\d+)\s*min$", 1)
    return (
        F.when(hm != "", hm.cast("int") * 60 + mm.cast("int"))
        .when(mins != "", mins.cast("int"))
        .cast("int")
    )


def travel_class_norm(c: Column) -> Column:
    """Travel class in lower case without surrounding blanks."""
    return F.lower(F.trim(c))
