"""Jobs without SQL statements checked against direct Python computations on small tables."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from skyledger import jobs
from skyledger.sources.catalog import SOURCE_DDL, read_source, source_schema


@pytest.fixture(scope="module")
def src(data_dir):
    return f"{data_dir}/sf0.001"


def test_discover_and_create_staging_schema(spark, src):
    found = [tuple(r) for r in jobs.discover_schema(spark, src).collect()]
    expected = [
        (name, i + 1, f.name, f.dataType.simpleString(), True)
        for name in SOURCE_DDL
        for i, f in enumerate(source_schema(name).fields)
    ]
    assert sorted(found) == sorted(expected)
    created = [tuple(r) for r in jobs.create_staging_table(spark, src).collect()]
    assert sorted(created) == sorted(e[:4] for e in expected)


def test_upsert_keeps_latest_then_highest_price(spark, src):
    best = {}
    for r in read_source(spark, src, "flight_bookings").collect():
        k = (r.trip_id, r.flight_number, r.seat_number)
        rank = (r.booked_at is not None, r.booked_at or dt.datetime.min, r.price is not None, r.price or 0)
        if k not in best or rank > best[k]:
            best[k] = rank
    got = jobs.upsert_flight_seats(spark, src).collect()
    assert len(got) == len(best)
    for r in got:
        k = (r.trip_id, r.flight_number, r.seat_number)
        assert (r.booked_at is not None, r.booked_at or dt.datetime.min, r.price is not None, r.price or 0) == best[k]


def test_profile_matches_direct_counts(spark, src):
    got = {(r.table_name, r.column_name): r for r in jobs.source_profile(spark, src).collect()}
    for name in ("airports", "hotel_bookings"):
        t = pq.read_table(f"{src}/{name}.parquet").to_pylist()
        for col in t[0]:
            values = [row[col] for row in t]
            present = [v for v in values if v is not None]
            r = got[(name, col)]
            assert r.row_count == len(values)
            assert r.null_count == len(values) - len(present)
            assert r.distinct_count == len(set(present))
            if isinstance(present[0], str):
                assert r.padded_count == sum(1 for v in present if v.startswith(" ") or v.endswith(" "))
                assert (r.min_value, r.max_value) == (min(present), max(present))
            else:
                assert r.padded_count is None
