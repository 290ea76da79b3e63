"""Staging mirror: create once, replace atomically, refuse schema drift."""

import pytest
from pyspark.sql import functions as F

from skyledger.sources import staging
from skyledger.sources.catalog import read_source


def test_load_replaces_rows_and_empty_source_empties(spark, data_dir, scratch_dir):
    src = read_source(spark, f"{data_dir}/sf0.001", "airports")
    staging.create_staging_table(spark, scratch_dir, "airports", src.schema)
    table, n = staging.truncate_and_load(spark, scratch_dir, "airports", src)
    assert n == src.count() == table.count()
    table, n = staging.truncate_and_load(spark, scratch_dir, "airports", src.limit(0))
    assert n == 0 and table.count() == 0


def test_schema_drift_fails_and_keeps_previous_rows(spark, data_dir, scratch_dir):
    src = read_source(spark, f"{data_dir}/sf0.001", "airports")
    staging.create_staging_table(spark, scratch_dir, "airports", src.schema)
    staging.truncate_and_load(spark, scratch_dir, "airports", src)
    with pytest.raises(ValueError, match="schema"):
        staging.truncate_and_load(spark, scratch_dir, "airports", src.withColumn("extra", F.lit(1)))
    with pytest.raises(ValueError, match="schema"):
        staging.truncate_and_load(spark, scratch_dir, "airports", src.withColumn("latitude", F.col("latitude").cast("string")))
    assert staging.staging_table(spark, scratch_dir, "airports").count() == src.count()


def test_failed_write_keeps_previous_rows(spark, data_dir, scratch_dir):
    src = read_source(spark, f"{data_dir}/sf0.001", "airports")
    staging.create_staging_table(spark, scratch_dir, "airports", src.schema)
    staging.truncate_and_load(spark, scratch_dir, "airports", src)
    failing = src.withColumn("city", F.when(F.col("airport_id") > 0, F.raise_error(F.lit("write failed"))).otherwise(F.col("city")).cast("string"))
    with pytest.raises(Exception):
        staging.truncate_and_load(spark, scratch_dir, "airports", failing)
    assert staging.staging_table(spark, scratch_dir, "airports").count() == src.count()


def test_existing_staging_table_is_left_as_is(spark, data_dir, scratch_dir):
    src = read_source(spark, f"{data_dir}/sf0.001", "airports")
    staging.create_staging_table(spark, scratch_dir, "airports", src.schema)
    staging.truncate_and_load(spark, scratch_dir, "airports", src)
    staging.create_staging_table(spark, scratch_dir, "airports", src.schema)
    assert staging.staging_table(spark, scratch_dir, "airports").count() == src.count()


def test_mirror_reports_rows_per_table(spark, data_dir, scratch_dir):
    tables, report = staging.mirror_sources(spark, f"{data_dir}/sf0.001", scratch_dir, register_views=False)
    counts = {r["table_name"]: r["rows_loaded"] for r in report.collect()}
    assert set(counts) == set(tables)
    assert counts["flight_bookings"] == read_source(spark, f"{data_dir}/sf0.001", "flight_bookings").count()


def test_required_and_length_constraints_fail_the_load(spark, data_dir, scratch_dir):
    src = read_source(spark, f"{data_dir}/sf0.001", "airports")
    staging.create_staging_table(
        spark, scratch_dir, "airports", src.schema, required=["airport_id"], max_lengths={"airport_name": 200}
    )
    staging.truncate_and_load(spark, scratch_dir, "airports", src)
    nulls = src.withColumn("airport_id", F.when(F.col("airport_id") > 0, F.lit(None)).otherwise(F.col("airport_id")).cast("bigint"))
    with pytest.raises(Exception, match="is NULL"):
        staging.truncate_and_load(spark, scratch_dir, "airports", nulls)
    long_names = src.withColumn("airport_name", F.repeat(F.lit("x"), 201))
    with pytest.raises(Exception, match="longer than 200"):
        staging.truncate_and_load(spark, scratch_dir, "airports", long_names)
    assert staging.staging_table(spark, scratch_dir, "airports").count() == src.count()
