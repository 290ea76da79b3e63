"""Staging mirror: copy each source table, unchanged, into its own staging table.

* ``discover_schema``      lists the stored columns of each source.
* ``create_staging_table`` creates an empty staging table from the source
  schema only when none exists yet; an existing table is never dropped.
* ``truncate_and_load``    replaces all staging rows with the source rows.  The
  new rows go to a new version folder and are committed in one log append,
  so a failed load leaves the previous rows readable.  A source whose schema
  differs from staging (extra, missing, renamed or retyped column) is refused.
* ``mirror_sources``       does both for every source, committing each table on
  its own, and reports the rows loaded.

Each staging table lives under ``<staging_root>/<table>`` with its own log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.sources.catalog import SOURCE_TABLES, source_path
from skyledger.sources.tables import latest_entry, publish, run_concurrently, table_path

SCHEMA_DDL = "table_name STRING, column_position INT, column_name STRING, data_type STRING, is_nullable BOOLEAN"


def schema_rows(name: str, schema: StructType) -> list[tuple]:
    return [(name.lower(), i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]


def stored_schema(spark: SparkSession, source_dir: str, name: str) -> StructType:
    """The schema stored in a source table's files (read from file metadata only)."""
    return spark.read.parquet(source_path(source_dir, name)).schema


def stored_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table with the schema its files have now, so that a changed one does not go unseen."""
    return spark.read.schema(stored_schema(spark, source_dir, name)).parquet(source_path(source_dir, name))


def discover_schema(spark: SparkSession, source_dir: str, names=SOURCE_TABLES) -> DataFrame:
    """One row per column of each source table, in stored order, with its Spark type."""
    rows = [r for name in names for r in schema_rows(name, stored_schema(spark, source_dir, name))]
    return spark.createDataFrame(rows, SCHEMA_DDL)


def _table_root(staging_root: str, name: str) -> str:
    return f"{staging_root}/{name}"


def _entry(spark: SparkSession, staging_root: str, name: str) -> dict | None:
    return latest_entry(spark, _table_root(staging_root, name))


def staging_table(spark: SparkSession, staging_root: str, name: str) -> DataFrame | None:
    """The current staging table ``name``, or None if it was never created."""
    entry = _entry(spark, staging_root, name)
    if entry is None:
        return None
    return spark.read.parquet(table_path(_table_root(staging_root, name), name, entry["version"]))


def create_staging_table(
    spark: SparkSession,
    staging_root: str,
    name: str,
    schema: StructType,
    required: Sequence[str] = (),
    max_lengths: dict[str, int] | None = None,
) -> StructType:
    """Create an empty staging table with ``schema`` unless one exists; return the staging schema.

    ``required`` columns must never be NULL and ``max_lengths`` bounds the
    length of text columns (the source's NOT NULL and VARCHAR(n)); both are
    kept with the table and enforced by every later load.
    """
    existing = staging_table(spark, staging_root, name)
    if existing is not None:
        return existing.schema
    empty = spark.createDataFrame([], schema)
    note = {"rows": 0, "created": True, "required": list(required), "max_lengths": dict(max_lengths or {})}
    publish(spark, _table_root(staging_root, name), {name: empty}, note=note)
    return schema


def same_columns(a: StructType, b: StructType) -> bool:
    """Same column names, order and types (nullability is not compared)."""
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def enforce_constraints(df: DataFrame, name: str, required: Sequence[str], max_lengths: dict[str, int]) -> DataFrame:
    """Fail the load on a NULL in a required column or an over-long text value.

    The checks run inside the write job (``raise_error``), so a violating load
    fails before its commit and readers keep the previous rows.
    """
    if not required and not max_lengths:
        return df
    out = []
    for c in df.columns:
        col = F.col(c)
        checked = col
        if c in max_lengths:
            limit = int(max_lengths[c])
            checked = F.when(
                F.length(col) > limit, F.raise_error(F.lit(f"{name}.{c} is longer than {limit} characters"))
            ).otherwise(checked)
        if c in required:
            checked = F.when(col.isNull(), F.raise_error(F.lit(f"{name}.{c} is NULL"))).otherwise(checked)
        out.append(checked.alias(c) if checked is not col else col)
    return df.select(*out)


def _replace(spark: SparkSession, staging_root: str, name: str, source: DataFrame, entry: dict | None):
    """Write ``source`` as the next version of staging ``name`` and commit it; return (table, rows)."""
    note = entry["note"] if entry else {}
    required, max_lengths = note.get("required", []), note.get("max_lengths", {})
    if entry is not None:
        current = spark.read.parquet(table_path(_table_root(staging_root, name), name, entry["version"]))
        if not same_columns(current.schema, source.schema):
            raise ValueError(
                f"schema of source {name} differs from staging: {source.schema.simpleString()} "
                f"vs {current.schema.simpleString()}"
            )
    counter = Observation(f"load_{name}")
    checked = enforce_constraints(source, name, required, max_lengths)
    observed = checked.observe(counter, F.count(F.lit(1)).alias("rows"))
    root = _table_root(staging_root, name)
    version = publish(spark, root, {name: observed}, note={"required": required, "max_lengths": max_lengths})
    loaded = int(counter.get["rows"])
    return spark.read.parquet(table_path(root, name, version)), loaded


def truncate_and_load(spark: SparkSession, staging_root: str, name: str, source: DataFrame) -> tuple[DataFrame, int]:
    """Replace every row of staging table ``name`` with ``source``; return (table, rows loaded)."""
    entry = _entry(spark, staging_root, name)
    if entry is None:
        raise ValueError(f"staging table {name} does not exist; create it first")
    return _replace(spark, staging_root, name, source, entry)


def load_source(spark: SparkSession, source_dir: str, staging_root: str, name: str) -> tuple[DataFrame, int]:
    """Create staging ``name`` if needed, then load it from its source."""
    source = stored_source(spark, source_dir, name)
    create_staging_table(spark, staging_root, name, source.schema)
    return truncate_and_load(spark, staging_root, name, source)


def _load_one(spark: SparkSession, source_dir: str, staging_root: str, name: str) -> tuple[DataFrame, int]:
    """Load ``name``: the first load of a missing staging table creates it with the source schema."""
    source = stored_source(spark, source_dir, name)
    return _replace(spark, staging_root, name, source, _entry(spark, staging_root, name))


def mirror_sources(
    spark: SparkSession, source_dir: str, staging_root: str, names=SOURCE_TABLES, register_views: bool = True
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load every source into staging, each committed on its own.

    The loads run as concurrent Spark jobs.  Returns the staging tables read
    back and a (table_name, rows_loaded) report.  A failing table fails the
    job; tables already loaded stay loaded and the failed one keeps its
    previous rows.
    """
    names = list(names)
    loaded = run_concurrently(lambda n: _load_one(spark, source_dir, staging_root, n), names)
    tables, report = {}, []
    for name, (table, rows) in zip(names, loaded):
        tables[name] = table
        report.append((name.lower(), rows))
        if register_views:
            table.createOrReplaceTempView(name)
    return tables, spark.createDataFrame(report, "table_name STRING, rows_loaded BIGINT")
