"""Load staging under the rules of the source's own catalogue: text lengths and NOT NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.catalog import SOURCE_TABLES
from skyledger.sources.staging import create_staging_table, stored_source, truncate_and_load
from skyledger.sources.tables import run_concurrently

REPORT_DDL = (
    "table_name STRING, column_name STRING, staging_type STRING, not_null BOOLEAN, "
    "null_violations BIGINT, length_violations BIGINT, table_loaded BOOLEAN"
)


def column_rule(entry) -> tuple[str | None, bool, int | None]:
    """(staging type, NOT NULL, longest text) of a catalogue row; a column without one has no rules."""
    if entry is None:
        return None, False, None
    not_null = entry["is_nullable"] != "YES"
    if entry["data_type"] != "character varying":
        return entry["data_type"], not_null, None
    limit = entry["character_maximum_length"]
    if limit is None or limit <= 0:
        return "varchar", not_null, None
    return f"varchar({limit})", not_null, limit


def load_under_constraints(spark: SparkSession, source_dir: str, staging_root: str, source_columns: DataFrame) -> DataFrame:
    """Replace each staging table whose source keeps its rules, and report every column's violations.

    Blanks at the end of a text do not count towards its length; those beyond
    the limit are cut.  A table with a violation is refused and keeps its
    previous staging rows.  Tables are decided and loaded on their own.
    """
    catalogue = {(r["table_name"], r["column_name"]): r for r in source_columns.collect()}  # one row per source column

    def load(name: str) -> list[tuple]:
        source = stored_source(spark, source_dir, name)
        rules = {c: column_rule(catalogue.get((name, c))) for c in source.columns}
        counts = []
        for i, (c, (_, not_null, limit)) in enumerate(rules.items()):
            is_null = F.col(c).isNull() if not_null else F.lit(False)
            too_long = F.length(F.rtrim(F.col(c))) > limit if limit else F.lit(False)
            counts += [F.count_if(is_null).alias(f"nulls_{i}"), F.count_if(too_long).alias(f"long_{i}")]
        found = source.agg(*counts).first()
        passed = not any(found)
        create_staging_table(spark, staging_root, name, source.schema)
        if passed:
            cut = {c: F.substring(c, 1, limit) for c, (_, _, limit) in rules.items() if limit}
            truncate_and_load(spark, staging_root, name, source.withColumns(cut) if cut else source)
        return [
            (name, c, kind, not_null, found[f"nulls_{i}"], found[f"long_{i}"], passed)
            for i, (c, (kind, not_null, _)) in enumerate(rules.items())
        ]

    report = [row for part in run_concurrently(load, list(SOURCE_TABLES)) for row in part]
    return spark.createDataFrame(report, REPORT_DDL)
