"""Customer history: the first load plus every later extract, applied in time order.

The history is the one warehouse table that cannot be rebuilt from the
sources' current state.  Each batch stores the versions that it opens and is
committed before the next one starts, so a stopped replay resumes at the
first batch not yet applied and never applies a batch twice.

The versions lie in buckets of customer ids, so that a batch is compared only
with the buckets that its customers are in::

    <root>/opened_versions/version=<v>/bucket=<b>/part-*.parquet
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.scd2 import history_from_batches, initial_history, opened_versions, with_ends
from skyledger.sources.catalog import CUSTOMER_ATTRIBUTES, CUSTOMER_COLUMNS, SOURCE_DDL
from skyledger.sources.buckets import bucket_of
from skyledger.sources.tables import new_version, publish, read_log, table_path

FIRST_LOAD_TIME = _dt.datetime(2019, 1, 1)
OPENED = "opened_versions"
BUCKET_IDS = 1_000_000  # customer ids to a bucket
BROADCAST_IDS = 1_000_000  # a batch of at most so many rows picks its customers' versions before they are shuffled


def extract_times(extracts: DataFrame) -> list[_dt.datetime]:
    """Distinct extract times, ascending (one small row per extract)."""
    return [r[0] for r in extracts.select("extracted_at").distinct().orderBy("extracted_at").collect()]


def customer_batches(
    customers: DataFrame, extracts: DataFrame, first_load: _dt.datetime = FIRST_LOAD_TIME
) -> list[tuple[_dt.datetime, DataFrame]]:
    """The first load, then one batch per extract time, as (time, rows) in time order."""
    batches = [(first_load, customers.select(*CUSTOMER_COLUMNS))]
    for t in extract_times(extracts):
        batch = extracts.filter(F.col("extracted_at") == F.lit(t).cast("timestamp_ntz")).select(*CUSTOMER_COLUMNS)
        batches.append((t, batch))
    return batches


def _applied(spark: SparkSession, root: str) -> dict[str, str]:
    """Batch time -> stored version of the batches applied so far, oldest first (one log entry per batch)."""
    log = read_log(spark, root)
    if log is None:
        return {}
    entries = log.filter(F.array_contains("tables", OPENED)).select("version", "note").orderBy("version").collect()
    applied: dict[str, str] = {}
    for entry in entries:
        note = json.loads(entry["note"])
        if "batches" in note:  # a repair stores the versions of all batches anew
            applied = dict.fromkeys(note["batches"], entry["version"])
        else:
            applied[note["batch"]] = entry["version"]
    return dict(sorted(applied.items()))


def apply_batches(
    spark: SparkSession,
    root: str,
    batches: list[tuple[_dt.datetime, DataFrame]],
    stop_after: int | None = None,
) -> DataFrame:
    """Apply the batches not yet in the history under ``root``; return the history.

    Every batch is compared with the latest version of each customer, and
    only the versions it opens are written and committed, before the next
    batch starts.  ``stop_after`` limits how many pending batches this call
    applies (a planned stop); the next call resumes.
    """
    applied = _applied(spark, root)
    pending = sorted(((t, b) for t, b in batches if t.isoformat() not in applied), key=lambda tb: tb[0])
    if applied and pending and pending[0][0].isoformat() <= max(applied):
        raise ValueError(f"batch {pending[0][0]} is not newer than the newest applied batch {max(applied)}")
    for t, batch in pending[:stop_after]:
        if applied:
            versions = _stored(spark, root, applied, _buckets(batch))
            if batch.count() <= BROADCAST_IDS:
                versions = versions.join(F.broadcast(batch.select("customer_id").distinct()), "customer_id", "left_semi")
            opened = opened_versions(versions, batch, "customer_id", CUSTOMER_ATTRIBUTES, t)
        else:
            first = initial_history(batch, "customer_id", CUSTOMER_ATTRIBUTES, t)
            opened = first.select("customer_id", *CUSTOMER_ATTRIBUTES, "valid_from")
        applied[t.isoformat()] = _store(spark, root, opened, {"batch": t.isoformat()})
    if not applied:
        raise ValueError("no customer batch has been applied")
    return with_ends(_stored(spark, root, applied), "customer_id", CUSTOMER_ATTRIBUTES)


def _buckets(batch: DataFrame) -> list[int]:
    """The buckets that a batch has customers in."""
    return [r[0] for r in batch.select(bucket_of("customer_id", BUCKET_IDS)).distinct().collect()]


def _store(spark: SparkSession, root: str, opened: DataFrame, note: dict) -> str:
    """Commit opened versions, one file or a few for each bucket."""
    bucketed = opened.withColumn("bucket", bucket_of("customer_id", BUCKET_IDS)).repartition("bucket")
    return publish(spark, root, {OPENED: bucketed}, note=note, partition_by={OPENED: ["bucket"]}, version=f"version={new_version()}")


def _stored(spark: SparkSession, root: str, applied: dict[str, str], buckets: list[int] | None = None) -> DataFrame:
    """The versions opened by the applied batches; with ``buckets``, only those files are read."""
    schema = f"{SOURCE_DDL['customers']}, valid_from TIMESTAMP_NTZ, version STRING, bucket BIGINT"
    folders = [table_path(root, OPENED, v) for v in sorted(set(applied.values()))]
    stored = spark.read.schema(schema).option("basePath", f"{root}/{OPENED}").parquet(*folders)
    if buckets is not None:
        stored = stored.filter(F.col("bucket").isin(buckets))
    return stored.drop("version", "bucket")


def applied_batches(spark: SparkSession, root: str) -> list[str]:
    return list(_applied(spark, root))


def replay_customer_history(
    spark: SparkSession, root: str, customers: DataFrame, extracts: DataFrame, stop_after: int | None = None
) -> DataFrame:
    """Bring the persisted customer history up to date with every batch."""
    return apply_batches(spark, root, customer_batches(customers, extracts), stop_after=stop_after)


def batches_table(customers: DataFrame, extracts: DataFrame, first_load: _dt.datetime = FIRST_LOAD_TIME) -> DataFrame:
    """All batches as one table with a ``batch_time`` column."""
    first = customers.select(*CUSTOMER_COLUMNS, F.lit(first_load).cast("timestamp_ntz").alias("batch_time"))
    later = extracts.select(*CUSTOMER_COLUMNS, F.col("extracted_at").alias("batch_time"))
    return first.unionByName(later)


def history_in_one_pass(customers: DataFrame, extracts: DataFrame) -> DataFrame:
    """The replay's final history computed with one window per customer (no persistence)."""
    return history_from_batches(batches_table(customers, extracts), "customer_id", CUSTOMER_ATTRIBUTES)


def repair_history(spark: SparkSession, root: str, missed: _dt.datetime, batches: DataFrame) -> DataFrame:
    """Apply a batch that was missed to a history that later ones were applied to; return the repaired history.

    ``batches`` holds the rows of all batches with their ``batch_time``.  Only
    customers of the missed batch are compared again, over the batches applied
    so far and the missed one; the versions of all others are taken over.  The
    repaired versions are committed together, with the batch recorded as
    applied, so a second call changes nothing.
    """
    applied = _applied(spark, root)
    if not applied:
        raise ValueError("there is no history to repair")
    if missed.isoformat() not in applied:
        times = sorted([*applied, missed.isoformat()])
        known = batches.filter(F.col("batch_time").isin([_dt.datetime.fromisoformat(t) for t in times]))
        affected = batches.filter(F.col("batch_time") == F.lit(missed).cast("timestamp_ntz")).select("customer_id").distinct()
        again = history_from_batches(known.join(affected, "customer_id", "left_semi"), "customer_id", CUSTOMER_ATTRIBUTES)
        stored = _stored(spark, root, applied)
        others = stored.join(affected, "customer_id", "left_anti")
        repaired = others.unionByName(again.select(*stored.columns))
        applied = dict.fromkeys(times, _store(spark, root, repaired, {"batches": times}))
    return with_ends(_stored(spark, root, applied), "customer_id", CUSTOMER_ATTRIBUTES)


def history_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Versions found in only one of two histories: ``change`` is removed or added.  NULL equals NULL."""
    both = old.withColumn("change", F.lit("removed")).unionByName(new.withColumn("change", F.lit("added")))
    single = both.groupBy(*old.columns).agg(F.count(F.lit(1)).alias("_n"), F.any_value("change").alias("change")).filter("_n = 1")
    return single.select("change", *old.columns)
