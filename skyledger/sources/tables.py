"""Versioned, atomically published Parquet tables.

A Parquet overwrite is not atomic: a failed overwrite can leave a table empty,
and a table cannot be overwritten while it is being read.  Jobs therefore
write every result into a fresh version folder and only then append one entry
to the root's commit log (``_log``).  Readers take the newest logged version,
so they always see a complete set of tables: either the previous one or the
new one, never a partial write.  Several tables published in one call share a
version, which keeps surrogate keys of dimensions and facts in agreement.

Each entry also keeps the tables' row counts, taken while they were written.
Old versions stay until ``expire_versions`` removes them.

Layout under a root::

    <root>/<table>/<version>/part-*.parquet
    <root>/_log/part-*.parquet      one row per publish: version, tables, note, row counts
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LOG_DDL = "version STRING, committed_at TIMESTAMP_NTZ, tables ARRAY<STRING>, note STRING, row_counts MAP<STRING, BIGINT>"

# Folders that this process wrote: expiry removes no others.
_WRITTEN: set[str] = set()


def note_written(folder: str) -> None:
    """Remember that this process is about to write ``folder``, which must be new."""
    _WRITTEN.add(folder)


def new_version() -> str:
    """A version id that sorts by creation time."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def read_log(spark: SparkSession, root: str) -> DataFrame | None:
    """The commit log of ``root``, or None when nothing was published yet."""
    try:
        return spark.read.schema(LOG_DDL).parquet(f"{root}/_log")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def latest_entry(spark: SparkSession, root: str, version: str | None = None) -> dict | None:
    """The newest log entry, or that of ``version``, as a dict (version, tables, note, row_counts), or None."""
    log = read_log(spark, root)
    if log is None:
        return None
    if version is not None:
        log = log.filter(F.col("version") == version)
    row = log.orderBy(F.col("version").desc()).limit(1).collect()
    if not row:
        return None
    entry = row[0].asDict()
    entry["note"] = json.loads(entry["note"]) if entry["note"] else {}
    return entry


def publish(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    note: dict | None = None,
    partition_by: dict[str, list[str]] | None = None,
    version: str | None = None,
    row_counts: dict[str, int] | None = None,
) -> str:
    """Write ``tables`` as one new version under ``root`` and commit it.

    The tables are written as concurrent Spark jobs (they are independent, and
    small tables would otherwise leave most executors idle); the commit log
    entry is appended only after all writes succeeded.  ``row_counts`` adds the
    counts of tables stored elsewhere.  Returns the version id.
    """
    version = version or new_version()
    partition_by = partition_by or {}
    counts = dict(row_counts or {})

    def write(item):
        name, df = item
        note_written(f"{root}/{name}/{version}")
        counter = Observation(f"rows of {name} {version}")
        writer = df.observe(counter, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", "zstd")
        if name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(f"{root}/{name}/{version}")
        counts[name] = int(counter.get["rows"])

    run_concurrently(write, list(tables.items()))
    entry = spark.createDataFrame(
        [(version, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), sorted(tables), json.dumps(note or {}), counts)],
        LOG_DDL,
    )
    entry.coalesce(1).write.mode("append").parquet(f"{root}/_log")
    return version


def run_concurrently(fn, items: list, max_workers: int = 8) -> list:
    """Apply ``fn`` to every item as concurrent Spark jobs; re-raise the first failure."""
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        futures = [pool.submit(fn, i) for i in items]
        return [f.result() for f in futures]


def table_path(root: str, name: str, version: str) -> str:
    return f"{root}/{name}/{version}"


def read_published(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame | None:
    """Read table ``name`` at ``version`` (default: the newest one holding it)."""
    if version is None:
        log = read_log(spark, root)
        if log is None:
            return None
        rows = (
            log.filter(F.array_contains("tables", name))
            .orderBy(F.col("version").desc())
            .limit(1)
            .collect()
        )
        if not rows:
            return None
        version = rows[0]["version"]
    return spark.read.parquet(table_path(root, name, version))


def materialize(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Publish one table and return it read back, so consumers do not recompute its plan."""
    version = publish(spark, root, {name: df})
    return spark.read.parquet(table_path(root, name, version))


def expire_versions(spark: SparkSession, root: str, keep: int = 2) -> list[str]:
    """Remove the tables of all but the ``keep`` newest versions under ``root``; return the removed folders.

    Only folders that this process wrote are removed.  The newest versions are
    never touched, so a stop at any time leaves them readable.
    """
    log = read_log(spark, root)
    if log is None:
        return []
    entries = log.select("version", "tables").orderBy(F.col("version").desc()).collect()  # one small row per publish
    return remove_written(spark, [table_path(root, name, e["version"]) for e in entries[keep:] for name in e["tables"]])


def remove_written(spark: SparkSession, folders: list[str]) -> list[str]:
    """Remove those of ``folders`` that this process wrote."""
    removed = [f for f in folders if f in _WRITTEN]
    for folder in removed:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        _WRITTEN.discard(folder)
    return removed
