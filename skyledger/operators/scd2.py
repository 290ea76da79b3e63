"""Slowly changing dimension Type 2: keep every version of a keyed record.

History columns are the key, the tracked attributes, then ``updated_at``,
``valid_from`` and ``valid_to`` (NULL while the version is open).  Ranges are
half-open ``[valid_from, valid_to)``.  One timestamp ``as_of`` stamps a whole
batch.  Rules for a batch (the "check all columns" strategy):

* key without an open version          -> open a new version at ``as_of``
* open version, all attributes equal   -> nothing (NULL equals NULL)
* open version, any attribute differs  -> close it at ``as_of``, open a new one
* open version whose key is absent     -> stays open (deletes are ignored)

Closed versions never change, so re-applying a batch changes nothing.
Change detection compares attribute structs with NULL-safe equality; hashing
or concatenating would treat ('a', NULL) and (NULL, 'a') as equal.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALIDITY = ("updated_at", "valid_from", "valid_to")


def _ts(as_of: _dt.datetime):
    return F.lit(as_of).cast("timestamp_ntz")


def initial_history(source: DataFrame, key: str, attributes: Sequence[str], as_of: _dt.datetime) -> DataFrame:
    """First snapshot: every source row opens a version stamped ``as_of``.

    A NULL or repeated key is an error, not a row.  The check is part of the
    plan (one partial aggregate per key), so it costs no extra job.
    """
    t = _ts(as_of)
    row = F.struct(*[F.col(a) for a in attributes])
    grouped = source.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.any_value(row).alias("_row"))
    bad = F.col(key).isNull() | (F.col("_n") > 1)
    checked = F.when(
        bad, F.raise_error(F.concat(F.lit(f"initial snapshot: NULL or repeated {key} "), F.coalesce(F.col(key).cast("string"), F.lit("NULL"))))
    ).otherwise(F.col("_row"))
    return grouped.select(key, checked.alias("_row")).select(
        key,
        *[F.col(f"_row.{a}").alias(a) for a in attributes],
        t.alias("updated_at"),
        t.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )


def collapse_batch(batch: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """One row per key: exact repeats count once; two different rows for a key are an error.

    Uses min and max of the attribute struct per key, which aggregate partially
    before the shuffle, so a hot key costs one row per task.
    """
    row = F.struct(*[F.col(a) for a in attributes])
    grouped = batch.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    conflict = F.col(key).isNull() | ~F.col("_lo").eqNullSafe(F.col("_hi"))
    checked = F.when(
        conflict,
        F.raise_error(F.concat(F.lit(f"conflicting batch rows for {key} "), F.coalesce(F.col(key).cast("string"), F.lit("NULL")))),
    ).otherwise(F.col("_lo"))
    return grouped.select(key, checked.alias("_row")).select(key, *[F.col(f"_row.{a}").alias(a) for a in attributes])


def merge_batch(
    history: DataFrame,
    batch: DataFrame,
    key: str,
    attributes: Sequence[str],
    as_of: _dt.datetime,
) -> DataFrame:
    """Apply one batch taken at ``as_of`` to ``history`` and return the whole new history.

    Only open versions meet the batch (full outer join on ``key``); closed
    versions pass through unchanged.  A change whose open version starts at
    or after ``as_of`` is rejected, since time would run backwards.
    """
    t = _ts(as_of)
    cols = [key, *attributes]
    hist_cols = [*cols, *VALIDITY]
    history = history.select(*hist_cols)
    closed = history.filter(F.col("valid_to").isNotNull())
    open_rows = history.filter(F.col("valid_to").isNull())
    incoming = collapse_batch(batch, key, attributes)

    o = open_rows.select(key, F.struct(*[F.col(c) for c in hist_cols]).alias("_old"))
    n = incoming.select(key, F.struct(*[F.col(c) for c in cols]).alias("_new"))
    j = o.join(n, key, "full_outer")

    old_attrs = F.struct(*[F.col(f"_old.{a}") for a in attributes])
    new_attrs = F.struct(*[F.col(f"_new.{a}") for a in attributes])
    has_old = F.col("_old").isNotNull()
    has_new = F.col("_new").isNotNull()
    changed = has_old & has_new & ~old_attrs.eqNullSafe(new_attrs)
    backwards = changed & (F.col("_old.valid_from") >= t)
    old_end = F.when(
        backwards,
        F.raise_error(F.concat(F.lit(f"batch time is not after the open version of {key} "), F.coalesce(F.col(key).cast("string"), F.lit("NULL")))),
    ).when(changed, t)

    kept = F.struct(
        *[F.col(f"_old.{c}").alias(c) for c in cols],
        F.col("_old.updated_at").alias("updated_at"),
        F.col("_old.valid_from").alias("valid_from"),
        old_end.cast("timestamp_ntz").alias("valid_to"),
    )
    opened = F.struct(
        *[F.col(f"_new.{c}").alias(c) for c in cols],
        t.alias("updated_at"),
        t.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    versions = F.array(
        F.when(has_old, kept),
        F.when(has_new & (~has_old | changed), opened),
    )
    touched = j.select(F.explode(F.filter(versions, lambda v: v.isNotNull())).alias("v")).select("v.*")
    return closed.unionByName(touched)


def history_from_batches(
    batches: DataFrame,
    key: str,
    attributes: Sequence[str],
    batch_time: str = "batch_time",
) -> DataFrame:
    """The history that applying every batch in time order would produce, in one pass.

    A new version starts at each appearance of a key whose attributes differ
    from its previous appearance (absences change nothing), and ends at the
    next version's start.  The window per key holds at most one row per batch.
    """
    distinct = batches.select(key, *attributes, batch_time).distinct()
    attrs = F.struct(*[F.col(a) for a in attributes])
    by_key = Window.partitionBy(key).orderBy(batch_time)
    marked = distinct.withColumn("_prev", F.lag(attrs).over(by_key)).withColumn(
        "_first", F.row_number().over(by_key) == 1
    )
    starts = marked.filter(F.col("_first") | ~F.col("_prev").eqNullSafe(attrs))
    return starts.select(
        key,
        *attributes,
        F.col(batch_time).alias("updated_at"),
        F.col(batch_time).alias("valid_from"),
        F.lead(batch_time).over(by_key).alias("valid_to"),
    )


def opened_versions(
    versions: DataFrame,
    batch: DataFrame,
    key: str,
    attributes: Sequence[str],
    as_of: _dt.datetime,
) -> DataFrame:
    """The versions that a batch taken at ``as_of`` opens: new keys and changed records.

    ``versions`` holds every version opened before, with its ``valid_from``.
    A version ends where its key's next one starts, so these rows are all that
    has to be stored for the batch (see ``with_ends``).
    """
    row = F.struct(*[F.col(a) for a in attributes])
    latest = versions.groupBy(key).agg(F.max_by(row, F.col("valid_from")).alias("_latest"))
    joined = collapse_batch(batch, key, attributes).join(latest, key, "left")
    opened = joined.filter(F.col("_latest").isNull() | ~F.col("_latest").eqNullSafe(row))
    return opened.select(key, *attributes, _ts(as_of).alias("valid_from"))


def with_ends(versions: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """The history over stored versions: each ends where the key's next one starts.

    The window per key holds at most one row per batch.
    """
    by_key = Window.partitionBy(key).orderBy("valid_from")
    return versions.select(
        key,
        *attributes,
        F.col("valid_from").alias("updated_at"),
        "valid_from",
        F.lead("valid_from").over(by_key).alias("valid_to"),
    )
