"""Customer history (SCD Type 2): a three-batch scenario, restarts and rejected input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import rows_of

from skyledger.operators.scd2 import history_from_batches, merge_batch
from skyledger.plans import history as hist
from skyledger.sources.catalog import CUSTOMER_ATTRIBUTES, CUSTOMER_COLUMNS, source_schema

B1, B2, B3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)

# Made-up customers for the test; ids chosen so that id % 10 selects the case.
BASE = [
    (i, f"Näme{i}", f"Fámily{i}", "F" if i % 2 else "M", dt.date(1980, 1, 1 + i % 28), "Ankami", None if i % 20 == 11 else 5550000 + i)
    for i in range(100, 160)
]


def frame(spark, rows):
    return spark.createDataFrame(rows, source_schema("customers"))


def scenario(spark):
    b1 = [r for r in BASE if r[0] % 10 != 3]
    b2 = []
    for r in BASE:
        case = r[0] % 10
        if case == 0:
            b2.append(r[:5] + ("MOVED",) + r[6:])
        elif case == 1:
            b2.append(r[:6] + (None,))
        elif case == 2:
            continue
        else:
            b2.append(r)
    b3 = list(BASE)
    return [(B1, frame(spark, b1)), (B2, frame(spark, b2)), (B3, frame(spark, b3))]


def versions(history):
    out = {}
    for r in history.collect():
        out.setdefault(r["customer_id"], []).append((r["valid_from"], r["valid_to"]))
    return {k: sorted(v) for k, v in out.items()}


def test_three_batch_scenario(spark, scratch_dir):
    history = hist.apply_batches(spark, scratch_dir, scenario(spark))
    v = versions(history)
    for cid, vs in v.items():
        case = cid % 10
        phone_null = any(r[0] == cid and r[6] is None for r in BASE)
        if case == 0 or (case == 1 and not phone_null):
            assert vs == [(B1, B2), (B2, B3), (B3, None)], cid
        elif case == 3:
            assert vs == [(B2, None)], cid
        else:
            assert vs == [(B1, None)], cid
    # each customer has exactly one open version and ranges meet end to start
    for vs in v.values():
        assert sum(1 for _, end in vs if end is None) == 1
        for (a_from, a_to), (b_from, _) in zip(vs, vs[1:]):
            assert a_to == b_from


def test_replay_matches_one_pass_history(spark, scratch_dir):
    batches = scenario(spark)
    replayed = hist.apply_batches(spark, scratch_dir, batches)
    table = None
    for t, df in batches:
        part = df.withColumn("batch_time", F.lit(t).cast("timestamp_ntz"))
        table = part if table is None else table.unionByName(part)
    one_pass = history_from_batches(table, "customer_id", CUSTOMER_ATTRIBUTES)
    assert rows_of(replayed) == rows_of(one_pass.select(replayed.columns))


def test_stop_and_resume_applies_each_batch_once(spark, scratch_dir):
    batches = scenario(spark)
    hist.apply_batches(spark, scratch_dir, batches, stop_after=1)
    assert hist.applied_batches(spark, scratch_dir) == [B1.isoformat()]
    resumed = hist.apply_batches(spark, scratch_dir, batches)
    assert hist.applied_batches(spark, scratch_dir) == [B1.isoformat(), B2.isoformat(), B3.isoformat()]
    again = hist.apply_batches(spark, scratch_dir, batches)
    assert rows_of(again) == rows_of(resumed)


def test_a_failed_batch_keeps_the_earlier_ones_and_is_next(spark, scratch_dir):
    b1, b2, b3 = scenario(spark)
    conflict = frame(spark, [BASE[0], BASE[0][:5] + ("Elsewhere",) + BASE[0][6:]])
    with pytest.raises(Exception, match="conflicting"):
        hist.apply_batches(spark, scratch_dir, [b1, b2, (B3, conflict)])
    assert hist.applied_batches(spark, scratch_dir) == [B1.isoformat(), B2.isoformat()]
    resumed = hist.apply_batches(spark, scratch_dir, [b1, b2, b3])
    assert hist.applied_batches(spark, scratch_dir)[2:] == [B3.isoformat()]
    assert rows_of(resumed) == rows_of(hist.apply_batches(spark, f"{scratch_dir}/again", [b1, b2, b3]))


def test_merging_the_same_batch_twice_changes_nothing(spark):
    batches = scenario(spark)
    first = hist.initial_history(batches[0][1], "customer_id", CUSTOMER_ATTRIBUTES, B1)
    once = merge_batch(first, batches[1][1], "customer_id", CUSTOMER_ATTRIBUTES, B2)
    twice = merge_batch(once, batches[1][1], "customer_id", CUSTOMER_ATTRIBUTES, B2)
    assert rows_of(once) == rows_of(twice)


def test_repeated_rows_count_once_but_conflicts_fail(spark):
    first = hist.initial_history(frame(spark, BASE[:3]), "customer_id", CUSTOMER_ATTRIBUTES, B1)
    copies = frame(spark, [BASE[0], BASE[0]])
    assert merge_batch(first, copies, "customer_id", CUSTOMER_ATTRIBUTES, B2).count() == 3
    conflict = frame(spark, [BASE[0], BASE[0][:5] + ("Elsewhere",) + BASE[0][6:]])
    with pytest.raises(Exception, match="conflicting"):
        merge_batch(first, conflict, "customer_id", CUSTOMER_ATTRIBUTES, B2).collect()


def test_initial_load_rejects_null_or_repeated_keys(spark):
    with pytest.raises(Exception, match="NULL or repeated"):
        hist.initial_history(frame(spark, [BASE[0], BASE[0]]), "customer_id", CUSTOMER_ATTRIBUTES, B1).collect()
    with pytest.raises(Exception, match="NULL or repeated"):
        hist.initial_history(frame(spark, [(None,) + BASE[0][1:]]), "customer_id", CUSTOMER_ATTRIBUTES, B1).collect()


def test_time_cannot_run_backwards(spark):
    first = hist.initial_history(frame(spark, BASE[:2]), "customer_id", CUSTOMER_ATTRIBUTES, B2)
    changed = frame(spark, [BASE[0][:5] + ("MOVED",) + BASE[0][6:]])
    with pytest.raises(Exception, match="not after"):
        merge_batch(first, changed, "customer_id", CUSTOMER_ATTRIBUTES, B1).collect()


def test_null_safe_change_detection(spark):
    # ('a', NULL) and (NULL, 'a') must count as different
    rows = [(1, "a", None, None, None, None, None)]
    first = hist.initial_history(frame(spark, rows), "customer_id", CUSTOMER_ATTRIBUTES, B1)
    swapped = frame(spark, [(1, None, "a", None, None, None, None)])
    assert merge_batch(first, swapped, "customer_id", CUSTOMER_ATTRIBUTES, B2).count() == 2
    assert CUSTOMER_COLUMNS[0] == "customer_id"


def test_a_batch_reads_only_the_buckets_of_its_customers(spark, scratch_dir, monkeypatch):
    whole = rows_of(hist.apply_batches(spark, scratch_dir + "/one", scenario(spark)))
    monkeypatch.setattr(hist, "BUCKET_IDS", 10)
    batches = scenario(spark)
    assert rows_of(hist.apply_batches(spark, scratch_dir + "/many", batches)) == whole
    applied = hist._applied(spark, scratch_dir + "/many")
    few = hist._stored(spark, scratch_dir + "/many", applied, hist._buckets(batches[0][1].filter("customer_id between 110 and 125")))
    assert {r.customer_id // 10 for r in few.collect()} == {11, 12}
    files = few.select(F.input_file_name().alias("file")).distinct().collect()
    assert all("bucket=11/" in r.file or "bucket=12/" in r.file for r in files)
    assert "PartitionFilters: [bucket" in few._jdf.queryExecution().explainString(few.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_a_batch_is_compared_only_with_versions_of_its_customers(spark, scratch_dir, monkeypatch):
    people = spark.createDataFrame([(i, f"n{i}", *[None] * 5) for i in range(50)], source_schema("customers"))
    batch = spark.createDataFrame([(i, "new", *[None] * 5) for i in (3, 3, 7, 99)], source_schema("customers"))
    times = [dt.datetime(2024, m, 1) for m in (1, 2)]
    compared, compare = [], hist.opened_versions
    monkeypatch.setattr(hist, "opened_versions", lambda versions, *rest: compared.append(versions) or compare(versions, *rest))
    got = hist.apply_batches(spark, scratch_dir, [(times[0], people), (times[1], batch)])
    first = [r.customer_id for r in compared[0].filter(F.col("valid_from") == F.lit(times[0]).cast("timestamp_ntz")).collect()]
    assert sorted(first) == [3, 7]
    assert got.count() == 53 and got.filter("valid_to is not null").count() == 2
