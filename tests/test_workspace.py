"""Where jobs write: the session's shared checkpoint folder, per source folder."""

from skyledger.sources.tables import latest_entry, publish, read_published
from skyledger.sources.workspace import job_root, shared_dir


def test_shared_dir_follows_the_session_setting(spark):
    root = shared_dir(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None
    a, b = job_root(spark, "/data/a", "warehouse"), job_root(spark, "/data/b", "warehouse")
    assert a != b and a.startswith(root) and a.endswith("/warehouse")


def test_publish_makes_a_version_visible_only_after_its_commit(spark, scratch_dir):
    assert latest_entry(spark, scratch_dir) is None
    first = spark.createDataFrame([(1,)], "x int")
    publish(spark, scratch_dir, {"t": first}, note={"n": 1})
    second = spark.createDataFrame([(2,), (3,)], "x int")
    # an uncommitted version folder (written, never logged) is ignored by readers
    second.write.parquet(f"{scratch_dir}/t/99999999T000000000000Z-uncommitted")
    assert read_published(spark, scratch_dir, "t").count() == 1
    publish(spark, scratch_dir, {"t": second}, note={"n": 2})
    assert read_published(spark, scratch_dir, "t").count() == 2
    assert latest_entry(spark, scratch_dir)["note"] == {"n": 2}
