import threading
from unittest.mock import Mock

import pytest

from daymill.session import (
    get_broadcast_threshold,
    materialize,
    run_concurrently,
    make_scratch_path,
    settings,
    get_shared_dir,
)
from tests.helpers import to_multiset


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    """Return a mock SparkSession that has not checkpointed anything yet."""
    session = Mock(conf={"spark.checkpoint.dir": checkpoint_dir})
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared/")
    first_path = make_scratch_path(session, "job")
    second_path = make_scratch_path(session, "job")
    assert first_path != second_path
    assert first_path.startswith(
        "hdfs:///shared/daymill/job"
    ) and second_path.startswith("hdfs:///shared/daymill/job")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session(master, None))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_mock_session("local[2]", None)
    shared_dir = get_shared_dir(session)
    assert shared_dir.startswith(str(tmp_path))
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


@pytest.mark.parametrize(
    "setting, size",
    [("-1", -1), ("100", 100), ("100b", 100), ("2k", 2048), ("3MB", 3 << 20)],
)
def test_broadcast_threshold_is_parsed_from_spark_config(spark, setting, size):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == size


def test_materialized_dataframe_is_independent_of_source(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/source")
    materialized_df = materialize(spark.read.parquet(f"{tmp_path}/source"))
    spark.range(1).write.parquet(f"{tmp_path}/source", mode="overwrite")
    assert to_multiset(materialized_df) == to_multiset([(0,), (1,), (2,)])


def test_steps_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def run_step(result: str) -> str:
        barrier.wait()
        return result

    assert run_concurrently(
        spark, lambda: run_step("first"), lambda: run_step("second")
    ) == ["first", "second"]


def test_step_failure_is_raised_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_local_file_system_writes_no_checksum_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "rows"))
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 3 and not list(
        tmp_path.rglob("*.crc")
    )
    assert (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
            spark._jsc.hadoopConfiguration()
        ).getScheme()
        == "file"
    )
