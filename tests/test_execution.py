"""Tests for shared directory handling and concurrent Spark actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from patronlens import execution


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    shared_dir = execution.get_shared_dir(spark)
    assert shared_dir == spark.conf.get("spark.checkpoint.dir", shared_dir)
    rdd = execution.materialize(spark.range(5))._jdf.queryExecution().analyzed().rdd()
    assert shared_dir in rdd.getCheckpointFile().get()
    first_path, second_path = (execution.make_run_path(spark, "job") for _ in range(2))
    assert first_path != second_path and first_path.startswith(shared_dir)


def test_cluster_without_shared_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(cluster_session)


def test_staged_files_are_deleted_on_error(spark):
    with pytest.raises(KeyError), execution.staged(spark.range(5)) as staged_df:
        files = [Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()]
        assert staged_df.count() == 5 and all(file.exists() for file in files)
        raise KeyError
    assert not any(file.exists() for file in files)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert execution.run_concurrently(
        spark, spark.range(3).count, spark.range(7).count
    ) == [3, 7]
    with pytest.raises(ZeroDivisionError):
        execution.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
