"""Test that scratch tables use the shared checkpoint directory and cleanup preserves other files."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from parcel_ledger.errors import LedgerError
from parcel_ledger.sources import scratch


@pytest.fixture
def shared(spark, tmp_path, monkeypatch):
    # Use a test config key because Spark does not allow changing the real one at runtime.
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "test.checkpoint.dir")
    spark.conf.set("test.checkpoint.dir", str(tmp_path))
    (tmp_path / "another job's file").touch()
    return tmp_path


def test_materialized_table_is_read_from_checkpoint_dir(spark, shared):
    df = scratch.materialize(spark.range(10))
    assert df.count() == 10
    assert all(str(shared) in file for file in df.inputFiles())


def test_staged_table_is_removed_on_error(spark, shared):
    with pytest.raises(ZeroDivisionError), scratch.staged(spark.range(10)) as df:
        df.count() / 0
    assert [path.name for path in shared.iterdir()] == ["another job's file"]


def test_scratch_scope_removes_its_tables_except_result(spark, shared):
    with scratch.scratch_scope():
        with scratch.scratch_scope() as retain:
            result_df = retain(scratch.materialize(spark.range(10)))
        assert result_df.count() == 10 and len(list(shared.iterdir())) == 2
    assert [path.name for path in shared.iterdir()] == ["another job's file"]


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LedgerError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )
