from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from chalkreel import scratch
from chalkreel.sources.key_partitions import MIN_PARTITIONS_SETTING
from chalkreel.sources.warehouse import Warehouse
from tests.support import rows_of


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "id string, n int")


def test_multi_table_transaction_is_atomic(spark, pairs, output_dir):
    with Warehouse(spark, output_dir).transaction() as txn:
        txn.replace("left", pairs(("a", 1)))
    with pytest.raises(ZeroDivisionError), Warehouse(
        spark, output_dir
    ).transaction() as txn:
        txn.replace("left", pairs(("a", 2)))
        txn.append("right", pairs(("b", 2)))
        raise ZeroDivisionError
    warehouse = Warehouse(spark, output_dir)
    assert rows_of(warehouse.read("left")) == [("a", 1)]
    with pytest.raises(FileNotFoundError, match="no table 'right'"):
        warehouse.read("right")


@pytest.mark.parametrize("partitions", [[1] * 5, [4] * 5, [1, 2, 8, 8, 1]], ids=str)
def test_upsert_keeps_latest_value_regardless_of_partitioning(
    spark, pairs, output_dir, settings, partitions
):
    expected = {"first": -1, "gone": -1}
    with Warehouse(spark, output_dir).transaction() as txn:
        txn.append("table", pairs(*expected.items()))
    for step, (keys, num_partitions) in enumerate(
        zip([["a", None], ["a", "b"], ["b", None], ["c"], ["a"]], partitions)
    ):
        deletes_df = (
            pairs(("gone", expected.pop("gone")), ("c", 0)) if "c" in keys else None
        )
        with settings({MIN_PARTITIONS_SETTING: str(num_partitions)}), Warehouse(
            spark, output_dir
        ).transaction() as txn:
            txn.upsert(
                "table",
                pairs(*((key, step) for key in keys)),
                ["id"],
                removed=deletes_df,
            )
            txn.append("table", pairs((f"appended {step}", step)))
        expected.update(dict.fromkeys([*keys, f"appended {step}"], step))
        rows = Warehouse(spark, output_dir).read("table").collect()
        assert dict(rows) == expected and len(rows) == len(expected)


def test_upserts_do_not_require_merge_on_read(spark, pairs, output_dir, capsys):
    for step in range(3):
        with Warehouse(spark, output_dir).transaction() as txn:
            txn.upsert("table", pairs(("a", step)), ["id"])
        assert (
            rows_of(txn.warehouse.read("table")) == [("a", step)]
            and len(txn.version("table")) == 1
        )
    txn.warehouse.read("table").explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_commit_from_stale_writer_is_rejected(spark, pairs, output_dir):
    first_writer = Warehouse(spark, output_dir)
    stale_writer = Warehouse(spark, output_dir)
    with first_writer.transaction() as txn:
        txn.append("table", pairs(("a", 1)))
    with pytest.raises(FileExistsError), stale_writer.transaction() as txn:
        txn.append("table", pairs(("b", 2)))
    assert rows_of(Warehouse(spark, output_dir).read("table")) == [("a", 1)]


def _make_fake_cluster_session(conf):
    sc = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_cluster_scratch_root_requires_shared_checkpoint_dir():
    assert (
        scratch.get_shared_root(
            _make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(_make_fake_cluster_session({}))


def test_materialize_in_scope_keeps_result_and_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(scratch.materialize_scratch_table(spark.range(3)))
        yield intermediate_dfs[0].selectExpr("id + 1 AS id")

    assert rows_of(*scratch.materialize_in_scope(spark, build)) == [(1,), (2,), (3,)]
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_dfs[0].inputFiles()
    )
