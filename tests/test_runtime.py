"""Test scratch storage, concurrent actions and the CLI."""

import json
import time
from types import SimpleNamespace

import pytest

from fraudmart import cli
from fraudmart.operators.graph import connected_components, compute_hop_distances
from fraudmart.session import run_concurrently
from fraudmart.storage.folder import TableFolder
from fraudmart.storage.records import DoubleBufferedRecord
from fraudmart.storage.scratch import Scratch, materialize, new_scratch_path
from tests.shops import make_three_order_shop, write_shop
from tests.support import rows_of


def make_stub_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster_session, "x").startswith(
        "hdfs:///shared/fraudmart/x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session("yarn", {}), "x")


@pytest.mark.parametrize("name", ["", ".", "../elsewhere"])
def test_replace_rejects_invalid_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not a table name"):
        TableFolder(spark, str(tmp_path / "tables")).replace(name, spark.range(1))


def test_materialized_dataframe_is_not_recomputed(spark):
    materialized_df = materialize(
        spark.range(3).selectExpr("id", "now() AS computed_at")
    )
    assert rows_of(materialized_df, "id", "computed_at") == rows_of(
        materialized_df, "id", "computed_at"
    )


def test_intermediate_scratch_tables_are_removed_after_iterations_and_failures(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "fraudmart.storage.scratch._shared_folder", lambda spark: str(tmp_path)
    )
    with pytest.raises(ZeroDivisionError), Scratch() as scratch:
        scratch.store(spark.range(1)).count() / 0
    chain = spark.range(20).selectExpr(
        "id AS member", "explode(array(id, id + 1)) AS link"
    )
    results = [
        connected_components(chain),
        compute_hop_distances(chain, chain.filter("member = 0")),
    ]
    assert [df.count() for df in results] == [20, 20] and len(
        list(tmp_path.glob("fraudmart/*"))
    ) == 2


def test_truncated_record_falls_back_to_previous_version(spark, tmp_path):
    record = DoubleBufferedRecord(TableFolder(spark, str(tmp_path)), "state")
    assert record.read() == {}
    for step in range(3):
        record.write({"step": step})
    # Simulate an interrupted write that truncates the latest version.
    TableFolder(spark, str(tmp_path)).file("state.0.json").write_text(
        '{"serial": 2, "cont'
    )
    assert record.read() == {"step": 1}


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    finished = []

    def run_slow_action():
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, run_slow_action])
    assert finished


def test_cli_forwards_threshold_overrides_to_job(spark, tmp_path, capsys):
    shop = write_shop(tmp_path, make_three_order_shop())
    cli.main(
        [
            "run",
            "order_velocity",
            "--source",
            shop,
            "--set",
            "hours=71",
            "--set",
            "min_orders=2",
        ]
    )
    stdout = capsys.readouterr().out
    assert "amount_71h" in stdout and "120.00" in stdout
    with pytest.raises(SystemExit, match="hours, min_orders"):
        cli.main(["run", "order_velocity", "--source", shop, "--set", "days=3"])
