"""Tests for ingesting many small files from a landing directory."""

from __future__ import annotations

import json

from chalkreel.streaming import landing
from chalkreel.streaming.landing import stream_import_files
from tests.support import rows_of
from tests.test_loading import channel


def test_no_stage_launches_one_task_per_input_file(spark, tables, tmp_path):
    def get_task_counts_by_stage():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stages = (
            sc._jsc.sc().statusStore().stageList(None, False, False, no_quantiles, None)
        )
        return {
            stage.stageId(): stage.numTasks()
            for stage in map(stages.apply, range(stages.size()))
        }

    sc = spark.sparkContext
    landing_dir = tmp_path / "channels"
    channel_ids = [f"c{n}" for n in range(600)]
    no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
    landing_dir.mkdir()
    for index, channel_id in enumerate(channel_ids):
        (landing_dir / f"{index}.json").write_text(
            json.dumps({channel_id: channel(channel_id)})
        )

    prior_stages = get_task_counts_by_stage()
    original_open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    loaded_rows = rows_of(
        stream_import_files(spark, tables(), channel_dir=str(landing_dir)), "id"
    )
    assert loaded_rows == [(channel_id,) for channel_id in sorted(channel_ids)]
    assert (
        max(
            count
            for stage, count in get_task_counts_by_stage().items()
            if stage not in prior_stages
        )
        < len(channel_ids) / 2
    )
    assert spark.conf.get("spark.sql.files.openCostInBytes") == original_open_cost


def test_backlog_is_imported_in_single_micro_batch(
    spark, tables, tmp_path, monkeypatch
):
    landing_dir, batch_sizes = tmp_path / "videos", []
    landing_dir.mkdir()
    for index in range(10_001):
        (landing_dir / f"{index}.json").write_text("[]")
    monkeypatch.setattr(
        landing,
        "_import_files",
        lambda _spark, _time, files, _batch: batch_sizes.append(files.count()),
    )
    stream_import_files(spark, tables(), video_dir=str(landing_dir))
    assert batch_sizes == [10_001]
