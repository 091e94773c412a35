"""Test that tables and quarantine match a single-batch load for any arrival order of files and parent records."""

from __future__ import annotations

import json
import random

import pytest

from chalkreel.operators import intake
from chalkreel.plans.load.tables import load_comments
from chalkreel.plans.load.whole_import import rejected_records
from chalkreel.sources.warehouse import Warehouse
from chalkreel.streaming.landing import stream_import_files
from chalkreel.streaming.loads import stream_load_comments
from tests.support import rows_of, write_tables
from tests.test_loading import channel, comment, video

HEADER = "id,text,published_at,like_count,sentiment_score,id_video"
# The truncated JSON file and the ragged CSV record are synthetic test cases.
FILES = {
    "channel_dir/2025-01-01.json": {"One": channel("c1", name="old"), "Gone": None},
    "channel_dir/2025-01-02.json": {"One": channel("c1", name="new"), "Gone": None},
    "channel_dir/7.json": {"Late": channel("late")},
    "video_dir/1.json": [
        video("v", title="first", id_channel="late"),
        video("v", title="second"),
    ],
    "video_dir/2.json": [
        video("w", id_channel="late", video_category_id="9"),
        video("x", id_channel="never"),
    ],
    "video_dir/3.json": "[{",
    "comment_dir/1.csv": f"{HEADER}\nm,first,,,4,v\nn,lost,,,4,x\nragged\n",
    "comment_dir/2.csv": f"{HEADER}\no,worded,,,Good,v\nm,second,,,4,v\n",
    "comment_dir/numbered.csv": f"row_no,{HEADER}\n9,p,later,,,4,v\n8,p,earlier,,,4,v\n8,p,earlier,,,4,v\n",
}


class LandingZone:
    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.output = str(root / "output")
        self.folders = {
            name: str(root / name)
            for name in ("channel_dir", "video_dir", "comment_dir")
        }
        for name in self.folders:
            (root / name).mkdir()
        self.data = write_tables(root / "data")

    def land(self, *file_names):
        for name in file_names:
            (self.root / name).write_text(
                FILES[name] if isinstance(FILES[name], str) else json.dumps(FILES[name])
            )
        return stream_import_files(
            self.spark, self.data, output_dir=self.output, **self.folders
        )

    def quarantine(self):
        return rows_of(rejected_records(self.spark, self.output, load=False))

    def tables(self):
        warehouse = Warehouse(self.spark, self.output)
        return [
            rows_of(warehouse.read(name))
            for name in ("channels", "videos", "video_comments")
        ]


@pytest.fixture(scope="module")
def at_once(spark, tmp_path_factory):
    landing = LandingZone(spark, tmp_path_factory.mktemp("at once"))
    landing.land(*FILES)
    return landing


def test_single_batch_loads_valid_records_and_quarantines_invalid_ones(at_once):
    assert rows_of(at_once.land(), "id", "text_value") == [
        ("c1", "new"),
        ("late", "Name"),
        ("m", "first"),
        ("p", "earlier"),
        ("v", "first"),
    ]
    assert [row[:5] for row in at_once.quarantine()] == [
        *[("channels", 2025, 1, None, "null_entry")] * 2,
        ("comments", 1, 1, "n", "unknown_video"),
        ("comments", 1, 2, "ragged", "ragged_record"),
        ("comments", 2, 0, "o", "bad_sentiment"),
        ("videos", 2, 0, "w", "unknown_category"),
        ("videos", 2, 1, "x", "unknown_channel"),
        ("videos", 3, None, None, "unreadable_file"),
    ]


@pytest.mark.parametrize(
    "order",
    [
        [0, 3, 7, 4, 1, 8, 6, 5, 2],
        [8, 7, 6, 5, 4, 3, 2, 1, 0],
        random.Random(1).sample(range(9), 9),
    ],
    ids=str,
)
def test_tables_and_quarantine_match_single_batch_for_any_arrival_order(
    spark, tmp_path, at_once, order
):
    landing = LandingZone(spark, tmp_path)
    file_names = [list(FILES)[index] for index in order]
    for start in range(0, len(file_names), 3):
        landing.land(*file_names[start : start + 3])
    assert (
        landing.tables() == at_once.tables()
        and landing.quarantine() == at_once.quarantine()
    )


def test_revalidates_only_child_records_of_late_arriving_parents(
    spark, tmp_path, monkeypatch
):
    landing = LandingZone(spark, tmp_path)
    validated_batches = []
    screen_videos = intake.screen_videos
    landing.land("video_dir/2.json")

    def record_validated_batch(entries, *args):
        validated_batches.append(rows_of(entries, "video_id"))
        return screen_videos(entries, *args)

    monkeypatch.setattr(intake, "screen_videos", record_validated_batch)
    landing.land("channel_dir/2025-01-01.json")
    landing.land("channel_dir/7.json")
    assert validated_batches == [[("w",)]]

    # Write the category directly to its table, without adding a file to the landing zone.
    write_tables(tmp_path / "data", categories=[{"id": "9"}])
    assert ("w",) in rows_of(landing.land(), "id") and validated_batches == [
        [("w",)]
    ] * 2
    assert [row[3] for row in landing.quarantine() if row[0] == "videos"] == ["x"]


@pytest.mark.parametrize("load", [load_comments, stream_load_comments])
def test_accepted_record_is_removed_from_quarantine(spark, tables, output_dir, load):
    feed = [
        comment("a"),
        comment("b", sentiment_score="Good"),
        comment("c", id_video="never"),
    ]
    stages = [
        ([], ["unknown_video"] * 3),
        ([{"id": "v1"}], ["bad_sentiment", "unknown_video"]),
    ]
    for videos, expected_reasons in stages:
        loaded_df = load(
            spark, tables(videos=videos, comment_feed=feed), output_dir=output_dir
        )
        assert [
            row[4] for row in rows_of(rejected_records(spark, output_dir, load=False))
        ] == expected_reasons
    assert rows_of(loaded_df, "id") == [("a",)]


def test_different_record_at_same_position_does_not_clear_quarantine(
    spark, tables, output_dir
):
    for row in (comment("a", id_video="never"), comment("b")):
        load_comments(
            spark,
            tables(videos=[{"id": "v1"}], comment_feed=[row]),
            output_dir=output_dir,
        )
    assert rows_of(rejected_records(spark, output_dir, load=False), "id") == [("a",)]
