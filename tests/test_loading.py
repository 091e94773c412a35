from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chalkreel.operators.merging import new_rows, upsert_with_outcome
from chalkreel.plans.load import tables as loads
from chalkreel.plans.load.audits import check_staged_constraints
from chalkreel.plans.load.key_changes import propagate_key_changes
from chalkreel.plans.load.whole_import import full_import
from chalkreel.schemas import CATALOG_TABLES, TABLES
from chalkreel.sources.inputs import MissingInput
from chalkreel.sources.warehouse import Transaction, Warehouse
from tests.support import assert_matches_sql, rows_of, get_shared_tables_dir, staged

KEY_STRATEGY = st.sampled_from("abcdef")


def channel(channel_id, **fields):
    return {
        "id": channel_id,
        "name": "Name",
        "banner": "url",
        "subscriber_count": 0,
        **fields,
    }


def video(video_id, **fields):
    return {"video_id": video_id, "title": "Title", "id_channel": "c1", **fields}


def comment(comment_id, **fields):
    return {"id": comment_id, "id_video": "v1", "sentiment_score": "4", **fields}


def fail_on_table(monkeypatch, failing_table):
    original_write = Transaction._write

    def write_or_fail(self, table, *args):
        if table == failing_table:
            raise OSError("disk full")
        return original_write(self, table, *args)

    monkeypatch.setattr(Transaction, "_write", write_or_fail)


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.dictionaries(KEY_STRATEGY, st.integers(-9, -1), min_size=2),
    st.lists(KEY_STRATEGY, min_size=4),
)
def test_batch_merges_match_row_by_row_merges(spark, existing, keys):
    target_df = spark.createDataFrame(list(existing.items()), "id string, n int")
    rows = [(key, position) for position, key in enumerate(keys)]
    batch_df = spark.createDataFrame(rows, "id string, n int")
    upserted_df, new_df = (
        merge(target_df, batch_df, ["id"], ["n"])
        for merge in (upsert_with_outcome, new_rows)
    )
    assert rows_of(upserted_df, "id", "n") == sorted({**existing, **dict(rows)}.items())
    assert rows_of(target_df.union(new_df)) == sorted(
        {**dict(reversed(rows)), **existing}.items()
    )


def test_load_categories_distinguishes_missing_and_null_titles(spark, tables):
    data = tables(
        categories=[
            {"id": "1", "name": "Same"},
            {"id": "2", "name": "Kept"},
            {"id": "5"},
        ],
        staged_files=[
            staged(
                "categories",
                [
                    {"id": "3", "title": "Early"},
                    {"id": "1", "title": "Same"},
                    {"title": "No id"},
                ],
            ),
            staged(
                "categories",
                [
                    {"id": "4", "title": "Early"},
                    {"id": "3"},
                    {"id": "4", "title": None},
                ],
            ),
        ],
    )
    assert rows_of(loads.load_categories(spark, data)) == [
        ("1", "Same", "updated"),
        ("2", "Kept", "kept"),
        ("3", "", "inserted"),
        ("4", None, "inserted"),
        ("5", None, "kept"),
    ]


def test_channels_are_validated_quarantined_and_reported(spark, tables, output_dir):
    entries = {
        "Z": channel("c1", name="Loses"),
        "A": channel("c1", custom_url="", handle="@h", description=None),
        "new": channel("c2", language=None),
        "gone": None,
        "no banner": channel("c2", banner=""),
        "no count": channel("c3", subscriber_count=None),
    }
    # The second file is synthetic and deliberately truncated.
    data = tables(
        channels=[{"id": "c1"}],
        staged_files=[
            staged("channels", entries),
            staged("channels", '{"cut', file_name="cut.json"),
        ],
    )
    expected = [
        ("c1", "Name", "", None, 0, "url", "@h"),
        ("c2", "Name", "", "", 0, "url", ""),
    ]
    assert rows_of(loads.load_channels(spark, data, output_dir=output_dir)) == [
        (*expected[0], "updated"),
        (*expected[1], "inserted"),
    ]
    report_df = Warehouse(spark, output_dir).read("load_reports")
    expected_counts = {
        "n_read": 6,
        "rejected": 3,
        "inserted": 1,
        "updated": 1,
        "repeated": 2,
        "unreadable_files": 1,
    }
    assert rows_of(report_df, *expected_counts) == [tuple(expected_counts.values())]

    assert (
        rows_of(loads.load_channels(spark, data, output_dir=output_dir).drop("outcome"))
        == expected
    )
    rejected_rows = rows_of(Warehouse(spark, output_dir).read("rejected_channels"))
    assert [row[:3] for row in rejected_rows] == [
        (1, 3, "null_entry"),
        (1, 4, "empty_banner"),
        (1, 5, "null_subscriber_count"),
        (2, None, "unreadable_file"),
    ]
    assert (
        json.loads(rejected_rows[1][3]) == entries["no banner"]
        and rejected_rows[3][3] == '{"cut'
    )


def test_load_videos_keeps_first_valid_record_per_id(spark, tables, output_dir):
    records = [
        video("new", id_channel="unknown"),
        video("new", video_category_id="99"),
        video(
            "new",
            summary="👏" * 600,
            language=None,
            duration=None,
            thumbnails={"default": {"url": 7}},
        ),
        video("new", title="Too late"),
        video("stored", title="Ignored"),
        video(None),
        video("untitled", title=None),
    ]
    single_record = video(
        "lone",
        summary="",
        view_count=3.7,
        like_count="3.7",
        video_category_id="27",
        thumbnails={"default": {"url": "u"}},
    )
    data = tables(
        categories=[{"id": "27"}],
        channels=[{"id": "c1"}],
        videos=[{"id": "stored", "topic": "Old"}],
        staged_files=[staged("videos", records), staged("videos", single_record)],
    )
    loaded_df = loads.load_videos(
        spark, data, output_dir=output_dir, fallback_time="2030-01-01T01:00+01:00"
    )
    columns = [
        "id",
        "topic",
        "language",
        "duration",
        "view_count",
        "like_count",
        "thumbnails",
        "published_at",
    ]
    assert rows_of(loaded_df, *columns, "is_new") == [
        ("lone", "Title", "en", 0, 3, 0, "u", dt.datetime(2030, 1, 1), True),
        (
            "new",
            "👏" * 500,
            None,
            None,
            0,
            0,
            "No thumbnail available",
            dt.datetime(2030, 1, 1),
            True,
        ),
        ("stored", "Old", None, None, None, None, None, None, False),
    ]
    reloaded_df = loads.load_videos(spark, data, output_dir=output_dir)
    assert rows_of(reloaded_df) == [(*row[:-1], False) for row in rows_of(loaded_df)]
    reasons = rows_of(
        Warehouse(spark, output_dir).read("rejected_videos"), "pos", "reject_reason"
    )
    assert reasons == [
        (0, "unknown_channel"),
        (1, "unknown_category"),
        (5, "null_id"),
        (6, "null_title"),
    ]


def test_load_comments_from_csv(spark, tables, tmp_path, output_dir):
    (tmp_path / "comment_feed.csv").write_text(
        "id_video,id,text,published_at,like_count,sentiment_score\n"
        "v1,a,worded score,,,Neutral\n"
        'v1,a,"two ""quoted""\nlines",2024-1-5T23:30:00-05:00,1.2e3,4.0\n'
        "v1,a,edited,,,5\n"
        "v1,b,NA,2024-02-30,NaN,1\n"
        "v1,c,,,,4.5\n"
        "v9,d,,,,3\n"
        'v1,"",,,,3\n'
        "v1,stored,changed,,,3\n"
    )
    data = [
        str(tmp_path),
        tables(videos=[{"id": "v1"}], video_comments=[{"id": "stored", "text": "old"}]),
    ]
    assert rows_of(
        loads.load_comments(
            spark, data, output_dir=output_dir, fallback_date=dt.date(2030, 1, 1)
        )
    ) == [
        ("a", 'two "quoted"\nlines', dt.date(2024, 1, 5), 1200, 4, "v1", True),
        ("b", "NA", dt.date(2030, 1, 1), 0, 1, "v1", True),
        ("stored", "old", None, None, 3, "v1", False),
    ]
    report_df = Warehouse(spark, output_dir).read("load_reports")
    assert rows_of(
        report_df, "n_read", "rejected", "inserted", "repeated", "success_rate"
    ) == [(8, 4, 2, 2, 25.0)]


def test_load_raises_when_target_table_is_missing(spark, tmp_path):
    (tmp_path / "staged" / "channels").mkdir(parents=True)
    with pytest.raises(MissingInput, match="no channels in"):
        loads.load_channels(spark, str(tmp_path))


def test_full_import_stops_on_failure_and_resumes_with_same_report(
    spark, output_dir, monkeypatch
):
    data = get_shared_tables_dir("sf0.001")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        fail_on_table(patch, "rejected_video_comments")
        full_import(spark, data, output_dir=output_dir)
    warehouse = Warehouse(spark, output_dir)
    assert (
        warehouse.has("videos")
        and not warehouse.has("video_comments")
        and not warehouse.has("video_documents")
    )

    resumed_df = full_import(spark, data, output_dir=output_dir)
    assert_matches_sql(resumed_df, "full_import", data)
    rerun_df = full_import(spark, data, output_dir=output_dir)
    assert rows_of(rerun_df, "table_name", "total", "documents") == rows_of(
        resumed_df, "table_name", "total", "documents"
    )
    assert set(rows_of(rerun_df, "inserted")) == {(0,)}


def test_initial_import_requires_only_incoming_files(spark, tmp_path, output_dir):
    input_dir = tmp_path / "incoming"
    for kind, content in {
        "channels": {"Only": channel("c1")},
        "videos": video("v1"),
    }.items():
        (input_dir / "staged" / kind).mkdir(parents=True)
        (input_dir / "staged" / kind / "first.json").write_text(json.dumps(content))
    (input_dir / "comment_feed.csv").write_text(
        "id,text,published_at,like_count,sentiment_score,id_video\nm,,,,4,v1\n"
    )
    report_df = full_import(spark, str(input_dir), output_dir=output_dir)
    assert rows_of(
        report_df, "table_name", "inserted", "total", "success_rate", "documents"
    ) == [
        ("categories", 0, 0, 0.0, None),
        *(
            (table, 1, 1, 100.0, 1)
            for table in ("channels", "video_comments", "videos")
        ),
    ]
    warehouse = Warehouse(spark, output_dir)
    assert all(
        warehouse.read(table).dtypes == list(TABLES[table].items())
        for table in CATALOG_TABLES
    )
    assert rows_of(warehouse.read("comment_documents"), "id", "comment_embedding") == [
        ("m", None)
    ]


def test_audit_reports_all_constraint_violations_per_record(spark, tables, output_dir):
    data = tables(
        channels=[{"id": "c1"}],
        videos=[{"id": "v1"}],
        staged_files=[
            staged(
                "videos",
                [
                    video("clean"),
                    {"video_category_id": ""},
                    video("v1"),
                    video("v1", id_channel=""),
                ],
            )
        ],
        comment_feed=[
            comment("twice", row_no=1),
            comment("twice", row_no=1),
            {"row_no": 2},
            {"row_no": 3, **comment(None)},
        ],
    )
    violations_df = check_staged_constraints(spark, data, output_dir=output_dir)
    assert rows_of(violations_df, "source", "source_id", "pos", "rule") == [
        *(
            ("comments", 2, 0, rule)
            for rule in ("null_id", "null_sentiment", "null_video")
        ),
        ("comments", 3, 0, "null_id"),
        *(
            ("videos", 1, 1, rule)
            for rule in ("null_channel", "null_id", "null_title", "unknown_category")
        ),
        *(("videos", 1, 2, rule) for rule in ("repeated_id", "stored_id")),
        *(
            ("videos", 1, 3, rule)
            for rule in ("repeated_id", "stored_id", "unknown_channel")
        ),
    ]
    assert sorted(path.name for path in Path(output_dir).iterdir()) == [
        "_commits",
        "constraint_violations",
    ]


def test_key_changes_cascade_or_are_rejected_and_are_idempotent(
    spark, tables, output_dir, monkeypatch
):
    changes = [
        ("channel", "c1", None),
        ("channel", "c1", "c1-new"),
        ("channel", "c2", "c1"),
        ("channel", "c3", None),
        ("channel", "unknown", "c1-new"),
        ("category", "1", None),
        ("video", "v1", "v1-new"),
        ("video", "v2", None),
        ("video", "v3", "same"),
        ("video", "v4", "same"),
    ]
    data = tables(
        categories=[{"id": "1"}],
        channels=[{"id": channel_id} for channel_id in ("c1", "c2", "c3")],
        videos=[
            {"id": video_id, "id_category": "1", "view_count": 7}
            for video_id in ("v1", "v2", "v3", "v4")
        ],
        video_comments=[{"id": "m1"}, {"id": "m2", "id_video": "v2"}],
        staged_files=[
            staged(
                "key_changes",
                [
                    dict(zip(("entity", "old_id", "new_id"), change))
                    for change in changes
                ],
            )
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_on_table(patch, "video_comments")
        propagate_key_changes(spark, data, output_dir=output_dir)
    assert not Warehouse(spark, output_dir).has("videos")

    for _ in range(2):
        assert rows_of(propagate_key_changes(spark, data, output_dir=output_dir)) == [
            ("channels", "c1", "c1-new", None, None, False),
            ("channels", "c2", "c2", None, None, True),
            ("video_comments", "m1", "m1", "v1-new", None, False),
            ("video_comments", "m2", "m2", "v2", None, False),
            ("videos", "v1", "v1-new", "c1-new", None, False),
            *(
                ("videos", video_id, video_id, "c1-new", None, True)
                for video_id in ("v2", "v3", "v4")
            ),
        ]
    warehouse = Warehouse(spark, output_dir)
    expected_reasons = {
        "c2": "id_taken",
        "v2": "has_children",
        "v3": "id_contested",
        "v4": "id_contested",
    }
    assert (
        dict(rows_of(warehouse.read("rejected_key_changes"), "old_id", "refusal"))
        == expected_reasons
    )
    assert set(rows_of(warehouse.read("videos"), "view_count")) == {(7,)}
