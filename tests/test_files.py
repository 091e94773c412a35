from __future__ import annotations

import csv
import datetime as dt
import json
import os
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from chalkreel.schemas import TABLES
from chalkreel.sources.csv_files import (
    read_csv_table,
    read_embedding_parts,
    write_csv_parts,
)
from chalkreel.sources.inputs import Inputs, MissingInput
from chalkreel.sources.json_files import (
    read_id_list,
    read_json_records,
    read_keyed_json,
    unpack_records,
    write_json_records,
)
from tests.support import rows_of

# Synthetic values that stress quoting, trimming and null handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    '"',
    '""',
    'a"b',
    '"a",b',
    "\\",
    'a\\"',
    "\\N",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\r",
    "\n",
    " padded ",
    "\tx\t",
    "#comment",
    "é é я क्षि 👏🏽",
    " \x85",
    "\x00",
    "\ufeff",
    "x" * 70_000,
]


@settings(max_examples=3, deadline=None, database=None)
@given(st.lists(st.none() | st.text(), min_size=100, max_size=200))
@example(EDGE_CASE_TEXTS)
@pytest.mark.parametrize("write", [write_csv_parts, write_json_records])
def test_arbitrary_text_round_trips(spark, tmp_path_factory, write, texts):
    rows = [(text, index, text) for index, text in enumerate(texts)]
    written = write(
        spark.createDataFrame(rows, "a string, n int, b string"),
        str(tmp_path_factory.mktemp("out") / "rows"),
    )
    assert [tuple(row) for row in written.orderBy("n").collect()] == rows


def test_csv_output_is_compatible_with_standard_csv_reader(spark, tmp_path):
    rows = [(text, index) for index, text in enumerate(EDGE_CASE_TEXTS)]
    write_csv_parts(
        spark.createDataFrame(rows, "text string, n int").coalesce(1),
        str(tmp_path / "out"),
        rows_per_file=10,
    )
    files = [
        list(csv.reader(path.open(encoding="utf-8", newline="")))
        for path in sorted(tmp_path.glob("out/*.csv"))
    ]
    assert [len(records) for records in files] == [11, 11, 6]
    assert [record for records in files for record in records[1:]] == [
        [text or "", str(n)] for text, n in rows
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_columns_are_resolved_by_name(spark, tmp_path, line_end):
    lines = ["extra,suscriber_count,id", 'x,3000000000,"two\nlines"', ',,""', ""]
    (tmp_path / "channels.csv").write_bytes(line_end.join(lines).encode())
    table = read_csv_table(
        spark,
        str(tmp_path / "channels.csv"),
        {"id": "string", "subscriber_count": "bigint"},
    )
    assert rows_of(table) == [("", None), ("two\nlines", 3_000_000_000)]
    with pytest.raises(ValueError, match="lacks name"):
        read_csv_table(spark, str(tmp_path / "channels.csv"), TABLES["categories"])


def test_read_embedding_parts_preserves_order_and_duplicates(spark, tmp_path):
    (tmp_path / "later parts").mkdir()
    (tmp_path / "z 100% né+first.csv").write_text(
        'id,text,vector\nb,hello,"[1, 2]"\na,again,"[3, 4]"\n'
    )
    (tmp_path / "later parts" / "1.csv").write_text('vector,id\n"[5, 6]",a\n')
    (tmp_path / "later parts" / "2.csv").write_text("vector,id\n,c\n,d\n")
    parts = read_embedding_parts(
        spark,
        [str(tmp_path / "z 100% né+first.csv"), str(tmp_path / "later parts")],
        ["vector"],
    )
    assert [row[1:] for row in rows_of(parts)] == [
        ("b", "[1, 2]"),
        ("a", "[3, 4]"),
        ("a", "[5, 6]"),
        ("c", None),
        ("d", None),
    ]


def test_unpack_records_requires_single_json_array_or_object(spark):
    # Synthetic inputs, deliberately malformed.
    invalid = [
        "",
        '[{"id": "a"}',
        '[{"id": "a"}] x',
        '{"id": "a"}{"id": "b"}',
        '{"id": "a"}}',
        "[{'id': 1}]",
        "[NaN]",
        "[1,]",
        '[{"id": "a"}],"x":1',
        '[{"id": "a"}]],"x":[[1]',
        '{"id": "a"},{"id": "b"}',
        '{"id": "a"},{"id": "b"}]}',
        "7",
    ]
    valid = ['\n [{"id": "a"}, null, 3, {"id": 4}] ', '{"id": "b"}', "[]"]
    files = spark.createDataFrame(
        [(text, text) for text in invalid + valid], "name string, content string"
    )
    records = unpack_records(files, "id string")
    assert rows_of(records.filter("NOT readable"), "name") == [
        (text,) for text in sorted(invalid)
    ]
    assert rows_of(records.filter("readable"), "pos", "id") == [
        (0, "a"),
        (0, "b"),
        (1, None),
        (2, None),
        (3, "4"),
    ]


def test_reads_json_arrays_keyed_objects_and_id_lists(spark, tmp_path):
    contents = {
        "array": [{"id": "a"}, {}],
        "keyed": {"Zed": {"id": "z"}, "Amy": None},
        "ids": ["x", None, "x", "y"],
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(json.dumps(content, indent=2))
    assert rows_of(
        read_json_records(spark, str(tmp_path / "array"), "id string"), "pos", "id"
    ) == [(0, "a"), (1, None)]
    keyed = read_keyed_json(spark, str(tmp_path / "keyed"), "id string")
    assert rows_of(keyed, "pos", "key", "id") == [(0, "Zed", "z"), (1, "Amy", None)]
    assert rows_of(read_id_list(spark, str(tmp_path / "ids"), first=3)) == [
        (0, "x"),
        (1, None),
        (2, "x"),
    ]


def test_staged_file_ids_are_ordered_by_modification_time(spark, tmp_path):
    for name, mtime in [
        ("videos/a.json", 300),
        ("videos/b.json", 100),
        ("turtle/c.ttl", 200),
    ]:
        path = tmp_path / "staged" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"text of\n{name}")
        os.utime(path, (mtime, mtime))
    files = rows_of(
        Inputs(spark, str(tmp_path)).table("staged_files"), "file_id", "kind", "content"
    )
    assert files == [
        (0, "videos", "text of\nvideos/b.json"),
        (1, "turtle", "text of\nturtle/c.ttl"),
        (2, "videos", "text of\nvideos/a.json"),
    ]


def test_missing_input_error_includes_table_name_and_search_paths(spark, tmp_path):
    with pytest.raises(MissingInput, match=f"no videos in {tmp_path}"):
        Inputs(spark, str(tmp_path)).table("videos")


@pytest.fixture
def awkward_catalog(tables):
    return tables(
        categories=[{"id": "1"}],
        channels=[{"id": "c1", "subscriber_count": 2**40}],
        videos=[
            {
                "id": "v1",
                "description": "",
                "published_at": dt.datetime(2024, 3, 10, 2, 30, 0, 123_456),
            }
        ],
        video_comments=[
            {"id": str(n), "text": text or "", "published_at": dt.date(2024, 3, 10)}
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
    )
