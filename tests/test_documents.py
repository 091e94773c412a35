from __future__ import annotations

import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chalkreel.functions.matrices import STATUSES, validate_vectors, usable_vectors
from chalkreel.operators import lookups
from chalkreel.plans.documents.fetching import head_comment_vectors, lookup_documents
from chalkreel.plans.documents.publishing import (
    resync_documents,
    sync_comment_documents,
)
from chalkreel.sources.warehouse import Warehouse
from tests.support import padded, rows_of, vector_text

VECTOR_ELEMENT_STRATEGY = st.floats().map(repr) | st.sampled_from(
    ["", "0", " 1\t", "-.5", "1 2", "é"]
)


@pytest.mark.parametrize(
    "vector, status",
    [
        *((text, "usable") for text in ("[1, 0, 0]", "1,0,0", "[ +1. , -.5,1E-3 ]")),
        *(
            (text, "unparsable")
            for text in (
                "",
                "[]",
                "[1, x, 0]",
                "[1, nan]",
                "[1e999]",
                "[1 0 0]",
                "[1,0,0,]",
                "[1d,0,0]",
            )
        ),
        ("[1, 2]", "wrong_length"),
        ("[0, -0.0, 0e5]", "zero"),
        ([1.0, None, 0.0], "unparsable"),
        ([], "wrong_length"),
        ([0.0, 2.0, 0.0], "usable"),
    ],
)
def test_vectors_are_validated_independently(vector, status):
    statuses, matrix = validate_vectors(pa.array([None, vector, vector]), 3)
    assert [STATUSES[index] for index in statuses] == ["null_text", status, status]
    assert matrix.shape == (2 * (status == "usable"), 3)


@given(st.lists(st.none() | st.lists(VECTOR_ELEMENT_STRATEGY, min_size=1, max_size=4)))
@settings(database=None)
def test_vector_parsing_matches_python_float(rows):
    def parse_with_python(tokens):
        try:
            values = [float(token) for token in tokens or []]
        except ValueError:
            return None
        return (
            values
            if len(values) == 2 and all(map(math.isfinite, values)) and any(values)
            else None
        )

    usable_mask, matrix = usable_vectors(
        pa.array([tokens and f"[{','.join(tokens)}]" for tokens in rows], pa.string()),
        2,
    )
    assert list(usable_mask) == [
        parse_with_python(tokens) is not None for tokens in rows
    ]
    assert matrix.tolist() == [
        values for values in map(parse_with_python, rows) if values
    ]


def test_invalid_first_vector_does_not_fall_back_to_later_one(spark, tables):
    data = tables(
        video_comments=[{"id": "bad"}, {"id": "good"}, {"id": "none"}],
        comment_vectors=[
            {"id": "bad", "comment_embedding": None},
            {"id": "bad", "comment_embedding": vector_text(1)},
            {"id": "good", "comment_embedding": vector_text(-3, 4)},
            {"id": "good", "comment_embedding": vector_text(1)},
            {"id": "unknown", "comment_embedding": vector_text(1)},
        ],
    )
    published_rows = rows_of(
        sync_comment_documents(spark, data),
        "id",
        "like_count",
        "vector_norm",
        "vector_first",
    )
    assert published_rows == [
        ("bad", 0, None, None),
        ("good", 0, 5.0, -3.0),
        ("none", 0, None, None),
    ]
    head_df = head_comment_vectors(spark, data, n=2, with_vectors=True)
    assert rows_of(head_df, "rank", "vector") == [(1, None), (2, padded(-3, 4))]


def test_republishing_upserts_by_id_and_keeps_other_documents(
    spark, tables, output_dir
):
    def publish(**names_by_id):
        data = tables(
            channels=[
                {"id": channel_id, "name": name}
                for channel_id, name in names_by_id.items()
            ]
        )
        return rows_of(resync_documents(spark, data, output_dir=output_dir))[0]

    assert publish(a="Old", b="Left") == ("channels", 2, 0, 2, 0, 0, 2)
    assert publish(a="New", c="Added") == ("channels", 2, 1, 1, 1, 0, 3)
    documents_df = Warehouse(spark, output_dir).read("channel_documents")
    assert rows_of(documents_df, "id", "name", "banner") == [
        ("a", "New", ""),
        ("b", "Left", ""),
        ("c", "Added", ""),
    ]


def test_lookups_return_all_matches_for_each_request(spark, tables):
    requests = [
        ("video", "v1"),
        ("video", "v1"),
        ("comment", "empty"),
        ("channel", "c1"),
        ("title", "v1"),
        ("video", None),
    ]
    data = tables(
        videos=[{"id": "v1", "title_raw": "T"}],
        video_comments=[{"id": "empty"}, {"id": "blank", "text": " "}],
        video_vectors=[{"id": "v1", "title_embedding": vector_text(1)}],
        comment_vectors=[{"id": "blank", "comment_embedding": vector_text()}],
        search_requests=[
            {"kind": kind, "anchor_id": anchor_id} for kind, anchor_id in requests
        ],
    )
    assert rows_of(lookup_documents(spark, data)) == [
        *(
            row
            for n in (1, 2)
            for row in [
                (n, "video", "v1", "T", True),
                (n, "video_comment", "blank", " ", False),
            ]
        ),
        (3, "comment", "empty", "", False),
        (4, "channel_video", "v1", "T", True),
    ]


def test_lookups_can_be_limited_per_key(spark):
    requests_df = spark.createDataFrame(
        [(1, "v1")], "request_id bigint, anchor_id string"
    )
    comments_df = spark.createDataFrame(
        [(comment_id, "v1") for comment_id in "cab"], "id string, id_video string"
    )
    assert rows_of(
        lookups.lookup_documents(comments_df, requests_df, "id_video", per_key=2), "id"
    ) == [("a",), ("b",)]
