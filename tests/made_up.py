"""Generate a small synthetic catalog with known subjects and sentiments, plus a range of edge-case rows.

Each text draws its words from one subject and one sentiment, and its embedding is the sum of its word vectors.
This gives models a learnable signal and ensures that identical texts have identical embeddings.
"""

from __future__ import annotations

import random
import zlib
from pathlib import Path

import numpy as np

from tests.support import padded, page, staged, vector_text, write_tables

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    "🔥🔥",
    'a "quote"\r\nand a \\',
    "É é я क्षि",
    "long " * 3_000,
]
INVALID_VECTORS = [None, "[]", "[1, 2]", vector_text(), vector_text(float("nan"))]

_NUM_SUBJECTS = 6
_NUM_VIDEOS = 150
_NUM_LISTED_VIDEOS = 36


def write_catalog(data_dir: Path) -> str:
    rng = random.Random(0)
    videos = [_generate_video(rng, index) for index in range(_NUM_VIDEOS)]
    # Skew the data so that the first video has a third of all comments.
    comments = [
        _generate_comment(rng, f"m{n}", n // 3 % _NUM_LISTED_VIDEOS if n % 3 else 0)
        for n in range(900)
    ]
    feed = [
        _generate_comment(rng, f"new{n}", n % _NUM_LISTED_VIDEOS) for n in range(300)
    ]
    for index, text in enumerate(EDGE_CASE_TEXTS, start=1):
        comments[index]["text"] = feed[index]["text"] = text
        videos[-index].update(
            title_raw=text, title_processed=text or None, description=text or None
        )
    for comment in comments[::10]:
        comment.update(text="s0w1 mood5", sentiment_score=5)
    comments.append({"id": "never liked", "id_video": videos[-1]["id"], "text": "s1w1"})
    videos[-1]["id_channel"] = "quiet"
    feed = [
        {
            **row,
            "row_no": n,
            "like_count": None,
            "sentiment_score": str(row["sentiment_score"]),
        }
        for n, row in enumerate(feed)
    ]

    anchors = [("video", f"v{n}") for n in (0, 7, 7, 8, 9, 100, 999)] + [
        ("comment", f"m{n}") for n in (*range(8, 30), 9999)
    ]
    return write_tables(
        data_dir,
        videos=videos,
        video_comments=comments,
        comment_feed=[*feed, feed[0], {"row_no": len(feed)}],
        video_vectors=_build_vector_rows(videos, "title_raw", "title_embedding"),
        comment_vectors=_build_vector_rows(comments, "text", "comment_embedding"),
        staged_files=[
            staged(
                "allow_list",
                [None, "unknown", "v0", *(f"v{n}" for n in range(_NUM_LISTED_VIDEOS))],
            )
        ],
        search_requests=[
            {"kind": kind, "anchor_id": anchor_id, "query_vector": _embed_text("s2w3")}
            for kind, anchor_id in anchors
        ],
        channel_keys=[
            {"display_name": "Found", "prefer": "@lost", "fallback": "found"}
        ],
        api_pages=_build_search_pages(videos),
    )


def _generate_words(rng: random.Random, video_index: int, num_words: int) -> str:
    return " ".join(
        f"s{video_index % _NUM_SUBJECTS}w{rng.randrange(25)}" for _ in range(num_words)
    )


def _generate_video(rng: random.Random, index: int) -> dict:
    title = _generate_words(rng, index, 4)
    text_fields = {
        "title_raw": title,
        "title_processed": title,
        "topic": f"{title} {_generate_words(rng, index, 6)}",
    }
    return {
        "id": f"v{index}",
        "id_channel": f"c{index % 5}",
        "description": _generate_words(rng, index, 200),
        **text_fields,
    }


def _generate_comment(rng: random.Random, comment_id: str, video_index: int) -> dict:
    sentiment = rng.randint(1, 5)
    return {
        "id": comment_id,
        "id_video": f"v{video_index}",
        "text": f"{_generate_words(rng, video_index, 3)} mood{sentiment}",
        "sentiment_score": sentiment if rng.random() < 0.85 else rng.randint(1, 5),
        "like_count": rng.choice([None, 0, 0, rng.randrange(1_000), 2**40]),
    }


def _embed_text(text: str) -> list[float]:
    """Embed text by summing a word-specific vector and a shared subject vector for each word."""
    tokens = [
        token for word in text.split() for token in (word, word.partition("w")[0])
    ]
    embedding = sum(
        (
            np.random.default_rng(zlib.crc32(token.encode())).normal(size=24)
            for token in tokens
        ),
        np.zeros(24),
    )
    return padded(*embedding.round(3))


def _build_vector_rows(
    rows: list[dict], text_column: str, vector_column: str
) -> list[dict]:
    """Build an embedding row per input row, preceded by invalid vectors for some IDs and followed by an unknown ID."""
    invalid_rows = [
        {"id": row["id"], vector_column: vector}
        for row, vector in zip(rows[20:], INVALID_VECTORS)
    ]
    valid_rows = [
        {"id": row["id"], vector_column: str(_embed_text(row[text_column]))}
        for row in rows
    ]
    return [
        *invalid_rows,
        *valid_rows,
        {"id": "unknown", vector_column: vector_text(1)},
    ]


def _build_search_pages(videos: list[dict]) -> list[dict]:
    items = [
        {
            "id": row["id"],
            "snippet": {
                "categoryId": "27",
                "title": row["title_raw"],
                "description": row["description"],
            },
        }
        for row in videos
    ]
    return [
        page("channel_by_handle", "found", [{"id": "c0"}]),
        page("video_search", "c0", [{"id": {"videoId": row["id"]}} for row in videos]),
        page("videos", "all", items),
    ]
