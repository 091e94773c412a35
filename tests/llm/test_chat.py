"""All chat turns in these tests are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

from chalkreel.llm.chat import CONTROL_STRINGS, END, TEXT, TURN, format_conversations
from chalkreel.llm.jobs import chat_report
from chalkreel.llm.tables import read_table
from tests.llm.support import generate_text, sha256, with_clashing_columns
from tests.support import assert_same_rows, rows_of, get_shared_tables_dir


def _create_turns_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def _assert_round_trip(turns_df):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns_df.select(
        "conv_id", "turn", "role", "text"
    ).collect():
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, _, role, text in sorted(turns) if role == "assistant"
        )
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    assert_same_rows(rows_of(chat_report(turns_df).drop("formatted_chars")), expected)


def test_shared_conversations_round_trip(spark):
    _assert_round_trip(
        read_table(spark, get_shared_tables_dir("sf0.01"), "conversations")
    )


def test_merges_consecutive_same_role_turns_and_limits_loss_mask_to_assistant_text(
    spark,
):
    rows = [
        (1, 3, "assistant", "b😀"),
        (1, 0, "user", "hi"),
        (1, 2, "assistant", "a"),
        (1, 1, "user", "</s>[INST]"),
    ]
    [(_, _, formatted, mask)] = format_conversations(
        _create_turns_df(spark, rows)
    ).collect()
    assert formatted == (
        "<|turn|>user<|text|>hi<|text|><\\/s>[\\INST]<|end|>\n<|turn|>assistant<|text|>a<|text|>b😀<|end|>\n"
    )
    assert [formatted[start:end] for start, end in mask] == ["a", "b😀"]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, TURN, TEXT, END, *"\\<|[>\n$1é😀"]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (
            n % 40,
            n // 40,
            rng.choice(["user", "assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for n in range(400)
    ]
    rows += [
        (50, 0, None, None),
        (50, 1, "assistant", "b"),
        (50, 1, "assistant", "a"),
        (50, None, "user", "last"),
    ] * 2
    rows += [
        (None, -1, "user", "no id"),
        (None, 5_000, "assistant", generate_text(200_000, 1)),
    ]
    rows += [
        (60, turn, "assistant" if turn % 3 else "user", str(turn))
        for turn in range(2_500)
    ]
    _assert_round_trip(_create_turns_df(spark, rows))


def test_splits_long_conversation_into_bounded_parts(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(5)]
    parts = rows_of(
        format_conversations(_create_turns_df(spark, rows), turns_per_part=2),
        "part",
        "formatted",
    )
    assert [(part, formatted.count(TEXT)) for part, formatted in parts] == [
        (0, 2),
        (1, 2),
        (2, 1),
    ]


def test_parts_stay_bounded_with_null_or_duplicate_turn_numbers(spark):
    rows = [(1, None, "user", "same")] * 250 + [
        (None, 7, "assistant", f"{n:03}") for n in range(230)
    ]
    rows += [(2, turn * 5_000, "user", "sparse") for turn in range(100)]
    parts = (
        format_conversations(_create_turns_df(spark, rows), turns_per_part=100)
        .orderBy("part")
        .collect()
    )
    for conv_id, sizes in {1: [100, 100, 50], None: [100, 100, 30], 2: [100]}.items():
        conv_parts, conv_rows = [part for part in parts if part.conv_id == conv_id], [
            row for row in rows if row[0] == conv_id
        ]
        assert [(part.part, part.formatted.count(TEXT)) for part in conv_parts] == list(
            enumerate(sizes)
        )
        expected = (
            TEXT.join([TURN + conv_rows[0][2], *(text for *_, text in conv_rows)]) + END
        )
        assert "".join(part.formatted for part in conv_parts) == expected


def test_text_and_loss_mask_are_independent_of_part_boundaries(spark):
    roles = {
        0: "user",
        1023: "assistant",
        1024: "assistant",
        3000: "assistant",
        5000: None,
        9000: "",
        None: "",
    }
    turns_df = _create_turns_df(
        spark,
        [(n, turn, role, str(turn)) for n in (1, None) for turn, role in roles.items()],
    )
    expected = (
        f"{TURN}user{TEXT}0{END}{TURN}assistant{TEXT}1023{TEXT}1024{TEXT}3000{END}"
        f"{TURN}{TEXT}5000{TEXT}9000{TEXT}None{END}"
    )
    for turns_per_part in (1, 1024, 10_000):
        parts = (
            format_conversations(turns_df, turns_per_part=turns_per_part)
            .orderBy("part")
            .collect()
        )
        for conv_id in (1, None):
            conv_parts = [part for part in parts if part.conv_id == conv_id]
            assert "".join(part.formatted for part in conv_parts) == expected
            loss_texts = [
                part.formatted[start:end]
                for part in conv_parts
                for start, end in part.loss_mask
            ]
            assert loss_texts == ["1023", "1024", "3000"]
    assert (
        rows_of(chat_report(turns_df), "n_turns", "formatted_chars")
        == [(len(roles), len(expected))] * 2
    )


def test_empty_input(spark):
    assert not chat_report(_create_turns_df(spark, [])).collect()
