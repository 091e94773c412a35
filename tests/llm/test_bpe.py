from __future__ import annotations

import os
import random
import string
import struct
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chalkreel.llm import bpe, jobs
from chalkreel.llm.pretokenizer import PATTERN, Pretokenizer
from chalkreel.llm.tables import read_table
from tests.llm.support import documents, generate_text, sha256
from tests.support import assert_same_rows, rows_of, get_shared_tables_dir

PRETOKENIZER = Pretokenizer()


def _load_tokenizer(name):
    vocabulary = bpe.Vocabulary.from_rank_file(Path(os.environ["TOKENIZER_DIR"], name))
    reference_encoding = tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    return vocabulary, reference_encoding.encode_ordinary


def test_shared_documents_match_tiktoken(spark):
    data_dir, (_, reference_encode) = get_shared_tables_dir("sf0.01"), _load_tokenizer(
        jobs.RANK_FILE
    )
    expected = []
    for doc_id, text in rows_of(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = reference_encode(text)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(text),
                ids,
            )
        )
    assert rows_of(jobs.token_ids(spark, data_dir, with_ids=True)) == expected


@pytest.mark.parametrize("name", [jobs.RANK_FILE, "byte_bpe_50k.tiktoken"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    (vocabulary, reference_encode), rng = _load_tokenizer(name), random.Random(0)
    fragments = [
        *"aaab 0\t\n\r\0\x1c\x85\xa0\u2003\u0301\ufeffé²Ж中ก😀.!=",
        "'s",
        "'LL",
        "  ",
        "<|endoftext|>",
        "the",
    ]
    texts = [
        None,
        "",
        " ",
        "a" * 50_001,
        " " * 9_999 + "x",
        generate_text(100_000, 1),
        generate_text(500, 2).replace(" ", ""),
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    texts += [
        "".join(map(chr, range(start, start + 64))) for start in range(0, 0x800, 64)
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    encoded = bpe.encode(documents(spark, rows), vocabulary, block_words=2_000)
    result = encoded.withColumn("bytes", bpe.decode_tokens(F.col("ids"), vocabulary))
    assert_same_rows(
        rows_of(result),
        [
            (doc_id, reference_encode(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize("name", [jobs.RANK_FILE, "byte_bpe_50k.tiktoken"])
def test_long_words_are_chunked_without_changing_token_ids(spark, name):
    (vocabulary, reference_encode), rng = _load_tokenizer(name), random.Random(1)
    alphabets = {
        string.ascii_lowercase: 200_000,
        "".join(map(chr, range(0x4E00, 0x5E00))): 20_000,
    }
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet, length in alphabets.items()
    ]
    chunks = Pretokenizer(vocabulary.joinable).split(texts)[0].to_pylist()
    assert b"".join(chunks) == "".join(texts).encode() and max(map(len, chunks)) < 1_000
    encoded = bpe.encode(documents(spark, enumerate(texts)), vocabulary)
    assert rows_of(encoded) == list(enumerate(map(reference_encode, texts)))


def test_query_plan_does_not_inline_merges(spark, capsys):
    bpe.encode(
        documents(spark, [(1, "word")]), _load_tokenizer(jobs.RANK_FILE)[0]
    ).explain("formatted")
    assert len(capsys.readouterr().out) < 50_000


def test_unknown_ids_empty_input_and_invalid_merge_ranks(spark):
    single_bytes = [bytes([byte]) for byte in range(256)]
    vocabulary = bpe.Vocabulary([*single_bytes, b"ab"])
    ids_df = spark.createDataFrame(
        enumerate([[256, 255], [], [257], [-1], None]), "n int, ids array<int>"
    )
    result = ids_df.select("n", bpe.decode_tokens(F.col("ids"), vocabulary))
    assert [decoded for _, decoded in rows_of(result)] == [
        b"ab\xff",
        b"",
        None,
        None,
        None,
    ]
    assert not bpe.encode(documents(spark, []), vocabulary).collect()
    with pytest.raises(ValueError):
        bpe.encode(documents(spark, []), bpe.Vocabulary([*single_bytes, b"abc"]))


@settings(max_examples=1_000)
@given(
    st.lists(
        st.text("' strevmldS1\n!é\xa0\x1c") | st.text("' lres") | st.text(), max_size=4
    )
)
def test_pretokenizer_matches_regex_pattern(texts):
    words, counts = PRETOKENIZER.split(texts)
    expected = [regex.findall(PATTERN, text) for text in texts]
    assert words.to_pylist() == [
        word.encode() for matches in expected for word in matches
    ]
    assert counts.tolist() == list(map(len, expected))
