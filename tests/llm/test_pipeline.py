from __future__ import annotations

import corpus_pipeline
from chalkreel.llm.jobs import near_duplicates
from tests.llm.support import documents, edited, generate_text, sha256, shingles
from tests.support import assert_same_rows, rows_of


def _write_corpus(spark, data_dir, rows, labels, benchmark_items):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    documents(spark, benchmark_items, "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_from_previous_stage_output(spark, tmp_path):
    clean = [(n, generate_text(100 + 10 * n, n)) for n in range(60)]
    benchmark_item = generate_text(20, 999)
    # Synthetic text, deliberately corrupted.
    low_quality = [
        (n, generate_text(n, n).replace(" ", "### ")) for n in range(100, 130)
    ]
    exact_dups = [(-1, clean[0][1]), clean[1], (None, clean[2][1])]
    near_dup = (200, edited(clean[30][1], 2, 0))
    contaminated = (201, f"{generate_text(200, 201)} {benchmark_item}")
    rows = [
        *clean,
        *low_quality,
        (300, None),
        (301, ""),
        *exact_dups,
        near_dup,
        contaminated,
    ]
    data_dir = _write_corpus(
        spark,
        tmp_path,
        rows,
        [(n, int(n < 100)) for n, _ in [*clean, *low_quality]],
        [(1, benchmark_item)],
    )

    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_by_stage = [
        [*clean, *exact_dups, near_dup, contaminated],
        [*clean, near_dup, contaminated],
        [*clean, contaminated],
        clean,
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == input_df.dtypes
        assert sorted(rows_of(docs, "doc_id", "text"), key=str) == sorted(
            expected, key=str
        ), name
    assert rows_of(
        corpus_pipeline.run(spark, data_dir), "doc_id", "decoded_sha256"
    ) == [(n, sha256(text)) for n, text in clean]


def test_near_dedup_stage_uses_inclusive_80_percent_similarity_threshold(
    spark, tmp_path
):
    rows = []
    for percent in (79, 80, 82):
        full_text = generate_text(104, percent)
        prefix = generate_text(percent + 4, percent)
        assert (
            len(shingles(full_text) & shingles(prefix))
            / len(shingles(full_text) | shingles(prefix))
            == percent / 100
        )
        rows += [(percent, full_text), (100 + percent, prefix)]
    data_dir = _write_corpus(spark, tmp_path, rows, [], [])
    deduped_df = corpus_pipeline.keep_one_near_copy(
        spark, documents(spark, rows), data_dir
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [79, 80, 82, 179]
    assert near_duplicates(spark, data_dir).filter("kept").count() == len(rows)


def test_each_stage_handles_null_duplicate_and_long_rows_in_isolation(spark, tmp_path):
    null_row = (1, None)
    empty_row = (2, "")
    dup_row = (3, generate_text(80, 3))
    long_row = (None, generate_text(100_000, 4))
    rows = [null_row, empty_row, dup_row, dup_row, long_row]
    data_dir = _write_corpus(
        spark,
        tmp_path,
        [],
        [(3, 1), (None, None)],
        [(1, generate_text(20, 9)), (None, None)],
    )
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filters,
        [[dup_row, dup_row, long_row], [empty_row, dup_row, long_row], rows, rows],
    ):
        assert_same_rows(
            rows_of(stage(spark, documents(spark, rows), data_dir), "doc_id", "text"),
            expected,
        )
    decoded = rows_of(
        tokenize(spark, documents(spark, rows), data_dir), "doc_id", "decoded_sha256"
    )
    assert_same_rows(decoded, [(n, sha256(text)) for n, text in rows])


def test_empty_tables(spark, tmp_path):
    assert not corpus_pipeline.run(
        spark, _write_corpus(spark, tmp_path, [], [], [])
    ).collect()
