from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chalkreel.llm import jobs
from chalkreel.llm.manifest import FIELDS, TOP, Manifest, build_manifest
from chalkreel.llm.postorder import TreeShape
from tests.llm.support import create_documents_with_metadata, generate_text, sha256
from tests.support import assert_same_rows, rows_of, get_shared_tables_dir


def plain_leaf(values):
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def _build_merkle_levels(leaves, fan_out):
    levels = [list(leaves)]
    while len(nodes := levels[-1]) > 1:
        levels.append(
            [
                sha256("".join(nodes[start : start + fan_out]))
                for start in range(0, len(nodes), fan_out)
            ]
        )
    return levels


def _traverse_postorder(levels, fan_out, level, index):
    if level:
        for child in range(len(levels[level - 1]))[
            index * fan_out : (index + 1) * fan_out
        ]:
            yield from _traverse_postorder(levels, fan_out, level - 1, child)
    yield level, index, levels[level][index]


def _iter_proof_steps(levels, fan_out, index):
    for nodes in levels[:-1]:
        start = index - index % fan_out
        yield "".join(nodes[start:index]), "".join(nodes[index + 1 : start + fan_out])
        index //= fan_out


def build_reference_audit(rows, fan_out=8, get_received_row=lambda row: row):
    """Yield the expected audit report for rows of ``FIELDS``, building the Merkle trees level by level in memory."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, plain_leaf(row))
    ):
        groups[row[2]].append(row)
    groups = [
        groups[lang]
        for lang in sorted(
            groups, key=lambda lang: (lang is not None, (lang or "").encode())
        )
    ]
    trees = [
        _build_merkle_levels(map(plain_leaf, members), fan_out) for members in groups
    ]
    top_tree = _build_merkle_levels((levels[-1][0] for levels in trees), fan_out)
    for tree_index, (members, levels) in enumerate(zip(groups, trees)):
        for index, row in enumerate(members):
            steps, node = [
                *_iter_proof_steps(levels, fan_out, index),
                *_iter_proof_steps(top_tree, fan_out, tree_index),
            ], plain_leaf(get_received_row(row))
            for left, right in steps:
                node = sha256(left + node + right)
            proof_hash = sha256("".join(left + right for left, right in steps))
            yield row[0], plain_leaf(row), levels[-1][0], top_tree[-1][
                0
            ], proof_hash, node, node == top_tree[-1][0]


@given(st.integers(1, 200), st.integers(2, 9))
def test_nodes_are_appended_in_postorder_at_closed_form_positions(size, fan_out):
    shape = TreeShape(size, fan_out)
    levels = _build_merkle_levels(map(str, range(size)), fan_out)
    log = list(shape.append(levels[0], 0, 0, shape.height))
    assert log == list(_traverse_postorder(levels, fan_out, len(levels) - 1, 0))
    level, index, _ = map(np.array, zip(*log))
    assert shape.positions(level, index).tolist() == list(range(len(log)))


def test_root_position_in_trillion_leaf_tree():
    shape = TreeShape(10**12, 8)
    node_count = sum(-(-shape.size // 8**level) for level in range(shape.height + 1))
    assert shape.positions(shape.height, np.array([0])).tolist() == [node_count - 1]


def test_saved_manifest_verifies_shared_documents(spark, output_dir):
    data_dir = get_shared_tables_dir("sf0.01")
    expected = list(
        build_reference_audit(
            rows_of(spark.read.parquet(f"{data_dir}/documents.parquet"), *FIELDS)
        )
    )
    proofs = jobs.dataset_manifest(spark, data_dir, output_dir=output_dir)
    assert_same_rows(rows_of(proofs.drop("proof")), [row[:4] for row in expected])
    assert_same_rows(
        rows_of(jobs.verified_documents(spark, data_dir, manifest_dir=output_dir)),
        expected,
    )


def test_multi_tier_build_handles_edge_case_rows(spark):
    lang_counts = {
        None: 5,
        "": 1,
        "en": 82,
        "Z": 27,
        "é": 2,
        "～": 3,
        "😀": 10,
        "a": 1,
        "b": 1,
        "c": 9,
    }
    rows = [
        (50 - 3 * n, f"Text {n}", lang, "web")
        for lang, count in lang_counts.items()
        for n in range(count)
    ]
    rows += [
        (None, None, None, None),
        (None, "", "en", "-"),
        rows[9],
        rows[9],
        (-9, generate_text(200_000, 1), "en", None),
    ]
    docs = create_documents_with_metadata(spark, rows)
    manifest = build_manifest(docs, fan_out=3, block_leaves=9)
    assert_same_rows(
        rows_of(jobs.audit_report(manifest, docs)),
        list(build_reference_audit(rows_of(docs, *FIELDS), 3)),
    )

    logs = defaultdict(list)
    for tree, position, digest in rows_of(manifest.log):
        assert position == len(logs[tree])
        logs[tree].append(digest)
    assert logs.pop(TOP)[-1] == manifest.root
    assert [(tree, log[-1]) for tree, log in logs.items()] == rows_of(
        manifest.trees, "tree", "subroot"
    )


def test_audit_detects_changed_missing_and_added_rows(spark):
    rows = [(n, f"Text {n}", "en", "web") for n in range(30)] + [
        (5, "Same id", "en", "web")
    ]
    manifest = build_manifest(
        create_documents_with_metadata(spark, rows), block_leaves=8
    )
    # Synthetic rows that deliberately differ from the manifest.
    altered_rows = [
        (0, "text 0", "en", "web"),
        (1, "Text 1", "fr", "web"),
        (5, "same id", "en", "web"),
        (99, "", "en", ""),
    ]
    altered_df = create_documents_with_metadata(spark, [*altered_rows, *rows[3:30]])
    audit_df = manifest.audit(altered_df, block_leaves=4).selectExpr(
        "doc_id", "verified", "folded_root IS NULL"
    )
    failures = [
        (0, False, False),
        (1, False, False),
        (2, False, True),
        (5, False, False),
    ]
    assert_same_rows(
        rows_of(audit_df), [*failures, *((n, True, False) for n in range(3, 30))]
    )
    assert rows_of(manifest.unlisted(altered_df), "doc_id") == [(0,), (1,), (5,), (99,)]


@pytest.mark.parametrize("rows", [[], [(1, "alone", "en", "web")]])
def test_empty_and_single_row_input(spark, rows):
    docs = create_documents_with_metadata(spark, rows)
    manifest = build_manifest(docs)
    assert manifest.root == (plain_leaf(rows_of(docs, *FIELDS)[0]) if rows else None)
    assert rows_of(jobs.audit_report(manifest, docs)) == list(
        build_reference_audit(rows_of(docs, *FIELDS))
    )


def test_incremental_update_matches_full_rebuild(spark, tmp_path, output_dir):
    rows = [
        (n, f"Text {n}", lang, "web")
        for n, lang in enumerate(["en"] * 20 + ["de", "fr", "fr", None])
    ]
    rows += [(None, None, None, None), rows[4]]
    build_manifest(create_documents_with_metadata(spark, rows)).write(output_dir)

    upserts = [
        (1, "Edited", "en", "web"),
        (2, "Text 2", "es", "web"),
        *rows[3:5],
        (None, "", None, None),
    ]
    upserts += [(99, "New", "en", "web")] * 2
    data_dir = str(tmp_path / "delivery")
    removed_ids_path = str(tmp_path / "removed")
    create_documents_with_metadata(spark, upserts).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.sql("SELECT explode(array(20, 20, 500)) AS doc_id").write.parquet(
        removed_ids_path
    )
    changes = [
        (None, 1, 1, "changed"),
        (1, 1, 1, "changed"),
        (2, 1, 1, "changed"),
        (99, 2, 0, "added"),
    ]
    changes += [(4, 0, 1, "removed"), (20, 0, 1, "removed")]
    for expected in (changes, []):
        changes_df = jobs.revise_manifest(
            spark, data_dir, manifest_dir=output_dir, removed_ids=removed_ids_path
        )
        assert_same_rows(rows_of(changes_df), expected)

    merged_df = create_documents_with_metadata(
        spark, [row for row in rows if row[0] not in (None, 1, 2, 3, 4, 20)] + upserts
    )
    audit_df = jobs.audit_report(Manifest.read(spark, output_dir), merged_df)
    assert_same_rows(
        rows_of(audit_df), list(build_reference_audit(rows_of(merged_df, *FIELDS)))
    )


def test_manifest_diff_skips_unchanged_subtrees_and_requires_matching_fields(spark):
    manifest = build_manifest(
        create_documents_with_metadata(
            spark, [(1, "One", "en", "web"), (2, "Two", None, "web")]
        )
    )
    assert (
        not replace(manifest, leaves=manifest.leaves.limit(0))
        .changes_since(manifest)
        .collect()
    )
    empty_manifest = manifest.revised(
        create_documents_with_metadata(spark, []), manifest.leaves
    )
    assert empty_manifest.root is None
    assert rows_of(empty_manifest.changes_since(manifest), "doc_id", "change") == [
        (1, "removed"),
        (2, "removed"),
    ]
    with pytest.raises(ValueError):
        replace(manifest, fields=["text"]).changes_since(manifest)
