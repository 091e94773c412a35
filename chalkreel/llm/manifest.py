"""A Merkle manifest: a single root hash for a dataset, with a compact inclusion proof for each row.

Each group of rows has its own Merkle tree, and a top tree combines their roots (*subroots*). A tree is stored as an
append-only log of nodes in postorder. Tasks process aligned blocks of leaves, so each writes a complete subtree, which
is a contiguous range of the log; the next tier does the same with the block roots. The log needs no pointers: a node's
position is derived from the sizes of the preceding subtrees, and proofs are built by joining on those positions.

Rows are hashed map-side. Only digests are shuffled, and no task holds more than one block of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.llm.postorder import NO_SIBLING, TreeShape
from chalkreel.llm.rows import doc_id, stored
from chalkreel.operators.ranking import with_running_offset
from chalkreel.operators.skew import splittable_join
from chalkreel.sources.warehouse import Warehouse

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
GROUP_BY = "lang"
FAN_OUT = 8
# Approximate number of leaves a task processes at a time when building trees or proofs.
BLOCK_LEAVES = 4096
# Id of the top tree, whose leaves are the subroots.
TOP = -1

_TABLES = ("leaves", "trees", "log")
_METADATA_NAME = "manifest"
_NODES_SCHEMA = (
    "tree long, size long, level long, index long, position long, digest string"
)
_ADDRESSES_SCHEMA = "asker long, block long, tree long, position long"
_PROOF_SCHEMA = "array<struct<left: array<string>, right: array<string>>>"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the hex SHA-256 of a row's ``fields``, each encoded as ``<UTF-8 length>:<text>``, or ``-`` if null."""
    values = (F.col(field).cast("string") for field in fields)
    length_prefixed = (
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    )
    return F.sha2(F.concat(*length_prefixed), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf digest and its proof. Verifying the result requires only the trusted root."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(
            F.concat(F.array_join(step.left, ""), node, F.array_join(step.right, "")),
            256,
        )

    return F.aggregate(proof, leaf, hash_parent)


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root`` (``None`` if the dataset is empty) and its three backing tables.

    * ``leaves``: each row's ``doc_id`` and ``leaf`` digest, with its ``tree`` and its ``index`` in that tree;
    * ``trees``: each ``group`` with its ``tree`` id, its ``size`` in leaves and its ``subroot``;
    * ``log``: the ``digest`` at each ``position`` of each ``tree``, including the ``TOP`` tree.
    """

    leaves: DataFrame
    trees: DataFrame
    log: DataFrame
    root: str | None
    n_trees: int
    fields: Sequence[str]
    fan_out: int
    group_by: str = GROUP_BY

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        warehouse = Warehouse(spark, path)
        return cls(
            *(warehouse.read(f"{_METADATA_NAME}_{name}") for name in _TABLES),
            **warehouse.note(_METADATA_NAME),
        )

    def write(self, path: str | None) -> None:
        """Commit the tables and the root in one transaction, replacing any existing manifest at ``path``."""
        with Warehouse(self.log.sparkSession, path).transaction() as txn:
            txn.notes[_METADATA_NAME] = {
                name: value for name, value in vars(self).items() if name not in _TABLES
            }
            for name in _TABLES:
                txn.replace(f"{_METADATA_NAME}_{name}", getattr(self, name))

    def with_proofs(
        self, leaves: DataFrame, block_leaves: int = BLOCK_LEAVES
    ) -> DataFrame:
        """Add ``subroot``, ``root`` and ``proof`` to some or all of the manifest's ``leaves``.

        A proof has one step per level, from leaf to root, holding the ``left`` and ``right`` sibling hashes.
        Adjacent leaves share most siblings, so each block fetches them once and proofs are never shuffled.
        """
        blocked_leaves = leaves.join(self.trees.drop("group"), "tree").withColumn(
            "block", F.expr(f"index div {block_leaves}")
        )
        blocked_leaves = stored(blocked_leaves)
        top_shape = TreeShape(self.n_trees, self.fan_out)
        leaf_groups = blocked_leaves.select("tree", "block", "size", "index").groupBy(
            "tree", "block"
        )

        def compute_addresses(block: pa.Table) -> pa.Table:
            return _compute_sibling_addresses(top_shape, block)

        siblings = leaf_groups.applyInArrow(compute_addresses, _ADDRESSES_SCHEMA).join(
            self.log, ["tree", "position"]
        )
        schema = blocked_leaves.withColumn(
            "proof", F.lit(None).cast(_PROOF_SCHEMA)
        ).schema
        cogrouped = blocked_leaves.groupBy("tree", "block").cogroup(
            siblings.groupBy("asker", "block")
        )
        proofs = cogrouped.applyInArrow(
            lambda block, nodes: _assemble_proofs(top_shape, block, nodes), schema
        )
        return proofs.drop("size", "block").withColumn(
            "root", F.lit(self.root).cast("string")
        )

    def audit(self, docs: DataFrame, block_leaves: int = BLOCK_LEAVES) -> DataFrame:
        """Verify ``docs`` against the manifest, returning every leaf with its proof, ``folded_root`` and ``verified``.

        The root is recomputed from the digest of the ``docs`` row with the leaf's id (null-safe match). If several
        rows match, one whose digest equals the leaf is preferred, then the smallest digest. If none match,
        ``folded_root`` is null.
        """
        actual_digests = stored(_digests(docs, self.fields))
        # Wrap the join key in a struct to make the join null-safe.
        join_key = F.struct("doc_id").alias("key")
        distinct_digests = (
            actual_digests.select("leaf").distinct().withColumn("intact", F.col("leaf"))
        )
        min_digest_by_id = actual_digests.groupBy(join_key).agg(
            F.min("leaf").alias("least")
        )
        joined_by_id = splittable_join(
            self.leaves.select("*", join_key), min_digest_by_id, "key", "left"
        )
        matched = splittable_join(joined_by_id, distinct_digests, "leaf", "left")
        leaves_to_verify = matched.select(
            *self.leaves.columns, F.coalesce("intact", "least").alias("received_leaf")
        )

        proofs = self.with_proofs(leaves_to_verify, block_leaves)
        recomputed = proofs.withColumn(
            "folded_root", folded_root(F.col("received_leaf"), F.col("proof"))
        )
        return recomputed.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` for rows of ``docs`` missing from the manifest, i.e. added or changed rows."""
        return (
            _digests(docs, self.fields)
            .join(self.leaves, "leaf", "left_anti")
            .select("doc_id", "leaf")
        )

    def revised(
        self,
        docs: DataFrame,
        removed: DataFrame | None = None,
        block_leaves: int = BLOCK_LEAVES,
    ) -> Manifest:
        """Return the manifest after deleting all rows whose id is in ``docs`` or ``removed`` and inserting ``docs``.

        The result equals a full rebuild with ``build_manifest``, but only ``docs`` are read and hashed; all other
        rows reuse their leaf digests. Id matching is null-safe, and removed ids need not exist in the manifest.
        """
        upserts = stored(_grouped_digests(docs, self.fields, self.group_by))
        affected_ids = reduce(
            DataFrame.union,
            (ids.select(doc_id()) for ids in (upserts, removed) if ids is not None),
        )
        unchanged_leaves = self.leaves.join(
            stored(affected_ids.distinct().toDF("gone")),
            F.expr("doc_id <=> gone"),
            "left_anti",
        )
        digests = stored(
            unchanged_leaves.join(self.trees, "tree")
            .select(*upserts.columns)
            .union(upserts)
        )
        return _build_manifest_from_digests(
            digests, self.fields, self.group_by, self.fan_out, block_leaves
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Diff two manifests, returning ``rows_added``, ``rows_removed`` and ``change`` for each differing ``doc_id``.

        ``change`` is ``added``, ``removed``, or ``changed`` if the id has both added and removed rows. No documents
        are read, and groups with the same subroot in both manifests are skipped.
        """
        if list(self.fields) != list(previous.fields):
            raise ValueError(
                "The manifests hash different fields, so none of their leaves can be compared."
            )

        def select_changed_tree_leaves(
            manifest: Manifest, other: Manifest, sign: int
        ) -> DataFrame:
            other_trees = other.trees.selectExpr(
                "`group` AS other_group", "subroot AS other_subroot"
            )
            changed_trees = manifest.trees.join(
                other_trees,
                F.expr("`group` <=> other_group AND subroot = other_subroot"),
                "left_anti",
            )
            return manifest.leaves.join(stored(changed_trees), "tree").selectExpr(
                "doc_id", "leaf", f"{sign} AS surplus"
            )

        leaves = select_changed_tree_leaves(self, previous, 1).union(
            select_changed_tree_leaves(previous, self, -1)
        )
        deltas = (
            leaves.groupBy("doc_id", "leaf")
            .agg(F.sum("surplus").alias("surplus"))
            .filter("surplus != 0")
        )
        count_exprs = (
            "sum(greatest(surplus, 0)) AS rows_added",
            "sum(greatest(-surplus, 0)) AS rows_removed",
        )
        change_expr = "CASE 0 WHEN rows_removed THEN 'added' WHEN rows_added THEN 'removed' ELSE 'changed' END AS change"
        return (
            deltas.groupBy("doc_id")
            .agg(*map(F.expr, count_exprs))
            .selectExpr("*", change_expr)
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_by: str = GROUP_BY,
    fan_out: int = FAN_OUT,
    block_leaves: int = BLOCK_LEAVES,
) -> Manifest:
    """Build the manifest of ``docs``, with one leaf per row and one tree per ``group_by`` value.

    Leaves are sorted by ``doc_id`` and trees bytewise by group, both ascending with nulls first. A parent is the
    SHA-256 of its children's hex digests, even if it has only one child; a single-leaf tree has that leaf as its
    subroot. Ties on id are broken by digest, and duplicate rows each get a leaf, so the root is independent of row
    order. Null and empty values hash differently. Texts are hashed in full, and columns not in ``fields`` are ignored.
    """
    if fan_out < 2:
        raise ValueError("A parent needs room for at least two children.")
    return _build_manifest_from_digests(
        stored(_grouped_digests(docs, fields, group_by)),
        fields,
        group_by,
        fan_out,
        block_leaves,
    )


def _build_manifest_from_digests(
    digests: DataFrame,
    fields: Sequence[str],
    group_by: str,
    fan_out: int,
    block_leaves: int,
) -> Manifest:
    # Range partitioning on a global sort order spreads even the largest group across many tasks.
    ranked = stored(
        with_running_offset(digests, ["group", "doc_id", "leaf"], F.lit(1), "rank")
    )
    group_ranges = stored(
        ranked.groupBy("group").agg(
            F.min("rank").alias("start"), F.count("*").alias("size")
        )
    )
    groups = stored(with_running_offset(group_ranges, ["start"], F.lit(1), "tree"))
    n_trees, max_tree_size = groups.agg(F.count("*"), F.max("size")).first()

    with_tree_ids = ranked.join(
        groups.withColumnRenamed("group", "own"), F.expr("`group` <=> own")
    )
    leaves = with_tree_ids.selectExpr(
        "doc_id", "leaf", "tree", "rank - start AS index", "size"
    )
    log = _write_logs(
        leaves.withColumnRenamed("leaf", "digest"),
        TreeShape(max_tree_size or 0, fan_out),
        block_leaves,
    )
    trees = stored(
        groups.drop("start").join(
            _select_roots(log, fan_out).withColumnRenamed("digest", "subroot"), "tree"
        )
    )

    subroots = trees.selectExpr(
        f"{TOP}L AS tree", f"{n_trees}L AS size", "tree AS index", "subroot AS digest"
    )
    top_log = _write_logs(subroots, TreeShape(n_trees, fan_out), block_leaves)
    root = _select_roots(top_log, fan_out).first().digest if n_trees else None
    nodes = log.union(top_log).select("tree", "position", "digest")
    return Manifest(
        leaves.drop("size"),
        trees,
        nodes,
        root,
        n_trees,
        list(fields),
        fan_out,
        group_by,
    )


def _digests(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    return docs.select(doc_id(), leaf_digest(fields).alias("leaf"))


def _grouped_digests(
    docs: DataFrame, fields: Sequence[str], group_by: str
) -> DataFrame:
    return docs.select(
        F.col(group_by).alias("group"), doc_id(), leaf_digest(fields).alias("leaf")
    )


def _write_logs(nodes: DataFrame, max_shape: TreeShape, block_leaves: int) -> DataFrame:
    """Build all tree nodes from the leaves. Each tier is materialized, and its subtree roots feed the next tier."""
    tier_height = max(1, TreeShape(block_leaves, max_shape.fan_out).height)
    tiers = []
    for level in range(0, max(1, max_shape.height), tier_height):
        tiers.append(stored(_build_tier(nodes, max_shape.fan_out, level, tier_height)))
        nodes = tiers[-1].filter(
            f"level = {level + tier_height} AND size > {max_shape.fan_out ** (level + tier_height)}"
        )
    return reduce(DataFrame.union, tiers)


def _select_roots(nodes: DataFrame, fan_out: int) -> DataFrame:
    return nodes.filter(f"pow({fan_out}, level) >= size").select("tree", "digest")


def _build_tier(
    nodes: DataFrame, fan_out: int, level: int, tier_height: int
) -> DataFrame:
    def build_subtree(block: pa.Table) -> pa.Table:
        block = block.sort_by("index")
        tree_id, size, first_index = (
            block[name][0].as_py() for name in ("tree", "size", "index")
        )
        shape = TreeShape(size, fan_out)
        subtree_nodes = shape.append(
            block["digest"].to_pylist(), level, first_index, tier_height
        )
        # Skip the input nodes of upper tiers: the previous tier already wrote them to the log.
        node_levels, indexes, digests = zip(
            *(node for node in subtree_nodes if node[0] > level or not level)
        )
        positions = shape.positions(np.array(node_levels), np.array(indexes))
        tree_columns = {
            "tree": np.full(len(digests), tree_id),
            "size": np.full(len(digests), size),
        }
        return pa.table(
            {
                **tree_columns,
                "level": node_levels,
                "index": indexes,
                "position": positions,
                "digest": digests,
            }
        )

    blocks = nodes.selectExpr(
        "tree", "size", "index", "digest", f"index div {fan_out**tier_height} AS block"
    )
    return blocks.groupBy("tree", "block").applyInArrow(build_subtree, _NODES_SCHEMA)


def _compute_proof_paths(
    top_shape: TreeShape, block: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``TreeShape.siblings`` for a block's leaves across the group and top trees, and a mask of top-tree levels."""
    group_shape = TreeShape(block["size"][0].as_py(), top_shape.fan_out)
    paths = group_shape.siblings(block["index"].to_numpy()), top_shape.siblings(
        block["tree"].to_numpy()
    )
    positions, child_indexes = (np.concatenate(pair, axis=1) for pair in zip(*paths))
    return (
        positions,
        child_indexes,
        np.arange(child_indexes.shape[1]) >= group_shape.height,
    )


def _compute_sibling_addresses(top_shape: TreeShape, block: pa.Table) -> pa.Table:
    (positions, _, in_top_tree), tree_id = (
        _compute_proof_paths(top_shape, block),
        block["tree"][0].as_py(),
    )
    group_positions, top_positions = (
        np.setdiff1d(positions[:, mask], NO_SIBLING)
        for mask in (~in_top_tree, in_top_tree)
    )
    trees = np.repeat([tree_id, TOP], [len(group_positions), len(top_positions)])
    key_columns = {
        "asker": np.full(len(trees), tree_id),
        "block": np.full(len(trees), block["block"][0].as_py()),
    }
    return pa.table(
        {
            **key_columns,
            "tree": trees,
            "position": np.concatenate([group_positions, top_positions]),
        }
    )


def _assemble_proofs(
    top_shape: TreeShape, block: pa.Table, nodes: pa.Table
) -> pa.Table:
    positions, child_indexes, in_top_tree = _compute_proof_paths(top_shape, block)
    has_sibling = positions != NO_SIBLING
    # The lowest bit of the key distinguishes the top tree from the group's tree.
    node_keys = 2 * nodes["position"].to_numpy() + (nodes["tree"].to_numpy() == TOP)
    lookup_keys = 2 * positions + in_top_tree[:, None]
    sort_order = node_keys.argsort()
    digests = nodes["digest"].combine_chunks()

    def gather_siblings(mask: np.ndarray) -> pa.Array:
        siblings = digests.take(
            sort_order[node_keys[sort_order].searchsorted(lookup_keys[mask])]
        )
        return pa.ListArray.from_arrays(
            np.append(0, mask.sum(axis=2).cumsum()), siblings
        )

    is_left = np.arange(top_shape.fan_out) < child_indexes[:, :, None]
    steps = pa.StructArray.from_arrays(
        [
            gather_siblings(has_sibling & is_left),
            gather_siblings(has_sibling & ~is_left),
        ],
        ["left", "right"],
    )
    return block.append_column(
        "proof",
        pa.ListArray.from_arrays(np.arange(len(block) + 1) * len(in_top_tree), steps),
    )
