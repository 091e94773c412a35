"""Cluster similar shingle sets with LSH banding, without materialising a bucket's candidate pairs as rows.

Identical sets are first deduplicated into one *unit*. Units that match on a band share a *bucket*. Each bucket is
partitioned into blocks of bounded weight, and a task compares the units of one *tile* (one or two blocks) at a time:

1. Each block forms a tile together with its bucket's first unit. This fully resolves single-block buckets and
   connects a large group of near-duplicates in linear time.
2. If a larger bucket still has several components, the units outside its largest component are compared against all
   its blocks, two blocks per tile. Bucket size is never capped: every pair in a bucket is connected or ruled out.
3. Step 2 is quadratic when many blocks lie outside the largest component, as with dissimilar pages that share
   boilerplate. These buckets are first split by a prefix filter, which never separates two similar units.

Each tile is first screened using only its sketches, and texts are joined only for units still in a candidate pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chalkreel.llm.prefix_filter import find_candidate_groups
from chalkreel.llm.repeats import explode_duplicate_keys
from chalkreel.llm.rows import stored, materialize_results
from chalkreel.llm.words import splitmix64, shingle_set
from chalkreel.operators.components import connected_components
from chalkreel.operators.prefilter import approx_semi_join

# A unit's weight is its shingle count plus a fixed overhead, so a block holds about 500 short texts or 25 texts of
# 20,000 words.
BLOCK_WEIGHT = 1 << 19
UNIT_WEIGHT = 1 << 10
SKETCH_FIELDS = "digest: binary, size: bigint, bands: array<bigint>"

# With at most this many blocks outside its largest component, a bucket's tile count is already linear in its size.
_FEW_BLOCKS = 4


class BandingScheme:
    """LSH banding parameters with the most rows per band that fit in ``sketch_size`` values.

    The false negative rate for a pair with similarity ``threshold`` is at most ``miss_rate``.
    """

    def __init__(self, threshold: float, sketch_size: int, miss_rate: float):
        if not 0 < threshold <= 1:
            raise ValueError("A similarity threshold lies above 0 and at most at 1.")
        shapes = (
            (count, rows)
            for rows in range(sketch_size, 0, -1)
            for count in range(1, sketch_size // rows + 1)
        )
        valid_shapes = [
            (count, rows)
            for count, rows in shapes
            if (1 - threshold**rows) ** count <= miss_rate
        ]
        if not valid_shapes:
            raise ValueError(
                f"{sketch_size} sketch values cannot find pairs of similarity {threshold} that reliably."
            )
        self.count, self.rows = valid_shapes[0]
        self.values = self.count * self.rows
        self._factors = splitmix64(np.arange(1, self.values + 1, dtype=np.uint64))

    def keys(self, sketch: np.ndarray) -> np.ndarray:
        """Return one bucket key per band for a sketch, or for each row of a sketch matrix."""
        terms = splitmix64(sketch[..., : self.values] + self._factors)
        return (
            terms.reshape(*sketch.shape[:-1], self.count, self.rows)
            .sum(axis=-1)
            .view(np.int64)
        )


def set_digest(hashes: np.ndarray) -> bytes:
    """Return a digest of a set's sorted hashes, used to detect identical sets."""
    return hashlib.sha256(hashes).digest()[:16]


@dataclass(frozen=True)
class SimilarityCriterion:
    """Two texts match if the Jaccard similarity of their ``width``-word shingles is at least ``threshold``.

    The optional ``screen(threshold, registers, size, other_registers, other_sizes)`` prunes pairs by their sketches.
    """

    threshold: float
    width: int
    screen: Callable[..., np.ndarray] | None = None


def filter_colliding_sketches(sketches: DataFrame, keys: Column) -> DataFrame:
    """Keep the sketches that share one of their ``keys`` with another sketch, plus a few false positives.

    Sketches that share a bucket must share a key. Most share none and skip all the shuffles in ``CandidateBuckets``.
    """
    # Use the first bucket as the join key: sketches that share it collide anyway.
    keyed = sketches.withColumn("_name", F.col("bands")[0])
    colliding_ids = stored(
        explode_duplicate_keys(keyed.withColumn("keys", keys).select("_name", "keys"))
        .drop("key")
        .distinct()
    )
    return approx_semi_join(keyed, colliding_ids, "_name").drop("_name")


class CandidateBuckets:
    """LSH buckets that contain more than one distinct shingle set.

    ``sketches`` must contain ``SKETCH_FIELDS``, the set's ``doc_id``, an ``origin`` the caller can use to look up
    its text and, if a screen is used, ``registers`` of two bytes each.
    """

    def __init__(self, sketches: DataFrame, block_weight: int = BLOCK_WEIGHT):
        self._block_weight = block_weight
        self._sketch = [
            name for name in ("size", "bands", "registers") if name in sketches.columns
        ]
        deduped = sketches.groupBy("digest").agg(
            F.count("*").alias("copies"),
            *(F.min(name).alias(name) for name in ("doc_id", "origin")),
            *(F.first(name).alias(name) for name in self._sketch),
        )
        units = deduped.withColumns(
            {
                "unit": F.monotonically_increasing_id(),
                "weight": F.col("size") + UNIT_WEIGHT,
            }
        )
        self._units = stored(units)

        entries = self._units.select(
            "unit", "weight", F.posexplode("bands").alias("band", "bucket")
        )
        buckets = entries.groupBy("bucket").agg(
            F.count("*").alias("units"),
            F.min("unit").alias("head"),
            self._blocks_for(F.sum("weight")).alias("blocks"),
        )
        colliding = entries.join(
            stored(buckets.where("units > 1").drop("units")), "bucket"
        )
        blocks = colliding.groupBy(
            "band",
            "bucket",
            "head",
            "blocks",
            F.expr("pmod(xxhash64(unit), blocks) AS block"),
        )
        self._blocks = stored(
            blocks.agg(
                F.expr(
                    "sort_array(array_union(collect_list(unit), array(head))) AS members"
                )
            )
        )

    def wanted(self) -> DataFrame:
        """Return the ``unit`` and ``origin`` of each set whose text ``classes`` may need."""
        members = self._blocks.select(F.explode("members").alias("unit")).distinct()
        return self._units.select("unit", "origin").join(members, "unit")

    def classes(self, texts: DataFrame, likeness: SimilarityCriterion) -> DataFrame:
        """Map each ``digest`` with an exact or near duplicate to ``first_id``, the smallest id in its component.

        ``texts`` must contain the binary ``text`` of every ``unit`` returned by ``wanted``.
        """
        components = self._connect(
            self._block_tiles(), texts, likeness
        ).withColumnRenamed("node", "unit")
        if not self._blocks.where("blocks > 1").isEmpty():
            components = stored(components)
            large_bucket_members = self._untangled(
                self._crowds(components), texts, likeness
            )
            merges = self._connect(
                self._cross_tiles(large_bucket_members), texts, likeness
            ).toDF("component", "merged")
            all_units = self._units.select("unit").join(components, "unit", "left")
            merged = all_units.withColumn("own", F.coalesce("component", "unit")).join(
                merges.withColumnRenamed("component", "own"), "own", "left"
            )
            components = merged.selectExpr(
                "unit", "coalesce(merged, component) AS component"
            )

        labelled = self._units.join(components, "unit", "left").where(
            "copies > 1 OR component IS NOT NULL"
        )
        members = stored(
            labelled.selectExpr(
                "digest", "doc_id", "coalesce(component, unit) AS component"
            )
        )
        first_ids = stored(
            members.groupBy("component").agg(F.min("doc_id").alias("first_id"))
        )
        return members.join(first_ids, "component").select("digest", "first_id")

    def _blocks_for(self, weight: Column) -> Column:
        return F.ceil(weight / self._block_weight)

    def _block_tiles(self) -> DataFrame:
        """Build one tile per distinct set of block members, since near-duplicates collide in many bands."""
        tiles = self._blocks.groupBy("members").agg(F.min("band").alias("band"))
        tile_members = tiles.selectExpr(
            "band", "xxhash64(members) AS tile", "explode(members) AS unit"
        )
        return tile_members.withColumns({"component": F.col("unit"), "side": F.lit(0)})

    def _crowds(self, components: DataFrame) -> DataFrame:
        """Return the members of multi-block buckets with their ``weight`` and ``component``."""
        members = (
            self._blocks.where("blocks > 1")
            .selectExpr("band", "bucket", "explode(members) AS unit")
            .distinct()
        )
        labelled = members.join(self._units.select("unit", "weight"), "unit").join(
            components, "unit", "left"
        )
        return stored(labelled.withColumn("component", F.coalesce("component", "unit")))

    def _layout(self, members: DataFrame) -> DataFrame:
        """Compute the block layout of each bucket that has several components.

        ``main`` is the largest component by weight; ``inner`` and ``outer`` count the blocks inside and outside it.
        """
        component_weights = members.groupBy("bucket", "component").agg(
            F.sum("weight").alias("weight")
        )
        layout = component_weights.groupBy("bucket").agg(
            F.max_by("component", "weight").alias("main"),
            self._blocks_for(F.max("weight")).alias("inner"),
            self._blocks_for(F.sum("weight") - F.max("weight")).alias("outer"),
        )
        return layout.where(F.col("outer") > 0)

    def _untangled(
        self, members: DataFrame, texts: DataFrame, likeness: SimilarityCriterion
    ) -> DataFrame:
        """Split buckets with many outer blocks using ``find_candidate_groups``, dropping their ungrouped members."""
        skewed_buckets = stored(
            self._layout(members).where(F.col("outer") > _FEW_BLOCKS).select("bucket")
        )
        if skewed_buckets.isEmpty():
            return members
        skewed, unskewed = (
            members.join(skewed_buckets, "bucket", how)
            for how in ("left_semi", "left_anti")
        )
        skewed_texts = texts.join(skewed, "unit", "left_semi").dropDuplicates(["unit"])
        [groups] = materialize_results(
            members.sparkSession,
            lambda: [
                find_candidate_groups(skewed_texts, likeness.threshold, likeness.width)
            ],
        )
        rebucketed = (
            skewed.join(groups, "unit")
            .withColumn("bucket", F.xxhash64("bucket", "circle"))
            .drop("circle")
        )
        return stored(unskewed.unionByName(rebucketed))

    def _cross_tiles(self, members: DataFrame) -> DataFrame:
        """Assign members to two-block tiles (sides -1 and 1) or single-block tiles (side 0).

        Blocks of the largest component are never paired with each other.
        """
        in_main = F.col("component") == F.col("main")
        inner = F.col("inner")
        outer = F.col("outer")
        block = F.when(in_main, outer + F.pmod(F.xxhash64("unit"), inner)).otherwise(
            F.pmod(F.xxhash64("unit"), outer)
        )
        paired_block = F.explode(
            F.sequence(F.lit(0), F.when(in_main, outer).otherwise(outer + inner) - 1)
        )
        tile_members = (
            members.join(stored(self._layout(members)), "bucket")
            .withColumn("block", block)
            .withColumn("met", paired_block)
        )
        return tile_members.selectExpr(
            "band",
            "xxhash64(bucket, least(block, met), greatest(block, met)) AS tile",
            "unit",
            "component",
            "int(sign(block - met)) AS side",
        )

    def _connect(
        self, tile_members: DataFrame, texts: DataFrame, likeness: SimilarityCriterion
    ) -> DataFrame:
        with_sketches = tile_members.join(
            self._units.select("unit", *self._sketch), "unit"
        )
        candidates = _apply_per_tile(
            with_sketches,
            partial(_screen_candidates, likeness),
            "band int, tile long, unit long, component long, seat int, partners binary",
        )
        edges = _apply_per_tile(
            candidates.join(texts, "unit"),
            partial(_verify_candidates, likeness),
            "src long, dst long",
        )
        return connected_components(stored(edges))


def _apply_per_tile(
    tile_members: DataFrame, func: Callable[[list[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each tile. Most tiles have two rows, too few to justify an Arrow batch each."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            result
            for _, tile in groupby(rows, itemgetter("tile", "band"))
            for result in func(list(tile))
        )
        while chunk := list(islice(results, 8192)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return (
        tile_members.repartition("tile")
        .sortWithinPartitions("tile", "band")
        .mapInArrow(process_partition, schema)
    )


def _screen_candidates(
    likeness: SimilarityCriterion, tile: list[dict]
) -> Iterator[tuple]:
    """Yield each row that is still in a candidate pair, with a bitmask of the earlier rows to compare it with."""
    component, side, size, bands = (
        np.array([row[name] for row in tile])
        for name in ("component", "side", "size", "bands")
    )
    pairs = (
        np.tri(len(tile), k=-1, dtype=bool)
        & (component[:, None] != component)
        & (side[:, None] == -side)
    )
    passes_size_filter = size[:, None] + 1 > likeness.threshold * size
    pairs &= passes_size_filter & passes_size_filter.T
    # Compare each pair only in the first band in which it collides.
    for earlier_band in bands.T[: tile[0]["band"]]:
        pairs &= earlier_band[:, None] != earlier_band
    if likeness.screen:
        registers = np.array([np.frombuffer(row["registers"], "<u2") for row in tile])
        for index in pairs.any(axis=1).nonzero()[0]:
            candidates = pairs[index].nonzero()[0]
            pairs[index, candidates] = likeness.screen(
                likeness.threshold,
                registers[index],
                size[index],
                registers[candidates],
                size[candidates],
            )
    for index in (pairs.any(axis=0) | pairs.any(axis=1)).nonzero()[0]:
        yield *itemgetter("band", "tile", "unit", "component")(
            tile[index]
        ), index, np.packbits(pairs[index]).tobytes()


def _verify_candidates(
    likeness: SimilarityCriterion, tile: list[dict]
) -> Iterator[tuple[int, int]]:
    """Verify candidate pairs by exact Jaccard similarity and yield the edges that merge components.

    Pairs that are already connected are skipped.
    """
    rows = {row["seat"]: row for row in tile}
    shingles = {
        index: shingle_set(row["text"], likeness.width) for index, row in rows.items()
    }
    numerator, denominator = Fraction(str(likeness.threshold)).as_integer_ratio()
    root = np.full(max(rows) + 1, -1)
    root[list(rows)] = [row["component"] for row in rows.values()]
    for index in sorted(rows):
        for other in (
            np.unpackbits(np.frombuffer(rows[index]["partners"], np.uint8))
            .nonzero()[0]
            .tolist()
        ):
            if root[index] != root[other]:
                overlap = len(shingles[index] & shingles[other])
                if denominator * overlap >= numerator * (
                    len(shingles[index]) + len(shingles[other]) - overlap
                ):
                    low, high = sorted((root[index], root[other]))
                    root[root == high] = low
    yield from {
        (row["component"], root[index])
        for index, row in rows.items()
        if row["component"] != root[index]
    }
