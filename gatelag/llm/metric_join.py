"""An exact similarity self-join in the metric space of Jaccard distance.

Pivots partition a region into Voronoi cells. If two sets are within ``radius`` of each other but have different nearest
pivots, the triangle inequality puts each at most ``2 * radius`` farther from the other's pivot than from its own. A set
within that margin of a lower-numbered cell is therefore replicated to it. Two replicas are never compared, so every
pair is counted exactly once. Each cell becomes a region and is split recursively while that reduces the join cost.

In a leaf region, the sets within ``radius / 2`` of the pivot (the core) all match each other by the triangle
inequality, so they need no comparison. Pairs involving any other set (the rim) are compared exactly, in tiles of
bounded size. Matching pairs are never emitted: each tile outputs a link count and one spanning edge per set.
"""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelag.llm import jaccard
from gatelag.llm.arrays import to_hash_lists
from gatelag.llm.documents import MAX_BROADCAST_BYTES
from gatelag.operators.lookup import broadcast_if_small
from gatelag.workspace import materialize_compacted, staged

_UNSPLIT_CELL = -1
_ROUNDING_TOLERANCE = 1e-9
# A split must leave at most this fraction of a region's pairs, which also keeps the recursion depth logarithmic.
_MAX_SPLIT_COST_RATIO = 0.7
# A member's bitmask has one bit for each side of a tile, plus one per level at which it was replicated.
_TILE_SIDES = (1, 2)
_MAX_DEPTH = 60


@dataclass(frozen=True)
class JoinPartitioning:
    """Partitioning settings, which do not affect results. The approximate size limits apply to each side of a tile."""

    pivots_per_region: int = 16
    sets_per_side: int = 512
    bytes_per_side: int = 4 * 2**20


def similarity_join_by_region(
    sets: DataFrame, threshold: Fraction, layout: JoinPartitioning = JoinPartitioning()
) -> DataFrame:
    """Link the sets within each ``region`` whose Jaccard similarity is at least ``threshold``.

    ``sets`` has a ``region``, a unique ``node``, a ``weight`` (the number of documents the set represents) and sorted
    64-bit ``shingles`` as bytes. In the result, the (``node``, ``root``) edges span the connected components of the
    similarity graph, and a node's ``n_links`` values sum to the total weight of its neighbours.
    """
    radius = float(1 - threshold)
    members = sets.select(
        "region", "node", "weight", F.lit(0).cast("long").alias("mask"), "shingles"
    )
    level_results = []
    with ExitStack() as stack:
        members = stack.enter_context(staged(members, "sets"))
        for level in count():
            pivots = stack.enter_context(
                staged(_pivots(members, level, radius, layout), "pivots")
            )
            assigned = stack.enter_context(
                staged(_assign_cells(members, pivots, level, radius, layout), "visits")
            )
            assignments = assigned.select("*", F.inline("visits")).drop("visits")
            cells = broadcast_if_small(
                _plan_cells(assignments, level, layout), MAX_BROADCAST_BYTES
            )
            routed = assignments.join(cells, ["region", "cell"]).withColumn(
                "region", F.col("subregion")
            )
            level_results.append(
                materialize_compacted(
                    _join_leaf_regions(
                        routed.filter(~F.col("is_open")), threshold, layout
                    )
                )
            )
            if not cells.filter("is_open").count():
                return reduce(DataFrame.union, level_results)
            members = routed.filter("is_open").select(members.columns)


def _pivots(
    members: DataFrame, level: int, radius: float, layout: JoinPartitioning
) -> DataFrame:
    """Choose each region's pivots from a bounded random sample, drawn using partial aggregation."""
    sample_hash = F.xxhash64("node", F.lit(level))
    buckets = members.groupBy(
        "region", F.pmod(sample_hash, F.lit(layout.pivots_per_region))
    )
    sampled_sets = buckets.agg(F.min_by("shingles", sample_hash).alias("shingles"))
    samples = sampled_sets.groupBy("region").agg(
        F.sort_array(F.collect_list("shingles")).alias("sample")
    )

    def select_pivots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            selected = (
                jaccard.choose_pivots(to_hash_lists(sample.values), 3 * radius)
                for sample in batch["sample"]
            )
            pivots = pa.array(
                [[pivot.tobytes() for pivot in region] for region in selected],
                pa.list_(pa.binary()),
            )
            yield pa.record_batch({"region": batch["region"], "pivots": pivots})

    return samples.mapInArrow(select_pivots, "region long, pivots array<binary>")


def _assign_cells(
    members: DataFrame,
    pivots: DataFrame,
    level: int,
    radius: float,
    layout: JoinPartitioning,
) -> DataFrame:
    """Assign each member to its nearest cell, its replica cells, and a fallback cell used if the region is not split."""
    replica_bit = 1 << len(_TILE_SIDES) + level

    def assign_member(
        shingles: np.ndarray, mask: int, region_pivots: list[np.ndarray]
    ) -> list[tuple[int, int, bool]]:
        distances = [
            jaccard.jaccard_distance(shingles, pivot) for pivot in region_pivots
        ]
        nearest = distances.index(min(distances))
        max_distance = distances[nearest] + 2 * radius + _ROUNDING_TOLERANCE
        in_core = [
            mask == 0 and distance <= radius / 2 - _ROUNDING_TOLERANCE
            for distance in distances
        ]
        replicas = [
            (cell, mask | replica_bit, False)
            for cell in range(nearest)
            if distances[cell] <= max_distance
        ]
        return [
            (_UNSPLIT_CELL, mask, in_core[0]),
            (nearest, mask, in_core[nearest]),
            *replicas,
        ]

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assignments_type = pa.list_(
            pa.struct({"cell": pa.int32(), "mask": pa.int64(), "in_core": pa.bool_()})
        )
        for batch in batches:
            pivot_lists = (
                to_hash_lists(region_pivots.values) for region_pivots in batch["pivots"]
            )
            assignments = list(
                map(
                    assign_member,
                    to_hash_lists(batch["shingles"]),
                    batch["mask"].to_pylist(),
                    pivot_lists,
                )
            )
            yield batch.drop_columns(["mask", "pivots"]).append_column(
                "visits", pa.array(assignments, assignments_type)
            )

    schema = """region long, node long, weight long, shingles binary, load long,
                visits array<struct<cell: int, mask: long, in_core: boolean>>"""
    load = F.greatest(
        F.length("shingles").cast("long"),
        F.lit(layout.bytes_per_side // layout.sets_per_side),
    )
    return (
        members.withColumn("load", load)
        .join(pivots, "region")
        .mapInArrow(assign_batches, schema)
    )


def _plan_cells(
    assignments: DataFrame, level: int, layout: JoinPartitioning
) -> DataFrame:
    """Plan the next level: split a region into its cells if that prunes enough pairs, otherwise keep it whole."""
    in_core = F.col("in_core")
    cells = assignments.groupBy("region", "cell").agg(
        F.count("*").alias("n_sets"),
        F.sum(F.when(in_core, F.col("load")).otherwise(0)).alias("core_load"),
        F.sum(F.when(in_core, 0).otherwise(F.col("load"))).alias("rim_load"),
        F.sum(F.when(in_core, F.col("weight"))).alias("core_weight"),
        F.min(F.when(in_core, F.col("node"))).alias("core_root"),
    )
    is_split_cell = F.col("cell") != _UNSPLIT_CELL
    cost = F.col("rim_load").cast("double") * (
        F.col("rim_load") + 2 * F.col("core_load")
    )
    split_gain = F.sum(
        F.when(is_split_cell, -cost).otherwise(_MAX_SPLIT_COST_RATIO * cost)
    ).over(Window.partitionBy("region"))
    selected = cells.withColumn("is_divided", split_gain > 0).filter(
        (is_split_cell == F.col("is_divided")) & (F.col("n_sets") > 1)
    )
    should_recurse = (
        is_split_cell
        & (cost > float(layout.bytes_per_side) ** 2)
        & F.lit(level < _MAX_DEPTH)
    )
    return selected.withColumns(
        {"subregion": F.monotonically_increasing_id(), "is_open": should_recurse}
    )


def _join_leaf_regions(
    members: DataFrame, threshold: Fraction, layout: JoinPartitioning
) -> DataFrame:
    """Compute the links within regions that will not be split further."""
    core_links = members.filter("in_core").select(
        "node", "core_root", F.col("core_weight") - F.col("weight")
    )

    # Hash each region into buckets (sides), numbering rim buckets first. A tile pairs a rim bucket with any bucket.
    n_rim_sides, n_core_sides = (
        F.ceil(F.col(load_col) / layout.bytes_per_side)
        for load_col in ("rim_load", "core_load")
    )
    node_hash = F.xxhash64("node")
    in_core = F.col("in_core")
    bucketed = members.filter(F.col("rim_load") > 0).select(
        "*",
        F.when(in_core, n_rim_sides + F.pmod(node_hash, n_core_sides))
        .otherwise(F.pmod(node_hash, n_rim_sides))
        .alias("side"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(in_core, n_rim_sides).otherwise(n_rim_sides + n_core_sides) - 1,
            )
        ).alias("other_side"),
    )
    tiles = bucketed.select(
        "region",
        F.least("side", "other_side").alias("first_side"),
        F.greatest("side", "other_side").alias("second_side"),
        "node",
        "weight",
        F.col("mask")
        .bitwiseOR(_side_bit(F.col("side"), F.col("other_side")))
        .alias("mask"),
        "shingles",
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, weights, masks = (
            tile[name].to_numpy() for name in ("node", "weight", "mask")
        )
        adjacency = jaccard.build_adjacency_matrix(
            to_hash_lists(tile["shingles"]), threshold
        )
        np.fill_diagonal(adjacency, False)
        n_links = (adjacency & (masks[:, None] & masks == 0)) @ weights
        return pa.table(
            {
                "node": nodes,
                "root": nodes[jaccard.find_component_roots(adjacency)],
                "n_links": n_links,
            }
        )

    by_tile = tiles.groupBy("region", "first_side", "second_side")
    return by_tile.applyInArrow(join_tile, "node long, root long, n_links long").union(
        core_links
    )


def _side_bit(side: Column, other_side: Column) -> Column:
    """Return the mask bit that ensures same-side pairs are counted only in the tile pairing that side with itself."""
    return (
        F.when(side < other_side, _TILE_SIDES[0])
        .when(side > other_side, _TILE_SIDES[1])
        .otherwise(0)
    )
