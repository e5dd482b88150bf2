"""Split the oversized cells of a neighbour search into blocks and prune block comparisons.

A dense group ("huddle" in column names) is a large set of points within half the radius of a
centre point. Its points are all mutual neighbours, so its blocks are never compared with each
other. Two dense groups are not compared either if they are known to be connected or are too far
apart to be. Dense groups are detected from a sample of each cell; sampling affects only
performance, never the result.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.numeric import uniform_random
from cohortkit.functions.sql import double, quoted, squared_distance
from cohortkit.operators.arrays import to_matrix, union_sets
from cohortkit.operators.joins import lookup_join
from cohortkit.sources.folder import Store

# Guards against rounding errors in bounds that accept or prune pairs without computing distances.
RADIUS_MARGIN = 1 + 1e-9

_SAMPLE_ROWS = 1_000
_MAX_DENSE_GROUPS = 64
# Part ids within a cell, in block order: home points, dense groups (from 1), then replicas of
# points from other cells.
_RESIDENTS, _VISITORS = 0, _MAX_DENSE_GROUPS + 1
_DENSE_GROUP_SCHEMA = "cell array<int>, centres array<array<double>>, clans array<long>, rivals array<array<long>>"


def assign_blocks(
    cell_points: DataFrame,
    oversized_cells: DataFrame,
    features: Sequence[str],
    radius: float,
    min_neighbours: int,
    block_rows: int,
    store: Store,
) -> DataFrame:
    """Add each point's `block`, the blocks to compare it with (`partners`) and its `huddle_root`.

    For a point in a dense group, `huddle_root` is the minimum point id known to be connected to it.
    `oversized_cells` holds the `count` of each `cell` that exceeds the block size. Every other cell
    is a single block.
    """

    def detect_cell_groups(sample: pa.Table) -> pa.Table:
        # A dense group is only worthwhile if it would fill at least a quarter of a block.
        min_size = max(
            min_neighbours, len(sample) * block_rows / sample["count"][0].as_py() / 4
        )
        groups = _find_dense_groups(
            to_matrix(sample.sort_by("point"), features), radius, min_size
        )
        return pa.table({"cell": sample["cell"][:1], **groups})

    dense_groups = store(
        lookup_join(cell_points, oversized_cells, ["cell"], "inner")
        .filter(uniform_random("point", seed=1) * F.col("count") < _SAMPLE_ROWS)
        .groupBy("cell")
        .applyInArrow(detect_cell_groups, _DENSE_GROUP_SCHEMA)
    )
    sq_dist = squared_distance(
        map(quoted, features), (f"c[{i}]" for i in range(len(features)))
    )
    is_within = f"transform(centres, c -> {sq_dist} <= {double((radius / 2) ** 2 / RADIUS_MARGIN)})"
    part_expr = f"""coalesce(
        nullif(array_position({is_within}, true), 0), if(is_home, {_RESIDENTS}, {_VISITORS}))"""
    assigned = lookup_join(
        cell_points, dense_groups.select("cell", "centres"), ["cell"]
    )
    assigned = assigned.withColumn("part", F.expr(part_expr))
    block_plan = store(
        _plan_blocks(assigned.filter("centres IS NOT NULL"), dense_groups, block_rows)
    )
    return lookup_join(
        assigned.drop("centres"), block_plan, ["cell", "part"]
    ).selectExpr(
        *map(quoted, cell_points.columns),
        "huddle_root",
        "coalesce(own[int(pmod(xxhash64(point), array_size(own)))], 0) AS block",
        "coalesce(partners, array(0)) AS partners",
    )


def _find_dense_groups(
    points: np.ndarray, radius: float, min_size: float
) -> dict[str, pa.Array]:
    """Find the `centres` of dense groups with at least `min_size` points, largest first.

    `clans` holds each group's connected component, where groups are connected if their centres are
    neighbours. `rivals` lists, per group, the groups in other components that may still contain
    neighbours of its points.
    """
    sq_dists = np.array([np.square(points - point).sum(axis=1) for point in points])
    is_within = sq_dists <= (radius / 2) ** 2 / RADIUS_MARGIN
    is_unassigned = np.ones(len(points), bool)
    centre_ids = []
    while len(centre_ids) < _MAX_DENSE_GROUPS:
        group_sizes = is_within[:, is_unassigned].sum(axis=1) * is_unassigned
        if group_sizes.max() < min_size:
            break
        centre_ids.append(group_sizes.argmax())
        is_unassigned &= ~is_within[centre_ids[-1]]

    centre_sq_dists = sq_dists[np.ix_(centre_ids, centre_ids)]
    components = np.arange(len(centre_ids))
    union_sets(components, *np.nonzero(centre_sq_dists * RADIUS_MARGIN <= radius**2))
    is_candidate = (centre_sq_dists <= (2 * radius) ** 2 * RADIUS_MARGIN) & (
        components != components[:, None]
    )
    candidate_groups = [np.flatnonzero(row) + 1 for row in is_candidate]
    return {
        "centres": pa.array(
            [points[centre_ids].tolist()], pa.list_(pa.list_(pa.float64()))
        ),
        "clans": pa.array([components], pa.list_(pa.int64())),
        "rivals": pa.array([candidate_groups], pa.list_(pa.list_(pa.int64()))),
    }


def _plan_blocks(
    assigned: DataFrame, dense_groups: DataFrame, block_rows: int
) -> DataFrame:
    """Compute the block ids (`own`), `partners` and `huddle_root` per part of an oversized cell.

    The home part is compared with every part, including itself. The replica part is compared with
    every part except itself.
    """
    cell_window = Window.partitionBy("cell")
    num_blocks = F.ceil(F.col("points") / block_rows)
    block_end = F.sum(num_blocks).over(cell_window.orderBy("part"))
    should_compare = f"""least(part, other.part) = {_RESIDENTS}
        OR part != other.part AND greatest(part, other.part) = {_VISITORS}
        OR array_contains(get(rivals, int(part) - 1), other.part)"""
    component_root = F.min("least").over(Window.partitionBy("cell", "clan"))
    return (
        assigned.groupBy("cell", "part")
        .agg(F.count("*").alias("points"), F.min("point").alias("least"))
        .join(dense_groups.drop("centres"), "cell")
        .withColumn("clan", F.expr("get(clans, int(part) - 1)"))
        .withColumn(
            "own", F.sequence(block_end - num_blocks, block_end - 1).cast("array<int>")
        )
        .withColumn("parts", F.collect_list(F.struct("part", "own")).over(cell_window))
        .select(
            "cell",
            "part",
            "own",
            F.expr(f"flatten(filter(parts, other -> {should_compare}).own)").alias(
                "partners"
            ),
            F.when(F.col("clan").isNotNull(), component_root).alias("huddle_root"),
        )
    )
