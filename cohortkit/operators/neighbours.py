"""Exact fixed-radius neighbour search whose output size stays linear in dense regions.

A grid over the leading principal components assigns each point a home cell. Points are also
replicated to cells within the radius, so that each neighbour pair is compared in exactly one cell.
Oversized cells are split into tiles that skip most comparisons in dense regions; see `huddles`.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.frames import ensure_parallelism
from cohortkit.functions.sql import double, quoted
from cohortkit.operators.arrays import to_matrix, union_sets, distance_factors
from cohortkit.operators.huddles import RADIUS_MARGIN, assign_blocks
from cohortkit.operators.pca import PrincipalComponents
from cohortkit.operators.tiles import map_tiles
from cohortkit.sources.folder import Store

_TARGET_CELL_ROWS = 5_000
_CELL_RADII = 3
_LEAF_ROWS = 192
_NEIGHBOUR_SUMMARY_SCHEMA = "point bigint, found bigint, root bigint, other bigint"


def choose_grid_axes(components: PrincipalComponents, radius: float) -> list[str]:
    """Select enough leading components to reduce a typical cell to `_TARGET_CELL_ROWS` rows."""
    axes, num_cells = [], 1.0
    for name, ratio in zip(components.names, components.variance_ratios):
        stddev = ((ratio or 0) * len(components.scaler.features)) ** 0.5
        if axes and (
            num_cells * _TARGET_CELL_ROWS >= components.row_count or stddev < radius
        ):
            break
        axes.append(name)
        num_cells *= max(2, 3.5 * stddev / (_CELL_RADII * radius))
    return axes


def summarise_neighbours(
    points: DataFrame,
    features: Sequence[str],
    axes: Sequence[str],
    radius: float,
    min_neighbours: int,
    block_rows: int,
    store: Store,
) -> DataFrame:
    """Return the neighbour counts and edges needed to identify core points and their connectivity.

    `points` has a unique `point` id, a `weight` (the number of rows it represents), its `features`
    and its coordinates on orthonormal `axes`. A core point has at least `min_neighbours` rows
    within `radius`, including its own. The result has two kinds of row:

    * `other` is null: `found` is a partial neighbour count for `point`. If that count alone makes
      it core, `root` is the minimum id among the core points known to be connected to it.
    * `other` is set: the two points are neighbours, and one of them might not be core. A tile emits
      fewer than `min_neighbours` of these edges for each such point.
    """
    block_rows = max(block_rows, min_neighbours)
    cell_points = _replicate_to_cells(ensure_parallelism(points), axes, radius).select(
        "point", "weight", *map(quoted, features), "cell", "is_home"
    )
    kernel = partial(_summarise_tile, list(features), radius, min_neighbours)
    oversized_cells = store(
        cell_points.groupBy("cell").count().filter(f"count > {block_rows}")
    )
    if oversized_cells.isEmpty():
        unsplit_cells = cell_points.selectExpr(
            "*", "0 block", "array(0) partners", "false is_huddled"
        )
        return map_tiles(unsplit_cells, ["cell"], kernel, _NEIGHBOUR_SUMMARY_SCHEMA)

    blocks = assign_blocks(
        cell_points,
        oversized_cells,
        features,
        radius,
        min_neighbours,
        block_rows,
        store,
    )
    flagged = blocks.withColumn("is_huddled", F.col("huddle_root").isNotNull()).drop(
        "huddle_root"
    )
    tile_summary = map_tiles(flagged, ["cell"], kernel, _NEIGHBOUR_SUMMARY_SCHEMA)
    dense_group_summary = blocks.filter("huddle_root IS NOT NULL").selectExpr(
        "point", f"{min_neighbours}L AS found", "huddle_root AS root"
    )
    return tile_summary.unionByName(dense_group_summary, allowMissingColumns=True)


def _replicate_to_cells(
    points: DataFrame, axes: Sequence[str], radius: float
) -> DataFrame:
    """Emit each point for its home `cell` and each lexicographically later cell within `radius`."""
    width = double(_CELL_RADII * radius)
    cell_points = points.selectExpr("*", "0D AS _gap", "true AS is_home")
    for axis in axes:
        offset = f"({axis} - floor({axis} / {width}) * {width})"
        gap = f"CASE _step_{axis} WHEN 0 THEN 0 WHEN 1 THEN {width} - {offset} ELSE {offset} END"
        steps = "explode(if(is_home, array(0, 1), array(-1, 0, 1)))"
        cell_points = (
            cell_points.withColumn(f"_step_{axis}", F.expr(steps))
            .withColumns(
                {
                    "_gap": F.expr(f"_gap + pow({gap}, 2)"),
                    "is_home": F.expr(f"is_home AND _step_{axis} = 0"),
                }
            )
            .filter(f"_gap <= {double(radius**2 * RADIUS_MARGIN)}")
        )
    cell = ", ".join(f"int(floor({axis} / {width})) + _step_{axis}" for axis in axes)
    return cell_points.withColumn("cell", F.expr(f"array({cell})"))


def _summarise_tile(
    features: list[str],
    radius: float,
    min_neighbours: int,
    tile: pa.Table,
    upper_start: int,
) -> pa.Table:
    """Compute the `summarise_neighbours` rows for a single tile."""
    ids, weights, is_home = (
        np.asarray(tile[name]) for name in ("point", "weight", "is_home")
    )
    # Between two dense groups only connectivity matters, and either endpoint may be the home point.
    is_home = is_home | np.asarray(tile["is_huddled"]).all()
    neighbour_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))

    def union_core_pairs(pairs: np.ndarray) -> np.ndarray:
        both_core = (neighbour_counts[pairs] + weights[pairs] >= min_neighbours).all(
            axis=0
        )
        union_sets(roots, *pairs[:, both_core])
        return pairs[:, ~both_core]

    unresolved_pairs = [np.empty((2, 0), np.int64)]
    points = to_matrix(tile, features)
    for pairs in _neighbour_pairs(points, is_home, upper_start, radius, min_neighbours):
        np.add.at(neighbour_counts, pairs.ravel(), weights[pairs[::-1]].ravel())
        unresolved_pairs.append(union_core_pairs(pairs))
    point_ids, other_ids = ids[union_core_pairs(np.hstack(unresolved_pairs))]

    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    root_ids = pa.array(
        min_ids[roots], mask=neighbour_counts + weights < min_neighbours
    )
    counts = pa.table(
        {"point": ids, "found": neighbour_counts, "root": root_ids}
    ).filter(neighbour_counts > 0)
    edges = pa.table({"point": point_ids, "other": other_ids})
    return pa.concat_tables([counts, edges], promote_options="default")


def _neighbour_pairs(
    points: np.ndarray,
    is_home: np.ndarray,
    upper_start: int,
    radius: float,
    min_neighbours: int,
) -> Iterator[np.ndarray]:
    """Yield neighbour index pairs between the lower block's home points and the upper block.

    Home points are split recursively, as in a k-d tree, keeping only the candidates near each
    bounding box. Each pair is yielded once, except among points guaranteed to be core and
    connected, where only enough pairs to establish that are yielded.
    """
    left_factors, right_factors = distance_factors(points)
    home_indices = np.flatnonzero(is_home[: upper_start or len(points)])
    stack = [(home_indices, np.arange(upper_start, len(points)))]
    while stack:
        group, candidates = stack.pop()
        if not len(group) or not len(candidates):
            continue
        low = points[group].min(axis=0)
        high = points[group].max(axis=0)
        centre_offsets = np.abs(points[candidates] - (low + high) / 2)
        gaps = np.maximum(centre_offsets - (high - low) / 2, 0)
        keep = np.einsum("ij,ij->i", gaps, gaps) <= radius**2 * RADIUS_MARGIN

        if (
            len(group) > min_neighbours
            and np.square(high - low).sum() * RADIUS_MARGIN <= radius**2
        ):
            is_near_all = (
                np.square(centre_offsets + (high - low) / 2).sum(axis=1) * RADIUS_MARGIN
                <= radius**2
            )
            core_pairs = np.meshgrid(
                group[:min_neighbours], np.union1d(group, candidates[is_near_all])
            )
            yield np.reshape(core_pairs, (2, -1))
            keep &= ~is_near_all

        candidates = candidates[keep]
        if len(group) > _LEAF_ROWS:
            ordered = group[np.argsort(points[group, np.argmax(high - low)])]
            stack += [(half, candidates) for half in np.array_split(ordered, 2)]
        elif len(candidates):
            matches = np.flatnonzero(
                left_factors[group] @ right_factors[candidates].T <= radius**2
            )
            a = group[matches // len(candidates)]
            b = candidates[matches % len(candidates)]
            yield np.stack([a, b])[:, (a < b) | ~is_home[b]]
