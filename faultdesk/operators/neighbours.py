"""Exact k-nearest-neighbour search in low dimensions, using only equi-joins.

Points are sorted along a Z-order curve and packed into a hierarchy of cells, as in a packed R-tree.
Each query traverses the tree top-down, with one join per level, pruning cells whose bounding box
lies outside its search radius. All cells share the same maximum size, so dense regions cost no more
per query than sparse ones.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.expressions import array_of, columns
from faultdesk.operators.keyed import join_null_safe, top_k_per_group
from faultdesk.operators.ordered import with_global_row_number
from faultdesk.sources.scratch import materialize

CELL_SIZE = 64

_Z_ORDER_COLUMNS = ("z_high", "z_low")


class _SearchSpace(NamedTuple):
    """The combined count of queries and points, and the bounding cube of the points."""

    size: int
    width: float
    origin: dict[str, float]


def find_nearest_neighbours(
    queries_df: DataFrame,
    points_df: DataFrame,
    axes: Sequence[str],
    k: int,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find each query's ``k`` nearest points by Euclidean distance, excluding its own ``id``.

    Both inputs must have a unique ``id`` and finite double columns named by ``axes``. The result
    has the query's ``id``, a 1-based ``rank``, the ``neighbour`` and its ``distance``.
    """
    # Fetch one extra candidate, because a query's own id may appear among its neighbours.
    num_candidates = k + 1
    # Queries with equal coordinates share a search, and at most k + 1 points per location matter.
    capped_points_df = top_k_per_group(
        points_df.selectExpr(*axes, "id AS site"), axes, "site", num_candidates
    )
    locations_df = capped_points_df.unionByName(
        queries_df.select(*axes).distinct(), allowMissingColumns=True
    )
    space = _compute_search_space(queries_df, points_df, axes)
    indexed_df = with_global_row_number(
        _with_z_order(locations_df, space), [*_Z_ORDER_COLUMNS, *axes], "place"
    )
    indexed_df = indexed_df.withColumn("cell", F.expr(f"(place - 1) DIV {cell_size}"))
    cell_points_df = indexed_df.filter("site IS NOT NULL").select("cell", "site", *axes)
    searches_df = _build_searches(indexed_df, axes)

    levels = _build_bounding_box_levels(cell_points_df, axes, space.size, cell_size)
    frontier_df = _with_initial_radius(
        searches_df, cell_points_df, axes, num_candidates
    ).withColumn("cell", F.expr(f"cell DIV {cell_size ** len(levels)}"))
    for boxes_df in reversed(levels):
        frontier_df = _expand_frontier(frontier_df, boxes_df, axes, num_candidates)

    candidates_df = _with_squared_distance(
        frontier_df.join(cell_points_df, "cell"), axes
    ).filter("squared <= radius")
    nearest_df = top_k_per_group(
        candidates_df, ["search"], "squared, site", num_candidates
    ).selectExpr(*(f"q_{axis} AS {axis}" for axis in axes), "site", "squared")
    neighbours_df = join_null_safe(queries_df, nearest_df, axes, "inner").filter(
        "site != id"
    )
    return top_k_per_group(
        neighbours_df, ["id"], "squared, site", k, "rank"
    ).selectExpr("id", "rank", "site AS neighbour", "sqrt(squared) AS distance")


def _compute_search_space(
    queries_df: DataFrame, points_df: DataFrame, axes: Sequence[str]
) -> _SearchSpace:
    extents = ", ".join(f"max({axis}) - min({axis})" for axis in axes)
    # Queries only contribute to the count, so an outlier query cannot coarsen the grid.
    combined_df = points_df.unionByName(
        queries_df.select("id"), allowMissingColumns=True
    )
    size, width, *origin = combined_df.selectExpr(
        "count(*)",
        f"greatest(1E-9, {extents})",
        *(f"nvl(min({axis}), 0D)" for axis in axes),
    ).first()
    return _SearchSpace(size, width, dict(zip(axes, origin)))


def _with_z_order(locations_df: DataFrame, space: _SearchSpace) -> DataFrame:
    """Add two Z-order sort keys that interleave the high and low bits of the grid coordinates.

    Bits are spread four at a time using a lookup table, because doing it bit by bit generates code
    too large for the JVM to compile.
    """
    num_dims = len(space.origin)
    bits_per_axis = min(60 // num_dims // 4 * 4, 12)
    spread_lookup = array_of(
        f"{sum((n >> i & 1) << i * num_dims for i in range(4))}L" for n in range(16)
    )
    normalised_exprs = {
        axis: f"({axis} - {low!r}D) / {space.width!r}D"
        for axis, low in space.origin.items()
    }
    grid_exprs = {
        f"grid_{axis}": f"int(least(greatest({expr}, 0), 1) * {4**bits_per_axis - 1})"
        for axis, expr in normalised_exprs.items()
    }
    key_exprs = {
        key: " | ".join(
            f"shiftleft({spread_lookup}[shiftright({grid_col}, {bit_offset + bit}) & 15], {bit * num_dims + dim})"
            for dim, grid_col in enumerate(grid_exprs)
            for bit in range(0, bits_per_axis, 4)
        )
        for key, bit_offset in zip(_Z_ORDER_COLUMNS, (bits_per_axis, 0))
    }
    return locations_df.select("*", *columns(**grid_exprs)).select(
        *locations_df.columns, *columns(**key_exprs)
    )


def _build_searches(indexed_df: DataFrame, axes: Sequence[str]) -> DataFrame:
    searches_df = indexed_df.filter("site IS NULL").selectExpr(
        "place AS search", "cell", *(f"{axis} AS q_{axis}" for axis in axes)
    )
    # Search rows are small but expensive, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(
        indexed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return searches_df.repartition(num_partitions, "search")


def _build_bounding_box_levels(
    cell_points_df: DataFrame, axes: Sequence[str], num_rows: int, cell_size: int
) -> list[DataFrame]:
    """Return one DataFrame per tree level with each cell's bounding box, point count and parent.

    Levels are ordered bottom-up, from the leaf cells to the children of the root.
    """
    bounds = {
        f"{agg_func}_{axis}": (agg_func, axis)
        for axis in axes
        for agg_func in ("min", "max")
    }
    point_bounds = {bound: axis for bound, (_, axis) in bounds.items()}
    agg_exprs = columns(
        n="sum(n)",
        **{bound: f"{agg_func}({bound})" for bound, (agg_func, _) in bounds.items()},
    )
    boxes_df = cell_points_df.select(*columns(parent="cell", n="1", **point_bounds))
    levels = []
    while not levels or num_rows > cell_size ** (len(levels) + 1):
        cells_df = boxes_df.groupBy(*columns(cell="parent")).agg(*agg_exprs)
        boxes_df = materialize(
            cells_df.selectExpr("*", f"cell DIV {cell_size} AS parent")
        )
        levels.append(boxes_df)
    return levels


def _with_initial_radius(
    searches_df: DataFrame,
    cell_points_df: DataFrame,
    axes: Sequence[str],
    num_candidates: int,
) -> DataFrame:
    """Add a squared ``radius`` covering ``num_candidates`` points in the search's own cell.

    The radius is infinite if the cell has too few points.
    """
    same_cell_df = _with_squared_distance(
        searches_df.join(cell_points_df, "cell", "left"), axes
    )
    radius_expr = f"get(sort_array(collect_list(squared)), {num_candidates - 1})"
    return same_cell_df.groupBy(*searches_df.columns).agg(
        *columns(radius=f"coalesce({radius_expr}, double('Infinity'))")
    )


def _expand_frontier(
    frontier_df: DataFrame,
    boxes_df: DataFrame,
    axes: Sequence[str],
    num_candidates: int,
) -> DataFrame:
    """Replace each cell with its children within the radius, tightening the radius if possible."""
    min_sq_distance = _sum_of_squares_expr(
        [f"greatest(min_{a} - q_{a}, q_{a} - max_{a}, 0D)" for a in axes]
    )
    max_sq_distance = _sum_of_squares_expr(
        [f"greatest(max_{a} - q_{a}, q_{a} - min_{a})" for a in axes]
    )
    radius_bound = f"min(IF(n >= {num_candidates}, {max_sq_distance}, NULL)) OVER (PARTITION BY search)"
    return (
        frontier_df.withColumnRenamed("cell", "parent")
        .join(boxes_df, "parent")
        .withColumn("nearest", F.expr(min_sq_distance))
        .filter("nearest <= radius")
        .withColumn("radius", F.expr(f"least(radius, {radius_bound})"))
        .filter("nearest <= radius")
        .select(*frontier_df.columns)
    )


def _with_squared_distance(pairs_df: DataFrame, axes: Sequence[str]) -> DataFrame:
    return pairs_df.withColumn(
        "squared", F.expr(_sum_of_squares_expr([f"({a} - q_{a})" for a in axes]))
    )


def _sum_of_squares_expr(offsets: Sequence[str]) -> str:
    return " + ".join(f"{offset} * {offset}" for offset in offsets)
