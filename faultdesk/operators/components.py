"""Connected components of a graph represented as a DataFrame of edges."""

from pyspark.sql import DataFrame

from faultdesk.functions.expressions import explode_rows, columns
from faultdesk.operators.keyed import join_null_safe
from faultdesk.sources.scratch import materialize, passing_copies

_POINTER_JUMPS = 2


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with its ``component``, ignoring self-loops.

    Uses Boruvka-style graph contraction: each node is assigned a leader, and the edges between
    different leaders form the next, smaller graph. Nodes are ranked by a reseeded hash in each
    iteration, so a star collapses immediately, a chain shrinks by a constant factor regardless of
    its ids, and the number of iterations is logarithmic. Each iteration is checkpointed to
    truncate the lineage, and only the final labels remain on disk.
    """
    with passing_copies(edges_df.sparkSession) as checkpoint:
        edges_df = checkpoint(_normalize_edges(edges_df))
        leader_dfs = []
        while not edges_df.isEmpty():
            leaders_df = checkpoint(_find_leaders(edges_df, seed=len(leader_dfs)))
            leader_dfs.append(leaders_df)
            edges_df = checkpoint(
                _normalize_edges(
                    _relabel(_relabel(edges_df, "a", leaders_df), "b", leaders_df)
                )
            )

        labels_df = leader_dfs.pop() if leader_dfs else edges_df.toDF("node", "leader")
        for leaders_df in reversed(leader_dfs):
            labels_df = _relabel(leaders_df, "leader", labels_df)
        return materialize(labels_df.selectExpr("node", "leader AS component"))


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Assign each node its minimum-rank neighbour as leader, then apply pointer jumping.

    Each jump replaces a leader with its own leader if the latter has a lower rank.
    """

    def rank_expr(node_col: str) -> str:
        return f"struct(xxhash64({seed}, {node_col}) AS draw, {node_col} AS id)"

    directed_edges = explode_rows(
        [{"node": "a", "neighbour": "b"}, {"node": "b", "neighbour": "a"}]
    )
    agg_exprs = columns(leader=f"min({rank_expr('neighbour')}).id")
    leaders_df = edges_df.select(directed_edges).groupBy("node").agg(*agg_exprs)
    for _ in range(_POINTER_JUMPS):
        leaders_df = join_null_safe(
            leaders_df, leaders_df.toDF("leader", "above"), ["leader"]
        ).selectExpr(
            "node", f"least({rank_expr('leader')}, {rank_expr('above')}).id AS leader"
        )
    return leaders_df


def _relabel(df: DataFrame, column: str, leaders_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    other_cols = [name for name in df.columns if name != column]
    joined_df = join_null_safe(df, leaders_df.toDF(column, "_new"), [column])
    return joined_df.selectExpr(*other_cols, f"coalesce(_new, {column}) AS {column}")
