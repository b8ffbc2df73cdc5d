"""Connected components of an edge list, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwright.llm.storing import stored
from bandwright.operators.lookups import MaterializedTable


class Components:
    """Connected components of the graph whose edges are the non-null columns `a` and `b` of `edges_df`.

    Each iteration points every node at its smallest neighbour, then flattens and contracts the resulting trees.
    Every two iterations at least halve the number of nodes that still have an edge. Each step is checkpointed, and
    high-degree nodes are handled as hot keys in lookups, so their edges are never concentrated in one task.
    `max_edges` is only used to size the files.
    """

    def __init__(self, edges_df: DataFrame, max_edges: int) -> None:
        edges = stored(_deduplicate_edges(edges_df), max_edges)
        self._roots = roots = _find_tree_roots(edges)
        while edges.n_rows:
            contracted = _replace(_replace(edges.rows, "a", roots), "b", roots)
            edges = stored(_deduplicate_edges(contracted), edges.n_rows)
            if edges.n_rows:
                roots = _find_tree_roots(edges)
                merged_roots = _replace(self._roots.rows, "root", roots).unionByName(
                    roots.rows
                )
                self._roots = stored(merged_roots, self._roots.n_rows + roots.n_rows)

    @property
    def links(self) -> DataFrame:
        """A spanning forest with one edge from each non-root node `b` to its component's smallest node `a`."""
        return self._roots.rows.selectExpr("root AS a", "node AS b")

    def label(self, df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        """Add `output_col` with the smallest node in the component of `node_col`. Isolated nodes map to themselves."""
        return _replace(
            df.withColumn(output_col, F.col(node_col)), output_col, self._roots
        )


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_tree_roots(edges: MaterializedTable) -> MaterializedTable:
    """Find the `root` of each `node` that has a smaller neighbour, by pointer jumping along smallest neighbours."""
    parents = edges.rows.groupBy(F.col("b").alias("node")).agg(
        F.min("a").alias("root"), F.lit(True).alias("moved")
    )
    pointers = stored(parents, edges.n_rows, n_moved=F.count_if("moved"))
    while pointers.measures["n_moved"]:
        updated = pointers.rows
        # When the table is already broadcast, extra pointer jumps are cheaper than extra iterations.
        for _ in range(3 if pointers.is_small else 1):
            updated = _replace(
                updated.withColumn("before", F.col("root")), "root", pointers
            )
        parents = updated.selectExpr("node", "root", "root != before AS moved")
        pointers = MaterializedTable(parents, n_moved=F.count_if("moved"))
    return pointers


def _replace(df: DataFrame, node_col: str, roots: MaterializedTable) -> DataFrame:
    """Replace each node in `node_col` with its root, leaving unmatched nodes unchanged."""
    joined = roots.look_up(
        df, node_col, **{node_col: "node", "its_root": "root", "it_moved": "moved"}
    )
    return joined.withColumn(node_col, F.coalesce("its_root", node_col)).select(
        *df.columns
    )
