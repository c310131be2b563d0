"""Find root nodes and connected components in a logarithmic number of joins.

Each iteration is staged as a table. A checkpoint would retain Spark's size estimate, which every
self-join squares; after about twenty iterations, just computing that estimate stalls the planner.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from cuadre.operators.joins import skew_join
from cuadre.operators.lineage import stage


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow `(node, parent)` edges, one per node, to each node's root.

    Returns `(node, root, depth)` for every node that has a parent. Root and depth are null when the
    path leads into a cycle. Each iteration doubles the distance covered (pointer jumping).
    """
    paths = edges.select(
        "node",
        col("parent").alias("root"),
        lit(1).cast("long").alias("depth"),
        lit(False).alias("ended"),
    )
    paths, prev_active_count = stage(paths), None
    while True:
        paths = stage(_jump_pointers(paths))
        active_count = paths.filter(~col("ended")).count()
        # Each iteration resolves the shortest acyclic path, so no progress means only cycles remain.
        if active_count in (0, prev_active_count):
            break
        prev_active_count = active_count
    has_root = col("ended")
    return paths.select(
        "node", *(when(has_root, col(c)).alias(c) for c in ("root", "depth"))
    )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path of the node it currently points to."""
    next_hops = paths.select(
        col("node").alias("root"), struct("root", "depth", "ended").alias("next")
    )
    extended = skew_join(paths.filter(~col("ended")), next_hops, "root", "left").select(
        "node",
        coalesce("next.root", "root").alias("root"),
        (col("depth") + coalesce("next.depth", lit(0))).alias("depth"),
        coalesce("next.ended", lit(True)).alias("ended"),
    )
    return paths.filter("ended").unionByName(extended)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected `(a, b)` edges with the smallest node in its component.

    Returns `(node, root)` for every node except the smallest of each component. Each iteration
    contracts every node into its smallest neighbour and keeps only the edges between different
    groups, so finished components drop out and the rest at least halve every two iterations.
    """
    edges = _normalize_edges(edges)
    labels = edges.select(col("a").alias("node"), col("b").alias("root")).limit(0)
    while not edges.isEmpty():
        parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("parent"))
        roots = find_roots(parents).select("node", "root")
        labels = _relabel_nodes(labels, "root", roots).unionByName(roots)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", roots), "b", roots)
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that `a` > `b`, and remove self-loops and duplicates."""
    oriented = edges.select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
    return stage(oriented.filter(col("a") != col("b")).distinct())


def _relabel_nodes(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, leaving unmapped nodes unchanged."""
    mapping = roots.select(col("node").alias(column), col("root").alias("_target"))
    joined = skew_join(df, mapping, column, "left")
    return joined.withColumn(column, coalesce("_target", column)).select(df.columns)
