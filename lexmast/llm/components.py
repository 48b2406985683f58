"""Connected components, computed in memory for small graphs and with Spark for large ones."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from lexmast import settings
from lexmast.operators.joins import lookup_join
from lexmast.operators.sizing import materialize_and_count
from lexmast.scratch import checkpoint


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``n_nodes - 1`` with the minimum node id in its component."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
        src, dst = labels[src], labels[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return labels


class UnionFind:
    """Tracks the components of nodes 0 to ``n_nodes - 1`` as edges are added in batches.

    A merge touches every node, so edges are buffered until they outnumber the nodes.
    """

    def __init__(self, n_nodes: int):
        self._lowest = np.arange(n_nodes)
        self._waiting = []
        self._n_waiting = 0

    def link(self, src: np.ndarray, dst: np.ndarray, is_edge: np.ndarray) -> None:
        """Add an edge between ``src[i]`` and ``dst[j]`` wherever ``is_edge[i, j]`` is true."""
        src, dst = self._lowest[src], self._lowest[dst]
        row, column = np.nonzero(is_edge & (src[:, None] != dst))
        if len(row):
            self._waiting.append([src[row], dst[column]])
            self._n_waiting += len(row)
        if self._n_waiting > len(self._lowest):
            self.lowest()

    def lowest(self) -> np.ndarray:
        """Merge any buffered edges and return the minimum node id in each node's component."""
        if self._waiting:
            merged_labels = label_components(
                len(self._lowest), *np.hstack(self._waiting)
            )
            self._lowest, self._waiting, self._n_waiting = (
                merged_labels[self._lowest],
                [],
                0,
            )
        return self._lowest


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum node id reachable from it.

    ``edges`` has the long columns ``first`` and ``second``. The minimum node of each component is
    omitted from the result. In each iteration, every node points to its minimum neighbor, and the
    resulting trees are contracted into single nodes. This halves the node count at least every two
    iterations, without ever collecting a node's neighbors or a component's members. Once the
    remaining edges fit in a single task, they are resolved in memory.
    """
    edges, n_edges = materialize_and_count(
        edges.select("first", "second").filter("first <> second")
    )
    if n_edges <= settings.rows_per_task(edges.sparkSession):
        return checkpoint(
            edges.coalesce(1).mapInArrow(
                _resolve_components_locally, "node long, component long"
            )
        )
    max_node = greatest("first", "second").alias("node")
    min_node = least("first", "second")
    roots = _find_roots(edges.groupBy(max_node).agg(F.min(min_node).alias("component")))
    contracted_edges = relabel(
        relabel(edges, "first", roots), "second", roots
    ).distinct()
    return merge_components(roots, connected_components(contracted_edges))


def merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply ``merges``, whose nodes must be component roots or isolated nodes, to ``components``."""
    return checkpoint(merges.unionByName(relabel(components, "component", merges)))


def relabel(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str = ""
) -> DataFrame:
    """Write each node's component id to ``output_col``, or overwrite ``node_col`` by default."""
    lookup = components.select(
        col("node").alias(node_col), col("component").alias("_lowest")
    )
    labelled = lookup_join(df, lookup, [node_col], "left")
    return labelled.withColumn(
        output_col or node_col, coalesce("_lowest", node_col)
    ).drop("_lowest")


def _find_roots(parents: DataFrame) -> DataFrame:
    """Resolve each ``node``'s single ``component`` pointer to its root by pointer jumping."""
    parents = checkpoint(parents)
    while True:
        grandparents = parents.select(
            col("node").alias("component"), col("component").alias("next")
        )
        joined = checkpoint(lookup_join(parents, grandparents, ["component"], "left"))
        if joined.dropna(subset="next").isEmpty():
            return parents
        parents = joined.select(
            "node", coalesce("next", "component").alias("component")
        )


def _resolve_components_locally(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.array(batch.columns) for batch in batches]:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = nodes[label_components(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "component": roots}).filter(
            roots != nodes
        )
