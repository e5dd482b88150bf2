"""Connected components that scale to graphs with long paths and high-degree nodes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.arrays import union_sets
from cohortkit.operators.joins import lookup_join
from cohortkit.sources.folder import Store, materialize

MAX_TASK_EDGES = 250_000


def connected_components(
    edges: DataFrame, task_edges: int = MAX_TASK_EDGES, store: Store = materialize
) -> DataFrame:
    """Label each `node` with its `component`, identified by the component's minimum node id.

    Only nodes with an edge (`a`, `b`) to another node are returned. The graph is contracted until
    at most `task_edges` edges remain, which a single task then resolves. Each contraction merges
    every node into the neighbour with the smallest hash; the number of rounds is logarithmic in
    the node count (Lacki, Mirrokni and Wlodarczyk, 2018).
    """
    edges = store(_simplify_edges(edges))
    mappings = []
    while edges.count() > task_edges:
        neighbours = edges.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, other)"
        )
        representative = F.min_by(
            "other", F.xxhash64("other", F.lit(len(mappings)))
        ).alias("component")
        mappings.append(store(neighbours.groupBy("node").agg(representative)))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        )
        edges = store(_simplify_edges(contracted))

    labels = edges.coalesce(1).mapInArrow(_resolve, "node bigint, component bigint")
    if not mappings:
        return labels
    for mapping in reversed(mappings):
        labels = store(_relabel_nodes(mapping, "component", labels))
    min_nodes = labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    return _relabel_nodes(labels, "component", min_nodes)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    normalised = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return normalised.distinct()


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component, if `labels` has one for it."""
    labelled = lookup_join(
        df, labels.select("node", "component").toDF(column, "_label"), [column]
    )
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if endpoints:
        nodes, indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = np.arange(len(nodes))
        union_sets(roots, *indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
