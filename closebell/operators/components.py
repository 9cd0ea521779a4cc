"""Connected components of a graph of tickers.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), so long paths take few iterations and the edge count never grows.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.materialize import prepare_join_side, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node in a two-column edge list with the smallest node in its component.

    Returns ``node`` and ``component``. Self-loops are ignored.
    """
    oriented_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    while True:
        current_edges = materialize(
            oriented_edges.filter("node != other").distinct()
        ).frame
        neighbours = current_edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        # Converged once every node is either a star's centre or a leaf of a smaller centre.
        labels = materialize(
            neighbours.groupBy("node").agg(
                F.expr("least(node, min(other)) AS component"),
                F.expr("count(*) AS degree"),
            ),
            unsettled=F.expr("count_if(component < node AND degree > 1)"),
        )
        if not labels.metrics["unsettled"]:
            return labels.frame.drop("degree")
        oriented_edges = _small_star(
            _large_star(neighbours, labels.frame.drop("degree"))
        )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its component, in memory within a single task."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _large_star(neighbours: DataFrame, labels: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    larger_neighbours = neighbours.filter("other > node").join(
        prepare_join_side(labels).frame, "node"
    )
    return materialize(
        larger_neighbours.selectExpr("other AS node", "component AS other").distinct()
    ).frame


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.expr("min(other) AS lowest"))
    return edges.join(prepare_join_side(min_neighbours).frame, "node").selectExpr(
        "IF(other = lowest, node, other) AS node", "lowest AS other"
    )
