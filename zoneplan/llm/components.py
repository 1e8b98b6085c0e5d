"""Connected components of a graph whose links stay spread over the cluster."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from zoneplan.llm.batches import rebatch_by_key
from zoneplan.sources.scratch import materialize

EDGES_SCHEMA = "node BIGINT, root BIGINT"


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that connect what these do: each node with the smallest that it reaches."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    ends = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while ends.size:
        np.minimum.at(root, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(higher := root[root], root):
            root = higher
        ends = root[ends]
        ends = ends[:, ends[0] != ends[1]]
    below = nodes[root] != nodes
    return nodes[below], nodes[root[below]]


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, root) for each node that reaches a smaller one, with the smallest as its root.

    ``links`` has the same columns, with ``root < node``. Each pass lets every link skip to its
    root's root, and then merges the links of equal nodes within tasks. The members of a component
    never have to meet in one task: a popular root is only aggregated and joined on.
    """
    links = materialize(links, "links")
    before = None
    now = _compute_convergence_metrics(links)
    while now[0] and now != before:
        above = links.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        # Saved, its size is known: it is broadcast if small, or else the join splits popular roots.
        skipped = links.join(materialize(above, "roots"), "root", "left").select(
            "node", coalesce("above", "root").alias("root")
        )
        by_node = skipped.repartition("node").distinct().sortWithinPartitions("node")
        links = materialize(by_node.mapInArrow(_contract_edges, EDGES_SCHEMA), "links")
        before = now
        now = _compute_convergence_metrics(links)
    return links


def with_component_min(nodes: DataFrame, links: DataFrame, column: str) -> DataFrame:
    """``nodes`` (node, ...) with smallest: the lowest value of ``column`` in their component.

    Nodes must be unique, but ``column`` need not be: equal values there connect nothing.
    """
    rooted = nodes.join(connected_components(links), "node", "left")
    rooted = materialize(rooted.withColumn("root", coalesce("root", "node")), "rooted")
    # Most nodes are alone and need no entry. The rest is saved, so the join can split a large one.
    sizes = rooted.groupBy("root").agg(
        count("*").alias("size"), F.min(column).alias("smallest")
    )
    shared = materialize(sizes.filter("size > 1").drop("size"), "components")
    named = rooted.join(shared, "root", "left").drop("root")
    return named.withColumn("smallest", coalesce("smallest", column))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for links in rebatch_by_key(batches, "node"):
        yield pa.record_batch(
            list(compute_star_edges(links["node"], links["root"])), ["node", "root"]
        )


def _compute_convergence_metrics(links: DataFrame) -> tuple:
    """A pass that changes anything lowers the number of links or else the sum of their roots."""
    return tuple(
        links.agg(count("*"), F.sum(col("root").cast("decimal(38,0)"))).first()
    )
