"""Distributed connected components, computed without loading the whole graph into one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, isnotnull, least, lit

from quaymart.llm.arrays import numbers, run_starts, rebatch_by_key
from quaymart.operators.joins import aggregate_per_key
from quaymart.operators.sizing import Materializer

_EDGE_BATCH_SIZE = 1_000_000
_EDGE_SCHEMA = "node long, root long, unsettled boolean"


def connected_components(links: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `links` has two long columns. Each iteration applies pointer jumping, replacing an edge's root with
    that root's own root, and then contracts the edges within each task to stars. A node gets at most one
    edge from each task, so high-degree nodes cause no skew, and every iteration halves path lengths.
    """
    endpoints = [links[name] for name in links.columns]
    edges = links.select(
        greatest(*endpoints).alias("node"),
        least(*endpoints).alias("root"),
        lit(True).alias("unsettled"),
    )
    edges = materialize(edges.mapInArrow(_contract_edges, _EDGE_SCHEMA))
    while not edges.filter("unsettled").isEmpty():
        parents = aggregate_per_key(
            edges, "node", further=F.min("root")
        ).withColumnRenamed("node", "root")
        updated = edges.join(parents, "root", "left").select(
            "node",
            coalesce("further", "root").alias("root"),
            isnotnull("further").alias("unsettled"),
        )
        edges = materialize(
            updated.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, _EDGE_SCHEMA)
        )
    return edges.select("node", "root")


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node", _EDGE_BATCH_SIZE):
        sources, targets, changed = numbers(edges, "node", "root", "unsettled")
        nodes, endpoints = np.unique(
            np.concatenate((sources, targets)), return_inverse=True
        )
        roots = _find_roots(len(nodes), *endpoints.reshape(2, -1))
        is_child = roots != np.arange(len(nodes))
        unsettled = changed.any() or not run_starts(sources).all()
        yield pa.record_batch(
            {
                "node": nodes[is_child],
                "root": nodes[roots[is_child]],
                "unsettled": np.full(is_child.sum(), unsettled),
            }
        )


def _find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
