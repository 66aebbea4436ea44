"""Approximate nearest neighbour search by inner product in a `VectorIndex`.

Each query traverses the centroid graph and probes the inverted lists whose distance is within a
given ratio of the nearest list's. The ratio needed for a target recall depends on the data, so it is
tuned against brute force on a bounded sample of queries, and recall is measured on a held-out sample.

Identical queries are deduplicated before the search. Large lists are split into shards, and the
queries of hot lists into blocks, so that no task multiplies more than one (shard, block) tile.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from quaymart.llm import arrays
from quaymart.llm.centroids import pairwise_products
from quaymart.llm.steps import checkpoint_store
from quaymart.llm.vector_index import (
    Router,
    VectorIndex,
    to_matrix,
    sample,
    get_valid_vectors,
)
from quaymart.operators.sizing import materialize
from quaymart.sources.tables import create_local_dataframe

TILE_ROWS = 4_096

_QUERY_BATCH_SIZE = 256
_DISTANCE_RATIOS = (1.0, *(1 + np.geomspace(1e-6, 100, 400)).tolist(), np.inf)
_RESULT_SCHEMA = "key long, ids array<long>, scores array<double>"


@dataclass(frozen=True)
class SearchConfig:
    """Search settings.

    The search uses the smallest distance ratio that reaches `recall` on `sample_queries` queries.
    Recall is then measured on a held-out sample of the same size.
    """

    recall: float = 0.96
    sample_queries: int = 200
    beam: int = 16
    fewest_lists: int = 3


@dataclass(frozen=True)
class _Prober:
    router: Router
    homes: np.ndarray
    design: SearchConfig
    wanted: int

    def lists_for(self, queries: np.ndarray, ratio: float) -> np.ndarray:
        """Return a (query, list) mask of lists to probe. Queries with too few candidates probe all lists."""
        points = np.pad(
            queries / np.linalg.norm(queries, axis=1, keepdims=True), ((0, 0), (0, 1))
        )
        probe_mask = self.router.graph.select(
            points, ratio, self.design.beam, self.design.fewest_lists
        )
        return probe_mask | (probe_mask @ self.homes < self.wanted)[:, None]


def search(
    index: VectorIndex,
    queries: DataFrame,
    count: int,
    design: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the `count` nearest neighbours of each query.

    The output has `query_id`, `rank`, `vec_id`, `score` and the search's `measured_recall`.

    `queries` has the same format as the input to `build_index`. The vector with the query's own id is
    excluded; if there are fewer than `count` candidates, all are returned. The score is the inner product
    in double precision, with ties broken by the smaller id. Recall is null if it could not be measured.
    """
    spark = queries.sparkSession
    valid_queries = get_valid_vectors(queries).filter(
        F.size("vector") == index.router.dimension
    )
    keyed_queries = materialize(
        valid_queries.select("id", "vector", xxhash64("vector").alias("key"))
    )
    prober = _Prober(index.router, index.homes, design, count + 1)
    with checkpoint_store(spark) as checkpoint:
        ratio, recall = _tune_distance_ratio(index, keyed_queries, prober)
        prober_bc = spark.sparkContext.broadcast(prober)
        distinct_queries = keyed_queries.drop("id").dropDuplicates(["key"])
        schema = f"{distinct_queries.schema.toDDL()}, lists array<long>"
        probes = checkpoint(
            distinct_queries.mapInArrow(
                lambda batches: _probe(batches, prober_bc.value, ratio), schema
            )
        )
        top_k = materialize(
            _merge_top_k(_search_tiles(index, probes, count + 1), count + 1)
        )
    return _rank_neighbours(keyed_queries.join(top_k, "key"), count).withColumn(
        "measured_recall", lit(recall).cast("double")
    )


def _rank_neighbours(top_k: DataFrame, count: int) -> DataFrame:
    neighbours = F.filter(
        arrays_zip("ids", "scores"), lambda neighbour: neighbour["ids"] != col("id")
    )
    return top_k.select("id", posexplode(F.slice(neighbours, 1, count))).selectExpr(
        "id AS query_id", "pos + 1 AS rank", "col.ids AS vec_id", "col.scores AS score"
    )


def _tune_distance_ratio(
    index: VectorIndex, asked: DataFrame, prober: _Prober
) -> tuple[float, float | None]:
    """Return the tuned distance ratio and its recall on held-out queries."""
    dimension = index.router.dimension
    k = prober.wanted
    query_sample = sample(
        asked, 2 * prober.design.sample_queries, asked.count(), seed=-1
    ).sort_by("id")
    ids = query_sample["id"].to_numpy()
    queries = to_matrix(query_sample["vector"], dimension)
    if not len(ids):
        return np.inf, None

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest(
                ids,
                queries,
                batch["id"].to_numpy(),
                to_matrix(batch["vector"], dimension),
                k,
            )

    exact_top_k = _merge_top_k(
        index.vectors.select("id", "vector").mapInArrow(
            search_brute_force, _RESULT_SCHEMA
        ),
        k,
    )
    ground_truth = _rank_neighbours(exact_top_k.withColumnRenamed("key", "id"), k - 1)
    ground_truth = ground_truth.join(
        index.vectors.selectExpr("id AS vec_id", "lists"), "vec_id"
    ).toArrow()
    query_idx = np.searchsorted(ids, ground_truth["query_id"].to_numpy())
    lists = ground_truth["lists"].combine_chunks()
    neighbour_idx = lists.value_parent_indices().to_numpy()
    tuning_mask = query_idx % 2 == 0

    def is_retrieved(ratio: float) -> np.ndarray:
        probed = prober.lists_for(queries, ratio)[
            query_idx[neighbour_idx], lists.flatten().to_numpy()
        ]
        return np.bincount(neighbour_idx, probed, len(query_idx)) > 0

    def meets_target_recall(ratio: float) -> bool:
        return (
            is_retrieved(ratio)[tuning_mask].sum()
            >= prober.design.recall * tuning_mask.sum()
        )

    ratio = _DISTANCE_RATIOS[
        bisect_left(
            _DISTANCE_RATIOS,
            True,
            hi=len(_DISTANCE_RATIOS) - 1,
            key=meets_target_recall,
        )
    ]
    return ratio, (
        None if tuning_mask.all() else float(is_retrieved(ratio)[~tuning_mask].mean())
    )


def _probe(
    batches: Iterable[pa.RecordBatch], prober: _Prober, ratio: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            queries = batch.slice(start, _QUERY_BATCH_SIZE)
            probe_mask = prober.lists_for(
                to_matrix(queries["vector"], prober.router.dimension), ratio
            )
            yield queries.append_column(
                "lists", arrays.lists(np.nonzero(probe_mask)[1], probe_mask.sum(axis=1))
            )


def _search_tiles(index: VectorIndex, probes: DataFrame, count: int) -> DataFrame:
    dimension = index.router.dimension
    shard_counts = [
        (list_id, int(-(-size // TILE_ROWS)))
        for list_id, size in enumerate(index.sizes)
        if size
    ]
    # One row per list, so the index configuration bounds the size of this broadcast.
    tile_grid = broadcast(
        probes.select(explode("lists").alias("list"))
        .groupBy("list")
        .agg(ceil(F.count("*") / TILE_ROWS).alias("blocks"))
        .join(
            create_local_dataframe(
                probes.sparkSession, shard_counts, "list long, shards long"
            ),
            "list",
        )
    )

    def explode_range(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def group_by_tile(df: DataFrame, id_col: str, shard: Column, block: Column):
        exploded = df.select(id_col, "vector", explode("lists").alias("list")).join(
            tile_grid, "list"
        )
        tiled = exploded.select(
            "list", shard.alias("shard"), block.alias("block"), id_col, "vector"
        )
        return tiled.groupBy("list", "shard", "block")

    def search_tile(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        keys = queries["key"].to_numpy()
        ids = vectors["id"].to_numpy()
        top_k = _find_nearest(
            keys,
            to_matrix(queries["vector"], dimension),
            ids,
            to_matrix(vectors["vector"], dimension),
            count,
        )
        return pa.Table.from_batches(
            [_select_top_k(keys[:0], ids[:0], np.empty(0), count), *top_k]
        )

    queries = group_by_tile(
        probes, "key", explode_range("shards"), pmod("key", "blocks")
    )
    vectors = group_by_tile(
        index.vectors, "id", pmod(xxhash64("id"), "shards"), explode_range("blocks")
    )
    return queries.cogroup(vectors).applyInArrow(search_tile, _RESULT_SCHEMA)


def _find_nearest(
    keys: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    count: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the nearest vectors for each query.

    A matrix product selects candidates, which are then rescored so that its rounding error can't affect the result.
    """
    kth = max(len(ids) - count, 0)
    for start in range(0, len(keys) if len(ids) else 0, _QUERY_BATCH_SIZE):
        block = queries[start : start + _QUERY_BATCH_SIZE]
        approx_scores = block @ vectors.T
        tolerance = 1e-12 * np.abs(block).sum(axis=1) * np.abs(vectors).max()
        query_idx, vec_idx = np.nonzero(
            approx_scores
            >= (np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance)[:, None]
        )
        yield _select_top_k(
            keys[start + query_idx],
            ids[vec_idx],
            pairwise_products(block, query_idx, vectors, vec_idx),
            count,
        )


def _select_top_k(
    keys: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int
) -> pa.RecordBatch:
    """Return one row per key with its top `count` distinct ids and their scores."""
    order = np.lexsort((ids, -scores, keys))
    order = order[arrays.run_starts(keys[order], ids[order])]
    starts = arrays.run_starts(keys[order])
    sizes = arrays.run_sizes(starts)
    top_idx = order[arrays.enumerate_segments(sizes)[1] < count]
    sizes = np.minimum(sizes, count)
    return pa.record_batch(
        {
            "key": keys[order][starts],
            "ids": arrays.lists(ids[top_idx], sizes),
            "scores": arrays.lists(scores[top_idx], sizes),
        }
    )


def _merge_top_k(partial_results: DataFrame, count: int) -> DataFrame:
    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrays.rebatch_by_key(batches, "key", 20_000):
            ids = rows["ids"].combine_chunks()
            scores = rows["scores"].combine_chunks()
            keys = rows["key"].take(ids.value_parent_indices()).to_numpy()
            yield _select_top_k(
                keys, ids.flatten().to_numpy(), scores.flatten().to_numpy(), count
            )

    return (
        partial_results.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(merge, _RESULT_SCHEMA)
    )
