"""An inverted file (IVF) index with balanced posting lists for maximum inner product search.

Vectors are scaled by the maximum norm and augmented with one extra component to reach unit length.
This reduces inner product search to Euclidean nearest-neighbour search, as clustering and distance
ratios require. Centroids are fitted on a bounded sample. Each vector is assigned to its nearest
centroid, and vectors near a cluster boundary are also replicated to the neighbouring lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    pmod,
    posexplode,
    size,
    sqrt,
    struct,
    xxhash64,
)

from quaymart.llm import arrays
from quaymart.llm.centroids import (
    CentroidGraph,
    balanced_centroids,
    find_nearest_centroids,
)
from quaymart.operators.sizing import materialize, temporary_materializer
from quaymart.session import ship_package


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building a vector index.

    There is one posting list per `list_size` vectors, up to `most_lists`; beyond that the lists grow.
    Centroids are fitted on `sample_per_list` vectors per list, capped at about `sample_values` scalar
    values in total. A vector is assigned to up to `replicas` lists: those whose squared distance is at
    most `boundary_ratio` times that of the nearest centroid.
    """

    list_size: int = 256
    most_lists: int = 16_384
    sample_per_list: int = 32
    sample_values: int = 2**24
    replicas: int = 4
    boundary_ratio: float = 1.1
    graph_degree: int = 16
    seed: int = 0


@dataclass(frozen=True)
class Router:
    """Broadcast state for routing vectors and queries to posting lists. `IndexConfig` bounds its size."""

    graph: CentroidGraph
    largest_norm: float
    design: IndexConfig

    @property
    def dimension(self) -> int:
        return self.graph.centroids.shape[1] - 1

    def lists_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest list IDs, sorted by distance, and a mask of those it is assigned to."""
        list_ids, distances = find_nearest_centroids(
            _augment_vectors(vectors, self.largest_norm),
            self.graph.centroids,
            self.design.replicas,
        )
        return list_ids, distances <= self.design.boundary_ratio * distances[:, :1]


@dataclass(frozen=True)
class VectorIndex:
    """Indexed vectors with their router and posting list statistics.

    `vectors` has the columns `id`, `vector` and `lists`. `sizes` counts all vectors in each list,
    including replicas; `homes` counts only primary (nearest-centroid) assignments.
    """

    vectors: DataFrame
    router: Router
    sizes: np.ndarray
    homes: np.ndarray


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `id`, `vector` and `norm` for rows with a non-null ID and a finite, non-zero norm.

    Rows are deduplicated by ID, keeping the lexicographically largest vector.
    """
    norm = sqrt(aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    vectors = embeddings.select(col("vec_id").cast("long"), "embedding", norm).toDF(
        "id", "vector", "norm"
    )
    vectors = vectors.filter(
        isnotnull("id") & col("norm").between(math.ulp(0), np.finfo(float).max.item())
    )
    return (
        vectors.groupBy("id")
        .agg(F.max(struct("vector", "norm")).alias("row"))
        .select("id", "row.*")
    )


def sample(vectors: DataFrame, sample_size: int, row_count: int, seed: int) -> pa.Table:
    """Collect at most `sample_size` of the `row_count` rows, sampled deterministically by ID hash."""
    hash_bucket = pmod(xxhash64("id", lit(seed)), lit(max(row_count, 1)))
    return (
        vectors.filter(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, "id")
        .limit(sample_size)
        .select("id", "vector")
        .toArrow()
    )


def build_index(
    embeddings: DataFrame, config: IndexConfig = IndexConfig()
) -> VectorIndex:
    """Build an index from the `vec_id` and `embedding` columns. No other columns are read.

    Rows with a null ID are dropped, as are vectors that are null or zero, contain null or non-finite
    values, or differ from the most common dimension. Duplicate IDs keep the lexicographically largest
    vector. Empty input produces an index that returns no results.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    with temporary_materializer(spark) as materialize_temp:
        vectors = materialize_temp(get_valid_vectors(embeddings))
        dimension_stats = vectors.groupBy(size("vector").alias("length")).agg(
            count("*").alias("rows"), F.max("norm")
        )
        dimension, row_count, max_norm = dimension_stats.orderBy(
            desc("rows"), "length"
        ).first() or (1, 0, 1.0)
        vectors = vectors.filter(size("vector") == dimension).select("id", "vector")

        num_lists = min(config.most_lists, math.ceil(row_count / config.list_size))
        sample_size = min(
            num_lists * config.sample_per_list, config.sample_values // dimension + 1
        )
        points = np.unique(
            to_matrix(
                sample(vectors, sample_size, row_count, config.seed)["vector"],
                dimension,
            ),
            axis=0,
        )
        points = _augment_vectors(
            points if len(points) else np.zeros((1, dimension)), max_norm
        )
        centroids = balanced_centroids(
            points, max(num_lists, 1), np.random.default_rng(config.seed)
        )
        router = Router(
            CentroidGraph.of(centroids, config.graph_degree), max_norm, config
        )
        router_broadcast = spark.sparkContext.broadcast(router)
        schema = f"{vectors.schema.toDDL()}, lists array<long>"
        assigned_vectors = materialize(
            vectors.mapInArrow(
                lambda batches: _assign_to_lists(batches, router_broadcast.value),
                schema,
            )
        )

    postings = assigned_vectors.select(posexplode("lists").alias("rank", "list"))
    list_stats = postings.groupBy("list").agg(
        count("*").alias("size"), count_if(col("rank") == 0).alias("home")
    )
    list_ids, *count_arrays = arrays.numbers(
        list_stats.toArrow(), "list", "size", "home"
    )
    return VectorIndex(
        assigned_vectors,
        router,
        *(np.bincount(list_ids, counts, len(centroids)) for counts in count_arrays),
    )


def _augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        (scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)))
    )


def _assign_to_lists(
    batches: Iterable[pa.RecordBatch], router: Router
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        list_ids, is_assigned = router.lists_of(
            to_matrix(batch["vector"], router.dimension)
        )
        yield batch.append_column(
            "lists", arrays.lists(list_ids[is_assigned], is_assigned.sum(axis=1))
        )
