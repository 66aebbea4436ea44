"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple global orderings.

Identical shingle sets are deduplicated before the join. Two sets are candidates if their
rarest-first prefixes share a shingle that occurs early enough in both to reach the threshold.
Candidates must also share a prefix shingle under every other ordering before their full sets are
fetched and compared.

Text is split on ASCII whitespace with ASCII case folding. A text shorter than one shingle yields a
single shingle; a null or blank text has an empty set and no matches. Every row is a document, so
repeated rows are duplicates of each other. Texts are never truncated, empty input returns no rows,
and only `doc_id` and `text` affect matching. Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    forall,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    to_json,
    when,
    zip_with,
)

from quaymart.llm.components import connected_components
from quaymart.llm.shingle_sets import build_shingle_sets
from quaymart.llm.steps import columns_of, checkpoint_store, anti_join_keys
from quaymart.operators.joins import aggregate_per_key
from quaymart.operators.sizing import materialize

# Posting lists are split into buckets of up to roughly this many sets to spread skewed keys across tasks.
SETS_PER_PART = 1_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Documents match if their sets of `shingle_words`-word shingles reach the Jaccard `threshold`.
    `orders`, the number of global orderings, affects performance but never the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.orders < 1 or not 0 < self.threshold <= 1:
            raise ValueError(f"Not a usable similarity: {self}")

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def reached(self, intersection_size: Column, union_size: Column) -> Column:
        return (
            intersection_size * self.fraction.denominator
            >= union_size * self.fraction.numerator
        )


@dataclass(frozen=True)
class SimilarityJoinResult:
    """Set membership and matching pairs from a similarity join.

    `members` has columns `doc_id`, `n_shingles` and `set_key`.
    `pairs` has columns `left`, `right` (both set keys) and `jaccard`.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoinResult:
    """Return each matching pair of distinct sets once, along with the document-to-set mapping.

    A group of near-duplicates yields quadratically many pairs. `find_similarity_groups` avoids
    computing them all.
    """
    with checkpoint_store(documents.sparkSession) as checkpoint:
        sets = build_shingle_sets(
            documents,
            similarity.shingle_words,
            similarity.fraction,
            similarity.orders,
            checkpoint,
        )
        postings = checkpoint(_build_postings(sets.prefixes, similarity)).withColumn(
            "root", col("set_key")
        )
        pairs = _verify_candidates(
            _find_cross_group_candidates(postings, similarity, checkpoint),
            sets.prefixes,
            similarity,
        )
        members = sets.members.select(
            "doc_id", col("size").alias("n_shingles"), "set_key"
        )
        return SimilarityJoinResult(materialize(members), materialize(pairs))


def find_similarity_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each row.

    `component_id` is the smallest non-null id in the row's connected component. Each set is first
    compared only with the most representative set in each of its posting lists, which connects a
    group of near-duplicates in linear time. All remaining cross-group candidates are then verified,
    so no edge that would merge two groups is missed.
    """
    with checkpoint_store(documents.sparkSession) as checkpoint:
        sets = build_shingle_sets(
            documents,
            similarity.shingle_words,
            similarity.fraction,
            similarity.orders,
            checkpoint,
        )
        postings = checkpoint(_build_postings(sets.prefixes, similarity))
        leader_pairs = (
            postings.filter("set_key != leader")
            .selectExpr("set_key AS left", "leader AS right")
            .distinct()
        )
        roots = connected_components(
            _verify_candidates(leader_pairs, sets.prefixes, similarity).drop("jaccard"),
            checkpoint,
        )

        candidates = _find_cross_group_candidates(
            _with_root(postings, roots), similarity, checkpoint
        )
        new_edges = checkpoint(
            _verify_candidates(candidates, sets.prefixes, similarity).drop("jaccard")
        )
        if not new_edges.isEmpty():
            roots = connected_components(roots.union(new_edges), checkpoint)

        members = _with_root(sets.members, roots)
        groups = aggregate_per_key(
            members, "root", smallest=F.min("doc_id"), rows=count("*")
        )
        is_empty = col("size") == 0
        return materialize(
            members.join(groups, "root").select(
                "doc_id",
                col("size").alias("n_shingles"),
                when(is_empty, col("doc_id"))
                .otherwise(col("smallest"))
                .alias("component_id"),
                when(is_empty, 1).otherwise(col("rows")).alias("component_size"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each similarity group, preserving all columns.

    If several rows share a retained id, the one whose text sorts last is kept. Null ids are dropped.
    """
    is_canonical = bool_or(col("doc_id") == col("component_id"))
    id_stats = aggregate_per_key(
        find_similarity_groups(documents, similarity),
        "doc_id",
        is_first=is_canonical,
        rows=count("*"),
    )
    duplicate_ids = materialize(
        id_stats.filter("doc_id IS NOT NULL AND (NOT is_first OR rows > 1)")
    )
    docs_with_id = documents.filter(documents["doc_id"].isNotNull())
    unique_docs = anti_join_keys(
        docs_with_id, docs_with_id["doc_id"], duplicate_ids.select("doc_id")
    )
    tied_ids = duplicate_ids.filter("is_first")
    if tied_ids.isEmpty():
        return unique_docs
    tied_docs = docs_with_id.join(
        tied_ids, docs_with_id["doc_id"] == tied_ids["doc_id"], "left_semi"
    )
    selected_row = max_by(
        struct(*columns_of(tied_docs)),
        struct("text", to_json(struct(*columns_of(tied_docs)))),
    )
    return unique_docs.union(
        tied_docs.groupBy("doc_id").agg(selected_row.alias("row")).select("row.*")
    )


def _build_postings(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build posting lists for the first ordering's prefix shingles, pruning entries that cannot match."""
    postings = prefixes.select(
        "set_key",
        "size",
        "commonness",
        "unshared",
        posexplode("prefix").alias("place", "shingle"),
    ).withColumn("position", col("unshared") + col("place"))
    shingle_stats = aggregate_per_key(
        postings,
        "shingle",
        leader=F.max(struct("commonness", "set_key"))["set_key"],
        earliest=F.min("position"),
        sets=count("*"),
    )
    # Positional filter: in either set, shingles before the first shared one cannot be in the intersection.
    can_match = similarity.reached(
        col("size") - col("position"), col("size") + col("earliest")
    )
    pruned = postings.join(shingle_stats.filter("sets > 1"), "shingle").filter(
        can_match
    )
    return pruned.select(
        "shingle", "set_key", "size", "position", "commonness", "leader"
    )


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
    return joined.withColumn("root", coalesce("root", "set_key"))


def _find_cross_group_candidates(
    postings: DataFrame, similarity: SimilarityConfig, checkpoint: Store
) -> DataFrame:
    """Return pairs that share a posting list, have different roots and pass the positional filter.

    Each list's main group appears on only one side of the join, so it is never joined to itself.
    Sets with the same size and position form a cell, and whole cells are pruned before pairs are
    generated.
    """
    main_root = F.max(struct("commonness", "root"))["root"]
    shingle_stats = aggregate_per_key(
        postings, "shingle", main=main_root, is_mixed=F.min("root") != F.max("root")
    )
    mixed_postings = checkpoint(
        postings.join(shingle_stats.filter("is_mixed"), "shingle")
    )
    members = mixed_postings.withColumn("cell", struct("shingle", "size", "position"))
    cells = aggregate_per_key(members, "cell", parts=ceil(count("*") / SETS_PER_PART))

    max_overlap = expr("least(size - position, cell.size - cell.position)")
    replicated_postings = (
        mixed_postings.filter("root != main")
        .join(cells, col("shingle") == col("cell.shingle"))
        .filter(
            similarity.reached(
                max_overlap, col("size") + col("cell.size") - max_overlap
            )
        )
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    )
    salted_postings = members.join(cells, "cell").withColumn(
        "part", pmod("set_key", "parts")
    )
    return (
        replicated_postings.alias("a")
        .join(salted_postings.alias("b"), ["cell", "part"])
        .filter("b.root = b.main OR a.root < b.root")
        .selectExpr(
            "least(a.set_key, b.set_key) AS left",
            "greatest(a.set_key, b.set_key) AS right",
        )
        .distinct()
    )


def _join_pair_prefixes(
    pairs: DataFrame, prefixes: DataFrame, *columns: str
) -> DataFrame:
    for side in ("left", "right"):
        side_prefixes = prefixes.select(
            col("set_key").alias(side),
            *(col(name).alias(f"{side}_{name}") for name in columns),
        )
        pairs = pairs.join(side_prefixes, side)
    return pairs


def _verify_candidates(
    candidates: DataFrame, prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Apply the remaining orderings' prefix filters, then keep pairs whose exact Jaccard meets the threshold."""
    overlaps = zip_with("left_other_prefixes", "right_other_prefixes", arrays_overlap)
    filtered = _join_pair_prefixes(candidates, prefixes, "other_prefixes").filter(
        forall(overlaps, lambda x: x)
    )
    intersection_size = size(array_intersect("left_shared", "right_shared")).cast(
        "long"
    )
    union_size = col("left_size") + col("right_size") - intersection_size
    pairs_with_sets = _join_pair_prefixes(
        filtered.select("left", "right"), prefixes, "size", "shared"
    )
    matches = pairs_with_sets.filter(similarity.reached(intersection_size, union_size))
    return matches.select(
        "left", "right", (intersection_size / union_size).alias("jaccard")
    )
