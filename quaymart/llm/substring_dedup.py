"""Cutting out passages that repeat, exactly or nearly, a passage of a document with a smaller id.

1. Under each of a few hash functions, a Cartesian tree over a text's shingles groups its passages
   into compact windows that share a min-hash, their signature.
2. Every window is linked to the first document with its signature. That is one link per window,
   however many documents share the passage.
3. An interval join finds the passages that enough hashes link to the same place of one document. A long
   run of one word has too few distinct shingles for that, so it is also linked to the first nearly long one.
4. Those are compared shingle by shingle.
5. The first document with a signature may hold only a part of the passage. So passages that remain
   although all their signatures occurred earlier are looked up by the hash of their whole content.
6. What still remains, although enough of its signatures occurred earlier, is sought in all other holders
   and places, of which verbatim copies count once. It is joined to them by its rarest shingles, which
   loses no source and keeps a frequent line from pairing all its holders. These come in growing waves,
   until the passage is cut or has met them all. A run of one word is joined as a whole, and only to runs
   with a like neighbour, unless it could be a repeat by itself. After the first wave, a holder must also
   have one of the shingle's companions, which lie outside the line or the cut that it belongs to. A shingle whose
   holders have all been met can't help any other holder to a repeat, so from the third wave on it counts as missing.

No verbatim repeat is missed and nothing is cut unverified; near repeats are found with the
probability that min-hashing gives. Words stand between ASCII white space and A-Z equal a-z.
Repeats within one `doc_id`, and so repeated rows, are left alone, as are rows with a null id or text.
Texts of any length are searched whole, an empty table gives no rows, and other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    arrays_zip,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    every,
    explode,
    explode_outer,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from quaymart.llm import arrays
from quaymart.llm.compact_windows import (
    compact_windows,
    find_repeated_spans,
    min_required_matches,
    find_overlaps,
    dilate_runs,
    window_sums,
)
from quaymart.llm.rare_shingles import companions, select_probe_positions
from quaymart.llm.steps import (
    columns_of,
    split_by_bloom_filter,
    checkpoint_store,
    text_key,
)
from quaymart.llm.word_runs import (
    compute_run_keys,
    tag_uniform_shingles,
    find_word_runs,
)
from quaymart.llm.words import WORD_PATTERN, Words, decode_texts
from quaymart.operators.joins import aggregate_per_key
from quaymart.operators.sizing import Materializer, materialize

# What a stretch of a document is: linked to one source, or a range of passage starts whose
# signatures all occur in other documents, or all in earlier ones, or of which enough do either.
_CANDIDATE, _SHARED, _SEEN_BEFORE, _PARTLY_SHARED, _PARTLY_SEEN = range(5)
# Links belong together if insertions and deletions have moved them by no more than this many words.
_MAX_DRIFT = 8
_CANDIDATES_PER_FETCH = 500
# The first wave has about this many holders of a shingle, and each further one as many times more.
_WAVE_GROWTH = 24
# So many of a wave's most frequent keys are broadcast. The holders of all others are sorted out by a join.
_BUSY_KEYS = 50_000
# Going through more companions of a shingle than this costs a holder more than offering all its neighbours.
_MAX_LISTED_COMPANIONS = 1_000

_WINDOW_SCHEMA = "signature long, id long, place long, is_first boolean, run long"
_SPAN_COLUMNS = ("id", "kind", "begin", "end", "source", "least_shift", "most_shift")
_SPAN_SCHEMA = ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
_PASSAGES_TYPE = pa.list_(
    pa.struct(
        {"first_word": pa.int64(), "n_words": pa.int64(), "source_id": pa.int64()}
    )
)
_PROBE_COLUMNS = ("id", "place", "shingle", "holders", "first_holder", "last_place")
_PROBE_SCHEMA = pa.schema(
    dict.fromkeys((*_PROBE_COLUMNS, "key"), pa.int64())
    | {"companions": pa.list_(pa.int64())}
)
_RUNS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("shingle", "source_place", "source_last"), pa.int64()))
)
_NON_RUN_PREDICATE = "(shingle & 1) = 0"
_SEGMENTS_TYPE = pa.list_(
    pa.struct({"begin": pa.int64(), "shingles": pa.list_(pa.int64())})
)
_COMPARISON_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "key": pa.int64(),
        "passages": _PASSAGES_TYPE,
        "offered": pa.list_(pa.int64()),
        "asked": pa.list_(pa.int64()),
        "asked_at": pa.list_(pa.int64()),
        "held": _SEGMENTS_TYPE,
        "sought": _SEGMENTS_TYPE,
        "runs": _RUNS_TYPE,
    }
)
_CUT_RESULT_TYPE = pa.struct(
    {"rest": pa.string(), "removed_words": pa.int64(), "passages": _PASSAGES_TYPE}
)


@dataclass(frozen=True)
class DedupConfig:
    """A passage repeats if it has `min_words` and its shingles reach the Jaccard `similarity`.

    It is compared if `enough_hashes` of the `hashes` agree: with the defaults, 97% of the time for a
    single window at the threshold, and more often for anything longer or closer.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 4
    enough_hashes: int = 2

    def __post_init__(self) -> None:
        fits = (
            1 <= self.shingle_words < self.min_words < 2**16
            and 1 <= self.enough_hashes <= self.hashes
        )
        if not fits or not 0 < self.similarity <= 1:
            raise ValueError(f"Not a usable definition of a repeat: {self}")

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def widest_step(self) -> int:
        """How far apart two successive matches of a repeat can lie."""
        return (
            2
            * (
                self.min_shingles
                - min_required_matches(self.min_shingles, self.similarity)
            )
            + 1
        )


def compute_passage_removals(
    documents: DataFrame, repeat: DedupConfig = DedupConfig()
) -> DataFrame:
    """For every row: `doc_id`, `shares_passage`, `removed_words`, the `passages` cut out, and the remaining `text`.

    A document shares a passage if it loses one, or if a later one loses a passage to it. A passage is
    its `first_word` (from 0), its `n_words` and the `source_id` in which its beginning was found.
    """
    cuts = _with_cuts(
        documents.select("doc_id", "text"), _find_duplicate_passages(documents, repeat)
    )
    text = coalesce("rest", "row.text").alias("text")
    return cuts.select(
        "row.doc_id", "shares_passage", "removed_words", "passages", text
    )


def deduplicate_passages(
    documents: DataFrame, repeat: DedupConfig = DedupConfig()
) -> DataFrame:
    """The documents with all their columns and the remaining text. Those that lose every word go."""
    losers = _find_duplicate_passages(documents, repeat).where(size("losses") > 0)
    kept = _with_cuts(documents, losers).where(
        isnull("rest") | col("rest").rlike(WORD_PATTERN)
    )
    return kept.select(
        col("row").withField("text", coalesce("rest", "row.text")).alias("row")
    ).select("row.*")


def _with_cuts(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Each `row`, whether it `shares_passage`, and the fields of `_CUT`."""
    rows = documents.select(struct(*columns_of(documents)).alias("row"))
    suspect, clear = split_by_bloom_filter(rows, col("row.doc_id"), found.select("id"))
    joined = suspect.withColumn("key", text_key(col("row.text"))).join(
        found, expr("row.doc_id = id"), "left"
    )
    passages = F.filter("losses", lambda loss: loss["key"] == col("key"))["passage"]
    cut = arrow_udf(_remove_passages, from_arrow_type(_CUT_RESULT_TYPE))(
        when(size("losses") > 0, col("row.text")), passages
    )
    cuts = joined.select(
        "row", isnotnull("id").alias("shares_passage"), inline(array(cut))
    )
    return cuts.union(clear.select("row", lit(False), lit(None), lit(0), array()))


def _find_duplicate_passages(documents: DataFrame, repeat: DedupConfig) -> DataFrame:
    """Every `id` that shares a passage, with its `losses`: possibly overlapping passages, each with its text's key."""
    texts = documents.select(
        col("doc_id").cast("long").alias("id"), col("text").cast("string")
    ).dropna()
    with checkpoint_store(documents.sparkSession) as store:
        stretches = _find_candidate_spans(texts, repeat, store)
        needed = _fetch_span_texts(stretches, texts, store)
        compared = store(_compare_candidates(stretches, needed, needed, repeat))
        verified = compared.select("id", "key", inline("passages"))
        passages = verified.unionByName(
            store(_find_remaining_exact_matches(compared, repeat, store))
        )
        passages = _add_remaining_near_matches(
            passages, compared, needed, repeat, store
        )
        loss = struct(
            "key", struct("first_word", "n_words", "source_id").alias("passage")
        )
        both_sides = passages.select("id", loss.alias("loss")).union(
            passages.select("source_id", lit(None))
        )
        return materialize(
            both_sides.groupBy("id").agg(collect_set("loss").alias("losses"))
        )


def _find_candidate_spans(
    texts: DataFrame, repeat: DedupConfig, keep: Materializer
) -> DataFrame:
    with checkpoint_store(texts.sparkSession) as store:
        windows = store(
            texts.mapInArrow(
                lambda batches: _generate_windows(batches, repeat), _WINDOW_SCHEMA
            )
        )
        holders = (
            windows.where("is_first")
            .groupBy("signature")
            .agg(
                F.min("id").alias("source"),
                min_by("place", "id").alias("source_place"),
                F.max("id").alias("last"),
            )
        )
        shared = store(holders.where("source != last").drop("last"))
        links = windows.join(shared, "signature").select(
            "id", "place", "source", "source_place"
        )
        by_document = links.repartition("id").sortWithinPartitions("id")
        stretches = by_document.mapInArrow(
            lambda batches: _match_intervals(batches, repeat), _SPAN_SCHEMA
        )
        return keep(
            stretches.union(_run_candidates(store(windows.where("run > 0")), repeat))
        )


def _run_candidates(runs: DataFrame, repeat: DedupConfig) -> DataFrame:
    """Passages that cover a word's first long runs, to be compared with all of its first nearly long run.

    Long runs in later documents need none, as they repeat those verbatim.
    """
    shortest = repeat.min_shingles
    is_long = col("run") >= shortest
    source = F.min(when(~is_long, struct("id", "place", "run")))
    firsts = aggregate_per_key(
        runs, "signature", source=source, first_long=F.min(when(is_long, col("id")))
    )
    links = (
        runs.where(is_long)
        .join(firsts, "signature")
        .where("source.id < id AND id <= first_long")
    )
    steps = links.withColumn(
        "step", expr(f"explode(sequence(0L, run - 1, {shortest}L))")
    )
    passages = steps.withColumn("begin", expr(f"place + least(step, run - {shortest})"))
    shifts = f"source.place + source.run - begin - {shortest}", "source.place - begin"
    return passages.selectExpr(
        "id", f"{_CANDIDATE}L", "begin", f"begin + {shortest}", "source.id", *shifts
    )


def _fetch_span_texts(
    stretches: DataFrame, texts: DataFrame, store: Materializer
) -> DataFrame:
    """The texts on both sides of the stretches, without a shuffle. The few others fall away in later joins."""
    involved = store(
        stretches.select(explode(array("id", "source")).alias("id")).distinct()
    )
    return store(split_by_bloom_filter(texts, col("id"), involved)[0])


def _compare_candidates(
    stretches: DataFrame,
    texts: DataFrame,
    sources: DataFrame,
    repeat: DedupConfig,
    parts: int = 1,
) -> DataFrame:
    """Rows of `_COMPARED`, one for each text and each of the `parts` into which its sources are dealt."""
    excerpts = _with_excerpts(
        stretches.where(col("kind") == _CANDIDATE), sources, repeat
    )
    work = excerpts.unionByName(
        stretches.where(col("kind") != _CANDIDATE), allowMissingColumns=True
    )
    dealt = (
        work.groupBy("id", pmod(xxhash64("source"), lit(parts)))
        if parts > 1
        else work.groupBy("id")
    )
    work = dealt.agg(
        collect_list(struct(*_SPAN_COLUMNS[1:], "excerpt")).alias("stretches")
    )
    return (
        texts.join(work.select("id", "stretches"), "id")
        .withColumn("key", text_key(col("text")))
        .mapInArrow(
            lambda batches: _compare_batches(batches, repeat),
            from_arrow_schema(_COMPARISON_SCHEMA),
        )
    )


def _with_excerpts(
    candidates: DataFrame, texts: DataFrame, repeat: DedupConfig
) -> DataFrame:
    """Add the shingles of its source that each candidate may match. A text is fetched once per batch of them."""
    parts = aggregate_per_key(
        candidates, "source", parts=ceil(F.count("*") / _CANDIDATES_PER_FETCH)
    )
    batch = struct("source", pmod(xxhash64("id", "begin"), "parts"))
    dealt = candidates.join(parts, "source").withColumn("batch", batch)
    batches = aggregate_per_key(
        dealt,
        "batch",
        source=F.first("source"),
        candidates=collect_list(struct(*_SPAN_COLUMNS)),
    )
    # With their columns unchanged, the texts are shuffled once for this join and any other on their id.
    fetched = batches.join(texts, expr("source = id")).select("candidates", "text")
    return fetched.mapInArrow(
        lambda rows: _extract_excerpts(rows, repeat), f"{_SPAN_SCHEMA}, excerpt binary"
    )


def _find_remaining_exact_matches(
    compared: DataFrame, repeat: DedupConfig, store: Materializer
) -> DataFrame:
    asked = store(compared.select("id", "key", inline(arrays_zip("asked", "asked_at"))))
    offered = compared.select("id", explode("offered").alias("asked"))
    holders = offered.groupBy("asked").agg(F.min("id").alias("source_id"))
    holders = store(
        holders.join(store(asked.select("asked").distinct()), "asked", "left_semi")
    )
    found = asked.join(holders, "asked").where("source_id < id")
    return found.selectExpr(
        "id",
        "key",
        "asked_at AS first_word",
        f"{repeat.min_words}L AS n_words",
        "source_id",
    )


def _add_remaining_near_matches(
    passages: DataFrame,
    compared: DataFrame,
    texts: DataFrame,
    repeat: DedupConfig,
    keep: Materializer,
) -> DataFrame:
    """Add the passages that repeat another holder, or another place, than the first of their signatures."""
    held = _explode_shingles(compared, "held").withColumnRenamed("id", "source")
    seeking = keep(
        _find_seen_shingles(_explode_shingles(compared, "sought"), held, repeat, keep)
    )
    reach = 1
    runs = compared.select(col("id").alias("source"), inline("runs"))
    shared_runs = keep(_find_shared_shingles(runs))
    while True:
        reach *= _WAVE_GROWTH
        with checkpoint_store(texts.sparkSession) as store:
            cuts = passages.groupBy("id", "key").agg(
                collect_set(struct("first_word", "n_words")).alias("cuts")
            )
            uncut = seeking.join(cuts, ["id", "key"], "left")
            probes = uncut.mapInArrow(
                lambda batches: _generate_probes(batches, repeat),
                from_arrow_schema(_PROBE_SCHEMA),
            )
            probes = store(_join_run_sources(probes, shared_runs))
            most_holders = probes.agg(F.max("holders")).first()[0]
            if most_holders is None:
                return passages
            in_turn = _filter_eligible_postings((held, runs), probes, reach, store)
            if reach == _WAVE_GROWTH:
                sides = probes.select(*_PROBE_COLUMNS), _build_postings(
                    *in_turn, col("shingle")
                )
            else:
                sides = _add_companion_join_keys(probes, *in_turn, repeat, store)
            candidates = store(_wave(*sides, reach, repeat, store))
            parts = min(reach, most_holders) // _CANDIDATES_PER_FETCH + 1
            sources = _fetch_span_texts(candidates, texts, store)
            seekers = split_by_bloom_filter(sources, col("id"), probes.select("id"))[0]
            found = _compare_candidates(candidates, seekers, sources, repeat, parts)
            passages = passages.unionByName(
                keep(found.select("id", "key", inline("passages")))
            )
            if most_holders <= reach:
                return passages
            seeking = keep(_filter_pending_texts(seeking, probes, reach, repeat, store))


def _filter_pending_texts(
    seeking: DataFrame,
    probes: DataFrame,
    reach: int,
    repeat: DedupConfig,
    store: Materializer,
) -> DataFrame:
    """The texts with holders yet to meet, without the places that have met all of theirs."""
    is_done = col("holders") <= reach
    # The second wave is small enough to keep them, and may then turn up earlier sources of what is cut.
    is_dropped = is_done & expr(_NON_RUN_PREDICATE) & lit(reach > _WAVE_GROWTH)
    done = collect_set(when(is_dropped, struct("key", "place"))).alias("done")
    unfinished = store(
        probes.groupBy("id")
        .agg(done, every(is_done).alias("is_done"))
        .where("NOT is_done")
    )
    rest = F.filter(
        "seen",
        lambda seen: ~array_contains(
            "done", struct("key", seen["place"].alias("place"))
        ),
    )
    texts = split_by_bloom_filter(seeking, col("id"), unfinished.select("id"))[0].join(
        unfinished, "id"
    )
    return _filter_by_min_matches(texts.select("id", "key", rest.alias("seen")), repeat)


def _explode_shingles(compared: DataFrame, pieces: str) -> DataFrame:
    rows = compared.select("id", "key", inline(pieces)).selectExpr(
        "*", "posexplode(shingles) AS (step, shingle)"
    )
    return rows.withColumn("place", col("begin") + col("step"))


def _build_postings(held: DataFrame, runs: DataFrame, key: Column) -> DataFrame:
    """The places outside runs under their join `key`, and the runs under their own."""
    places = col("place").alias("source_place"), col("place").alias("source_last")
    return (
        held.where(_NON_RUN_PREDICATE)
        .select(key.alias("shingle"), "source", *places)
        .unionByName(runs)
    )


def _aggregate_probes(probes: DataFrame) -> DataFrame:
    return probes.groupBy("shingle", "holders", "first_holder").agg(
        F.max("id").alias("last_seeker")
    )


def _is_eligible_source(reach: int) -> Column:
    """Whether a `source` is the first holder or one of about `reach` others, and a later text seeks it."""
    turn = pmod(xxhash64("source"), lit(2**32)) / 2**32 * col("holders")
    return ((turn < reach) | expr("source = first_holder")) & expr(
        "source < last_seeker"
    )


def _filter_eligible_postings(
    holders: Iterable[DataFrame], probes: DataFrame, reach: int, store: Materializer
) -> list[DataFrame]:
    """Leave out the holders of frequent shingles that aren't due, before they are expanded or shuffled."""
    frequent = _aggregate_probes(
        probes.where(col("holders") > _WAVE_GROWTH)
    ).withColumnRenamed("shingle", "busy")
    busiest = broadcast(
        store(frequent.orderBy(desc("holders"), "busy").limit(_BUSY_KEYS))
    )
    return [
        rows.join(
            busiest, expr("shingle = busy") & ~_is_eligible_source(reach), "left_anti"
        )
        for rows in holders
    ]


def _add_companion_join_keys(
    probes: DataFrame,
    held: DataFrame,
    runs: DataFrame,
    repeat: DedupConfig,
    store: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Probes and holders that meet only if a companion of the probe stands near the holder's place."""
    pair = xxhash64("shingle", "companion")
    asking = probes.withColumn("companion", explode_outer("companions"))
    asked = store(asking.select("shingle", "holders", "companion").dropna().distinct())
    asking = asking.withColumn(
        "shingle", when(expr(_NON_RUN_PREDICATE), pair).otherwise(col("shingle"))
    )
    return asking.select(*_PROBE_COLUMNS), _build_postings(
        _build_companion_postings(held, asked, repeat, store), runs, pair
    )


def _build_companion_postings(
    held: DataFrame, asked: DataFrame, repeat: DedupConfig, store: Materializer
) -> DataFrame:
    """The places of the asked shingles, once with each `companion` near them: each listed one, if there is a list."""
    far = repeat.min_shingles - 1 + repeat.widest_step + 2 * _MAX_DRIFT
    near = expr(
        f"slice(shingles, greatest(step - {far}, 0) + 1, least(step, {far}) + {far + 1})"
    )
    lists = broadcast(store(_listed_companions(asked)))
    place = ("shingle", "source", "place")
    listed = held.join(lists, "shingle").select(
        *place, array_intersect(near, "listed").alias("near")
    )
    others = store(
        asked.join(lists, "shingle", "left_anti").select("shingle").distinct()
    )
    # A frequent shingle that passes the filter by chance brings all its holders, so the join precedes the expansion.
    unlisted = (
        split_by_bloom_filter(held, col("shingle"), others)[0]
        .select(*place, near.alias("near"))
        .join(others, "shingle")
    )
    return listed.unionByName(unlisted).select(
        *place, explode(array_distinct("near")).alias("companion")
    )


def _listed_companions(asked: DataFrame) -> DataFrame:
    """The most frequent shingles with all their companions, so that their holders need offer no others."""
    counted = asked.withColumn(
        "total", F.count("*").over(Window.partitionBy("shingle"))
    )
    few = counted.where(col("total") <= _MAX_LISTED_COMPANIONS)
    busiest = few.orderBy(desc("holders"), "shingle").limit(_BUSY_KEYS)
    lists = busiest.groupBy("shingle", "total").agg(
        collect_list("companion").alias("listed")
    )
    return lists.where("size(listed) = total").drop("total")


def _find_shared_shingles(held: DataFrame) -> DataFrame:
    counts = held.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("source").alias("first_holder"),
        F.max("source").alias("last"),
    )
    return counts.where("first_holder != last").drop("last")


def _join_run_sources(probes: DataFrame, shared_runs: DataFrame) -> DataFrame:
    """Fill in who holds the keys of runs, and drop those that no earlier document holds."""
    known = probes.join(
        shared_runs.toDF("shingle", "run_holders", "run_first_holder"),
        "shingle",
        "left",
    )
    filled = known.withColumns(
        {name: coalesce(name, f"run_{name}") for name in ("holders", "first_holder")}
    )
    return filled.where("first_holder < id").select(*probes.columns)


def _find_seen_shingles(
    sought: DataFrame, held: DataFrame, repeat: DedupConfig, store: Materializer
) -> DataFrame:
    """Per text, the sought shingles that an earlier document holds, if they are enough for a repeat."""
    seen = sought.join(store(_find_shared_shingles(held)), "shingle").where(
        "first_holder < id"
    )
    shingles = collect_list(
        struct("place", "shingle", "holders", "first_holder")
    ).alias("seen")
    return _filter_by_min_matches(seen.groupBy("id", "key").agg(shingles), repeat)


def _filter_by_min_matches(seeking: DataFrame, repeat: DedupConfig) -> DataFrame:
    return seeking.where(
        size("seen") >= min_required_matches(repeat.min_shingles, repeat.similarity)
    )


def _wave(
    probes: DataFrame,
    held: DataFrame,
    reach: int,
    repeat: DedupConfig,
    store: Materializer,
) -> DataFrame:
    """Candidates from each probe's first holder and about `reach` others: from all, if it has no more."""
    probed = store(_aggregate_probes(probes))
    due = (
        split_by_bloom_filter(held, col("shingle"), probed.select("shingle"))[0]
        .join(probed, "shingle")
        .where(_is_eligible_source(reach))
    )
    links = probes.join(store(due.select(*held.columns)), "shingle").where(
        "source < id"
    )
    by_pair = links.drop("shingle", "holders", "first_holder").repartition(
        "id", "source"
    )
    return by_pair.sortWithinPartitions("id").mapInArrow(
        lambda batches: _match_probes(batches, repeat), _SPAN_SCHEMA
    )


def _generate_probes(
    batches: Iterable[pa.RecordBatch], repeat: DedupConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = pa.RecordBatch.from_struct_array(batch["seen"].flatten())
        places, shingles, counts, first_holders = arrays.numbers(
            seen, "place", "shingle", "holders", "first_holder"
        )
        bounds, chosen = arrays.sizes_to_offsets(
            batch["seen"].value_lengths().to_numpy()
        ), np.zeros(len(seen), bool)
        ids, keys = (
            np.repeat(column, np.diff(bounds))
            for column in arrays.numbers(batch, "id", "key")
        )
        runs, beside = [], []
        for row, cuts in enumerate(batch["cuts"].to_pylist()):
            own = slice(bounds[row], bounds[row + 1])
            holders = np.zeros(places[own].max() + repeat.min_shingles, np.int64)
            holders[places[own]] = counts[own]
            remains = np.ones(len(holders) + repeat.shingle_words - 1, bool)
            for cut in cuts or []:
                remains[cut["first_word"] : cut["first_word"] + cut["n_words"]] = False
            is_cut = window_sums(remains, repeat.shingle_words) == 0
            if not len(
                probed := select_probe_positions(
                    holders, is_cut, repeat.min_shingles, repeat.similarity
                )
            ):
                continue
            chosen[own] = np.bincount(probed, minlength=len(holders))[places[own]] > 0
            runs += _generate_run_probes(
                ids[own.start], places[own], shingles[own], chosen[own], is_cut, repeat
            )
            chosen[own] &= shingles[own] & 1 == 0
            columns = (
                column[own] for column in (places, shingles, first_holders, chosen)
            )
            beside += companions(
                *columns, repeat.min_shingles, repeat.similarity, is_cut
            )
        probes = pa.record_batch(
            [ids, *seen.columns, places, keys], names=[*_PROBE_COLUMNS, "key"]
        ).filter(chosen)
        yield probes.append_column("companions", pa.array(beside, pa.list_(pa.int64())))
        yield pa.RecordBatch.from_pylist(runs, _PROBE_SCHEMA)


def _generate_run_probes(
    doc_id: int,
    places: np.ndarray,
    seen: np.ndarray,
    chosen: np.ndarray,
    is_cut: np.ndarray,
    repeat: DedupConfig,
) -> Iterator[dict]:
    """The keys of each run with a chosen place. A repeat inside a run matters only if that is long and uncut."""
    shingles = np.zeros(len(is_cut), np.int64)
    is_chosen = np.zeros(len(is_cut), bool)
    shingles[places], is_chosen[places] = seen, chosen
    for run in find_word_runs(shingles, repeat.widest_step):
        if len(probed := run[is_chosen[run]]):
            cut = is_cut[run[0] : run[-1] + 1]
            keys = compute_run_keys(
                shingles,
                run,
                repeat.widest_step,
                len(cut) >= repeat.min_shingles and not cut.all(),
            )
            for close in np.split(
                probed, np.flatnonzero(np.diff(probed) > _MAX_DRIFT) + 1
            ):
                yield from (
                    {
                        "id": doc_id,
                        "place": close[0],
                        "shingle": key,
                        "last_place": close[-1],
                    }
                    for key in keys
                )


def _generate_windows(
    batches: Iterable[pa.RecordBatch], repeat: DedupConfig
) -> Iterator[pa.RecordBatch]:
    """A window's `place` packs its centre and how far before that its first and last shortest passage start.

    A row with a `run` is no window, but that many equal shingles from `place` on: a passage's worth, or nearly.
    """
    shortest = repeat.min_shingles
    for chunk in arrays.text_chunks(batches):
        shingles, bounds = Words.of(decode_texts(chunk["text"])).shingles(
            repeat.shingle_words
        )
        for seed in range(repeat.hashes):
            hashes = arrays.permute_int64(shingles, seed)
            nodes = compact_windows(hashes, bounds, shortest)
            text, left, centre, right = nodes[
                :, np.argsort(bounds[nodes[0]] + nodes[2])
            ]
            signature = hashes[bounds[text] + centre]
            first = np.maximum(left, centre - shortest + 1)
            last = np.minimum(centre, right - shortest)
            is_first = np.zeros(len(text), bool)
            is_first[np.unique(signature + text, return_index=True)[1]] = True
            place = centre << 32 | (centre - first) << 16 | (centre - last)
            ids = chunk["id"].take(text)
            yield _build_window_batch(
                signature, ids, place, is_first, np.zeros_like(place)
            )
        text, place = arrays.enumerate_segments(np.diff(bounds))
        starts = arrays.run_starts(text, shingles)
        sizes = arrays.run_sizes(starts)
        is_long = sizes >= repeat.similarity * shortest
        heads = np.flatnonzero(starts)[is_long]
        ids = chunk["id"].take(text[heads])
        yield _build_window_batch(
            shingles[heads],
            ids,
            place[heads],
            np.zeros(len(heads), bool),
            sizes[is_long],
        )


def _build_window_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), names=["signature", "id", "place", "is_first", "run"]
    )


def _match_intervals(
    batches: Iterable[pa.RecordBatch], repeat: DedupConfig
) -> Iterator[pa.RecordBatch]:
    """Under one hash a passage lies in one window, so the windows that cover its start count hashes."""
    for links in arrays.rebatch_by_key(batches, "id", 200_000):
        ids, place, source, source_place = arrays.numbers(
            links, "id", "place", "source", "source_place"
        )
        shift = (source_place >> 32) - (place >> 32)
        order = np.lexsort((shift, source, ids))
        ids, place, source, shift = (
            column[order] for column in (ids, place, source, shift)
        )
        begin = (place >> 32) - (place >> 16 & 0xFFFF)
        end = (place >> 32) - (place & 0xFFFF) + 1
        earlier = source < ids

        new_document = arrays.run_starts(ids)
        document = np.cumsum(new_document) - 1
        for kind, rows, depth in (
            (_SHARED, slice(None), repeat.hashes),
            (_SEEN_BEFORE, earlier, repeat.hashes),
            (_PARTLY_SHARED, slice(None), repeat.enough_hashes),
            (_PARTLY_SEEN, earlier, repeat.enough_hashes),
        ):
            found, first, stop = find_overlaps(
                document[rows], begin[rows], end[rows], depth
            )
            own = ids[new_document][found]
            yield _build_span_batch(own, kind, first, stop, own, 0, 0)
        yield _candidates(
            np.stack((ids, source, shift, begin, end))[:, earlier],
            repeat.enough_hashes,
            repeat,
        )


def _match_probes(
    batches: Iterable[pa.RecordBatch], repeat: DedupConfig
) -> Iterator[pa.RecordBatch]:
    for links in arrays.rebatch_by_key(batches, "id", 200_000):
        ids, place, last = arrays.numbers(links, "id", "place", "last_place")
        source, source_place, source_last = arrays.numbers(
            links, "source", "source_place", "source_last"
        )
        # Two runs meet at a range of shifts. One link for every `_DRIFT` of them keeps the range together.
        least = source_place - last
        most = source_last - place
        link, step = arrays.enumerate_segments(
            (most - least + _MAX_DRIFT - 1) // _MAX_DRIFT + 1
        )
        shift = np.minimum(least[link] + step * _MAX_DRIFT, most[link])
        begin = np.maximum(place - repeat.min_shingles + 1, 0)
        spread = np.stack((ids[link], source[link], shift, begin[link], last[link] + 1))
        yield _candidates(spread[:, np.lexsort(spread[2::-1])], 1, repeat)
        yield _expand_run_candidates(
            np.stack(
                (ids, place, last, source, source_place, source_last - source_place + 1)
            ),
            repeat,
        )


def _expand_run_candidates(links: np.ndarray, repeat: DedupConfig) -> pa.RecordBatch:
    """A run a little shorter than a passage is similar to every part of a longer one, so it is tried all along it."""
    nearly_long = (links[-1] >= repeat.similarity * repeat.min_shingles) & (
        links[-1] < repeat.min_shingles
    )
    ids, place, last, source, source_place, length = np.unique(
        links[:, nearly_long], axis=1
    )
    first = np.maximum(place - repeat.min_shingles, 0)
    link, step = arrays.enumerate_segments((last - first) // _MAX_DRIFT + 3)
    at = first[link] + step * _MAX_DRIFT
    edges = (np.maximum(at - _MAX_DRIFT, 0), at + length[link] + _MAX_DRIFT)
    shift = source_place[link] - at
    return _build_span_batch(
        ids[link],
        _CANDIDATE,
        *edges,
        source[link],
        shift - _MAX_DRIFT,
        shift + _MAX_DRIFT,
    )


def _candidates(links: np.ndarray, depth: int, repeat: DedupConfig) -> pa.RecordBatch:
    """The stretches around the passage starts that `depth` of the sorted links put at one place of a source."""
    ids, source, shift, begin, end = links
    new_alignment = arrays.run_starts(ids, source) | (
        np.diff(shift, prepend=0) > _MAX_DRIFT
    )
    alignment = np.cumsum(new_alignment) - 1
    heads = np.flatnonzero(np.append(new_alignment, True))
    found, first, stop = find_overlaps(alignment, begin, end, depth)
    # The comparison looks a passage further on both sides, to find where the repeat really ends.
    margin = repeat.min_shingles
    found, first, stop = find_overlaps(
        found, np.maximum(first - margin, 0), stop + 2 * margin, 1
    )
    head, tail = heads[found], heads[found + 1] - 1
    shifts = shift[head] - _MAX_DRIFT, shift[tail] + _MAX_DRIFT
    return _build_span_batch(ids[head], _CANDIDATE, first, stop, source[head], *shifts)


def _build_span_batch(*columns: np.ndarray | int) -> pa.RecordBatch:
    return pa.record_batch(
        [column.copy() for column in np.broadcast_arrays(*columns)], names=_SPAN_COLUMNS
    )


def _extract_excerpts(
    batches: Iterable[pa.RecordBatch], repeat: DedupConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.text_chunks(batches):
        shingles, bounds = Words.of(decode_texts(chunk["text"])).shingles(
            repeat.shingle_words
        )
        candidates = pa.RecordBatch.from_struct_array(chunk["candidates"].flatten())
        text = chunk["candidates"].value_parent_indices().to_numpy()
        begin, end, least, most = arrays.numbers(
            candidates, "begin", "end", "least_shift", "most_shift"
        )
        first, stop = (
            bounds[text] + np.clip(edge, 0, np.diff(bounds)[text])
            for edge in (begin + least, end + most)
        )
        for rows in arrays.ranges_by_bytes((stop - first) * shingles.itemsize):
            excerpts = [
                shingles[low:high].tobytes()
                for low, high in zip(first[rows], stop[rows], strict=True)
            ]
            yield candidates[rows].append_column(
                "excerpt", pa.array(excerpts, pa.binary())
            )


def _compare_batches(
    batches: Iterable[pa.RecordBatch], repeat: DedupConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.text_chunks(batches):
        words = Words.of(decode_texts(chunk["text"]))
        shingles, bounds = words.shingles(repeat.shingle_words)
        rows = chunk.select(["id", "key"]).to_pylist()
        flat = pa.RecordBatch.from_struct_array(chunk["stretches"].flatten())
        stretches = zip(
            *(column.tolist() for column in arrays.numbers(flat, *flat.column_names)),
            strict=True,
        )
        texts = np.split(shingles, bounds[1:-1]), np.split(
            words.hashes, words.bounds[1:-1]
        )
        for row, own, hashes, count in zip(
            rows, *texts, chunk["stretches"].value_lengths().to_numpy(), strict=True
        ):
            row |= _compare_document(
                own, tag_uniform_shingles(own, hashes), islice(stretches, count), repeat
            )
        yield pa.RecordBatch.from_pylist(rows, _COMPARISON_SCHEMA)


def _compare_document(
    shingles: np.ndarray,
    marked: np.ndarray,
    stretches: Iterable[tuple],
    repeat: DedupConfig,
) -> dict:
    """A text's verified passages, and the hashes and shingles that it offers to later texts or asks of earlier."""
    shortest = repeat.min_shingles
    similarity = repeat.similarity
    passages = []
    kinds = _SHARED, _SEEN_BEFORE, _PARTLY_SHARED, _PARTLY_SEEN
    marks = {
        kind: np.zeros(max(len(shingles) - shortest + 1, 0), bool) for kind in kinds
    }
    is_cut = np.zeros(len(shingles), bool)
    is_copy = np.zeros_like(marks[_SHARED])
    for kind, begin, end, source, least_shift, most_shift, excerpt in stretches:
        if kind != _CANDIDATE:
            marks[kind][begin:end] = True
            continue
        offset = begin - max(begin + least_shift, 0)
        shifts = offset + least_shift, offset + most_shift
        spans, copies = find_repeated_spans(
            shingles[begin:end],
            np.frombuffer(excerpt, np.int64),
            shifts,
            shortest,
            similarity,
        )
        is_copy[begin + copies] = True
        for first, stop in spans:
            is_cut[begin + first : begin + stop] = True
            passages.append(
                (begin + first, stop - first + repeat.shingle_words - 1, source)
            )

    remains = window_sums(is_cut, shortest) < shortest
    offered = np.flatnonzero(marks[_SHARED] & ~is_copy)
    asked = np.flatnonzero(marks[_SEEN_BEFORE] & remains)
    starts = np.concatenate((offered, asked))
    hashes = (
        arrays.range_hashes(shingles, starts, starts + shortest)
        if len(starts)
        else starts
    )
    sought = marks[_PARTLY_SEEN] & remains
    held = _extract_shingle_segments(
        marked, sought | (marks[_PARTLY_SHARED] & ~is_copy), shortest
    )
    return {
        "passages": passages,
        "offered": hashes[: len(offered)],
        "asked": hashes[len(offered) :],
        "asked_at": asked,
        "held": held,
        "sought": _extract_shingle_segments(marked, sought, shortest),
        "runs": [
            (key, begin + run.item(0), begin + run.item(-1))
            for begin, piece in held
            for run in find_word_runs(piece, _MAX_DRIFT)
            for key in compute_run_keys(
                marked, begin + run, repeat.widest_step + 2 * _MAX_DRIFT
            )
        ],
    }


def _extract_shingle_segments(
    shingles: np.ndarray, is_start: np.ndarray, shortest: int
) -> list[tuple[int, np.ndarray]]:
    """The shingles of the marked passages and as far as those may drift, in runs with their first place."""
    if not is_start.any():
        return []
    return [
        (begin, shingles[begin:end])
        for begin, end in dilate_runs(is_start, _MAX_DRIFT, shortest - 1 + _MAX_DRIFT)
    ]


def _merge_passages(passages: list[dict]) -> list[dict]:
    merged: list[dict] = []
    for passage in sorted(
        passages, key=lambda found: (found["first_word"], found["source_id"])
    ):
        offset = passage["first_word"] - merged[-1]["first_word"] if merged else None
        if merged and offset <= merged[-1]["n_words"]:
            merged[-1]["n_words"] = max(
                merged[-1]["n_words"], offset + passage["n_words"]
            )
        else:
            merged.append(passage)
    return merged


def _remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """A passage goes with the white space behind it. The rest is null where nothing is cut."""
    results = []
    for rows in arrays.chunk_ranges(texts):
        chunk = decode_texts(texts[rows])
        words = Words.of(chunk)
        for row, (text, found) in enumerate(
            zip(chunk, passages[rows].to_pylist(), strict=True)
        ):
            merged, rest = _merge_passages(found or []), None
            if merged:
                own = slice(words.bounds[row], words.bounds[row + 1])
                starts = np.append(words.begin[own] - words.origins[row], len(text))
                edges = [
                    starts[cut["first_word"] + length]
                    for cut in merged
                    for length in (0, cut["n_words"])
                ]
                rest = "".join(
                    text[begin:end]
                    for begin, end in np.reshape([0, *edges, len(text)], (-1, 2))
                )
            results.append((rest, sum(cut["n_words"] for cut in merged), merged))
    return pa.array(results, _CUT_RESULT_TYPE)
