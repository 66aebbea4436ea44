"""Format conversations as training windows within a token budget, using only built-in Spark functions.

Prefix sums of token counts map each conversation onto a grid, and turns are assigned to windows by the
cell they end in. Windows are independent of each other, so a conversation of any length is split
in parallel. A window starts with the conversation's system turn and as many complete earlier turns as
fit within the history limit and the budget. Those turns are context only: the loss mask covers every
assistant message exactly once.

A regular conversation is shuffled once, then summed and formatted within its partition. A long one is
summed by range and formatted in blocks of cells, so no task holds all of it. Both paths give the same windows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from quaymart.llm.steps import split_by_bloom_filter
from quaymart.operators.ordering import with_running_totals
from quaymart.operators.sizing import materialize, ensure_size_stats

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Two markers and two line breaks.
MARKUP_TOKENS = 4
LONG_FROM_BYTES = 256 * 2**10
CELLS_PER_BLOCK = 16

_PREFIX_SUM_COLUMNS = ("turns", "tokens", "chars")

# Every special token starts with "<|", so none remains in escaped text.
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))


def estimate_tokens(text: Column) -> Column:
    """Count one token per run of up to four Latin letters or three digits, and per other non-whitespace character."""
    return regexp_count(text, lit(r"[A-Za-z]{1,4}|[0-9]{1,3}|\S"))


def build_chat_windows(
    conversations: DataFrame,
    budget: int = 1_024,
    history: int = 256,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Split conversations into training windows and return one row per window.

    The columns are `conv_id`, `first_turn`, `context_turns`, `text`, `loss_spans`, `n_tokens` and `over_budget`.
    `first_turn` is the zero-based position of the window's first new turn, which follows `context_turns`
    repeated turns. A loss span is the zero-based `start` and `length` of an assistant message, in code points.
    Turns are never split, so a window is `over_budget` if one turn plus the system turn exceeds the budget.

    Turns are ordered by `turn` with nulls last, then by role and a hash of the text. Duplicate rows are
    separate turns. A null text or role is treated as empty, and null is a valid `conv_id`. Empty
    input produces no windows, and other columns are ignored.
    """
    if not 0 <= history < budget:
        raise ValueError("The history must be smaller than the budget")

    def to_windows(totals_df: DataFrame) -> DataFrame:
        return _assemble_windows(
            _compute_window_spans(
                _group_into_blocks(totals_df, budget, history), history
            ),
            budget,
        )

    rows = conversations.select("conv_id", "turn", "role", "text")
    key = xxhash64("conv_id")
    total_bytes = F.sum(
        octet_length(concat_ws("", lit(TURN_START + TURN_END), "role", "text"))
    )
    sizes = rows.groupBy("conv_id").agg(total_bytes.alias("bytes"))
    long_keys = materialize(
        sizes.filter(col("bytes") >= LONG_FROM_BYTES).select(key.alias("key"))
    )
    if long_keys.isEmpty():
        return to_windows(_prefix_sums_by_conversation(rows, count_tokens))
    maybe_long_df, regular_df = split_by_bloom_filter(rows, key, long_keys)
    return to_windows(_prefix_sums_by_conversation(regular_df, count_tokens)).union(
        to_windows(_prefix_sums_by_range(maybe_long_df, count_tokens))
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text and add its non-context `turns` (role, text) and `loss_text`, both unescaped."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)[part]
            for part in (0, 1)
        )
        return struct(
            _unescape(role, _ROLE_ESCAPES).alias("role"),
            _unescape(text, _TEXT_ESCAPES).alias("text"),
        )

    def extract_span_text(span: Column) -> Column:
        return _unescape(
            substr("text", span["start"] + 1, span["length"]), _TEXT_ESCAPES
        )

    segments = split("text", rf"\Q{TURN_END}\E")
    context_turns = col("context_turns")
    new_turns = F.slice(segments, context_turns + 1, size(segments) - context_turns - 1)
    loss_text = array_join(transform("loss_spans", extract_span_text), "")
    return windows.withColumns(
        {"turns": transform(new_turns, parse_turn), "loss_text": loss_text}
    )


def _escape(value: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return reduce(
        lambda text, pair: replace(text, *map(lit, pair)),
        escapes,
        coalesce(value, lit("")),
    )


def _unescape(value: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return _escape(
        value, tuple((escaped, plain) for plain, escaped in reversed(escapes))
    )


def _format_turns(
    rows: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Return each turn's `formatted` text, sort key `place`, `target_chars` (assistant only) and counts to sum."""
    role = _escape(col("role"), _ROLE_ESCAPES)
    text = _escape(col("text"), _TEXT_ESCAPES)
    formatted = concat(lit(TURN_START), "role", lit("\n"), "text", lit(TURN_END))
    return rows.withColumns({"role": role, "text": text}).select(
        "conv_id",
        "role",
        struct(
            isnull("turn").alias("is_last"),
            "turn",
            "role",
            xxhash64("text").alias("digest"),
        ).alias("place"),
        formatted.alias("formatted"),
        when(col("role") == "assistant", length("text")).alias("target_chars"),
        lit(1).alias("turns"),
        (count_tokens(col("role")) + count_tokens(col("text")) + MARKUP_TOKENS)
        .cast("long")
        .alias("tokens"),
        length(formatted).alias("chars"),
    )


def _system_turn() -> Column:
    """Return the turn as a struct if it is a system turn that starts a multi-turn conversation, otherwise null."""
    is_system_prompt = expr("running_turns = 1 AND total_turns > 1 AND role = 'system'")
    return when(is_system_prompt, struct("formatted", "tokens", "chars"))


def _prefix_sums_by_conversation(
    rows: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Add prefix sums and the conversation's `system` turn to each turn. Later steps need no further shuffle."""
    conv_window = Window.partitionBy("conv_id").orderBy("place")
    running_frame = conv_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = conv_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_sums = {
        f"running_{name}": F.sum(name).over(running_frame)
        for name in _PREFIX_SUM_COLUMNS
    }
    turns = _format_turns(rows.repartition("conv_id"), count_tokens)
    totals_df = turns.withColumns(
        prefix_sums | {"total_turns": F.sum("turns").over(full_frame)}
    )
    return totals_df.withColumn("system", F.first(_system_turn()).over(running_frame))


def _prefix_sums_by_range(
    rows: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Like `_prefix_sums_by_conversation`, for any length. Row IDs let even duplicates spread across partitions."""
    turns = materialize(
        _format_turns(rows, count_tokens).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    totals_df = with_running_totals(
        turns, ["conv_id"], ["place", "row"], _PREFIX_SUM_COLUMNS
    )
    system_df = totals_df.select(
        col("conv_id").alias("owner"), _system_turn().alias("system")
    ).dropna(subset="system")
    return totals_df.join(
        ensure_size_stats(system_df), col("conv_id").eqNullSafe(col("owner")), "left"
    )


def _cell_index(end: str) -> str:
    """Return SQL for the grid cell of a turn ending at `end`. The first cell has no history, so uses all of `room`."""
    return f"(greatest({end} - 1 - (room - stride), 0) div stride)"


def _block_index(end: str) -> Column:
    return expr(f"{_cell_index(end)} div {CELLS_PER_BLOCK}")


def _group_into_blocks(totals_df: DataFrame, budget: int, history: int) -> DataFrame:
    """Return one row per block of cells with its sorted `turns`, including earlier turns it may use as context."""
    system_tokens = coalesce("system.tokens", lit(0))
    body_budget = greatest(budget - system_tokens, lit(1))
    body_df = (
        totals_df.filter("running_turns > 1 OR system IS NULL")
        .withColumns(
            {
                "room": body_budget,
                "stride": greatest(body_budget - history, ceil(body_budget / 2)),
            }
        )
        .withColumn("end", col("running_tokens") - system_tokens)
        .withColumns(
            {"start": col("end") - col("tokens"), "position": col("running_turns") - 1}
        )
    )
    # A turn that starts too far before its cell would push the other turns over budget, so it gets its own window.
    span = expr(
        f"2 * {_cell_index('end')} + int(start >= {_cell_index('end')} * stride)"
    )
    assigned_span = when(col("block") == _block_index("end"), span).alias("span")
    turn = struct(
        "position",
        assigned_span,
        "start",
        "end",
        "formatted",
        "chars",
        "running_chars",
        "target_chars",
    )
    starts_block = (col("start") == 0) | (_block_index("start") < _block_index("end"))
    return (
        body_df.withColumn(
            "block",
            explode(
                sequence(
                    _block_index("end"), _block_index("greatest(end, start + room)")
                )
            ),
        )
        .select(
            "conv_id",
            "block",
            "room",
            turn.alias("turn"),
            when(starts_block, col("system")).alias("system"),
        )
        .groupBy("conv_id", "block", "room")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            F.first("system", ignorenulls=True).alias("system"),
        )
    )


def _compute_window_spans(blocks: DataFrame, history: int) -> DataFrame:
    """Return one row per window with its `first_turn` and the turns that follow the system turn (`shown`)."""

    def get_span_turns(span: Column) -> Column:
        return F.filter("turns", lambda turn: turn["span"] == span)

    def add_history(turns: Column) -> Column:
        start = turns[0]["start"]
        end = element_at(turns, -1)["end"]
        context_start = least(greatest(start - history, end - col("room")), start)
        shown = F.filter(
            "turns",
            lambda turn: (context_start <= turn["start"]) & (turn["end"] <= end),
        )
        return struct(
            when(start > 0, turns[0]["position"]).otherwise(0).alias("first_turn"),
            shown.alias("shown"),
        )

    spans = array_distinct(array_compact("turns.span"))
    return blocks.select(
        "conv_id",
        "system",
        inline(transform(transform(spans, get_span_turns), add_history)),
    )


def _assemble_windows(spans: DataFrame, budget: int) -> DataFrame:
    first = col("shown")[0]
    last = element_at("shown", -1)
    first_turn = col("first_turn")
    char_offset = (
        first["running_chars"] - first["chars"] - coalesce("system.chars", lit(0))
    )

    def build_loss_span(turn: Column) -> Column:
        start = (
            turn["running_chars"] - char_offset - len(TURN_END) - turn["target_chars"]
        )
        return struct(
            start.cast("int").alias("start"), turn["target_chars"].alias("length")
        )

    targets = F.filter(
        "shown",
        lambda turn: (turn["position"] >= first_turn)
        & turn["target_chars"].isNotNull(),
    )
    context_turns = first_turn - first["position"] + isnotnull("system").cast("int")
    num_tokens = last["end"] - first["start"] + coalesce("system.tokens", lit(0))
    return spans.select(
        "conv_id",
        "first_turn",
        when(first_turn > 0, context_turns)
        .otherwise(0)
        .cast("int")
        .alias("context_turns"),
        concat_ws("", "system.formatted", "shown.formatted").alias("text"),
        transform(targets, build_loss_span).alias("loss_spans"),
        num_tokens.alias("n_tokens"),
        (num_tokens > budget).alias("over_budget"),
    )
