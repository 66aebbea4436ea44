"""URL classification using explicit rules and path templates learned from labelled pages.

Each host's paths form a tree. A top-down pass replaces variable segments with wildcards: numbers,
hexadecimal IDs and low-frequency segments. A bottom-up pass merges sibling branches whose labels
don't differ significantly. A template is blocked if the bad rate of its labelled paths, smoothed
towards the host's rate, reaches a threshold.

Each step aggregates and joins back, so even a very large host is distributed across all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    startswith,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
)

from quaymart.llm.steps import checkpoint_store
from quaymart.operators.joins import aggregate_per_key
from quaymart.operators.sizing import Materializer, materialize

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = (
    r"(?i)(?<![a-z0-9-])(?=[a-f-]*+\d)(?=[\d-]*+[a-f])[a-f\d-]{12,}+(?![a-z])"
)


@dataclass(frozen=True)
class PathTreeConfig:
    """Settings for inferring and classifying path templates.

    A segment stays literal if at least `min_paths` distinct paths share it. Paths are split into at most
    `levels` segments, with the remainder in the last one. A branch is merged with its siblings if its bad
    rate is within `z_score` standard errors of their pooled rate. `smoothing` is the pseudocount used to
    shrink a template's rate towards its host's, and a host's towards `prior`. A template is blocked if
    its smoothed bad rate is at least `block_purity`.
    """

    min_paths: int = 5
    levels: int = 6
    z_score: float = 1.96
    smoothing: float = 4.0
    prior: float = 0.1
    block_purity: float = 0.8


def is_thin_content(html: Column, min_words: int = 40) -> Column:
    """Flag pages with too few visible words, as a heuristic label for unlabelled pages. Null if `html` is null."""
    visible_text = regexp_replace(
        html, r"(?is)<(script|style)\b.*?(?:</\1>|$)|<[^<>]*>", " "
    )
    return regexp_count(visible_text, lit(r"(?<!\S)\p{L}++[.,]?(?!\S)")) < min_words


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: DataFrame,
    config: PathTreeConfig = PathTreeConfig(),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity` for each input row.

    `is_bad` labels the rows of `pages` and is null for unlabelled ones. Each distinct host and path
    counts once, using its mean label. `rules` must follow `RULES_SCHEMA`. A rule matches its host and
    all subdomains by path prefix. The longest match takes precedence, and ties go to the block rule.

    A URL that is null or lacks "://" has an empty host and path. Duplicate rows and null IDs are
    classified normally, empty input returns no rows, and no other columns are read.
    """
    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), ascii_uppercase, ascii_lowercase
    ).alias("host")
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path")
    with checkpoint_store(pages.sparkSession) as checkpoint:
        parsed_urls = checkpoint(
            pages.select("page_id", host, path, is_bad.cast("int").alias("bad"))
        )
        paths = parsed_urls.groupBy("host", "path").agg(avg("bad").alias("bad"))
        paths = checkpoint(
            paths.withColumn("shape", _normalise_path_segments(col("path"), config))
        )
        template_verdict = when(col("purity") >= config.block_purity, BLOCK).otherwise(
            ALLOW
        )
        classified_paths = checkpoint(
            paths.join(
                checkpoint(_infer_path_templates(paths, config, checkpoint)),
                ["host", "shape"],
            )
            .join(_match_rules(paths, rules), ["host", "path"], "left")
            .select(
                "host",
                "path",
                "rule",
                coalesce("verdict", template_verdict).alias("verdict"),
                "template",
                "purity",
            )
        )
        return materialize(
            parsed_urls.join(classified_paths, ["host", "path"]).select(
                "page_id", *classified_paths.columns
            )
        )


def _match_rules(paths: DataFrame, rules: DataFrame) -> DataFrame:
    rules = rules.dropna(subset=["host", "verdict"]).selectExpr(
        "host AS domain", "nvl(path, '') AS prefix", "verdict"
    )
    max_domain_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -n) for n in range(1, max_domain_labels + 1))
        )
    )
    matches = (
        paths.withColumn("domain", explode(domains))
        .join(rules, "domain")
        .filter(startswith("path", "prefix"))
    )
    rule = concat("domain", "prefix")
    best_match = F.max(
        struct(length(rule), col("verdict") == BLOCK, rule.alias("rule"), "verdict")
    )
    return matches.groupBy("host", "path").agg(
        best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict")
    )


def _normalise_path_segments(path: Column, config: PathTreeConfig) -> Column:
    normalised_path = regexp_replace(
        regexp_replace(path, _HEX_ID_PATTERN, "{id}"), r"\d+", "{n}"
    )
    return split(substr(normalised_path, lit(2)), "/", config.levels)


def _with_group_sums(
    df: DataFrame, group_key: Column, prefix: str, *columns: str
) -> DataFrame:
    """Add `<prefix>_<column>` with each column's sum per host and `group_key`."""
    keyed = df.withColumn("key", struct("host", group_key.alias("group")))
    sums = aggregate_per_key(
        keyed, "key", **{f"{prefix}_{column}": F.sum(column) for column in columns}
    )
    return keyed.join(sums, "key").drop("key")


def _wildcard_at(level: int) -> Column:
    return transform(
        "segments", lambda segment, i: when(i == level, "*").otherwise(segment)
    )


def _generalise_segment(df: DataFrame, level: int, condition: Column) -> DataFrame:
    return df.withColumn(
        "segments", when(condition, _wildcard_at(level)).otherwise(col("segments"))
    )


def _infer_path_templates(
    paths: DataFrame, config: PathTreeConfig, checkpoint: Materializer
) -> DataFrame:
    """Return the `template` and its `purity` (smoothed bad rate) for each `host` and `shape`."""
    shapes = paths.groupBy("host", "shape").agg(
        count("*").alias("paths"),
        count("bad").alias("labelled"),
        coalesce(F.sum("bad"), lit(0)).alias("bad"),
    )
    shapes = checkpoint(shapes.withColumn("segments", col("shape")))
    levels = range(shapes.agg(F.max(size("shape"))).first()[0] or 0)
    for level in levels:
        nodes = _with_group_sums(
            shapes, F.slice("segments", 1, level + 1), "node", "paths"
        )
        shapes = checkpoint(
            _generalise_segment(
                nodes, level, col("node_paths") < config.min_paths
            ).select(shapes.columns)
        )

    count_columns = ("labelled", "bad")
    leaves = shapes.groupBy("host", "segments").agg(
        *(F.sum(column).alias(column) for column in count_columns)
    )
    leaves = checkpoint(leaves.withColumn("leaf", col("segments")))
    pooled_rate = try_divide("pooled_bad", "pooled_labelled")
    variance = col("branch_labelled") * pooled_rate * (1 - pooled_rate)
    residual = col("branch_bad") - col("branch_labelled") * pooled_rate
    is_similar = (col("branch_labelled") > 0) & (
        residual**2 <= config.z_score**2 * variance
    )
    for level in reversed(levels):
        branches = _with_group_sums(leaves, col("segments"), "branch", *count_columns)
        siblings = _with_group_sums(
            branches, _wildcard_at(level), "pooled", *count_columns
        )
        has_sibling = col("pooled_labelled") > col("branch_labelled")
        leaves = checkpoint(
            _generalise_segment(siblings, level, has_sibling & is_similar).select(
                leaves.columns
            )
        )

    def smooth_rate(prefix: str, prior: Column | float) -> Column:
        return (col(f"{prefix}_bad") + config.smoothing * prior) / (
            col(f"{prefix}_labelled") + config.smoothing
        )

    templates = _with_group_sums(
        _with_group_sums(leaves, col("segments"), "own", *count_columns),
        lit(0),
        "host",
        *count_columns,
    ).select(
        "host",
        "leaf",
        concat(lit("/"), array_join("segments", "/")).alias("template"),
        smooth_rate("own", smooth_rate("host", config.prior)).alias("purity"),
    )
    return (
        shapes.selectExpr("host", "shape", "segments AS leaf")
        .join(templates, ["host", "leaf"])
        .drop("leaf")
    )
