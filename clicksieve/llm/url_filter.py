"""URL filtering with explicit allow and block rules, falling back to a per-host tree of path templates.

The tree is built top-down: numbers and ids in a segment become placeholders, and segments with low support under their
parent become the wildcard ``*``. Branches that differ in one segment are then merged bottom-up if their label
distributions are statistically similar. A template is blocked if its smoothed bad-label rate is high.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.columns import complex_literal, bind_once, fill_null
from clicksieve.llm.frames import join_results, materialize_step, with_struct_fields
from clicksieve.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"
WILDCARD, MERGED = "*", "{any}"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LONG_ID = r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,})\b"
_COUNT_COLUMNS = ("labelled", "bad")


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for building and scoring the template tree.

    A segment stays literal if at least ``min_support`` pages under its parent have it. Anything beyond ``max_depth``
    is part of the last segment. Branches merge if both sides have at least ``min_labelled`` labels and their bad-label
    rates are within ``max_deviations`` standard errors. A template's rate is smoothed with ``smoothing`` pseudo-counts
    towards the rate of its host's other templates, which is itself smoothed towards 0.5. The template is blocked if
    the result is at least ``min_purity``.
    """

    min_support: int = 3
    max_depth: int = 8
    min_labelled: int = 2
    max_deviations: float = 1.96
    smoothing: float = 2.0
    min_purity: float = 0.8


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if no ``://``."""
    host = F.regexp_extract(fill_null(url, ""), _HOST_AND_PATH, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return F.regexp_extract(fill_null(url, ""), _HOST_AND_PATH, 2)


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``template``, ``purity``, ``rule`` and ``verdict``.

    ``is_bad`` is a page's label, or null if unlabelled. The longest matching rule applies; ties go to the longer host,
    then to the block rule. If no rule matches, ``rule`` is null and the template determines the verdict.

    A null or empty URL, or one without ``://``, gets an empty host and path and is classified as usual. Long URLs are
    not truncated. A template with no label information is allowed. Duplicate rows are all counted and get the same
    verdict. Empty input produces an empty result.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    host, path = url_host("url"), url_path("url")
    shape = F.struct(
        host.alias("host"), _split_path(path, settings.max_depth).alias("segments")
    )
    templates = fit_templates(
        pages.select(shape.alias("shape"), is_bad.alias("is_bad")), settings
    )

    def resolve_verdict(rule: Column) -> Column:
        template_verdict = F.when(
            F.col("purity") >= settings.min_purity, BLOCK
        ).otherwise(ALLOW)
        rule_name = F.concat(rule["host"], rule["path"])
        return F.struct(
            rule_name.alias("rule"),
            F.coalesce(rule["verdict"], template_verdict).alias("verdict"),
        )

    enriched = join_results(pages, templates, shape).withColumns(
        {"host": host, "path": path}
    )
    return with_struct_fields(
        enriched,
        bind_once(
            _match_longest_rule(rules, F.col("host"), F.col("path")), resolve_verdict
        ),
    )


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rule_array = complex_literal(
        [rule._asdict() for rule in sorted_rules],
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def matches_url(rule: Column) -> Column:
        is_subdomain = host.endswith(F.concat(F.lit("."), rule["host"]))
        return ((host == rule["host"]) | is_subdomain) & path.startswith(rule["path"])

    return F.get(F.filter(rule_array, matches_url), 0)


def _split_path(path: Column, max_depth: int) -> Column:
    masked = F.regexp_replace(F.regexp_replace(path, _LONG_ID, "{id}"), "[0-9]+", "{n}")
    return F.array_remove(F.split(F.btrim(masked, F.lit("/")), "/+", max_depth), "")


def fit_templates(pages: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Learn ``template`` and ``purity`` from ``is_bad`` for each ``shape``, a struct of ``host`` and ``segments``."""
    counts = (
        F.count("*").alias("pages"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    tree = materialize_step(pages.groupBy("shape").agg(*counts).select("*", "shape.*"))
    depths = range(tree.agg(F.max(F.size("segments"))).first()[0] or 0)
    for depth in depths:
        tree = materialize_step(_generalise_rare_segments(tree, depth, settings))
    for depth in reversed(depths):
        tree = materialize_step(_merge_similar_branches(tree, depth, settings))

    templates = _with_leave_one_out_counts(
        _sum_counts(tree, "host", "segments"), ["host"]
    )
    prior_weight = settings.smoothing
    prior = F.try_divide(
        F.col("other_bad") + prior_weight / 2, F.col("other_labelled") + prior_weight
    )
    purity = F.try_divide(
        F.col("bad") + prior_weight * fill_null(prior, 0),
        F.col("labelled") + prior_weight,
    )
    scored = join_lookup(
        tree,
        templates.select("host", "segments", purity.alias("purity")),
        ["host", "segments"],
    )
    return scored.select(
        "shape",
        F.concat(F.lit("/"), F.array_join("segments", "/")).alias("template"),
        "purity",
    )


def _generalise_rare_segments(
    tree: DataFrame, depth: int, settings: TemplateSettings
) -> DataFrame:
    """Replace segments at ``depth`` with the wildcard if their support under the parent is below ``min_support``."""
    nodes = tree.withColumn("node", F.slice("segments", 1, depth + 1))
    support = nodes.groupBy("host", "node").agg(F.sum("pages").alias("support"))
    with_support = join_lookup(
        nodes,
        support.filter(F.col("support") >= settings.min_support),
        ["host", "node"],
    )
    segments = F.when(
        F.col("support").isNull(), _replace_segment(depth, WILDCARD)
    ).otherwise(F.col("segments"))
    return with_support.withColumn("segments", segments).select(*tree.columns)


def _merge_similar_branches(
    tree: DataFrame, depth: int, settings: TemplateSettings
) -> DataFrame:
    """Merge branches that differ only at ``depth``, except those a two-proportion z-test separates from the rest."""
    branches = _sum_counts(tree.filter(F.size("segments") > depth), "host", "segments")
    branches = branches.filter(F.col("labelled") >= max(settings.min_labelled, 1))
    siblings = _with_leave_one_out_counts(
        branches.withColumn("merged", _replace_segment(depth, MERGED)),
        ["host", "merged"],
    )

    labelled, bad, other_labelled, other_bad = map(
        F.col, ("labelled", "bad", "other_labelled", "other_bad")
    )
    pooled_rate = (bad + other_bad) / (labelled + other_labelled)
    std_error = F.sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (1 / labelled + F.try_divide(F.lit(1), other_labelled))
    )
    is_similar = (
        F.abs(bad / labelled - F.try_divide(other_bad, other_labelled))
        <= settings.max_deviations * std_error
    )
    merges = siblings.filter(is_similar).select("host", "segments", "merged")
    merged = join_lookup(tree, merges, ["host", "segments"])
    return merged.withColumn("segments", F.coalesce("merged", "segments")).select(
        *tree.columns
    )


def _replace_segment(depth: int, placeholder: str) -> Column:
    return F.transform(
        "segments",
        lambda segment, index: F.when(index == depth, placeholder).otherwise(segment),
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _with_leave_one_out_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``other_labelled`` and ``other_bad``, the totals per ``keys`` excluding the current row."""
    totals = _sum_counts(df, *keys).withColumnsRenamed(
        {name: f"other_{name}" for name in _COUNT_COLUMNS}
    )
    other_counts = {
        f"other_{name}": F.col(f"other_{name}") - F.col(name) for name in _COUNT_COLUMNS
    }
    return join_lookup(df, totals, keys).withColumns(other_counts)
