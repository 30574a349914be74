"""Detect personal data (PII) with strict regex rules, then bootstrap from their matches to find more.

As in Snowball (Agichtein and Gravano, 2000), rule matches are *seeds* and their context words are *patterns*. A pattern
is trusted if the values it matches are mostly of one kind. That kind is propagated to the unlabelled identifiers it
matches, such as a phone number without a country code. Those values then help score patterns in the next round.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.columns import complex_literal, bind_once, fill_null
from clicksieve.llm.frames import join_results, select_keyed_texts, materialize_step
from clicksieve.llm.spans import as_span, find_matches, filter_uncovered_spans
from clicksieve.operators.joins import join_lookup

_CONTEXT_CHARACTERS = 60
_CONTEXT_WORD = r"\p{L}+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: fill_null(octet.try_cast("int") <= 255, False),
    )


def _is_card_number(value: Column) -> Column:
    doubled = complex_literal(
        [sum(divmod(2 * digit, 10)) for digit in range(10)], "array<int>"
    )

    def passes_luhn(digits: Column) -> Column:
        reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
        terms = F.transform(
            reversed_digits,
            lambda digit, i: F.when(i % 2 == 0, digit).otherwise(doubled[digit]),
        )
        return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0

    return bind_once(
        _digits(value),
        lambda digits: F.length(digits).between(13, 19) & passes_luhn(digits),
    )


# Regex and match validator for each kind. The lookbehinds and possessive quantifiers do not change what matches. They
# keep matching linear-time and avoid stack overflows on long runs of letters or digits.
RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(9, 15),
    ),
}

# Candidate identifiers of any kind: an obfuscated email address, a number of six or more digits with optional
# separators, or a token of six or more characters containing a digit or an @.
IDENTIFIER_PATTERN = r"""(?x) (?<![\p{L}0-9._%+-]) (?:
    [\w.%+-]++ \x20?[(\[](?i:at)[)\]]\x20? [\w-]++ (?: (?:\.|\x20?[(\[](?i:dot)[)\]]\x20?) [\w-]++ )++
  | \+? \(? [0-9] (?: [\x20()./-]{0,2} [0-9] ){5,}+ (?![@_-]?[\p{L}0-9])
  | (?=[\p{L}._%+-]*+[0-9@]) (?=[\p{L}0-9@._:%+-]{5}[@._:%+-]*+[\p{L}0-9]) [\p{L}0-9]++ (?: [@._:%+-]++ [\p{L}0-9]++ )*+
)"""


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings that control when a pattern is trusted for a kind.

    A pattern's confidence is the summed confidence of its distinct values of that kind, divided by its distinct value
    count plus one. An unlabelled value adds only ``unknown_weight`` to that count, since it may be a true positive.
    """

    rounds: int = 3
    min_confidence: float = 0.7
    min_support: int = 4
    unknown_weight: float = 0.25


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return ``docs`` with ``rule_spans`` (rule matches) and ``spans`` (rule matches plus discovered values).

    Both arrays are ordered by kind, as listed in ``RULES``, then by start. Patterns are learned from all documents, and
    a discovered value is tagged wherever it occurs. Use ``spans.mask_spans`` to redact the text.

    Null and empty texts have no spans, and long texts are not truncated. Ids may be null or duplicated. Patterns count
    distinct values, so duplicate rows and texts do not affect scoring and get the same spans. Ties between kinds go to
    the alphabetically last one. Empty input returns an empty result.
    """
    mentions = materialize_step(_extract_mentions(docs))
    occurrences = mentions.select(F.inline(F.concat("seeds", "unknown")))
    graph = materialize_step(
        occurrences.select(
            "value", "kind", F.explode("patterns").alias("pattern")
        ).distinct()
    )
    discovered = discover_values(graph, settings).select("value", "kind")

    candidates = mentions.select("doc", F.explode("unknown").alias("match")).withColumn(
        "value", F.col("match.value")
    )
    discovered_spans = (
        join_lookup(candidates, discovered, ["value"], "inner")
        .groupBy("doc")
        .agg(F.collect_list(as_span(F.col("kind"), F.col("match"))).alias("added"))
    )
    rule_spans = F.transform("seeds", lambda seed: as_span(seed["kind"], seed))
    sorted_spans = bind_once(
        F.sort_array(F.concat(rule_spans, F.coalesce("added", F.array()))),
        lambda spans: F.concat(
            *(F.filter(spans, lambda span: span["kind"] == kind) for kind in RULES)
        ),
    )
    results = mentions.join(discovered_spans, "doc", "left")
    annotated = join_results(
        docs,
        results.select(
            "doc", rule_spans.alias("rule_spans"), sorted_spans.alias("spans")
        ),
    )
    return annotated.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("rule_spans", "spans")}
    )


def discover_values(
    graph: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return ``value``, ``kind`` and ``confidence`` for non-seed values that match a trusted pattern.

    ``graph`` has one row per ``pattern`` and ``value``. Its ``kind`` is null unless a rule matched the value.
    """
    seeds = (
        graph.filter(F.col("kind").isNotNull())
        .groupBy("value")
        .agg(F.max("kind").alias("kind"))
    )
    edges = graph.select("value", "pattern").distinct()
    edges = materialize_step(
        join_lookup(edges, seeds, ["value"]).withColumn(
            "confidence", F.when(F.col("kind").isNotNull(), 1.0)
        )
    )
    seed_edges = edges.filter(F.col("kind").isNotNull())
    unlabelled_edges = edges.filter(F.col("kind").isNull()).select("value", "pattern")

    scored_edges, count = edges, 0
    discovered = seed_edges.drop("pattern").limit(0)
    for _ in range(settings.rounds):
        candidates = join_lookup(
            unlabelled_edges,
            _find_trusted_patterns(scored_edges, settings),
            ["pattern"],
            "inner",
        )
        best_candidates = candidates.groupBy("value").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        discovered = materialize_step(
            best_candidates.select("value", "best.kind", "best.confidence")
        )
        count, previous_count = discovered.count(), count
        if count == previous_count:
            break
        scored_edges = seed_edges.unionByName(
            join_lookup(unlabelled_edges, discovered, ["value"])
        )
    return discovered


def _find_trusted_patterns(edges: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Return ``pattern``, ``kind`` and ``confidence`` for patterns that meet the support and confidence thresholds.

    Evidence is summed as decimals to keep the result deterministic.
    """
    kind_stats = edges.groupBy("pattern", "kind").agg(
        F.sum(F.col("confidence").cast("decimal(7,6)")).alias("evidence"),
        F.count("*").alias("support"),
    )
    labelled_support = F.sum(F.when(F.col("kind").isNotNull(), F.col("support")))
    denominator = (
        labelled_support
        + (F.sum("support") - labelled_support) * settings.unknown_weight
        + 1
    )
    return (
        kind_stats.groupBy("pattern")
        .agg(
            F.max(F.struct("evidence", "kind", "support")).alias("best"),
            denominator.alias("against"),
        )
        .filter(F.col("best.support") >= settings.min_support)
        .select(
            "pattern",
            "best.kind",
            (F.col("best.evidence") / F.col("against"))
            .cast("double")
            .alias("confidence"),
        )
        .filter(F.col("confidence") >= settings.min_confidence)
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract rule matches (``seeds``) and identifiers they do not cover (``unknown``) for each ``doc`` that has any."""
    text = fill_null("text", "")

    def extract_seeds(kind: str) -> Column:
        pattern, is_valid = RULES[kind]
        valid_matches = F.filter(
            find_matches(text, pattern), lambda match: is_valid(match["value"])
        )
        return F.transform(
            valid_matches, lambda match: _build_mention(match, F.lit(kind))
        )

    def add_unknown_mentions(seeds: Column) -> Column:
        uncovered = filter_uncovered_spans(
            find_matches(text, IDENTIFIER_PATTERN), seeds
        )
        unknown = F.transform(
            uncovered, lambda match: _build_mention(match, F.lit(None).cast("string"))
        )
        return F.struct(seeds.alias("seeds"), unknown.alias("unknown"))

    mentions = F.transform(
        F.array(F.concat(*map(extract_seeds, RULES))), add_unknown_mentions
    )
    non_empty_mentions = F.filter(
        mentions, lambda entry: F.size(entry["seeds"]) + F.size(entry["unknown"]) > 0
    )
    return (
        select_keyed_texts(docs)
        .select("doc", F.inline(non_empty_mentions))
        .dropDuplicates(["doc"])
    )


def _build_mention(match: Column, kind: Column) -> Column:
    """Build a mention with its context patterns: one or two words before the match, one on each side, or two after."""
    contexts = F.right(match["before"], F.lit(_CONTEXT_CHARACTERS)), F.left(
        match["after"], F.lit(_CONTEXT_CHARACTERS)
    )
    before, after = (
        F.regexp_extract_all(F.lower(context), F.lit(_CONTEXT_WORD), 0)
        for context in contexts
    )

    def build_patterns(words: Column) -> Column:
        second_last, last = (
            F.try_element_at(words[0], F.lit(position)) for position in (-2, -1)
        )
        first, second = (
            F.try_element_at(words[1], F.lit(position)) for position in (1, 2)
        )
        return F.array_compact(
            F.array(
                F.concat(last, F.lit(" _")),
                F.concat(second_last, F.lit(" "), last, F.lit(" _")),
                F.concat(last, F.lit(" _ "), first),
                F.concat(F.lit("_ "), first, F.lit(" "), second),
            )
        )

    return F.struct(
        kind.alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        F.lower(match["value"]).alias("value"),
        bind_once(F.array(before, after), build_patterns).alias("patterns"),
    )
