"""Detect secrets by matching known formats and scoring token randomness.

Two character-level Markov chains are fitted on labelled tokens, one on random strings and one on ordinary identifiers.
A long token is flagged if it is much more likely under the first chain than under the second.
"""

import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.columns import complex_literal, bind_once
from clicksieve.llm.frames import bounded_sample, materialize_step, with_struct_fields
from clicksieve.llm.spans import find_spans, filter_uncovered_spans

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_KEY_PATTERN = r"[0-9a-f]{24,}"

# Regex and match validator for each known secret format.
RULES = {
    "assign": (
        ASSIGNMENT_PATTERN,
        lambda value: F.length(F.regexp_extract(value, ASSIGNMENT_PATTERN, 2)) >= 6,
    ),
    "access": (ACCESS_KEY_PATTERN, lambda value: F.lit(True)),
    "hex": (HEX_KEY_PATTERN, lambda value: F.lit(True)),
}
RANDOM_KIND = "random"

# Token characters, grouped by class. A space marks the start of a token.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_START_SYMBOL = " "
_VALID_TRANSITION = rf"\A(?:{_START_SYMBOL}|{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}"
_ASCII_SIZE = 128
# Weight of the character-class prior in each transition probability, so unseen transitions keep a nonzero probability.
_BACKOFF = 0.4


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for each transition between two ASCII characters."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per character of an ASCII token. Positive scores suggest randomness."""

        def sum_log_ratios(log_ratios: Column) -> Column:
            def accumulate(state: Column, character: Column) -> Column:
                total = (
                    state["total"]
                    + log_ratios[state["code"] * _ASCII_SIZE + F.ascii(character)]
                )
                return F.struct(F.ascii(character).alias("code"), total.alias("total"))

            initial_state = F.struct(
                F.lit(ord(_START_SYMBOL)).alias("code"), F.lit(0.0).alias("total")
            )
            return F.aggregate(F.split(token, ""), initial_state, accumulate)["total"]

        return F.try_divide(
            bind_once(
                complex_literal(self.log_ratios, "array<double>"), sum_log_ratios
            ),
            F.length(token),
        )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``docs`` with ``rule_spans`` (rule matches) and ``spans`` (rule matches plus "random" tokens).

    Both arrays are ordered by start, then kind. A token of at least ``min_length`` characters is flagged as random if
    it scores at least ``min_score`` and no rule span covers it. An assignment's span includes its keyword. Use
    ``spans.mask_spans`` to redact the text.

    Rows are processed independently, without a shuffle, so null ids and duplicate rows need no special handling. Null
    and empty texts have no spans, and long texts are not truncated. Empty input returns an empty result.
    """
    text = F.col("text")
    kinds = F.lit([*RULES, RANDOM_KIND])

    def sort_spans(spans: Column) -> Column:
        def with_sort_key(span: Column) -> Column:
            return F.struct(
                span["start"], F.array_position(kinds, span["kind"]), span.alias("span")
            )

        return F.sort_array(F.transform(spans, with_sort_key))["span"]

    def build_result(rule_spans: Column) -> Column:
        token_pattern = f"{_TOKEN_CHARACTER}{{{min_length},}}={{0,2}}"
        random_spans = filter_uncovered_spans(
            find_spans(
                text,
                RANDOM_KIND,
                token_pattern,
                lambda value: model.score(value) >= min_score,
            ),
            rule_spans,
        )
        return F.struct(
            sort_spans(rule_spans).alias("rule_spans"),
            sort_spans(F.concat(rule_spans, random_spans)).alias("spans"),
        )

    return with_struct_fields(
        docs,
        bind_once(
            F.concat(*(find_spans(text, kind, *rule) for kind, rule in RULES.items())),
            build_result,
        ),
    )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on all (``token``, ``is_random``) rows, collecting only transition counts to the driver.

    Rows containing nulls and transitions involving non-token characters are ignored. If either class has no samples,
    the model scores every token 0.
    """
    characters = F.split("token", "")
    transitions = F.zip_with(
        F.array_prepend(characters, _START_SYMBOL),
        characters,
        lambda src, dst: F.concat(src, dst),
    )
    transition_counts = (
        samples.select(
            F.col("is_random").cast("boolean"), F.explode(transitions).alias("step")
        )
        .groupBy("is_random", "step")
        .count()
        .filter(F.col("is_random").isNotNull() & F.col("step").rlike(_VALID_TRANSITION))
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in transition_counts.collect():
        counts[is_random][transition] = count

    log_ratios = [0.0] * _ASCII_SIZE**2
    if all(counts.values()):
        ordinary_probs = _transition_probabilities(counts[False])
        for transition, probability in _transition_probabilities(counts[True]).items():
            log_ratios[ord(transition[0]) * _ASCII_SIZE + ord(transition[1])] = round(
                math.log(probability / ordinary_probs[transition]), 4
            )
    return RandomnessModel(tuple(log_ratios))


def _transition_probabilities(counts: Mapping[str, int]) -> dict[str, float]:
    """Estimate P(next character | previous character), smoothed with a character-class backoff."""
    probabilities = {}
    for src_class in (_START_SYMBOL, *_CHARACTER_CLASSES):
        class_counts = [
            1 + sum(counts[src + dst] for src in src_class for dst in dst_class)
            for dst_class in _CHARACTER_CLASSES
        ]
        priors = {
            dst: count / sum(class_counts) / len(dst_class)
            for dst_class, count in zip(_CHARACTER_CLASSES, class_counts)
            for dst in dst_class
        }
        for src in src_class:
            total = sum(counts[src + dst] for dst in priors)
            for dst, prior in priors.items():
                smoothed = (counts[src + dst] + prior * len(priors)) / (
                    total + len(priors)
                )
                probabilities[src + dst] = (1 - _BACKOFF) * smoothed + _BACKOFF * prior
    return probabilities


def label_tokens(
    docs: DataFrame, max_documents: int = 2000, seed: int = 42
) -> DataFrame:
    """Generate (``token``, ``is_random``) training samples from up to ``max_documents`` texts of an unlabelled corpus.

    Ordinary samples are word pairs from the texts, joined in common identifier styles such as snake_case. Random
    samples are keys matched by the rules, plus digests of the texts in common key encodings.
    """
    texts = materialize_step(bounded_sample(docs, ["text"], max_documents, seed))

    digest = F.sha2("text", 256)
    base64 = F.base64(F.unhex(digest))
    base62 = F.regexp_replace(base64, r"\W", "")
    digests = F.array(
        digest,
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(base62),
        F.lower(base62),
    )
    keys = F.concat(
        digests,
        F.regexp_extract_all(
            "text", F.lit(f"{ACCESS_KEY_PATTERN}|{HEX_KEY_PATTERN}"), 0
        ),
    )
    random_tokens = texts.select(
        F.explode(keys).alias("token"), F.lit(True).alias("is_random")
    )

    pair = F.col("pair")
    pair_hash = F.xxhash64(F.lit(seed), pair)
    suffix = F.pmod(F.shiftright(pair_hash, 8), F.lit(10_000)).cast("string")
    snake, kebab, path = (
        F.translate(F.lower(pair), " ", separator) for separator in "_-/"
    )
    camel = F.replace(F.initcap(pair), F.lit(" "))
    styles = [
        snake,
        path,
        camel,
        F.upper(snake),
        F.concat_ws("-", kebab, suffix),
        F.replace(pair, F.lit(" ")),
    ]
    identifier = F.elt(F.pmod(pair_hash, F.lit(len(styles))).cast("int") + 1, *styles)
    pairs = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)[A-Za-z][a-z]++ [A-Za-z][a-z]++\b"), 0
    )
    ordinary_tokens = texts.select(F.explode(pairs).alias("pair")).select(
        identifier.alias("token")
    )
    return random_tokens.unionByName(
        ordinary_tokens.withColumn("is_random", F.lit(False))
    )
