"""Tests for rule-based secret detection and the randomness model. All keys and passwords are synthetic."""

import random
import re
import string

import pytest

from clicksieve.llm.frames import read_corpus_table
from clicksieve.llm.secret_scan import find_secrets, fit_randomness_model, label_tokens
from clicksieve.llm.spans import format_spans, mask_spans
from tests.builders import make_df
from tests.llm.corpora import (
    collect_by_doc_id,
    collect_checked_rows,
    make_documents_df,
    documents,
    sort_rows,
    uses_python_workers,
    add_conflicting_columns,
)

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def plain_spans(text: str) -> str:
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return ",".join(span for *_, span in sorted(spans))


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_randomness_model(
        label_tokens(read_corpus_table(spark, small_dir, "documents"))
    )


def test_rules_match_reference_regexes(spark, model):
    fragments = [
        *"😀 \n=:\"'",
        "PassWord",
        "token=",
        "api_key: ",
        "ſecret=",
        "abc",
        "AKIA",
        "X" * 8,
        "0123456789ab",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=count)) for count in [*range(150), 20_000]
    ]
    result_df = find_secrets(documents(spark, texts), model)
    assert collect_by_doc_id(
        result_df.withColumn("listed", format_spans("rule_spans")), "listed"
    ) == list(map(plain_spans, texts))
    assert not uses_python_workers(result_df)


def test_distinguishes_unseen_random_tokens_from_unseen_identifiers(spark, model):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        string.digits + "abcdef",
    ]
    random_tokens = [
        "".join(rng.choices(alphabet, k=22)) for alphabet in alphabets * 100
    ]
    words = "user account settings request handler buffer config window message render factory index query".split()
    styles = [
        "_".join,
        "-".join,
        "/".join,
        lambda parts: "".join(map(str.title, parts)),
    ]
    styles.append(lambda parts: "_".join(parts).upper())
    identifiers = [
        style(rng.sample(words, 3)) + rng.choice(["", "2", "_2024"])
        for style in styles * 60
    ]
    spans = collect_by_doc_id(
        find_secrets(
            documents(spark, [*random_tokens, *identifiers, "4111111111111111"]), model
        ),
        "spans",
    )
    assert sum(map(bool, spans[:300])) >= 270
    assert sum(map(bool, spans[300:])) <= 3


def test_model_has_no_false_positives_on_prose(spark, medium_dir, model):
    result_df = find_secrets(read_corpus_table(spark, medium_dir, "documents"), model)
    assert result_df.filter("spans != rule_spans").count() == 0


def test_edge_case_rows(spark, model):
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "é q8Zk3Vx9Lw2Jp7Rt5Ym1 é", "é <random> é"),
    ]
    cases += [(4, "z" * 200_000, "z" * 200_000)]
    cases += [(3, f'token = "{"3f" * 20}" ok', '<assign>" ok')] * 2
    result_df = find_secrets(
        add_conflicting_columns(
            make_documents_df(spark, [case[:2] for case in cases]), "spans"
        ),
        model,
    )
    result_df = result_df.withColumn("masked", mask_spans("text", "spans"))
    assert collect_checked_rows(result_df, "doc_id", "text", "masked") == sort_rows(
        cases
    )
    assert find_secrets(documents(spark, []), model).isEmpty()


def test_log_ratios_are_zero_when_training_data_lacks_a_class(spark):
    rows = [("q8Zk3", True), (None, False), ("é", False), ("a", None)]
    samples_df = make_df(spark, "token string, is_random boolean", rows)
    assert not any(fit_randomness_model(samples_df).log_ratios)
    assert not any(fit_randomness_model(label_tokens(documents(spark, []))).log_ratios)
