"""Tests for rule-based and bootstrapped PII detection. All addresses and numbers are synthetic."""

import random
import re

from clicksieve.llm.personal_data import BootstrapSettings, find_personal_data
from clicksieve.llm.spans import format_spans, mask_spans
from tests.llm.corpora import (
    collect_by_doc_id,
    collect_checked_rows,
    make_documents_df,
    documents,
    sort_rows,
    uses_python_workers,
    add_conflicting_columns,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit << position % 2, 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text: str) -> str:
    return ",".join(
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def masked(spark, texts: list[str], **settings) -> list[str]:
    result_df = find_personal_data(
        documents(spark, texts), BootstrapSettings(**settings)
    )
    return collect_by_doc_id(
        result_df.withColumn("masked", mask_spans("text", "spans")), "masked"
    )


def test_rules_match_reference_regexes(spark):
    fragments = [
        *"😀é _.-@+\n",
        "ab",
        "7",
        "a@b.example",
        "192.0.2.1",
        "1.2.3.256",
        "0000000000001.2.3.4",
        " or ",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (202) 555-0100",
        "+49 30 1",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=count))
        for count in [*range(60), *range(60), 6000]
    ]
    result_df = find_personal_data(documents(spark, texts))
    assert collect_by_doc_id(
        result_df.withColumn("listed", format_spans("rule_spans")), "listed"
    ) == list(map(plain_spans, texts))
    assert not uses_python_workers(result_df)


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 100_000,
        "a-" * 100_000,
        "a@b" + ".c" * 50_000,
    ]
    texts.append("a@b.example " * 20_000)
    assert masked(spark, texts) == [*texts[:4], "<email>", "<email> " * 20_000]


def test_bootstrapping_learns_new_patterns_from_discovered_values(spark):
    seed_texts = [
        f"please call +1 202 555 01{number:02} tonight" for number in range(30)
    ]
    local_numbers = [f"555-02{number:02}" for number in range(12)]
    first_hop = [f"please call {number}" for number in local_numbers]
    second_hop = [f"my fax: {number}" for number in local_numbers]
    eval_texts = [
        "please call 555-0300 now",
        "my fax: 555-0400",
        "order 555-0500 shipped",
        "please call me",
    ]
    eval_texts.append("see 555-0200")
    texts = [*eval_texts, *seed_texts, *first_hop, *second_hop]
    assert masked(spark, texts)[:5] == [
        "please call <phone> now",
        "my fax: <phone>",
        *eval_texts[2:4],
        "see <phone>",
    ]
    assert masked(spark, texts, rounds=1)[:2] == [
        "please call <phone> now",
        eval_texts[1],
    ]


def test_bootstrapping_rejects_ambiguous_or_duplicate_evidence(spark):
    ambiguous_texts = [
        f"see {value}"
        for i in range(10)
        for value in (f"u{i}@mail.example", f"192.0.2.{i}")
    ]
    duplicate_texts = ["build 198.51.100.1"] * 20
    email_texts = [f"write to u{i}@mail.example" for i in range(6)]
    eval_texts = [
        "see ab12345",
        "build 20240131",
        "write to kim (at) mail (dot) example",
    ]
    assert masked(
        spark, [*eval_texts, *ambiguous_texts, *duplicate_texts, *email_texts]
    )[:3] == [*eval_texts[:2], "write to <email>"]


def test_edge_case_rows(spark):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, "192.0.2.1", "ip:0:9"),
        *[(3, "😀 a@b.example", "email:2:13")] * 2,
    ]
    result_df = find_personal_data(
        add_conflicting_columns(
            make_documents_df(spark, [case[:2] for case in cases]), "spans"
        )
    )
    assert collect_checked_rows(
        result_df.withColumn("spans", format_spans("spans")), "doc_id", "text", "spans"
    ) == sort_rows(cases)
    assert find_personal_data(documents(spark, [])).isEmpty()
