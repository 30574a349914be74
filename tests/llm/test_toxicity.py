"""Tests for the string kernel and the toxicity classifier. All insults are fictional."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicksieve.llm.frames import read_corpus_table
from clicksieve.llm.queries import is_held_out, score_toxicity, train_toxicity
from clicksieve.llm.sentence_labels import label_sentences, sample_labelled_texts
from clicksieve.llm.string_kernel import SubsequenceKernel
from clicksieve.llm.toxicity import fit_toxicity_model
from tests.builders import make_df
from tests.comparison import collect_rows
from tests.llm.corpora import (
    TextGenerator,
    collect_by_doc_id,
    collect_checked_rows,
    make_documents_df,
    documents,
    sort_rows,
    add_conflicting_columns,
)

INSULTS = ("grumblewit", "snorfhead", "dweezil")


def compute_subsequence_weights(word: str, kernel: SubsequenceKernel) -> Counter:
    padded_word, weights = f"^{word}$", Counter()
    for indices in combinations(range(len(padded_word)), kernel.length):
        if (gap := indices[-1] - indices[0] + 1 - kernel.length) <= kernel.max_gap:
            weights[tuple(padded_word[index] for index in indices)] += kernel.decay**gap
    norm = math.hypot(*weights.values())
    return Counter(
        {subsequence: weight / norm for subsequence, weight in weights.items()}
    )


@pytest.mark.parametrize("kernel", [SubsequenceKernel(), SubsequenceKernel(2, 9, 0.5)])
def test_kernel_matches_reference_implementation(kernel):
    words = ["banana", "bandana", "nab", "a", "ßüß😀", "aaaaaaa"]
    vectors = [compute_subsequence_weights(word, kernel) for word in words]
    expected = np.array(
        [
            [sum(left[key] * right[key] for key in left) for right in vectors]
            for left in vectors
        ]
    )
    assert kernel.matrix(words, words) == pytest.approx(expected, abs=1e-6)
    assert kernel.project(words, kernel.fold(words, range(6))) == pytest.approx(
        expected @ range(6), abs=1e-5
    )


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator()
    texts = [(". ".join(generator.lines(4)), False) for _ in range(150)]
    texts += [
        (
            f"{generator.words(9)}. {generator.words(3)} {insult} {generator.words(2)}!",
            True,
        )
        for insult in INSULTS * 8
    ]
    texts += [(None, True), ("", False), (INSULTS[0], None), *texts[:3]]
    return fit_toxicity_model(
        label_sentences(
            add_conflicting_columns(
                make_df(spark, "text string, toxic boolean", texts), "words"
            )
        )
    )


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "GRUMBLEWIT",
        "grum.ble-wit",
        "s n o r f h e a d",
        "snorxfhead",
        "dweeezil",
        "grumb1lewit",
    ]
    obfuscated.append("so,dweezil")
    generator = TextGenerator(seed=1)
    texts = [
        f"{generator.words(20)} {word} {generator.words(20)}"
        for word in [*obfuscated, *[""] * 50]
    ]
    assert (
        collect_by_doc_id(model.predict(documents(spark, texts)), "predicted")
        == [1] * len(obfuscated) + [0] * 50
    )


def test_predict_handles_edge_cases(spark, model):
    cases = [
        (1, None, 0),
        (2, "", 0),
        (3, "?!", 0),
        (None, "dweezil", 1),
        *[(4, "x" * 100_000, 0)] * 2,
    ]
    cases.append((5, f"{TextGenerator().words(200_000)} snorfhead", 1))
    scored_df = model.predict(
        add_conflicting_columns(
            make_documents_df(spark, [case[:2] for case in cases]), "score"
        )
    )
    assert collect_checked_rows(
        scored_df.filter("score > 0 AND score < 1"), "doc_id", "text", "predicted"
    ) == sort_rows(cases)
    assert model.predict(documents(spark, [])).isEmpty()


def test_labelled_sample_respects_max_per_class(spark):
    labels_df = make_df(
        spark,
        "doc_id long, toxic int",
        [*((n, int(n < 3)) for n in range(40)), (None, 0), (40, None)],
    )
    sample_df = sample_labelled_texts(
        documents(spark, map(str, range(50))), labels_df, max_per_class=5
    )
    assert Counter(toxic for _, toxic in collect_rows(sample_df)) == {True: 3, False: 5}


def test_holdout_predictions_are_accurate_without_label_leakage(spark, medium_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_dir, table) for table in ("documents", "labels")
    )
    scored_df = score_toxicity(spark, medium_dir)
    scores, y_true = np.array(
        collect_rows(
            scored_df.filter("held_out")
            .join(labels_df, "doc_id")
            .select("score", "toxic")
        )
    ).T
    assert (scores[y_true == 1, None] > scores[y_true == 0]).mean() >= 0.85
    assert ((scores >= 0.5) == y_true).mean() >= 0.93

    flipped_labels_df = labels_df.withColumn(
        "toxic", F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    assert collect_by_doc_id(
        train_toxicity(docs_df.repartition(3), flipped_labels_df).predict(docs_df),
        "score",
    ) == collect_by_doc_id(scored_df, "score")
