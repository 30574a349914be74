"""Toxicity scoring with a string-kernel SVM trained on labelled sentences.

This is multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2003): a sentence or document is a bag of words
scored by its most toxic word, so an insult is not diluted by a long text. Training alternates between using Spark to
find the top-scoring word of each toxic sentence and hard negatives from clean ones, and fitting a small SVM on them.
"""

import re
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.llm.frames import materialize_step, with_struct_fields
from clicksieve.llm.string_kernel import SubsequenceKernel, fit_svm
from clicksieve.llm.words import map_texts

# The logistic function that converts margins to scores gives about 0.95 at a margin of 1.
STEEPNESS = 3.0

_CLEAN_MARGIN = -1.0
_MAX_WORD_LENGTH = 32
_WORD_CACHE_SIZE = 500_000
_INSERTION_MARKER = "\1"
_LETTERS = re.compile(r"[^\W_]+")
_SPACED_LETTERS = re.compile(r" (?:\w\W? ){3,}")


def extract_words(text: bytes) -> set[str]:
    """Return a text's lower-cased words, including rejoined forms of obfuscated ones like "w.o-rd" or "w o r d"."""
    tokens = text.decode(errors="ignore").lower().split()
    words = {*tokens, *_SPACED_LETTERS.findall(f" {' '.join(tokens)} ")}
    for token in list(filterfalse(str.isalnum, words)):
        words.remove(token)
        if parts := _LETTERS.findall(token):
            words.update(parts, ["".join(parts)])
    for word in [word for word in words if len(word) > _MAX_WORD_LENGTH]:
        words.remove(word)
        words.update(
            word[start : start + _MAX_WORD_LENGTH]
            for start in range(0, len(word), _MAX_WORD_LENGTH // 2)
        )
    return words


def distinct_words(text: Column | str) -> Column:
    """Apply ``extract_words`` to a text column."""

    def extract_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [list(extract_words(text)) for text in texts], pa.list_(pa.string())
        )

    return map_texts(extract_batch, text, "array<string>")


@dataclass(frozen=True)
class ToxicityModel:
    """Word-level SVM. A word's margin is ``bias`` plus the weighted sum of its kernel values with the landmarks."""

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = ()
    bias: float = _CLEAN_MARGIN

    def judge(self, text: Column | str) -> Column:
        """Return a struct of the text's ``score`` between 0 and 1 and ``worst_word``, its highest-scoring word."""
        return map_texts(
            _ToxicityScorer(self), text, "struct<score: double, worst_word: string>"
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, ``worst_word`` and ``predicted``, which is 1 when the score is at least 0.5.

        Rows are scored independently, without a shuffle, so null ids and duplicate rows need no special handling. Null
        and empty texts score as clean (about 0.05) with a null ``worst_word``; long texts are not truncated. Ties go to
        the last word in code point order. Empty input produces an empty result.
        """
        scored = with_struct_fields(docs, self.judge("text"))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


class _ToxicityScorer:
    """Scores the texts of one task, using a bounded cache of word margins."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._margins: dict[str, float] = {}

    @cached_property
    def _folded(self) -> np.ndarray:
        return self._model.kernel.fold(self._model.landmarks, self._model.coefficients)

    def __call__(self, texts: list[bytes]) -> pa.Array:
        margins = self._margins
        bags = [extract_words(text) for text in texts]
        if len(margins) > _WORD_CACHE_SIZE:
            margins.clear()
        uncached = list(set().union(*bags).difference(margins))
        margins.update(
            zip(
                uncached,
                (
                    self._model.kernel.project(uncached, self._folded)
                    + self._model.bias
                ).tolist(),
            )
        )
        top_scoring = [
            max(zip(map(margins.get, bag), bag), default=(_CLEAN_MARGIN, None))
            for bag in bags
        ]
        scores = 1 / (
            1 + np.exp(-STEEPNESS * np.array([margin for margin, _ in top_scoring]))
        )
        words = pa.array([word for _, word in top_scoring], pa.string())
        return pa.StructArray.from_arrays([scores, words], ["score", "worst_word"])


def fit_toxicity_model(
    sentences: DataFrame,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    max_landmarks: int = 512,
    cost: float = 3.0,
    rounds: int = 4,
    words_per_round: int = 1500,
    insertion_weight: float = 0.6,
) -> ToxicityModel:
    """Fit a model on the ``sentence``, ``toxic`` and ``cue`` columns from ``sentence_labels.label_sentences``.

    ``cue`` is the initial estimate of a toxic sentence's most toxic word. Each round collects at most
    ``words_per_round`` words per class. Half of the landmarks are the most frequent toxic words, and the rest are hard
    negatives. Toxic landmarks are augmented with single-character insertions, weighted at ``insertion_weight`` times
    the original's cost. If either class has no words, the model predicts every text as clean.
    """
    toxic_sentences = sentences.filter("toxic")
    clean_words = sentences.filter(~F.col("toxic")).select(
        F.explode(distinct_words("sentence")).alias("word")
    )
    clean_counts = materialize_step(clean_words.groupBy("word").count())

    def collect_top_words(word_counts: DataFrame, rank_by: Column) -> dict[str, int]:
        ranked = word_counts.filter(F.col("word").isNotNull()).withColumn(
            "rank", rank_by
        )
        return {
            row.word: row["count"]
            for row in ranked.orderBy(F.desc("rank"), "word").head(words_per_round)
        }

    model, negatives = ToxicityModel(kernel), {}
    worst_word = F.col("cue")
    negative_score = F.col("count")
    for _ in range(rounds):
        positives = collect_top_words(
            toxic_sentences.groupBy(worst_word.alias("word")).count(), F.col("count")
        )
        hard_negatives = collect_top_words(clean_counts, negative_score)
        if not positives or not hard_negatives:
            break
        negatives |= hard_negatives
        toxic_landmarks = list(positives)[: max_landmarks // 2]
        selected_landmarks = tuple(dict.fromkeys([*toxic_landmarks, *hard_negatives]))[
            :max_landmarks
        ]
        examples = [
            *((word, 1, count**0.5) for word, count in positives.items()),
            *((word, -1, count**0.5) for word, count in negatives.items()),
            *(
                (
                    word[:i] + _INSERTION_MARKER + word[i:],
                    1,
                    insertion_weight * positives[word] ** 0.5 / len(word),
                )
                for word in toxic_landmarks
                for i in range(1, len(word))
            ),
        ]
        words, labels, weights = zip(*examples)
        coefficients, bias = fit_svm(
            kernel,
            selected_landmarks,
            words,
            np.array(labels),
            cost * np.array(weights),
        )
        model = replace(
            model,
            landmarks=selected_landmarks,
            coefficients=tuple(coefficients.tolist()),
            bias=bias,
        )
        worst_word = model.judge("sentence")["worst_word"]
        negative_score = model.judge("word")["score"]
    return model
