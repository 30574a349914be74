"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Column names that the operators use internally, plus some that are hard to quote.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "hash",
    "lines",
    "place",
    "draw",
    "count",
    "first",
    "shape",
    "start",
    "a.b",
    "_",
    "_3",
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]


class TextGenerator:
    """Seeded generator of synthetic text in which long sequences are unlikely to repeat by chance."""

    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)
        self._vocabulary = [
            "".join(self.random.choices(_SYLLABLES, k=1 + i % 3)) for i in range(1500)
        ]

    def words(self, count: int) -> str:
        return " ".join(self.random.choices(self._vocabulary, k=count))

    def lines(self, count: int, words: int = 6) -> list[str]:
        return [self.words(words) for _ in range(count)]

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text with ``num_edits`` words replaced at random."""
        words = text.split(" ")
        for position in self.random.sample(range(len(words)), num_edits):
            words[position] = self.words(1)
        return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(spark, list(enumerate(texts)))


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``output_columns``, with the sentinel value "mine" in every row."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def collect_checked_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as sorted rows, asserting that names are unique and ``CONFLICTING_COLUMNS`` are unchanged."""
    rows = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def connected_components[Node: Hashable](
    nodes: Iterable[Node], edges: Iterable[tuple[Node, Node]]
) -> dict[Node, Node]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        node in plan for node in ("EvalPython", "InArrow", "InPandas", "ExistingRDD")
    )
