"""Exact and near-duplicate removal of paragraphs and passages, preserving the rest of each text.

Identical paragraphs are grouped by digest, ``minhash`` clusters the near-duplicates, and only the first paragraph of
each cluster is kept. ``passages`` finds exact duplicates regardless of paragraph boundaries. Both run on the original
texts, and a word is removed if either marks it as a duplicate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.columns import bind_once
from clicksieve.llm.frames import (
    join_results,
    find_duplicate_key_rows,
    deduplicate_texts,
    select_keyed_texts,
    materialize_step,
)
from clicksieve.llm.minhash import MinHash, cluster_paragraphs
from clicksieve.llm.passages import mark_passages, remove_repeated_passages
from clicksieve.operators.joins import join_lookup
from clicksieve.sources.scratch import materialize_job

_PARAGRAPH_END = "\n"


def remove_repeated_substrings(
    docs: DataFrame,
    min_paragraph_words: int = 20,
    passage_words: int = 50,
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Remove duplicate content from ``text``, and add ``removals``, ``removed_words`` and ``shares_text``.

    A paragraph is a line of at least ``min_paragraph_words`` words, split on ASCII whitespace and compared with A-Z
    lower-cased. In each connected component of similar paragraphs, the first by ``doc_id`` and line is kept.
    ``removals`` lists the others by zero-based ``line``, with the ``kept_doc_id`` and ``kept_line`` of the kept one.
    Any run of ``passage_words`` words that occurs earlier in the original texts is also removed, even across lines.
    ``shares_text`` is true for every document with duplicated content, including the one with the kept occurrence.

    Null, short and empty texts are unchanged, and a text whose content is all removed becomes empty. Long texts are
    not truncated. A null ``doc_id`` sorts last, and different texts with the same id are ordered by hash. Rows with
    the same id and text count as one document and get the same result. Empty input produces an empty result.
    """
    if not 1 <= minhash.shingle_words <= min_paragraph_words or passage_words < 1:
        raise ValueError(
            "a paragraph must hold a whole shingle, and shingles and passages at least one word"
        )
    removals = materialize_job(
        docs.sparkSession,
        lambda: _find_shared_paragraphs(docs, min_paragraph_words, minhash),
    )

    def build_result(marked: Column) -> Column:
        text, removed_words, shares_passage = remove_repeated_passages(
            marked, passage_words, marked["removals"]["line"]
        )
        return F.struct(
            text.alias("text"),
            F.coalesce(marked["removals"], F.array()).alias("removals"),
            removed_words.alias("removed_words"),
            (marked["removals"].isNotNull() | shares_passage).alias("shares_text"),
        )

    return join_results(
        docs,
        mark_passages(deduplicate_texts(docs), passage_words).join(
            removals, "doc", "left"
        ),
        finish=build_result,
    )


def _find_shared_paragraphs(
    docs: DataFrame, min_paragraph_words: int, minhash: MinHash
) -> DataFrame:
    """Return the ``removals`` array, possibly empty, for each ``doc`` with a paragraph in a duplicate cluster."""
    paragraphs = _extract_paragraphs(docs, min_paragraph_words)
    is_duplicate = F.struct("doc", "line") != F.col("keeper")
    removal = F.struct(
        "line",
        F.col("keeper.doc.id").alias("kept_doc_id"),
        F.col("keeper.line").alias("kept_line"),
    )
    return materialize_step(
        join_lookup(
            paragraphs.drop("paragraph"),
            materialize_step(_select_canonical_paragraphs(docs, paragraphs, minhash)),
            ["digest"],
            "inner",
        )
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_set(F.when(is_duplicate, removal))).alias("removals")
        )
    )


def _split_lines() -> Column:
    return F.split("text", _PARAGRAPH_END)


def _extract_paragraphs(docs: DataFrame, min_paragraph_words: int) -> DataFrame:
    """Return one row per paragraph, with ``doc``, ``line``, ``paragraph`` and its 128-bit ``digest``."""
    lines = select_keyed_texts(docs).select(
        "doc", F.posexplode(_split_lines()).alias("line", "paragraph")
    )
    paragraphs = lines.filter(
        F.col("paragraph").rlike(rf"\A(?:\s*+\S++){{{min_paragraph_words}}}+")
    )
    return paragraphs.withColumn(
        "digest", F.unhex(F.substring(F.sha2("paragraph", 256), 1, 32))
    )


def _select_canonical_paragraphs(
    docs: DataFrame, paragraphs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Map each ``digest`` with an exact or near duplicate to ``keeper``, the first occurrence in its cluster."""
    unique_paragraphs = materialize_step(
        paragraphs.withColumn("buckets", minhash.buckets("paragraph"))
        .groupBy("digest")
        .agg(
            F.min(F.struct("doc", "line")).alias("first"),
            F.count("*").alias("copies"),
            F.first("buckets"),
        )
        .toDF("digest", "first", "copies", "buckets")
        .sortWithinPartitions("digest")
        .withColumn("id", F.monotonically_increasing_id())
    )
    bucket_members = materialize_step(
        find_duplicate_key_rows(
            unique_paragraphs.select(
                "id", "copies", F.explode("buckets").alias("bucket")
            ),
            "bucket",
        )
    )
    candidates = materialize_step(
        unique_paragraphs.select("id", "first").join(
            bucket_members.select("id").distinct(), "id"
        )
    )
    clustered = materialize_step(
        cluster_paragraphs(
            bucket_members,
            materialize_step(_fetch_paragraph_texts(candidates, docs)),
            minhash,
        ).join(candidates, "id")
    )

    clusters = clustered.groupBy("cluster").agg(
        F.min("first").alias("keeper"), F.count("*").alias("wordings")
    )
    near_duplicates = join_lookup(
        clustered, clusters.filter(F.col("wordings") > 1), ["cluster"], "inner"
    ).select("id", "keeper")
    return (
        unique_paragraphs.join(near_duplicates, "id", "left")
        .filter(F.col("keeper").isNotNull() | (F.col("copies") > 1))
        .select("digest", F.coalesce("keeper", "first").alias("keeper"))
    )


def _fetch_paragraph_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each candidate's ``id`` and ``paragraph`` bytes, read from its ``first`` occurrence."""
    locations = candidates.groupBy("first.doc").agg(
        F.collect_list(F.struct("id", "first.line")).alias("wanted")
    )

    def select_paragraphs(lines: Column) -> Column:
        def get_paragraph(location: Column) -> Column:
            return F.struct(
                location["id"].alias("id"),
                lines[location["line"]].cast("binary").alias("paragraph"),
            )

        return F.transform("wanted", get_paragraph)

    return (
        deduplicate_texts(docs)
        .join(locations, "doc")
        .select(F.inline(bind_once(_split_lines(), select_paragraphs)))
    )
