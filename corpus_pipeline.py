"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight the sources.

Each stage takes a Spark session, the previous stage's output, and the directory containing the other input tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.llm.decontamination import find_contamination
from clicksieve.llm.frames import apply_filter_step, read_corpus_table
from clicksieve.llm.line_dedup import remove_repeated_lines
from clicksieve.llm.mixing import explode_copies
from clicksieve.llm.queries import plan_standard_mix, train_toxicity
from clicksieve.llm.simhash import keep_representatives
from clicksieve.sources.scratch import materialize_job


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Keeps null and empty texts; a no-op without labels."""
    model = train_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return apply_filter_step(
        docs, lambda df: model.predict(df).filter(F.col("predicted") == 0)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and recompute ``n_chars``. Drop a document only if the removal empties it."""
    not_emptied = (F.col("removed_lines") == 0) | (F.col("text") != "")
    deduped_docs = apply_filter_step(
        docs, lambda df: remove_repeated_lines(df).filter(not_emptied)
    )
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest id. Texts without words form one group."""
    return keep_representatives(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return apply_filter_step(
        docs,
        lambda df: find_contamination(df, benchmark).filter(~F.col("contaminated")),
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit one row per document copy in the standard mix, with its ``copy`` number and the mix plan's statistics."""
    return explode_copies(plan_standard_mix(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_job(spark, partial(stage, spark, docs, sf_dir))
    return docs
