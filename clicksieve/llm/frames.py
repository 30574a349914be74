"""Shared DataFrame helpers for corpus operators: document keys, materialization and joining results to input rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.operators.joins import join_lookup
from clicksieve.session import session_settings
from clicksieve.sources.scratch import materialize
from clicksieve.sources.tables import get_table_path

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus folder without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, table))


def materialize_step(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch folder and have Spark clean up the shuffle files it no longer needs."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def document_key() -> Column:
    """Build ``doc``, a non-null key that sorts documents by id, with null ids last.

    Rows with the same id and text count as one document. Different texts with the same id, or with null ids, are
    distinguished by their hash, which also breaks ties when sorting.
    """
    key_fields = (
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("hash"),
    )
    # Materialized keys have nullable fields. Match that type, since a cast in a join would cause an extra shuffle.
    return (
        F.struct(*key_fields)
        .cast("struct<unnamed: boolean, id: long, hash: long>")
        .alias("doc")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc`` and ``text`` for every row, without a shuffle."""
    return docs.select(document_key(), "text")


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc`` and ``text`` once per document. All joins on ``doc`` in a query reuse this shuffle of the texts."""
    return select_keyed_texts(docs).groupBy("doc").agg(F.min("text").alias("text"))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown, so later filters do not duplicate the expression."""
    return F.explode(F.array(value))


def _unused_column_name(df: DataFrame) -> str:
    return "_" * (max(map(len, df.columns)) + 1)


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return df.withColumns(
        {name: F.col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    ).drop(struct_col)


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add each field of the struct ``result`` to ``df`` as a top-level column."""
    struct_col = _unused_column_name(df)
    return _flatten_struct(df.withColumn(struct_col, result), struct_col)


def join_results(
    df: DataFrame,
    results: DataFrame,
    key: Column | None = None,
    finish: Callable[[Column], Column] = lambda result: result,
) -> DataFrame:
    """Left join ``df`` to ``results``, whose first column is a unique join key matching ``key`` (default: ``doc``).

    ``finish`` transforms the struct of result columns after the join. Apply any final Python UDF there: running it
    before the join would make Spark lose track of the partitioning of ``results`` and shuffle them again.
    """
    key_col = _unused_column_name(df)
    struct_col = f"{key_col}_"
    keyed_results = results.select(
        results[0].alias(key_col), F.struct(*results.columns[1:]).alias(struct_col)
    )
    joined = df.withColumn(key_col, document_key() if key is None else key).join(
        keyed_results, key_col, "left"
    )
    return _flatten_struct(
        joined.drop(key_col).withColumn(struct_col, finish(F.col(struct_col))),
        struct_col,
    )


def select_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``doc`` in ``doc_keys``."""
    key_col = _unused_column_name(docs)
    unique_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return unique_docs.join(
        doc_keys.select("doc").toDF(key_col), key_col, "left_semi"
    ).drop(key_col)


def apply_filter_step(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter ``docs`` with ``step``, keeping its changes to ``text`` and returning only the input columns.

    Columns other than ``doc_id`` and ``text`` get temporary positional names so that the step cannot overwrite them.
    """
    temp_names = [
        name if name in ("doc_id", "text") else f"_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return step(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)


def find_duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once."""
    duplicate_keys = df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    return join_lookup(df, duplicate_keys, [key], "left_semi")


def bounded_sample(
    df: DataFrame, columns: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample at most ``size`` distinct rows of ``columns`` by a hash of their values. Only the hashes are sorted."""
    row_hash = F.xxhash64(F.lit(seed), *columns)
    smallest_hashes = (
        df.select(row_hash.alias("draw")).distinct().orderBy("draw").limit(size)
    )
    cutoff = smallest_hashes.agg(F.max("draw")).first()[0]
    return df.select(*columns).filter(row_hash <= F.lit(cutoff)).distinct()
