"""Table-level profiling and integrity checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions.columns import fill_null, all_not_null
from clicksieve.functions.times import utc_midnight
from clicksieve.operators.joins import union_rows

TIME_COLUMNS = {
    "ads": "created_at",
    "raw_clicks": "click_time",
    "ad_performance": "date",
    "ad_connections": "connection_datetime",
}
PRIMARY_KEYS = {
    "ads": ("ad_id",),
    "raw_clicks": ("click_id",),
    "ad_performance": ("perf_id",),
    "ad_connections": ("conn_id",),
    "fraud_signals": ("as_of_date", "ad_id", "ip_address"),
}

_VIOLATION_COLUMNS = ("null_keys", "repeated_keys", "orphan_rows", "orphan_ads")


def profile_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | None],
    time_columns: Mapping[str, str] = TIME_COLUMNS,
) -> DataFrame:
    """Return each table's row count and time range. These are null for a missing table, passed as None."""

    def profile_table(name: str, df: DataFrame | None) -> DataFrame:
        timestamp = F.lit(None).cast("timestamp")
        row_count = F.count("*")
        if df is None:
            df = spark.range(0)
            row_count = F.lit(None).cast("long")
        elif name in time_columns:
            timestamp = F.col(time_columns[name])
            if dict(df.dtypes)[time_columns[name]] == "date":
                timestamp = utc_midnight(timestamp)
        return df.agg(
            F.lit(name).alias("table_name"),
            row_count.alias("row_count"),
            F.min(timestamp).alias("first_time"),
            F.max(timestamp).alias("last_time"),
        )

    return union_rows(profile_table(name, df) for name, df in tables.items())


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the rows for each distinct value of a column, including null. Values are cast to string."""
    return df.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count("*").alias("row_count")
    )


def count_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null keys, duplicate keys and ``ad_id`` foreign key violations per table in ``PRIMARY_KEYS``."""
    known_ads = tables["ads"].select("ad_id")

    def count_violations(name: str, df: DataFrame) -> DataFrame:
        has_key = all_not_null(*PRIMARY_KEYS[name])
        count = F.col("count")
        key_violations = (
            df.groupBy(*PRIMARY_KEYS[name])
            .count()
            .select(
                F.when(~has_key, count).alias("null_keys"),
                F.when(has_key, count - 1).alias("repeated_keys"),
            )
        )
        orphans = (
            df.filter(all_not_null("ad_id"))
            .groupBy("ad_id")
            .count()
            .join(known_ads, "ad_id", "left_anti")
            .select(count.alias("orphan_rows"), F.lit(1).alias("orphan_ads"))
        )
        return key_violations.unionByName(orphans, allowMissingColumns=True).agg(
            F.lit(name).alias("table_name"),
            *(fill_null(F.sum(col), 0).alias(col) for col in _VIOLATION_COLUMNS)
        )

    return union_rows(count_violations(name, df) for name, df in tables.items())
