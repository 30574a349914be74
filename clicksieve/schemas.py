"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from clicksieve.operators.numbers import coerce_numbers, find_numeric_string_columns

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampType()
RATE = DecimalType(5, 4)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ADS_SCHEMA = build_schema(
    ad_id=STRING,
    advertiser=STRING,
    campaign_name=STRING,
    category=STRING,
    created_at=TIME,
)

RAW_CLICKS_SCHEMA = build_schema(
    click_id=LONG,
    ad_id=STRING,
    ip_address=STRING,
    device_type=STRING,
    click_time=TIME,
    referrer_url=STRING,
    user_agent=STRING,
)

AD_PERFORMANCE_SCHEMA = build_schema(
    perf_id=LONG,
    ad_id=STRING,
    date=DATE,
    impressions=INT,
    clicks=INT,
    ctr=RATE,
    conversions=INT,
    conversion_rate=RATE,
    bounce_rate=RATE,
    fraud=BOOLEAN,
)

AD_CONNECTIONS_SCHEMA = build_schema(
    conn_id=LONG,
    ad_id=STRING,
    ip_address=STRING,
    connection_datetime=TIME,
    email=STRING,
)

# The fields of a CSV click log, in file order.
LOG_FIELDS_SCHEMA = build_schema(
    ip=LONG,
    app=LONG,
    device=LONG,
    os=LONG,
    channel=LONG,
    click_time=TIME,
    attributed_time=TIME,
    is_attributed=LONG,
)

# Click logs archived as a table, one row per line.
CLICK_LOG_SCHEMA = build_schema(file_name=STRING, line_no=LONG, line_text=STRING)

ENRICHED_LOG_SCHEMA = build_schema(
    ip=LONG,
    app=INT,
    device=INT,
    os=INT,
    channel=INT,
    click_time=TIME,
    attributed_time=TIME,
    is_attributed=INT,
    ad_id=STRING,
    user_id=STRING,
    country=STRING,
    device_fingerprint=STRING,
    connection_type=STRING,
    email=STRING,
    is_synthetic_fraud=BOOLEAN,
)

# The first column of each raw table is its primary key, and ad_id is a foreign key to ads.
RAW_TABLE_SCHEMAS = {
    "ads": ADS_SCHEMA,
    "raw_clicks": RAW_CLICKS_SCHEMA,
    "ad_performance": AD_PERFORMANCE_SCHEMA,
    "ad_connections": AD_CONNECTIONS_SCHEMA,
}
INPUT_TABLE_SCHEMAS = {
    **RAW_TABLE_SCHEMAS,
    "click_log": CLICK_LOG_SCHEMA,
    "enriched_log": ENRICHED_LOG_SCHEMA,
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def enforce_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select the declared columns from ``df`` in schema order, or raise ``SchemaMismatchError``.

    Numeric columns stored as strings are cast to their declared types. Unparseable values become null.
    """
    df = coerce_numbers(df, find_numeric_string_columns(df, schema))
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: " + "; ".join(mismatches))
    return df.select(*schema.names)
