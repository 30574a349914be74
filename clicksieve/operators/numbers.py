"""Cast numeric string columns to their declared types."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, NumericType, StructType


def _parse_number(text: Column, data_type: NumericType) -> Column:
    if isinstance(data_type, IntegralType | DecimalType):
        scale = data_type.scale if isinstance(data_type, DecimalType) else 0
        is_valid = text.rlike(
            rf"\A[+-]?[0-9]++(?:\.(?=[0-9])[0-9]{{0,{scale}}}+0*+)?\z"
        )
        numeric_text = text if scale else F.substring_index(text, ".", 1)
    else:
        is_valid = text.rlike(r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z")
        numeric_text = text
    return F.when(is_valid, numeric_text.try_cast(data_type))


def coerce_numbers(df: DataFrame, column_types: Mapping[str, NumericType]) -> DataFrame:
    """Cast string columns to numeric types, listing each row's unparseable columns in ``bad_fields``.

    Spaces are trimmed, and values are never rounded or wrapped on overflow: " +7.0" is a valid integer, but "7.5" and
    "1e3" are not. Invalid values become null and their rows are kept. Empty values become null without being flagged.
    """
    parsed = {
        name: _parse_number(F.trim(name), column_types[name])
        for name in df.columns
        if name in column_types
    }
    bad_fields = (
        F.when(value.isNull() & (F.trim(name) != ""), name)
        for name, value in parsed.items()
    )
    return df.withColumns({**parsed, "bad_fields": F.concat_ws(",", *bad_fields)})


def find_numeric_string_columns(
    df: DataFrame, schema: StructType
) -> dict[str, NumericType]:
    """Return the declared type of each column that is numeric in ``schema`` but a string in ``df``."""
    numeric_fields = (
        field for field in schema if isinstance(field.dataType, NumericType)
    )
    return {
        field.name: field.dataType
        for field in numeric_fields
        if (field.name, "string") in df.dtypes
    }
