"""CSV and JSON row serialization, and strict parsing of staged strings into typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    raise_error,
    replace,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_JSON_UNSUPPORTED_TYPES = (DecimalType, DateType, TimestampNTZType, TimestampType)


def to_csv_record(schema: StructType, quote_empty: bool = False) -> Column:
    """Serialize a row as an RFC 4180 record, without the line terminator.

    A field is quoted only if it contains a comma, a quote or a line break. Booleans are written as `True` and
    `False`. Nulls and empty strings both become empty fields, unless `quote_empty` is set to quote empty strings.
    """
    return concat_ws(",", *(_format_csv_field(field, quote_empty) for field in schema))


def csv_value(field: StructField) -> Column:
    """Format a column as an unquoted CSV value."""
    value = col(field.name)
    is_boolean = isinstance(field.dataType, BooleanType)
    return (
        when(value, "True").when(~value, "False")
        if is_boolean
        else value.cast("string")
    ).alias(field.name)


def _format_csv_field(field: StructField, quote_empty: bool) -> Column:
    formatted = value = csv_value(field)
    if isinstance(field.dataType, StringType):
        needs_quotes = value.rlike(r'[",\r\n]|\A\z' if quote_empty else r'[",\r\n]')
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        formatted = when(needs_quotes, quoted).otherwise(value)
    return coalesce(formatted, lit(""))


def json_safe_columns(schema: StructType) -> list[Column]:
    """Return all columns, casting decimals, dates and timestamps to strings so JSON readers don't lose precision."""
    columns = [col(f"`{field.name}`") for field in schema]
    return [
        (
            column.cast("string").alias(field.name)
            if isinstance(field.dataType, _JSON_UNSUPPORTED_TYPES)
            else column
        )
        for field, column in zip(schema, columns)
    ]


def json_record(schema: StructType) -> Column:
    """Serialize a row as a JSON object, keeping null fields. Decimals, dates and timestamps become strings."""
    return to_json(struct(*json_safe_columns(schema)), {"ignoreNullFields": "false"})


def parse_amount(column: str) -> Column:
    """Parse an amount string as a double. Null and '' become 0; anything else that isn't a finite number raises."""
    text = coalesce(nullif(col(column), lit("")), lit("0"))
    amount = text.try_cast("double")
    return when(F.abs(amount) < float("inf"), amount).otherwise(
        _raise_malformed(column)
    )


def parse_day(column: str) -> Column:
    """Parse the YYYY-MM-DD prefix of a timestamp string as a date. Null stays null; malformed values raise."""
    text = col(column)
    parsed_date = when(
        text.rlike(r"^\d{4}-\d\d-\d\d"), substring(text, 1, 10).try_cast("date")
    )
    return when(text.isNotNull(), coalesce(parsed_date, _raise_malformed(column)))


def _raise_malformed(column: str) -> Column:
    return raise_error(concat(lit(f"malformed {column}: "), col(column)))
