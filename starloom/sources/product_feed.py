"""Parse the raw lines of the daily product update files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, regexp_extract_all, when

from starloom.sources.schemas import AMOUNT_TYPE, ID_TYPE, TIME

# The header line of every product update file.
HEADER_LINE = (
    "ProductID,ProductNumber,Name,ProductSubcategoryID,StandardCost,ModifiedDate"
)

# Target columns of the six CSV fields, in order, and the patterns that non-string values must match.
FEED_COLUMNS = {
    "product_id": ID_TYPE,
    "product_number": "string",
    "product_name": "string",
    "product_subcategory_id": ID_TYPE,
    "standard_cost": AMOUNT_TYPE,
    "modified_date": TIME,
}
_PATTERNS_BY_TYPE = {
    ID_TYPE: r"\d{1,18}",
    AMOUNT_TYPE: r"-?\d{1,14}(\.\d{1,4})?",
    TIME: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}

# An RFC 4180 field. Spark's `from_csv` silently repairs bad quoting, but such lines must be quarantined.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FEED_COLUMNS) - 1}}}\z"
)


def parse_product_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each `csv_line` into typed columns and add a `reject_reason`, skipping empty and header lines.

    The reason is 'shape' for bad quoting or a wrong field count, 'missing' for a missing id or date, and
    'type' for a malformed number or date. It is null for valid lines. Rejected lines have null parsed columns.
    """
    line = col("csv_line")
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    split_df = lines_df.where(~line.isin("", HEADER_LINE)).withColumn(
        "_fields", when(line.rlike(_RECORD_PATTERN), raw_fields)
    )
    unquoted_df = split_df.withColumns(
        {
            name: _unquote_field(f"_fields[{index}]")
            for index, name in enumerate(FEED_COLUMNS)
        }
    )

    typed_values = {
        name: col(name).try_cast(data_type) for name, data_type in FEED_COLUMNS.items()
    }
    reject_reason = when(expr("_fields is null"), "shape")
    reject_reason = reject_reason.when(
        expr("product_id is null or modified_date is null"), "missing"
    )
    for name, data_type in FEED_COLUMNS.items():
        if data_type in _PATTERNS_BY_TYPE:
            is_well_formed = (
                col(name).rlike(rf"\A{_PATTERNS_BY_TYPE[data_type]}\z")
                & typed_values[name].isNotNull()
            )
            reject_reason = reject_reason.when(
                col(name).isNotNull() & ~is_well_formed, "type"
            )

    is_valid = col("reject_reason").isNull()
    validated_df = unquoted_df.withColumn("reject_reason", reject_reason).drop(
        "_fields"
    )
    return validated_df.withColumns(
        {name: when(is_valid, value) for name, value in typed_values.items()}
    )


def _unquote_field(field: str) -> Column:
    unescaped_sql = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return expr(
        f"""nullif(if(startswith({field}, '"'), {unescaped_sql}, {field}), '')"""
    )
