"""Find CSV record boundaries in parallel, even when quoted values contain line breaks.

In RFC 4180, a line with an odd number of quotes either starts or ends a multiline record. A running count of such
lines, computed first per file block and then within each block, identifies the record each line belongs to.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    row_number,
    sort_array,
    struct,
    translate,
    when,
)

from starloom.runtime.scratch import ScratchScope, materialize

# `from_csv` treats U+FFFF as a record terminator, so fields passed to it must not contain that character.
_FIELD_PATTERN = r'(?:"(?:[^"\uFFFF]++|"")*+"|[^",\n\uFFFF]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def read_lines(spark: SparkSession, folder: str, line_end: str) -> DataFrame:
    """Read each line's `value` with its `file`, `block` offset, sort key (`place`) and quote count parity (`odd`)."""
    return spark.read.text(folder, lineSep=line_end).selectExpr(
        "_metadata.file_path as file",
        "_metadata.file_block_start as block",
        "monotonically_increasing_id() as place",
        "value",
        "(octet_length(value) - octet_length(replace(value, '\"'))) % 2 as odd",
    )


def assemble_multiline_records(
    lines: DataFrame, column_names: Sequence[str]
) -> DataFrame | None:
    """Return the `value` of each non-header record, with its lines joined by LF.

    Returns None if a file's header doesn't match `column_names` or its quoting is non-standard, since quote
    counting is unreliable in that case.
    """
    with ScratchScope() as scope:
        annotated = materialize(_with_quote_counts(materialize(lines)))
        starts_in_quotes = expr("odd_before % 2 = 1")
        ends_in_quotes = expr("(odd_before + odd) % 2 = 1")
        balanced_line = concat(
            when(starts_in_quotes, '"').otherwise(""),
            "value",
            when(ends_in_quotes, '"').otherwise(""),
        )
        header_mismatch = col("is_header") & (
            translate("value", '"', "") != ",".join(column_names)
        )
        if not annotated.where(
            col("ends_open") | header_mismatch | ~balanced_line.rlike(_RECORD_PATTERN)
        ).isEmpty():
            return None
        single_line = annotated.where(
            ~(starts_in_quotes | ends_in_quotes | col("is_header"))
        ).where("value != ''")
        grouped = annotated.where(starts_in_quotes | ends_in_quotes).groupBy(
            "file", expr("odd_before div 2")
        )
        sorted_lines = sort_array(collect_list(struct("block", "place", "value")))[
            "value"
        ]
        multiline = grouped.agg(array_join(sorted_lines, "\n").alias("value"))
        return scope.keep(single_line.select("value").union(multiline.select("value")))


def _with_quote_counts(lines: DataFrame) -> DataFrame:
    """Add `odd_before` (earlier odd-quote lines in the file), `is_header` and `ends_open` (unclosed quote at EOF)."""
    file_window = Window.partitionBy("file")
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("odd"))
    blocks = blocks.select(
        "file",
        "block",
        (F.sum("odd").over(file_window.orderBy("block")) - col("odd")).alias(
            "odd_before"
        ),
        (F.sum("odd").over(file_window) % 2 == 1).alias("ends_open"),
    )
    block_window = (
        Window.partitionBy("file", "block")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return lines.join(blocks, ["file", "block"]).withColumns(
        {
            "odd_before": col("odd_before")
            + F.sum("odd").over(block_window)
            - col("odd"),
            "is_header": (col("block") == 0) & (row_number().over(block_window) == 1),
        }
    )
