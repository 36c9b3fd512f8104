"""Write CSV files in a byte-exact format and read them back.

Spark's CSV writer rewrites line breaks inside values when records end in CRLF, and quotes some values unnecessarily.
Tables containing such values are therefore formatted with column expressions and written as text.
"""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    from_csv,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from starloom.functions.records import to_csv_record, csv_value
from starloom.operators.ordered import number_rows
from starloom.runtime.files import ManagedFolder, SharedPath
from starloom.runtime.session import (
    estimate_size_bytes,
    run_in_parallel,
    create_literal_df,
)
from starloom.sources.csv_lines import assemble_multiline_records, read_lines

CRLF = "\r\n"

# Keeps each file within the row limit of spreadsheet applications.
RECORDS_PER_FILE = 1_000_000

# The lower 33 bits of `monotonically_increasing_id` hold the row index within a task.
_ROW_INDEX_IN_TASK_SQL = f"(monotonically_increasing_id() & {2**33 - 1})"


def write_csv(
    df: DataFrame,
    parent: str,
    order: Sequence[str] = (),
    line_end: str = CRLF,
    quote_empty: bool = False,
    records_per_file: int = RECORDS_PER_FILE,
) -> ManagedFolder:
    """Write UTF-8 CSV files, each with a header, to a new folder under `parent`, and return that folder.

    If `order` is given, rows are globally sorted by those columns when the files are read in name order.
    """
    folder = ManagedFolder(df.sparkSession, parent, "csv")
    ordered = df.orderBy(*order) if order else df
    if _needs_custom_formatting(df, line_end):
        _write_as_text(ordered, str(folder), line_end, quote_empty, records_per_file)
        return folder
    ordered.select(*map(csv_value, df.schema)).write.option(
        "maxRecordsPerFile", records_per_file
    ).csv(
        str(folder),
        header=True,
        compression="none",
        lineSep=line_end,
        escape='"',
        emptyValue='""' if quote_empty else "",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return folder


def _needs_custom_formatting(df: DataFrame, line_end: str) -> bool:
    unsafe_pattern = r"\A#|[\x00\r\n]" if line_end == CRLF else r"\A#|\x00"
    conditions = [
        col(name).rlike(unsafe_pattern)
        for name, data_type in df.dtypes
        if data_type == "string"
    ]
    return (
        bool(conditions)
        and not df.where(array_contains(array(*conditions), True)).isEmpty()
    )


def _write_as_text(
    df: DataFrame, folder: str, line_end: str, quote_empty: bool, records_per_file: int
) -> None:
    """Write CSV records with the text writer, then rename the files in parallel, as its extension is fixed."""
    spark = df.sparkSession
    header = ",".join(df.columns)
    header_prefix = when(
        expr(f"{_ROW_INDEX_IN_TASK_SQL} % {records_per_file} = 0"), header + line_end
    ).otherwise("")
    lines = df.select(concat(header_prefix, to_csv_record(df.schema, quote_empty)))
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        folder, compression="none", lineSep=line_end
    )

    def rename_to_csv(path: str) -> None:
        SharedPath(spark, path).move_to(
            SharedPath(spark, path.removesuffix(".txt") + ".csv")
        )

    run_in_parallel(
        spark,
        [
            partial(rename_to_csv, path)
            for path in SharedPath(spark, f"{folder}/*.txt").matches()
        ],
    )


def read_csv(
    spark: SparkSession, folder: str, schema: str, line_end: str = CRLF
) -> DataFrame:
    """Read RFC 4180 files strictly: a header mismatch, an invalid value or a malformed record fails the job.

    An empty field is null and `""` is the empty string. With LF line endings, line breaks inside values
    are preserved exactly; with CRLF, Spark reads an embedded CRLF as LF.

    Files larger than `spark.sql.files.maxPartitionBytes` are split across tasks, with the same result. This costs an
    extra scan, plus a shuffle if any value contains a line break. Non-standard quoting falls back to one task per file.
    """
    csv_options = {
        "mode": "FAILFAST",
        "unescapedQuoteHandling": "RAISE_ERROR",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        # Spark also reads `""` as null unless `nullValue` is a sentinel that never occurs in the data.
        "nullValue": uuid.uuid4().hex,
    }
    reader = spark.read.schema(schema).options(
        header=True, enforceSchema=False, lineSep=line_end, **csv_options
    )
    multiline_df = reader.csv(folder, multiLine=True)
    if not _has_large_file(spark, folder):
        return multiline_df
    lines = read_lines(spark, folder, line_end)
    if lines.where("odd = 1 or contains(value, '\\n')").isEmpty():
        return reader.csv(folder, multiLine=False)
    if (records := assemble_multiline_records(lines, multiline_df.columns)) is None:
        return multiline_df
    return records.select(inline(array(from_csv("value", schema, csv_options))))


def _has_large_file(spark: SparkSession, folder: str) -> bool:
    files = spark.read.format("binaryFile").load(folder)
    max_bytes = spark._jconf.filesMaxPartitionBytes()
    return (
        estimate_size_bytes(files) > max_bytes
        and not files.select("length").where(col("length") > max_bytes).isEmpty()
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw `csv_record` with its `record_number` across all files. The header is record 0."""
    lines = spark.read.text(folder, lineSep=CRLF).selectExpr(
        "_metadata.file_name as file",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) as place",
        "value",
        "length(value) - length(replace(value, '\"')) as quotes",
    )
    # A CRLF inside quotes is part of a value. No window partition or group spans more than one file.
    running_window = (
        Window.partitionBy("file")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    flagged = lines.withColumn(
        "opens_record", (F.sum("quotes").over(running_window) - col("quotes")) % 2 == 0
    )
    numbered = flagged.withColumn(
        "position", count_if("opens_record").over(running_window)
    )
    record_text = array_join(
        sort_array(collect_list(struct("place", "value")))["value"], CRLF
    )
    records = numbered.groupBy("file", "position").agg(record_text.alias("csv_record"))

    data_records = number_rows(
        records.where("position > 1"), ["file", "position"], "record_number"
    )
    header = create_literal_df(
        spark,
        [(0, _read_header_line(spark, folder))],
        "record_number bigint, csv_record string",
    )
    return header.unionByName(data_records.select("record_number", "csv_record"))


def measure_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with the files' `header_line`, and their `row_count` and `data_bytes` excluding headers."""
    header = _read_header_line(spark, folder)
    header_bytes = len((header + CRLF).encode())
    string_schema = ", ".join(f"`{name}` string" for name in header.split(","))
    records = read_csv(spark, folder, string_schema).selectExpr(
        "1 as records", "0 as bytes"
    )
    files = (
        spark.read.format("binaryFile")
        .load(folder)
        .selectExpr("0 as records", f"length - {header_bytes} as bytes")
    )
    return records.unionByName(files).agg(
        lit(header).alias("header_line"),
        F.sum("records").alias("row_count"),
        F.sum("bytes").alias("data_bytes"),
    )


def _read_header_line(spark: SparkSession, folder: str) -> str:
    return spark.read.text(folder, lineSep=CRLF).first().value
