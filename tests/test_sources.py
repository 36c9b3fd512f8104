"""Test reading from and writing to files and databases."""

import csv
import io
import random
import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError

from starloom.incremental.watermark import WatermarkLoad
from starloom.jobs import JOBS
from starloom.plans.model import (
    DIM_DATE,
    DIM_DELIVERY_METHOD,
    DIM_PRODUCT,
    FACT_ONLINE_SALES,
    TABLES,
)
from starloom.runtime.files import SharedPath
from starloom.runtime.session import create_literal_df
from starloom.sources.csv_files import measure_csv, read_csv, read_records, write_csv
from starloom.sources.product_feed import FEED_COLUMNS, HEADER_LINE, parse_product_lines
from starloom.sources.tables import SourceSchemaError, Sources
from tests.support import collect_sorted_rows

TEXT_SCHEMA = "id int, a string, b string"


@pytest.fixture
def hostile_texts():
    rng = random.Random(6)
    tokens = [
        '"',
        ",",
        "\r",
        "\n",
        "\r\n",
        "\\",
        " ",
        "\t",
        "a",
        "é",
        "\0",
        "#",
        "\ufeff",
        "'",
        "🏕",
        "\x85",
    ]

    def make_random_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(tokens, k=rng.randrange(6)))
        )

    return [(row_id, make_random_text(), make_random_text()) for row_id in range(3000)]


def read_csv_texts(folder):
    return [
        path.read_bytes().decode()
        for path in sorted(Path(urlparse(str(folder)).path).glob("*.csv"))
    ]


def to_standard_csv(rows):
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def test_write_csv_produces_standard_records_in_order(
    spark, as_if_huge, hostile_texts, tmp_path
):
    df = create_literal_df(spark, hostile_texts[::-1], TEXT_SCHEMA)
    output_dir = str(write_csv(df, str(tmp_path), ["id"], records_per_file=400))
    file_contents = read_csv_texts(output_dir)
    expected = to_standard_csv(hostile_texts)
    assert len(file_contents) > 4 and all(
        text.startswith("id,a,b\r\n") for text in file_contents
    )
    assert (
        "".join(text.removeprefix("id,a,b\r\n") for text in file_contents) == expected
    )
    assert collect_sorted_rows(measure_csv(spark, output_dir)) == [
        ("id,a,b", 3000, len(expected.encode()))
    ]
    expected_records = [
        to_standard_csv([row]).removesuffix("\r\n")
        for row in [df.columns, *hostile_texts]
    ]
    assert collect_sorted_rows(read_records(spark, output_dir)) == list(
        enumerate(expected_records)
    )


def test_write_csv_writes_header_for_empty_table(spark, tmp_path):
    assert read_csv_texts(
        write_csv(create_literal_df(spark, [], TEXT_SCHEMA), str(tmp_path), ["id"])
    ) == ["id,a,b\r\n"]


def test_write_csv_skips_file_renames_for_data_without_line_breaks(
    spark, hostile_texts, tmp_path, monkeypatch
):
    monkeypatch.delattr(SharedPath, "move_to")
    plain_rows = [
        row
        for row in hostile_texts
        if not any(re.search(r"\A#|[\0\r\n]", text or "") for text in row[1:])
    ]
    file_contents = read_csv_texts(
        write_csv(
            create_literal_df(spark, plain_rows, TEXT_SCHEMA),
            str(tmp_path),
            ["id"],
            records_per_file=400,
        )
    )
    assert len(file_contents) > 1 and "".join(
        text.removeprefix("id,a,b\r\n") for text in file_contents
    ) == to_standard_csv(plain_rows)


def test_package_csv_dialect_round_trips_losslessly(spark, hostile_texts, tmp_path):
    output_dir = write_csv(
        create_literal_df(spark, hostile_texts, TEXT_SCHEMA),
        str(tmp_path),
        line_end="\n",
        quote_empty=True,
    )
    assert (
        collect_sorted_rows(read_csv(spark, str(output_dir), TEXT_SCHEMA, "\n"))
        == hostile_texts
    )


# Synthetic test files, deliberately corrupted.
@pytest.mark.parametrize(
    "text",
    ["id,b,a\n1,x,y\n", "id,a,b\n1,x\n", "id,a,b\none,x,y\n", 'id,a,b\n1,"x"y,z\n'],
)
def test_read_csv_fails_on_wrong_header_or_malformed_record(spark, tmp_path, text):
    (tmp_path / "part.csv").write_text(text)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), TEXT_SCHEMA, "\n").collect()


def test_parse_product_lines_reports_first_failed_validation(spark):
    # Synthetic test lines, deliberately corrupted except for the first.
    expected_reasons = {
        '"007"," a\\","b,""c""","",-0.5,"2024-02-29 23:59:59"': None,
        "1,a,b,2,3": "shape",
        "1,a,b,2,3,2024-01-01 00:00:00,": "shape",
        '1,a,b"c,2,3,2024-01-01 00:00:00': "shape",
        '1,a, "b",2,3,2024-01-01 00:00:00': "shape",
        " ": "shape",
        '"",a,b,x,3,2024-01-01 00:00:00': "missing",
        "x,a,b,2,3,": "missing",
        "+1,a,b,2,3,2024-01-01 00:00:00": "type",
        "١,a,b,2,3,2024-01-01 00:00:00": "type",
        "1,a,b,1234567890123456789,3,2024-01-01 00:00:00": "type",
        "1,a,b,2,3.12345,2024-01-01 00:00:00": "type",
        "1,a,b,2,3.,2024-01-01 00:00:00": "type",
        "1,a,b,2,3,2023-02-29 00:00:00": "type",
        "1,a,b,2,3,2024-01-01 24:00:00": "type",
        "1,a,b,2,3,2024-01-01 23:59:60": "type",
        "1,a,b,2,3,2024-01-01T00:00:00": "type",
    }
    lines_df = create_literal_df(
        spark,
        [(text,) for text in (None, "", HEADER_LINE, *expected_reasons)],
        "csv_line string",
    )
    parsed_df = parse_product_lines(lines_df)
    assert (
        dict(collect_sorted_rows(parsed_df.select("csv_line", "reject_reason")))
        == expected_reasons
    )
    valid_row = (
        7,
        " a\\",
        'b,"c"',
        None,
        Decimal("-0.5"),
        datetime(2024, 2, 29, 23, 59, 59),
    )
    assert collect_sorted_rows(parsed_df.select(*FEED_COLUMNS).dropna(how="all")) == [
        valid_row
    ]


@pytest.fixture
def jvm_in_new_york(spark):
    time_zone_class = spark._jvm.java.util.TimeZone
    original_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone("America/New_York"))
    yield
    time_zone_class.setDefault(original_zone)


@pytest.fixture(scope="module")
def without_prices(spark, shop, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("renamed")
    for table_path in Path(shop.folder).iterdir():
        if table_path.stem != "sales_order_detail":
            (source_dir / table_path.name).symlink_to(table_path)
    invalid_sources = Sources(spark, str(source_dir))
    lines_df = shop["sales_order_detail"].withColumnRenamed("unit_price", "price")
    lines_df.write.parquet(invalid_sources.path("sales_order_detail"))
    return invalid_sources


@pytest.mark.parametrize("job", ["fact_incremental_merge", "sales_summary"])
def test_jobs_fail_on_renamed_source_column(spark, without_prices, job):
    with pytest.raises(
        SourceSchemaError, match="sales_order_detail in .* lacks unit_price"
    ):
        JOBS[job](spark, without_prices.folder)


def test_watermark_load_fails_on_renamed_source_column(without_prices, warehouse):
    with pytest.raises(SourceSchemaError, match="lacks unit_price"):
        WatermarkLoad(without_prices, warehouse).run()
