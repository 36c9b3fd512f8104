"""Tests that reading CSV files in blocks matches a single-task read. All records, including malformed ones, are synthetic."""

import random

import pytest

from starloom.sources.csv_files import read_csv
from tests.support import get_query_plan, collect_sorted_rows, settings

SCHEMA = "id int, note string, remark string"
SMALL_BLOCK_SETTINGS = {"spark.sql.files.maxPartitionBytes": 1500}
SINGLE_LINE_VALUES = [
    None,
    "",
    " padded\t",
    "a,b",
    '"',
    'say ""hi""',
    "back\\",
    "#été 🏕",
    "nul\0",
]
MULTILINE_VALUES = [
    "\n",
    "a\n\nb",
    '"\n"',
    "cr\rlf\r\nend",
    "\nid,note,remark\n7,looks,real\n",
]


def quoted(value):
    return "" if value is None else '"' + value.replace('"', '""') + '"'


def write(path, rows, line_end="\n", header="id,note,remark", last=()):
    records = (
        f"{row_id},{quoted(note)},{quoted(remark)}" for row_id, note, remark in rows
    )
    path.write_bytes(line_end.join([header, *records, *last, ""]).encode())


def make_random_rows(values):
    rng = random.Random(4)
    return [(row_id, rng.choice(values), rng.choice(values)) for row_id in range(200)]


@pytest.fixture
def read(spark, tmp_path):
    with settings(spark, SMALL_BLOCK_SETTINGS):
        yield lambda line_end="\n": read_csv(spark, str(tmp_path), SCHEMA, line_end)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_of_single_line_records_is_split_without_shuffle(
    read, tmp_path, line_end
):
    write(tmp_path / "a.csv", rows := make_random_rows(SINGLE_LINE_VALUES), line_end)
    df = read(line_end)
    assert collect_sorted_rows(df) == rows and "Exchange" not in get_query_plan(df)
    assert df.selectExpr("spark_partition_id()").distinct().count() > 1


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_values_are_reassembled_across_blocks(read, tmp_path, line_end):
    rows = [
        *make_random_rows(SINGLE_LINE_VALUES + MULTILINE_VALUES),
        (200, f"longer than a block{line_end}" * 200, None),
    ]
    write(tmp_path / "a.csv", rows, line_end)
    write(tmp_path / "b.csv", rows[:1], line_end, last=[""])
    expected = [
        (row_id, *(text and text.replace(line_end, "\n") for text in texts))
        for row_id, *texts in rows
    ]
    df = read(line_end)
    assert (
        "from_csv" in get_query_plan(df)
        and collect_sorted_rows(df) == expected[:1] + expected
    )


@pytest.mark.parametrize(
    "notes",
    [['5" nail'], ['5" nail', "between", '6" nail'], ["not \uffff a character"]],
)
def test_stray_quotes_and_noncharacters_do_not_drop_records(read, tmp_path, notes):
    rows = make_random_rows(MULTILINE_VALUES)
    irregular_rows = [(row_id, note, None) for row_id, note in enumerate(notes, 200)]
    write(
        tmp_path / "a.csv",
        rows,
        last=[f"{row_id},{note}," for row_id, note, _ in irregular_rows],
    )
    assert collect_sorted_rows(read()) == rows + irregular_rows


@pytest.mark.parametrize("values", [SINGLE_LINE_VALUES, MULTILINE_VALUES])
@pytest.mark.parametrize(
    "fault", [{"header": "id,remark,note"}, {"last": ["x,a,b"]}, {"last": ["1,a,b,c"]}]
)
def test_large_file_read_fails_on_header_mismatch_or_malformed_record(
    read, tmp_path, values, fault
):
    write(tmp_path / "a.csv", make_random_rows(values), **fault)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read().collect()
