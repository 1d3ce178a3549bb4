import csv
import io
import random

import pytest
from pyspark.errors import SparkRuntimeException

from nestmill.sinks import write_files
from nestmill.sources import parse_csv_lines, read_csv, write_line_files
from nestmill.sources.line_tables import LINE_TABLE_SCHEMA
from tests.support import to_multiset, list_data_files


def make_line_table(spark, files):
    """Build a line table with rows in reverse order and widely spaced line IDs."""
    lines = [(name, line) for name, content in files.items() for line in content]
    numbered_lines = [(index * 10**9, *line) for index, line in enumerate(lines)]
    return spark.createDataFrame(numbered_lines[::-1], LINE_TABLE_SCHEMA)


def test_long_file_is_split_into_parts_with_headers(spark, tmp_path):
    records = [(str(number), "x") for number in range(25)]
    lines_df = make_line_table(
        spark, {"long.csv": ["a,b", *map(",".join, records)], "none.csv": ["a,b"]}
    )
    paths = write_line_files(
        lines_df, str(tmp_path / "files"), header=True, lines_per_part=10
    )
    assert paths == [str(tmp_path / "files")]
    assert [part.read_text()[:4] for part in list_data_files(tmp_path)] == ["a,b\n"] * 4
    assert to_multiset(read_csv(spark, paths)) == to_multiset(records)


def test_only_first_line_of_each_file_is_treated_as_header(spark):
    files = {
        "one": ["a (x),b", "1,2", "a (x),b"],
        "two": ['"a (x)","b"', '"a (x),b"', "3,"],
    }
    parsed_df = parse_csv_lines(make_line_table(spark, files), ["a (x)", "b"])
    assert to_multiset(parsed_df) == to_multiset(
        [("1", "2"), ("a (x)", "b"), ("3", None)]
    )


def test_special_characters_round_trip_through_csv_readers_and_writer(spark, tmp_path):
    # The field values are synthetic, generated from characters that parsers treat specially.
    rng, alphabet = random.Random(1), "a \t,\"'\\#\0\x85\ufeff\uffff😀"
    fields = [
        "".join(rng.choices(alphabet, k=rng.randrange(4))) or None for _ in range(6000)
    ]
    records = list(zip(fields[::2], fields[1::2]))
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([("a", "b"), *records])
    lines_df = make_line_table(spark, {"garbled": buffer.getvalue().split("\n")})

    parsed_df = parse_csv_lines(lines_df, ["a", "b"])
    paths = write_line_files(lines_df, str(tmp_path / "files"), header=True)
    assert to_multiset(parsed_df) == to_multiset(records)
    assert to_multiset(read_csv(spark, paths)) == to_multiset(records)
    assert to_multiset(
        write_files(parsed_df, str(tmp_path / "written"), "csv")
    ) == to_multiset(records)


def test_header_mismatch_error_includes_file_name(spark):
    lines_df = make_line_table(
        spark, {"good": ["a,b", "1,2"], "swapped": ["b,a", "a,b"]}
    )
    with pytest.raises(
        SparkRuntimeException, match="swapped does not start with the header"
    ):
        parse_csv_lines(lines_df, ["a", "b"]).collect()
