"""Tests for reading CSV exports."""

import pytest

from castledger.schemas import ACTORS_HEADER, DIRECTORS_HEADER
from castledger.sources.exports import (
    MissingColumnsError,
    parse_csv_lines,
    read_csv,
    read_people,
    with_line_order,
)
from tests.comparing import as_multiset
from tests.samples import write_exports

# Synthetic, deliberately malformed CSV lines mapped to their expected fields (None if the line is skipped).
CSV_LINE_CASES = {
    '0,1,"Lee, Jr.", Ann ,F,1999': ("0", "1", "Lee, Jr.", " Ann ", "F", "1999"),
    '1,"",,"Di ""Dee""",F,': ("1", None, None, 'Di "Dee"', "F", None),
    '2,3,"back\\",x': ("2", "3", "back\\", "x", None, None),
    "3,4,a,b,F,2000,extra,fields": ("3", "4", "a", "b", "F", "2000"),
    "4,5,a,b,F,2000" + ",x" * 30_000: ("4", "5", "a", "b", "F", "2000"),
    "#5,007": ("#5", "007", None, None, None, None),
    ",,,,,": (None,) * 6,
    ",".join(ACTORS_HEADER): ACTORS_HEADER,
    "": None,
    " \t": None,
}


def test_read_csv_and_parse_csv_lines_return_same_rows(
    spark, tmp_path, either_ansi_mode
):
    path = tmp_path / "actors.csv"
    path.write_text("\n".join([",".join(ACTORS_HEADER), *CSV_LINE_CASES]))
    lines_df = spark.createDataFrame(
        [(line,) for line in CSV_LINE_CASES], "line string"
    )
    expected = as_multiset([row for row in CSV_LINE_CASES.values() if row])
    assert as_multiset(read_csv(spark, str(path))) == expected
    assert as_multiset(parse_csv_lines(lines_df, ACTORS_HEADER)) == expected


def test_unclosed_quote_does_not_affect_other_lines(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_text('id,name\n1,"Ann\n2,Bo\n')
    names_by_id = dict(read_csv(spark, str(path)).collect())
    assert names_by_id.keys() == {"1", "2"} and names_by_id["2"] == "Bo"


def test_schema_uses_header_names_and_string_types(spark, tmp_path):
    directors_df = read_people(spark, write_exports(tmp_path).directors)
    assert directors_df.dtypes == [(name, "string") for name in DIRECTORS_HEADER]


@pytest.mark.parametrize("first", ["", "_c0"])
def test_rejects_file_with_different_column_order(spark, tmp_path, first):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(f"{first},id,year\n#0,1,1999\n")
    assert (
        read_csv(spark, str(tmp_path)).select("_c0", "id", "year").collect()
        == [("#0", "1", "1999")] * 2
    )
    (tmp_path / "c.csv").write_text(f"{first},year,id\n0,2001,2\n")
    with pytest.raises(Exception, match="c.csv"):
        read_csv(spark, str(tmp_path)).select("id").collect()


def test_error_lists_missing_columns(spark, tmp_path):
    with pytest.raises(
        MissingColumnsError, match="genres.csv lacks the columns .*first_name.*gender"
    ):
        read_people(spark, write_exports(tmp_path).genres)


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 300)
    (tmp_path / "a.csv").write_text("\n".join(["n", *map(str, range(100))]))
    (tmp_path / "b.csv").write_text("\n".join(["n", *map(str, range(100, 600))]))
    ordered_df = with_line_order(read_csv(spark, str(tmp_path))).orderBy("line_no")
    assert [int(row.n) for row in ordered_df.collect()] == list(range(600))
