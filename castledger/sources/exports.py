"""Readers for the catalogue's CSV exports. All columns are read as strings, with no type inference or casting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castledger.functions.text import empty_as_null, is_blank
from castledger.schemas import GENRE_COLUMNS, PEOPLE_COLUMNS, STRING, schema_of
from castledger.sources.locations import NO_FILE_AGE_LIMIT_OPTIONS

# Quoting follows RFC 4180: a quote inside a field is doubled, and a backslash is a literal character.
# Short lines are padded with nulls and extra fields are ignored, but Spark fails on a line with more fields
# than ``maxColumns``, a limit that a file with missing line breaks can easily exceed.
CSV_DIALECT = {"escape": '"', "mode": "PERMISSIVE", "maxColumns": "500000"}


class MissingColumnsError(ValueError):
    """Raised when an export is missing a required column."""


def require_columns(
    df: DataFrame, required_cols: Sequence[str], source: str
) -> DataFrame:
    """Return ``df``, or raise ``MissingColumnsError`` listing the required columns missing from ``source``."""
    present_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in required_cols if name not in present_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{source} lacks the columns {missing_cols}; it has {df.columns}"
        )
    return df


def read_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a CSV file with a header, or a folder of files with the same header, as string columns.

    Empty fields are null, spaces are kept, blank lines are skipped, and a blank header is named by
    its position, as in ``_c0``. If the position of a required column differs between files, the job
    fails instead of misreading the data. ``options`` are passed to Spark's CSV reader.
    """
    dialect = {**CSV_DIALECT, **options}
    col_names = header = spark.read.options(**dialect).csv(path, header=True).columns
    if any(name == f"_c{index}" for index, name in enumerate(col_names)):
        # Spark validates each file's header against the schema, so a blank name must stay blank in the schema.
        raw_header = tuple(
            spark.read.options(**dialect)
            .csv(path, schema=_text_schema(col_names))
            .first()
        )
        header = [
            "" if raw_name is None and raw_header.count(None) == 1 else name
            for name, raw_name in zip(col_names, raw_header)
        ]
    reader = spark.read.options(**dialect)
    df = reader.csv(path, schema=_text_schema(header), header=True, enforceSchema=False)
    return df if header == col_names else df.toDF(*col_names)


def stream_csv(
    spark: SparkSession, folder: str, header: Sequence[str], **options: str
) -> DataFrame:
    """Stream CSV files with headers from a folder as string columns, reading each file once.

    If the position of a required column differs from ``header``, the stream fails instead of misreading the file.
    """
    reader = spark.readStream.options(
        **{**CSV_DIALECT, **NO_FILE_AGE_LIMIT_OPTIONS, **options}
    )
    return reader.csv(
        folder, schema=_text_schema(header), header=True, enforceSchema=False
    )


def parse_csv_lines(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Replace the ``line`` column with its parsed fields, using the same rules as ``read_csv``."""
    passthrough_cols = [name for name in lines.columns if name != "line"]
    record = F.from_csv("line", _text_schema(header).simpleString(), CSV_DIALECT)
    return (
        lines.filter(~is_blank(F.col("line")))
        .withColumn("record", record)
        .select(
            *passthrough_cols,
            *[empty_as_null(F.col("record")[name]).alias(name) for name in header],
        )
    )


def _text_schema(header: Sequence[str]) -> StructType:
    return schema_of(**dict.fromkeys(header, STRING))


def read_people(spark: SparkSession, path: str) -> DataFrame:
    """Read an actors or directors export and validate that it has the required columns."""
    return require_columns(read_csv(spark, path), PEOPLE_COLUMNS, path)


def with_line_order(df: DataFrame) -> DataFrame:
    """Add ``line_no``, a sort key ordering rows by file path, then line. ``df`` must be read directly from files."""
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    return df.withColumn("line_no", sort_key)


def read_genres(spark: SparkSession, path: str) -> DataFrame:
    """Read a genres export and validate that it has the required columns."""
    return require_columns(read_csv(spark, path), GENRE_COLUMNS, path)


@dataclass(frozen=True)
class ExportPaths:
    """Paths to the three CSV exports."""

    directors: str
    actors: str
    genres: str


@dataclass(frozen=True)
class Exports:
    """The three exports as DataFrames of string columns."""

    directors: DataFrame
    actors: DataFrame
    genres: DataFrame


def compute_load_id(spark: SparkSession, paths: ExportPaths) -> str:
    """Compute a deterministic load id from the files' paths, sizes and modification times."""
    files = spark.read.load(
        [paths.directors, paths.actors, paths.genres],
        "binaryFile",
        recursiveFileLookup=True,
    )
    digest = files.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]
    return f"exports-{digest}"


def read_exports(spark: SparkSession, paths: ExportPaths) -> Exports:
    """Read all three exports up front, so that an invalid header is detected before anything is written."""
    return Exports(
        directors=read_people(spark, paths.directors),
        actors=read_people(spark, paths.actors),
        genres=read_genres(spark, paths.genres),
    )
