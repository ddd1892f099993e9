"""Parquet and CSV I/O, with explicit schemas on read and success markers to identify complete outputs."""

from __future__ import annotations

import csv
import io
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from datetime import UTC, datetime
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rekindle.errors import (
    InvalidSourceFileError,
    MissingInputError,
    UnsupportedFormatError,
)
from rekindle.operators.ordering import with_position
from rekindle.operators.rows import union_by_name, union_with_source
from rekindle.sources.inspection import ValidatedParquet
from rekindle.sources.location import Location
from rekindle.sources.schemas import SHEET_SCHEMAS, conformed_columns

SUCCESS_MARKER = "_SUCCESS"
REPLACED_FOLDER = "_replaced"

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_INITIAL_HEADER_BYTES = 1 << 10
_MAX_CONCURRENT_HEADER_READS = 16
_ROW_NUMBERS_PER_SHEET = 1 << 48

# Spreadsheet-compatible CSV dialect (RFC 4180) that preserves leading and trailing whitespace.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Maps schema column names to source column names where they differ.
ColumnMapping = Mapping[str, str]


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read the output of `write_csv`, failing on a malformed row or a header that does not match the schema."""
    strict_options = {"enforceSchema": "false", "mode": "FAILFAST", "multiLine": "true"}
    return spark.read.schema(schema).options(**CSV_DIALECT, **strict_options).csv(path)


def read_csv_as_text(folder: Location) -> DataFrame:
    """Read CSV like `read_csv`, treating every column in the header as a string."""
    fields = [
        StructField(name, StringType()) for name in _read_csv_header(folder.parts()[0])
    ]
    return read_csv(folder.spark, folder.path, StructType(fields))


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source: object
) -> None:
    """Raise on missing columns, which Spark would read as null, making members appear to have no arrears or products."""
    actual_names = {name.lower() for name in actual_columns}
    if missing := [
        name for name in required_columns if name.lower() not in actual_names
    ]:
        raise InvalidSourceFileError(f"{source} lacks the columns {', '.join(missing)}")


def to_source_schema(schema: str, col_map: ColumnMapping | None) -> StructType:
    """Parse a DDL schema and rename its fields to the source column names."""
    fields = StructType.fromDDL(schema)
    return StructType(
        [
            StructField((col_map or {}).get(field.name, field.name), field.dataType)
            for field in fields
        ]
    )


def _detect_format(location: Location) -> str:
    """Return the path's extension, or else the one shared by all its files. Partition directories imply Parquet."""

    def get_suffix(part: Location) -> str:
        return PurePosixPath(part.path).suffix.lower()

    ext = get_suffix(location)
    formats = (
        {ext}
        if ext
        else {
            get_suffix(p) or (".parquet" if "=" in p.name else "")
            for p in location.parts()
        }
    )
    if formats not in ({".csv"}, {".parquet"}):
        raise UnsupportedFormatError(
            f"cannot read {location}: only .csv and .parquet are supported"
        )
    return formats.pop()


def _read_csv_header(part: Location) -> list[str]:
    """Read the first record, increasing the read size until a second record or EOF confirms that it is complete."""
    size = _INITIAL_HEADER_BYTES
    while True:
        head_bytes = part.read_start(size)
        records = filter(
            None,
            csv.reader(
                io.StringIO(head_bytes.decode("utf-8-sig", "replace"), newline="")
            ),
        )
        header = next(records, [])
        if len(head_bytes) < size or next(records, None):
            return header
        size *= 4


def group_by_header(parts: Sequence[Location]) -> dict[tuple[str, ...], list[Location]]:
    """Group CSV files by header, reading the headers concurrently."""
    groups = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
        for part, header in zip(parts, pool.map(_read_csv_header, parts), strict=True):
            groups[tuple(header)].append(part)
    return groups


def build_csv_scans(
    parts: Sequence[Location], schema: StructType, free_text: bool, label: str | None
) -> list[DataFrame]:
    """Build one scan per distinct header. If a required column is missing, raise an error naming the file."""
    groups = group_by_header(parts)
    types = {field.name.lower(): field.dataType for field in schema}
    for header, (first_part, *_) in groups.items():
        require_columns(
            header, schema.names, f"{first_part} of {label}" if label else first_part
        )

    def build_scan(header: Sequence[str], paths: list[str]) -> DataFrame:
        # Extra columns may have empty or duplicate names, so name them by position.
        names = (
            name if name.lower() in types else f"unused {i}"
            for i, name in enumerate(header)
        )
        read_schema = StructType(
            [StructField(name, types.get(name.lower(), StringType())) for name in names]
        )
        return (
            parts[0]
            .spark.read.options(**CSV_DIALECT)
            .csv(paths, read_schema, mode="FAILFAST", multiLine=free_text)
        )

    return [
        build_scan(header, [part.path for part in group])
        for header, group in groups.items()
    ]


def read_file(
    spark: SparkSession,
    path: str,
    schema: str,
    col_map: ColumnMapping | None = None,
    *,
    free_text: bool = True,
    with_place: bool = False,
    label: str | None = None,
) -> DataFrame:
    """Read the `schema` columns from a file or directory, detecting the format from the case-insensitive extension.

    Extra columns are ignored. Every part file is validated, and errors include `label` and the invalid file's path.
    `free_text` allows multiline CSV values, so each file is read by a single task; otherwise CSV files are splittable.
    `with_place` adds a sort key column, `place`, that orders rows by file name and then by position in the file.
    """
    location = Location(spark, path)
    source_schema = to_source_schema(schema, col_map)
    if not location.exists():
        raise MissingInputError(f"input {location} does not exist")
    if _detect_format(location) == ".csv":
        scans = build_csv_scans(
            location.parts(), source_schema, free_text or with_place, label
        )
        row_id = F.monotonically_increasing_id()
    else:
        scans, row_id = ValidatedParquet(location, source_schema, label).scans(
            [location]
        ), F.col("_metadata.row_index")
    if not scans:
        raise MissingInputError(f"input {location} has no files")
    file_name = decode_uri_name(F.col("_metadata.file_name"))
    sort_cols = (
        [F.struct(file_name.alias("file"), row_id.alias("serial")).alias("place")]
        if with_place
        else []
    )
    return union_by_name(
        scan.select(*conformed_columns(scan, schema, col_map), *sort_cols)
        for scan in scans
    )


def decode_uri_name(encoded: Column) -> Column:
    """Decode a percent-encoded file or directory name, preserving literal plus signs."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def _blanks_as_null(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.nullif(name, F.lit(""))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def read_manual_file(
    spark: SparkSession, path: str, schema: str, col_map: ColumnMapping | None = None
) -> DataFrame:
    """Read a manually maintained CSV or Parquet file. Empty strings become null; other text is unchanged."""
    return _blanks_as_null(read_file(spark, path, schema, col_map))


def read_numbered_sheets(
    spark: SparkSession, paths: Mapping[str, str], col_maps: Mapping[str, ColumnMapping]
) -> DataFrame:
    """Union both manual sheets, adding the `sheet` name and a per-sheet `position` ordered by file name, then row."""

    def read_numbered_sheet(sheet: str) -> DataFrame:
        df = read_file(
            spark,
            paths[sheet],
            SHEET_SCHEMAS[sheet],
            col_maps.get(sheet),
            with_place=True,
        )
        return with_position(_blanks_as_null(df), ["place"]).drop("place")

    return union_with_source(
        {sheet: read_numbered_sheet(sheet) for sheet in SHEET_SCHEMAS}, "sheet"
    )


def read_sheets(
    spark: SparkSession,
    clv_path: str,
    reactivations_path: str,
    col_maps: Mapping[str, ColumnMapping] | None = None,
) -> DataFrame:
    """Read both manual sheets into one `sheet_rows` table, where `row_no` preserves each sheet's row order."""
    sheets_df = read_numbered_sheets(
        spark, {"clv": clv_path, "reactivations": reactivations_path}, col_maps or {}
    )
    row_no = F.col("position") + F.when(F.col("sheet") == "clv", 0).otherwise(
        _ROW_NUMBERS_PER_SHEET
    )
    return sheets_df.select(row_no.alias("row_no"), "*").drop("position")


def archive_output(folder: Location) -> Location:
    """Move an outdated output to the sibling `_replaced` directory, which readers ignore. Nothing is deleted."""
    archive_dir = (
        folder.parent
        / REPLACED_FOLDER
        / f"{folder.name}.{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    )
    folder.move_to(archive_dir)
    return archive_dir


def promote_staged_output(staging_dir: Location, folder: Location) -> None:
    """Archive any existing output and rename `staging_dir` to `folder`, rolling back if the rename fails."""
    archive_dir = archive_output(folder) if folder.exists() else None
    try:
        staging_dir.move_to(folder)
    finally:
        if archive_dir and not folder.exists():
            archive_dir.move_to(folder)


@contextmanager
def replacing(folder: Location) -> Iterator[Location]:
    """Yield a staging directory that replaces `folder` on success. A failed write leaves `folder` unchanged."""
    staging_dir = folder.parent / f"_draft-{uuid.uuid4().hex}"
    yield staging_dir
    promote_staged_output(staging_dir, folder)


def list_stale_outputs(folder: Location) -> list[Location]:
    """List the archive directory in `folder` and any staging or temporary directories left by interrupted writes."""
    return [
        folder / name
        for name in folder.children(f"{{{REPLACED_FOLDER},_draft-*,_temporary}}")
    ]


def write_parquet(
    rows: DataFrame, folder: Location, *, replace: bool = False
) -> DataFrame:
    """Write `rows` as Parquet and read them back. `folder` must not exist unless `replace` is set."""
    with replacing(folder) if replace else nullcontext(folder) as target:
        rows.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(target.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def write_csv(rows: DataFrame, folder: Location, *, replace: bool = False) -> None:
    """Write one UTF-8 CSV file per partition, named in partition order. `replace` works as in `write_parquet`."""
    with replacing(folder) if replace else nullcontext(folder) as target:
        rows.write.options(**_SUCCESS_MARKER_OPTIONS, **CSV_DIALECT).csv(target.path)


def is_finished(folder: Location) -> bool:
    return (folder / SUCCESS_MARKER).exists()
