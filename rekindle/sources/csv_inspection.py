"""Per-file schema validation for CSV sources.

CSV has no type metadata, so types are validated against the data. Each file is parsed as strings and then with the
expected types, using the same reader as the pipeline. A column is mistyped if typed parsing lowers its non-null count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rekindle.sources.files import CSV_DIALECT, group_by_header
from rekindle.sources.inspection import InspectionResult, stray_day
from rekindle.sources.location import Location


def is_csv(file: str) -> bool:
    """Return whether the file has a case-insensitive .csv extension, optionally followed by a compression suffix."""
    return bool(re.search(r"\.csv(\.\w+)?$", file, re.IGNORECASE))


def _collect_file_stats(df: DataFrame, date_cols: Sequence[str]) -> dict[str, Row]:
    """Collect each file's row count (`rows`), non-null counts per column (`known`) and min/max dates (`days`)."""
    date_range = F.array(
        *(agg(name).cast("string") for name in date_cols for agg in (F.min, F.max))
    ).alias("days")
    agg_exprs = (
        F.count("*").alias("rows"),
        F.array(*map(F.count, df.columns)).alias("known"),
        date_range,
    )
    return {
        urlsplit(row.file_path).path: row
        for row in df.groupBy("_metadata.file_path").agg(*agg_exprs).collect()
    }


def _inspect_header_group(
    root: Location,
    header: Sequence[str],
    parts: Sequence[Location],
    expected_schema: StructType,
    dated_by: str,
) -> Iterator[InspectionResult]:
    """Yield an inspection result for each file in a group with the same header."""
    types = {field.name.lower(): field.dataType for field in expected_schema}
    columns = [name.lower() for name in header]
    indices = {
        name: columns.index(name.lower())
        for name in expected_schema.names
        if name.lower() in columns
    }
    missing = tuple(sorted(set(expected_schema.names) - set(indices)))
    extra = tuple(sorted(name for name in header if name.lower() not in types))
    date_cols = [f"c{indices[dated_by]}"] if dated_by in indices else []

    def read_stats(typed: bool) -> dict[str, Row]:
        dtypes = [
            types[name] if typed and name in types else StringType() for name in columns
        ]
        fields = [StructField(f"c{i}", dtype) for i, dtype in enumerate(dtypes)]
        schema = StructType(fields).add("ragged", "string")
        reader = root.spark.read.options(
            **CSV_DIALECT, multiLine=True, columnNameOfCorruptRecord="ragged"
        )
        return (
            _collect_file_stats(
                reader.csv([part.path for part in parts], schema), date_cols
            )
            if header
            else {}
        )

    raw_stats_by_file = read_stats(typed=False)
    typed_stats_by_file = read_stats(typed=True)
    for part in parts:
        if not (raw_stats := raw_stats_by_file.get(part.encoded_path)):
            yield InspectionResult(part.path, 0, missing=missing, extra=extra)
            continue
        typed_counts, malformed_count = (
            typed_stats_by_file[part.encoded_path].known,
            raw_stats.known[-1],
        )
        mistyped = tuple(
            sorted(
                name
                for name, i in indices.items()
                if typed_counts[i] < raw_stats.known[i]
            )
        )
        error = (
            f"{malformed_count} of its rows do not match its header"
            if malformed_count
            else None
        )
        layout = tuple((name, "text") for name in indices)
        mismatched_date = stray_day(
            root, part.encoded_path, typed_stats_by_file[part.encoded_path].days
        )
        yield InspectionResult(
            part.path,
            raw_stats.rows,
            error,
            missing,
            mistyped,
            extra,
            layout,
            mismatched_date,
        )


def inspect_csv(
    root: Location, files: Sequence[str], schema: StructType, dated_by: str = ""
) -> list[InspectionResult]:
    """Validate CSV files under `root` against `schema`. `files` are URIs as returned by `DataFrame.inputFiles`."""
    uri_by_path = {unquote(file): file for file in files}
    groups = group_by_header([Location(root.spark, path) for path in uri_by_path])
    results = (
        result
        for group in groups.items()
        for result in _inspect_header_group(root, *group, schema, dated_by)
    )
    return [result._replace(file=uri_by_path[result.file]) for result in results]
