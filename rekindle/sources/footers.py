"""Read Parquet footer metadata without scanning any rows.

Spark infers one schema per directory and does not expose per-file schemas. For small file sets, driver threads read
the footers through the Hadoop file system. Large sets are distributed across Spark tasks, and any file that Arrow
cannot open there falls back to the driver threads, so both approaches give the same result.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from rekindle.session import create_local_df
from rekindle.sources.location import Location

FILES_PER_TASK = 1000

_MAX_THREADS = 16
_PARQUET_MAGIC = b"PAR1"
# Spark widens unsigned integers to these types on read.
_UNSIGNED_TO_SPARK_TYPE = {
    "uint8": "smallint",
    "uint16": "int",
    "uint32": "bigint",
    "uint64": "decimal(20,0)",
}

# Pickle this module by value so that executors need Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Footer(NamedTuple):
    """A file's row count and schema (`columns`, a JSON object of Spark type names), or its read error (`problem`).

    `dates` is a JSON object with the min and max of each date column, based on the available row group statistics.
    """

    row_count: int | None
    columns: str | None
    problem: str | None = None
    dates: str = "{}"


def _to_spark_type_name(kind: pa.DataType) -> str:
    """Return the Spark type name, or the Arrow type name if Spark cannot read the type."""
    if pa.types.is_timestamp(kind) and kind.unit == "ns":
        return str(kind)
    try:
        return (
            _UNSIGNED_TO_SPARK_TYPE.get(str(kind))
            or from_arrow_type(kind, prefer_timestamp_ntz=True).simpleString()
        )
    except TypeError:
        return str(kind)


def _extract_date_ranges(metadata: pq.FileMetaData) -> dict[str, list[str]]:
    def get_date_range(col_index: int) -> list[str]:
        row_group_stats = (
            metadata.row_group(i).column(col_index).statistics
            for i in range(metadata.num_row_groups)
        )
        epoch_days = sorted(
            day
            for s in row_group_stats
            if s and s.has_min_max
            for day in (s.min_raw, s.max_raw)
        )
        return [
            str(np.datetime64(day, "D")) for day in epoch_days[:1] + epoch_days[-1:]
        ]

    leaf_columns = enumerate(metadata.schema)
    return {
        col.path.lower(): get_date_range(i)
        for i, col in leaf_columns
        if col.logical_type.type == "DATE"
    }


def _parse_footer(metadata: pq.FileMetaData) -> Footer:
    types = {
        field.name: _to_spark_type_name(field.type)
        for field in metadata.schema.to_arrow_schema()
    }
    int96_overrides = {
        col.path: "timestamp" for col in metadata.schema if col.physical_type == "INT96"
    }
    columns = {name: int96_overrides.get(name, dtype) for name, dtype in types.items()}
    return Footer(
        metadata.num_rows,
        json.dumps(columns),
        dates=json.dumps(_extract_date_ranges(metadata)),
    )


def _fetch(file: Location) -> Footer:
    try:
        trailer = file.read_end(8)
        if not trailer.endswith(_PARQUET_MAGIC):
            return Footer(None, None, "it is cut short or is not Parquet")
        footer_bytes = file.read_end(int.from_bytes(trailer[:4], "little") + 8)
        return _parse_footer(
            pq.read_metadata(pa.BufferReader(_PARQUET_MAGIC + footer_bytes))
        )
    except Py4JJavaError as error:
        return Footer(None, None, error.java_exception.toString())
    except (OSError, pa.ArrowException) as error:
        return Footer(None, None, str(error).strip())


def _fetch_partition_footers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Read footers on an executor. The files share a file system, so skip the rest of a batch if it is unreachable."""
    for files in (batch["file"].to_pylist() for batch in batches):
        rows = []
        with suppress(OSError, pa.ArrowException):
            fs, first_path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", files[0]))
            for file in files:
                with suppress(pa.ArrowInvalid):
                    path = unquote(file).removeprefix(
                        unquote(files[0]).removesuffix(first_path)
                    )
                    footer = _parse_footer(pq.read_metadata(path, filesystem=fs))
                    rows.append((file, footer.row_count, footer.columns, footer.dates))
        if rows:
            yield pa.record_batch(
                list(map(pa.array, zip(*rows, strict=True))),
                ["file", "rows", "columns", "dates"],
            )


def read_footers(spark: SparkSession, files: Sequence[str]) -> dict[str, Footer]:
    """Read the footers of one source's files, keyed by URI as returned by `DataFrame.inputFiles`."""
    footers = {}
    if len(files) > FILES_PER_TASK:
        files_df = create_local_df(spark, zip(files), "file string").repartition(
            len(files) // FILES_PER_TASK + 1
        )
        rows = files_df.mapInArrow(
            _fetch_partition_footers,
            "file string, rows long, columns string, dates string",
        ).collect()
        footers = {
            file: Footer(count, sys.intern(columns), dates=dates)
            for file, count, columns, dates in rows
        }
    pending = [file for file in files if file not in footers]
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        footers.update(
            zip(
                pending,
                pool.map(_fetch, (Location(spark, unquote(uri)) for uri in pending)),
                strict=True,
            )
        )
    return footers
