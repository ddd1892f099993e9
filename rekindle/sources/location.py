"""Path abstraction for any file system Spark is configured to use: local disk, HDFS or an object store."""

from __future__ import annotations

import uuid
from contextlib import closing
from datetime import UTC, datetime
from functools import cached_property
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

from rekindle.errors import ConfigError

# Maps directory names generated by this process to their base paths. Only these directories may be discarded.
_own_names: dict[str, str] = {}


class Location:
    """A file or directory path, with the file system operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        # Spark treats wildcards literally on write but expands them as globs on read.
        if not self.path or set(self.path) & set("*?[]{}"):
            raise ConfigError(
                f"{path!r} must be a path below the root of its file system, without wildcards"
            )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(
            self.spark, self.path.rpartition("/")[0] if "/" in self.path else "."
        )

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def encoded_path(self) -> str:
        """The percent-encoded absolute path, as it appears in Spark's file URIs."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().getRawPath()

    def names_below(self, uri: str) -> list[str]:
        """Return the decoded path segments of `uri` relative to this location, including the file name."""
        return unquote(urlsplit(uri).path.removeprefix(self.encoded_path)).split("/")[
            1:
        ]

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def children(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names that match a glob pattern, or an empty list if this is not a directory."""
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        if not self._file_system.isDirectory(self._hadoop_path):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path, glob_filter)
        )

    def parts(self) -> list[Location]:
        """List this file alone, or this directory's entries sorted by name, excluding markers and hidden files."""
        return (
            [self]
            if self.is_file()
            else [self / name for name in self.children("[!_.]*")]
        )

    def own_name(self, prefix: str) -> str:
        """Generate a unique name for directories under this location and register it as owned by this process."""
        name = f"{prefix}{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        _own_names[name] = self.path
        return name

    def discard_if_own(self) -> bool:
        """Delete this directory if this process registered it through `own_name`. Return whether it was deleted."""
        is_owned = self.name in _own_names and self.path.startswith(
            f"{_own_names[self.name]}/"
        )
        return is_owned and self._file_system.delete(self._hadoop_path, True)

    def touch(self) -> None:
        self._file_system.createNewFile(self._hadoop_path)

    def make_temporary_folder(self) -> None:
        """Create this directory and mark it for deletion on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(target.path)

    def read_start(self, size: int) -> bytes:
        """Read up to `size` bytes from the start of this file, decompressing if its extension matches a codec."""
        codec_factory = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._file_system.getConf()).getCodec(self._hadoop_path)
        raw_stream = self._file_system.open(self._hadoop_path)
        with closing(
            raw_stream if codec is None else codec.createInputStream(raw_stream)
        ) as stream:
            return bytes(stream.readNBytes(size))

    def read_end(self, size: int) -> bytes:
        """Read up to `size` bytes from the end of this file."""
        file_size = self._file_system.getFileStatus(self._hadoop_path).getLen()
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            stream.seek(max(0, file_size - size))
            return bytes(stream.readAllBytes())

    def read_text(self) -> str:
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def publish_text(self, text: str) -> None:
        """Write `text` to a staging file and rename it into place, so readers never see a partial write."""
        staging_file = Location(self.spark, f"{self.path}.draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(staging_file._hadoop_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        staging_file.move_to(self)
