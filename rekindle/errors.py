"""Job exceptions. Each aborts the run before it can publish misleading output."""


class RekindleError(Exception):
    """Base class for all errors explicitly raised by this library."""


class ConfigError(RekindleError, ValueError):
    """A setting is missing, unknown or invalid."""


class MissingInputError(RekindleError, FileNotFoundError):
    """A source, stored stage or model version is missing or only partially written."""


class InvalidSourceFileError(MissingInputError):
    """A source file is unreadable, is missing a declared column, or has an incompatible column type."""


class UnsupportedFormatError(RekindleError, ValueError):
    """An input file has an unsupported extension."""


class EmptyPopulationError(RekindleError):
    """A run found no inactive members, which suggests a missing status load."""


class IncompleteSnapshotError(RekindleError):
    """None of the recent snapshots of a source is complete enough for scoring."""


class FitError(RekindleError):
    """The training data produced bounds or thresholds that cannot be used for scoring."""


class ConcurrentWriteError(RekindleError):
    """A concurrent write replaced the same output first, so this write was not committed."""


class VersionExistsError(RekindleError, FileExistsError):
    """A model version is already published; versions are never overwritten."""
