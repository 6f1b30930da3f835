"""Exceptions raised by lake jobs."""


class LakeError(Exception):
    """Base class for all errors in this package."""


class MissingSettingError(LakeError):
    """A required session or lake setting is missing."""


class MissingTableError(LakeError):
    """A required table has never been written."""


class MissingSnapshotError(LakeError):
    """Bronze has no snapshot for a requested year."""


class MissingCheckpointError(LakeError):
    """A stream has already written output, but its checkpoint is missing."""


class RunFailedError(LakeError):
    """A run finished, but some of its items failed."""


class IncompleteWriteError(LakeError):
    """A table may contain a mix of old and new partitions because a write is in progress or was interrupted."""
