"""Exceptions that callers are expected to handle."""


class MusterError(Exception):
    """Base class for all exceptions that this library raises explicitly."""


class InvalidSetting(MusterError, ValueError):
    """A parameter is unknown, missing, malformed or in conflict with another."""


class SchemaMismatch(MusterError, ValueError):
    """A declared column is missing from a table or has the wrong data type."""


class EmptyPull(MusterError):
    """A pull found no shifts or no recipients, so nothing was published."""


class NotPublished(MusterError, LookupError):
    """A stored table, list or model has no committed version."""


class WriteConflict(MusterError):
    """A concurrent writer modified the table first. This write had no effect and can be retried."""


class ListReplaced(MusterError):
    """The list or draft about to be published was superseded by a later pull."""
