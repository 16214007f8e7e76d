"""Exceptions for job failures that an operator can act on."""


class EbblineError(Exception):
    """Base class for all errors raised explicitly by the library."""


class MissingInputError(EbblineError, FileNotFoundError):
    """A required table or saved artefact does not exist."""


class InvalidDataError(EbblineError, ValueError):
    """The data violates a constraint required for correct results."""


class LoadFailedError(EbblineError):
    """At least one warehouse table failed to load."""


class ConfigurationError(EbblineError):
    """A required setting is missing or invalid."""
