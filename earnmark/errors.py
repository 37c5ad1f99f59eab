"""User-facing exceptions that job operators are expected to act on."""


class EarnmarkError(Exception):
    """Base class for all earnmark errors."""


class MissingInputError(EarnmarkError):
    """One or more inputs of a job do not exist."""


class SchemaMismatchError(EarnmarkError):
    """A table's columns or types do not match its declared schema."""


class QualityCheckError(EarnmarkError):
    """Silver failed its quality checks, so nothing was published from it."""


class ConcurrentWriteError(EarnmarkError):
    """Another writer committed a version of the table first."""


class ConvergenceError(EarnmarkError):
    """An iterative fit did not converge within its iteration limit."""
