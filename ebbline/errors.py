"""Custom exceptions raised by jobs."""


class SchemaError(ValueError):
    """A declared input column is missing or has the wrong type."""


class ConvergenceError(RuntimeError):
    """An iterative method did not converge to within its tolerance."""


class DataCheckError(RuntimeError):
    """A data quality check required by a job failed."""
