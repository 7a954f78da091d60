"""Exception types that callers may want to handle separately."""


class DataQualityError(ValueError):
    """The input failed a data quality check: missing columns, too few rows or out-of-range values."""


class IncompleteModelError(ValueError):
    """A saved model or release is missing a required component."""


class SizeLimitExceededError(ValueError):
    """A table that must be small exceeds its size limit."""


class LostOutputError(RuntimeError):
    """Output that was marked complete no longer exists."""
