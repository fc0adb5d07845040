"""Custom exceptions raised by the jobs."""


class DataQualityError(ValueError):
    """Raised when data fails a quality check. The target table is left unchanged."""


class WarehouseError(RuntimeError):
    """Raised when an operation is invalid for the current warehouse state."""
