"""Exceptions that abort a load."""


class WarehouseError(RuntimeError):
    """Base class for data and table errors raised by this library."""


class ReconciliationError(WarehouseError):
    """Source and target row counts do not match."""


class TableConflictError(WarehouseError):
    """A write conflicts with the current state of the target table."""


class LoadOrderError(WarehouseError):
    """An extract is older than one that is already loaded."""


class SourceLayoutError(WarehouseError):
    """The source is missing a required table or column."""


def reconcile_row_counts(label: str, expected: int, actual: int) -> None:
    """Raise `ReconciliationError` if the row counts differ."""
    if expected != actual:
        raise ReconciliationError(f"{label}: expected {expected} rows, found {actual}")
