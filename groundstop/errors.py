"""Exceptions for failures that a warehouse operator can act on."""


class WarehouseError(Exception):
    """Base class of the errors this package raises."""


class MissingDeliveryError(WarehouseError):
    """The landing folder contains no file for the requested load."""


class InvalidLayoutError(WarehouseError):
    """Delivered files are laid out or were modified such that a correction would be missed."""


class KeyViolationError(WarehouseError):
    """A table has null or duplicate keys, or a history table's intervals are not contiguous."""


class WriteConflictError(WarehouseError):
    """A table or its input changed while a write was being prepared."""
