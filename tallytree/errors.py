"""Exceptions for expected job failures, raised with actionable messages."""


class InputError(ValueError):
    """An input table or declared hierarchy is invalid."""


class ConfigurationError(ValueError):
    """A setting is missing or conflicts with state saved by a previous run."""


class ReconciliationError(RuntimeError):
    """Reconciled forecasts failed validation and were not published."""
