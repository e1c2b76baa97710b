"""Exceptions that abort a job. Row-level errors are reported as output rows instead."""


class DataError(ValueError):
    """The input data, or a parameter that selects it, is invalid."""


class ModelError(RuntimeError):
    """A saved model is missing, corrupt or incompatible with this library."""


class StoreError(RuntimeError):
    """A store cannot be read, or a new version of it cannot be published."""
