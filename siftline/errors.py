"""Exceptions raised when a job's input or output fails validation."""


class InputError(ValueError):
    """Raised for invalid input, such as missing columns, duplicate keys or no valid rows."""


class VerificationError(RuntimeError):
    """Raised when a job's output fails its verification checks."""
