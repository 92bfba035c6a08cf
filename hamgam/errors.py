"""Exceptions that callers can recover from."""


class InvalidRequestError(ValueError):
    """Raised when a job receives an invalid or unsupported request."""


class DeliveryAbortedError(RuntimeError):
    """Raised when a delivery fails partway. Responses so far are persisted, and the next delivery sends the rest."""
