"""Exceptions raised by panelspark jobs."""


class PanelsparkError(Exception):
    """Base class for errors explicitly raised by this package."""


class MissingInputError(PanelsparkError, FileNotFoundError):
    """An input does not exist, or was left half-written."""


class InvalidInputError(PanelsparkError, ValueError):
    """An input violates a required constraint, such as unique keys or a balanced panel."""


class ConvergenceError(PanelsparkError, ArithmeticError):
    """An iterative fit failed to converge."""
