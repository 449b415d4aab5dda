"""Statistical models of memory, effort and study habits."""


class ConvergenceError(ArithmeticError):
    """Raised when a model fit fails to converge to the required tolerance."""
