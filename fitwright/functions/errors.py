"""Per-row predictions, losses and errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def predicted_class(margin: Column) -> Column:
    """Return 1 for a positive margin and 0 otherwise."""
    return ((margin > 0) & ~F.isnan(margin)).cast("double")


def probability(margin: Column) -> Column:
    """Convert a margin to a probability with the logistic (sigmoid) function."""
    return 1 / (1 + F.exp(-margin))


def absolute_error(actual: Column, prediction: Column) -> Column:
    """Return the absolute difference between the actual and predicted values."""
    return F.abs(actual - prediction)


def squared_error(actual: Column, prediction: Column) -> Column:
    """Return the squared difference between the actual and predicted values."""
    return F.pow(actual - prediction, 2)


def squared_log_error(actual: Column, prediction: Column) -> Column:
    """Return the squared difference of ``ln(x + 1)``, or null if either value is -1 or less."""
    return squared_error(F.log1p(actual), F.log1p(prediction))
