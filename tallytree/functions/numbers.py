"""Numeric column expressions that treat null, NaN and infinity as missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    get,
    greatest,
    lit,
    shiftright,
    sqrt,
    when,
)

# Minimum error variance used as a weight. Prevents division by zero for an error-free series.
VARIANCE_FLOOR = 1e-9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name that comes from the data and may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), as_column(value))


def finite_or_null_sql(name: str) -> str:
    """Return `finite_or_null` as a SQL string, which is cheaper to build for wide tables."""
    return f"if(abs({quoted(name)}) < double('inf'), {quoted(name)}, NULL)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(value, lit(0))


def squared(value: Column | str) -> Column:
    """Return the square of the value."""
    return F.pow(value, 2)


def finite_sum(value: Column | str) -> Column:
    """Aggregate: return the sum of the finite values, or 0 if there are none."""
    return zero_if_null(F.sum(finite_or_null(value)))


def true_fraction(flag: Column | str) -> Column:
    """Aggregate: return the fraction of non-null flags that are true, or null if all are null."""
    return avg(as_column(flag).cast("double"))


def root_mean_square(value: Column | str) -> Column:
    """Aggregate: return the root mean square of the non-null values."""
    return sqrt(avg(squared(value)))


def as_variance(mse: Column | str) -> Column:
    """Convert an MSE to a variance weight, floored at `VARIANCE_FLOOR` and 1 if it is null."""
    return greatest(coalesce(mse, lit(1.0)), lit(VARIANCE_FLOOR))


def array_median(values: Column | str) -> Column:
    """Return the median of a sorted, non-empty array, averaging the middle two for even lengths."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2
