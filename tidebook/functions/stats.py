"""Row-wise statistics and outlier fences."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

Number = TypeVar("Number", float, Column)

QUARTILES = (0.25, 0.5, 0.75)
IQR_MULTIPLIER = 1.5


def tukey_fences(
    q1: Number, q3: Number, multiplier: float = IQR_MULTIPLIER
) -> tuple[Number, Number]:
    """Return Tukey's lower and upper fences, for scalars or columns."""
    margin = (q3 - q1) * multiplier
    return q1 - margin, q3 + margin


def count_non_null(values: Sequence[Column]) -> Column:
    """Count the non-null values in each row."""
    return _total(value.isNotNull().cast("int") for value in values)


def mean_across(values: Sequence[Column]) -> Column:
    """Return the row-wise mean, ignoring nulls."""
    return F.try_divide(_total(map(F.zeroifnull, values)), count_non_null(values))


def std_across(values: Sequence[Column], mean: Column) -> Column:
    """Return the row-wise sample standard deviation around ``mean``.

    The result is null for fewer than two non-null values and exactly 0 if they are all equal.
    """
    count = count_non_null(values)
    deviations = [value - mean for value in values]
    sum_of_squares = _total(
        F.zeroifnull(deviation * deviation) for deviation in deviations
    )
    return (
        F.when(count < 2, None)
        .when(F.least(*values) == F.greatest(*values), 0.0)
        .otherwise(F.sqrt(sum_of_squares / (count - 1)))
    )


def _total(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)
