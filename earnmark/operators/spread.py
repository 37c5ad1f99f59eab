"""Mean and standard deviation of monetary values, precise enough for outlier detection."""

import math
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnmark.functions.money import COMMISSION

_DECIMAL_PLACES = 9
_SCALE_FACTOR = 10**_DECIMAL_PLACES


@dataclass(frozen=True)
class Moments:
    """Count, sum and sum of squares of values scaled to integers in units of 1e-9."""

    count: int
    total: int
    squares: int

    @property
    def _scatter(self) -> int:
        return self.count * self.squares - self.total**2

    @property
    def varies(self) -> bool:
        """Whether there are at least two distinct values."""
        return self._scatter > 0

    @property
    def mean(self) -> float:
        """The mean; requires at least one value."""
        return self.total / (self.count * _SCALE_FACTOR)

    @property
    def deviation(self) -> float:
        """The sample standard deviation; requires at least two values."""
        return (
            math.sqrt(self._scatter / (self.count * (self.count - 1))) / _SCALE_FACTOR
        )

    def fences(self, num_stddevs: float) -> tuple[Decimal, Decimal]:
        """Return the inclusive lower and upper bounds at `num_stddevs` standard deviations from the mean."""
        squared_half_width = (
            Fraction(str(num_stddevs)) ** 2
            * self.count
            * self._scatter
            / (self.count - 1)
        )
        half_width = math.isqrt(math.floor(squared_half_width))
        lower_bound = -((half_width - self.total) // self.count)
        upper_bound = (self.total + half_width) // self.count
        return Decimal(f"{lower_bound}e-{_DECIMAL_PLACES}"), Decimal(
            f"{upper_bound}e-{_DECIMAL_PLACES}"
        )


def compute_moments(frame: DataFrame, column: str) -> Moments:
    """Aggregate the non-null values of a decimal column in one pass.

    Squaring a value would exceed the 38-digit decimal precision, so it is split into an integer
    part i and a fractional part f. The terms i*i, i*f and f*f all fit and are summed separately.
    """
    value = F.col(column).cast(COMMISSION)
    int_part = F.floor(value).cast("decimal(18,0)")
    frac_part = (value - int_part).cast(f"decimal({_DECIMAL_PLACES},{_DECIMAL_PLACES})")
    terms = (value, int_part * int_part, int_part * frac_part, frac_part * frac_part)
    count, *sums = frame.agg(F.count(value), *map(F.sum, terms)).first()
    total, int_squares, cross_terms, frac_squares = (
        Fraction(term or 0) for term in sums
    )
    return Moments(
        count,
        int(total * _SCALE_FACTOR),
        int((int_squares + 2 * cross_terms + frac_squares) * _SCALE_FACTOR**2),
    )
