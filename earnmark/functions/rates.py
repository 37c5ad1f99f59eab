"""Commission rates by tier."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from earnmark.functions.money import RATE

# Standard commission rates, as a fraction of a sale's margin.
STANDARD_RATES = {"Senior": Decimal("0.08"), "Mid": Decimal("0.06")}
BASE_RATE = Decimal("0.04")


@dataclass(frozen=True)
class RatePlan:
    """Commission rates keyed by exact tier name. Other tiers and unknown reps default to the base rate."""

    rates: Mapping[str, Decimal]
    base_rate: Decimal = BASE_RATE

    def rate_of(self, tier: Column) -> Column:
        """Return the plan's commission rate for a tier column."""
        tier_rates = [
            F.when(tier == name, F.lit(rate)) for name, rate in self.rates.items()
        ]
        return F.coalesce(*tier_rates, F.lit(self.base_rate)).cast(RATE)


STANDARD_PLAN = RatePlan(STANDARD_RATES)
