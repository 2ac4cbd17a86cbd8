"""Banding rules: an ordered list of (bound, label) pairs where the first match wins."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Revenue tiers: lifetime revenue strictly above the bound.
TIERS = ((50_000_000, "Platinum"), (10_000_000, "Gold"), (5_000_000, "Silver"),
         (1_000_000, "Bronze"))
TIER_DEFAULT = "Regular"

# Recency: days since the last purchase at most the bound.
RECENCY_BANDS = ((30, "Active - Last 30 Days"), (90, "Active - Last 90 Days"),
                 (180, "Lapsed - 6 Months"), (365, "Lapsed - 1 Year"))
RECENCY_DEFAULT = "Churned"

# Market status: units sold strictly above the bound.
QTY_BANDS = ((100_000, "OVERDRIVE"), (50_000, "STRONG"), (20_000, "RISING"),
             (5_000, "GROWING"), (0, "LOW"))
QTY_DEFAULT = "NO SALES"


def band_above(value: Column, bands, default: str) -> Column:
    """Label of the first band whose bound `value` exceeds strictly; NULL falls to the default."""
    expr = None
    for bound, label in bands:
        expr = F.when(value > bound, label) if expr is None else expr.when(value > bound, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def band_at_most(value: Column, bands, default: str) -> Column:
    """Label of the first band whose bound `value` does not exceed; NULL falls to the default."""
    expr = None
    for bound, label in bands:
        expr = F.when(value <= bound, label) if expr is None else expr.when(value <= bound, label)
    return F.lit(default) if expr is None else expr.otherwise(default)
