"""Business labels derived from measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Crowding bands: strict lower bounds in percent of capacity, highest first.
UTILISATION_BANDS = (("Overcrowded", 90), ("High", 70), ("Moderate", 40))
LOW_BAND = "Low"


def band_from_pct(pct: Column) -> Column:
    """Band of a utilisation percentage; NULL falls to the lowest band."""
    out = F.when(F.lit(False), F.lit(None))
    for label, bound in UTILISATION_BANDS:
        out = out.when(pct > F.lit(bound), F.lit(label))
    return out.otherwise(F.lit(LOW_BAND))


def band_from_ratio(stock: Column, capacity: Column) -> Column:
    """Band of ``stock * 100 / capacity`` compared exactly, without rounding.

    A zero or NULL capacity falls to the lowest band.
    """
    s = stock.cast("decimal(38,0)") * 100
    c = capacity.cast("decimal(38,0)")
    out = F.when(F.lit(False), F.lit(None))
    for label, bound in UTILISATION_BANDS:
        above = F.when(c > 0, s > c * bound).when(c < 0, s < c * bound).otherwise(F.lit(False))
        out = out.when(F.coalesce(above, F.lit(False)), F.lit(label))
    return out.otherwise(F.lit(LOW_BAND))


def payment_type(is_cod: Column) -> Column:
    """'COD' for cash on delivery; anything else, NULL included, is 'Prepaid'."""
    return F.when(is_cod, F.lit("COD")).otherwise(F.lit("Prepaid"))
