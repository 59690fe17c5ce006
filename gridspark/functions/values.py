"""Column expressions for delivered values: energy text, degree-days, ratios, keys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A valid energy text: digits with an optional '.' and more digits, white space around them aside.
KWH_PATTERN = r"^\s*[0-9]+(\.[0-9]+)?\s*$"
CLEAN_ENERGY = T.DecimalType(12, 2)
LARGEST_ENERGY = Decimal("9999999999.99")
HDD_BASE = Decimal("17.0")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(text: str | Column) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_of(text), r"^\s+|\s+$", "")


def parse_kwh(text: str | Column) -> Column:
    """Energy as the number that the delivered text states, or NULL when the text is invalid.

    A valid text, once trimmed, is a plain non-negative number. Empty text, NaN,
    words, decimal commas and negative numbers are invalid, as is a number too
    long to be finite; zero is valid.
    """
    value = F.when(col_of(text).rlike(KWH_PATTERN), col_of(text).try_cast("double"))
    return F.when(value < float("inf"), value)


def as_energy(value: str | Column, decimals: int = 15) -> Column:
    """A number rounded to 2 decimals, half away from zero, once it is cut to so many decimals.

    Cleaned readings hold at most ``LARGEST_ENERGY``, far more than the load rules
    accept. It stands for any larger number, so that this is rejected, not lost.
    """
    v = col_of(value)
    rounded = F.round(v.try_cast(T.DecimalType(15 + decimals, decimals)), 2).try_cast(CLEAN_ENERGY)
    return F.when(v.isNotNull(), F.coalesce(rounded, F.lit(LARGEST_ENERGY).cast(CLEAN_ENERGY)))


def heating_degree_days(temp: str | Column, base: Decimal = HDD_BASE) -> Column:
    """``base - temp`` below the base temperature, else 0; a missing temperature gives 0.

    Computed in decimal(4,1) so the tenth is exact; NULL when they don't fit it.
    """
    t = col_of(temp).try_cast(T.DecimalType(5, 1))
    b = F.lit(base).cast(T.DecimalType(5, 1))
    return F.when(t.isNotNull() & (t < b), b - t).otherwise(F.lit(Decimal("0.0"))).try_cast(T.DecimalType(4, 1))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double, NULL for a zero or missing denominator."""
    return F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))


def key_text(*cols: str | Column) -> Column:
    """Key columns as text joined by '|', dates in ISO form."""
    return F.concat_ws("|", *[col_of(c).cast("string") for c in cols])
