"""Calendar fields of a date column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.values import col_of

# Meteorological seasons by month: December to February winter, March to May
# spring, June to August summer, September to November autumn.
WINTER_MONTHS = (12, 1, 2)
SPRING_MONTHS = (3, 4, 5)
SUMMER_MONTHS = (6, 7, 8)


def weekday(date: str | Column) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(col_of(date))


def is_weekend(date: str | Column) -> Column:
    return weekday(date) >= 5


def season(date: str | Column) -> Column:
    m = F.month(col_of(date))
    return (
        F.when(m.isin(*WINTER_MONTHS), "winter")
        .when(m.isin(*SPRING_MONTHS), "spring")
        .when(m.isin(*SUMMER_MONTHS), "summer")
        .when(m.isNotNull(), "autumn")
    )


def calendar_features(df: DataFrame, date: str = "date") -> DataFrame:
    """Add month, year, weekday (Monday 0), weekend (weekday >= 5) and season."""
    return df.withColumns(
        {
            "month": F.month(date),
            "year": F.year(date),
            "weekday": weekday(date),
            "weekend": is_weekend(date),
            "season": season(date),
        }
    )
