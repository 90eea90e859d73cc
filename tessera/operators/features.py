"""Feature encoding: 0/1 dummy columns per category level, Yes/No flags, and
the all-numeric modelling table of the daily weather observations.

Levels are discovered with one distributed ``distinct`` per column and capped,
so a free-text column cannot explode the column count; the encoding itself is
a single projection of built-in comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LEVELS = 1000


def levels(df: DataFrame, column: str, cap: int = MAX_LEVELS) -> list[str]:
    """Sorted distinct non-NULL values of ``column``; fails beyond ``cap`` levels."""
    vals = [r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().limit(cap + 1).collect()]
    if len(vals) > cap:
        raise ValueError(f"column {column} has more than {cap} levels")
    return sorted(vals)


def dummy_columns(df: DataFrame, columns: list[str], known: dict[str, list[str]] | None = None) -> DataFrame:
    """Replace each column by one 0/1 double column ``<col>_<level>`` per sorted
    level (none dropped); NULL gives zeros in all of them."""
    known = known or {c: levels(df, c) for c in columns}
    keep = [F.col(c) for c in df.columns if c not in columns]
    dummies = [
        F.col(c).eqNullSafe(F.lit(v)).cast("double").alias(f"{c}_{v}") for c in columns for v in known[c]
    ]
    return df.select(*keep, *dummies)


def yes_no(c: str | Column) -> Column:
    """'Yes' to 1.0, 'No' to 0.0, anything else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == "Yes", F.lit(1.0)).when(col == "No", F.lit(0.0))


RAIN_CATEGORICAL = ["wind_gust_dir", "wind_dir_9am", "wind_dir_3pm"]
RAIN_FLAGS = ["rain_today", "rain_tomorrow"]
RAIN_DROPPED = ["obs_date", "location"]


def numeric_table(rain: DataFrame) -> DataFrame:
    """All-double weather table: direction dummies, Yes/No flags as 1/0, date
    and station dropped, obs_id kept as the key."""
    base = rain.drop(*RAIN_DROPPED)
    flagged = base.select(
        *[yes_no(c).alias(c) if c in RAIN_FLAGS else F.col(c) for c in base.columns]
    )
    out = dummy_columns(flagged, RAIN_CATEGORICAL)
    return out.select(
        "obs_id", *[F.col(c).cast("double").alias(c) for c in out.columns if c != "obs_id"]
    )
