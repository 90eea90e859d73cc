"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Means and sums that a report rounds are computed in decimal
arithmetic: summing the values as decimals is exact, and Spark's decimal
``round`` is half-up, so a rounded report does not depend on the order in which
partitions were added.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

READING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(t: Column) -> Column:
    """The clock hour of a zone-free time, the same in every session time zone."""
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(t), F.second(t).cast("decimal(18,6)"))


def parse_time(c: str | Column, fmt: str = READING_TIME_FORMAT) -> Column:
    """Text to a time-zone-free timestamp; NULL for impossible dates or other layouts.

    ``try_to_timestamp`` decides whether the text is valid, and the value itself
    comes from ``to_timestamp_ntz``, which never consults the session time zone
    and so keeps wall-clock times that fall in a daylight-saving gap.
    """
    c = _col(c)
    return F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))


def as_decimal(c: str | Column, scale: int) -> Column:
    """Exact decimal image of a double that carries at most ``scale`` decimals."""
    return _col(c).cast(DecimalType(18, scale))


def exact_sum(c: str | Column, scale: int) -> Column:
    """Order-independent sum of a column with ``scale`` decimals (a decimal)."""
    return F.sum(as_decimal(c, scale))


def rounded_sum(c: str | Column, scale: int, places: int) -> Column:
    """Exact sum rounded half-up to ``places`` decimals, as a double."""
    return F.round(exact_sum(c, scale), places).cast("double")


def rounded_mean(c: str | Column, scale: int, places: int) -> Column:
    """Mean of the non-NULL values, rounded half-up to ``places``, as a double.

    The sum is exact and the division keeps at least 13 decimals, so the only
    rounding that matters is the final half-up one.
    """
    v = as_decimal(c, scale)
    return F.round(F.sum(v) / F.count(v), places).cast("double")


def attendance_pct(attended: str | Column, total: str | Column) -> Column:
    """attended / total * 100 rounded half-up to 2 places; NULL for a zero or NULL total."""
    num = _col(attended).cast(DecimalType(20, 0)) * F.lit(100)
    return F.round(F.try_divide(num, _col(total).cast(DecimalType(20, 0))), 2).cast("double")


def seeded_unit(seed: int, key: str | Column) -> Column:
    """A uniform draw in [0, 1) that depends only on ``seed`` and the row key.

    The first 8 hex digits of md5('<seed>:<key>') are read as an unsigned
    32-bit integer, so the draw is the same on every run and partitioning.
    """
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))), 1, 8), 16, 10)
    return h.cast("double") / F.lit(4294967296.0)


def seeded_order(seed: int, key: str | Column) -> Column:
    """A seeded shuffle key: the 64-bit xxhash of the row key and seed."""
    return F.xxhash64(F.lit(seed), _col(key))


def label_name(label: str | Column, names: list[str]) -> Column:
    """Class index to class name; NULL for an index outside the list."""
    return F.get(F.array(*[F.lit(n) for n in names]), _col(label).cast("int"))
