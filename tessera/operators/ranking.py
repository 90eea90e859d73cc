"""Exact global ranks and prefix sums without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row to one task.
These helpers cut the order into stretches instead: the stretches' sizes are
counted (one small row each), a stretch's offset is a running total over that
small table, and rows are numbered inside their own stretch in parallel.
Stretches are ranges of sampled bounds, or buckets of a hash, which is spread
evenly already.  Their number does not depend on the data's size, so the offset
table is broadcast-safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import written_once


def hash_bucket(h: Column, bits: int = 14) -> Column:
    """Top ``bits`` bits of a signed 64-bit hash; order-preserving with the hash."""
    return F.shiftright(h, 64 - bits)


def ordered_rank(df: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """Add a 0-based rank of every row in ``order``, which should end with a unique key.

    Rows are dealt to ranges of similar size, whose bounds Spark samples, so far-off values
    fill no range of their own.  Written in order, a row's place within its range is known
    without another shuffle; the ranges' sizes, a row each, give the rest.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ordered = written_once(ordered.withColumn("_at", F.monotonically_increasing_id()), "ordered-rows")
    # The id holds the number of the range above its lower 33 bits and the place within it below.
    placed = ordered.withColumn("_range", F.shiftright("_at", 33))
    offsets = _running_totals(placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")), "_range", {"_n": "_offset"})
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(offsets), "_range").withColumn(name, F.col("_offset") + place).drop("_range", "_at", "_offset")


def _running_totals(sums: DataFrame, by: str, names: dict[str, str]) -> DataFrame:
    """(by, names...): the total of each sum over all smaller ``by``; for tables of a row per range or bucket only."""
    before = Window.orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(by, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(out) for c, out in names.items()])


def global_rank(df: DataFrame, bucket: Column, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 0-based rank of every row in ``order``, computed bucket by bucket.

    ``bucket`` must be non-decreasing in ``order``.  Ties in ``order`` get
    distinct consecutive ranks, so ``order`` should end with a unique key for a
    deterministic result.
    """
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: the running total is taken over this small table only.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_bucket", "_offset")
    w = Window.partitionBy("_bucket").orderBy(*order)
    return (
        b.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, F.col("_offset") + F.row_number().over(w) - 1)
        .drop("_bucket", "_offset")
    )


def prefix_sums(df: DataFrame, order_col: str, values: list[str]) -> DataFrame:
    """For rows that are distinct in ``order_col``, add ``before_<v>``: the sum
    of ``v`` over all rows with a smaller ``order_col``.

    Rows are summed within ranges of similar size, whose bounds Spark samples, and each
    range starts from the total of those before it.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    b = written_once(df.repartitionByRange(n, order_col).withColumn("_range", F.spark_partition_id()), "ranges")
    totals = b.groupBy("_range").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    offsets = _running_totals(totals, "_range", {f"_t_{v}": f"_o_{v}" for v in values})
    wr = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = b.join(F.broadcast(offsets), "_range")
    for v in values:
        out = out.withColumn(f"before_{v}", F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(wr), F.lit(0)))
    return out.drop("_range", *[f"_o_{v}" for v in values])


def exact_quantiles(long: DataFrame, group: str, value: str, qs: list[float], buckets: int = 1024) -> DataFrame:
    """Exact quantiles of ``value`` per ``group``, interpolated linearly between
    the order statistics at position q * (n - 1), without gathering a group.

    Values are first collapsed to (group, value, count).  Each group's values
    are cut into buckets at approximate quantile edges, a bucket's offset is a
    running total over the (group, bucket) counts (at most ``buckets`` rows
    per group), and the position of every distinct value is its bucket offset
    plus a running count inside its own bucket.  Only the rows holding the
    needed order statistics are kept, one or two per (group, q).
    Returns (group, q, quantile).
    """
    counts = long.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    probs = [i / buckets for i in range(1, buckets)]
    edges = long.groupBy(group).agg(
        F.percentile_approx(value, probs, 10 * buckets).alias("_edges"), F.count(value).alias("_n")
    )
    # One row per group: the edge table is bounded by the number of groups times ``buckets``.
    b = counts.join(F.broadcast(edges), group).withColumn(
        "_bucket", F.size(F.filter("_edges", lambda e: e < F.col(value)))
    ).drop("_edges")
    totals = b.groupBy(group, "_bucket").agg(F.sum("_c").alias("_t"))
    wb = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "_bucket", F.coalesce(F.sum("_t").over(wb), F.lit(0)).alias("_o"))
    wr = Window.partitionBy(group, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = b.join(offsets, [group, "_bucket"]).withColumn(
        "_before", F.col("_o") + F.coalesce(F.sum("_c").over(wr), F.lit(0))
    )
    targets = [
        F.struct(F.lit(q).alias("q"), F.floor(F.lit(q) * (F.col("_n") - 1)).alias("lo"),
                 (F.lit(q) * (F.col("_n") - 1) - F.floor(F.lit(q) * (F.col("_n") - 1))).alias("frac"))
        for q in qs
    ]
    want = ranked.select("*", F.explode(F.array(*targets)).alias("_q")).select(
        group, value, "_before", "_c", "_n", "_q.q", "_q.lo", "_q.frac"
    )
    lo = want.where((F.col("_before") <= F.col("lo")) & (F.col("lo") < F.col("_before") + F.col("_c")))
    hi = want.where(
        (F.col("_before") <= F.col("lo") + 1) & (F.col("lo") + 1 < F.col("_before") + F.col("_c"))
    ).select(group, "q", F.col(value).alias("_hi"))
    return lo.join(hi, [group, "q"], "left").select(
        group, "q",
        (F.col(value) + F.col("frac") * (F.coalesce(F.col("_hi"), F.col(value)) - F.col(value))).alias("quantile"),
    )
