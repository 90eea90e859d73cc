"""URL filtering against block and allow lists as they stood when each page was fetched.

Dated list entries become validity intervals that do not overlap: an entry holds from
its date until the next entry for the same target.  Every capture is then joined to
the entries for its host and parent domains that were valid at its fetch time.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: str = "url") -> F.Column:
    """Lower-case host of a URL, without user, port or trailing dot; NULL where there is none."""
    host = F.regexp_extract(F.col(url), r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(target, action, valid_from, valid_to) of dated entries (target, action, listed_at).

    The last entry stays valid (``valid_to`` NULL).  Of several at the same moment the
    first action by name holds, so "allow" wins over "block".  Entries without a target
    or date are left out; any action but "block" lifts a block.
    """
    at_once = entries.where("target is not null and listed_at is not null").groupBy(F.lower("target").alias("target"), "listed_at")
    states = at_once.agg(F.min("action").alias("action"))
    later = F.lead("listed_at").over(Window.partitionBy("target").orderBy("listed_at"))
    return states.select("target", "action", F.col("listed_at").alias("valid_from"), later.alias("valid_to"))


def filter_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """(id, host, target, action, listed_at, blocked) of every capture.

    The most specific entry valid at fetch time decides: one for ``a.example.org`` goes
    before one for ``example.org``.  Captures without host, fetch time or entry are not
    blocked.  Equal rows of host and fetch time are looked up once, so a host with a
    large share of the captures adds few rows to the join.
    """
    rows = captures.select(F.col(id_col), host_of(url).alias("host"), F.col(fetched_at).alias("fetched_at"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.struct(
        (F.size(labels) - i).alias("specific"), F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("target")))
    asked = rows.where("host is not null and fetched_at is not null").select("host", "fetched_at").distinct()
    asked = asked.select("host", "fetched_at", F.inline(domains))
    valid = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = asked.join(validity_intervals(entries), "target").where(valid)
    best = hits.groupBy("host", "fetched_at").agg(F.max(F.struct("specific", "target", "action", "valid_from")).alias("e"))
    out = rows.join(best, ["host", "fetched_at"], "left")
    return out.select(
        id_col, "host", F.col("e.target").alias("target"), F.col("e.action").alias("action"), F.col("e.valid_from").alias("listed_at"),
        F.coalesce(F.col("e.action") == "block", F.lit(False)).alias("blocked"))
