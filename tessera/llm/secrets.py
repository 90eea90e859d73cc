"""Secrets in every historical version of every file, each distinct content scanned once.

Versions are addressed by the SHA-256 of their content.  A ledger in the shared folder
records which pairs of content and rule version have been scanned and what was found.
An update scans only the pairs that are new, and findings are joined back to all paths
that hold the content.

All steps are DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import path_exists


@dataclass(frozen=True)
class Rule:
    """A pattern; of its leftmost, non-overlapping matches those count whose ``group`` has ``min_length`` characters."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("webtoken", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

SCANNED = "blob string, rule string"
FINDINGS = "blob string, rule string, start long, end long"


def content_key(text: str = "text") -> F.Column:
    """Address of a content; NULL is the empty text."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings (blob, rule, start, end) of (blob, text, todo); ``todo`` lists the keys of the rules to apply.

    Positions are code points, the end exclusive.  Matches come without positions, so
    these are added up from the lengths of the matches and of the gaps between them.
    """
    found = []
    for rule in rules:
        pattern = F.lit(rule.pattern)
        wanted = F.array_contains("todo", rule.key) & F.col("text").rlike(rule.pattern)
        gaps = F.transform(F.split("text", rule.pattern, -1), F.length)
        found.append(F.when(wanted, F.struct(
            F.lit(rule.key).alias("rule"), F.arrays_zip(F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"), gaps.alias("gap")).alias("parts"))))
    each = blobs.select("blob", F.explode(F.array(*found)).alias("f")).where("f is not null")
    parts = each.select("blob", "f.rule", F.posexplode("f.parts").alias("i", "part"))
    parts = parts.select("blob", "rule", "i", F.col("part.match").alias("match"), F.col("part.gap").alias("gap")).where("match is not null")
    size = F.length("match")
    so_far = F.expr("sum(gap + length(match)) over (partition by blob, rule order by i)")
    placed = parts.select("blob", "rule", "match", so_far.alias("end"), (so_far - size).alias("start"))
    long_enough = F.lit(False)
    for rule in rules:
        value = F.regexp_extract("match", rule.pattern, rule.group) if rule.group else F.col("match")
        long_enough = long_enough | ((F.col("rule") == rule.key) & (F.length(value) >= rule.min_length))
    return placed.where(long_enough).select("blob", "rule", "start", "end")


def read_ledger(spark: SparkSession, ledger: str) -> tuple[DataFrame, DataFrame]:
    """(scanned, findings) so far; both empty for a new ledger."""
    table = lambda name, schema: (
        spark.read.schema(schema).parquet(f"{ledger}/{name}") if path_exists(spark, f"{ledger}/{name}") else spark.createDataFrame([], schema))
    # A run that stopped between its two writes is repeated, so findings can be there twice.
    return table("scanned", SCANNED), table("findings", FINDINGS).distinct()


def update_ledger(versions: DataFrame, ledger: str, text: str = "text", rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the contents of ``versions`` that the ledger lacks for any of the rules, and record them.

    Equal contents are combined before the shuffle.  Findings are written before the
    scanned pairs, so a run that fails is repeated and loses nothing.
    """
    spark = versions.sparkSession
    scanned, _ = read_ledger(spark, ledger)
    contents = versions.select(content_key(text).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    blobs = contents.groupBy("blob").agg(F.first("text").alias("text"))
    done = scanned.groupBy("blob").agg(F.collect_set("rule").alias("done"))
    todo = F.array_except(F.array(*[F.lit(r.key) for r in rules]), F.coalesce("done", F.array().cast("array<string>")))
    new = blobs.join(done, "blob", "left").select("blob", "text", todo.alias("todo")).where(F.size("todo") > 0)
    scan(new, rules).write.mode("append").parquet(f"{ledger}/findings")
    pairs = versions.select(content_key(text).alias("blob")).distinct().select("blob", F.explode(F.array(*[F.lit(r.key) for r in rules])).alias("rule"))
    pairs.join(scanned, ["blob", "rule"], "left_anti").write.mode("append").parquet(f"{ledger}/scanned")


def spans_by_content(findings: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(blob, spans): the findings of the given rules as structs (start, kind_order, end, kind), in order."""
    kinds = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.key, i)])
    known = findings.where(F.col("rule").isin([r.key for r in rules]))
    span = F.struct("start", kinds[F.col("rule")].alias("kind_order"), "end", F.split("rule", "@")[0].alias("kind"))
    return known.groupBy("blob").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def find_secrets(versions: DataFrame, ledger: str, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with ``secret_spans``, after bringing the ledger up to date; an empty array where nothing is found."""
    update_ledger(versions, ledger, text, rules)
    spans = spans_by_content(read_ledger(versions.sparkSession, ledger)[1], rules)
    spans = spans.select(F.col("blob").alias("__blob"), F.col("spans").alias("secret_spans"))
    joined = versions.withColumn("__blob", content_key(text)).join(spans, "__blob", "left").drop("__blob")
    kind = spans.schema["secret_spans"].dataType.simpleString()
    return joined.withColumn("secret_spans", F.coalesce("secret_spans", F.array().cast(kind)))


def redact(text: str, spans: str, mark: str = "[SECRET]") -> F.Column:
    """The text with every found span, overlapping ones as one, replaced by a mark; NULL stays NULL."""
    state = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    piece = lambda a, b: F.substr(F.col(text), (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int"))
    step = lambda s, x: F.struct(
        F.when(x["start"] >= s["at"], F.concat(s["out"], piece(s["at"], x["start"]), F.lit(mark))).otherwise(s["out"]).alias("out"),
        F.greatest(s["at"], x["end"]).alias("at"))
    rest = lambda s: F.concat(s["out"], F.substr(F.col(text), (s["at"] + 1).cast("int")))
    return F.when(F.size(spans) == 0, F.col(text)).otherwise(F.aggregate(spans, state, step, rest))
