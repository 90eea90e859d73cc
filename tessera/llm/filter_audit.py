"""How document filters interact: what each removes in every order in which they can be applied.

Which filters a text fails is a mask of five bits.  For each mask there is one wide
integer with a field for every step of every order (5 * 120), which is 1 where that
step removes such a document.  Adding the integers of all documents of a part so
counts all 600 steps at once.  Fields have 64 bits, so no sum runs into the next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ORDERS = ["".join(p) for p in permutations(FILTERS)]
FIELD_BITS = 64

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"


def failures(text: str) -> int:
    """Mask of the filters a text fails by itself: A short, B repetitive, C many capitals, D symbols."""
    raw = text.encode()
    words = raw.split()  # at white space of ASCII only
    short = len(words) < 200
    repetitive = 100 * len(set(words)) < 50 * len(words)
    capitals = 100 * (len(raw) - len(raw.translate(None, CAPITALS))) > 2 * len(text)
    symbols = len(raw) > len(raw.translate(None, SYMBOLS))
    return short | repetitive << 1 | capitals << 2 | symbols << 3


def packed_outcomes(mask: int) -> int:
    """The integer whose field 5 * order + step is 1 where that step removes a document with this mask."""
    out = 0
    for i, order in enumerate(ORDERS):
        removed = next((step for step, name in enumerate(order) if mask >> FILTERS.index(name) & 1), None)
        if removed is not None:
            out |= 1 << FIELD_BITS * (len(FILTERS) * i + removed)
    return out


def unpack(total: int) -> np.ndarray:
    """The fields of a sum, as a table of orders and steps."""
    size = len(ORDERS) * len(FILTERS)
    return np.frombuffer(total.to_bytes(size * FIELD_BITS // 8, "little"), "<i8").reshape(len(ORDERS), len(FILTERS))


def _judged(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, part: str) -> DataFrame:
    """(id, part, mask, same, good, toxic) of every document; ``same`` identifies its text."""
    body = F.coalesce(F.col(text), F.lit(""))
    source = docs.select(
        F.col(doc_id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), body.alias("text"), F.unhex(F.sha2(body, 256)).alias("same"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = pa.array([failures(t.as_py()) for t in batch.column("text")], pa.int32())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "part", "same")), masks], ["id", "part", "same", "mask"])

    kind = dict(source.dtypes)["id"]
    marks = labels.groupBy(F.col(doc_id).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flags = source.mapInArrow(run, f"id {kind}, part string, same binary, mask int").join(marks, "id", "left")
    return flags.select("id", "part", "same", "mask", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))


def filter_audit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """One row per part, order of the five filters and step, with what the step keeps and removes.

    Besides the four filters of ``failures``, E drops a text that another document with
    a smaller id has too, anywhere in the table and whether or not that one is removed.
    Of rows that share text and id, one counts as the first; rows without id come last.
    NULL texts are empty, NULL parts are the empty string.  ``labels`` (id, quality,
    toxic) may lack documents; of repeated labels, a 1 wins.

    - ``kept``: documents left after this step; ``removed``: taken by it
    - ``redundant``: fail its filter but were taken before
    - ``unique_fails``: fail no other filter
    - ``good_lost``, ``toxic_lost``: removed ones labelled 1
    - ``shapley``: removed by this filter, summed over all orders

    Every document is first counted as a copy.  The first document of each distinct text
    then corrects that, so copies are never joined or gathered, however many there are.
    """
    judged = stored(_judged(docs, labels, doc_id, text, part), "filter-masks")
    group = ["part", "mask", "good", "toxic"]
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", *group))
    firsts = judged.groupBy("same").agg(first.alias("f")).select(*(f"f.{c}" for c in group))
    count = lambda df, mask, n: df.select("part", mask.alias("mask"), "good", "toxic", F.lit(n).cast("long").alias("n"))
    mask, copy = F.col("mask"), F.col("mask").bitwiseOR(F.lit(COPY))
    changes = count(judged, copy, 1).union(count(firsts, copy, -1)).union(count(firsts, mask, 1))
    counted = changes.groupBy(*group).agg(F.sum("n").alias("n"))  # at most 128 rows a part

    def steps(key: tuple, rows: pa.Table) -> pa.Table:
        totals = {"all": 0, "good": 0, "toxic": 0}
        n_docs = 0
        for r in rows.to_pylist():
            outcome = r["n"] * packed_outcomes(r["mask"])
            n_docs += r["n"]
            totals["all"] += outcome
            totals["good"] += outcome * r["good"]
            totals["toxic"] += outcome * r["toxic"]
        removed, good, toxic = (unpack(t) for t in totals.values())
        # What a filter takes first is all that fails it; what it takes last fails nothing else.
        fails = {o[0]: int(removed[i, 0]) for i, o in enumerate(ORDERS)}
        unique = {o[-1]: int(removed[i, -1]) for i, o in enumerate(ORDERS)}
        shapley = {f: sum(int(removed[i, o.index(f)]) for i, o in enumerate(ORDERS)) for f in FILTERS}
        kept = n_docs - removed.cumsum(axis=1)
        name = [f for o in ORDERS for f in o]
        by_filter = lambda values: np.array([values[f] for f in name])
        columns = {
            "part": [key[0].as_py()] * len(name), "filter_order": [o for o in ORDERS for _ in o], "step": np.tile(np.arange(1, 6, dtype=np.int32), len(ORDERS)),
            "kept": kept.ravel(), "removed": removed.ravel(), "redundant": by_filter(fails) - removed.ravel(), "unique_fails": by_filter(unique),
            "good_lost": good.ravel(), "toxic_lost": toxic.ravel(), "shapley": by_filter(shapley)}
        return pa.table(columns)

    counts = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return counted.groupBy("part").applyInArrow(steps, f"part string, filter_order string, step int, {counts}")
