"""Packing documents into training sequences of a fixed number of tokens.

Lengths are whole numbers up to the sequence size, so the whole packing problem is
a histogram of at most that many counts, whatever the corpus.  The plan is made
from the histogram by linear grouping: large lengths are cut into groups of equal
cardinality and rounded up to the group's longest; a linear programme finds how
often to use each combination of these few sizes; actual lengths take the places;
small documents go, best fit first, where room is left.  Spark then numbers the
pieces of each length and looks up their places.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored


class WordIds(dict):
    """Token ids of texts, as little-endian 32-bit bytes, by way of their white-space separated words.

    The tokenizer must fold case, drop white space and split words by a pattern into
    byte-level parts.  Unseen words of plain letters, digits and ASCII marks are split
    by that pattern here and only new parts go to the tokenizer's model; any other
    word goes through the whole tokenizer.  The dictionaries hold the words and parts
    seen, up to about ``max_words`` each, then forget them all.
    """

    def __init__(self, tokenizer_file: str, max_words: int = 800_000) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.max_words = Tokenizer.from_file(tokenizer_file), max_words
        with open(tokenizer_file, encoding="utf-8") as f:
            split = json.load(f)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split, self.model, self.parts = regex.compile(split).findall, self.tokenizer.model, {}
        # The byte-level alphabet: printable Latin-1 bytes stand for themselves, the others for the next free characters.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in plain]
        self.alphabet = dict(zip(plain, plain)) | {b: 256 + i for i, b in enumerate(other)}

    def part(self, part: str) -> bytes:
        if (found := self.parts.get(part)) is None:
            symbols = part if part.isascii() else part.encode().decode("latin-1").translate(self.alphabet)
            found = self.parts[part] = array("I", [t.id for t in self.model.tokenize(symbols)]).tobytes()
        return found

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            found = self.part(word.lower())
        elif PLAIN(word) and "<|" not in word:
            found = b"".join(map(self.part, self.split(word.lower())))
        else:
            found = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if len(self) > self.max_words:
            self.clear()
        if len(self.parts) > self.max_words:
            self.parts.clear()
        if any(c in text for c in CONTROLS):  # white space to Python only
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, text.split()))


CONTROLS = "\x1c\x1d\x1e\x1f"
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+").fullmatch  # ASCII and the letters of Latin-1


def token_pieces(
    docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Cut every document's tokens, ended by ``end_id``, into pieces of ``size`` (the last may be shorter).

    Per piece: ``keep``, ``piece`` from 0, ``start`` (tokens before it), ``length`` and
    ``ids_crc32`` of its ids.  ``chunk`` and ``chunk_rank`` number the pieces of equal
    length within a task.  NULL counts as empty: one piece with the end id alone.
    """
    keep = keep or []
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    source = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("__text"))
    made = {"piece": "int", "start": "long", "length": "long", "ids_crc32": "long", "chunk": "long", "chunk_rank": "long"}
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]] + [f"{k} {v}" for k, v in made.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, seen = WordIds(SparkFiles.get(name)), np.array([end_id], "<u4").tobytes(), Counter()
        chunk = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for i, x in enumerate(batch.column("__text")):
                ids = words.encode(x.as_py()) + end
                for k, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    n = len(part) // 4
                    rows.append((i, k, at // 4, n, zlib.crc32(part), chunk, seen[n]))
                    seen[n] += 1
            cols = list(zip(*rows)) if rows else [()] * 7
            own = [c.take(pa.array(cols[0], pa.int64())) for c in batch.columns[:-1]]
            kinds = [pa.int32()] + [pa.int64()] * 5
            yield pa.RecordBatch.from_arrays(own + [pa.array(c, t) for c, t in zip(cols[1:], kinds)], [*keep, *made])

    return source.mapInArrow(run, schema)


def _best_combination(value: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits (knapsack over whole-number capacities)."""
    best, pick = np.zeros(room + 1), np.full(room + 1, -1)
    order = np.argsort(sizes)
    ordered, worth = sizes[order], value[order]
    fits = np.searchsorted(ordered, np.arange(room + 1), side="right")
    for c in range(int(ordered[0]), room + 1):
        total = best[c - ordered[: fits[c]]] + worth[: fits[c]]
        i = int(total.argmax())
        best[c], pick[c] = total[i], order[i]
    combination, c = np.zeros(len(sizes), int), room
    while c > 0 and pick[c] >= 0:
        combination[pick[c]] += 1
        c -= int(sizes[pick[c]])
    return float(best[room]), combination


def combinations(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """How often to use which combinations of a few sizes: the fractional optimum, rounded down.

    Columns are generated by a knapsack on the current prices; what rounding leaves
    is at most one sequence for each size.
    """
    basis = np.diag(room // sizes).astype(float)
    amount = demand / np.diag(basis)
    for _ in range(12 * len(sizes)):
        price = np.linalg.solve(basis.T, np.ones(len(sizes)))
        gain, column = _best_combination(price, sizes, room)
        if gain <= 1 + 1e-6:
            break
        step = np.linalg.solve(basis, column.astype(float))
        with np.errstate(divide="ignore", invalid="ignore"):
            limit = np.where(step > 1e-9, amount / step, np.inf)
        leave = int(limit.argmin())
        amount = np.maximum(amount - limit[leave] * step, 0)
        amount[leave] = limit[leave]
        basis[:, leave] = column
    return [(int(n + 1e-9), basis[:, i].round().astype(int)) for i, n in enumerate(amount) if n + 1e-9 >= 1]


def packing_plan(counts: dict[int, int], size: int = 2048, groups: int = 64, small: float = 1 / 8) -> list[tuple[int, list[int]]]:
    """Runs (how many sequences, the lengths in each) that hold every counted length exactly once."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    runs: list[tuple[int, list[int]]] = [(int(left[size]), [size])] if left[size] else []
    left[size] = 0
    large = np.flatnonzero(left[int(size * small) + 1 :])[::-1] + int(size * small) + 1
    if len(large):
        place = np.cumsum(left[large]) - 1
        group = place * groups // (place[-1] + 1)
        members = [list(map(int, large[group == g])) for g in np.unique(group)]
        tops = np.array([m[0] for m in members])
        demand = np.array([left[m].sum() for m in members], float)
        for times, combination in combinations(tops, demand, size):
            slots = [g for g, n in enumerate(combination) for _ in range(n)]
            while times:
                # The longest that are left take the places; equal sequences are one run.
                need, taken = Counter(), []
                for g in slots:
                    length = next((x for x in members[g] if left[x] > need[x]), None)
                    if length is not None:
                        need[length] += 1
                        taken.append(length)
                if not taken:
                    break
                n = min([times, *(int(left[x]) // k for x, k in need.items())])
                for x, k in need.items():
                    left[x] -= n * k
                runs.append((n, taken))
                times -= n
    return _best_fit(runs, left, size)


def _best_fit(runs: list[tuple[int, list[int]]], left: np.ndarray, size: int) -> list[tuple[int, list[int]]]:
    """Put what is left, longest first, where it leaves the least room; open sequences only when nothing fits."""
    by_room: dict[int, list[tuple[int, list[int]]]] = {}
    rooms: list[int] = []

    def put(n: int, lengths: list[int]) -> None:
        room = size - sum(lengths)
        if room not in by_room:
            insort(rooms, room)
        by_room.setdefault(room, []).append((n, lengths))

    for n, lengths in runs:
        put(n, lengths)
    for length in range(size, 0, -1):
        todo = int(left[length])
        while todo:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = size // length
                if todo >= each:
                    put(todo // each, [length] * each)
                    todo %= each
                else:
                    put(1, [length] * todo)
                    todo = 0
                continue
            room = rooms[at]
            n, lengths = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
            used = min(n, todo)
            put(used, [*lengths, length])
            if n > used:
                put(n - used, lengths)
            todo -= used
    return [run for room in rooms for run in by_room[room]]


def pack_pieces(pieces: DataFrame, size: int = 2048, groups: int = 64) -> DataFrame:
    """Give every piece of ``token_pieces`` a ``sequence_id`` and its ``offset`` there.

    At most ``size`` counts reach the driver and the plan that goes back is as small.
    Pieces of one length are numbered across tasks by adding up the counts per task.
    """
    per_chunk = pieces.groupBy("chunk", "length").count()
    counts = {r.length: r.n for r in per_chunk.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    first_sequence, places = 0, {}
    for n, lengths in packing_plan(counts, size, groups):
        offset = 0
        for length in lengths:
            places.setdefault(length, []).append((n, first_sequence, offset))
            offset += length
        first_sequence += n
    tables = {k: (np.cumsum([0] + [n for n, _, _ in v])[:-1], np.array([s for _, s, _ in v]), np.array([o for _, _, o in v])) for k, v in places.items()}
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_chunk.select("chunk", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    numbered = pieces.join(starts, ["chunk", "length"]).withColumn("__rank", F.col("chunk_rank") + F.col("__before"))
    out = [c for c in pieces.columns if c not in ("chunk", "chunk_rank")]
    numbered = numbered.select(*out, "__rank")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema.fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "__rank"))
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            order = np.argsort(length, kind="stable")
            cuts = np.flatnonzero(np.diff(length[order])) + 1
            for rows in np.split(order, cuts) if len(rank) else []:
                first, ids, offsets = tables[int(length[rows[0]])]
                at = np.searchsorted(first, rank[rows], side="right") - 1
                sequence[rows], offset[rows] = ids[at] + rank[rows] - first[at], offsets[at]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], [*out, "sequence_id", "offset"])

    return numbered.mapInArrow(run, schema + ", sequence_id long, offset long")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0, text: str = "text",
    keep: list[str] | None = None, groups: int = 64,
) -> DataFrame:
    """Pack all documents into as few sequences of ``size`` tokens as the plan finds.

    One row per piece: ``keep``, piece, start, length, ids_crc32, sequence_id, offset.
    Only documents longer than a sequence are cut.  An empty table gives no rows.
    """
    return pack_pieces(stored(token_pieces(docs, tokenizer_file, size, end_id, text, keep), "token-pieces"), size, groups)
