"""Token counts under a byte-pair vocabulary, without producing the tokens.

A word's symbols form a linked list; a heap holds the adjacent pairs that are in
the vocabulary.  Popping the best pair and joining it until none is left gives
the segmentation's size as the initial symbols minus the merges.  The heap keeps
a word of n characters at n log n steps, so a text without spaces is no danger.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # stands for a space inside the vocabulary


RUNS = re.compile(f"{MARK}+[^{MARK}]*")


class MergeCounter(dict):
    """Counts tokens as a sentencepiece byte-pair model with byte fallback does.

    No piece holds a mark after another character, so merges never cross from one
    word into the next mark and each word can be counted alone.  The dictionary
    holds the counts of words seen, up to about ``max_words``, then forgets them all.
    """

    def __init__(self, model_file: str, max_words: int = 1_000_000, max_length: int = 40) -> None:
        import sentencepiece

        super().__init__()
        sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
        normal = [i for i in range(sp.get_piece_size()) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
        # Merges go by highest score, and the leftmost pair of equals first.
        order = {score: r for r, score in enumerate(sorted({sp.get_score(i) for i in normal}, reverse=True))}
        self.rank = {sp.id_to_piece(i): order[sp.get_score(i)] for i in normal}
        self.characters = {piece for piece in self.rank if len(piece) == 1}
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self.rank):
            raise ValueError("pieces of this model cross word borders")
        self.max_words, self.max_length = max_words, max_length

    def merge(self, word: str) -> int:
        """Tokens of one word: symbols, less merges; an unknown character is as many symbols as it has bytes.

        A symbol is the slice from its start to ``end[start]``, so ``end`` links each
        symbol to the next one and ``before`` to the last.  Heap keys hold rank, start
        and end of a pair; a pair whose symbols have changed since is skipped.
        """
        rank, n = self.rank.get, len(word)
        bits = n.bit_length()
        low = (1 << bits) - 1
        heap = [((r << bits | i) << bits) | i + 2 for i in range(n - 1) if (r := rank(word[i : i + 2])) is not None]
        heapify(heap)
        end, before = list(range(1, n + 2)), list(range(-1, n))
        count = n
        while heap:
            key = heappop(heap)
            i, stop = key >> bits & low, key & low
            middle = end[i]
            if not middle or middle == n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            count -= 1
            if stop < n:
                before[stop] = i
                if (r := rank(word[i : end[stop]])) is not None:
                    heappush(heap, ((r << bits | i) << bits) | end[stop])
            if i and (r := rank(word[before[i] : stop])) is not None:
                heappush(heap, ((r << bits | before[i]) << bits) | stop)
        if not self.characters.issuperset(word):
            count += sum(len(word[i].encode()) - 1 for i in range(n) if end[i] == i + 1 and word[i] not in self.characters)
        return count

    def __missing__(self, word: str) -> int:
        n = self.merge(MARK + word)
        if len(word) <= self.max_length:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        if len(self) > self.max_words:
            self.clear()
        parts = text.replace(MARK, " ").split(" ")
        if "" in parts[:-1]:  # runs of spaces belong to the word after them
            return sum(map(self.merge, RUNS.findall(MARK + text.replace(" ", MARK))))
        return sum(map(self.__getitem__, parts))


def token_counts(docs: DataFrame, model_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns with ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text; NULL counts as empty.

    ``model_file`` is a sentencepiece byte-pair model on the submitting machine; Spark
    ships the file (under a megabyte) to every executor.
    """
    keep = keep or []
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)
    source = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("__text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1]] + ["n_bytes long", "n_tokens long"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = MergeCounter(SparkFiles.get(name))
        for batch in batches:
            texts = batch.column("__text")
            n_bytes = pc.binary_length(texts).cast(pa.int64())
            n_tokens = pa.array([counter.count(x.as_py()) for x in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], n_bytes, n_tokens], [*keep, "n_bytes", "n_tokens"])

    return source.mapInArrow(run, schema)
