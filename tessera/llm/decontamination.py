"""Benchmark passages in a corpus, found with a positional inverted index.

A posting is one occurrence of a term: document and position.  A phrase is looked up
from its rarest term: each occurrence proposes where the phrase would start, the
lists of the next rare terms, shifted by their offsets, must agree, and what is left
is compared word by word.  Proximity matches, passages with words put in, are found the
same way with some slack in the positions.  Only terms that some phrase is looked up by are indexed,
so the index holds rare terms and stays far smaller than the corpus.

All steps are DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
END = "\x00"  # indexed after the last word of every text, so its position is the text's length


def words_of(text: str) -> F.Column:
    """Words of a text column: ASCII letters (lower-cased), digits and all of non-ASCII; NULL has none."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def small(df: DataFrame, max_rows: int = 300_000) -> DataFrame:
    """Mark a stored table for broadcasting if it has few rows; a larger one is joined by shuffle."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def phrases_of(items: DataFrame, size: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(item, phrase_id, phrase): every ``size`` consecutive words of each item, or all of a shorter one."""
    words = items.select(F.col(item_id).cast("string").alias("item"), words_of(text).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - size + 1))
    phrases = words.select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("phrase"))
    return phrases.select("item", F.xxhash64("phrase").alias("phrase_id"), "phrase").distinct()


@dataclass
class PositionalIndex:
    """``postings`` (term, doc_id, pos) of the terms that ``lookups`` start from, with each text's length under END.

    ``lookups`` has a row per phrase: phrase_id, phrase, and ``rare``, its rarest terms as
    structs (n, offset, term), rarest first.
    """

    postings: DataFrame
    lookups: DataFrame

    def lengths(self) -> DataFrame:
        return self.postings.where(F.col("term") == END).select("doc_id", F.col("pos").cast("long").alias("n_words"))


def build_index(docs: DataFrame, phrases: DataFrame, doc_id: str = "doc_id", text: str = "text", depth: int = 3) -> PositionalIndex:
    """Count the phrases' terms over the whole corpus, choose each phrase's ``depth`` rarest, and index those."""
    distinct = phrases.select("phrase_id", "phrase").dropDuplicates(["phrase_id"])
    terms = distinct.select("phrase_id", F.posexplode("phrase").alias("offset", "term"))
    known = stored(terms.select("term").distinct(), "phrase-terms")
    counts = docs.select(F.explode(words_of(text)).alias("term")).join(small(known), "term").groupBy("term").agg(F.count("*").alias("n"))
    # A phrase with a term that the corpus lacks cannot occur.
    ranked = terms.join(stored(counts, "term-counts"), "term", "left").groupBy("phrase_id").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term"))).alias("rare"))
    ranked = ranked.where(F.col("rare")[0]["n"] > 0).select("phrase_id", F.slice("rare", 1, depth).alias("rare"))
    lookups = stored(distinct.join(ranked, "phrase_id"), "lookups")
    used = lookups.select(F.explode("rare.term").alias("term")).union(lookups.sparkSession.createDataFrame([(END,)], "term string"))
    used = stored(used.distinct(), "index-terms")
    tokens = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.concat(words_of(text), F.array(F.lit(END)))).alias("pos", "term"))
    return PositionalIndex(stored(tokens.join(small(used), "term").select("term", "doc_id", "pos"), "postings"), lookups)


def candidates(index: PositionalIndex, slack: int = 0) -> DataFrame:
    """(doc_id, start, phrase_id) where a phrase's rarest terms stand at their distances from the very rarest.

    With ``slack``, each may be up to that many words off, but no more than a third of the
    phrase's words, so that the words of a short phrase stay together.
    """
    depth = F.size("rare")
    reach = F.least(F.lit(slack), F.floor(F.size("phrase") / 3)).cast("int")
    first = index.lookups.select("phrase_id", "rare", reach.alias("reach"), F.col("rare")[0]["term"].alias("term"))
    found = index.postings.where(F.col("term") != END).join(first, "term")
    found = found.select("doc_id", "phrase_id", "rare", "reach", (F.col("pos") - F.col("rare")[0]["offset"]).alias("start"))
    if not slack:
        found = found.where("start >= 0")
    most = index.lookups.agg(F.max(depth)).first()[0] or 0
    # Every stretch of places within reach lies in two neighbouring cells at most, so an equality join finds it.
    cell = lambda pos: F.floor(pos / (2 * slack + 1))
    lists = index.postings.select(F.col("doc_id").alias("d"), F.col("term").alias("t"), "pos", cell(F.col("pos")).alias("c"))
    for i in range(1, most):
        at = F.col("start") + F.col("rare")[i]["offset"]
        probe = found.where(depth > i).withColumn("term", F.col("rare")[i]["term"]).withColumn("at", at)
        probe = probe.withColumn("cell", F.explode(F.array_distinct(F.array(cell(at - F.col("reach")), cell(at + F.col("reach"))))))
        same = (F.col("doc_id") == F.col("d")) & (F.col("term") == F.col("t")) & (F.col("cell") == F.col("c"))
        hits = probe.join(lists, same & (F.abs(F.col("pos") - F.col("at")) <= F.col("reach")), "left_semi")
        found = hits.select(found.columns).union(found.where(depth <= i))
    found = found.select("doc_id", "start", "phrase_id")
    return found.distinct() if slack else found


def in_order(words: str, phrase: str, start: str, slack: int) -> F.Column:
    """Whether the phrase's words follow one another from ``start`` on, each up to ``slack`` words off its place.

    Each word takes the first place left to it, which leaves the most to the next.
    """
    nowhere = F.lit(1 << 30)
    reach = F.least(F.lit(slack), F.floor(F.size(phrase) / 3)).cast("int")

    def step(last: F.Column, i: F.Column) -> F.Column:
        low = F.greatest(last + 1, F.col(start) + i - reach, F.lit(0))
        room = F.greatest(F.col(start) + i + reach - low + 1, F.lit(0))
        at = F.array_position(F.slice(words, low + 1, room), F.get(phrase, i)).cast("int")
        return F.when(at > 0, low + at - 1).otherwise(nowhere)

    return F.aggregate(F.sequence(F.lit(0), F.size(phrase) - 1), F.lit(-1), step) < nowhere


def matches(docs: DataFrame, index: PositionalIndex, size: int, slack: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, start, length, phrase_id, exact) of every occurrence of every phrase of up to ``size`` words.

    With ``slack``, also those with other words put in between (``exact`` false; see ``in_order``).
    """
    possible = stored(candidates(index, slack), "candidates")
    involved = stored(possible.select("doc_id").distinct(), "involved")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(small(involved), "doc_id")
    words = stored(texts.select("doc_id", words_of("text").alias("words")), "involved-words")
    both = possible.join(small(index.lookups.select("phrase_id", "phrase")), "phrase_id").join(words, "doc_id")
    exact = F.col("start") >= 0
    for i in range(size):
        expected = F.get("phrase", F.lit(i))
        exact = exact & (expected.isNull() | F.coalesce(F.get("words", F.col("start") + i) == expected, F.lit(False)))
    found = both.where(exact | in_order("words", "phrase", "start", slack) if slack else exact)
    return found.select("doc_id", "start", F.size("phrase").alias("length"), "phrase_id", exact.alias("exact"))


def contamination(
    docs: DataFrame, benchmark: DataFrame, size: int = 10, slack: int = 0, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """(doc_id, n_words, n_hit, items, near_items) of every document with a non-NULL id.

    ``n_hit`` counts the words inside any occurrence of ``size`` consecutive words of an
    item (of a shorter item: all of it); ``items`` lists the ids of the items, as sorted
    strings.  ``near_items`` lists further items that occur only with other words put in
    between, which shift a word by up to ``slack``; without slack there are none.
    Texts that are NULL or without words match nothing.  Ids must be unique.
    """
    docs = docs.where(F.col(doc_id).isNotNull())
    phrases = stored(phrases_of(benchmark.where(F.col(item_id).isNotNull()), size, item_id, item_text), "phrases")
    index = build_index(docs, phrases, doc_id, text)
    found = stored(matches(docs, index, size, slack, doc_id, text), "matches")
    before = Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    hit = found.where("exact").select("doc_id", fresh.alias("fresh")).groupBy("doc_id").agg(F.sum("fresh").alias("n_hit"))
    held = found.groupBy("doc_id", "phrase_id").agg(F.max("exact").alias("exact")).join(phrases.select("phrase_id", "item"), "phrase_id")
    named = lambda exact: F.array_sort(F.collect_set(F.when(F.col("exact") == exact, F.col("item"))))
    items = held.groupBy("doc_id").agg(named(True).alias("items"), named(False).alias("near"))
    items = items.select("doc_id", "items", F.array_except("near", "items").alias("near_items"))
    out = index.lengths().join(items.join(hit, "doc_id", "left"), "doc_id", "left")
    listed = lambda c: F.coalesce(c, F.array().cast("array<string>")).alias(c)
    return out.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), listed("items"), listed("near_items"))
