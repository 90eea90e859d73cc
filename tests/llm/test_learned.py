"""Learned scores on held-out texts, and on odd ones."""

import collections
import math
import os
import random
import zlib

import pytest

from pyspark.sql import functions as F

from tessera.llm import cross_entropy, language, toxicity


def read(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


LEARN = "crc32(cast(doc_id as string)) % 4 <> 2"


def test_language_of_held_out_texts(spark, medium, odd_texts):
    docs = read(spark, medium, "documents")
    net = language.train_network(*language.labelled_sample(docs.where(LEARN), "text", "lang", "doc_id", 60))
    rows = [r for r in language.identify_language(docs, net, keep=["doc_id", "lang"]).collect() if held_out(r.doc_id)]
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    odd = {r.doc_id: r for r in language.identify_language(odd_texts, net, keep=["doc_id"]).collect()}
    assert [i for i, r in odd.items() if r.lang_pred == "und"] == [0, 1, 2, 9] and all(0 <= r.score <= 1 for r in odd.values())
    nothing = language.train_network(*language.labelled_sample(docs.limit(0), "text", "lang", "doc_id", 60))
    assert {r.lang_pred for r in language.identify_language(odd_texts, nothing).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark, data_root, odd_texts):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = toxicity.fit_ftrl(*toxicity.labelled_texts(docs, labels.where(LEARN), "toxic"))
    assert len(model.slots) < 5000
    rows = toxicity.score_toxicity(docs, model, keep=["doc_id"]).join(labels, "doc_id").where(f"not ({LEARN})").collect()
    flagged = [r.toxic for r in rows if r.score >= 0.3]
    assert sum(flagged) >= 0.95 * len(flagged) and sum(flagged) >= 0.7 * sum(r.toxic for r in rows)
    assert toxicity.score_toxicity(odd_texts, model).where("score between 0 and 1").count() == 10


def test_target_texts_score_lower_than_others(spark, odd_texts):
    text = lambda w, i: " ".join(f"{w}{(i * k) % 13}" for k in range(60))
    rows = [(i, text("a" if i % 2 else "b", i), i % 2 == 1 and i < 60) for i in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    scored = {r.doc_id: r.difference for r in cross_entropy.cross_entropy_difference(df, df.select("doc_id", "good"), keep=["doc_id"]).collect()}
    unseen = [i for i in range(60, 80)]
    assert max(scored[i] for i in unseen if i % 2) < min(scored[i] for i in unseen if not i % 2)
    odd = cross_entropy.cross_entropy_difference(odd_texts, df.select("doc_id", "good").limit(0), keep=["doc_id"]).collect()
    assert {r.doc_id for r in odd if r.difference is None} == {0, 1, 2, 9}


def test_cross_entropy_equals_a_plain_count_of_all_words_and_pairs(spark):
    draw = random.Random(6)  # most words are rare: about 80,000 distinct ones
    texts = [[f"r{draw.randrange(200_000)}" if draw.random() < 0.7 else f"c{draw.randrange(50)}" for _ in range(500)] for _ in range(300)]
    good = [i % 3 == 0 if i < 290 else None for i in range(300)]  # the last ones train neither model
    words, pairs = ([collections.Counter(), collections.Counter()] for _ in range(2))
    seen = set().union(*texts)
    for w, g in zip(texts, good):
        if g is None:
            continue
        words[g].update(["", *w])
        pairs[g].update(zip(["", *w], w))
    distinct = len(seen)
    assert distinct > 1 << 16

    def loss(w, model, own):
        out, mine, both = 0, collections.Counter(["", *w] if own else []), collections.Counter(zip(["", *w], w) if own else [])
        total = sum(words[model].values()) - words[model][""] - own * len(w)
        for a, b in zip(["", *w], w):
            context = words[model][a] - mine[a]
            pair = min(pairs[model][a, b] - both[a, b], context)
            out -= math.log(0.6 * pair / max(context, 1) + 0.36 * (words[model][b] - mine[b]) / total + 0.04 / distinct)
        return out / len(w)

    df = spark.createDataFrame([(i, " ".join(w), g) for i, (w, g) in enumerate(zip(texts, good))], "doc_id long, text string, good boolean")
    rows = cross_entropy.cross_entropy_difference(df, df.select("doc_id", "good"), keep=["doc_id"]).collect()
    assert len(rows) == 300
    for r in rows:
        w, g = texts[r.doc_id], good[r.doc_id]
        assert (r.target_loss, r.background_loss) == pytest.approx((loss(w, 1, g is True), loss(w, 0, g is False)))
