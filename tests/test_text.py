"""Tokens, vocabulary, sequences, subwords, the review network and its attributions."""

import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import embedding_net as net
from tessera.operators import subwords as sw
from tessera.operators import text as tx
from tessera.plans import text_jobs as tj


def test_tokens_on_odd_text(spark):
    # Made-up review snippets with tags, punctuation, accents, blanks and NULL.
    rows = [(1, "Hello, World! <br /> Thé naïve  film..."), (2, "   "), (3, None), (4, "it's\tGREAT stuff")]
    df = spark.createDataFrame(rows, "review_id long, text string")
    got = {r["review_id"]: r["tokens"] for r in tx.tokenize_words(df).collect()}
    assert got[1] == ["hello", "world", "br", "thé", "naïve", "film"]
    assert got[2] == []
    assert got[3] is None
    assert got[4] == ["its", "great", "stuff"]


def test_vocabulary_order(spark, small):
    rows = tj.build_vocabulary_job(spark, small).orderBy("token_id").collect()
    assert rows[0]["token"] == "" and rows[1]["token"] == "[UNK]"
    rest = [(r["frequency"], r["token"]) for r in rows[2:]]
    assert rest == sorted(rest, key=lambda x: (-x[0], x[1]))
    assert len(rows) <= tx.VOCAB_SIZE


def test_encode_decode_round_trip(spark, small):
    enc, words = tj.encoded(spark, small)
    vocab = set(words)
    dec = {r["review_id"]: r["words"] for r in tx.decode_sequences(enc, words).collect()}
    toks = {r["review_id"]: r["tokens"] for r in tj.corpus(spark, small).select("review_id", "tokens").collect()}
    checked = 0
    for rid, w in dec.items():
        assert len(w) == tx.SEQUENCE_LENGTH
        t = toks[rid] or []
        if len(t) <= tx.SEQUENCE_LENGTH and all(x in vocab for x in t):
            assert [x for x in w if x != ""] == t
            checked += 1
    for r in enc.collect():
        assert len(r["token_ids"]) == tx.SEQUENCE_LENGTH


def test_wordpiece_greedy_longest_match():
    vocab = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "un", "##aff", "##able", "u", "##n", "a"]
    idx = {t: i for i, t in enumerate(vocab)}
    assert sw.wordpiece("unaffable", idx) == [4, 5, 6]
    assert sw.wordpiece("xyz", idx) == [sw.UNK_ID]
    assert sw.wordpiece("u" + "n" * 300, idx) == [4] + [8] * 299


def test_every_message_is_encoded(spark, odd):
    from tessera.plans import message_jobs as msj

    rows = {r["msg_id"]: r for r in msj.encode_subwords_job(spark, odd).collect()}
    messages = spark.read.parquet(f"{odd}/messages.parquet").select("msg_id", "message").collect()
    assert rows.keys() == {r["msg_id"] for r in messages}
    assert all(sum(rows[r["msg_id"]]["attention_mask"]) == 2 for r in messages if not (r["message"] or "").strip())


def test_subword_padding_per_split(spark):
    # Made-up messages in two splits.
    df = spark.createDataFrame(
        [(1, "train", "hi there"), (2, "train", "hi"), (3, "test", "hello hello hello"), (4, "test", None)],
        "msg_id long, split string, message string",
    )
    vocab = sw.learn_vocabulary(spark, df.where("split = 'train'"))
    out = {r["msg_id"]: r for r in sw.pad_per_split(sw.encode_subwords(spark, df, vocab)).collect()}
    assert len(out[1]["input_ids"]) == len(out[2]["input_ids"])
    assert len(out[3]["input_ids"]) == len(out[4]["input_ids"])
    assert out[4]["input_ids"][:2] == [sw.CLS_ID, sw.SEP_ID]
    for r in out.values():
        assert r["input_ids"][0] == sw.CLS_ID
        assert sum(r["attention_mask"]) == len([i for i in r["input_ids"] if i != sw.PAD_ID])


def test_network_gradient_matches_finite_differences():
    cfg = net.NetConfig(vocab=12, dim=4, hidden=3, classes=3)
    rng = np.random.default_rng(0)
    w = net.init_params(cfg) + rng.normal(0, 0.1, cfg.size())
    ids = np.array([[3, 5, 0, 0], [1, 2, 7, 11], [0, 0, 0, 0]])
    y = np.array([0, 2, 1])
    loss, g = net.loss_and_grad(ids, y, w, cfg)
    for j in rng.choice(cfg.size(), 25, replace=False):
        e = np.zeros_like(w)
        e[j] = 1e-6
        num = (net.loss_and_grad(ids, y, w + e, cfg)[0] - net.loss_and_grad(ids, y, w - e, cfg)[0]) / 2e-6
        assert math.isclose(num, g[j], rel_tol=1e-4, abs_tol=1e-7)


def test_training_ignores_input_partitioning(spark):
    # Made-up id sequences: 300 documents of 3 classes, some all padding.
    rng = np.random.default_rng(7)
    rows = []
    for rid in range(300):
        ids = [int(x) for x in rng.integers(0, 40, size=12)]
        if rid % 37 == 0:
            ids = [0] * 12
        rows.append((rid, rid % 3, ids))
    docs = spark.createDataFrame(rows, "review_id long, label long, token_ids array<int>")
    cfg = net.NetConfig(vocab=40, dim=8, hidden=4, steps=5)
    val = docs.where("review_id < 30")
    w1, h1 = net.train(spark, docs.coalesce(1), val, epochs=2, cfg=cfg)
    w2, h2 = net.train(spark, docs.repartition(7), val, epochs=2, cfg=cfg)
    assert np.allclose(w1, w2, rtol=1e-9, atol=1e-12)
    assert [r[0] for r in h1] == [1, 2]
    assert all(math.isclose(a[1], b[1], rel_tol=1e-9) for a, b in zip(h1, h2))
    # The same as Adam in one process, on the gradient of each whole batch.
    batch_of = dict(docs.select("review_id", F.pmod(F.xxhash64(F.lit(cfg.seed), "review_id"), F.lit(5))).collect())
    w = net.init_params(cfg)
    m, v, t = 0.0, 0.0, 0
    for epoch in (1, 2):
        for batch in np.random.default_rng([cfg.seed, epoch]).permutation(5):
            mine = [r for r in rows if batch_of[r[0]] == batch]
            _, g = net.loss_and_grad(np.array([r[2] for r in mine]), np.array([r[1] for r in mine]), w, cfg)
            t += 1
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            w = w - cfg.learning_rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + cfg.eps / np.sqrt(1 - 0.999**t))
    assert np.allclose(w, w1, rtol=1e-6, atol=1e-9)


def test_predictions_of_unchanged_reviews_survive_new_ones(spark, small, tmp_path):
    reviews = spark.read.parquet(f"{small}/reviews.parquet")
    folder = str(tmp_path / "tables")
    reviews.write.parquet(f"{folder}/reviews.parquet")
    tj.embedding_classifier_job(spark, folder)
    predictions = lambda: {r["review_id"]: (r["probs"], r["predicted"]) for r in tj.classify_texts_job(spark, folder).collect()}
    before = predictions()
    # Made-up reviews whose words would lead the vocabulary.
    more = [(10**9 + i, "train", "zig zag zog " * 40, i % 3) for i in range(50)]
    spark.createDataFrame(more, reviews.schema).write.mode("append").parquet(f"{folder}/reviews.parquet")
    assert "zig" in [r["token"] for r in tj.build_vocabulary_job(spark, folder).collect()]
    assert predictions() == before
    tj.embedding_classifier_job(spark, folder)
    assert tj.trained_model(spark, folder).words != tj.vocabulary(spark, small).select("token").toPandas()["token"].tolist()
    assert predictions() != before


def test_confusion_and_word_attributions_follow_from_their_rows(spark, small):
    scored = tj.classify_texts_job(spark, small).collect()
    matrix = {(r["actual"], r["predicted"]): r["reviews"] for r in tj.review_confusion_matrix_job(spark, small).collect()}
    assert matrix == {(a, p): sum((r["label"], r["predicted"]) == (a, p) for r in scored) for a in range(3) for p in range(3)}
    label = {r["review_id"]: r["label"] for r in scored}
    want = {}
    for r in tj.attributions(spark, small).collect():
        want.setdefault((label[r["review_id"]], r["token"]), []).append((r["review_id"], r["attribution"]))
    got = {(r["label"], r["token"]): r for r in tj.word_attributions_job(spark, small).collect()}
    assert got.keys() == want.keys()
    for key, rows in want.items():
        assert (got[key]["reviews"], got[key]["occurrences"]) == (len({i for i, _ in rows}), len(rows))
        assert math.isclose(got[key]["mean_attribution"], sum(a for _, a in rows) / len(rows), rel_tol=1e-9, abs_tol=1e-12)


def test_training_history_and_attributions(spark, small):
    hist = tj.embedding_classifier_job(spark, small).orderBy("epoch").collect()
    assert [r["epoch"] for r in hist] == [1, 2, 3, 4, 5]
    assert all(r["train_loss"] > 0 and r["val_loss"] > 0 and 0 <= r["val_accuracy"] <= 1 for r in hist)
    probs = tj.classify_texts_job(spark, small).collect()
    assert all(math.isclose(sum(r["probs"]), 1.0, rel_tol=1e-9) for r in probs)
    assert all(r["predicted"] == int(np.argmax(r["probs"])) for r in probs)
    # Completeness: attributions of a review add up to p(true class) at the
    # input minus p at the zero baseline, up to the 50-step path integral.
    model = tj.trained_model(spark, small)
    p = net.unpack(model.weights, model.cfg)
    docs = tj.test_documents(spark, small, model)
    sums = {r["review_id"]: r["s"] for r in tj.attributions(spark, small).groupBy("review_id").agg(F.sum("attribution").alias("s")).collect()}
    for r in docs.collect():
        if r["review_id"] not in sums:
            continue
        ids = np.array([r["token_ids"]])
        full = net.forward(ids, p)[0, r["label"]]
        a0 = np.maximum(p["b1"], 0.0) @ p["W2"] + p["b2"]
        base = np.exp(a0 - a0.max())
        base = (base / base.sum())[r["label"]]
        assert math.isclose(sums[r["review_id"]], full - base, rel_tol=0.05, abs_tol=1e-4)
    norm = tx.normalize_attributions(tj.attributions(spark, small)).collect()
    assert all(0.0 <= r["normalized"] <= 1.0 for r in norm)
    top = tx.top_tokens(tj.attributions(spark, small)).collect()
    assert max(r["rank"] for r in top) <= 5


@pytest.mark.parametrize("step", ["probabilities", "attributions"])
def test_memory_of_the_network_does_not_grow_with_the_batch(step):
    cfg = net.NetConfig()
    p = net.unpack(net.init_params(cfg), cfg)
    ids = np.random.default_rng(2).integers(0, cfg.vocab, (4000, 50))
    y = np.arange(4000) % cfg.classes
    run = {"probabilities": lambda i, _: net.forward(i, p), "attributions": lambda i, c: net.path_attributions(i, c, p, np.linspace(0, 1, 51))}[step]
    tracemalloc.start()
    whole = run(ids, y)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6
    assert np.allclose(whole[3990:], run(ids[3990:], y[3990:]))
