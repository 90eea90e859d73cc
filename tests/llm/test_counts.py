"""Word counts, token counts and packing against plain versions of the same."""

import collections
import os
import random
import re
import zlib

import numpy as np

from tessera.llm import packing, quality, token_counts


def test_text_features_match_a_plain_count(spark, odd_texts):
    got = {r.doc_id: r for r in quality.text_features(odd_texts, keep=["doc_id"]).collect()}
    for row in odd_texts.collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = collections.Counter(x for x in text.split("\n") if x.strip())
        r = got[row.doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert r.n_dup_lines == sum(lines.values()) - len(lines)


def test_documents_unlike_their_language_are_not_typical(spark):
    draw = random.Random(3)
    common = "the of and to in is that it for was on are with as".split()
    word = lambda: draw.choice(common) if draw.random() < 0.4 else "".join(draw.choice("aeinorst") for _ in range(7))
    good = ". ".join(" ".join(word() for _ in range(12)).capitalize() for _ in range(25))
    bad = "x### y$$$ z%%% q&&& " * 100
    rows = [(i, good + str(i), "en") for i in range(9)] + [(9, bad, "en"), (10, "x###", "en"), (11, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.quality_by_divergence(df, keep=["doc_id"]).where("not typical").collect()} == {9}
    assert quality.quality_by_divergence(df.limit(0), keep=["doc_id"]).count() == 0


def test_varied_words_without_common_ones_are_not_typical(spark):
    draw = random.Random(9)
    common = "the of and to in is that it for was on are with as".split()

    def text(share):  # made up for the test: ordinary letters and sentences, with or without common words
        word = lambda: draw.choice(common) if draw.random() < share else "".join(draw.choice("aeinorst") for _ in range(7))
        return " ".join(" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(15))

    rows = [(i, text(0.4), "en" if i < 20 else None) for i in range(30)] + [(i, text(0), None) for i in range(30, 35)]
    rows += [(i, "".join(chr(draw.randrange(0x4E00, 0x9000)) if k % 5 else " " for k in range(900)), "zh") for i in range(40, 50)]
    judged = quality.quality_by_divergence(spark.createDataFrame(rows, "doc_id long, text string, lang string"), keep=["doc_id"])
    assert {r.doc_id for r in judged.where("not typical").collect()} == set(range(30, 35))


def test_merge_counts_equal_the_tokenizer(spark, odd_texts, tokenizer_dir):
    import sentencepiece

    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    own, library = token_counts.MergeCounter(model), sentencepiece.SentencePieceProcessor(model_file=model)
    draw = random.Random(1)
    parts = list("ab  the▁in\n\t<>s/0xA é①中한́er") + ["<s>", "<unk>", "   ", "\x00", "🎉"]
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(30)))
        assert own.count(text) == len(library.encode(text)), repr(text)
    for r in token_counts.token_counts(odd_texts, model, keep=["doc_id", "text", "score"]).collect():
        assert (r.n_bytes, r.n_tokens) == (len((r.text or "").encode()), len(library.encode(r.text or "")))


def test_packing_places_every_token_once(spark, odd_texts, tokenizer_dir):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    pieces = packing.pack_documents(odd_texts, vocabulary, size=64, keep=["doc_id"]).toPandas()
    tokenizer = Tokenizer.from_file(vocabulary)
    for row in odd_texts.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces.doc_id == row.doc_id].sort_values("piece")
        assert [(p.start, p.ids_crc32) for p in own.itertuples()] == [(i, zlib.crc32(ids[i : i + 64].tobytes())) for i in range(0, len(ids), 64)]
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 64
    assert packing.pack_documents(odd_texts.limit(0), vocabulary, keep=["doc_id"]).count() == 0


def test_packing_plan_is_near_the_least_number_of_sequences():
    draw = random.Random(2)
    counts = collections.Counter(min(2048, int(draw.lognormvariate(6.3, 1))) + 1 for _ in range(30_000))
    counts = {min(k, 2048): v for k, v in counts.items()}
    plan = packing.packing_plan(counts)
    used = collections.Counter()
    for n, lengths in plan:
        assert sum(lengths) <= 2048
        for x in lengths:
            used[x] += n
    assert used == collections.Counter(counts)
    assert sum(n for n, _ in plan) <= 1.02 * sum(k * v for k, v in counts.items()) / 2048 + 1
