"""The ready-made jobs' columns, worked out again in plain Python for every row of the odd tables."""

import hashlib
import re
from collections import Counter

import pytest

from tessera.llm import jobs

ODD_WORD = r"[^\x20\x09-\x0D]+"
SECRETS = [
    ("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 12),
    ("access", re.compile("(AKIA[A-Z0-9]+)"), 18), ("hex", re.compile("([0-9a-f]+)"), 16)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text or "" for r in jobs.read(spark, odd, "documents").select("doc_id", "text").collect()}


def test_quality_columns(spark, odd, texts):
    rows = jobs.quality_by_divergence_job(spark, odd).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        text = texts[r.doc_id]
        words, lines = re.findall(ODD_WORD, text), [x for x in text.split("\n") if re.search(ODD_WORD, x)]
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.kept and r.base_failed)


def test_secret_columns(spark, odd, texts):
    rows = jobs.secrets_job(spark, odd).collect()
    assert {r.doc_id for r in rows} == set(texts) and any(r.spans for r in rows)
    for r in rows:
        text, found = texts[r.doc_id], []
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        for order, (kind, pattern, least) in enumerate(SECRETS):
            hits = pattern.finditer(folded if kind == "assign" else text)
            found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in hits if len(m[1]) >= least]
        names = [name for _, _, name in sorted(found)]
        count = Counter(name.split(":")[0] for name in names)
        assert (r.n_assign, r.n_access, r.n_hex) == (count["assign"], count["access"], count["hex"]), r.doc_id
        assert r.base_sha256 == sha(",".join(names)) and set(names) <= set(r.spans.split(",")), r.doc_id


def test_benchmark_columns(spark, odd, texts):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item in jobs.read(spark, odd, "benchmark").where("item_id is not null").collect():
        words = split(item.text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item.item_id))
    sizes = {len(w) for w in windows}
    rows = jobs.benchmark_leaks_job(spark, odd).collect()
    assert {r.doc_id for r in rows} == set(texts) and any(r.contaminated for r in rows)
    for r in rows:
        words, hit, items = split(texts[r.doc_id]), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if found := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), len(items), bool(hit)), r.doc_id
        assert r.items_sha256 == sha(",".join(sorted(items))) and not items & set(r.near_items.split(",")), r.doc_id
