"""Vector clusters, the filter audit and fingerprint groups against plain versions."""

import hashlib
import random
from itertools import permutations

import numpy as np
import xxhash

from tessera.llm import clustering, filter_audit, jobs, simhash


def plain_k_means(vectors, k, rounds):
    """Every vector against every centroid, in Python's whole numbers."""
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in vectors}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [whole[i] for i in order[:k]]
    for turn in range(rounds + 1):
        found = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in whole.items()}
        if turn < rounds:
            for n in range(len(centroids)):
                mine = [whole[i] for i in whole if found[i][1] == n]
                if mine:
                    centroids[n] = [sum(x) // len(mine) for x in zip(*mine)]
    return {i: (n, d) for i, (d, n) in found.items()}, centroids


def test_clusters_equal_a_search_of_all_centroids(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(0, 1, (8, 64))
    vectors = [(i, (centres[i % 8] + draw.normal(0, 0.3, 64)).astype(np.float32).tolist()) for i in range(400)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(30)] + [(2000, [0.0] * 64), (2001, [-0.5] * 64)]
    bad = [(3000, None), (3001, []), (3002, [1.0] * 63), (3003, [None] + [1.0] * 63), (3004, [float("nan")] * 64), (3005, [float("inf")] + [0.0] * 63)]
    schema = "vec_id long, embedding array<float>, cluster string"
    df = spark.createDataFrame([(*r, "x") for r in vectors + bad], schema).repartition(5)
    found = clustering.k_means(df)
    want, centroids = plain_k_means(vectors, 8, 10)
    assert found.centroids.tolist() == centroids
    rows = clustering.with_inertia(found).collect()
    assert {r.id: (r.cluster, r.distance) for r in rows} == want and len(rows) == len(want)
    for r in rows:
        assert r.inertia == sum(d for _, d in want.values())
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
    few = clustering.k_means(df.where("vec_id in (1, 2, 3002)"))
    assert sorted(r.distance for r in few.members.collect()) == [0, 0]
    assert clustering.with_inertia(clustering.k_means(df.where("vec_id >= 3000"))).count() == 0


def test_bounds_rule_out_most_distances_and_never_the_nearest():
    draw = np.random.default_rng(6)
    centres = draw.integers(-2000, 2000, (8, 64))
    vectors = centres[draw.integers(0, 8, 5000)] + draw.integers(-300, 300, (5000, 64))
    pivots = clustering.Pivots(centres + draw.integers(-300, 300, (8, 64)))
    reach = pivots.distances(vectors)
    exact = np.stack([clustering.squared_distances(vectors, c) for c in centres], axis=1)
    assert (clustering.lower_bounds(reach, pivots, centres) <= exact).all()
    owner, distance, measured = clustering.nearest(vectors, reach, pivots, centres)
    assert (owner == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert measured < 2 * len(vectors)


def plain_audit(docs, labels):
    """Apply the filters one after the other, in every order, to whole lists of documents."""
    first = {}
    for i, t, _ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(t or "", i)

    def fails(i, t):
        t = t or ""
        words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in t).split(" ") if w]
        return {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in t) > 2 * len(t),
            "D": any(c in "#$%&*|" for c in t), "E": first[t] < i}

    judged = [(i, p or "", {f for f, bad in fails(i, t).items() if bad}) for i, t, p in docs]
    out = {}
    for part in {p for _, p, _ in judged}:
        mine = [(i, f) for i, p, f in judged if p == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                removed_by[name] += len(gone)
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i, _ in gone) for k in (0, 1)]
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in mine) - len(gone), sum(f == {name} for _, f in mine), *lost]
        for key in [k for k in out if k[0] == part]:
            out[key] = (*out[key], removed_by[key[1][key[2] - 1]])
    return out


def test_audit_equals_applying_the_filters(spark, odd_texts):
    draw = random.Random(3)
    docs = [(r.doc_id, r.text, [None, "web", ""][r.doc_id % 3]) for r in odd_texts.collect()]
    for i in range(20, 200):
        words = [f"w{draw.randrange(draw.choice([60, 5000]))}" for _ in range(draw.choice([150, 200, 260]))]
        text = " ".join(words) + draw.choice(["", " #", " " + "ABC" * 20])
        docs.append((i, docs[draw.randrange(len(docs))][1] if draw.random() < 0.3 else text, draw.choice(["web", "books", None])))
    labels = {i: (draw.randrange(2), draw.randrange(2)) for i, _, _ in docs if draw.random() < 0.6} | {9999: (1, 1)}
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, mask int").repartition(3)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    rows = filter_audit.filter_audit(df, marks).collect()
    assert {(r[0], r[1], r[2]): tuple(r[3:]) for r in rows} == plain_audit(docs, labels)
    assert len(rows) == 3 * 600
    assert filter_audit.filter_audit(df.limit(0), marks).count() == 0


def test_packed_counts_hold_more_than_32_bits():
    total = 7_000_000_000 * filter_audit.packed_outcomes(1) + filter_audit.packed_outcomes(3)
    removed = filter_audit.unpack(total)
    assert removed[filter_audit.ORDERS.index("ABCDE")].tolist() == [7_000_000_001, 0, 0, 0, 0]
    assert removed[filter_audit.ORDERS.index("CBEDA")].tolist() == [0, 1, 0, 0, 7_000_000_000]


def plain_fingerprint(text):
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c.lower() if c.isascii() else c for c in text or "").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    values = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def groups_of(prints):
    """Smallest id reachable through prints at most three bits apart, by comparing all pairs."""
    root = {i: i for i in prints}
    changed = True
    near = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 3]
    while changed:
        changed = False
        for i, j in near:
            least = min(root[i], root[j])
            changed |= root[i] != least or root[j] != least
            root[i] = root[j] = least
    return root


def test_fingerprint_groups_equal_all_pairs(spark, odd_texts):
    draw = random.Random(9)
    texts = {r.doc_id: r.text for r in odd_texts.collect()}
    base = [f"É{i} b{draw.randrange(9)}" if i % 9 else "X" for i in range(300)]
    for i in range(20, 120):
        words = list(base)
        for _ in range(draw.randrange(12)):
            words[draw.randrange(300)] = f"n{draw.randrange(10**6)}"
        texts[i] = "\n ".join(words)
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, fingerprint int").repartition(3)
    rows = simhash.simhash_groups(df).collect()
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {r.id: r.fingerprint % 2**64 for r in rows} == prints
    want = groups_of(prints)
    assert {r.id: r.component_id for r in rows} == want and 5 < len(set(want.values())) < len(want) - 20
    assert simhash.simhash_groups(df.limit(0)).count() == 0


def test_fingerprint_job_writes_all_hex_digits(spark, tmp_path):
    spark.createDataFrame([(1, None), (2, "a b c")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r.fingerprint for r in jobs.simhash_groups_job(spark, str(tmp_path)).collect()}
    assert rows == {1: "0" * 16, 2: f"{xxhash.xxh64_intdigest(b'a b c', 42):016x}"}


def test_trie_walk_links_dense_groups_in_small_steps():
    draw = np.random.default_rng(2)
    ball = np.zeros(3000, np.uint64)
    for _ in range(5):
        ball ^= np.uint64(1) << draw.integers(0, 24, 3000).astype(np.uint64)
    keys = np.unique(np.concatenate([ball, draw.integers(0, 1 << 24, 300).astype(np.uint64) | np.uint64(1 << 24)]))
    want = groups_of(dict(enumerate(int(k) if k < 1 << 24 else int(k) | 0xFFFF << 24 for k in keys)))
    for at_once in (50, 1 << 19):
        assert simhash.trie_links(keys, 24, at_once=at_once).tolist() == [want[i] for i in range(len(keys))]
