import random
from collections import Counter

import numpy as np

from tillroll.llm import embedding_dedup, near_dedup
from tillroll.llm.embedding_dedup import near_vectors
from tillroll.llm.near_dedup import Draws, near_duplicates, similarity, weighted_shingles, word_levels, words_of


def groups(pairs, nodes):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_links_of_vectors_equal_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_TILE_ROWS", 50)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(150, 64))
    near = [base[rng.integers(20)] + rng.normal(size=64) * rng.choice([0.1, 0.2, 0.25, 0.3]) for _ in range(150)]
    crowd = [base[0] + rng.normal(size=64) * 0.05 for _ in range(160)]
    v = np.concatenate((base, near, crowd, base[:5] * 3, base[5:10], base[5:10])).astype(np.float32)
    rows = [(i, x.tolist(), 1) for i, x in enumerate(v)]
    odd = [None, [], [0.0] * 64, [None] * 64, [float("nan")] * 64, [1.0, 2.0]]
    data = spark.createDataFrame(rows + [(1000 + i, x, 1) for i, x in enumerate(odd)], "vec_id long, vector array<float>, copies int")
    got = {r.vec_id: r for r in near_vectors(data).collect()}
    u = v.astype(float) / np.linalg.norm(v.astype(float), axis=1, keepdims=True)
    close = u @ u.T >= 0.95
    np.fill_diagonal(close, False)
    found = sum(got[i].n_links for i in range(len(v)))
    assert 0.97 * close.sum() <= found <= close.sum()
    assert all(got[i].n_links <= close[i].sum() for i in range(len(v)))
    low = groups(np.argwhere(close).tolist(), range(len(v)))
    assert sum(got[i].component_id == low[i] for i in low) >= 0.98 * len(v)
    assert all((got[1000 + i].n_links, got[1000 + i].component_id, got[1000 + i].kept) == (0, 1000 + i, True) for i in range(len(odd)))
    assert near_vectors(data.limit(0)).count() == 0


def test_draws_agree_as_often_as_sets_are_alike():
    rng = np.random.default_rng(2)
    shingles = np.unique(rng.integers(1, 2**63, 400, dtype=np.uint64))
    a = shingles[:300], rng.random(300) * 5 + 0.1
    b = shingles[100:], np.concatenate((a[1][100:] * rng.choice([1, 1.5], 200), rng.random(len(shingles) - 300) * 5))
    draws = Draws(4000)
    assert abs((draws(*a) == draws(*b)).mean() - similarity(a, b)) < 0.03


def test_edited_copies_are_grouped_and_others_left_alone(spark):
    rng = random.Random(3)
    vocab = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(3000)]
    texts = {i: [rng.choice(vocab) for _ in range(rng.randint(60, 400))] for i in range(100)}
    origin = {i: i for i in texts}
    for k in range(300):
        i = rng.randrange(30) if k < 150 else 7
        copy = list(texts[i])
        if k % 3:
            copy[rng.randrange(len(copy))] = "changed"
        texts[1000 + k], origin[1000 + k] = copy, i
    rows = [(i, " ".join(t), 0) for i, t in texts.items()]
    rows += [(2000, None, 0), (2001, "", 0), (2002, " ", 0), (2003, "two words", 0), (2004, "two  words", 0), (2005, "w " * 50000, 0)]
    origin |= {2000: 2000, 2001: 2001, 2002: 2002, 2003: 2003, 2004: 2003, 2005: 2005}
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, group_id int")).collect()
    assert {r.doc_id: r.group_id for r in got} == origin
    assert all(r.kept == (r.doc_id == r.group_id) for r in got)
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_groups_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_TILE_ROWS", 20)
    rng = random.Random(5)
    vocab = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(2000)]
    texts = [[rng.choice(vocab) for _ in range(200)] for _ in range(3)]
    for _ in range(150):  # copies of copies drift away from the first text
        copy = list(rng.choice(texts))
        for _ in range(rng.randint(2, 5)):
            copy[rng.randrange(len(copy))] = rng.choice(vocab)
        texts.append(copy)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in near_duplicates(docs).collect()} == expected_groups(texts)


def expected_groups(texts):
    """Groups of lists of words, from comparing all pairs."""
    n = Counter(w for t in texts for w in set(t))
    own = [weighted_shingles(words_of(np.frombuffer(" ".join(t).encode(), np.uint8)), word_levels(np.array([n[w] for w in t]), len(texts))) for t in texts]
    pairs = [(i, j) for i in range(len(own)) for j in range(i) if similarity(own[i], own[j]) >= 0.8]
    return groups(pairs, range(len(texts)))


def test_pairs_near_the_limit_that_differ_in_rare_names(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_CHARS", 50_000)
    rng = random.Random(6)
    form = [rng.choice(["the", "form", "of", "a", "person", "named", "is", "to", "be", "sent"]) + str(rng.randrange(9)) for _ in range(200)]
    texts = []
    for k in range(150):  # forms filled in with names that few others share; the more names, the less alike
        texts.append([f"name{rng.randrange(4000)}" if i < k % 5 * 40 and i % 40 == 7 else w for i, w in enumerate(form)])
        texts.append([f"word{rng.randrange(300)}" for _ in range(100)])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in near_duplicates(docs).collect()} == expected_groups(texts)
