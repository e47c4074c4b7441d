import pytest

from tillroll.llm.mixing import mix_sources, source_targets


def refilled(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Targets by sharing the excess again and again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        total = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / total for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100},
    {"a": 5, "B": 1000, "é": 300, None: 40, "d": 0},
    {"a": 1, "b": 2, "c": 3, "d": 4000, "e": 1},
    {None: 7},
])
def test_targets_equal_repeated_sharing(spark, sizes):
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(refilled(sizes))


def test_mix_meets_targets_without_overusing_a_document(spark):
    texts = [(i, f"s{i % 7 if i % 3 else 0}", "w " * (1 + i * i % 97), 1) for i in range(4000)]
    texts += [(5000, None, None, 1), (5001, None, "one", 1), (5002, "s1", "", 1), (5003, "s1", "  \t", 1)]
    docs = spark.createDataFrame(texts, "doc_id long, source string, text string, size int")
    rows = mix_sources(docs).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.size for r in rows if r.doc_id >= 5000} == {5000: 0, 5001: 1, 5002: 0, 5003: 1}
    source = {t[0]: t[1] for t in texts}
    taken: dict = {}
    for r in rows:
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 3
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
    for r in rows:
        if r.source_size > 1000:
            assert taken[source[r.doc_id]] == pytest.approx(r.target, rel=0.02)
    assert sorted(rows) == sorted(mix_sources(docs.repartition(3)).collect())


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_sources(empty).count() == 0
    wordless = spark.createDataFrame([(1, "a", None), (2, None, " ")], "doc_id long, source string, text string")
    assert [(r.target, r.taken) for r in mix_sources(wordless).collect()] == [(0.0, 0), (0.0, 0)]
