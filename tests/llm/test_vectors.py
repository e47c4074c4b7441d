import numpy as np
import pytest

from tillroll.llm import top_k
from tillroll.llm.components import connected_components


@pytest.mark.parametrize("shard_rows", [40, 20_000])
def test_top_k_equals_comparing_all(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(top_k, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 30)
    monkeypatch.setattr(top_k, "LEAF_ROWS", 7)
    rng = np.random.default_rng(3)
    v = np.concatenate((rng.integers(-3, 4, (150, 6)), np.repeat(rng.integers(-9, 9, (1, 6)), 30, 0), np.zeros((3, 6), int)))
    rows = [(int(i * 2), x.tolist(), "x") for i, x in enumerate(v)] + [(999, [5, 5], "x")]
    data = spark.createDataFrame(rows, "vec_id long, vector array<long>, rank string")
    got: dict = {}
    for r in top_k.top_inner_products(data.where("vec_id % 5 = 0 or vec_id = 999"), data, 5).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    for i in range(0, len(v) * 2, 10):
        order = sorted((-int(v[i // 2] @ v[j]), j * 2) for j in range(len(v)) if j * 2 != i)[:5]
        assert sorted(got.pop(i)) == [(n + 1, j, -s) for n, (s, j) in enumerate(order)]
    assert not got


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 201), (201, 200), (202, 202)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
