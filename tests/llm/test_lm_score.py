import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.llm.lm_score import document_scores, score_texts


def test_base_scores_equal_counting(spark):
    texts = {1: "The cat  sat", 2: "the CAT ran\nÉté", 3: None, 4: "", 5: "new words The", 6: "x " * 3000}
    docs = spark.createDataFrame([(d, t, 0) for d, t in texts.items()], "doc_id long, text string, n int")
    tokens = {d: [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or "")), None] for d, t in texts.items()}
    for block_chars in (10**6, 1000):
        seen = Counter(w for d in (1, 2, 3, 4) for w in tokens[d])
        total = sum(seen.values())
        rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 5, block_chars).collect()}
        assert len(rows) == len(texts)
        for d, w in tokens.items():
            r = rows[d]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(seen[x] > 0 for x in w), total)
            assert r.base_score == pytest.approx(sum(math.log10((seen[x] + 1) / (total + len(seen) + 1)) for x in w))
            assert r.score < 0


def test_words_that_differ_in_a_late_letter_are_counted_apart(spark):
    docs = spark.createDataFrame([(1, "station1 station2 station2"), (2, "station2 station3")], "doc_id long, text string")
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") == 1).collect()}
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in (rows[1], rows[2])] == [(4, 4, 4), (3, 2, 4)]
    assert rows[2].base_score == pytest.approx(math.log10(3 / 8) + math.log10(1 / 8) + math.log10(2 / 8))


def test_context_helps_on_held_out_documents(spark, data_root):
    rows = document_scores(spark, f"{data_root}/sf0.01").where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (rows[0] - rows[1]) / rows[2] > 0.1


def test_probabilities_of_different_texts_add_up_to_one_at_most(spark):
    words = ["aa", "ba", "ca", "ab", "bb"]
    short = ["", *words, *(f"{a} {b}" for a in words for b in words)]
    learned = [(i, short[i * i % len(short)]) for i in range(400)]
    docs = spark.createDataFrame([*learned, *((1000 + i, t) for i, t in enumerate(short))], "doc_id long, text string")
    scores = score_texts(docs, F.col("doc_id") < 1000).where("doc_id >= 1000").collect()
    assert 0.5 < sum(10**r.score for r in scores) <= 1


def test_order_of_rare_words_is_learned(spark):
    # Made-up words with one ending, so that all are in one class.
    names = [f"{a}{b}xx" for a in "bcdfghklmn" for b in "aeiouwyzpq"]
    common = " ".join(f"w{i}" for i in range(64))
    learned = [(i, common) for i in range(100)] + [(100 + i, f"{names[i % 100]} {names[(i + 1) % 100]} {names[(i + 2) % 100]}") for i in range(1000)]
    docs = spark.createDataFrame([*learned, (2000, " ".join(names[3:6])), (2001, " ".join(names[k] for k in (4, 3, 5))), (2002, f"{names[3]} new {names[5]}"), (2003, f"{names[3]} new {names[9]}")], "doc_id long, text string")
    for block_chars in (10**6, 5000):
        score = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 2000, block_chars).where("doc_id >= 2000").collect()}
        assert score[2000] > score[2001] + 0.5
        assert score[2002] > score[2003] + 0.1


def test_nothing_to_learn_or_score(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {r.n_known for r in score_texts(docs, F.lit(False)).collect()} == {0}
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
