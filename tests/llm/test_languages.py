import random

from pyspark.sql import functions as F

from tillroll.llm.language_id import LanguageModel, document_languages, held_out, identify_languages, learn_languages, sample_pieces, suffix_automaton


def test_automaton_knows_all_substrings_and_no_others():
    rng = random.Random(5)
    s = [rng.randint(1, 3) for _ in range(60)]
    moves = suffix_automaton(s)
    there = {tuple(s[i:j]) for i in range(len(s)) for j in range(i + 1, len(s) + 1)}

    def accepts(w):
        state = 0
        for c in w:
            if c not in moves[state]:
                return False
            state = moves[state][c]
        return True

    assert all(accepts(w) for w in there)
    for _ in range(2000):
        w = tuple(rng.randint(1, 3) for _ in range(rng.randint(1, 8)))
        assert accepts(w) == (w in there)


def test_phrases_are_longest_matches():
    model = LanguageModel.of({"x": ["abcabd"], "y": ["dcba"]})
    import numpy as np

    rates = model.phrases([np.frombuffer(b"abcabdcba", np.uint8)])
    # x: abcabd|c?: "abcabd", "c", "b", "a" end three phrases before the last; y: a, b, c, a, b, dcba
    assert rates[0].tolist() == [(3 + 1) / 9, (5 + 1) / 9]


def test_held_out_documents_are_recognised(spark, data_root):
    path = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, path).where("held_out").join(truth, "doc_id").where("lang is not null").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    model = LanguageModel.of({"en": ["the cat sat on the mat"], "de": ["der hund ist im haus"]})
    rows = [(1, None), (2, ""), (3, "12 -- 5!"), (4, "der hund"), (5, "the cat " * 20000), (6, "щ")]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["und", "und", "und", "de", "en"]
    assert got[6].lang_pred == "de" and got[6].score == 0
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert identify_languages(empty, model).count() == 0
    assert identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), LanguageModel.of({})).where("lang_pred <> 'und'").count() == 0
    assert spark.range(1000).where(held_out(F.col("id"))).count() in range(150, 250)


def test_texts_are_learned_beyond_their_beginnings(spark):
    # Made-up pages that all begin with the same long notice.
    notice = "0123456789 " * 50
    rows = [(i, notice + ("the cat sat on the mat and slept. " if i % 2 else "der hund lief schnell in das haus. ") * 20, "en" if i % 2 else "de") for i in range(1, 21)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs.withColumns({"share": F.lit(1), "n": F.lit("x"), "pieces": F.lit(None)}))
    new = spark.createDataFrame([(1, "the cat slept"), (2, "der hund lief")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(new, model).collect()} == {1: "en", 2: "de"}
    text = "".join(map(chr, range(1000, 11000)))
    pieces = sample_pieces(text, 400)
    assert sum(map(len, pieces)) == 400 and pieces[0][0] == text[0] and pieces[-1][-1] == text[-1]
    assert sample_pieces(text, 10000) == [text]
