import hashlib
import random
import re

import pytest

from tillroll.llm.suffix_dedup import remove_repeated_strings
from tillroll.llm.window_dedup import remove_repeated_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def strings_left(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    """What should be left, by looking at every position."""
    data = {d: (t or "").encode() for d, t in texts.items()}
    seen: dict[bytes, int] = {}
    for b in data.values():
        for i in range(len(b) - length + 1):
            seen[b[i : i + length]] = seen.get(b[i : i + length], 0) + 1
    out = {}
    for d, b in data.items():
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[d] = (len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def windows_left(texts: dict[int, str | None], size: int) -> dict[int, tuple]:
    words = {d: WORD.findall(t or "") for d, t in texts.items()}
    first: dict[tuple, int] = {}
    for d in sorted(words):
        for i in range(len(words[d]) - size + 1):
            first.setdefault(tuple(words[d][i : i + size]), d)
    out = {}
    for d, w in words.items():
        gone = [False] * len(w)
        for i in range(len(w) - size + 1):
            if first[tuple(w[i : i + size])] < d:
                gone[i : i + size] = [True] * size
        kept = " ".join(x for x, g in zip(w, gone, strict=True) if not g)
        out[d] = (len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def edited_copies(seed: int, vocabulary: int, n: int = 60) -> dict[int, str | None]:
    """Invented texts that copy stretches of each other, with edits, overlaps and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdéß") for _ in range(rng.randint(1, 6)))
    vocab = [word() for _ in range(vocabulary)]
    pool = [[rng.choice(vocab) for _ in range(rng.randint(5, 120))] for _ in range(12)]
    texts: dict[int, str | None] = {}
    for d in range(n):
        parts: list[str] = []
        for _ in range(rng.randint(0, 4)):
            p = rng.choice(pool)
            a = rng.randint(0, len(p) - 1)
            piece = p[a : a + rng.randint(1, len(p))]
            if rng.random() < 0.5:
                piece[rng.randrange(len(piece))] = word()
            parts += piece
        texts[d * 3 + 7] = rng.choice([" ", "\n", "  "]).join(parts)
    texts |= {1: None, 2: "", 3: " ", 4: "a" * 900, 5: "ab " * 300, 6: texts[10]}
    return texts


@pytest.mark.parametrize("seed,length", [(1, 40), (2, 41), (3, 100)])
def test_repeated_strings_match_a_look_at_every_position(spark, seed, length):
    texts = edited_copies(seed, 40)
    docs = spark.createDataFrame([(d, t, "x") for d, t in texts.items()], "doc_id long, text string, n_bytes string").repartition(5)
    rows = remove_repeated_strings(docs, length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == strings_left(texts, length)
    assert sum(r.n_removed for r in rows) > 1000


@pytest.mark.parametrize("seed,size,vocabulary", [(4, 13, 40), (5, 13, 3), (6, 5, 40)])
def test_repeated_windows_match_a_look_at_every_window(spark, seed, size, vocabulary):
    texts = edited_copies(seed, vocabulary)
    docs = spark.createDataFrame([(d, t, 0) for d, t in texts.items()], "doc_id long, text string, starts int").repartition(5)
    rows = remove_repeated_windows(docs, size).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == windows_left(texts, size)
    assert sum(r.n_removed for r in rows) > 100


def test_words_that_differ_in_a_late_letter_are_different(spark):
    # Made-up texts.
    words = [f"sentence{c}" for c in "abcdefghijklmnopqrst"]
    texts = {1: " ".join(words), 2: " ".join(reversed(words)), 3: " ".join(["new", *words[:14]]), 4: " ".join(words[:6] + ["sentencez"] + words[7:13])}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    rows = remove_repeated_windows(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == windows_left(texts, 13)
    assert {r.doc_id: r.n_removed for r in rows} == {1: 0, 2: 0, 3: 14, 4: 0}


def test_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_strings(docs).count() == 0
    assert remove_repeated_windows(docs).count() == 0
