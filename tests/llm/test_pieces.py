import os
import random
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tillroll.llm import pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["a", "b", "e", "n", "t", "an", "th", "in", "A", "  ", " ", "▁", "\n", "\t", "é", "é", "漢", "\x00", "😀", "==", "00", "1", "_", "-", "<s>", "</s>", " "]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


@pytest.mark.parametrize("long_word", [0, 2_000])
def test_ids_equal_the_library(library, monkeypatch, long_word):
    monkeypatch.setattr(pieces, "LONG_WORD", long_word)
    monkeypatch.setattr(pieces, "ROUND_CHARS", 500)
    rng = random.Random(3)
    texts = ["", " ", *("".join(rng.choices(PARTS, k=rng.randrange(60))) for _ in range(2000)), "abcab" * 3000]
    model = pieces.PieceModel(PATH)
    ids = model.encode(texts)
    assert [i.tolist() for i in ids] == library.encode(texts, add_eos=True)
    assert [model.decode(i) for i in ids] == [library.decode(i.tolist()) for i in ids]


def test_any_ids_decode_as_by_the_library(library):
    rng = random.Random(4)
    model = pieces.PieceModel(PATH)
    for _ in range(3000):
        ids = [rng.choice([0, 1, 2, 28705, rng.randrange(3, 259), rng.randrange(3, 259), rng.randrange(32_000)]) for _ in range(rng.randrange(12))]
        assert model.decode(np.array(ids, np.int32)) == library.decode(ids), ids


def test_digests_of_whole_texts(spark, tmp_path, library):
    texts = {1: None, 2: "", 3: "One word, two  words\n", 4: "long " * 40_000, 5: "ß" * 5_000}
    rows = [(i, t, i) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, ids int").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in pieces.document_pieces(spark, str(tmp_path)).collect()}
    for i, t in texts.items():
        ids = library.encode(t or "", add_eos=True)
        assert found[i] == (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(library.decode(ids).encode()).hexdigest())
    assert pieces.encode_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
