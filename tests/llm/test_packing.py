import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm.packing import pack, pack_documents


@pytest.mark.parametrize("limits,seed", [((2048, 64, 2048), 1), ((100, 3, 40), 2), ((16, 16, 16), 3)])
def test_pieces_cover_items_within_all_limits(limits, seed):
    rng = np.random.default_rng(seed)
    tokens = np.concatenate((rng.integers(0, 3 * limits[0], 300), rng.integers(1, 30, 300), [50 * limits[0]]))
    loss = (tokens * rng.random(len(tokens))).astype(int) if seed == 2 else tokens
    pieces = pack(tokens, loss, limits)
    items, sequences = defaultdict(list), defaultdict(list)
    for item, start, n, sequence, offset in pieces:
        assert n > 0
        items[item].append((start, n))
        sequences[sequence].append((offset, n, n * loss[item] / tokens[item]))
    for i, n in enumerate(tokens):
        at = 0
        for start, length in sorted(items[i]):
            assert start == at
            at += length
        assert at == n
    for parts in sequences.values():
        at = 0
        for offset, n, _ in sorted(parts):
            assert offset == at
            at += n
        assert at <= limits[0] and len(parts) <= limits[1] and sum(p[2] for p in parts) <= limits[2] + 1e-6
    if seed == 1:
        assert tokens.sum() / (len(sequences) * limits[0]) > 0.98


def test_ids_are_those_of_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {1: None, 2: "", 3: "It's  the\n\n end <|endoftext|> 12345 ", 4: "élan  vital \U0001f600\r\n\t x", 5: "word " * 9000, 6: "a" * 5000, 7: "　 \x1c y 's"}
    rng = random.Random(6)
    texts |= {100 + i: "".join(rng.choice([" ", " ", "\n", "\t", "\x1c", "\u00a0", "\u3000", "\x85", "a", "'s", "1", "é", ".", "'"]) for _ in range(60)) for i in range(300)}
    docs = spark.createDataFrame([(d, t, 0) for d, t in texts.items()], "doc_id long, text string, start int").repartition(2)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    ids = {d: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for d, t in texts.items()}
    rows = pack_documents(docs, path).collect()
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for r in rows:
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_short_texts_fill_their_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(i, "a b c") for i in range(2000)], "doc_id long, text string").coalesce(1)
    rows = pack_documents(docs, path).collect()
    assert sum(r.length for r in rows) / (2048 * len({r.sequence_id for r in rows})) > 0.95
    few = defaultdict(int)
    for r in pack_documents(docs, path, max_segments=10).collect():
        few[r.sequence_id] += 1
    assert max(few.values()) == 10
