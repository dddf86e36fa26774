"""Packing against the tokenizers library, token by token.  All texts are made up."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from tillroll.llm import packing


def test_every_token_lies_in_one_place(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(2)
    pieces = [" ", "\n", "\t\r", "Don't", "ΣΑΣ", "é", "é", "漢字", "½", "²", "x_1", "İ", "\0", "\x0b", "\x1c", "\x85", " ", "<|endoftext|>",
              "a<|startoftext|>b", "Stone", "river,", "99", "...", "'s"]
    texts = [None, "", " ", "long" * 3000, "x" * 40_000, *("".join(rng.choices(pieces, k=rng.randint(1, 400))) for _ in range(80))]
    texts.append(texts[-1])  # a repeated row
    rows = [(i if i != 7 else None, t, 0) for i, t in enumerate(texts[:-1])] + [(len(texts) - 2, texts[-1], 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, tokens int").repartition(5)
    found = packing.pack(table, length=64)
    sequences = {r.sequence_id: np.frombuffer(r.tokens, "<u4") for r in packing.sequences(found).collect()}
    found = found.toPandas()

    want = [[*library.encode(t or "", add_special_tokens=False).ids, packing.END] for t in texts]
    sizes = [len(sequences[i]) for i in range(len(sequences))]
    full, rest = divmod(sum(map(len, want)), 64)
    assert sizes == [64] * full + [1 << b for b in range(5, -1, -1) if rest >> b & 1]
    for piece in found.itertuples():
        tokens = np.frombuffer(piece.tokens, "<u4")
        assert (sequences[piece.sequence_id][piece.offset:piece.offset + len(tokens)] == tokens).all()
    whole = {}
    for piece in found.sort_values("start").itertuples():
        if piece.doc_id != len(texts) - 2:
            got = whole.setdefault(-1 if np.isnan(piece.doc_id) else int(piece.doc_id), [])
            assert len(got) == piece.start
            got += np.frombuffer(piece.tokens, "<u4").tolist()
    assert whole == {i if i != 7 else -1: ids for i, ids in enumerate(want[:-2])}
    assert sum(found.doc_id == len(texts) - 2) >= 2


def test_nothing_to_pack(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
