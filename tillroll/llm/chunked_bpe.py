"""Byte-pair encoding that encodes repeated passages once.

A rolling hash over the bytes of a text cuts it into chunks where the content
says so, so a passage copied into many documents gives the same chunks in each.
A chunk's tokens are kept and reused for the next document that has it.

Cutting a text can change the tokens around the cut.  Encoding never looks
across the start of a white-space run that follows other text, so of every
chunk only the part between its first and its last such place is reused.  What
lies around each join is encoded again as one piece, reaching as far as needed
to end at such places on both sides.  The result is exactly that of encoding
the whole text.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tillroll.llm import texts

# Chunks end where the low bits of the hash of the 16 bytes before are zero.
CHUNK_MASK = np.uint32((1 << 10) - 1)
# Bytes of chunks and tokens that a task keeps.
KEPT_BYTES = 16 << 20

# How the vocabulary's byte-level pre-tokenizer splits text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The first and the last place in a text that no token spans, whatever surrounds it.
_FIRST_SAFE = re.compile(r"(?<=\S)(?=[ \t\r\n])")
_LAST_SAFE = re.compile(r".*\S(?=[ \t\r\n])", re.DOTALL)


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable
    Latin-1 stands for itself, the rest follows from code point 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encoder and decoder of a byte-level BPE vocabulary file (JSON)."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = set(special)
        tokens = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            tokens[i] = token
        self.token_bytes = _Strings(tokens)
        self.digits = _Strings([b"%d," % i for i in range(len(tokens))])
        self.kept: dict[str, np.ndarray] = {}
        self.kept_bytes = 0

    def encode_piece(self, piece: str) -> np.ndarray:
        ids = self.kept.get(piece)
        if ids is None:
            ids = self.encoding.encode_to_numpy(piece, allowed_special=self.special, disallowed_special=())
            if self.kept_bytes > KEPT_BYTES:
                self.forget()
            self.kept[piece] = ids
            self.kept_bytes += len(piece) + ids.nbytes
        return ids

    def forget(self) -> None:
        self.kept.clear()
        self.kept_bytes = 0

    def encode_chunks(self, chunks: list[str]) -> np.ndarray:
        """Tokens of the text that ``chunks`` make up."""
        ids: list[np.ndarray] = []
        join: list[str] = []  # text since the last place that no token spans
        for chunk in chunks:
            safe = _FIRST_SAFE.search(chunk)
            if safe is None:
                join.append(chunk)
                continue
            first, last = safe.start(), _LAST_SAFE.match(chunk).end()
            ids += [self.encode_piece("".join([*join, chunk[:first]])), self.encode_piece(chunk[first:last])]
            join = [chunk[last:]]
        return np.concatenate([*ids, self.encode_piece("".join(join))]).astype(np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return self.token_bytes.join(ids)


class _Strings:
    """Byte strings in one buffer, joined by index without a Python loop."""

    def __init__(self, strings: list[bytes]) -> None:
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.lengths = np.array([len(s) for s in strings])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def join(self, index: np.ndarray) -> bytes:
        lengths = self.lengths[index]
        shift = self.starts[index] - (np.cumsum(lengths) - lengths)
        return self.data[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()


@lru_cache(maxsize=1)
def codec(path: str) -> Codec:
    return Codec(path)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 bytes where a chunk ends, always between characters."""
    if len(data) < 17:
        return np.zeros(0, np.int64)
    h = data.astype(np.uint32)
    factor, width = 0x01000193, 1
    while width < 16:  # hash of 2, 4, 8 and 16 bytes from two halves
        h = h[:-width] * np.uint32(factor) + h[width:]
        factor, width = factor * factor & 0xFFFFFFFF, width * 2
    ends = np.flatnonzero(((h ^ (h >> np.uint32(15))) & CHUNK_MASK) == 0) + 16
    ends = ends[ends < len(data)]
    return ends[(data[ends] & 0xC0) != 0x80]


def _encoded(batches: Iterator[pa.RecordBatch], tool: Codec) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Document ids and their tokens, some texts at a time."""
    for batch in batches:
        for row, data, offsets in texts.slices(batch.column("text")):
            ends, ids = chunk_ends(data), []
            raw = data.tobytes()
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                low, high = np.searchsorted(ends, [start, end], "right")
                cuts = [start, *(c for c in ends[low:high].tolist() if c < end), end]
                ids.append(tool.encode_chunks([raw[a:b].decode() for a, b in zip(cuts[:-1], cuts[1:])]))
            yield batch.column("doc_id").slice(row, len(ids)), ids
    tool.forget()  # the worker goes on to other tasks


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for doc_ids, ids in _encoded(batches, codec(path)):
        yield pa.RecordBatch.from_arrays([doc_ids, pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])


def encode(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``ids``.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library that every
    executor can read, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    Special tokens are recognised in the text and none are added.  A null text
    is an empty one, which has no tokens.  Other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return documents.select("doc_id", "text").mapInArrow(partial(_encode, path=path), "doc_id long, ids array<int>")


def _digest(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tool = codec(path)
    for doc_ids, encoded in _encoded(batches, tool):
        of_ids = [sha256(tool.digits.join(ids)[:-1]).hexdigest() for ids in encoded]
        of_text = [sha256(tool.decode(ids).decode("utf-8", "replace").encode()).hexdigest() for ids in encoded]
        yield pa.RecordBatch.from_arrays(
            [doc_ids, pa.array([len(ids) for ids in encoded], pa.int64()), pa.array(of_ids), pa.array(of_text)],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encoding_digests(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every text and return, per document, the number of
    tokens, the SHA-256 of the decimal ids joined by commas and that of the
    decoded text.  Inputs as for ``encode``; the ids never leave their task."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return documents.select("doc_id", "text").mapInArrow(
        partial(_digest, path=path), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
