"""Pack the tokens of all documents into sequences of a fixed length.

All tokens stand in one long row, which is cut at fixed places.  No task has to
see the row: each writes the tokens of its documents with their place in its own
part, the totals of the parts are summed up, and from the start of its part
every document knows its own place and where it is cut.

What remains after the last full sequence is cut at powers of two, so no
sequence needs padding.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.chunked_bpe import byte_letters
from tillroll.llm.parts import part_starts
from tillroll.session import fresh_dir

LENGTH = 4096
# Closes every document.
END = 2
# Characters of words whose tokens a task keeps.
KEPT = 5 << 20
# Bytes of tokens that a task passes on at once; a longer text is taken alone.
SENT_BYTES = 4 << 20


# Follows every piece of text in what the quick encoder reads; it closes the piece's last token.
_CLOSE = "\0"
# How the vocabulary splits Latin text, with line ends as pieces, and the words for which the library itself is asked.
_PIECE = re.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
_RARE = re.compile(r"<\||[\0\x0B\x0C\x1C-\x1F\x80-\xA0\xB2\xB3\xB9\xBC-\xBE\u0130\u0250-\U0010FFFF]")


class Vocabulary:
    """A lower-case BPE vocabulary with word ends, read from a tokenizers file.

    Words in Latin letters go through a quicker encoder that gives the same
    tokens, the others through the tokenizers library.
    """

    def __init__(self, path: str) -> None:
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, special = byte_letters(), {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token.removesuffix("</w>")) + _CLOSE.encode() * token.endswith("</w>"): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self.quick = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.line_end = ranks[b"\n\0"]

    def encode(self, words: list[str]) -> dict[str, bytes]:
        """Tokens of words without white space, as little-endian 32-bit numbers."""
        lines = "\n".join([*words, ""])
        if _RARE.search(lines):
            rare = {w for w in words if _RARE.search(w)}
            out = {w: np.array(self.library.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in rare}
            return out | self.encode([w for w in words if w not in rare])
        ids = np.array(self.quick.encode_ordinary(_CLOSE.join([*_PIECE.findall(lines.lower()), ""])), "<u4")
        ends = (np.flatnonzero(ids == self.line_end) * 4).tolist()
        tokens = ids.tobytes()
        return {w: tokens[start:end] for w, start, end in zip(words, [0, *(e + 4 for e in ends)], ends)}


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class Words:
    """Encodes texts and keeps the tokens of their words.

    The vocabulary drops white space and no token spans it, so the tokens of a
    text are those of its words.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.known, self.kept = vocabulary, {}, 0

    def encode(self, text: str) -> bytes:
        for space in "\t\n\r":
            text = text.replace(space, " ")
        words = text.split(" ")
        fresh = list(set(words).difference(self.known))
        if fresh:
            if self.kept > KEPT:
                self.known, self.kept, fresh = {}, 0, list(set(words))
            self.known.update(self.vocabulary.encode(fresh))
            self.kept += sum(map(len, fresh))
        return b"".join(map(self.known.__getitem__, words))


def _tokenize(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    words, end = Words(_vocabulary(path)), END.to_bytes(4, "little")
    part, place = TaskContext.get().partitionId(), 0
    for batch in batches:
        ids, tokens, places, waiting = batch.column("doc_id"), [], [], 0
        for row, text in enumerate(batch.column("text"), 1):
            tokens.append(words.encode(text.as_py() or "") + end)
            places.append(place)
            place += len(tokens[-1]) // 4
            waiting += len(tokens[-1])
            if waiting > SENT_BYTES or row == batch.num_rows:
                yield pa.RecordBatch.from_arrays([
                    ids.slice(row - len(tokens), len(tokens)), pa.array(tokens, pa.binary()),
                    pa.array([part] * len(tokens), pa.int32()), pa.array(places, pa.int64())],
                    ["doc_id", "tokens", "part", "place"])
                tokens, places, waiting = [], [], 0


def pack(documents: DataFrame, tokenizer: str | None = None, length: int = LENGTH) -> DataFrame:
    """Cut the tokens of all documents into sequences of at most ``length``.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored.  Every row counts, whether its id is null or repeated.  A null text
    is an empty one; each text ends with the token ``END``.  ``tokenizer`` is a
    file of the tokenizers library for a vocabulary that drops white space, by
    default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.

    Returns one row per piece of a document: ``doc_id``, ``start`` (tokens of the
    document before it), ``tokens`` (little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset``, its place in that sequence.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    spark, folder = documents.sparkSession, fresh_dir(documents.sparkSession, "tokens")
    documents.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(partial(_tokenize, path=path), "doc_id long, tokens binary, part int, place long") \
        .withColumn("doc_tokens", (F.octet_length("tokens") / 4).cast("long")) \
        .write.option("compression", "zstd").parquet(folder)
    written = spark.read.parquet(folder)
    sizes = written.groupBy("part").agg(F.max(F.col("place") + F.col("doc_tokens")).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0

    full = total - total % length
    rest, at = [], full  # sequences after the last full one
    for size in (1 << bit for bit in range(length.bit_length(), -1, -1)):
        if total - at >= size:
            rest.append((full // length + len(rest), at, at + size))
            at += size
    first, last = F.col("first"), F.col("first") + F.col("doc_tokens")
    window = lambda number, start, end: F.struct(
        number.alias("sequence_id"), F.greatest(start, first).alias("begin"), F.least(end, last).alias("end"), start.alias("opens"))
    whole = F.when(first < full, F.transform(
        F.sequence(F.floor(first / length), F.floor((F.least(last, F.lit(full)) - 1) / length)),
        lambda n: window(n, n * length, (n + 1) * length)))
    parts = [whole, *(F.when((first < end) & (last > start), F.array(window(*map(F.lit, (number, start, end)))))
                      for number, start, end in rest)]
    pieces = F.flatten(F.array_compact(F.array(*parts)))
    cut = F.transform(pieces, lambda w: F.struct(
        (w["begin"] - first).alias("start"),
        F.substring("tokens", ((w["begin"] - first) * 4 + 1).cast("int"), ((w["end"] - w["begin"]) * 4).cast("int")).alias("tokens"),
        w["sequence_id"].alias("sequence_id"), (w["begin"] - w["opens"]).alias("offset")))
    # One row per task that wrote tokens.
    return written.join(F.broadcast(part_starts(sizes)), "part").withColumn("first", F.col("start") + F.col("place")) \
        .select("doc_id", "doc_tokens", F.explode(cut).alias("piece")) \
        .select("doc_id", "piece.start", "piece.tokens", "doc_tokens", "piece.sequence_id", "piece.offset")


def sequences(pieces: DataFrame) -> DataFrame:
    """The sequences that ``pack`` has cut: ``sequence_id`` and ``tokens``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    return pieces.groupBy("sequence_id").agg(
        F.aggregate(ordered, F.lit(b""), lambda joined, piece: F.concat(joined, piece["tokens"])).alias("tokens"))
