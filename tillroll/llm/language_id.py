"""Language of whole texts by a string kernel.

The kernel of two texts is their blended spectrum: for n-grams of two, three
and four bytes, how many distinct ones both have, over the geometric mean of how
many each has.  Landmark texts drawn from the labelled ones stand in for all of
them (Nystroem's method): a text is described by its kernel values with the
landmarks, and one-versus-rest ridge regression learns each language from that.

N-grams are counted in hashed bins.  A text's kernel values are then a product
of its bin vector with the landmarks' matrix, and since regression is linear in
them, that matrix is multiplied with the coefficients once: scoring a batch of
texts is one matrix product per n-gram length.

The scores of the languages only compare them with each other.  Whether a text is
in any of them shows in how many of its n-grams occur in labelled texts at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import texts
from tillroll.session import materialize

LENGTHS = (2, 3, 4)
BINS = 1 << 13
LANDMARKS = 256
RIDGE = 0.01
# Expected number of labelled texts a language is learned from.
SAMPLE = 500
UNKNOWN = "und"
# Bins of the n-grams that tell whether a text is in any learned language.
KNOWN_BITS = 20
# A text is in none if its part of known n-grams is below this share of what
# all but the strangest hundredth of unseen labelled texts have.
FAMILIAR = 0.5
SAMPLE_TASKS = 6
# Texts whose presence vectors are held at once.
ROWS = 256


def _letters(data: np.ndarray) -> np.ndarray:
    letters = texts.lower_latin(data)
    return np.where((letters >= 128) | ((letters >= 97) & (letters <= 122)), letters, np.uint8(32)).astype(np.uint32)


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which n-gram bins occur in every row: booleans, rows x lengths x BINS.

    Letters count in lower case; every run of other ASCII characters is as many
    spaces.
    """
    rows = len(offsets) - 1
    out = np.zeros((rows, len(LENGTHS), BINS), bool)
    flat = out.reshape(-1)
    for _, part, edges in texts.pieces(data, offsets, max(LENGTHS)):
        letters = _letters(part)
        row = np.repeat(np.arange(rows) * len(LENGTHS) * BINS, np.diff(edges))
        for k, n in enumerate(LENGTHS):
            if len(letters) < n:
                break
            code = letters[:len(letters) - n + 1].copy()
            for i in range(1, n):
                code = (code << np.uint32(8)) | letters[i:len(letters) - n + 1 + i]
            bins = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BINS.bit_length() + 1)
            same = row[:len(code)] == row[n - 1:]  # not across two texts
            flat[(row[:len(code)] + k * BINS + bins)[same]] = True
    return out


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # lengths x BINS x languages
    bias: np.ndarray

    def scores(self, seen: np.ndarray) -> np.ndarray:
        """One score a language for every row of ``presence``; about 1 if it is
        the text's own, about 0 if not."""
        out = np.repeat(self.bias[None, :], len(seen), 0)
        for k in range(len(LENGTHS)):
            part = seen[:, k].astype(np.float32)
            out += part @ self.weights[k] / np.sqrt(np.maximum(part.sum(1, keepdims=True), 1))
        return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in texts.slices(batch.column("text")):
            for start in range(0, len(offsets) - 1, ROWS):
                ends = offsets[start:start + ROWS + 1]
                seen = presence(data[ends[0]:ends[-1]], ends - ends[0])
                yield pa.RecordBatch.from_arrays([
                    batch.column("lang").slice(row + start, len(seen)),
                    pa.array([np.packbits(s).tobytes() for s in seen], pa.binary())], ["lang", "seen"])


def _draw(labelled: DataFrame, sample: int) -> tuple[DataFrame, dict[str, int]]:
    """About ``sample`` labelled texts of each language, and how many there are."""
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return labelled, counts
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))])
    return labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000), counts


def train(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from rows (doc_id, text, lang).

    About ``sample`` texts of each language are drawn by a hash of ``doc_id``
    (all, if there are fewer), so memory does not grow with the table.  Rows
    with a null text or language are left out.
    """
    drawn, counts = _draw(labelled, sample)
    if not counts:
        return Model([], np.zeros((len(LENGTHS), BINS, 0), np.float32), np.zeros(0, np.float32))
    rows = sorted((r["lang"], bytes(r["seen"])) for r in drawn.mapInArrow(_features, "lang string, seen binary").collect())
    languages = sorted(counts)
    seen = np.unpackbits(np.array([np.frombuffer(s, np.uint8) for _, s in rows]), axis=1) \
        .reshape(len(rows), len(LENGTHS), BINS)
    truth = np.array([[lang == each for each in languages] for lang, _ in rows], np.float64)

    marks = np.random.default_rng(0).permutation(len(rows))[:LANDMARKS]
    scale = 1 / np.sqrt(np.maximum(seen.sum(2, dtype=np.float64), 1))
    kernel = np.zeros((len(rows), len(marks)))
    for k in range(len(LENGTHS)):
        part = seen[:, k].astype(np.float32)
        kernel += (part @ part[marks].T) * scale[:, k, None] * scale[marks, k]
    # Coordinates in which the landmarks' kernel matrix is the identity.
    values, vectors = np.linalg.eigh(kernel[marks])
    good = values > 1e-6 * values[-1]
    whiten = vectors[:, good] / np.sqrt(values[good])
    x = kernel @ whiten
    mean, base = x.mean(0), truth.mean(0)
    x -= mean
    coefficients = np.linalg.solve(x.T @ x + RIDGE * len(rows) * np.eye(x.shape[1]) / 100, x.T @ (truth - base))
    on_kernel = whiten @ coefficients
    weights = np.stack([(seen[marks, k] * scale[marks, k, None]).T @ on_kernel for k in range(len(LENGTHS))])
    return Model(languages, weights.astype(np.float32), (base - mean @ coefficients).astype(np.float32))


def _named(column: pa.Array, model: Model) -> Iterator[tuple[int, list[str], np.ndarray]]:
    """First row, languages and scores of some texts at a time."""
    for row, data, offsets in texts.slices(column):
        for start in range(0, len(offsets) - 1, ROWS):
            ends = offsets[start:start + ROWS + 1]
            part = data[ends[0]:ends[-1]]
            ends = ends - ends[0]
            rows = len(ends) - 1
            plain = np.concatenate([[0], np.cumsum(((part | 32) >= 97) & ((part | 32) <= 122))])
            known = plain[ends[1:]] > plain[ends[:-1]]
            for i in np.flatnonzero(~known):  # no letter from A to Z: look for others
                known[i] = any(c.isalpha() for c in part[ends[i]:ends[i + 1]].tobytes().decode())
            if model.languages:
                scores = model.scores(presence(part, ends))
                best, top = scores.argmax(1), np.clip(scores.max(1), 0, 1)
                lang = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            else:
                lang, top = [UNKNOWN] * rows, np.zeros(rows)
            yield row + start, lang, np.where(known, top, 0)


def _predict(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, lang, score in _named(batch.column("text"), model):
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(row, len(lang)), pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                ["doc_id", "lang_pred", "score"])


def predict(documents: DataFrame, model: Model) -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang_pred``, ``score`` (0 to 1).

    Only ``text`` decides.  A text that is null or has no letter is ``und`` with
    score 0, as is every text if nothing was learned.
    """
    return documents.select("doc_id", "text") \
        .mapInArrow(partial(_predict, model=model), "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept from training to measure accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def identify_languages(documents: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out, then predict
    all: ``doc_id``, ``held_out``, ``lang_pred``, ``score``."""
    model = train(documents.where(~held_out(F.col("doc_id"))))
    return predict(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and bin of every four-byte n-gram that is not all spaces, piece by piece."""
    for _, part, edges in texts.pieces(data, offsets, 4):
        letters = _letters(part)
        if len(letters) < 4:
            continue
        code = (letters[:-3] << np.uint32(24)) | (letters[1:-2] << np.uint32(16)) | (letters[2:-1] << np.uint32(8)) | letters[3:]
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(edges))
        use = (row[:-3] == row[3:]) & (code != 0x20202020)
        yield row[:-3][use], (code[use] * np.uint32(0x9E3779B1)) >> np.uint32(32 - KNOWN_BITS)


def _familiar(data: np.ndarray, offsets: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Part of every text's n-grams that are ``known``; 1 if it has none."""
    total, found = np.zeros((2, len(offsets) - 1))
    for rows, bins in _grams(data, offsets):
        total += np.bincount(rows, minlength=len(total))
        found += np.bincount(rows, known[bins], len(total))
    return np.where(total, found / np.maximum(total, 1), 1.0)


@dataclass
class Known:
    """N-grams of the learned languages, and the part of them that a text needs."""

    grams: np.ndarray
    limit: float


def _halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = np.zeros((2, 1 << KNOWN_BITS), bool)
    for batch in batches:
        half = batch.column("half").to_numpy()
        for row, data, offsets in texts.slices(batch.column("text")):
            for rows, bins in _grams(data, offsets):
                known[half[row + rows], bins] = True
    yield pa.RecordBatch.from_arrays([pa.array([np.packbits(known).tobytes()], pa.binary())], ["known"])


def _unseen(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        half = batch.column("half").to_numpy()
        for row, data, offsets in texts.slices(batch.column("text")):
            parts = np.stack([_familiar(data, offsets, other) for other in known[::-1]])
            count = len(offsets) - 1
            yield pa.RecordBatch.from_arrays([pa.array(parts[half[row:row + count], np.arange(count)])], ["part"])


def learn_known(labelled: DataFrame, sample: int = SAMPLE) -> Known:
    """Learn from rows (doc_id, text, lang), drawn as for ``train``.

    The limit comes from texts of either half measured by the n-grams of the
    other half alone.
    """
    drawn, counts = _draw(labelled, sample)
    known = np.zeros((2, 1 << KNOWN_BITS), bool)
    if not counts:
        return Known(known[0], 0.0)
    drawn = materialize(drawn.select("text", F.pmod(F.hash("doc_id"), F.lit(2)).alias("half")).repartition(SAMPLE_TASKS))
    for r in drawn.mapInArrow(_halves, "known binary").collect():
        known |= np.unpackbits(np.frombuffer(r["known"], np.uint8)).reshape(known.shape).astype(bool)
    parts = [r["part"] for r in drawn.mapInArrow(partial(_unseen, known=known), "part double").collect()]
    return Known(known.any(0), FAMILIAR * float(np.quantile(parts, 0.01)) if parts else 0.0)


def keep_identified(documents: DataFrame, model: Model, known: Known) -> DataFrame:
    """The rows of ``documents`` in a language that the model knows, with all
    columns.  Texts that are ``und`` or have too few ``known`` n-grams go."""
    @F.arrow_udf("boolean")
    def identified(text: pa.Array) -> pa.Array:
        familiar = [_familiar(data, offsets, known.grams) >= known.limit for _, data, offsets in texts.slices(text)]
        named = [lang != UNKNOWN for _, languages, _ in _named(text, model) for lang in languages]
        return pa.array(np.array(named, bool) & np.concatenate([*familiar, np.zeros(0, bool)]))

    return documents.where(identified("text"))
