"""Severity of toxic language by ordinal regression.

Documents carry a yes/no label; its severity grades are derived: 0 for clean
documents, and for toxic ones 1, 2 or 3 by how many different signal features
they show.  Features are grams of five and eight bytes, so they also catch
inflected and compounded words.  The few that set toxic documents apart from
clean ones are chosen first; only those enter the model.

A cumulative-link (proportional odds) model predicts the grades: one weight
vector is shared by the thresholds between successive grades, and a document's
result is its expected severity.

A document is as severe as its worst passage.  Signals also turn up singly in
clean language; summed over a whole text they would condemn any that is long
enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import texts
from tillroll.session import materialize

GRAMS = (5, 8)
BITS = 20
# Passages are twice as many bytes long and start as many bytes apart.
STEP = 1000
# Grams that a task counts before it passes them on.
HELD = 1 << 20
GRADES = 4
# Expected number of labelled documents of each label to learn from.
SAMPLE = 4000
SAMPLE_TASKS = 6
# A feature's log odds and evidence (nats) for toxic documents, at least.
ODDS, EVIDENCE = 3, 9
# Features that enter the model, at most.
FEATURES = 4096
# Expected severity from which a document counts as toxic.
TOXIC = 0.5


def grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The grams that start at every byte, in arrays with the place of their
    first; 0 where a gram would run into the next text.

    A gram is its bytes as one number, so different grams are never the same.
    Letters count in lower case, other ASCII characters as spaces.
    """
    for start, part, edges in texts.pieces(data, offsets, max(GRAMS)):
        letters = texts.lower_latin(part)
        letters = np.where((letters >= 128) | ((letters >= 97) & (letters <= 122)), letters, np.uint8(32))
        for length in GRAMS:
            codes = np.zeros(len(part), np.uint64)
            n = len(part) - length + 1
            if n > 0:
                code = codes[:n]
                for i in range(length):
                    code <<= np.uint64(8)
                    code |= letters[i:n + i]
                for i in range(1, length):
                    across = edges[1:] - i
                    codes[across[across >= 0]] = 0
            yield start, codes[:texts.SLICE_BYTES]


def _bins(codes: np.ndarray) -> np.ndarray:
    return ((codes ^ (codes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)


class Signals:
    """The grams that are features, in ascending order."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = np.sort(codes)
        # Most grams are no feature: their bin tells without a search.
        self.bins = np.zeros(1 << BITS, bool)
        self.bins[_bins(self.codes)] = True

    def found(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct (passage, place in ``codes``) of the features in every
        passage, and the first passage of each text, with one more entry than
        there are texts."""
        first = np.concatenate([[0], np.cumsum(np.diff(offsets) // STEP + 2)])
        size, pairs = max(1, len(self.codes)), [np.zeros(0, np.int64)]
        for start, codes in grams(data, offsets):
            at = np.flatnonzero(self.bins[_bins(codes)])
            place = np.searchsorted(self.codes, codes[at])
            same = self.codes[np.minimum(place, len(self.codes) - 1)] == codes[at]
            at, place = at[same] + start, place[same]
            row = np.searchsorted(offsets, at, "right") - 1
            passage = first[row] + (at - offsets[row]) // STEP
            pairs += [passage * size + place, (passage + 1) * size + place]
        distinct = np.unique(np.concatenate(pairs))
        return distinct // size, distinct % size, first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of clean and toxic texts with each gram, in parts to be added up."""
    held: tuple[list, list] = ([], [])
    waiting = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for label, side in enumerate(held):
            codes, count = np.unique(np.concatenate([*side, np.zeros(0, np.uint64)]), return_counts=True)
            side.clear()
            other = np.zeros(len(codes), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes.view(np.int64)), *map(pa.array, (other, count) if label else (count, other))],
                ["gram", "clean", "toxic"])

    for batch in batches:
        toxic = batch.column("toxic").to_pylist()
        for row, data, offsets in texts.slices(batch.column("text")):
            found: list[list] = [[] for _ in offsets[1:]]
            for first, codes in grams(data, offsets):
                cuts = np.clip(offsets - first, 0, len(codes))
                for i in np.flatnonzero(np.diff(cuts)):
                    found[i].append(np.unique(codes[cuts[i]:cuts[i + 1]]))
            for i, parts in enumerate(found):
                distinct = np.concatenate([*parts, np.zeros(0, np.uint64)])
                if len(parts) > len(GRAMS):  # a long text, whose pieces may share grams
                    distinct = np.unique(distinct)
                held[toxic[row + i]].append(distinct)
                waiting += len(distinct)
            if waiting > HELD:
                yield from counted()
                waiting = 0
    yield from counted()


def _design(batches: Iterator[pa.RecordBatch], signals: Signals) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in texts.slices(batch.column("text")):
            passages, found, first = signals.found(data, offsets)
            starts = np.searchsorted(passages, np.arange(first[-1] + 1))
            counts = np.diff(starts)
            fullest = [a + counts[a:b].argmax() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column("toxic").slice(row, len(offsets) - 1),
                pa.array([found[starts[p]:starts[p + 1]] for p in fullest], pa.list_(pa.int64()))], ["toxic", "found"])


class Model:
    """Shared weights and the thresholds between successive grades."""

    def __init__(self, signals: Signals, weights: np.ndarray, cuts: np.ndarray) -> None:
        self.signals, self.weights, self.cuts = signals, weights, cuts

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sum of the weights in the worst passage of every text."""
        passages, found, first = self.signals.found(data, offsets)
        return np.maximum.reduceat(np.bincount(passages, self.weights[found], first[-1]), first[:-1])

    def severity(self, score: np.ndarray) -> np.ndarray:
        """Expected grade: the sum over thresholds of the chance to exceed them."""
        return (1 / (1 + np.exp(np.clip(self.cuts[None, :] - score[:, None], -50, 50)))).sum(1)


def fit_ordinal(row: np.ndarray, column: np.ndarray, columns: int, grade: np.ndarray,
                ridge: float = 1e-3, steps: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds that maximise the likelihood of
    P(grade > k) = sigmoid(x w - cut k), by Adam on all rows.

    ``row`` and ``column`` list where the 0/1 matrix x of documents and features
    is 1; ``grade`` has an entry for each of its rows.

    Weights stay at or above 0: a signal never speaks for a clean document, so
    a long text cannot outweigh what it contains.
    """
    top = GRADES - 1
    w, first, gaps = np.zeros(columns), np.array([2.0]), np.zeros(top - 1)
    moments = [np.zeros((2, len(p))) for p in (w, first, gaps)]
    n, rows = len(grade), np.arange(len(grade))
    for step in range(1, steps + 1):
        score = np.bincount(row, w[column], n)
        cuts = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])
        above = 1 / (1 + np.exp(np.clip(cuts[None, :] - score[:, None], -50, 50)))  # chance to exceed each cut
        bounds = np.concatenate([np.ones((n, 1)), above, np.zeros((n, 1))], 1)
        chance = np.maximum(bounds[rows, grade] - bounds[rows, grade + 1], 1e-9)
        slope = bounds * (1 - bounds)
        by_score = (slope[rows, grade + 1] - slope[rows, grade]) / chance / n
        by_cut = np.zeros((n, top + 2))
        by_cut[rows, grade] += slope[rows, grade] / chance / n
        by_cut[rows, grade + 1] -= slope[rows, grade + 1] / chance / n
        by_cut = by_cut[:, 1:-1].sum(0)
        later = np.cumsum(by_cut[::-1])[::-1]
        for p, g, m in zip((w, first, gaps), (np.bincount(column, by_score[row], columns) + ridge * w, later[:1], later[1:] * np.exp(gaps)), moments):
            m[0] = 0.9 * m[0] + 0.1 * g
            m[1] = 0.99 * m[1] + 0.01 * g * g
            p -= 0.05 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8)
        np.maximum(w, 0, out=w)
    return w, first + np.concatenate([[0], np.cumsum(np.exp(gaps))])


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from ``documents`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    About ``sample`` documents of each label are drawn by a hash of their id
    (all, if there are fewer).  Null texts and labels are left out.  Without a
    toxic example the model finds nothing toxic.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, sample / counts.get(1, sample))) \
        .otherwise(min(1.0, sample / counts.get(0, sample)))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # About 2 x sample rows of two integers: broadcast, so that no text is shuffled.
    rows = materialize(documents.where("text is not null").select("doc_id", "text")
                       .join(F.broadcast(drawn), "doc_id").select("text", "toxic").repartition(SAMPLE_TASKS))
    counted = rows.mapInArrow(_count, "gram long, clean long, toxic long") \
        .groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    n = {k: max(1, min(sample, counts.get(k, 0))) for k in (0, 1)}
    both, share = F.col("toxic") + F.col("clean"), n[1] / (n[0] + n[1])
    # Log-likelihood ratio of the split against chance: rare grams of a few long texts don't pass.
    evidence = F.col("toxic") * F.log(F.col("toxic") / (both * share)) \
        + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))).otherwise(0)
    odds = F.log((F.col("toxic") + 0.1) / n[1]) - F.log((F.col("clean") + 0.1) / n[0])
    chosen = counted.where((F.col("gram") != 0) & (F.col("toxic") > 0) & (odds > ODDS) & (evidence > EVIDENCE)) \
        .orderBy(F.desc("toxic"), "gram").limit(FEATURES).select("gram").collect()
    signals = Signals(np.array([r["gram"] for r in chosen], np.int64).view(np.uint64))
    if not chosen:
        return Model(signals, np.zeros(1), np.full(GRADES - 1, 50.0))
    sampled = rows.mapInArrow(partial(_design, signals=signals), "toxic int, found array<long>").collect()
    sampled.sort()
    toxic, shown = np.array([r["toxic"] for r in sampled]), np.array([len(r["found"]) for r in sampled])
    steps = np.quantile(shown[toxic == 1], np.arange(1, GRADES - 1) / (GRADES - 1))
    weights, cuts = fit_ordinal(
        np.repeat(np.arange(len(sampled)), shown), np.concatenate([r["found"] for r in sampled]).astype(np.int64),
        len(chosen), np.where(toxic == 1, 1 + np.searchsorted(steps, shown, "left"), 0))
    return Model(signals, weights, cuts)


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in texts.slices(batch.column("text")):
            score = model.score(data, offsets)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(row, len(score)), pa.array(model.severity(score))], ["doc_id", "severity"])


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """Expected severity of every whole text, from 0 to 3.

    Returns ``doc_id``, ``severity``, ``grade`` (rounded) and ``toxic``
    (``severity`` of at least 0.5).  A null or empty text has no signal.
    """
    return documents.select("doc_id", "text").mapInArrow(partial(_score, model=model), "doc_id long, severity double") \
        .select("doc_id", "severity", F.round("severity").cast("int").alias("grade"), (F.col("severity") >= TOXIC).alias("toxic"))


def keep_clean(documents: DataFrame, model: Model) -> DataFrame:
    """The rows of ``documents`` whose ``text`` is not toxic, with all columns."""
    @F.arrow_udf("boolean")
    def clean(text: pa.Array) -> pa.Array:
        score = [model.score(data, offsets) for _, data, offsets in texts.slices(text)]
        return pa.array(model.severity(np.concatenate([*score, np.zeros(0)])) < TOXIC)

    return documents.where(clean("text"))
