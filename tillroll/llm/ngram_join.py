"""Near-duplicate documents by Jaccard similarity of word n-grams.

The documents and their n-grams form a sparse incidence matrix; its product
with its own transpose holds the overlap of every two documents.  Computing it
whole would be wasteful, so it is cut down in steps that lose no link:

1. Documents with equal n-gram sets collapse into the one of the smallest id.
2. Each document shows the smallest hashes of its set (all of a short one).
   Two linked documents have many of them in common.  A document that shares
   fewer than that with all others drops out, and the rest are compared only
   where they share one of their *rarest* shown n-grams, so a passage quoted
   by thousands of otherwise different texts brings none of them together.
3. Documents that meet this way form candidate groups.  Texts made of the same
   stock sentences can chain up to a crowd without one near duplicate in it.  A
   group too large for one block is therefore split: its documents are compared
   by more of their smallest hashes, which tells such texts apart at a small
   part of the cost of whole sets, and only those that still look alike stay
   together.
4. A group is cut into tiles of bounded size, and each pair of tiles gives one
   block of the matrix product over the complete sets of whole texts.  Overlaps
   below the bound that the two sizes imply are discarded.  A block returns a
   forest that connects what it has linked, never all pairs of a group.

Steps 2 and 3 are exact for sets up to ``SHOWN`` and ``SKETCH`` n-grams.  For
larger ones a pair at exactly the threshold is missed with a probability below
1e-10 each (Chernoff and Hoeffding bounds for that many draws at 0.75), and less
above it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import texts
from tillroll.llm.components import connected_components, forest
from tillroll.llm.groups import deal, runs
from tillroll.session import materialize

WORDS = 5
PERCENT = 75
SHOWN = 48
SHARED = 14
# Hashes by which the documents of a crowd are compared, and the documents of a
# tile of such hashes.
SKETCH = 128
SKETCH_DOCS = 1024
# Chance that two linked documents don't look alike by these hashes.
MISSED = 1e-10
TILE_DOCS = 512
TILE_GRAMS = 1 << 18
# Columns of the incidence matrix multiplied at once.
COLUMNS = 4096


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in texts.slices(batch.column("text")):
            sets = texts.shingles(data, offsets, WORDS)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(row, len(sets)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([s[:SHOWN].view(np.int64) for s in sets], pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "digest", "shown"])


def _candidate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, part) for documents that may have a link."""
    shown = docs.select("doc_id", F.explode("shown").alias("gram"))
    counts = shown.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    need = F.least(F.lit(SHARED), F.ceil(F.col("n_shingles") * (PERCENT / 100)).cast("int"))
    # At most SHOWN entries a document; those that no other document shows are left out.
    shared = shown.join(counts, "gram").groupBy("doc_id") \
        .agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("grams")) \
        .join(docs.select("doc_id", "n_shingles"), "doc_id") \
        .withColumn("spare", F.size("grams") - need + 1).where("spare > 0")
    rare = materialize(shared.select("doc_id", "n_shingles",
                                     F.explode(F.expr("slice(grams.gram, 1, spare)")).alias("gram")))
    first = rare.groupBy("gram").agg(F.min("doc_id").alias("first")).withColumnRenamed("gram", "g")
    meets = rare.join(first, rare.gram == first.g).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    parts = connected_components(meets)
    return rare.select("doc_id", "n_shingles").distinct() \
        .join(parts, F.col("doc_id") == F.col("node")).select("doc_id", "n_shingles", F.col("component").alias("part"))


def _in_pairs(tiled: DataFrame, *columns: str) -> DataFrame:
    """Rows (columns, tile, block) from rows of a ``part`` cut into ``tiles``:
    one copy for every block, which is a pair of tiles, that a row takes part in."""
    other = F.explode(F.expr("sequence(0L, tiles - 1)"))
    return tiled.select(*columns, "part", "tile", other.alias("other")).select(
        *columns, "tile", F.xxhash64("part", F.least("tile", "other"), F.greatest("tile", "other")).alias("block"))


def _cut(groups: DataFrame) -> DataFrame:
    """``groups`` with the number of ``tiles`` of each part and the ``tile`` of each document."""
    sizes = groups.groupBy("part").agg(F.greatest(
        F.ceil(F.count("*") / TILE_DOCS), F.ceil(F.sum("n_shingles") / TILE_GRAMS)).alias("tiles"))
    return groups.join(sizes, "part").withColumn("tile", F.expr("pmod(xxhash64(doc_id), tiles)"))


def _smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in texts.slices(batch.column("text")):
            sets = [s[:SKETCH].view(np.int64) for s in texts.shingles(data, offsets, WORDS)]
            part = batch.slice(row, len(sets))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("doc_id", "n_shingles", "part")), pa.array(sets, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "part", "grams"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in runs(batches, "block"):
        sets = [s.view(np.uint64) for chunk in block.column("grams").chunks for s in chunk.to_numpy(zero_copy_only=False)]
        whole = block.column("n_shingles").to_numpy() <= SKETCH
        last = np.where(whole, np.uint64(2 ** 64 - 1), [s[-1] for s in sets])
        below = np.stack([np.searchsorted(s, last, "right") for s in sets])  # hashes of a row up to a column's last
        shared = _overlaps(sets)
        left, right = np.nonzero(np.triu(shared > 0, 1))
        shared = shared[left, right].astype(np.float64)
        # Up to here both sets are known, so what they hold is a random part of their union.
        upto = np.where(last[left] <= last[right], left, right)
        union = below[left, upto] + below[right, upto] - shared
        slack = np.where(whole[left] & whole[right], 0, np.sqrt(-np.log(MISSED) / 2 * union))
        enough = 100 * (shared + slack) >= PERCENT * union
        yield _forest(block.column("doc_id").to_numpy(), left[enough], right[enough])


def _split_crowds(groups: DataFrame, documents: DataFrame) -> DataFrame:
    """``groups`` with those that need several tiles split into documents that look alike."""
    groups = materialize(_cut(groups))
    crowds = groups.where("tiles > 1").select("doc_id", "n_shingles", "part")
    if crowds.isEmpty():
        return groups
    sketches = materialize(documents.join(crowds, "doc_id").select("doc_id", "n_shingles", "part", "text")
                           .mapInArrow(_smallest, "doc_id long, n_shingles long, part long, grams array<long>"))
    sizes = sketches.groupBy("part").agg(F.ceil(F.count("*") / SKETCH_DOCS).alias("tiles"))
    tiled = sketches.join(sizes, "part").withColumn("tile", F.expr("pmod(xxhash64(doc_id), tiles)"))
    links = deal(_in_pairs(tiled, "doc_id", "n_shingles", "grams"), "block").mapInArrow(_alike, "a long, b long")
    parts = connected_components(links)
    split = crowds.drop("part").join(parts, F.col("doc_id") == F.col("node")).select("doc_id", "n_shingles", F.col("component").alias("part"))
    return groups.where("tiles = 1").unionByName(materialize(_cut(split)))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Overlap count of every two sets: the incidence matrix times its transpose."""
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    grams, rows = grams[order], rows[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = grams[1:] != grams[:-1]
    column = np.cumsum(fresh) - 1
    common = np.bincount(column) > 1  # an n-gram of one document overlaps with nothing
    keep = common[column]
    column, rows = (np.cumsum(common) - 1)[column[keep]], rows[keep]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common.sum()), COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[rows[low:high], column[low:high] - start] = 1
        total += part @ part.T
    return total


def _forest(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Fewest links (a, b) that connect the documents as all of ``left``-``right`` do."""
    order = np.argsort(ids, kind="stable")  # the forest hangs on the smallest ids
    rank = np.argsort(order, kind="stable")
    node, root = forest(len(ids), rank[left], rank[right])
    return pa.RecordBatch.from_arrays([pa.array(ids[order[node]]), pa.array(ids[order[root]])], ["a", "b"])


def _link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in runs(batches, "block"):
        ids = block.column("doc_id").to_numpy()
        sets = [s for chunk in block.column("text").chunks
                for _, data, offsets in texts.slices(chunk) for s in texts.shingles(data, offsets, WORDS)]
        overlap = _overlaps(sets)
        sizes = np.array([len(s) for s in sets])
        union = sizes[:, None] + sizes[None, :] - overlap
        left, right = np.nonzero(np.triu(100 * overlap.astype(np.float64) >= PERCENT * union, 1))
        yield _forest(ids, left, right)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group the documents whose 5-word shingle sets have a Jaccard similarity
    of at least 0.75, directly or through others.

    ``documents`` needs a unique, non-null ``doc_id`` (long) and ``text``;
    other columns are ignored.  Returns one row per document: ``doc_id``,
    ``n_shingles`` (size of its set) and ``component_id`` (smallest id of its
    group).  Words are runs of characters other than white space, A-Z in lower
    case; a text of fewer than five words has its whole sequence as the one
    shingle.  A null or blank text has none and stays alone.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    sketched = materialize(documents.mapInArrow(
        _sketches, "doc_id long, n_shingles long, digest binary, shown array<long>"))
    first = sketched.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    leaders = sketched.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    groups = materialize(_candidate_groups(leaders))
    # Most texts are in no group.  The others are looked up once for all further steps.
    grouped = materialize(documents.join(groups.select("doc_id"), "doc_id"))
    blocks = _in_pairs(_split_crowds(groups, grouped), "doc_id")
    work = blocks.join(grouped, "doc_id").select("block", "doc_id", "text")
    links = deal(work, "block").mapInArrow(_link_blocks, "a long, b long")
    parts = connected_components(links)
    classes = first.join(parts, F.col("first") == F.col("node"), "left") \
        .select("digest", F.coalesce("component", "first").alias("class"))
    return sketched.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest")) \
        .join(classes, "digest", "left") \
        .select("doc_id", "n_shingles", F.coalesce("class", "doc_id").alias("component_id"))
