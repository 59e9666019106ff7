"""Exact Jaccard join of documents on word shingles, found through parity sketches.

Each document is the set of its distinct shingles.  Its shingles are dealt by
hash over the blocks of a sketch, and every block holds the XOR of its
shingles' hashes.  A shingle that only one of two documents has changes one
block, so documents with few differences agree in some blocks (pigeonhole).
Documents are joined on equal blocks, within bands of similar size, and every
candidate is verified on the shingle sets themselves.

A second, sketch of 1,024 parity bits rules most wrong candidates out:
the Hamming distance of two such sketches never exceeds the number of
shingles in which the documents differ.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.bucket_links import link_components
from lakemart.llm.joins import keep_matching
from lakemart.llm.shingles import U64, mix, shingle_hashes, signed, word_hashes, words
from lakemart.session import cut_lineage, read_input

#: Chance to miss a pair that is exactly at the threshold.
MISS = 1e-8
#: Shingles per block in the largest union of a size band.
PER_BLOCK = 5.5
_BITS = 1024


def _miss_of_one_sketch(blocks: int, differing: int, common: int) -> float:
    """Chance that every block with a common shingle also has a differing one."""
    occupied = np.zeros(blocks + 1)
    occupied[0] = 1.0
    share = np.arange(blocks + 1) / blocks
    for _ in range(differing):
        occupied = occupied * share + np.concatenate([[0.0], (occupied * (1 - share))[:-1]])
    return float((occupied * share**common).sum())


@lru_cache(maxsize=256)
def sketch_shape(band: int, percent: int) -> tuple[int, int, int]:
    """(blocks of a sketch, blocks to use of each, number of sketches) for sizes 2**band to 2**(band+1) - 1.

    The numbers are the smallest that keep the chance to miss a pair under ``MISS``.
    """
    top = int(2 * (2 ** (band + 1) - 1) * 100 / (100 + percent))
    blocks = max(1, math.ceil(top / PER_BLOCK))
    if blocks > 64:
        # many blocks: their contents are nearly independent
        chance = 1.0
        for union in (top, 2**band * percent // 100):
            differing = union * (100 - percent) / 100 / blocks
            chance = min(chance, math.exp(-differing) * (1 - math.exp(differing - union / blocks)))
        return blocks, min(blocks, math.ceil(math.log(MISS) / math.log(1 - chance))), 1
    blocks = max(blocks, 2)
    miss = 0.0
    for union in range(max(1, 2**band * percent // 100), top + 1):
        differing = union * (100 - percent) // 100
        miss = max(miss, _miss_of_one_sketch(blocks, differing, union - differing))
    return blocks, blocks, 1 if miss <= MISS else math.ceil(math.log(MISS) / math.log(miss))


def sketch_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The join keys of one document: a 64-bit hash of (band, sketch, block, XOR of the block's shingles)."""
    size = len(shingles)
    own = size.bit_length() - 1
    found = []
    # a partner may be larger by 100 / percent, and so belong to the next band
    for band in {own, (size * 100 // percent).bit_length() - 1}:
        blocks, used, sketches = sketch_shape(band, percent)
        for sketch in range(sketches):
            dealt = mix(shingles + U64(sketch * 2 + 1))
            block = dealt % U64(blocks)
            if used < blocks:
                kept = block < used
                dealt, block = dealt[kept], block[kept]
            if not len(dealt):
                continue
            order = np.argsort(block, kind="stable")
            block, dealt = block[order], mix(dealt[order])
            starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
            label = block[starts] + U64(sketch << 32) + U64(band << 48)
            found.append(mix(np.bitwise_xor.reduceat(dealt, starts) + mix(label)))
    return np.concatenate(found) if found else np.zeros(0, U64)


def _shingle_set(text: str | None, size: int) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(words(text)), size))


def _set_id(shingles: np.ndarray) -> int | None:
    """One id for all documents with the same shingles; none for the empty set."""
    if not len(shingles):
        return None
    total = np.array([mix(shingles).sum(dtype=U64) + U64(len(shingles))])
    return int(signed(mix(total))[0])


def _describe(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, counts, keys, parities = [], [], [], []
        for text in batch.column("text").to_pylist():
            shingles = _shingle_set(text, size)
            bits = np.packbits(np.bincount((shingles & U64(_BITS - 1)).astype(np.int64), minlength=_BITS) & 1)
            nodes.append(_set_id(shingles))
            counts.append(len(shingles))
            keys.append(signed(sketch_keys(shingles, percent)) if len(shingles) else [])
            parities.append(bits.view(np.int64))
        longs = pa.list_(pa.int64())
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, longs), pa.array(parities, longs)],
            names=["doc_id", "n_shingles", "node", "keys", "parity"],
        )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [_shingle_set(text, size) for text in batch.column("text").to_pylist()]
        yield pa.record_batch(
            [pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([signed(s) for s in sets], pa.list_(pa.int64()))],
            names=["node", "shingles"],
        )


def _may_link(percent: int) -> Callable[[str, str], Column]:
    def condition(a: str, b: str) -> Column:
        x, y = (lambda c: F.col(f"{a}{c}")), (lambda c: F.col(f"{b}{c}"))
        apart = sum((F.bit_count(x("parity")[i].bitwiseXOR(y("parity")[i])) for i in range(_BITS // 64)), F.lit(0))
        total = x("n_shingles") + y("n_shingles")
        sizes = F.least(x("n_shingles"), y("n_shingles")) * 100 >= F.greatest(x("n_shingles"), y("n_shingles")) * percent
        return sizes & (apart * (100 + percent) <= total * (100 - percent))

    return condition


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per row of ``docs`` (doc_id long, text string).

    Two documents are linked when ``100 * |A and B| >= percent * |A or B|`` over
    their sets of distinct ``shingle_words``-word shingles; a shorter document is
    one shingle.  ``component_id`` is the smallest doc_id that links reach.

    Documents without words (null, empty or blank text) have no shingles and
    are linked with nothing, so their component is their own id.  Repeated rows
    and repeated ids stay, each with its own text's result.  A null doc_id stays
    null; its text still links others.  Other columns are ignored.

    Equal sets are merged before anything is joined, so a group of exact copies
    costs one row.  Sketch keys grow with the number of documents, not with
    their length.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = cut_lineage(
        docs.mapInArrow(
            lambda batches: _describe(batches, shingle_words, percent),
            "doc_id long, n_shingles long, node long, keys array<long>, parity array<long>",
        )
    )
    sets = cut_lineage(
        described.where("node is not null")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"), F.first("parity").alias("parity"))
    )

    def verify(pairs: DataFrame) -> DataFrame:
        pairs = cut_lineage(pairs)
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        ids = cut_lineage(sets.join(wanted, "node").select("doc_id").distinct())
        found = keep_matching(docs, ids, "doc_id").mapInArrow(
            lambda batches: _sets(batches, shingle_words), "node long, shingles array<long>"
        )
        found = cut_lineage(found.join(wanted, "node").dropDuplicates(["node"]))
        both = pairs.join(found.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a").join(
            found.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"
        )
        common = F.size(F.array_intersect("x", "y"))
        return both.where(common * 100 >= (F.size("x") + F.size("y") - common) * percent).select("a", "b")

    groups = link_components(
        sets.select(F.explode("keys").alias("key"), "node"),
        verify,
        sets.select("node", "n_shingles", "parity", "keys"),
        _may_link(percent),
    )
    placed = sets.select("node", "doc_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(smallest, "component").select("node", "component_id")
    return (
        described.select("doc_id", "n_shingles", "node")
        .join(named, "node", "left")
        .select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
    )


def one_per_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, that stand for their group.

    Which one stays depends on ids and texts only, so a rerun keeps the same.
    Documents that link with nothing stay.  Of repeated rows with one id and
    text one stays; rows that share an id but not their text are told apart.
    """
    keyed = docs.withColumn("_key", F.xxhash64(F.col("doc_id").cast("long"), "text"))
    groups = near_duplicate_groups(keyed.select(F.col("_key").alias("doc_id"), "text"), shingle_words, percent)
    groups = groups.groupBy(F.col("doc_id").alias("_key")).agg(F.min("component_id").alias("kept"), F.count("*").alias("n")).where("_key != kept or n > 1")
    groups = cut_lineage(groups)
    single = keep_matching(keyed, groups, "_key", "left_anti")
    repeated = keep_matching(keyed, groups.where("_key = kept"), "_key").dropDuplicates(["_key"])
    return single.unionByName(repeated).drop("_key")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity 0.8 or more."""
    return near_duplicate_groups(read_input(spark, source_dir, "documents"))
