"""Near-duplicate documents by word-shingle overlap.

Documents are linked when the Jaccard similarity of their shingle sets reaches
a threshold; linked documents form components.  The work runs in four steps:

1. every text becomes a MinHash sample of its shingle set; documents with
   equal sets collapse into one class, whatever their number;
2. classes that agree on a whole band of samples meet in a bucket, and buckets
   join into candidate groups;
3. within a group, samples are folded into odd sketches (a bit per hashed
   sample, flipped at each hit), whose XOR population count estimates high
   similarities closely; pairs that pass are confirmed on the full sets;
4. confirmed links are joined into components.

A group too large for one task is cut into blocks, and each pair of blocks is
compared in a task of its own.  Only spanning links leave a task, so the rows
grow with the documents, not with the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.llm.arrays import column_shingle_sets, mix, per_row, shingle_sets, slices, text_bytes
from marginflow.llm.components import connected_components, saved

BAND_ROWS = 5
#: Chance that a pair exactly at the threshold shares no bucket.
MISS_RATE = 1e-5
SKETCH_BITS = 512
#: Size of a block of a candidate group; a task compares two blocks.
BLOCK_SHINGLES = 500_000
BLOCK_ROWS = 2_000


def band_count(percent: int, rows: int = BAND_ROWS) -> int:
    """Bands needed so that a pair at the threshold is missed with MISS_RATE at most."""
    return math.ceil(math.log(MISS_RATE) / math.log1p(-((min(percent, 99) / 100) ** rows)))


def min_hashes(hashes: np.ndarray, bounds: np.ndarray, samples: int) -> np.ndarray:
    """One MinHash sample per column for every row of shingles."""
    small = (hashes ^ (hashes >> np.uint64(26))).astype(np.uint32)
    seeds = mix(np.arange(1000, 1000 + 2 * samples, dtype=np.uint64)).astype(np.uint32).reshape(2, samples)
    out = np.empty((len(bounds) - 1, samples), np.uint32)
    for i in range(samples):
        out[:, i] = per_row(np.minimum, (small ^ seeds[0, i]) * (seeds[1, i] | np.uint32(1)), bounds, 0)
    return out


def odd_sketches(samples: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """Parity bitmaps of MinHash samples, as rows of 64-bit words."""
    n, k = samples.shape
    at = (mix(samples.astype(np.uint64) + (np.arange(k, dtype=np.uint64) << np.uint64(32))) % np.uint64(bits)).astype(np.int64)
    hits = np.bincount((at + np.arange(n)[:, None] * bits).ravel(), minlength=n * bits).reshape(n, bits) & 1
    return np.packbits(hits.astype(np.uint8), axis=1).view(np.uint64)


def sketch_limit(percent: int, samples: int, bits: int = SKETCH_BITS) -> int:
    """Most differing sketch bits of a pair at the threshold, with five standard deviations to spare."""
    j = percent / 100
    differing = samples * (1 - j) + 5 * math.sqrt(samples * j * (1 - j)) + 1
    expected = bits / 2 * (1 - math.exp(-4 * differing / bits))
    return math.ceil(expected + 2 * math.sqrt(expected))


def similar_rows(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Group number of every row, where rows linked by similar shingle sets share one.

    Exact up to the sketch test: a row is set aside at once when too few of its
    shingles occur in any other row; every remaining pair of different groups
    whose sketches agree is confirmed on the full sets.
    """
    sizes = np.diff(bounds)
    n = len(sizes)
    group = np.arange(n)
    _, ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = per_row(np.add, (counts[ids] > 1).astype(np.int64), bounds, 0)
    able = (sizes > 0) & (100 * shared >= percent * sizes)
    if able.sum() < 2:
        return group
    samples = BAND_ROWS * band_count(percent)
    sketches = odd_sketches(min_hashes(hashes, bounds, samples))
    limit = sketch_limit(percent, samples)
    marked = np.zeros(len(counts), bool)
    for row in sorted(np.flatnonzero(able), key=lambda i: (-shared[i] / sizes[i], i)):
        others = np.flatnonzero(
            able & (group != group[row]) & (100 * np.minimum(sizes, sizes[row]) >= percent * np.maximum(sizes, sizes[row]))
        )
        if len(others):
            others = others[np.bitwise_count(sketches[others] ^ sketches[row]).sum(1) <= limit]
        if not len(others):
            continue
        own = ids[bounds[row] : bounds[row + 1]]
        marked[own] = True
        lengths = sizes[others]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(bounds[others] - (ends - lengths), lengths)
        common = np.add.reduceat(marked[ids[at]].astype(np.int64), ends - lengths)
        marked[own] = False
        for other in others[100 * common >= percent * (lengths + sizes[row] - common)]:
            if group[other] != group[row]:
                group[group == group[other]] = group[row]
    return group


def _set_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name of each row's whole shingle set."""
    return mix(per_row(np.add, mix(hashes), bounds, 0) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def shingle_signatures(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``set_key`` and its band keys."""
    bands = band_count(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, bounds = shingle_sets(*text_bytes(part.column("text")), size)
                samples = min_hashes(hashes, bounds, BAND_ROWS * bands).astype(np.uint64)
                keys = np.empty((part.num_rows, bands), np.uint64)
                for band in range(bands):
                    key = np.full(part.num_rows, band + 1, np.uint64)
                    for i in range(BAND_ROWS):
                        key = mix(key + samples[:, band * BAND_ROWS + i])
                    keys[:, band] = key
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.diff(bounds), pa.int64()),
                        pa.array(_set_keys(hashes, bounds)),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(0, keys.size + 1, bands), pa.int32()), pa.array(keys.view(np.int64).ravel())
                        ),
                    ],
                    ["doc_id", "n_shingles", "set_key", "bands"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_key long, bands array<long>"
    )


def confirmed_links(documents: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Spanning links ``a``, ``b`` between set keys whose shingle sets are similar.

    ``members`` names the document (``doc_id``) that stands for each
    ``set_key`` and its candidate ``component``.
    """

    def link(table: pa.Table) -> pa.Table:
        hashes, bounds = column_shingle_sets(table.column("text"), size)
        keys = _set_keys(hashes, bounds)
        # Rows that share a document id but not the text are not the ones asked for.
        wanted = np.flatnonzero(keys == table.column("set_key").to_numpy())
        wanted = wanted[np.unique(keys[wanted], return_index=True)[1]]
        lengths = np.diff(bounds)[wanted]
        kept = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(kept[-1]) + np.repeat(bounds[wanted] - kept[:-1], lengths)
        group = similar_rows(hashes[at], kept, percent)
        keys = keys[wanted]
        linked = group != np.arange(len(group))
        return pa.table({"a": keys[linked], "b": keys[group[linked]]})

    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_ROWS)).cast("int").alias("blocks")
    )
    dealt = (
        members.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("set_key", F.lit(17)), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("doc_id", "set_key", "component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    )
    return (
        documents.select("doc_id", "text").join(dealt, "doc_id")
        .groupBy("component", "one", "two")
        .applyInArrow(link, "a long, b long")
    )


def near_duplicate_components(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under the link "similar shingle sets".

    ``documents`` needs ``doc_id`` and ``text``.  Words are runs without ASCII
    white space, with A-Z read as a-z.  Two documents are linked when
    ``100 * |intersection| >= percent * |union|`` of their distinct shingles.
    A text with fewer words than a shingle counts as one shingle; a text that
    is null or has no words has none and is linked with nothing.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest ``doc_id`` reachable through links, itself
    included) and ``kept`` (whether the document is that smallest one).
    Repeated rows share a component; a null ``doc_id`` is never the smallest.
    """
    signed = saved(shingle_signatures(documents, shingle_words, percent))
    classes = saved(
        signed.where("n_shingles > 0").groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.min_by("bands", "doc_id").alias("bands"))
        .where("doc_id is not null")
    )
    banded = classes.select("set_key", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("set_key").alias("head"), F.count("*").alias("n")).where("n > 1")
    meets = banded.join(buckets, "band").select(F.col("set_key").alias("a"), F.col("head").alias("b"))
    candidates = connected_components(meets)
    candidates = candidates.unionByName(
        candidates.select(F.col("component").alias("node"), "component").distinct()
    ).withColumnRenamed("node", "set_key")
    members = saved(classes.select("set_key", "doc_id", "n_shingles").join(candidates, "set_key"))
    linked = connected_components(confirmed_links(documents, members, shingle_words, percent))
    named = (
        classes.select("set_key", "doc_id")
        .join(linked.withColumnRenamed("node", "set_key"), "set_key", "left")
        .withColumn("component", F.coalesce("component", "set_key"))
    )
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("set_key", "component_id")
    return (
        signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
        .join(named, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
