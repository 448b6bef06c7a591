"""Document fingerprints from closed syncmers.

A substring of K bytes is chosen when its smallest S-byte part, by hash, lies
at its start or end.  The choice depends on the substring alone, so an edit
elsewhere never changes it, and equal passages give equal anchors in any
document.  A fingerprint keeps one anchor per slot, with its position; two
fingerprints are alike as far as they have the same anchors in the same order.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.llm.arrays import _BYTE_CODE, slices, span_hashes, text_bytes

K, S = 16, 6
SLOTS = 64
_LOW = np.uint64(0xFFFFFFFF)


def syncmers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and row of every closed syncmer."""
    if len(data) < K:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = (_BYTE_CODE[data] >> np.uint64(32)).astype(np.uint32)
    parts = np.zeros(len(data) - S + 1, np.uint32)
    for i in range(S):
        parts *= np.uint32(0x9E3779B1)
        parts += codes[i : i + len(parts)]
    parts ^= parts >> np.uint32(15)
    parts *= np.uint32(0x85EBCA6B)
    span, low, width = K - S + 1, parts, 1
    while 2 * width <= span:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    if width < span:
        low = np.minimum(low[: len(low) - (span - width)], low[span - width :])
    starts = np.flatnonzero((parts[: len(low)] == low) | (parts[span - 1 : span - 1 + len(low)] == low))
    rows = np.searchsorted(offsets, starts, "right") - 1
    inside = starts + K <= offsets[rows + 1]
    return starts[inside], rows[inside]


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of SLOTS anchors per text: 32 bits of hash above 32 bits of position, in bytes.

    An empty text has no anchors; one too short for a syncmer has one, for the
    whole text.
    """
    n = len(offsets) - 1
    starts, rows = syncmers(data, offsets)
    hashes = span_hashes(_BYTE_CODE[data], starts, starts + K)
    bare = np.flatnonzero((np.bincount(rows, minlength=n) == 0) & (np.diff(offsets) > 0))
    whole = span_hashes(_BYTE_CODE[data], offsets[bare], offsets[bare + 1])
    hashes, starts, rows = np.concatenate([hashes, whole]), np.concatenate([starts, offsets[bare]]), np.concatenate([rows, bare])
    slot = rows * SLOTS + (hashes % np.uint64(SLOTS)).astype(np.int64)
    least = np.full(n * SLOTS, np.iinfo(np.uint64).max)
    np.minimum.at(least, slot, hashes)
    chosen = np.flatnonzero(hashes == least[slot])
    # A slot keeps the first place of its smallest hash: assigned from the end, the first one stays.
    chosen = chosen[::-1]
    anchor = np.maximum(hashes[chosen] >> np.uint64(16) & _LOW, np.uint64(1))
    out = np.zeros(n * SLOTS, np.uint64)
    out[slot[chosen]] = anchor << np.uint64(32) | (starts - offsets[rows])[chosen].astype(np.uint64)
    return out.reshape(n, SLOTS)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of common content, 0 to 1, of fingerprints row by row.

    The longest run of equal anchors that stand in the same order in both texts
    counts, whatever lies between them.  Two texts without anchors are alike.
    """
    either = ((a > 0) | (b > 0)).sum(1)
    same = (a > 0) & (a >> np.uint64(32) == b >> np.uint64(32))
    none = np.int64(2**62)
    order = np.argsort(np.where(same, (a & _LOW).astype(np.int64), none), axis=1)
    there = np.take_along_axis(np.where(same, (b & _LOW).astype(np.int64), none), order, axis=1)
    # lasts[:, i] is the smallest position at which a rising run of i + 1 anchors ends.
    lasts = np.full(a.shape, none)
    row = np.arange(len(a))
    for i in range(int(same.sum(1).max(initial=0))):
        place = there[:, i]
        at = np.minimum((lasts < place[:, None]).sum(1), a.shape[1] - 1)
        lasts[row, at] = np.minimum(lasts[row, at], place)
    common = (lasts < none).sum(1) / np.maximum(either, 1)
    return np.where(either == 0, 1.0, 2 * common / (1 + common))


def _of(texts: list[str]) -> np.ndarray:
    parts = [np.empty((0, SLOTS), np.uint64)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])
    for part in slices(batch, "text"):
        parts.append(fingerprints(*text_bytes(part.column("text"))))
    return np.concatenate(parts)


def half_replaced(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_neighbours(documents: DataFrame) -> DataFrame:
    """Deal documents by descending id so that each meets its follower in one task.

    Ids are cut into ranges of about equal size; the first document of a range
    is sent to the range before it as well (the very first to the last range),
    marked ``own = false``.  Only the range limits reach the driver.
    """
    spark = documents.sparkSession
    keyed = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.withColumn("key", F.coalesce("doc_id", F.lit(-(2**63))))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    limits = keyed.select(F.col("key").cast("double")).approxQuantile("key", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    limits = sorted({int(x) for x in limits})
    bucket = F.expr(f"aggregate(array({','.join(f'{x}L' for x in limits)}), 0, (n, x) -> n + if(key > x, 1, 0))") if limits else F.lit(0)
    keyed = keyed.withColumn("bucket", bucket)
    tops = sorted((r["bucket"], r["top"]) for r in keyed.groupBy("bucket").agg(F.max("key").alias("top")).collect())
    higher = [(b, top, tops[(i + 1) % len(tops)][0]) for i, (b, top) in enumerate(tops)]
    heads = spark.createDataFrame(higher, "bucket int, top long, also int")
    return (
        keyed.join(F.broadcast(heads), "bucket")
        .withColumn("to", F.explode(F.expr("if(key = top, array(struct(bucket as at, true as own), struct(also as at, false as own)), array(struct(bucket as at, true as own)))")))
        .select("doc_id", "text", "key", F.col("to.at").alias("at"), F.col("to.own").alias("own"))
        .repartition(ranges, "at")
        .sortWithinPartitions("at", F.desc("own"), F.desc("key"), F.xxhash64("text"))
    )


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprint of every whole text, and its likeness to an edited copy and to the next text.

    Documents are taken by descending ``doc_id`` (nulls last, equal ids in a
    fixed order); after the last comes the first.  The edited copy has its
    second half replaced by the beginning of the next document.  Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  A null text is
    empty; equal texts have equal fingerprints.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: tuple | None = None
        for batch in batches:
            for part in slices(batch, "text", 1_000_000):
                rows = list(zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "at", "own")), strict=True))
                if waiting:
                    rows.insert(0, waiting)
                waiting = rows[-1]
                # A row's follower is the next row of its range; later rows sent along are not needed.
                pairs = [(a, b) for a, b in zip(rows, rows[1:]) if a[3] and a[2] == b[2]]
                if pairs:
                    yield report([a[0] for a, _ in pairs], [a[1] for a, _ in pairs], [b[1] for _, b in pairs])

    def report(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
        edited = [half_replaced(a, b) for a, b in zip(texts, following, strict=True)]
        own, changed = _of(texts), _of(edited)
        # The follower of a row is mostly the next row, whose fingerprint is known.
        after = np.concatenate([own[1:], own[:1]])
        unknown = [i for i, text in enumerate(following) if i + 1 == len(texts) or text is not texts[i + 1]]
        after[unknown] = _of([following[i] for i in unknown])
        written = lambda rows: pa.array([base64.b64encode(r.tobytes()).decode() for r in rows], pa.string())
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                written(own), written(changed), pa.array(likeness(own, changed)), pa.array(likeness(own, after)),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    return with_neighbours(documents).select("doc_id", "text", "at", "own").mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
