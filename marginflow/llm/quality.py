"""Text quality by a sparse ensemble of rules.

Shallow trees over text statistics are cut into their paths, each a rule of a
few conditions.  A lasso logistic model keeps the few rules that matter.  The
kept rules become one Spark column expression over the statistics, so scoring
is a plain projection that anyone can read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.llm.arrays import FOLDED_CODE, per_row, slices, span_hashes, text_bytes, words
from marginflow.llm.learning import fit_lasso_logistic, fit_tree, tree_paths

#: Labelled documents the rules are fitted on, at most.
SAMPLE_ROWS = 6_000
TREES = 24
PENALTY = 0.002

STATISTICS = (
    "n_words", "word_bytes", "upper_share", "digit_share", "mark_share", "distinct_share",
    "echo_share", "lone_mark_share", "line_words", "wide_share",
)

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_WIDE = _BYTES >= 128
#: Printable ASCII that is neither letter, digit, space nor everyday punctuation.
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_UPPER & ~_LOWER & ~_DIGIT & ~np.isin(_BYTES, list(b".,;:'\"-()?"))


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of STATISTICS per text; all are zero for an empty text."""
    n = len(offsets) - 1
    starts, ends, rows = words(data, offsets)
    counts = np.bincount(rows, minlength=n)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    share = lambda members: per_row(np.add, members[data].astype(np.int64), offsets, 0)
    upper, lower, wide = share(_UPPER), share(_LOWER), share(_WIDE)
    size, letters = np.maximum(np.diff(offsets), 1), np.maximum(upper + lower, 1)
    hashes = span_hashes(FOLDED_CODE[data], starts, ends)
    echo = np.zeros(len(hashes), np.int64)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    keys = np.sort((rows.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
    fresh = np.ones(len(keys), np.int64)
    fresh[1:] = keys[1:] != keys[:-1]
    lone = ((ends - starts == 1) & _MARK[data[starts]]).astype(np.int64) if len(starts) else echo
    lines = share(_BYTES == 10) + 1
    some = np.maximum(counts, 1)
    return np.column_stack([
        counts, np.bincount(rows, ends - starts, minlength=n) / some, upper / letters, share(_DIGIT) / size, share(_MARK) / size,
        per_row(np.add, fresh, bounds, 0) / some, per_row(np.add, echo, bounds, 0) / some, per_row(np.add, lone, bounds, 0) / some,
        counts / lines, wide / size,
    ]).astype(np.float64)


def with_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the STATISTICS of every whole text (null text: empty)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = text_statistics(*text_bytes(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c) for c in found.T)], ["doc_id", *STATISTICS])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS)
    )


def bounded_sample(labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents, chosen by a hash of their id."""
    return labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def fit_rules(x: np.ndarray, y: np.ndarray) -> tuple[list[tuple[tuple, float]], float]:
    """Rules with their non-zero weights, and the intercept."""
    if not len(y) or y.min() == y.max():
        return [], 0.0 if not len(y) else (5.0 if y[0] else -5.0)
    random = np.random.default_rng(7)
    paths = set()
    for _ in range(TREES):
        rows = random.integers(0, len(y), len(y))
        columns = random.choice(x.shape[1], max(2, x.shape[1] // 2), replace=False)
        paths |= set(tree_paths(fit_tree(x[rows], y[rows], 3, max(3, len(y) // 200), columns)))
    paths = sorted(paths)
    if not paths:
        return [], float(np.log(y.mean() / (1 - y.mean())))
    holds = np.column_stack([
        np.logical_and.reduce([(x[:, c] <= t) if low else (x[:, c] > t) for c, low, t in path]) for path in paths
    ])
    weights, intercept = fit_lasso_logistic(holds, y, PENALTY)
    return [(path, float(w)) for path, w in zip(paths, weights, strict=True) if abs(w) > 1e-4], intercept


def rule_score(rules: list[tuple[tuple, float]], intercept: float) -> Column:
    """The model as a column expression over the STATISTICS."""
    total = F.lit(intercept)
    for path, weight in rules:
        tests = [(F.col(STATISTICS[c]) <= t) if low else (F.col(STATISTICS[c]) > t) for c, low, t in path]
        total = total + F.when(reduce(Column.__and__, tests), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality score of every document, learnt from labelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null rows are ignored).
    Returns ``doc_id``, ``score`` (0 to 1, higher: label 1 likelier),
    ``predicted`` (1 from 0.5) and the statistics.  Only texts enter a score;
    an empty or null text is scored by its zero statistics.
    """
    sample = bounded_sample(labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality")), SAMPLE_ROWS)
    known = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    measured = with_statistics(known).join(F.broadcast(sample), "doc_id").toPandas()
    measured = measured.sort_values(["doc_id", *STATISTICS])
    rules, intercept = fit_rules(measured[list(STATISTICS)].to_numpy(float), measured["quality"].to_numpy(float))
    return with_statistics(documents).select(
        "doc_id", rule_score(rules, intercept).alias("score"), *STATISTICS
    ).withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def held_out_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality scores with a third of the ids held out of training.

    An id is held out when the CRC-32 of its decimal text is 1 modulo 3.
    """
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    scored = score_quality(documents, labels.where(remainder != 1))
    return scored.select("doc_id", F.coalesce(remainder == 1, F.lit(False)).alias("held_out"), "score", "predicted", *STATISTICS)
