"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after the other.  Each model sees, besides the
text, the probabilities of the categories before it.  For training these are
out-of-fold predictions: neither the model nor the choice of its terms has seen
the text.  So a later model learns how far to trust an earlier one on new texts.

The text enters as the presence of telling terms, and as their share of the
text.  Telling terms are words and word beginnings that are far more frequent in
documents labelled toxic.  Beginnings catch the endings and compounds of
inflected languages; the share tells a chance hit in a long text from abuse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.llm.arrays import FOLDED_CODE, LETTERS, slices, span_hashes, text_bytes, words
from marginflow.llm.components import saved
from marginflow.llm.learning import fit_lasso_logistic, sigmoid
from marginflow.llm.quality import bounded_sample

#: Labelled documents of either label that the models are fitted on, at most.
SAMPLE_ROWS = 2_500
#: Toxic training texts that a telling term occurs in, at least.
LEAST = 3
#: Least document frequency in toxic texts, against that in clean ones, and its least standard score.
RATIO, SCORE = 8, 4.0
PENALTY = 0.0005
FOLDS = 5
#: In prediction order; :func:`category_labels` says what they mean.
CATEGORIES = ("insistent", "dense", "toxic")
_PREFIXES = (3, 4, 5, 6)
#: Shares of telling terms are told apart from about one in this many terms.
SHARE_SCALE = 200


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and their rows."""
    starts, ends, rows = words(data, offsets, LETTERS)
    codes = FOLDED_CODE[data]
    found, owners = [span_hashes(codes, starts, ends) ^ np.uint64(1)], [rows]
    for size in _PREFIXES:
        long = ends - starts > size
        found.append(span_hashes(codes, starts[long], starts[long] + size))
        owners.append(rows[long])
    return np.concatenate(found), np.concatenate(owners)


def telling_terms(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Terms that are far more frequent in toxic texts, beyond what chance explains."""
    terms, ids = np.unique(np.concatenate([*texts, np.empty(0, np.uint64)]), return_inverse=True)
    in_toxic = np.bincount(ids, np.repeat(toxic, [len(t) for t in texts]), minlength=len(terms))
    in_clean = np.bincount(ids, minlength=len(terms)) - in_toxic
    bad, good = max(toxic.sum(), 1), max((1 - toxic).sum(), 1)
    share = (in_toxic + in_clean) / (bad + good)
    score = (in_toxic / bad - in_clean / good) / np.sqrt(share * (1 - share) * (1 / bad + 1 / good) + 1e-12)
    return terms[(in_toxic >= LEAST) & (in_toxic / bad > RATIO * in_clean / good) & (score >= SCORE)]


class ToxicityChain:
    """The telling terms and the fitted models of all categories."""

    def __init__(self, texts: list[np.ndarray], counts: list[np.ndarray], sizes: np.ndarray, distinct: np.ndarray, toxic: np.ndarray):
        """``texts`` holds the distinct term hashes of each training text that may be telling, ``counts`` how often each occurs.

        ``sizes`` and ``distinct`` count all terms and all different ones of each text.
        """
        n, fold = len(texts), np.arange(len(texts)) % FOLDS
        given = np.concatenate([*texts, np.empty(0, np.uint64)]), np.concatenate([*counts, np.empty(0, np.uint32)]), np.repeat(np.arange(n), [len(t) for t in texts])
        chosen = [telling_terms([t for t, f in zip(texts, fold) if f != k], toxic[fold != k]) for k in range(FOLDS)]
        unseen = np.zeros((n, 0))
        for at in range(len(CATEGORIES)):
            found = np.zeros(n)
            for k in range(FOLDS):
                self.terms = chosen[k]
                x = self.features(*given, n, sizes)
                y = category_labels(x, toxic, distinct)[at]
                x = np.column_stack([x, unseen])
                weights, intercept = fit_lasso_logistic(x[fold != k], y[fold != k], PENALTY, 200)
                found[fold == k] = sigmoid(x[fold == k] @ weights + intercept)
            unseen = np.column_stack([unseen, found])
        self.terms = telling_terms(texts, toxic)
        x = self.features(*given, n, sizes)
        self.models: list[tuple[np.ndarray, float]] = [
            fit_lasso_logistic(np.column_stack([x, unseen[:, :at]]), y, PENALTY) for at, y in enumerate(category_labels(x, toxic, distinct))
        ]

    def features(self, hashes: np.ndarray, counts: np.ndarray, rows: np.ndarray, n: int, sizes: np.ndarray) -> np.ndarray:
        """Which telling terms occur in each of ``n`` texts, and in the last column their share of ``sizes`` on a log scale."""
        out = np.zeros((n, len(self.terms) + 1))
        if len(self.terms):
            # A small table rules most words out before the exact look-up.
            low = np.zeros(1 << 20, bool)
            low[self.terms & np.uint64((1 << 20) - 1)] = True
            maybe = np.flatnonzero(low[hashes & np.uint64((1 << 20) - 1)])
            at = np.minimum(np.searchsorted(self.terms, hashes[maybe]), len(self.terms) - 1)
            hit = self.terms[at] == hashes[maybe]
            found = maybe[hit]
            out[rows[found], at[hit]] = 1
            share = np.bincount(rows[found], counts[found], n) / np.maximum(sizes, 1)
            out[:, -1] = np.log1p(SHARE_SCALE * share)
        return out

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each category for every text."""
        hashes, rows = term_hashes(data, offsets)
        n = len(offsets) - 1
        x = self.features(hashes, np.ones(len(hashes)), rows, n, np.bincount(rows, minlength=n))
        found = []
        for weights, intercept in self.models:
            p = sigmoid(x @ weights + intercept)
            found.append(p)
            x = np.column_stack([x, p])
        return np.column_stack(found)


def category_labels(x: np.ndarray, toxic: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Training labels of CATEGORIES, from the one label given and the telling terms.

    A toxic text is insistent when it holds at least three telling terms, and
    dense when they make up one percent of its terms.
    """
    hits = x[:, :-1].sum(1)
    return [toxic * (hits >= 3), toxic * (100 * hits >= sizes), toxic]


def _distinct_terms(part: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """Different terms of each text, and how often each occurs there."""
    hashes, rows = term_hashes(*text_bytes(part.column("text")))
    order = np.argsort(rows, kind="stable")
    cut = np.split(hashes[order], np.cumsum(np.bincount(rows, minlength=part.num_rows))[:-1])
    return [np.unique(h, return_counts=True) for h in cut]


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityChain:
    """Fit the chain on a bounded, balanced sample of labelled documents."""
    given = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = bounded_sample(given.where("toxic = 1"), SAMPLE_ROWS).unionByName(bounded_sample(given.where("toxic = 0"), SAMPLE_ROWS))

    known = documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id")
    # Copies of one text would make its ordinary words look telling.
    known = known.groupBy(F.xxhash64("text").alias("copy")).agg(F.min_by("doc_id", "doc_id").alias("doc_id"), F.min_by("text", "doc_id").alias("text"), F.min_by("toxic", "doc_id").alias("toxic"))
    # Only terms of several toxic texts can be telling; they are found before anything is sent to the driver.
    known = saved(known.select("doc_id", "text", "toxic"))

    def toxic_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = _distinct_terms(part)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([h for h, _ in found]).view(np.int64))], ["term"])

    frequent = known.where("toxic = 1").select("text").mapInArrow(toxic_terms, "term long").groupBy("term").count().where(F.col("count") >= LEAST)
    may_tell = documents.sparkSession.sparkContext.broadcast(np.sort(np.array([r[0] for r in frequent.select("term").collect()] + [-1], np.int64).view(np.uint64)))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = _distinct_terms(part)
                # The end value keeps every place valid.
                wanted = [may_tell.value[np.searchsorted(may_tell.value, h)] == h for h, _ in found]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("toxic"),
                    pa.array([h[w].tobytes() for (h, _), w in zip(found, wanted)], pa.binary()),
                    pa.array([c[w].astype(np.uint32).tobytes() for (_, c), w in zip(found, wanted)], pa.binary()),
                    pa.array([int(c.sum()) for _, c in found], pa.int64()), pa.array([len(h) for h, _ in found], pa.int64()),
                ], ["doc_id", "toxic", "terms", "counts", "size", "distinct"])

    rows = known.mapInArrow(terms, "doc_id long, toxic int, terms binary, counts binary, size long, distinct long").toPandas().sort_values("doc_id")
    terms_of, counts_of = ([np.frombuffer(b, kind) for b in rows[name]] for name, kind in (("terms", np.uint64), ("counts", np.uint32)))
    return ToxicityChain(terms_of, counts_of, *(rows[c].to_numpy(float) for c in ("size", "distinct", "toxic")))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every whole text, learnt from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are ignored).
    Returns ``doc_id``, a probability per category (``insistent``, ``dense``,
    ``toxic``) and ``rejected`` (whether ``toxic`` reaches 0.5).  A null or
    empty text has no terms and is never rejected by them.
    """
    return _scored(documents.select(F.col("doc_id").cast("long"), "text"), fit_toxicity(documents, labels)).drop("text")


def _scored(documents: DataFrame, chain: ToxicityChain) -> DataFrame:
    """``documents`` with the category probabilities and the decision added."""
    shared = documents.sparkSession.sparkContext.broadcast(chain)
    names = [*documents.columns, *CATEGORIES]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = shared.value.predict(*text_bytes(part.column("text")))
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(c) for c in found.T)], names)

    schema = documents.select("*", *(F.lit(0.0).alias(c) for c in CATEGORIES)).schema
    return documents.mapInArrow(score, schema).withColumn("rejected", F.col("toxic") >= 0.5)


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are not rejected, with their own columns."""
    chain = fit_toxicity(documents, labels)
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")
    kept = _scored(documents.select("text", row), chain).where("not rejected")
    return kept.select(*(F.col("row").getField(c).alias(c) for c in documents.columns))
