"""Removal of word passages that repeat an earlier document, by recompression.

Every text is compressed in rounds.  A round first gives each run of one symbol
a symbol of its own, then each pair of neighbours whose first symbol is a left
one and whose second a right one; the side of a symbol is a bit of its name.
Names are hashes of what they stand for, so all tasks name equal runs and
pairs alike.  Whether two neighbours join depends on them alone.  So each symbol
knows the words that it follows from, and equal passages have equal symbols
inside.

A window of words is held by the highest symbol that follows from it alone.
Neighbouring windows held by one symbol form a stretch:

1. symbols that hold stretches of several documents reveal the repeats;
2. of equal stretches, all but those of the first document repeat it;
3. where stretches around a symbol differ, their windows are compared one by
   one, which verifies how far the repeat reaches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marginflow.llm.arrays import _BYTE_CODE, mix, slices, span_hashes, text_bytes, words
from marginflow.session import checkpoint_root

ROUNDS = 12
#: Runs are named in every so many rounds.
RUN_ROUNDS = 4
#: Text bytes per part that the documents are dealt into.
PART_BYTES = 12_000_000
#: A key with more than this share of all rows is joined apart; there are fewer than 1 / HOT of them.
HOT = 1e-3
LAST = 2**63 - 1
#: White space that parts words, as single spaces.
SPACES = dict.fromkeys(range(9, 14), " ")

_ONE = np.uint64(1)
_RUN, _PAIR = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)


def symbols(names: np.ndarray, texts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """All symbols that follow from at most ``length`` words.

    ``names`` are word hashes and ``texts`` their non-decreasing text numbers.
    Returns per symbol its name, round, first word, and the words from ``low`` up
    to ``high`` that it follows from.  A symbol that a text's edge helped to form is left out.
    """
    n = len(names)
    first = np.arange(n)
    low, high = first.copy(), first + 1
    found = [(names, np.zeros(n, np.int64), first, low, high)]
    # An edge counts as a neighbour that no window can hold.
    far = 2 * length
    for at in range(1, ROUNDS + 1):
        if len(names) < 2:
            break
        if at % RUN_ROUNDS == 1:
            # Runs of one symbol.  Where a run ends, or that there is none, follows from the neighbours.
            same = (names[1:] == names[:-1]) & (texts[1:] == texts[:-1])
            starts = np.flatnonzero(np.r_[True, ~same])
            ends = np.r_[starts[1:], len(names)] - 1
            edge = np.flatnonzero(np.r_[True, texts[1:] != texts[:-1], True])
            before, after = low - far, high + far
            before[1:], after[:-1] = low[:-1], high[1:]
            before[edge[:-1]], after[edge[1:] - 1] = -far, 2 * n + far
            low, high, first, texts = before[starts], after[ends], first[starts], texts[starts]
            sizes = ends - starts + 1
            runs = sizes > 1
            names = np.where(runs, mix(names[starts] * _RUN + sizes.astype(np.uint64)), names[starts])
            found.append((names[runs], np.full(runs.sum(), at), first[runs], low[runs], high[runs]))
            if len(names) < 2:
                break
        # Pairs of a left and a right symbol.
        left = (mix(names + np.uint64(at)) & _ONE).astype(bool)
        within = texts[1:] == texts[:-1]
        joins = left[:-1] & ~left[1:] & within
        heads = np.flatnonzero(joins)
        # What stays single follows from the neighbour that it did not join.
        next_low, next_high = low.copy(), high.copy()
        next_high[:-1] = np.where(left[:-1], np.where(within, high[1:], high[:-1] + far), high[:-1])
        next_low[1:] = np.where(~left[1:], np.where(within, low[:-1], low[1:] - far), low[1:])
        if left[-1]:
            next_high[-1] += far
        if not left[0]:
            next_low[0] -= far
        next_low[heads], next_high[heads] = low[heads], high[heads + 1]
        next_low[heads] = np.minimum(next_low[heads], low[heads + 1])
        next_high[heads] = np.maximum(next_high[heads], high[heads])
        paired = mix(names[heads] * _PAIR + mix(names[heads + 1]))
        names = names.copy()
        names[heads] = paired
        found.append((paired, np.full(len(heads), at), first[heads], next_low[heads], next_high[heads]))
        stays = np.ones(len(names), bool)
        stays[heads + 1] = False
        names, texts, first, low, high = names[stays], texts[stays], first[stays], next_low[stays], next_high[stays]
    name, level, first, low, high = (np.concatenate(c) for c in zip(*found, strict=True))
    small = high - low <= length
    return name[small], level[small], first[small], low[small], high[small]


def holders(names: np.ndarray, texts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbol that holds each window of ``length`` words: its name and first word.

    Windows are numbered by their first word; those that leave their text are meaningless.
    """
    name, level, first, low, high = symbols(names, texts, length)
    # Highest round, then largest name, then leftmost; equal windows choose alike.
    order = np.lexsort((-first, name, level))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    begins, ends = np.maximum(high - length, 0), low
    # Each symbol counts for a range of windows: two overlapping ranges of a power of two.
    power = np.frexp((ends - begins + 1).astype(float))[1] - 1
    best = None
    for p in range(int(power.max(initial=0)), -1, -1):
        of = np.flatnonzero(power == p)
        wide = np.full(len(names), -1, np.int64)
        if best is not None:
            wide = best.copy()
            half = 1 << p
            wide[half:] = np.maximum(wide[half:], best[:-half])
        for at in (begins[of], ends[of] - (1 << p) + 1):
            np.maximum.at(wide, at, rank[of])
        best = wide
    chosen = order[best]
    return name[chosen], first[chosen]


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Word hashes of some texts, and per stretch its symbol, content, text, first window and number of windows."""
    starts, ends, texts = words(data, offsets)
    names = span_hashes(_BYTE_CODE[data], starts, ends)
    if len(names) < length:
        none = np.empty(0, np.int64)
        return names, texts, none.astype(np.uint64), none.astype(np.uint64), none, none, none
    symbol, at = holders(names, texts, length)
    whole = np.zeros(len(names), bool)
    whole[: len(names) - length + 1] = texts[length - 1 :] == texts[: len(names) - length + 1]
    opens = whole.copy()
    opens[1:] &= (at[1:] != at[:-1]) | (symbol[1:] != symbol[:-1]) | ~whole[:-1]
    closes = whole.copy()
    closes[:-1] &= (at[1:] != at[:-1]) | (symbol[1:] != symbol[:-1]) | ~whole[1:]
    begins, lasts = np.flatnonzero(opens), np.flatnonzero(closes)
    return names, texts, symbol[begins], span_hashes(names, begins, lasts + length), texts[begins], begins, lasts - begins + 1


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder as a table: columns that repeat take little room there."""
    path = f"{checkpoint_root(df.sparkSession)}/word-repeats-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joined_apart(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key`` that leaves the rows of a frequent key where they are.

    ``found`` has one row per key and ``n``, the number of its rows in ``rows``.
    Fewer than 1 / HOT keys can have more than that share of the rows; these
    rows of ``found`` go to every task, all others are joined by key.
    """
    total = found.agg(F.sum("n")).first()[0] or 0
    frequent = F.broadcast(found.where(F.col("n") > total * HOT).drop("n"))
    usual = found.where(F.col("n") <= total * HOT).drop("n")
    return rows.join(frequent, key).unionByName(rows.join(frequent, key, "left_anti").join(usual, key))


def repeated_windows(documents: DataFrame, length: int, parts: int) -> DataFrame:
    """Runs of repeated windows: ``row``, ``start`` (in words) and ``windows``.

    ``documents`` has ``doc_id``, ``row`` (names the content of the row), ``part`` and ``text``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, texts, symbol, content, text, begins, windows = _stretches(*text_bytes(part.column("text")), length)
                first = np.searchsorted(texts, text)
                yield pa.RecordBatch.from_arrays([
                    pa.array(symbol.view(np.int64)), pa.array(content.view(np.int64)), part.column("doc_id").take(pa.array(text)),
                    part.column("row").take(pa.array(text)), pa.array((begins - first).astype(np.int32)), pa.array(windows.astype(np.int32)),
                ], ["symbol", "content", "doc_id", "row", "start", "windows"])

    found = documents.select("doc_id", "row", "text").mapInArrow(
        cut, "symbol long, content long, doc_id long, row long, start int, windows int"
    )
    cells = stored(found.withColumn("stretch", F.xxhash64("symbol", "content")).drop("content"))
    # Symbols that hold stretches of several documents.
    by_symbol = cells.groupBy("symbol").agg(
        F.min("doc_id").alias("one"), F.max("doc_id").alias("two"), F.min("stretch").alias("a"), F.max("stretch").alias("b"), F.count("*").alias("n"),
    )
    shared = stored(by_symbol.where("one < two").select("symbol", (F.col("a") != F.col("b")).alias("differs"), "n"))
    stretches = stored(joined_apart(cells, shared, "symbol"))
    # Of equal stretches, those of the first document stay.
    by_stretch = stored(stretches.groupBy("stretch").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n")))
    known = joined_apart(stretches, by_stretch, "stretch").withColumn("again", F.col("doc_id") > F.col("first_doc"))
    known = stored(known.where("again or differs").select("symbol", "doc_id", "row", "start", "windows", "again"))
    again = known.where("again").select("row", "start", "windows")
    asked = known.where("not again").drop("again").withColumn("part", F.pmod("row", F.lit(parts)).cast("int"))

    def fetch(texts: pa.Table, asked: pa.Table) -> pa.Table:
        """Hashes of the windows that are still to be compared."""
        rows, at = asked.column("row").to_numpy(), asked.column("start").to_numpy().astype(np.int64)
        times = asked.column("windows").to_numpy().astype(np.int64)
        out = []
        given = texts.column("row").to_numpy()
        wanted = texts.filter(pa.array(np.isin(given, rows))) if len(rows) else texts.slice(0, 0)
        for batch in wanted.select(["row", "text"]).to_batches():
            for piece in slices(batch, "text"):
                data, offsets = text_bytes(piece.column("text"))
                starts, ends, owner = words(data, offsets)
                names = span_hashes(_BYTE_CODE[data], starts, ends)
                named, index = np.unique(piece.column("row").to_numpy(), return_index=True)
                place = np.minimum(np.searchsorted(named, rows), len(named) - 1)
                own = np.flatnonzero(named[place] == rows)
                begin = np.searchsorted(owner, index[place[own]]) + at[own]
                ask = np.repeat(own, times[own])
                window = np.arange(len(ask)) - np.repeat(np.cumsum(times[own]) - times[own], times[own])
                begin = np.repeat(begin, times[own]) + window
                out.append((ask, at[ask] + window, span_hashes(names, begin, begin + length).view(np.int64)))
        ask, start, window = (np.concatenate(c) for c in zip(*out, strict=True)) if out else (np.empty(0, np.int64),) * 3
        taken = asked.select(["symbol", "doc_id", "row"]).take(pa.array(ask))
        return taken.append_column("start", pa.array(start.astype(np.int32))).append_column("window", pa.array(window))

    fetched = stored(
        documents.select("part", "row", "text").groupBy("part").cogroup(asked.groupBy("part"))
        .applyInArrow(fetch, "symbol long, doc_id long, row long, start int, window long")
        .select(F.xxhash64("symbol", "window").alias("window"), "doc_id", "row", "start")
    )
    by_window = fetched.groupBy("window").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.count("*").alias("n"))
    by_window = stored(by_window.where("first_doc < last_doc").drop("last_doc"))
    verified = joined_apart(fetched, by_window, "window").where("doc_id > first_doc")
    return again.unionByName(verified.select("row", "start", F.lit(1).alias("windows")))


def remove_repeated_words(documents: DataFrame, length: int = 50) -> DataFrame:
    """Cut every word out of the texts that a window of an earlier document covers.

    ``documents`` needs ``doc_id`` and ``text``; all other columns but those
    named below are kept.  Words are parted by ASCII white space and compared as they
    are.  A word goes when some window of ``length`` words over it also stands
    in a document with a smaller ``doc_id``; repeats within a document stay.
    Windows are judged on the input.  A null text has no words, rows that share
    an id are one document, and null ids come last.

    Adds ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by spaces.
    """
    names = [c for c in documents.columns if c not in ("text", "n_words", "n_removed", "kept")]
    keyed = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in names)).alias("given"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("row", F.xxhash64("doc_id", "text"))
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(8, -(-size // PART_BYTES))
    keyed = keyed.withColumn("part", F.pmod("row", F.lit(parts)).cast("int"))
    repeats = repeated_windows(keyed, length, parts)
    # One record of a row's repeats; a row has no more of them than words.
    packed = repeats.groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))
    packed = packed.withColumn("part", F.pmod("row", F.lit(parts)).cast("int"))

    def cut(texts: pa.Table, packed: pa.Table) -> pa.Table:
        rows = packed.column("row").to_numpy()
        order = np.argsort(rows)
        starts, windows = packed.column("starts").to_pylist(), packed.column("windows").to_pylist()
        n_words, n_removed, kept = [], [], []
        for batch in texts.select(["row", "text"]).to_batches():
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found = text.translate(SPACES).split(" ") if text else []
                found = list(filter(None, found))
                n_words.append(len(found))
                at = np.searchsorted(rows, row, sorter=order)
                if at < len(rows) and rows[order[at]] == row:
                    edges = np.zeros(len(found) + 1, np.int64)
                    begin = np.array(starts[order[at]])
                    np.add.at(edges, begin, 1)
                    np.add.at(edges, begin + np.array(windows[order[at]]) + length - 1, -1)
                    stays = np.cumsum(edges[:-1]) == 0
                    found = np.array(found, object)[stays].tolist()
                n_removed.append(n_words[-1] - len(found))
                kept.append(" ".join(found))
        return pa.table({
            "given": texts.column("given"), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
            "kept": pa.array(kept, pa.string()),
        })

    schema = StructType([keyed.schema["given"]]).add("n_words", "long").add("n_removed", "long").add("kept", "string")
    done = keyed.drop("doc_id").groupBy("part").cogroup(packed.groupBy("part")).applyInArrow(cut, schema)
    return done.select(*(F.col("given").getField(c).alias(c) for c in names), "n_words", "n_removed", "kept")
