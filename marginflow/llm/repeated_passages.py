"""Removal of passages that repeat earlier text, byte by byte.

A byte is removed when some ``length``-byte string over it also starts earlier
in the corpus.  Equal strings are brought together by content: every string
has one anchor, the part of ANCHOR bytes with the smallest hash, and strings
with the same anchor form a stretch of text around it.  So each task holds all
places where its strings can repeat:

1. every text is cut into overlapping stretches, one per anchor; of equal
   stretches only the earliest is looked at again, the others are repeats;
2. different stretches around one anchor go to a shard, whose suffix array and
   common prefixes show which strings repeat; shards too large for one task
   are cut into blocks, whose sorted strings are merged by binary search;
3. the repeats are cut out of the texts.

Between steps, positions travel as packed arrays, a row per pair of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marginflow.llm.arrays import _BYTE_CODE, powers, release_memory, slices, span_hashes, text_bytes
from marginflow.llm.components import saved
from marginflow.llm.suffix_arrays import common_prefixes, suffix_array

ANCHOR = 28
#: Text bytes per part that the corpus is dealt into.
PART_BYTES = 12_000_000
#: Bytes of a block of a shard; a task sorts one block or merges two.
BLOCK_BYTES = 1_500_000

_PLACE = np.uint64((1 << 28) - 1)
#: The anchor is kept as 32 bits within a part: a chance match only adds a comparison.
_CELL = np.dtype([("anchor", "u4"), ("extra", "u1"), ("content", "u8"), ("doc", "i8"), ("row", "i8"), ("start", "u4")])
_ASKED = np.dtype([*_CELL.descr, ("shard", "i4"), ("blocks", "i4")])
_SPAN = np.dtype([("row", "i8"), ("start", "u4"), ("end", "u4")])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, row, start and end of every stretch.

    A stretch covers the neighbouring strings of ``length`` bytes that share
    their anchor; each string of a text lies in exactly one stretch.
    """
    none = np.empty(0, np.int64)
    if len(data) < length:
        return none.astype(np.uint64), none, none, none
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * up[:-1], out=total[1:])
    hashes = (total[ANCHOR:] - total[:-ANCHOR]) * down[: len(data) - ANCHOR + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    # The place in the low bits makes the first of equal anchors the smallest.
    low = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    span, width = length - ANCHOR + 1, 1
    while 2 * width <= span:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    if width < span:
        low = np.minimum(low[: len(low) - (span - width)], low[span - width :])
    place = (low & _PLACE).astype(np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(place)]
    whole = np.arange(len(place)) + length <= ends
    opens = whole.copy()
    opens[1:] &= (place[1:] != place[:-1]) | ~whole[:-1]
    closes = whole.copy()
    closes[:-1] &= (place[1:] != place[:-1]) | ~whole[1:]
    starts, lasts = np.flatnonzero(opens), np.flatnonzero(closes)
    return hashes[place[starts]], np.searchsorted(offsets, starts, "right") - 1, starts, lasts + length


def _firsts(cells: np.ndarray) -> np.ndarray:
    """Whether each cell is an earliest one of its content."""
    order = np.lexsort((cells["start"], cells["doc"], cells["content"]))
    sorted_ = cells[order]
    fresh = np.ones(len(cells), bool)
    fresh[1:] = sorted_["content"][1:] != sorted_["content"][:-1]
    head = sorted_[np.maximum.accumulate(np.where(fresh, np.arange(len(cells)), 0))]
    first = np.empty(len(cells), bool)
    # Rows that share a document id and a place are equally early.
    first[order] = (sorted_["doc"] == head["doc"]) & (sorted_["start"] == head["start"])
    return first


def _spans(cells: np.ndarray, length: int) -> np.ndarray:
    out = np.empty(len(cells), _SPAN)
    out["row"], out["start"] = cells["row"], cells["start"]
    out["end"] = cells["start"] + np.uint32(length) + cells["extra"]
    return out


def _dealt(records: np.ndarray, key: np.ndarray, parts: int) -> Iterator[tuple[int, bytes]]:
    """Records packed by the part their key belongs to."""
    part = key.view(np.int64) % parts
    order = np.argsort(part, kind="stable")
    limits = np.searchsorted(part[order], np.arange(parts + 1))
    for i in np.flatnonzero(np.diff(limits)):
        yield int(i), records[order[limits[i] : limits[i + 1]]].tobytes()


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds, parts, packed = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(kinds, pa.int32()), pa.array(parts, pa.int32()), pa.array(packed, pa.binary())], ["kind", "part", "packed"]
    )


_PACKED = "kind int, part int, packed binary"
CELLS, REMOVED, ASKED = 0, 1, 2


def _read(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _merged_windows(rows: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Spans covered by strings that start at the given places."""
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (starts[1:] > starts[:-1] + length)
    first = np.flatnonzero(fresh)
    out = np.empty(len(first), _SPAN)
    out["row"], out["start"] = rows[first], starts[first]
    out["end"] = starts[np.append(first[1:], len(rows)) - 1] + length if len(first) else 0
    return out


def _sorted_strings(texts: pa.ChunkedArray, documents: np.ndarray, starts: np.ndarray, length: int):
    """Groups of equal strings of a block, in sorted order, from its suffix array.

    Returns the stretch, offset and group of every string, and the group's
    first bytes and earliest place.
    """
    data, offsets = text_bytes(texts)
    order = suffix_array(data)
    prefix = common_prefixes(data, order)
    owner = np.searchsorted(offsets, order, "right") - 1
    whole = order + length <= offsets[owner + 1]
    # The common prefix of two whole strings is the smallest one between them.
    breaks = np.cumsum(prefix < length)
    at, owner, group = order[whole], owner[whole], breaks[whole]
    inside = (at - offsets[owner]).astype(np.int64)
    fresh = np.ones(len(at), bool)
    fresh[1:] = group[1:] != group[:-1]
    group = np.cumsum(fresh) - 1
    heads = at[fresh]
    # Ages compare as (document, start).
    age = np.rec.fromarrays([documents[owner], starts[owner] + inside], names="doc,start")
    by = np.lexsort((age["start"], age["doc"], group))
    return data, owner, inside, group, heads, age, age[by[np.flatnonzero(np.r_[True, group[by][1:] != group[by][:-1]])]] if len(at) else age


def _strings(data: np.ndarray, heads: np.ndarray, length: int) -> np.ndarray:
    """The strings at ``heads`` as comparable values; one is added to each byte, as zeros would be cut."""
    return np.ascontiguousarray(data[heads[:, None] + np.arange(length)] + 1).view(f"S{length}").ravel()


def repeated_spans(documents: DataFrame, length: int, parts: int) -> DataFrame:
    """Packed spans of repeated text, dealt by row: ``part`` and ``packed``.

    ``documents`` has ``doc_id``, ``row`` (names the content of the row) and ``text``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                anchor, row, start, end = stretches(data, offsets, length)
                cells = np.empty(len(anchor), _CELL)
                cells["anchor"], cells["content"] = anchor >> np.uint64(16), span_hashes(_BYTE_CODE[data], start, end)
                cells["doc"], cells["row"] = part.column("doc_id").to_numpy()[row], part.column("row").to_numpy()[row]
                cells["start"], cells["extra"] = start - offsets[row], end - start - length
                waiting.append(cells)
                size += len(cells)
                if size > 800_000:
                    yield sent(np.concatenate(waiting))
                    waiting, size = [], 0
        if size:
            yield sent(np.concatenate(waiting))

    def sent(cells: np.ndarray) -> pa.RecordBatch:
        first = _firsts(cells)
        again = _spans(cells[~first], length)
        rows = [(CELLS, *x) for x in _dealt(cells[first], cells["anchor"][first].astype(np.int64), parts)]
        return _batch(rows + [(REMOVED, *x) for x in _dealt(again, again["row"].copy(), parts)])

    def gather(table: pa.Table) -> pa.Table:
        kind = table.column("kind").to_numpy()
        removed = _read(table.column("packed").filter(pa.array(kind == REMOVED)), _SPAN)
        cells = _read(table.column("packed").filter(pa.array(kind == CELLS)), _CELL)
        first = _firsts(cells)
        again = _spans(cells[~first], length)
        cells = np.sort(cells[first], order=["anchor", "content"])
        # Anchors around which at least two different stretches stand.
        changes = np.zeros(len(cells), bool)
        changes[1:] = (cells["anchor"][1:] == cells["anchor"][:-1]) & (cells["content"][1:] != cells["content"][:-1])
        anchors = np.unique(cells["anchor"][changes])
        asked = cells[np.isin(cells["anchor"], anchors)]
        # The anchors of a part make up eight shards, each cut into blocks by its size.
        shard = asked["anchor"].astype(np.int64) // parts % 8
        sizes = np.bincount(shard, length + asked["extra"].astype(np.int64), minlength=8)
        sized = np.empty(len(asked), _ASKED)
        for name in _CELL.names:
            sized[name] = asked[name]
        sized["shard"], sized["blocks"] = 8 * table.column("part")[0].as_py() + shard, -(-sizes[shard] // BLOCK_BYTES)
        again = np.concatenate([again, removed])
        rows = [(REMOVED, *x) for x in _dealt(again, again["row"].copy(), parts)]
        rows += [(ASKED, *x) for x in _dealt(sized, sized["row"].copy(), parts)]
        return pa.Table.from_batches([_batch(rows)])

    sent_cells = documents.select("doc_id", "row", "text").mapInArrow(cut, _PACKED)
    gathered = saved(sent_cells.groupBy("part").applyInArrow(gather, _PACKED))

    def fetch(texts: pa.Table, asked: pa.Table) -> pa.Table:
        """The stretches that a shard asked for, cut out of their texts."""
        cells = _read(asked.column("packed"), _ASKED)
        rows = texts.column("row").to_numpy()
        order = np.argsort(rows, kind="stable")
        at = order[np.minimum(np.searchsorted(rows[order], cells["row"]), max(len(order) - 1, 0))] if len(order) else np.empty(0, int)
        data, offsets = text_bytes(texts.column("text"))
        starts = offsets[at] + cells["start"]
        found = [data[s:e].tobytes() for s, e in zip(starts, starts + length + cells["extra"], strict=True)]
        return pa.table({
            "shard": cells["shard"].copy(), "blocks": cells["blocks"].copy(), "content": cells["content"].astype(np.int64), "doc": cells["doc"].copy(),
            "row": cells["row"].copy(), "start": cells["start"].astype(np.int64), "stretch": pa.array(found, pa.binary()),
        })

    dealt = documents.select("row", "text").withColumn("part", F.pmod("row", F.lit(parts)).cast("int"))
    asked = gathered.where(f"kind = {ASKED}")
    fetched = (
        dealt.groupBy("part").cogroup(asked.groupBy("part"))
        .applyInArrow(fetch, "shard int, blocks int, content long, doc long, row long, start long, stretch binary")
    )
    tasks = (
        fetched
        .withColumn("block", F.pmod(F.xxhash64("content", F.lit(3)), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("shard", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "doc", "row", "start", "stretch")
    )

    def compare(table: pa.Table) -> pa.Table:
        block = table.column("block").to_numpy()
        found = []
        sides = []
        for side in np.unique(block):
            own = table.filter(pa.array(block == side))
            rows, starts = own.column("row").to_numpy(), own.column("start").to_numpy()
            sides.append((rows, starts, _sorted_strings(own.column("stretch"), own.column("doc").to_numpy(), starts, length)))
        if table.column("one")[0] == table.column("two")[0]:
            rows, starts, (_, owner, inside, group, _, age, earliest) = sides[0]
            if len(owner):
                again = (age["doc"] != earliest["doc"][group]) | (age["start"] != earliest["start"][group])
                found.append(_merged_windows(rows[owner[again]], starts[owner[again]] + inside[again], length))
        elif len(sides) == 2 and all(len(s[2][4]) for s in sides):
            # Merge the sorted strings of two blocks; of equal ones the later side repeats.
            left, right = (_strings(s[2][0], s[2][4], length) for s in sides)
            at = np.minimum(np.searchsorted(right, left), len(right) - 1)
            both = np.flatnonzero(right[at] == left)
            a, b = sides[0][2][6][both], sides[1][2][6][at[both]]
            sooner = (a["doc"] < b["doc"]) | ((a["doc"] == b["doc"]) & (a["start"] < b["start"]))
            later = (a["doc"] > b["doc"]) | ((a["doc"] == b["doc"]) & (a["start"] > b["start"]))
            for (rows, starts, (_, owner, inside, group, heads, *_)), groups in ((sides[0], both[later]), (sides[1], at[both][sooner])):
                repeat = np.zeros(len(heads), bool)
                repeat[groups] = True
                hit = repeat[group]
                found.append(_merged_windows(rows[owner[hit]], starts[owner[hit]] + inside[hit], length))
        spans = np.concatenate([*found, np.empty(0, _SPAN)])
        del sides
        release_memory()
        return pa.Table.from_batches([_batch([(REMOVED, *x) for x in _dealt(spans, spans["row"].copy(), parts)])])

    repeats = tasks.groupBy("shard", "one", "two").applyInArrow(compare, _PACKED)
    return gathered.where(f"kind = {REMOVED}").unionByName(repeats).select("part", "packed")


def _with_split_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone``, widened at its edges to whole UTF-8 characters."""
    wider = gone.copy()
    follows = lambda at: (data[at] & 0xC0) == 0x80
    edges = np.flatnonzero(gone[1:] != gone[:-1]) + 1
    split = edges[follows(edges)]
    at = split
    while len(at):
        wider[at] = True
        at = at[at + 1 < len(data)] + 1
        at = at[follows(at)]
    at = split - 1
    while len(at):
        wider[at] = True
        at = at[(at > 0) & follows(at)] - 1
    return wider


def remove_repeated_passages(documents: DataFrame, length: int = 100, whole_characters: bool = False) -> DataFrame:
    """Cut every byte out of the texts that a repeated string covers.

    ``documents`` needs ``doc_id`` and ``text``; all columns but ``text`` are
    kept.  A byte goes when some ``length``-byte string over it also starts earlier: in
    a document with a smaller ``doc_id``, or earlier in the same one.  Strings
    lie within one text and are judged on the input.  A null text is empty,
    rows that share an id count as one document, and null ids come last.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``
    (the remaining bytes; a cut can split a character, whose rest goes as well
    with ``whole_characters``); they replace given columns of these names.
    """
    names = [c for c in documents.columns if c not in ("text", "n_bytes", "n_removed", "n_spans", "kept")]
    keyed = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in names)).alias("given"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("row", F.xxhash64("doc_id", "text"))
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(8, -(-size // PART_BYTES))
    spans = repeated_spans(keyed, length, parts)

    schema = StructType([keyed.schema["given"]]).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    count = lambda flags, offsets: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    def cut_slice(part: pa.RecordBatch, removed: np.ndarray) -> pa.RecordBatch:
        data, offsets = text_bytes(part.column("text"))
        rows = part.column("row").to_numpy()
        # Spans name a row by its content; repeated rows all take them.
        order = np.argsort(rows, kind="stable")
        low, high = np.searchsorted(rows[order], removed["row"]), np.searchsorted(rows[order], removed["row"], "right")
        times = high - low
        span = np.repeat(np.arange(len(removed)), times)
        at = order[np.repeat(low, times) + np.arange(len(span)) - np.repeat(np.cumsum(times) - times, times)]
        edges = np.bincount(offsets[at] + removed["start"][span], minlength=len(data) + 1).astype(np.int32)
        edges -= np.bincount(offsets[at] + removed["end"][span], minlength=len(data) + 1).astype(np.int32)
        gone = np.cumsum(edges[:-1]) > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        bounds = offsets[:-1][np.diff(offsets) > 0]
        opens[bounds] = gone[bounds]
        dropped = _with_split_characters(data, gone) if whole_characters else gone
        kept = np.concatenate([[0], np.cumsum(np.diff(offsets) - count(dropped, offsets))]).astype(np.int32)
        left = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(kept.tobytes()), pa.py_buffer(data[~dropped].tobytes())])
        found = [part.column("given"), np.diff(offsets), count(gone, offsets), count(opens, offsets), left]
        return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in found], ["given", "n_bytes", "n_removed", "n_spans", "kept"])

    def cut(texts: pa.Table, packed: pa.Table) -> pa.Table:
        removed = _read(packed.column("packed"), _SPAN)
        batches = texts.to_batches() or [pa.RecordBatch.from_pylist([], texts.schema)]
        found = [cut_slice(part, removed) for batch in batches for part in (slices(batch, "text") if len(batch) else [batch])]
        release_memory()
        return pa.Table.from_batches(found)

    found = (
        keyed.withColumn("part", F.pmod("row", F.lit(parts)).cast("int")).groupBy("part").cogroup(spans.groupBy("part"))
        .applyInArrow(cut, schema)
    )
    return found.select(*(F.col("given").getField(c).alias(c) for c in names), "n_bytes", "n_removed", "n_spans", "kept")
