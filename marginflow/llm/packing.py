"""Packing of tokenized documents into training sequences of one length.

A document is cut into full sequences and one remainder.  Remainders are packed
as a cutting-stock problem: only the histogram of their lengths reaches the
driver, where a linear program over packing patterns is solved by column
generation.  The dual prices of the lengths feed a knapsack, whose best filling
is the next pattern, until no pattern improves the bound.  Pattern counts are
rounded down and what is left is packed best-fit.

The result is a small table of rank ranges per length class.  Spark ranks the
remainders within their class and looks up the sequence of each rank, so the
documents never pass through the driver.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from marginflow.llm.arrays import release_memory, slices
from marginflow.llm.components import saved

#: Remainders are classed by length in steps of so many tokens.
STEP = 4
#: Stop generating patterns when the plan is this close to the best possible.
GAP = 0.001
#: Patterns tried at most.  Every plan packs all items; further rounds only save padding.
ROUNDS = 400
#: Ranks are counted in so many parts of each length class, to split a hot class.
PARTS = 64
REMEMBERED = 500_000

#: Letters of Latin-1, which have no other normal form and lower-case one by one, and marks that may end a word.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
MARKS = string.punctuation.replace("'", "")


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of classes 1..n with total size within ``capacity``."""
    best, chosen = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for size in range(1, capacity + 1):
        n = min(size, len(values))
        worth = best[size - n : size][::-1] + values[:n]
        at = int(worth.argmax())
        best[size], chosen[size] = worth[at], at + 1
        if best[size - 1] >= best[size]:
            best[size], chosen[size] = best[size - 1], 0
    counts, left = np.zeros(len(values), np.int64), capacity
    while left > 0:
        if chosen[left]:
            counts[chosen[left] - 1] += 1
            left -= chosen[left]
        else:
            left -= 1
    return float(best[capacity]), counts


def greedy_patterns(needed: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A first plan: one pattern per size, as columns, and how often each is used.

    Each pattern takes the largest sizes that still fit and is used until one
    of its sizes runs out.  Later patterns lack that size, so the columns are
    independent and can start the linear program.
    """
    n = len(sizes)
    columns, amounts = np.zeros((n, n)), np.zeros(n)
    left = needed.astype(float)
    for _ in range(n):
        open_ = np.flatnonzero(left > 1e-9)
        if not len(open_):
            break
        pattern, room = np.zeros(n), capacity
        for i in open_[::-1]:
            if sizes[i] <= room:
                pattern[i] = min(room // sizes[i], max(1, left[i]) // 1)
                room -= int(pattern[i]) * sizes[i]
        used = np.full(n, np.inf)
        used[pattern > 0] = left[pattern > 0] / pattern[pattern > 0]
        out = int(used.argmin())
        columns[:, out], amounts[out] = pattern, used[out]
        left = np.maximum(left - pattern * used[out], 0)
        left[out] = 0
    for i in np.flatnonzero(columns.diagonal() == 0):  # ran out together with another size
        columns[i, i] = capacity // sizes[i]
    return columns, amounts


def _product(matrix: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Matrix times vector without the threads of the linear algebra library, which can hang beside a JVM."""
    return np.einsum("ij,j->i", matrix, column)


def _exchange(inverse: np.ndarray, change: np.ndarray, out: int) -> None:
    """Update the inverse in place for a new column ``out``, given as its product with the inverse."""
    pivot = inverse[out] / change[out]
    inverse -= np.outer(change, pivot)
    inverse[out] = pivot


def pack_histogram(needed: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that every item is packed exactly once.

    ``needed[i]`` items have size ``i + 1``.  A pattern counts its items per size.
    """
    needed = needed.astype(np.int64)
    sizes = np.arange(1, len(needed) + 1)
    present = np.flatnonzero(needed)
    if not len(present):
        return []
    columns, amounts = greedy_patterns(needed[present], sizes[present], capacity)
    # The columns are triangular in the order in which their sizes ran out, so no pivot is zero.
    inverse = np.eye(len(present))
    for i in range(len(present)):
        _exchange(inverse, _product(inverse, columns[:, i]), i)
    # Prices proportional to size are feasible, and their bound is the plain volume.
    # New patterns are priced near the best known prices, which keeps them full.
    center = sizes[present] / capacity
    bound, pull = center @ needed[present], 0.9
    for _ in range(ROUNDS):
        if bound >= amounts.sum() * (1 - GAP):
            break
        prices = inverse.sum(0)
        values = np.zeros(len(needed))
        values[present] = np.maximum(pull * center + (1 - pull) * prices, 0)
        worth, pattern = best_pattern(values, capacity)
        if values @ needed / worth > bound:
            center, bound = values[present] / worth, values @ needed / worth
        if prices @ pattern[present] <= 1 + 1e-9:
            if pull == 0:
                break
            pull = pull - 0.3 if pull > 0.3 else 0
            continue
        pull = 0.9
        entering = pattern[present].astype(float)
        change = _product(inverse, entering)
        usable = change > 1e-9
        ratios = np.full(len(present), np.inf)
        ratios[usable] = amounts[usable] / change[usable]
        out = int(ratios.argmin())
        step = ratios[out]
        amounts = amounts - step * change
        amounts[out] = step
        _exchange(inverse, change, out)
        columns[:, out] = entering
    plan, left = [], needed.copy()
    for i in np.argsort(-amounts):
        pattern = np.zeros(len(needed), np.int64)
        pattern[present] = columns[:, i].astype(np.int64)
        used = int(min(amounts[i] + 1e-6, *(left[pattern > 0] // pattern[pattern > 0])))
        if used > 0:
            plan.append((pattern, used))
            left -= pattern * used
    # Best fit for the rest: each item goes where the least room remains.
    rooms: list[tuple[int, int]] = []
    extra: list[np.ndarray] = []
    for i in np.flatnonzero(left)[::-1]:
        for _ in range(left[i]):
            at = bisect_left(rooms, (i + 1, -1))
            if at < len(rooms):
                room, where = rooms.pop(at)
            else:
                room, where = capacity, len(extra)
                extra.append(np.zeros(len(needed), np.int64))
            extra[where][i] += 1
            room -= i + 1
            rooms.insert(bisect_left(rooms, (room, where)), (room, where))
    return plan + [(pattern, 1) for pattern in extra]


class WordTokens(dict):
    """Ids of whole texts by a tokenizer that drops white space.

    As a mapping it gives the ids of a word, which is encoded when first asked for.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merges = self.tokenizer.model
        self.codes = [np.uint32(i).astype("<u4").tobytes() for i in range(max(self.tokenizer.get_vocab().values(), default=0) + 1)]
        self.parts: dict[str, bytes] = {}
        self.plain = re.compile(f"([{LETTERS}]+)([{re.escape(MARKS)}]*)")
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(33, 256)}
        self.direct = self._takes_plain_words()

    def _takes_plain_words(self) -> bool:
        """Whether the tokenizer lower-cases letters, splits off marks and spells both as bytes.

        Such words can go straight to its merges, past its slower first steps.
        """
        letters = "".join(filter(self.plain.fullmatch, map(chr, range(256))))
        first, then = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if first is None or then is None or first.normalize_str(letters + MARKS) != letters.lower() + MARKS:
            return False
        split = [part for part, _ in then.pre_tokenize_str(letters.lower() + MARKS)]
        return split == [letters.lower().translate(self.spelling), MARKS]

    def _part(self, text: str) -> bytes:
        """Ids of lower-case letters, or of marks."""
        found = self.parts.get(text)
        if found is None:
            spelled = text if text.isascii() else text.translate(self.spelling)
            found = self.parts[text] = b"".join([self.codes[t.id] for t in self.merges.tokenize(spelled)])
        return found

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        plain = self.plain.fullmatch(word) if self.direct else None
        if plain:
            letters, marks = plain.groups()
            found = self._part(letters.lower())
            if marks:
                found += self._part(marks)
        else:
            found = self._whole(word)
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        if len(self) > REMEMBERED:
            self.clear()
        if len(self.parts) > REMEMBERED:
            self.parts.clear()
        # Separators U+001C to U+001F split words in Python but not in the tokenizer.
        if any(s in text for s in self.special) or any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.split()))


_tokens: dict[int, WordTokens] = {}


def document_pieces(documents: DataFrame, tokenizer_json: str, length: int, end_id: int, remember: bool = True) -> DataFrame:
    """Full sequences and the remainder of every document, each with the CRC-32 of its ids.

    With ``remember``, workers keep the ids of words for their next task.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(shared.value.encode())
        if key not in _tokens:
            _tokens[key] = WordTokens(shared.value)
        tokenizer = _tokens[key]
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    raw = tokenizer.encode(text or "") + end
                    for at in range(0, len(raw), 4 * length):
                        piece = raw[at : at + 4 * length]
                        rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(raw) // 4))
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
        if not remember:
            _tokens.clear()
            release_memory()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    )


def pack_documents(documents: DataFrame, tokenizer_json: str, length: int = 2048, end_id: int = 1, remember: bool = True) -> DataFrame:
    """Place every token of every document in a sequence of at most ``length`` tokens.

    ``documents`` needs ``doc_id`` and ``text`` (null: empty).  A document is
    its ids, without special tokens, followed by ``end_id``.  Returns one row
    per piece: ``doc_id``, ``start`` (ids before it in its document),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there).  Pieces
    lie in a sequence without gaps; repeated rows are packed each on its own.
    Without ``remember``, workers leave their memory to the jobs that follow.
    """
    spark = documents.sparkSession
    pieces = saved(
        document_pieces(documents, tokenizer_json, length, end_id, remember)
        .withColumn("kind", F.ceil(F.col("length") / STEP).cast("int"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(PARTS)).cast("int"))
    )
    counts = pieces.groupBy("kind", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("kind").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    histogram = np.zeros(-(-length // STEP), np.int64)
    for row in pieces.groupBy("kind").count().collect():  # one row per length class
        histogram[row["kind"] - 1] = row["count"]
    ranges, sequence, taken = [], 0, np.zeros(len(histogram), np.int64)
    for pattern, used in pack_histogram(histogram, length // STEP):
        for i in np.flatnonzero(pattern):
            total = int(pattern[i]) * used
            ranges.append((int(i) + 1, int(taken[i]), int(taken[i]) + total, sequence, int(pattern[i])))
            taken[i] += total
        sequence += used
    places = spark.createDataFrame(ranges, "kind int, first long, last long, sequence long, each long")
    order = Window.partitionBy("kind", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = pieces.withColumn("at", F.row_number().over(order) - 1).join(counts.select("kind", "part", "before"), ["kind", "part"])
    ranked = ranked.withColumn("rank", F.col("at") + F.col("before"))
    # At most a few ranges per length class and pattern, whatever the number of documents.
    placed = ranked.join(F.broadcast(places), "kind").where("rank >= first and rank < last")
    placed = placed.withColumn("sequence_id", (F.col("sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("each"))).cast("long"))
    inside = Window.partitionBy("sequence_id").orderBy("kind", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(inside), F.lit(0)).cast("long").alias("offset"),
    )
