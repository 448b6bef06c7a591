"""Alignment of the tokens that two tokenizers make of the same texts.

Tokenizer A is a byte-level one, tokenizer B a piece one that puts a space
before each text.  Both cut the same bytes, so their tokens are aligned by the
byte offsets at which a token of each ends.  The common offsets are found by
galloping: every end of the shorter list is looked up in the longer one by
steps of doubled width, then by halving the last step.  Common ends slice both
token lists into groups, whose sizes are the differences of successive ranks.

How often two ids are linked is counted over all documents.  Each document
then looks its links up: the pairs that hold more than COMMON of all links are
fewer than 1 / COMMON, so they are sent to every task; the others, none of them
frequent, are joined.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marginflow.llm.arrays import slices
from marginflow.llm.byte_pairs import PIECES, byte_letters
from marginflow.llm.components import saved

COMMON = 1e-5
#: Neighbouring searches that start at the same place.
RUN = 32
#: Words remembered by a task before it starts afresh.
REMEMBERED = 300_000
#: Links counted at a time.
COUNTED = 4_000_000
#: White space that a pattern with look-ahead should not run over.
_LONG_SPACE = regex.compile(r"\s{5000}")


class _Tokens:
    """Bytes of a vocabulary's tokens, joined for whole id arrays."""

    def __init__(self, tokens: list[bytes]):
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def joined(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        before = np.cumsum(lengths) - lengths
        return self.flat[np.arange(lengths.sum()) + np.repeat(self.starts[ids] - before, lengths)]


class TokenizerPair:
    """Both tokenizers, from the content of their files."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        described = json.loads(byte_level_json)
        letters = byte_letters()
        special = {t["content"] for t in described.get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in t): i for t, i in described["model"]["vocab"].items() if t not in special}
        self._fast = tiktoken.Encoding("ranks", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
        self._sturdy = Tokenizer.from_str(byte_level_json)
        self._sturdy.encode_special_tokens = True
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        known = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            known[i] = token
        self.a = _Tokens(known)
        pieces = range(self._pieces.get_piece_size())
        self.b = _Tokens([self._piece(i) for i in pieces])
        self._by_word = not any("▁" in self._pieces.id_to_piece(i).lstrip("▁") for i in pieces)
        self.words: dict[str, tuple[bytes, bytes]] = {}

    def _piece(self, i: int) -> bytes:
        piece = self._pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def _whole(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Ids of texts, each after a space, as 32-bit integers."""
        out = []
        for text, b in zip(texts, self._pieces.encode(texts, num_threads=1), strict=True):
            if len(text) > 5000 and _LONG_SPACE.search(text):
                a = self._sturdy.encode(" " + text, add_special_tokens=False).ids
            else:
                a = self._fast.encode_ordinary(" " + text)
            out.append((array("i", a).tobytes(), array("i", b).tobytes()))
        return out

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Ids of both tokenizers for each text after a space; empty texts have none.

        Both end a token before a single space that a solid character follows,
        so words between such spaces are encoded once and remembered.
        """
        if len(self.words) > REMEMBERED:
            self.words.clear()
        cut = [t.split(" ") if self._by_word else [""] for t in texts]
        new = [w for w in set().union(*cut).difference(self.words) if w and not w[0].isspace()]
        self.words.update(zip(new, self._whole(new), strict=True))
        a, b = [], []
        for text, words in zip(texts, cut, strict=True):
            try:
                found = list(map(self.words.__getitem__, words))
            except KeyError:
                found = self._whole([text]) if text else []
            a.append(b"".join([ids for ids, _ in found]))
            b.append(b"".join([ids for _, ids in found]))
        return a, b


def gallop(sought: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of the last of ``values`` that is not above each sought one, 0 if there is none.

    Both are sorted.  Every search starts where the one at the head of its run ended.
    """
    if not len(sought):
        return np.empty(0, np.int64)
    low = np.zeros(len(sought), np.int64)
    if len(sought) > RUN:
        low = np.repeat(gallop(sought[::RUN], values), RUN)[: len(sought)]
    high = low + 1
    moving, step = np.arange(len(sought)), 1
    while True:
        ahead = high[moving]
        inside = ahead < len(values)
        moving, ahead = moving[inside], ahead[inside]
        beyond = values[ahead] <= sought[moving]
        moving, ahead = moving[beyond], ahead[beyond]
        if not len(moving):
            break
        low[moving] = ahead
        step *= 2
        high[moving] = ahead + step
    high = np.minimum(high, len(values))
    wide = np.flatnonzero(high - low > 1)
    while len(wide):
        middle = (low[wide] + high[wide]) // 2
        right = values[middle] <= sought[wide]
        low[wide[right]] = middle[right]
        high[wide[~right]] = middle[~right]
        wide = wide[high[wide] - low[wide] > 1]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b``, both sorted, of the values that stand in both."""
    if len(a) > len(b):
        right, left = common_ends(b, a)
        return left, right
    if not len(a):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    place = gallop(a, b)
    hit = np.flatnonzero(b[place] == a)
    return hit, place[hit]


class _Side:
    """Ids of all texts in one array, with their bounds and byte lengths."""

    def __init__(self, tokens: _Tokens, ids: list[bytes]):
        self.tokens = tokens
        self.counts = np.array([len(i) // 4 for i in ids], np.int64)
        self.ids = np.frombuffer(b"".join(ids), np.int32).astype(np.int64)

    def keep(self, usable: np.ndarray) -> None:
        """Empty the texts that are not usable."""
        self.ids = self.ids[np.repeat(usable, self.counts)]
        self.counts = np.where(usable, self.counts, 0)

    def bounds(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.counts)])

    def ends(self) -> np.ndarray:
        return np.cumsum(self.tokens.lengths[self.ids])


class Alignment:
    """Token ids of some texts and the places where both tokenizers end a token.

    Texts that are empty, or that either tokenizer does not give back byte by
    byte with one space before, have no tokens.
    """

    def __init__(self, pair: TokenizerPair, texts: list[str | None]):
        raw = [(" " + t).encode() if t else b"" for t in texts]
        sizes = np.array([len(r) for r in raw], np.int64)
        a, b = pair.encode([t or "" for t in texts])
        sides = _Side(pair.a, a), _Side(pair.b, b)
        usable = np.ones(len(texts), bool)
        for side in sides:
            before = np.concatenate([[0], side.ends()])[side.bounds()]
            usable &= np.diff(before) == sizes
        expected = np.frombuffer(b"".join(r for r, ok in zip(raw, usable, strict=True) if ok), np.uint8)
        ends = np.cumsum(np.where(usable, sizes, 0))
        for side in sides:
            side.keep(usable)
            wrong = np.flatnonzero(side.tokens.joined(side.ids) != expected)
            usable[np.searchsorted(ends, wrong, "right")] = False
        for side in sides:
            side.keep(usable)
        (self.a, self.a_bounds), (self.b, self.b_bounds) = ((side.ids, side.bounds()) for side in sides)
        # Offsets run on over all texts, so they are sorted as a whole.
        self.a_last, self.b_last = common_ends(*(side.ends() for side in sides))
        self.group_bounds = np.searchsorted(self.a_last, self.a_bounds)

    def shown(self, a_names: np.ndarray, b_names: np.ndarray) -> list[bytes]:
        """Groups of each text as ``a1,a2|b1;a3|b2,b3``.

        ``a_names`` and ``b_names`` hold every id with a comma, then every id
        with the sign that closes its side of a group.
        """
        if not len(self.a):
            return [b""] * (len(self.a_bounds) - 1)
        a_sizes, b_sizes = np.diff(self.a_last, prepend=-1), np.diff(self.b_last, prepend=-1)
        a_code, b_code = self.a.copy(), self.b.copy()
        a_code[self.a_last] += len(a_names) // 2
        b_code[self.b_last] += len(b_names) // 2
        out = np.empty(len(self.a) + len(self.b), object)
        out[np.arange(len(self.a)) + np.repeat(self.b_last + 1 - b_sizes, a_sizes)] = a_names[a_code]
        out[np.arange(len(self.b)) + np.repeat(self.a_last + 1, b_sizes)] = b_names[b_code]
        out = out.tolist()
        bounds = (self.a_bounds + self.b_bounds).tolist()
        return [b"".join(out[s:e])[:-1] for s, e in zip(bounds, bounds[1:])]


def _names(size: int, closing: str) -> np.ndarray:
    return np.array([f"{i}{sign}".encode() for sign in (",", closing) for i in range(size)], object)


_pairs: dict[int, TokenizerPair] = {}


def _pair(shared) -> TokenizerPair:
    """The worker's tokenizers, built once."""
    key = hash(shared.value)
    if key not in _pairs:
        _pairs.clear()
        _pairs[key] = TokenizerPair(*shared.value)
    return _pairs[key]


def token_groups(documents: DataFrame, byte_level_json: str, piece_model: bytes) -> DataFrame:
    """Aligned token ids of every text: ``doc_id``, ``a`` and ``b``.

    ``a[i]`` and ``b[i]`` are the ids of group ``i``.  See :class:`Alignment` for
    texts without tokens; repeated rows all stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast((byte_level_json, piece_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = Alignment(_pair(shared), part.column("text").to_pylist())
                sides = []
                for ids, last in ((found.a, found.a_last), (found.b, found.b_last)):
                    inner = pa.ListArray.from_arrays(pa.array(np.r_[0, last + 1], pa.int32()), pa.array(ids, pa.int32()))
                    sides.append(pa.ListArray.from_arrays(pa.array(found.group_bounds, pa.int32()), inner))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), *sides], ["doc_id", "a", "b"])
        _pair(shared).words.clear()

    return documents.select("doc_id", "text").mapInArrow(align, "doc_id long, a array<array<int>>, b array<array<int>>")


def alignment_report(documents: DataFrame, byte_level_json: str, piece_model: bytes) -> DataFrame:
    """How the tokens of every document align, and how usual its links are.

    A link is a pair of tokens, one of each tokenizer, that end together; its
    count is the number of links with the same two ids in all documents.  Per
    row of ``documents``: ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), ``n_groups``
    and ``n_links``; ``n_best``, the links whose count is the highest of their B id;
    ``count_sum`` over the links; and ``groups_sha256`` (see :meth:`Alignment.shown`).
    Documents without tokens have zeros and an empty digest.  Repeated rows all
    stay and all count.
    """
    context = documents.sparkSession.sparkContext
    shared = context.broadcast((byte_level_json, piece_model))
    b_size = TokenizerPair(byte_level_json, piece_model).b.lengths.size
    packed = np.dtype("<u4" if b_size * len(json.loads(byte_level_json)["model"]["vocab"]) < 2**32 else "<u8")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(shared)
        a_names, b_names = _names(pair.a.lengths.size, "|"), _names(b_size, ";")
        for batch in batches:
            for part in slices(batch, "text"):
                found = Alignment(pair, part.column("text").to_pylist())
                links = (found.a[found.a_last] * b_size + found.b[found.b_last]).astype(packed)
                groups = np.diff(found.group_bounds)
                digests = [hashlib.sha256(g).hexdigest() if g else "" for g in found.shown(a_names, b_names)]
                bytes_at = pa.py_buffer((found.group_bounds * packed.itemsize).astype(np.int32).tobytes())
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").cast(pa.int64()), pa.array(np.diff(found.a_bounds)), pa.array(np.diff(found.b_bounds)),
                    pa.array(groups), pa.array(digests),
                    pa.Array.from_buffers(pa.binary(), len(groups), [None, bytes_at, pa.py_buffer(links.tobytes())]),
                ], ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])
        pair.words.clear()

    aligned = saved(documents.select("doc_id", "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
    ))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                waiting.append(b"".join(batch.column("links").to_pylist()))
                size += len(waiting[-1]) // packed.itemsize
            if size > COUNTED or (batch is None and size):
                pairs, times = np.unique(np.frombuffer(b"".join(waiting), packed), return_counts=True)
                waiting, size = [], 0
                yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(times)], ["pair", "times"])

    counts = aligned.select("links").mapInArrow(count, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    # A B id has at most as many pairs as tokenizer A has tokens.
    highest = F.max("times").over(Window.partitionBy(F.expr(f"pair % {b_size}")))
    counts = saved(counts.withColumn("best", (F.col("times") == highest).cast("long")))
    total = counts.agg(F.sum("times")).first()[0] or 0
    rows = counts.where(F.col("times") > total * COMMON).orderBy("pair").collect()
    common = context.broadcast(tuple(np.array([r[c] for r in rows] + [end], np.int64) for c, end in (("pair", 2**62), ("times", 0), ("best", 0))))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, best = common.value
        for batch in batches:
            bounds = np.concatenate([[0], np.cumsum(batch.column("n_groups").to_numpy())])
            links = np.frombuffer(b"".join(batch.column("links").to_pylist()), packed).astype(np.int64)
            at = np.searchsorted(pairs, links)
            known = pairs[at] == links
            summed = lambda values: np.diff(np.concatenate([[0], np.cumsum(np.where(known, values[at], 0))])[bounds])
            left = np.concatenate([[0], np.cumsum(~known)])[bounds].astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in kept), pa.array(summed(times)), pa.array(summed(best)),
                pa.ListArray.from_arrays(pa.array(left), pa.array(links[~known])),
            ], [*kept, "count_sum", "n_best", "others"])

    numbered = aligned.withColumn("row", F.monotonically_increasing_id())
    kept = [c for c in numbered.columns if c != "links"]
    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, row long, count_sum long, n_best long, others array<long>"
    seen = numbered.mapInArrow(look_up, schema)
    others = (
        seen.select("row", F.explode("others").alias("pair")).join(counts, "pair")
        .groupBy("row").agg(F.sum("times").alias("more"), F.sum("best").alias("more_best"))
    )
    return seen.join(others, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
