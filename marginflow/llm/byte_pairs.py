"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of every prefix of a piece of text ends in exactly one token, and
the encoding of the prefix before that token is its own encoding.  So one pass
over the piece suffices: an automaton reports all vocabulary tokens that end at
a position, and the one token that can stand next to the last token of the
prefix before it is stored.  Following these back-pointers from the end gives
the ids, without ever running the merge list.

Two tokens can stand next to each other when no merge would have joined them
across their border while they were built; that depends on the merge ranks
only and is remembered per pair.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.llm.arrays import slices

#: How byte-level vocabularies cut text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words remembered per worker; the memory is emptied and refilled beyond it.
REMEMBERED = 400_000
#: Stands for the last token of an empty prefix; larger than any id.
START = 1 << 30
#: Stands for the last token of a prefix that has no encoding, as it ends within a character.
NONE = -1


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PrefixEncoder:
    """Encodes and decodes with the vocabulary of a byte-level tokenizer file (its JSON text)."""

    def __init__(self, tokenizer_json: str):
        described = json.loads(tokenizer_json)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        vocabulary = {token: i for token, i in described["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in described.get("added_tokens", [])}
        self.special_cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.bytes_of = {i: as_bytes(t) for t, i in vocabulary.items() if t not in self.special}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}
        for at, merge in enumerate(described["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            whole = vocabulary[left + right]
            pair = vocabulary[left], vocabulary[right]
            self.rank.setdefault(pair, at)
            self.parts.setdefault(whole, pair)
            self.made.setdefault(whole, at)
        # A token that its own two parts cannot form is never produced.
        self._build({as_bytes(t): i for t, i in vocabulary.items() if t not in self.special and (i not in self.parts or self._forms(i))})
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _build(self, tokens: dict[bytes, int]) -> None:
        """The automaton of longest suffixes: a state per token prefix.

        ``moves[state]`` gives the state after each byte.  ``ends[state]`` lists the tokens that end there,
        longest first, each with its length and the tokens known to stand before it or not.
        """
        self.moves: list[dict[int, int]] = [{}]
        self.ends: list[tuple] = [()]
        self.length_of = [0] * (max(tokens.values(), default=0) + 1)
        by_depth: list[list[tuple[int, int, int]]] = []
        for raw, token in tokens.items():
            state = 0
            for depth, byte in enumerate(raw):
                after = self.moves[state].get(byte)
                if after is None:
                    after = self.moves[state][byte] = len(self.ends)
                    self.ends.append(())
                    self.moves.append({})
                    while len(by_depth) <= depth:
                        by_depth.append([])
                    by_depth[depth].append((state, byte, after))
                state = after
            self.length_of[token] = len(raw)
            self.ends[state] = ((token, len(raw), {START: True, NONE: False}),)
        self.shorter = [0] * len(self.ends)
        for level in by_depth:
            for state, byte, after in level:
                if state:
                    self.shorter[after] = self._fall(self.shorter[state], byte)
                self.ends[after] += self.ends[self.shorter[after]]

    def _fall(self, state: int, byte: int) -> int:
        """State after ``byte``, from the longest suffix that can be continued."""
        while (after := self.moves[state].get(byte)) is None:
            if not state:
                return 0
            state = self.shorter[state]
        return after

    def _forms(self, token: int) -> bool:
        """Whether merging the bytes of ``token`` gives the token itself.

        Its parts must survive next to each other until the token's own merge.
        """
        return self._apart(*self.parts[token], self.made[token])

    def _apart(self, left: int, right: int, until: int) -> bool:
        """No merge of rank below ``until`` joins the two tokens across their border."""
        left_gone = until
        while True:
            node, right_gone = right, until
            while True:
                rank = self.rank.get((left, node))
                # On equal ranks the leftmost pair merges first.
                if rank is not None and rank < left_gone and (rank < right_gone or rank == right_gone != until):
                    return False
                if node not in self.parts:
                    break
                right_gone, node = self.made[node], self.parts[node][0]
            if left not in self.parts:
                return True
            left_gone, left = self.made[left], self.parts[left][1]

    def encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of each piece as little-endian 32-bit integers.

        Pieces are taken in sorted order: what is stored for a prefix holds
        for all pieces that begin with it.
        """
        out = {}
        moves, ends, length_of, never = self.moves, self.ends, self.length_of, len(self.rank) + 1
        states, last, previous = [0], [START], b""
        for raw, piece in sorted((p.encode("utf-8"), p) for p in pieces):
            at = 0
            for x, y in zip(raw, previous):
                if x != y:
                    break
                at += 1
            del states[at + 1 :], last[at + 1 :]
            state = states[at]
            for byte in raw[at:]:
                at += 1
                step = moves[state]
                if byte in step:
                    state = step[byte]
                else:
                    state = step[byte] = self._fall(state, byte)
                for token, length, beside in ends[state]:
                    before = last[at - length]
                    if before not in beside:
                        beside[before] = self._apart(before, token, never)
                    if beside[before]:
                        break
                else:
                    token = NONE
                states.append(state)
                last.append(token)
            ids = []
            while at:
                token = last[at]
                ids.append(token)
                at -= length_of[token]
            ids.reverse()
            out[piece] = array("i", ids).tobytes()
            previous = raw
        return out

    def encode_run(self, text: str) -> bytes:
        """Ids of ordinary text, cut into pieces."""
        pieces = PIECES.findall(text)
        self.pieces.update(self.encode_pieces(set(pieces).difference(self.pieces)))
        return b"".join(map(self.pieces.__getitem__, pieces))

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words that follow a single space."""
        cut, plain = {}, []
        for word in words:
            if word.isalpha():
                plain.append(" " + word)
            elif word[-1:] in (",", ".") and word[:-1].isalpha():
                cut[word] = [" " + word[:-1], word[-1]]
            elif word and not word[0].isspace():
                cut[word] = PIECES.findall(" " + word)
        known = self.pieces
        known.update(self.encode_pieces(set(plain).union(*cut.values()).difference(known)))
        self.words.update({piece[1:]: known[piece] for piece in plain})
        self.words.update({word: b"".join(map(known.__getitem__, pieces)) for word, pieces in cut.items()})

    def forget(self) -> None:
        """Drop what is remembered of words, which grows with the texts."""
        self.pieces.clear()
        self.words.clear()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts.

        A single space before a solid character always starts a new piece, so
        texts are cut there and each distinct word is encoded once.  Texts with
        special tokens or with white space around a space are cut by the full
        pattern instead.
        """
        cut = [text.split(" ") for text in texts]
        new = set().union(*(words[1:] for words in cut))
        if max(len(self.pieces), len(self.words)) > REMEMBERED:
            self.forget()
        self._learn(new.difference(self.words))
        out = []
        for text, words in zip(texts, cut, strict=True):
            if self.special_cut and any(token in text for token in self.special):
                runs = self.special_cut.split(text)
                out.append(b"".join(array("i", [self.special[r]]).tobytes() if r in self.special else self.encode_run(r) for r in runs))
                continue
            try:
                out.append(self.encode_run(words[0]) + b"".join(map(self.words.__getitem__, words[1:])))
            except KeyError:
                out.append(self.encode_run(text))
        return out

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Texts of the id ranges between ``bounds``; broken UTF-8 becomes U+FFFD, unknown ids nothing."""
        if not hasattr(self, "flat"):
            known = [self.bytes_of.get(i, b"") for i in range(max(self.bytes_of) + 2)]
            self.flat = np.frombuffer(b"".join(known), np.uint8)
            self.lengths = np.array([len(b) for b in known])
            self.starts = np.cumsum(self.lengths) - self.lengths
        ids = np.where((ids < 0) | (ids >= len(self.lengths)), len(self.lengths) - 1, ids)
        lengths = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        raw = self.flat[np.arange(ends[-1]) + np.repeat(self.starts[ids] - ends[:-1], lengths)].tobytes()
        at = ends[bounds]
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:], strict=True)]


_encoders: dict[int, PrefixEncoder] = {}


def _encoder(tokenizer_json: str) -> PrefixEncoder:
    """The worker's encoder for a tokenizer, built once."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = PrefixEncoder(tokenizer_json)
    return _encoders[key]


def encode_documents(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids`` (null text: no ids).

    ``tokenizer_json`` is the content of a byte-level tokenizer file.  Its
    special tokens are recognised in the text; none are added.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                bounds = np.concatenate([[0], np.cumsum([len(b) // 4 for b in ids])]).astype(np.int32)
                values = pa.Array.from_buffers(pa.int32(), int(bounds[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds), values)], ["doc_id", "ids"]
                )

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Texts of id arrays: replaces column ``ids`` by ``text``, keeps all others (null ids: null text)."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)
    kept = [c for c in encoded.columns if c != "ids"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part.column("ids")
                lengths = np.asarray(ids.value_lengths().fill_null(0))
                texts = encoder.decode(ids.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lengths)]))
                text = pa.array(texts, pa.string(), mask=np.asarray(ids.is_null()))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), text], [*kept, "text"])

    schema = encoded.select(*kept, F.lit("").alias("text")).schema
    return encoded.mapInArrow(decode, schema)


def encoding_digests(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Per document: number of tokens, SHA-256 of its ids, and of the text they decode to.

    The ids are hashed as decimal numbers joined by commas.  A null text is an
    empty one: no tokens, and the digests of an empty text.  Repeated rows all
    stay.  Ids are hashed and decoded where they are made, so none leaves its task.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    digest = lambda raw: hashlib.sha256(raw).hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        decimals = np.array([b"%d," % i for i in range(max(encoder.bytes_of) + 1)], object)
        for batch in batches:
            for part in slices(batch, "text"):
                encoded = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                ids = np.frombuffer(b"".join(encoded), np.int32)
                bounds = np.concatenate([[0], np.cumsum([len(b) // 4 for b in encoded])])
                shown = decimals[ids].tolist()
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").cast(pa.int64()), pa.array(np.diff(bounds).astype(np.int64)),
                    pa.array([digest(b"".join(shown[a:b])[:-1]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]),
                    pa.array([digest(text.encode()) for text in encoder.decode(ids, bounds)]),
                ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select("doc_id", "text").mapInArrow(digests, schema)
