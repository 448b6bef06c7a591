"""Aligned tokens against a plain loop over both token lists.  All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marginflow.llm import token_alignment
from marginflow.llm.token_alignment import alignment_report, common_ends, token_groups

SCHEMA = "doc_id long, text string, a string, row string"


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def tokenizers(files):
    a_tokens = Tokenizer.from_str(files[0])
    a_tokens.encode_special_tokens = True
    return a_tokens, sentencepiece.SentencePieceProcessor(model_proto=files[1])


def _texts():
    random.seed(3)
    words = ["tokenizer", "Überfluss", "an", "example", "of", "alignment", "12345", "naïve", "日本語", "\n\n", "  ", "don't", "<|endoftext|>", "<s>", "🙂", "line\n", "a\n\nb", "\u0085x"]
    texts = [" ".join(random.choices(words, k=random.randrange(1, 60))) for _ in range(60)]
    texts += ["", None, " ", "x", "a ▁ b", " " * 6000 + "end", "word " * 30_000, "\u0000", "é", texts[0]]
    return [(None if i == 7 else i, t, "clash", None) for i, t in enumerate(texts)] + [(3, texts[3], None, None)]


def _aligned(tokenizers, text):
    """Groups of one text, by walking both lists of ends."""
    a_tokens, b_tokens = tokenizers
    if not text:
        return [], 0, 0
    raw = (" " + text).encode()
    a = a_tokens.encode(" " + text, add_special_tokens=False)
    b = b_tokens.encode(text)
    letters = token_alignment.byte_letters()
    a_bytes = [bytes(letters[c] for c in t) for t in a.tokens]
    b_bytes = [bytes([int(p[3:5], 16)]) if b_tokens.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b_tokens.id_to_piece(i)) for i in b)]
    if b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
        return [], 0, 0
    ids, groups, at_a, at_b, i, j = a.ids, [([], [])], 0, 0, 0, 0
    while i < len(a_bytes) or j < len(b_bytes):
        if at_a <= at_b:
            groups[-1][0].append(ids[i])
            at_a, i = at_a + len(a_bytes[i]), i + 1
        else:
            groups[-1][1].append(b[j])
            at_b, j = at_b + len(b_bytes[j]), j + 1
        if at_a == at_b and i < len(a_bytes):
            groups.append(([], []))
    return groups, i, j


@pytest.mark.parametrize("common", [1e-5, 2e-2, 1.0])
def test_report_equals_a_plain_walk(spark, files, tokenizers, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON", common)
    rows = _texts()
    plain = [_aligned(tokenizers, text) for _, text, *_ in rows]
    links = [[(a[-1], b[-1]) for a, b in groups] for groups, *_ in plain]
    counts = Counter(pair for one in links for pair in one)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    expected = []
    for (doc, *_), (groups, n_a, n_b), one in zip(rows, plain, links, strict=True):
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        digest = hashlib.sha256(shown.encode()).hexdigest() if groups else ""
        expected.append((doc, n_a, n_b, len(groups), len(one), sum(counts[p] == best[p[1]] for p in one), sum(counts[p] for p in one), digest))
    got = alignment_report(spark.createDataFrame(rows, SCHEMA).repartition(3), *files).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_groups_hold_all_ids(spark, files, tokenizers):
    rows = _texts()[:12] + [(99, None, None, None)]
    got = {r["doc_id"]: r for r in token_groups(spark.createDataFrame(rows, SCHEMA), *files).collect()}
    for doc, text, *_ in rows:
        assert list(zip(got[doc]["a"], got[doc]["b"])) == _aligned(tokenizers, text)[0]


def test_no_documents_give_no_rows(spark, files):
    assert alignment_report(spark.createDataFrame([], SCHEMA), *files).collect() == []


def test_common_ends_equal_set_intersection():
    random.seed(5)
    for size in (1, 5, 100, 5000):
        for _ in range(20):
            a, b = (np.array(sorted(random.sample(range(2 * size), random.randrange(0, size + 1))), np.int64) for _ in range(2))
            left, right = common_ends(a, b)
            assert a[left].tolist() == b[right].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
