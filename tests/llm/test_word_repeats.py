"""Repeated word passages against a brute-force search.  All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from marginflow.llm import word_repeats
from marginflow.llm.word_repeats import holders, remove_repeated_words

SCHEMA = "doc_id long, text string, kept string, `a.b` string"


def _expected(rows, length):
    cut = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text, *_ in rows]
    docs = [2**63 - 1 if doc is None else doc for doc, *_ in rows]
    first = {}
    for doc, words in zip(docs, cut):
        for at in range(len(words) - length + 1):
            window = tuple(words[at : at + length])
            first[window] = min(first.get(window, doc), doc)
    out = []
    for (given, *_), doc, words in zip(rows, docs, cut):
        gone = set()
        for at in range(len(words) - length + 1):
            if first[tuple(words[at : at + length])] < doc:
                gone.update(range(at, at + length))
        out.append((given, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def _rows(seed, length):
    random.seed(seed)
    vocabulary = [f"w{i}" for i in range(30)] + ["é", "the", "the", "the"]
    some = lambda n: random.choices(vocabulary, k=n)
    passages = [some(random.randrange(length - 2, 3 * length)) for _ in range(8)] + [["x"] * 2 * length, ["a", "b"] * length]
    texts = []
    for _ in range(60):
        parts = [random.choice([some(random.randrange(0, 30)), random.choice(passages)]) for _ in range(random.randrange(1, 5))]
        texts.append(random.choice([" ", "\n", " \t "]).join(word for part in parts for word in part))
    texts += [texts[0], None, "", "  \n", "one", "x " * 5 * length, "the " * 3000, texts[3] + " end", texts[3]]
    rows = [(100 - i if i % 9 else None, text, "clash", None) for i, text in enumerate(texts)]
    return rows + [rows[2], (rows[4][0], texts[7], None, "v"), (rows[4][0], texts[8], None, "v")]


@pytest.mark.parametrize(("seed", "length", "hot"), [(1, 10, 1e-3), (2, 50, 1e-3), (3, 17, 0.02)])
def test_result_equals_brute_force(spark, monkeypatch, seed, length, hot):
    monkeypatch.setattr(word_repeats, "HOT", hot)
    rows = _rows(seed, length)
    got = remove_repeated_words(spark.createDataFrame(rows, SCHEMA).repartition(4), length).collect()
    assert set(got[0].asDict()) == {"doc_id", "a.b", "n_words", "n_removed", "kept"}
    assert sorted(map(str, ((r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in got))) == sorted(map(str, _expected(rows, length)))


def test_no_documents_give_no_rows(spark):
    assert remove_repeated_words(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("length", [2, 7, 50])
def test_equal_windows_are_held_by_equal_symbols(length):
    random.seed(length)
    for letters in (2, 3, 20, 400):
        names = np.array(random.choices(range(1, letters + 1), k=3000), np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        names[200 : 200 + 3 * length] = names[900 : 900 + 3 * length] = names[1]
        names[1500:1700] = names[2500:2700]
        texts = np.sort(np.array(random.choices(range(12), k=3000)))
        symbol, first = holders(names, texts, length)
        seen = {}
        for at in range(len(names) - length + 1):
            if texts[at] == texts[at + length - 1]:
                held = int(symbol[at]), int(first[at]) - at
                assert seen.setdefault(names[at : at + length].tobytes(), held) == held
                assert 0 <= held[1] < length
