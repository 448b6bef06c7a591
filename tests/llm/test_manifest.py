"""The dataset manifest against a plain hash tree.  All rows are made up for the tests."""

import hashlib
import zlib

import pytest

from marginflow.llm.manifest import tamper_report

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, path string"


def _h(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text):
    return _h("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], row[2], row[3], text))


def _tree(digests):
    """Root, and per leaf the siblings before and after it on each level."""
    paths, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, merged = [], []
        for at in range(0, len(digests), 8):
            run = digests[at : at + 8]
            for i in range(len(run)):
                for leaf in members[at + i]:
                    paths[leaf].append((run[:i], run[i + 1 :]))
            above.append(_h(run))
            merged.append(sum(members[at : at + 8], []))
        digests, members = above, merged
    return digests[0], paths


def _expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r, r[4]))) for lang in langs]
    trees = [_tree([_leaf(r, r[4]) for r in group]) for group in groups]
    root, tops = _tree([t[0] for t in trees])
    out = []
    for group, (subroot, paths), top in zip(groups, trees, tops, strict=True):
        for row, path in zip(group, paths, strict=True):
            text = row[4]
            if row[0] is not None and text is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            digest = _leaf(row, text)
            for left, right in path + top:
                digest = _h([*left, digest, *right])
            proof = _h(d for left, right in path + top for d in left + right)
            out.append((row[0], _leaf(row, row[4]), subroot, root, proof, digest, digest == root))
    return out


def _rows(counts):
    rows, doc = [], 0
    for lang, count in counts:
        for _ in range(count):
            doc += 7
            text = None if doc % 5 == 0 else "" if doc % 11 == 0 else f"Text É {doc}" * (doc % 4)
            rows.append((doc, None if doc % 3 else "web", lang, None if text is None else len(text), text, "x", None))
    return rows


@pytest.mark.parametrize("counts", [
    [("en", 1)],
    [("en", 65), (None, 9), ("", 1), ("Über", 8)],
    [(f"l{i}", 1 + i % 2) for i in range(70)],
    [("en", 530)],
])
def test_manifest_equals_a_plain_tree(spark, counts):
    rows = _rows(counts)
    rows += [rows[0], (None, None, "en", 3, "ABC", None, None), (None, None, "en", 3, "ABC", None, None), (7, None, "en", None, "other", None, None)]
    if counts == [("en", 1)]:
        rows = rows[:1]
    got = tamper_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _expected(rows)))


def test_no_rows_give_no_manifest(spark):
    assert tamper_report(spark.createDataFrame([], SCHEMA)).collect() == []
