"""Personal data in texts: emails, IP addresses, payment cards and phone numbers.

Plain identifiers are found by pattern.  Disguised ones are found on a second,
normalised reading of the text, made by two transducers in a row: the first
maps look-alike characters and foreign digits to ASCII, the second rewrites
"[at]", " dot ", spelled digits and the like.  Both keep, for every character
they write, the source range it came from, so each finding is reported at its
place in the text as given.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.llm.arrays import slices

KINDS = ("email", "ip", "card", "phone")

EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
#: Looked for only where a run of its characters begins, so a long run is read once.
_EMAIL_AHEAD = re.compile(r"(?<![A-Za-z0-9._%+-])" + EMAIL.pattern)
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

#: ASCII characters by those that stand for them: full-width forms, decimal digits
#: of any script, and Cyrillic, Greek and other letters of the same look.
_LOOK_ALIKES = {chr(c): chr(c - 0xFEE0) for c in range(ord("！"), ord("～") + 1)}
_LOOK_ALIKES |= {c: str(unicodedata.decimal(c)) for c in re.findall(r"\d", "".join(map(chr, range(0x80, sys.maxunicode + 1))))}
_LOOK_ALIKES |= dict(
    zip(
        "авекмнорстухіјѕԁɡһӏԛԝАВЕКМНОРСТУХІЈЅαειοκνρτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ＠．․。",
        "abekmhopctyxijsdghlqwABEKMHOPCTYXIJSaeiokvptuxABEZHIKMNOPTYX@...",
        strict=True,
    )
)
_TO_ASCII = str.maketrans(_LOOK_ALIKES)
_DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
_ANY_DIGIT = "|".join(_DIGIT_WORDS)
_DIGIT_WORD = re.compile(_ANY_DIGIT, re.I)
#: A domain as it is usually written; the last label tells it from a time or an amount.
_DOMAIN = r"(?:[a-z0-9-]+\.)+(?-i:[a-z]{2,}|[A-Z]{2,})\b"
#: Words before "at" that point to a website rather than name a mailbox.
_POINTERS = "".join(rf"(?<!\b{word})" for word in ("us", "me", "them", "look", "more", "online", "available"))
#: Each group is one rewriting: to "@", to ".", to "+", to digits.
_DISGUISES = re.compile(
    r"((?<!\s)\s*+[\[({<]\s*(?:at|@)\s*[\])}>]\s*|(?<!\s)\s++at\s+(?=[a-z0-9-]+(?:\s+dot\s+|\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*)[a-z0-9])"
    rf"|(?=\s+at\s+{_DOMAIN})(?<=[a-z0-9]){_POINTERS}\s+at\s+)"
    r"|((?<!\s)\s*+[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|(?<=[a-z0-9])\s+dot\s+(?=[a-z0-9]))"
    rf"|(\bplus\s+(?=(?:{_ANY_DIGIT})\b))"
    rf"|(\b(?:{_ANY_DIGIT})(?:\s+(?:{_ANY_DIGIT}))*\b)",
    re.I,
)
_BRACKETED = re.compile(r"[\[({<]\s*(?:at|@|dot|\.)\s*[\])}>]", re.I)
_AT_DOMAIN = re.compile(rf"at\s+{_DOMAIN}")
_DOT_NEXT = re.compile(r"\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]|\s+dot\s|\.", re.I)


def _strange(text: str) -> bool:
    """Whether some character of ``text`` stands for an ASCII one."""
    return not text.isascii() and not _LOOK_ALIKES.keys().isdisjoint(text)


def _spelled(run: str, after_dot: bool, before_dot: bool) -> Iterator[tuple[str, int, int]]:
    """The digits of a run of digit words and the spaces between them, with their places.

    Up to three digits beside a dot are one number of an address, without spaces.
    """
    words = list(_DIGIT_WORD.finditer(run))
    for i, word in enumerate(words):
        if i and not (after_dot and i < 3 or before_dot and i > len(words) - 3):
            yield " ", words[i - 1].end(), word.start()
        yield _DIGIT_WORDS[word[0].lower()], word.start(), word.end()


def normalised(text: str) -> tuple[str, np.ndarray, np.ndarray]:
    """The text as a reader would undo its disguises, and the source range of every character."""
    plain = text.translate(_TO_ASCII) if _strange(text) else text
    out, starts, ends, at = [], [], [], 0
    for found in _DISGUISES.finditer(plain):
        out.append(plain[at : found.start()])
        starts.append(np.arange(at, found.start()))
        ends.append(np.arange(at, found.start()) + 1)
        if found.lastindex < 4:
            written = [("@.+"[found.lastindex - 1], 0, len(found[0]))]
        else:
            before = out[-1] or "".join(out[-2:-1])
            written = list(_spelled(found[0], before.endswith("."), bool(_DOT_NEXT.match(plain, found.end()))))
        characters, first, last = zip(*written, strict=True)
        out.append("".join(characters))
        starts.append(np.array(first) + found.start())
        ends.append(np.array(last) + found.start())
        at = found.end()
    out.append(plain[at:])
    starts.append(np.arange(at, len(plain)))
    ends.append(np.arange(at, len(plain)) + 1)
    return "".join(out), np.concatenate(starts), np.concatenate(ends)


def _is_octet(digits: str) -> bool:
    """Whether a number of any length, zeros in front included, is at most 255."""
    value = digits.lstrip("0")
    return len(value) < 4 and int(value or "0") <= 255


def _luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def _emails(text: str) -> Iterator[re.Match]:
    """Leftmost matches of EMAIL that do not overlap."""
    found = _EMAIL_AHEAD.search(text)
    while found:
        yield found
        # The next one can follow at once, within the same run.
        found = EMAIL.match(text, found.end()) or _EMAIL_AHEAD.search(text, found.end())


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of every identifier written plainly.

    Matches are leftmost and do not overlap within a kind; one that fails its
    test is dropped without another try.
    """
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in _emails(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(_is_octet(p) for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if len(m[0]) >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def disguised_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that show only on the normalised text and lie within no plain one of their kind.

    One can reach beyond a plain identifier, whose disguised part the plain pattern misses.
    """
    lower = text.lower()
    spelled = sum(word in lower for word in _DIGIT_WORDS) >= 2
    if not (spelled or "dot" in lower or _BRACKETED.search(lower) or _AT_DOMAIN.search(lower) or _strange(text)):
        return []
    reading, starts, ends = normalised(text)
    if reading == text:
        return []
    found = []
    known = [[(s, e) for s, k, e in plain if k == kind] for kind in range(len(KINDS))]
    for start, kind, end in plain_spans(reading):
        span = int(starts[start]), kind, int(ends[end - 1])
        # Plain ones of a kind do not overlap: only the last that begins before can hold the span.
        at = bisect_right(known[kind], (span[0], len(text))) - 1
        held = at >= 0 and span[2] <= known[kind][at][1]
        if not held and text[span[0] : span[2]] != reading[start:end]:
            found.append(span)
    return found


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text (null text: empty).

    Returns ``doc_id``, ``text`` and ``spans``, an array of ``kind``, ``start``,
    ``end`` (code points, end exclusive) and ``plain`` (written plainly rather
    than disguised), ordered by start and kind.
    """
    return _with_spans(documents.select(F.col("doc_id").cast("long"), "text"))


def _with_spans(documents: DataFrame) -> DataFrame:
    kept = documents.columns
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for text in part.column("text").to_pylist():
                    plain = plain_spans(text or "")
                    every = sorted([(*s, True) for s in plain] + [(*s, False) for s in disguised_spans(text or "", plain)])
                    rows.append([{"kind": KINDS[k], "start": s, "end": e, "plain": p} for s, k, e, p in every])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, pa.list_(span))], [*kept, "spans"])

    return documents.mapInArrow(find, _schema(documents))


def _schema(documents: DataFrame):
    empty = F.expr("cast(array() as array<struct<kind:string,start:bigint,end:bigint,plain:boolean>>)")
    return documents.withColumn("spans", empty).schema


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document: plain findings by kind, a digest of them, and all spans as text.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count plain findings.
    ``base_sha256`` is the SHA-256 of their ``kind:start:end``, comma-joined;
    ``spans`` lists all findings in the same form.
    """

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    plain = F.filter("spans", lambda s: s["plain"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(documents).select(
        "doc_id", *(count(kind) for kind in KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def without_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with every finding replaced by its kind, such as ``<EMAIL>``.

    Overlapping findings become one replacement, named after the first.  All
    columns are kept; ``n_chars``, where present, is counted anew.
    """
    names = documents.columns

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = []
                for text in part.column("text").to_pylist():
                    plain = plain_spans(text or "")
                    out, at = [], 0
                    for start, kind, end in sorted(plain + disguised_spans(text or "", plain)):
                        if start >= at:
                            out += [text[at:start], f"<{KINDS[kind].upper()}>"]
                        at = max(at, end)
                    texts.append("".join([*out, text[at:]]) if out else text)
                columns = [pa.array(texts, pa.string()) if n == "text" else c for n, c in zip(names, part.columns, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    changed = documents.mapInArrow(redact, documents.schema)
    if "n_chars" in names:
        changed = changed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return changed
