"""Text operators against brute-force versions and exact round trips.

All texts are made up for the tests; the identifiers in them belong to nobody.
"""

import hashlib
import os
import random
import re
import time
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marginflow.llm import byte_pairs, fingerprints, main_text, near_duplicates, packing, personal_data
from marginflow.llm import quality, repeated_passages, similar_vectors, toxicity
from marginflow.llm.suffix_arrays import common_prefixes, suffix_array

DOCUMENT = "doc_id long, text string, lang string, kept string"


def _texts():
    random.seed(4)
    words = ["sun", "moon", "river", "stone", "cloud", "tree", "Über", "mar"]
    base = [random.choice(words) + str(random.randrange(60)) for _ in range(120)]
    near = base[:60] + ["changed"] + base[61:]
    far = [random.choice(words) + str(random.randrange(60)) for _ in range(90)]
    texts = [" ".join(base), " ".join(near), " ".join(base), " ".join(far), " ".join(far + base[:70]), "", None, " \n ", "one two", "One  two"]
    rows = [(i, text, None, "x") for i, text in enumerate(texts)]
    return rows + [rows[3], (None, " ".join(base), "en", None), (20, "long " * 20_000, "en", "y")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_texts(), DOCUMENT)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def _tokenizer(name):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_brute_force(documents, empty):
    rows = [(i, _shingles(text, 3)) for i, text, *_ in _texts()]
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            x, y = rows[a][1], rows[b][1]
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                label = [label[b] if v == label[a] else v for v in label]
    smallest = {v: min((rows[i][0] for i in range(len(rows)) if label[i] == v and rows[i][0] is not None), default=None) for v in label}
    expected = sorted((str(i), len(s), str(smallest[label[n]])) for n, (i, s) in enumerate(rows))
    got = near_duplicates.near_duplicate_components(documents, 3, 85).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in got) == expected
    assert near_duplicates.near_duplicate_components(empty).count() == 0


def test_similar_rows_skip_no_link():
    random.seed(2)
    base = set(random.sample(range(10**9), 100))
    sets = [base] + [set(random.sample(sorted(base), 100 - n)) | set(random.sample(range(10**9), n)) for n in range(0, 40, 2)]
    flat = np.array([x for s in sets for x in sorted(s)], np.uint64)
    group = near_duplicates.similar_rows(flat, np.cumsum([0, *map(len, sets)]), 80)
    near = [100 * len(base & s) >= 80 * len(base | s) for s in sets]
    assert all((group[i] == group[0]) for i, yes in enumerate(near) if yes) and len(set(group)) > 1


def test_repeated_passages_equal_brute_force(documents, empty, monkeypatch):
    rows = sorted((2**63 - 1 if i is None else i, (text or "").encode()) for i, text, *_ in _texts())
    seen, expected = {}, []
    for doc, raw in rows:
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if seen.setdefault(raw[at : at + 100], (doc, at)) < (doc, at):
                gone[at : at + 100] = b"\1" * 100
        expected.append((doc, sum(gone), bytes(b for b, g in zip(raw, gone) if not g)))
    for block in (repeated_passages.BLOCK_BYTES, 3000):
        monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block)
        got = repeated_passages.remove_repeated_passages(documents, 100).collect()
        assert sorted((2**63 - 1 if r["doc_id"] is None else r["doc_id"], r["n_removed"], bytes(r["kept"])) for r in got) == sorted(expected)
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_cuts_drop_split_characters_only(spark):
    passage = " ".join(map(str, range(100, 140)))
    # "é" and "ũ" share their last byte, which the cut takes from the second text.
    texts = ["é" + passage, "\ufffd ũ" + passage + "!", "clean \ufffd"]
    rows = spark.createDataFrame([(i, text, len(text)) for i, text in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = corpus_pipeline.cut_repeated_passages(spark, rows, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(0, texts[0], len(texts[0])), (1, "\ufffd !", 3), (2, texts[2], 7)]


@pytest.mark.parametrize("text", [b"", b"a", b"banana", b"\0\0a\0", b"abab" * 9])
def test_suffix_array_and_prefixes(text):
    order = suffix_array(np.frombuffer(text, np.uint8))
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    assert order.tolist() == expected
    shared = [0] * bool(text) + [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(expected, expected[1:])]
    assert common_prefixes(np.frombuffer(text, np.uint8), order).tolist() == shared


def test_similar_vectors_equal_brute_force(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(20, 12))
    vectors = np.vstack([base, base + random.normal(size=base.shape) * 0.25, base[:3]])
    rows = [(i, [float(x) for x in v], i % 2 if i < 40 else 0) for i, v in enumerate(vectors)]
    rows += [(90, None, 0), (91, [0.0] * 12, 0), (92, [float("nan")] * 12, 0), (93, rows[0][1], None), (94, [None] * 12, 1)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = [[j for j in range(43) if i != j and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.93] for i in range(43)]
    schema = "vec_id long, embedding array<double>, label int"
    got = {r["vec_id"]: r for r in similar_vectors.similar_vector_components(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == len(rows)
    for i in range(43):
        reach, todo = {i}, [i]
        while todo:
            new = set(linked[todo.pop()]) - reach
            reach |= new
            todo += new
        assert (got[i]["n_links"], got[i]["component_id"]) == (len(linked[i]), min(reach))
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(90, 95))
    assert similar_vectors.similar_vector_components(spark.createDataFrame([], schema)).count() == 0


def test_encoding_equals_the_tokenizers_library(documents, empty):
    source = _tokenizer("byte_bpe_50k.json")
    library, own = Tokenizer.from_str(source), byte_pairs.PrefixEncoder(source)
    random.seed(8)
    texts = ["", " ", "a  b\n \nc ", "x<|endoftext|> y", "I'll don't 'S", "aaaaaaaa", "é中😀 ́x"]
    texts += ["".join(random.choice("ab \n'se,.1é中=-") for _ in range(40)) for _ in range(500)]
    ids = own.encode(texts)
    assert [np.frombuffer(i, "<i4").tolist() for i in ids] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    got = byte_pairs.decode_documents(byte_pairs.encode_documents(documents, source), source).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in got) == sorted((str(i), text or "") for i, text, *_ in _texts())
    assert byte_pairs.encoding_digests(empty, source).count() == 0


def test_packing_places_every_token_once(documents, empty):
    source = _tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_str(source)
    pieces = packing.pack_documents(documents, source, length=64).collect()
    expected = []
    for doc, text, *_ in _texts():
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        expected += [(str(doc), at, zlib.crc32(np.array(ids[at : at + 64], "<u4").tobytes()), len(ids)) for at in range(0, len(ids), 64)]
    assert sorted((str(r["doc_id"]), r["start"], r["ids_crc32"], r["doc_tokens"]) for r in pieces) == sorted(expected)
    ends = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64
    assert packing.pack_documents(empty, source).count() == 0


def test_patterns_pack_every_item_within_capacity():
    needed = np.random.default_rng(1).integers(0, 900, 128)
    plan = packing.pack_histogram(needed, 128)
    sizes = np.arange(1, 129)
    assert (sum(p * n for p, n in plan) == needed).all() and all(p @ sizes <= 128 for p, _ in plan)
    # No plan needs less than the volume, nor can two items above half the capacity share a sequence.
    least = max(needed @ sizes / 128, needed[64:].sum() + needed[63] / 2)
    assert sum(n for _, n in plan) <= 1.01 * least


@pytest.mark.parametrize(
    ("text", "plain", "disguised"),
    [
        ("mail ann@site.example now", ["ann@site.example"], []),
        ("mail ann [at] site [dot] example", [], ["ann [at] site [dot] example"]),
        ("mail jоhn@site.example now", ["hn@site.example"], ["jоhn@site.example"]),
        ("mail ann@mail.site [dot] example", ["ann@mail.site"], ["ann@mail.site [dot] example"]),
        ("４５３９ １４８８ ０３４３ ６４６７", [], ["４５３９ １４８８ ０３４３ ６４６７"]),
        ("৪৫৩৯ ১৪৮৮ ০৩৪৩ ৬৪৬৭", [], ["৪৫৩৯ ১৪৮৮ ০৩৪৩ ৬৪৬৭"]),
        ("𝟒𝟓𝟑𝟗 𝟏𝟒𝟖𝟖 𝟎𝟑𝟒𝟑 𝟔𝟒𝟔𝟕", [], ["𝟒𝟓𝟑𝟗 𝟏𝟒𝟖𝟖 𝟎𝟑𝟒𝟑 𝟔𝟒𝟔𝟕"]),
        ("on one nine two dot one six eight dot zero dot one now", [], ["one nine two dot one six eight dot zero dot one"]),
        ("mail ann at site.example now", [], ["ann at site.example"]),
        ("see us at site.example at 10.30", [], []),
        ("host 10.0.0.1 and 999.0.0.1", ["10.0.0.1"], []),
        ("meet at noon", [], []),
        ("", [], []),
    ],
)
def test_personal_data_is_found_at_its_source(text, plain, disguised):
    spans = personal_data.plain_spans(text)
    assert [text[a:b] for a, _, b in spans] == plain
    assert [text[a:b] for a, _, b in personal_data.disguised_spans(text, spans)] == disguised


def test_plain_identifiers_equal_a_brute_force_search():
    """Every start is tried in turn, as the plain patterns would; digits and names are made up."""
    patterns = {
        0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        2: r"[0-9]([\x20-]?[0-9])+", 3: r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def holds(kind, found):
        digits = [int(c) for c in found if c.isdigit()]
        if kind == 1:
            return all(int(part) <= 255 for part in found.split("."))
        if kind == 2:
            odd = digits[-1::-2] + [d for n in digits[-2::-2] for d in divmod(2 * n, 10)]
            return 14 <= len(digits) <= 19 and sum(odd) % 10 == 0
        return kind == 0 or 10 <= len(digits) <= 15

    random.seed(6)
    parts = ["a@b.c", "_", "x", "@", ".", "..", "1", "255", "0256", "4111 1111 1111 1111", "-", " ", "+49 (30) 1234567", "+", "(", "é", "mail.site", "%", "99", "000"]
    for _ in range(4000):
        text = "".join(random.choices(parts, k=random.randrange(1, 14)))
        expected = []
        for kind, pattern in patterns.items():
            at = 0
            while at < len(text):
                found = re.compile(pattern).match(text, at)
                if found and holds(kind, found[0]):
                    expected.append((at, kind, found.end()))
                at = found.end() if found else at + 1
        assert personal_data.plain_spans(text) == sorted(expected), text


@pytest.mark.parametrize("text", [
    "0" * 5000 + ".1.1.1", "a" * 10**6 + "@", "a" * 10**6, " " * 10**6 + "[at] b dot c", "one" + " " * 10**6 + "(dot)", "1" * 10**6, "1." * 10**5, "a@b.c " * 10**4 + "[at]",
])
def test_personal_data_takes_any_text_in_its_stride(text):
    started = time.process_time()
    plain = personal_data.plain_spans(text)
    personal_data.disguised_spans(text, plain)
    assert time.process_time() - started < 5


def test_personal_data_is_masked_with_all_columns_kept(spark, documents, empty):
    texts = ["to ann@site.example!", None, "to jоhn@site.example!", "to ann@mail.site [dot] example!"]
    rows = spark.createDataFrame([(i, text, "en", None) for i, text in enumerate(texts)], DOCUMENT)
    got = personal_data.without_personal_data(rows).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, text and "to <EMAIL>!", "en", None) for i, text in enumerate(texts)]
    assert personal_data.personal_data_report(documents).count() == len(_texts())
    assert personal_data.personal_data_report(empty).count() == 0


def test_fingerprints_follow_shared_content(documents, empty):
    got = fingerprints.compare_with_next(documents).collect()
    assert len(got) == len(_texts())
    rows = sorted(((i, t or "") for i, t, *_ in _texts() if i not in (None, 3)), reverse=True)
    by_id = {r["doc_id"]: r for r in got}
    following = dict(zip((i for i, _ in rows), (t for _, t in rows[1:])))
    for doc in (20, 9, 2, 1):
        edited = fingerprints.half_replaced(dict(rows)[doc], following[doc])
        assert by_id[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert by_id[0]["fingerprint"] == by_id[2]["fingerprint"] and by_id[2]["near_next"] > 0.8
    assert fingerprints.compare_with_next(empty).count() == 0


def test_likeness_withstands_passages_added_and_dropped():
    random.seed(6)
    words = [f"{random.choice('abcdefgh')}{random.randrange(10**6)}" for _ in range(230_000)]
    long, short = " ".join(words), words[:4000]
    edited = short[:1000] + words[5000:5080] + short[1000:2000] + short[2060:3000] + words[6000:6050] + short[3000:]
    texts = [" ".join(short), " ".join(edited), long, "Added in front of it. " + long, " ".join(words[9000:13000])]
    assert len(long) > 2**20
    a, b, c, d, other = fingerprints._of(texts)
    assert (fingerprints.likeness(np.array([a, c]), np.array([b, d])) > 0.9).all()
    assert fingerprints.likeness(np.array([a]), np.array([other]))[0] < 0.05
    assert len({int(anchor) & 0xFFFFFFFF for anchor in c}) == fingerprints.SLOTS


def test_main_text_leaves_page_furniture_out(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy now</div><article><h1>Name</h1>"
        "<p>First &amp; <b>bo</b>ld<br>line<p>End</article><div id='comments'><p>Nice post, thank you for it</p></div>"
        "<form>Join</form><footer>me</footer><script>var a='<p>x</p>'</script>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert got == {1: "Name\n\nFirst & bold line\n\nEnd", 2: "", 3: ""}


def test_main_text_keeps_short_blocks_without_an_article():
    long = "This paragraph tells at some length what was measured and how it was done."
    kept = ["Results", long, "Gold", "Old silver", "Tin", long, "Thank you"]
    page = "<ul><li><a href='/'>Home</a><li>or<li><a href='/b'>Blog</a></ul><div>" + "".join(f"<p>{text}</p>" for text in kept) + "</div>"
    assert main_text.main_text(page, main_text.train_block_tree()).split("\n\n") == kept


@pytest.mark.parametrize(
    ("page", "kept"),
    [
        ("<form><input type=hidden><div><p>{0}<p>{0}</div></form>", 2),
        ("<form><input name=q><article><p>{0}</article></form>", 1),
        ("<form>Your name <input> Your address <input> <p>We answer soon</form>", 0),
        ("<form>Your country <select>" + "<option>Some country" * 90 + "</select></form>", 0),
        ("<div class='has-sidebar'><p>{0}</div><div class='no-sidebar'><p>{0}</div>", 2),
        ("<div class='page sidebar'><article><p>{0}</article></div>", 1),
        ("<article><section id='discussion' class='part'><p>{0}</section></article>", 1),
        ("<div class='sidebar'><article><p>{0}</article><div id='comments'><article><p>{0}</article></div></div>", 1),
        ("<article><p>{0}</article><div class='comment-list'><article><p>{0}</article></div>", 1),
        ("<div class='site-footer'><p>{0}</div><div id=cookie-banner><p>{0}</div>", 0),
    ],
)
def test_main_text_tells_wrappers_from_furniture(page, kept):
    long = "This paragraph tells at some length what was measured and how it was done."
    assert main_text.main_text(page.format(long), main_text.train_block_tree()) == "\n\n".join([long] * kept)


@pytest.mark.parametrize(
    "page",
    [
        "<svg class='icon'/><article><p>Text</article>",
        "<svg><svg><text>a</text></svg><text>b</text></svg><article><p>Text</article>",
        "<button><article><p>Text</article><button>Send</button>",
        "<head><title>T</title><body><article><p>Text</article>",
        "<head><title>T</title><article><p>Text</article>",
        "<article><p>Text</article><script>var a = '<body><article>no</article>'",
    ],
)
def test_main_text_skips_no_more_than_an_element(page):
    assert main_text.main_text(page, main_text.train_block_tree()) == "Text"


def test_classifiers_on_held_out_documents(spark, sf_mid):
    documents, labels = (spark.read.parquet(f"{sf_mid}/{name}.parquet") for name in ("documents", "labels"))
    scored = quality.held_out_quality(documents, labels).where("held_out").join(labels, "doc_id").where("quality is not null")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.95


def test_toxicity_of_documents_not_learnt_from(spark, sf_mid):
    """The models learn from one half of the labels and are measured on the other."""
    documents, labels = (spark.read.parquet(f"{sf_mid}/../sf0.1/{name}.parquet") for name in ("documents", "labels"))
    learned = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    found = toxicity.score_toxicity(documents, labels.where(learned)).join(labels.where(~learned).withColumnRenamed("toxic", "label"), "doc_id").toPandas()
    assert found[found.label == 0].rejected.mean() < 0.01 and found[found.label == 1].rejected.mean() > 0.85


def test_classifiers_without_labels_or_rows(spark, documents, empty):
    labels = spark.createDataFrame([(0, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert quality.score_quality(documents, labels).count() == len(_texts())
    assert toxicity.without_toxic(documents, labels).columns == documents.columns
    assert toxicity.score_toxicity(empty, labels).count() == 0
