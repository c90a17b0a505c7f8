"""Every column that the text jobs return, against plain Python over a small folder of made-up tables."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from subscriber_analytics.llm import archives, lines, packing, quality, repeats

WORDS = re.compile("[^\x20\x09-\x0d]+")
SHARED = "A shared line of more than forty characters, as licenses have"
PASSAGE = " ".join(f"passage{i}" for i in range(25))
TEXTS = {
    1: None,
    2: "",
    3: f"one\n {SHARED.upper()}\t\ntwo # two | three\ntwo # two | three",
    4: f"{PASSAGE} tail é x",
    5: f"head {PASSAGE}",
    7: "so it goes " * 40,
    9: " ".join(f"w{i}" for i in range(3000)),
    70_000: f"{SHARED}\n{SHARED}",
    **{i: f"{SHARED}\nown {i}" for i in range(200_000, 200_004)},
}


@pytest.fixture
def folder(spark, scratch):
    rows = [(i, t, "en", "made up", 0) for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch}/documents.parquet")
    return scratch


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(df.columns[0], *columns).collect()}


def test_line_deduplication(spark, folder):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))

    split = {i: (t or "").split("\n") for i, t in TEXTS.items()}
    holders = defaultdict(set)
    for i, own in split.items():
        for line in own:
            holders[key(line)].add(i)
    expected = {}
    for i, own in split.items():
        kept = [x for x in own if len(key(x)) < 40 or len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        expected[i] = (len(own), len(own) - len(kept), sha256("\n".join(kept)))
    assert by_id(lines.line_deduplication(spark, folder), "n_lines", "n_dropped", "kept_sha256") == expected


def test_repeated_passages(spark, folder):
    seen, expected = set(), {}
    for i, text in sorted(TEXTS.items()):
        own, gone = WORDS.findall(text or ""), set()
        for k in range(len(own) - 19):
            window = tuple(own[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(own), len(gone), sha256(" ".join(w for j, w in enumerate(own) if j not in gone)))
    assert by_id(repeats.repeated_passages(spark, folder), "n_words", "n_removed", "kept_sha256") == expected


def test_document_quality(spark, folder):
    expected = {}
    for i, text in TEXTS.items():
        own = WORDS.findall(text or "")
        windows = [tuple(own[k : k + 3]) for k in range(len(own) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        worded = [x for x in (text or "").split("\n") if WORDS.search(x)]
        failed = len(own) < 50 or 100 * len(repeated) > 50 * len(own)
        expected[i] = (
            len(own), sum(map(len, own)), len(re.findall("[#*$%&|<>]", text or "")), len(worded) - len(set(worded)), len(repeated), failed,
        )
    got = quality.document_quality(spark, folder)
    assert by_id(got, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    assert got.filter("kept and base_failed").isEmpty()


def test_packed_sequences(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY.replace(".tiktoken", ".json")))
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in packing.packed_sequences(spark, folder).collect():
        pieces[r.doc_id].append(r)
        filled[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(TEXTS)
    for i, own in pieces.items():
        ids, at = [*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, 0], 0
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : at], "<u4").tobytes())
        assert at == len(ids)
    for spans in filled.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 1024


def test_page_archive(spark, scratch):
    long = "<p>é</p>" * 200
    pages = {1: long, 2: None, 3: long, 4: "<p>short</p>", 5: "<p>short</p>", 8: long, 9: long + "x"}
    spark.createDataFrame([(i, f"http://a/{i}", h) for i, h in pages.items()], "page_id bigint, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    expected = {}
    for i, html in pages.items():
        payload = (html or "").encode()
        first = max(j for j, other in pages.items() if other == html)
        revisit = len(payload) >= 1000 and first != i
        expected[i] = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", first if revisit else None)
    assert by_id(archives.page_archive(spark, scratch), "payload_bytes", "payload_digest", "record_type", "refers_to") == expected
