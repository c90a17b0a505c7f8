"""Archives, packing, page extraction and the two trained models, on made-up input."""

import os
import random
import time
from datetime import datetime, timezone

import numpy as np
import pytest
from pyarrow import fs

from subscriber_analytics.llm import archives, extraction, language, packing, toxicity

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def test_archive_round_trip(spark, scratch):
    folder = scratch if ":" in scratch else f"file://{scratch}"
    big = "<p>é</p>" * 300
    pages = [(1, "http://a/1", big), (2, "http://a/\r\n%0A", big), (3, None, "small"), (4, "u", "small"), (5, "u", None), (None, "u", big), (2, "again", big)]
    index = archives.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(2), folder)
    got = archives.read_archive(index, folder).collect()
    refers = {(r.page_id, r.url): r.refers_to for r in got}
    assert refers == {(i, u): 2 if h == big and i != 2 else None for i, u, h in pages}
    assert all((r.payload is None) == (r.record_type == "revisit") for r in got)
    assert {r.payload_bytes for r in got} == {2700, 5, 0}
    one = archives.read_archive(index.filter("page_id = 3"), folder).collect()
    assert any(bytes(r.payload) == b"small" for r in one) and len(one) == 1
    files, root = fs.FileSystem.from_uri(f"{folder}/{index.first().bundle}")
    with files.open_input_file(root) as bundle:
        frames = archives.frame_table(bundle)
    assert {r.frame_offset for r in index.filter(f"bundle = '{index.first().bundle}'").collect()} == {at for at, _, _ in frames}


def test_records_have_the_fields_that_the_standard_requires():
    at = datetime(2025, 6, 1, 12, tzinfo=timezone.utc)
    head = archives.record(2, "http://a/", b"", "00", 0, 3, at).decode().split("\r\n")
    assert "WARC-Date: 2025-06-01T12:00:00Z" in head
    assert "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" in head
    assert not any(x.startswith("WARC-Profile") for x in archives.record(3, None, b"x", "00", 1, None, at).decode().split("\r\n"))


def test_archives_are_read_back_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(archives, "FRAME_BYTES", 2000)
    monkeypatch.setattr(archives, "READ_BYTES", 10_000)
    pages = spark.range(100).selectExpr("id AS page_id", "'http://a/' AS url", "repeat(id, 500) AS html")
    got = archives.read_archive(archives.write_archive(pages, scratch), scratch)
    assert got.rdd.getNumPartitions() > 5 and got.count() == 100


def test_token_ids_match_the_published_vocabulary(docs):
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", " ", "\n\n a  b\t\n", "don't we'LL 12³ ½x", "naïve — 你好 🙂‍", "<|endoftext|>", "a <|endoftext|>\n<|endoftext|>b <|endof", "a" * 300, "x \x1c\x85 y  "]
    rows = packing.pack_documents(docs(texts), VOCABULARY, grain=1024).collect()
    got = {r.doc_id: np.frombuffer(r.tokens, "<u4").tolist() for r in rows}
    assert got == {i: [*other.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts, 1)}


def test_differencing_balances_windows():
    rng = random.Random(1)
    lengths = [rng.randrange(1, 129) for _ in range(600)]
    dealt = packing.pack(lengths, 1024)
    totals = [sum(lengths[i] for i in items) for items in dealt]
    assert sorted(i for items in dealt for i in items) == list(range(600))
    assert max(totals) <= 1024 and max(totals) - min(totals) <= 2 and len(dealt) <= sum(lengths) // 1024 + 2


def test_very_long_white_space_and_words_are_encoded(monkeypatch):
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.splitext(VOCABULARY)[0] + ".json")
    encoding = packing.load_encoding(VOCABULARY)
    for text in (" " * 1_200_000 + "x", "x" + "\n" * 1_200_000, "ab" * 600_000):
        assert encoding.encode(text) == other.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(packing, "LONG_RUN", 3)
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice([" ", "  ", "\n", "\t", "\xa0", "\x1c", "a", "é", "1", "!", "'s", "<|endoftext|>"]) for _ in range(12))
        assert encoding.encode(text) == other.encode(text, add_special_tokens=False).ids


def test_packed_pieces_cover_every_document_once(docs):
    texts = [None, "", "one", "many words " * 3000, "one"]
    rows = packing.pack_documents(docs(texts), VOCABULARY, group_tokens=500).collect()
    encoding = packing.load_encoding(VOCABULARY)
    for i, text in enumerate(texts, 1):
        pieces = sorted((r.start, r.length, bytes(r.tokens)) for r in rows if r.doc_id == i)
        ids = np.frombuffer(b"".join(p[2] for p in pieces), "<u4").tolist()
        assert ids == [*encoding.encode(text or ""), 0] and pieces[0][0] == 0
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    assert packing.pack_documents(docs(["x"]).limit(0), VOCABULARY).count() == 0


def page(i, body, notice="Made-up shop, open all day"):
    return f"<html><head><title>t{i}</title></head><body><nav><a>menu {i}</a></nav><div><p>{notice}</p></div><div class=main>{body}</div><div id='comments'>reader {i}</div></body></html>"


def test_extraction_drops_what_pages_of_a_host_share(spark):
    rows = [(i, f"http://host/{i}", page(i, f"<h1>Title {i}</h1><p>Text&nbsp;{i} &amp; <b>more</b><p>second {i}")) for i in range(5)]
    rows += [(9, "http://alone/", page(9, "<p>only</p><script>var t='</p>'</script>")), (10, None, None), (11, "http://host/x", ""), (12, "x", "plain < text")]
    rows += [(13, "http://deep/", "<div>" * 3000 + "deep"), (14, "http://cut/", '<p>whole</p><a href="never closed')]
    got = {r.page_id: r.text for r in extraction.main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert [got[i] for i in range(5)] == [f"Title {i}\n\nText {i} & more\n\nsecond {i}" for i in range(5)]
    assert got[9] == "Made-up shop, open all day\n\nonly"
    assert (got[10], got[11], got[12], got[13]) == ("", "", "plain < text", "deep") and got[14].startswith("whole")


def test_extraction_keeps_what_a_few_pages_of_a_large_host_share(spark):
    quote = "<blockquote><p>A made-up quotation</p></blockquote>"
    rows = [(i, f"http://host/{i}", page(i, f"<p>Text {i}</p>{quote if i < 3 else ''}")) for i in range(12)]
    got = {r.page_id: r.text for r in extraction.main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: f"Text {i}" + ("\n\nA made-up quotation" if i < 3 else "") for i in range(12)}


@pytest.mark.parametrize(
    "html",
    [
        "<body class='has-sidebar search'><p>whole</p></body>",
        "<div class='content no-sidebar'><p>whole</p></div>",
        "<article class='post comments-open widget'><p>whole</p></article>",
        "<div class='widget'><div id=social><main><p>whole</p></main></div></div>",
        "<p>whole</p><div class='box sidebar'>x</div><div id='comment-12'>x</div><div class='site-footer'>x</div><p role=banner>x</p>",
    ],
)
def test_names_drop_asides_but_not_what_holds_the_main_text(html):
    assert [text for _, text, _ in extraction.blocks(html, None)] == ["whole"]


@pytest.mark.parametrize(
    "html",
    [
        "<main><p>whole</p></main><ol class='comment-list'><li><article class='comment-body'><p>x</p></article></li></ol>",
        "<div class=comments><article><p>x</p></article></div><p>whole</p>",
        "<form action='/'><nav>x</nav><div><p>whole</p></div><select><option>x</select></form>",
        "<form action='/'><main><p>whole</p></main></form><form><p>x</p></form>",
        "<div>" * 300 + "<nav><b>x</b></nav><p>whole</p><div class=menu><p>x</p></div>",
    ],
)
def test_comments_menus_and_forms_around_the_page(html):
    assert [text for _, text, _ in extraction.blocks(html, None)] == ["whole"]


def test_blocks_below_the_depth_limit_stay_apart():
    html = "<div>" * 250 + "one <b>and</b> more<p>two<br>lines</p>three"
    assert [text for _, text, _ in extraction.blocks(html, None)] == ["one and more", "two lines", "three"]


@pytest.mark.parametrize("broken", ["<a", "<a '", "<b>", "<div></x>", "<b><hr>", "<button>", "</a", "<!-", "<p class='", "<article>", "<nav><main>"])
def test_broken_pages_are_read_in_time_in_proportion(broken):
    start = time.perf_counter()
    extraction.blocks(broken * 50_000, None)
    assert time.perf_counter() - start < 30


def test_tree_matching_keeps_order():
    a = ("r", (("a", ()), ("b", (("c", ()),)), ("d", ())))
    b = ("r", (("b", (("c", ()), ("e", ()))), ("a", ()), ("d", ())))
    assert extraction.tree_match(a, b) == 4
    assert extraction.slots(a, b)[(1, 0)] == "/0/0"


def syllables(rng, parts, n):
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_languages_of_words_and_documents(docs):
    rng, parts = random.Random(2), {"aa": ["ka", "lo", "mi", "te"], "bb": ["sch", "ein", "ung", "ver"]}
    model = language.train([(name, syllables(rng, p, 90)) for name, p in parts.items() for _ in range(30)])
    switched = syllables(rng, parts["aa"], 40) + " " + syllables(rng, parts["bb"], 10)
    texts = [syllables(rng, parts["aa"], 30), syllables(rng, parts["bb"], 500), switched, None, "", "12 34 ! ½ ² Ⅷ", "ka"]
    got = [tuple(r)[1:] for r in language.label_languages(docs(texts), model).orderBy("doc_id").collect()]
    assert [g[0] for g in got] == ["aa", "bb", "aa", "und", "und", "und", "aa"]
    assert 0.7 < got[2][1] < 0.9 and all(0 <= score <= 1 for _, score in got)


def test_every_language_is_sampled(spark):
    rows = [(i, f"text {i}", f"l{i % 600}") for i in range(1200)]
    sample = language.training_sample(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), 5)
    assert sorted(sample) == sorted((lang, text) for _, text, lang in rows)


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(1)
    scores, moves = rng.standard_normal((1, 4, 3)), rng.standard_normal((3, 3))
    chance = np.zeros((4, 3))
    for path in np.ndindex(3, 3, 3, 3):
        weight = np.exp(sum(scores[0, t, s] for t, s in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        for t, s in enumerate(path):
            chance[t, s] += weight
    chance /= chance.sum(axis=1, keepdims=True)
    assert np.allclose(language.forward_backward(scores, moves)[0][0], chance)
    assert np.allclose(language.marginals(scores, moves)[0], chance)


def test_toxicity_gradients_match_differences():
    model, rng = toxicity.ToxicityModel(1), np.random.default_rng(0)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    gates = rng.standard_normal((toxicity.WINDOW, 3, 6 * toxicity.HIDDEN))
    filled = (np.arange(toxicity.WINDOW)[:, None] < np.array([toxicity.WINDOW, 10, 5]))[:, :, None].astype(float)
    slope = np.array([0.3, -1, 0.7])
    found, _ = model.gradients(slope, filled, model.run(gates, filled)[1])
    for name, at in (("forward", (2, 17)), ("backward", (1, 3)), ("attention", (2, 0)), ("output", (4, 0))):
        ends = []
        for step in (1e-2, -1e-2):
            model.weights[name][at] += step
            ends.append(model.run(gates, filled)[0] @ slope)
            model.weights[name][at] -= step
        assert found[name][at] == pytest.approx((ends[0] - ends[1]) / 2e-2, rel=1e-2, abs=1e-5)


def test_toxicity_recognises_unseen_forms_anywhere_in_a_text(docs):
    rng, parts = random.Random(3), ["ka", "lo", "mi", "te", "ru", "so"]

    def text(n, slur=None):
        own = syllables(rng, parts, n).split()
        return " ".join(own[: n // 2] + ([slur] if slur else []) + own[n // 2 :])

    # "zzgrr" stands for a slur, in made-up forms.
    samples = [(text(rng.randrange(10, 150), "zzgrr" + rng.choice(parts)), 1) for _ in range(80)]
    model = toxicity.train(samples + [(text(rng.randrange(10, 150)), 0) for _ in range(160)])
    texts = [text(60), text(900), text(60, "zzgrrlote"), text(900, "zzgrrka"), None, ""]
    scores = [r.score for r in toxicity.score_documents(docs(texts), model).orderBy("doc_id").collect()]
    assert max(scores[:2] + scores[4:]) < toxicity.THRESHOLD <= min(scores[2:4])
