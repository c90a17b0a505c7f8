"""Text jobs against brute-force versions on small made-up texts, odd ones among them."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from subscriber_analytics.llm import leakage, lines, near_duplicates, quality, repeats, words

WORDS = re.compile("[^\x20\x09-\x0d]+")


def prose(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture
def odd_texts():
    shared, line = prose(1, 60), "This line of forty characters and more is in many documents"
    texts = [None, "", " \n\t", "é", shared, shared, prose(2, 30) + " " + shared + "\n" + prose(3, 15), "a b c " * 40, "word\x85next one two"]
    texts += [prose(i, 12) + "\n " + line.upper() + " \n" + prose(i + 50, 12) for i in range(6)] + ["x" * 5000, prose(9, 3000)]
    return texts


def test_word_hashes_tell_words_apart_and_agree_across_slices(monkeypatch):
    texts = [b"", b"one two  one\x0btwo", ("né " * 50).encode(), b"   ", prose(1, 500).encode()]
    whole, counts = words.hash_words(texts)
    monkeypatch.setattr(words, "SLICE_BYTES", 64)
    cut, same = words.hash_words(texts)
    tokens = [w for t in texts for w in t.split()]
    assert list(counts) == list(same) == [len(t.split()) for t in texts] and (whole == cut).all()
    assert len(set(zip(tokens, whole))) == len(set(tokens)) == len(set(whole))
    assert (words.hash_tokens(tokens) == whole).all()


def test_repeats_match_brute_force(docs, odd_texts):
    seen, expected = set(), {}
    for i, text in enumerate(odd_texts, 1):
        own = WORDS.findall(text or "")
        gone = set()
        for k in range(len(own) - 19):
            window = tuple(own[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone))
    for share_bytes in (1 << 22, 2000):
        got = repeats.without_repeats(docs(odd_texts), share_bytes).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == expected


def test_repeats_take_documents_without_an_id_first(docs):
    text = prose(4, 25)
    got = {r.doc_id: r.n_removed for r in repeats.without_repeats(docs([(None, text), (-5, text)])).collect()}
    assert got == {None: 0, -5: 25}


def test_shared_lines_match_brute_force(docs, odd_texts):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))

    holders = defaultdict(set)
    for i, text in enumerate(odd_texts, 1):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    got = {r.doc_id: r for r in lines.without_shared_lines(docs(odd_texts)).collect()}
    for i, text in enumerate(odd_texts, 1):
        own = (text or "").split("\n")
        kept = [x for x in own if not (len(key(x)) >= 40 and len(holders[key(x)]) >= 5 and i != max(holders[key(x)]))]
        assert (got[i].text or "", got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(own), len(own) - len(kept))
    assert sum(r.n_dropped for r in got.values()) == 5


def test_text_statistics_match_brute_force(docs, odd_texts):
    got = {r.doc_id: r for r in quality.text_statistics(docs(odd_texts)).collect()}
    for i, text in enumerate(odd_texts, 1):
        own = WORDS.findall(text or "")
        triples = list(zip(own, own[1:], own[2:]))
        counts = Counter(triples)
        covered = {j + k for j, t in enumerate(triples) if counts[t] > 1 for k in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(own), sum(map(len, own)), len(covered))


def test_outliers_are_rejected_and_ordinary_documents_kept(docs):
    ordinary = [prose(i, 80 + i) for i in range(60)]
    strange = ["$$ ## " + " ".join(f"{w}%&#" for w in prose(i, 100).split()) for i in range(100, 104)]
    got = {r.doc_id: r.kept for r in quality.robust_outliers(docs(ordinary + strange + [None, "short"])).collect()}
    assert all(got[i] for i in range(1, 61)) and not any(got[i] for i in range(61, 67))


def test_sweep_inverts_a_matrix(spark):
    from pyspark.sql import functions as F

    matrix = np.array([[4.0, 1.0, 0.5], [1.0, 3.0, 0.2], [0.5, 0.2, 2.0]])
    inverse = spark.range(1).select(quality._inverse(F.array(*[F.lit(float(v)) for v in matrix.ravel()]), 3)).first()[0]
    assert np.allclose(np.array(inverse).reshape(3, 3) @ matrix, np.eye(3))


def test_signatures_estimate_weighted_overlap():
    rng = np.random.default_rng(3)
    errors = []
    for _ in range(40):
        n = int(rng.integers(1, 300))
        members, weights = rng.integers(0, 1 << 62, n).astype(np.uint64), rng.integers(1, 12, n)
        other = np.where(rng.random(n) < 0.5, weights, np.maximum(1, weights // 3))
        a, b = near_duplicates.signatures(np.repeat([0, 1], n), np.tile(members, 2), np.concatenate([weights, other]), 2)
        errors.append((a == b).mean() - np.minimum(weights, other).sum() / np.maximum(weights, other).sum())
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.07


def test_near_duplicates_link_edited_copies_only(docs):
    base = prose(1, 300).split()
    edited = [" ".join(base[:k] + ["edited"] + base[k + 1 :]) for k in (10, 150, 290)]
    half = " ".join(base[:150]) + " " + prose(7, 150)
    texts = [" ".join(base), *edited, " ".join(base), half, prose(2, 300), None, "", "", "two words", "two  words", (None, "two words"), (2, edited[0])]
    got = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicates.near_duplicates(docs(texts)).collect() if r.doc_id}
    assert {got[i] for i in range(1, 6)} == {(1, 5)}
    assert [got[i] for i in (6, 7, 8, 9, 10)] == [(i, 1) for i in (6, 7, 8, 9, 10)]
    assert got[11] == got[12] == (11, 2)


def test_copies_of_one_original_are_linked_wherever_its_id_lies(docs):
    base = prose(1, 304, 5000).split()
    rng = random.Random(2)
    # Copies differ from their original at five places each, and so more from each other.
    copies = [" ".join("edited" + str(i) if k in at else w for k, w in enumerate(base)) for i in range(100) for at in [rng.sample(range(3, 300), 5)]]
    texts = [*copies[:50], " ".join(base), *copies[50:]]
    got = near_duplicates.near_duplicates(docs(texts)).collect()
    assert {(r.class_id, r.class_size) for r in got} == {(1, 101)}


@pytest.mark.parametrize("block_words", [1 << 18, 3000])
def test_every_two_members_of_a_band_are_compared_unless_linked(docs, monkeypatch, block_words):
    # All documents meet in one band, so that only comparisons part them.
    monkeypatch.setattr(near_duplicates, "band_keys", lambda registers: np.zeros((len(registers), 1), np.int64))
    texts = []
    for i in range(12):
        base = prose(i, 200, 5000).split()
        texts += [" ".join(base[:k] + ["edited"] + base[k + 1 :]) for k in (20, 90, 160)]
    random.Random(1).shuffle(texts)
    sets = [Counter(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    alike = [[j for j, b in enumerate(sets, 1) if (a & b).total() >= 0.8 * (a | b).total()] for a in sets]
    got = near_duplicates.near_duplicates(docs(texts), block_words=block_words).collect()
    assert {r.doc_id: (r.class_id, r.class_size) for r in got} == {i: (same[0], 3) for i, same in enumerate(alike, 1)}


def edits(passage, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_alignment_matches_the_textbook_recurrence():
    rng = random.Random(5)
    for _ in range(60):
        passage, text = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, 14))) for _ in range(2))
        found = leakage.edit_distance(passage, text, 99)
        assert found[0] == edits(passage, text) == edits(passage, text[found[1] : found[2]])


def test_leaks_are_found_with_edits_and_clean_texts_left_alone(spark, docs):
    passage = prose(1, 50)
    lightly = passage.replace("w1", "W1", 3).replace(" ", "\n ", 2)[:-3] + "xy"
    heavily = " ".join(w if i % 3 else "other" for i, w in enumerate(passage.split()))
    benchmark = spark.createDataFrame([(7, passage), (8, None), (9, ""), (10, "short")], "item_id bigint, text string")
    texts = [prose(2, 40) + " " + passage, lightly + " " + prose(3, 900), heavily, prose(4, 500), None, "", passage + " " + prose(5, 9) + " " + passage]
    for block in (1 << 20, 1):
        found = leakage.leaked_passages(docs(texts), benchmark, block_chars=block).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (2, 7), (7, 7), (7, 7)]
    assert leakage.leaked_passages(docs(texts), benchmark.limit(0)).count() == 0


def test_short_passages_are_found_with_all_edits_allowed():
    rng = random.Random(8)
    for length in range(10, 60):
        passage = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(length))
        budget = int(leakage.EDIT_SHARE * length)
        places = {(i + 1) * length // (budget + 1) for i in range(budget)}
        edited = "".join("#" if i in places else c for i, c in enumerate(passage))
        found = [place for index in leakage.indexed([(1, passage)]) for place in index.find(["before " + edited + " after"])]
        assert found == [(0, 1, 7, length, budget)]


def test_rows_that_repeat_an_id_stay_if_their_texts_differ(spark, docs):
    texts = [(1, prose(1, 60)), (1, prose(2, 60)), (2, prose(2, 60)), (3, prose(3, 60)), (3, prose(3, 60)), (None, prose(3, 60)), (None, prose(3, 60))]
    kept = corpus_pipeline.near_deduplication(spark, docs(texts), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted((i or 0, t) for i, t in [*texts[:2], texts[3], *texts[5:]])


@pytest.mark.parametrize(
    "job", [repeats.without_repeats, lines.without_shared_lines, quality.robust_outliers, near_duplicates.near_duplicates]
)
def test_empty_tables_give_no_rows(docs, job):
    assert job(docs(["x"]).limit(0)).count() == 0


def test_passages_shorter_than_ten_characters_must_be_whole_words(spark, docs):
    benchmark = spark.createDataFrame([(1, "cat"), (2, "no!"), (3, "7"), (4, "a  B")], "item_id bigint, text string")
    texts = ["Concatenate", "the CAT, a cat", "Oh no!!", "17 or 70", "x 7", "a b", "a bc"]
    found = leakage.leaked_passages(docs(texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.length, r.edits) for r in found) == [
        (2, 1, 4, 3, 0), (2, 1, 11, 3, 0), (3, 2, 3, 3, 0), (5, 3, 2, 1, 0), (6, 4, 0, 3, 0),
    ]


def test_line_deduplication_keeps_other_columns_whatever_their_names(spark):
    line = "a made-up line of forty characters and more, shared by all"
    rows = [(i, f"own {i}\n{line}", -i, "x") for i in range(1, 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_lines bigint, n_dropped string")
    got = sorted(tuple(r) for r in corpus_pipeline.line_deduplication(spark, docs, "").collect())
    assert got == [(i, f"own {i}" if i < 6 else text, n, x) for i, text, n, x in rows]


def test_a_repeated_id_does_not_join_unlike_texts(docs):
    first, second = "a " + prose(71, 200), "b " + prose(72, 200)
    rows = [(5, first), (5, second), (6, first + " end"), (7, second + " end"), (8, second + " close"), (9, first), (9, first)]
    got = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicates.near_duplicates(docs(rows)).collect()}
    assert got == {5: (5, 3), 6: (5, 3), 9: (5, 3), 7: (7, 2), 8: (7, 2)}


def test_lines_are_sorted_and_marked_in_one_exchange(docs, monkeypatch):
    monkeypatch.setattr(lines, "STRETCH_IDS", 3)
    line = "This line of forty characters and more is in many documents"
    got = {r.doc_id: r.n_dropped for r in lines.without_shared_lines(docs([(i, f"{line}\n{line}") for i in [*range(20), None, None]])).collect()}
    assert got == {i: 0 if i == 19 else 2 for i in [*range(20), None]}
