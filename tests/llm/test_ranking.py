"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from subscriber_analytics.llm import ranking, words

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(texts, items, n=20):
    """(item_id, rank, doc_id, score), with whole numbers throughout but for the logarithm."""
    counts = {i: Counter(plain_terms(t)) for i, t in texts if plain_terms(t)}
    total, holders = sum(c.total() for c in counts.values()), Counter(t for c in counts.values() for t in c)
    result = []
    for item, text in items:
        scores = []
        for i, own in counts.items():
            length = 100 - 25 + 25 * own.total() * len(counts) // total
            score = 0
            for t in plain_terms(text):
                weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[t] + 1)))
                score += weight * (10**9 * own[t] // (1000 * own[t] + 12 * length))
            scores += [(-score, i)] if score else []
        result += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:n], 1)]
    return sorted(result)


@pytest.fixture
def items(spark):
    return lambda rows: spark.createDataFrame(rows, "item_id bigint, text string")


def test_terms_are_runs_of_letters_digits_and_other_scripts(monkeypatch):
    text = "Don't stop—ÉTÉ été x1_y2\x7fend\x85still É" + " long" * 300
    expected = Counter(plain_terms(text))
    assert {t.decode(): n for t, n in ranking.terms(text.encode()).items()} == expected
    monkeypatch.setattr(words, "SLICE_BYTES", 16)
    assert {t.decode(): n for t, n in ranking.terms(text.encode()).items()} == expected


@pytest.mark.parametrize("block_terms", [1 << 16, 1])
def test_ranking_matches_scoring_everything(docs, items, monkeypatch, block_terms):
    monkeypatch.setattr(ranking, "COUNTED_TERMS", 50)
    rng = random.Random(3)

    def prose(n):
        return " ".join(f"W{int(rng.paretovariate(0.6)) % 900}" for _ in range(n))

    texts = list(enumerate([None, "", "...", "w1", "W1", "w1 w1 w1", prose(3000)] + [prose(rng.randrange(1, 200)) for _ in range(90)], 1))
    asked = [(1, "w1"), (2, prose(30)), (3, "w1 w1 W2, w3!"), (4, None), (5, "??"), (6, "unheard-of"), (7, texts[50][1])]
    got = ranking.best_documents(docs(texts), items(asked + asked[:1]), block_terms=block_terms).collect()
    assert sorted(map(tuple, got)) == plain_ranking(texts, asked)


def test_bounds_are_never_below_scores():
    rng = random.Random(4)
    found = [Counter(f"t{rng.randrange(300)}".encode() for _ in range(rng.randrange(1, 400))) for _ in range(60)]
    corpus = ranking.Corpus(60, sum(c.total() for c in found))

    class Asked:
        query, terms = 5, [(f"t{i}".encode(), 100 * i + 1) for i in range(0, 300, 7)]

    queries = ranking.Queries([Asked])
    bounds = queries.bounds(ranking.sketches(found, corpus))[:, 0]
    assert all(b >= queries.score(5, c, corpus) for b, c in zip(bounds, found))


def test_documents_without_an_id_and_empty_tables(docs, items):
    got = ranking.best_documents(docs([(None, "apple pie"), (4, "apple"), (4, "apple tart"), (9, "plum")]), items([(1, "apple")])).collect()
    assert [(r.rank, r.doc_id) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 4), (2, 4)]
    assert ranking.best_documents(docs([]), items([(1, "apple")])).collect() == []
    assert ranking.best_documents(docs(["apple"]), items([])).collect() == []
