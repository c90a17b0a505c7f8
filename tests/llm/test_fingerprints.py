"""Fingerprints and their components against comparing all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from subscriber_analytics.llm import fingerprints, words


def plain_fingerprint(text):
    found = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """The set of members that each can reach through pairs with at most four differing bits."""
    group = list(range(len(prints)))
    for i, j in combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 4:
            group = [group[i] if g == group[j] else g for g in group]
    return group


def test_any_four_shared_bytes_include_an_index_entry():
    assert all(any(set(entry) <= set(four) for entry in fingerprints.POSITIONS) for four in combinations(range(8), 4))


def test_links_join_what_all_pairs_join():
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(5)]
    prints = list({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for c in centres for _ in range(40)})
    joined = list(range(len(prints)))
    for a, b in fingerprints.link_members(np.array(prints, np.uint64)):
        old, new = joined[prints.index(a)], joined[prints.index(b)]
        joined = [new if g == old else g for g in joined]
    expected = components(prints)
    assert len(set(zip(joined, expected))) == len(set(joined)) == len(set(expected)) > 5


@pytest.mark.parametrize("block_entries", [1 << 13, 3])
def test_components_match_all_pairs(docs, monkeypatch, block_entries):
    rng = random.Random(2)
    long = [f"Word{rng.randrange(900)}" for _ in range(700)]
    texts = [None, "", " \n", "one", "ONE", "one  two\x0bthree", "É a b c d", "é a b c d", " ".join(long)]
    for _ in range(12):
        copy = list(long)
        copy[rng.randrange(700)] = "changed"
        texts.append("\n".join(copy))
    texts += [" ".join(f"w{rng.randrange(50)}" for _ in range(n)) for n in (3, 4, 5, 60, 200)]
    prints = [plain_fingerprint(t) for t in texts]
    monkeypatch.setattr(words, "SLICE_BYTES", 500)
    group = components(prints)
    expected = {i: (f"{p:016x}", min(j for j, g in enumerate(group, 1) if g == group[i - 1])) for i, p in enumerate(prints, 1)}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprints.fingerprint_components(docs(texts), block_entries).collect()}
    assert got == expected
    assert expected[1] == expected[2] == expected[3] == ("0" * 16, 1)


def test_rows_without_or_with_the_same_id(docs):
    rows = [(None, "lone text of some words"), (None, "a b c d e"), (7, "a b c d e"), (7, "quite another text here"), (3, "A b c d e")]
    got = sorted(((r.doc_id, r.component_id) for r in fingerprints.fingerprint_components(docs(rows)).collect()), key=str)
    assert got == [(3, 3), (7, 3), (7, 7), (None, 3), (None, None)]
    assert fingerprints.fingerprint_components(docs([])).collect() == []
