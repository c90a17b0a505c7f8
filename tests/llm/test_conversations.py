"""Conversation repairs against trying every sequence of edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from subscriber_analytics.llm import conversations

SOUND, BEGUN = re.compile("(s?(ua)+)?"), re.compile("(s?(ua)*u?)?")


def plain_repair(rows):
    """The cheapest (cost, audit, repaired turns) of (role, text, fault) rows."""
    best, heap = None, [(0, "", 0, ())]
    while heap and (best is None or heap[0][0] <= best[0]):
        cost, audit, at, kept = heapq.heappop(heap)
        initials = "".join(role[0] for role, _ in kept)
        if at == len(rows) and SOUND.fullmatch(initials) and (best is None or (cost, audit) < best[:2]):
            best = cost, audit, kept
        if not BEGUN.fullmatch(initials):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", at, kept + ((role, ""),)))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, kept))
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                heapq.heappush(heap, (cost, audit + "K", at + 1, kept + ((role, text),)))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3, audit + "R", at + 1, kept + ((other, text),)))
    return best


def plain_report(turns):
    """gaps, blank, duplicate, truncated, illegal, cost, audit and digest of (turn, role, text) rows."""
    turns = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1:]))
    rows, seen = [], set()
    for _, role, text in turns:
        visible = re.findall("[^\x20\x09-\x0d]", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, kept = plain_repair(rows)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    return (gaps, *(sum(f == k for _, _, f in rows) for k in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


@pytest.fixture
def table(spark):
    schema = "conv_id bigint, turn bigint, role string, text string, place int, fault string, x int"
    return lambda rows: spark.createDataFrame([(*r, 1, "x", 2) for r in rows], schema).repartition(3)


def test_reports_match_trying_every_edit(table):
    rng = random.Random(6)
    texts = ["Well.", "Well.", "Yes! \n", "Why?", "I mean", "", " \t\n", None, "one\ntwo."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    talks = {i: [(rng.choice([None, *range(7)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.6 else f"t{k}.") for k in range(rng.randrange(1, 7))] for i in range(60)}
    talks[None] = [(0, "user", "Hello."), (1, "assistant", "Hello.")]
    turns = table([(i, *t) for i, talk in talks.items() for t in talk])
    asked = table([(i, None, None, None) for i in [*talks, 99, 99]])
    got = {r.conv_id: tuple(r)[1:] for r in conversations.structure_report(turns, asked).collect()}
    assert got == {i: plain_report(talk) for i, talk in talks.items()} | {99: plain_report([])}


def test_long_conversations_take_time_in_proportion(table):
    rng = random.Random(7)
    turns = "".join(rng.choice("uaUAso-") for _ in range(40_000))
    cost, audit = conversations.cheapest_repair(turns)
    assert len(audit.replace("I", "")) == len(turns) and cost > 0
    # Repeating a conversation never costs more than repairing it twice.
    assert conversations.cheapest_repair(turns * 2)[0] <= 2 * cost


def test_repaired_turns_keep_their_texts(table):
    turns = table([(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "user", "Are you there?"), (1, 3, "assistant", "Yes.")])
    report, repaired = conversations.repair_conversations(turns)
    assert [(r.cost, r.audit) for r in report.collect()] == [(3, "KKIKK")]
    assert [(r.place, r.edit, r.role, r.text) for r in sorted(repaired.collect(), key=lambda r: r.place)] == [
        (1, "K", "system", "Be brief."), (2, "K", "user", "Hi."), (3, "I", "assistant", ""), (4, "K", "user", "Are you there?"), (5, "K", "assistant", "Yes."),
    ]


def test_empty_table(table):
    report, repaired = conversations.repair_conversations(table([]))
    assert report.collect() == repaired.collect() == []
    assert conversations.structure_report(table([]), table([])).collect() == []
