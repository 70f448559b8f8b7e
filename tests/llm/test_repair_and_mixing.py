"""Source mixing, conversation repair and periodic runs against exhaustive searches."""

import hashlib
import heapq
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from dimhistory.llm import conversation_repair, periodic_runs, source_mixing
from dimhistory.llm.queries import conversation_repairs, document_runs


def test_documents_fill_a_budget_as_well_as_any_choice():
    rng = random.Random(1)
    for _ in range(1500):
        lengths = np.unique(rng.choices(range(1, 40), k=rng.randint(1, 4)))
        counts = np.array([rng.randint(1, 4) for _ in lengths])
        budget = rng.randint(0, int((lengths * counts).sum()))
        picked = source_mixing.fit_counts(lengths, counts, budget)
        choices = itertools.product(*[range(c + 1) for c in counts])
        assert (0 <= picked).all() and (picked <= counts).all()
        assert abs((picked * lengths).sum() - budget) == min(abs(sum(a * b for a, b in zip(c, lengths)) - budget) for c in choices)


def test_a_large_source_is_filled_to_the_word():
    lengths = np.arange(7, 9000, 5)
    counts = np.random.default_rng(2).integers(1, 300, len(lengths))
    budget = int((lengths * counts).sum() * 0.37)
    assert (source_mixing.fit_counts(lengths, counts, budget) * lengths).sum() == budget


def test_targets_stop_at_their_limit():
    found = source_mixing.target_words({"a": 100, "b": 10, None: 0}, {"a": 1, "b": 3, None: 2}, 1.5, 2)
    assert found == {"b": 20, None: 0, "a": 145}


def test_mix_of_odd_rows(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["x", "x", "x", "y", None]), rng.choice([7, 7, 7, 7, rng.randint(1, 90)]), "clash") for i in range(4000)]
    rows += [(None, "x", 5, ""), (9000, "x", None, ""), (9001, "nothing", 0, ""), (1, "x", 7, ""), (1, "x", 7, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, Copies string")
    weights = {"x": 1, "y": 3, None: 2, "nothing": 1}
    out = source_mixing.mix_sources(docs, weights)
    assert out.columns == ["doc_id", "source", "size", "source_size", "target", "copies"]
    found = out.collect()
    assert len(found) == len(rows) and {r.copies for r in found} == {0, 1, 2}
    for source in weights:
        mine = [r for r in found if r.source == source]
        assert abs(sum(r.copies * (r["size"] or 0) for r in mine) - mine[0].target) <= 1
    assert Counter(found) == Counter(source_mixing.mix_sources(docs.repartition(5), weights).collect())
    assert source_mixing.mix_sources(docs.limit(0), {}).count() == 0


def cheapest(turns):
    """Cost and first of the cheapest repairs, by a search over whole edit strings."""
    seen, faults = set(), []
    for role, text in turns:
        faults.append(conversation_repair.fault(role, text, seen))
        seen.add((role, text))
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, roles = heapq.heappop(heap)
        if i == len(turns) and roles[-1:] in ("", "a"):
            return cost, edits
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        follower = "a" if roles[-1:] == "u" else "u"
        heapq.heappush(heap, (cost + 2, edits + "I", i, roles + follower))
        if i == len(turns):
            continue
        heapq.heappush(heap, (cost + 3, edits + "D", i + 1, roles))
        if faults[i] not in ("blank", "duplicate"):
            extra, initial = faults[i] == "truncated", turns[i][0][:1]
            heapq.heappush(heap, (cost + 2 + extra, edits + "R", i + 1, roles + follower))
            if initial == follower or (initial == "s" and not roles):
                heapq.heappush(heap, (cost + extra, edits + "K", i + 1, roles + initial))


def test_repairs_are_the_first_of_the_cheapest():
    rng = random.Random(4)
    roles, texts = ["system", "user", "assistant", "user", "assistant", " ", "tool"], ["a.", "b", "c!", "d?", "e.", "", " \n"]
    for _ in range(4000):  # made-up turns, longer than one block
        turns = [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(0, 20))]
        found = conversation_repair.repair(turns)
        assert (found["cost"], found["audit"]) == cheapest(turns)
        assert "".join(t["role"][0] for t in found["repaired"]).removeprefix("s").replace("ua", "") == ""


def test_repair_of_odd_conversations(spark):
    # Made-up turns.
    rows = [
        (1, 0, "user", "Hello there.", "x"),
        (1, 2, "assistant", "Good day.", "x"),
        (2, None, None, None, "x"),
        (3, 1, "user", "Why?", "x"),
        (3, 1, "user", "Why?", "x"),
        (None, 5, "assistant", "Because it", "x"),
    ] + [(4, i, ("user", "assistant")[i % 2], f"Turn {i}.", "x") for i in range(3000)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, cost string")
    ids = turns.select("conv_id").unionByName(spark.createDataFrame([(9,)], "conv_id bigint"))
    found = {r.conv_id: r for r in conversation_repairs(turns, ids).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1])[1:] == (1, 0, 0, 0, 0, 0, "KK", digest("user:Hello there.\nassistant:Good day."))
    assert tuple(found[2])[1:] == (0, 1, 0, 0, 0, 3, "D", digest(""))
    assert tuple(found[3])[1:] == (0, 0, 1, 0, 1, 5, "KDI", digest("user:Why?\nassistant:"))
    assert tuple(found[None])[1:] == (0, 0, 0, 1, 0, 3, "D", digest(""))  # "IK" costs as much
    assert found[4].cost == 0 and found[4].audit == "K" * 3000
    assert tuple(found[9])[1:] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert conversation_repair.repair_conversations(turns.limit(0)).count() == 0


def plain_runs(words):
    """Runs found by trying every period at every place."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length, stretch = end + q - start, words[start : end + q]
            if end > start and length >= max(6, 4 * q) and not any(stretch[r:] == stretch[:-r] for r in range(1, q)):
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_words(rng, letters, n):
    words = []
    while len(words) < n:
        root = [rng.randrange(letters) for _ in range(rng.choice([1, 2, 3, 5, 9, 17]))]
        words += (root * rng.randint(1, 7))[: rng.randint(1, 100)]
    return words


def test_runs_match_a_plain_search():
    rng = random.Random(5)
    for _ in range(2000):
        words = repetitive_words(rng, rng.choice([1, 2, 3, 5]), rng.choice([3, 20, 60, 150]))
        assert periodic_runs.runs_of(np.array(words)) == plain_runs(words)


@pytest.mark.parametrize("words_at_once", [1, 200_000])
def test_runs_of_odd_documents(spark, monkeypatch, words_at_once):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", words_at_once)
    texts = [None, "", " \n", "la " * 7, "la\x85la " * 7, "we go on " * 30_000, "one two three", "one two three " * 3 + "one two  three"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] * 2, "doc_id bigint, text string, Runs int").coalesce(1)
    found = periodic_runs.find_runs(docs)
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    shown = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in found.collect()}
    assert shown == {
        0: ([], ""),
        1: ([], ""),
        2: ([], ""),
        3: ([(0, 7, 1)], "la"),
        4: ([(0, 7, 1)], "la\x85la"),
        5: ([(0, 90_000, 3)], "we go on"),
        6: ([], "one two three"),
        7: ([(0, 12, 3)], "one two three"),
    }
    listed = {r.doc_id: r for r in document_runs(docs).collect()}
    assert tuple(listed[7])[1:6] == (1, 0, 12, 3, 4000) and listed[7].runs_sha256 == hashlib.sha256(b"0,12,3\n").hexdigest()
    assert tuple(listed[0])[1:6] == (0, None, None, None, None) and listed[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0
