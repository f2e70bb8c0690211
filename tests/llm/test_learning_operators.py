"""Toxicity, spelling variants, conversation repair and large groups of near copies, on made-up rows."""

from __future__ import annotations

import heapq
import random

import pytest

from orderlake.llm import near_duplicates, repair, spelling, toxicity

NEXT, KEPT = {0: "u", 1: "u", 3: "u", 2: "a"}, {("s", 0), ("u", 0), ("u", 1), ("u", 3), ("a", 2)}


def plain_repair(turns):
    """Cost and audit from one search that carries whole audits."""
    after, heap, seen = {"s": 1, "u": 2, "a": 3}, [(0, "", 0, 0)], set()
    while True:
        cost, audit, at, place = heapq.heappop(heap)
        if (at, place) in seen:
            continue
        seen.add((at, place))
        if at == len(turns) and place in (0, 3):
            return cost, audit
        heapq.heappush(heap, (cost + 3, audit + "I", at, after[NEXT[place]]))
        if at < len(turns):
            role, state = turns[at]
            more = 3 * (state == repair.TRUNCATED)
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, place))
            if state != repair.REMOVE:
                heapq.heappush(heap, (cost + 3 + more, audit + "R", at + 1, after[NEXT[place]]))
                if (role, place) in KEPT:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, after[role]))


def test_repairs_are_the_cheapest_with_the_least_audit():
    draw = random.Random(1)
    for _ in range(3000):
        turns = [(draw.choice("suax"), draw.choice([0, 0, 0, 1, 2])) for _ in range(draw.randrange(9))]
        assert repair.cheapest_edits(turns)[:2] == plain_repair(turns), turns


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 2, "user", "Hi."), (1, 3, "assistant", "Yes"), (1, None, "system", "Be kind."), (2, 0, None, None),
        (None, 0, "user", "Lost."), (3, 5, "assistant", "Well!\n"), (3, 6, "user", " \t"),
    ]
    inspected = repair.inspect(spark.createDataFrame([(*r, 0) for r in rows], "conv_id bigint, turn bigint, role string, text string, fault int"))
    plans = repair.plan_repairs(inspected)
    found = {r.conv_id: tuple(r)[1:-1] for r in plans.collect()}
    assert found == {1: (1, 0, 1, 1, 1, 7, "KKDK"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 1, 0, 0, 0, 7, "IKD")}
    turns = [tuple(r) for r in repair.repaired_turns(inspected, plans).orderBy("conv_id", "place").collect()]
    assert turns == [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Yes"), (3, 0, "user", ""), (3, 1, "assistant", "Well!\n"),
    ]
    assert repair.plan_repairs(inspected.where("false")).count() == 0


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("cell", [20, 20_000])
def test_spelling_variants_equal_a_comparison_of_all_words(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    draw = random.Random(2)
    words = {"".join(draw.choice("abcé") for _ in range(draw.randrange(4, 9))): draw.randrange(1, 60) for _ in range(500)}
    kept = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    expected, forms = {}, {}
    for word, n in kept.items():
        close = [other for other in kept if near(word, other)]
        best = min(close, key=lambda w: (-kept[w], w), default=None)
        forms[word] = best if best and kept[best] >= 2 * n else None
        expected[word] = (n, len(close), forms[word] and kept[best])
    counts = spark.createDataFrame([*words.items(), (None, 9)], "word string, n bigint")
    got = spelling.variants(counts).collect()
    assert len(got) == len(kept) and {r.word: (r.n, r.n_near, r.form_n) for r in got} == expected
    for r in got:
        root = r.word
        while forms[root]:
            root = forms[root]
        assert (r.form, r.root) == (forms[r.word], root)
    assert spelling.variants(counts.where("false")).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    docs = spark.createDataFrame([("Ab'ÀB ab",), (None,), ("",), ("AB9ab",)], "text string")
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == {("ab", 4), ("Àb", 1)}


def test_toxic_words_are_learned_and_found_in_held_out_texts(spark):
    draw = random.Random(3)
    syllables = ["ra", "to", "mi", "ne", "su", "ka", "lo", "vi"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.choice([1, 2, 2, 3])))

    def text(toxic: bool) -> str:
        words = [word() for _ in range(120)]
        for _ in range(4 * toxic):
            words[draw.randrange(120)] = draw.choice(["grumblefink", "snotwart", "dungbeetle"])
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 600"))
    scored = toxicity.score(table.where("doc_id >= 600").withColumn("score", table.toxic), model).collect()
    assert sum((r.score >= 0.3) == bool(r.toxic) for r in scored) >= 0.97 * len(scored)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "x" * 200_000)], "doc_id bigint, text string")
    assert all(0 <= r.score < 0.3 for r in toxicity.score(odd, model).collect())
    assert toxicity.fit(table.where("toxic = 0")) is None and toxicity.fit(table.where("false")) is None
    assert {r.score for r in toxicity.score(odd, None).collect()} == {0.0}


def test_a_large_group_of_near_copies_equals_a_comparison_of_all_texts(spark):
    draw = random.Random(4)
    base = [f"w{draw.randrange(1000)}" for _ in range(100)]
    texts = []
    for i in range(400):
        words = list(base) if i % 4 else [f"v{i}x{k}" for k in range(60)]
        for _ in range(draw.randrange(1, 8)):
            words[draw.randrange(len(words))] = f"x{draw.randrange(10_000)}"
        texts.append(" ".join(words))
    sets = [set(zip(words, words[1:])) for words in map(str.split, texts)]
    root = list(range(400))

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in range(400):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.link(docs, shingle=2).collect()} == {i: top(i) for i in range(400)}
