"""Near-duplicate groups against all pairs compared by brute force; the texts are made up for the test.

Several hundred near copies of two templates differ by a few words each, so that many pairs lie on
both sides of the wanted similarity."""

from __future__ import annotations

import random

import pytest

from orderlake.llm import near_duplicates


def groups_of(texts: dict[int, str | None], size: int) -> dict[int, int]:
    """The least id reachable over pairs that share four fifths of their shingles."""
    sets = {}
    for key, text in texts.items():
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    found = {}
    for start in sorted(texts):
        reached = [start] if start not in found else []
        for key in reached:
            found[key] = start
            for other in texts:
                both = len(sets[key] & sets[other])
                if other not in found and both and 100 * both >= 80 * (len(sets[key]) + len(sets[other]) - both):
                    found[other] = start
                    reached.append(other)
    return found


@pytest.mark.parametrize("size", [2, 5])
def test_large_groups_equal_brute_force(spark, size):
    draw = random.Random(size)
    word = lambda: f"w{draw.randrange(5000)}"
    templates, texts = [[word() for _ in range(90)] for _ in range(2)], {}
    for key in range(460):
        words = list(draw.choice(templates))
        for _ in range(draw.choice([0, 1, 2, 4, 6, 8])):
            words[draw.randrange(len(words))] = word()
        texts[key] = " ".join(words[: draw.choice([90, 90, 85, 40])])
    texts |= {900: None, 901: "", 902: " \t", 903: "One", 904: "one", 905: "one two"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = near_duplicates.link(docs, shingle=size).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_of(texts, size) and len(found) == len(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
