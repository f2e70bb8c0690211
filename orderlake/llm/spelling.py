"""Spelling variants: which rarer words differ from a commoner one by a single letter.

One inserted, deleted or replaced letter changes the letter counts of a word by two at most in all.
Words are therefore points whose coordinates count their letters, and near words are sought within
that distance: a k-d tree for each word length leaves out every box that is too far off, and the
order of letters is compared for the few words left. The upper levels of the trees deal the
words to cells, which tasks search on their own; a word is sought in each cell that its
surroundings reach.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.storage import stored

#: Letters are counted in so many classes (a to z, and the rest by code point), each up to `MOST`.
#: Words can only seem nearer than they are by this, so no pair is lost.
CLASSES, MOST = 32, 2
#: About how many words a cell holds, how many a box of the tree within a cell, and how many are sought at once.
CELL, BOX, BATCH = 20_000, 64, 8192
#: Words from which the cells are laid out. Their choice changes the balance of cells, not the result.
SAMPLE = 100_000

_WORD = re.compile("[a-zÀ-ÿ]+")


class Box(NamedTuple):
    """A node of a k-d tree: bounds of its letter counts (see `_bits`), and two halves or the words in it."""

    low: np.ndarray
    high: np.ndarray
    halves: tuple[Box, Box] | None
    words: np.ndarray | int


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in the whole `text` of all documents: columns `word` and `n`.

    Words are runs of letters a to z and of À to ÿ; A to Z count as a to z. A null text has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch["text"].to_pylist():
                seen.update(_WORD.findall((text or "").encode().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words, one row each, filled up with 0."""
    width = max(map(len, words), default=1)
    filled = [word.ljust(width, "\0") for word in words]
    return np.frombuffer("".join(filled).encode("utf-32-le"), np.uint32).reshape(len(words), width)


def _letter_counts(words: list[str]) -> np.ndarray:
    codes = _codes(words)
    kind = np.where((codes >= 97) & (codes < 123), codes - 97, 26 + codes % (CLASSES - 26)).astype(np.int64)
    row = np.arange(len(words))[:, None]
    used = codes > 0
    counts = np.bincount((row * CLASSES + kind)[used], minlength=len(words) * CLASSES).reshape(-1, CLASSES)
    return np.minimum(counts, MOST).astype(np.int8)


def _bits(counts: np.ndarray) -> np.ndarray:
    """Counts as that many set bits each, one column of 64-bit numbers per word.

    Differing bits of two words then number their distance, and those that a word lacks of a box's
    lower bound or has beyond its upper one number its distance from the box."""
    filled = counts[:, :, None] > np.arange(MOST)
    return np.ascontiguousarray(np.packbits(filled.reshape(len(counts), -1), axis=1).view(np.uint64).T)


def _tree(points: np.ndarray, ids: np.ndarray, most: float, low: np.ndarray, high: np.ndarray, tight: bool) -> Box:
    """Halve points at the median of their most spread letter until a box holds `most`.

    `tight` boxes fit their points; others fill the whole space between them."""
    own = points[ids]
    if tight:
        low, high = own.min(0), own.max(0)
    if len(ids) > most:
        letter = int(own.var(0).argmax())
        split = int(np.median(own[:, letter]))
        split -= split == own[:, letter].max()
        left = own[:, letter] <= split
        if left.any() and not left.all():
            below, above = high.copy(), low.copy()
            below[letter], above[letter] = split, split + 1
            halves = _tree(points, ids[left], most, low, below, tight), _tree(points, ids[~left], most, above, high, tight)
            return Box(*_bits(np.stack([low, high])).T[:, :, None], halves, ids[:0])
    return Box(*_bits(np.stack([low, high])).T[:, :, None], None, ids)


def _reached(box: Box, points: np.ndarray, rows: np.ndarray, distance: int) -> Iterator[tuple[Box, np.ndarray]]:
    """Undivided boxes and the columns of `points` that are no further from them than `distance`."""
    x = points[:, rows]
    off = np.bitwise_count((box.low & ~x) | (x & ~box.high)).sum(0, dtype=np.uint8)
    rows = rows[off <= distance]
    if len(rows) and box.halves is None:
        yield box, rows
    elif len(rows):
        for half in box.halves:
            yield from _reached(half, points, rows, distance)


def _cells(words: DataFrame) -> dict[int, Box]:
    """For each word length the upper levels of its tree, whose undivided boxes are numbered cells."""
    total = words.count()
    part = min(1.0, SAMPLE / max(total, 1))
    rows = words.where(F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < part * 1_000_000).select("word").collect()
    by_length: dict[int, list[str]] = {}
    for r in sorted(rows):
        by_length.setdefault(len(r.word), []).append(r.word)
    numbers = iter(range(1 << 31))
    low, high = np.zeros(CLASSES, np.int8), np.full(CLASSES, MOST, np.int8)

    def numbered(box: Box) -> Box:
        return box._replace(words=next(numbers)) if box.halves is None else box._replace(halves=tuple(map(numbered, box.halves)))

    return {
        size: numbered(_tree(_letter_counts(some), np.arange(len(some)), CELL * part, low, high, False))
        for size, some in by_length.items()
    }


def _dealt(words: DataFrame) -> DataFrame:
    """Each word in its own cell (`sought` false), and in each cell where near words can be (true).

    Words of equal length are within two counts, those one letter longer within one. Lengths without
    a tree get one cell each, numbered below zero.
    """
    shared = words.sparkSession.sparkContext.broadcast(_cells(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            names = batch["word"].to_pylist()
            if not names:
                continue
            points, sizes = _bits(_letter_counts(names)), np.array(list(map(len, names)))
            cells, rows, sought = [], [], []
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                for length, distance, seeks in ((size, 0, False), (size, 2, True), (size + 1, 1, True)):
                    tree = trees.get(int(length))
                    found = [(-int(length), own)] if tree is None else [(box.words, near) for box, near in _reached(tree, points, own, distance)]
                    for cell, near in found:
                        cells.append(np.full(len(near), cell))
                        rows.append(near)
                        sought.append(np.full(len(near), seeks))
            at = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(cells), pa.int32()), pa.array(np.concatenate(sought)), batch["word"].take(at), batch["n"].take(at)],
                names=["cell", "sought", "word", "n"],
            )

    return words.select("word", "n").mapInArrow(run, "cell int, sought boolean, word string, n bigint")


class _Cell:
    """The words of one cell in a tree, searched for words that differ by one letter."""

    def __init__(self, words: list[str], n: np.ndarray):
        self.words, self.n, self.size = words, n, len(words[0])
        counts = _letter_counts(words)
        self.points, self.codes = _bits(counts), _codes(words)
        self.tree = _tree(counts, np.arange(len(words)), BOX, counts[0], counts[0], True)

    def near(self, sought: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of sought words, all of one length, and of the cell's words near them."""
        points, codes, size = _bits(_letter_counts(sought)), _codes(sought), len(sought[0])
        distance = 2 if size == self.size else 1
        pairs = [(np.zeros(0, int), np.zeros(0, int))]
        for box, rows in _reached(self.tree, points, np.arange(len(sought)), distance):
            apart = np.bitwise_count(points[:, rows, None] ^ self.points[:, None, box.words]).sum(0, dtype=np.uint8)
            one, other = np.nonzero(apart <= distance)
            pairs.append((rows[one], box.words[other]))
        one, other = map(np.concatenate, zip(*pairs))
        a, b = codes[one], self.codes[other]
        if size == self.size:
            fits = (a != b).sum(1) == 1
        else:
            start = np.cumprod(a == b[:, :size], axis=1).sum(1)
            end = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
            fits = start + end >= size
        return one[fits], other[fits]


def _near_words(dealt: DataFrame) -> DataFrame:
    """Near words of each word in each cell: their number, and the commonest one of them."""
    schema = "word string, n_near bigint, near string, near_n bigint"

    def summed(words: list[str], at: np.ndarray, near: list[str], near_n: np.ndarray, to: np.ndarray) -> pa.RecordBatch:
        best: dict[int, tuple[int, str]] = {}
        for one, other in zip(at.tolist(), to.tolist()):
            key = (-int(near_n[other]), near[other])
            if one not in best or key < best[one]:
                best[one] = key
        times = np.bincount(at, minlength=len(words))
        return pa.RecordBatch.from_arrays(
            [
                pa.array([words[i] for i in best], pa.string()), pa.array([times[i] for i in best], pa.int64()),
                pa.array([word for _, word in best.values()], pa.string()), pa.array([-n for n, _ in best.values()], pa.int64()),
            ],
            names=["word", "n_near", "near", "near_n"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, own, cell = None, [], None
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                part = batch.slice(start, BATCH)
                keys = np.array([part["cell"].to_numpy(), part["sought"].to_numpy(zero_copy_only=False), pc.utf8_length(part["word"]).to_numpy()]).T
                edges = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
                for first, last in zip([0, *edges], [*edges, len(part)]):
                    number, sought, _ = keys[first].tolist()
                    words, n = part["word"].slice(first, last - first).to_pylist(), part["n"].slice(first, last - first).to_numpy()
                    if number != current:
                        current, own, cell = number, [], None
                    if not sought:
                        own.append((words, n))
                        continue
                    if cell is None and own:
                        cell = _Cell([word for some, _ in own for word in some], np.concatenate([some for _, some in own]))
                        own = []
                    if cell is None:
                        continue
                    one, other = cell.near(words)
                    yield summed(words, one, cell.words, cell.n, other)
                    if len(words[0]) != cell.size:
                        yield summed(cell.words, other, words, n, one)

    by_cell = dealt.repartition("cell").sortWithinPartitions("cell", "sought", F.length("word"))
    return by_cell.mapInArrow(run, schema)


def variants(counts: DataFrame, letters: int = 5, uses: int = 3, times: int = 2) -> DataFrame:
    """The commoner form of each word.

    Args:
        counts: distinct `word` and its number of uses `n`. Words with fewer than `letters` code
            points or `uses` uses are left out; so are nulls.

    Returns:
        word, n, n_near (words that differ by one letter), form (the commonest of them, ties by code
        point, if it has at least `times` the uses; else null), form_n (its uses) and root (the last word on
        the way from form to form, or the word itself).
    """
    words = stored(counts.where((F.length("word") >= letters) & (F.col("n") >= uses)).select("word", "n"), "words")
    near = _near_words(_dealt(words)).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    better = -F.col("best.less") >= times * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(better, F.col("best.near")).alias("form"),
        F.when(better, -F.col("best.less")).alias("form_n"),
    ), "forms")
    # Each turn doubles how far `root` looks ahead; uses double from form to form, so ways are short.
    ahead = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        ahead = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return formed.join(ahead, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
