"""Removal of passages that repeat across or within texts, to the byte.

A sparse suffix array: of all suffixes only those are sorted that start at an anchor, the 50-byte
string with the least hash among those inside a 100-byte string. Equal strings have equal anchors,
so nothing is missed. Sampled splitters range-partition the anchors by fingerprint, each bucket
sorts its own, and neighbours are compared: an anchor whose whole surroundings occur earlier is
repeated as a whole. Where surroundings only partly agree, at the ends of repeated passages, the
single 100-byte strings are sorted and compared in the same way.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm import text as tx
from orderlake.storage import stored

LENGTH, GRAM = 100, 50
STARTS = "array<struct<gram: bigint, around: bigint, start: int, width: int>>"


def _hasher(data: np.ndarray):
    """A function giving 64-bit hashes of data[starts:ends]."""
    power, inverse = tx.power_tables(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1])))
    return lambda starts, ends: tx.mix((sums[ends] - sums[starts]) * inverse[starts])


def _string_starts(block: tx.Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and position of every 100-byte string that lies within one text."""
    sizes = np.maximum(np.diff(block.bounds) - LENGTH, 0)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + block.bounds[:-1][rows]


def _anchors(column: pa.Array) -> list[pa.Array]:
    """Runs of neighbouring strings with one anchor: fingerprints, first start and number."""
    sizes, parts = [], []
    for block in tx.blocks(column):
        rows, at = _string_starts(block)
        if not len(at):
            sizes.append(np.zeros(block.last - block.first, int))
            continue
        hashed = _hasher(block.data)
        begins = np.arange(len(block.data) - GRAM + 1)
        least = (hashed(begins, begins + GRAM) & np.uint64(0xFFFFFFFF00000000)) | begins.astype(np.uint64)
        span, wanted = 1, LENGTH - GRAM + 1
        while 2 * span <= wanted:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        least = np.minimum(least[: len(least) - (wanted - span)], least[wanted - span :])
        anchor = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1]))))
        width = np.diff(np.append(new, len(at)))
        first, anchor = at[new], anchor[new]
        around = tx.mix(hashed(first, first + width - 1 + LENGTH) + (anchor - first).astype(np.uint64))
        sizes.append(np.bincount(rows[new], minlength=block.last - block.first))
        parts.append((hashed(anchor, anchor + GRAM).view(np.int64), around.view(np.int64), first - block.bounds[rows[new]], width))
    return [_lists(sizes, parts)]


def _strings(column: pa.Array, wanted: pa.Array) -> list[pa.Array]:
    """Each wanted run of string starts, as single strings of width 1."""
    sizes, parts = [], []
    for block in tx.blocks(column):
        runs = wanted.slice(block.first, block.last - block.first)
        count = np.diff(runs.offsets.to_numpy())
        flat = runs.flatten()
        start, width = (flat.field(name).to_numpy().astype(np.int64) for name in ("start", "width"))
        rows = np.repeat(np.repeat(np.arange(len(count)), count), width)
        at = np.repeat(start - (np.cumsum(width) - width), width) + np.arange(width.sum())
        begins = at + block.bounds[rows]
        gram = _hasher(block.data)(begins, begins + LENGTH).view(np.int64)
        sizes.append(np.bincount(rows, minlength=len(count)))
        parts.append((gram, np.zeros(len(at), np.int64), at, np.ones(len(at), np.int64)))
    return [_lists(sizes, parts)]


def _lists(sizes: list[np.ndarray], parts: list[tuple]) -> pa.Array:
    gram, around, start, width = map(np.concatenate, zip(*parts)) if parts else [np.zeros(0, np.int64)] * 4
    items = pa.StructArray.from_arrays(
        [pa.array(gram, pa.int64()), pa.array(around, pa.int64()), pa.array(start, pa.int32()), pa.array(width, pa.int32())],
        names=["gram", "around", "start", "width"],
    )
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *np.concatenate(sizes)] if sizes else [0]), pa.int32()), items)


def _compared(rows: DataFrame) -> DataFrame:
    """Sort rows and compare neighbours: what occurs earlier, and what must be looked at closer.

    Returns doc_id, text_hash, start, width and `whole`: true if gram and surroundings occur
    earlier; false for the first place of surroundings whose gram has others too. The last row of a
    batch is carried over, and so is the first row of a gram until other surroundings turn up.
    """
    order = ["gram", "around", "doc_id", "start", "text_hash"]
    names = ["doc_id", "text_hash", "start", "width"]

    def run(batches):
        last, waiting = None, None
        for batch in batches:
            if not len(batch):
                continue
            gram, around, start = (batch[name].to_numpy() for name in ("gram", "around", "start"))
            doc = batch["text_hash"].to_numpy() ^ batch["doc_id"].fill_null(0).to_numpy()
            before = lambda values, k: np.concatenate(([last[k] if last else values[0] - 1], values[:-1]))
            new_gram = gram != before(gram, 0)
            other = ~new_gram & (around != before(around, 1))
            repeated_row = ~new_gram & ~other & (start == before(start, 2)) & (doc == before(doc, 3))
            if not last:
                new_gram[0], other[0], repeated_row[0] = True, False, False
            group = np.cumsum(new_gram)
            mixed = np.bincount(group, weights=other, minlength=group[-1] + 1) > 0
            if waiting is not None and mixed[0]:
                yield waiting
            if group[-1] or mixed[0]:
                waiting = None
            closer = other | (new_gram & mixed[group])
            whole = ~new_gram & ~other & ~repeated_row
            chosen = pa.array(np.flatnonzero(closer | whole))
            made = lambda index, flag: pa.RecordBatch.from_arrays([*(batch[n].take(index) for n in names), flag], names=[*names, "whole"])
            yield made(chosen, pa.array(whole[closer | whole]))
            if group[-1] and not mixed[-1]:
                waiting = made(pa.array([int(np.flatnonzero(new_gram)[-1])]), pa.array([False]))
            last = gram[-1], around[-1], start[-1], doc[-1]

    ranged = rows.repartitionByRange("gram").sortWithinPartitions(*order)
    return ranged.mapInArrow(run, "doc_id bigint, text_hash bigint, start int, width int, whole boolean")


def _per_text(places: DataFrame) -> DataFrame:
    return places.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "width")).alias("runs"))


def _with_runs(docs: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    same = F.expr("d.doc_id <=> r.doc_id and d.text_hash = r.text_hash")
    return docs.alias("d").join(runs.alias("r"), same, how).select("d.*", "runs")


def repeated_starts(docs: DataFrame) -> DataFrame:
    """Starts of 100-byte strings that also start earlier: doc_id, text_hash and `runs` of starts."""
    anchors = tx.add_columns(docs, f"found {STARTS}", _anchors).select("doc_id", "text_hash", F.inline("found"))
    first = stored(_compared(anchors), "repeated-anchors")
    closer = _with_runs(docs, _per_text(first.where(~F.col("whole"))), "inner").dropDuplicates(["doc_id", "text_hash"])
    strings = tx.add_columns(closer, f"found {STARTS}", _strings, ("text", "runs")).select("doc_id", "text_hash", F.inline("found"))
    second = _compared(strings)
    return _per_text(first.where("whole").union(second.where("whole")))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Take out every byte inside a 100-byte string that starts earlier in the corpus.

    Earlier means a smaller doc_id, or the same text further left; strings are judged on the texts
    as given. Texts are compared as UTF-8 bytes, and no string crosses a text.

    Args:
        docs: `doc_id` and `text`. A null text is empty. Rows that repeat doc_id and text are one
            document and all get its result.

    Returns:
        doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept (the remaining bytes).
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))

    def compute(column: pa.Array, runs: pa.Array) -> list[pa.Array]:
        out = []
        for text, found in zip(column.cast(pa.binary()).to_pylist(), runs):
            change = np.zeros(len(text) + 1, np.int32)
            if found.is_valid:
                start, width = (found.values.field(name).to_numpy() for name in ("start", "width"))
                np.add.at(change, start, 1)
                np.add.at(change, start + width - 1 + LENGTH, -1)
            removed = np.cumsum(change[:-1]) > 0
            spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
            kept = np.frombuffer(text, np.uint8)[~removed].tobytes() if spans else text
            out.append((len(text), int(removed.sum()), spans, kept))
        columns = zip(*out) if out else [[]] * 4
        return [pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]

    added = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return tx.add_columns(_with_runs(keyed, repeated_starts(keyed), "left"), added, compute, ("text", "runs")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept"
    )
