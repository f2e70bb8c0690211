"""Language-model scores of texts by stupid backoff over word pairs of the whole corpus.

A word pair scores count(pair) / count(first word) if other texts have it too, else the backoff
factor times the share of the second word. Words and pairs are known by their full 64-bit hash.

Texts are kept in chunks of bounded size. Each chunk counts its own words and pairs, and sends
them once to the range of hashes that they belong to, so a very common pair costs no more than one
entry per chunk. The range adds them up and answers with the totals in the order of the question.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm import text as tx
from orderlake.storage import stored

BACKOFF = 0.4
#: Words of a chunk, after which it takes no further texts, and words of the corpus per range of hashes.
CHUNK_WORDS = 1 << 20
RANGE_WORDS = 1 << 19


def _pack(values: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones: so the alike ones compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind)[:, 0]


def _chunks(docs: DataFrame) -> DataFrame:
    """Many texts per row: `doc_ids`, their `sizes` in words, the distinct word hashes and each word's place among them."""
    names = ["doc_ids", "sizes", "known", "words", "n_words"]
    schema = f"doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>, sizes binary, known binary, words binary, n_words bigint"

    def chunk(keys: list[pa.Array], sizes: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
        key = pa.concat_arrays(keys)
        known, words = np.unique(np.concatenate(hashes), return_inverse=True)
        packed = [_pack(np.concatenate(sizes).astype(np.int32)), _pack(known), _pack(words.astype(np.int32))]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(key)], pa.int32()), key), *(pa.array([x], pa.binary()) for x in packed), pa.array([len(words)])],
            names=names,
        )

    def run(batches):
        keys, sizes, hashes = [], [], []
        for batch in batches:
            for block in tx.blocks(batch["text"]):
                found = tx.words(block)
                keys.append(batch["doc_id"].slice(block.first, block.last - block.first))
                sizes.append(np.bincount(found.rows, minlength=block.last - block.first))
                hashes.append(found.hashes)
                if sum(map(len, hashes)) >= CHUNK_WORDS:
                    yield chunk(keys, sizes, hashes)
                    keys, sizes, hashes = [], [], []
        if keys:
            yield chunk(keys, sizes, hashes)

    made = docs.select("doc_id", "text").mapInArrow(run, schema)
    return stored(made.withColumn("chunk", F.monotonically_increasing_id()), "word-chunks")


def _pairs(sizes: bytes, known: bytes, words: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a chunk: text number of each word, place of its hash, first word and hash of each pair."""
    sizes, place = _unpack(sizes, np.int32), _unpack(words, np.int32)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    at, pairs = tx.shingles(tx.Words(rows, rows, rows, _unpack(known, np.uint64)[place]), 2)
    return rows, place, at, pairs


def _totals(chunks: DataFrame, bits: int) -> DataFrame:
    """Corpus counts of the sorted distinct words and pairs of each chunk: chunk, `part` (range of hashes) and `totals`."""

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                _, place, _, pairs = _pairs(row["sizes"], row["known"], row["words"])
                for is_pair, (keys, counts) in enumerate((
                    (_unpack(row["known"], np.uint64), np.bincount(place)), np.unique(pairs, return_counts=True),
                )):
                    part = (keys >> np.uint64(64 - bits)).astype(np.int64)
                    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else np.zeros(1, int)
                    spans = list(zip(edges[:-1], edges[1:]))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(spans), row["chunk"], np.int64)), pa.array(2 * part[edges[:-1]] + is_pair, pa.int64()),
                        pa.array([_pack(keys[a:b]) for a, b in spans], pa.binary()),
                        pa.array([_pack(counts[a:b].astype(np.int32)) for a, b in spans], pa.binary()),
                    ], names=["chunk", "part", "keys", "counts"])

    def answer(asked: pa.Table) -> pa.Table:
        keys = [_unpack(x, np.uint64) for x in asked["keys"].to_pylist()]
        counts = np.concatenate([_unpack(x, np.int32) for x in asked["counts"].to_pylist()])
        _, which = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(which, weights=counts).astype(np.int64)[which]
        replies = [_pack(x) for x in np.split(totals, np.cumsum([len(x) for x in keys])[:-1])]
        return pa.table({"chunk": asked["chunk"], "part": asked["part"], "totals": pa.array(replies, pa.binary())})

    asked = chunks.mapInArrow(ask, "chunk bigint, part bigint, keys binary, counts binary")
    return asked.groupBy("part").applyInArrow(answer, "chunk bigint, part bigint, totals binary")


def score(docs: DataFrame) -> DataFrame:
    """Mean log score of the word pairs of each text, from counts over all of `docs`.

    A text's own occurrences of a pair don't count for it, so a pair that no other text has backs
    off. Returns doc_id, n_pairs and score; a text with fewer than two words, or null, has 0 pairs
    and a null score. Repeated rows count as repeated texts and give one row each.
    """
    chunks = _chunks(docs)
    total = chunks.agg(F.sum("n_words")).first()[0] or 1
    bits = max(1, math.ceil(math.log2(total / RANGE_WORDS)))
    result = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_pairs bigint, score double"

    def rate(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        row = {name: chunk[name][0].as_py() for name in ("sizes", "known", "words")}
        rows, place, at, pairs = _pairs(**row)
        sorted_replies = sorted(zip(replies["part"].to_pylist(), replies["totals"].to_pylist()))
        of_words, of_pairs = (
            np.concatenate([np.zeros(0, np.int64), *(_unpack(x, np.int64) for part, x in sorted_replies if part % 2 == is_pair)])
            for is_pair in (0, 1)
        )
        distinct, which = np.unique(pairs, return_inverse=True)
        _, first, own, k = np.unique(
            rows[at] * max(1, len(distinct)) + which, return_index=True, return_inverse=True, return_counts=True
        )
        others = (of_pairs[which[first]] - k)[own]
        before, after = of_words[place[at]], of_words[place[at + 1]]
        value = np.log(np.where(others > 0, others / before, BACKOFF * after / total))
        ids = chunk["doc_ids"].combine_chunks().flatten()
        n = np.bincount(rows[at], minlength=len(ids))
        mean = np.bincount(rows[at], weights=value, minlength=len(ids)) / np.maximum(n, 1)
        return pa.table({"doc_id": ids, "n_pairs": pa.array(n, pa.int64()), "score": pa.array(mean, mask=n == 0)})

    return chunks.groupBy("chunk").cogroup(_totals(chunks, bits).groupBy("chunk")).applyInArrow(rate, result)
