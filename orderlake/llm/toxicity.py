"""Toxic texts by compression distance, learned from labelled documents.

Two zstandard dictionaries are made from labelled texts: one of the words that toxic texts use
far more often than others, one of common ordinary words. A window is one word with spaces on
both sides. A window that the toxic dictionary compresses much further than the ordinary one is like
known toxic words, also in a form that was never seen. The largest share saved in a text decides,
by thresholds calibrated on labelled texts that the dictionaries don't know.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm import text as tx
from orderlake.storage import stored

#: About this many labelled texts of each class are learned from, whatever the table's size.
SAMPLE = 6000
#: A word is toxic if its uses in different surroundings are this many times as frequent in toxic
#: texts, and too many for chance (log-likelihood ratio).
TIMES, EVIDENCE, LEAST_USES = 4.0, 20.0, 3
#: Most words of each dictionary.
TOXIC_WORDS, ORDINARY_WORDS = 2000, 3000
#: Stands before and after each word, so that the end of a longer word is no full match.
EDGE = b"  "
#: Each byte of a window is written twice: a match of a short word then saves more than it costs.
TWICE = 2
#: Bytes that a window takes if all of it is one match, so that nothing more can be saved.
MATCHED = 12
STEPS = 200

_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


class Model(NamedTuple):
    """Dictionary contents, and the chance of label 1 at rising shares saved."""

    ordinary: bytes
    toxic: bytes
    shares: np.ndarray
    chances: np.ndarray


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=18, chain_log=12, hash_log=14, search_log=4, min_match=3, target_length=64,
        strategy=zstandard.STRATEGY_BTOPT, write_content_size=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)


def _dictionary(words: list[bytes]) -> bytes:
    """Dictionary of words, the most telling last, where references are shortest."""
    return np.repeat(np.frombuffer(EDGE + EDGE.join(reversed(words)) + EDGE, np.uint8), TWICE).tobytes()


def _saved(block: tx.Block, ordinary: bytes, toxic: bytes) -> np.ndarray:
    """Largest share that the toxic dictionary saves of what can be saved in a window, for each text."""
    found = tx.words(block, _BETWEEN)
    best = np.zeros(block.last - block.first)
    if not len(found.rows):
        return best
    _, at, word = np.unique(found.hashes, return_index=True, return_inverse=True)
    sizes = found.ends[at] - found.starts[at] + 2 * len(EDGE)
    offsets = np.cumsum(sizes) - sizes
    places = np.repeat(found.starts[at] - len(EDGE) - offsets, sizes) + np.arange(sizes.sum())
    windows = tx.LOWER[block.data[np.clip(places, 0, len(block.data) - 1)]]
    for k in range(len(EDGE)):
        windows[offsets + k] = windows[offsets + sizes - 1 - k] = EDGE[k]
    parts = np.stack([offsets, sizes], axis=1).astype(np.uint64) * np.uint64(TWICE)
    packed = zstandard.BufferWithSegments(np.repeat(windows, TWICE).tobytes(), parts.tobytes())
    usual, like = (
        np.fromiter(map(len, _compressor(content).multi_compress_to_buffer(packed, threads=1)), np.int64, len(at))
        for content in (ordinary, toxic)
    )
    np.maximum.at(best, found.rows, ((usual - like) / np.maximum(usual - MATCHED, 1))[word])
    return best


def _with_saved(docs: DataFrame, ordinary: bytes, toxic: bytes) -> DataFrame:
    compute = lambda column: [pa.array(np.concatenate([np.zeros(0), *(_saved(b, ordinary, toxic) for b in tx.blocks(column))]))]
    return tx.add_columns(docs, "saved double", compute)


def _word_uses(texts: DataFrame) -> DataFrame:
    """Per word: in how many different surroundings toxic (`a`) and ordinary (`b`) texts use it.

    Surroundings are the words on both sides, so that copies of a text count once."""

    def run(batches):
        for batch in batches:
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
                words = _WORD.findall(text.encode().lower())
                sides = zip([b"", *words[:-1]], [*words[1:], b""])
                uses = list({(word, zlib.crc32(before + b" " + after)) for word, (before, after) in zip(words, sides)})
                yield pa.RecordBatch.from_arrays(
                    [pa.array([toxic] * len(uses), pa.bool_()), pa.array([w for w, _ in uses], pa.binary()), pa.array([c for _, c in uses], pa.int64())],
                    names=["toxic", "word", "sides"],
                )

    uses = texts.select("toxic", "text").mapInArrow(run, "toxic boolean, word binary, sides bigint").distinct()
    return uses.groupBy("word").agg(F.count_if("toxic").alias("a"), F.count_if(~F.col("toxic")).alias("b"))


def _rising(shares: np.ndarray, toxic: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of label 1 at each share, made to rise by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for share, hits, n in zip(shares, toxic, total):
        pools.append([share, share, hits, n])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, last, hits, n = pools.pop()
            pools[-1] = [pools[-1][0], last, pools[-1][2] + hits, pools[-1][3] + n]
    ends = [(at, (hits + 0.01) / (n + 1)) for first, last, hits, n in pools for at in (first, last)]
    return np.array([at for at, _ in ends]), np.array([chance for _, chance in ends])


def _dictionaries(texts: DataFrame) -> tuple[bytes, bytes] | None:
    """Contents of the ordinary and the toxic dictionary; None if no word tells the classes apart."""
    uses = _word_uses(texts).persist()
    a_all, b_all = uses.agg(F.sum("a"), F.sum("b")).first()
    toxic = []
    if a_all and b_all:
        share = a_all / (a_all + b_all)
        a, b, n = F.col("a"), F.col("b"), F.col("a") + F.col("b")
        evidence = 2 * (F.when(a > 0, a * F.log(a / (n * share))).otherwise(0) + F.when(b > 0, b * F.log(b / (n * (1 - share)))).otherwise(0))
        telling = (a >= LEAST_USES) & (a / a_all >= TIMES * (b + 1) / b_all) & (evidence >= EVIDENCE)
        toxic = uses.where(telling).orderBy(evidence.desc(), "word").limit(TOXIC_WORDS).collect()
        ordinary = uses.where(~telling & (b > 0)).orderBy(b.desc(), "word").limit(ORDINARY_WORDS).collect()
    uses.unpersist()
    return (_dictionary([bytes(r.word) for r in ordinary]), _dictionary([bytes(r.word) for r in toxic])) if toxic else None


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Learn from the columns `doc_id`, `text` and `toxic` (0 or 1); rows with a null are left out.

    About `sample` texts of each class are used, chosen by a hash of their id. The thresholds come
    from one half of them, measured with dictionaries of the other half; the dictionaries of the
    model know all. None if a class has no text, or no word tells them apart.
    """
    known = labelled.where("text is not null and toxic is not null").select("doc_id", "text", (F.col("toxic") > 0).alias("toxic"))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    part = {toxic: min(1.0, sample / size) for toxic, size in sizes.items()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    limit = F.when(F.col("toxic"), part[True]).otherwise(part[False])
    chosen = stored(known.where(draw < limit), "labelled")
    first = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0
    half, words = _dictionaries(chosen.where(first)), _dictionaries(chosen)
    if half is None or words is None:
        return None
    step = F.floor(F.col("saved") * STEPS) / STEPS
    measured = _with_saved(chosen.where(~first), *half).groupBy(step.alias("share")).agg(
        F.count_if("toxic").alias("a"), F.count_if(~F.col("toxic")).alias("b")
    ).orderBy("share").collect()
    if not measured:
        return None
    hits, others = (np.array([r[name] / part[toxic] for r in measured]) for name, toxic in (("a", True), ("b", False)))
    return Model(*words, *_rising(np.array([r.share for r in measured]), hits, hits + others))


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add `score`, the chance (0 to 1) that the whole `text` would be labelled toxic.

    Nothing but the text is looked at. A null text and one without words score as the least
    toxic texts do. Without a model, every score is 0. A column named `score` is replaced; others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        model = shared.value
        if model is None:
            return [pa.array(np.zeros(len(column)))]
        saved = [_saved(block, model.ordinary, model.toxic) for block in tx.blocks(column)]
        return [pa.array(np.interp(np.concatenate([np.zeros(0), *saved]), model.shares, model.chances))]

    return tx.add_columns(docs, "score double", compute)
