"""Language identification with a string kernel.

Two texts are alike as far as they share 1-, 2- and 3-grams of bytes, counted by presence
(a blended spectrum kernel). A few labelled texts serve as landmarks; kernel ridge regression,
one language against the rest, is fitted on a bounded sample in the Nyström space that they
span. Whole texts are then scored by matrix products, a batch at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm import text as tx

#: Labelled texts that are learned from, and landmarks among them, for each language.
SAMPLE, LANDMARKS = 300, 60
RIDGE = 1e-2
UNKNOWN = "und"

#: Letters are folded to lower case; digits, spaces and punctuation are one class; the bytes of
#: other characters keep what tells letters apart within an alphabet. 64 classes in all.
_CLASS = np.full(256, 26, np.int32)
_CLASS[0x61:0x7B] = _CLASS[0x41:0x5B] = np.arange(26)
_CLASS[0x80:0xC0] = 27 + np.arange(64) % 32
_CLASS[0xC0:0xE0], _CLASS[0xE0:0xF0], _CLASS[0xF0:] = 60, 61, 62
_CLASS[0xC3] = 59
N_GRAMS = 64**3 + 64**2 + 64

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


class Model(NamedTuple):
    """Languages, n-gram columns (-1: unused), landmark presence, and landmark weights per language."""

    languages: list[str]
    columns: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray


def _grams(block: tx.Block) -> list[np.ndarray]:
    """Numbers of the 3-, 2- and 1-gram that begin at each byte of the block but its last two."""
    c = _CLASS[block.data]
    return [c[:-2] << 12 | c[1:-1] << 6 | c[2:], 64**3 + (c[:-2] << 6 | c[1:-1]), 64**3 + 64**2 + c[:-2]]


def _presence(block: tx.Block, columns: np.ndarray, width: int) -> np.ndarray:
    """Which of the chosen n-grams each text of the block has, as 0 and 1."""
    n = len(block.bounds) - 1
    seen = np.zeros((n + 1) * (width + 1), np.float32)
    rows = np.repeat(np.arange(n) * (width + 1), np.diff(block.bounds))
    for grams in _grams(block):
        seen[rows[: len(grams) - 1] + columns[grams[1:]]] = 1
    return seen[: n * (width + 1)].reshape(n, width + 1)[:, :width]


def _kernel(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    size = lambda z: np.sqrt(np.maximum(z.sum(1), 1))
    return (x @ y.T) / size(x)[:, None] / size(y)


def _sample(labelled: DataFrame, size: int) -> list[tuple[str, np.ndarray]]:
    """Language and distinct n-grams of `size` texts per language, chosen by a hash of their id."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("lang", "doc_id").withColumn("n", F.row_number().over(order)).where(F.col("n") <= size)
    texts = known.select("lang", "doc_id", "text").join(F.broadcast(chosen.drop("n").distinct()), ["lang", "doc_id"])

    def grams(column: pa.Array) -> list[pa.Array]:
        found = [np.unique(np.concatenate(_grams(block))).astype(np.int32).tobytes() for block in tx.blocks(column, max_rows=1)]
        return [pa.array(found, pa.binary())]

    rows = tx.add_columns(texts, "grams binary", grams).select("lang", "doc_id", "grams").collect()
    return [(r.lang, np.frombuffer(r.grams, np.int32)) for r in sorted(rows, key=lambda r: (r.lang, r.doc_id))]


def fit(labelled: DataFrame, sample: int = SAMPLE, landmarks: int = LANDMARKS) -> Model | None:
    """Learn the languages in column `lang` of texts with `doc_id` and `text`.

    At most `sample` texts per language are learned from, whatever the table's size; their
    distinct n-grams are all that reaches the driver. None if no row has a text and a language.
    """
    rows = _sample(labelled, sample)
    if not rows:
        return None
    names = np.array([lang for lang, _ in rows])
    languages = sorted(set(names.tolist()))
    chosen = np.concatenate([np.flatnonzero(names == lang)[:landmarks] for lang in languages])
    vocabulary = np.unique(np.concatenate([rows[i][1] for i in chosen]))
    columns = np.full(N_GRAMS, len(vocabulary), np.int32)
    columns[vocabulary] = np.arange(len(vocabulary))
    presence = np.zeros((len(rows), len(vocabulary) + 1), np.float32)
    for i, (_, grams) in enumerate(rows):
        presence[i, columns[grams]] = 1
    presence = presence[:, :-1]
    marks = presence[chosen]
    values, vectors = np.linalg.eigh(_kernel(marks, marks).astype(float))
    keep = values > 1e-6 * values[-1]
    to_features = vectors[:, keep] / np.sqrt(values[keep])
    features = _kernel(presence, marks) @ to_features
    share = np.array([np.mean(names == lang) for lang in languages])
    targets = np.where(names[:, None] == np.array(languages), 1.0, -1.0)
    balance = (np.where(targets > 0, 0.5 / share, 0.5 / np.maximum(1 - share, 1e-9)))
    solved = [
        np.linalg.solve((features * w[:, None]).T @ features + RIDGE * np.eye(features.shape[1]), (features * w[:, None]).T @ y)
        for y, w in zip(targets.T, balance.T)
    ]
    return Model(languages, columns, marks, (to_features @ np.stack(solved, axis=1)).astype(np.float32))


def _without_letters(column: pa.Array, block: tx.Block) -> np.ndarray:
    letters = np.concatenate(([0], np.cumsum(_LETTER[block.data])))
    none = np.diff(letters[block.bounds]) == 0
    for i in np.flatnonzero(none):
        none[i] = not any(map(str.isalpha, column[block.first + int(i)].as_py() or ""))
    return none


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1) from the whole `text` alone.

    A text that is null or has no letter is `und` with score 0, and so is every text if there is
    no model. Of equal scores the alphabetically first language wins. Columns of these names are
    replaced; other columns stay and are never looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        langs, scores, model = [], [], shared.value
        for block in tx.blocks(column, max_rows=1024):
            n = block.last - block.first
            if model is None:
                langs += [UNKNOWN] * n
                scores += [0.0] * n
                continue
            seen = _presence(block, model.columns, model.landmarks.shape[1])
            votes = _kernel(seen, model.landmarks) @ model.weights
            none = _without_letters(column, block)
            langs += [UNKNOWN if out else model.languages[k] for k, out in zip(votes.argmax(1), none)]
            scores += np.where(none, 0.0, np.clip((votes.max(1) + 1) / 2, 0, 1)).tolist()
        return [pa.array(langs, pa.string()), pa.array(scores, pa.float64())]

    return tx.add_columns(docs, "lang_pred string, score double", compute)
