"""Quality rules on how well a public vocabulary fits a text.

A subword vocabulary spends few tokens on ordinary prose. Codes, symbol runs and broken
encodings cost more tokens per letter, fall back to single bytes, or use few distinct
tokens. Each script has its own accepted band for the three measures, and so have languages whose
ordinary texts were measured.
"""

from __future__ import annotations

import functools
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm import text as tx

#: Accepted per script: least and most letters per token, largest share of byte tokens,
#: least token entropy as a share of the most that so many tokens can have. `other` are scripts
#: without a band of their own; `none` are texts in which under a quarter of the characters are letters.
BANDS = {
    "latin": (1.4, 12.0, 0.25, 0.45),
    "greek": (0.4, 8.0, 0.9, 0.3),
    "cyrillic": (0.6, 10.0, 0.6, 0.3),
    "semitic": (0.3, 8.0, 0.95, 0.3),
    "east_asian": (0.25, 4.0, 0.98, 0.3),
    "other": (0.2, 12.0, 1.0, 0.2),
    "none": (1.0, 12.0, 0.1, 0.45),
}
SCRIPTS = list(BANDS)
#: The same for languages in Latin script. About 99 of 100 ordinary texts have more letters per token.
LANGUAGES = {
    "en": (1.86, 12.0, 0.25, 0.45),
    "de": (1.88, 12.0, 0.25, 0.45),
    "es": (1.65, 12.0, 0.25, 0.45),
    "fr": (1.66, 12.0, 0.25, 0.45),
}

#: Script of the character that a byte begins, as an index into SCRIPTS; -1 for none.
_SCRIPT = np.full(256, -1)
_SCRIPT[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)]] = 0
_SCRIPT[[0xCE, 0xCF]] = 1
_SCRIPT[0xD0:0xD4] = 2
_SCRIPT[0xD6:0xDC] = 3
_SCRIPT[0xE3:0xEE] = 4
_SCRIPT[[0xD4, 0xD5, *range(0xDC, 0xE2)]] = 5
#: First byte, range of the second byte, and script, where the first byte begins letters and symbols.
_BY_SECOND = [
    (0xE2, 0xB0, 0xB7, 5), (0xE3, 0x80, 0x80, -1), (0xEF, 0xA4, 0xAB, 4), (0xEF, 0xAD, 0xBB, 3),
    (0xF0, 0x90, 0x9C, 5), (0xF0, 0x9E, 0x9E, 5), (0xF0, 0xA0, 0xB3, 4),
]

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

WINDOW = 5
MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "script string, n_tokens bigint, chars_per_token double, byte_share double, token_entropy double"
)


@functools.cache
def _vocabulary(path: str):
    """The vocabulary file's encoder and which of its ids stand for single bytes."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    return pieces, np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])


def _scripts(data: np.ndarray) -> np.ndarray:
    """Script of the letter that each byte begins, as an index into SCRIPTS; -1 for none."""
    script = _SCRIPT[data]
    at = np.flatnonzero(data[:-1] >= 0xE2)
    first, second = data[at], data[at + 1]
    for lead, low, high, number in _BY_SECOND:
        script[at[(first == lead) & (second >= low) & (second <= high)]] = number
    return script


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _repeated_words(found: tx.Words, n: int) -> np.ndarray:
    """Words of each text that lie in a window of five words found twice or more in it."""
    at, keys = tx.shingles(found, WINDOW)
    keys = tx.mix(keys + found.rows[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(found.rows) + 1, np.int64)
    starts = at[np.union1d(order[1:][same], order[:-1][same])]
    np.add.at(twice, starts, 1)
    np.add.at(twice, starts + WINDOW, -1)
    return tx.per_row(np.cumsum(twice[:-1]) > 0, found.rows, n)


def _tokens(block: tx.Block, found: tx.Words, n: int, path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, byte tokens and entropy share of each text; each distinct word is encoded once."""
    pieces, is_byte = _vocabulary(path)
    _, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
    raw = block.data.tobytes()
    distinct = [raw[s:e] for s, e in zip(found.starts[first].tolist(), found.ends[first].tolist())]
    encoded = pieces.encode(distinct, out_type=int, num_threads=1) if distinct else []
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    ids = np.fromiter(chain.from_iterable(encoded), np.int64, sizes.sum())
    begin = np.cumsum(sizes) - sizes
    count = sizes[which]
    rows = np.repeat(found.rows, count)
    ids = ids[np.repeat(begin[which] - (np.cumsum(count) - count), count) + np.arange(len(rows))]
    total, single = np.bincount(rows, minlength=n), tx.per_row(is_byte[ids], rows, n)
    keys = np.sort(rows * len(is_byte) + ids)
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    repeats = np.diff(np.append(edges, len(keys)))
    spent = np.bincount(keys[edges] // len(is_byte), weights=repeats * np.log2(repeats), minlength=n)
    bits = np.log2(np.maximum(total, 1)) - spent / np.maximum(total, 1)
    entropy = np.where(total > 1, bits / np.log2(np.clip(total, 2, len(is_byte))), 1.0)
    return total, single, entropy


def measure(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add word, line and token measures of every whole text.

    Args:
        docs: any columns, with `text`; a null or empty text has zero counts, script `other`
            and null ratios. Repeated rows are measured alike. Columns named like a measure
            are replaced. `chars_per_token` counts letters only, so that symbols don't pass for text.
        vocabulary: path of a SentencePiece model with byte fallback, readable by executors.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        parts = []
        for block in tx.blocks(column):
            n = block.last - block.first
            found = tx.words(block, lower=False)
            begins = np.cumsum((block.data & 0xC0) != 0x80)
            chars = tx.per_row(begins[found.ends - 1] - begins[found.starts - 1], found.rows, n)
            in_row = lambda marked: np.diff(np.concatenate(([0], np.cumsum(marked)))[block.bounds])
            begun = _scripts(block.data)
            scripts = np.stack([in_row(begun == k) for k in range(len(SCRIPTS) - 1)])
            letters = scripts.sum(0)
            script = np.where(4 * letters < chars, SCRIPTS.index("none"), np.where(chars > 0, scripts.argmax(0), SCRIPTS.index("other")))
            total, single, entropy = _tokens(block, found, n, vocabulary)
            some = np.maximum(total, 1)
            parts.append((np.bincount(found.rows, minlength=n), chars, in_row(_SYMBOL[block.data]),
                          _repeated_words(found, n), script, total, letters / some, single / some, entropy))
        if not parts:
            parts = [tuple(np.zeros(0) for _ in range(9))]
        words, chars, symbols, repeats, script, total, fertility, single, entropy = map(np.concatenate, zip(*parts))
        lines = [_repeated_lines(text) for text in column.to_pylist()]
        whole = lambda values: pa.array(values.astype(np.int64))
        ratio = lambda values: pa.array(values.astype(float), mask=total == 0)
        names = pa.array([SCRIPTS[int(k)] for k in script], pa.string())
        return [whole(words), whole(chars), whole(symbols), pa.array(lines, pa.int64()), whole(repeats), names,
                whole(total), ratio(fertility), ratio(single), ratio(entropy)]

    return tx.add_columns(docs, MEASURES, compute)


def base_failed() -> Column:
    """Too few words, or over a fifth of the words in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def in_band(language: Column | None = None) -> Column:
    """Do the token measures lie in the band of the text's language, or else of its script? A text without tokens doesn't."""
    accepted = F.lit(False)
    known = F.lit(None).cast("string") if language is None else F.when(F.col("script") == "latin", language)
    own = F.when(known.isin(*LANGUAGES), known).otherwise(F.col("script"))
    for name, (least, most, single, entropy) in (BANDS | LANGUAGES).items():
        fits = F.col("chars_per_token").between(least, most) & (F.col("byte_share") <= single) & (F.col("token_entropy") >= entropy)
        accepted = F.when(own == name, F.coalesce(fits, F.lit(False))).otherwise(accepted)
    return accepted


def judge(docs: DataFrame, vocabulary: str) -> DataFrame:
    """`measure` with `base_failed` and `kept`: no base failure and token measures in the band.

    If `docs` has the column `lang` (such as `en`), it chooses the band of texts in Latin script.
    """
    language = F.col("lang") if "lang" in docs.columns else None
    return measure(docs, vocabulary).withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & in_band(language))
