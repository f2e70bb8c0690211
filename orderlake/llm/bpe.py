"""Byte-pair encoding and decoding with a public byte-level vocabulary.

Every distinct piece of a batch is merged at the same time. Each piece has a segment tree over
the merge ranks of its adjacent token pairs: the root is the leftmost pair of lowest rank, and a
merge updates three leaves and their ancestors. Pieces end when no pair can be merged.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from orderlake.llm import text as tx

#: Kinds of characters that the byte-level split tells apart; END closes a text.
END, LETTER, DIGIT, SIGN, SPACE = range(5)
#: Endings that an apostrophe keeps to itself: 's 't 'm 'd 're 've 'll.
SHORT, LONG = "stmd", ("re", "ve", "ll")
#: Pieces whose ids a Python worker remembers; beyond that it starts anew.
REMEMBERED = 250_000
#: Tree leaves merged at once, which bounds the memory of a step.
LEAVES = 1 << 16
NONE = np.int64(1) << 62


@functools.cache
def _kinds() -> np.ndarray:
    """Kind of every code point, and END for the value after the last one."""
    kinds = np.full(0x110001, SIGN, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            first, last = ord(found[0][0]), ord(found[0][-1])
            kinds[first : last + 1][kinds[first : last + 1] == SIGN] = kind
    kinds[0xD800:0xE000], kinds[-1] = SIGN, END
    return kinds


def _piece_starts(points: np.ndarray) -> np.ndarray:
    """Where the pieces begin: runs of one kind, each with the one space before it.

    Of several white-space characters before a word the last is cut off, and short endings such
    as 's or 'll stay with their apostrophe. The value 0x110000 separates texts.
    """
    kinds = _kinds()[points]
    starts = np.concatenate(([True], kinds[1:] != kinds[:-1])) | (kinds == END)
    last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & (kinds[1:] != END))
    starts[last] = True
    starts[last + 1] = points[last] != 0x20
    quotes = np.flatnonzero((points[:-2] == ord("'")) & starts[:-2] & (kinds[1:-1] == LETTER))
    one, two = points[quotes + 1], points[quotes + 2]
    for size, fits in (
        (1, np.isin(one, [ord(c) for c in SHORT])),
        (2, np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in LONG])),
    ):
        starts[quotes[fits] + 1] = False
        starts[quotes[fits] + 1 + size] = True
    return starts


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Merge table, token bytes and special tokens of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        letters, ids = _byte_letters(), data["model"]["vocab"]
        specials = {token["content"]: token["id"] for token in data["added_tokens"]}
        self.token_bytes = [b""] * (max([*ids.values(), *specials.values()]) + 1)
        for token, i in ids.items():
            self.token_bytes[i] = bytes(letters[c] for c in token)
        for token, i in specials.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.byte_ids[b] = ids[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pairs, self.ranks = np.append(keys[order], NONE), np.append(order, 0)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.specials = {_hashes(_points([token]), [0], [len(token)])[0].item(): np.int32(i).tobytes() for token, i in specials.items()}
        longest_first = sorted(specials, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if specials else None
        self.known: dict[int, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each token pair; NONE where the pair can't be merged."""
        key = left << 32 | right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.ranks[at], NONE)


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _leaf(ranks: np.ndarray, size: int, at: np.ndarray) -> np.ndarray:
    """Leaf values that order pairs by rank and, of equal ranks, from left to right."""
    return np.where(ranks < NONE, (ranks % NONE) * size + at, NONE)


def _merge_all(pieces: list[bytes], size: int, vocab: Vocabulary) -> list[bytes]:
    """Token ids (int32 bytes) of pieces that have over size/2 and at most `size` bytes."""
    n = len(pieces)
    lengths = np.fromiter(map(len, pieces), np.int64, n)
    column = np.arange(size)
    inside = column < lengths[:, None]
    tokens = np.full((n, size + 1), -1, np.int64)
    tokens[:, :size][inside] = vocab.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    after = np.tile(np.arange(1, size + 2), (n, 1))
    before = np.tile(np.arange(-1, size), (n, 1))
    tree = np.full((n, 2 * size), NONE)
    pair = column[:-1] + 1 < lengths[:, None]
    rows, at = np.nonzero(pair)
    ranks = vocab.rank(tokens[rows, at], tokens[rows, at + 1])
    tree[rows, size + at] = _leaf(ranks, size, at)
    width = size
    while width > 1:
        tree[:, width // 2 : width] = tree[:, width : 2 * width].reshape(n, -1, 2).min(2)
        width //= 2

    tokens, after, before, tree = tokens.ravel(), after.ravel(), before.ravel(), tree.ravel()
    live = np.flatnonzero(tree[1 :: 2 * size] < NONE)
    while len(live):
        row, root = live * (size + 1), live * (2 * size)
        best = tree[root + 1]
        rank, left = best // size, best % size
        right = after[row + left]
        follow, lead = after[row + right], before[row + left]
        tokens[row + left] = made = vocab.merged[rank]
        tokens[row + right] = -1
        after[row + left] = follow
        before[row + np.minimum(follow, size)] = left
        has_next = (follow < size) & (tokens[row + np.minimum(follow, size)] >= 0)
        next_rank = np.full(len(live), NONE)
        next_rank[has_next] = vocab.rank(made[has_next], tokens[(row + follow)[has_next]])
        has_lead = lead >= 0
        lead_rank = np.full(len(live), NONE)
        lead_rank[has_lead] = vocab.rank(tokens[(row + lead)[has_lead]], made[has_lead])
        lead = np.where(has_lead, lead, right)
        tree[root + size + right] = NONE
        for leaf, value in ((left, next_rank), (lead, lead_rank)):
            tree[root + size + leaf] = _leaf(value, size, leaf)
        for leaf in (right, left, lead):
            node = size + leaf
            while node[0] > 1:
                node = node >> 1
                tree[root + node] = np.minimum(tree[root + 2 * node], tree[root + 2 * node + 1])
        live = live[tree[root + 1] < NONE]
    tokens = tokens.reshape(n, size + 1)
    left = tokens >= 0
    ids, ends = tokens[left].astype(np.int32).tobytes(), np.cumsum(left.sum(1)) * 4
    return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def _points(texts: list[str]) -> np.ndarray:
    """Code points of the texts, each followed by 0x110000."""
    points = np.frombuffer(("\0".join(texts) + "\0").encode("utf-32-le"), np.uint32).copy()
    points[np.cumsum([len(text) + 1 for text in texts]) - 1] = 0x110000
    return points


def _hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the code points of each piece."""
    power, inverse = tx.power_tables(len(points) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((points + np.uint64(1)) * power[:-1])))
    return tx.mix((sums[ends] - sums[starts]) * inverse[starts])


def _learn(pieces: dict[int, bytes], vocab: Vocabulary) -> None:
    """Encode new pieces, those of like length together."""
    groups: dict[int, list[int]] = {}
    for key, piece in pieces.items():
        groups.setdefault(max(2, 1 << (len(piece) - 1).bit_length()), []).append(key)
    for size, group in groups.items():
        step = max(1, LEAVES // size)
        for i in range(0, len(group), step):
            part = group[i : i + step]
            vocab.known.update(zip(part, _merge_all([pieces[key] for key in part], size, vocab)))


def encode_texts(texts: list[str | None], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of whole texts, one after the other, and the number of tokens of each text.

    A special token inside a text becomes its id; what is before and after it is split apart.
    """
    parts, owner, special = [], [], []
    for i, text in enumerate(texts):
        found = [text or ""]
        if text and vocab.special_pattern and vocab.special_pattern.search(text):
            found = vocab.special_pattern.split(text)
        special += [k % 2 == 1 for k in range(len(found))]
        owner += [i] * len(found)
        parts += found
    points = _points(parts)
    is_start = _piece_starts(points)
    closes = np.cumsum([len(part) + 1 for part in parts]) - 1
    for k in np.flatnonzero(special):
        is_start[closes[k] - len(parts[k]) + 1 : closes[k]] = False
    edges = np.flatnonzero(is_start)
    whole = points[edges] != 0x110000
    starts, ends = edges[whole], np.append(edges[1:], len(points))[whole]
    distinct, first, which = np.unique(_hashes(points, starts, ends), return_index=True, return_inverse=True)
    if len(vocab.known) > REMEMBERED or not vocab.known:
        vocab.known = dict(vocab.specials)
    keys = distinct.tolist()
    joined = "\0".join(parts)
    _learn({
        key: joined[a:b].encode()
        for key, a, b in zip(keys, starts[first].tolist(), ends[first].tolist())
        if key not in vocab.known
    }, vocab)
    encoded = [vocab.known[key] for key in keys]
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    ids = np.frombuffer(b"".join(encoded), np.int32)
    count = sizes[which]
    begin = (np.cumsum(sizes) - sizes)[which] - (np.cumsum(count) - count)
    per_part = np.bincount(np.searchsorted(closes, starts), weights=count, minlength=len(parts))
    per_text = np.bincount(owner, weights=per_part, minlength=len(texts)).astype(np.int64)
    return ids[np.repeat(begin, count) + np.arange(count.sum())], per_text


def encode(docs: DataFrame, path: str) -> DataFrame:
    """Add `ids`, the token ids of every whole `text`.

    `path` is a byte-level BPE file in the tokenizers JSON format, readable by executors. A null
    or empty text has no ids. Other columns stay; one named `ids` is replaced.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        vocab, parts = vocabulary(path), []
        for block in tx.blocks(column):
            parts.append(encode_texts(column.slice(block.first, block.last - block.first).to_pylist(), vocab))
        ids, sizes = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, np.int32), np.zeros(0, int))
        return [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(ids, pa.int32()))]

    return tx.add_columns(docs, "ids array<int>", compute)


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Add `decoded`, the text that `ids` stand for; bytes that are no UTF-8 become U+FFFD.

    Null ids give an empty text. Other columns stay; one named `decoded` is replaced.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        token_bytes = vocabulary(path).token_bytes
        texts = [
            b"".join(map(token_bytes.__getitem__, ids.values.to_numpy().tolist())).decode("utf-8", "replace") if ids.is_valid else ""
            for ids in column
        ]
        return [pa.array(texts, pa.string())]

    return tx.add_columns(encoded, "decoded string", compute, ("ids",))
