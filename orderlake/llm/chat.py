"""Chat formatting: conversations as one training text with a loss mask.

Each turn becomes `<|im_start|>role<|im_sep|>text<|im_end|>`. Control strings of common chat
templates inside roles and texts get a backslash after their first character, so that no
message can open or close a turn; `read_turns` takes it away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = b"<|im_start|>", b"<|im_sep|>", b"<|im_end|>"

#: Where `<|`, `<s>`, `</s>`, `[INST]` and `[/INST]` begin, with the backslashes already inside.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_TURN = re.compile(b"%s(.*?)%s(.*?)%s" % tuple(map(re.escape, (START, MIDDLE, END))), re.DOTALL)
_ESCAPED = re.compile(CONTROL.replace(r"(\\*)", r"(\\*)\\").encode())

#: Turns this far apart are formatted in separate rows, so that no conversation is bound to one task.
SECTION_TURNS = 4096
#: A conversation whose pending turns exceed this is written as several parts.
PART_BYTES = 16 << 20

FORMATTED = "section bigint, part int, n_turns int, text string, loss_starts array<bigint>, loss_ends array<bigint>"


def _scatter(out: np.ndarray, starts: np.ndarray, column: pa.Array, sizes: np.ndarray) -> None:
    """Copy each string of the column to its start in `out`."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    if offsets[-1] > offsets[0]:
        source = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        out[np.repeat(starts - (offsets[:-1] - offsets[0]), sizes) + np.arange(len(source))] = source


def _assemble(rows: pa.Table, firsts: np.ndarray) -> list[pa.Array]:
    """Text, loss starts and loss ends of the conversations that begin at rows `firsts`."""
    role, text = (
        pc.replace_substring_regex(pc.fill_null(rows[name], ""), CONTROL, r"\1\2\\\3").combine_chunks()
        for name in ("role", "text")
    )
    role_size, text_size = (pc.binary_length(column).to_numpy() for column in (role, text))
    fixed = lambda marker: np.full(len(role), len(marker))
    sizes = np.stack([fixed(START), role_size, fixed(MIDDLE), text_size, fixed(END)], axis=1)
    ends = np.cumsum(sizes.ravel()).reshape(sizes.shape)
    starts = ends - sizes
    out = np.empty(ends[-1, -1], np.uint8)
    for k, marker in ((0, START), (2, MIDDLE), (4, END)):
        out[starts[:, k, None] + np.arange(len(marker))] = np.frombuffer(marker, np.uint8)
    _scatter(out, starts[:, 1], role, role_size)
    _scatter(out, starts[:, 3], text, text_size)
    bounds = np.append(starts[firsts, 0], ends[-1, -1])
    learned = np.flatnonzero(pc.equal(role, "assistant").to_numpy(zero_copy_only=False))
    base = bounds[np.searchsorted(firsts, learned, "right") - 1]
    lists = np.searchsorted(learned, np.append(firsts, len(role))).astype(np.int32)
    spans = [pa.ListArray.from_arrays(lists, pa.array(edge[learned, 3] - base)) for edge in (starts, ends)]
    texts = pa.StringArray.from_buffers(len(firsts), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out))
    return [texts, *spans]


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Format sorted turns; the last conversation waits for the next batch, within PART_BYTES."""
    held, key, part = None, None, 0
    names = ["conv_id", "section", "part", "n_turns", "text", "loss_starts", "loss_ends"]

    def written(rows: pa.Table) -> pa.RecordBatch:
        nonlocal key, part
        keys = list(zip(rows["conv_id"].to_pylist(), rows["section"].to_pylist()))
        firsts = np.array([i for i, now in enumerate(keys) if i == 0 or now != keys[i - 1]])
        parts = np.zeros(len(firsts), np.int32)
        parts[0] = part + 1 if keys[0] == key else 0
        key, part = keys[-1], int(parts[-1])
        owner = rows.take(pa.array(firsts)).combine_chunks()
        column = lambda name: owner[name].combine_chunks()
        turns = np.diff(np.append(firsts, len(keys))).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [column("conv_id"), column("section"), pa.array(parts), pa.array(turns), *_assemble(rows, firsts)], names=names
        )

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        if not len(rows):
            continue
        keys = list(zip(rows["conv_id"].to_pylist(), rows["section"].to_pylist()))
        cut = len(keys) - 1
        while cut and keys[cut - 1] == keys[-1]:
            cut -= 1
        if rows.slice(cut).nbytes > PART_BYTES:
            cut = len(keys)
        if cut:
            yield written(rows.slice(0, cut))
        held = rows.slice(cut) if cut < len(keys) else None
    if held is not None:
        yield written(held)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation with its formatted text and where the loss applies.

    Args:
        turns: `conv_id`, `turn`, `role`, `text`; other columns are ignored. Rows are ordered by
            turn, ties by role and text; repeated rows are repeated turns. A null role or text is
            empty; a null conv_id is a conversation of its own. No rows give no rows.

    Returns:
        conv_id, `section` and `part` (both 0 unless the conversation is very long; its rows in
        this order make up the whole), n_turns, text, and the UTF-8 byte offsets in `text` of each
        assistant message (`loss_starts`, `loss_ends`).
    """
    rows = turns.select("conv_id", F.coalesce(F.floor(F.col("turn") / SECTION_TURNS), F.lit(0)).cast("bigint").alias("section"),
                        "turn", "role", "text")
    order = ["conv_id", "section", "turn", "role", "text"]
    kind = dict(turns.dtypes)["conv_id"]
    return (
        rows.repartition("conv_id", "section").sortWithinPartitions(*order)
        .mapInArrow(_formatted, f"conv_id {kind}, {FORMATTED}")
    )


def unescape(text: bytes) -> bytes:
    """The message as it was before formatting."""
    return _ESCAPED.sub(rb"\1\2\3", text)


def read_turns(text: bytes) -> list[tuple[bytes, bytes]]:
    """Role and message of each turn of a formatted text."""
    return [(unescape(role), unescape(message)) for role, message in _TURN.findall(text)]


def digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and fingerprint their turns and learned text.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break for each turn),
    loss_chars, loss_sha256 (the unescaped text under the loss mask) and formatted_chars. The
    rows of a conversation are hashed one after the other and never held together.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        done: list[tuple] = []

        def ended() -> tuple:
            return now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5]

        for batch in batches:
            kinds = batch.schema.field("conv_id").type
            for conv, text, starts, ends in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "loss_starts", "loss_ends"))):
                if now is None or now[0] != conv:
                    if now is not None:
                        done.append(ended())
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                raw = text.encode()
                for role, message in read_turns(raw):
                    now[1] += 1
                    now[2].update(b"%s\n%s\n" % (role, message))
                for start, end in zip(starts, ends):
                    learned = unescape(raw[start:end])
                    now[3] += len(learned.decode())
                    now[4].update(learned)
                now[5] += len(text)
            if done:
                yield pa.RecordBatch.from_arrays(_columns(done, kinds), names=names)
                done = []
        if now is not None:
            yield pa.RecordBatch.from_arrays(_columns([ended()], kinds), names=names)

    kind = dict(formatted.dtypes)["conv_id"]
    schema = f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "section", "part").mapInArrow(run, schema)


def _columns(rows: list[tuple], key: pa.DataType) -> list[pa.Array]:
    kinds = [key, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
