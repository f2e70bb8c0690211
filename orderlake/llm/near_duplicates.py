"""Near-duplicate groups of texts by the Jaccard similarity of their word shingles.

Every text gets a SetSketch: for each of 128 hash functions the least value over its shingles,
kept as a step on an exponential scale. Sketches of parts merge by register-wise maximum, and
registers agree about as often as the sets overlap. Texts that agree in a band of registers are
candidates; the joint likelihood of their registers drops the unlike ones, and the full shingle
sets confirm the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm import text as tx
from orderlake.llm.components import components
from orderlake.storage import stored

SHINGLE, SIMILARITY = 5, 0.8
REGISTERS, BAND = 128, 5
#: Neighbouring register steps differ by this factor; the scale has 2^16 steps.
STEP = 1.001
TOP = 2**16 - 1
#: Rate of the exponential scale: the largest step is out of reach, and the least for sets of any size.
RATE = 20.0
_FACTORS = np.random.default_rng(7).integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: A pair is dropped if its estimate lies this many standard errors below the wanted similarity.
ERRORS = 6.0
#: Pairs between groups, per member, up to which a bucket is compared in full: none in the first turn,
#: one in the second, and so many times more in each one after it, so that the turns end.
MORE_EACH_TURN = 2


def _registers(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sketch of each run of shingle hashes, one row of 16-bit registers per run."""
    least = np.stack([np.minimum.reduceat(hashes * factor, starts) for factor in _FACTORS], axis=1)
    uniform = (least.astype(float) + 1) / 2.0**64
    value = -np.log1p(-np.minimum(uniform, 1 - 2**-53)) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(STEP)), 0, TOP).astype(np.uint16)


def _sets(block: tx.Block, size: int, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of the distinct shingles of a block; short texts are one shingle."""
    found = tx.words(block, separators)
    at, hashes = tx.shingles(found, size)
    rows = found.rows[at]
    per_text = np.bincount(found.rows, minlength=len(block.bounds) - 1)
    for n in range(1, size):
        if (per_text[found.rows] == n).any():
            short, whole = tx.shingles(found, n)
            fits = per_text[found.rows[short]] == n
            rows, hashes = np.append(rows, found.rows[short][fits]), np.append(hashes, tx.mix(whole[fits] + np.uint64(n)))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.concatenate(([True], (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1]))) if len(rows) else np.zeros(0, bool)
    return rows[new], hashes[new]


def sketch(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Add `n_shingles`, `set_key` (equal for equal sets, null for empty ones) and `registers`."""

    def compute(column: pa.Array) -> list[pa.Array]:
        counts, keys, registers = [], [], []
        for block in tx.blocks(column):
            rows, hashes = _sets(block, shingle, tx.SPACES)
            size = np.bincount(rows, minlength=block.last - block.first)
            counts.append(size)
            starts = (np.cumsum(size) - size)[size > 0]
            made = iter(())
            if len(starts):
                sums = [np.add.reduceat(tx.mix(hashes + np.uint64(salt)), starts) for salt in (1, 2)]
                made = zip(np.stack(sums, axis=1), _registers(hashes, starts))
            for full in size > 0:
                key, row = next(made) if full else (None, None)
                keys.append(key.tobytes() if full else None)
                registers.append(row.tobytes() if full else None)
        return [pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(keys, pa.binary()), pa.array(registers, pa.binary())]

    return tx.add_columns(docs, "n_shingles bigint, set_key binary, registers binary", compute)


def _likely(pairs: DataFrame, similarity: float) -> DataFrame:
    """Keep pairs whose most likely similarity, given both sketches and set sizes, may reach the wanted one."""
    floor = similarity - ERRORS * np.sqrt(similarity * (1 - similarity) / REGISTERS)
    schema = "a bigint, b bigint"

    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            one, other = (
                np.frombuffer(b"".join(batch[name].to_pylist()), np.uint16).reshape(-1, REGISTERS).astype(np.int32)
                for name in ("a_registers", "b_registers")
            )
            n, m = (batch[name].to_numpy().astype(float) for name in ("a_n", "b_n"))
            more, less = (one > other).sum(1), (one < other).sum(1)
            u, v = n / (n + m), m / (n + m)
            grid = np.minimum(u / v, v / u)[:, None] * np.linspace(0, 1, 101)
            chance = lambda x: np.clip(-np.log1p(-x * (STEP - 1) / STEP) / np.log(STEP), 1e-9, 1)
            above, below = chance(u[:, None] - v[:, None] * grid), chance(v[:, None] - u[:, None] * grid)
            likelihood = (
                more[:, None] * np.log(above) + less[:, None] * np.log(below)
                + (REGISTERS - more - less)[:, None] * np.log(np.clip(1 - above - below, 1e-9, 1))
            )
            best = grid[np.arange(len(n)), likelihood.argmax(1)]
            yield batch.select(["a", "b"]).filter(pa.array(best >= floor))

    return pairs.select("a", "b", "a_n", "b_n", "a_registers", "b_registers").mapInArrow(run, schema)


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """The pairs (a, b) of classes whose full shingle sets are similar enough."""
    side = lambda name: classes.select(
        F.col("id").alias(name), F.col("n_shingles").alias(f"{name}_n"), F.col("registers").alias(f"{name}_registers")
    )
    sized = pairs.join(side("a"), "a").join(side("b"), "b").where(
        F.least("a_n", "b_n") >= similarity * F.greatest("a_n", "b_n")
    )
    likely = stored(_likely(sized, similarity), "likely-pairs")
    wanted = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    texts = docs.select("doc_id", "text").join(wanted, "doc_id").dropDuplicates(["doc_id"])
    texts = stored(texts, "candidate-texts")
    of = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"{name}_text"))
    percent = round(100 * similarity)

    def sets(column: pa.Array) -> list[np.ndarray]:
        found = []
        for block in tx.blocks(column):
            rows, hashes = _sets(block, shingle, tx.SPACES)
            found += np.split(hashes, np.cumsum(np.bincount(rows, minlength=block.last - block.first))[:-1])
        return found

    def compare(batches):
        for batch in (batch.slice(i, tx.STEP_ROWS) for batch in batches for i in range(0, len(batch), tx.STEP_ROWS)):
            leaders = batch["a_text"].dictionary_encode()  # a leader's text stands in many rows
            known, alike = sets(leaders.dictionary), []
            for at, members in zip(leaders.indices.to_pylist(), sets(batch["b_text"])):
                both = len(np.intersect1d(known[at], members, assume_unique=True))
                alike.append(100 * both >= percent * (len(known[at]) + len(members) - both))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    pairs = likely.join(of("b"), "b").join(of("a"), "a").select("a", "b", "a_text", "b_text")
    return pairs.mapInArrow(compare, "a bigint, b bigint")


def _bands(classes: DataFrame) -> DataFrame:
    """One row per class and band of registers: `bucket`, `id`, `size` (number of shingles)."""
    width = 2 * BAND
    bands = F.explode(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)))
    return classes.select("id", F.col("n_shingles").cast("int").alias("size"), "registers", bands.alias("band")).select(
        F.xxhash64("band", F.substring("registers", F.col("band") * width + 1, F.lit(width))).alias("bucket"), "id", "size"
    )


def link(docs: DataFrame, shingle: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """Group near-duplicate documents.

    Texts are lower-cased (A-Z), split at white space and compared by their distinct shingles of
    `shingle` words; a shorter text is one shingle. A text without words, or null, is linked with
    nothing. Equal sets are one class, so copies are never paired.

    In each turn a text is compared with the leader of one of its buckets, which joins most of a
    large group of copies; the next turn takes other leaders, until few enough pairs between groups
    are left in a bucket to compare them all. So comparisons grow with a group's size and not its square, and no pair
    across groups is skipped.

    Returns doc_id, n_shingles, component_id (least doc_id of the group) and kept (doc_id is that
    one). Rows with one doc_id count as one document and stay as many rows.
    """
    sketched = stored(sketch(docs.select("doc_id", "text"), shingle).drop("text"), "sketches")
    classes = sketched.where(F.col("set_key").isNotNull()).groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")
    )
    classes = stored(classes.where(F.col("id").isNotNull()).drop("set_key"), "classes")
    bands = _bands(classes)
    shared = bands.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = stored(bands.join(shared.select("bucket"), "bucket"), "buckets").withColumn("component", F.col("id"))
    long_enough = lambda one, other: F.least(one, other) >= similarity * F.greatest(one, other)
    groups, turn = None, 0
    while True:
        leader = F.min_by(F.struct("id", "size", "component"), F.xxhash64("id", F.lit(turn)) if turn else F.col("id"))
        split = members.groupBy("bucket").agg(
            F.count("*").alias("n"), F.min("component").alias("first"), F.max("component").alias("last"), leader.alias("leader"),
        ).where("first < last").drop("first", "last")
        per_group = members.groupBy("bucket", "component").agg(F.count("*").alias("part"))
        within = per_group.groupBy("bucket").agg(F.sum(F.col("part") ** 2).alias("within"))
        few = (F.col("n") ** 2 - F.col("within")) / 2 <= MORE_EACH_TURN ** (turn - 1) * F.col("n")
        split = split.join(within, "bucket").select("bucket", "leader", (few if turn else F.lit(False)).alias("few"))
        open_buckets = stored(members.join(split, "bucket"), "open-buckets")
        one = open_buckets.where("few").select("bucket", "id", "size", "component")
        other = one.toDF("bucket", "b", "b_size", "b_component")
        all_pairs = one.join(other, "bucket").where(
            (F.col("id") < F.col("b")) & (F.col("component") != F.col("b_component")) & long_enough("size", "b_size")
        ).select(F.col("id").alias("a"), "b")
        large = open_buckets.where("not few")
        led = large.where((F.col("component") != F.col("leader.component")) & long_enough("size", "leader.size")).groupBy("id").agg(
            F.min("leader.id").alias("leader")
        ).select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b"))
        more = stored(_confirmed(all_pairs.union(led).distinct(), classes, docs, shingle, similarity), "links")
        groups = components(more if groups is None else more.union(groups))
        if large.isEmpty():
            break
        members = stored(large.select("bucket", "id", "size").join(groups, F.col("id") == F.col("node"), "left").select(
            "bucket", "id", "size", F.coalesce("component", "id").alias("component")
        ), "buckets")
        turn += 1
    of_set = sketched.where(F.col("set_key").isNotNull()).groupBy("set_key").agg(F.min("doc_id").alias("id"))
    of_set = of_set.join(groups, F.col("id") == F.col("node"), "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    found = sketched.join(of_set, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
