"""Personal data in texts: fixed patterns, and identifiers learned from their context.

E-mail addresses, IP addresses, card and phone numbers have exact patterns. Other identifiers
(account names, keys, obscured addresses) are found by bootstrapping: contexts in which known
identifiers stand are scored by how often they hold one, trusted contexts make the tokens
in them known, and so on over the whole corpus until no context is added.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm import text as tx
from orderlake.storage import stored

KINDS = ("email", "ip", "card", "phone")
#: A context is trusted from this many distinct known tokens and share.
SUPPORT, TRUST = 3, 0.5

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A token that could identify someone, if it has a digit: at least eight signs.
_TOKEN = re.compile(r"[A-Za-z0-9_-]{8,}+")
_DIGIT = re.compile("[0-9]")
#: Digits in groups, as in phone and card numbers, unless a letter follows.
_NUMBER = re.compile(r"(?<![A-Za-z0-9])\(?[0-9](?:[ ().-]{0,2}[0-9])++")
_LETTER = re.compile("[A-Za-z]")
#: The part of an obscured address after its local part, such as ` (at) example dot com`.
_HIDDEN = re.compile(
    r"(?: ?[(\[{] ?(?:at|@) ?[)\]}] ?| at )[a-z0-9-]++(?:(?:\.| ?[(\[{] ?(?:dot|\.) ?[)\]}] ?| dot )[a-z0-9-]++)++", re.I
)
_PIECE = re.compile(r"[^\W\d_]+|[=:#\"']")
#: Characters on each side of a candidate in which its context is sought.
_NEAR = 40

SPANS = "array<struct<start: int, kind: int, end: int>>"
FOUND = f"base {SPANS}, tokens array<struct<start: int, end: int, context: string, token: string>>"


def _emails(text: str, domains: re.Pattern = _DOMAIN) -> list[tuple[int, int]]:
    """Leftmost matches, found from their @ so that long runs of letters cost nothing."""
    spans, done = [], 0
    for domain in domains.finditer(text):
        start = domain.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            spans.append((start, done := domain.end()))
    return spans


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all pattern matches, sorted."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            spans.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def _candidates(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Pattern matches, and apart from each other all else that has the shape of an identifier."""
    spans = [match.span() for match in _TOKEN.finditer(text) if _DIGIT.search(match[0])] + _emails(text, _HIDDEN)
    for match in _NUMBER.finditer(text):
        if not _LETTER.match(text, match.end()) and 7 <= sum(c.isdigit() for c in match[0]) <= 19:
            spans.append(match.span())
    found, done = [], 0
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= done:
            found.append((start, end))
            done = end
    return [(start, end) for start, _, end in base] + found


def _contexts(text: str, start: int, end: int) -> list[str]:
    """The named field (`word =`, `word: "`) that a span follows, or else the two words on each side in its line."""
    before = _PIECE.findall(text[max(0, start - _NEAR) : start].rpartition("\n")[2].lower())
    words = len(before)
    while words and not before[words - 1].isalpha():
        words -= 1
    if words < len(before):
        return [f"{before[words - 1]} {''.join(before[words:])}"] if words else []
    after = [piece for piece in _PIECE.findall(text[end : end + _NEAR].partition("\n")[0].lower()) if piece.isalpha()]
    return [" ".join(before[-2:]) + " _"] * bool(before) + ["_ " + " ".join(after[:2])] * bool(after)


def _tokens(text: str, base: list[tuple[int, int, int]]) -> list[dict]:
    """Candidates of a text, once for each of their contexts."""
    return [
        {"start": start, "end": end, "context": context, "token": text[start:end]}
        for start, end in _candidates(text, base) for context in _contexts(text, start, end)
    ]


def extract(docs: DataFrame) -> DataFrame:
    """Add `base` (pattern spans) and `tokens` (candidates with their context) of every whole text."""

    def compute(column: pa.Array) -> list[pa.Array]:
        base, tokens = [], []
        for text in column.to_pylist():
            spans = base_spans(text or "")
            base.append([{"start": a, "kind": k, "end": b} for a, k, b in spans])
            tokens.append(_tokens(text or "", spans))
        span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
        token = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("context", pa.string()), ("token", pa.string())])
        return [pa.array(base, pa.list_(span)), pa.array(tokens, pa.list_(token))]

    return tx.add_columns(docs, FOUND, compute)


def trusted_contexts(extracted: DataFrame) -> DataFrame:
    """Contexts (column `context`) that mostly hold identifiers, scored on the context-token graph.

    Seeds are tokens that overlap a pattern match, and tokens of 32 or more hexadecimal digits, the
    form of keys. In each turn a context's trust is the share of its distinct tokens that are
    known, and the tokens of trusted contexts become known. The turns end when one adds no context.
    """
    token = F.explode("tokens").alias("t")
    overlaps = F.exists("base", lambda b: (b["start"] < F.col("t.end")) & (b["end"] > F.col("t.start")))
    edges = extracted.select("base", token).select(
        "t.context", "t.token", (overlaps | F.col("t.token").rlike("^[0-9a-fA-F]{32,}$")).alias("known")
    ).groupBy("context", "token").agg(F.max("known").alias("known"))
    edges = stored(edges, "pii-edges")
    count, before = 0, -1
    while count > before:
        known = edges.where("known").select("token").distinct().withColumn("is_known", F.lit(True))
        scored = edges.join(known, "token", "left").groupBy("context").agg(
            F.count("is_known").alias("hits"), F.count("*").alias("all")
        )
        trusted = scored.where((F.col("hits") >= SUPPORT) & (F.col("hits") >= TRUST * F.col("all"))).select("context")
        edges = stored(
            edges.join(trusted.withColumn("trusted", F.lit(True)), "context", "left").select(
                "context", "token", (F.col("known") | F.col("trusted").isNotNull()).alias("known"), "trusted"
            ), "pii-edges",
        )
        last = edges.where(F.col("trusted")).select("context").distinct()
        edges = edges.drop("trusted")
        count, before = last.count(), count
    return last


def joined_spans(spans: Column) -> Column:
    """`kind:start:end` of sorted spans, comma-joined."""
    names = F.array(*map(F.lit, (*KINDS, "identifier")))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text.

    Args:
        docs: `doc_id` and `text`. A null or empty text has no spans; repeated rows stay, each with
            the same spans.

    Returns:
        doc_id, text_hash, base (spans of the fixed patterns) and spans (with those learned from
        context too, which never overlap a pattern match), in code points, end exclusive.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    extracted = stored(extract(keyed).drop("text"), "pii")
    token = extracted.where(F.size("tokens") > 0).select("doc_id", "text_hash", "base", F.explode("tokens").alias("t"))
    apart = ~F.exists("base", lambda b: (b["start"] < F.col("t.end")) & (b["end"] > F.col("t.start")))
    learned = token.where(apart).withColumn("context", F.col("t.context")).join(trusted_contexts(extracted), "context")
    learned = learned.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("t.start", F.lit(len(KINDS)).alias("kind"), "t.end")).alias("more")
    )
    return extracted.alias("e").join(learned.alias("l"), F.expr("e.doc_id <=> l.doc_id and e.text_hash = l.text_hash"), "left").select(
        "e.doc_id", "e.text_hash", "base", F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(SPANS)))).alias("spans")
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace every span that `find` gives by its kind in angle brackets, such as `<email>`.

    Of overlapping spans the first counts, and the others go with it. All columns stay.
    """
    names = (*KINDS, "identifier")

    def clean(text: str | None, spans: list[dict] | None) -> str | None:
        if not spans:
            return text
        parts, done = [], 0
        for span in spans:
            if span["start"] >= done:
                parts += [text[done : span["start"]], f"<{names[span['kind']]}>"]
            done = max(done, span["end"])
        return "".join([*parts, text[done:]])

    def compute(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
        return [pa.array(map(clean, texts.to_pylist(), spans.to_pylist()), pa.string())]

    whole = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("document"))
    found = find(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"]).select("doc_id", "text_hash", "spans")
    same = F.col("document.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("document.text") == F.col("text_hash"))
    marked = whole.join(found, same, "left").select("document", F.col("document.text").alias("text"), "spans")
    cleaned = tx.add_columns(marked, "text string", compute, ("text", "spans"))
    return cleaned.select(*(F.col("text") if name == "text" else F.col("document").getField(name).alias(name) for name in docs.columns))
