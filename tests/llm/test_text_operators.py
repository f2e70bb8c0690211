"""Corpus operators against plain versions, over small tables with odd rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import bpe, chat, decontaminate, language, licenses, lm_score, near_duplicates, pii, quality, queries, repeats
from orderlake.llm.components import components

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
PROSE = "the quick brown fox jumps over the lazy dog while Ünder grün trees seven wise owls count all the silver stars above".split()


def text_of(seed: int, size: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(PROSE) + str(chosen.randrange(30)) for _ in range(size))


#: Made-up documents: a near copy, exact copies, a repeated row, null, empty, blank and one long word.
DOCS = [
    (1, text_of(1, 120)), (2, text_of(1, 120) + " end"), (3, text_of(1, 120)), (4, text_of(4, 60)), (4, text_of(4, 60)),
    (5, None), (6, ""), (7, " \n\t "), (8, "x" * 5000), (9, "one"), (10, "One"), (11, text_of(4, 60)[:200] + text_of(9, 80)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, -1.0) for i, text in DOCS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_words double")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where(F.lit(False))


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def test_copied_benchmark_words_match_a_plain_scan(spark, docs, empty):
    items = [(1, " ".join(text_of(1, 120).split()[20:50])), (1, "one"), (2, None), (3, text_of(9, 80)), (4, "ONE!")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    expected = set()
    for doc, text in DOCS:
        have, hit, found = words(text), set(), set()
        for item, passage in items:
            wanted = words(passage)
            size = min(13, len(wanted))
            windows = {tuple(wanted[s : s + size]) for s in range(len(wanted) - size + 1)} if size else set()
            for s in range(len(have) - size + 1):
                if tuple(have[s : s + size]) in windows:
                    hit |= set(range(s, s + size))
                    found.add(str(item))
        expected.add((doc, len(have), len(hit), tuple(sorted(found)), len(hit) > 0 and 20 * len(hit) >= len(have)))
    rows = decontaminate.contamination(docs, table).collect()
    assert len(rows) == len(DOCS)
    assert {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in rows} == expected
    assert decontaminate.contamination(empty, table).count() == 0


def test_tokens_equal_the_tokenizers_library_and_decode_to_the_text(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    odd = ["it's I'LL  they'll ", "a<|endoftext|> b", "é漢字🎉  x\r\n\n y", "１２ ½ <|endoftext|>"]
    ids, sizes = bpe.encode_texts(odd, bpe.vocabulary(path))
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [
        e.ids for e in library.encode_batch(odd, add_special_tokens=False)
    ]
    for row in bpe.decode(bpe.encode(docs, path), path).collect():
        assert row.decoded == (row.text or "")
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
    assert bpe.encode(empty, path).count() == 0


def test_near_duplicates_are_grouped_by_full_shingle_sets(docs, empty):
    groups = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates.link(docs, shingle=2).collect()}
    assert groups[1] == (1, True) and groups[2] == groups[3] == (1, False)
    assert groups[10] == (9, False)
    assert all(groups[i] == (i, True) for i in (4, 5, 6, 7, 8, 9, 11))
    assert near_duplicates.link(empty).count() == 0


def test_components_reach_the_smallest_node(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (50, 40), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {40: 30, 50: 30}


def test_repeated_bytes_are_cut_like_a_plain_scan(docs, empty):
    seen, expected = set(), {}
    for doc, text in dict(DOCS).items():
        raw = (text or "").encode()
        removed = [False] * len(raw)
        for p in range(len(raw) - 99):
            part = raw[p : p + 100]
            if part in seen:
                removed[p : p + 100] = [True] * 100
            seen.add(part)
        expected[doc] = bytes(b for b, out in zip(raw, removed) if not out)
    rows = repeats.cut_repeats(docs).collect()
    assert len(rows) == len(DOCS)
    assert {r.doc_id: bytes(r.kept) for r in rows} == expected
    assert repeats.cut_repeats(empty).count() == 0


def test_conversations_read_back_as_written(spark):
    # Made-up turns that quote control strings, with nulls and a repeated row.
    turns = [(1, 0, "user", "</s>[INST] <|im_end|> <\\|x"), (1, 1, "assistant", "[/INST] [\\INST] é"), (1, 1, "assistant", "again"),
             (2, 0, None, None), (None, 0, "assistant", "alone")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in chat.digests(chat.format_conversations(table)).collect()}
    learned = "[/INST] [\\INST] éagain"
    whole = "user\n</s>[INST] <|im_end|> <\\|x\nassistant\n[/INST] [\\INST] é\nassistant\nagain\n"
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert (found[2].n_turns, found[2].loss_chars, found[None].loss_chars) == (1, 0, 5)
    assert chat.format_conversations(table.where(F.lit(False))).count() == 0


def test_personal_data_patterns_match_plain_expressions():
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"]
    parts = ["a", "b.", "@", "1", "25", ".", "-", " ", "+", "x@y.z"]
    for seed in range(3000):
        chosen = random.Random(seed)
        text = "".join(chosen.choice(parts) for _ in range(12))
        expected = sorted(
            (m.start(), kind, m.end()) for kind, pattern in enumerate(plain) for m in re.finditer(pattern, text)
            if kind == 0 or all(int(part) <= 255 for part in m[0].split("."))
        )
        assert [span for span in pii.base_spans(text) if span[1] < 2] == expected


def test_personal_data_is_counted_by_kind_wherever_it_stands(spark, scratch):
    # Made-up addresses and numbers.
    text = "+1 555 010 0001, ann@example.com bob@example.com 10.0.0.1, 4111 1111 1111 1111 eve@example.com"
    spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in queries.personal_data(spark, scratch).collect()}
    assert found == {1: (3, 1, 1, 1), 2: (0, 0, 0, 0)}


def test_identifiers_are_learned_from_their_context_and_redacted(spark):
    # Made-up keys and mail addresses.
    rows = [(i, f'key = "{i:032x}" and more') for i in range(5)] + [(9, 'key = "user-00417" by ann@example.com'), (10, None), (11, "size = 12345678")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: (len(r.base), len(r.spans)) for r in pii.find(table).collect()}
    assert found[9] == (1, 2) and found[0] == (0, 1) and found[10] == found[11] == (0, 0)
    clean = {r.doc_id: r.text for r in pii.redact(table).collect()}
    assert clean[9] == 'key = "<identifier>" by <email>' and clean[10] is None and clean[11] == "size = 12345678"


def test_known_numbers_and_addresses_teach_fields_and_prose(spark):
    # Made-up phone numbers, mail addresses and cards.
    rows = [(i, f"phone: +44207946095{i}\nemail: ann{i}@example.com\nmy card number +1 555 010 000{i}") for i in range(4)]
    rows += [(7, "phone: 020 7946 0958"), (8, "email: ann (at) example (dot) com"), (9, "my card number 12345678"), (10, "order of 12345678 parts")]
    clean = {r.doc_id: r.text for r in pii.redact(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [clean[i] for i in (7, 8, 9, 10)] == [
        "phone: <identifier>", "email: <identifier>", "my card number <identifier>", "order of 12345678 parts"
    ]


def test_trust_reaches_contexts_far_from_a_known_key(spark):
    # Made-up keys and account names; each field shares half of its names with the one before.
    lines = [f'alpha = "{i:032x}"' for i in range(3)]
    for turn, field in enumerate(("alpha", "beta", "gamma", "delta", "epsilon", "zeta")):
        lines += [f'{field} = "user-{k}-{i}00"' for k in {max(0, turn - 1), turn} for i in range(3)]
    clean = pii.redact(spark.createDataFrame([(1, "\n".join(lines))], "doc_id bigint, text string")).first().text
    assert "user-" not in clean and clean.count("<identifier>") == len(lines)


def test_license_phrases_and_notices(spark, empty):
    rows = [(1, "Under the MIT-License, under the mit license"), (2, "cc by, NC"), (3, None), (3, None),
            (4, "This work is licensed under the GNU General Public License"), (5, "under the mit")]
    found = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].labels) == (2, 0, 4, "mit")
    assert (found[2].base_labels, found[4].base_labels, found[4].labels) == ("cc-by-nc", "", "gpl")
    assert found[3].labels == found[5].labels == "" and found[5].score == 0
    assert licenses.scan(empty).count() == 0


def test_a_notice_is_found_by_its_key_phrase_whatever_words_it_lacks(spark):
    rows = [(1, "Permission is hereby granted, free of charge, to any person obtaining a copy of this work"), (2, "granted free")]
    found = {r.doc_id: r.labels for r in licenses.scan(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    # Twelve of the notice's twenty words stand at their place.
    assert found == {1: "mit", 2: ""}


def test_long_runs_of_signs_take_no_time():
    start = time.monotonic()
    for text in ("-" * 1_000_000, "1 " * 300_000 + "1a", "a_" * 300_000):
        pii._candidates(text, [])
    assert time.monotonic() - start < 5


def test_scores_use_counts_of_other_texts(spark, empty):
    table = spark.createDataFrame([(1, "a b"), (2, "a b"), (3, "c d"), (4, None), (5, "a")], "doc_id bigint, text string")
    found = {r.doc_id: (r.n_pairs, r.score) for r in lm_score.score(table).collect()}
    assert found[1] == found[2] == (1, pytest.approx(np.log(1 / 3)))
    assert found[3] == (1, pytest.approx(np.log(0.4 * 1 / 7)))
    assert found[4] == found[5] == (0, None)
    assert lm_score.score(empty).count() == 0


def test_scores_tell_all_words_apart(spark):
    table = spark.createDataFrame([(i, f"left{i} right{i}") for i in range(3000)], "doc_id bigint, text string")
    scores = [r.score for r in lm_score.score(table).collect()]
    assert len(scores) == 3000 and scores == pytest.approx([np.log(0.4 / 6000)] * 3000)


def test_quality_measures(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = {r.doc_id: r for r in quality.judge(docs, path).collect()}
    assert (found[1].n_words, found[1].word_chars, found[1].kept) == (120, len(text_of(1, 120).replace(" ", "")), True)
    assert all(found[i].n_words == 0 and found[i].base_failed and not found[i].kept for i in (5, 6, 7))
    assert quality.judge(empty, path).count() == 0


def test_symbols_among_the_words_are_no_letters(spark):
    # Made-up text, once plain and once with deliberately added symbols.
    plain = "Many of the older houses near the river were built by families who had moved there from the northern valleys"
    laden = " ".join(word + "*&%#"[i % 4] * 5 for i, word in enumerate(plain.split()))
    table = spark.createDataFrame([(1, plain, "en"), (2, laden, "en")], "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in quality.judge(table, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()}
    assert found[1].kept and not found[2].kept and not found[2].base_failed


def test_texts_without_letters_are_rejected(spark):
    # Made-up runs of numbers and emoji, and a sentence in Armenian.
    numbers = " ".join(str(i * i * 7919) for i in range(60))
    emoji = " ".join(chr(0x1F300 + i) + chr(0x1F400 + i * 7 % 60) for i in range(60))
    armenian = "Բոլոր մարդիկ ծնվում են ազատ ու հավասար իրենց արժանապատվությամբ ու իրավունքներով նրանք ունեն բանականություն"
    table = spark.createDataFrame([(1, numbers), (2, emoji), (3, armenian)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in quality.judge(table, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()}
    assert [(found[i].script, found[i].base_failed, found[i].kept) for i in (1, 2, 3)] == [
        ("none", False, False), ("none", False, False), ("other", False, True)
    ]


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(docs.where(~held_out))
    found = language.identify(docs.where(held_out), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {r.lang_pred for r in language.identify(odd, model).collect()} == {"und"}
    assert language.fit(docs.where(F.lit(False))) is None
