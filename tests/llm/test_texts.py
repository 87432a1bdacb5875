"""Text operators on small tables made up for these tests."""

import argparse
import hashlib
import inspect
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import identify_language
from framekit.llm.credentials import base_spans, character_pairs, format_score, known_credentials, learn_formats, mask_secrets, secret_scan
from framekit.llm.hypervectors import language_of, learn_languages
from framekit.llm.identifiers import personal_data
from framekit.llm.jaccard_join import jaccard_components
from framekit.llm.licenses import NOTICES, license_scan, word_counts
from framekit.llm.packing import pack_documents, pack_lengths
from framekit.llm.prefix_tokens import PrefixCounter, longest_within, prefix_counts, tokens_before
from framekit.llm.templates import find_leaks
from framekit.llm.words import batch_words

SCHEMA = "doc_id long, text string, lang string, score string, id string"  # the last two clash with operators' own names
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " \n\t", "a", "ÀÉ ß 日本語", "x" * 30_000, "w " * 20_000, "\x00 \x1c"]


def table(spark, texts, lang=None):
    return spark.createDataFrame([(k, t, lang, "s", "i") for k, t in enumerate(texts)], SCHEMA)


def sentence(rng, words=60, letters="abcdefg"):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(words))


def test_words_are_those_of_a_plain_split():
    texts = [*ODD, "One two three", "", "end"]
    seen = [[] for _ in texts]
    for words in batch_words(pa.array(texts)):
        for doc, a, b in zip(words.doc, words.start, words.end):
            seen[words.first + doc].append(words.data[a:b].tobytes().decode())
    assert seen == [[w for w in re.split("[\x20\x09-\x0d]+", t or "") if w] for t in texts]


def _components(texts):
    """Links of every pair, by plain set arithmetic."""
    sets = []
    for text in texts:
        words = [w.lower() for w in re.split("[\x20\x09-\x0d]+", text or "") if w]
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(range(len(texts)), 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return {k: (len(s), root[k]) for k, s in enumerate(sets)}


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    texts = list(ODD)
    for _ in range(8):
        words = sentence(rng, rng.randrange(4, 120)).split()
        for edits in (0, 0, 1, 2, 3, 5):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "new" + str(rng.random())
            texts.append(" ".join(copy))
    docs = table(spark, texts)
    found = jaccard_components(docs.union(docs.limit(9))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(texts)
    assert len(found) == len(texts)
    assert jaccard_components(docs.limit(0)).count() == 0


def test_prefix_counts_equal_the_encoding_of_each_prefix(spark):
    rng = random.Random(3)
    parts = ["  ", " ", "\n", "'", "ll", "re", "the", "indivi", "dual", "é", "日本", "!!", "12", "<|endoftext|>", "\t"]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(150)]
    library, counter = Tokenizer.from_file(TOKENIZER), PrefixCounter(TOKENIZER)
    for text in texts:
        counts = np.cumsum(np.frombuffer(counter.changes(text), np.int8)).tolist()
        assert counts == [len(library.encode(text[: k + 1], add_special_tokens=False).ids) for k in range(len(text))], repr(text)
    rows = table(spark, [*texts[:5], *ODD]).withColumn("c", prefix_counts(F.col("text"), TOKENIZER))
    rows = rows.select("text", "c.total", tokens_before(F.col("c.changes"), F.lit(4)).alias("four"), longest_within(F.col("c.changes"), F.lit(3)).alias("fits"))
    for r in rows.collect():
        count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
        text = r.text or ""
        assert (r.total, r.four) == (count(text), count(text[:4]))
        assert r.fits == max(k for k in range(min(len(text), 400) + 1) if count(text[:k]) <= 3) or len(text) > 400


def test_packing_holds_every_token_once(spark):
    rng = random.Random(4)
    docs = table(spark, [*ODD, *[sentence(rng, rng.randrange(1, 300)) for _ in range(60)]])
    rows = pack_documents(docs.union(docs.limit(3)), TOKENIZER, capacity=256).collect()
    library = Tokenizer.from_file(TOKENIZER)
    expected = {r.doc_id: len(library.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
    total = sum(expected.values()) + sum(expected[k] for k in range(3))
    assert sum(r.length for r in rows) == total
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        at = 0
        for r in group:
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert len({r.sequence_id for r in rows}) <= -(-total // 256) + 1
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0


def test_packed_pieces_hold_the_library_ids(spark):
    docs = table(spark, [*ODD, " " * 2_000_000 + "a", "see <|endoftext|> here"])
    library = Tokenizer.from_file(TOKENIZER)
    want = {}
    for r in docs.collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 2]
        starts = [0, *range(len(ids) % 1024 or 1024, len(ids), 1024)]
        for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            want[r.doc_id, k] = (a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in pack_documents(docs, TOKENIZER).collect()} == want


def test_packing_needs_the_fewest_sequences_of_small_cases():
    assert sum(n for _, n in pack_lengths({6: 2, 4: 2, 5: 2}, 10)) == 3
    assert sum(n for _, n in pack_lengths({7: 3}, 10)) == 3
    assert pack_lengths({}, 10) == []


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    letters = {"aa": "abcdefg", "bb": "klmnopq", "cc": "uvwxyzе"}
    learn = [(k, sentence(rng, 40, v), lang, "s", "i") for k in range(20) for lang, v in letters.items()]
    held = [(k, sentence(rng, 40, v), lang, "s", "i") for k in range(20) for lang, v in letters.items()]
    prototypes = learn_languages(spark.createDataFrame([*learn, (99, None, "aa", "", ""), (98, "abc", None, "", "")], SCHEMA))
    rows = spark.createDataFrame(held, SCHEMA).select("lang", language_of(F.col("text"), prototypes).alias("found")).collect()
    assert all(r.found.lang == r.lang and 0 <= r.found.score <= 1 for r in rows)
    odd = table(spark, ODD).select("text", language_of(F.col("text"), prototypes).alias("found")).collect()
    assert all((r.found.lang == "und") == (not any(map(str.isalpha, r.text or ""))) for r in odd)
    assert table(spark, ["abc"]).select(language_of(F.col("text"), {})["lang"]).first()[0] == "und"


def test_wrong_and_missing_languages_are_corrected(spark):
    rng = random.Random(10)
    letters = {"aa": "abcdefg", "bb": "klmnopq"}
    rows = [(k, sentence(rng, 40, letters[lang]), lang, "s", "i") for k, lang in enumerate(["aa", "bb"] * 20)]
    odd = [(100, sentence(rng, 40, letters["aa"]), "bb", "s", "i"), (101, sentence(rng, 40, letters["bb"]), None, "s", "i"), (102, "123", "aa", "s", "i")]
    found = {r.doc_id: r.lang for r in identify_language(spark, spark.createDataFrame(rows + odd, SCHEMA), "").collect()}
    assert found == {k: lang for k, _, lang, *_ in rows} | {100: "aa", 101: "bb"}


def test_leaks_are_found_with_new_numbers_and_names(spark):
    item = "A farmer named Tomas sells 12 apples for 3 dollars each and gives 12 pears to his old neighbour Tomas before noon"
    rng = random.Random(6)
    texts = [
        *ODD, item, item.upper(), sentence(rng) + " " + item + " " + sentence(rng),
        item.replace("12", "45").replace("Tomas", "Ingrid"), sentence(rng), " ".join(item.split()[:7]),
    ]
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (None, item)], "item_id long, text string")
    found = {r.doc_id for r in find_leaks(table(spark, texts), items).collect()}
    assert found == {len(ODD) + k for k in range(4)}
    assert find_leaks(table(spark, texts), items.limit(0)).count() == 0


def test_a_leak_is_found_beside_variants_of_it(spark):
    item = "A farmer named Tomas sells 12 apples for 3 dollars each and gives 14 pears to his old neighbour before noon"
    variants = [item.replace("12", str(a)).replace("3", str(a + 50)).replace("14", str(a + 99)) for a in range(20, 30)]
    longer = item.replace("Tomas", "Mary Ann")
    prices = "3 apples cost 5 dollars and 4 apples cost 6 dollars and 7 apples cost 9 dollars and 8 apples cost 2 dollars"
    mixed = "1 apples cost 5 dollars and then nobody ever asked for 2 apples again"
    items = spark.createDataFrame([(1, item), (2, prices)], "item_id long, text string")
    docs = table(spark, [". ".join([item, *variants]), ". ".join(variants), prices, longer, mixed])
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs.union(table(spark, [variants[3]])), items).collect()}
    assert set(found) == {(0, 1), (1, 1), (2, 2), (3, 1)}
    assert all((found[k].share, found[k].consistency) == (1.0, 1.0) for k in [(0, 1), (1, 1), (2, 2)])


def test_short_and_value_heavy_leaks_are_found(spark):
    rng = random.Random(8)
    around = lambda text: f"{sentence(rng)}. {text} {sentence(rng)}"
    items = ["What is 17 plus 25?", "Add 12, 15, 1,250, 22, 31, 48, 57, 63, 71 and 86.", "How many legs do 7 spiders have?", "What is the sum of 3, 4, 5, 6, 7, 8, 9 and 11?"]
    others = [items[0].replace("25", "26"), items[1].replace("1,250", "1,300"), items[2].replace("7", "9"), "What is the sum of 13, 14, 15, 16, 17, 18, 19 and 21?"]
    known = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(table(spark, [around(t) for t in [*items, *others]]), known).collect()}
    # Of the first two, too little is left without the values to know them by.
    assert found == {(0, 0), (1, 1), (2, 2), (3, 3), (6, 2), (7, 3)}


def test_licences(spark):
    texts = [*ODD, "Released under the MIT License.", "x gnu General public\nlicense y", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"]
    docs = table(spark, texts)
    rows = docs.select("doc_id", license_scan(F.col("text"), word_counts(docs)).alias("f")).select("doc_id", "f.*").orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.base_labels, r.labels) for r in rows[len(ODD) :]] == [(1, 3, "mit", "mit"), (1, 1, "gpl", "gpl"), (0, None, "", "mit")]
    assert all(r.n_base == 0 and r.labels == "" for r in rows[: len(ODD)])


def test_every_notice_of_a_text_is_found(spark):
    whole = " and then ".join(text for _, _, text in NOTICES)
    docs = table(spark, [whole, "plain words", *ODD])
    row = docs.select("doc_id", license_scan(F.col("text"), word_counts(docs)).alias("f")).orderBy("doc_id").first()
    assert row.f.labels.split(",") == sorted({label for label, _, _ in NOTICES})


def test_labels_do_not_depend_on_unrelated_text(spark):
    rng = random.Random(23)
    own = [("acme", "acme public licence", "This file may be copied by anyone who keeps the Acme Public Licence beside it and names the authors")]
    near = ["We use the Acme Public Licence.", own[0][2], " ".join(own[0][2].split()[:16])]
    more = " This text may be copied by the authors, who keep a file beside it. "
    docs = table(spark, [*near, *[more + sentence(rng) + more + t + more for t in near]])
    counts = word_counts(docs, notices=own)
    rows = docs.select("doc_id", license_scan(F.col("text"), counts, notices=own)["labels"].alias("labels")).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["", "acme", "acme"] * 2


def test_formats_of_known_secrets_are_found_elsewhere(spark):
    # Credentials made up for the test.
    rng = random.Random(7)
    key = lambda: "sk-" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=32))
    texts = [f"use token = '{key()}' here" for _ in range(200)]
    alone = key()
    docs = table(spark, [*texts, f"see {alone} there", "a-long-compound-word-of-2024 stays", *ODD])
    automaton = learn_formats(known_credentials(docs))
    assert format_score(automaton, alone) > format_score(automaton, "a-long-compound-word-of-2024")
    rows = docs.select("doc_id", secret_scan(F.col("text"), automaton).alias("f"), mask_secrets(F.col("text"), automaton).alias("m")).orderBy("doc_id").collect()
    assert sum(r.f.n_assign for r in rows) == 200
    assert rows[200].f.spans == f"format:4:{4 + len(alone)}" and rows[200].m == "see <secret> there"
    assert all(r.f.spans == "" for r in rows[201:])
    assert learn_formats(known_credentials(docs.limit(0)), character_pairs(docs.limit(0))) is None
    assert learn_formats([]) is None and base_spans("token: abc") == []


@pytest.mark.parametrize("sizes", [(17,), (20, 30, 25), (100,)])
def test_short_dotted_and_long_secrets_are_found(spark, sizes):
    # Credentials made up for the test.
    rng = random.Random(9)
    key = lambda: ".".join("".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=k)) for k in sizes)
    alone = key()
    docs = table(spark, [*[f"use token = '{key()}' here" for _ in range(200)], f"see {alone}.", f"see file.{alone}", "see www.example.com/a-page-of-2024.html", *ODD])
    automaton = learn_formats(known_credentials(docs))
    rows = docs.where("doc_id >= 200").select("doc_id", mask_secrets(F.col("text"), automaton).alias("m")).orderBy("doc_id").collect()
    assert rows[0].m == "see <secret>." and rows[2].m == "see www.example.com/a-page-of-2024.html"
    assert rows[1].m == "see file.<secret>" or len(sizes) > 1


@pytest.mark.parametrize("letters, size", [("abcdefghijklmnopqrstuvwxyz", 16), ("abcdefghijklmnopqrstuvwxyz0123456789", 13), ("ABCDEFabcdefXYZxyz0123456789+/", 40)])
def test_names_in_code_are_no_secrets(spark, letters, size):
    # Credentials made up for the test; the names are those of Python's own modules.
    rng = random.Random(21)
    key = lambda: "".join(rng.choices(letters, k=size))
    hidden = [key() for _ in range(100)]
    code = [inspect.getsource(module) for module in (argparse, inspect, random)] + ["Section12Introduction internationalization2024"]
    docs = table(spark, [*[f"token: {key()}" for _ in range(300)], *[f"see {x} there" for x in hidden], *code, key() * 100_000])
    automaton = learn_formats(known_credentials(docs), character_pairs(docs))
    rows = docs.where("doc_id >= 300").select("text", secret_scan(F.col("text"), automaton)["spans"].alias("spans")).collect()
    found = [any(s.startswith("format:") for s in r.spans.split(",")) for r in rows if r.text.startswith("see ")]
    assert sum(found) > 85
    taken = [r.text[int(a) : int(b)] for r in rows if r.text in code for kind, a, b in (s.split(":") for s in r.spans.split(",") if s) if kind == "format"]
    assert len(taken) <= 3, taken


def test_base_secrets_equal_a_plain_search(spark):
    # Text made up for the test.
    rng = random.Random(22)
    parts = ["token", "PassWord", "api_key", "apikey", "secret", "=", ":", " ", "'", '"', "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "xyz", "/+", "é", "\n", "."]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1000)]
    kinds = {
        "assign": r"""(password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": "AKIA[A-Z0-9]+",
        "hex": "[0-9a-f]+",
    }
    for r in table(spark, [*texts, *texts[:5], *ODD]).select("text", secret_scan(F.col("text"), None).alias("f")).collect():
        want = []
        for order, (kind, pattern) in enumerate(kinds.items()):
            for m in re.finditer(pattern, r.text or "", re.I | re.A if kind == "assign" else 0):
                if len(m[2] if kind == "assign" else m[0]) >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                    want.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
        want = ",".join(w for *_, w in sorted(want))
        assert (r.f.spans, r.f.base_sha256) == (want, hashlib.sha256(want.encode()).hexdigest())


def test_patterns_find_unseen_identifiers(spark):
    # Numbers made up for the test.
    texts = [f"text {k} please call phone +1 (202) 555-01{k:02d} now" for k in range(40)]
    docs = table(spark, [*texts, "they call phone 20255501 now", "in the year 20255502 nothing", *ODD])
    rows = personal_data(docs).orderBy("doc_id").collect()
    assert sum(r.n_phone for r in rows) == 40
    assert rows[40].spans == "phone:16:24" and rows[41].spans == ""
    assert len(rows) == 42 + len(ODD)


def test_identifiers_in_short_groups_are_found(spark):
    # Numbers made up for the test.
    texts = [f"text {k} please call phone +1 (202) 555-01{k:02d} now" for k in range(40)]
    rows = personal_data(table(spark, [*texts, "they call phone 202-555-01 now", "they call phone AB-12-345-67 now"])).orderBy("doc_id").collect()
    assert [r.spans for r in rows[40:]] == ["phone:16:26", "phone:16:28"]


@pytest.mark.parametrize("text, spans", [("a@b.cd%e@f.gh", "email:0:6,email:6:13"), ("1.2.3.256 01.2.3.4", "ip:10:18"), ("4111 1111 1111 1111", "card:0:19"), (None, "")])
def test_personal_data_formats(spark, text, spans):
    assert personal_data(table(spark, [text])).first().spans == spans
