"""Filter interactions against a walk through every order, and held-out quality."""

import random
import re
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from framekit.llm.filter_audit import audit_filters, orders_through, text_facts
from framekit.llm.word_quality import learn_quality, learn_word_vectors, quality_of

ODD = [None, "", " \n", "A", "ß É 日本 $5", "x" * 30_000, "Word " * 20_000, "a\x00b a\x00b"]


def test_filters_equal_a_walk_through_every_order(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["x", "y", "", None]), *[rng.choice([True, False, False, None]) for _ in range(5)]) for _ in range(300)]
    rows += rows[:20]
    table = spark.createDataFrame(rows, "part string, a boolean, b boolean, c boolean, bad boolean, rows boolean")
    found = audit_filters(table, {k.upper(): F.col(k) for k in "abc"}, F.col("part"), {"bad_lost": F.col("bad")}).collect()
    expected, shapley = {}, {}
    for part in ["x", "y", ""]:
        mine = [r for r in rows if (r[0] or "") == part]
        for order in map("".join, permutations("ABC")):
            left = mine
            for step, letter in enumerate(order, 1):
                f = 1 + "ABC".index(letter)
                fails, gone = [r for r in mine if r[f]], [r for r in left if r[f]]
                left = [r for r in left if not r[f]]
                alone = [r for r in fails if sum(map(bool, r[1:4])) == 1]
                expected[part, order, step] = (len(left), len(gone), len(fails) - len(gone), len(alone), sum(map(bool, (r[4] for r in gone))))
                shapley[part, letter] = shapley.get((part, letter), 0) + len(gone)
    assert {tuple(r[:3]): tuple(r[3:8]) for r in found} == expected
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in found)
    assert len(found) == len(expected)
    assert audit_filters(table.limit(0), {"A": F.col("a")}, F.col("part"), {}).count() == 0


def test_every_order_passes_each_level_once():
    reach, leave = orders_through(5)
    sizes = np.array([bin(s).count("1") for s in range(32)])
    assert [int((reach * leave)[sizes == k].sum()) for k in range(6)] == [120] * 6


def test_text_facts_equal_a_plain_count(spark):
    texts = [*ODD, "One one two", "", "One one two", None, "One one two"]
    ids = [*range(len(texts) - 1), None]
    docs = spark.createDataFrame([(k, t, "l", "s") for k, t in zip(ids, texts)], "doc_id long, text string, lang string, n_words string")
    docs = docs.union(docs.where("doc_id = 3"))
    rows = text_facts(docs, keep=("lang",)).collect()
    first = {}
    for k, t in zip(ids, texts):
        if k is not None:
            first.setdefault(t or "", k)
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = (texts[r.doc_id] if r.doc_id is not None else texts[-1]) or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        expected = (len(words), len(set(words)), len(text), len(re.findall("[A-Z]", text)), len(re.findall("[#$%&*|]", text)))
        assert (r.n_words, r.n_distinct, r.n_chars, r.n_capitals, r.n_symbols) == expected
        assert r.is_copy == (r.doc_id is not None and first[text] < r.doc_id)
    assert text_facts(docs.limit(0)).count() == 0


def test_quality_of_held_out_texts(spark):
    # Good texts are made-up prose, bad ones have signs after words or say things over and over.
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(80)]
    good = lambda: " ".join(rng.choices(words, k=60)) + "."
    bad = [lambda: " ".join(w + "$$$" for w in rng.choices(words, k=60)), lambda: " ".join(w for w in rng.choices(words, k=5) for _ in range(12))]
    texts = [good() if k % 3 else bad[k % 2]() for k in range(600)]
    docs = spark.createDataFrame([(k, t, "l", "s") for k, t in enumerate([*texts, *ODD])], "doc_id long, text string, label string, score string")
    marks = [(k, int(k % 3 > 0)) for k in range(400)] + [(5, None), (None, 1), (9_999, 1), (7, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int")
    vectors = learn_word_vectors(docs)
    network = learn_quality(docs, labels, vectors)
    rows = docs.select("doc_id", quality_of(F.col("text"), network).alias("score")).collect()
    assert len(rows) == 608 and all(0 <= r.score <= 1 for r in rows)
    right = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in rows if 400 <= r.doc_id < 600]
    assert np.mean(right) > 0.95
    assert (vectors == learn_word_vectors(docs.repartition(5))).all()
    none = learn_quality(docs, labels.limit(0), learn_word_vectors(docs.limit(0)))
    assert docs.select(quality_of(F.col("text"), none)).first()[0] == 0.5
