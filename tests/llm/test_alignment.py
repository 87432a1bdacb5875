"""Aligned tokens against a plain comparison of all of a text's tokens."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from framekit.llm.alignment import Aligner, Fragment, align_tokenizers, cut_ranges, fragment, join
from framekit.llm.bpe import byte_letters

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "  ", "a ", "\n", " \n \t x", "a▁b", "日本語 ñ é 🦊", "x" * 3000, "<s> <|endoftext|> </s>", "a\x00b\x1c c", "é \xa0   z", "it's  'll  12,000.50"]


def plain(texts):
    """The same facts, token by token."""
    library, pieces, letters = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES), byte_letters()
    library.encode_special_tokens = True
    found, links = [], []
    for text in texts:
        whole = f" {text}".encode() if text else b""
        a = library.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in library.id_to_token(k)) for k in a]
        b_bytes = [bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k) else pieces.id_to_piece(k).replace("▁", " ").encode() for k in b]
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            a, b, a_bytes, b_bytes = [], [], [], []
        a_end, b_end = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
        groups, i, j = [], 0, 0
        for end in sorted({*a_end} & {*b_end}):
            m, n = a_end.index(end) + 1, b_end.index(end) + 1
            groups.append(f"{','.join(map(str, a[i:m]))}|{','.join(map(str, b[j:n]))}")
            i, j = m, n
        mine = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b)) if max(a_end[i] - len(a_bytes[i]), b_end[j] - len(b_bytes[j])) < min(a_end[i], b_end[j])]
        links.append(mine)
        found.append([len(a), len(b), len(groups), len(mine), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""])
    counts = Counter(x for mine in links for x in mine)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    return [(*f[:4], sum(counts[x] == most[x[1]] for x in mine), sum(counts[x] for x in mine), f[4]) for f, mine in zip(found, links)]


def made_up(rng, n):
    parts = ["the", " of", "  ", " ", "\n", "Über", "12", ".", "ization", "日本", " '", "s", "\t", "http://a.b/c", "     ", "é", "\r\n", "\xa0"]
    return "".join(rng.choices(parts, k=n))


@pytest.mark.parametrize("width", [1 << 16, 40])
def test_alignment_equals_a_plain_comparison(spark, width):
    rng = random.Random(13)
    texts = [*ODD, *[made_up(rng, rng.randrange(1, 120)) for _ in range(60)]]
    texts += texts[-3:]
    docs = spark.createDataFrame([(k, t, "g", "s") for k, t in enumerate(texts)], "doc_id long, text string, groups string, slice string")
    found = {r[0]: tuple(r[1:]) for r in align_tokenizers(docs, BYTES, PIECES, width=width).collect()}
    assert found == dict(enumerate(plain(texts)))


def test_an_empty_table_has_no_alignment(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(docs, BYTES, PIECES).count() == 0


def test_ranges_cover_a_text_once_and_leave_long_words_whole():
    text = " one two" + " three" * 9 + " " + "y" * 95 + " end"
    ranges = list(cut_ranges(text, 20))
    assert "".join(t.encode()[lead : lead + own].decode() for t, lead, own, _ in ranges) == text
    assert sum("y" * 95 in t for t, *_ in ranges) == 1


def test_joining_fragments_is_associative():
    rng, aligner = random.Random(14), Aligner(BYTES, PIECES)
    same = lambda x, y: [None if t is None else [np.asarray(c).tolist() for c in t] for t in x] == [None if t is None else [np.asarray(c).tolist() for c in t] for t in y]
    for _ in range(50):
        tokens = aligner.tokens(" " + made_up(rng, 12).strip() + "x")
        end = int(tokens.a_end[-1])
        cuts = [-1, *sorted(rng.sample(range(1, end), 2)), end]
        parts = []
        for low, high in zip(cuts, cuts[1:]):
            part = tokens.between(low, high)
            parts.append(fragment(part)[0])
        one, two, three = parts
        left, right = join(join(one, two)[0], three)[0], join(one, join(two, three)[0])[0]
        assert isinstance(left, Fragment) and same([t and t[1:] for t in left], [t and t[1:] for t in right])
