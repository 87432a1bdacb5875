"""Licence notices found through their rarest words.

The index holds, for every word of the known notices, the notices and places it
stands in. For each notice whose key phrase a file could hold, the file looks up
the rarest of the notice's words that it has; each occurrence says where the
notice would have to begin, and places on which many words agree are candidates.
A candidate counts once the key phrase stands there as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framekit.llm.words import ALNUM, Words, batch_words

# Phrases that name a licence by themselves.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Label, key phrase and notice.
NOTICES = [
    ("apache", "apache license version 2 0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("gpl", "gnu general public license", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "gnu general public license", "This work is licensed under the GNU General Public License, version 3"),
    ("lgpl", "gnu lesser general public license", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mit", "permission is hereby granted free of charge", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mit", "mit license", "Released under the MIT License."),
    ("bsd", "redistribution and use in source and binary forms", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "mozilla public license", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-nc", "cc by nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "cc by sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "creative commons attribution", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("all-rights-reserved", "all rights reserved", "All rights reserved."),
]

RARE = 12  # words that a file looks up for each notice
AGREE = 0.6  # share of the notice's places with these words that must agree on its beginning; words that a file lacks count against it


def _hashes(text: str) -> np.ndarray:
    return np.concatenate([w.hash for w in batch_words(pa.array([text]), ALNUM)])


def word_counts(docs: DataFrame, text_col: str = "text", notices: list[tuple[str, str, str]] | None = None) -> dict[int, int]:
    """Number of documents that hold each word of the notices, over all documents."""
    vocabulary = np.unique(_hashes(" ".join(f"{key} {text}" for _, key, text in notices or NOTICES)))

    def count(batches):
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for words in batch_words(batch.column(0), ALNUM):
                at = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
                known = vocabulary[at] == words.hash
                seen = np.unique(words.doc[known] * len(vocabulary) + at[known])
                total += np.bincount(seen % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)), pa.array(total)], ["word", "docs"])

    rows = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    return {r["word"]: r["docs"] for r in rows.collect()}  # one row for each word of the notices


class Notice(NamedTuple):
    label: str
    phrase: np.ndarray  # hashes of the key phrase's words
    key: np.ndarray  # numbers of the key phrase's words
    places: dict[int, np.ndarray]  # places of each word, the rarest word first
    length: int


class Index:
    """Places of the notices' words, in order of rarity."""

    def __init__(self, counts: dict[int, int], notices: list[tuple[str, str, str]], phrases: dict[str, str]):
        self.phrases = [(label, _hashes(phrase)) for phrase, label in phrases.items()]
        self.words = np.unique(np.concatenate([_hashes(f"{key} {text}") for _, key, text in notices]))
        docs = np.array([counts.get(w, 0) for w in self.words.view(np.int64).tolist()])
        self.notices = []
        for label, key, text in notices:
            phrase, text = _hashes(key), np.searchsorted(self.words, _hashes(text))
            kinds = np.unique(text)
            places = {w: np.flatnonzero(text == w) for w in kinds[np.lexsort((kinds, docs[kinds]))].tolist()}
            self.notices.append(Notice(label, phrase, np.searchsorted(self.words, phrase), places, len(text)))

    def phrase_starts(self, words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
        for k in range(1, len(phrase)):
            at = at[words[at + k] == phrase[k]]
        return at

    def labels(self, words: np.ndarray, known: np.ndarray, which: np.ndarray) -> tuple[set[str], float]:
        """Labels of the notices in a text. ``known`` are the places of words
        in the index, ``which`` their numbers there."""
        held = np.zeros(len(self.words), bool)
        held[which] = True
        found, best = set(), 0.0
        for notice in self.notices:
            if not held[notice.key].all():
                continue
            rare = list(notice.places)[:RARE]
            begins = [np.subtract.outer(known[which == w], notice.places[w]).ravel() for w in rare if held[w]]
            if not begins:
                continue
            starts, agree = np.unique(np.concatenate(begins), return_counts=True)
            share = agree / sum(len(notice.places[w]) for w in rare)
            for k in np.flatnonzero(share >= AGREE).tolist():
                near = words[max(0, starts[k] - 2) : max(0, starts[k] + notice.length + 2)]
                if len(self.phrase_starts(near, notice.phrase)):
                    found.add(notice.label)
                    best = max(best, float(share[k]))
        return found, best


def license_scan(text: Column, counts: dict[int, int], notices: list[tuple[str, str, str]] | None = None, phrases: dict[str, str] | None = None) -> Column:
    """A struct of what a text says about its licence.

    Words are runs of letters, digits and characters beyond ASCII, A-Z in lower
    case. n_words counts them; n_base the places where a phrase of ``phrases``
    stands; first_word and last_word are the outermost such places. base_labels
    come from the phrases alone, labels from the notices too. score is 1 where
    a phrase stands, else the agreement on the best notice. A null text is empty.
    """
    kind = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = Index(counts, notices or NOTICES, phrases or PHRASES)
        for batch in texts:
            rows = [row for words in batch_words(batch, ALNUM) for row in _scan(words, index)]
            names = [c.split()[0] for c in kind.split(", ")]
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.StructArray.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)

    return F.arrow_udf(scan, kind)(text.cast("string"))


def _scan(words: Words, index: Index) -> Iterator[tuple]:
    bounds = np.searchsorted(words.doc, np.arange(words.docs + 1)).tolist()
    at = np.minimum(np.searchsorted(index.words, words.hash), len(index.words) - 1)
    hits = np.flatnonzero(index.words[at] == words.hash)
    cuts = np.searchsorted(hits, bounds).tolist()
    places = [(label, index.phrase_starts(words.hash, phrase), len(phrase)) for label, phrase in index.phrases]
    base: dict[int, list[tuple[int, str]]] = {}
    for label, starts, length in places:
        for k in starts[words.doc[starts] == words.doc[starts + length - 1]].tolist():
            base.setdefault(int(words.doc[k]), []).append((k, label))
    for k in range(words.docs):
        a, b = bounds[k], bounds[k + 1]
        mine = hits[cuts[k] : cuts[k + 1]]
        found, score = index.labels(words.hash[a:b], mine - a, at[mine]) if len(mine) > 1 else (set(), 0.0)
        here = base.get(k, [])
        starts, named = [p - a for p, _ in here], {label for _, label in here}
        yield (
            b - a, len(here), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(named)), ",".join(sorted(named | found)), 1.0 if here else score,
        )
