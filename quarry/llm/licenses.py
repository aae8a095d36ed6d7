"""Licence notices in text and source files, found with a suffix automaton of licence wording.

The automaton holds every word sequence of all templates. A text is streamed through it once:
after each word it knows the longest sequence that ends there and also stands in a template
(the matching statistics). Long matches with one template are chained in order, and a template
whose words are mostly covered names its licence. Phrases that name a licence outright are read
off the same states. The text costs one step for each word that a template uses, however many
templates there are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import LOWER, PLAIN, Vocabulary, chunks, runs

#: Phrases that name a licence by themselves.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening sentences of common licence notices.
TEMPLATES = [
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
               "with the License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
]
#: Words of a match that may take part in a chain, words between two of them, covered share.
LEAST_MATCH, GAP, COVERED = 3, 8, 0.75


def _words(text: str) -> list[bytes]:
    return text.encode().translate(bytes(b if PLAIN[b] else 32 for b in LOWER)).split()


@dataclass
class State:
    length: int
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    #: (template, last word) of every place in a template where the state's sequences end.
    ends: list[tuple[int, int]] = field(default_factory=list)
    #: (words, label) of phrases that end with the state's sequences.
    phrases: list[tuple[int, str]] = field(default_factory=list)


class LicenseAutomaton:
    """Suffix automaton of all templates and phrases, over numbered words."""

    def __init__(self, templates: list[tuple[str, str]], phrases: dict[str, str]):
        self.labels = [label for label, _ in templates]
        texts = [_words(text) for _, text in templates]
        named = [(_words(text), label) for text, label in phrases.items()]
        words = sorted({w for text in texts + [p for p, _ in named] for w in text})
        number = {w: i + 1 for i, w in enumerate(words)}
        self.vocabulary, self.sizes = Vocabulary(words), [len(t) for t in texts]
        self.states = [State(0)]
        for k, text in enumerate(texts + [p for p, _ in named]):
            last = 0
            for i, word in enumerate(text):
                last = self._extend(last, number[word])
                if k < len(texts):
                    self.states[last].ends.append((k, i))
        order = sorted(range(1, len(self.states)), key=lambda s: self.states[s].length)
        for text, label in named:
            at = 0
            for word in text:
                at = self.states[at].next[number[word]]
            self.states[at].phrases.append((len(text), label))
        for s in reversed(order):
            parent = self.states[self.states[s].link]
            parent.ends += [e for e in self.states[s].ends if e not in parent.ends]
        for s in order:
            self.states[s].phrases += self.states[self.states[s].link].phrases

    def _extend(self, last: int, word: int) -> int:
        """Add one word after ``last`` and return the state of the whole text so far."""
        states = self.states
        if word in states[last].next:
            there = states[last].next[word]
            return there if states[there].length == states[last].length + 1 else self._split(last, word, there)
        new = len(states)
        states.append(State(states[last].length + 1))
        while last >= 0 and word not in states[last].next:
            states[last].next[word] = new
            last = states[last].link
        if last < 0:
            states[new].link = 0
        else:
            there = states[last].next[word]
            fits = states[there].length == states[last].length + 1
            states[new].link = there if fits else self._split(last, word, there)
        return new

    def _split(self, last: int, word: int, there: int) -> int:
        """Give the shorter sequences of ``there`` a state of their own."""
        states, copy = self.states, len(self.states)
        old = states[there]
        states.append(State(states[last].length + 1, old.link, dict(old.next), list(old.ends)))
        old.link = copy
        while last >= 0 and states[last].next.get(word) == there:
            states[last].next[word] = copy
            last = states[last].link
        return copy

    def stream(self, words: list[int], start: int, named: list, matches: list) -> None:
        """Follow one run of known words; collect named phrases and maximal matches."""
        states, at, length = self.states, 0, 0
        for i, word in enumerate(words):
            step = states[at].next.get(word)
            if step is None:
                if length >= LEAST_MATCH:
                    matches.append((start + i - length, length, at))
                while step is None and at:
                    at = states[at].link
                    length = states[at].length
                    step = states[at].next.get(word)
            if step is None:
                continue
            at, length = step, length + 1
            for size, label in states[at].phrases:
                if length >= size:
                    named.append((start + i + 1 - size, size, label))
        if length >= LEAST_MATCH:
            matches.append((start + len(words) - length, length, at))

    def chains(self, matches: list[tuple[int, int, int]]) -> list[tuple[int, int, str, float]]:
        """Chain matches of each template; return (start, end, label, covered share) of full ones."""
        found = []
        by_template: dict[int, list[tuple[int, int, int]]] = {}
        for start, length, state in matches:
            for template, end in self.states[state].ends:
                by_template.setdefault(template, []).append((start, length, end + 1 - length))
        for template, parts in by_template.items():
            best: list[tuple[int, int]] = []
            for i, (start, length, place) in enumerate(parts):
                covered, since = length, start
                for j in range(i - 1, -1, -1):
                    before, size, own = parts[j]
                    if start - before - size > GAP + self.sizes[template]:
                        break
                    if 0 <= start - before - size <= GAP and own + size <= place and best[j][0] + length > covered:
                        covered, since = best[j][0] + length, best[j][1]
                best.append((covered, since))
                if covered >= COVERED * self.sizes[template]:
                    found.append((since, start + length, self.labels[template], covered / self.sizes[template]))
        return found


_PART = [("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("score", pa.float64()), ("named", pa.bool_())]
_FOUND = pa.struct([("n_words", pa.int64()), ("notices", pa.list_(pa.struct(_PART)))])
_FOUND_SQL = ("struct<n_words:bigint,notices:array<struct<start:bigint,end:bigint,label:string,"
              "score:double,named:boolean>>>")


def find_licenses(docs: DataFrame, text: str = "text", templates: list[tuple[str, str]] = TEMPLATES,
                  phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Add ``licenses`` to ``docs``: ``n_words`` and ``notices`` with start, end, label, score, named.

    Places are word numbers from 0; words are runs of ASCII letters (lower-cased), digits and
    non-ASCII characters. ``named`` notices are phrases that name a licence (score 1), the
    others are chains that cover at least 75 % of a template. Null and empty texts have no
    words and no notices. An existing column ``licenses`` is replaced; repeated rows stay.
    """
    automaton = LicenseAutomaton(templates, phrases)
    docs = docs.drop("licenses")
    column = docs.columns.index(text)

    def scan(batches):
        for batch in batches:
            out = []
            for chunk in chunks(batch.column(column), PLAIN, lower=True):
                ids = automaton.vocabulary.number(chunk.hashes())
                known: list[tuple[list, list]] = [([], []) for _ in range(len(chunk))]
                starts, ends = runs(ids > 0, chunk.bounds, 2)
                owner = np.searchsorted(chunk.bounds, starts, side="right") - 1
                for a, b, k in zip(starts.tolist(), ends.tolist(), owner.tolist(), strict=True):
                    automaton.stream(ids[a:b].tolist(), a - int(chunk.bounds[k]), *known[k])
                for n, (named, matches) in zip(np.diff(chunk.bounds).tolist(), known, strict=True):
                    notices = [(s, s + size, label, 1.0, True) for s, size, label in named]
                    notices += [(*c, False) for c in automaton.chains(matches)]
                    names = [name for name, _ in _PART]
                    out.append({"n_words": n, "notices": [dict(zip(names, x, strict=True)) for x in notices]})
            yield batch.append_column("licenses", pa.array(out, _FOUND))

    kind = docs.withColumn("licenses", F.lit(None).cast(_FOUND_SQL)).schema
    return docs.mapInArrow(scan, kind)


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: named phrases, their places and labels, and all labels with a score."""
    notices = F.col("licenses.notices")
    named = F.filter(notices, lambda x: x["named"])
    starts = F.transform(named, lambda x: x["start"])

    def joined(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")

    return find_licenses(docs.select("doc_id", "text")).select(
        "doc_id",
        F.col("licenses.n_words").alias("n_words"),
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(notices).alias("labels"),
        F.coalesce(F.array_max(F.transform(notices, lambda x: x["score"])), F.lit(0.0)).alias("score"),
    )
