"""Finding licence notices in texts by patience alignment with templates.

Around every place where a telling word of a template occurs, the text is aligned
with the template: words that are unique on both sides anchor the alignment, the
longest run of anchors in the same order is kept, and the gaps between them are
aligned the same way. The stretch of text grows until no more words find their
place. Coverage is the share of the template's words that did.

Numbers, and words that are part of the licence's name, tell licences apart and
may not be missing. A notice inside that of a more specific licence doesn't count.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from clickscore.llm.rows import read_documents

MIN_COVERAGE = 0.8

# Notices as the licences or their publishers word them.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "CC-BY-4.0": "licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "licensed under CC BY-NC 4.0",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction"
    ),
    "MIT-name": "Released under the MIT License",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
}

_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
_VERSION = re.compile(r"v?([0-9]+(?:\.[0-9]+)*?)(?:\.0)*")
_GROWTH = 16


def _plain(word: str) -> str:
    """A word in lower case; versions without a leading v and closing zeros."""
    word = word.lower()
    version = _VERSION.fullmatch(word)
    return version[1] if version else word


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs (sorted by the first number) whose second numbers rise."""
    tails, at, before = [], [], []
    for k, (_, y) in enumerate(pairs):
        place = bisect_left(tails, y)
        before.append(at[place - 1] if place else -1)
        tails[place : place + 1], at[place : place + 1] = [y], [k]
    chain, k = [], at[-1] if at else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs (place in text, place in template) of aligned words, in order."""
    done, open_gaps = [], [(0, len(text), 0, len(template))]
    while open_gaps:
        a, b, c, d = open_gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            done.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            done.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        places = {w: i for i, w in enumerate(template[c:d], c) if there[w] == 1}
        anchors = _longest_rising([(i, places[w]) for i, w in enumerate(text[a:b], a) if here[w] == 1 and w in places])
        done += anchors
        if anchors:
            for (i, j), (k, m) in zip([(a - 1, c - 1), *anchors], [*anchors, (b, d)]):
                open_gaps.append((i + 1, k, j + 1, m))
    return sorted(done)


class LicenseFinder:
    def __init__(self, templates: dict[str, str], min_coverage: float):
        self.templates = {name: [_plain(w) for w in _WORD.findall(t)] for name, t in templates.items()}
        self.least = {n: math.ceil(min_coverage * len(w) - 1e-9) for n, w in self.templates.items()}
        named = {n: {_plain(w) for w in _WORD.findall(n)} for n in templates}
        self.telling = {n: {w for w in words if w in named[n] or w[0].isdigit()} for n, words in self.templates.items()}
        used = Counter(w for words in self.templates.values() for w in set(words))
        # Any of a template's rarest words may be missing from a damaged notice, so a few are looked for.
        self.keys = {
            n: sorted(set(w), key=lambda x: (used[x], -len(x), x))[: len(w) - self.least[n] + 1] for n, w in self.templates.items()
        }

    def _notice(self, name: str, words: list[str], at: int, key: str) -> tuple[int, int, int] | None:
        """(aligned words, first word, last word) of the notice around a key, if it is one."""
        template, best = self.templates[name], []
        start = max(0, at - template.index(key) - 3)
        end = start + len(template) + 6
        while True:
            pairs = [(start + i, j) for i, j in align(words[start:end], template)]
            if len(pairs) <= len(best):
                break
            best = pairs
            if len(best) == len(template) or (start == 0 and end >= len(words)):
                break
            start, end = max(0, start - _GROWTH), end + _GROWTH
        if len(best) < self.least[name] or not self.telling[name] <= {template[j] for _, j in best}:
            return None
        return len(best), best[0][0], best[-1][0]

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(licence, coverage, start, end) of the best notice of each licence, in code points."""
        lower = (text or "").lower()
        likely = [n for n, keys in self.keys.items() if any(k in lower for k in keys) and all(k in lower for k in self.telling[n])]
        if not likely:
            return []
        spans = [m.span() for m in _WORD.finditer(text)]
        words = [_plain(text[a:b]) for a, b in spans]
        there = set(words)
        likely = [n for n in likely if self.telling[n] <= there and sum(w in there for w in self.templates[n]) >= self.least[n]]
        places: dict[str, list[int]] = {}
        wanted = {k for n in likely for k in (*self.keys[n], *self.telling[n])}
        for i, w in enumerate(words):
            if w in wanted:
                places.setdefault(w, []).append(i)
        notices = []
        for name in likely:
            # Every notice has all telling words, so the rarest of them here leads to all notices.
            telling = sorted(self.telling[name], key=lambda k: (len(places[k]), k))[:1]
            found = {self._notice(name, words, at, key) for key in telling or self.keys[name] for at in places.get(key, ())}
            notices += [(name, *f) for f in found if f]
        best: dict[str, tuple[int, int, int]] = {}
        for name, n, first, last in sorted(notices, key=lambda f: (-f[1], f[2], f[3])):
            inside = any(
                set(self.templates[name]) < set(self.templates[other]) and a <= last and first <= b for other, _, a, b in notices
            )
            if not inside:
                best.setdefault(name, (n, first, last))
        found = [(name, n / len(self.templates[name]), spans[a][0], spans[b][1]) for name, (n, a, b) in best.items()]
        return sorted(found, key=lambda f: (-f[1], -len(self.templates[f[0]]), f[0]))


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, min_coverage: float = MIN_COVERAGE,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, license, coverage, start, end, licenses), one row per row of ``docs``.

    ``license`` is the notice with the highest coverage, that of the longest template on ties, or
    null; ``licenses`` names all that reach ``min_coverage``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = LicenseFinder(templates, min_coverage)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = finder.find(text)
                rows.append((*(found[0] if found else (None,) * 4), [f[0] for f in found]))
            out = pd.DataFrame(rows, columns=["license", "coverage", "start", "end", "licenses"], index=batch.index)
            yield pd.concat([batch[["id"]], out.astype({"coverage": "float64", "start": "Int64", "end": "Int64"})], axis=1)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    return rows.mapInPandas(
        run, f"id {kind}, license string, coverage double, start long, end long, licenses array<string>"
    ).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notice of every document, if it has one."""
    return scan_licenses(read_documents(spark, tables_dir))
