"""Licences named or quoted in texts, found with a positional index of rare licence words.

The index holds, for each licence template, its words with the highest
inverse document frequency among all templates, and where they stand in it.
A text looks up its words that the index lists.  Each hit says where the
template would have to begin, and hits of one template that agree on the
beginning are intersected.  Where enough of them agree, the template's
mandatory phrases are verified in place.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log
from typing import NamedTuple

from pyspark.sql import DataFrame

from .text import map_rows, utf8, words


class Template(NamedTuple):
    """A licence's wording; ``phrases`` must all occur for it to count (default: the whole wording)."""

    label: str
    wording: str
    phrases: tuple[str, ...] = ()


#: Short names of licences, which count wherever they stand.
NAMES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
#: Licences' own notices and versions.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2.0", ("apache license version 2.0",)),
    Template("gpl-2.0", "gnu general public license version 2"),
    Template("gpl-3.0", "gnu general public license version 3"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl-3.0", "gnu affero general public license"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2.0",
             ("mozilla public license v 2.0",)),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc0", "cc0 1.0 universal"),
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files the software to deal in the software without restriction",
             ("permission is hereby granted free of charge", "to deal in the software without restriction")),
    Template("isc-text", "permission to use copy modify and or distribute this software for any purpose with or without "
             "fee is hereby granted", ("permission to use copy modify", "with or without fee is hereby granted")),
    Template("bsd-text", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met",
             ("redistribution and use in source and binary forms", "provided that the following conditions are met")),
    Template("gpl-text", "this program is free software you can redistribute it and or modify it under the terms of the "
             "gnu general public license as published by the free software foundation",
             ("free software you can redistribute it", "gnu general public license")),
    Template("unlicense-text", "this is free and unencumbered software released into the public domain",
             ("free and unencumbered software",)),
)
TEMPLATES = NAMES + NOTICES

#: One index word for every so many words of a template.
WORDS_PER_KEY = 6
#: How many words a mandatory phrase may stand off its place in the template.
SLACK = 3


class LicenceIndex:
    """Postings ``word -> (template, position)`` of each template's rarest words."""

    def __init__(self, templates: tuple[Template, ...] = TEMPLATES):
        self.labels = [t.label for t in templates]
        self.wordings = [words(t.wording.encode()) for t in templates]
        documents = Counter(w for wording in self.wordings for w in set(wording))
        rarity = {w: log(len(templates) / n) for w, n in documents.items()}
        self.phrases, self.needed = [], []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, (template, wording) in enumerate(zip(templates, self.wordings)):
            self.phrases.append([_place(words(p.encode()), wording) for p in template.phrases] or [(0, wording)])
            keys = sorted(range(len(wording)), key=lambda i: (-rarity[wording[i]], i))[:1 + len(wording) // WORDS_PER_KEY]
            self.needed.append((len(keys) + 1) // 2)
            for position in keys:
                self.postings[wording[position]].append((number, position))
        self.postings = dict(self.postings)

    def find(self, text: list[bytes]) -> list[tuple[int, str, float]]:
        """``(start, label, score)`` of every place, in order; the score is the share of the wording found in place."""
        if self.postings.keys().isdisjoint(text):
            return []
        agreeing: Counter = Counter()
        for at, word in enumerate(text):
            for number, position in self.postings.get(word, ()):
                agreeing[number, at - position] += 1
        found = []
        for (number, start), hits in agreeing.items():
            if hits < self.needed[number]:
                continue
            wording = self.wordings[number]
            whole = self.phrases[number][0][1] is wording
            if whole and (start < 0 or text[start:start + len(wording)] != wording):
                continue
            if not whole and not all(_near(phrase, text, start + at) for at, phrase in self.phrases[number]):
                continue
            same = sum(a == b for a, b in zip(wording[max(0, -start):], text[max(0, start):]))
            found.append((max(0, start), self.labels[number], same / len(wording)))
        return sorted(found)


def _place(phrase: list[bytes], wording: list[bytes]) -> tuple[int, list[bytes]]:
    return next(i for i in range(len(wording)) if wording[i:i + len(phrase)] == phrase), phrase


def _near(phrase: list[bytes], text: list[bytes], at: int) -> bool:
    return any(text[i:i + len(phrase)] == phrase for i in range(max(0, at - SLACK), at + SLACK + 1))


def licence_places(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``(key, n_words, places)`` per row of ``docs``; a place has its first word, the label and a score up to 1.

    Words count from 0.  Null and empty texts have no words and no places.
    """

    def make():
        index = LicenceIndex(templates)

        def row(doc, body):
            own = words(body)
            yield doc, len(own), [{"start": a, "label": b, "score": c} for a, b, c in index.find(own)]
        return row

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, utf8(text)),
                    f"`{key}` {kind}, n_words long, places array<struct<start:long,label:string,score:double>>", make)
