"""License notices in texts, also with a few typing errors.

A notice that occurs with at most k errors holds at least one of its k + 1
parts unchanged. One automaton looks for the parts of all notices at once;
around each hit, bounded-error matching decides whether the whole notice stands
there, how many edits it has and where it begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from gridspark.llm.bytes import LETTERS, Words, lowered, text_slices

#: Phrases whose words, standing consecutively, name a license.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Short notices by label, in lower case.
NOTICES = {
    "gpl": "licensed under the gnu general public license",
    "lgpl": "licensed under the gnu lesser general public license",
    "apache": "licensed under the apache license, version 2.0",
    "mit": "released under the mit license",
    "mit-text": "permission is hereby granted, free of charge, to any person obtaining a copy",
    "bsd": "redistribution and use in source and binary forms, with or without modification",
    "mpl": "subject to the terms of the mozilla public license",
    "cc-by": "licensed under a creative commons attribution",
    "isc": "permission to use, copy, modify, and/or distribute this software for any purpose",
    "unlicense": "this is free and unencumbered software released into the public domain",
}
#: One error is allowed for so many characters of a notice.
CHARACTERS_PER_ERROR = 12

SCHEMA = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
    "score double, notices array<struct<label:string,start:int,end:int,edits:int>>"
)


class NoticeSearch:
    """Bounded-error search for a fixed set of notices."""

    def __init__(self, notices: dict[str, str]):
        seeds: dict[str, list[tuple[str, int]]] = {}
        self.patterns, self.length = {}, {}
        for label, notice in notices.items():
            errors = len(notice) // CHARACTERS_PER_ERROR
            cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
            for start, end in zip(cuts, cuts[1:]):
                seeds.setdefault(notice[start:end], []).append((label, start))
            self.patterns[label] = regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={errors}}}")
            self.length[label] = (len(notice), errors)
        self.seeds = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.seeds.add_word(seed, (len(seed), places))
        self.seeds.make_automaton()

    def find(self, text: str) -> list[tuple[str, int, int, int]]:
        """(label, start, end, edits) of the notices in a lower-case text, without overlap within a label."""
        found, done = [], {}
        for last, (size, places) in self.seeds.iter(text):
            for label, offset in places:
                length, errors = self.length[label]
                start = last + 1 - size - offset
                if start + errors < done.get(label, 0):
                    continue
                low = max(start - errors, done.get(label, 0), 0)
                if match := self.patterns[label].search(text, low, start + length + 2 * errors):
                    found.append((label, *match.span(), sum(match.fuzzy_counts)))
                    done[label] = match.end()
        return sorted(found, key=lambda x: (x[1], x[0]))


@lru_cache(4)
def _search(notices: tuple[tuple[str, str], ...]) -> NoticeSearch:
    return NoticeSearch(dict(notices))


def _hashed(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    return Words(data, np.array([0, len(data)]), LETTERS).hashes(data)


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """License phrases and notices of every text; one row per input row.

    Words are runs of letters, digits and characters beyond ASCII, A-Z in lower
    case. ``n_base`` counts the places where a phrase's words stand
    consecutively, ``first_word`` and ``last_word`` are the smallest and largest
    of their word positions. ``notices`` has the notices found with a few
    errors, positions in code points. ``score`` is 1 where a phrase stands, else
    the best notice's share of correct characters, else 0. A null text counts
    as empty.
    """
    docs = docs.select(id_column, text_column)
    kind = docs.schema[0].dataType.simpleString()
    schema = f"`{id_column}` {kind}, {SCHEMA}"
    wanted = tuple(notices.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _search(wanted)
        hashed = {label: [_hashed(p) for p, of in phrases.items() if of == label] for label in set(phrases.values())}
        for part, data, bounds in text_slices(batches, text_column):
            data = lowered(data)
            words = Words(data, bounds, LETTERS)
            hashes, rows = words.hashes(data), len(part)
            labels, places = [set() for _ in range(rows)], []
            for label, sequences in hashed.items():
                for sequence in sequences:
                    at = np.flatnonzero(hashes == sequence[0])
                    row = np.searchsorted(words.first, at, "right") - 1
                    at, row = (x[at + len(sequence) <= words.first[row + 1]] for x in (at, row))
                    for i, h in enumerate(sequence):
                        at, row = (x[hashes[at + i] == h] for x in (at, row))
                    places.append((at - words.first[row], row))
                    for r in np.unique(row).tolist():
                        labels[r].add(label)
            at, row = (np.concatenate(x) for x in zip(*places)) if places else (np.zeros(0, int),) * 2
            count = np.bincount(row, minlength=rows)
            first, last = np.full(rows, len(hashes) + 1), np.full(rows, -1)
            np.minimum.at(first, row, at)
            np.maximum.at(last, row, at)
            spans, scores, every = [], [], []
            raw = data.tobytes()
            for r in range(rows):
                found = search.find(raw[bounds[r] : bounds[r + 1]].decode("utf-8", "replace"))
                spans.append([dict(zip(("label", "start", "end", "edits"), f)) for f in found])
                likeness = [1 - edits / search.length[label][0] for label, _, _, edits in found]
                scores.append(1.0 if labels[r] else max(likeness, default=0.0))
                every.append(",".join(sorted(labels[r] | {f[0] for f in found})))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(np.diff(words.first), pa.int64()),
                    pa.array(count, pa.int64()),
                    pa.array(first, pa.int64(), mask=count == 0),
                    pa.array(last, pa.int64(), mask=count == 0),
                    pa.array([",".join(sorted(x)) for x in labels], pa.string()),
                    pa.array(every, pa.string()),
                    pa.array(scores, pa.float64()),
                    pa.array(
                        spans,
                        pa.list_(
                            pa.struct(
                                [("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())]
                            )
                        ),
                    ),
                ],
                [id_column, *[f.split()[0] for f in SCHEMA.split(", ")]],
            )

    return docs.mapInArrow(run, schema)
