"""Finds license notices in documents by conditional compression.

The text around a mention of licensing is compressed once by itself and once
with each known notice as a zstandard raw dictionary. The notice that shrinks
it most is the likeliest. It is confirmed by its exact wording: the words in
which passage and notice differ must be few, and neither a number nor a word
that tells this license from others may be among them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gnu(name: str, version: int) -> list[str]:
    """How works name one of the GNU licenses, and the head of their source files."""
    return [f"This work is licensed under the {name}, version {version}.",
            f"{name} v{version}.0",
            f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, "
            f"either version {version} of the License, or (at your option) any later version"]


def creative_commons(terms: str, short: str) -> list[str]:
    return [f"Licensed under CC {short} 4.0.", f"Creative Commons {terms} 4.0 International License"]


#: Usual notices by SPDX identifier: lines that name a license, heads of source files and the openings of license texts.
WORDINGS = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "ISC": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "GPL-3.0": gnu("GNU General Public License", 3),
    "GPL-2.0": gnu("GNU General Public License", 2),
    "LGPL-3.0": gnu("GNU Lesser General Public License", 3),
    "AGPL-3.0": gnu("GNU Affero General Public License", 3),
    "MPL-2.0": ["This work is licensed under the Mozilla Public License, version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": ["BSD 3-Clause License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "CC-BY-4.0": creative_commons("Attribution", "BY"),
    "CC-BY-SA-4.0": creative_commons("Attribution-ShareAlike", "BY-SA"),
    "CC-BY-NC-4.0": creative_commons("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-ND-4.0": creative_commons("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-NC-SA-4.0": creative_commons("Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
    "CC-BY-NC-ND-4.0": creative_commons("Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"),
}
#: The same with the lines that mark a source file.
NOTICES = {name: [*own, *(f"SPDX-License-Identifier: {name}{more}" for more in (("", "-only", "-or-later") if "GPL" in name else ("",)))]
           for name, own in WORDINGS.items()}
MENTION = r"(?i)licen[cs]|permission (?:is|to use)|redistribution"
GAP = re.compile(r"\n[^\S\n]*\n")
WORD = re.compile(r"\w+(?:[.-]\w+)*")
#: Words of notices that tell no license from another.
PLAIN = set("a all and any are by in is it of or the this to under with work works software code file program text document "
            "licensed license released distributed available terms version copyright".split())
MATCH = "doc_id bigint, start bigint, license string, reduction double, missing array<string>, added array<string>, passage string"


class Notice:
    """One wording with its compressor."""

    def __init__(self, license: str, text: str):
        self.license, self.words, self.reach = license, WORD.findall(text.lower()), len(text)
        own = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=19, dict_data=own, write_content_size=False)
        self.size = len(zstandard.ZstdCompressor(level=19, write_content_size=False).compress(text.lower().encode()))


def passage(text: str, m: re.Match, done: int, reach: int) -> tuple[int, int]:
    """What stands around a mention, from ``done`` on: ``reach`` characters to both sides, but no further than an empty line."""
    start, end = max(done, m.start() - reach), m.end() + reach
    for gap in GAP.finditer(text, start, m.start()):
        start = gap.end()
    gap = GAP.search(text, m.end(), end)
    return start, gap.start() if gap else min(len(text), end)


def differences(notice: Sequence[str], words: Sequence[str], most: int) -> Iterator[tuple[list[str], list[str], int, int]]:
    """For each place where the notice may stand: its words that the passage lacks, words added among them, first and last word.

    With ``most`` words missing or added, some run of the notice's words is left whole; only such runs are looked at.
    """
    least, parts = max(1, (len(notice) - most) / (most + 1)), [(0, len(words))]
    whole = SequenceMatcher(None, notice, words, autojunk=False)
    while parts:
        low, high = parts.pop()
        longest = whole.find_longest_match(0, len(notice), low, high)
        if longest.size < least:
            continue
        parts += [(low, longest.b), (longest.b + longest.size, high)]
        first = max(0, longest.b - longest.a - 2)  # where the notice would begin, and two words of room
        near = words[first:longest.b - longest.a + len(notice) + 2]
        steps = SequenceMatcher(None, notice, near, autojunk=False).get_opcodes()
        same = [i for i, s in enumerate(steps) if s[0] == "equal"]
        missing = [w for kind, a, z, _, _ in steps if kind != "equal" for w in notice[a:z]]
        added = [w for kind, _, _, a, z in steps[same[0]:same[-1]] if kind != "equal" for w in near[a:z]]
        yield missing, added, first + steps[same[0]][3], first + steps[same[-1]][4] - 1


class Scanner:
    """Finds the notices of a text."""

    def __init__(self, notices: Mapping[str, Sequence[str]], least: float, differing: float):
        self.known = [Notice(name, t) for name, own in notices.items() for t in own]
        self.reach = 2 * max((len(t) for own in notices.values() for t in own), default=0)
        self.alone, self.mention = zstandard.ZstdCompressor(level=19, write_content_size=False), re.compile(MENTION)
        self.least, self.differing = least, differing

    def reduction(self, notice: Notice, text: str, first: int, last: int) -> float:
        """What the notice takes off the compressed size of the text that it may cover around a mention."""
        block = text[max(0, first - notice.reach):max(0, last + notice.reach)].lower().encode()
        return (len(self.alone.compress(block)) - len(notice.compressor.compress(block))) / notice.size

    def likeliest(self, text: str, first: int, last: int) -> tuple | None:
        """The confirmed notice with the largest reduction: license, reduction, missing, added, and where it starts and ends."""
        places = list(WORD.finditer(text))
        words = [m[0].lower() for m in places]
        ranked = sorted(((self.reduction(n, text, first, last), -i) for i, n in enumerate(self.known)), reverse=True)
        for reduction, i in ranked:
            if reduction < self.least:
                break
            notice, most = self.known[-i], int(self.differing * len(self.known[-i].words))
            for missing, added, first, last in differences(notice.words, words, most):
                if len(missing) + len(added) <= most and {*missing, *added} <= PLAIN:
                    return notice.license, reduction, missing, added, places[first].start(), places[last].end()
        return None

    def scan(self, text: str) -> Iterator[tuple]:
        """Every notice in order: start of its passage, license, reduction, missing and added words, passage."""
        done = 0
        for m in self.mention.finditer(text):
            if m.start() < done:
                continue
            (start, end), later = passage(text, m, done, self.reach), []
            while found := self.likeliest(text[start:end], m.start() - start, m.end() - start):
                *row, a, z = found
                if start + a >= m.end():  # left to its own mention, if it has one; what stands before it may be another notice
                    if not self.mention.search(text, max(m.end(), done), start + z):
                        later.append((start + z, (start, *row, text[start:end])))
                    end = start + a
                    continue
                yield start, *row, text[start:end]
                start = done = start + z
            for done, row in reversed(later):
                yield row


def find_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, least: float = 0.3,
                  differing: float = 0.2) -> DataFrame:
    """All license notices in the documents (doc_id, text); a NULL text has none.

    Reduction is what a notice takes off the compressed size of the text around
    a mention, as far as it reaches itself, as a share of its own. The notice with the largest one counts if that is
    ``least`` or more and the words missing or added are at most a share of
    ``differing`` of its words; else the next one is tried. After a notice the
    rest of its passage is searched for others. Passages run across line
    breaks, but not across empty lines.

    Returns one row per notice: doc_id, start (characters before its passage),
    license, reduction, the missing and added words and the passage. Rows with
    one doc_id are searched one by one.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices, least, differing)
        for batch in batches:
            found = [(doc, *row) for doc, text in zip(*(c.to_pylist() for c in batch.columns)) for row in scanner.scan(text)]
            columns = list(zip(*found)) if found else [()] * 7
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.string()), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in MATCH.split(", ")])

    candidates = docs.select(F.col("doc_id").cast("bigint"), "text").where(F.col("text").rlike(MENTION))
    return candidates.mapInArrow(scan, MATCH)
