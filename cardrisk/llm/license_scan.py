"""Find license notices in documents by conditional compression.

A notice either names its license or repeats a standard text. A place that may name a license is compressed with every
known name as dictionary; the one that saves most counts if the wording confirms it (see license_names). Stretches of
standard texts are found by their five-word shingles; a stretch that does not say its name has the license whose text
and the stretch compress best with each other as dictionary. A text may hold any number of notices.
"""

from __future__ import annotations

import re
from collections import defaultdict
from difflib import SequenceMatcher
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.license_names import named_licenses
from cardrisk.llm.storage import read_table

GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
              "Free Software Foundation, either version {} of the License, or (at your option) any later version.")
#: Usual short notices by license identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", GNU_HEADER.format("General Public License", 2)),
    ("GPL-3.0", GNU_HEADER.format("General Public License", 3)),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General Public License", 2.1)),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General Public License", 3)),
    ("AGPL-3.0", GNU_HEADER.format("Affero General Public License", 3)),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("all rights reserved", "All rights reserved."),
)
#: Every notice has one of these.
CUE = re.compile(
    r"licen[sc]e|permission|redistribution|rights\s+(?:are\s+)?reserved|unencumbered|GPL|GFDL|MPL|EPL|BSD|BSL|CC0|CC[\s_-]+BY|Creative\s*Commons"
    r"|Apache|under\s+(?:the\s+)?(?:terms\s+of\s+)?(?:the\s+)?(?:MIT|ISC|zlib)\b", re.IGNORECASE)
WORD = re.compile(r"[\w-]+(?:\.\d+)*")
#: Between words of different sentences or paragraphs.
BREAK = re.compile(r"[.!?;]['\")]*\s|\n\s*\n")
COPYRIGHT = re.compile(r"\W*(?:copyright\b|\(c\)|©)", re.IGNORECASE)
#: Wording that puts something under the license named next, and wording that denies it.
GRANT = re.compile(r"\b(?:under|governed|licen[sc](?:e|ed|es|ing)|released|distributed|available|permission|identifier|uses?|copyright|subject\s+to)\b|\(c\)|©", re.IGNORECASE)
DENIAL = re.compile(r"\b(?:not|never|no|cannot|neither|nor|unlike|without|instead|than|formerly|previously)\b|n['’]t\b", re.IGNORECASE)
#: What may stand beside a name on a line of its own.
BESIDE = {"the", "a", "this", "is", "license", "licence", "universal", "international", "public", "only", "or", "and", "later"}
#: Words before a name that may belong to its notice.
LEAD = 12
SHINGLE = 5
#: Words that may differ at one place of a standard text, and by how many its length there may change.
GAP, SHIFT = 60, 12
#: Fewer shingles than these are common turns of phrase; of a text that says its name, a short notice, which the name finds.
LEAST_SHINGLES, LEAST_OF_NAMED = 8, 60


def standard_texts() -> list[tuple[str, str]]:
    """The full texts of common licenses."""
    return [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in sorted(
        files("cardrisk.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")]


class Notice(NamedTuple):
    license: str
    begin: int  # in words
    end: int
    known: int  # the closest known wording
    changed: int  # words that it lacks


def compressor(text: str | None = None) -> zstandard.ZstdCompressor:
    if text is None:
        return zstandard.ZstdCompressor(level=3, write_content_size=False)
    return zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
        text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))


class NoticeFinder:
    """The known wordings as words, as shingles and as compression dictionaries."""

    def __init__(self, notices=NOTICES, texts=()):
        self.known = [*notices, *texts]
        self.plain = compressor()
        self.compressors = [compressor(text) for _, text in self.known]
        self.words = [[w.lower() for w in WORD.findall(text)] for _, text in self.known]
        self.short = range(len(notices))
        self.usual = {w for k in self.short for w in self.words[k]}
        self.named = [any(named_licenses(text)) for _, text in self.known]
        self.places = defaultdict(list)
        for k, words in enumerate(self.words):
            if k >= len(notices) or not self.named[k]:
                for place in range(len(words) - SHINGLE + 1):
                    self.places[tuple(words[place:place + SHINGLE])].append((k, place))

    def stretches(self, words: list[str]) -> list[tuple[int, int, int, int, int]]:
        """(shingles, begin, end, known wording, changed words) of each run that follows a known wording."""
        runs, done = defaultdict(list), []
        for at in range(len(words) - SHINGLE + 1):
            for k, place in self.places.get(tuple(words[at:at + SHINGLE]), ()):
                live = []
                for run in runs[k]:
                    (live if at - run[3] <= GAP else done).append(run)
                near = [r for r in live if at > r[3] and 0 < place - r[4] <= GAP and abs((at - r[3]) - (place - r[4])) <= SHIFT]
                if near:
                    run = min(near, key=lambda r: (abs((at - r[3]) - (place - r[4])), -r[0]))
                    run[5] += max(0, at - run[3] - SHINGLE)
                    run[0], run[3], run[4] = run[0] + 1, at, place
                else:
                    live.append([1, at, k, at, place, 0])
                runs[k] = live
        done += [run for live in runs.values() for run in live]
        return [(n, begin, last + SHINGLE, k, changed) for n, begin, k, last, _, changed in done
                if n >= (LEAST_OF_NAMED if self.named[k] else LEAST_SHINGLES)]

    def distance(self, text: str, k: int) -> int:
        """Bytes that the text and a known wording need when each is compressed with the other at hand."""
        return len(self.compressors[k].compress(text.encode())) + len(compressor(text).compress(self.known[k][1].encode()))

    def standard(self, text: str, spans: list, words: list[str], names: list) -> list[Notice]:
        """The stretches of standard texts; the name at the head of one decides, or else the closest wording."""
        found = []
        runs = sorted(self.stretches(words), key=lambda r: (-r[0], r[1], r[3]))
        for n, begin, end, _, _ in runs:
            if any(begin < f.end and f.begin < end for f in found) or not CUE.search(text, spans[begin][0], spans[end - 1][1]):
                continue
            rivals = [r for r in runs if r[0] >= 0.8 * n and r[1] < end and begin < r[2]]
            stretch = text[spans[begin][0]:spans[end - 1][1]]
            _, begin, end, k, changed = min(rivals, key=lambda r: (self.distance(stretch, r[3]), r[3])) if len(rivals) > 1 else rivals[0]
            head = [(name, first) for name, first, last in names if begin < last and first < min(end, begin + GAP) and name[-1].isdigit()]
            name, first = head[0] if head else (self.known[k][0], begin)
            found.append(Notice(name, min(begin, first), end, k, changed))
        return found

    def preface(self, text: str, begin: int, names: list) -> int:
        """Where the title and copyright lines right above a standard text begin."""
        top, reserved = begin, None
        at = text.rfind("\n", 0, begin) + 1
        if text[at:begin].strip(" \t#*/;-"):
            return begin
        while at > 0:
            above = text.rfind("\n", 0, at - 1) + 1
            line = text[above:at].strip(" \t\r\n#*/;-")
            title = any(above <= first and last <= at and len(WORD.findall(line)) <= len(WORD.findall(text[first:last])) + 2
                        and name != "all rights reserved" and not line.endswith(".") for name, first, last in names)
            if COPYRIGHT.match(line) or title:
                top = above + text[above:at].index(line)
            elif line and not (reserved is None and line.lower().rstrip(".") == "all rights reserved"):
                break
            elif line:
                reserved = above
            if title:
                break
            at = above
        return top

    def is_notice(self, text: str, spans: list, begin: int, end: int) -> bool:
        """Whether the license named by these words is granted, and not only spoken of.

        It is if the name stands on a line of its own, or if the words before it in its sentence grant and do not deny it.
        """
        first, last = spans[begin][0], spans[end - 1][1]
        line = text[text.rfind("\n", 0, first) + 1:first], text[last:].partition("\n")[0]
        if all(set(WORD.findall(part.lower())) <= BESIDE for part in line):
            return True
        lead = text[spans[max(0, begin - LEAD)][0]:first]
        breaks = [found.end() for found in BREAK.finditer(lead)]
        sentence = lead[breaks[-1]:] if breaks else lead
        if text[first:last].lower().startswith("all rights"):
            return not WORD.search(sentence) or bool(COPYRIGHT.search(sentence))
        return bool(GRANT.search(sentence) or GRANT.match(text, first) or COPYRIGHT.match(line[0])) and not DENIAL.search(sentence)

    def find(self, text: str):
        """(license, begin, end, bytes saved, changed words) of each notice in the order of the text."""
        spans = [w.span() for w in WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        starts = {a: k for k, (a, _) in enumerate(spans)}
        named = list(named_licenses(text))
        at_word, k = [], 0
        for name, begin, end in named:
            while k < len(spans) and spans[k][1] <= begin:
                k += 1
            last = k
            while last < len(spans) and spans[last][0] < end:
                last += 1
            at_word.append((name, k, last))
        notices = []
        for n in self.standard(text, spans, words, at_word):
            begin = self.preface(text, spans[n.begin][0], named)
            notices.append(n._replace(begin=starts.get(begin, n.begin)))
        taken = sorted((n.begin, n.end) for n in notices)
        free = [x for x in at_word if not any(a < x[2] and x[1] < b for a, b in taken) and self.is_notice(text, spans, x[1], x[2])]
        edges = sorted([*taken, *((a, b) for _, a, b in free)])
        low, here = 0, 0
        for name, begin, end in free:
            while edges[here] != (begin, end):
                low, here = max(low, edges[here][1]), here + 1
            high = edges[here + 1][0] if here + 1 < len(edges) else len(words)
            while begin > low and words[begin - 1] in self.usual and not BREAK.search(text, spans[begin - 1][1], spans[begin][0]):
                begin -= 1
            while end < high and words[end] in self.usual and not BREAK.search(text, spans[end - 1][1], spans[end][0]):
                end += 1
            low = end
            notices.append(Notice(name, begin, end, -1, 0))
        notices.sort(key=lambda n: n.begin)
        for n, following in zip(notices, [*notices[1:], None]):
            first, last = spans[n.begin][0], spans[n.end - 1][1]
            if following and n.license == "all rights reserved" and not text[last:spans[following.begin][0]].strip(" \t\r\n.#*/;-") \
                    and COPYRIGHT.match(text, text.rfind("\n", 0, first) + 1):
                continue  # the copyright line of the notice below it
            data = text[first:last].encode()
            k, changed = n.known, n.changed
            if k < 0:
                own = [k for k in self.short if self.known[k][0] == n.license] or self.short
                k = min(own, key=lambda k: (len(self.compressors[k].compress(data)), k))
                same = SequenceMatcher(None, self.words[k], words[n.begin:n.end], autojunk=False).get_matching_blocks()
                changed = n.end - n.begin - sum(m.size for m in same)
            yield n.license, first, last, len(self.plain.compress(data)) - len(self.compressors[k].compress(data)), changed


def license_notices(docs: DataFrame, notices=NOTICES) -> DataFrame:
    """One row per notice: doc_id, license, begin and end (in characters), saved_bytes and changed_words.

    The last two compare the notice with its closest known wording. A name without a version gives the family, such as GPL.
    A notice that a text repeats is found each time; a license that is only spoken of, or denied, is none. Null and empty texts have none, repeated rows give repeated results,
    other columns are ignored, and an empty table gives an empty result.
    """
    texts = standard_texts()

    def scan(batches):
        finder = NoticeFinder(notices, texts)
        for batch in batches:
            found = [(k, *hit) for k, text in enumerate(batch.column("text").to_pylist()) for hit in finder.find(text)]
            columns = list(zip(*found)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()),
                 *(pa.array(c, pa.int64()) for c in columns[2:])],
                ["doc_id", "license", "begin", "end", "saved_bytes", "changed_words"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.where(F.col("text").rlike(f"(?i){CUE.pattern}")).mapInArrow(
        scan, "doc_id long, license string, begin long, end long, saved_bytes long, changed_words long")


def license_notices_in_documents(spark, tables_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return license_notices(read_table(spark, tables_dir, "documents"))
