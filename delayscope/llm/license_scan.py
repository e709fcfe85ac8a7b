"""Licence notices in texts, found by comparing parts of the text with templates.

Texts and templates are normalised to lower-case words of letters and digits, and
compared by the Dice coefficient of their sets of word pairs. Two sets can only be
similar if their sizes are, so most templates drop out before any comparison.
Each line is compared, then windows of words in and across the other lines, for
notices that are wrapped or lie within a longer line, and the whole text with full
licences. Licences of one family share most of their words, so a template also needs
its version number in the text, and no other member of the family named there.
Everything is DataFrame operations.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from fractions import Fraction
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.llm.tables import corpus_table

#: Common licence notices by SPDX identifier ("reserved": no licence given).
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
        ' (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,'
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,"
        " subject to the following conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the"
        " above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ),
    *((f"GPL-{v}.0", f"This work is licensed under the GNU General Public License, version {v}.") for v in (2, 3)),
    *(
        (
            name,
            f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by"
            f" the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        )
        for name, work, kind, version in (
            ("GPL-2.0", "program", "General", "2"),
            ("GPL-3.0", "program", "General", "3"),
            ("LGPL-2.0", "library", "Library General", "2"),
            ("LGPL-2.1", "library", "Lesser General", "2.1"),
            ("LGPL-3.0", "library", "Lesser General", "3"),
            ("AGPL-3.0", "program", "Affero General", "3"),
        )
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this"
        " file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    *(
        row
        for short, long in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for version, scope in (("4.0", "International"), ("3.0", "Unported"))
        for row in (
            (f"CC-{short}-{version}", f"Licensed under CC {short} {version}."),
            (f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {long} {version} {scope} License."),
        )
    ),
    ("reserved", "All rights reserved."),
)
SIMILARITY = 0.8
#: Word pairs that name one member of a family of licences.
VARIANTS = (
    "gnu lesser", "gnu library", "gnu affero", "by nc", "by nd", "by sa", "nc nd", "nc sa", "attribution noncommercial",
    "attribution noderivatives", "attribution sharealike", "noncommercial noderivatives", "noncommercial sharealike",
)


def full_licenses() -> list[tuple[str, str]]:
    """Full licence texts by SPDX identifier."""
    return [(file.stem, file.read_text("utf-8")) for file in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))]


def template_places(text: str) -> list[str]:
    """The word pairs of a template in order."""
    words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def template_pairs(text: str) -> list[str]:
    """The distinct word pairs of a template."""
    return list(dict.fromkeys(template_places(text)))


def version_pairs(places: list[str], after: str = "") -> list[str]:
    """The pairs that end in the first number of a template, or the first after the
    word `after`, and in numbers that follow it: "version 2", "2 1"."""
    found: list[str] = []
    for first, second in map(str.split, places):
        if second.isdigit() and (found or after in ("", first)):
            found.append(f"{first} {second}")
        elif found:
            break
    return found


def line_words(line: Column) -> Column:
    """The words of a line, normalised as in the templates."""
    return F.array_remove(F.split(F.lower(line), "[^a-z0-9]+"), "")


def size_slack(similarity: float) -> Fraction:
    """How many times larger a similar set can be, exact for decimal thresholds."""
    least = Fraction(str(similarity))
    return (2 - least) / least


def anchor_pairs(pairs: list[str], slack: Fraction) -> list[str]:
    """Pairs of which a similar text has at least one. It lacks at most len(pairs) *
    (1 - 1 / slack) of the template's pairs, so it has one of any larger choice; the
    pairs with the longest words are chosen, as these are rare in other texts."""
    longest = sorted(pairs, key=lambda pair: max(map(len, pair.split())), reverse=True)
    return longest[: int(len(pairs) * (1 - 1 / slack)) + 1]


def anchor_words(pairs: list[str], slack: Fraction) -> set[str]:
    """Words of which a similar text has at least one."""
    return {max(pair.split(), key=len) for pair in anchor_pairs(pairs, slack)}


def neighbours(words: Column) -> Column:
    """The pairs of neighbouring words in order."""
    later = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(F.slice(words, F.lit(1), F.size(later)), later, lambda a, b: F.concat_ws(" ", a, b))


def strings(values: Sequence[str]) -> Column:
    """A constant array of strings without line breaks."""
    return F.split(F.lit("\n".join(values)), "\n")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def constants(values: Sequence[str]) -> Column:
    """A constant array of strings, which may be empty."""
    return F.array(*map(F.lit, values)).cast("array<string>")


def named(pairs: Column, needed: Column, barred: Column) -> Column:
    """Whether a text has all needed pairs and no barred one."""
    return (F.size(F.array_except(needed, pairs)) == 0) & (F.size(F.array_intersect(barred, pairs)) == 0)


def family_pairs(pairs: list[str]) -> tuple[Column, Column]:
    """The pairs that a notice needs to be of this template, and those that rule it out."""
    own = [pair for pair in VARIANTS if pair in pairs]
    return constants([*version_pairs(pairs), *own]), constants([pair for pair in VARIANTS if pair not in own])


def most_similar(pairs: Column, templates: list[list[str]], first: int, slack: Fraction, whole: bool = False) -> Column:
    """Struct (dice, place) of the most similar template; places count down from -first.

    Whole licences mention others, so only their version is held against them."""

    def compared(place: int, found: list[str]) -> Column:
        alike = 2 * F.size(F.array_intersect(pairs, strings(found))) / (F.size(pairs) + len(found))
        near = F.size(pairs).between(math.ceil(len(found) / slack), math.floor(len(found) * slack))
        needed, barred = (constants(version_pairs(found, "version")), constants([])) if whole else family_pairs(found)
        return F.when(near & named(pairs, needed, barred), F.struct(alike.alias("dice"), F.lit(-place).alias("place")))

    return F.array_max(F.array(*[compared(first + i, found) for i, found in enumerate(templates)]))


def notice(line: Column, best: Column) -> Column:
    return F.struct(line.cast("int").alias("line"), best["place"].alias("place"), best["dice"].alias("dice"))


def window_notices(lines: Column, places: list[list[str]], similarity: float, slack: Fraction) -> Column:
    """Notices in the running words of the lines. Windows as long as a template start
    where one of its anchor pairs puts its beginning; of overlapping ones the most
    similar counts, then the longest."""
    starts: dict[str, list[int]] = {}
    for k, pairs in enumerate(places):
        anchors = set(anchor_pairs(list(dict.fromkeys(pairs)), slack))
        for at, pair in enumerate(pairs):
            if pair in anchors:
                starts.setdefault(pair, []).append(k - at * len(places))
    # A window is one number, start * len(places) + template, as these are quickly made distinct.
    begins = F.create_map(*[c for pair, codes in starts.items() for c in (F.lit(pair), F.array(*map(F.lit, codes)))])
    lengths = F.array(*[F.lit(len(pairs)) for pairs in places])
    templates = F.array(*[strings(list(dict.fromkeys(pairs))) for pairs in places])
    needed, barred = (F.array(*columns) for columns in zip(*map(family_pairs, places), strict=True))
    numbers = F.flatten(F.transform(lines, lambda words, k: F.array_repeat(k, F.size(words))))

    def compared(pairs: Column, code: Column) -> Column:
        # A start before the text moves to its first word.
        k = F.pmod(code, F.lit(len(places)))
        start = F.greatest(F.floor(code / len(places)), F.lit(0)).cast("int")
        template, length = F.get(templates, k), F.get(lengths, k)
        alike = lambda window: 2 * F.size(F.array_intersect(window, template)) / (F.size(F.array_distinct(window)) + F.size(template))
        dice = bound(F.slice(pairs, start + 1, length), alike)
        return F.struct((-dice).alias("unlike"), (-length).alias("shorter"), k.alias("k"), start.alias("start"))

    def found(pairs: Column) -> Column:
        anchored = F.filter(F.transform(pairs, lambda pair, i: F.struct(pair.alias("pair"), i.alias("i"))), lambda p: F.array_contains(strings(list(starts)), p["pair"]))
        codes = F.flatten(F.transform(anchored, lambda p: F.transform(F.element_at(begins, p["pair"]), lambda code: p["i"] * len(places) + code)))
        windows = F.transform(F.array_distinct(codes), lambda code: compared(pairs, code))
        of_family = lambda w: named(F.slice(pairs, w["start"] + 1, -w["shorter"]), F.get(needed, w["k"]), F.get(barred, w["k"]))
        return F.array_sort(F.filter(windows, lambda w: (-w["unlike"] >= similarity) & of_family(w)))

    def apart(kept: Column, w: Column) -> Column:
        overlaps = F.exists(kept, lambda k: (k["start"] <= w["start"] - w["shorter"]) & (w["start"] <= k["start"] - k["shorter"]))
        return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(w)))

    chosen = bound(bound(neighbours(F.flatten(lines)), found), lambda ws: F.aggregate(ws, F.slice(ws, 1, 0), apart))
    rows = lambda number: F.transform(chosen, lambda w: F.struct(F.get(number, w["start"]).alias("line"), (-w["k"]).alias("place"), (-w["unlike"]).alias("dice")))
    return bound(numbers, rows)


def find_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    similarity: float = SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
    licenses: Sequence[tuple[str, str]] | None = None,
) -> DataFrame:
    """Every licence notice, with its most similar template: (id, line, license, dice).

    `line` is where the notice starts, counted from 0; ties go to the first template.
    A notice of a version or variant without a template is not reported as another.
    A text that as a whole is one of the full `licenses` (by default those of this
    package) has one more row for that, with line 0. Texts that are null, empty or
    without notices give no row; repeated rows give repeated results; other columns
    are not carried. `templates`: a short list."""
    short = [(name, found) for name, text in templates if (found := template_places(text))]
    if not short:
        raise ValueError("no template has two words")
    full = [(name, found) for name, text in (full_licenses() if licenses is None else licenses) if (found := template_pairs(text))]
    slack = size_slack(similarity)
    pairs = [list(dict.fromkeys(found)) for _, found in short]
    in_lines = set().union(*(anchor_words(p, slack) for p in pairs))
    anchors = in_lines.union(*(anchor_words(p, slack) for _, p in full))
    words = F.transform(F.split(F.col(text_col), "\n"), line_words)
    # Exploding an array of one or no element filters without computing the words twice.
    likely = F.filter(F.array(words), lambda lines: F.arrays_overlap(F.flatten(lines), strings(sorted(anchors))))
    texts = documents.select(F.col(id_col).alias("id"), F.explode(likely).alias("lines"))

    def judged(line: Column) -> Column:
        best = bound(F.array_distinct(neighbours(line)), lambda p: most_similar(p, pairs, 0, slack))
        return F.when(F.arrays_overlap(line, strings(sorted(in_lines))), best)

    texts = texts.select("id", "lines", F.explode(F.array(F.transform("lines", judged))).alias("best"))
    is_notice = lambda best: F.coalesce(best["dice"] >= similarity, F.lit(False))
    of_lines = F.filter(F.transform("best", lambda best, k: notice(k, best)), is_notice)
    # A line that is a notice by itself only parts the words around it.
    others = F.transform("lines", lambda line, k: F.when(is_notice(F.get("best", k)), F.array(F.lit("\n"))).otherwise(line))
    notices = [of_lines, bound(others, lambda lines: window_notices(lines, [found for _, found in short], similarity, slack))]
    if full:
        whole = bound(F.array_distinct(neighbours(F.flatten("lines"))), lambda p: most_similar(p, [found for _, found in full], len(short), slack, whole=True))
        notices.append(F.filter(F.array(notice(F.lit(0), whole)), is_notice))
    names = strings([name for name, _ in [*short, *full]])
    found = texts.select("id", F.explode(F.concat(*notices)).alias("found"))
    return found.select(F.col("id").alias(id_col), "found.line", F.element_at(names, 1 - F.col("found.place")).alias("license"), "found.dice")


def run_license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(corpus_table(spark, tables_dir, "documents"))
