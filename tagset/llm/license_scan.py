"""Licences named in texts, by comparing passages with licence templates.

Texts and templates are reduced to lower-case words. A passage matches a template if the
Dice coefficient of their word pairs reaches ``LEAST_DICE``; a pair counts as often as it
stands in both. Every passage as long as the template is compared, or the whole text where
that is shorter. Templates that a text is too short for, or shares too few pairs with, are
left out before, since they cannot reach the bound.

Where matches overlap, the most similar one stays, then the earliest, then the one of the
earlier template. Defined results: null and empty texts have no licence; every row is read
alone, so repeated rows and ids get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_DICE = 0.8

#: The GNU licences by the names in their notices, with the versions of each.
_GNU = (
    ("GPL", "General", ("2", "3")),
    ("LGPL", "Lesser General", ("2.1", "3")),
    ("LGPL", "Library General", ("2",)),
    ("AGPL", "Affero General", ("3",)),
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = {
    "1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International",
}
#: Licences that texts name in a phrase such as "Licensed under the ISC License".
_NAMED = (
    ("ISC", "ISC License"),
    ("Unlicense", "Unlicense"),
    ("Zlib", "zlib License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD", "BSD License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("EPL-1.0", "Eclipse Public License 1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("MPL-1.1", "Mozilla Public License 1.1"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("Artistic-2.0", "Artistic License 2.0"),
    ("EUPL-1.1", "EUPL, Version 1.1"),
    ("EUPL-1.2", "EUPL, Version 1.2"),
)


def _gnu_notices() -> Iterator[tuple[str, str]]:
    """Notices with a version, and then those without one."""
    notice = (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU {} Public License as published by the Free Software Foundation"
    )
    for name, words, versions in _GNU:
        for version in versions:
            spdx = f"{name}-{version}" if "." in version else f"{name}-{version}.0"
            later = f", either version {version} of the License, or (at your option) any later version."
            yield f"{spdx}-or-later", notice.format(words) + later
            yield spdx, f"This work is licensed under the GNU {words} Public License, version {version}."
            for verb in ("Licensed", "Released"):
                yield spdx, f"{verb} under the GNU {words} Public License v{spdx.split('-')[1]}."
                yield spdx, f"{verb} under the {name}v{version}."
    for name, words, _ in _GNU:
        yield name, notice.format(words)


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for code, words in _CREATIVE_COMMONS.items():
        for version, region in _CREATIVE_COMMONS_VERSIONS.items():
            spdx = f"CC-{code}-{version}"
            yield spdx, f"Licensed under CC {code} {version}."
            yield spdx, f"This work is licensed under a Creative Commons {words} {version} {region} License."


#: Notices by which texts name their licence, with SPDX identifiers where one exists.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License 2.0."),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    *_gnu_notices(),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *_creative_commons_notices(),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("all-rights-reserved", "All rights reserved."),
    *((name, f"{verb} under the {words}.") for name, words in _NAMED for verb in ("Licensed", "Released")),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    (
        "BSD-4-Clause",
        "All advertising materials mentioning features or use of this software must display the "
        "following acknowledgement",
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely, subject to the following restrictions",
    ),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy "
        "of the software and accompanying documentation covered by this license",
    ),
    (
        "EPL-1.0",
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License v1.0 which accompanies this distribution",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License 2.0 which is available at",
    ),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    (
        "CDDL",
        "The contents of this file are subject to the terms of the Common Development and "
        "Distribution License",
    ),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    *(
        (
            f"GFDL-{version}-or-later",
            "Permission is granted to copy, distribute and/or modify this document under the terms of "
            f"the GNU Free Documentation License, Version {version} or any later version published by "
            "the Free Software Foundation",
        )
        for version in ("1.1", "1.2", "1.3")
    ),
)

FOUND_TYPE = "array<struct<license: string, dice: double, start: bigint, end: bigint>>"

_WORD = re.compile(r"[^\W_]+")


class TemplateMatcher:
    """Finds passages that resemble one of ``templates``, pairs of a name and a text."""

    def __init__(self, templates: Sequence[tuple[str, str]], least_dice: float = LEAST_DICE):
        if not 0 < least_dice <= 1:
            raise ValueError("the least Dice coefficient must be above 0 and at most 1")
        words = [[word.lower() for word in _WORD.findall(text)] for _, text in templates]
        if any(len(each) < 2 for each in words):
            raise ValueError("a template needs two words")
        self.names = [name for name, _ in templates]
        self.least = least_dice
        self.sizes = np.array([len(each) - 1 for each in words], np.int64)
        self.ids = {word: i for i, word in enumerate(sorted({w for each in words for w in each}))}
        codes = [self._pairs([self.ids[word] for word in each]) for each in words]
        self.known = np.unique(np.concatenate(codes)) if codes else np.zeros(0, np.int64)
        self.counts = np.zeros((len(words), len(self.known)), np.int64)
        for row, each in zip(self.counts, codes):
            np.add.at(row, np.searchsorted(self.known, each), 1)

    def _pairs(self, ids: list[int]) -> np.ndarray:
        array = np.array(ids, np.int64)
        return array[:-1] * (len(self.ids) + 1) + array[1:]

    def _similarity(self, template: int, size: int, n: int, at: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """Dice coefficient of every passage of ``size`` word pairs, by its first pair.

        ``at`` and ``pair`` are the places of known pairs in a text of ``n`` pairs. A pair
        that the template has c times counts where fewer than c equal ones precede it in
        the passage.
        """
        times = self.counts[template][pair]
        at, pair, times = at[times > 0], pair[times > 0], times[times > 0]
        order = np.argsort(pair, kind="stable")
        at, pair, times = at[order], pair[order], times[order]
        earlier = np.arange(len(at)) - times
        again = (earlier >= 0) & (pair[earlier] == pair)
        first = np.maximum(np.where(again, at[earlier], -1), at - size) + 1
        change = np.bincount(np.maximum(first, 0), minlength=n + 1) - np.bincount(at + 1, minlength=n + 1)
        overlap = np.cumsum(change)[: n - size + 1]
        return 2 * overlap / (size + self.sizes[template])

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """Name, Dice coefficient, start and end of each match, in the order of the text."""
        unknown = len(self.ids)
        codes = self._pairs([self.ids.get(word.lower(), unknown) for word in _WORD.findall(text)])
        n = len(codes)
        if not n or not len(self.known):
            return []
        pair = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        at = np.flatnonzero(self.known[pair] == codes)
        pair = pair[at]
        shared = np.minimum(self.counts, np.bincount(pair, minlength=len(self.known))).sum(axis=1)
        sizes = np.minimum(self.sizes, n)
        possible = 2 * np.minimum(shared, sizes) >= self.least * (sizes + self.sizes)
        matches = []
        for template in np.flatnonzero(possible).tolist():
            size = int(sizes[template])
            dice = self._similarity(template, size, n, at, pair)
            around = np.concatenate(([0.0], dice, [0.0]))
            peak = (dice >= self.least) & (dice >= around[:-2]) & (dice >= around[2:])
            matches += [(-dice[i], i, template, i + size) for i in np.flatnonzero(peak).tolist()]
        return self._best(text, sorted(matches))

    def _best(self, text: str, matches: list[tuple]) -> list[tuple[str, float, int, int]]:
        chosen: list[tuple] = []
        for dice, first, template, last in matches:
            place = bisect_left(chosen, (first,))
            free_before = place == 0 or chosen[place - 1][1] < first
            if free_before and (place == len(chosen) or chosen[place][0] > last):
                insort(chosen, (first, last, template, float(-dice)))
        if not chosen:
            return []
        spans = [word.span() for word in _WORD.finditer(text)]
        return [(self.names[t], dice, spans[a][0], spans[b][1]) for a, b, t, dice in chosen]


def licenses_in(
    text: Column,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    least_dice: float = LEAST_DICE,
) -> Column:
    """Licences in ``text``: name, similarity, start and end in characters, end exclusive."""
    matcher = TemplateMatcher(templates, least_dice)

    @F.arrow_udf(FOUND_TYPE)
    def found(texts: pa.Array) -> pa.Array:
        fields = [("license", pa.string()), ("dice", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]
        names = [name for name, _ in fields]
        rows = [[dict(zip(names, m)) for m in matcher.find(t.as_py() or "")] for t in texts]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return found(text)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document names, and how closely."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = documents.select("doc_id", licenses_in(documents["text"]).alias("found"))
    return found.select(
        "doc_id",
        F.size("found").cast("long").alias("n_matches"),
        F.array_sort(F.array_distinct("found.license")).alias("licenses"),
        F.array_max("found.dice").alias("best_dice"),
        "found",
    )
