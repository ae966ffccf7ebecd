"""Licence notices and texts, by the Dice coefficient over word pairs.

Case and punctuation are dropped from text and templates. A passage can only reach the
wanted coefficient with a template of m pairs if it shares a number of pairs set by m,
so most templates are ruled out by counting shared pairs, for all templates at once.
"""

from __future__ import annotations

import pkgutil
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callqa.llm.batches import id_and_text, text_bytes
from callqa.llm.index_words import phrases, plain_words, positions

#: Notices by which files and pages name their licence.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
               "If a copy of the MPL was not distributed with this file, You can obtain one at "
               "http://mozilla.org/MPL/2.0/.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
           "and associated documentation files (the \"Software\"), to deal in the Software without "
           "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
           "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
           "Software is furnished to do so, subject to the following conditions:",
    "MIT-named": "Released under the MIT License.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
           "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
           "in all copies.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or "
               "neighboring rights to this work.",
    "all-rights-reserved": "All rights reserved.",
}

_GNU_HEADER = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
               "License as published by the Free Software Foundation, either version {} of the License, or (at your "
               "option) any later version.")
_GNU = [("GPL-2.0", "program", "General Public", "2"), ("GPL-3.0", "program", "General Public", "3"),
        ("LGPL-2.1", "library", "Lesser General Public", "2.1"), ("LGPL-3.0", "library", "Lesser General Public", "3"),
        ("LGPL-3.0", "program", "Lesser General Public", "3"), ("AGPL-3.0", "program", "Affero General Public", "3")]
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
       "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
       "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
_TEXTS = {"Apache-2.0": "Apache-2.0", "GPL-2.0": "GPL-2", "GPL-3.0": "GPL-3", "LGPL-2.1": "LGPL-2.1",
          "LGPL-3.0": "LGPL-3", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
#: What the Affero licence says in place of section 13 of the GPL.
_AFFERO_13 = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must
prominently offer all users interacting with it remotely through a computer network (if your version supports such
interaction) an opportunity to receive the Corresponding Source of your version by providing access to the
Corresponding Source from a network server at no charge, through some standard or customary means of facilitating
copying of software.
"""


def all_notices() -> list[tuple[str, str]]:
    """Licences with the wordings they are known by: notices, file headers, short names and full texts."""
    known = [*NOTICES.items(), *((name, _GNU_HEADER.format(*rest)) for name, *rest in _GNU)]
    for version, scope in _CC_VERSIONS.items():
        for short, long in _CC.items():
            name = f"CC-{short}-{version}"
            known += [(name, f"CC {short} {version}"),
                      (name, f"This work is licensed under a Creative Commons {long} {version} {scope} License.")]
    texts = {name: pkgutil.get_data(__package__, f"license_texts/{file}.txt").decode() for name, file in _TEXTS.items()}
    gpl = texts["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General")
    before, after = gpl.index("  13. Use with"), gpl.index("  14. Revised")
    return [*known, *texts.items(), ("AGPL-3.0", gpl[:before] + _AFFERO_13 + gpl[after:])]


def regions(hits: np.ndarray, gain: float, cost: float, least: float) -> list[tuple[int, int]]:
    """Stretches of positions that may hold passages: every hit earns ``gain``, every position
    costs ``cost``. A stretch ends where the sum is used up, and counts if it once was ``least``."""
    sums = gain * np.arange(1, len(hits) + 1) - cost * (hits + 1)
    # Before a hit the sum stands at that of the last hit, less the positions between.
    before = sums - gain + cost
    found, start = [], 0
    while start < len(hits):
        base = before[start]
        spent = np.nonzero(before[start + 1:] <= base)[0]
        end = start + 1 + int(spent[0]) if len(spent) else len(hits)
        if sums[start:end].max() - base >= least - 1e-9:
            found.append((int(hits[start]), int(hits[end - 1])))
        start = end
    return found


def passages(pairs: np.ndarray, template: np.ndarray, dice: float) -> list[tuple[float, int, int]]:
    """Disjoint passages close to a template, one for each copy: (coefficient, first, last)."""
    n, m = len(pairs), len(template)
    hit = np.isin(pairs, template)
    order = np.argsort(pairs, kind="stable")
    same = pairs[order][1:] == pairs[order][:-1]
    earlier, later = np.full(n, -1), np.full(n, n)
    earlier[order[1:][same]], later[order[:-1][same]] = order[:-1][same], order[1:][same]

    def closeness(new: np.ndarray, shared: np.ndarray) -> np.ndarray:
        return 2 * np.cumsum(new & shared) / (np.cumsum(new) + m)

    found, free = [], 0
    for start in np.nonzero(hit)[0].tolist():
        if start < free:
            continue
        # Only pairs that are new to the passage count. A longer one would hold the template twice.
        stop = min(n, start + 3 * m + 3)
        value = closeness(earlier[start:stop] < start, hit[start:stop])
        end = start + int(value.argmax())
        if value.max() < dice - 1e-9:
            continue
        back = closeness(later[start:end + 1][::-1] > end, hit[start:end + 1][::-1])
        found.append((float(back.max()), end - int(back.argmax()), end))
        free = end + 1
    return found


class Templates:
    """The word pairs of all wordings, and which wordings hold each pair."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.names = [name for name, _ in notices]
        self.pairs = [np.unique(phrases(plain_words(text.encode()), 2)) for _, text in notices]
        owner = np.repeat(np.arange(len(self.pairs)), [len(p) for p in self.pairs])
        every = np.concatenate([*self.pairs, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.known, self.starts = np.unique(every[order], return_index=True)
        self.starts, self.owners = np.append(self.starts, len(every)), owner[order]
        self.sizes = np.array([len(p) for p in self.pairs])

    def shared(self, places: np.ndarray) -> np.ndarray:
        """How many of the known pairs at these places each wording holds."""
        sizes = self.starts[places + 1] - self.starts[places]
        at = np.repeat(self.starts[places] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.owners[at], minlength=len(self.sizes))


def scan_text(text: bytes, templates: Templates, dice: float) -> list[tuple]:
    """Notices in one text: (licence, coefficient, first word, last word)."""
    pairs = phrases(plain_words(text), 2)
    places = positions(templates.known, pairs)
    inside = np.nonzero(places >= 0)[0]
    if not len(inside):
        return []
    shared = templates.shared(np.unique(places[inside]))
    found = []
    for i in np.nonzero((shared > 0) & (shared >= dice / (2 - dice) * templates.sizes))[0].tolist():
        template = templates.pairs[i]
        hits = inside[np.isin(pairs[inside], template)]
        # 2 * shared / (length + template) >= dice, written as a sum over positions.
        for begin, end in regions(hits, 2.0, dice, dice * len(template)):
            found += [(value, last - first + 2, templates.names[i], begin + first, begin + last + 1)
                      for value, first, last in passages(pairs[begin:end + 1], template, dice)]
    # A full text quotes its own short notice.
    found = [f for f in found if not any(g[3] <= f[3] and f[4] <= g[4] and g[1] >= 5 * f[1] for g in found)]
    kept: list[tuple] = []
    for value, _, name, first, last in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
        if all(last < k[2] or first > k[3] for k in kept):
            kept.append((name, value, first, last))
    return sorted(kept, key=lambda k: k[2])


def _scan(templates: Templates, dice: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, *hit) for doc, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch))
                    for hit in scan_text(text, templates, dice)]
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds)],
                ["doc_id", "license", "dice", "first_word", "last_word"])
    return run


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: dict[str, str] | None = None, dice: float = 0.8) -> DataFrame:
    """Licence notices and licence texts in every text, those of ``all_notices`` by default.

    Returns one row per notice found: doc_id, license, dice and the places of its first and
    last word, counted from 0. Where notices overlap, the closest match stays, then the
    longest; a notice inside a licence text of five times its length belongs to that text. Null and empty texts hold none; an empty table gives an empty result.
    """
    templates = Templates(all_notices() if notices is None else list(notices.items()))
    return id_and_text(docs, id_col, text_col).mapInArrow(
        _scan(templates, dice), "doc_id long, license string, dice double, first_word long, last_word long")
