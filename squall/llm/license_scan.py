"""Find license notices in documents.

Overlapping windows of a text are retrieved by MinHash bands against license
templates, then verified by exact containment: the share of a template's
five-word shingles that stand in the text around the window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.arrays import ALPHANUMERIC, Words, gram_hashes, prepare, slices, text_bytes, word_hashes

SHINGLE = 5
MIN_CONTAINMENT = 0.8

# Bands of one MinHash each.  Windows are twice as long as a step, and a step at least as long as the template and less than
# twice, so some window covers a notice with at most three shingles more for each of its own.  With 0.8 of the template's
# shingles in it, the similarity is at least 0.8 / 4.2 = 0.19: one band agrees with probability 1 - (1 - 0.19) ** 40 > 0.999.
BANDS = 40

_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

_BSD = ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission."]


def _bsd(clauses: int, numbered: bool) -> str:
    """The BSD conditions up to the disclaimer, whose first words tell how many clauses there are."""
    rules = [f"{n}. {text}" if numbered else text for n, text in enumerate(_BSD[1:clauses + 1], 1)]
    return " ".join([_BSD[0], *rules, "THIS SOFTWARE IS PROVIDED BY"])


def _gnu(name: str, version: str, comma: str) -> str:
    return f"under the terms of the GNU {name} General Public License as published by the Free Software Foundation{comma} either version {version} of the License"


# Notices by which works declare public licenses, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    *[(f"BSD-{n}-Clause", _bsd(n, numbered)) for n in (2, 3) for numbered in (True, False)],
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("LGPL-2.1", _gnu("Lesser", "2.1", ";")),
    ("LGPL-3.0", _gnu("Lesser", "3", ",")),
    ("AGPL-3.0", _gnu("Affero", "3", ",")),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
            "the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "Licensed under the ISC License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *[(f"CC-{k}-4.0", f"Licensed under CC {k} 4.0") for k in _CREATIVE_COMMONS],
    *[(f"CC-{k}-4.0", f"This work is licensed under a Creative Commons {v} 4.0 International License") for k, v in _CREATIVE_COMMONS.items()],
]


def default_templates(spark: SparkSession) -> DataFrame:
    """The built-in notices as a table (license_id, text)."""
    return spark.createDataFrame(NOTICES, "license_id string, text string")


def _shingles(data: np.ndarray, offsets: np.ndarray) -> Words:
    return gram_hashes(word_hashes(data, offsets, ALPHANUMERIC), SHINGLE, short=True)


def _band(hashes: np.ndarray, band: int) -> np.ndarray:
    mixed = (hashes ^ np.uint64(band * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xC4CEB9FE1A85EC53)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)


class Templates:
    """Template shingles, and for every window width the band values that retrieve each template."""

    def __init__(self, licenses: list[str], texts: list[str]):
        words = _shingles(*text_bytes(pa.array(texts, pa.string())))
        self.sets = [np.unique(words.hashes[a:b]) for a, b in zip(words.row[:-1], words.row[1:])]
        self.licenses = licenses
        # Half a window, in shingles: the template's length rounded up to a power of two, so that few widths are scanned.
        by_width: dict[int, list[int]] = {}
        for k, shingles in enumerate(self.sets):
            if len(shingles):
                by_width.setdefault(1 << (len(shingles) - 1).bit_length(), []).append(k)
        self.bands = {width: [np.array([_band(self.sets[k], band).min() for k in members]) for band in range(BANDS)] for width, members in by_width.items()}
        self.members = by_width

    def candidates(self, shingles: np.ndarray) -> set[tuple[int, int, int]]:
        """Windows that agree with a template in some band: (first shingle, half a window, template)."""
        found: set[tuple[int, int, int]] = set()
        for band in range(BANDS):
            low, step = _band(shingles, band), 1
            while step <= max(self.members, default=0):
                if step in self.members and (step > 1 or band == 0):  # one shingle alone agrees in every band
                    values = self.bands[step][band]
                    window = low if step == 1 else np.minimum(low, np.append(low[1:], low[-1]))
                    for at in np.flatnonzero(np.isin(window, values)):
                        found |= {(int(at) * step, step, self.members[step][k]) for k in np.flatnonzero(values == window[at])}
                low, step = np.minimum(low[::2], np.append(low[1::2], low[-1:]) if len(low) % 2 else low[1::2]), step * 2
        return found

    def search(self, words: Words) -> dict[tuple[int, str], float]:
        """Licenses found in each row of a slice, with the best containment.

        Where notices of several licenses match the same place, as those of
        two versions do, the closest one stands.
        """
        places: dict[tuple[int, int], dict[str, float]] = {}
        if len(words.hashes):
            for first, width, k in self.candidates(words.hashes):
                rows = np.searchsorted(words.row, [first, min(first + 2 * width, len(words.hashes)) - 1], "right") - 1
                for row in range(rows[0], rows[1] + 1):
                    low, high = max(words.row[row], first - width), min(words.row[row + 1], first + 3 * width)
                    where = np.flatnonzero(np.isin(words.hashes[low:high], self.sets[k]))
                    share = len(np.unique(words.hashes[low:high][where])) / len(self.sets[k])
                    if share >= MIN_CONTAINMENT:
                        best = places.setdefault((row, int(low + where[0])), {})
                        best[self.licenses[k]] = max(share, best.get(self.licenses[k], 0.0))
        found: dict[tuple[int, str], float] = {}
        for (row, _), licenses in places.items():
            for name, share in licenses.items():
                if share == max(licenses.values()):
                    found[row, name] = max(share, found.get((row, name), 0.0))
        return found


def scan_licenses(docs: DataFrame, templates: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licenses that documents declare: id, `license_id` and `containment` (0.8 to 1), one row per document and license.

    `templates` (license_id, text) is read by the driver, so it must be a
    catalogue of templates, not a corpus.  A template of fewer than five words
    is one shingle.  Documents without a notice, empty and null texts give no
    rows; repeated rows repeat theirs.
    """
    spark = docs.sparkSession
    prepare(spark)
    rows = (templates if templates is not None else default_templates(spark)).where("license_id is not null and text is not null").select("license_id", "text").collect()
    catalogue = spark.sparkContext.broadcast(([r[0] for r in rows], [r[1] for r in rows]))
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(*catalogue.value)
        for batch, data, offsets in slices(batches, "text"):
            found = known.search(_shingles(data, offsets))
            at, licenses = [row for row, _ in found], [name for _, name in found]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(at, pa.int64())), pa.array(licenses, pa.string()), pa.array(list(found.values()), pa.float64())],
                                             ["id", "license_id", "containment"])

    return docs.mapInArrow(run, f"id {dict(docs.dtypes)['id']}, license_id string, containment double").withColumnRenamed("id", id_column)
