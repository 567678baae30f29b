"""Licence notices in documents, found by MinHash over overlapping windows.

Templates and texts are compared as sets of five-word shingles, without punctuation at the
edges of words. A text is cut into blocks about as long as a template, and each two
neighbouring blocks form a window, so some window holds all of any notice. A template and a
window that contains 80% of it have a Jaccard similarity of at least 0.2. With ``BANDS``
bands of one minimum each they share a band with a probability of 1 - 0.8 ** BANDS, over
0.99998. What bands retrieve counts only if the window really contains the share
``CONTAINED`` of the template.

A template of up to five words is one shingle of its own length, and is compared with all
runs of that many words. Where several templates match the same words, as the notices of
the GPL and the AGPL do, the one with most shingles there counts.

Null and empty texts contain no notice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.shingles import mix, shingles, word_hashes

WIDTH = 5
BANDS = 48
CONTAINED = 0.8
# Licence notices as projects print them.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at"),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"),
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"),
    "All rights reserved": "All rights reserved.",
    "MIT licensed": "Licensed under the MIT License.",
    "BSD style": "Use of this source code is governed by a BSD-style license",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "LGPL header": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation"),
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "AGPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation"),
    "GFDL": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License"),
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0.",
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "EPL-1.0": "made available under the terms of the Eclipse Public License v1.0",
    "EPL-2.0": "made available under the terms of the Eclipse Public License 2.0",
    "CDDL": "subject to the terms of the Common Development and Distribution License",
    "EUPL-1.2": "Licensed under the EUPL, Version 1.2",
    "ISC": "Licensed under the ISC License.",
    "ISC permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    "0BSD permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "Zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software."),
    "OFL-1.1": "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "CC0-1.0": "Licensed under CC0 1.0.",
    "CC0 dedication": "has waived all copyright and related or neighboring rights to",
}
# Creative Commons licences by their short names and in words.
for _short, _long in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version, _area in {"4.0": "International", "3.0": "Unported"}.items():
        TEMPLATES[f"CC-{_short}-{_version}"] = f"Licensed under CC {_short} {_version}."
        TEMPLATES[f"CC-{_short}-{_version} notice"] = f"under a Creative Commons {_long} {_version} {_area} License"


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes and places of each text's words; punctuation alone is no word but has a place."""
    for words in word_hashes(texts, bare=True):
        places = np.flatnonzero(words)
        yield words[places], places


def _untaken(taken: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` words, whether none of them is taken."""
    before = np.concatenate([[0], np.cumsum(taken)])
    return before[width:] == before[:-width]


def find_licenses(docs: DataFrame, templates: dict[str, str], contained: float = CONTAINED) -> DataFrame:
    """``doc_id, license, contained, first_word``: each template's best window in each document."""
    names = list(templates)
    words = [w for w, _ in _words(pa.array([templates[n] for n in names], pa.string()))]
    if empty := [n for n, w in zip(names, words) if not len(w)]:
        raise ValueError(f"templates without words: {empty}")
    sets = [np.unique(shingles(w, WIDTH)) for w in words]
    # Templates of one shingle by their number of words, longest first.
    single: dict[int, list[int]] = {}
    # Others by block length, a power of two from their own length to twice that.
    blocks: dict[int, list[int]] = {}
    for t in sorted(range(len(sets)), key=lambda t: -len(words[t])):
        if len(words[t]) <= WIDTH:
            single.setdefault(len(words[t]), []).append(t)
        else:
            blocks.setdefault(1 << (len(sets[t]) - 1).bit_length(), []).append(t)

    def minima(items: np.ndarray, band: int) -> np.ndarray:
        return mix(items ^ mix(np.array([band + 1], np.uint64)))

    bands = {(band, t): minima(sets[t], band).min() for band in range(BANDS) for some in blocks.values() for t in some}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bare = list(_words(batch.column("text")))
            texts = [shingles(w, WIDTH) if len(w) >= WIDTH else w[:0] for w, _ in bare]
            lengths = np.array([len(t) for t in texts], np.int64)
            items = np.concatenate([*texts, np.empty(0, np.uint64)])
            firsts = np.cumsum(lengths) - lengths
            cuts = {}
            for size in blocks:
                count = -(-lengths // size)
                doc = np.repeat(np.arange(len(texts)), count)
                place = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                cuts[size] = (doc, place * size)
            hits: set[tuple[int, int, int]] = set()
            for band in range(BANDS if len(items) else 0):
                mixed = minima(items, band)
                for size, (doc, starts) in cuts.items():
                    low = np.minimum.reduceat(mixed, firsts[doc] + starts)
                    for t in blocks[size]:
                        hits.update((t, size, int(b)) for b in np.flatnonzero(low == bands[band, t]))
            windows: dict[int, set[tuple[int, int, int, int]]] = {}
            for t, size, block in hits:
                doc, starts = cuts[size]
                d, at = int(doc[block]), int(starts[block])
                # The minimum lies in this block; the notice may reach into either neighbour.
                for start in {max(0, at - size), at}:
                    window = texts[d][start:start + 2 * size]
                    same = len(np.intersect1d(window, sets[t]))
                    if same / len(sets[t]) >= contained:
                        windows.setdefault(d, set()).add((-same, start, t, start + len(window)))
            best: dict[tuple[int, int], tuple[float, int]] = {}
            taken: dict[int, np.ndarray] = {}
            for d, some in windows.items():
                used = taken[d] = np.zeros(len(bare[d][0]), bool)
                for _, start, t, end in sorted(some):
                    free = _untaken(used[start:end + WIDTH - 1], WIDTH)
                    inside = np.isin(texts[d][start:end], sets[t]) & free
                    share = len(np.unique(texts[d][start:end][inside])) / len(sets[t])
                    if share >= contained:
                        at = start + int(np.flatnonzero(inside)[0])
                        best[d, t] = max(best.get((d, t), (0.0, 0)), (share, -int(bare[d][1][at])))
                        # The notice is where as many shingles as the template has agree most.
                        sums = np.concatenate([[0], np.cumsum(inside)])
                        length = min(len(sets[t]), len(inside))
                        at = start + int(np.argmax(sums[length:] - sums[:-length]))
                        used[at:at + length + WIDTH - 1] = True
            sizes = np.array([len(w) for w, _ in bare], np.int64)
            ends = np.cumsum(sizes)
            joined = np.concatenate([*(w for w, _ in bare), np.empty(0, np.uint64)])
            for width, some in single.items():
                runs = shingles(joined, width) if len(joined) >= width else joined[:0]
                for t in some:
                    for at in np.flatnonzero(runs == sets[t][0]).tolist():
                        d = int(np.searchsorted(ends, at, "right"))
                        start = at - int(ends[d] - sizes[d])
                        used = taken.setdefault(d, np.zeros(sizes[d], bool))
                        if start + width <= sizes[d] and not used[start:start + width].any():
                            used[start:start + width] = True
                            best.setdefault((d, t), (1.0, -int(bare[d][1][start])))
            ids = batch.column("doc_id").to_pylist()
            found = sorted(best.items())
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[d] for (d, _), _ in found], pa.int64()), pa.array([names[t] for (_, t), _ in found], pa.string()),
                pa.array([s for _, (s, _) in found], pa.float64()), pa.array([-a for _, (_, a) in found], pa.int64()),
            ], ["doc_id", "license", "contained", "first_word"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, license string, contained double, first_word long")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all ``documents``."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"), TEMPLATES)
