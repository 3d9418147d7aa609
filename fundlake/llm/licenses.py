"""Licence notices in documents, paragraph by paragraph.

A logistic regression on hashed words and word pairs learns from known notices, as they
stand and cut, joined or surrounded by words of the corpus, and from paragraphs of the
corpus and notices of other kinds as the class of text without a known licence. Its
probabilities are calibrated on held-out paragraphs. A prediction counts only if the paragraph
also shares enough word pairs with a notice of that family, among them those that no other
family has. A paragraph can hold several notices: they are looked for by their word pairs, and
the words there are classified on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.sampling import bounded_sample
from fundlake.llm.storage import read_documents
from fundlake.llm.words import chunks, find_words, mix

#: Notices by which works are put under a licence, by family.
NOTICES = {
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-only",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-nc-nd": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "cc-by-nc-sa": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-2.0-only",
        "SPDX-License-Identifier: GPL-2.0-or-later",
        "SPDX-License-Identifier: GPL-3.0-only",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC",
    ],
    "lgpl": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "SPDX-License-Identifier: LGPL-3.0-only",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
}
#: Notices of no family above.
OTHER_NOTICES = [
    "Released under the Proprietary License.",
    "Licensed under a commercial license agreement.",
    "This work is licensed under the terms agreed with its author.",
    "SPDX-License-Identifier: NONE",
    "All rights reserved.",
]
UNKNOWN = "unknown"

SAMPLE_DOCUMENTS = 1_000
SAMPLE_PARAGRAPHS = 4_000
FEATURES = 1 << 16
VARIANTS = 60
EPOCHS = 12
#: Share of a paragraph's or a notice's word pairs, whichever has fewer, that must agree.
LEAST_OVERLAP = 0.5
#: Share of a notice's word pairs that must stand together inside a longer paragraph.
LEAST_INSIDE = 0.75

_FOUND = "doc_id long, paragraph int, family string, probability double, overlap double"


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words and word pairs of each text, the text of each, and whether it is a pair."""
    words = find_words(data, offsets, lower=True)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    pair = text[1:] == text[:-1]
    pairs = mix(words.code[:-1] * np.uint64(3) + words.code[1:])[pair]
    code, of = np.concatenate((words.code, pairs)), np.concatenate((text, text[:-1][pair]))
    order = np.argsort(of, kind="stable")
    return code[order], of[order], (np.arange(len(code)) >= len(words.code))[order]


def _of_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), dtype=np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in raw]))).astype(np.int64)


@dataclass
class LicenceModel:
    families: list[str]  # the last one is UNKNOWN
    weights: np.ndarray  # (FEATURES, families)
    offset: np.ndarray
    sharpness: float = 1.0

    def logits(self, code: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
        out = np.zeros((n, len(self.families)))
        if len(code):
            begin = np.flatnonzero(np.diff(text, prepend=-1))
            size = np.diff(np.append(begin, len(text)))
            total = np.add.reduceat(self.weights[(code % np.uint64(FEATURES)).astype(np.int64)], begin, axis=0)
            out[text[begin]] = total / np.sqrt(size)[:, None]
        return self.sharpness * (out + self.offset)

    def probabilities(self, code: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
        z = self.logits(code, text, n)
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def _training_texts(paragraphs: list[str], rng: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """Notices in many forms, and the paragraphs of the corpus that hold none."""
    plain = [w for p in paragraphs[:500] for w in p.split()[:50]] or ["text"]
    texts, label = [], []
    for k, notices in enumerate(NOTICES.values()):
        for notice in notices:
            words = notice.split()
            for variant in range(VARIANTS):
                own = words
                if variant % 3 == 1 and len(words) > 8:
                    start = rng.integers(0, len(words) - 7)
                    own = words[start : start + rng.integers(8, len(words) + 1)]
                if variant % 3 == 2:
                    around = [plain[i] for i in rng.integers(0, len(plain), rng.integers(1, 9))]
                    cut = rng.integers(0, len(around) + 1)
                    own = [*around[:cut], *words, *around[cut:]]
                texts.append(" ".join(own))
                label.append(k)
    known = [n for family in _templates() for n in family]
    for p in [*OTHER_NOTICES * (VARIANTS // 3), *paragraphs]:
        own = _pairs([p])
        if not any(n.overlap(own) >= LEAST_OVERLAP for n in known):
            texts.append(p)
            label.append(len(NOTICES))
    return texts, np.array(label)


def _pairs(texts: list[str]) -> set[int]:
    code, _, pair = _features(*_of_texts(texts))
    return set(code[pair].tolist())


@dataclass
class Template:
    """Word pairs of a notice, and those of them that no other family's notices have."""

    pairs: set[int]
    telling: set[int]

    def overlap(self, pairs: set[int]) -> float:
        """Share of word pairs in common, of a paragraph or of the notice, whichever has fewer.

        It is 0 if most of the telling pairs are missing: the rest is common to many licences.
        """
        if 2 * len(pairs & self.telling) < min(len(self.telling), len(pairs)) or not pairs:
            return 0.0
        return len(pairs & self.pairs) / min(len(pairs), len(self.pairs))


def _templates() -> list[list[Template]]:
    """Templates of the notices, family by family."""
    pairs = [[_pairs([n]) for n in family] for family in NOTICES.values()]
    others = [set().union(*(n for j, family in enumerate(pairs) if j != i for n in family)) for i in range(len(pairs))]
    return [[Template(n, n - other) for n in family] for family, other in zip(pairs, others)]


def train(paragraphs: list[str], seed: int = 0) -> LicenceModel:
    """Fit the regression by stochastic gradients, then its sharpness on a fifth of the texts."""
    rng = np.random.default_rng(seed)
    texts, label = _training_texts(paragraphs, rng)
    k = len(NOTICES) + 1
    model = LicenceModel([*NOTICES, UNKNOWN], np.zeros((FEATURES, k), np.float32), np.zeros(k))
    code, text, _ = _features(*_of_texts(texts))
    slot = (code % np.uint64(FEATURES)).astype(np.int64)
    begin = np.searchsorted(text, np.arange(len(texts) + 1))
    order = rng.permutation(len(texts))
    held, order = order[: len(order) // 5], order[len(order) // 5 :]
    for epoch in range(EPOCHS):
        rate = 0.5 / (1 + epoch)
        for i in rng.permutation(order):
            own = slot[begin[i] : begin[i + 1]]
            size = np.sqrt(max(len(own), 1))
            z = model.weights[own].sum(axis=0) / size + model.offset
            p = np.exp(z - z.max())
            p /= p.sum()
            p[label[i]] -= 1
            np.subtract.at(model.weights, own, (rate * p / size).astype(np.float32))
            model.offset -= 0.1 * rate * p
    inside = np.isin(text, held)
    renumber = np.full(len(texts), -1)
    renumber[np.sort(held)] = np.arange(len(held))

    def loss(sharpness: float) -> float:
        model.sharpness = sharpness
        p = model.probabilities(code[inside], renumber[text[inside]], len(held))
        return -np.log(np.maximum(p[np.arange(len(held)), label[np.sort(held)]], 1e-12)).mean()

    model.sharpness = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=loss)
    return model


def _paragraphs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges of the lines of each text, the text of each line, and its number there."""
    breaks = np.flatnonzero(data == 10) + 1
    edges = np.union1d(breaks, offsets)
    start = edges[:-1]
    text = np.searchsorted(offsets, start, side="right") - 1
    first = np.searchsorted(text, text)
    return edges, text, np.arange(len(text)) - first


def fit_licences(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS, paragraphs: int = SAMPLE_PARAGRAPHS) -> LicenceModel:
    """Model from the known notices and from ``paragraphs`` of the lines of about ``sample`` documents."""
    line = F.explode(F.split("text", "\n")).alias("line")
    lines = bounded_sample(docs.select("doc_id", "text"), sample).select(line).where(F.trim("line") != "")
    return train(sorted(r.line for r in lines.orderBy(F.xxhash64("line"), "line").limit(paragraphs).collect()))


def _candidates(pairs: np.ndarray, line: np.ndarray, notices: list[set[int]]) -> Iterator[tuple[int, int]]:
    """Ranges of word pairs, each within a line, that may hold a notice."""
    known = [np.array(sorted(n), dtype=np.uint64) for n in notices]
    maybe = np.zeros(FEATURES, dtype=bool)
    maybe[np.concatenate(known) % np.uint64(FEATURES)] = True
    hits = np.flatnonzero(maybe[pairs % np.uint64(FEATURES)])
    found = set()
    for n in known:
        at = hits[np.isin(pairs[hits], n)]
        start = at[np.searchsorted(at, at + len(n)) - np.arange(len(at)) >= LEAST_INSIDE * len(n)]
        end = np.minimum(start + len(n), np.searchsorted(line, line[start], side="right"))
        found |= set(zip(start.tolist(), end.tolist()))
    yield from sorted(found)


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Licence notices in ``docs (doc_id, text)``, one row for each line and family found in it.

    ``doc_id, paragraph`` (line number from 0), ``family``, its ``probability``, and
    ``overlap``, the share of word pairs in common with the nearest notice of that family.
    Both are those of the notice alone where it stands inside a longer line. Null and empty
    texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = _templates()
        for batch in batches:
            ids, out = batch.column("doc_id").to_numpy(), []
            for i, _, data, offsets in chunks(batch.column("text")):
                edges, text, number = _paragraphs(data, offsets)
                code, line, pair = _features(data, edges)
                p = model.probabilities(code, line, len(text))
                family = p.argmax(axis=1)
                begin = np.searchsorted(line, np.arange(len(text) + 1))
                found = {}
                for k in np.flatnonzero((family < len(NOTICES)) & (begin[1:] > begin[:-1])):
                    own = slice(begin[k], begin[k + 1])
                    pairs = set(code[own][pair[own]].tolist())
                    overlap = max(n.overlap(pairs) for n in notices[family[k]])
                    if overlap >= LEAST_OVERLAP:
                        found[int(k), int(family[k])] = float(p[k, family[k]]), overlap
                words, pairs, of = code[~pair], code[pair], line[pair]
                first_word, first_pair = np.searchsorted(line[~pair], of), np.searchsorted(of, of)
                inside = []
                for a, b in _candidates(pairs, of, [n.pairs for family in notices for n in family]):
                    k = int(of[a])
                    w = first_word[a] + a - first_pair[a]
                    own = np.concatenate((words[w : w + b - a + 1], pairs[a:b]))
                    q = model.probabilities(own, np.zeros(len(own), dtype=np.int64), 1)[0]
                    best = int(q.argmax())
                    if best < len(NOTICES):
                        here = set(pairs[a:b].tolist())
                        overlap = max((len(n.pairs & here) / len(n.pairs) for n in notices[best] if n.overlap(here)), default=0.0)
                        if overlap >= LEAST_INSIDE:
                            inside.append((overlap, float(q[best]), a, b, k, best))
                taken = {}
                for overlap, probability, a, b, k, best in sorted(inside, reverse=True):
                    # Notices of different families can be alike: the words of one count once.
                    if all(b <= c or d <= a for c, d in taken.setdefault(k, [])):
                        taken[k].append((a, b))
                        found.setdefault((k, best), (probability, overlap))
                out += [(int(ids[i + text[k]]), int(number[k]), model.families[f], *found[k, f]) for k, f in sorted(found)]
            types = [pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, types)],
                names=["doc_id", "paragraph", "family", "probability", "overlap"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _FOUND)


def licence_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    docs = read_documents(spark, source_dir)
    return find_licences(docs, fit_licences(docs))
