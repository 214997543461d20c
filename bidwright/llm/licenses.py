"""Licence notices in texts, found by a paragraph classifier and confirmed by templates.

A paragraph is a line.  Its features are its words and pairs of words.  Version
numbers are left out, so that a notice is found whatever version it names.  A
logistic regression with one class per licence family and one for everything
else is trained here, on variations of the notices below and on a bounded
sample of paragraphs of the collection.  A temperature fitted on variations
held out from training makes its probabilities honest.  A prediction counts
when it is likely enough and when the paragraph holds most three-word shingles
of one of the family's notices, or the whole of a notice of two words.

Every paragraph of every text is classified.  A null or empty text has no
findings; repeated rows are reported each; an empty table gives an empty
result.  Other columns of the input are ignored.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.llm.chunks import slices, text_buffers
from bidwright.llm.near_duplicates import mix, word_hashes
from bidwright.llm.storage import read_documents, text_or_empty

#: Texts whose paragraphs teach what is no licence notice, about.
SAMPLE_TEXTS = 400
SAMPLE_PARAGRAPHS = 3000
LEAST_PROBABILITY = 0.5
LEAST_SIMILARITY = 0.6
#: Variations of each notice to train on.
VARIATIONS = 12

#: Usual notices of each licence family, for any version.
NOTICES = {
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT license",
        "SPDX License Identifier MIT",
        "Permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    "Apache": (
        "Licensed under the Apache License Version 2.0",
        "Released under the Apache License 2.0",
        "SPDX License Identifier Apache 2.0",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
        "under the terms of the GNU General Public License",
        "This program is free software you can redistribute it and or modify",
        "SPDX License Identifier GPL 3.0",
        "Released under the GPL version 2 or later",
    ),
    "LGPL": (
        "licensed under the GNU Lesser General Public License",
        "SPDX License Identifier LGPL 2.1",
    ),
    "AGPL": (
        "licensed under the GNU Affero General Public License",
        "SPDX License Identifier AGPL 3.0",
    ),
    "BSD": (
        "Released under the BSD License",
        "use of this source code is governed by a BSD style license",
        "Redistribution and use in source and binary forms with or without modification are permitted",
        "SPDX License Identifier BSD 3 Clause",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "SPDX License Identifier MPL 2.0",
    ),
    "EPL": (
        "made available under the terms of the Eclipse Public License",
        "SPDX License Identifier EPL 2.0",
    ),
    "ISC": (
        "Permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "SPDX License Identifier ISC",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
        "SPDX License Identifier CC BY 4.0",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY SA 4.0",
        "licensed under a Creative Commons Attribution ShareAlike 4.0 International License",
        "SPDX License Identifier CC BY SA 4.0",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY NC 4.0",
        "licensed under a Creative Commons Attribution NonCommercial 4.0 International License",
        "SPDX License Identifier CC BY NC 4.0",
    ),
    "CC0": (
        "dedicated to the public domain under CC0 1.0",
        "Released under the Creative Commons Zero public domain dedication",
        "Released under CC0 1.0",
        "Licensed under CC0 1.0",
        "SPDX License Identifier CC0 1.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
        "SPDX License Identifier Unlicense",
    ),
}
#: Names that follow "licensed under the" and the like.
NAMES = {
    "MIT": ("MIT License",),
    "Apache": ("Apache License",),
    "GPL": ("GPL", "GPLv2", "GPLv3", "GNU GPL", "GNU General Public License"),
    "LGPL": ("LGPL", "LGPLv2", "LGPLv3", "GNU LGPL", "GNU Lesser General Public License"),
    "AGPL": ("AGPL", "AGPLv3", "GNU AGPL", "GNU Affero General Public License"),
    "BSD": ("BSD License", "BSD 3 Clause License", "3 Clause BSD License"),
    "MPL": ("MPL", "Mozilla Public License"),
    "EPL": ("EPL", "Eclipse Public License"),
    "ISC": ("ISC License",),
    "CC-BY": ("Creative Commons Attribution License",),
    "CC-BY-SA": ("Creative Commons Attribution ShareAlike License",),
    "CC-BY-NC": ("Creative Commons Attribution NonCommercial License",),
    "Unlicense": ("Unlicense",),
}
#: Names that follow "License:" or stand before "licensed".
SHORT_NAMES = {
    "MIT": ("MIT",),
    "Apache": ("Apache",),
    "GPL": ("GPL", "GPLv2", "GPLv3"),
    "LGPL": ("LGPL", "LGPLv2", "LGPLv3"),
    "AGPL": ("AGPL", "AGPLv3"),
    "BSD": ("BSD",),
    "MPL": ("MPL",),
    "EPL": ("EPL",),
    "ISC": ("ISC",),
    "CC0": ("CC0",),
    "Unlicense": ("Unlicense",),
}
for _family, _names in NAMES.items():
    NOTICES[_family] += tuple(f"{verb} under the {name}" for name in _names for verb in ("Licensed", "Released", "Distributed"))
for _family, _names in SHORT_NAMES.items():
    NOTICES[_family] += tuple(notice for name in _names for notice in (f"License {name}", f"{name} licensed"))
FAMILIES = [*NOTICES, "none"]

#: Letters and digits are kept, any other ASCII character parts words.
_WORD_BYTES = np.full(256, 0x20, np.uint8)
for _code in range(256):
    if _code >= 0x80 or chr(_code).isalnum():
        _WORD_BYTES[_code] = _code

RESULT_SCHEMA = (
    "doc_id long, n_paragraphs long, "
    "findings array<struct<paragraph:int,family:string,probability:double,similarity:double>>"
)


@dataclass(frozen=True)
class Features:
    """Hashed n-grams of paragraphs: the n-grams and the paragraph each is in, by length."""

    n: int
    grams: dict[int, tuple[np.ndarray, np.ndarray]]


#: Hashes of the words that version numbers fall into, as 2 and 0, or v3.
_VERSIONS = np.sort(word_hashes(*text_buffers(pa.array([" ".join(f"{k} v{k}" for k in range(100))])))[0])


def features(data: np.ndarray, starts: np.ndarray) -> Features:
    """Words but version numbers, pairs and triples of the paragraphs of ``data`` that begin at ``starts`` (the last entry is its end)."""
    hashes, firsts = word_hashes(_WORD_BYTES[data], starts)
    kept = _VERSIONS[np.minimum(np.searchsorted(_VERSIONS, hashes), len(_VERSIONS) - 1)] != hashes
    hashes, firsts = hashes[kept], np.concatenate([[0], np.cumsum(kept)])[firsts]
    paragraph = np.repeat(np.arange(len(starts) - 1), np.diff(firsts))
    grams = {1: (hashes, paragraph)}
    joined = hashes
    for n in (2, 3):
        joined = mix(joined[:-1] * np.uint64(0x9FB21C651E98DF25) + hashes[n - 1 :])
        inside = paragraph[: len(joined)] == paragraph[n - 1 :]
        grams[n] = (joined[inside], paragraph[: len(joined)][inside])
        # Grams that cross paragraphs are left out above but keep their place for the next length.
    return Features(len(starts) - 1, grams)


def _of_lines(lines: list[str]) -> Features:
    return features(*text_buffers(pa.array(lines, pa.string())))


@dataclass(frozen=True)
class LicenceModel:
    """Weights of the n-grams in ``vocabulary`` (sorted), and the shingles of every notice."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    #: The family of each notice, the length of its shingles, and these.
    notices: list[tuple[int, int, np.ndarray]]

    def known(self, found: Features) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (paragraph, place in the vocabulary) of the words and pairs that are in it."""
        keys = []
        for n in (1, 2):
            grams, paragraph = found.grams[n]
            at = np.minimum(np.searchsorted(self.vocabulary, grams), len(self.vocabulary) - 1)
            hit = self.vocabulary[at] == grams
            keys.append(paragraph[hit] * len(self.vocabulary) + at[hit])
        return np.divmod(np.unique(np.concatenate(keys)), len(self.vocabulary))

    def logits(self, found: Features) -> np.ndarray:
        paragraph, at = self.known(found)
        sums = np.zeros((found.n, len(FAMILIES)))
        for k in range(len(FAMILIES)):
            sums[:, k] = np.bincount(paragraph, self.weights[at, k], minlength=found.n)
        return sums + self.bias

    def classify(self, found: Features) -> list[tuple[int, str, float, float]]:
        """Paragraph, family, probability and similarity of each finding."""
        chances = _softmax(self.logits(found) / self.temperature)
        best = chances.argmax(axis=1)
        likely = np.flatnonzero((best < len(FAMILIES) - 1) & (chances.max(axis=1) >= LEAST_PROBABILITY))
        results = []
        for k in likely.tolist():
            own = {
                n: grams[np.searchsorted(paragraph, k) : np.searchsorted(paragraph, k, "right")]
                for n, (grams, paragraph) in found.grams.items()
            }
            similar = max(np.isin(notice, own[n]).mean() for family, n, notice in self.notices if family == best[k])
            if similar >= LEAST_SIMILARITY:
                results.append((k, FAMILIES[best[k]], float(chances[k, best[k]]), float(similar)))
        return results


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _notice_shingles() -> list[tuple[int, int, np.ndarray]]:
    found = [(k, _of_lines([notice]).grams) for k, family in enumerate(NOTICES) for notice in NOTICES[family]]
    sizes = [3 if len(grams[3][0]) else 2 for _, grams in found]
    return [(k, n, np.unique(grams[n][0])) for (k, grams), n in zip(found, sizes)]


def train(paragraphs: list[str], seed: int = 5) -> LicenceModel:
    """Train on variations of the notices, against ``paragraphs`` of ordinary text."""
    draw = random.Random(seed)
    notices = _notice_shingles()
    found = _of_lines(paragraphs)
    # Paragraphs of the collection that hold part of a notice teach nothing.
    tainted: set[int] = set()
    for n in (2, 3):
        every = np.concatenate([shingles for _, size, shingles in notices if size == n])
        tainted.update(found.grams[n][1][np.isin(found.grams[n][0], every)].tolist())
    plain = [p for k, p in enumerate(paragraphs) if k not in tainted]
    filler = [w for p in plain[:200] for w in p.split()[:20]] or ["text"]
    lines, labels = list(plain), [len(FAMILIES) - 1] * len(plain)
    for k, family in enumerate(NOTICES):
        for notice in NOTICES[family] * VARIATIONS:
            words = [w for w in notice.split() if draw.random() > 0.03]
            before, after = (draw.choices(filler, k=draw.choice((0, 0, 3, 12))) for _ in range(2))
            lines.append(" ".join([*before, *words, *after]))
            labels.append(k)
    # Words of notices out of their order are no notice.
    loose = [w for family in NOTICES.values() for notice in family for w in notice.split()]
    lines += [" ".join(draw.sample(loose, 6) + draw.choices(filler, k=6)) for _ in range(20 * VARIATIONS)]
    labels += [len(FAMILIES) - 1] * (20 * VARIATIONS)

    found, target = _of_lines(lines), np.eye(len(FAMILIES))[labels]
    notice_grams = _of_lines([n for family in NOTICES.values() for n in family]).grams
    vocabulary = np.unique(np.concatenate([notice_grams[1][0], notice_grams[2][0]]))
    model = LicenceModel(vocabulary, np.zeros((len(vocabulary), len(FAMILIES))), np.zeros(len(FAMILIES)), 1.0, notices)
    rows, at = model.known(found)
    x = np.zeros((len(lines), len(vocabulary)), np.float32)
    x[rows, at] = 1
    held = np.array([draw.random() < 0.25 for _ in lines])
    weights, bias = _fit(x[~held], target[~held])
    logits = x[held] @ weights + bias
    steps = np.geomspace(0.25, 8, 30)
    losses = [-np.log(np.maximum((_softmax(logits / t) * target[held]).sum(axis=1), 1e-12)).mean() for t in steps]
    return LicenceModel(vocabulary, weights, bias, float(steps[int(np.argmin(losses))]), notices)


def _fit(x: np.ndarray, target: np.ndarray, steps: int = 250, rate: float = 2.0, decay: float = 1e-4):
    """Gradient descent with momentum on the regularised likelihood."""
    weights, bias = np.zeros((x.shape[1], target.shape[1]), np.float32), np.zeros(target.shape[1], np.float32)
    speed, bias_speed = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):
        error = ((_softmax(x @ weights + bias) - target) / len(x)).astype(np.float32)
        speed = 0.9 * speed - rate * (x.T @ error + decay * weights)
        bias_speed = 0.9 * bias_speed - rate * error.sum(axis=0)
        weights, bias = weights + speed, bias + bias_speed
    return weights, bias


def sample_paragraphs(docs: DataFrame, texts: int = SAMPLE_TEXTS, paragraphs: int = SAMPLE_PARAGRAPHS) -> list[str]:
    """At most ``paragraphs`` paragraphs of about ``texts`` texts, to train against."""
    share = min(1.0, texts / max(1, docs.count()))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    lines = drawn.select(F.explode(F.split(text_or_empty(), "\n")).alias("line")).where("length(line) between 1 and 2000")
    return [r["line"] for r in lines.orderBy(F.xxhash64("line")).limit(paragraphs).collect()]


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """doc_id, n_paragraphs and findings of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of notices makes a model of fixed size

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(
            pa.struct(
                [("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("similarity", pa.float64())]
            )
        )
        for batch in slices(batches, "text"):
            data, offsets = text_buffers(batch.column("text"))
            breaks = np.flatnonzero(data == ord("\n")) + 1
            starts = np.unique(np.concatenate([offsets, breaks]))
            firsts = np.searchsorted(starts, offsets)
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for k, family, probability, similarity in shared.value.classify(features(data, starts)) if len(data) else ():
                text = int(np.searchsorted(firsts, k, "right")) - 1
                place = {"paragraph": k - int(firsts[text]), "family": family}
                found[text].append(place | {"probability": probability, "similarity": similarity})
            counts = pa.array(np.diff(firsts), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), counts, pa.array(found, kind)], ["doc_id", "n_paragraphs", "findings"]
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return texts.mapInArrow(find, RESULT_SCHEMA)


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its licence families and where their notices stand."""
    docs = read_documents(spark, folder, "doc_id", "text")
    found = find_licences(docs, train(sample_paragraphs(docs)))
    return found.select("doc_id", "n_paragraphs", F.array_sort(F.array_distinct("findings.family")).alias("families"), "findings")
