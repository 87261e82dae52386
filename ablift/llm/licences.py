"""Find licence notices in texts with a classifier of short passages.

A softmax regression over single words and word pairs of known notices learns
to tell the licence families from each other and from ordinary passages of
the corpus.  A prediction counts only if the passage also shares enough
word pairs with a template of its family, and the words that set a short notice
apart from those of other licences.  Passages are cut from paragraphs, as
notices are often wrapped, and from single lines, where short ones stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ablift.llm.tokens import text_slices
from ablift.sources.tables import read_table

# Short notices by family; the passages of the full texts in licence_texts are templates too.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
               "Licensed under the Apache License, Version 2.0.", "Apache License 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Distributed under the BSD 3-Clause License.", "BSD License", "SPDX-License-Identifier: BSD-3-Clause", "SPDX-License-Identifier: BSD-2-Clause"],
    "cc": ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
           "Available under the Creative Commons Attribution-ShareAlike License.",
           "Licensed under CC BY 4.0.", "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.",
           "SPDX-License-Identifier: CC-BY-4.0", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
            "This work is licensed under the GNU General Public License, version 3.", "GNU General Public License",
            "SPDX-License-Identifier: GPL-2.0-only", "SPDX-License-Identifier: GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
            "Released under the MIT License.", "MIT License", "SPDX-License-Identifier: MIT"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Distributed under the Mozilla Public License 2.0.", "Mozilla Public License", "SPDX-License-Identifier: MPL-2.0"],
    "reserved": ["All rights reserved."],
}
# Notices of licences that belong to no family above.
OTHER_LICENCES = [
    "Distributed under the Eclipse Public License 2.0.", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "Licensed under the European Union Public Licence, version 1.2.", "Licensed under the EUPL; you may not use this work except in compliance with the Licence.",
    "Licensed under the Common Development and Distribution License.", "Distributed under the Boost Software License, Version 1.0.",
    "Released under the ISC License.", "Released under the zlib License.", "Licensed under the Artistic License 2.0.", "Licensed under the Microsoft Public License.",
    "Licensed under the Academic Free License version 3.0.", "This font software is licensed under the SIL Open Font License, Version 1.1.",
    "SPDX-License-Identifier: EPL-2.0", "SPDX-License-Identifier: ISC", "SPDX-License-Identifier: BSL-1.0",
]
FAMILIES = sorted(TEMPLATES)
UNKNOWN = len(FAMILIES)
WINDOW, STRIDE = 40, 20  # words of a passage; longer lines and paragraphs are read in overlapping passages
HEADING = 12  # paragraphs of a full text with fewer words could stand anywhere
CUE = r"(?i)licen[cs]|copyright|rights reserved"


def plain(word: str) -> str:
    return regex.sub(r"^\W+|\W+$", "", word).lower().replace("licence", "license")


@dataclass
class LicenceModel:
    """``weights[feature, class]``: words, then word pairs by ``pairs[word, next word]``, then the constant."""

    words: dict[str, int]
    pairs: np.ndarray
    weights: np.ndarray
    threshold: float = 0.5

    def features(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers of each word and of its pair with the one before; -2 for none."""
        before = np.concatenate([[len(self.words)], words[:-1]]) if len(words) else words
        return np.where(words < len(self.words), words, -2), self.pairs[before, words]


def passages(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the overlapping passages of each stretch of words."""
    many = np.maximum(1, -(-(lengths - WINDOW + STRIDE) // STRIDE))
    begin = np.repeat(starts, many) + STRIDE * (np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many))
    return begin, np.minimum(begin + WINDOW, np.repeat(starts + lengths, many))


def full_texts() -> list[tuple[int, list[str]]]:
    """Family and words of every passage of the full licence texts; a file's name starts with its family."""
    found = []
    for file in sorted(files("ablift.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        for paragraph in regex.split(r"\n\s*\n", file.read_text(encoding="utf-8")):
            words = [p for w in paragraph.split() if (p := plain(w))]
            if len(words) >= HEADING:
                found += [(FAMILIES.index(file.name.split("-")[0].split(".")[0]), words[a:b]) for a, b in zip(*passages(np.array([0]), np.array([len(words)])), strict=True)]
    return found


def known_phrases() -> tuple[dict[str, int], np.ndarray, list[tuple[int, list[int]]]]:
    """Numbers of all template words and word pairs, and the templates in these numbers.

    Short notices come first, then those of other licences (class ``UNKNOWN``), then full texts.
    """
    notices = [(c, t) for c, family in enumerate(FAMILIES) for t in TEMPLATES[family]] + [(UNKNOWN, t) for t in OTHER_LICENCES]
    texts = [(c, [plain(w) for w in t.split()]) for c, t in notices] + full_texts()
    words = {w: i for i, w in enumerate(sorted({w for _, t in texts for w in t}))}
    coded = [(c, [words[w] for w in t]) for c, t in texts]
    pairs = np.full((len(words) + 1,) * 2, -2, np.int32)
    for number, (a, b) in enumerate(sorted({p for _, t in coded for p in zip(t, t[1:], strict=False)})):
        pairs[a, b] = len(words) + number
    return words, pairs, coded


def train_licences(docs: DataFrame, ordinary: int = 3000, copies: int = 60, false_alarms: float = 0.001, seed: int = 5) -> LicenceModel:
    """Learn from damaged copies of the templates and at most ``ordinary`` lines of the corpus.

    The lines come from about a third as many documents, picked by a hash of the id: a
    bounded sample.  They don't speak of licences, and only their first words are read.  Half of them are kept back: the threshold for
    naming a family lets at most ``false_alarms`` of those through.  Half of the copies
    of short notices stand amid words of such lines, as in a paragraph.
    """
    words, pairs, templates = known_phrases()
    notices = sum(map(len, TEMPLATES.values())) + len(OTHER_LICENCES)
    chance, size = np.random.default_rng(seed), int(pairs.max()) + 3
    share = min(1.0, ordinary / 3 / max(1, docs.count()))
    lines = (
        docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
        .select(F.explode(F.slice(F.split("text", "\n"), 1, 10)).alias("line")).where(~F.col("line").rlike(CUE))
        .select(F.array_join(F.slice(F.split("line", " "), 1, 2 * WINDOW), " ").alias("line")).orderBy(F.xxhash64("line"), "line").limit(ordinary)
    )
    others = [[words.get(p, len(words)) for w in r["line"].split() if (p := plain(w))][:WINDOW] for r in lines.collect()]
    examples = [(UNKNOWN, t) for t in others]
    examples += [(UNKNOWN, list(chance.permutation(t)[:chance.integers(1, 5)])) for _, t in templates[:notices] if len(t) > 8 for _ in range(copies)]
    for number, (family, text) in enumerate(templates):
        for copy in range(copies if number < notices else copies // 15):
            start = chance.integers(0, max(1, len(text) // 3))
            damaged = [w if chance.random() > 0.08 else len(words) for w in text[start:start + WINDOW]]
            if number < notices and copy % 2 and others:
                around = others[chance.integers(len(others))][:WINDOW - len(damaged)]
                cut = chance.integers(0, len(around) + 1)
                damaged = around[:cut] + damaged + around[cut:]
            examples.append((family, damaged))
    model = LicenceModel(words, pairs, np.zeros((size, UNKNOWN + 1)))
    wanted = np.eye(UNKNOWN + 1)[[c for c, _ in examples]]
    learn = chance.random(len(examples)) < 0.5

    def counted(rows: np.ndarray) -> np.ndarray:
        inputs = np.zeros((len(rows), size), np.float32)
        for row, i in zip(inputs, rows, strict=True):
            for numbers in model.features(np.array(examples[i][1], np.int64)):
                np.add.at(row, numbers[numbers >= 0], 1)
        inputs[:, -1], inputs[:, -2] = 1, 0
        return inputs

    # Descent never leaves the span of the examples, so it runs on their shares, with the products known.
    inputs = counted(np.flatnonzero(learn))
    products, parts = inputs @ inputs.T, np.zeros((len(inputs), UNKNOWN + 1), np.float32)
    pace = np.zeros_like(parts)
    for _ in range(200):
        shares = softmax(products @ parts)
        pace = 0.9 * pace - (0.5 * ((shares - wanted[learn]) / len(inputs) + 1e-4 * parts)).astype(np.float32)
        parts += pace
    model.weights = (inputs.T @ parts).astype(float)
    kept_back = np.flatnonzero(~learn[:len(others)])
    if len(kept_back):
        model.threshold = max(0.5, float(np.quantile(softmax(counted(kept_back) @ model.weights)[:, :UNKNOWN].max(axis=1), 1 - false_alarms)))
    return model


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def find_licences(docs: DataFrame, model: LicenceModel, overlap: float = 0.5) -> DataFrame:
    """Licence notices of every document: ``doc_id`` and ``licences``.

    Each entry of ``licences`` has the ``family``, the ``probability`` and ``overlap`` of its
    clearest passage, and that ``passage``.  ``overlap`` is the share of a template's word
pairs that the passage has. without notices, null and empty texts
    have an empty list.
    """
    _, _, templates = known_phrases()
    holds = [np.zeros((len(model.weights), sum(c == family for c, _ in templates)), np.uint8) for family in range(UNKNOWN)]
    for family, table in enumerate(holds):  # which word pairs each template of the family has
        for column, text in enumerate(t for c, t in templates if c == family):
            table[[model.pairs[p] for p in zip(text, text[1:], strict=False)], column] = 1
    sizes = [table.sum(axis=0) for table in holds]
    # Words of each short notice that no notice of another licence has; half of them must be there.
    short = templates[:sum(map(len, TEMPLATES.values())) + len(OTHER_LICENCES)]
    elsewhere = [{w for c, t in short if c != family for w in t} for family in range(UNKNOWN)]
    marks = [np.zeros_like(table) for table in holds]
    for family, table in enumerate(marks):
        for column, text in enumerate(t for c, t in short if c == family):
            table[sorted(set(text) - elsewhere[family]), column] = 1
    needed = [table.sum(axis=0) / 2 for table in marks]
    shares = model.weights.copy()
    shares[-2] = 0  # the row of words and pairs that no template has
    kind = pa.list_(pa.struct([("family", pa.string()), ("probability", pa.float64()), ("overlap", pa.float64()), ("passage", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=2 << 20):
            split = pc.split_pattern(pc.replace_substring(pc.fill_null(batch.column("text"), ""), "\n", " \n "), " ")
            coded = pc.dictionary_encode(split.flatten())
            distinct, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
            spelled = [plain(w) for w in distinct]
            numbers = np.array([model.words.get(w, len(model.words)) if w else -1 for w in spelled], np.int64)
            offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
            step = np.array([w == "\n" for w in distinct], np.int64)[codes]
            step[offsets[:-1]] = 2
            held = np.flatnonzero(numbers[codes] >= 0)  # comment marks and other signs alone are no words
            ahead = np.diff(np.cumsum(step)[held], prepend=-2)  # 1 at a new line, more after a line without words
            single, double = model.features(numbers[codes[held]])
            lines, paragraphs = np.flatnonzero(ahead > 0), np.flatnonzero(ahead > 1)
            line_words, words = np.diff(lines, append=len(held)), np.diff(paragraphs, append=len(held))
            wrapped = words > line_words[np.searchsorted(lines, paragraphs)]
            begin, end = passages(np.concatenate([lines, paragraphs[wrapped]]), np.concatenate([line_words, words[wrapped]]))
            sums = [np.concatenate([np.zeros((1, UNKNOWN + 1)), np.cumsum(shares[numbers], axis=0)]) for numbers in (single, double)]
            odds = softmax(sums[0][end] - sums[0][begin] + sums[1][end] - sums[1][np.minimum(begin + 1, end)] + model.weights[-1])
            guess = odds.argmax(axis=1)
            found: list[dict[str, dict]] = [{} for _ in range(batch.num_rows)]
            for i in np.flatnonzero((guess != UNKNOWN) & (odds.max(axis=1) >= model.threshold)):
                a, b, best = begin[i], end[i], int(guess[i])
                named = marks[best][np.unique(single[a:b])].sum(axis=0) >= needed[best]
                common = float((holds[best][np.unique(double[a + 1:b])].sum(axis=0) / sizes[best] * named).max())
                entry = found[np.searchsorted(offsets, held[a], side="right") - 1]
                if common >= overlap and common > entry.get(FAMILIES[best], {"overlap": 0})["overlap"]:
                    entry[FAMILIES[best]] = {"family": FAMILIES[best], "probability": float(odds[i, best]), "overlap": common, "passage": " ".join(w for c in codes[held[a]:held[b - 1] + 1] if (w := distinct[c].strip()))}
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([[e[f] for f in sorted(e)] for e in found], kind)], names=["doc_id", "licences"])

    id_kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_kind}, licences array<struct<family string, probability double, overlap double, passage string>>")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    docs = read_table(spark, folder, "documents")
    return find_licences(docs, train_licences(docs))
