"""Find licence notices with a trained paragraph classifier.

Paragraphs are lines, cut further into sentences. A paragraph must hold enough of
the words of some template notice, however common these words are elsewhere. A
logistic regression over word pairs and single words then tells licence families
apart; ordinary prose and licence words in other orders are its ``unknown`` class.
The least probability for a family is set on held-out samples so that unknown ones
stay below it. The paragraph must match a template of the family it is given.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.batches import small_batches

#: Usual short notices by family.
NOTICES = {
    "apache": ["licensed under the apache license version 2.0", "released under the apache 2.0 license", "distributed under the terms of the apache license", "you may not use this file except in compliance with the apache license"],
    "mit": ["released under the mit license", "this project is licensed under the terms of the mit license", "permission is hereby granted free of charge to any person obtaining a copy of this software", "license mit"],
    "gpl": ["this work is licensed under the gnu general public license version 3", "released under the gpl version 2 or later", "you can redistribute it under the terms of the gnu general public license", "licensed under the gnu gpl v3"],
    "lgpl": ["licensed under the gnu lesser general public license", "released under the lgpl version 2.1", "you can redistribute it under the terms of the gnu lesser general public license"],
    "bsd": ["licensed under the bsd 3-clause license", "released under the bsd license", "redistribution and use in source and binary forms with or without modification are permitted", "use of this source code is governed by a bsd-style license"],
    "mpl": ["this source code form is subject to the terms of the mozilla public license", "licensed under the mozilla public license version 2.0", "released under the mpl 2.0"],
    "cc-by": ["licensed under cc by 4.0", "this work is licensed under a creative commons attribution 4.0 international license", "available under a creative commons attribution license"],
    "cc-by-nc": ["licensed under cc by-nc 4.0", "this work is licensed under a creative commons attribution-noncommercial 4.0 license", "available under cc by-nc-sa 4.0 for non-commercial use"],
    "public-domain": ["dedicated to the public domain under cc0 1.0", "this work is in the public domain", "released into the public domain"],
    "proprietary": ["all rights reserved no part of this work may be reproduced without permission", "copyright all rights reserved", "proprietary and confidential unauthorized copying is strictly prohibited"],
}
FAMILIES = ["unknown", *NOTICES]
WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
PARAGRAPH = re.compile(r"\n|(?<=[.;!?])\s+")
SAMPLE_PARAGRAPHS = 3000
#: Share of a template's words that a paragraph must have.
MIN_OVERLAP = 0.6


def features(words: list[str]) -> set[str]:
    return {*words, *map(" ".join, zip(words, words[1:], strict=False))}


class LicenceClassifier:
    """Sparse logistic regression over the features of the training notices."""

    def __init__(self, ordinary: list[str], seed: int = 7):
        draw = random.Random(seed)
        plain = [words for text in ordinary if (words := WORD.findall(text.lower()))]
        samples = [(0, words) for words in plain]
        for label, notices in enumerate(NOTICES.values(), 1):
            for words in map(WORD.findall, notices):
                for _ in range(40):  # the notice with words left out and prose around it
                    kept = [w for w in words if draw.random() > 0.1]
                    around = draw.choice(plain)[: draw.randrange(6)] if plain and draw.random() < 0.5 else []
                    samples.append((label, kept + around if draw.random() < 0.5 else around + kept))
                    samples.append((0, draw.sample(words, min(len(words), 3)) + (draw.choice(plain)[:8] if plain else [])))
        draw.shuffle(samples)
        self.column = {f: i for i, f in enumerate(sorted({f for notices in NOTICES.values() for n in notices for f in features(WORD.findall(n))}))}
        held, used = samples[: len(samples) // 5], samples[len(samples) // 5 :]
        self.weights = self._fit(used)
        unknown = [self.probabilities(words)[1:].max() for label, words in held if label == 0]
        self.least = float(np.clip(np.quantile(unknown, 0.99) if unknown else 0.5, 0.5, 0.9))
        self.templates = {label: [set(WORD.findall(n)) for n in notices] for label, notices in enumerate(NOTICES.values(), 1)}

    def _row(self, words: list[str]) -> np.ndarray:
        return np.array([len(self.column), *(self.column[f] for f in features(words) if f in self.column)])

    def _fit(self, samples: list[tuple[int, list[str]]]) -> np.ndarray:
        x = np.zeros((len(samples), len(self.column) + 1), np.float32)
        for i, (_, words) in enumerate(samples):
            x[i, self._row(words)] = 1
        y = np.eye(len(FAMILIES), dtype=np.float32)[[label for label, _ in samples]]
        weights = np.zeros((x.shape[1], len(FAMILIES)), np.float32)
        for _ in range(300):
            score = np.exp(x @ weights - (x @ weights).max(axis=1, keepdims=True))
            weights -= 2.0 * (x.T @ (score / score.sum(axis=1, keepdims=True) - y) / len(x) + 1e-5 * weights)
            weights = np.sign(weights) * np.maximum(np.abs(weights) - 1e-4, 0)  # keeps most weights at zero
        return weights

    def probabilities(self, words: list[str]) -> np.ndarray:
        score = np.exp((total := self.weights[self._row(words)].sum(axis=0)) - total.max())
        return score / score.sum()

    def family(self, paragraph: str) -> str | None:
        """Licence family of a paragraph in lower case, if it is a notice."""
        words = WORD.findall(paragraph)
        own = set(words)
        matched = {label for label, templates in self.templates.items() if any(len(t & own) / len(t) >= MIN_OVERLAP for t in templates)}
        if not matched:
            return None
        chance = self.probabilities(words)
        label = int(chance[1:].argmax()) + 1
        return FAMILIES[label] if label in matched and chance[label] >= self.least else None

    def notices(self, text: str) -> list[tuple[str, int, int]]:
        """Family, start and end, in code points, of every notice in a text."""
        small = text.lower()
        if len(small) != len(text):  # a few letters grow when lower-cased
            small = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        cuts = [0, *(x for m in PARAGRAPH.finditer(small) for x in m.span()), len(small)]
        found = ((self.family(small[a:b]), a, b) for a, b in zip(cuts[::2], cuts[1::2], strict=True))
        return [x for x in found if x[0]]


def fit_classifier(docs: DataFrame, text_column: str = "text", n_paragraphs: int = SAMPLE_PARAGRAPHS) -> LicenceClassifier:
    """Train on the notices above and at most ``n_paragraphs`` paragraphs of the documents that don't speak of licences."""
    first = F.substring(F.col(text_column), 1, 300)
    other = ~F.lower(text_column).rlike("licen|copyright|public domain|permission|rights reserved")
    rows = docs.where(F.col(text_column).isNotNull() & other).select(F.explode(F.slice(F.split(first, r"\n|(?<=[.;!?])\s+"), 1, 3)).alias("p")).limit(n_paragraphs).collect()
    return LicenceClassifier([row["p"] for row in rows])


def scan_licences(docs: DataFrame, classifier: LicenceClassifier, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_notices``, ``families`` (sorted, comma-joined) and ``spans`` (family:start:end, comma-joined).

    A null or empty text has no notices. Null and repeated ids are scanned like
    any other; further columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [classifier.notices(text or "") for text in batch.column(1).to_pylist()]
            families = [",".join(sorted({x[0] for x in own})) for own in found]
            spans = [",".join(f"{name}:{start}:{end}" for name, start, end in own) for own in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, found), pa.int64()), pa.array(families, pa.string()), pa.array(spans, pa.string())], ["id", "n_notices", "families", "spans"])

    return texts.mapInArrow(scanned, f"id {dict(texts.dtypes)['id']}, n_notices long, families string, spans string").withColumnRenamed("id", id_column)
