"""Licences named or quoted in texts, found by a trained paragraph classifier.

A logistic regression over word n-grams tells licence families apart. It is
trained when a scan starts, on variations of the notices below and on made-up
paragraphs that mention licences of no family. It judges every mention of a
licence by the words around it that are most like a notice, so a notice counts
the same wherever it stands and whatever stands beside it. Mentions of uncertain
or unknown family are labelled ``unknown``, at a confidence calibrated on
held-out examples, and a prediction counts only if the words share enough
n-grams with a notice of that family.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.batches import map_texts, ship_by_value
from crawlframe.tables import read_table

ship_by_value(__name__)

# Characteristic sentences of each licence family, as its notices print them.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0", "SPDX-License-Identifier: Apache-2.0"),
    "MIT": ("Released under the MIT License.", "SPDX-License-Identifier: MIT",
            "This project is MIT licensed.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    "ISC": ("Released under the ISC License.", "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    "GPL": ("GPLv2", "GPLv3", "GPL-2.0", "GPL-3.0", "Released under the GPLv2.", "Released under the GPLv3.", "Licensed under GPL v2 or later.",
            "This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-or-later",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    "LGPL": ("Licensed under the GNU Lesser General Public License, version 2.1.", "SPDX-License-Identifier: LGPL-2.1-only",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation"),
    "AGPL": ("Licensed under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0-or-later",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
             "General Public License as published by the Free Software Foundation"),
    "BSD": ("Released under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause",
            "BSD 2-Clause License", "BSD 3-Clause License", "Released under the BSD 2-Clause License.", "SPDX-License-Identifier: BSD-2-Clause", "This project is BSD licensed.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "SPDX-License-Identifier: MPL-2.0"),
    "CC-BY": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA": ("Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-ND": ("Licensed under CC BY-ND 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    "CC-BY-NC-SA": ("Licensed under CC BY-NC-SA 4.0.",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    "CC-BY-NC-ND": ("Licensed under CC BY-NC-ND 4.0.",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    "CC-BY-NC": ("Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC0": ("Dedicated to the public domain under CC0 1.0.", "To the extent possible under law, the author has waived all "
            "copyright and related rights to this work."),
    "reserved": ("All rights reserved. No part of this publication may be reproduced without permission.",
                 "Copyright 2020 Example Press. All rights reserved.", "All rights reserved."),
}
FAMILIES = (*NOTICES, "unknown")
UNKNOWN = len(NOTICES)
# Every notice holds one of these; other paragraphs are not licence text. Line ends and comment marks may part the words.
MENTION = re.compile(r"licen[sc]e|spdx|copyright|rights\W+reserved|permission\W+is\W+hereby|redistribution\W+and\W+use"
                     r"|public\W+domain|free\W+software|\bcc0|\bcc\W+by|\bgpl|permission\W+to\W+use", re.IGNORECASE)
MENTIONS = ("licen", "spdx", "copyright", "reserved", "hereby", "redistribution", "domain", "software", "cc", "gpl", "permission")
# Lines without letters and digits part paragraphs, so an empty comment line does too.
BREAK = re.compile(r"\n[\W_]*\n")
# Comment marks made of letters; other marks are never part of a word.
COMMENT_WORD = re.compile(r"^[ \t]*(?:dnl|rem|c)(?=[ \t])", re.IGNORECASE | re.MULTILINE)
WORD = re.compile(r"[A-Za-z0-9][A-Za-z0-9.+-]*[A-Za-z0-9]|[A-Za-z0-9]")
REACH = 1000  # characters on either side of a mention that may belong to its notice
FEATURES = 2**13


def ngrams(paragraph: str) -> set[str]:
    """Word n-grams of one to three words, lower-cased."""
    return word_ngrams([word.lower() for word in WORD.findall(paragraph)])


def word_ngrams(words: list[str]) -> set[str]:
    return {" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}


def hashed(grams: set[str]) -> np.ndarray:
    return np.array(sorted({_number(g) for g in grams}), dtype=np.int64)


def _number(gram: str) -> int:
    value = 2166136261
    for byte in gram.encode():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return (value ^ value >> 13) % FEATURES


def training_paragraphs(per_family: int = 60, seed: int = 3) -> list[tuple[str, int]]:
    """Variations of the notices, and made-up paragraphs about licences of no family, with their class."""
    rng = np.random.default_rng(seed)

    def noise(most: int) -> str:
        letters = list("etaoinshrdlu")
        return " ".join("".join(rng.choice(letters, rng.integers(2, 9))) for _ in range(rng.integers(0, most)))

    examples = []
    for family, notices in enumerate(NOTICES.values()):
        for i in range(per_family):
            words = notices[i % len(notices)].split()
            if i >= len(notices) and len(words) > 8:  # quoted in part, or with a word changed
                start = int(rng.integers(0, len(words) // 4))
                words = words[start:len(words) - int(rng.integers(0, len(words) // 4))]
            examples.append((f"{noise(6)} {' '.join(words)} {noise(6)}", family))
    for _ in range(per_family * 4):
        frame = str(rng.choice(["Licensed under the {} License.", "the {} license of the driver expired",
                                "Copyright {} and others", "This work is licensed under {} terms, version 3.",
                                "Released under the {} Public License 2.0", "a {} licence fee applies", "free software for {}"]))
        examples.append((f"{noise(6)} {frame.format(noise(3) or 'house')} {noise(6)}", UNKNOWN))
    return [examples[i] for i in rng.permutation(len(examples))]


def class_scores(weights: np.ndarray, found: list[np.ndarray]) -> np.ndarray:
    """Class probabilities for rows of hashed features; the last weight row is the bias."""
    scores = np.array([weights[f].sum(axis=0) / max(1, len(f)) ** 0.5 for f in found]) + weights[-1]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train_classifier(steps: int = 60, wanted_precision: float = 0.99) -> tuple[np.ndarray, float]:
    """Weights of a multinomial logistic regression, and the confidence below which a family is unknown.

    The confidence is the lowest at which held-out predictions of a family reach the wanted precision.
    """
    examples = training_paragraphs()
    found, truth = [hashed(ngrams(p)) for p, _ in examples], np.array([c for _, c in examples])
    held = len(found) // 5
    table = np.zeros((len(found), FEATURES + 1))
    for row, f in zip(table, found):
        row[f], row[-1] = 1 / max(1, len(f)) ** 0.5, 1
    used = np.flatnonzero(table.any(axis=0))
    table, weights, speed = table[:, used], np.zeros((len(used), len(FAMILIES))), 1e-6
    for _ in range(steps):
        scores = np.exp(table[held:] @ weights)
        miss = np.eye(len(FAMILIES))[truth[held:]] - scores / scores.sum(axis=1, keepdims=True)
        slope = table[held:].T @ miss / len(miss) - 1e-5 * weights
        speed = speed + slope**2
        weights += slope / np.sqrt(speed)
    whole = np.zeros((FEATURES + 1, len(FAMILIES)))
    whole[used] = weights
    chance = class_scores(whole, found[:held])
    guess, sure = chance.argmax(axis=1), chance.max(axis=1)
    named = guess != UNKNOWN
    levels = [t for t in np.linspace(0.3, 0.95, 27)
              if (guess == truth[:held])[named & (sure >= t)].mean() >= wanted_precision]
    return whole, float(levels[0]) if levels else 0.95


def mentions(text: str) -> bool:
    """Whether a text may match ``MENTION``, by plain substring search."""
    lowered = text.lower()
    return any(word in lowered for word in MENTIONS)


def paragraphs_of(text: str) -> list[tuple[int, str]]:
    """Start and text of each paragraph that mentions a licence, with comment marks made of letters blanked out."""
    text = COMMENT_WORD.sub(lambda m: " " * len(m[0]), text)
    starts = [0, *(m.end() for m in BREAK.finditer(text))]
    found = [(start, text[start:end]) for start, end in zip(starts, [*starts[1:], len(text)])]
    return [(start, paragraph) for start, paragraph in found if mentions(paragraph) and MENTION.search(paragraph)]


class LicenceScanner:
    def __init__(self, weights: np.ndarray, least: float):
        self.weights, self.least = weights, least
        self.notices = [[ngrams(n) for n in notices] for notices in NOTICES.values()]
        # N-grams of each notice, and the words it may take up with a few others in between.
        self.widths = [(ngrams(n), len(WORD.findall(n)) * 3 // 2) for notices in NOTICES.values() for n in notices]
        self.widest = max(width for _, width in self.widths)

    def classify(self, paragraph: str) -> tuple[str, float]:
        """Family and probability of one paragraph; ``unknown`` where unsure or unlike every notice of the family."""
        grams = ngrams(paragraph)
        # Words around a notice are not part of it: only n-grams that some notice holds are weighed.
        known = grams & set().union(*(n for notices in self.notices for n in notices))
        chance = class_scores(self.weights, [hashed(known)])[0]
        best = int(chance.argmax())
        alike = 0.0 if best == UNKNOWN else max(
            len(grams & n) / len(n) for n in self.notices[best])
        sure = best != UNKNOWN and chance[best] >= self.least and alike >= 0.5
        return FAMILIES[best if sure else UNKNOWN], float(chance[best])

    def notice_at(self, words: list[str], at: int) -> tuple[int, str, float]:
        """First word, family and probability of the notice that holds word ``at``, or else of one beside it."""
        around, likely = word_ngrams(words), []
        for notice, width in self.widths:
            if 2 * len(around & notice) < len(notice):
                continue
            alike, first = max((len(notice & word_ngrams(words[i:i + width])), i) for i in range(max(0, at - width + 1), at + 1))
            if 2 * alike >= len(notice):
                end = min(first + width, len(words))
                while len(notice & word_ngrams(words[first:end - 1])) == alike:
                    end -= 1
                while len(notice & word_ngrams(words[first + 1:end])) == alike:
                    first += 1
                likely.append((first <= at < end, alike / len(notice), first, end))
        for _, _, first, end in sorted(likely, reverse=True):
            family, chance = self.classify(" ".join(words[first:end]))
            if family != "unknown":
                return first, family, chance
        return at, "unknown", self.classify(" ".join(words[max(0, at - 8):at + 9]))[1]

    def families_of(self, paragraph: str) -> list[tuple[int, str, float]]:
        """Start, name and probability of each family that a paragraph mentions, where it does so first."""
        found, judged = {}, {}
        for m in MENTION.finditer(paragraph):
            near = list(WORD.finditer(paragraph, max(0, m.start() - REACH), m.end() + REACH))
            at = max(0, bisect_right([w.start() for w in near], m.start()) - 1)
            near, at = near[max(0, at - self.widest):at + self.widest], min(at, self.widest)
            words = tuple(w[0].lower() for w in near)
            if (words, at) not in judged:
                judged[words, at] = self.notice_at(list(words), at)
            first, family, chance = judged[words, at]
            found.setdefault(family, (near[first].start(), family, chance))
        return sorted(found.values())

    def scan(self, text: str | None) -> list[dict]:
        if not text or not mentions(text):
            return []
        return [{"start": start + first, "family": family, "probability": chance}
                for start, paragraph in paragraphs_of(text) for first, family, chance in self.families_of(paragraph)]


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence paragraphs of every whole text.

    Returns the id, ``paragraphs`` (start in code points, family and probability
    of each family that a paragraph mentions, at its first notice there) and
    ``licences``, the distinct known families in order of name. Null and empty
    texts have none.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_classifier())

    def make():
        scanner = LicenceScanner(*model.value)
        return lambda texts: [[scanner.scan(t) for t in texts]]

    found = map_texts(docs, "paragraphs array<struct<start: long, family: string, probability: double>>", make, id_col, text_col)
    families = F.array_sort(F.array_distinct(F.col("paragraphs.family")))
    return found.withColumn("licences", F.array_remove(families, "unknown"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence paragraphs and families of every document."""
    return scan_licences(read_table(spark, folder, "documents"))
