"""Counts that describe how a text is written: words, symbols, repeated lines and passages."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from crawlframe.llm.batches import map_texts, ship_by_value

ship_by_value(__name__)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = bytes(range(65, 91))
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_capitals", "n_marks", "n_distinct_words")
MIXERS = np.random.default_rng(8).integers(0, 2**63, WINDOW, dtype=np.uint64) * 2 + 1


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of eight words that the text holds twice or more, the first run included."""
    n = len(words)
    if n <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    runs = sum(hashes[i:n - WINDOW + 1 + i] * MIXERS[i] for i in range(WINDOW))
    order = runs.argsort()
    same = np.flatnonzero(runs[order[1:]] == runs[order[:-1]])
    if not len(same):
        return 0
    starts = np.unique(np.concatenate([order[same], order[same + 1]]))
    edges = np.zeros(n + 1, dtype=np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((edges.cumsum() > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts of ``COUNTS`` for one whole text; all zero for null."""
    if not text:
        return (0,) * len(COUNTS)
    data = text.encode()
    words = data.split()  # splits bytes at ASCII white space only
    blanks = len(data) - len(data.translate(None, WHITE_SPACE))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - blanks, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), len(data) - len(data.translate(None, CAPITALS)), text.count("!"),
            len(set(words)))


def document_stats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """One row of counts per document, computed over its whole text, with the string columns of ``extra``."""
    schema = ", ".join([*(f"{name} long" for name in COUNTS), *(f"{name} string" for name in extra)])

    def make():
        return lambda texts, *more: (*np.array([text_counts(t) for t in texts], dtype=np.int64).T, *more)

    return map_texts(docs, schema, make, id_col, text_col, extra)
