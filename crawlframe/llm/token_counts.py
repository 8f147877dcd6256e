"""Exact token counts at every prefix of a text, from one pass over it.

The last token of an encoded prefix is the one token that ends there and is
compatible with the last token of the prefix before it: the two, encoded
together, stay two. So the count at a prefix is one more than the count where
that token starts, and a table filled from left to right holds the exact count
of every prefix. Questions about truncation and budgets are then lookups.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.batches import map_texts, ship_by_value
from crawlframe.llm.bpe import CACHED_WORDS, LONG_WORD, NEVER, ROWS_AT_ONCE, merge_parts
from crawlframe.tables import read_table

ship_by_value(__name__)

SPACE = "▁"


class PrefixCounter:
    """Counts tokens of a sentencepiece BPE model with byte fallback and no text normalisation.

    No piece continues past a space, so a text is a sequence of independent
    units (spaces, then a word) whose counts add up. Tokens are nodes of a trie
    of all pieces.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(pieces.get_piece_size())
                 if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))]
        self.rank = {pieces.id_to_piece(i): -pieces.get_score(i) for i in plain}
        breaks = "".join(c for c in "\n\t\r" if not any(c in p for p in self.rank))
        self.units = re.compile(f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+|[{breaks}]" if breaks
                                else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, bytes | tuple[int, ...]] = {}
        self.pairs: dict[int, bool] = {}
        self.text_of = ["", *sorted({p[:i] for p in self.rank for i in range(1, len(p) + 1)})]
        self.node = {text: i for i, text in enumerate(self.text_of)}
        self.is_piece = np.array([text in self.rank for text in self.text_of])
        edges = np.array([self.node[t[:-1]] << 21 | ord(t[-1]) for t in self.text_of[1:]], dtype=np.int64)
        order = np.argsort(edges)
        self.edges, self.targets = edges[order], order + 1

    def encode(self, unit: str) -> list[str]:
        get = self.rank.get
        return merge_parts(list(unit), lambda a, b: get(a + b, NEVER))

    def compatible(self, pair: int) -> bool:
        """Whether two tokens, encoded together, stay these two tokens (or one, after nothing)."""
        found = self.pairs.get(pair)
        if found is None:
            if len(self.pairs) >= CACHED_WORDS:
                self.pairs.clear()
            left, right = self.text_of[pair >> 32], self.text_of[pair & 0xFFFFFFFF]
            found = self.pairs[pair] = self.encode(left + right) == ([left, right] if left else [right])
        return found

    def long_unit_counts(self, unit: str) -> tuple[int, ...]:
        """Tokens of each prefix of one unit, by number of characters from 1 on."""
        size, node, is_piece = len(unit), self.node, self.is_piece
        counts, last = [0] * (size + 1), [None] * (size + 1)
        last[0] = 0
        for start in range(size):
            for end in range(start + 1, size + 1):
                token = node.get(unit[start:end])
                if token is None:
                    break
                if last[end] is None and is_piece[token] and self.compatible(last[start] << 32 | token):
                    counts[end], last[end] = counts[start] + 1, token
            if last[start + 1] is None:  # a character without a piece falls back to its UTF-8 bytes
                counts[start + 1], last[start + 1] = counts[start] + len(unit[start].encode()), 0
        return tuple(counts[1:])

    def unit_counts(self, units: list[str]) -> np.ndarray:
        """The same table for many short units at once: one row per unit, one column per prefix."""
        sizes = np.array([len(u) for u in units])
        width = int(sizes.max())
        chars = np.zeros((len(units), width), dtype=np.int64)
        chars[np.arange(width) < sizes[:, None]] = np.frombuffer("".join(units).encode("utf-32-le"), dtype="<u4")
        counts = np.zeros((len(units), width + 1), dtype=np.int32)
        last = np.full((len(units), width + 1), -1, dtype=np.int64)
        last[:, 0] = 0
        for start in range(width):
            rows, node, end = np.flatnonzero(sizes > start), 0, start
            while len(rows):
                edge = node << 21 | chars[rows, end]
                at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
                goes = self.edges[at] == edge
                rows, node, end = rows[goes], self.targets[at[goes]], end + 1
                fits = np.flatnonzero(self.is_piece[node] & (last[rows, end] < 0))
                pairs, which = np.unique(last[rows[fits], start] << 32 | node[fits], return_inverse=True)
                fits = fits[np.array([self.compatible(p) for p in pairs.tolist()], dtype=bool)[which]]
                counts[rows[fits], end], last[rows[fits], end] = counts[rows[fits], start] + 1, node[fits]
                more = sizes[rows] > end
                rows, node = rows[more], node[more]
            bare = np.flatnonzero((sizes > start) & (last[:, start + 1] < 0))
            code = chars[bare, start]
            counts[bare, start + 1] = counts[bare, start] + 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
            last[bare, start + 1] = 0
        return counts[:, 1:]

    def learn(self, units: set[str]) -> None:
        """Fill the tables of units not seen before, in blocks of similar length."""
        short = sorted((u for u in units if len(u) <= LONG_WORD), key=len)
        for start in range(0, len(short), ROWS_AT_ONCE):
            block = short[start:start + ROWS_AT_ONCE]
            table = self.unit_counts(block)
            if table.max() < 256:
                table = table.astype(np.uint8)
                self.known.update((u, row[:len(u)]) for u, row in zip(block, map(bytes, table)))
            else:
                self.known.update((u, tuple(row[:len(u)])) for u, row in zip(block, table.tolist()))

    def parts(self, texts: list[str | None]):
        """For each text the counts of its units, with the space that the model puts before a text."""
        split = [self.units.findall((SPACE + text).replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        known = self.known
        self.learn({unit for units in split for unit in units if unit not in known})
        for units in split:
            yield [known.get(unit) or self.long_unit_counts(unit) for unit in units]

    def prefix_counts(self, texts: list[str | None]) -> list[list[int]]:
        """Tokens of every prefix of each text, by number of characters from 0 on."""
        tables = []
        for parts in self.parts(texts):
            out, total = [], 0
            for counts in parts:
                out += [total + c for c in counts]
                total += counts[-1]
            tables.append([0, *out[1:]])
        return tables

    def totals(self, texts: list[str | None]) -> list[int]:
        """Tokens of each whole text: the last entry of its prefix table."""
        return [sum([counts[-1] for counts in parts]) for parts in self.parts(texts)]


def longest_within(prefix_counts: list[int], budget: int) -> int:
    """Characters of the longest prefix of at most ``budget`` tokens.

    Counts can fall by a token where a longer piece completes, so the smallest
    count from each length on decides, not the first excess.
    """
    lows = list(accumulate(reversed(prefix_counts), min))[::-1]
    return bisect_right(lows, budget) - 1


def _counter(docs: DataFrame, model_file: str):
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    return lambda: PrefixCounter(model.value)


def prefix_token_counts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the exact token count of every prefix of every text.

    Returns the id and ``prefix_tokens``, where element ``i`` is the number of
    tokens of the first ``i`` characters. Null and empty texts store ``[0]``.
    """
    counter = _counter(docs, model_file)

    def make():
        count = counter().prefix_counts
        return lambda texts: [count(texts)]

    return map_texts(docs, "prefix_tokens array<int>", make, id_col, text_col)


def truncate_to_budget(docs: DataFrame, model_file: str, budget: int, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The longest prefix of each text within a token budget: ``n_tokens`` of the whole, ``keep_chars``, ``kept_text``.

    Null texts count 0 tokens and keep the empty text.
    """
    counter = _counter(docs, model_file)

    def make():
        count = counter().prefix_counts

        def apply(texts):
            tables = count(texts)
            ends = [longest_within(table, budget) for table in tables]
            return [table[-1] for table in tables], ends, [(t or "")[:e] for t, e in zip(texts, ends)]
        return apply

    return map_texts(docs, "n_tokens long, keep_chars long, kept_text string", make, id_col, text_col)


def count_tokens(docs: DataFrame, model_file: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size of every whole text in bytes and tokens, and whether it exceeds a token limit.

    The token count is the last entry of the text's prefix table. Null and
    empty texts have 0 bytes and 0 tokens; every input row gives one row.
    """
    counter = _counter(docs, model_file)

    def make():
        totals = counter().totals
        return lambda texts: ([len(t.encode()) if t else 0 for t in texts], totals(texts))

    sizes = map_texts(docs, "n_bytes long, n_tokens long", make, id_col, text_col)
    return sizes.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Bytes, tokens and an over-limit flag for every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), path, limit)
