"""Byte-pair encoding and decoding of documents with a word-based vocabulary.

A word is held as two contiguous arrays: its parts, and the merge rank of each
adjacent pair. Encoding scans the ranks for the minimum, deletes that boundary
and refreshes the two neighbouring ranks until no pair can merge. Words are
short, so these scans beat any linked structure; runs of more than
``LONG_WORD`` symbols go through a heap of the same ranks instead, which keeps
a text without spaces from taking quadratic time.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.batches import map_texts, ship_by_value
from crawlframe.tables import read_table

ship_by_value(__name__)

NEVER = float("inf")
NO_RANK = np.iinfo(np.int32).max
LONG_WORD = 200
ROWS_AT_ONCE = 8192
CACHED_WORDS = 600_000


def merge_parts(parts: list[str], rank: Callable[[str, str], float]) -> list[str]:
    """Merge adjacent parts by lowest rank, leftmost first, until no pair has a rank."""
    if len(parts) > LONG_WORD:
        return merge_long(parts, rank)
    ranks = [rank(a, b) for a, b in zip(parts, parts[1:])]
    while ranks:
        low = min(ranks)
        if low == NEVER:
            break
        i = ranks.index(low)
        parts[i] += parts.pop(i + 1)
        del ranks[i]
        if i:
            ranks[i - 1] = rank(parts[i - 1], parts[i])
        if i < len(ranks):
            ranks[i] = rank(parts[i], parts[i + 1])
    return parts


def merge_long(parts: list[str], rank: Callable[[str, str], float]) -> list[str]:
    """The same merges for a long run of symbols, with a heap of pairs instead of scans."""
    size = len(parts)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := rank(a, b)) != NEVER]
    heapq.heapify(heap)
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if parts[i] != left or j >= size or parts[j] != right:
            continue  # one of the two has been merged since
        parts[i], parts[j] = left + right, None
        after[i] = after[j]
        if after[i] < size:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < size and (r := rank(parts[a], parts[b])) != NEVER:
                heapq.heappush(heap, (r, a, parts[a], parts[b]))
    return [p for p in parts if p is not None]


class WordEncoder:
    """Encodes texts with a tokenizer file whose pre-tokenizer never joins across white space.

    ASCII white space separates chunks; each is normalised and split into words
    by the tokenizer's own rules. The ids of recent chunks are remembered, and
    the new words of a slice are merged side by side, one row of parts and one
    row of ranks per word.
    """

    def __init__(self, definition: str):
        import regex
        from tokenizers import Tokenizer

        parsed = json.loads(definition)
        model = parsed["model"]
        self.rules = Tokenizer.from_str(definition)
        self.plain_words = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.vocab = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: i for i, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.token_of = {i: t for t, i in (self.vocab | self.special).items()}
        # Chunks met since the last change of generation, and those of the generation before.
        self.known: dict[bytes, tuple[bytes, str]] = {}
        self.older: dict[bytes, tuple[bytes, str]] = {}
        # Pairs of ids in ascending order, with the rank of each, for lookups of many pairs at once.
        keys = np.array([self.vocab[a] << 32 | self.vocab[b] for a, b in pairs], dtype=np.int64)
        self.pair_ranks = np.argsort(keys).astype(np.int32)
        self.pair_keys = keys[self.pair_ranks]
        self.merged_id = np.array([self.vocab[a + b] for a, b in pairs], dtype=np.int64)

    def words_of(self, chunk: str) -> list[str | int]:
        """The words of a chunk in the vocabulary's alphabet; special tokens as their ids."""
        if chunk.isascii() and chunk.isprintable() and "<|" not in chunk:
            return self.plain_words(chunk.lower())
        words: list[str | int] = []
        for piece in self.special_split.split(chunk) if self.special else [chunk]:
            if piece in self.special:
                words.append(self.special[piece])
            elif piece:
                clean = self.rules.normalizer.normalize_str(piece)
                words += [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(clean)]
        return words

    def symbols(self, word: str) -> list[int]:
        """Ids of a word's symbols; those outside the vocabulary are left out."""
        found = [*map(self.vocab.get, word[:-1]), self.vocab.get(word[-1] + self.suffix)]
        return [i for i in found if i is not None] if None in found else found

    def rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)

    def merge_rows(self, parts: np.ndarray) -> np.ndarray:
        """Merge many words at once; ``parts`` holds one word per row, filled up with -1."""
        done = np.full_like(parts, -1)
        rows, columns = np.arange(len(parts)), np.arange(parts.shape[1])
        ranks = np.full(parts.shape, NO_RANK, dtype=np.int32)
        ranks[:, :-1] = self.rank_pairs(parts[:, :-1], parts[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            low = ranks[np.arange(len(rows)), at]
            live = low != NO_RANK
            done[rows[~live]] = parts[~live]
            rows, parts, ranks, at, low = rows[live], parts[live], ranks[live], at[live], low[live]
            own, behind = np.arange(len(rows)), columns > at[:, None]
            # Delete the boundary: everything behind it moves up by one.
            parts[:, :-1] = np.where(behind[:, :-1], parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(behind[:, :-1], ranks[:, 1:], ranks[:, :-1])
            parts[:, -1], ranks[:, -1] = -1, NO_RANK
            parts[own, at] = self.merged_id[low]
            # Refresh the ranks of the two pairs that the new part belongs to.
            ranks[own, at] = self.rank_pairs(parts[own, at], parts[own, np.minimum(at + 1, len(columns) - 1)])
            inner = at > 0
            ranks[own[inner], at[inner] - 1] = self.rank_pairs(parts[own[inner], at[inner] - 1], parts[own[inner], at[inner]])
        return done

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of distinct words, merged in blocks of similar length; long runs one by one."""
        found: dict[str, bytes] = {}
        short: list[tuple[str, list[int]]] = []
        for word in words:
            symbols = self.symbols(word)
            if len(symbols) > LONG_WORD:
                merged = merge_parts([self.token_of[i] for i in symbols], lambda a, b: self.ranks.get((a, b), NEVER))
                found[word] = np.array([self.vocab[p] for p in merged], dtype="<u4").tobytes()
            else:
                short.append((word, symbols))
        short.sort(key=lambda pair: len(pair[1]))
        for start in range(0, len(short), ROWS_AT_ONCE):
            block = short[start:start + ROWS_AT_ONCE]
            width = max(2, len(block[-1][1]) + 1)
            parts = np.full((len(block), width), -1, dtype=np.int64)
            sizes = np.array([len(symbols) for _, symbols in block])
            parts[np.arange(width) < sizes[:, None]] = [i for _, symbols in block for i in symbols]
            merged = self.merge_rows(parts)
            kept = merged >= 0
            ends = np.cumsum(kept.sum(axis=1)) * 4
            data, begin = merged[kept].astype("<u4").tobytes(), 0
            for (word, _), end in zip(block, ends.tolist()):
                found[word] = data[begin:end]
                begin = end
        return found

    def learn(self, chunks: set[bytes]) -> dict[bytes, tuple[bytes, str]]:
        """Ids and decoded text of chunks not seen before."""
        split = {chunk: self.words_of(chunk.decode()) for chunk in chunks}
        ids = self.encode_words(list({w for words in split.values() for w in words if isinstance(w, str)}))
        out, token_of = {}, self.token_of.__getitem__
        for chunk, words in split.items():
            if len(words) == 1 and isinstance(words[0], str):
                data = ids[words[0]]
            else:
                data = b"".join([ids[w] if isinstance(w, str) else w.to_bytes(4, "little") for w in words])
            out[chunk] = data, " ".join(map(token_of, memoryview(data).cast("I")))
        return out

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[str]]:
        """Ids of each text as little-endian unsigned 32-bit integers, and the text they decode to."""
        chunked = [(text or "").encode().split() for text in texts]
        if len(self.known) >= CACHED_WORDS // 2:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        fresh = {chunk for chunks in chunked for chunk in chunks if chunk not in known}
        known |= {chunk: older[chunk] for chunk in fresh if chunk in older}
        known |= self.learn({chunk for chunk in fresh if chunk not in older})
        found = [[pair for chunk in chunks if (pair := known[chunk])[0]] for chunks in chunked]
        for chunk in [c for chunks in chunked if len(chunks) < 64 for c in chunks if len(c) > LONG_WORD]:
            known.pop(chunk, None)
        return [b"".join([p[0] for p in pairs]) for pairs in found], [" ".join([p[1] for p in pairs]) for pairs in found]


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns the id column, ``ids`` (binary: little-endian unsigned 32-bit token
    ids) and ``decoded`` (the text of those ids). Null and empty texts have no
    ids and decode to the empty string; every input row gives one row. The
    tokenizer file is read once, here, and sent to the workers.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def make():
        encoder = WordEncoder(definition.value)
        return encoder.encode

    return map_texts(docs, "ids binary, decoded string", make, id_col, text_col)


def token_digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Token count and SHA-256 digests of ids and decoded text, to compare encodings without storing them."""
    return encoded.select(
        id_col, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digest of every document's word-level encoding and of its decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(encode_documents(read_table(spark, folder, "documents"), path))
