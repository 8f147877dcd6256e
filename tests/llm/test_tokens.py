"""Encoding, decoding and token counts against the tokenizer libraries."""

from __future__ import annotations

import os

import numpy as np
import pytest

from crawlframe.llm import bpe
from crawlframe.llm.bpe import encode_documents, merge_long, merge_parts
from crawlframe.llm.token_counts import count_tokens, prefix_token_counts, truncate_to_budget
from tests.llm.samples import ODD, documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names the folder of tokenizer files")


def test_encoding_and_decoding_match_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in encode_documents(documents(spark, ODD), path).collect()}
    assert len(found) == len(ODD)
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i * 3 + 1].ids, dtype="<u4").tolist() == ids
        assert found[i * 3 + 1].decoded == library.decode(ids, skip_special_tokens=False)


def test_frequent_words_are_merged_once(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_WORDS", 8)
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = bpe.WordEncoder(f.read())
    learned, learn = [], encoder.learn
    monkeypatch.setattr(encoder, "learn", lambda chunks: learned.extend(chunks) or learn(chunks))
    first = encoder.encode(["often madeup0"])
    for i in range(1, 40):
        encoder.encode([f"often madeup{i}"])
    assert learned.count(b"often") == 1 and len(learned) == 41
    assert len(encoder.known) + len(encoder.older) <= 10
    assert encoder.encode(["often madeup0"]) == first


def test_scans_and_heap_merge_alike():
    ranks = {("a", "b"): 3, ("ab", "a"): 1, ("b", "a"): 2, ("a", "a"): 0, ("aa", "b"): 5}
    for text in ("abaab" * 3, "aaaa", "b", "bababa", "aab" * 9):
        rank = lambda a, b: ranks.get((a, b), float("inf"))
        assert merge_long(list(text), rank) == merge_parts(list(text), rank)


def test_prefix_counts_match_the_library(spark):
    import sentencepiece

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = documents(spark, ODD)
    totals = {r.doc_id: r for r in count_tokens(docs, path, limit=20).collect()}
    tables = {r.doc_id: r.prefix_tokens for r in prefix_token_counts(docs, path).collect()}
    cut = {r.doc_id: r for r in truncate_to_budget(docs, path, budget=20).collect()}
    for i, text in enumerate(ODD):
        text, key = text or "", i * 3 + 1
        expected = [len(library.encode(text[:end])) for end in range(len(text) + 1)]
        assert tables[key] == expected
        assert (totals[key].n_tokens, totals[key].n_bytes) == (expected[-1], len(text.encode()))
        assert totals[key].over_limit == (expected[-1] > 20)
        assert cut[key].keep_chars == max(end for end, count in enumerate(expected) if count <= 20)
        assert cut[key].kept_text == text[:cut[key].keep_chars]


def test_empty_table(spark):
    none = documents(spark, ["x"]).limit(0)
    assert encode_documents(none, os.path.join(FOLDER, "word_bpe_49k.json")).count() == 0
    assert count_tokens(none, os.path.join(FOLDER, "piece_bpe_32k.model"), 5).count() == 0
