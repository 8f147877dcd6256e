"""Spelling variants, nearest neighbours and conversation repair against plain brute-force versions."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlframe.llm import spelling
from crawlframe.llm.conversations import repair_conversations
from crawlframe.llm.nearest import nearest_vectors
from crawlframe.llm.spelling import group_variants, word_occurrences
from tests.llm.samples import ODD, documents


# --- spelling variants ---------------------------------------------------------

def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def variants_by_hand(words: list[str | None], min_length: int = 5, min_count: int = 3) -> dict:
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= min_length and c >= min_count}
    letters = "".join(sorted({c for w in n for c in w}))
    near = {w: sorted((v for v in edits(w, letters) if v in n), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= 2 * n[w] else None for w, v in near.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word
    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def variants(df) -> dict:
    rows = df.collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("block", [spelling.BLOCK, 64])
def test_variants_equal_brute_force(spark, monkeypatch, block):
    """Also where one half is shared by more words than a block holds."""
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(2)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(4, 8))) for _ in range(4000)]
    words += ["common" + "".join(rng.choice("abcdeÿ") for _ in range(6)) for _ in range(900)] * 3
    words += ["common"] * 50 + ["comon"] * 20 + ["comn"] * 9 + ["comons"] * 4 + ["a" * 300] * 3 + ["a" * 301] * 7 + [None]
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    assert variants(group_variants(table)) == variants_by_hand(words)


def test_variants_without_words(spark):
    assert group_variants(spark.createDataFrame([], "word string")).count() == 0
    assert group_variants(spark.createDataFrame([("once",), ("several",)], "word string")).count() == 0


def test_word_occurrences_take_whole_texts(spark):
    small = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    texts = [*ODD, "Éa ÉB×c don't naïve-y"]
    want = Counter(w.translate(small) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    assert Counter(r.word for r in word_occurrences(documents(spark, texts)).collect()) == want


# --- nearest neighbours ---------------------------------------------------------

VECTOR = "vec_id long, embedding array<float>, score string, rank int"


def neighbours(spark, rows: list, k: int = 20) -> dict:
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in rows], VECTOR)
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def neighbours_by_hand(rows: list, k: int = 20) -> dict:
    ids, data = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=np.float32).astype(np.float64)
    out = {}
    for i in np.flatnonzero(ids % 20 == 0):
        scores = (data * data[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        out[ids[i]] = [(ids[j], scores[j]) for j in order]
    return out


@pytest.mark.parametrize("spread", [0.0, 0.7])
def test_neighbours_have_high_recall_and_exact_scores(spark, spread):
    """Clusters of near copies, scattered vectors and norms that differ."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    data = np.vstack([centres[rng.integers(0, 30, 1500)] + 0.05 * rng.normal(size=(1500, 24)), rng.normal(size=(1500, 24))])
    data = data / np.linalg.norm(data, axis=1, keepdims=True) * np.exp(spread * rng.normal(size=(3000, 1)))
    rows = [(i, data[i].tolist()) for i in range(3000)]
    got, want = neighbours(spark, rows), neighbours_by_hand(rows)
    assert set(got) == set(want) and all(len(found) == 20 for found in got.values())
    kept = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert kept >= 0.95 * 20 * len(want)
    exact = np.array(data, dtype=np.float32).astype(np.float64)
    assert all(abs(score - exact[q] @ exact[i]) < 1e-9 for q, found in got.items() for i, score in found)


def test_neighbours_of_odd_vectors(spark):
    """Equal vectors tie by id; unusable ones take no part; few rows give few neighbours."""
    same = [(i, [1.0, 2.0]) for i in range(60)]
    odd = [(100, None), (120, []), (140, [0.0, 0.0]), (160, [float("nan"), 1.0]), (180, [None, 1.0]), (200, [1.0]), (220, [float("inf"), 0.0])]
    got = neighbours(spark, [*same, *same[:3], *odd])
    assert {q: [i for i, _ in found] for q, found in got.items()} == {
        0: list(range(1, 21)), 20: list(range(20)), 40: list(range(20))}
    assert neighbours(spark, [(20, [1.0, 0.0]), (7, [-1.0, 0.5])]) == {20: [(7, -1.0)]}
    assert neighbours(spark, [(20, [1.0, 0.0])]) == {} == neighbours(spark, [])


# --- conversations ---------------------------------------------------------------

def repair_by_hand(rows: list[tuple[str, str]]) -> tuple:
    """The cheapest repair among all ways to edit a short, made-up conversation, with up to two insertions."""
    faults, seen = [], set()
    for role, text in rows:
        faults.append("blank" if not text.strip(" \t\n\x0b\x0c\r") else "duplicate" if (role, text) in seen
                      else "truncated" if text.strip()[-1] not in ".!?" else "")
        seen.add((role, text))
    best = None
    for inserts in range(3):
        for order in set(itertools.permutations("M" * len(rows) + "I" * inserts)):
            for plan in itertools.product(*[["Iu", "Ia"] if c == "I" else ["K", "Ru", "Ra", "D"] for c in order]):
                cost, out, at = 0, [], 0
                for step in plan:
                    if step[0] == "I":
                        cost, out = cost + 5, [*out, ({"u": "user", "a": "assistant"}[step[1]], "")]
                        continue
                    (role, text), fault, at = rows[at], faults[at], at + 1
                    if step == "D":
                        cost += 2
                        continue
                    cost += (step != "K") + 5 * (fault == "truncated") + 1000 * (fault in ("blank", "duplicate"))
                    out.append((role if step == "K" else {"u": "user", "a": "assistant"}[step[1]], text))
                if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)):
                    found = (cost, "".join(step[0] for step in plan), out)
                    best = min(best or found, found)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *best


def test_repairs_equal_brute_force(spark):
    """Made-up conversations of up to four messages, in every kind of disorder."""
    rng = random.Random(4)
    given = {i: [(rng.choice(["user", "user", "assistant", "assistant", "system", "tool", ""]),
                  rng.choice(["Yes.", "No!", "Why?", "and then", "so", " \n", "Well. "])) for _ in range(rng.randint(1, 4))]
             for i in range(60)}
    table = spark.createDataFrame([(i, t, role, text, 9) for i, rows in given.items() for t, (role, text) in enumerate(rows)],
                                  "conv_id long, turn long, role string, text string, cost int")
    got = {r.conv_id: (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(m) for m in r.messages])
           for r in repair_conversations(table).collect()}
    assert got == {i: repair_by_hand(rows) for i, rows in given.items()}


def test_repair_of_odd_conversations(spark):
    """Null fields, missing turns, a conversation of many made-up messages, and none at all."""
    schema = "conv_id long, turn long, role string, text string"
    long = [(3, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(5000)]
    rows = [(1, 7, "assistant", "Hello."), (1, None, "user", "Hi!"), (1, 3, None, None), (2, None, None, None), *long]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, schema).repartition(5)).collect()}
    assert (got[1].gaps, got[1].blank, got[1].illegal, got[1].audit) == (3, 1, 2, "KDK")
    assert (got[2].gaps, got[2].audit, got[2].messages) == (0, "D", [])
    assert (got[3].gaps, got[3].cost, got[3].audit, len(got[3].messages)) == (0, 0, "K" * 5000, 5000)
    assert repair_conversations(spark.createDataFrame([], schema)).count() == 0
