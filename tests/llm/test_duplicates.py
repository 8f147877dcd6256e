"""Similar documents, repeated strings and near vectors against brute force."""

from __future__ import annotations

import random

import numpy as np

from crawlframe.llm.components import connected_components
from crawlframe.llm.jaccard_join import keep_one_per_group, similar_documents
from crawlframe.llm.near_vectors import divide, near_vectors
from crawlframe.llm.repeats import remove_repeats
from tests.llm.samples import ODD, changed, documents, prose


def components(ids, linked) -> dict:
    """Smallest id reachable from each id, by comparing all pairs."""
    group = {i: i for i in ids}
    for _ in ids:
        before = dict(group)
        for a in ids:
            for b in ids:
                if a < b and linked(a, b):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group
    return group


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.id: r.component_id for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_similar_documents_match_all_pairs(spark):
    base, other = prose(90, 5), prose(12, 6)
    texts = ODD + [changed(base, n, n) for n in range(18, 75, 3)] + [changed(other, 12, n) for n in range(8)] + [base, base + " end"]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in similar_documents(docs, words=3, percent=80).collect()}
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        sets[i * 3 + 1] = {tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    expected = components(list(sets), lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    kept = keep_one_per_group(docs, words=3, percent=80)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, c in expected.items() if i == c}


def test_repeated_strings_match_a_scan_of_all_strings(spark):
    rng, base = random.Random(2), prose(400, 9)
    parts = [base[rng.randrange(1500):][:rng.randrange(40, 500)] for _ in range(30)]
    texts = ODD + ["x" * 99, "y" * 100, "y" * 101, "é" * 130, base, *parts, "new " + parts[3] + " words " + parts[4]]
    found = {r.doc_id: r for r in remove_repeats(documents(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = np.zeros(len(data), dtype=bool)
        for start in range(len(data) - 99):
            if data[start:start + 100] in seen:
                covered[start:start + 100] = True
            seen.add(data[start:start + 100])
        row = found[i * 3 + 1]
        assert row.n_bytes == len(data)
        assert bytes(row.kept) == bytes(b for b, gone in zip(data, covered) if not gone)
        assert sum(s.end - s.start for s in row.removed) == covered.sum()


def test_repeated_rows_are_one_document_for_repeated_strings(spark):
    once = documents(spark, [prose(60, 1), prose(60, 2) + prose(60, 1), "short"])
    no_id = spark.createDataFrame([(None, prose(60, 1), "en", "web", 1, True, "x", 5)], once.schema)
    found = sorted(remove_repeats(once.union(once).union(no_id)).collect())
    assert found == sorted(remove_repeats(once).collect())
    assert [len(r.removed) for r in found] == [0, 1, 0]


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 24))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.normal(size=24) * (0.05 + 0.1 * (i % 5))], i % 2) for i in range(150)]
    rows += [(200 + i, rows[0][1], 0) for i in range(20)]
    rows += [(300, None, 0), (301, [0.0] * 24, 0), (302, [], 0), (303, [float("nan")] * 24, 0), (304, rows[0][1], None),
             (305, [None] * 24, 0), (306, [2 * x for x in rows[0][1]], 0), (307, [1.0, 2.0], 0)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows
            if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    label = {i: tag for i, _, tag in rows}

    def linked(a, b):
        return a in unit and b in unit and label[a] == label[b] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.93

    expected = components([r[0] for r in rows], linked)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_links for i, r in found.items()} == {a: sum(linked(a, b) for b in expected if a != b) for a in expected}


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    assert similar_documents(none).count() == remove_repeats(none).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_near_vectors_of_a_large_label_are_found_in_their_cells(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(6000, 32))
    near = base[:3000] + rng.normal(size=(3000, 32)) * rng.uniform(0.05, 0.3, size=(3000, 1))
    data = np.concatenate([base, near])
    assert divide(len(data), 0.97)[0] > 0
    rows = [(i, v.tolist(), 1) for i, v in enumerate(data)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in near_vectors(vectors, 0.97).collect()}
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.97).sum(axis=1) - 1
    assert expected.sum() > 2000
    missed = sum(abs(found[i] - n) for i, n in enumerate(expected))
    assert missed <= 2 and all(found[i] <= n for i, n in enumerate(expected))


def test_repeated_rows_are_no_links_of_themselves(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (None, [1.0, 0.0], 0), (3, [0.0, 1.0], 0), (3, [0.0, 1.0], 0)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (3, 0, 3, True),
                                                  (None, 0, None, True)]
