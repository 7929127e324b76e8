"""Collocations, ranked search and vector search against brute force."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from moodrank.llm import lexical, phrases, pivots

from .conftest import invented_text

ODD = [None, "", " \t ", ".;:", "one", "one one", "x " * 3000, "A b\tC. a b c; a b c", "\x1f a\x1fb é É"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_collocations(rows, longest, least, covered, top):
    counts, total, out = {}, Counter(), []
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        often = {g: n for g, n in own.items() if len(g) > 1 and n >= least}
        dropped = {g[i : i + k] for g, n in often.items() for k in range(2, len(g)) for i in range(len(g) - k + 1) if 100 * n >= covered * often[g[i : i + k]]}
        scored = []
        for g, n in often.items():
            if g not in dropped:
                score, cut = min((10**6 * n * n // (own[g[:k]] * own[g[k:]]), k) for k in range(1, len(g)))
                scored.append((-score, -n, " ".join(g).encode(), own[g[:cut]], own[g[cut:]]))
        out += [(lang, i + 1, p.decode(), -n, left, right, total[lang], -s) for i, (s, n, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_equal_brute_force(spark, rng, longest):
    passage = invented_text(rng, 60)
    rows = [(rng.choice(["aa", "bb", None]), f"{invented_text(rng, 40)}, {passage if i % 3 == 0 else 'ka lo mi tu.'} Ka lo") for i in range(60)]
    rows += [("aa", text) for text in ODD] + [("empty", None)] + [rows[0]] * 5
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, phrase string, n int")
    found = phrases.collocations(spark, docs, longest, least=4, covered=50, top=40)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, longest, 4, 50, 40)
    assert phrases.collocations(spark, docs.limit(0)).count() == 0


def test_chunks_hold_every_phrase_once(rng):
    import pyarrow as pa

    text = invented_text(rng, 3000)
    _, chunks, goes_on = phrases.parse(pa.array([text]), 3)
    found, counts, _ = phrases.count_phrases(chunks, np.ones(len(chunks), dtype=np.int64), goes_on, 3)
    words = text.split()
    assert len(chunks) > 100
    assert dict(zip(found.to_pylist(), counts.tolist())) == Counter(" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(3001 - k))


def plain_ranking(docs, items, top):
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(d, Counter(word.findall(lower(t)))) for d, t in docs]
    n, total = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    spread, out = Counter(w for _, c in held for w in c), []
    for item, terms in items.items():
        scores = []
        for d, c in held:
            length = 10 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * spread[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * length)) for w in set(word.findall(lower(terms))) if c[w])
            scores += [(-score, d)] if score else []
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


def test_ranked_documents_equal_brute_force(spark, rng, monkeypatch):
    docs = [(i, invented_text(rng, rng.randint(1, 60))) for i in range(700)]
    docs += [(1000 + i, docs[0][1]) for i in range(90)] + [(2000 + i, t) for i, t in enumerate(ODD)] + [docs[5]]
    items = [(f"q{i}", invented_text(rng, rng.randint(1, 12))) for i in range(12)] + [("copy", docs[0][1]), ("none", None), ("new", "zzz"), (None, "ka lo")]
    rows = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, item_id string, score int")
    queries = spark.createDataFrame([(*i, 1) for i in [*items, ("copy", "Ka")]], "item_id string, text string, doc_id int")
    expected = plain_ranking(docs, {i: f"{t or ''} {'Ka' if i == 'copy' else ''}" for i, t in items}, 10)
    for part in (lexical.PART_BYTES, 200):
        monkeypatch.setattr(lexical, "PART_BYTES", part)
        assert sorted(map(tuple, lexical.best_documents(spark, rows, queries).collect()), key=str) == expected
    assert lexical.best_documents(spark, rows.limit(0), queries).count() == 0
    assert lexical.best_documents(spark, rows, queries.limit(0)).count() == 0


def test_tree_leaves_out_hopeless_branches(rng):
    topics = [rng.randrange(20) for _ in range(20_000)]  # each with ten terms of its own
    terms = [sorted(10 * t + k for k in rng.sample(range(10), rng.randint(1, 6))) for t in topics]
    starts = np.cumsum([0, *map(len, terms)])
    counts = np.array([rng.randint(1, 3) for _ in range(starts[-1])])
    tree = lexical.DocumentTree(np.arange(len(terms)), np.full(len(terms), 100), starts, np.concatenate(terms), counts, 200, 10)
    best = []
    read = tree.search(np.array([31, 34, 37]), np.array([500, 900, 1500]), best, 10)
    assert read < len(tree.nodes) / 10
    weights, scores = {31: 500, 34: 900, 37: 1500}, []
    for d, own in enumerate(terms):
        values = [weights.get(t, 0) * (10**9 * int(n) // (1000 * int(n) + 800)) for t, n in zip(own, counts[starts[d] :])]
        scores.append((-sum(values), d))
    assert sorted((-s, -d) for s, d in best) == sorted(scores)[:10]


def test_largest_products_equal_brute_force(spark, rng, monkeypatch):
    numbers = np.random.default_rng(3)
    centres = numbers.normal(0, 60, (12, 8))
    rows = [(i, (centres[i % 12] + numbers.normal(0, 4, 8)).astype(int).tolist()) for i in range(1500)]
    rows += [(3000 + i, rows[7][1]) for i in range(200)] + [(4000, None), (4001, []), (4002, [1, None]), (4003, [5, 6]), (4004, [7, 8]), (None, rows[0][1]), rows[3], (4005, [0] * 8), (4006, [2**30] * 8)]
    vectors = spark.createDataFrame([(*r, 1, "clash") for r in rows], "vec_id long, vector array<long>, pivot int, score string")
    own = [(i, v) for i, v in rows if i is not None and v and None not in v]
    expected = []
    for q, v in dict(x for x in own if x[0] % 20 == 3 or x[0] > 3990).items():
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in own if len(w) == len(v) and i != q)
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    queries = vectors.filter("vec_id % 20 = 3 or vec_id > 3990")
    for cells in (pivots.PART_CELLS, 300):
        monkeypatch.setattr(pivots, "PART_CELLS", cells)
        found = pivots.top_products(spark, vectors, queries, k=5, annulus=50)
        assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert pivots.top_products(spark, vectors.limit(0), queries).count() == 0
    assert pivots.top_products(spark, vectors, queries.limit(0)).count() == 0


def test_far_annuli_are_not_searched():
    numbers = np.random.default_rng(5)
    centres = numbers.normal(0, 500, (20, 6)).astype(np.int64)
    group = np.repeat(np.arange(20), 300)
    rows = (centres[group] + numbers.integers(-5, 6, (6000, 6))).astype(float)
    away = pivots._distances(rows, centres)
    order = np.lexsort((away.min(axis=1), away.argmin(axis=1)))
    search = pivots.Search(np.array([-1]), centres[:1].astype(float), centres.astype(float), 10)
    search.expand(order, rows[order], away.argmin(axis=1)[order], away.min(axis=1)[order], 100)
    assert search.compared < 3000
    assert set(search.settle()[2]) == set(sorted(range(6000), key=lambda i: (-rows[i] @ centres[0], i))[:10])


def test_scaling_rounds_down_and_refuses_what_is_not_finite(spark):
    rows = spark.createDataFrame([([0.5, -0.01],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([],)], "v array<float>")
    assert [r[0] for r in rows.select(pivots.scaled("v", 64)).collect()] == [[32, -1], None, None, None, None, []]
