"""Learned operators: exact sums against enumeration, and accuracy on texts held out."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from moodrank.llm import language, lm, quality, toxicity, vectors

from .conftest import invented_text


def test_likelihood_sums_every_segmentation(pieces_file):
    pieces = language.Pieces.load(pieces_file)
    chances = np.random.default_rng(1).dirichlet(np.ones(pieces.count), 2).T
    names = {}

    def walk(node, prefix):
        for byte in range(1, 256):
            to = int(pieces.step(np.array([node]), np.array([byte]))[0])
            if to:
                if pieces.piece[to] >= 0:
                    names[prefix + bytes([byte])] = pieces.piece[to]
                if len(prefix) < 6:
                    walk(to, prefix + bytes([byte]))

    walk(1, b"")
    found, _ = language.word_likelihoods(pieces, chances, pa.array(["the", "ñu"]))
    for word, row in zip((b" the", " ñu".encode()), found):
        total = np.zeros(2)
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(word)]
            parts = [word[a:b] for a, b in zip([0, *ends], ends)]
            if all(p in names for p in parts):
                total += np.prod([chances[names[p]] for p in parts], axis=0)
        assert row == pytest.approx(np.log(total))


def test_long_words_are_summed_whole(pieces_file, monkeypatch):
    pieces = language.Pieces.load(pieces_file)
    chances = np.random.default_rng(2).dirichlet(np.ones(pieces.count), 3).T
    words = pa.array(["internationalisation" * 2, "ab" * 60, "short", "überraschungen" * 5])
    found, _ = language.word_likelihoods(pieces, chances, words)
    monkeypatch.setattr(language, "WORD_BYTES", 200)  # sums that still fit the range of doubles
    assert found == pytest.approx(language.word_likelihoods(pieces, chances, words)[0])


def test_languages_of_held_out_texts(spark, rng, pieces_file):
    rows = [(i, invented_text(rng, 30, lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    model = language.fit(spark, spark.createDataFrame(rows + [(500, None, "aa"), (501, "x", None)], "doc_id long, text string, lang string"), pieces_file)
    tests = [(i, invented_text(rng, 12, lang), lang) for i, lang in enumerate(["aa", "bb"] * 20)] + [(90, None, None), (91, "", None), (92, "12 !", None), (93, "ka" * 50_000, "aa")]
    found = language.identify(spark, spark.createDataFrame(tests, "doc_id long, text string, lang string"), model).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: lang or "und" for i, _, lang in tests}
    assert all(0 <= r["score"] <= 1 for r in found)
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.identify(spark, nothing, language.fit(spark, nothing, pieces_file)).count() == 0


def test_quality_of_held_out_texts(spark, rng):
    def rows(n, start):  # made-up good texts, and bad ones of shouted words
        return [(start + i, invented_text(rng, 40) if i % 4 else invented_text(rng, 40).upper().replace(" ", "!! "), int(i % 4 > 0)) for i in range(n)]

    schema = "doc_id long, text string, label int"
    model = quality.fit(spark, spark.createDataFrame(rows(200, 0) + [(900, None, 0), (901, "x", None)], schema))
    tests = rows(80, 1000)
    found = {r["doc_id"]: r["score"] for r in quality.rate(spark, spark.createDataFrame([*tests, (5000, None, 1), (5001, "", 1)], schema), model).collect()}
    assert min(found[i] for i, _, y in tests if y) > 0.5 > max(found[i] for i, _, y in tests if not y)
    assert found[5000] == found[5001] and 0 <= found[5000] <= 1


def test_lexicon_equals_edit_distance(rng):
    terms = {"nasty": 2.0, "vile": 3.0, "rot*": 1.5}
    lexicon = toxicity.Lexicon(terms)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = _next(row, i, x, b)
        return row[-1]

    def _next(row, i, x, b):
        out = [i]
        for j, y in enumerate(b, 1):
            out.append(min(out[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        return out

    words = ["nasty", "nast", "nassty", "masty", "nsty", "vile", "vole", "rotten", "rot", "ro", "", "xnasty", "ansty", "nastyyy"]
    words += ["".join(rng.choices("nasty", k=rng.randint(3, 7))) for _ in range(300)]
    for word in words:
        near = 2.0 if word == "nasty" else 1.0 if distance(word, "nasty") == 1 else 0.0
        assert lexicon.weight(word) == max(near, 3.0 if word == "vile" else 0.0, 1.5 if word.startswith("rot") else 0.0), word


def test_toxic_texts_held_out_and_misspelled(spark, rng):
    bad = ["grubwort", "zornling", "miefkopf"]  # made-up insults

    def rows(n, start, spell=lambda w: w):
        out = []
        for i in range(n):
            words = invented_text(rng, 30).split()
            for _ in range(4 if i % 3 == 0 else 0):
                words.insert(rng.randrange(len(words)), spell(rng.choice(bad)))
            out.append((start + i, " ".join(words), int(i % 3 == 0)))
        return out

    schema = "doc_id long, text string, label int"
    model = toxicity.fit(spark, spark.createDataFrame(rows(300, 0) + [(900, None, 0), (901, "x", None)], schema))
    tests = rows(60, 1000) + rows(60, 2000, lambda w: w[:3] + "x" + w[4:])
    found = {r["doc_id"]: r["score"] for r in toxicity.rate(spark, spark.createDataFrame([*tests, (5000, None, 0)], schema), model).collect()}
    assert min(found[i] for i, _, y in tests if y) > 0.5 > max(found[i] for i, _, y in tests if not y)
    assert found[5000] < 0.5


def test_language_model_sums_to_one_and_knows_its_corpus(spark, rng):
    docs = [(i, invented_text(rng, 40)) for i in range(80)] + [(80, None), (81, ""), (82, "ab ab AB")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    model = lm.fit(spark, table)
    automaton = lm.Automaton(model.arcs.toArrow())
    contexts = [b"", b"k", b"ka", b"lomi", b"zzz"]
    for before in contexts:
        high = sum(b << 8 * (i + 1) for i, b in enumerate(reversed(before[-5:])))
        assert (10 ** automaton.weights(np.array([high | b for b in range(256)]))).sum() == pytest.approx(1)
    other = [(1000, invented_text(rng, 40)), (1001, invented_text(rng, 40, "bb")), (1002, None)]
    found = {r["doc_id"]: r for r in lm.score(spark, spark.createDataFrame(other, "doc_id long, text string"), model).collect()}
    assert found[1000]["score"] > found[1001]["score"]
    counts = {}
    for _, text in docs:
        for word in [*(text or "").lower().split(), None]:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, text in other:
        own = [*(text or "").lower().split(), None]
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(own), sum(w in counts for w in own))
        assert found[i]["base_score"] == pytest.approx(sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own))


def test_language_model_beats_word_counts_on_unseen_texts(spark, rng):
    made_up = [invented_text(rng, 1) for _ in range(40)]

    def text() -> str:
        at, words = rng.randrange(40), []
        for _ in range(60):
            at = (at + rng.choice([1, 1, 1, 7])) % 40
            words.append(made_up[at])
        return " ".join([*words, invented_text(rng, 1, "bb") + str(rng.random())])

    docs = spark.createDataFrame([(i, text()) for i in range(120)], "doc_id long, text string")
    found = lm.score(spark, docs.filter("doc_id >= 100"), lm.fit(spark, docs.filter("doc_id < 100"))).collect()
    assert len(found) == 20
    for r in found:
        assert r["n_known"] == r["n_tokens"] - 1
        assert r["score"] > r["base_score"]


def test_every_word_has_a_state_however_rare(spark, rng):
    rare = [(f"left{i}", f"right{i}") for i in range(6000)]  # each pair once, none of its words a thousandth of the tokens
    docs = [(i, " ".join(w for pair in rare[i::60] for w in pair)) for i in range(60)]
    model = lm.fit(spark, spark.createDataFrame(docs, "doc_id long, text string"))
    texts = {0: "left7 right7", 1: "left7 right8", 2: "left7 left9"}
    found = {r["doc_id"]: r for r in lm.score(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string"), model).collect()}
    assert found[0]["base_score"] == pytest.approx(found[1]["base_score"])
    assert found[0]["score"] > found[1]["score"] + 3

    automaton, pairs, single = lm.Automaton(model.arcs.toArrow()), Counter(), Counter()
    for _, text in docs:
        words = [None, *text.split(), None]
        pairs.update(zip(words, words[1:]))
        single.update(words[1:])
    kinds = Counter(before for before, _ in pairs)

    def chance(before, word):
        spelling = automaton.spell(pa.array([word]))[0] if word else automaton.weights(np.array([lm.END]))[0]
        alone = (single[word] + len(single) * 10**spelling) / (single.total() + len(single))
        return (pairs[before, word] + kinds[before] * alone) / (single[before] + kinds[before])

    for i, text in texts.items():
        words = [None, *text.split(), None]
        assert found[i]["score"] == pytest.approx(sum(np.log10(chance(*p)) for p in zip(words, words[1:])))


def test_new_words_are_as_likely_as_their_spelling(spark, rng):
    docs = spark.createDataFrame([(i, invented_text(rng, 40)) for i in range(80)], "doc_id long, text string")
    new = [(0, "kalomi kalomitureka"), (1, "kalomi xqzwvkkpjqxzvwq"), (2, "kalomi xqzwvkkpjqxzvwqxqzwvkkpjqxzvwq")]  # made-up gibberish in the last two
    found = {r["doc_id"]: r["score"] for r in lm.score(spark, spark.createDataFrame(new, "doc_id long, text string"), lm.fit(spark, docs)).collect()}
    assert found[0] > found[1] + 5 > found[2] + 10


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF_VECTORS", 100)
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 60)
    make = np.random.default_rng(3)
    points = make.standard_normal((700, 16))
    points[300:500] = points[make.integers(0, 40, 200)] + 0.12 * make.standard_normal((200, 16))
    points[500:560] = points[0]
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 0.0]), (906, [2.0, 0.0])]
    found = {r["vec_id"]: r for r in vectors.link_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [found[i]["n_links"] for i in range(700)] == (near.sum(axis=1) - 1).tolist()
    label = np.arange(700)
    while (low := np.where(near, label, 700).min(axis=1)).tolist() != label.tolist():
        label = low
    assert [found[i]["component_id"] for i in range(700)] == label.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in range(900, 905))
    assert found[906]["component_id"] == 905 and found[905]["n_links"] == 1
