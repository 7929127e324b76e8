"""Near duplicates, benchmark passages and the URL filter against brute force."""

import re
import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from moodrank.llm import decontaminate, hosts, simhash
from moodrank.llm.components import components

from .conftest import invented_text

DOCS = "doc_id long, text string, fp string, key int"


def least_reachable(ids, linked):
    """Smallest id reachable by links, by plain search."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chain_star_and_pair(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 5), (5, 7), (3, 3)]
    found = {r["id"]: r["component"] for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    expected = least_reachable({x for p in links for x in p}, links)
    del expected[3]
    assert found == expected
    assert components(spark, spark.createDataFrame([], "a long, b long")).count() == 0


def test_golay_keys_meet_within_three_bits(rng):
    fps = np.array([rng.getrandbits(64) for _ in range(400)], dtype=np.uint64)
    near = fps.copy()
    for i in range(len(near)):
        for bit in rng.sample(range(64), rng.randint(0, 3)):
            near[i] ^= np.uint64(1 << bit)
    own, other = defaultdict(set), defaultdict(set)
    for store, values in ((own, fps), (other, near)):
        for key, i in zip(*simhash.golay_keys(values)):
            store[i].add(key)
    assert all(own[i] & other[i] for i in range(len(fps)))


def test_near_duplicates_equal_brute_force(spark, rng):
    texts = [invented_text(rng, 60) for _ in range(60)]
    for k in range(60):  # near copies: one word of an earlier text changed
        words = texts[k % 20].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[0]] * 30 + [None, "", " \t", "one", "ONE", "two words", "x " * 5000]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    found = {r["doc_id"]: (r["fp"], r["component_id"]) for r in simhash.near_duplicates(spark, spark.createDataFrame(rows, DOCS)).collect()}

    def plain(text):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    expected = least_reachable(range(len(texts)), links)
    assert {i: v[0] & (1 << 64) - 1 for i, v in found.items()} == dict(enumerate(prints))
    assert {i: v[1] for i, v in found.items()} == expected
    assert simhash.near_duplicates(spark, spark.createDataFrame([], DOCS)).count() == 0


def test_spanning_links_connect_a_large_group(rng):
    base = rng.getrandbits(64)
    group = np.array(sorted({base ^ (rng.getrandbits(6) << 20) for _ in range(300)}), dtype=np.uint64)
    keys = np.zeros(len(group), dtype=np.int64)
    a, b = simhash.compare_groups(keys, group, 3)
    assert len(a) == len(group) - 1
    assert len(set(least_reachable([int(x) for x in group], [(int(x), int(y)) for x, y in zip(a, b)]).values())) == 1


def test_benchmark_passages_equal_brute_force(spark, rng, monkeypatch):
    items = [(i, invented_text(rng, n)) for i, n in enumerate([12, 30, 10, 4, 1, 40])] + [(6, None), (7, "..."), (None, invented_text(rng, 15)), (8, "Zwölf, 12 ZWÖLF")]
    items.append((0, items[0][1]))
    whole = {i: t for i, t in items if t}
    docs = [invented_text(rng, 80) for _ in range(20)]
    docs += [f"start, {whole[1].upper()}! end {whole[0]}", " ".join(whole[1].split()[5:15]), " ".join(whole[1].split()[5:14]), whole[3] * 3, f"a {whole[None]} b", "x zwölf 12 zwölf y", None, "", "..", whole[5] + " " + whole[5]]
    rows = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(docs)], "doc_id long, text string, spans string, n_hit int")
    table = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)

    def words(text):
        return word.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))

    for i, text in items:
        own = words(text)
        size = min(10, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[k : k + size])].add(i)
    expected = {}
    for i, text in enumerate(docs):
        own, hit, names = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if found := windows.get(tuple(own[k : k + size])):
                    hit |= set(range(k, k + size))
                    names |= found
        expected[i] = (len(own), len(hit), sorted(str(n) for n in names if n is not None))
    for part in (decontaminate.PART_BYTES, 300):
        monkeypatch.setattr(decontaminate, "PART_BYTES", part)
        found = decontaminate.benchmark_passages(spark, rows, table).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == expected
        same = decontaminate.benchmark_passages(spark, rows.withColumn("doc_id", F.lit(None)), table).collect()
        assert sorted(r["n_hit"] for r in same) == sorted(n for _, n, _ in expected.values())
    assert decontaminate.benchmark_passages(spark, rows, table.limit(0)).filter("n_hit > 0").count() == 0


def test_repeated_words_cost_no_more_than_their_number():
    part = decontaminate.BenchmarkPart.of(pa.array(["go " * 400, "go stop " * 100, "go " * 30 + "home"]))
    began = time.monotonic()
    sizes, found = part.spans(pa.array(["go " * 100_000, "x " + "go stop " * 50_000 + "y"]))
    assert time.monotonic() - began < 10
    assert decontaminate.merged(found[0][0]) == [(0, 100_000)] and found[0][1] == {0, 2}
    assert decontaminate.merged(found[1][0]) == [(1, 100_001)] and found[1][1] == {1}
    assert sizes.tolist() == [100_000, 100_002]


def test_urls_are_judged_by_longest_rule_and_by_neighbours(spark):
    rules = {"bad.org/": "block", "good.org/": "allow", "news.bad.org/ok/": "allow"}
    link = '<a href="https://{}/x">'
    pages = [
        (1, "https://News.BAD.org/ok/1?q#f", None), (2, "https://news.bad.org/no", ""), (3, "http://bad.org", ""), (4, "no url", ""), (5, None, None),
        (6, "https://farm.example/1", link.format("bad.org") + link.format("bad.org")), (7, "https://shop.example/1", link.format("good.org")), (8, "x://notbad.org/a", ""), (9, "https://bad.org/", ""),
    ] + [(20 + i, f"https://bad.org/{i}", "") for i in range(9)]
    rows = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, host string")
    found = {r["page_id"]: tuple(r)[1:] for r in hosts.judge(spark, rows, rules).collect()}
    assert found[1] == ("news.bad.org", "/ok/1", "news.bad.org/ok/", "allow")
    assert found[2] == ("news.bad.org", "/no", "bad.org/", "block")
    assert found[3] == ("bad.org", "", None, "block")  # no rule fits the empty path, its host is blocked
    assert found[4] == found[5] == ("", "", None, "allow")
    assert found[6][3] == "block" and found[7][3] == "allow" and found[8][2:] == (None, "allow")
    assert hosts.judge(spark, rows.limit(0), rules).count() == 0


def test_a_large_host_does_not_condemn_its_small_siblings(spark):
    pages = [(i, f"https://hot.example.com/{'bad' if i < 100 else 'fine'}/{i}", "") for i in range(1000)]
    pages += [(2000 + i, f"https://small{i}.example.com/", "") for i in range(20)]
    pages += [(3000 + i, f"https://worst.example.org/{'bad' if i < 9 else 'fine'}/{i}", "") for i in range(10)]
    rules = {"hot.example.com/bad/": "block", "worst.example.org/bad/": "block"}
    found = hosts.judge(spark, spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    assert {r["page_id"] for r in found.filter("verdict = 'block'").collect()} == {*range(100), *range(3000, 3010)}


def test_trust_and_distrust_are_personalised_page_ranks(spark):
    numbers = np.random.default_rng(9)
    links = numbers.random((30, 30)) < 0.12
    np.fill_diagonal(links, False)
    seeds = np.where(numbers.random((30, 2)) < 0.2, numbers.random((30, 2)), 0)
    edges = spark.createDataFrame([(f"h{i}", f"h{j}") for i, j in zip(*np.nonzero(links))], "src string, dst string")
    given = spark.createDataFrame([(f"h{i}", float(t), float(d)) for i, (t, d) in enumerate(seeds)], "host string, trust double, distrust double")
    found = {r["host"]: (r["trust"], r["distrust"]) for r in hosts.spread(spark, edges, given).collect()}
    for k, graph in enumerate((links, links.T)):
        shares = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        exact = np.linalg.solve(np.eye(30) - hosts.PASSED_ON * shares.T, (1 - hosts.PASSED_ON) * seeds[:, k])
        assert np.allclose([found[f"h{i}"][k] for i in range(30)], exact, atol=hosts.PASSED_ON**hosts.ROUNDS)


def test_one_bad_link_among_many_does_not_condemn(spark):
    link = '<a href="https://{}/">'
    rows = [(1, "https://portal.example/", link.format("bad.org") + "".join(link.format(f"fine{i}.net") for i in range(40))), (2, "https://farm.example/", link.format("worse.org"))]
    rows += [(10, "https://bad.org/x", ""), (11, "https://worse.org/x", "")] + [(2, "https://farm.example/", link.format("worse.org"))]
    found = hosts.judge(spark, spark.createDataFrame(rows, "page_id long, url string, html string"), {"bad.org/": "block", "worse.org/": "block"})
    assert sorted((r["page_id"], r["verdict"]) for r in found.collect()) == [(1, "allow"), (2, "block"), (2, "block"), (10, "block"), (11, "block")]
