"""Operators that compare documents with each other or with a benchmark, against brute force on small rows."""

import random
import re

import numpy as np
import pytest
import xxhash

from monutally.llm import decontaminate, simhash, suffix_dedup
from monutally.operators.components import connected_components

WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan willow yew".split()


def prose(rng, count):
    return " ".join(rng.choice(WORDS) for _ in range(count))


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 230)]
    ring = [(300 + i, 300 + (i + 1) % 9) for i in range(9)]
    edges = chain + star + ring + [(5, 5), (None, 100), (9, None)] + chain[:3]
    edges = [e if rng.random() < 0.5 else e[::-1] for e in edges]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 230)]} | {300 + i: 300 for i in range(9)}
    assert len(found) == len(expected) and dict(map(tuple, found)) == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    base = prose(rng, 900)
    texts = [base, base.upper(), base + " oak", base.replace(" ", "\n\t"), "yew", "Yew ", None, "", " \n", "Éa b", "éa b"]
    texts += [base[: -20 * i] for i in range(1, 6)] + [prose(rng, n) for n in (1, 2, 3, 4, 50)]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts, 10)] + [(10, base, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int, component string")
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    assert {r.id: r.fingerprint % 2**64 for r in found} == prints
    roots = smallest_reachable(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r.id: r.component for r in found} == roots
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_long_text_votes_do_not_overflow():
    words = [f"w{i}" for i in range(simhash.HASHES_AT_ONCE + 700)]
    text = " ".join(words)
    assert simhash.fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("limit", [2, 10_000])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, limit):
    rng = np.random.default_rng(3)
    values = [int(v) for v in rng.integers(-(2**63), 2**63, 40)]
    for _ in range(160):
        value = values[rng.integers(len(values))]
        for bit in rng.integers(0, 64, rng.integers(1, 5)):
            value = int(np.int64(value) ^ np.int64(np.uint64(1 << int(bit)).astype(np.int64)))
        values.append(value)
    values = sorted(set(values))
    monkeypatch.setattr(simhash, "SCAN_LIMIT", limit)
    mask = int(np.uint64(0xFFFFFFFFFF000000).astype(np.int64))
    close = lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3
    links = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "f long")).collect()
    assert all(close(r.a, r.b) for r in links)
    expected = smallest_reachable(values, close)
    pairs = {(r.a, r.b) for r in links} | {(r.b, r.a) for r in links}
    assert smallest_reachable(values, lambda a, b: (a, b) in pairs) == expected
    # One key's group, searched both ways.
    group = [v for v in range(0, 4000, 7)]
    met = [b for b in simhash._forest([np.array(group)], mask, 3)]
    pairs = {(x, y) for b in met for x, y in zip(*b.to_pydict().values())}
    assert len(pairs) == len(group) - len(set(smallest_reachable(group, close).values()))


def test_contamination_equals_brute_force(spark):
    rng = random.Random(2)
    items = [prose(rng, 25), prose(rng, 10), "Larch, PINE; rowan!", "yew", "", None, "oak " * 14, "naïve Éa"]
    items = [(f"i{n}", text) for n, text in enumerate(items)] + [("i1", items[1]), (None, None)]
    docs = [prose(rng, 60) for _ in range(6)] + [None, "", "...", "oak " * 30, "pine rowan", "naïve éa", "NAÏVE Éa"]
    docs += [f"{prose(rng, 5)} {items[0][1][i * 9 :].upper()} {items[1][1]}" for i in range(6)]
    rows = [(i, t, "x") for i, t in enumerate(docs)] + [(None, items[1][1], "x"), (0, docs[0], "x")]
    report = decontaminate.contamination_report(
        spark.createDataFrame(rows, "doc_id long, text string, marks string"),
        spark.createDataFrame(items, "item_id string, text string"),
    ).collect()

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = set()
    for item, text in items:
        own = words(text)
        size = min(10, len(own))
        windows |= {(item, tuple(own[i : i + size])) for i in range(len(own) - size + 1) if size}
    expected = []
    for doc, text, _ in rows:
        own, hit, found = words(text), set(), set()
        for item, window in windows:
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit |= {*range(i, i + len(window))}
                    found.add(item)
        expected.append((doc, len(own), len(hit), sorted(found)))
    assert sorted(map(repr, (tuple(r) for r in report))) == sorted(map(repr, expected))


def test_contamination_without_a_benchmark(spark):
    docs = spark.createDataFrame([(1, "oak pine")], "doc_id long, text string")
    empty = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.contamination_report(docs, empty).collect()] == [(1, 2, 0, [])]


@pytest.mark.parametrize("per_shard", [1, 8192])
def test_repeats_equal_brute_force(spark, monkeypatch, per_shard):
    monkeypatch.setattr(suffix_dedup, "SHARD_STRETCHES", per_shard)
    rng = random.Random(5)
    size = 60
    shared = [prose(rng, 40) for _ in range(3)]
    texts = [prose(rng, 50), shared[0], shared[0], "oak " * 60, None, "", "é" * 70, shared[1][:59], shared[1][:60]]
    texts += [prose(rng, 8) + shared[i % 3][i * 5 :] + prose(rng, 8) for i in range(9)]
    texts += [shared[2][: 70 + i] + str(i) + shared[2][71 + i :] for i in range(8)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, stretch string").repartition(3)
    found = {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs, size).collect()}
    data = {i: (t or "").encode() for i, t, _ in rows}
    starts = [text[i : i + size] for text in data.values() for i in range(len(text) - size + 1)]
    repeated = {s for s in starts if starts.count(s) > 1}
    for i, text in data.items():
        gone = set()
        for at in range(len(text) - size + 1):
            if text[at : at + size] in repeated:
                gone |= {*range(at, at + size)}
        spans = sum(at - 1 not in gone for at in gone)
        assert found[i] == (len(text), len(gone), spans, bytes(b for at, b in enumerate(text) if at not in gone)), i
