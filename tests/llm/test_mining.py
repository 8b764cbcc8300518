"""Shared shingles, phrases and hard negatives against plain Python versions on small rows."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from monutally.llm import hard_negatives, phrases, shingle_sets
from monutally.llm.hard_negatives import mine
from tests.llm.test_matching import prose, smallest_reachable


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture
def small_limits(monkeypatch):
    """Limits that a few rows reach; the functions that run in tasks carry them along."""
    monkeypatch.setattr(shingle_sets, "PART_SHINGLES", 300)


def test_shared_shingles_equal_brute_force(spark, small_limits):
    rng = random.Random(3)
    base = prose(rng, 120).split()
    texts = [" ".join(base), " ".join(base).upper(), None, "", " \n", "one two", "One  two", "ß ß", prose(rng, 30_000)]
    for _ in range(60):
        # One or two changed words leave a copy above or below the limit of another copy.
        copy = list(base)
        for _ in range(rng.choice([1, 1, 2, 3])):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += [prose(rng, n) for n in (1, 4, 5, 6, 80)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts, 5)]
    docs = spark.createDataFrame(rows + [(None, " ".join(base), "x", 1)], "doc_id long, text string, node string, kept int")
    found = {r.id: r for r in shingle_sets.near_duplicates(docs).collect()}
    sets = {i: plain_set(t) for i, t, *_ in rows}

    def linked(a, b):
        common = len(sets[a] & sets[b])
        return common > 0 and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common)

    roots = smallest_reachable(list(sets), linked)
    assert {i: found[i].component for i in sets} == roots
    assert all(found[i].n_shingles == len(s) and found[i].kept == (roots[i] == i) for i, s in sets.items())
    assert found[None].component == 5 and not found[None].kept
    assert shingle_sets.near_duplicates(docs.limit(0)).count() == 0


def test_crowded_bands_link_all_members():
    nodes = [b"%016d" % i for i in range(100)]

    keys = np.arange(shingle_sets.BANDS, dtype=np.uint64).tobytes()
    columns = [pa.array(nodes), pa.array([keys] * 100), pa.array([bytes(80)] * 100)]
    batch = pa.RecordBatch.from_arrays(columns, names=["node", "bands", "marks"])
    dealt = pa.Table.from_batches(shingle_sets._deal_bands(iter([batch]))).sort_by("key").combine_chunks()
    assert dealt["other"].null_count == shingle_sets.BANDS
    links = pa.Table.from_batches(shingle_sets._link_bands(iter(dealt.to_batches(max_chunksize=7)))).to_pylist()
    assert {r["a"] for r in links} == set(nodes[1:]) and {r["b"] for r in links} == {nodes[0]}


def plain_collocations(rows, threshold, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(" ".join(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, times in counts.items():
        known = {p: n for p, n in times.items() if n >= threshold and " " in p}
        ranked = []
        for phrase, a in known.items():
            if any(f" {phrase} " in f" {p} " and p != phrase and 100 * n >= 80 * a for p, n in known.items()):
                continue
            words = phrase.split(" ")
            cuts = [(times[" ".join(words[:k])], times[" ".join(words[k:])]) for k in range(1, len(words))]
            score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
            ranked.append((-score, -a, phrase.encode(), *cuts[k]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_collocations_equal_plain_counting(spark):
    rng = random.Random(5)
    rows = [("en", prose(rng, 400).replace("oak", "New York,")) for _ in range(20)]
    rows += [(None, "é b. É b\x1fc; é b " * 40), ("en", None), ("fr", ""), ("de", "ja " * 100), ("en", "a" * 3_000_000 + " b c" * 50)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int")
    found = phrases.collocations(docs, threshold=10, top=150)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 10, 150)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_phrases_of_many_texts_leave_a_task_once(monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 1000)
    texts = pa.RecordBatch.from_pydict({"lang": ["en"] * 200, "text": ["the old oak tree stood " * 40] * 200})
    everything = SimpleNamespace(value=b"\xff" * 32)
    packed = pa.Table.from_batches(phrases._sequence_batches(4, 4, 64, everything, iter([texts])))
    counts = np.concatenate([np.frombuffer(c, np.int64) for c in packed["counts"].to_pylist()])
    assert len(counts) == 15 and counts.sum() == 200 * (199 + 198 + 197)


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(2)
    keys = np.r_[rng.integers(0, 1 << 31, 40_000), np.repeat(np.arange(50), rng.integers(20, 60, 50))].astype(np.uint32)
    rng.shuffle(keys)
    for capacity in (len(keys) // 30 + 1, 10):  # the second is too small and has to grow
        summary = phrases.Summary(capacity, 30)
        for part in np.array_split(keys, 40):
            summary.add(part, np.ones(len(part), np.uint32))
            summary.merge()
        values, times = np.unique(keys, return_counts=True)
        assert summary.lost < 30 and set(values[times >= 30]) <= set(summary.frequent())


def plain_negatives(rows):
    usable = [
        (i, label, np.floor(256 * np.array(v)).astype(int))
        for i, label, v in rows
        if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)
    ]
    out = []
    for i, label, vector in usable:
        if i % 10 == 0:
            near = sorted((-int(vector @ v), j, own) for j, own, v in usable)
            for score, positive, _ in [n for n in near if n[2] == label and n[1] != i][:5]:
                fits = [n for n in near if n[2] != label and 30 * -score <= 100 * -n[0] <= 90 * -score][:10]
                out += [(i, positive, rank, j, -score, -s) for rank, (s, j, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("at_once", [32_768, 7])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    rng = np.random.default_rng(8)
    rows = [(i, int(rng.integers(0, 3)), rng.normal(0.05, 0.2, 20).round(1).tolist()) for i in range(300)]
    rows += [(1000, 1, None), (1010, None, [0.1] * 20), (None, 1, [0.1] * 20), (1020, 1, [0.1, None] * 10), (1030, 2, [float("nan")] * 20)]
    rows += [(1040, 7, [0.2] * 20), (1050, 2, [0.0] * 20)]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<float>, anchor int")
    # As the table keeps them: single precision.
    rows = [(i, label, v and [x if x is None else float(np.float32(x)) for x in v]) for i, label, v in rows]
    assert sorted(map(tuple, mine(vectors, vectors["vec_id"] % 10 == 0).collect())) == plain_negatives(rows)
    assert mine(vectors.limit(0), vectors["vec_id"] % 10 == 0).count() == 0
