"""Exact copies, near copies and shared passages against brute force."""

from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tests.llm.samples import TEXTS, folded, plain, prose, table, words
from vitalspark.llm import exact, passages, simhash


def _exact_expected():
    groups = defaultdict(list)
    for i, t in plain():
        groups[t].append(i)
    best = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return groups, Counter((i, best[t], len(groups[t])) for i, t in plain())


def test_exact_copies(spark):
    groups, expected = _exact_expected()
    found = exact.exact_duplicates(table(spark)).collect()
    assert Counter((r.id, r.keep_id, r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.id == r.keep_id for r in found if r.kept)


def test_equal_digests_of_different_texts_stay_apart(spark):
    groups, expected = _exact_expected()
    found = exact.exact_duplicates(table(spark), digest=lambda t: (F.length(t) % 3).cast("string")).collect()
    assert Counter((r.id, r.keep_id, r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)


def test_dropping_exact_copies_keeps_columns(spark):
    docs = table(spark)
    kept = exact.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({t for _, t in plain()})


def _fingerprint(text):
    w = words(folded(text))
    shingles = [" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(spark):
    prints = [(i, _fingerprint(t)) for i, t in plain()]
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 4:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((prints[k][0] for k in range(len(prints)) if group[k] == g and prints[k][0] is not None), default=None)
             for g in group}
    expected = Counter((i, p, least[group[k]]) for k, (i, p) in enumerate(prints))
    found = simhash.near_duplicates(table(spark)).collect()
    assert Counter((r.id, r.fingerprint % 2**64, r.component_id) for r in found) == expected
    assert simhash.drop_near_duplicates(table(spark)).count() == len(set(group))


def test_bins_connect_all_fingerprints_within_the_limit():
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 2**64, 6, dtype=np.uint64)
    flips = np.array([np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, 3, dtype=np.uint64)) for _ in range(120)])
    prints = np.unique(np.concatenate((centres, centres[draw.integers(0, 6, 120)] ^ flips)))
    for bins in (np.zeros(len(prints), np.int64), np.arange(len(prints)) // 9):
        root = np.arange(len(prints))
        linked = root.copy()
        for a in range(len(prints)):
            for b in range(a):
                if bins[a] == bins[b] and int(prints[a] ^ prints[b]).bit_count() <= 4:
                    root[root == root[a]] = root[b]
        left, right = simhash.bin_links(bins, prints)
        for a, b in zip(left, right):
            assert int(prints[a] ^ prints[b]).bit_count() <= 4
            linked[linked == linked[a]] = linked[b]
        assert len({*zip(root, linked)}) == len(set(root)) == len(set(linked))


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (102, 101)]
    found = simhash.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100, 102: 100}


def test_shared_passages(spark):
    docs = {(i, t) for i, t in plain()}
    where = defaultdict(set)
    for i, t in docs:
        w = words(folded(t))
        for k in range(len(w) - 49):
            where[tuple(w[k:k + 50])].add((i, t))
    expected = defaultdict(set)
    for i, t in docs:
        w = words(folded(t))
        for k in range(len(w) - 49):
            if len(where[tuple(w[k:k + 50])]) > 1:
                expected[i] |= set(range(k, k + 50))
    found = defaultdict(set)
    for r in passages.shared_passages(table(spark)).collect():
        assert r.end - r.start >= 50
        found[r.id] |= set(range(r.start, r.end))
    assert found == expected
    assert {9, 10, None} <= set(found) and 11 not in found


def test_passages_with_a_frequent_end(spark):
    docs = []
    for k in range(6):
        passage = words(prose(k, 70))[:60]
        docs += [(100 * k + i, " ".join([f"x{k}y{i}", *passage, end, f"x{k}y{i}"])) for i, end in ((0, "aa"), (1, "zz"))]
        docs += [(100 * k + i, " ".join([f"x{k}y{i}", *passage[12:], f"m{i}"])) for i in range(2, 30)]
    found = {(r.id, r.start, r.end) for r in passages.shared_passages(table(spark, docs)).collect()}
    assert found == {(100 * k + i, 1, 61) for k in range(6) for i in (0, 1)}


def test_suffixes_before_a_partition_edge_meet_the_next_document():
    passage = b"w " * 50
    parts = [[(b"a ", b"", 7, 0), (b"b ", b"", 8, 0), (passage, b"", 1, 0)],
             [(passage, b"a", 1, 100), (passage, b"b", 2, 0), (b"x ", b"", 3, 0), (b"y ", b"", 4, 0), (b"z ", b"", 5, 0)]]
    edges = sorted({row for part in parts for row in passages.neighbours(part) if len(row) == 4})
    assert (1, 0, 50) in set(passages.neighbours(edges))


def test_empty_tables(spark):
    none = table(spark, TEXTS[:1]).limit(0)
    for run in (exact.exact_duplicates, exact.drop_exact_duplicates, simhash.near_duplicates,
                simhash.drop_near_duplicates, passages.shared_passages):
        assert run(none).collect() == []
