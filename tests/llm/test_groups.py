"""Shared conversation prefixes, near-duplicate embeddings and spelling variants against brute force.

All rows are made up for the tests.  Each table has odd rows: NULLs, empty or
very long values, ties, repeats and extra columns with names the operators use.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from supplylake.llm import prefixes, spelling, vectors

TURNS = "conv_id long, turn long, role string, text string"


def trie(conversations):
    """Each prefix of ``conversations`` (id to list of turns) with its figures, computed from the definitions."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), {}, {}
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    for prefix in sorted(members, key=len, reverse=True):
        below = [p for p in members if len(p) == len(prefix) + 1 and p[:-1] == prefix]
        children[prefix] = len(below)
        leaves[prefix] = sum(leaves[p] for p in below) or 1
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        saved[prefix] = own + sum(saved[p] for p in below)
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (
            min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), children[p], leaves[p], saved[p],
            digest([c for c in ids if len(conversations[c]) == len(p)]),
        )
        for p, ids in members.items()
    )


def test_prefix_trie_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "IDS_PER_CHUNK", 3)
    draw, big = random.Random(5), 2**60
    said = {big + i: [(draw.choice(["user", "assistant"]), draw.choice(["a", "é", "long " * 90])) for _ in range(draw.randrange(5))] for i in range(60)}
    said |= {i: [("user", "hello")] * 3 for i in range(20)} | {90: [("", "")], 91: [("user", "hello")] * 70}
    rows = [(conv, i or None, role or None, text or None) for conv, turns in said.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "nobody's")], TURNS).withColumns({"key": F.lit("x"), "block": F.lit(1)})
    ids = spark.createDataFrame([(c,) for c in said], "conv_id long")
    found = prefixes.prefix_trie(turns, ids).collect()
    order = lambda rows: sorted(map(tuple, rows), key=repr)
    assert order(found) == order(trie(said))
    assert prefixes.prefix_trie(turns.limit(0)).count() == 0
    assert [tuple(r)[:4] for r in prefixes.prefix_trie(turns.limit(0), ids.limit(1)).collect()] == [(min(list(said)[:1]), 0, None, 1)]


def test_extents_match_a_scan():
    draw = np.random.default_rng(1)
    lcp = np.concatenate(([-1], draw.integers(0, 4, 40)))
    rows, depths = np.repeat(np.arange(41), 5), np.tile(np.arange(5), 41)
    left, right = prefixes.extents(prefixes.sparse_table(lcp), rows, depths)
    for row, depth, first, last in zip(rows, depths, left, right):
        want = [row, row]
        while lcp[want[0]] >= depth:
            want[0] -= 1
        while want[1] < 40 and lcp[want[1] + 1] >= depth:
            want[1] += 1
        assert want == [first, last]


def near_groups(rows, min_cosine=0.98):
    """Links and group of each vector, from all pairs."""
    usable = lambda v: v and None not in v and np.isfinite(v).all() and np.any(v)
    scaled = [np.array(v) / np.abs(v).max() if usable(v) else None for _, v, _ in rows]
    unit = [None if v is None else v / np.linalg.norm(v) for v in scaled]
    near = lambda i, j: (
        i != j and rows[i][2] is not None and rows[i][2] == rows[j][2] and unit[i] is not None and unit[j] is not None
        and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= min_cosine
    )
    links = [[j for j in range(len(rows)) if near(i, j)] for i in range(len(rows))]
    group = [row[0] for row in rows]
    for _ in rows:
        group = [min([group[i], *[group[j] for j in links[i]]]) for i in range(len(rows))]
    return sorted((row[0], len(links[i]), group[i]) for i, row in enumerate(rows))


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 8)  # so that a small group is compared in several blocks
    draw, big = np.random.default_rng(3), 2**60
    centre = draw.standard_normal(32)
    vecs = [centre + draw.standard_normal(32) * 0.07 for _ in range(40)] + [draw.standard_normal(32) for _ in range(30)]
    rows = [(big + i, [float(x) for x in v], i % 2) for i, v in enumerate(vecs)]
    rows += [(i, rows[0][1], 0) for i in range(5)] + [(10, [2 * x for x in rows[0][1]], 0), (11, rows[0][1], None)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32, [1.0, 0.0], [3.0, 0.0], [1e300, 0.0]]
    rows += [(20 + i, v, 1) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumns({"key": F.lit(1), "n": F.lit("x")})
    assert sorted(map(tuple, vectors.near_vectors(df).collect())) == near_groups(rows)
    assert vectors.near_vectors(df.limit(0)).count() == 0


def test_more_vectors_get_more_tables_and_lines():
    assert vectors.same_step(0.2) > 0.9 > 0.5 > vectors.same_step(2**0.5)
    sizes = [vectors.table_sizes(n, 0.98) for n in (0, 1000, 10**6, 10**9)]
    assert sizes == sorted(sizes) and sizes[-1][0] < 100


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    draw, counts = random.Random(2), {}
    for stem in ("harbour", "élèves", "aaaaa", "abcde"):
        counts[stem] = 40
        for _ in range(25):
            i, letter = draw.randrange(len(stem) + 1), draw.choice("abéz")
            counts[draw.choice([stem[:i] + stem[i + 1 :], stem[:i] + letter + stem[i:], stem[:i] + letter + stem[i + 1 :]])] = draw.choice([2, 3, 4, 9, 19])
    counts |= {"harbxur": 8, "harbxxr": 4, "four": 50, "once": 1, "x" * 5000: 7, "x" * 5001: 3}
    words = spark.createDataFrame([(w, 0) for w, n in counts.items() for _ in range(n)] + [(None, 0), ("", 0)], "word string, n int")
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    form, near = {}, {w: [v for v in known if v != w and one_edit(v, w)] for w in known}
    for w, others in near.items():
        best = min(others, key=lambda v: (-known[v], v), default=None)
        form[w] = best if best and known[best] >= 2 * known[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()}
    found = [tuple(r) for r in spelling.spelling_variants(words).collect()]
    assert len(found) == len(want) and set(found) == want
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_words_are_runs_of_letters(spark):
    texts = [(1, "Été-ABC's 12x"), (2, None), (3, "")]
    found = spelling.corpus_words(spark.createDataFrame(texts, "doc_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, w) for w in ("Été", "abc", "s", "x")]
