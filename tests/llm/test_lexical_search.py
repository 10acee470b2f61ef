"""Ranked search against scoring every pair, on made-up texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from lakeshore.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS, ITEMS = "doc_id long, text string, item_id string, rank string", "item_id long, text string, score string"


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def all_pairs(documents: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counts = [(d, Counter(words(text))) for d, text, *_ in documents]
    sizes = [sum(c.values()) for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(w for _, c in counts for w in c)
    out = set()
    for item, text, *_ in set(items):
        scored = []
        for (doc, c), size in zip(counts, sizes):
            m = 100 - 25 + 25 * size * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in words(text))
            if score > 0 and doc is not None and item is not None:
                scored.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return out


def made_up(n: int) -> tuple[list[tuple], list[tuple]]:
    rng = np.random.default_rng(n)
    known = np.array([f"Wört{i}" if i % 5 == 0 else f"w{i}" for i in range(400)])
    pick = lambda size: " ".join(known[np.minimum(rng.zipf(1.3, size) - 1, 399)])
    documents = [(i, pick(rng.integers(1, 120)), "clash", "clash") for i in range(n)]
    documents += [(n, None, "", ""), (n + 1, "", "", ""), (n + 2, " ,;", "", ""), (n + 3, pick(60_000), "", ""), (None, "w1 w2", "", "")]
    documents += [(n + 9 + i, documents[3][1], "", "") for i in range(40)]  # more copies than results
    items = [(i, pick(rng.integers(1, 30)), "clash") for i in range(70)]
    return documents, [*items, items[0], (90, documents[3][1], ""), (91, None, ""), (92, "", ""), (93, "unheard", ""), (None, "w1", "")]


def test_ranks_equal_all_pairs(spark, monkeypatch):
    documents, items = made_up(700)
    tables = spark.createDataFrame(documents, DOCUMENTS).repartition(3), spark.createDataFrame(items, ITEMS)
    got = {tuple(r) for r in lexical_search.rank_documents(*tables).collect()}
    assert got == all_pairs(documents, items, 20)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 2000)  # several passes
    assert {tuple(r) for r in lexical_search.rank_documents(*tables, k=3).collect()} == all_pairs(documents, items, 3)


def test_empty_tables(spark):
    documents, items = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], ITEMS)
    some = spark.createDataFrame([(1, "w1", "", "")], DOCUMENTS), spark.createDataFrame([(1, "w1", "")], ITEMS)
    assert lexical_search.rank_documents(documents, some[1]).count() == 0
    assert lexical_search.rank_documents(some[0], items).count() == 0
    assert {tuple(r) for r in lexical_search.rank_documents(*some).collect()} == all_pairs([(1, "w1")], [(1, "w1")], 20)


def test_bounds_leave_most_pairs_out():
    rng = np.random.default_rng(0)
    impacts = np.zeros((3000, 1024))
    for d in range(1024):
        impacts[d // 32 * 90 + rng.integers(0, 90, 20), d] = rng.integers(1, 10**6, 20)
    items = [(np.sort(rng.choice(90, 9, replace=False)) + 90 * (i // 4), rng.integers(1, 9000, 9)) for i in range(120)]
    search = lexical_search.Search(lexical_search.item_tree(items), 5)
    seen = []
    take = search.take
    search.take = lambda item, documents: (seen.append(len(documents)), take(item, documents))
    search.add(np.arange(1024), impacts)
    assert sum(seen) < 0.1 * len(items) * 1024
