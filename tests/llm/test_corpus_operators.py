"""Operators over whole corpora against brute force, on small made-up rows."""

from __future__ import annotations

import math
import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import count_filter, exact_dedup, language_model, near_duplicates, packing, vector_search
from lakeshore.llm.fuse_filter import FuseFilter

DOCUMENTS = "doc_id long, text string, source string, digest string"


def varied(n: int = 60) -> list[tuple]:
    """Texts with exact and near copies, nulls, empty and one-word texts, and a long one."""
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    base = [str(w) for w in rng.choice(words, 80)]
    rows = [(None, "s0"), ("", "s0"), ("one", None), ("one", "s1"), (" ".join(map(str, rng.choice(words, 9000))), "s1")]
    for i in range(n):
        own = list(base) if i % 3 else [str(w) for w in rng.choice(words, 60)]
        for at in rng.integers(0, len(own), i % 4):
            own[at] = f"new{i}x{at}"
        rows.append((" ".join(own), f"s{i % 3}"))
    return [(i, text, source, "clash") for i, (text, source) in enumerate(rows)]


@pytest.mark.parametrize("n", [0, 1, 2, 50, 5000])
def test_fuse_filter_knows_its_keys(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64))
    made = FuseFilter.build(keys)
    assert made.may_hold(keys).all()
    assert made.may_hold(np.arange(20_000, dtype=np.uint64)).mean() < 0.02


def test_exact_copies(spark):
    rows = varied() + varied()[:7]  # some rows twice
    documents = spark.createDataFrame(rows, DOCUMENTS)
    got = exact_dedup.deduplicate(documents, F.col("doc_id") % 2 == 0, carried=["source"]).collect()
    copies, kept = Counter(r[1] or "" for r in rows), {}
    for doc, text, *_ in rows:
        kept[text or ""] = max(doc, kept.get(text or "", doc))
    assert {(r.text, r.kept.doc_id, r.copies) for r in got} == {(t, kept[t], n) for t, n in copies.items()} and len(got) == len(copies)
    assert exact_dedup.deduplicate(documents.limit(0), F.lit(True)).count() == 0


def test_near_copies_equal_all_pairs(spark):
    rows = varied()
    sets = {}
    for doc, text, *_ in rows:
        words = (text or "").split()
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and component[b] < component[a]:
                    component[a], changed = component[b], True
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(s), component[d]) for d, s in sets.items()}
    assert len(set(component.values())) < len(rows) - 10
    assert near_duplicates.near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_count_filter_never_reads_too_low(spark):
    counts = {int(k): int(n) for k, n in zip(np.arange(500) * 7919, np.random.default_rng(0).integers(1, 10_000, 500))}
    bits = count_filter.build(spark.createDataFrame(list(counts.items()), "ngram long, n long"))
    read = count_filter.read_counts(bits, np.array(list(counts)).view(np.uint64))
    ratio = read / np.array(list(counts.values()))
    assert ratio.min() > 0.75 and np.median(ratio) < 1.3
    assert (count_filter.read_counts(bits, np.arange(10**6, 10**6 + 2000, dtype=np.uint64)) > 0).mean() < 0.1


def test_model_scores(spark):
    rows = varied()
    learned = [r for r in rows if r[0] % 4]
    counts = Counter(w for _, text, *_ in learned for w in [*(text or "").split(), "</end>"])
    total, distinct = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in language_model.score(spark.createDataFrame(rows, DOCUMENTS), F.col("doc_id") % 4 != 0).collect()}
    for doc, text, *_ in rows:
        tokens = [*(text or "").split(), "</end>"]
        assert got[doc].n_tokens == len(tokens) and got[doc].n_known == sum(counts[t] > 0 for t in tokens)
        assert got[doc].train_tokens == total and got[doc].score < 0
        assert got[doc].base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens))
    assert language_model.score(spark.createDataFrame([], DOCUMENTS), F.lit(True)).count() == 0


def test_model_knows_the_order_of_words(spark):
    rows = [(i, "the cat sat on the mat", "s", "") for i in range(20)] + [(20, "the cat sat on the mat", "s", ""), (21, "mat the on sat cat the", "s", ""), (22, "sat on a", "s", ""), (23, "on sat a", "s", "")]
    got = {r.doc_id: r.score for r in language_model.score(spark.createDataFrame(rows, DOCUMENTS), F.col("doc_id") < 20).collect()}
    assert got[20] > got[21] + 3 and got[22] > got[23] + 0.5


def test_model_keeps_words_however_rare(spark):
    # Over 2^20 words, of which one occurs once; the other text has a word of the same letters that never occurs.
    rows = [(0, "ab ba " * 600_000, "s", ""), (1, "abbaabab", "s", ""), (2, "abbaabab", "s", ""), (3, "ababbaab", "s", "")]
    got = {r.doc_id: r.score for r in language_model.score(spark.createDataFrame(rows, DOCUMENTS), F.col("doc_id") < 2).collect()}
    assert got[2] > got[3] + 1


def test_model_reads_texts_in_bounded_chunks(spark):
    texts = spark.range(0, 6, 1, 1).select(F.col("id").alias("doc_id"), F.expr("repeat('ab ba ', 600000)").alias("text"))
    chunks = language_model.split_chunks(texts, "doc_id", "text", F.lit(True)).select(F.aggregate("lengths", F.lit(0), lambda n, length: n + length).alias("n")).collect()
    assert [c.n for c in chunks] == [3_600_000, 3_600_000]


def test_model_shuffles_words_many_to_a_row(spark):
    texts = spark.range(0, 40, 1, 2).select(F.col("id").alias("doc_id"), F.expr("concat_ws(' ', transform(sequence(1, 1000), n -> concat('word', id % 20 * 1000 + n)))").alias("text"))
    chunks = language_model.split_chunks(texts, "doc_id", "text", F.col("doc_id") != 0)
    listed = language_model.list_words(chunks, 8)
    rows, totals = listed.collect(), listed.groupBy("shard").applyInArrow(language_model.total_words, language_model.TOTALS).collect()
    assert len(rows) == 2 * 8 and len(totals) == 8
    assert sum(len(r.words) + len(r.counts) for r in rows) < 40_000 * len("word12345") / 2
    counts = {w: n for r in totals for w, n in zip(language_model.unpack_words(r.words), language_model.unpack(r.totals, r.size, np.int64).tolist())}
    assert counts == {f"word{n}".encode(): 1 if n <= 1000 else 2 for n in range(1, 20_001)}


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(90)] + [(i, [0.5] * 6) for i in range(90, 130)]
    odd = [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), vectors[3]]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = vector_search.nearest(frame, F.col("vec_id") % 10 == 0, block_rows=40, query_rows=5).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors}
    want = set()
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert vector_search.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_packing_holds_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = varied() + [(500, "It's\x02 A\x02b 'LL <|endoftext|> é é", "s1", "")]
    got = packing.pack(spark.createDataFrame(rows, DOCUMENTS), path, window=256).toPandas().sort_values(["doc_id", "start"])
    public = Tokenizer.from_file(path)
    public.encode_special_tokens = True
    ids = {r[0]: np.array([*public.encode(r[1] or "", add_special_tokens=False).ids, 2], np.uint32) for r in rows}
    for doc, pieces in got.groupby("doc_id"):
        assert (pieces.start + pieces.length).tolist() == [*pieces.start[1:], len(ids[doc])] and pieces.start.iloc[0] == 0
        assert [zlib.crc32(ids[doc][a : a + n].tobytes()) for a, n in zip(pieces.start, pieces.length)] == pieces.ids_crc32.tolist()
    assert set(got.doc_id) == set(ids)
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        total = pieces.length.sum()
        assert pieces.offset.tolist() == [0, *np.cumsum(pieces.length)[:-1]] and total & (total - 1) == 0
    assert packing.pack(spark.createDataFrame([], DOCUMENTS), path).count() == 0


def test_mixture_is_steady_and_alike_for_large_numbers():
    totals = (5, 90_000, 410_000, 123)
    small = packing.Mixture(totals, 1000)
    served = small.served(np.arange(small.sequences + 1))
    assert (np.diff(served, axis=0) >= 0).all() and served[-1].tolist() == list(totals)
    assert (np.diff(served, axis=0)[:500].max(0) - np.diff(served, axis=0)[:500].min(0) <= 4).all()
    large = packing.Mixture(tuple(t << 30 for t in totals), 4096)
    at = np.array([10**9, 10**9 + 1])
    assert np.diff(large.served(at), axis=0).sum() == 4096


def test_only_entries_that_may_meet_a_similar_set_are_shared():
    draw = np.random.default_rng(3)
    group, size, at, matches = (draw.integers(*r, 400) for r in ((0, 150), (5, 60), (0, 5), (1, 4)))
    kept = near_duplicates.have_partners(group, size, at, matches, 80)
    for i in range(400):
        others = [j for j in np.flatnonzero(group == group[i]) if j != i]
        similar = [j for j in others if 100 * min(size[i], size[j]) >= 80 * max(size[i], size[j])]
        left = {j: min(size[i] - at[i], size[j] - at[j]) + min(matches[i], matches[j]) - 1 for j in similar}
        meet = [j for j in similar if 180 * left[j] >= 80 * (size[i] + size[j])]
        assert kept[i] >= bool(meet) and kept[i] <= bool(similar)
        if len(others) == 1:
            assert kept[i] == bool(meet)


def test_entries_of_small_groups_are_shared_only_if_two_of_them_may_link():
    size, matches = np.array([50, 50, 50]), np.array([1, 1, 1])
    group = np.zeros(3, np.int64)
    assert not near_duplicates.have_partners(group, size, np.array([9, 8, 7]), matches, 80).any()
    assert near_duplicates.have_partners(group, size, np.array([1, 8, 2]), matches, 80).tolist() == [True, False, True]


def test_compared_texts_are_shuffled_once_for_both_sides(spark):
    texts = spark.createDataFrame([(i, f"text {i}") for i in range(50)] + [(3, "text 3")], "doc long, text string")
    held = near_duplicates.listed_texts(texts, texts.where("doc < 5").select("doc"))
    assert {(i, f"text {i}") for i in range(5)} <= {tuple(r) for r in held.collect()} and held.count() < 50
    plan = held._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning(doc") == 1 and "Join" not in plan


def test_few_texts_of_a_batch_are_strings_at_a_time():
    batch = pa.RecordBatch.from_pydict({"text": [f"{i:010000d}" for i in range(3000)] + [None]})
    tracemalloc.start()
    try:
        assert sum(len(text or "") for text in near_duplicates.texts_of(batch)) == 30_000_000
        assert tracemalloc.get_traced_memory()[1] < 12_000_000
    finally:
        tracemalloc.stop()
