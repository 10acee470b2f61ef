"""Documents whose word shingles overlap, by a similarity join with adaptive multi-match prefixes.

A document is its set of distinct shingles (five words in a row; all words, if it has fewer). Two
documents link when their Jaccard similarity reaches a threshold. In one global order of shingles, rare
ones first, similar sets must share at least one shingle in short prefixes of their order, and at least L
in prefixes that are L - 1 longer. Each document picks its L by estimated cost: frequent shingles in the
prefix mean many candidates, which a longer prefix with more required matches thins out. The
frequencies come from a fixed-size sketch of the whole corpus; they decide costs, never results.

Large groups of near copies are never paired off. First, every shingle's documents are compared with one
of them, the one that has fewest rarer shingles. That joins most of a group. Then only documents of
different components that still share enough prefix shingles are compared. Equal sets are compared as one.

Before two sets are fetched, their parity bitmaps bound what they can share: each bit that differs stands
for a shingle that only one of them has. No pair that could link is dropped.

Documents without words, or null, link with nothing. Equal sets link whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.workers import release_memory
from lakeshore.operators.components import components
from lakeshore.sources.storage import checkpoint_dir, write_through

#: Counters of the frequency sketch (a power of two), and slices in which tasks send theirs.
COUNTERS, SLICES = 1 << 22, 64
#: Most matches that a document may ask for.
MOST_MATCHES = 4
#: Documents that share a shingle and are handled in one place; more are dealt out.
TOGETHER = 20_000
#: Words whose hashes a task remembers, and texts that it holds as Python strings at a time.
REMEMBERED, TEXTS = 1 << 17, 500
#: Words of 64 bits in a set's parity bitmap, and bits of the filter that tells which texts are compared.
PARITY_WORDS, LISTED_BITS = 16, 1 << 25
ARROW_SHARED = pa.schema(
    [("token", pa.int64()), ("doc", pa.int64()), ("size", pa.int32()), ("at", pa.int32()), ("matches", pa.int32()), ("first_doc", pa.int64()), ("first_size", pa.int32()), ("first_at", pa.int32())]
)
SETS = "doc bigint, size int, digest binary, parity array<bigint>, slice int, counts binary"
PARITY = pa.list_(pa.int64())
#: Entries of the prefix index: which document has which shingle, and how many rarer ones before it.
INDEX = "bucket int, tokens array<int>, parts array<int>, docs array<bigint>, sizes array<int>, ats array<int>, matches array<tinyint>"
SHARED = "token bigint, doc bigint, size int, at int, matches int, first_doc bigint, first_size int, first_at int"
#: Entries of one shingle that are all compared with each other before any of them is passed on.
SMALL_GROUP = 12
#: Entries that lie in one bucket of the index, about.
BUCKET = 500_000


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


class Shingles:
    """Sorted 64-bit hashes of a text's distinct shingles; words are hashed once."""

    def __init__(self, width: int):
        self.width, self.words = width, WordHashes()

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if len(self.words) > REMEMBERED:
            self.words.clear()
        hashes = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        width = min(self.width, len(words))
        if not width:
            return hashes
        mixed = np.full(len(words) - width + 1, width, np.uint64)
        for i in range(width):
            mixed = (mixed ^ hashes[i : len(hashes) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def texts_of(batch: pa.RecordBatch) -> Iterator[str | None]:
    """A batch's texts, of which only a few are Python strings at the same time."""
    for start in range(0, batch.num_rows, TEXTS):
        yield from batch["text"].slice(start, TEXTS).to_pylist()


def parity_bitmap(own: np.ndarray) -> np.ndarray:
    """Whether an odd number of the set's shingles falls on each bit."""
    odd = np.bincount((own >> np.uint64(40)).astype(np.int64) % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def least_overlap(size: Column, other: Column, percent: int) -> Column:
    """Shingles that two sets of these sizes share at least if they link."""
    return F.ceil(percent * (size + other) / (100 + percent))


def describe_sets(documents: DataFrame, width: int) -> DataFrame:
    """SETS rows: size, digest and parity bitmap of each document's set, and slices of each task's frequency counts."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, counts = Shingles(width), np.zeros(COUNTERS, np.uint16)
        for batch in batches:
            sizes, digests, parities = [], [], []
            for text in texts_of(batch):
                own = shingles.of(text)
                sizes.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
                parities.append(parity_bitmap(own))
                place = own % np.uint64(COUNTERS)
                counts[place] += counts[place] < 65535
            none = pa.nulls(len(sizes))
            columns = [batch["doc"], pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()), pa.array(parities, PARITY), none.cast(pa.int32()), none.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "size", "digest", "parity", "slice", "counts"])
        for number, part in enumerate(np.split(counts, SLICES)):
            if part.any():
                none = pa.nulls(1)
                columns = [none.cast(pa.int64()), none.cast(pa.int32()), none.cast(pa.binary()), none.cast(PARITY), pa.array([number], pa.int32()), pa.array([pa.compress(part.tobytes(), "zstd", asbytes=True)])]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "size", "digest", "parity", "slice", "counts"])
        del shingles, counts
        release_memory()

    return documents.mapInArrow(describe, SETS)


def total_counts(described: DataFrame) -> np.ndarray:
    """The sketch of the whole corpus: COUNTERS numbers, whatever its size."""

    def add(keys: tuple[pa.Scalar, ...], rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS // SLICES, np.int64)
        for batch in rows:
            for part in batch["counts"].to_pylist():
                total += np.frombuffer(pa.decompress(part, 2 * len(total), "zstd"), np.uint16)
        yield pa.RecordBatch.from_arrays([pa.array([keys[0].as_py()], pa.int32()), pa.array([total.tobytes()])], ["slice", "counts"])

    sums = described.where("slice is not null").select("slice", "counts").groupBy("slice").applyInArrow(add, "slice int, counts binary")
    out = np.zeros((SLICES, COUNTERS // SLICES), np.int64)
    for row in sums.collect():
        out[row.slice] = np.frombuffer(row.counts, np.int64)
    return np.minimum(out.ravel(), 2**32 - 1).astype(np.uint32)


def prefix_of(own: np.ndarray, frequency: np.ndarray, percent: int, typical: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The shingles of a document's prefix in the global order, their frequencies, and the matches it asks for."""
    often = frequency[(own % np.uint64(COUNTERS)).astype(np.int64)]
    shortest = len(own) - -(-percent * len(own) // 100) + 1
    longest = min(len(own), shortest + MOST_MATCHES - 1)
    order = np.lexsort((own, often))[:longest]
    candidates = np.cumsum(np.maximum(often[order].astype(np.float64) - typical, 0))
    cost = [shortest + more + candidates[shortest + more - 1] / (more + 1) for more in range(longest - shortest + 1)]
    more = int(np.argmin(cost))
    return own[order[: shortest + more]], often[order[: shortest + more]], more + 1


def prefix_index(documents: DataFrame, frequency: Broadcast[np.ndarray], buckets: int, width: int, percent: int) -> DataFrame:
    """INDEX rows: for each batch and bucket, entries of the documents' prefixes.

    A shingle's entries lie in one bucket, named by its hash; those of a shingle that very many documents
    share are dealt out over parts, in neighbouring buckets. Of equal sets in one task only the first is listed.
    """

    def by_bucket(batch: pa.RecordBatch, shingles: Shingles, seen: set[bytes], typical: int) -> pa.RecordBatch | None:
        found = []
        for doc, text in zip(batch["doc"].to_pylist(), texts_of(batch)):
            own = shingles.of(text)
            if not len(own) or (digest := xxhash.xxh3_128_digest(own.tobytes())) in seen:
                continue
            seen.add(digest)
            tokens, often, matches = prefix_of(own, frequency.value, percent, typical)
            parts = (often - np.minimum(often, typical)).astype(np.int64) // TOGETHER + 1
            part = np.where(parts > 1, xxhash.xxh32_intdigest(str(doc)) % parts + 1, 0).astype(np.int32)
            numbers = np.arange(len(tokens), dtype=np.int32)
            found.append((tokens, part, np.full(len(tokens), doc), np.full_like(numbers, len(own)), numbers, np.full(len(tokens), matches, np.int8)))
        if not found:
            return None
        tokens, part, *others = map(np.concatenate, zip(*found))
        del found
        bucket = ((tokens >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64) + part
        bucket %= buckets
        order = np.argsort(bucket, kind="stable")
        held, starts = np.unique(bucket[order], return_index=True)
        ends = pa.array([*starts.tolist(), len(order)], pa.int32())
        short = (tokens & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
        kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int8())
        lists = [pa.ListArray.from_arrays(ends, pa.array(c[order], k)) for c, k in zip((short, part, *others), kinds)]
        return pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), *lists], ["bucket", "tokens", "parts", "docs", "sizes", "ats", "matches"])

    def list_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, seen = Shingles(width), set()
        typical = int(np.median(frequency.value)) + 1
        for batch in batches:
            entries = by_bucket(batch, shingles, seen, typical)
            del batch  # else it stays until the next one is read
            if entries:
                yield entries
            del entries
        del shingles, seen
        release_memory()

    return documents.mapInArrow(list_prefixes, INDEX)


def have_partners(group: np.ndarray, size: np.ndarray, at: np.ndarray, matches: np.ndarray, percent: int) -> np.ndarray:
    """Whether another entry of the same group may belong to a similar set.

    In small groups every two entries are compared, by their sizes and by what is left of both sets from the
    shingle on. In larger ones the nearest sizes decide.
    """
    order = np.lexsort((size, group))
    group, size, at, matches = (c[order].astype(np.int64) for c in (group, size, at, matches))
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)])
    members = np.diff(np.append(starts, len(group)))
    members = np.repeat(members, members)
    found = np.zeros(len(order), bool)
    for apart in range(1, SMALL_GROUP):
        low = np.flatnonzero((group[apart:] == group[:-apart]) & ((members[apart:] <= SMALL_GROUP) | (apart == 1)))
        high = low + apart
        left = np.minimum(size[low] - at[low], size[high] - at[high]) + np.minimum(matches[low], matches[high]) - 1
        least = -(-percent * (size[low] + size[high]) // (100 + percent))
        meet = (100 * size[low] >= percent * size[high]) & ((members[low] > SMALL_GROUP) | (left >= least))
        found[low[meet]] = found[high[meet]] = True
    out = np.empty(len(order), bool)
    out[order] = found
    return out


def shared_entries(index: DataFrame, buckets: int, percent: int) -> DataFrame:
    """SHARED rows: entries of shingles that several documents of similar size list, each with the one that has fewest rarer shingles."""

    def pick(keys: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        token, part, doc, size, at, matches = (rows[c].combine_chunks().flatten().to_numpy() for c in ("tokens", "parts", "docs", "sizes", "ats", "matches"))
        home = (keys[0].as_py() - part.astype(np.int64)) % buckets
        token = home << 32 | token.view(np.uint32).astype(np.int64)
        held = np.flatnonzero((part > 0) | have_partners(token, size, at, matches, percent))
        order = held[np.lexsort([c[held] for c in (doc, size, at, part, token)])]
        token, part, doc, size, at, matches = (c[order] for c in (token, part, doc, size, at, matches))
        new = np.append(True, (token[1:] != token[:-1]) | (part[1:] != part[:-1]))
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, len(token)))
        first = np.repeat(starts, counts)
        kept = (np.repeat(counts, counts) > 1) | (part > 0)
        columns = (token, doc, size, at, matches, doc[first], size[first], at[first])
        return pa.table([pa.array(c[kept]) for c in columns], ["token", "doc", "size", "at", "matches", "first_doc", "first_size", "first_at"]).cast(ARROW_SHARED)

    return index.groupBy("bucket").applyInArrow(pick, SHARED)


def bitmaps(described: DataFrame, side: str = "") -> DataFrame:
    """Distinct bitmaps by document and size. They are shuffled once, in the way that joins on both need."""
    columns = ("doc", "size", "parity")
    return described.where("slice is null").select(*columns).repartition("doc", "size").distinct().select(*[F.col(c).alias(f"{side}{c}") for c in columns])


def room(size: Column, parity: Column, other: Column, other_parity: Column, percent: int) -> Column:
    """Whether sizes and parity bitmaps of two sets leave room for the threshold."""
    differing = sum((F.bit_count(parity[i].bitwiseXOR(other_parity[i])) for i in range(PARITY_WORDS)), F.lit(0))
    return (size + other - differing) / 2 >= least_overlap(size, other, percent)


def listed_texts(texts: DataFrame, listed: DataFrame) -> DataFrame:
    """The distinct texts of the listed documents, and of a few others that a filter of fixed size lets through.

    They are shuffled once, in the way that joins on the document need.
    """
    place = F.xxhash64("doc").bitwiseAND(F.lit(LISTED_BITS - 1))
    bit = F.lit(1).cast("long") * F.pow(F.lit(2), place % 32).cast("long")
    words = listed.groupBy(F.floor(place / 32).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    held = np.zeros(LISTED_BITS // 32, np.uint32)
    held[words["word"].to_numpy()] = words["bits"].to_numpy()
    bits = texts.sparkSession.sparkContext.broadcast(held)

    @F.arrow_udf("boolean")
    def may_be_listed(places: pa.Array) -> pa.Array:
        at = places.to_numpy()
        return pa.array((bits.value[at >> 5] >> (at & 31).astype(np.uint32) & 1).astype(bool))

    return texts.where(may_be_listed(place)).repartition("doc").dropDuplicates(["doc", "text"])


def overlap_pairs(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the (a, b) pairs whose sets reach the threshold. Texts travel, since their sets take more room."""
    pairs = write_through(pairs, "candidate_pairs")
    held = listed_texts(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc")))

    @F.arrow_udf("boolean")
    def link(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shingles = Shingles(width)
        for left, right in columns:
            out = []
            for a, b in zip(left, right):
                x, y = shingles.of(a.as_py()), shingles.of(b.as_py())
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                out.append(shared > 0 and 100 * shared >= percent * (len(both) - shared))
            yield pa.array(out, pa.bool_())
        del shingles
        release_memory()

    left, right = (held.select(F.col("doc").alias(doc), F.col("text").alias(text)) for doc, text in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").where(link("left", "right")).select("a", "b").distinct()


def merge_equal(shared: DataFrame, same: DataFrame) -> DataFrame:
    """SHARED rows in which the smallest of all documents with an equal set stands for the others."""
    names = same.where("doc != group").groupBy("doc", "size").agg(F.min("group").alias("group"))
    for side in ("", "first_"):
        own = names.select(F.col("doc").alias(f"{side}doc"), F.col("size").alias(f"{side}size"), F.col("group").alias(f"{side}group"))
        shared = shared.join(own, [f"{side}doc", f"{side}size"], "left").withColumn(f"{side}doc", F.coalesce(f"{side}group", f"{side}doc")).drop(f"{side}group")
    return shared.distinct()


def linked(links: DataFrame) -> DataFrame:
    """(doc, component) of (doc, group) memberships; a group is named by one of its documents."""
    return components(links, node="doc", group="group").select("doc", "component")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80, width: int = 5) -> DataFrame:
    """(key, n_shingles, component_id): component_id is the smallest key that links reach.

    Rows that repeat a key are kept as they are. Rows without a key aren't compared and have a null component.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    texts = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    described = write_through(describe_sets(texts, width), "shingle_sets")
    sizes = described.where("slice is null").select("doc", "size", "digest")
    copies = sizes.where("size > 0 and doc is not null").groupBy("digest").agg(F.min("doc").alias("group"), F.count(F.lit(1)).alias("n")).where("n > 1")
    same = write_through(sizes.join(copies, "digest").select("doc", "group"), "equal_sets")

    frequency = spark.sparkContext.broadcast(total_counts(described))
    buckets = (sizes.agg(F.sum("size")).first()[0] or 0) * (100 - percent) // (100 * BUCKET) + 1
    index = prefix_index(texts.where("doc is not null"), frequency, buckets, width, percent)
    shared = write_through(merge_equal(shared_entries(index, buckets, percent), sizes.join(copies, "digest").select("doc", "size", "group")), "shared_prefixes")
    to_first = (
        shared.where((F.col("doc") != F.col("first_doc")) & (100 * F.least("size", "first_size") >= percent * F.greatest("size", "first_size")))
        .where(F.least(F.col("size") - F.col("at"), F.col("first_size") - F.col("first_at")) >= least_overlap(F.col("size"), F.col("first_size"), percent))
        .select("doc", "size", "first_doc", "first_size")
        .distinct()
        .join(bitmaps(described), ["doc", "size"])
        .join(bitmaps(described, "first_"), ["first_doc", "first_size"])
        .where(room(F.col("size"), F.col("parity"), F.col("first_size"), F.col("first_parity"), percent))
        .select(F.col("doc").alias("a"), F.col("first_doc").alias("b"))
        .distinct()
    )
    links = write_through(overlap_pairs(to_first, texts, width, percent), "first_links")
    groups = same.unionByName(links.select(F.col("a").alias("doc"), F.col("b").alias("group"))).unionByName(links.select(F.col("b").alias("doc"), F.col("b").alias("group")))
    found = write_through(linked(groups), "first_components")

    more = write_through(overlap_pairs(open_pairs(shared, found, described, percent), texts, width, percent), "later_links")
    merged = linked(
        found.select("doc", F.col("component").alias("group"))
        .unionByName(more.select(F.col("a").alias("doc"), F.col("b").alias("group")))
        .unionByName(more.select(F.col("b").alias("doc"), F.col("b").alias("group")))
    )
    return sizes.join(merged, "doc", "left").select(F.col("doc").alias(key), F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def open_pairs(shared: DataFrame, found: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """(a, b) pairs of different components that share enough prefix shingles to be similar.

    In each shingle's list, documents outside the component of its first document meet all others.
    """
    held = shared.join(found, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    lists = held.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min_by("component", F.struct("at", "size", "doc")).alias("main")).where("low < high").select("token", "main")
    mixed = held.join(lists, "token").select("token", "doc", "size", "at", "matches", "component", (F.col("component") != F.col("main")).alias("apart"))
    mixed = write_through(mixed.join(bitmaps(described), ["doc", "size"]), "mixed_lists")
    a, b = mixed.where("apart").alias("a"), mixed.alias("b")
    size, other = F.col("a.size"), F.col("b.size")
    asked = F.least("a.matches", "b.matches")
    reach = F.least(size - F.col("a.at"), other - F.col("b.at"))
    meet = (
        (F.col("a.token") == F.col("b.token"))
        & (F.col("a.component") != F.col("b.component"))
        & (~F.col("b.apart") | (F.col("a.doc") < F.col("b.doc")))
        & (100 * F.least(size, other) >= percent * F.greatest(size, other))
        & (reach + asked - 1 >= least_overlap(size, other, percent))
        & room(size, F.col("a.parity"), other, F.col("b.parity"), percent)
    )
    return (
        a.join(b, meet)
        .groupBy(F.least("a.doc", "b.doc").alias("a"), F.greatest("a.doc", "b.doc").alias("b"))
        .agg(F.count(F.lit(1)).alias("matches"), F.min(asked).alias("asked"))
        .where("matches >= asked")
        .select("a", "b")
    )
