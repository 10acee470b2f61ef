"""Scores of texts under an n-gram model of the corpus, held in a log-frequency Bloom filter.

A token is a word (a run of characters other than ASCII white space, A-Z as a-z) or the end of a text. The
model holds the counts of all runs of one to three tokens in the texts it learns from. A token's probability
comes from the two tokens before it, as far as these were seen, then from one, then from the token alone, and
last from its spelling, by counts of one to three bytes in a row.

The filter is split by n-gram hash into shards of bounded size, as many as the corpus needs. The n-grams of
a chunk of texts go to their shards and their count levels come back, so no task holds more than one shard.
Byte runs, 2^24 at most, have a small filter of their own that every task gets.

Documents are handled in chunks of bounded size. A chunk lists its distinct words once. These lists are split by
hash and shuffled, many words to a row, to total the counts; each word's total and spelling go back to the chunks
in the order of the lists, without the word. Within a chunk, n-grams are made for a few texts at a time and looked
up in ranges, so that a worker's memory depends neither on the corpus nor on how many texts it reads at once. A
null text counts as empty: its only token is the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm import count_filter
from lakeshore.llm.fuse_filter import mixed
from lakeshore.llm.workers import release_memory
from lakeshore.sources.storage import write_through

CHUNKS = "chunk bigint, size int, words binary, counts binary, keys array<bigint>, learned array<boolean>, lengths array<int>, places binary"
WORDS = "chunk bigint, shard bigint, size int, words binary, counts binary"
TOTALS = "shard bigint, size int, words binary, totals binary, n_words bigint, n_distinct bigint, chunks array<bigint>, sizes array<int>, places array<binary>"
WORD_SCORES = "of_chunk bigint, shard bigint, size int, totals binary, spelling binary"
SCORES = "key bigint, learned boolean, n_tokens bigint, n_known bigint, log_counts double, score double"
NGRAMS = "chunk bigint, shard bigint, size int, ngrams binary, counts binary"
LEVELS = "of_chunk bigint, shard bigint, size int, levels binary"
#: Words in the longest n-grams.
ORDER = 3
#: Weight of the shorter n-grams' estimate, as a number of tokens seen after the same words.
BACK_OFF = 2.0
#: Shards of the filter: so many at least, and more once they would get more n-grams than this.
SHARDS = 512
SHARD_NGRAMS = 1 << 21
#: The same for the words that the chunks list.
WORD_SHARDS = 128
SHARD_WORDS = 1 << 20
#: Bytes of words whose spelling is read at a time.
SLICE_BYTES = 1 << 18
#: Tokens after which a chunk is closed, and of which n-grams are made at a time.
CHUNK_TOKENS, SLICE_TOKENS = 3 << 20, 1 << 18
#: Ranges of n-gram hashes in which a chunk's n-grams are looked up (a power of two).
RANGES = 16
#: Stands before and after a word's bytes; white space is never inside a word.
EDGE = 0x20
#: Shares of the estimates from three, two and one bytes in a word's spelling.
SPELLING = (0.75, 0.2, 0.05)


def pack(values: np.ndarray) -> bytes:
    """Numbers, compressed with their first bytes side by side, then their second bytes, and so on."""
    width = values.dtype.itemsize
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, width).T), "zstd", asbytes=True)


def unpack(packed: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    flat = np.frombuffer(pa.decompress(packed, size * width, "zstd"), np.uint8)
    return np.ascontiguousarray(flat.reshape(width, size).T).view(kind).ravel()


def pack_words(words: list[bytes]) -> bytes:
    """Words, compressed, after their size in bytes."""
    joined = b" ".join(words)
    return len(joined).to_bytes(8, "little") + pa.compress(joined, "zstd", asbytes=True)


def unpack_words(packed: bytes) -> list[bytes]:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True).split()


class Chunk:
    """Texts on their way into one row of CHUNKS."""

    def __init__(self):
        self.known: dict[bytes, int] = {}
        self.keys, self.learned, self.places, self.tokens = [], [], [], 0

    def add(self, key: int | None, text: str | None, learned: bool) -> None:
        known = self.known
        places = np.array([known.setdefault(w, len(known)) for w in (text or "").encode().lower().split()], np.int32)
        self.keys.append(key)
        self.learned.append(learned)
        self.places.append(places)
        self.tokens += len(places) + 1

    def row(self, number: int) -> pa.RecordBatch:
        used = [places for places, learned in zip(self.places, self.learned) if learned]
        counts = np.bincount(np.concatenate([np.zeros(0, np.int32), *used]), minlength=len(self.known))
        lists = [pa.array(self.keys, pa.int64()), pa.array(self.learned, pa.bool_()), pa.array(map(len, self.places), pa.int32())]
        columns = [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in lists]
        words, counts, places = (pa.array([x], pa.binary()) for x in (pack_words(list(self.known)), pack(counts), pack(np.concatenate([np.zeros(0, np.int32), *self.places]))))
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([len(self.known)], pa.int32()), words, counts, *columns, places], ["chunk", "size", "words", "counts", "keys", "learned", "lengths", "places"])


def split_chunks(documents: DataFrame, key: str, text: str, learned: Column) -> DataFrame:
    """CHUNKS rows: distinct words with their counts in learned texts, and each text as places in that list."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, chunk = TaskContext.get().partitionId() << 32, Chunk()
        for batch in batches:
            for of_text in zip(batch["key"], batch["text"], batch["learned"]):
                chunk.add(*(x.as_py() for x in of_text))
                if chunk.tokens >= CHUNK_TOKENS:
                    yield chunk.row(number)
                    number, chunk = number + 1, Chunk()
        if chunk.keys:
            yield chunk.row(number)
        del chunk
        release_memory()

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    return rows.mapInArrow(split, CHUNKS)


def byte_runs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(3, byte): numbers of the runs of three, two and one bytes that end at each byte of the words and at their
    closing edge; the runs they continue; and each byte's word."""
    flat = np.frombuffer(b"".join([b"  " + w + b" " for w in words]), np.uint8).astype(np.int64)
    lengths = np.array([len(w) + 3 for w in words], np.int64)
    owner = np.repeat(np.arange(len(words)), lengths)
    inside = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths) >= 2
    at = np.flatnonzero(inside)
    one, two, three = flat[at], flat[at - 1], flat[at - 2]
    runs = np.stack([3 << 24 | three << 16 | two << 8 | one, 2 << 24 | two << 8 | one, 1 << 24 | one])
    contexts = np.stack([5 << 24 | three << 8 | two, 4 << 24 | two, np.full(len(at), 6 << 24)])
    return runs, contexts, owner[at]


def word_numbers(words: list[bytes]) -> np.ndarray:
    import xxhash

    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64).view(np.int64)


def shards_for(size: int, least: int, most: int) -> int:
    """A power of two: `least` shards, or more once they would get over `most` entries each."""
    return max(least, 1 << (size // most).bit_length())


def shard_places(numbers: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of a chunk's words, shard after shard, and where each shard's begin."""
    shard = numbers.view(np.uint64) >> np.uint64(65 - shards.bit_length())
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))


def list_words(chunks: DataFrame, shards: int) -> DataFrame:
    """WORDS rows: each chunk's distinct words by shard, with their counts in learned texts."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, size, packed, counts in zip(*(batch[name].to_pylist() for name in ("chunk", "size", "words", "counts"))):
                words, counts = unpack_words(packed), unpack(counts, size, np.int64)
                order, edges = shard_places(word_numbers(words), shards)
                held = np.flatnonzero(np.diff(edges))
                places = [order[edges[shard] : edges[shard + 1]] for shard in held]
                own = pa.array([pack_words([words[i] for i in at.tolist()]) for at in places], pa.binary())
                columns = [pa.array([chunk] * len(held), pa.int64()), pa.array(held, pa.int64()), pa.array(map(len, places), pa.int32()), own, pa.array([pack(counts[at]) for at in places], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "shard", "size", "words", "counts"])
        release_memory()

    return chunks.select("chunk", "size", "words", "counts").mapInArrow(split, WORDS)


def total_words(rows: pa.Table) -> pa.Table:
    """One TOTALS row: a shard's distinct words with their counts in all chunks, and each chunk's words as places among them."""
    known: dict[bytes, int] = {}
    sizes = rows["size"].to_pylist()
    place = np.array([known.setdefault(w, len(known)) for packed in rows["words"].to_pylist() for w in unpack_words(packed)], np.int32)
    counts = np.concatenate([unpack(x, n, np.int64) for x, n in zip(rows["counts"].to_pylist(), sizes)])
    totals = np.bincount(place, counts, len(known)).astype(np.int64)
    places = [pack(x) for x in np.split(place, np.cumsum(sizes)[:-1])]
    values = [rows["shard"][0].as_py(), len(known), pack_words(list(known)), pack(totals), int(totals.sum()), int((totals > 0).sum()), rows["chunk"].to_pylist(), sizes, places]
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.binary())]
    return pa.table([pa.array([value], kind) for value, kind in zip(values, kinds)], ["shard", "size", "words", "totals", "n_words", "n_distinct", "chunks", "sizes", "places"])


def word_slices(words: list[bytes]) -> Iterator[slice]:
    """Some words at a time, by their bytes."""
    cuts = np.flatnonzero(np.diff(np.cumsum([len(w) + 1 for w in words]) // SLICE_BYTES)) + 1
    for first, last in zip([0, *cuts], [*cuts, len(words)]):
        if first < last:
            yield slice(first, last)


def count_runs(totals: DataFrame) -> DataFrame:
    """(ngram, n) of all byte runs and their contexts, each word weighted with its count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, packed, counts in zip(*(batch[name].to_pylist() for name in ("size", "words", "totals"))):
                counts = unpack(counts, size, np.int64)
                words = [w for w, n in zip(unpack_words(packed), counts.tolist()) if n]
                counts = counts[counts > 0]
                for some in word_slices(words):
                    runs, contexts, owner = byte_runs(words[some])
                    ngrams, place = np.unique(np.concatenate([runs, contexts]), return_inverse=True)
                    n = np.zeros(len(ngrams), np.int64)
                    np.add.at(n, place.ravel(), np.tile(counts[some][owner], 6))
                    yield pa.RecordBatch.from_arrays([pa.array(ngrams), pa.array(n)], ["ngram", "n"])
        release_memory()

    return totals.select("size", "words", "totals").mapInArrow(count, "ngram bigint, n bigint").groupBy("ngram").agg(F.sum("n").alias("n"))


@dataclass
class Tokens:
    """The tokens of a chunk's texts behind each other, each text closed by its end."""

    numbers: np.ndarray
    text: np.ndarray
    ends: np.ndarray

    @staticmethod
    def read(numbers: np.ndarray, lengths: np.ndarray, places: np.ndarray) -> Tokens:
        ends = np.cumsum(lengths + 1, dtype=np.int64) - 1
        tokens = np.full(len(places) + len(lengths), word_numbers([bytes([EDGE])])[0])
        inner = np.ones(len(tokens), bool)
        inner[ends] = False
        tokens[inner] = numbers[places]
        return Tokens(tokens.view(np.uint64), np.repeat(np.arange(len(lengths)), lengths + 1), ends)

    def firsts(self) -> np.ndarray:
        return np.append(0, self.ends[:-1] + 1)[: len(self.ends)]

    def ngrams(self, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """N-grams as shard << 32 | number within the shard, and the text of each.

        All single tokens come first, then each with the one before it (an end stands before a text's first),
        then each but the texts' first with the two before it.
        """
        one = self.numbers
        two = mixed(np.roll(one, 1) * np.uint64(3) + one, 1)
        three = np.delete(mixed(np.roll(two, 1) * np.uint64(3) + one, 2), self.firsts())
        return np.concatenate([one, two, three]) >> np.uint64(33 - shards.bit_length()), np.concatenate([self.text, self.text, np.delete(self.text, self.firsts())])


def slices(numbers: np.ndarray, lengths: np.ndarray, places: np.ndarray) -> Iterator[tuple[slice, Tokens]]:
    """A chunk's texts, a few at a time: which they are, and their tokens."""
    ends = np.cumsum(lengths, dtype=np.int64)
    cuts = np.flatnonzero(np.diff((ends + np.arange(len(ends))) // SLICE_TOKENS)) + 1
    for first, last in zip([0, *cuts], [*cuts, len(lengths)]):
        if first < last:
            yield slice(first, last), Tokens.read(numbers, lengths[first:last], places[ends[first] - lengths[first] : ends[last - 1]])


def chunk_ngrams(numbers: np.ndarray, lengths: np.ndarray, places: np.ndarray, shards: int, learned: np.ndarray | None = None) -> np.ndarray:
    """All n-grams of a chunk, slice after slice; with `learned`, doubled and odd where they come from a learned text."""
    out, end = np.empty(ORDER * (len(places) + len(lengths)) - len(lengths), np.uint64), 0
    for texts, tokens in slices(numbers, lengths, places):
        ngrams, text = tokens.ngrams(shards)
        out[end : end + len(ngrams)] = ngrams if learned is None else ngrams << np.uint64(1) | learned[texts][text].astype(np.uint64)
        end += len(ngrams)
    return out


def list_ngrams(chunks: DataFrame, shards: int) -> DataFrame:
    """NGRAMS rows: each chunk's distinct n-grams by shard, in order, with their counts in learned texts."""

    def by_shard(marked: np.ndarray) -> Iterator[tuple[int, int, bytes, bytes]]:
        marked.sort()
        edges = np.searchsorted(marked, np.arange(shards + 1, dtype=np.uint64) << np.uint64(33))
        for shard in np.flatnonzero(np.diff(edges)):
            own = marked[edges[shard] : edges[shard + 1]]
            ngrams = (own >> np.uint64(1)).astype(np.uint32)
            first = np.flatnonzero(np.append(True, ngrams[1:] != ngrams[:-1]))
            counts = np.add.reduceat((own & np.uint64(1)).astype(np.int32), first, dtype=np.int32)
            yield int(shard), len(first), pack(np.diff(ngrams[first], prepend=np.uint32(0))), pack(counts)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lengths, learned = (batch[name][row].values.to_numpy(zero_copy_only=False) for name in ("lengths", "learned"))
                numbers = word_numbers(unpack_words(batch["words"][row].as_py()))
                places = unpack(batch["places"][row].as_py(), lengths.sum(), np.int32)
                shard, size, ngrams, counts = zip(*by_shard(chunk_ngrams(numbers, lengths, places, shards, learned)))
                columns = [pa.array([batch["chunk"][row].as_py()] * len(shard), pa.int64()), pa.array(shard, pa.int64()), pa.array(size, pa.int32()), pa.array(ngrams, pa.binary()), pa.array(counts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "shard", "size", "ngrams", "counts"])
        release_memory()

    return chunks.select("chunk", "words", "lengths", "places", "learned").mapInArrow(split, NGRAMS)


def look_up(rows: pa.Table) -> pa.Table:
    """Fill one shard of the filter with the counts of all chunks, and read each chunk's n-grams from it."""
    sizes = rows["size"].to_pylist()
    listed = np.concatenate([np.cumsum(unpack(x, n, np.uint32), dtype=np.uint32) for x, n in zip(rows["ngrams"].to_pylist(), sizes)])
    seen = np.concatenate([unpack(x, n, np.int32) for x, n in zip(rows["counts"].to_pylist(), sizes)])
    ngrams, place = np.unique(listed, return_inverse=True)
    counts = np.bincount(place, seen, len(ngrams))
    ngrams = ngrams.astype(np.uint64)
    levels = count_filter.read_levels(count_filter.fill(ngrams[counts > 0], counts[counts > 0]), ngrams).astype(np.uint8)[place]
    answers = pa.array([pack(x) for x in np.split(levels, np.cumsum(sizes)[:-1])], pa.binary())
    return pa.table([rows["chunk"], rows["shard"], rows["size"], answers], ["of_chunk", "shard", "size", "levels"])


def read_levels(ngrams: np.ndarray, distinct: np.ndarray, shards: int) -> np.ndarray:
    """The level of each n-gram, from those of the distinct ones in order."""
    out, done = np.empty(len(ngrams), np.uint8), 0
    for low in range(0, shards << 32, (shards << 32) // RANGES):
        at = np.flatnonzero((ngrams >= np.uint64(low)) & (ngrams < np.uint64(low + (shards << 32) // RANGES)))
        own, place = np.unique(ngrams[at], return_inverse=True)
        out[at] = distinct[done : done + len(own)][place]
        done += len(own)
    return out


def spelling_scores(words: list[bytes], bits: np.ndarray) -> np.ndarray:
    """ln of each word's probability by its spelling, from the filter's counts of byte runs."""
    runs, contexts, owner = byte_runs(words)
    ngrams, place = np.unique(np.concatenate([runs, contexts]), return_inverse=True)
    counts = count_filter.read_counts(bits, ngrams.view(np.uint64))[place.reshape(6, -1)]
    shares = np.minimum(counts[:3] / np.maximum(counts[3:], 1), 1)
    byte = np.array(SPELLING) @ shares * (1 - 1e-4) + 1e-4 / 256  # a byte never seen keeps a chance
    return np.bincount(owner, np.log(byte), len(words))


def score_words(totals: DataFrame, bits: Broadcast) -> DataFrame:
    """WORD_SCORES rows: the total counts and spelling scores of each chunk's words, in the order of its WORDS rows."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, size, packed, counts, chunks, sizes, places in zip(*(batch[name].to_pylist() for name in ("shard", "size", "words", "totals", "chunks", "sizes", "places"))):
                words, counts = unpack_words(packed), unpack(counts, size, np.int64)
                spelling = np.concatenate([spelling_scores(words[some], bits.value) for some in word_slices(words)])
                at = [unpack(x, n, np.int32) for x, n in zip(places, sizes)]
                columns = [pa.array(chunks, pa.int64()), pa.array([shard] * len(chunks), pa.int64()), pa.array(sizes, pa.int32()), *(pa.array([pack(values[x]) for x in at], pa.binary()) for values in (counts, spelling))]
                yield pa.RecordBatch.from_arrays(columns, ["of_chunk", "shard", "size", "totals", "spelling"])
        release_memory()

    return totals.select("shard", "size", "words", "totals", "chunks", "sizes", "places").mapInArrow(read, WORD_SCORES)


def log_probabilities(tokens: Tokens, counts: np.ndarray, unseen: np.ndarray, n_tokens: int, distinct: int) -> np.ndarray:
    """ln of each token's probability. `counts` are those of its n-grams, `unseen` is ln of its probability as a new token.

    New tokens get the weight of as many tokens as there are distinct ones.
    """
    size, firsts = len(tokens.numbers), tokens.firsts()
    one, two, three = np.minimum(counts[:size], n_tokens), counts[size : 2 * size], np.zeros(size)
    three[np.delete(np.arange(size), firsts)] = counts[2 * size :]
    new = max(distinct, 1)
    known, left = one / (n_tokens + new), new / (n_tokens + new)
    before_one, before_two = np.roll(one, 1), np.roll(two, 1)
    before_two[firsts] = 0
    for seen, before in ((np.minimum(two, one), before_one), (np.minimum(three, two), before_two)):
        known = (np.minimum(seen, before) + BACK_OFF * known) / (before + BACK_OFF)
        left = BACK_OFF * left / (before + BACK_OFF)
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(known), np.log(left) + unseen)


def score(documents: DataFrame, learned: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: tokens, and its log10 probability by the model and by smoothed token counts.

    Both learn from the documents for which `learned` holds. Returns (key, learned, n_tokens, n_known,
    train_tokens, base_score, score).
    """
    chunks = write_through(split_chunks(documents, key, text, learned), "text_chunks")
    n_all, n_listed, texts_learned = chunks.agg(
        F.coalesce(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda n, length: n + length + 1)), F.lit(0)),
        F.coalesce(F.sum("size"), F.lit(0)),
        F.coalesce(F.sum(F.size(F.filter("learned", lambda learned: learned))), F.lit(0)),
    ).first()
    word_shards, shards = shards_for(n_listed, WORD_SHARDS, SHARD_WORDS), shards_for(ORDER * n_all, SHARDS, SHARD_NGRAMS)
    totals = write_through(list_words(chunks, word_shards).groupBy("shard").applyInArrow(total_words, TOTALS), "word_counts")
    n_words, n_distinct = totals.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in ("n_words", "n_distinct"))).first()
    n_tokens, distinct_tokens = n_words + texts_learned, n_distinct + (texts_learned > 0)

    levels = list_ngrams(chunks, shards).groupBy("shard").applyInArrow(look_up, LEVELS)
    bits = documents.sparkSession.sparkContext.broadcast(count_filter.build(write_through(count_runs(totals), "byte_run_counts")))

    end = np.log(max(texts_learned, 0.5) / max(n_tokens, 1))
    go_on = np.log(max(n_words, 0.5) / max(n_tokens, 1))

    def total(left: pa.Table, right: pa.Table) -> pa.Table:
        keys, learned, lengths = (left[name].combine_chunks().flatten() for name in ("keys", "learned", "lengths"))
        numbers, lengths = word_numbers(unpack_words(left["words"][0].as_py())), lengths.to_numpy()
        places = unpack(left["places"][0].as_py(), lengths.sum(), np.int32)
        words = right.filter(pc.is_valid(right["totals"])).sort_by("shard")
        n, spelled = np.zeros(len(numbers)), np.zeros(len(numbers))
        order, _ = shard_places(numbers, word_shards)
        for values, name, kind in ((n, "totals", np.int64), (spelled, "spelling", np.float64)):
            values[order] = np.concatenate([np.zeros(0, kind), *(unpack(x, size, kind) for x, size in zip(words[name].to_pylist(), words["size"].to_pylist()))])
        read = right.filter(pc.is_valid(right["levels"])).select(["shard", "size", "levels"]).sort_by("shard")
        distinct = np.concatenate([unpack(x, size, np.uint8) for x, size in zip(read["levels"].to_pylist(), read["size"].to_pylist())])
        levels = read_levels(chunk_ngrams(numbers, lengths, places, shards), distinct, shards)

        log_n, begin, ngram, sums = np.log10(n + 0.5), 0, 0, []
        for texts, tokens in slices(numbers, lengths, places):
            inner = places[begin : begin + lengths[texts].sum()]
            document = np.repeat(np.arange(len(tokens.ends)), lengths[texts])
            counts = count_filter.middle(np.arange(256))[levels[ngram : ngram + ORDER * len(tokens.numbers) - len(tokens.ends)]]
            unseen = np.full(len(tokens.numbers), end)
            unseen[np.delete(np.arange(len(unseen)), tokens.ends)] = spelled[inner] + go_on
            by_model = log_probabilities(tokens, counts, unseen, n_tokens, distinct_tokens)
            sums.append([np.bincount(document, values[inner], len(tokens.ends)) for values in (n > 0, log_n)] + [np.bincount(tokens.text, by_model, len(tokens.ends)) / np.log(10)])
            begin, ngram = begin + len(inner), ngram + len(counts)
        n_known, log_counts, scores = map(np.concatenate, zip(*sums))
        totals = [pa.array(x, pa.int64()) for x in (lengths + 1, n_known.astype(np.int64) + (texts_learned > 0))]
        release_memory()
        return pa.table([keys, learned, *totals, pa.array(log_counts + np.log10(texts_learned + 0.5)), pa.array(scores)], ["key", "learned", "n_tokens", "n_known", "log_counts", "score"])

    answers = score_words(totals, bits).unionByName(levels, allowMissingColumns=True)
    scored = chunks.select("chunk", "keys", "learned", "words", "lengths", "places").groupBy("chunk").cogroup(answers.groupBy("of_chunk")).applyInArrow(total, SCORES)
    per_token = float(np.log10(n_tokens + 0.5 * (distinct_tokens + 1)))
    return scored.select(
        F.col("key").alias(key), "learned", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), (F.col("log_counts") - F.col("n_tokens") * per_token).alias("base_score"), "score"
    )
