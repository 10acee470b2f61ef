"""Byte-level BPE encoding and decoding as Arrow column functions.

`encode` gives each text its token ids and the byte offset at which each token starts; `decode`
writes the vocabulary's bytes back to those offsets; `round_trip` does both at once, in one Python worker.
A null or empty text has no tokens, and decodes to no bytes. Texts are processed whole, however long,
and a few at a time.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.text_classes import token_starts

ENCODED = "struct<ids:array<int>,offsets:array<int>>"
CODED = "struct<ids:array<int>,offsets:array<int>,decoded:binary>"
#: Texts, and code points in the boundary scan, that are handled at once.
TEXTS, SCAN_CHARS = 500, 1 << 17
#: Bytes of pre-tokens and ids that a worker remembers, with about 250 for the objects of each.
REMEMBERED, PER_PIECE = 96 << 20, 250
#: Above every rank.
UNKNOWN = 1 << 40


def load_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a .tiktoken file: a token in base64 and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one pre-token: the adjacent pair of lowest rank merges first, the leftmost on ties."""
    if piece in ranks:
        return [ranks[piece]]
    parts = [piece[i : i + 1] for i in range(len(piece))]
    if len(parts) < 64:
        order = [ranks.get(a + b, UNKNOWN) for a, b in zip(parts, parts[1:])]
        while order and (lowest := min(order)) != UNKNOWN:
            i = order.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del order[i]
            if i:
                order[i - 1] = ranks.get(parts[i - 1] + parts[i], UNKNOWN)
            if i < len(order):
                order[i] = ranks.get(parts[i] + parts[i + 1], UNKNOWN)
        return [ranks[p] for p in parts]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    heap = [(ranks[a + b], i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if not parts[i] or j >= len(parts) or parts[i] + parts[j] != pair:
            continue  # one of the two has merged meanwhile
        parts[i], parts[j] = pair, b""
        after[i] = after[j]
        if after[j] < len(parts):
            before[after[j]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] < len(parts) and (new := parts[left] + parts[after[left]]) in ranks:
                heapq.heappush(heap, (ranks[new], left, new))
    return [ranks[p] for p in parts if p]


class PieceIds(dict):
    """Pre-token -> its ids as 32-bit integers, merged once and then remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.held = ranks, 0

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", merge_pairs(piece.encode(), self.ranks)).tobytes()
        size = PER_PIECE + 2 * len(piece) + len(ids)
        if self.held + size > REMEMBERED:
            self.clear()
            self.held = 0
        self.held += size
        self[piece] = ids
        return ids


_latest: list[PieceIds] = []


def worker_piece_ids(ranks: dict[bytes, int]) -> PieceIds:
    """The worker's merged pre-tokens, kept from task to task as long as the vocabulary is the same."""
    if not _latest or _latest[0].ranks is not ranks:
        _latest[:] = [PieceIds(ranks)]
    return _latest[0]


def encode_texts(texts: list[str], piece_ids: PieceIds) -> list[bytes]:
    """The ids of each text, as bytes."""
    out: list[bytes] = []
    at = 0
    while at < len(texts):
        upto, size = at, 0
        while upto < len(texts) and (upto == at or size + len(texts[upto]) < SCAN_CHARS):
            size += len(texts[upto]) + 1
            upto += 1
        joined = "\0".join(texts[at:upto])
        ends = np.cumsum([len(t) + 1 for t in texts[at:upto]]) - 1
        starts = token_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), ends[:-1])
        first = np.searchsorted(starts, np.append(0, ends[:-1] + 1)).tolist()
        last = np.searchsorted(starts, ends).tolist()
        bounds = [*starts.tolist(), len(joined)]
        for a, b, end in zip(first, last, ends.tolist()):
            stops = [*bounds[a + 1 : b], end] if b > a else []
            out.append(b"".join([piece_ids[joined[i:j]] for i, j in zip(bounds[a:b], stops)]))
        at = upto
    return out


def list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values, pa.int32()))


class Vocabulary:
    """A vocabulary on every worker; its size is that of the file, whatever the corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self.ranks: Broadcast[dict[bytes, int]] = spark.sparkContext.broadcast(load_ranks(path))

    def encode(self, text: Column) -> Column:
        """struct(ids, offsets): offsets are the byte positions, in the text's UTF-8, where tokens start."""
        return encoder(self.ranks)(F.coalesce(text.cast("string"), F.lit("")))

    def round_trip(self, text: Column) -> Column:
        """struct(ids, offsets, decoded): as `encode`, and the bytes that the ids decode to."""
        return encoder(self.ranks, decoding=True)(F.coalesce(text.cast("string"), F.lit("")))

    def decode(self, encoded: Column) -> Column:
        """The bytes of encoded texts."""
        return decoder(self.ranks)(encoded["ids"], encoded["offsets"])


def encoder(ranks: Broadcast[dict[bytes, int]], decoding: bool = False) -> Callable[[Column], Column]:
    @F.arrow_udf(CODED if decoding else ENCODED)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece_ids = worker_piece_ids(ranks.value)
        flat, sizes, places = token_bytes(ranks.value)

        def coded(texts: list[str]) -> pa.StructArray:
            encoded = encode_texts(texts, piece_ids)
            counts = np.array([len(e) // 4 for e in encoded], np.int64)
            ids = np.frombuffer(b"".join(encoded), np.int32)
            columns = [list_array(counts, ids), list_array(counts, starts_within(sizes[ids], counts))]
            if decoding:
                columns.append(pa.array([written(flat, sizes, places, np.frombuffer(e, np.int32)) for e in encoded], pa.binary()))
            return pa.StructArray.from_arrays(columns, ["ids", "offsets", "decoded"][: len(columns)])

        for batch in batches:
            yield pa.concat_arrays([coded(batch.slice(at, TEXTS).to_pylist()) for at in range(0, max(1, len(batch)), TEXTS)])

    return encode


def written(flat: np.ndarray, sizes: np.ndarray, places: np.ndarray, ids: np.ndarray, at: np.ndarray | None = None) -> bytes:
    """The bytes of a text's tokens, each at its offset; without offsets, one behind the other."""
    if not len(ids):
        return b""
    size = sizes[ids]
    at = np.cumsum(size) - size if at is None else at
    return flat[np.arange(int(at[-1] + size[-1])) + np.repeat(places[ids] - at, size)].tobytes()


def starts_within(sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The running sum of sizes before each token, from 0 in every text."""
    total = np.append(0, np.cumsum(sizes))
    first = np.cumsum(counts) - counts
    return total[:-1] - np.repeat(total[first], counts)


def token_bytes(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes behind each other, and each id's size and place there."""
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    tokens = [b""] * len(sizes)
    for token, rank in ranks.items():
        sizes[rank], tokens[rank] = len(token), token
    return np.frombuffer(b"".join(tokens), np.uint8), sizes, np.cumsum(sizes) - sizes


def decoder(ranks: Broadcast[dict[bytes, int]]) -> Callable[[Column, Column], Column]:
    @F.arrow_udf("binary")
    def decode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        flat, sizes, places = token_bytes(ranks.value)
        for ids, offsets in batches:
            out = []
            for i in range(len(ids)):
                own, at = ids[i].values, offsets[i].values
                out.append(b"" if own is None else written(flat, sizes, places, own.to_numpy(), at.to_numpy()))
            yield pa.array(out, pa.binary())

    return decode
