"""Packing of tokenized documents into training sequences with a steady mixture of sources.

Every source is a queue of tokens. A deficit round robin serves them: in each round a queue earns its
share of one token (its tokens over all tokens), and sends a token once it has earned half of one more
than it has sent. Every sequence so holds each source in the corpus's proportions, to within a token or
two, up to the end. What a queue has sent after a number of rounds has a closed form, so a task takes up
the credits at any sequence without going through the ones before; no deficit is lost between
sequences or partitions.

Sequences hold `window` tokens; what is left at the end goes into shorter ones whose lengths are powers
of two, so none needs padding. Documents are cut freely. A null text counts as empty and is its end
token alone; a null source is a source of its own.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, compress
from unicodedata import category, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.workers import release_memory
from lakeshore.sources.storage import write_through

#: `ids` holds 32-bit numbers behind each other; Spark moves bytes as they are, but arrays number by number.
TOKENS = "key bigint, queue string, part int, before bigint, tokens int, ids binary"
PIECES = "key bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
#: Bytes of text that a worker encodes at once, words that go through the tokenizer together, and documents cut at once.
SLICE_BYTES, WORDS, CUT = 8 << 20, 5_000, 1_000
#: Kinds of characters.
SPACE, LETTER, NUMBER, OTHER = range(4)


class MergeRanks:
    """The merges of a BPE with word ends, for plain words, many at a time.

    A zero byte stands for the end of a word, so that merge ranks alone give the ids. Plain words are those
    whose normal form no library disputes: visible characters up to Cyrillic, without capital sigma.
    """

    PLAIN = re.compile("[!-~\xa1-\u03a2\u03a4-\u052f]*").fullmatch

    def __init__(self, settings: dict):
        import tiktoken

        model = settings["model"]
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
        suffix, ranks = model["end_of_word_suffix"], {}
        for token, rank in model["vocab"].items():
            if rank < 512 + len(model["merges"]):
                ranks[bytes(map(byte_of.__getitem__, token.removesuffix(suffix))) + b"\0" * token.endswith(suffix)] = rank
        self.ends = np.zeros(len(ranks), bool)
        self.ends[[rank for token, rank in ranks.items() if token.endswith(b"\0")]] = True
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.kinds = np.array([{"L": LETTER, "N": NUMBER, "Z": SPACE}.get(category(chr(c))[0], OTHER) for c in range(1 << 16)], np.uint8)

    def piece_ends(self, chars: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """Which characters end a piece: a contraction such as 's or 'll, letters, one digit, or other characters."""
        last = np.append(kind[1:] != kind[:-1], True) | (kind == NUMBER)
        mark = np.flatnonzero(chars == ord("'"))
        mark = mark[(mark == 0) | (kind[mark - 1] != OTHER)]
        one, two = chars[mark + 1], chars[mark + 1] << 16 | chars[mark + 2]
        for size, held in ((1, np.isin(one, [ord(c) for c in "stmd"])), (2, np.isin(two, [ord(a) << 16 | ord(b) for a, b in ("re", "ve", "ll")]))):
            last[mark[held]] = False
            last[mark[held] + size] = True
        return last & (kind != SPACE)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words behind each other, and how many each has; a-z stand for A-Z."""
        text = normalize("NFC", " ".join([*words, " "])).lower()
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kind = self.kinds[chars]
        last = self.piece_ends(chars, kind)
        closed = np.stack([chars, np.zeros_like(chars)], 1)[np.stack([kind != SPACE, last], 1)]
        ids = self.encoding.encode_to_numpy(closed.tobytes().decode("utf-32-le"), disallowed_special=()).view(np.int32)
        pieces = np.cumsum(last)[kind == SPACE][: len(words)]
        return ids, np.diff(np.append(0, np.flatnonzero(self.ends[ids]) + 1)[pieces], prepend=0)


class WordTokens:
    """Ids of whole texts from those of their words: the tokenizer never joins what white space parts."""

    def __init__(self, tokenizer_json: str):
        self.content = tokenizer_json
        self.ranks = MergeRanks(json.loads(tokenizer_json))

    @cached_property
    def tokenizer(self):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def word_ids(self, words: list[str]) -> pa.ListArray:
        """The ids of each word. The few words that aren't plain go through the tokenizer itself."""
        plain = np.fromiter(map(bool, map(MergeRanks.PLAIN, words)), bool, len(words))
        ids, counts = self.ranks.encode(list(compress(words, plain)))
        found, sizes = [ids], [counts]
        other = list(compress(words, ~plain))
        for at in range(0, len(other), WORDS):
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(other[at : at + WORDS], add_special_tokens=False)]
            found.append(np.fromiter(chain.from_iterable(encoded), np.int32))
            sizes.append(np.array(list(map(len, encoded)), np.int64))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate([[0], *sizes])), pa.int32()), pa.array(np.concatenate(found)))
        return lists.take(pa.array(np.argsort(np.argsort(~plain, kind="stable"))))

    def encode(self, texts: pa.Array | list[str | None], end: int) -> list[np.ndarray]:
        """The ids of each text and the end token. Each distinct word is encoded once."""
        texts = pc.fill_null(pa.array(texts, pa.string()), "")
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))  # the tokenizer ignores case, too
        words = split.flatten().dictionary_encode()
        ids = self.word_ids(words.dictionary.to_numpy(zero_copy_only=False).tolist()).take(words.indices)
        ends = ids.offsets.to_numpy()[np.cumsum(split.value_lengths().to_numpy(), dtype=np.int64)]
        closed = np.insert(ids.values.to_numpy(), ends, end)
        return np.split(closed, ends[:-1] + np.arange(1, len(ends))) if len(ends) else []


_latest: list[WordTokens] = []


def worker_tokens(tokenizer_json: str) -> WordTokens:
    """The worker's tokenizer, kept from task to task as long as it is the same."""
    if not _latest or _latest[0].content != tokenizer_json:
        _latest[:] = [WordTokens(tokenizer_json)]
    return _latest[0]


@dataclass(frozen=True)
class Mixture:
    """Which tokens of which queue every sequence holds; totals are the queues' tokens."""

    totals: tuple[int, ...]
    window: int

    @cached_property
    def tokens(self) -> int:
        return sum(self.totals)

    @cached_property
    def kind(self) -> type:
        """Products of two token counts must fit: beyond 2^30 tokens, numbers of any length do."""
        return np.int64 if self.tokens < 1 << 30 else object

    @cached_property
    def short_ends(self) -> list[int]:
        """Where the sequences of the rest end, in tokens after the last full one."""
        rest, ends = self.tokens % self.window, [0]
        for bit in range(rest.bit_length() - 1, -1, -1):
            if rest >> bit & 1:
                ends.append(ends[-1] + (1 << bit))
        return ends

    @property
    def sequences(self) -> int:
        return self.tokens // self.window + len(self.short_ends) - 1

    def edges(self, sequences: np.ndarray) -> np.ndarray:
        """Tokens in all sequences before each one."""
        full = self.tokens // self.window
        over = np.clip(sequences - full, 0, len(self.short_ends) - 1)
        return np.minimum(sequences, full).astype(self.kind) * self.window + np.array(self.short_ends, self.kind)[over]

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """(round, queue): tokens that each queue has sent after so many rounds."""
        return (2 * rounds[:, None] * np.array(self.totals, self.kind) + self.tokens) // (2 * self.tokens)

    def served(self, sequences: np.ndarray) -> np.ndarray:
        """(sequence, queue): tokens of each queue in all sequences before each one."""
        edges = self.edges(sequences)
        low, high = np.maximum(edges - len(self.totals) - 1, 0), np.minimum(edges + len(self.totals) + 1, self.tokens)
        while (low < high).any():  # the first round after which enough tokens are sent
            middle = (low + high) // 2
            enough = self.sent(middle).sum(1) >= edges
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        sent = self.sent(low)
        last_round = sent - self.sent(np.maximum(low - 1, 0))
        too_many = sent.sum(1) - edges
        from_the_end = np.cumsum(last_round[:, ::-1], 1)[:, ::-1]
        return (sent - last_round * (from_the_end <= too_many[:, None])).astype(np.int64)

    def pieces(self, queue: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """(document, start, length, sequence, offset) of the pieces of documents that lie in their queues from `first` on."""
        totals = np.array(self.totals, np.float64)[queue]
        slack = (len(self.totals) + 2 + self.tokens / totals) / self.window + 1
        low = np.clip(np.floor(first / totals * self.tokens / self.window - slack), 0, self.sequences - 1).astype(np.int64)
        high = np.clip(np.ceil((first + length) / totals * self.tokens / self.window + slack + len(self.short_ends)), 0, self.sequences - 1).astype(np.int64)
        count = high - low + 1
        document = np.repeat(np.arange(len(queue)), count)
        sequence = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        needed = np.unique(np.concatenate([sequence, sequence + 1]))
        served = self.served(needed)
        here, following = np.searchsorted(needed, sequence), np.searchsorted(needed, sequence + 1)
        own = queue[document]
        begin = np.maximum(first[document], served[here, own])
        end = np.minimum((first + length)[document], served[following, own])
        before = np.cumsum(served, 1) - served  # tokens of the queues that come first in a sequence
        offset = before[following, own] - before[here, own] + begin - served[here, own]
        kept = end > begin
        return tuple(x[kept] for x in (document, begin - first[document], end - begin, sequence, offset))


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch's rows in slices of about SLICE_BYTES of text."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
    for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        if first < last:
            yield batch.slice(first, last - first)


def tokenize(documents: DataFrame, tokenizer: str, key: str, text: str, source: str, end: int) -> DataFrame:
    """TOKENS rows: `before` counts the tokens of the same queue earlier in the same partition."""
    with open(tokenizer) as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())  # the size of the tokenizer's file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, sent = worker_tokens(content.value), TaskContext.get().partitionId(), {}
        for batch in (piece for whole in batches for piece in text_slices(whole)):
            ids = words.encode(batch["text"], end)
            before = []
            for queue, own in zip(batch["queue"].to_pylist(), ids):
                before.append(sent.get(queue, 0))
                sent[queue] = before[-1] + len(own)
            columns = [pa.array([part] * len(ids), pa.int32()), pa.array(before, pa.int64()), pa.array(map(len, ids), pa.int32()), pa.array(map(np.ndarray.tobytes, ids), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["queue"], *columns], ["key", "queue", "part", "before", "tokens", "ids"])
            del ids, columns
        release_memory()

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"), F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("queue"))
    return rows.mapInArrow(encode, TOKENS)


def pack(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", source: str = "source", window: int = 4096, end: int = 2) -> DataFrame:
    """The pieces of all documents: which of a document's ids lie where in which sequence.

    The driver holds one number for each source; everything else stays with the tasks.
    """
    tokens = write_through(tokenize(documents, tokenizer, key, text, source, end), "packing_tokens")
    sums = write_through(tokens.groupBy("queue", "part").agg(F.sum("tokens").alias("tokens")), "packing_sums")
    totals = {r.queue: r.tokens for r in sums.groupBy("queue").agg(F.sum("tokens").alias("tokens")).orderBy("queue").collect()}
    mixture, places = Mixture(tuple(totals.values()), window), {queue: i for i, queue in enumerate(totals)}
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = write_through(sums.select("queue", "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("earlier")), "packing_offsets")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, CUT) for whole in batches for at in range(0, whole.num_rows, CUT)):
            ids, length = batch["ids"].to_pylist(), batch["tokens"].to_numpy().astype(np.int64)
            queue = np.array([places[q] for q in batch["queue"].to_pylist()])
            document, start, size, sequence, offset = mixture.pieces(queue, batch["first"].to_numpy(), length)
            checks = [zlib.crc32(memoryview(ids[d])[a:b]) for d, a, b in zip(document.tolist(), (4 * start).tolist(), (4 * (start + size)).tolist())]
            columns = [batch["key"].take(pa.array(document)), *(pa.array(c, pa.int64()) for c in (start, size, checks, length[document], sequence, offset))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
        release_memory()

    placed = tokens.join(offsets, ["queue", "part"]).select("key", "queue", (F.col("before") + F.col("earlier")).alias("first"), "tokens", "ids")
    return placed.mapInArrow(cut, PIECES).withColumnRenamed("key", key)
