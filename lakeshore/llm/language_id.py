"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the bytes of a run of letters forwards and backwards and gives every position a
probability for each language; a text's probabilities are the mean over all its positions. The state
starts afresh at each word (and within very long runs every WINDOW bytes), so a worker computes a word
once and looks it up from then on.

Training is backpropagation through time in numpy, on as many distinct labelled texts of each language. A text
that is null or has no letter gets the language `und` with score 0; so do all texts if nothing was
labelled. Equal probabilities go to the language that sorts first.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.workers import release_memory

UNKNOWN = "und"
WINDOW = 24
PREDICTED = "struct<lang:string,score:double>"
TO_SPACES = bytes.maketrans(bytes(c for c in range(0x80) if not chr(c).isalpha()), b" " * (0x80 - 52))


def letter_runs(text: str) -> list[bytes]:
    """The text's runs of letters as lower-case UTF-8; characters beyond ASCII count as letters."""
    return text.encode().lower().translate(TO_SPACES).split()


def windows(word: bytes) -> list[bytes]:
    return [word] if len(word) <= WINDOW else [word[i : i + WINDOW] for i in range(0, len(word), WINDOW)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Layer:
    """One direction: input weights by byte, state weights, both for update, reset and new state side by side."""

    byte: np.ndarray  # 256, 3 * size
    state: np.ndarray  # size, 3 * size

    def run(self, text: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """The states after each byte of text (time, row), and what the way back needs."""
        size = len(self.state)
        h = np.zeros((text.shape[1], size), np.float32)
        states, kept = np.zeros((*text.shape, size), np.float32), []
        for t, column in enumerate(text):
            given, carried = self.byte[column], h @ self.state
            gates = sigmoid(given[:, : 2 * size] + carried[:, : 2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(given[:, 2 * size :] + reset * carried[:, 2 * size :])
            kept.append((h, update, reset, new, carried[:, 2 * size :]))
            h = new + update * (h - new)
            states[t] = h
        return states, kept

    def slopes(self, text: np.ndarray, kept: list[tuple[np.ndarray, ...]], outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time: the slopes of byte and state weights from those of the states."""
        byte, state = np.zeros_like(self.byte), np.zeros_like(self.state)
        back = np.zeros_like(outer[0])
        for t in range(len(text) - 1, -1, -1):
            h, update, reset, new, carried = kept[t]
            back = back + outer[t]
            inner = back * (1 - update) * (1 - new**2)
            given = np.concatenate([back * (h - new) * update * (1 - update), inner * carried * reset * (1 - reset), inner], 1)
            through = given.copy()
            through[:, 2 * len(state) :] *= reset
            np.add.at(byte, text[t], given)
            state += h.T @ through
            back = back * update + through @ self.state.T
        return byte, state


@dataclass
class Network:
    """Both directions and the output weights."""

    languages: list[str]
    forward: Layer
    backward: Layer
    out: np.ndarray  # 2 * size + 1, languages

    @staticmethod
    def fresh(languages: list[str], size: int, rng: np.random.Generator) -> Network:
        def weights(*shape: int) -> np.ndarray:
            return (rng.normal(size=shape) * 0.3).astype(np.float32)

        layers = [Layer(weights(256, 3 * size), weights(size, 3 * size)) for _ in range(2)]
        return Network(languages, *layers, weights(2 * size + 1, len(languages)))

    def weights(self) -> list[np.ndarray]:
        return [self.forward.byte, self.forward.state, self.backward.byte, self.backward.state, self.out]

    def label(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Each position's probabilities for rows of equal length (time, row), and what training needs."""
        there, kept = self.forward.run(text)
        back, kept_back = self.backward.run(text[::-1])
        joined = np.concatenate([there, back[::-1], np.ones((*text.shape, 1), np.float32)], 2)
        scores = joined @ self.out
        scores = np.exp(scores - scores.max(2, keepdims=True))
        return scores / scores.sum(2, keepdims=True), joined, (kept, kept_back)

    def slopes(self, text: np.ndarray, languages: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean log-loss over all positions."""
        gap, joined, (kept, kept_back) = self.label(text)
        gap[:, np.arange(text.shape[1]), languages] -= 1
        gap /= text.size
        outer, size = gap @ self.out.T, len(self.forward.state)
        forward = self.forward.slopes(text, kept, outer[:, :, :size])
        backward = self.backward.slopes(text[::-1], kept_back, outer[::-1, :, size : 2 * size])
        return [*forward, *backward, joined.reshape(-1, joined.shape[2]).T @ gap.reshape(-1, gap.shape[2])]


def train(samples: Sequence[tuple[str, str]], size: int = 16, batches: int = 1200, rows: int = 256, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit a network to (text, language) pairs. Each language gives an equal share of the letters."""
    rng = np.random.default_rng(seed)
    languages = sorted({language for _, language in samples})
    network = Network.fresh(languages, size, rng)
    counts: dict[int, Counter[tuple[bytes, int]]] = defaultdict(Counter)
    for text, language in samples:
        place = languages.index(language)
        for word in letter_runs(text):
            for part in windows(word):
                counts[len(part)][part, place] += 1
    if len(languages) < 2 or not counts:
        return network
    letters = np.zeros(len(languages))
    for length, words in counts.items():
        for (_, place), n in words.items():
            letters[place] += n * length
    groups = []
    for length, words in counts.items():
        shares = np.array([n * length / letters[place] for (_, place), n in words.items()])
        texts = np.frombuffer(b"".join(w for w, _ in words), np.uint8).reshape(-1, length).T
        groups.append((shares.sum(), shares.cumsum() / shares.sum(), texts, np.array([place for _, place in words])))
    chosen = rng.choice(len(groups), batches, p=np.array([g[0] for g in groups]) / sum(g[0] for g in groups))
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in network.weights()]
    for turn, group in enumerate(chosen, 1):
        _, shares, texts, places = groups[group]
        picked = np.minimum(np.searchsorted(shares, rng.random(rows)), len(places) - 1)
        step = rate * (1 - turn / (batches + 1))
        for w, slope, (mean, square) in zip(network.weights(), network.slopes(texts[:, picked], places[picked]), moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            w -= step * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-7)
    return network


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def training_sample(documents: DataFrame, text: str, language: str, texts_per_language: int) -> list[tuple[str, str]]:
    """Up to texts_per_language distinct texts with letters of each language, picked by a hash of the text."""
    labelled = documents.select(F.col(text).cast("string").alias("text"), F.col(language).alias("language")).dropna()
    labelled = labelled.where(has_letters(F.col("text"))).withColumn("hash", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("language").orderBy("hash"))
    picked = labelled.select("language", "hash").distinct().withColumn("place", place).where(F.col("place") <= texts_per_language).drop("place")
    texts = labelled.join(F.broadcast(picked), ["language", "hash"]).groupBy("hash", "language").agg(F.min("text").alias("text"))
    return [(row.text, row.language) for row in sorted(texts.collect())]


#: Distinct words whose sums a worker keeps, words that the network reads at once, and texts split at once.
REMEMBERED = 1 << 18
ROWS = 1024
TEXTS = 250


@dataclass
class WordSums:
    """Sums of the position probabilities of each word, with its length in the last column."""

    network: Network
    places: dict[bytes, int] = field(default_factory=dict)
    table: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.table = np.zeros((0, len(self.network.languages) + 1), np.float32)

    def rows(self, words: list[bytes]) -> np.ndarray:
        """The words' rows in the table, which grows by those not seen before."""
        places = self.places
        found = [places.setdefault(w, len(places)) for w in words]
        if len(places) > len(self.table):
            new = list(places)[len(self.table) :]
            self.table = np.concatenate([self.table, self.read(new)])
        return np.array(found, np.int64)

    def read(self, words: list[bytes]) -> np.ndarray:
        out = np.zeros((len(words), self.table.shape[1]), np.float32)
        by_length: dict[int, tuple[list[bytes], list[int]]] = defaultdict(lambda: ([], []))
        for i, word in enumerate(words):
            for part in windows(word):
                parts, places = by_length[len(part)]
                parts.append(part)
                places.append(i)
        for length, (parts, places) in by_length.items():
            texts = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, length)
            for at in range(0, len(parts), ROWS):
                sums = self.network.label(texts[at : at + ROWS].T)[0].sum(0)
                np.add.at(out, places[at : at + ROWS], np.pad(sums, ((0, 0), (0, 1)), constant_values=length))
        return out


def predictor(network: Network) -> Callable[[Column], Column]:
    """A column function: struct(lang, score), the likeliest language and its probability."""

    @F.arrow_udf(PREDICTED)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sums = WordSums(network)
        for batch in batches:
            languages, scores = [], []
            for at in range(0, len(batch), TEXTS):
                if len(sums.places) > REMEMBERED:
                    sums = WordSums(network)
                runs = [letter_runs(t) if t and network.languages and any(map(str.isalpha, t)) else [] for t in batch.slice(at, TEXTS).to_pylist()]
                rows = sums.rows([w for r in runs for w in r])
                end = 0
                for run in runs:
                    end += len(run)
                    if not run:
                        languages.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    pooled = sums.table[rows[end - len(run) : end]].sum(0, dtype=np.float64)
                    best = int(pooled[:-1].argmax())
                    languages.append(network.languages[best])
                    scores.append(min(1.0, float(pooled[best] / pooled[-1])))
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])
        del sums
        release_memory()

    return predict
