"""Personal data in texts: spans by fixed rules, and more by a tagger that learned from labelled examples.

The rules find e-mail addresses, IPv4 addresses, card numbers (14 to 19 digits that pass the Luhn
check) and international phone numbers. The tagger is a linear-chain conditional random field over
word shapes; it adds secrets (keys, tokens, passwords) and local phone numbers that no rule's span
holds whole. Spans are (kind, start, end) in code points. A null text counts as empty and has no spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeshore.llm.personal_examples import EXAMPLES
from lakeshore.llm.workers import release_memory

RULED = ("email", "ip", "card", "phone")
LABELS = ("other", "secret", "phone")
FOUND = "struct<ruled:array<struct<kind:string,start:int,end:int>>,tagged:array<struct<kind:string,start:int,end:int>>>"
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
Span = tuple[str, int, int]

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*+")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")


def emails(text: str) -> Iterator[Span]:
    """Matches of [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+, each found from its @: long words cost no more."""
    upto, at = 0, text.find("@")
    while at >= 0:
        before = LOCAL_PART.match(text[upto:at][::-1]).end()
        if before and (domain := DOMAIN.match(text, at + 1)):
            yield "email", at - before, domain.end()
            upto = domain.end()
        else:
            upto = at + 1
        at = text.find("@", upto)


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def ruled_spans(text: str) -> list[Span]:
    """Spans by the fixed rules, by start and then kind."""
    spans = list(emails(text))
    if DIGIT.search(text):
        for m in ADDRESS.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                spans.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            digits = re.sub("[ -]", "", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
        for m in PHONE.finditer(text):
            if 10 <= len(DIGIT.findall(m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return sorted(spans, key=lambda s: (s[1], RULED.index(s[0])))


MARKS = "\"'()[]{}<>.,;:!?*#$%&=|"
#: Most letters in a word of each size class but the last.
SIZES = (3, 7, 11, 15, 23)


def features(word: str) -> list[str]:
    """What the tagger sees of a word: its shape, length and mixture, and the word itself without marks."""
    core = word.strip(MARKS)
    kinds = "a" if core.isalpha() else "".join("9" if c.isdigit() else "a" if c.isalpha() else "-" for c in core)
    runs = re.sub(r"(.)\1+", r"\1", kinds)
    mixture = min(sum(x + y in ("a9", "9a") for x, y in zip(runs, runs[1:])), 4)
    own = core.lower() if core.isalpha() and len(core) < 20 else ""
    return [
        f"size {bisect_left(SIZES, len(core))} mixture {mixture}",
        f"shape {runs[:8]}",
        f"digits {min(kinds.count('9'), 12)}",
        f"word {own}",
        f"ends {word[-1:] in ':='} {core == ''}",
    ]


@dataclass
class Tagger:
    """Weights of the field: of a word's features for itself and its neighbours, and of label pairs."""

    numbers: dict[str, int]
    weights: np.ndarray  # feature, place (before, own, after), label
    pairs: np.ndarray  # label, next label

    def scores(self, word: str) -> np.ndarray:
        """place, label: what the word adds to its follower, itself and its predecessor."""
        known = [self.numbers[f] for f in features(word) if f in self.numbers]
        return self.weights[known].sum(0)


def read_examples(table: str) -> list[tuple[list[str], list[int]]]:
    out = []
    for line in table.strip().splitlines():
        words, labels = [], []
        for part in re.findall(r"[^\s{]*\{[^}]*\}\S*|\S+", line):
            if marked := re.fullmatch(r"([^{]*)\{(\w+) ([^}]*)\}(.*)", part):
                inner = (marked[1] + marked[3] + marked[4]).split()
                words += inner
                labels += [LABELS.index(marked[2])] * len(inner)
            else:
                words.append(part)
                labels.append(0)
        out.append((words, labels))
    return out


def placed(own: np.ndarray) -> np.ndarray:
    """Each position's label scores from (position, place, label): its own and its neighbours' parts."""
    total = own[:, 1].copy()
    total[1:] += own[:-1, 0]
    total[:-1] += own[1:, 2]
    return total


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def train_tagger(table: str = EXAMPLES, rounds: int = 150, rate: float = 0.1, decay: float = 0.002) -> Tagger:
    """Fit the field to labelled lines by gradient ascent on their log-likelihood (forward-backward, Adam)."""
    examples = read_examples(table)
    numbers: dict[str, int] = {}
    seen = [[[numbers.setdefault(f, len(numbers)) for f in features(w)] for w in words] for words, _ in examples]
    n = len(LABELS)
    weights = np.zeros((len(numbers) * 3 * n) + n * n)
    moment, square = np.zeros_like(weights), np.zeros_like(weights)
    for turn in range(1, rounds + 1):
        own, pairs = weights[: -n * n].reshape(-1, 3, n), weights[-n * n :].reshape(n, n)
        slope = np.zeros_like(weights)
        own_slope, pair_slope = slope[: -n * n].reshape(-1, 3, n), slope[-n * n :].reshape(n, n)
        for known, (_, labels) in zip(seen, examples):
            scores = placed(np.stack([own[k].sum(0) for k in known]))
            forward, backward = scores.copy(), np.zeros_like(scores)
            for t in range(1, len(scores)):
                forward[t] += log_sum(forward[t - 1][:, None] + pairs, 0)
            for t in range(len(scores) - 2, -1, -1):
                backward[t] = log_sum(pairs + scores[t + 1] + backward[t + 1], 1)
            whole = log_sum(forward[-1], 0)
            gap = np.eye(n)[labels] - np.exp(forward + backward - whole)
            for t, k in enumerate(known):
                own_slope[k, 1] += gap[t]
                if t + 1 < len(known):
                    own_slope[k, 0] += gap[t + 1]
                    pair_slope[labels[t], labels[t + 1]] += 1
                    pair_slope -= np.exp(forward[t][:, None] + pairs + scores[t + 1] + backward[t + 1] - whole)
                if t:
                    own_slope[k, 2] += gap[t - 1]
        slope -= decay * len(examples) * weights
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights + rate * (moment / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return Tagger(numbers, weights[: -n * n].reshape(-1, 3, n), weights[-n * n :].reshape(n, n))


def best_labels(scores: np.ndarray, lengths: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Viterbi over many texts at once: the label of every word; scores hold the texts' words behind each other."""
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    labels = np.zeros(len(scores), np.int8)
    if not len(scores):
        return labels
    came_from = np.zeros(scores.shape, np.int8)
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # texts longer than t
    best = np.zeros((len(lengths), scores.shape[1]))
    best[: active[0]] = scores[starts[: active[0]]]
    for t in range(1, lengths[0]):
        k = active[t]
        paths = best[:k, :, None] + pairs
        at = starts[:k] + t
        came_from[at] = paths.argmax(1)
        best[:k] = paths.max(1) + scores[at]
    last = best.argmax(1)
    for t in range(lengths[0] - 1, -1, -1):
        k = active[t]
        at = starts[:k] + t
        labels[at] = last[:k]
        last[:k] = came_from[at, last[:k]]
    return labels


class WordScores(dict):
    """Word -> its row in a table of scores. Words that look alike to the tagger share a row."""

    def __init__(self, tagger: Tagger):
        super().__init__()
        self.tagger = tagger
        self.rows: list[np.ndarray] = []
        self.alike: dict[tuple, int] = {}

    def __missing__(self, word: str) -> int:
        core = word.strip(MARKS)
        if core.isalpha():
            own = core.lower()
            key: tuple = (bisect_left(SIZES, len(core)), own if f"word {own}" in self.tagger.numbers else "", word[-1] in ":=")
        else:
            key = tuple(features(word))
        if key not in self.alike:
            self.alike[key] = len(self.rows)
            self.rows.append(self.tagger.scores(word).astype(np.float32))
        self[word] = row = self.alike[key]
        return row


#: Distinct words whose scores a worker keeps, and texts that it tags at once.
REMEMBERED = 1 << 18
TEXTS = 1000


def holds_more(text: str, start: int, end: int, taken: list[Span]) -> bool:
    """Whether a letter or digit from start to end lies outside the taken spans, which are in order of their starts."""
    for _, begin, upto in taken:
        if begin >= end:
            break
        if any(map(str.isalnum, text[start:begin])):
            return True
        start = max(start, upto)
    return any(map(str.isalnum, text[start:end]))


def tagged_spans(text: str, labels: np.ndarray, taken: list[Span]) -> list[Span]:
    """Spans of neighbouring words with one label, without the marks around them, that hold more than what is taken."""
    spans: list[Span] = []
    previous = 0
    for word, label in zip(re.finditer(r"\S+", text), labels.tolist()):
        if label:
            inner = re.search(r"[^\W_](?:.*[^\W_])?", word[0])
            if inner:
                start, end = word.start() + inner.start(), word.start() + inner.end()
                if previous == label and spans:
                    spans[-1] = (LABELS[label], spans[-1][1], end)
                else:
                    spans.append((LABELS[label], start, end))
        previous = label
    return [s for s in spans if holds_more(text, s[1], s[2], taken)]


def finder(tagger: Tagger) -> Callable[[Column], Column]:
    """A column function: struct(ruled, tagged), both arrays of (kind, start, end)."""

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordScores(tagger)
        for batch in batches:
            ruled, tagged = [], []
            for at in range(0, len(batch), TEXTS):
                if len(known) > REMEMBERED:
                    known = WordScores(tagger)
                texts = [t or "" for t in batch.slice(at, TEXTS).to_pylist()]
                rows = [np.fromiter(map(known.__getitem__, t.split()), np.int32) for t in texts]
                lengths = np.array([len(r) for r in rows], np.int64)
                labels = tag_words(np.concatenate([np.zeros(0, np.int32), *rows]), lengths, known.rows, tagger.pairs)
                for text, size, end in zip(texts, lengths.tolist(), np.cumsum(lengths).tolist()):
                    own = labels[end - size : end]
                    ruled.append(ruled_spans(text))
                    tagged.append(tagged_spans(text, own, ruled[-1]) if own.any() else [])
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in spans], pa.list_(SPAN)) for spans in (ruled, tagged)]
            yield pa.StructArray.from_arrays(columns, ["ruled", "tagged"])
        del known
        release_memory()

    return find


def tag_words(rows: np.ndarray, lengths: np.ndarray, table: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Labels of all words of a batch; rows name their scores in the table."""
    if not len(rows):
        return np.zeros(0, np.int8)
    own = np.stack(table)
    scores = own[rows, 1]
    ends = np.cumsum(lengths[lengths > 0])
    inner = np.ones(len(rows), bool)
    inner[ends[:-1]] = False  # first words of the texts but the first
    inner[0] = False
    later = np.flatnonzero(inner)
    scores[later] += own[rows[later - 1], 0]
    scores[later - 1] += own[rows[later], 2]
    filled = lengths[lengths > 0]
    plain = np.minimum.reduceat(scores[:, 0] - scores[:, 1:].max(1), np.append(0, ends[:-1])) > most_gain(pairs)
    labels = np.zeros(len(rows), np.int8)
    open_words = np.repeat(~plain, filled)
    labels[open_words] = best_labels(scores[open_words], filled[~plain], pairs)
    return labels


def most_gain(pairs: np.ndarray) -> float:
    """What a word can gain from label pairs, at most, by not being `other`.

    Where every word of a text loses more than that, its best labels are all `other`.
    """
    return float(pairs[:, 1:].max() - pairs[0, 0] + max(0.0, pairs[1:, 0].max() - pairs[0, 0]))


@F.arrow_udf(StringType())
def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts with each span replaced by its kind, such as [EMAIL]; overlapping spans become one."""
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        if text and found:
            parts, upto = [], 0
            for s in sorted(found, key=lambda s: (s["start"], -s["end"])):
                if s["start"] >= upto:
                    parts += [text[upto : s["start"]], f"[{s['kind'].upper()}]"]
                upto = max(upto, s["end"])
            text = "".join([*parts, text[upto:]])
        out.append(text)
    return pa.array(out, pa.string())


def written_spans(*spans: Column) -> Column:
    """kind:start:end of all spans, by start and then kind (the rules' kinds first), with commas between."""
    ordered = F.array_sort(F.transform(F.concat(*spans), lambda s: F.struct(s["start"], F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, RULED)), s["kind"]), F.lit(0)), F.lit(99)), s["kind"].alias("kind"), s["end"].alias("end"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
