"""License notices and mentions in texts, matched by automata over words.

A template (see `license_templates`) compiles to an automaton whose steps are words: mandatory words
are single steps, optional regions can be skipped, and replaceable regions take any
words until the next mandatory wording. A text is accepted where all mandatory wording stands, in order and with
nothing else between. If a notice breaks off in a replaceable region and starts again, the later start counts.

Words are runs of characters other than the ASCII ones that aren't letters or digits; A-Z count as
a-z. A null text counts as empty and has no words, no labels and a score of 0.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.llm.license_templates import NOTICES, PHRASES

ANY = -1
NOT_IN_WORDS = bytes(c for c in range(0x80) if not chr(c).isalnum())
TO_SPACES = bytes.maketrans(NOT_IN_WORDS, b" " * len(NOT_IN_WORDS))
SPAN = pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())])
FOUND = "struct<n_words:bigint,mentions:array<struct<label:string,first:bigint,last:bigint>>,notices:array<struct<label:string,first:bigint,last:bigint>>,covered:bigint>"


def words_of(text: str) -> list[bytes]:
    return text.encode().lower().translate(TO_SPACES).split()


class Automaton:
    """All templates in one automaton. State 0 is the start; steps[state] are (word number or ANY, next state)."""

    def __init__(self, templates: Mapping[str, str]):
        self.numbers: dict[bytes, int] = {}
        self.steps: list[list[tuple[int, int]]] = [[]]
        self.skips: list[list[int]] = [[]]
        self.accepts: dict[int, str] = {}
        self.loops: dict[int, str] = {}  # states of replaceable regions
        for label, template in templates.items():
            self.accepts[self._compile(template, label)] = label
        self.closure = [self._reach(s) for s in range(len(self.steps))]
        self.moves = [self._moves(s) for s in range(len(self.steps))]
        self.openers = np.zeros(len(self.numbers) + 1, bool)
        self.opens_with_any = ANY in self.moves[0]
        self.openers[[w for w in self.moves[0] if w != ANY]] = True

    def _state(self) -> int:
        self.steps.append([])
        self.skips.append([])
        return len(self.steps) - 1

    def _compile(self, template: str, label: str) -> int:
        at = self._state()
        self.skips[0].append(at)
        optional: list[int] = []
        for part in re.split(r"(<<[^>]*>>)", template):
            if part == "<<beginOptional>>":
                optional.append(at)
            elif part == "<<endOptional>>":
                end = self._state()
                self.skips[at].append(end)
                self.skips[optional.pop()].append(end)
                at = end
            elif part == "<<var>>":
                following = self._state()
                self.steps[at].append((ANY, following))
                self.steps[following].append((ANY, following))
                self.loops[following] = label
                at = following
            else:
                for word in words_of(part):
                    following = self._state()
                    self.steps[at].append((self.numbers.setdefault(word, len(self.numbers) + 1), following))
                    at = following
        return at

    def _reach(self, state: int) -> list[int]:
        seen = [state]
        for s in seen:
            seen += [x for x in self.skips[s] if x not in seen]
        return seen

    def _moves(self, state: int) -> dict[int, list[int]]:
        moves = defaultdict(list)
        for s in self.closure[state]:
            for word, following in self.steps[s]:
                moves[word].append(following)
        return dict(moves)

    def find(self, numbers: np.ndarray) -> list[tuple[str, int, int]]:
        """(label, first word, last word) of each place where a template ends, its longest reading first.

        Work is done only from words that can open a template until no reading is left.
        """
        opening = np.arange(len(numbers)) if self.opens_with_any else np.flatnonzero(self.openers[numbers])
        found: dict[tuple[str, int], int] = {}
        at = 0
        for begin in opening.tolist():
            if begin < at:
                continue
            active: dict[int, int] = {}
            at = begin
            while at < len(numbers):
                word = int(numbers[at])
                following: dict[int, int] = {}
                for state, first in (*active.items(), (0, at)):
                    moves = self.moves[state]
                    for target in (*moves.get(word, ()), *moves.get(ANY, ())):
                        if target in self.loops:
                            following[target] = max(first, following.get(target, first))
                        elif following.get(target, at + 1) > first:
                            following[target] = first
                at += 1
                for state, first in following.items():
                    for s in self.closure[state]:
                        if s in self.accepts:
                            key = (self.accepts[s], at - 1)
                            found[key] = min(first, found.get(key, first))
                # A region that led to a whole notice is over.
                active = {s: first for s, first in following.items() if found.get((self.loops.get(s, ""), at - 1)) != first}
                if not active:
                    break
        return sorted(((label, first, last) for (label, last), first in found.items()), key=lambda x: (x[1], -x[2], x[0]))


def longest(found: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """For each label and first word, the longest reading only."""
    best: dict[tuple[str, int], tuple[str, int, int]] = {}
    for span in found:
        best.setdefault(span[:2], span)
    return list(best.values())


def covered_words(spans: list[tuple[str, int, int]]) -> int:
    total, upto = 0, -1
    for _, first, last in sorted(spans, key=lambda s: s[1]):
        total += max(0, last - max(first - 1, upto))
        upto = max(upto, last)
    return total


class Numbers(dict):
    """Words without a number are 0."""

    def __missing__(self, word: bytes) -> int:
        return 0


def scanner(phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> Callable[[Column], Column]:
    """A column function that finds the phrases ({phrase: label}) and notices ({label: template}).

    It returns struct(n_words, mentions, notices, covered); mentions and notices are places
    (label, first word, last word), `covered` counts the words inside any of them.
    """
    labels, phrases = list(phrases.values()), dict(phrases)

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automata = [Automaton({str(i): phrase for i, phrase in enumerate(phrases)}), Automaton(notices)]
        numbers = [Numbers(a.numbers).__getitem__ for a in automata]
        for batch in batches:
            rows = []
            for text in batch.to_pylist():
                words = words_of(text or "")
                spans = [a.find(np.fromiter(map(number, words), np.int32, len(words))) for a, number in zip(automata, numbers)]
                mentions = [(labels[int(i)], first, last) for i, first, last in spans[0]]
                full = longest(spans[1])
                rows.append((len(words), mentions, full, covered_words(mentions + full)))
            yield pa.StructArray.from_arrays(
                [
                    pa.array([r[0] for r in rows], pa.int64()),
                    pa.array([[dict(zip(("label", "first", "last"), s)) for s in r[1]] for r in rows], pa.list_(SPAN)),
                    pa.array([[dict(zip(("label", "first", "last"), s)) for s in r[2]] for r in rows], pa.list_(SPAN)),
                    pa.array([r[3] for r in rows], pa.int64()),
                ],
                ["n_words", "mentions", "notices", "covered"],
            )

    return scan


def joined_labels(*places: Column) -> Column:
    """The distinct labels of places, sorted, with commas between."""
    return F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.transform(p, lambda s: s["label"]) for p in places]))), ",")
