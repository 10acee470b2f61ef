"""Boundaries of pre-tokens, found with array operations instead of a regular expression.

The split rule of the byte-level vocabularies is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Every code point gets a class (letter, number, white space, other, and a few classes that also
look at the next code points). A class is a function on the states of a small automaton. Functions
compose associatively, so a prefix scan over blocks of text gives the state before each code point,
and with it whether a pre-token starts there.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

LETTER, NUMBER, OTHER, SHORT, LONG, GAP, JOINING_SPACE, LONE_SPACE, RESET = range(9)

#: White_Space of the Unicode character database.
SPACES = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

#: Letters and numbers assigned in Unicode 16.0, which the vocabularies' split rule knows and older Python builds don't.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
NEW_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
    (0x1E5F1, 0x1E5FA),
]

IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_GAP, FRESH, ONE_LEFT, TWO_LEFT = range(8)
BLOCK = 64


@cache
def code_point_classes() -> np.ndarray:
    """LETTER, NUMBER, GAP (any white space) or OTHER for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    for ranges, kind in ((NEW_LETTERS, LETTER), (NEW_NUMBERS, NUMBER)):
        for first, last in ranges:
            table[first : last + 1] = kind
    table[SPACES] = GAP
    return table


def step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a code point of this class, and whether a pre-token starts at it."""
    if kind == RESET:
        return FRESH, True
    if state == TWO_LEFT:
        return ONE_LEFT, False
    if state == ONE_LEFT:
        return FRESH, False
    if kind in (SHORT, LONG):
        if state in (IN_OTHERS, AFTER_SPACE):
            return IN_OTHERS, False
        return (ONE_LEFT if kind == SHORT else TWO_LEFT), True
    if kind == GAP:
        return IN_GAP, state != IN_GAP
    if kind == JOINING_SPACE:
        return AFTER_SPACE, True
    if kind == LONE_SPACE:
        return FRESH, True
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS}[kind]
    return run, state not in (run, AFTER_SPACE)


@cache
def transition_functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(compose, apply, starts): all functions that texts can give, by number; the classes come first.

    compose[a, b] is the function "first a, then b", apply[a, state] its value, and
    starts[state, class] tells whether a pre-token starts.
    """
    functions = [tuple(step(s, kind)[0] for s in range(8)) for kind in range(9)]
    number: dict[tuple[int, ...], int] = {}
    for f in functions:
        number.setdefault(f, len(number))
    found = list(number)
    for f in found:  # grows while it is read
        for g in functions:
            if (h := tuple(g[x] for x in f)) not in number:
                number[h] = len(number)
                found.append(h)
    apply = np.array(found, np.uint8)
    places = 8 ** np.arange(8)
    keys = apply @ places
    order = np.argsort(keys)
    composed = np.stack([apply[:, f] @ places for f in apply])  # [a, b]: b after a
    compose = order[np.searchsorted(keys, composed, sorter=order)].astype(np.uint16)
    starts = np.array([[step(s, kind)[1] for kind in range(9)] for s in range(8)])
    return compose, apply, starts


@cache
def function_of_class() -> np.ndarray:
    apply = transition_functions()[1].tolist()
    return np.array([apply.index([step(s, kind)[0] for s in range(8)]) for kind in range(9)], np.uint16)


def composed(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """The numbers of the functions "first, then then", element by element."""
    compose = transition_functions()[0]
    return compose.ravel().take(first.astype(np.intp) * len(compose) + then)


def prefix_functions(functions: np.ndarray) -> np.ndarray:
    """For each position, the composition of all functions up to and including it."""
    n = len(functions)
    rows = -(-n // BLOCK)
    if rows <= 1:
        out = functions.copy()
        for i in range(1, n):
            out[i] = composed(out[i - 1], functions[i])
        return out
    padded = np.zeros(rows * BLOCK, np.uint16)
    padded[:n] = functions
    across = padded.reshape(rows, BLOCK).T.copy()  # across[i]: the i-th position of every block
    for i in range(1, BLOCK):
        across[i] = composed(across[i - 1], across[i])
    before = prefix_functions(across[-1])[:-1]  # whole blocks before each block but the first
    across[:, 1:] = composed(before, across[:, 1:])
    return across.T.reshape(-1)[:n]


def classes(codes: np.ndarray, resets: np.ndarray) -> np.ndarray:
    """The class of each code point; resets are the positions of separators between texts."""
    base = code_point_classes().take(codes)
    base[resets] = RESET
    following = np.append(base[1:], RESET)
    out = base.copy()
    last = (base == GAP) & (following != GAP) & (following != RESET)
    out[last] = np.where(codes[last] == 0x20, JOINING_SPACE, LONE_SPACE)
    quote = np.flatnonzero((codes == ord("'")) & (following == LETTER))
    if len(quote):
        one = codes[quote + 1]
        two = codes[np.minimum(quote + 2, len(codes) - 1)] * (quote + 2 < len(codes)) * (base[np.minimum(quote + 2, len(codes) - 1)] == LETTER)
        out[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        long = np.zeros(len(quote), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        out[quote[long]] = LONG
    return out


def token_starts(codes: np.ndarray, resets: np.ndarray) -> np.ndarray:
    """Positions at which a pre-token (or a separator) starts."""
    if not len(codes):
        return np.zeros(0, np.int64)
    kinds = classes(codes, resets)
    _, apply, starts = transition_functions()
    state = np.full(len(codes), FRESH, np.uint8)
    state[1:] = apply[:, FRESH].take(prefix_functions(function_of_class().take(kinds))[:-1])
    return np.flatnonzero(starts.ravel().take(state * np.uint8(9) + kinds))
