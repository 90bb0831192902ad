"""Splitting texts for byte-level BPE tokenizers, and per-worker caches of what was worked out before.

A tokenizer's ``.json`` definition is read once by the caller and travels to the executors as a string, so the
file need not exist there.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

# Classes of characters, as byte-level BPE tokenizers tell them apart.
_OTHER, _LETTER, _NUMBER, _SPACE, _UNSURE = range(5)
_CONTRACTIONS = (("s", "t", "m", "d"), ("re", "ve", "ll"))


class Memo(dict):
    """``memo[key]`` works out a missing value once.

    It holds at most two generations of ``limit`` entries: when the younger is full it becomes the older one, and
    what is asked for again moves back. So frequent keys stay and memory is bounded.
    """

    def __init__(self, compute: Callable, limit: int = 100_000):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
            if isinstance(key, (str, bytes)) and len(key) > 200:  # long junk rarely comes twice
                return value
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


@lru_cache(maxsize=1)
def worker_state(make: Callable, *arguments):
    """``make(*arguments)``, kept by a Python worker from task to task until it needs another state.

    Workers outlive stages, so what one stage remembered must not add to what the next one needs.
    """
    return make(*arguments)


def read_definition(path: str) -> str:
    """The tokenizer's JSON definition as text."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=4)
def tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def added_tokens(definition: str) -> dict[str, int]:
    """Added tokens by their text. Such strings inside a text are tokens of their own, as the library treats them."""
    found = tokenizer(definition).get_added_tokens_decoder()
    if any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in found.values()):
        raise ValueError("only added tokens that match their exact text are supported")
    return {t.content: i for i, t in found.items()}


def splitter(definition: str) -> Callable[[str], Iterator[tuple[bool, str]]]:
    """A function that cuts a text at the added tokens: pairs (is an added token, text)."""
    added = sorted(added_tokens(definition), key=len, reverse=True)
    if not added:
        return lambda text: iter([(False, text)])
    pattern = re.compile("(" + "|".join(map(re.escape, added)) + ")")

    def cut(text: str) -> Iterator[tuple[bool, str]]:
        if not any(a in text for a in added):
            return iter([(False, text)])
        return ((i % 2 == 1, part) for i, part in enumerate(pattern.split(text)))

    return cut


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point. Those that Python's Unicode tables don't know yet are unsure."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    found = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        category = unicodedata.category(chr(code))
        found[code] = _UNSURE if category == "Cn" else kinds.get(category[0], _OTHER)
    # White space is Python's, without the four separators U+001C to U+001F.
    found[[c for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]] = _SPACE
    return found


def pre_tokens(definition: str) -> Callable[[str], list[str]]:
    """A function that splits a text, free of added tokens, into pre-tokens.

    Runs of letters, of numbers and of other characters are pre-tokens, with one space before them; white space
    leaves its last character to what follows; English contractions after an apostrophe stand alone. Texts with
    characters newer than Python's Unicode tables are split by the tokenizer itself.
    """
    classes, split = _classes(), tokenizer(definition).pre_tokenizer.pre_tokenize_str

    def pieces_of(text: str) -> list[str]:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kinds = classes[codes]
        if (kinds == _UNSURE).any():
            return [text[start:end] for _, (start, end) in split(text)]
        changes = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
        # White space before another run: its last character starts a pre-token, joined by the run if it is U+0020.
        after_space = kinds[changes - 1] == _SPACE
        joined = after_space & (codes[changes - 1] == 32)
        starts = np.concatenate([changes[~joined], changes[after_space] - 1])
        quotes = changes[~joined & (codes[changes] == 39)]
        if len(text) > 1 and codes[0] == 39:
            quotes = np.append(quotes, 0)
        if len(quotes):
            cut = []
            for quote in quotes.tolist():
                for length, endings in enumerate(_CONTRACTIONS, 1):
                    if text[quote + 1:quote + 1 + length] in endings:
                        cut.append((quote + 1, quote + 1 + length))
            if cut:
                begun, ended = np.array(cut).T
                starts = np.concatenate([starts[~np.isin(starts, begun)], ended])
        bound = np.zeros(len(text) + 1, bool)
        bound[starts] = bound[0] = bound[-1] = True
        bounds = np.flatnonzero(bound).tolist()
        return [text[start:end] for start, end in zip(bounds, bounds[1:])]

    return pieces_of


@lru_cache(maxsize=1)
def byte_alphabet() -> dict[str, int]:
    """Byte of each character of the byte-level alphabet: printable Latin-1 stands for itself, the rest follows at 256."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def _to_alphabet() -> dict[int, str]:
    return {byte: char for char, byte in byte_alphabet().items()}


def in_byte_alphabet(piece: str) -> str:
    """The piece's UTF-8 bytes, written in the byte-level alphabet."""
    return piece.encode().decode("latin-1").translate(_to_alphabet())
