"""Numbers for the words of many texts, worked out once for each distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np

CHARS_AT_ONCE = 4_000_000
#: For texts that are split into lists of words, which take many times the memory of their letters.
CHARS_SPLIT_AT_ONCE = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' code points with a space before, between and after them; where those spaces are."""
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    ends = np.cumsum([len(word) + 1 for word in words])
    return codes, np.concatenate(([0], ends)).astype(np.int64)


def hash_words(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    if not words:
        return np.zeros(0, np.uint64)
    codes, spaces = letters(words)
    starts = spaces[:-1]
    place = np.arange(len(codes) - 1) - np.repeat(starts, np.diff(spaces))
    return mix(np.add.reduceat(mix((codes[:-1] << np.uint64(32)) + place.astype(np.uint64)), starts))


class WordMemory:
    """Looks up a row of numbers for each word of a text.

    ``describe`` gives the rows of a list of distinct words. Once about ``remembered``
    words are kept, those that the next texts don't use again are forgotten, which
    changes no result.
    """

    def __init__(self, describe: Callable[[list[str]], np.ndarray], remembered: int = 200_000):
        self.describe = describe
        self.remembered = remembered
        self.slots: dict[str, int] = {}
        self.rows = describe([])

    def look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The rows of all words of ``texts`` one after another, and the number of words of each text."""
        words = [text.split() for text in texts]
        seen = set().union(*words)
        new = list(seen - self.slots.keys())
        if len(self.slots) + len(new) > self.remembered:
            again = list(seen & self.slots.keys())
            self.rows = self.rows[[self.slots[word] for word in again]]
            self.slots = dict(zip(again, range(len(again)), strict=True))
        if new:
            self.slots.update(zip(new, range(len(self.slots), len(self.slots) + len(new)), strict=True))
            self.rows = np.concatenate((self.rows, self.describe(new)))
        sizes = np.array([len(x) for x in words], np.int64)
        slots = np.fromiter(map(self.slots.__getitem__, chain.from_iterable(words)), np.int64, int(sizes.sum()))
        return self.rows[slots], sizes


def in_slices(texts: Iterable[str | None], most_chars: int = CHARS_AT_ONCE) -> Iterator[list[str]]:
    """The texts in lists that end once they have ``most_chars`` characters; null is the empty text."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= most_chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def shingles(hashes: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, and the number of runs of each text.

    A text of fewer words has one run, of all its words; an empty text has none.
    """
    counts = np.where(sizes == 0, 0, np.maximum(sizes - width + 1, 1))
    ends = np.cumsum(sizes)
    starts = np.repeat(ends - sizes, counts)
    at = starts + np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
    last = np.repeat(ends, counts)
    padded = np.concatenate((hashes, np.zeros(1, np.uint64)))
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        word = padded[np.minimum(at + k, len(hashes))]
        out = mix(out * np.uint64(3) + np.where(at + k < last, word, np.uint64(k)))
    return out, counts


def sums_by_text(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of rows, zero for an empty run."""
    out = np.zeros((len(sizes), *values.shape[1:]), np.float64)
    full = sizes > 0
    if full.any():
        out[full] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[full], axis=0, dtype=np.float64)
    return out
