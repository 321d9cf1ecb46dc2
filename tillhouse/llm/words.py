"""Tokenize a batch of texts into hashed words without allocating a Python object per word."""

import unicodedata
from collections.abc import Sequence

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets, rolling_hashes, splitmix64

SPACE, NEWLINE, FULL_STOP, SYMBOL, IDEOGRAPH, DIGIT, LOWER, UPPER = range(8)

_HASH_BASE = 0xD6E8FEB86659FD93


class Words:
    """The words in a batch of texts, stored in order as parallel arrays.

    A word is a run of letters, digits and combining marks, or a single ideograph. Hashes are
    case-insensitive.

    Attributes:
        kinds: the class of each character in the concatenated, newline-terminated texts.
        text_bounds: the start offset of each text in ``kinds``.
        starts, ends: the start and end offsets of each word in ``kinds``.
        hashes: each word's unsigned 64-bit hash.
        text_of: the index of the text that contains each word.
        bounds: the index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: Sequence[str]):
        joined = "\n".join([*texts, ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        char_classes, char_hashes = _build_character_tables(code_points)
        self.kinds = char_classes[code_points]
        self.text_bounds = sizes_to_offsets([len(text) + 1 for text in texts])

        self._powers = np.full(len(code_points) + 1, _HASH_BASE, np.uint64).cumprod()
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.multiply(char_hashes[code_points], self._powers[:-1], out=self._sums[1:])
        self._sums.cumsum(out=self._sums)

        is_word_char = self.kinds >= IDEOGRAPH
        is_joinable = self.kinds > IDEOGRAPH
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~(is_joinable[1:] & is_joinable[:-1])
        self.starts = np.flatnonzero(is_word_char & is_boundary[:-1])
        self.ends = np.flatnonzero(is_word_char & is_boundary[1:]) + 1
        self.hashes = self.span_hashes(self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def __len__(self) -> int:
        return len(self.hashes)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of the characters in each span."""
        size = len(self._powers)
        shifted = (self._sums[ends] - self._sums[starts]) * self._powers[
            size - 1 - starts
        ]
        return splitmix64(shifted * np.uint64(pow(_HASH_BASE, -size, 2**64)))

    def gap_ends(self) -> np.ndarray:
        """Return the end offset of the whitespace and punctuation after each word, clipped to its text."""
        next_start = np.append(self.starts, len(self.kinds))[1:]
        return np.minimum(next_start, self.text_bounds[self.text_of + 1] - 1)

    def ngrams(
        self, size: int, hashes: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every ``size``-word n-gram within a single text.

        If given, ``hashes`` overrides the word hashes.
        """
        ngram_hashes = rolling_hashes(self.hashes if hashes is None else hashes, size)
        ngram_starts = np.flatnonzero(
            self.text_of[: len(ngram_hashes)] == self.text_of[size - 1 :]
        )
        return ngram_starts, ngram_hashes[ngram_starts]

    def within_text(self, word_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the ``offsets`` of the given words, relative to the start of each word's text."""
        return offsets[word_indices] - self.text_bounds[self.text_of[word_indices]]


def word_hashes(words: Sequence[str]) -> np.ndarray:
    """Return the hash that ``Words`` assigns to each entry, which must be a single word."""
    tokenized = Words(words)
    if (np.diff(tokenized.bounds) != 1).any():
        raise ValueError("Each entry must be exactly one word")
    return tokenized.hashes


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from each code point in use to its class and case-insensitive hash."""
    is_used = np.zeros(code_points.max(initial=0) + 1, bool)
    is_used[code_points] = True
    characters = [chr(code_point) for code_point in np.flatnonzero(is_used)]
    char_classes = np.zeros(len(is_used), np.uint8)
    char_hashes = np.zeros(len(is_used), np.uint64)
    char_classes[is_used] = [_classify_character(character) for character in characters]
    char_hashes[is_used] = splitmix64(
        np.array([ord(_fold_case(character)) for character in characters])
    )
    return char_classes, char_hashes


def _fold_case(character: str) -> str:
    folded = character.casefold()
    return folded if len(folded) == 1 else character.lower()[0]


def _classify_character(character: str) -> int:
    if character.isspace():
        return NEWLINE if character == "\n" else SPACE
    category = unicodedata.category(character)
    if category[0] not in "LMN":
        return FULL_STOP if character in ".!?。！？" else SYMBOL
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    return DIGIT if category[0] == "N" else UPPER if character.isupper() else LOWER
