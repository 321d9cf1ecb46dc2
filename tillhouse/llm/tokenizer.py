"""Tokenizers that travel with the tasks, so executors need no vocabulary file.

Text is always ordinary text: no special token is added to it, and none is recognised in it.
"""

import base64
import os
import re
from abc import ABC, abstractmethod
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# How text is split before merging; it has to be the pattern that the vocabulary was made with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_MAX_WHITESPACE_RUN = 2**17
_WHITESPACE_RUN_PATTERN = re.compile(r"\s{2,}")


class Tokenizer(ABC):
    """A vocabulary of ``size`` ids. Those from ``size`` on are free for a caller's own markers."""

    size: int

    @staticmethod
    def load(path: str | Path | None = None) -> "Tokenizer":
        """From a ``.tiktoken`` rank file, a ``tokenizers`` ``.json`` or a SentencePiece ``.model``.

        The default is ``DEFAULT_VOCABULARY`` in the folder ``$TOKENIZER_DIR``.
        """
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a vocabulary file, or set TOKENIZER_DIR")
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        formats = {
            ".tiktoken": TiktokenTokenizer,
            ".json": HuggingFaceTokenizer,
            ".model": SentencePieceTokenizer,
        }
        if file.suffix not in formats:
            raise ValueError(f"{file.name} must end in one of {', '.join(formats)}")
        return formats[file.suffix](file.read_bytes())

    @abstractmethod
    def encode(self, text: str) -> np.ndarray:
        """The ids of the whole text."""

    @abstractmethod
    def spans(self, text: str) -> np.ndarray:
        """Each token's start and end, in two rows that never descend.

        A token covers at least one character, and all of a character that it has any byte of.
        """


class TiktokenTokenizer(Tokenizer):
    """Byte-level BPE from a tiktoken rank file, with a base64 token and its id on each line."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        lines = filter(None, map(bytes.split, ranks.splitlines()))
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.size = max(ids.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in ids.items():
            self.tokens[rank] = token
        begun = [
            len(token.translate(None, _UTF8_CONTINUATION_BYTES))
            for token in self.tokens
        ]
        self._characters_begun = np.array(begun, np.int32)
        self._starts_mid_character = np.array(
            [b"\x80" <= token < b"\xc0" for token in self.tokens]
        )
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ids, special_tokens={}
        )

    def encode(self, text: str) -> np.ndarray:
        """The splitter overflows on huge runs of white space, so they are cut every 2**17."""
        encode = self._encoding.encode_to_numpy
        if len(text) <= _MAX_WHITESPACE_RUN:
            return encode(text, disallowed_special=())
        cuts = [0]
        for blank in _WHITESPACE_RUN_PATTERN.finditer(text):
            cuts += range(
                blank.start() + _MAX_WHITESPACE_RUN,
                blank.end() - 1,
                _MAX_WHITESPACE_RUN,
            )
        pieces = (text[start:end] for start, end in zip(cuts, [*cuts[1:], None]))
        return np.concatenate(
            [encode(piece, disallowed_special=()) for piece in pieces]
        )

    def spans(self, text: str) -> np.ndarray:
        ids = self.encode(text)
        begun = self._characters_begun[ids]
        ends = begun.cumsum()
        return np.array([ends - begun - self._starts_mid_character[ids], ends])


class HuggingFaceTokenizer(Tokenizer):
    """Any model of the ``tokenizers`` library, without the file's truncation and padding."""

    def __init__(self, definition: bytes):
        import tokenizers

        self._model = tokenizers.Tokenizer.from_buffer(definition)
        self._model.no_truncation()
        self._model.no_padding()
        self._model.post_processor = None
        self.size = max(self._model.get_vocab().values()) + 1

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._encoded(text).ids, np.uint32)

    def spans(self, text: str) -> np.ndarray:
        return _widen_empty_spans(self._encoded(text).offsets, len(text))

    def _encoded(self, text: str):
        # The library doesn't keep this switch when a model is sent to a task.
        self._model.encode_special_tokens = True
        return self._model.encode(text, add_special_tokens=False)


class SentencePieceTokenizer(Tokenizer):
    """A SentencePiece model. The space that it puts before a text counts with the first letter."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = self._model.vocab_size()

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text), np.uint32)

    def spans(self, text: str) -> np.ndarray:
        mapping = self._model.encode(text, return_type="offset_mapping")
        return _widen_empty_spans(mapping["offsets"], len(text))


def _widen_empty_spans(offsets: list[tuple[int, int]], length: int) -> np.ndarray:
    """The offsets as two rows, with each empty span widened to the character at which it stands."""
    starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
    starts = np.minimum(np.maximum.accumulate(starts), length - 1)
    return np.array([starts, np.maximum.accumulate(np.maximum(ends, starts + 1))])
