"""Token ids of texts from a public tokenizer's file, with repeated words encoded once."""

from __future__ import annotations

import json
import re
from contextlib import suppress
from functools import lru_cache

import numpy as np
import tokenizers

WIDTH = np.dtype("<u4")
# Entries after which a process forgets the words it has seen, to bound its memory.
CACHE_WORDS = 1_200_000

# A space after a visible character always begins a new token in byte-level
# vocabularies with the usual split rule, so a text can be cut there.
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")


class Encoder(dict):
    """Maps words to their ids as little-endian unsigned 32-bit integers.

    Texts are cut where the tokenizer's own split rule never joins characters, so
    that the ids of the parts, put together, are the ids of the text. A text that
    holds a special token's string, or any text of a tokenizer whose rule isn't known
    here, is encoded whole.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self._tokenizer = tokenizers.Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        split = rules.get("pre_tokenizer") or {}
        self._folds_case = "Lowercase" in json.dumps(rules.get("normalizer"))
        self._spaced = self._words = None
        if split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space"):
            self._spaced = _AfterSpace(self)
        elif self._folds_case and split.get("type") == "Sequence" and "Removed" in json.dumps(split):
            self._words = str.split

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        word = piece[1:-1] if piece[:1] == " " else piece[:-1]
        # Some letters get a mark of their own in lower case, which splits like a sign.
        if piece[-1:] in {".", ","} and word.isalpha() and word.lower().isalpha():
            ids = self[piece[:-1]] + self[piece[-1]]
        elif self._folds_case and piece.isascii() and not piece.islower() and piece.isalpha():
            ids = self[piece.lower()]
        else:
            ids = self.plain(piece)
        self[piece] = ids
        return ids

    def plain(self, text: str) -> bytes:
        """The ids of ``text`` straight from the tokenizer."""
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, WIDTH).tobytes()

    def ids(self, text: str | None) -> bytes:
        """All ids of ``text``; a null text has none."""
        if not text:
            return b""
        if any(token in text for token in self._special):
            return self.plain(text)
        if self._words and not any(c in text for c in "\x1c\x1d\x1e\x1f"):  # blanks to Python alone
            return b"".join(map(self.__getitem__, self._words(text)))
        if self._spaced is None:
            return self.plain(text)
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            with suppress(_OpenPiece):
                return self[first] + b"".join(map(self._spaced.__getitem__, rest))
        return b"".join(map(self.__getitem__, _BEFORE_SPACE.split(text)))


class _OpenPiece(Exception):
    """White space before the next space: the text can't be cut there."""


class _AfterSpace(dict):
    """Ids of words that follow a space, by the word without it."""

    def __init__(self, words: Encoder) -> None:
        super().__init__()
        self._encoder = words

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise _OpenPiece
        if len(self) >= CACHE_WORDS:
            self.clear()
        before, line_end, after = word.partition("\n")
        if line_end and before and not before[-1].isspace() and not after[0].isspace() and "\n" not in after:
            # A single line end between visible characters is a token of its own. Such
            # pairs of words are rarely seen again, so they aren't kept.
            return self[before] + self._encoder["\n"] + self._encoder[after]
        if word[-1] in {".", ","} and word[:-1].isalpha():
            ids = self[word[:-1]] + self._encoder[word[-1]]
        else:
            ids = self._encoder.plain(" " + word)
        self[word] = ids
        return ids


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This process's encoder for the tokenizer file at ``path``, shared by its tasks."""
    return Encoder(path)
