"""Encoding many texts with a ``tokenizers`` file, each distinct word once.

Byte-pair encoders never merge across a word's border, so a text's ids are the
ids of its words in a row.  Encoding a word costs far more than looking it up,
so ``TextEncoder`` remembers the ids of the words it has met.  Its results equal
``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np

#: Words that an encoder remembers unless told otherwise (about 200 bytes each).
REMEMBERED = 1_200_000
#: A blank between two visible characters always starts a new word.
_BORDER = re.compile(r"(?<=\S) (?=\S)")
#: Characters that Python takes for white space and the tokenizers do not.
_NOT_BLANK = "\x1c\x1d\x1e\x1f"


class TextEncoder:
    """Ids of texts, as bytes of little-endian unsigned integers of type ``dtype``."""

    def __init__(self, path: str, remembered: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.keeps_blanks = bool(self.tokenizer.encode("  ", add_special_tokens=False).ids)
        self.words: dict[str, bytes] = {}
        self.remembered = remembered

    def _cut(self, text: str) -> list[str]:
        """The text in pieces that can be encoded one by one."""
        if not self.keeps_blanks:
            return [text] if any(c in text for c in _NOT_BLANK) else text.split()
        if "\0" not in text and " ".join(text.split()) == text.replace("\n", " "):
            # Only single blanks and line ends, all between visible characters: each starts a piece.
            return text.replace("\n", "\0\n").replace(" ", "\0 ").split("\0")
        first, *rest = _BORDER.split(text)
        return [first, *(" " + piece for piece in rest)]

    def _learn(self, words: list[str]) -> None:
        encoding = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoding.ids, dtype=self.dtype).tobytes()
        of = np.array([-1 if w is None else w for w in encoding.word_ids], dtype=np.int64)
        ends = (np.searchsorted(of, np.arange(len(words) + 1)) * self.dtype.itemsize).tolist()
        self.words.update((w, ids[a:b]) for w, a, b in zip(words, ends, ends[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [self._cut(text) for text in texts]
        known = self.words
        new = list(set().union(*cut).difference(known))
        if new:
            self._learn(new)
        out = [b"".join(map(known.__getitem__, pieces)) for pieces in cut]
        if len(known) > self.remembered:
            for w in new:
                del known[w]
        return out


@functools.lru_cache(maxsize=2)
def encoder(path: str, remembered: int = REMEMBERED) -> TextEncoder:
    """The encoder of a file; a Python worker keeps it from task to task."""
    return TextEncoder(path, remembered)
