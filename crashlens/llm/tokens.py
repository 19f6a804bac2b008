"""Token ids of whole texts by a vocabulary whose words don't cross white space.

Such a tokenizer gives a text the ids of its words, one after the other, so each distinct
word is encoded once per task and looked up afterwards.
"""

from __future__ import annotations

import os
import string
import unicodedata
from array import array
from collections.abc import Iterable, Sequence

#: Bytes that a task's memory of words may take; beyond it the memory starts anew.
REMEMBERED = 96 << 20
#: What one entry takes beside its letters and ids.
ENTRY = 200


class WordEncoder:
    """Encodes texts with the tokenizer in ``path`` into little-endian unsigned 32-bit ids."""

    def __init__(self, path: str, remembered: int = REMEMBERED) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}
        self.held, self.remembered = 0, remembered

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text, as the tokenizer gives them without special tokens added."""
        return [self._encode(t) for t in texts]

    def _encode(self, text: str) -> bytes:
        if self.held > self.remembered:
            self.known, self.held = {"": b""}, 0
        # A final sigma depends on its place, so such texts are lowered by the tokenizer alone.
        words = (text if "Σ" in text else text.lower()).replace("\n", " ").split(" ")
        found = list(map(self.known.get, words))
        if None in found:
            self._learn([w for w, ids in zip(words, found) if ids is None])
            found = list(map(self.known.__getitem__, words))
        return b"".join(found)

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words; closing punctuation after letters is a token run of its own."""
        parts = {}
        for word in words:
            core = word.rstrip(string.punctuation)
            # A letter such as the dotted capital I turns into more than letters when lowered.
            parts[word] = (core, word[len(core) :]) if core.isalpha() and core.lower().isalpha() else (word, "")
        other = []
        for part in {p for both in parts.values() for p in both if p not in self.known}:
            if part.isalpha() and part == part.lower() and (part.isascii() or unicodedata.is_normalized("NFC", part)):
                self.known[part] = _packed(t.id for t in self.tokenizer.model.tokenize(_byte_letters(part)))
            else:
                other.append(part)
        for part, encoded in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[part] = _packed(encoded.ids)
        for word, (core, end) in parts.items():
            self.known[word] = self.known[core] + self.known[end]
            self.held += ENTRY + 2 * (len(word) + len(self.known[word]))


def _packed(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


def _byte_letters(word: str) -> str:
    """The word's UTF-8 bytes as byte-level vocabularies write them."""
    return word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)


# Printable Latin-1 bytes stand for themselves, the others for the letters from U+0100 on.
_UNPRINTABLE = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_BYTE_LETTERS = {b: chr(256 + n) for n, b in enumerate(_UNPRINTABLE)}
