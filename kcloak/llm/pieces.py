"""Token ids of whole texts, encoding each distinct piece of text once per worker.

The tokenizers library spends most of its time on words it has met before.
Both encoders here cut a text where the tokenizer's own rules always start a
new word, so that a piece's ids never depend on its neighbours, and remember
the ids of each piece.  The memory is bounded: it is emptied at ``LIMIT``
pieces, which costs time but never changes a result.
"""

from __future__ import annotations

import functools
import re
from array import array

from tokenizers import Tokenizer

LIMIT = 1_200_000

# Where a single space precedes a non-space, every word-level rule starts a new word.
_WORD_START = re.compile(r" (?=\S)")


# A space before white space or the end, where no word starts.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")


def cut(text: str) -> list[str]:
    """The text in pieces that start at a space before a word."""
    if "\0" in text:
        at = [0, *(m.start() for m in _WORD_START.finditer(text)), len(text)]
        return [text[a:b] for a, b in zip(at, at[1:])]
    if _LOOSE_SPACE.search(text):
        return _WORD_START.sub("\0 ", text).split("\0")
    return text.replace(" ", "\0 ").split("\0")


class Remembered(dict):
    """Ids of a piece as little-endian 32-bit integers, found on first use."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= LIMIT:
            self.clear()
        ids = self[piece] = self.find(piece)
        return ids


def byte_characters() -> dict[int, str]:
    """Printable stand-in of each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 upwards, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {b: chr(b if b in shown else next(rest)) for b in range(256)}


# Letters of the Latin blocks that Unicode composition leaves as they are, then punctuation.
_PLAIN = re.compile(r"( ?)([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F]+)([.,;:!?$%&*#|]*)")


class TextEncoder:
    """Ids of a tokenizer file, equal to ``encode(text, add_special_tokens=False)``.

    Strings that look like special tokens are ordinary text.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter, self.model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
        self.size = tokenizer.get_vocab_size()
        # What the rules make of a space, a capital and punctuation tells how plain words reach the model.
        words = self._words(" Ab,")
        self.lead = words[0][: -len("Ab")]
        self.fold = str.lower if words[0].endswith("ab") else str
        self.plain = words == [self.lead + self.fold("Ab"), ","]
        self.characters = str.maketrans({chr(b): c for b, c in byte_characters().items()})
        self.remembered = Remembered(self._ids)

    def _words(self, piece: str) -> list[str]:
        if self.normalizer:
            piece = self.normalizer.normalize_str(piece)
        return [word for word, _ in self.splitter.pre_tokenize_str(piece)]

    def _ids(self, piece: str) -> bytes:
        if self.plain and (m := _PLAIN.fullmatch(piece)):
            space, letters, marks = m.groups()
            if marks:
                return self.remembered[space + letters] + self._of_words([marks])
            letters = self.fold(letters)
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(self.characters)
            return self._of_words([self.lead + letters if space else letters])
        return self._of_words(self._words(piece))

    def _of_words(self, words: list[str]) -> bytes:
        return array("I", [t.id for word in words for t in self.model.tokenize(word)]).tobytes()

    def __call__(self, text: str) -> bytes:
        """Little-endian 32-bit ids of the whole text."""
        return b"".join(map(self.remembered.__getitem__, cut(text)))


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    return TextEncoder(path)
