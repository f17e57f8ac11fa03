"""Token ids of whole texts with a ``tokenizers`` vocabulary file, encoding each distinct word once.

The vocabularies this serves (byte-level with white space, or word BPE without) never join
characters across the start of a run of white space, nor a run of letters with the marks after
it.  A text's ids are therefore those of its pieces, one after the other, and a task asks the
tokenizer for a word only the first time it meets it.  Texts that spell a special token, or hold
control characters that the two libraries class differently, go to the tokenizer whole.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

_PIECES = re.compile(r"\s*\S+|\s+")
#: Without the dotted capital I, whose lower case ends in a mark that joins those after it.
_LETTERS_THEN_MARKS = re.compile(r"( ?[^\W\d_\u0130]+)([!-/:-@\[-^`{-~]+)")
_CONTROLS = ("\x1c", "\x1d", "\x1e", "\x1f")


class _ByteLetters(dict):
    """Maps code points to the letters that byte-level BPE writes for their UTF-8 bytes.

    Printable Latin-1 bytes stand for themselves and the others for characters from U+0100 on.
    """

    def __init__(self):
        super().__init__()
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        self.letters = [chr(b if b in printable else next(others)) for b in range(256)]

    def __missing__(self, code: int) -> str:
        self[code] = written = "".join(self.letters[b] for b in chr(code).encode())
        return written


_BYTE_LETTERS = _ByteLetters()
#: Below this character, composing and lower-casing a word is the same as ``str.lower``.
_SIMPLE_CASE = "\u0130"


class TextEncoder(dict):
    """Maps a piece of text to its ids as little-endian unsigned 32-bit bytes.

    ``keeps_spaces`` tells whether white space is part of the ids (byte-level vocabularies)
    or dropped.  ``max_pieces`` bounds the table: it starts afresh when full.
    """

    def __init__(self, vocabulary: str, keeps_spaces: bool, max_pieces: int = 1_000_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.model = self.tokenizer.model
        self.normalizer = self.tokenizer.normalizer
        self.specials = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.split = _PIECES.findall if keeps_spaces else str.split
        self.max_pieces = max_pieces

    def _direct(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, piece: str) -> bytes:
        """Ids of a piece that is one run of letters after at most one space."""
        if self.normalizer:
            piece = piece.lower() if max(piece) < _SIMPLE_CASE else self.normalizer.normalize_str(piece)
            if not piece.isalpha():
                return self._direct(piece)
        letters = piece.replace(" ", _BYTE_LETTERS[32]) if piece.isascii() else piece.translate(_BYTE_LETTERS)
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def _stays_letters(self, word: str) -> bool:
        """False for a word that the vocabulary's normalizer ends in a combining mark, which joins the marks after it."""
        return not self.normalizer or max(word) < _SIMPLE_CASE or self.normalizer.normalize_str(word).strip().isalpha()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.max_pieces:
            self.clear()
        if piece.removeprefix(" ").isalpha():
            ids = self._word(piece)
        elif (parts := _LETTERS_THEN_MARKS.fullmatch(piece)) and self._stays_letters(parts[1]):
            ids = self[parts[1]] + self[parts[2]]
        elif piece[0] == "\n" and piece[1:].isalpha():
            ids = self["\n"] + self[piece[1:]]
        else:
            ids = self._direct(piece)
        self[piece] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null or empty one."""
        if not text:
            return b""
        if any(s in text for s in self.specials) or any(c in text for c in _CONTROLS):
            return self._direct(text)
        return b"".join(map(self.__getitem__, self.split(text)))


@lru_cache(maxsize=1)
def text_encoder(vocabulary: str, keeps_spaces: bool) -> TextEncoder:
    """This process's encoder; later tasks of the same worker find its table filled."""
    return TextEncoder(vocabulary, keeps_spaces)
