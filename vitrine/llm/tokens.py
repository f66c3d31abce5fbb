"""Token ids of whole texts with a public byte-level BPE tokenizer file, encoded word by word.

A tokenizer of the `tokenizers` library first cuts a text into words and then
splits each word into ids, so a text's ids are the ids of its words in a row.
Most words of a corpus repeat, so each Python worker asks the library only for
words that it has not met lately and keeps their ids as bytes.  A text is cut
only where the tokenizer cuts too: before a space that follows a character
which is not white space, and around single line breaks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable

import numpy as np

_SPACE_RUNS = re.compile(r" \s"), re.compile(r"\n\s")
_CUT = re.compile(r"(?<=\S)(?= )")
# Pieces per generation of a worker's memory; two generations are kept, about 200 MB at most.
GENERATION = 500_000
# Marks that a tokenizer cuts off the word before them, in one run.
MARKS = ".,;:!?$&*%#"
# Characters sent to the library in one call.
CALL_CHARS = 100_000

_encoders: dict[str, "PieceEncoder"] = {}


def _byte_characters() -> list[str]:
    """The printable character that byte-level BPE vocabularies write for each byte."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(0x100)]


class _Memory(dict):
    """Ids of the pieces met lately; a new piece is encoded when it is first asked for."""

    def __init__(self, encode: Callable[[str], bytes], older: dict[str, bytes]):
        self.encode, self.older = encode, older

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encode(piece)
        self[piece] = ids
        return ids


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering the ids of pieces."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.known = _Memory(self._piece, {})
        self.table = str.maketrans(dict(enumerate(_byte_characters())))
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.lower = self._whole(" Ab") == self._whole(" ab")
        self.space = self.table[0x20] if self._whole(" ab") != self._whole("ab") else ""
        self.marks = {m: self._whole(m) for m in ".,;:!?"}
        self.words = all(self._letters(w) == self._whole(w) for w in (" Ab", " é", " Zürich", "Ab", "é"))
        self.runs = MARKS if all(self._whole(f" ab{r}") == self._whole(" ab") + self._whole(r) for r in (*MARKS, "$$$", "!!", ".,%&")) else ""

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        """Ids of letters, with or without a space before them, straight from the BPE model."""
        lead = ""
        if word[0] == " ":
            lead, word = self.space, word[1:]
        if self.lower:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.table)
        id_bytes = self.id_bytes
        return b"".join([id_bytes[t.id] for t in self.model.tokenize(lead + word)])

    def _word_and_mark(self, piece: str) -> tuple[str, bytes] | None:
        """A piece of letters as its word and the ids of the one mark that may follow; None for other pieces."""
        mark = self.marks.get(piece[-1])
        word = piece if mark is None else piece[:-1]
        letters = word[1:] if word[:1] == " " else word
        if self.words and letters.isalpha() and (letters.isascii() or max(letters) < "İ"):
            return word, mark or b""
        return None

    def _piece(self, piece: str) -> bytes:
        """The ids of one new piece; a word that was met with other marks behind it is not encoded again."""
        word = piece.rstrip(self.runs)
        letters = word[1:] if word[:1] == " " else word
        if not (self.words and letters.isalpha() and (letters.isascii() or max(letters) < "İ")):
            return self._whole(piece)
        if len(word) < len(piece):
            return self.known[word] + self.known[piece[len(word) :]]
        return self._letters(word)

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        """One library call over the pieces, a line each; token offsets tell which piece each id belongs to."""
        sizes = np.array([len(p) + 1 for p in pieces])
        ends = np.cumsum(sizes) - 1
        found = self.tokenizer.encode("\n".join(pieces), add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4").tobytes()
        token_ends = np.array([end for _, end in found.offsets], dtype=np.int64)
        first = (np.searchsorted(token_ends, ends - sizes + 1, side="right") * 4).tolist()
        last = (np.searchsorted(token_ends, ends, side="right") * 4).tolist()
        return dict(zip(pieces, (ids[a:b] for a, b in zip(first, last))))

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of different pieces, each cut off at a space that follows another character; they are not remembered.

        Letters with at most one mark go through the BPE model, the others in longer calls.
        """
        known, fresh, size = {}, [], 0
        for piece in set(pieces):
            found = self._word_and_mark(piece)
            if found is not None:
                known[piece] = self._letters(found[0]) + found[1]
            elif piece[-1].isspace() or piece[:2].isspace() or piece[0] in "\n\t\r":
                known[piece] = self._whole(piece)  # alone, since its white space could join a line break
            else:
                fresh.append(piece)
                size += len(piece)
                if size >= CALL_CHARS:
                    known.update(self._learn(fresh))
                    fresh, size = [], 0
        if fresh:
            known.update(self._learn(fresh))
        return [known[p] for p in pieces]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as bytes; a null text counts as empty."""
        return [self._encode(text) if text else b"" for text in texts]

    def _encode(self, text: str) -> bytes:
        if len(self.known) > GENERATION:
            self.known.older = {}
            self.known = _Memory(self._piece, self.known)
        if any(run.search(text) for run in _SPACE_RUNS):
            pieces = _CUT.split(text)
        else:
            pieces = text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0") if "\0" not in text else _CUT.split(text)
            if "" in pieces:
                pieces = list(filter(None, pieces))
        return b"".join(map(self.known.__getitem__, pieces))


def encoder(tokenizer_file: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file, loaded once per Python worker."""
    if tokenizer_file not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        _encoders[tokenizer_file] = PieceEncoder(tokenizer_file)
    return _encoders[tokenizer_file]
