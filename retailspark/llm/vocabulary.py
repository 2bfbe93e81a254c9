"""Fast exact encoding of whole texts with a ``tokenizers`` file.

Byte-pair merges never cross a word, so each space-separated piece is encoded
once and later texts look it up.  A text in which this cut could differ from
the library's own goes to the library whole.
"""

from __future__ import annotations

import json
import os
import struct

import numpy as np

from retailspark.llm.common import kept_in_worker, without_cycle_collection

#: Pieces in each of the two generations kept in a Python worker (about 200
#: bytes each).  A full generation replaces the one before it, so that pieces
#: in use stay.
KEPT_PIECES = 250_000
#: Characters that ``str.split`` takes for white space and the tokenizers do not.
CONTROL_SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Marks that may end a word and always form one run apart from its letters.
END_MARKS = ".,;:!?*%$#&|)"
#: Letters below this one have one form, and lower case by the same rule everywhere.
PLAIN_LETTERS_END = "İ"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file (a few MB), read where the job is planned
    and sent along with it, so that executors need no copy of the folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level
    vocabulary: itself if printable in Latin-1, else the next free one from 256."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + place) for place, b in enumerate(others)}


def id_bytes(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def is_plain(word: str) -> bool:
    """Whether a word is one run of plain letters."""
    return word.isalpha() and (word.isascii() or max(word) < PLAIN_LETTERS_END)


class CutMatters(Exception):
    """A piece that cannot be encoded apart from its neighbours."""


class PieceIds(dict):
    """Ids of space-separated pieces, encoded when first looked up."""

    def __init__(self, tokenizer, drops_space: bool) -> None:
        super().__init__()
        self.tokenizer, self.model, self.drops_space = tokenizer, tokenizer.model, drops_space
        self.letters, self.older = byte_letters(), {}
        self.marks = {"": b"", "\n": id_bytes(tokenizer.encode("\n", add_special_tokens=False).ids)}

    def of_word(self, word: str) -> bytes:
        """Ids of a run of plain letters or of end marks."""
        word = word.lower() if self.drops_space else word
        if word.isascii():
            word = word.replace(" ", self.letters[32])
        else:
            word = word.encode().decode("latin-1").translate(self.letters)
        return id_bytes([t.id for t in self.model.tokenize(word)])

    def of_marks(self, marks: str) -> bytes:
        if marks not in self.marks:
            self.marks[marks] = self.of_word(marks)
        return self.marks[marks]

    def of_piece(self, piece: str) -> bytes:
        space = "" if self.drops_space else " "
        word = piece.rstrip(END_MARKS)
        if is_plain(word):
            if len(word) == len(piece):
                return self.of_word(space + word)
            return self[word] + self.of_marks(piece[len(word):])
        # A line break between two words stands alone, and the word after it has no space.
        lines, _, last = piece.rpartition("\n")
        word = last.rstrip(END_MARKS)
        if lines and not lines[-1].isspace() and is_plain(word):
            return self[lines] + self.marks["\n"] + self.of_word(word) + self.of_marks(last[len(word):])
        return id_bytes(self.tokenizer.encode(space + piece, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> bytes:
        if not self.drops_space and (not piece or piece[0].isspace()):
            raise CutMatters
        if len(self) >= KEPT_PIECES:
            self.older = dict(self)
            self.clear()
        found = self.older.get(piece)
        if found is None:
            found = self.of_piece(piece)
        self[piece] = found
        return found


class PieceEncoder:
    """Encodes texts to token ids, as little-endian unsigned 32-bit integers.

    Vocabularies whose words end in a mark drop white space; in the others a
    token carries its leading space.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.drops_space = bool(json.loads(definition)["model"]["end_of_word_suffix"])
        self.known = PieceIds(self.tokenizer, self.drops_space)

    def whole(self, text: str) -> bytes:
        """Ids by the library's own cut."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_text(self, text: str | None) -> bytes:
        """Ids of a text; null counts as empty."""
        if not text:
            return b""
        look_up = self.known.__getitem__
        if self.drops_space:
            if any(c in text for c in CONTROL_SEPARATORS):
                return self.whole(text)
            return b"".join(map(look_up, text.split()))
        # A space before anything but white space starts a new word.
        head, *pieces = text.split(" ")
        try:
            return self.whole(head) + b"".join(map(look_up, pieces))
        except CutMatters:
            return self.whole(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        with without_cycle_collection():
            return [self.encode_text(t) for t in texts]


def piece_encoder(definition: str) -> PieceEncoder:
    """One encoder per Python worker, kept between tasks."""
    return kept_in_worker(definition, lambda: PieceEncoder(definition))
