"""The vocabulary of a SentencePiece model, as the lattice operators read it."""

from __future__ import annotations

import os
import re

SPACE = "▁"


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, read where the job is planned and sent along with its tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Pieces:
    """Pieces of a model that marks spaces in front of words and spells unknown characters in bytes.

    ``ids`` has the ordinary pieces, ``surface`` the bytes of every id. No
    piece has a space mark behind another character or letters next to other
    characters, so that a text falls into segments which no piece crosses.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        special = [self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i) for i in range(len(names))]
        self.ids = {p: i for i, p in enumerate(names) if not special[i]}
        self.byte = {int(p[3:5], 16): i for i, p in enumerate(names) if self.library.is_byte(i)}
        self.surface = [b"" if special[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        for value, i in self.byte.items():
            self.surface[i] = bytes([value])
        self.longest = max(map(len, self.ids))
        if len(self.byte) != 256 or any(len(self.segments(p.replace(SPACE, " "))) > 1 for p in self.ids):
            raise ValueError("the model needs byte pieces, and none of its pieces may cross a segment")

    #: Spaces with the letters (² is none), or with the other characters, behind them; a line break alone.
    segments = staticmethod(re.compile(r"\n| *[^\W\d_²]+| *(?:[^\w \n]|[\d_²])+| +").findall)
