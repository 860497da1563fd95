"""Token ids of whole texts, with the public tokenizers library, at the speed of a word lookup.

The word-level BPE vocabulary drops white space, so a text's ids are the ids of its
space-separated chunks one after another.  Each task remembers the ids of the chunks it has met
and asks the library only for new ones.  The memory is bounded: it is emptied when full.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Chunks remembered per Python worker (about 200 bytes each).
REMEMBERED_CHUNKS = 1_200_000
# Printable ASCII and accented Latin letters, and how the vocabulary splits such text in lower case.
LATIN = re.compile(r"[ -~À-ÖØ-öø-ÿ]*")
LATIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it is printable
    Latin-1, otherwise the next one from U+0100 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class ChunkIds(dict):
    """Maps a chunk of UTF-8 text without ASCII white space to its ids, as packed integers."""

    def __init__(self, path: str, limit: int = REMEMBERED_CHUNKS):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.limit = limit
        self.pieces: dict[str, bytes] = {}
        self.symbols = byte_symbols()
        self.specials = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())

    def __missing__(self, chunk: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = self[chunk] = self.encode(chunk.decode())
        return ids

    def packed(self, ids: list[int]) -> bytes:
        return array("H" if self.dtype.itemsize == 2 else "I", ids).tobytes()

    def encode(self, chunk: str) -> bytes:
        if not LATIN.fullmatch(chunk) or any(s in chunk for s in self.specials):
            return self.packed(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        ids = []
        for piece in LATIN_PIECES.findall(chunk.lower()):
            known = self.pieces.get(piece)
            if known is None:
                if len(self.pieces) >= self.limit // 2:
                    self.pieces.clear()
                symbols = piece if piece.isascii() else "".join([self.symbols[b] for b in piece.encode()])
                known = self.pieces[piece] = self.packed([t.id for t in self.tokenizer.model.tokenize(symbols)])
            ids.append(known)
        return ids[0] if len(ids) == 1 else b"".join(ids)

    def text(self, text: bytes, end: int | None = None) -> bytes:
        """Packed ids of a whole text, then ``end`` if given."""
        ids = b"".join(map(self.__getitem__, text.split()))
        return ids if end is None else ids + np.array([end], self.dtype).tobytes()


@lru_cache(maxsize=2)
def chunk_ids(path: str) -> ChunkIds:
    """One lookup per worker and vocabulary, kept between tasks."""
    return ChunkIds(path)
