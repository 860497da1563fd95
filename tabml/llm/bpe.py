"""Byte-level BPE with a segment tree over the ranks of adjacent pairs.

The leaves of a piece's tree hold the merge rank of each pair of neighbours, every inner node the
least of its two children.  The root therefore names the leftmost pair of lowest rank; after a merge
only three leaves change, and with them the nodes above.  Merging ends when the root holds no rank.
Trees of many pieces are kept side by side in one array and worked on together.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabml.llm.arrow import FLUSH_BYTES, open_store, text_bytes, text_slices
from tabml.llm.encoding import byte_symbols

NONE = np.int64(1) << 62
# Pieces longer than this get a tree of their own.
SHARED_WIDTH = 64
REMEMBERED_CHUNKS = 1_000_000

# A text is cut before each space that begins a word; no piece reaches across such a place.
WORD_SPACE = re.compile(rb" (?!$|[\s\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)")
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)


class SegmentTreeBPE:
    """Encoder and decoder for a byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        store, name = open_store(path)
        with store.open_input_file(name) as file:
            text = file.readall().decode()
        spec = json.loads(text)
        self.splitter = Tokenizer.from_str(text).pre_tokenizer
        vocabulary = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.ranks = dict(zip(keys.tolist(), range(len(keys)), strict=True))
        symbols = byte_symbols()
        self.symbol_ids = np.zeros(512, np.int64)
        self.symbol_ids[[ord(s) for s in symbols]] = [vocabulary[s] for s in symbols]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = re.compile("|".join(f"({re.escape(s)})" for s in sorted(self.specials, key=len, reverse=True)) or "(?!)")
        values = {s: b for b, s in enumerate(symbols)}
        self.bytes_of = {i: bytes(values[c] for c in token) for token, i in vocabulary.items()}
        self.bytes_of |= {i: s.encode() for s, i in self.specials.items()}
        # Ids of words met so far: at the start of a text, and after a space.
        self.chunks: dict[bytes, dict[bytes, bytes]] = {b"": {}, b" ": {}}
        self.symbols = dict(enumerate(symbols))

    # Merging

    def ids_of_symbols(self, text: str) -> np.ndarray:
        return self.symbol_ids[np.frombuffer(text.encode("utf-32-le"), np.uint32)]

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.order[at], NONE)

    def merge_together(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of pieces of up to ``SHARED_WIDTH`` symbols, with one tree per row."""
        lengths = np.array(list(map(len, pieces)))
        width = 1 << max(1, (int(lengths.max()) - 1).bit_length())
        ids = np.full((len(pieces), width + 1), -1, np.int64)  # the last column is always free
        ids[np.arange(width + 1) < lengths[:, None]] = self.ids_of_symbols("".join(pieces))
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (len(pieces), 1))
        before = np.tile(np.arange(-1, width), (len(pieces), 1))

        def leaf(ranks: np.ndarray, place: np.ndarray) -> np.ndarray:
            return np.where(ranks == NONE, NONE, ranks * width + place)

        tree = np.full((len(pieces), 2 * width), NONE)
        tree[:, width:] = leaf(self.pair_ranks(ids[:, :-1], ids[:, 1:]), np.arange(width))
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

        def put(row: np.ndarray, place: np.ndarray, value: np.ndarray) -> None:
            flat, top = tree.reshape(-1), row * 2 * width
            node = place + width
            flat[top + node] = value
            while node[0] > 1:
                node = node >> 1
                flat[top + node] = np.minimum(flat[top + 2 * node], flat[top + 2 * node + 1])

        row = np.flatnonzero(tree[:, 1] < NONE)
        while len(row):
            rank, left = np.divmod(tree[row, 1], width)
            right = after[row, left]
            beyond = after[row, right]
            ids[row, left], ids[row, right] = self.merged[rank], -1
            after[row, left], before[row, beyond] = beyond, left
            put(row, right, np.full(len(row), NONE))
            put(row, left, leaf(self.pair_ranks(ids[row, left], ids[row, beyond]), left))
            first = before[row, left]
            inner = first >= 0
            if inner.any():
                r, f, i = row[inner], first[inner], left[inner]
                put(r, f, leaf(self.pair_ranks(ids[r, f], ids[r, i]), f))
            row = row[tree[row, 1] < NONE]
        left = ids >= 0
        packed, ends = ids[left].astype(np.uint32).tobytes(), (4 * np.cumsum(left.sum(axis=1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def merge_alone(self, piece: str) -> bytes:
        """Packed ids of one long piece, with the same tree in a plain list."""
        ids = self.ids_of_symbols(piece).tolist()
        n, none = len(ids), (1 << 62, 0)
        width = 1 << (n - 1).bit_length()
        ids, after, before = [*ids, -1], [*range(1, n + 1), n], [*range(-1, n)]

        def leaf(i: int) -> tuple[int, int]:
            rank = self.ranks.get((ids[i] << 32) | ids[after[i]]) if after[i] < n else None
            return none if rank is None else (rank, i)

        tree = [none] * width + [leaf(i) for i in range(n)] + [none] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(place: int, value: tuple[int, int]) -> None:
            node = place + width
            tree[node] = value
            while node > 1:
                node >>= 1
                least = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == least:
                    break
                tree[node] = least

        while tree[1] != none:
            rank, left = tree[1]
            right = after[left]
            ids[left], ids[right] = int(self.merged[rank]), -1
            after[left] = after[right]
            before[after[left]] = left
            put(right, none)
            put(left, leaf(left))
            if before[left] >= 0:
                put(before[left], leaf(before[left]))
        return array("I", [i for i in ids if i >= 0]).tobytes()

    # Whole texts

    def pieces(self, chunk: str) -> Iterator[str | int]:
        """The pieces of a chunk in byte symbols; a special token gives its id instead."""
        for part in filter(None, self.special.split(chunk)):
            if part in self.specials:
                yield self.specials[part]
            elif part.isascii():
                yield from (piece.translate(self.symbols) for piece in ASCII_PIECES.findall(part))
            else:
                yield from (piece for piece, _ in self.splitter.pre_tokenize_str(part))

    def learn(self, words: set[bytes], space: bytes) -> None:
        """Encode new words with ``space`` before them, all their pieces together, and remember the ids."""
        prefix = space.decode().translate(self.symbols)
        split = {word: (prefix + word.decode(),) if word.isalpha() else tuple(self.pieces((space + word).decode()))
                 for word in words}  # letters alone are one piece
        known: dict[str | int, bytes] = {i: array("I", [i]).tobytes() for i in self.specials.values()}
        by_width: dict[int, list[str]] = {}
        for piece in {p for found in split.values() for p in found} - known.keys():
            by_width.setdefault((len(piece) - 1).bit_length(), []).append(piece)
        for group in by_width.values():
            merged = self.merge_together(group) if len(group[0]) <= SHARED_WIDTH else map(self.merge_alone, group)
            known.update(zip(group, merged, strict=True))
        self.chunks[space].update((word, known[found[0]] if len(found) == 1 else b"".join(map(known.__getitem__, found)))
                                  for word, found in split.items())

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text, packed as 32-bit integers."""
        split = [WORD_SPACE.split(text) for text in texts]
        groups = {b"": {words[0] for words in split}, b" ": set().union(*(words[1:] for words in split))}
        for space, words in groups.items():
            known = self.chunks[space]
            if len(known) + len(words) > REMEMBERED_CHUNKS:
                known.clear()
            self.learn(words - known.keys(), space)
        first, later = self.chunks[b""], self.chunks[b" "]
        return [first[words[0]] + b"".join(map(later.__getitem__, words[1:])) for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def segment_tree_bpe(path: str) -> SegmentTreeBPE:
    """One encoder per worker and vocabulary, kept between tasks."""
    return SegmentTreeBPE(path)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per document: ``doc_id``, ``ids`` (array of int) and ``decoded``, the text they stand for.

    Whole texts are encoded; special tokens written out in a text become their ids.  NULL and empty
    texts have no ids.  Repeated rows and NULL ids are kept, other columns ignored.
    """
    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = segment_tree_bpe(tokenizer)
        for batch in text_slices(batches, limit=FLUSH_BYTES):
            packed = coder.encode(text_bytes(batch))
            ids = [np.frombuffer(p, np.uint32) for p in packed]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32)),
                 pa.array([coder.decode(i.tolist()) for i in ids], pa.string())], names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        code, "doc_id long, ids array<int>, decoded string")
