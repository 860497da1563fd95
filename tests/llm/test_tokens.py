"""Token ids equal the library's for odd texts; files and sequences give every id back once."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabml.llm.bpe import SegmentTreeBPE, encode_and_decode
from tabml.llm.encoding import ChunkIds
from tabml.llm.packing import pack_documents, pack_pieces
from tabml.llm.token_files import read_token_files, write_token_files
from tabml.session import new_path
from tests.llm.conftest import prose

END = 2
TEXTS = [None, "", "  \n", "Hello, World!", "It's 12,345 <|endoftext|> of　ÄÖ  \x1c x", "word " * 9000, "a" * 5000,
         prose(3000, 1), "日本語 テキスト 🙂", "Hello, World!"]
PARTS = st.sampled_from([" ", "  ", "\n", "a", "The", "ß", "'s", "12", "*", "　", "\t", "<|endoftext|>", "é", "\x1c", "\xa0", "🙂", "ÀÉ", "ö", "×", "ª", "e\u0301", "İ"])


@pytest.fixture(scope="module")
def word_bpe(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def byte_bpe(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def library_ids(path, texts):
    library = Tokenizer.from_file(path)
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_both_encoders_equal_the_library(word_bpe, byte_bpe):
    chunks, tree, words, pieces = ChunkIds(word_bpe, limit=40), SegmentTreeBPE(byte_bpe), *map(Tokenizer.from_file, (word_bpe, byte_bpe))

    @settings(max_examples=300, deadline=None)
    @given(st.lists(PARTS, max_size=25).map("".join))
    def check(text):
        assert np.frombuffer(chunks.text(text.encode()), chunks.dtype).tolist() == words.encode(text, add_special_tokens=False).ids
        ids = np.frombuffer(tree.encode([text.encode()])[0], np.uint32).tolist()
        assert ids == pieces.encode(text, add_special_tokens=False).ids
        assert tree.decode(ids) == text

    check()


def test_bpe_round_trip(make_docs, byte_bpe):
    rows = encode_and_decode(make_docs(TEXTS), byte_bpe).collect()
    expected = library_ids(byte_bpe, TEXTS)
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert (r["ids"], r["decoded"]) == (expected[r["doc_id"]], TEXTS[r["doc_id"]] or "")
    assert encode_and_decode(make_docs([]), byte_bpe).count() == 0


def test_token_files_hold_documents_in_order(spark, make_docs, word_bpe):
    ids = [40, 7, 3, None, 12, 5, 99, 1, 8, 7]  # 7 occurs twice, one row has no id
    manifest = write_token_files(make_docs(TEXTS, ids), word_bpe, new_path(spark, "tokens"), END)
    rows = sorted(read_token_files(spark, manifest).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [-1, 1, 3, 5, 7, 7, 8, 12, 40, 99]
    expected = defaultdict(list)
    for i, tokens in zip(ids, library_ids(word_bpe, TEXTS), strict=True):
        expected[-1 if i is None else i].append([*tokens, END])
    place = 0
    for r in rows:
        tokens = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == place and len(tokens) == r["n_tokens"] and tokens in expected[r["doc_id"]]
        place += len(tokens)
    empty = write_token_files(make_docs([]), word_bpe, new_path(spark, "tokens"), END)
    assert read_token_files(spark, empty).count() == 0


def test_packed_pieces_restore_documents(make_docs, word_bpe):
    rows = pack_documents(make_docs(TEXTS), word_bpe, END, size=512).collect()
    expected = [[*tokens, END] for tokens in library_ids(word_bpe, TEXTS)]
    for doc, tokens in enumerate(expected):
        pieces = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"])
        assert [i for r in pieces for i in np.frombuffer(r["ids"], "<u4").tolist()] == tokens
        assert {r["doc_tokens"] for r in pieces} == {len(tokens)}
    for sequence in {r["sequence_id"] for r in rows}:
        pieces = sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"])
        assert [r["offset"] for r in pieces] == np.cumsum([0, *(r["length"] for r in pieces)])[:-1].tolist()
    assert pack_documents(make_docs([]), word_bpe, END).count() == 0


@given(st.lists(st.integers(1, 70), max_size=60), st.integers(1, 5))
def test_sequences_need_no_padding(lengths, windows):
    docs = [(i, np.full(n, i)) for i, n in enumerate(lengths)]
    sequences = list(pack_pieces(docs, 32, windows))
    sizes = [sum(len(p.ids) for p in s) for s in sequences]
    assert all(n == 32 or n & (n - 1) == 0 for n in sizes)
    assert Counter(p.doc for s in sequences for p in s for _ in p.ids) == Counter({i: n for i, n in enumerate(lengths)})
