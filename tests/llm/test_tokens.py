"""Byte pairs, token files and packing against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from termsift.llm import bpe, packing, token_files
from termsift.llm.rows import tokenizer_file
from termsift.llm.word_ids import WordIds

from .conftest import ODD_TEXTS

BYTES, WORDS = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")


def ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def by_library(spec: str, text: str | None) -> list[int]:
    return Tokenizer.from_str(spec).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def mixed_texts():
    dice = random.Random(3)
    return ["".join(dice.choice(" \n\tab'sé.1,") for _ in range(50)) for _ in range(800)] + [t for _, t in ODD_TEXTS if t]


def test_byte_pairs_equal_the_library(mixed_texts):
    coder, library = bpe.BytePairs(BYTES), Tokenizer.from_str(BYTES)
    for text in mixed_texts:
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids(coder.encode(text)) == expected
        assert coder.decode(coder.encode(text)) == library.decode(expected, skip_special_tokens=False)


def test_heap_merges_like_the_scan():
    coder = bpe.BytePairs(BYTES)
    for word in (b"extraordinarily", b"aaaaaaaaaaaaa", b"thethethethe", b"\xff\xfe"):
        assert coder.merge_long(word) == coder.merge(word)


def test_cached_ids_equal_the_library(mixed_texts):
    words, library = WordIds(WORDS), Tokenizer.from_str(WORDS)
    assert words.by_piece and not WordIds(BYTES).by_piece
    for text in mixed_texts:
        assert ids(words.encode(text)) == library.encode(text, add_special_tokens=False).ids


def test_byte_pair_tables(odd, none):
    rows = bpe.decode(bpe.encode(odd, BYTES), BYTES).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == sorted((i or 0, t or "") for i, t in ODD_TEXTS)
    assert bpe.decode(bpe.encode(none, BYTES), BYTES).collect() == []


def test_token_files_round_trip(odd, none):
    files = token_files.write(odd.repartition(3), WORDS, end_id=2)
    rows = sorted(token_files.read(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in ODD_TEXTS), key=lambda i: -1 if i is None else i)
    assert sorted((r.doc_id or 0, ids(r.ids)) for r in rows) == sorted((i or 0, by_library(WORDS, t) + [2]) for i, t in ODD_TEXTS)
    assert [r.start for r in rows] == np.cumsum([0] + [len(r.ids) // 4 for r in rows])[:-1].tolist()
    some = token_files.read(files, [7, 14, 99]).collect()
    assert sorted(r.doc_id for r in some) == [7, 7, 14]
    assert token_files.read(token_files.write(none, WORDS, end_id=2)).collect() == []


def test_reader_skips_other_frames_and_finds_damage(scratch_dir):
    path = f"{scratch_dir}/a.tokens.zst"
    documents = [(i, np.full(50_000, i, "<u4").tobytes()) for i in range(10)]
    assert token_files.write_file(path, iter(documents)) == (10, 500_000)
    assert [(i, s) for i, s, _ in token_files.read_file(path)] == [(i, 50_000 * i) for i in range(10)]
    damaged = bytearray(open(path, "rb").read())
    damaged[20] ^= 255  # within the first frame
    open(path, "wb").write(damaged)
    assert list(token_files.read_file(path, [9])) == [(9, 450_000, documents[9][1])]
    with pytest.raises(Exception):
        list(token_files.read_file(path, [0]))


def test_pieces_cover_every_document_once(odd, none):
    rows = packing.pack(odd.coalesce(1), WORDS).collect()
    documents, sequences = {}, {}
    for r in rows:
        documents.setdefault((r.doc_id, r.doc_tokens), []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in ODD_TEXTS:
        expected = by_library(WORDS, text) + [1]
        pieces = sorted(documents[i, len(expected)], key=lambda r: r.start)
        copies = sum((i, text) == row for row in ODD_TEXTS)
        assert ids(b"".join(p.ids for p in pieces[::copies])) == expected
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == np.cumsum([0] + [p.length for p in pieces])[:-1].tolist()
        assert sum(p.length for p in pieces) <= 2048
    assert packing.pack(none, WORDS).collect() == []


def test_windows_are_full_and_nearly_equal():
    dice = random.Random(5)
    sizes = [dice.randint(1, 512) for _ in range(1000)]
    parts = packing.windows(sizes, 2048)
    filled = [sum(sizes[i] for i in part) for part in parts]
    assert sorted(i for part in parts for i in part) == list(range(1000))
    assert max(filled) <= 2048 and max(filled) - min(filled) < 100
    assert sum(filled) > 0.98 * 2048 * len(parts)
    assert packing.windows([2048, 2048, 1], 2048) and packing.windows([], 2048) == []
    assert packing.windows([1500, 1500, 1000], 2048) == [[0], [1], [2]] or len(packing.windows([1500, 1500, 1000], 2048)) == 3
