"""Packing whole documents into few windows: ids by the library, every id once, no window overfull."""

from __future__ import annotations

import os
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termsift.llm import genetic_packing
from termsift.llm.byte_ids import byte_encoder
from termsift.llm.rows import tokenizer_file

SPEC = tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(SPEC)


def by_library(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from(" \n\t'sreltdm1!a 　\x85\x1c"), st.characters(codec="utf-8")), max_size=40))
def test_ids_equal_those_of_the_library(library, text):
    assert byte_encoder(SPEC).encode(text) == by_library(library, text)


def test_special_tokens_and_endless_white_space(library):
    for text in ("a<|endoftext|>b  <|endoftext|>", " " * 2_000_000 + "a"):
        assert byte_encoder(SPEC).encode(text) == by_library(library, text)


@pytest.mark.parametrize("window", [64, 2048])
def test_every_id_has_one_place(spark, odd, library, window):
    rows = genetic_packing.pack(odd, SPEC, window, problem=8, epochs=2).collect()
    docs, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
        assert r.length == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids)
    for held in windows.values():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= window
    for doc in odd.select("doc_id", "text").collect():
        ids = by_library(library, doc.text) + bytes(4)
        # Rows that share a doc_id are alike here, so their pieces can be told apart by place alone.
        pieces = {r.piece: r for r in docs[doc.doc_id]}
        assert b"".join(bytes(pieces[i].ids) for i in range(len(pieces))) == ids
        assert [pieces[i].length for i in range(1, len(pieces))] == [window] * (len(pieces) - 1)
    assert len(docs[7]) == 2 * len({r.piece for r in docs[7]})


def test_no_documents(none):
    assert genetic_packing.pack(none, SPEC).count() == 0


def test_lower_bound_and_children():
    rng = random.Random(5)
    sizes = [rng.randrange(400, 1000) for _ in range(300)]
    bound = genetic_packing.fewest(np.array(sizes), 2048)
    first = genetic_packing.place([], sorted(range(300), key=lambda i: -sizes[i]), sizes, 2048)
    best = genetic_packing.evolve(sizes, [], 2048, 200, 8, bound, rng)[0]
    assert sorted(i for held in best for i in held) == list(range(300))
    assert max(sum(sizes[i] for i in held) for held in best) <= 2048
    assert bound <= len(best) < len(first)


def test_bound_counts_pieces_that_cannot_share():
    assert genetic_packing.fewest(np.array([6, 6, 6, 5, 5, 1]), 10) == 4
    assert genetic_packing.fewest(np.array([7, 7, 4]), 10) == 3
