"""Token ids of whole texts, equal to those of the ``tokenizers`` library.

The library takes about 20 microseconds for a text of one word, so ids are kept per
white-space separated piece of text.  That is only valid for tokenizers that treat such
pieces independently.  The encoder tries this on probes and otherwise, or for text outside
the range the probes cover, hands the whole text to the library.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct

# Pieces whose ids one task keeps; beyond it they are forgotten and computed again.
KEPT_PIECES = 200_000
# Printable Latin-1 and ordinary white space: no character here composes with its neighbour.
PLAIN = re.compile(r"[^\t-\r -~\xa0-\xff]")
ENDS = ".,;:!?*#$%&"
# Letters that are not written in lower case or, like the ordinal signs, are not plain ones.
OTHER_LETTERS = re.compile(r"[^a-zß-öø-ÿ]")


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Maps a piece of text to its ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, spec: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t["content"] for t in json.loads(spec).get("added_tokens") or []]
        ids = self.by_library
        self.by_piece = (ids(" a\n1x \t b'.") == ids("a1x") + ids("b'.") and ids("été où") == ids("été") + ids("où"))
        self.any_case = self.by_piece and all(ids(w.lower()) == ids(w) for w in ("Abc", "ÉTÉ", "Über"))
        # Byte-level tokenizers spell a letter beyond ASCII as one character for each of its bytes.
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {c: spell(chr(c))[0][0] for c in range(0xDF, 0x100) if chr(c).isalpha()}
        self.as_written = self.any_case and all(self.by_model(w) == ids(w) for w in (
            "a", "water", "qzxvk", "internationally", "été", "straße", *map(chr, self.spelling)))
        self.ends_apart = self.by_piece and all(ids("ab" + c) == ids("ab") + ids(c) for c in (*ENDS, "***", ",!!"))

    def by_library(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def by_model(self, word: str) -> bytes:
        """Ids of a lower-case Latin-1 word, without the steps that would only spell it as bytes."""
        return packed([token.id for token in self.tokenizer.model.tokenize(word.translate(self.spelling))])

    def __missing__(self, piece: str) -> bytes:
        if self.ends_apart and piece[-1] in ENDS:
            word = piece.rstrip(ENDS)
            if word.isalpha():  # kept as word and signs only
                return self[word] + self[piece[len(word):]]
        if len(self) >= KEPT_PIECES:
            self.clear()
        if self.as_written and piece.isalpha() and not OTHER_LETTERS.search(piece):
            ids = self.by_model(piece)
        else:
            ids = self.by_library(piece)
        self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; none for null."""
        if not text:
            return b""
        if not self.by_piece or PLAIN.search(text) or any(t in text for t in self.added):
            return self.by_library(text)
        return b"".join(map(self.__getitem__, (text.lower() if self.any_case else text).split()))


@functools.lru_cache(maxsize=1)
def encoder(spec: str) -> WordIds:
    """One encoder per Python worker, kept between its tasks."""
    return WordIds(spec)
