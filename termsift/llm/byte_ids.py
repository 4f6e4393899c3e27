"""Token ids of whole texts for byte-level vocabularies, equal to those of the ``tokenizers`` library.

``tiktoken`` gives the same ids about ten times as fast.  It needs the vocabulary as ranks, which
the ids of a vocabulary are when it lists its merges in order.
"""

from __future__ import annotations

import functools
import json
import os

from termsift.llm.bpe import byte_names

# The vocabulary's split into words.  Possessive runs give the same words without going back over them.
WORDS = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


class ByteIds:
    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        names, parsed = byte_names(), json.loads(spec)
        self.added = {t["content"]: t["id"] for t in parsed.get("added_tokens") or []}
        ranks = {bytes(names[c] for c in token): i for token, i in parsed["model"]["vocab"].items()
                 if token not in self.added}
        self.ranks = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=self.added)
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        held = {t for t in self.added if t in text}
        try:
            return self.ranks.encode_to_numpy(text, allowed_special=held, disallowed_special=()).astype("<u4").tobytes()
        except ValueError:  # white space by the million is too much for its pattern
            ids = self.library.encode(text, add_special_tokens=False).ids
            return b"".join(i.to_bytes(4, "little") for i in ids)


@functools.lru_cache(maxsize=1)
def byte_encoder(spec: str) -> ByteIds:
    """One encoder per Python worker, kept between its tasks."""
    return ByteIds(spec)
