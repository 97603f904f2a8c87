"""Token ids of whole texts from a byte-level BPE tokenizer file, fast enough for a full corpus."""

from __future__ import annotations

import json
from struct import pack

import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Each encoder keeps this many chunks of at most so many letters: 130 MB at most, about.
CACHE_CHUNKS = 300_000
CACHED_LETTERS = 32


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe(dict):
    """Encodes texts to little-endian 32-bit ids. As a mapping it holds the ids of short chunks seen before.

    A space between two other characters always starts a new chunk for the merge rules, so chunks
    can be looked up one by one. Texts with runs of spaces are encoded whole, and texts that hold a
    special token's string go through the tokenizer itself.
    """

    def __init__(self, definition: str):
        super().__init__()
        model = json.loads(definition)
        letters = _byte_letters()
        self.special = [t["content"] for t in model["added_tokens"]]
        vocabulary = {t: i for t, i in model["model"]["vocab"].items() if t not in self.special}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        self.fast = tiktoken.Encoding("chunks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = Tokenizer.from_str(definition)

    def __missing__(self, chunk: str) -> bytes:
        ids = self.fast.encode_ordinary(chunk)
        found = pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= CACHED_LETTERS:
            if len(self) >= CACHE_CHUNKS:
                self.clear()
            self[chunk] = found
        return found

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            ids = self.whole.encode(text, add_special_tokens=False).ids
            return pack(f"<{len(ids)}I", *ids)
        if "  " in text:
            ids = self.fast.encode_ordinary(text)
            return pack(f"<{len(ids)}I", *ids)
        first, *rest = text.split(" ")
        return b"".join([self[first], *map(self.__getitem__, map(" ".__add__, rest))])
