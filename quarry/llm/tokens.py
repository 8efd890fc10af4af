"""Token ids of whole texts by a public byte-level BPE vocabulary.

The vocabulary's split pattern looks ahead to leave the last white-space character before a word to that word. Patterns
with look-ahead are slow, so texts are cut before that character first, which only happens where white space is repeated.
What is left needs no look-ahead, and the ids are the same.
"""

from __future__ import annotations

import base64
import functools
import re

import numpy as np
import tiktoken

#: How the public vocabulary cuts a text into pieces before merging bytes, but for ``\s+(?!\S)`` ahead of ``\s+``.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
#: What ``\s`` means in the split pattern; Python's also matches four control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The last but one of several white-space characters that a visible one follows.
BEFORE_LAST_SPACE = re.compile(f"[{SPACE}](?=[{SPACE}][^{SPACE}])")


class TokenEncoder:
    """Encodes texts to little-endian unsigned 32-bit token ids."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        # Without any special token, the library would look for an empty one at every character. This one is never asked for.
        special = {"<|unused|>": max(ranks.values()) + 1}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def whole(self, text: str) -> bytes:
        """The ids of a text; what looks like a special token is plain text."""
        cuts = [0, *(m.end() for m in BEFORE_LAST_SPACE.finditer(text)), len(text)]
        return b"".join(self._encoding.encode_to_numpy(text[a:b], disallowed_special=()).astype("<u4", copy=False).tobytes()
                        for a, b in zip(cuts, cuts[1:]))


@functools.cache
def encoder(rank_file: str) -> TokenEncoder:
    """One encoder for each worker process and file."""
    return TokenEncoder(rank_file)
