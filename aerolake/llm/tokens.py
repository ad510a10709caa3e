"""Token ids of texts by a byte-level BPE tokenizer file.

The ids are the ones that the ``tokenizers`` library gives. Texts are encoded by ``tiktoken`` with the same
vocabulary, which is several times faster; only a text that spells out a special
token goes to ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np

#: The split pattern of byte-level BPE tokenizers.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable
    Latin-1 characters for themselves, the others counted from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class TokenEncoder:
    """Encodes texts; made in each task from the text of the tokenizer's JSON file."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        self.tokenizer_json = tokenizer_json
        content = json.loads(tokenizer_json)
        special = {t["content"] for t in content.get("added_tokens") or ()}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in word): i for word, i in content["model"]["vocab"].items() if word not in special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    @cached_property
    def tokenizer(self):
        """The tokenizer itself, which takes as much memory again and is rarely needed."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.tokenizer_json)

    def encode(self, text: str) -> np.ndarray:
        """The text's ids, without special tokens added."""
        if self.special.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return self.fast.encode_to_numpy(text)
