"""Token ids of whole texts by a byte-level BPE tokenizer."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

# How byte-level tokenizers cut texts before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> TextTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return TextTokenizer(definition)


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: itself if it can be printed, else the next letter from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def fast_encoding(definition: str) -> Encoding | None:
    """The same tokenizer in its faster form, which exists for plain byte-level ones whose ids follow the order of merges."""
    whole = json.loads(definition)
    model, split = whole["model"], whole.get("pre_tokenizer") or {}
    if (model.get("type"), split.get("type"), split.get("use_regex", True), split.get("add_prefix_space"), whole.get("normalizer")) != (
            "BPE", "ByteLevel", True, False, None) or model.get("dropout") or model.get("ignore_merges"):
        return None
    special = {t["content"] for t in whole["added_tokens"]}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class TextTokenizer:
    """Encodes texts in the faster form where there is one.

    Texts with a special token's string, or with more blanks in a row than that form can take, are
    encoded by the tokenizer itself; the ids are the same in either case.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.fast = fast_encoding(definition)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if self.fast and not any(s in text for s in self.special):
            try:
                return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()
            except ValueError:
                pass
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
