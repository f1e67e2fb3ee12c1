"""The faster encoder gives the tokenizer's own ids."""

import os

import numpy as np
from tokenizers import Tokenizer

from loanbook.llm.tokens import TextTokenizer


def test_ids_equal_the_tokenizers_own():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ours, own = TextTokenizer(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    assert ours.fast
    letters = [chr(i) for i in range(0x30000) if not 0xD800 <= i < 0xE000]
    texts = ["", " ", " " * 1_000_000, "x" * 300_000, "it's  I'LL \r\n\t don't", "a<|endoftext|> b", "<|endoftext|>"]
    texts += ["".join(f" {c}a{c}1{c}" for c in letters[i : i + 2000]) for i in range(0, len(letters), 2000)]
    for text in texts:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids
