"""The word-by-word encoder gives the ids of the tokenizer on any mix of
words, marks and white space."""

import random
from array import array
from pathlib import Path

from tokenizers import Tokenizer

from rollrate.llm.jobs import tokenizer_file
from rollrate.llm.token_files import encoder

PARTS = ["a", "Word", "it's", " ", "  ", "\n", "\t", "　", "12", "Straße", "...", "\r\n", "!?", "\x1c", "<|endoftext|>", "中文", "\x85", "x\ny"]


def test_ids_equal_the_tokenizers():
    model = Path(tokenizer_file()).read_text(encoding="utf-8")
    tokenizer, encode = Tokenizer.from_str(model), encoder(model)
    choose = random.Random(1)
    for _ in range(5000):
        text = "".join(choose.choices(PARTS, k=choose.randint(0, 9)))
        assert encode(text) == array("i", tokenizer.encode(text, add_special_tokens=False).ids).tobytes(), repr(text)
