"""Token ids taken segment by segment are those of the whole text."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from rxcollate.llm.packing import TokenBytes


@pytest.mark.parametrize("text", [
    "", " ", "plain words, and more", "end <|endoftext|> of  text", "<|endoftext|>", "a   <|endoftext|>\n\n b", "<|endoftext", "  é x\t\n y"])
def test_ids_equal_those_of_the_whole_text(text):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = np.frombuffer(TokenBytes(file).of(text), dtype="<u4").tolist()
    assert got == Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids
