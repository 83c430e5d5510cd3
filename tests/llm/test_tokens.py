import os

import pytest

from loadgrid.llm import tokens
from loadgrid.llm.tokens import WordEncoder

FOLDER = os.environ.get("TOKENIZER_DIR")


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize(("name", "leading_space"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_a_word_is_learned_once_whatever_follows_it(name, leading_space):
    encoder = WordEncoder(f"{FOLDER}/{name}", leading_space)
    texts = ["a mot, a mot. a mot; (mot) a mot?!", "a mot: a mot..."]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert [w.strip() for w in encoder.known if w.strip(" ,.;:?!") == "mot"] == ["mot"]


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_forgotten_words_are_learned_again(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 4)
    encoder = WordEncoder(f"{FOLDER}/byte_bpe_50k.json", True)
    for text in ("un deux trois.", "deux, trois quatre cinq", "un six sept huit neuf dix!", None, "un"):
        assert next(encoder.encode([text])).tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
