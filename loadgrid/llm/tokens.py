"""Token ids of many texts, with the ids of words seen before kept in memory."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words whose ids a Python worker keeps; the memory is about 200 bytes each.
REMEMBERED = 1_500_000
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
WORD = re.compile(f" ?[{LETTERS}]+")
# A plain word with what punctuation follows it, for Arrow; both vocabularies cut between the two.
WORD_AND_MARKS = f"^(?P<word> ?[{LETTERS}]+)(?P<marks>[!-/:-@\\[-`{{-~]*)$"
# White space in Arrow's regular expressions, whose own class is ASCII only.
BLANK = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
# Bytes of text that are encoded at once (a longer text goes alone).
PART_BYTES = 1 << 25


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, word by word.

    These vocabularies never merge across white space, so a text's ids are those
    of its words in order, and a word that came before need not be encoded again.
    New plain words go straight to the file's merging model; all other pieces
    through the whole tokenizer. ``leading_space`` says that a word's ids include
    the space before it, as in byte-level vocabularies; texts with runs of white
    space are then encoded whole.
    """

    def __init__(self, path: str, leading_space: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.leading_space = leading_space
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        normalizer = self.tokenizer.normalizer
        self.lower = bool(normalizer) and normalizer.normalize_str("A") == "a"
        # The characters that stand for a letter's bytes in the model's vocabulary.
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {c: as_bytes(chr(c))[0][0] for c in range(32, 256) if c == 32 or re.match(f"[{LETTERS}]", chr(c))}
        self.known: dict[str, bytes] = {}

    def _bytes(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()

    def _learn(self, words: list[str]) -> None:
        other = []
        for word in words:
            if WORD.fullmatch(word):
                plain = (word.lower() if self.lower else word).translate(self.letters)
                self.known[word] = self._bytes([t.id for t in self.model.tokenize(plain)])
            else:
                other.append(word)
        for word, e in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            self.known[word] = self._bytes(e.ids)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """The bytes of each word's ids."""
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, distinct
        self._learn(new)
        return pa.array([self.known[w] for w in distinct], type=pa.large_binary()).take(words.indices)

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        """The bytes of each piece's ids; punctuation after a plain word is looked up apart from it."""
        found = pc.extract_regex(pieces, WORD_AND_MARKS)
        words = self._look_up(pc.coalesce(pc.struct_field(found, "word"), pieces))
        marks = self._look_up(pc.struct_field(found, "marks").fill_null(""))
        return pc.binary_join_element_wise(words, marks, pa.scalar(b"", pa.large_binary()))

    def _encode_part(self, texts: pa.Array) -> Iterator[np.ndarray]:
        alone = {}
        if self.leading_space:
            runs = pc.match_substring_regex(texts, f" {BLANK}|{BLANK} |\\x00")
            for i in np.flatnonzero(runs.to_numpy(zero_copy_only=False)).tolist():
                ids = self.tokenizer.encode_batch_fast([texts[i].as_py()], add_special_tokens=False)[0].ids
                alone[i] = np.array(ids, dtype=self.dtype)
            texts = pc.replace_substring(pc.if_else(runs, "", texts), " ", "\0 ")
            # A newline between words is a piece of its own.
            runs = pc.match_substring_regex(texts, f"\n{BLANK}|{BLANK}\n")
            texts = pc.if_else(runs, texts, pc.replace_substring(texts, "\n", "\0\n\0"))
        else:
            texts = pc.replace_substring(texts, "\n", " ")
        split = pc.split_pattern(texts, "\0" if self.leading_space else " ")
        pieces = split.flatten().dictionary_encode()
        # Taking each piece's ids lays them end to end in one buffer.
        ids = self._piece_ids(pieces.dictionary).take(pieces.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, dtype=np.int64)[split.offsets.to_numpy()] // self.dtype.itemsize
        flat = np.frombuffer(data or b"", dtype=self.dtype, count=ends[-1])
        for i, (start, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
            yield alone[i] if i in alone else flat[start:end]

    def encode(self, texts: pa.Array | list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text in turn; a null text has none."""
        if not isinstance(texts, pa.Array):
            texts = pa.array(texts, type=pa.large_string())
        texts = texts.cast(pa.large_string()).fill_null("")
        part = np.cumsum(pc.binary_length(texts).to_numpy()) // PART_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield from self._encode_part(texts.slice(start, end - start))


@lru_cache(maxsize=4)
def word_encoder(path: str, leading_space: bool) -> WordEncoder:
    """One encoder for each vocabulary in a Python worker."""
    return WordEncoder(path, leading_space)
