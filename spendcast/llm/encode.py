"""Token ids of whole texts, each distinct word encoded once per worker.

A tokenizer that splits texts before it merges gives a word the same ids
wherever it stands. :class:`Encoder` therefore cuts a text where the tokenizer
would cut it anyway, asks the tokenizers library for each new word, and
remembers the answer. Texts of a tokenizer that it can't cut go to the library
whole.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Unicode white space, as the tokenizers' own patterns see it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the space before it, or white space up to the space before a word.
WORDS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN = re.compile(f"( ?[{LETTERS}]+)([.,]?)")


class Encoder(dict):
    """Ids of words as little-endian unsigned 32-bit integers, and of texts by them.

    Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str, most_words: int = 500_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.most_words = most_words
        spec = json.loads(self.tokenizer.to_str())
        before = spec["pre_tokenizer"] or {}
        steps = [x["type"] for x in before.get("pretokenizers", [])]
        self.lower = "Lowercase" in json.dumps(spec["normalizer"])
        self.by_word = before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]
        self.spaceless = steps == ["Split", "ByteLevel"] and before["pretokenizers"][0]["behavior"] == "Removed"
        if self.by_word or self.spaceless:
            letters = [chr(c) for c in range(32, 256) if re.match(f"[ {LETTERS}]", chr(c))]
            from tokenizers.pre_tokenizers import ByteLevel
            as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
            self.bytes = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in letters}

    def __missing__(self, word: str) -> bytes:
        plain = (self.by_word or self.spaceless) and PLAIN.fullmatch(word)
        if plain and plain[2]:
            ids = self[plain[1]] + self[plain[2]]
        elif plain:
            text = word.lower() if self.lower else word
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(text.translate(self.bytes))], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= self.most_words:
            self.clear()
        if len(word) < 100:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.by_word:
            return b"".join(map(self.__getitem__, WORDS.findall(text)))
        if self.spaceless:
            return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        return self[text]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; it outlives the task."""
    return Encoder(path)
