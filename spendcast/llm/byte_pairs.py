"""Byte-pair encoding by prefixes, and decoding.

Every prefix of a byte string has one valid last token: the one that may follow
the last token of what stands before it. Storing that token for each prefix
encodes a string from left to right, lets it grow at the end without a new start,
and after an edit only asks for the prefixes near it.
"""

from __future__ import annotations

import base64
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import in_parts
from .encode import PLAIN, SPACE, WORDS

#: What is encoded separately: contractions, words, numbers, other signs with the space before them, and white space.
PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
           rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


#: Stands before the first token, and is the rank of what is no token.
NONE = -1
NEVER = 1 << 40


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


class State(dict):
    """What is known of the bytes so far: the longest beginning of a token that they end with.

    As a dict it has the state behind each next byte. ``tokens`` are the tokens that
    end here, as (length, rank), the longest first.
    """

    __slots__ = ("read", "tokens", "all")

    def __init__(self, read: bytes, ranks: dict[bytes, int], states: dict[bytes, State | None]):
        super().__init__()
        self.read, self.all = read, (ranks, states)
        ends = (read[i:] for i in range(len(read)))
        self.tokens = [(len(e), ranks[e]) for e in ends if e in ranks]

    def __missing__(self, byte: int) -> State:
        ranks, states = self.all
        found = self.read + bytes([byte])
        while found not in states:
            found = found[1:]
        if states[found] is None:
            states[found] = State(found, ranks, states)
        self[byte] = states[found]
        return self[byte]


class Followers(dict):
    """Whether a token may follow ``before``, worked out once for each."""

    __slots__ = ("before", "tokens")

    def __init__(self, before: int, tokens: Tokens):
        super().__init__()
        self.before, self.tokens = before, tokens

    def __missing__(self, token: int) -> bool:
        self[token] = apart = self.tokens.apart(self.before, token)
        return apart


class Tokens(dict):
    """The tokens of a file of ranks; as a dict it has the followers of each token."""

    def __init__(self, path: str):
        super().__init__()
        self.ranks, self.bytes = read_ranks(path), token_bytes(path)
        beginnings = {token[:i]: None for token in self.ranks for i in range(len(token) + 1)}
        self.start = State(b"", self.ranks, beginnings)
        self.halves: dict[int, tuple[int, int]] = {}
        self.pieces = regex.compile(PATTERN)

    def __missing__(self, before: int) -> Followers:
        self[before] = followers = Followers(before, self)
        return followers

    def merge(self, data: bytes, parts_left: int = 1) -> list[int]:
        """Ids by definition: the neighbours of lowest joint rank merge, the first of several, until none can."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > parts_left:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def half(self, token: int, side: int) -> int:
        """The left (0) or right (1) one of the two tokens that merge into ``token`` last."""
        if token not in self.halves:
            self.halves[token] = tuple(self.merge(self.bytes[token], 2))
        return self.halves[token][side]

    def apart(self, left: int, right: int) -> bool:
        """Whether no merge crosses from one token into the next while both are being built.

        Goes back in time: the neighbours at the border merge if their joint rank
        comes before the merges that use them up on their own side.
        """
        if left == NONE:
            return self.merge(self.bytes[right]) == [right]
        left_used = right_used = NEVER
        while True:
            joint = self.ranks.get(self.bytes[left] + self.bytes[right], NEVER)
            if joint < left_used and joint <= right_used and joint != NEVER:
                return False
            left_made, right_made = (t if len(self.bytes[t]) > 1 else NONE for t in (left, right))
            if left_made == right_made == NONE:
                return True
            if left_made > right_made:
                left_used, left = left, self.half(left, 1)
            else:
                right_used, right = right, self.half(right, 0)

    def read_on(self, piece: bytes, last: list[int], states: list[State]) -> None:
        """Adds the last token of each prefix of ``piece`` to ``last``, and the states behind them to ``states``.

        Both begin with the empty prefix, ``NONE`` and ``start``, and may already hold
        what is known of the first prefixes.
        """
        state = states[-1]
        for end, byte in enumerate(piece[len(last) - 1:], len(last)):
            state = state[byte]
            states.append(state)
            for length, rank in state.tokens:
                if self[last[end - length]][rank]:
                    last.append(rank)
                    break

    def ids(self, piece: bytes, last: Sequence[int]) -> list[int]:
        """The ids of ``piece``, read backwards from its last tokens. A piece that is a token is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        found, end = [], len(piece)
        while end:
            found.append(last[end])
            end -= len(self.bytes[found[-1]])
        return found[::-1]


def shared(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` begin with in common."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most
    i = 0
    while a[i] == b[i]:
        i += 1
    return i


class Encoder(dict):
    """Ids of words as 32-bit integers; a word ends where a piece ends.

    New words are taken in the order of their bytes, so that each goes on from the
    prefixes that it shares with the one before.
    """

    def __init__(self, path: str, most_words: int = 300_000):
        super().__init__()
        self.tokens, self.most_words = Tokens(path), most_words

    def learn(self, words: set[str]) -> None:
        """Adds ``words``, and the pieces that they consist of."""
        joined, new = [], set()
        for word in words:
            plain = PLAIN.fullmatch(word)
            parts = plain.groups() if plain else self.tokens.pieces.findall(word)
            new.update(parts)
            if len(parts) > 1:
                joined.append((word, parts))
        before, last, states = b"", [NONE], [self.tokens.start]
        for piece in sorted(p.encode() for p in new - self.keys()):
            if piece not in self.tokens.ranks:
                same = shared(before, piece)
                del last[same + 1:], states[same + 1:]
                self.tokens.read_on(piece, last, states)
                before = piece
            self[piece.decode()] = array("i", self.tokens.ids(piece, last)).tobytes()
        for word, parts in joined:
            self[word] = b"".join(map(self.__getitem__, parts))

    def encode(self, texts: list[str], block: int = 2_000_000) -> Iterator[bytes]:
        """The ids of each text, worked out for about ``block`` characters at once."""
        start = 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size + len(texts[end]) <= block):
                size += len(texts[end])
                end += 1
            split = [WORDS.findall(text) for text in texts[start:end]]
            if len(self) > self.most_words:
                self.clear()
            self.learn(set().union(*split) - self.keys())
            for words in split:
                yield b"".join(map(self.__getitem__, words))
            start = end


class Draft:
    """A text under change and its ids. Appending or replacing encodes only what the change can reach."""

    def __init__(self, tokens: Tokens, text: str = ""):
        self.tokens, self.text = tokens, ""
        self.starts: list[int] = []
        self.pieces: list[tuple[bytes, list[int], list[State]]] = []
        self.replace(0, 0, text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in place of the characters from ``start`` to ``end``."""
        grown = len(text) - (end - start)
        self.text = self.text[:start] + text + self.text[end:]
        # a piece depends on three characters from its start and two behind its end
        first = max(0, min(bisect_right(self.starts, start - 3), bisect_left(self.starts, start - 1) - 1))
        at = self.starts[first] if first < len(self.starts) else 0
        old = {s + grown: i for i, s in enumerate(self.starts[first:], first) if s >= end}
        starts, pieces, rest = [], [], len(self.starts)
        for match in self.tokens.pieces.finditer(self.text, at):
            if match.start() in old:
                rest = old[match.start()]
                break
            piece, near = match[0].encode(), first + len(pieces)
            last, states = [NONE], [self.tokens.start]
            if near < len(self.pieces) and self.starts[near] == match.start():
                before, *known = self.pieces[near]
                last, states = (k[:shared(before, piece) + 1] for k in known)
            self.tokens.read_on(piece, last, states)
            starts.append(match.start())
            pieces.append((piece, last, states))
        self.pieces[first:rest] = pieces
        self.starts[first:] = starts + [s + grown for s in self.starts[rest:]]

    @property
    def ids(self) -> list[int]:
        return [i for piece, last, _ in self.pieces for i in self.tokens.ids(piece, last)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a file of ranks; it outlives the task."""
    return Encoder(path)


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with ``ids``, the tokens of ``text``.

    ``ranks`` is the path of the file of ranks on every machine. A null or empty
    text has no ids. A column ``ids`` of ``docs`` is replaced.
    """
    docs = docs.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = list(encoder(ranks).encode([t or "" for t in batch["text"].to_pylist()]))
            ends = np.cumsum([0, *(len(f) // 4 for f in found)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "ids"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decoded(ids: Column, ranks: str) -> Column:
    """The bytes that ``ids`` stand for; null ids have none. An id without a token is an error."""
    @F.arrow_udf("binary")
    def run(column: pa.Array) -> pa.Array:
        token = token_bytes(ranks).__getitem__
        return pa.array([b"".join(map(token, i.as_py() or ())) for i in column], pa.binary())

    return run(ids)
