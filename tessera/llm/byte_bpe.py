"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a byte string there is exactly one token that can end its
encoding. Storing that token for each prefix gives the whole encoding by
walking back from the end, and makes two things cheap: bytes can be appended
without looking at earlier ones again, and after an edit only the pieces near
it are encoded anew.

A token can end a prefix if it follows the last token of what stands before it,
that is, if merging the bytes of the two gives just these two tokens.
"""

from __future__ import annotations

import base64
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.shared import evaluated_once, raw_texts, release, remembered

#: The split pattern that belongs to the rank files; merges never cross its matches.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after a piece that the pattern may look at before it ends the piece.
LOOK_AHEAD = 3
#: Rank of pairs that are never merged.
NEVER = 1 << 62
#: Length of a prefix from which on all shorter ones are worked out before it.
DEEPEST = 100
#: What a Python worker remembers, at most twice over; about 60 MB in all.
CHUNKS_REMEMBERED = 75_000
PREFIXES_REMEMBERED = 40_000
PAIRS_REMEMBERED = 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Memory:
    """Remembers what was used lately: when ``latest`` is full, the entries before it are forgotten."""

    __slots__ = ("size", "latest", "earlier")

    def __init__(self, size: int):
        self.size, self.latest, self.earlier = size, {}, {}

    def get(self, key):
        if (known := self.latest.get(key)) is None and (known := self.earlier.get(key)) is not None:
            self.put(key, known)
        return known

    def put(self, key, value) -> None:
        if len(self.latest) >= self.size:
            self.latest, self.earlier = {}, self.latest
        self.latest[key] = value


class Vocabulary:
    """The tokens of a rank file and which of them can follow each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: Lengths of the tokens with the same last three bytes, the longest first, and of shorter tokens.
        self.lengths: dict[bytes, tuple[int, ...]] = {}
        for token in sorted(ranks, key=len):
            if len(token) > 2 and (known := self.lengths.get(token[-3:], (2, 1)))[0] != len(token):
                self.lengths[token[-3:]] = (len(token), *known)
        self.prefixes = Memory(PREFIXES_REMEMBERED)
        self.edges: dict[int, tuple[list, list]] = {}
        self.follows = Memory(PAIRS_REMEMBERED)

    def halves(self, raw: bytes) -> tuple[bytes, ...]:
        """The two parts that a token's last merge joins; a single byte has none."""
        parts = [raw[i:i + 1] for i in range(len(raw))]
        while len(parts) > 2:
            _, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return tuple(parts[:len(raw)]) if len(raw) > 1 else ()

    def edge_parts(self, token: int) -> tuple[list, list]:
        """What stands at the left and at the right edge of a token while it is merged.

        Each part comes with the rank of the merge that ends it.
        """
        if (known := self.edges.get(token)) is None:
            raw = self.tokens[token]
            known = [(raw, NEVER)], [(raw, NEVER)]
            if parts := self.halves(raw):
                for side, part in enumerate((parts[0], parts[-1])):
                    inner = self.edge_parts(self.ranks[part])[side]
                    known[side].extend((p, token if p == part else until) for p, until in inner)
            self.edges[token] = known
        return known

    def can_follow(self, before: int, token: int) -> bool:
        """Whether ``token`` may stand after ``before``; -1 is the beginning.

        It may unless some merge across the border comes before the merges that
        end its two parts. Of equal merges the left one comes first.
        """
        if before < 0:
            return True
        pair = before << 32 | token
        if (known := self.follows.get(pair)) is None:
            rank = self.ranks.get
            known = not any(
                (merge := rank(left + right, NEVER)) < left_until and merge <= right_until and merge < NEVER
                for left, left_until in self.edge_parts(before)[1] for right, right_until in self.edge_parts(token)[0])
            self.follows.put(pair, known)
        return known

    def starts(self, raw: bytes, end: int) -> list[int]:
        """Where a token that ends at ``end`` may begin, the longest first."""
        return [end - length for length in self.lengths.get(raw[max(0, end - 3):end], (2, 1)) if length <= end]

    def short_ids(self, raw: bytes) -> bytes:
        """Ids of a short string as 32-bit numbers.

        The last token of each prefix is shared by all strings that begin with
        it, so a new word mostly costs one more token.
        """
        if not raw:
            return b""
        if (known := self.prefixes.get(raw)) is None:
            rank = self.ranks.get
            for start in self.starts(raw, len(raw)):
                token = rank(raw[start:])
                if token is not None:
                    before = self.short_ids(raw[:start])
                    if not start or self.can_follow(int.from_bytes(before[-4:], "little"), token):
                        known = before + token.to_bytes(4, "little")
                        self.prefixes.put(raw, known)
                        break
        return known


class PrefixTokens:
    """The last token of every prefix of a growing byte string, worked out when it is asked for."""

    def __init__(self, vocabulary: Vocabulary, raw: bytes = b""):
        self.vocabulary, self.raw, self.last = vocabulary, b"", {0: -1}
        self.append(raw)

    def append(self, more: bytes) -> None:
        """Add bytes; the tokens of earlier prefixes stay as they are."""
        self.raw += more

    def token(self, end: int) -> int:
        """The last token of the first ``end`` bytes: the one that can follow what stands before it."""
        if (known := self.last.get(end)) is None:
            raw, rank = self.raw, self.vocabulary.ranks.get
            for start in self.vocabulary.starts(raw, end):
                found = rank(raw[start:end])
                if found is not None and self.vocabulary.can_follow(self.token(start), found):
                    known = self.last[end] = found
                    break
        return known

    def ids(self) -> list[int]:
        """The encoding of the whole string."""
        found, end = [], len(self.raw)
        for prefix in range(DEEPEST, end, 1):  # in a long string from the front, so that calls don't nest deeply
            self.token(prefix)
        while end:
            found.append(self.token(end))
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class ByteBpe:
    """Encodes and decodes texts."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.vocabulary = Vocabulary(ranks)
        self.pattern = regex.compile(pattern)
        self.chunks = Memory(CHUNKS_REMEMBERED)

    def piece_ids(self, piece: str) -> bytes:
        """Ids of one match of the split pattern, as 32-bit numbers."""
        raw = piece.encode()
        if len(raw) > DEEPEST:
            return np.array(PrefixTokens(self.vocabulary, raw).ids(), "<i4").tobytes()
        return self.vocabulary.short_ids(raw)

    def text_ids(self, text: str) -> bytes:
        return b"".join(map(self.piece_ids, self.pattern.findall(text)))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.text_ids(text), "<i4").tolist()

    def encode_edit(self, text: str, ids: list[int], start: int, end: int, new: str) -> tuple[str, list[int]]:
        """The text with ``text[start:end]`` replaced by ``new``, and its ids.

        ``ids`` are those of the text before. Only pieces near the edit are
        encoded anew: from the last piece that ends well before it up to the
        first place after it where old and new pieces meet.
        """
        after, moved = text[:start] + new + text[end:], len(new) - (end - start)
        old = [m.span() for m in self.pattern.finditer(text)]
        safe = max((a for a, b in old if b <= start - LOOK_AHEAD), default=0)
        borders = {a + moved for a, _ in old if a >= end} | {len(after)}
        fresh, stop = [], safe
        for match in self.pattern.finditer(after, safe):
            if match.start() >= start + len(new) and match.start() in borders:
                break
            fresh += self.encode(match.group())
            stop = match.end()
        sizes = np.cumsum([0, *(len(self.vocabulary.tokens[i]) for i in ids)])
        head = int(np.searchsorted(sizes, len(text[:safe].encode())))
        tail = int(np.searchsorted(sizes, len(text[:stop - moved].encode())))
        return after, ids[:head] + fresh + ids[tail:]

    def chunk_ids(self, chunk: str) -> bytes:
        """Ids, as 32-bit numbers, of a chunk that begins where a piece must begin; remembered."""
        if (known := self.chunks.get(chunk)) is None:
            known = self.text_ids(chunk)
            self.chunks.put(chunk, known)
        return known

    def encode_array(self, text: str) -> np.ndarray:
        """The same as ``encode``, fast for long texts.

        A space before a visible character always begins a piece, so the text
        is cut there and every different chunk is encoded once.
        """
        first, *rest = SPACE_BEFORE_WORD.split(text)
        known, new = self.chunks.latest.get, self.chunk_ids
        parts = [self.text_ids(first)]
        parts += [known(chunk) or new(chunk) for chunk in map(" ".__add__, rest)]
        return np.frombuffer(b"".join(parts), "<i4")

    @cached_property
    def token_bytes(self) -> TokenBytes:
        return TokenBytes(self.vocabulary.ranks)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids))


class TokenBytes:
    """The bytes of all tokens in a row, to decode long arrays of ids at once."""

    def __init__(self, ranks: dict[bytes, int]):
        sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        sizes[list(ranks.values())] = list(map(len, ranks))
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.raw = np.frombuffer(b"".join(sorted(ranks, key=ranks.__getitem__)), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[ids] - ends + sizes, sizes)
        at += np.arange(len(at))
        return self.raw[at].tobytes()


SPACE_BEFORE_WORD = re.compile(r" (?=\S)")


def worker_bpe(path: str) -> ByteBpe:
    return ByteBpe(read_ranks(path))


def encoded(text: Column, ranks: str) -> Column:
    """Array of token ids of each text by the rank file at ``ranks``; a null text is empty."""
    def encode(texts: pa.Array) -> pa.Array:
        bpe = remembered(worker_bpe, ranks)
        release()
        ids = [bpe.encode_array(raw.decode("utf-8", "replace")) for raw in raw_texts(texts, keep=True)]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int64).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, "<i4"), *ids])))

    return evaluated_once(encode, T.ArrayType(T.IntegerType()))(text)


def decoded(ids: Column, ranks: str) -> Column:
    """Bytes of each array of token ids; a null array has none."""
    def decode(lists: pa.Array) -> pa.Array:
        tokens, flat = remembered(worker_bpe, ranks).token_bytes, lists.flatten().to_numpy()
        ends = np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())
        return pa.array((tokens.decode(flat[a:b]) for a, b in zip([0, *ends], ends, strict=False)), pa.binary())

    return F.arrow_udf(decode, T.BinaryType())(ids)
