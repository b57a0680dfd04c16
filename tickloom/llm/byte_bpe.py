"""Byte-level BPE encoding and decoding with a public vocabulary of merge ranks.

Texts are cut into pieces without a regular expression.  Every code point gets a class, and every
class is a transition function on the few states that an open piece can be in.  Such functions can be
composed in any grouping: long texts are cut into equal rows, the functions of each row are composed
side by side, and a second pass starts every row in its right state.  Each distinct piece is then
merged once, and its ids are put wherever the piece occurs.  The byte offsets of texts are kept, and
cut the decoded bytes into texts again.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# Unicode's White_Space property.
_WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# What may follow an apostrophe as one piece.
_ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]
_SLICE_CHARS = 1 << 21
_CACHE_PIECES = 250_000
# Longer pieces are merged one by one with a queue of pairs.
_SHORT_PIECE = 48

# Further classes: the last white space before a visible character (a blank joins what follows), and
# apostrophes before an ending of one or two letters.
_LAST_BLANK, _LAST_WHITE, _QUOTE_1, _QUOTE_2 = range(4, 8)
# The open piece: a run of one kind, a blank that waits for what it joins, or an ending of which one
# or two letters are still to come.  _DONE is a piece that nothing can join.
_IN_LETTERS, _IN_NUMBERS, _IN_OTHERS, _IN_SPACE, _BLANK, _ONE_LEFT, _TWO_LEFT, _DONE = range(8)


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a rank file; the default is the 50k vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[_WHITE] = _SPACE
    return table


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character, and whether the character begins a piece."""
    if state in (_ONE_LEFT, _TWO_LEFT):
        return (_DONE if state == _ONE_LEFT else _ONE_LEFT), False
    if kind in (_QUOTE_1, _QUOTE_2):
        joins = state in (_IN_OTHERS, _BLANK)
        return (_IN_OTHERS if joins else _ONE_LEFT if kind == _QUOTE_1 else _TWO_LEFT), not joins
    if kind in (_LAST_BLANK, _LAST_WHITE):
        return (_BLANK if kind == _LAST_BLANK else _DONE), True
    # The first four states are runs of the first four classes.
    return kind, state != kind and not (state == _BLANK and kind != _SPACE)


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Next state and piece start by state and class; composition and result of transition functions.

    Classes from 8 on are those of a text's first character, which forgets the state.  All functions
    that compositions of classes can give are numbered, the classes' own first.
    """
    steps = [[_step(state if kind < 8 else _DONE, kind % 8) for kind in range(16)] for state in range(8)]
    after = np.array([[to for to, _ in row] for row in steps], np.uint8)
    begins = np.array([[new for _, new in row] for row in steps])
    functions = [tuple(after[:, kind].tolist()) for kind in range(16)]
    number: dict[tuple[int, ...], int] = {}
    for k, function in enumerate(functions):
        number.setdefault(function, k)
    composed: list[list[int]] = []
    while len(composed) < len(functions):
        first = functions[len(composed)]
        composed.append([])
        for then in functions[:16]:
            both = tuple(then[state] for state in first)
            if both not in number:
                number[both] = len(functions)
                functions.append(both)
            composed[-1].append(number[both])
    return after, begins, np.array(composed, np.uint16), np.array(functions, np.uint8)


def _scan(kinds: np.ndarray) -> np.ndarray:
    """Which characters begin a piece, by composing the transition functions of their classes."""
    after, begins, composed, functions = _automaton()
    width = max(1, int(len(kinds) ** 0.5))
    rows = -(-len(kinds) // width)
    padded = np.zeros(rows * width, np.uint8)
    padded[:len(kinds)] = kinds
    columns = np.ascontiguousarray(padded.reshape(rows, width).T)
    whole = columns[0].astype(np.uint16)
    for column in columns[1:]:
        whole = composed[whole, column]
    state, states = _DONE, np.empty(rows, np.uint8)
    for k, function in enumerate(functions[whole].tolist()):
        states[k], state = state, function[state]
    found = np.empty((width, rows), bool)
    for k, column in enumerate(columns):
        found[k] = begins[states, column]
        states = after[states, column]
    return found.T.ravel()[:len(kinds)]


def piece_starts(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Where pieces begin in ``points`` (code points of texts that begin at ``firsts``)."""
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = _classes()[points]
    text_start = np.zeros(n + 3, bool)
    text_start[firsts[firsts < n]] = True
    text_start[n:] = True
    last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~text_start[1:n])
    quote = np.flatnonzero(points == 39)
    padded = np.concatenate([points, np.zeros(2, points.dtype)])
    for ending in _ENDINGS:
        hit = quote[(padded[quote + 1] == ord(ending[0])) & ~text_start[quote + 1]]
        if len(ending) == 2:
            hit = hit[(padded[hit + 2] == ord(ending[1])) & ~text_start[hit + 2]]
        kind[hit] = _QUOTE_1 if len(ending) == 1 else _QUOTE_2
    kind[last] = np.where(points[last] == 32, _LAST_BLANK, _LAST_WHITE)
    kind[text_start[:n]] += 8
    return np.flatnonzero(_scan(kind))


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the adjacent pair of lowest rank is joined first, leftmost on ties."""
    if piece in ranks:
        return [ranks[piece]]
    ends, after, before = list(range(1, len(piece) + 1)), list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
    alive = [True] * len(piece)
    queue = [(ranks[piece[k:k + 2]], k, k + 2) for k in range(len(piece) - 1) if piece[k:k + 2] in ranks]
    heapq.heapify(queue)
    while queue:
        _, k, end = heapq.heappop(queue)
        right = after[k]
        if not alive[k] or right >= len(piece) or ends[right] != end or ends[k] != right:
            continue
        ends[k], after[k], alive[right] = end, after[right], False
        if after[k] < len(piece):
            before[after[k]] = k
            joined = piece[k:ends[after[k]]]
            if joined in ranks:
                heapq.heappush(queue, (ranks[joined], k, ends[after[k]]))
        if before[k] >= 0:
            joined = piece[before[k]:end]
            if joined in ranks:
                heapq.heappush(queue, (ranks[joined], before[k], end))
    return [ranks[piece[k:ends[k]]] for k in range(len(piece)) if alive[k]]


class Vocabulary:
    """Merge ranks as arrays, with a cache of the packed ids of pieces; one is kept per worker."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = _tokens(ranks)
        self.cache: dict[bytes, bytes] = {}
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # Every way in which two tokens join to a third.
        joins = {ranks[token[:k]] << 32 | ranks[token[k:]]: rank for token, rank in ranks.items() for k in range(1, len(token))
                 if token[:k] in ranks and token[k:] in ranks}
        self._joins = np.array([*sorted(joins), 1 << 62], np.int64)
        self._joined = np.array([*[joins[k] for k in self._joins[:-1].tolist()], 0], np.int64)
        self._none = 1 << 40

    def _join(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        key = one << 32 | two
        at = np.searchsorted(self._joins, key)
        return np.where(self._joins[at] == key, self._joined[at], self._none)

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of many pieces: in each turn every piece joins its own first pair of lowest rank."""
        sizes = np.array([len(piece) for piece in pieces], np.int64)
        token = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        rank = np.append(self._join(token[:-1], token[1:]), self._none)
        rank[np.cumsum(sizes) - 1] = self._none
        done = [(owner[:0], token[:0])]
        while len(token):
            starts = np.cumsum(sizes) - sizes
            least = np.minimum.reduceat(rank, starts)
            live = least < self._none
            still = np.repeat(live, sizes)
            done.append((owner[~still], token[~still]))
            token, owner, rank, sizes, least = token[still], owner[still], rank[still], sizes[live], least[live]
            if not len(token):
                break
            hit = np.flatnonzero(rank == np.repeat(least, sizes))
            hit = hit[np.append(True, owner[hit[1:]] != owner[hit[:-1]])]
            ends = np.cumsum(sizes)
            token[hit] = least
            after = np.minimum(hit + 2, len(token) - 1)
            rank[hit] = np.where(hit + 2 < ends, self._join(token[hit], token[after]), self._none)
            before = hit[hit > ends - sizes] - 1
            rank[before] = self._join(token[before], token[before + 1])
            stay = np.ones(len(token), bool)
            stay[hit + 1] = False
            token, owner, rank, sizes = token[stay], owner[stay], rank[stay], sizes - 1
        owner = np.concatenate([part for part, _ in done])
        packed = np.concatenate([part for _, part in done])[np.argsort(owner, kind="stable")].astype(np.int32).tobytes()
        cuts = [0, *(4 * np.cumsum(np.bincount(owner, minlength=len(pieces)))).tolist()]
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each of the distinct ``pieces`` as 32-bit numbers."""
        new = [piece for piece in pieces if piece not in self.cache]
        if len(self.cache) + len(new) > _CACHE_PIECES:
            self.cache.clear()
            new = pieces
        short = [piece for piece in new if len(piece) <= _SHORT_PIECE]
        found = dict(zip(short, self.merge_short(short)))
        found |= {piece: array("i", merge(piece, self.ranks)).tobytes() for piece in new if len(piece) > _SHORT_PIECE}
        self.cache |= found
        return [self.cache[piece] for piece in pieces]


def _tokens(ranks: dict[bytes, int]) -> pa.Array:
    """The bytes of each id, by id; an id that no token has is null."""
    by_id: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        by_id[rank] = token
    return pa.array(by_id, pa.large_binary())


_kept: list[tuple[int, Vocabulary]] = []


def _vocabulary(key: int, ranks: dict[bytes, int]) -> Vocabulary:
    """This worker's arrays and cache for the ranks ``key``; those of earlier ones are dropped."""
    if not _kept or _kept[0][0] != key:
        _kept[:] = [(key, Vocabulary(ranks))]
    return _kept[0][1]


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts`` and have ``sizes``, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _bytes_of(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    found = tokens.take(ids)
    if found.null_count:
        raise ValueError("an id is not in the vocabulary")
    return found


def encode_texts(texts: list[str], vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids of runs of texts: all ids, where each text's ids begin, and where its bytes begin.

    Both kinds of offsets have the end of the last text added.
    """
    k = 0
    while k < len(texts):
        some, chars = [], 0
        while k < len(texts) and (not some or chars + len(texts[k]) <= _SLICE_CHARS):
            some.append(texts[k])
            chars += len(texts[k])
            k += 1
        joined = "".join(some)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        firsts = np.concatenate([[0], np.cumsum([len(t) for t in some])])
        starts = np.append(piece_starts(points, firsts[:-1]), len(points))
        width = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        place = np.concatenate([[0], np.cumsum(width)])
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(place[starts]), pa.py_buffer(joined.encode())])
        coded = pieces.dictionary_encode()
        found = vocabulary.packed_ids(coded.dictionary.to_pylist())
        sizes = np.array([len(ids) // 4 for ids in found], np.int64)
        code = coded.indices.to_numpy()
        ids = np.frombuffer(b"".join(found), np.int32)[_spread((np.cumsum(sizes) - sizes)[code], sizes[code])]
        before = np.concatenate([[0], np.cumsum(sizes[code])])
        yield ids, before[np.searchsorted(starts, firsts)], place[firsts]


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks_path: str | None = None,
           keep: Sequence[str] = (), decoded: bool = False) -> DataFrame:
    """Encode every text: the id and ``ids``; with ``decoded`` also the bytes that these ids give.

    Columns named in ``keep`` follow unchanged.  A null text counts as empty and has no ids.  One
    row comes back for every row, so repeated ids stay repeated.  No text is treated as a special
    token.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))
    names = [id_col, "ids", *(["decoded"] if decoded else []), *keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(id(ranks.value), ranks.value)
        for batch in batches:
            at = 0
            for ids, cuts, offsets in encode_texts([t or "" for t in batch.column(1).to_pylist()], vocabulary):
                part = batch.slice(at, len(cuts) - 1)
                at += len(part)
                made = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids))]
                if decoded:
                    data = _bytes_of(made[0].values, vocabulary.tokens).buffers()[2] or pa.py_buffer(b"")
                    made.append(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(offsets), data]).cast(pa.binary()))
                yield pa.RecordBatch.from_arrays([part.column(0), *made, *part.columns[2:]], names)

    source = docs.select(id_col, F.col(text_col).cast("string").alias("text"), *[F.col(c).alias(f"kept_{k}") for k, c in enumerate(keep)])
    schema = docs.select(id_col, F.array().cast("array<int>").alias("ids"), *([F.lit(b"").alias("decoded")] if decoded else []), *keep).schema
    return source.mapInArrow(run, schema)


def decode(encoded: DataFrame, ids_col: str = "ids", ranks_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for; null ids give no bytes."""
    ranks = encoded.sparkSession.sparkContext.broadcast(load_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(ranks.value)
        for batch in batches:
            at = batch.schema.get_field_index(ids_col)
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                found = [b"".join(_bytes_of(pa.array(ids or [], pa.int32()), tokens).to_pylist()) for ids in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())], [*part.schema.names, "decoded"])

    schema = encoded.select("*", F.lit(b"").alias("decoded")).schema
    return encoded.mapInArrow(run, schema)
