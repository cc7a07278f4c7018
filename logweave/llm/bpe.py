"""Byte-level BPE by merge replay over the distinct words of a block of texts.

Texts are split by the vocabulary's pattern into words. A task gathers the
distinct words that it has not met yet, indexes them from each mergeable pair
to the places where it stands, and replays the merges of all these words
together in rank order: a merge visits only the places in its list and looks
at the two neighbours of each. Every text is then a concatenation of its words'
ids. The work needs no shuffle, and a lost task is simply run again.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import count, islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words that a Python worker remembers, about 200 bytes each; it starts anew beyond that.
REMEMBERED_WORDS = 250_000
# The frequent merges, those of the first ranks, are replayed on arrays of all words of a block
# at once; later ones have short lists of places and go through plain lists, some words at a time.
FREQUENT_RANKS = 4_000
WORDS_AT_ONCE = 5_000
# Texts sent to a worker at a time, since one may be long.
BATCH_ROWS = 2_000
_PAIR = 1 << 32


class Merges(dict):
    """Rank of the token that a pair of ids merges into, -1 for none.

    Holds all pairs that merge; ids of borders and merged places are negative
    and merge with nothing.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__(
            (ranks[t[:k]] * _PAIR + ranks[t[k:]], r)
            for t, r in ranks.items()
            for k in range(1, len(t))
            if t[:k] in ranks and t[k:] in ranks
        )
        self.pairs = np.array(sorted(self), dtype=np.int64)
        self.ranks = np.array([self[p] for p in self.pairs.tolist()], dtype=np.int64)

    def __missing__(self, pair: int) -> int:
        return -1

    def of(self, left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        """The same for arrays of ids."""
        pairs = left * _PAIR + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], -1)


def _by_rank(places: np.ndarray, ranks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each rank with its places."""
    order = np.argsort(ranks, kind="stable")
    places, ranks = places[order], ranks[order]
    starts = np.flatnonzero(np.diff(ranks, prepend=-1))
    yield from zip(ranks[starts].tolist(), np.split(places, starts[1:]), strict=False)


class Vocabulary:
    """Ranks of byte strings, as a rank file lists them, and the words encoded so far."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line)}
        self.tokens = {r: t for t, r in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self._bytes = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self._forget()

    @cached_property
    def merges(self) -> Merges:
        """Made when something is encoded; decoding does without."""
        return Merges(self.ranks)

    def _forget(self) -> None:
        self.number: defaultdict[str, int] = defaultdict(count().__next__)  # of each word, in order of arrival
        self.packed: list[bytes] = []  # ids of the words by number

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of each word, all merges of the block replayed in rank order.

        Within a word the lowest rank merges first and of equal ranks the
        leftmost, so the ids are those of encoding each word alone.
        """
        # One slot per byte and a border of -1 after each word.
        token = self._bytes[np.frombuffer(b"\0".join(words) + b"\0", dtype=np.uint8)]
        token[np.cumsum([len(w) + 1 for w in words]) - 1] = -1
        if len(words) > WORDS_AT_ONCE:
            token = self._replay_frequent(token)
        borders = np.flatnonzero(token == -1)
        out: list[bytes] = []
        start = 0
        for end in borders[WORDS_AT_ONCE - 1 :: WORDS_AT_ONCE].tolist() + [len(token) - 1]:
            if end >= start:
                out += self._replay_rest(token[start : end + 1])
            start = end + 1
        return out

    def _replay_frequent(self, token: np.ndarray) -> np.ndarray:
        """Ids and borders after all merges of the first ranks."""
        word = np.cumsum(token == -1)
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        merge = np.append(self.merges.of(token[:-1], token[1:]), -1)  # rank of the pair that starts at a place
        at = np.flatnonzero((merge >= 0) & (merge < FREQUENT_RANKS))
        places = {r: [x] for r, x in _by_rank(at, merge[at])}
        heap = sorted(places)
        while heap:
            now = heapq.heappop(heap)
            here = np.unique(np.concatenate(places.pop(now)))
            here = here[merge[here] == now]  # elsewhere a neighbour has merged since
            # The leftmost place of each word; the others wait, since a merge may alter what comes next.
            first = np.ones(len(here), dtype=bool)
            first[1:] = word[here[1:]] != word[here[:-1]]
            if not first.all():
                places[now] = [here[~first]]
                heapq.heappush(heap, now)
            i = here[first]
            gone = after[i]
            end = after[gone]
            token[i], token[gone], merge[gone] = now, -2, -1
            after[i], before[end] = end, i
            left = before[i]
            merge[left], merge[i] = self.merges.of(token[left], now), self.merges.of(np.full(len(i), now), token[end])
            changed = np.concatenate([left, i])
            new = merge[changed]
            use = (new >= 0) & (new < FREQUENT_RANKS)
            for r, x in _by_rank(changed[use], new[use]):
                if r not in places:
                    places[r] = []
                    heapq.heappush(heap, r)
                places[r].append(x)
        return token[token != -2]

    def _replay_rest(self, ids: np.ndarray) -> list[bytes]:
        """Packed ids of the words in ``ids``, borders between them, after all merges left."""
        merges, token = self.merges, ids.tolist()
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        places: defaultdict[int, list[int]] = defaultdict(list)
        for i, r in enumerate(merges.of(ids[:-1], ids[1:]).tolist()):
            if r >= 0:
                places[r].append(i)
        heap = sorted(places)
        while heap:
            now = heapq.heappop(heap)
            here = sorted(places.pop(now, ()))
            for k, i in enumerate(here):
                j = after[i]
                if merges[token[i] * _PAIR + token[j]] != now:
                    continue  # a neighbour has merged since
                token[i], token[j] = now, -2
                after[i] = end = after[j]
                before[end] = i
                lower = False
                left = before[i]
                for start, new in ((left, merges[token[left] * _PAIR + now]), (i, merges[now * _PAIR + token[end]])):
                    if new >= 0:
                        if new not in places:
                            heapq.heappush(heap, new)
                        places[new].append(start)
                        lower |= new < now
                if lower and k + 1 < len(here):  # the new pair goes before the places left over
                    places[now].extend(here[k + 1 :])
                    heapq.heappush(heap, now)
                    break
        final = np.array(token)
        final = final[final != -2]
        packed = np.where(final < 0, 0, final).astype("<u4").tobytes()
        ends = (4 * np.flatnonzero(final == -1)).tolist()
        return [packed[a:b] for a, b in zip([0] + [e + 4 for e in ends], ends, strict=False)]

    def encode_block(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, packed as little-endian unsigned 32-bit integers."""
        if len(self.packed) > REMEMBERED_WORDS:
            self._forget()
        numbers = [np.fromiter(map(self.number.__getitem__, self.split(t)), dtype=np.int32) for t in texts]
        fresh = [w.encode() for w in islice(self.number, len(self.packed), None)]
        merged = iter(self.replay(merge) if (merge := [w for w in fresh if w not in self.ranks]) else ())
        self.packed += [self.ranks[w].to_bytes(4, "little") if w in self.ranks else next(merged) for w in fresh]
        return [b"".join(map(self.packed.__getitem__, n.tolist())) for n in numbers]

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> Vocabulary:
    """One vocabulary per Python worker, kept from task to task."""
    return Vocabulary(rank_file)


def _blocks(texts: Iterable[str], chars: int = 5_000_000) -> Iterator[list[str]]:
    """Consecutive texts of about ``chars`` characters together; a longer text alone."""
    block: list[str] = []
    size = 0
    for text in texts:
        if block and size + len(text) > chars:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def codec(spark: SparkSession, rank_file: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Functions that encode a text column and decode a column of packed ids.

    ``rank_file`` is read once on the driver (under 1 MB) and shared with all
    workers. Encoding yields binary, four bytes per token (little-endian); a
    NULL text is encoded as an empty one. Special tokens are ordinary text.
    Decoding yields the exact UTF-8 bytes of the text. Workers get at most
    BATCH_ROWS texts at a time; the session's setting for that is lowered.
    """
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(batch)) > BATCH_ROWS:
        spark.conf.set(batch, BATCH_ROWS)
    with open(rank_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            for block in _blocks("" if t is None else t for t in batch):
                yield pd.Series(vocabulary.encode_block(block), dtype=object)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            yield pd.Series([None if ids is None else vocabulary.decode(ids) for ids in batch], dtype=object)

    return encode, decode


def encode_documents(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the packed token ids of ``text`` in column ``ids`` (replaced if there)."""
    encode, _ = codec(docs.sparkSession, rank_file)
    return docs.withColumn(ids, encode(F.col(text)))


def decode_documents(docs: DataFrame, rank_file: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that ``ids`` stand for in column ``decoded``."""
    _, decode = codec(docs.sparkSession, rank_file)
    return docs.withColumn(decoded, decode(F.col(ids)))
