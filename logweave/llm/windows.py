"""Counts of word windows over a whole collection, for phrases and language models.

Every token starts one window of up to ``size`` tokens. A window ends early at
a break and where it would come to hold a pair of tokens (or a longer phrase, if
these are told as well) that occurs fewer than ``least`` times, since no frequent
phrase spans one. So each phrase that occurs ``least`` times or more is the
beginning of exactly as many windows, and rare text, most of any collection,
shrinks to single words before anything is shuffled.

Rare phrases are told by a table of counters of fixed size, to which all phrases
of one length are hashed. A counter is never below the count of a phrase that it
holds, so frequent phrases always pass. Beyond some billions of phrases more rare
ones pass too: windows then take more room, and the counts stay the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.stored import shuffles_freed

# Stands between tokens that no window may join; never part of UTF-8 text.
BREAK = b"\xff"
# Bytes that are a token each, whatever stands beside them.
_ALONE = np.isin(np.arange(256), list(b"\r\n" + BREAK))
# Phrases are hashed to 2^26 counters, moved in parts; their bits take 8 MB.
COUNTER_BITS = 26
PARTS = 1024
# Texts are worked on in lots of about so many bytes; a longer text is a lot of its own.
LOT_BYTES = 4 << 20

# Writes a text so that spaces part its tokens; carriage returns, line feeds and BREAK are tokens of their own.
Tokens = Callable[[bytes], bytes]
# Bits of the counters that phrases must reach, by the phrases' number of tokens.
Passing = dict[int, np.ndarray]


class Lot:
    """Tokens of some texts as numbers: ``code`` into ``words``, with the text and its group at each token."""

    def __init__(self, texts: list[bytes], groups: list[str] | None = None):
        data = np.frombuffer(BREAK.join([*texts, b""]), dtype=np.uint8)
        alone, in_word = _ALONE[data], data != ord(" ")
        begins = in_word.copy()
        begins[1:] &= alone[1:] | alone[:-1] | ~in_word[:-1]
        starts = np.append(np.flatnonzero(begins[in_word]), np.count_nonzero(in_word)).astype(np.int32)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data[in_word])]
        tokens = pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers).dictionary_encode()
        self.code, self.words = tokens.indices.to_numpy().astype(np.int64), tokens.dictionary
        ends = np.searchsorted(np.flatnonzero(begins), np.cumsum([len(text) + 1 for text in texts]))
        length = np.diff(ends, prepend=0)
        self.text = np.repeat(np.arange(len(texts)), length)
        group, self.groups = pd.factorize(np.array(groups or [""] * len(texts), dtype=object))
        self.group = np.repeat(group, length)
        self.whole = pc.not_equal(self.words, BREAK).to_numpy(zero_copy_only=False)[self.code]

    def phrases(self, size: int, passing: Passing) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For 1 to ``size`` tokens: at which tokens a phrase of that length starts, the kind of each token's window so far, and its counter.

        Phrases must pass, and so must all parts of them. Windows are of one kind
        if they are equal; those that ended stay apart from those that went on.
        """
        word = hashes(self.words)[self.code]
        mixed = word ^ pd.util.hash_array(self.groups, categorize=False)[self.group]
        on, kind, kinds = self.whole, self.group * len(self.words) + self.code, len(self.groups) * len(self.words)
        for length in range(1, size + 1):
            if length > 1:
                on = on & np.append(on[1:], False)
                mixed = mixed * np.uint64(0x9E3779B97F4A7C15)
                mixed[: 1 - length] += word[length - 1 :]
            counter = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - COUNTER_BITS)
            if length in passing:
                at = np.flatnonzero(on)
                of = counter[at]
                on = on.copy()
                on[at] = passing[length][of >> np.uint64(3)] >> (of & np.uint64(7)).astype(np.uint8) & 1
            if length > 1:
                if kinds * (len(self.words) + 1) >= 1 << 63:
                    kind, different = pd.factorize(kind)
                    kinds = len(different)
                kind, kinds = kind * (len(self.words) + 1), kinds * (len(self.words) + 1)
                at = np.flatnonzero(on)
                kind[at] += self.code[at + length - 1] + 1
            yield on, kind, counter

    def written(self, start: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` tokens that start at the tokens ``start``, joined by spaces."""
        parts = [self.words.take(pa.array(self.code[start + i])) for i in range(length)]
        return pc.binary_join_element_wise(*parts, b" ").cast(pa.string(), safe=False)


def hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit number for each of ``words``, none of them empty, from its bytes and their places."""
    starts = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset : words.offset + len(words) + 1]
    length = np.diff(starts)
    powers = np.cumprod(np.full(length.max(initial=0), 0x100000001B3, dtype=np.uint64))
    place = np.arange(starts[0], starts[-1]) - np.repeat(starts[:-1], length)
    data = np.frombuffer(words.buffers()[2], dtype=np.uint8)[starts[0] : starts[-1]]
    return np.add.reduceat((data + np.uint64(1)) * powers[place], starts[:-1] - starts[0])


def distinct(kind: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from 0 for the kinds at the places ``at``, and one place of each."""
    number, kinds = pd.factorize(kind[at])
    example = np.zeros(len(kinds), dtype=np.int64)
    example[number] = at
    return number, example


def lots(batches: Iterable[pa.RecordBatch], tokens: Tokens) -> Iterator[tuple[pa.RecordBatch, Lot]]:
    """The rows of ``batches``, which have a ``text`` and may have a ``group``, in lots of bounded size."""
    for batch in batches:
        texts, start, size = [], 0, 0
        for end, text in enumerate(batch.column("text"), 1):
            text = text.as_py()
            texts.append(tokens(text))
            size += len(text)
            if size >= LOT_BYTES or end == len(batch):
                rows = batch.slice(start, end - start)
                yield rows, Lot(texts, rows.column("group").to_pylist() if "group" in batch.schema.names else None)
                texts, start, size = [], end, 0


def packed(counts: np.ndarray) -> bytes:
    """Up to 2^16 counters, most of them zero, as the steps between the others and their counts."""
    at = np.flatnonzero(counts)
    step = np.diff(at, prepend=0)
    return zlib.compress(np.concatenate([step & 255, step >> 8, counts[at]]).astype(np.uint8).tobytes(), 1)


def unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The places of the counters that aren't zero, and their counts."""
    low, high, counts = np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(3, -1)
    return np.cumsum(low + high.astype(np.int64) * 256), counts


def reached(rows: DataFrame, counters: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], least: int) -> np.ndarray:
    """Bits of the counters that ``counters`` names ``least`` times over all ``rows``; 8 MB, whatever their number."""
    least = min(least, 255)

    def add(table: np.ndarray, at: np.ndarray, number: np.ndarray) -> None:
        table[at] = np.minimum(table[at] + np.minimum(number, least).astype(np.uint16), least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << COUNTER_BITS, dtype=np.uint8)
        for named in counters(batches):
            add(table, *np.unique(named.astype(np.uint32), return_counts=True))
        for part, counts in enumerate(table.reshape(PARTS, -1)):
            if counts.any():
                yield pa.RecordBatch.from_pydict({"part": [part], "counts": [packed(counts)]})

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                table = tables.setdefault(part, np.zeros((1 << COUNTER_BITS) // PARTS, dtype=np.uint8))
                add(table, *unpacked(counts.as_py()))
        for part, table in tables.items():
            bits = np.packbits(table >= least, bitorder="little").tobytes()
            yield pa.RecordBatch.from_pydict({"part": [part], "counts": [bits]})

    schema = "part long, counts binary"
    bits = np.zeros((PARTS, (1 << COUNTER_BITS) // PARTS // 8), dtype=np.uint8)
    with shuffles_freed(rows.sparkSession):
        summed = rows.mapInArrow(count, schema).repartition("part").mapInArrow(total, schema).collect()
    for part, counts in summed:
        bits[part] = np.frombuffer(counts, dtype=np.uint8)
    return bits.reshape(-1)


def frequent_phrases(texts: DataFrame, tokens: Tokens, least: int, size: int = 2) -> Passing:
    """What phrases of 2 to ``size`` tokens must pass to occur ``least`` times; reads ``texts`` (see ``window_counts``) once for each length."""
    passing: Passing = {}
    for length in range(2, size + 1):
        shared = texts.sparkSession.sparkContext.broadcast(passing)

        def counters(batches: Iterator[pa.RecordBatch], length: int = length, shared=shared) -> Iterator[np.ndarray]:
            for _, lot in lots(batches, tokens):
                *_, (on, _, counter) = lot.phrases(length, shared.value)
                yield counter[on]

        passing = {**passing, length: reached(texts, counters, least)}
    return passing


def window_counts(texts: DataFrame, tokens: Tokens, size: int, frequent: Passing) -> DataFrame:
    """``group``, ``phrase`` and ``n``: how many windows of a group read ``phrase`` (joined by spaces).

    ``texts`` has a ``group`` and a ``text`` (its bytes), neither NULL. ``tokens``
    cuts a text into tokens, with BREAK between those that must stay apart.
    ``frequent`` is from ``frequent_phrases`` over the same texts.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, lot in lots(batches, tokens):
            length = np.zeros(len(lot.code), dtype=np.int64)
            for on, kind, _ in lot.phrases(size, shared.value):
                length += on
            number, start = distinct(kind, np.flatnonzero(lot.whole))
            times = np.bincount(number, minlength=len(start))
            for words in range(1, size + 1):
                chosen = length[start] == words
                at = start[chosen]
                groups = pa.array(lot.groups, pa.string()).take(pa.array(lot.group[at]))
                columns = [groups, lot.written(at, words), pa.array(times[chosen], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["group", "phrase", "n"])

    counted = texts.mapInArrow(count, "group string, phrase string, n long")
    return counted.groupBy("group", "phrase").agg(F.sum("n").alias("n"))


def phrase_counts(windows: DataFrame, size: int, least: int, least_single: int | None = None) -> DataFrame:
    """``group``, ``phrase``, ``words`` and ``n`` of the phrases of 1 to ``size`` words that occur ``least`` times.

    ``least_single`` is the number for single words, if it is another one. The
    longest windows are the edges of a graph: each leads from its first words to
    its last ones. What leaves a node, and the windows that end in it, make up
    the count of the node; nodes are in turn the edges between shorter ones.
    """
    words = F.octet_length("phrase") - F.octet_length(F.replace("phrase", F.lit(" "), F.lit(""))) + 1
    left = windows.select("group", "phrase", words.alias("words"), "n")
    found = left.where((F.col("words") == size) & (F.col("n") >= least))
    for length in range(size - 1, 0, -1):
        node = F.when(F.col("words") > length, F.substring_index("phrase", " ", length)).otherwise(F.col("phrase"))
        left = left.select("group", node.alias("phrase"), F.least("words", F.lit(length)).alias("words"), "n")
        left = left.groupBy("group", "phrase", "words").agg(F.sum("n").alias("n"))
        enough = least_single if length == 1 and least_single else least
        found = found.unionByName(left.where((F.col("words") == length) & (F.col("n") >= enough)))
    return found
