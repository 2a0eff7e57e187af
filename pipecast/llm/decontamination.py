"""Find benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. All words of a window must
stand in a document that contains it, so by the prefix filter the window's rarest word
is enough to find candidates. A candidate is kept if the window fits into the text at
that place, and counts once its words are the same in the same order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipecast.llm.blocks import Block, blocks, running_hash, span_hash, totals

#: Benchmark bytes held by a task at once. A larger benchmark is joined in several blocks.
ITEM_BLOCK_BYTES = 32 << 20


class _Windows:
    """The distinct windows of a block of items, and the words that lead to them."""

    def __init__(self, items: pa.RecordBatch, window: int) -> None:
        owners, hashes, lengths, words = [], [], [], []
        self.items = items.column("item").to_pylist()
        for block in blocks([items], size=1 << 62):
            word, _, first = block.words()
            running = running_hash(word)
            for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                n = min(window, b - a)
                at = np.arange(a, b - n + 1) if n else np.zeros(0, np.int64)
                owners.append(np.full(len(at), i))
                hashes.append(span_hash(running, at, at + n))
                lengths.append(np.full(len(at), n))
                words.append(np.pad(word[at[:, None] + np.arange(n)], ((0, 0), (0, window - n))))
        owner, found, length = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (owners, hashes, lengths))
        self.hash, at, of = np.unique(found.astype(np.uint64), return_index=True, return_inverse=True)
        self.length = length[at]
        self.words = np.concatenate(words)[at] if words else np.zeros((0, window), np.uint64)
        pairs = np.unique(np.stack([of.ravel(), owner]), axis=1) if len(owner) else np.zeros((2, 0), np.int64)
        self.owner, self.owner_at = pairs[1], np.searchsorted(pairs[0], np.arange(len(self.hash) + 1))
        real = np.arange(window) < self.length[:, None]
        self.vocabulary = np.unique(self.words[real])

    def order(self, counts: dict[int, int]) -> None:
        """Choose each window's rarest word, given how often the corpus has every word."""
        window = self.words.shape[1]
        rank = np.array([counts.get(int(w.astype(np.int64)), 0) for w in self.vocabulary], np.int64)
        real = np.arange(window) < self.length[:, None]
        at = np.searchsorted(self.vocabulary, self.words).clip(0, max(0, len(rank) - 1))
        often = np.where(real, rank[at] if len(rank) else 0, np.iinfo(np.int64).max)
        self.offset = often.argmin(1)
        key = self.words[np.arange(len(self.words)), self.offset]
        self.by_key = np.argsort(key, kind="stable")
        self.keys, start = np.unique(key[self.by_key], return_index=True)
        self.key_at = np.append(start, len(key))

    def find(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For a block of texts: first word of each text, which words are hit, and (text, item) pairs."""
        word, owner, first = block.words()
        none = np.zeros((0, 2), np.int64)
        if not len(self.keys) or not len(word):
            return first, np.zeros(len(word), bool), none
        key = np.searchsorted(self.keys, word).clip(0, len(self.keys) - 1)
        at = np.flatnonzero(self.keys[key] == word)
        key = key[at]
        n = self.key_at[key + 1] - self.key_at[key]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        window = self.by_key[np.repeat(self.key_at[key], n) + step]
        at = np.repeat(at, n)
        start, text = at - self.offset[window], owner[at]
        fits = (start >= first[text]) & (start + self.length[window] <= first[text + 1])
        start, window, text = start[fits], window[fits], text[fits]
        same = span_hash(running_hash(word), start, start + self.length[window]) == self.hash[window]
        start, window, text = start[same], window[same], text[same]
        edge = np.zeros(len(word) + 1, np.int64)
        np.add.at(edge, start, 1)
        np.add.at(edge, start + self.length[window], -1)
        n = self.owner_at[window + 1] - self.owner_at[window]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        item = self.owner[np.repeat(self.owner_at[window], n) + step]
        pairs = np.unique(np.stack([np.repeat(text, n), item], 1), axis=0) if len(item) else none
        return first, np.cumsum(edge[:-1]) > 0, pairs


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How often the documents have each word of the benchmark."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(vocabulary), np.int64)
        for block in blocks(batches):
            word = block.words()[0]
            at = np.searchsorted(vocabulary, word).clip(0, len(vocabulary) - 1)
            seen += np.bincount(at[vocabulary[at] == word], minlength=len(vocabulary))
        some = seen > 0
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary[some].astype(np.int64)), pa.array(seen[some])], ["word", "n"])

    if not len(vocabulary):
        return {}
    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {row.word: row.n for row in counts.toLocalIterator()}


def mark_benchmark_words(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Mark what each row of ``docs`` shares with ``items`` (item_id, text).

    A-Z count as a-z; words are runs of digits, letters and non-ASCII characters. An item
    of fewer words than ``window``, but not none, is one window. Adds ``n_words``,
    ``n_hit`` (words inside any occurrence of a window) and ``hit_items`` (ids of the items
    with windows in the text, as sorted strings). Null and empty texts have no words;
    repeated items count once; an item without an id has the id "". All rows and other
    columns stay; columns with the names added are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "hit_items")
    text = F.coalesce(F.col("text"), F.lit(""))
    query = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), text.alias("text"))
    total = query.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + total // ITEM_BLOCK_BYTES
    out = docs.withColumns({
        "n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"), "hit_items": F.array().cast("array<string>"),
        "_hit": F.lit(None).cast("binary")})
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in out.schema])
    for k in range(n_blocks):
        part = query.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == k).toPandas()
        windows = _Windows(pa.RecordBatch.from_pandas(part, pa.schema([("item", pa.string()), ("text", pa.string())])), window)
        windows.order(_word_counts(docs, windows.vocabulary))
        out = out.mapInArrow(_marker(windows), schema)
    return out.drop("_hit")


def _marker(windows: _Windows):
    """Add what one block of items hits to what earlier blocks have hit."""

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            first, hit, pairs = windows.find(block)
            before, named = (block.batch.column(c).to_pylist() for c in ("_hit", "hit_items"))
            for text, item in pairs.tolist():
                named[text].append(windows.items[item])
            n_hit, bits = totals(hit, first), [None] * len(before)
            for i in {*np.flatnonzero(n_hit).tolist(), *(i for i, x in enumerate(before) if x is not None)}:
                own = hit[first[i] : first[i + 1]]
                if before[i] is not None:
                    own = own | np.unpackbits(np.frombuffer(before[i], np.uint8), count=len(own)).astype(bool)
                n_hit[i], bits[i] = own.sum(), np.packbits(own).tobytes()
            yield pa.RecordBatch.from_arrays(
                [*block.batch.columns[:-4], pa.array(np.diff(first)), pa.array(n_hit),
                 pa.array([sorted(set(x)) for x in named], pa.list_(pa.string())), pa.array(bits, pa.binary())],
                names=block.batch.schema.names)

    return mark


def is_contaminated():
    """True where benchmark passages make up a twentieth of the words or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
