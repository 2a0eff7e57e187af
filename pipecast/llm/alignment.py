"""Align the tokens of two tokenizers over the same text, and count which ids go together.

Tokens are intervals of bytes. Sorted by start, a group ends where the next start reaches
the furthest end so far; every A token of a group is linked to every B token of it. Both
tokenizers end a token wherever a single space parts two words, so each distinct word is
encoded once per task.

Texts are worked on in chunks of bounded size. A chunk keeps its texts as numbers into its
own list of words, and says in how many of its texts each pair of ids is linked. Once
those numbers are added up over the corpus, each chunk gets back only the pairs it holds.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipecast.llm.blocks import blocks, totals
from pipecast.session import new_work_path

#: Bytes of text in a chunk; a longer single text is a chunk of its own.
CHUNK_BYTES = 2 << 20
#: Words that a task remembers; beyond that it starts afresh with the next chunk.
WORDS_KEPT = 300_000
#: Words that are encoded as one text.
TOGETHER = 500
#: How a byte-level vocabulary cuts text before it merges bytes.
_BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_GAP = re.compile(r"(?<=\S) (?=\S)")
_PACKED = ["n_words", "words", "n_a", "a", "b", "a_steps", "b_steps"]
_CHUNK = f"chunk long, doc_ids array<long>, {', '.join(f'{c} binary' for c in _PACKED)}, pairs array<struct<a: int, b: int, n_docs: int>>"
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class Tokenizers:
    """A byte-level tokenizer (A), a sentencepiece model (B) and the bytes that their ids stand for.

    A's file is that of a byte-pair vocabulary whose ids follow the order of its merges.
    """

    def __init__(self, a_path: str, b_path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(a_path, encoding="utf-8") as file:
            read = json.load(file)
        special = {token["id"] for token in read["added_tokens"]}
        # A spells bytes with printable characters: itself where a byte is one in Latin-1, or else the next from 256 on.
        shown, other = {*range(33, 127), *range(161, 173), *range(174, 256)}, iter(range(256, 512))
        byte = {chr(b if b in shown else next(other)): b for b in range(256)}
        self.a_bytes = {i: bytes(byte[c] for c in t) for t, i in read["model"]["vocab"].items() if i not in special}
        self.a = Encoding("A", pat_str=_BYTE_LEVEL_WORDS, mergeable_ranks={t: i for i, t in self.a_bytes.items()}, special_tokens={})
        self.b = SentencePieceProcessor(model_file=b_path)
        pieces = [(i, self.b.id_to_piece(i)) for i in range(len(self.b))]
        self.b_bytes = {i: bytes.fromhex(p[3:5]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces}
        self.a_size, self.b_size = (np.array([len(spelt.get(i, b"")) for i in range(max(spelt) + 1)]) for spelt in (self.a_bytes, self.b_bytes))

    def encode(self, groups: list[list[str]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """A ids, B ids and how many of each every word has, for groups of words with a space before each.

        A word has none if its ids don't spell exactly that.
        """
        texts = [" ".join(words) for words in groups]
        for words, text, b in zip(groups, texts, self.b.encode(texts, num_threads=1), strict=True):
            a, spelt = self.a.encode_ordinary(f" {text}"), f" {text}".encode()
            if spelt == b"".join([self.a_bytes[i] for i in a]) == b"".join([self.b_bytes[i] for i in b]):
                ends = np.cumsum([1 + len(w.encode()) for w in words])
                a, b = np.array(a, np.int64), np.array(b, np.int64)
                counts = [np.diff(np.searchsorted(np.cumsum(size), ends, "right"), prepend=0) for size in (self.a_size[a], self.b_size[b])]
                yield a, b, *counts
            elif len(words) > 1:
                yield from self.encode([[w] for w in words])
            else:
                yield (np.zeros(0, np.int64),) * 2 + (np.zeros(1, np.int64),) * 2


class Vocabulary:
    """The distinct words met so far, numbered, with the ids of both tokenizers."""

    def __init__(self, tokenizers: Tokenizers) -> None:
        self.tokenizers, self.number = tokenizers, {}
        self.a, self.b, self.n_a, self.n_b = (np.zeros(0, np.int64) for _ in range(4))

    def add(self, words: Iterable[str]) -> None:
        new = {w for w in words if w not in self.number}
        # Words are encoded together, apart from those whose white space could merge with their neighbours'.
        alone = [w for w in new if w[0].isspace() or w[-1].isspace()]
        new = list(new.difference(alone))
        found = self.tokenizers.encode([*[[w] for w in alone], *[new[i : i + TOGETHER] for i in range(0, len(new), TOGETHER)]])
        self.number.update(zip([*alone, *new], range(len(self.number), len(self.number) + len(alone) + len(new)), strict=True))
        self.a, self.b, self.n_a, self.n_b = (
            np.concatenate(parts) for parts in zip((self.a, self.b, self.n_a, self.n_b), *found, strict=True))

    def ids(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A ids and B ids of the words, one word after another, and how many A ids each has."""
        first_a, first_b = np.cumsum(self.n_a) - self.n_a, np.cumsum(self.n_b) - self.n_b
        return self.a[_runs(first_a[words], self.n_a[words])], self.b[_runs(first_b[words], self.n_b[words])], self.n_a[words]


def group_tokens(a_size: np.ndarray, b_size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the group that each A and each B token is in, from their sizes over the same bytes."""
    size = np.concatenate([a_size, b_size])
    end = np.concatenate([np.cumsum(a_size), np.cumsum(b_size)])
    order = np.lexsort((end, end - size))
    start, reach = (end - size)[order], np.maximum.accumulate(end[order])
    group = np.zeros(len(order), np.int64)
    group[order[1:]] = np.cumsum(start[1:] >= reach[:-1])
    return group[: len(a_size)], group[len(a_size) :]


def _runs(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers of all runs [first[i], first[i] + n[i]), one run after another."""
    return np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


def linked_ids(a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group's distinct pairs of linked ids: the group, the pair (A id << 32 | B id) and how many links it has there."""
    a, a_times = np.unique(a_group << 32 | a, return_counts=True)
    b, b_times = np.unique(b_group << 32 | b, return_counts=True)
    first = np.searchsorted(b >> 32, a >> 32)
    partners = np.searchsorted(b >> 32, a >> 32, "right") - first
    left, right = np.repeat(np.arange(len(a)), partners), _runs(first, partners)
    return a[left] >> 32, a[left] << 32 | b[right] & 0xFFFFFFFF, a_times[left] * b_times[right]


class _WordList:
    """Aligned tokens of a chunk's distinct words, the words of one text after those of another."""

    def __init__(self, n_a: np.ndarray, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> None:
        self.n, self.a, self.b, self.a_group, self.b_group = len(n_a), a, b, a_group, b_group
        self.n_groups = int(a_group[-1]) + 1 if len(a) else 0
        self.word_of_group = np.zeros(self.n_groups, np.int64)
        self.word_of_group[a_group] = np.repeat(np.arange(self.n), n_a)
        group, self.pair, self.times = linked_ids(a, a_group, b, b_group)
        self.pair_word = self.word_of_group[group]

    def per_word(self, words: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum of the values of each word; ``words`` ascends."""
        return totals(values, np.searchsorted(words, np.arange(self.n + 1)))

    def groups(self) -> pa.Array:
        """Each word's groups as text: A ids, a bar, B ids; semicolons between groups."""
        edges = np.arange(self.n_groups + 1)
        sides = [_joined(pa.array(ids).cast(pa.string()), np.searchsorted(group, edges), ",") for ids, group in ((self.a, self.a_group), (self.b, self.b_group))]
        return _joined(pc.binary_join_element_wise(*sides, "|"), np.searchsorted(self.word_of_group, np.arange(self.n + 1)), ";")


def _joined(texts: pa.Array, first: np.ndarray, between: str) -> pa.Array:
    """The texts of each run [first[i], first[i + 1]) as one."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(first, pa.int32()), texts), between)


def _distinct(numbers: np.ndarray) -> np.ndarray:
    numbers = np.sort(numbers)
    return numbers[np.diff(numbers, prepend=-1) != 0]


def texts_with_pair(listed: _WordList, words: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct linked pairs of a chunk, ascending, and how many of its texts hold each."""
    pairs, place = np.unique(listed.pair, return_inverse=True)
    text, word = np.divmod(_distinct(np.repeat(np.arange(len(n_words)), n_words) * max(listed.n, 1) + words), max(listed.n, 1))
    first = np.searchsorted(listed.pair_word, np.arange(listed.n + 1))
    n = np.diff(first)[word]
    held = _distinct(np.repeat(text, n) * max(len(pairs), 1) + place[_runs(first[word], n)])
    return pairs, np.bincount(held % max(len(pairs), 1), minlength=len(pairs))


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed: first the lowest byte of each, then the next, as most are small."""
    return zlib.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _chunk(number: int, doc_ids: pa.Array, texts: list[str], known: Vocabulary) -> pa.RecordBatch:
    """One row that holds the texts of a chunk (as numbers of words), its distinct words and its pairs."""
    split = [_GAP.split(t) if t else [] for t in texts]
    known.add(chain.from_iterable(split))
    words = np.fromiter(map(known.number.__getitem__, chain.from_iterable(split)), np.int64)
    n_words = np.fromiter(map(len, split), np.int64, len(split))
    # A text with a word that isn't spelt exactly has no tokens.
    exact = totals((known.n_a[words] == 0).astype(np.int64), np.concatenate([[0], np.cumsum(n_words)])) == 0
    words, n_words = words[np.repeat(exact, n_words)], n_words * exact
    place = np.zeros(len(known.number), np.int64)
    place[words] = 1
    a, b, n_a = known.ids(np.flatnonzero(place))
    words = (np.cumsum(place) - 1)[words]
    a_group, b_group = group_tokens(known.tokenizers.a_size[a], known.tokenizers.b_size[b])
    pairs, n_docs = texts_with_pair(_WordList(n_a, a, b, a_group, b_group), words, n_words)
    packed = [n_words, words, n_a, a, b, np.diff(a_group, prepend=0), np.diff(b_group, prepend=0)]
    columns = [pairs >> 32, pairs & 0xFFFFFFFF, n_docs]
    struct = pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in columns], ["a", "b", "n_docs"])
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), _one_list(doc_ids.cast(pa.int64())), *[pa.array([_pack(x)]) for x in packed], _one_list(struct)],
        ["chunk", "doc_ids", *_PACKED, "pairs"])


def _finish(chunk: pa.Table, counts: pa.Table) -> pa.Table:
    """The result rows of a chunk's texts; ``counts`` has the corpus-wide number of texts of each of its pairs."""
    n_words, words, n_a, a, b, a_steps, b_steps = (_unpack(chunk.column(c)[0].as_py()) for c in _PACKED)
    listed = _WordList(n_a, a, b, np.cumsum(a_steps), np.cumsum(b_steps))
    known = counts.column("a").to_numpy().astype(np.int64) << 32 | counts.column("b").to_numpy()
    order = np.argsort(known)
    at = order[np.searchsorted(known[order], listed.pair)]
    n_b = np.bincount(listed.word_of_group[listed.b_group], minlength=listed.n)
    n_groups = np.bincount(listed.word_of_group, minlength=listed.n)
    per_link = [np.ones(len(at), np.int64), counts.column("best").to_numpy().astype(np.int64)[at], counts.column("n_docs").to_numpy()[at]]
    per_word = [n_a, n_b, n_groups, *[listed.per_word(listed.pair_word, listed.times * v) for v in per_link]]
    first = np.concatenate([[0], np.cumsum(n_words)])
    groups = _joined(listed.groups().take(pa.array(words)), first, ";")
    return pa.Table.from_arrays(
        [chunk.column("doc_ids").combine_chunks().flatten(), *[pa.array(totals(v[words], first)) for v in per_word], groups],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def align_tokens(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Token groups of ``docs`` (doc_id, text) under a byte-level tokenizer (A) and a sentencepiece model (B).

    Returns one row per row of ``docs``: doc_id; n_a, n_b, n_groups and n_links; n_best, the
    links whose pair of ids is linked in as many texts as any pair with that A id;
    count_sum, the number of texts with its pair added up over the links; and ``groups``,
    such as ``a1,a2|b1;a3|b2,b3``. Other columns are left out. A text that is null, empty or
    not spelt exactly by both tokenizers has no tokens: zeros and no groups. Repeated rows
    count each; an empty table stays empty.

    The files are by default byte_bpe_50k.json and piece_bpe_32k.model in the folder that
    TOKENIZER_DIR names on every machine. Tokens must not reach across a space between words.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        tokenizers = Tokenizers(a_path or os.path.join(folder, "byte_bpe_50k.json"), b_path or os.path.join(folder, "piece_bpe_32k.model"))
        known = Vocabulary(tokenizers)
        for k, block in enumerate(blocks(batches, size=CHUNK_BYTES)):
            if len(known.number) > WORDS_KEPT:
                known = Vocabulary(tokenizers)
            texts = block.batch.column("text").to_pylist()
            yield _chunk(TaskContext.get().partitionId() << 32 | k, block.batch.column("doc_id"), texts, known)

    spark = docs.sparkSession
    path = new_work_path(spark, "aligned_chunks")
    docs.select("doc_id", "text").mapInArrow(cut, _CHUNK).write.parquet(path)  # chunks keep their numbers from here on
    chunks = spark.read.parquet(path)
    pairs = chunks.select("chunk", F.inline("pairs"))
    counts = pairs.groupBy("a", "b").agg(F.sum("n_docs").alias("n_docs"))
    counts = counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a")))
    held = pairs.select(F.col("chunk").alias("held_by"), "a", "b").join(counts, ["a", "b"])
    return chunks.drop("pairs").groupBy("chunk").cogroup(held.groupBy("held_by")).applyInArrow(_finish, _RESULT)
