"""Pack tokenised documents into sequences of fixed length with as little padding as possible.

Documents are cut into pieces no longer than a sequence. How pieces combine depends on
their lengths alone, so the plan is made from the number of pieces of each length: per
bin, a subset-sum over the lengths still available finds the fullest combination that
holds the longest one (minimum bin slack). A combination is used as often as its
lengths last, which keeps the plan small however many pieces there are.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipecast.llm.blocks import blocks
from pipecast.session import new_work_path

#: Words whose ids a task remembers; beyond that it starts afresh.
WORDS_KEPT = 300_000
#: Pieces of one length that one task ranks.
RANKED_TOGETHER = 200_000
_SPLIT_BY_PYTHON_ONLY = "\x1c\x1d\x1e\x1f"
_PUNCTUATION = ".,!?;:%&$*#|"
_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Ids of texts under a tokenizer that never joins characters across white space.

    The ids of a word don't depend on its neighbours, so each distinct word is encoded once.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.ids: dict[str, bytes] = {}
        # The tokenizer's model spells the bytes of UTF-8 with printable characters: itself where
        # a byte is one in Latin-1, or else the next character from 256 on.
        other = iter(range(256, 512))
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.merge = self.tokenizer.model.tokenize
        self.spelling = {b: b if b in shown else next(other) for b in range(256)}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _encode_word(self, word: str) -> bytes:
        """Ids of a lower-case word of letters, which is split no further before its letters are merged."""
        if not word.isascii():
            word = unicodedata.normalize("NFC", word).encode().decode("latin-1").translate(self.spelling)
        ids = [t.id for t in self.merge(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        split = [None if any(c in t for c in _SPLIT_BY_PYTHON_ONLY) else t.split() for t in texts]
        known = self.ids
        if len(known) > WORDS_KEPT:
            known.clear()
        new = {w for words in split if words for w in words if w not in known}
        # A word of letters and the punctuation after it are tokens of their own.
        for word in new:
            core = word.rstrip(_PUNCTUATION)
            if core.isalpha() and "Σ" not in core and "İ" not in core:
                lower, end = core.lower(), word[len(core) :]
                if lower not in known:
                    known[lower] = self._encode_word(lower)
                if end and end not in known:
                    known[end] = self._encode(end).tobytes()
                known[word] = known[lower] + known[end] if end else known[lower]
            else:
                known[word] = self._encode(word).tobytes()
        return [self._encode(t).tobytes() if words is None else b"".join([known[w] for w in words]) for t, words in zip(texts, split, strict=True)]


def _encoder(path: str | None) -> WordEncoder:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def token_pieces(docs: DataFrame, size: int = 2048, tokenizer: str | None = None, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text), end each document with ``end_id`` and cut it every ``size`` ids.

    Returns doc_id, piece (from 0), start, length and ids_crc32, and the ids themselves
    (little-endian unsigned 32-bit) if ``keep_ids``. A null or empty text is the end id alone.
    ``tokenizer`` is a file that every executor can read, by default word_bpe_49k.json in
    the folder that TOKENIZER_DIR names.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for block in blocks(batches):
            rows = []
            texts = [t or "" for t in block.batch.column("text").to_pylist()]
            for doc_id, ids in zip(block.batch.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                ids += end
                for k in range(0, len(ids), 4 * size):
                    part = ids[k : k + 4 * size]
                    rows.append((doc_id, k // (4 * size), k // 4, len(part) // 4, zlib.crc32(part), part)[: 5 + keep_ids])
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=False)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + keep_ids])

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def fullest(free: int, counts: dict[int, int]) -> list[int]:
    """Lengths, at most as many of each as ``counts`` has, whose sum is the largest up to ``free``.

    Bit s of the set says that some combination has the sum s. Long pieces are tried first.
    """
    mask, reached, steps = (1 << (free + 1)) - 1, 1, []
    for length in sorted((x for x in counts if x <= free), reverse=True):
        left, times = min(counts[length], free // length), 1
        while left and not reached >> free & 1:
            times = min(times, left)
            steps.append((reached, length, times))
            reached |= reached << length * times & mask
            left, times = left - times, times * 2
        if reached >> free & 1:
            break
    total, chosen = reached.bit_length() - 1, []
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * times
            total -= length * times
    return chosen


def plan_bins(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """(how many bins, lengths in each) that together use every piece once."""
    left, plan = {k: n for k, n in counts.items() if n}, []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        lengths = [longest, *fullest(size - longest, {k: n for k, n in rest.items() if n})]
        uses = {k: lengths.count(k) for k in set(lengths)}
        times = min(left[k] // n for k, n in uses.items())
        plan.append((times, lengths))
        for k, n in uses.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
    return plan


def _placer(plan: list[tuple[int, list[int]]]):
    """A column function from a piece's length and its rank among that length to its place."""
    taken: dict[int, int] = {}
    slots, bins = [], 0
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            slots.append((length, taken.get(length, 0), bins, offset))
            taken[length] = taken.get(length, 0) + times
            offset += length
        bins += times
    slots.sort()
    length, first, base, offset = (np.array(x, np.int64) for x in zip(*slots, strict=True)) if slots else [np.zeros(0, np.int64)] * 4
    keys = (length << 44) + first

    @F.pandas_udf("sequence_id long, offset long")
    def place(of: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rank = rank.to_numpy(np.int64)
        at = np.searchsorted(keys, (of.to_numpy(np.int64) << 44) + rank, "right") - 1
        return pd.DataFrame({"sequence_id": base[at] + rank - first[at], "offset": offset[at]})

    return place


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Give every piece (as ``token_pieces`` returns them) a ``sequence_id`` and an ``offset`` there.

    Pieces of a sequence follow each other without gaps and take ``size`` ids at most. An
    empty table stays empty; repeated rows are packed each on their own.
    """
    spark = pieces.sparkSession
    path = new_work_path(spark, "pieces")
    pieces.write.parquet(path)  # tokenised once, used three times below
    pieces = spark.read.parquet(path)
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    n_salts = 1 + max(counts.values(), default=0) // RANKED_TOGETHER
    pieces = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_salts)))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = pieces.groupBy("length", "_salt").agg(F.count("*").alias("n")).select(
        "length", "_salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_base"))
    own = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("_rank", F.row_number().over(own) - 1).join(bases, ["length", "_salt"])
    placed = ranked.withColumn("_at", _placer(plan_bins(counts, size))("length", F.col("_base") + F.col("_rank")))
    columns = [c for c in pieces.columns if c != "_salt"]
    return placed.select(*columns, "_at.sequence_id", "_at.offset")
