"""Remove passages of 50 bytes or more that documents with smaller ids hold as well.

Two equal strings of 50 bytes choose the same anchor, a short string within them whose hash
is least. Only the surroundings of anchors that several texts share are compared: their
suffixes are sorted by the first bytes (shallow), and groups that still agree by a blind
trie (deep), so that equal strings become neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipecast.llm.blocks import blocks, mix, powers, running_hash, span_hash
from pipecast.session import new_work_path

LENGTH, ANCHOR, SHALLOW = 50, 18, 16
#: Passages cut out, or hashed, at a time.
RUNS = 20_000
#: Bytes of passages that are compared at once; those of one anchor stay together.
PIECE_BYTES = 2 << 20
_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run of strings with the same anchor: the anchor's hash, the text, first start and number of starts."""
    for block in blocks(batches):
        n = len(block.data) - LENGTH + 1
        keys = np.array(block.batch.column("text_key").to_pylist(), np.int64)
        if n <= 0:
            continue
        running = running_hash(_CODES[block.data])
        last = len(block.data) - ANCHOR + 1
        anchor = mix((running[ANCHOR:] - running[:-ANCHOR]) * powers(last)[1])
        # The low bits hold the position, so that the least value also tells where it is.
        bits = np.uint64((1 << int(last).bit_length()) - 1)
        least, width = (anchor & ~bits) | np.arange(last, dtype=np.uint64), 1
        while 2 * width <= LENGTH - ANCHOR + 1:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if rest := LENGTH - ANCHOR + 1 - width:
            least = np.minimum(least[:-rest], least[rest:])
        owner = np.repeat(np.arange(len(keys)), np.diff(block.bounds))[:n]
        start = np.flatnonzero(np.arange(n) + LENGTH <= block.bounds[owner + 1])
        at, owner = (least[start] & bits).astype(np.int64), owner[start]
        new = np.ones(len(start), bool)
        new[1:] = at[1:] != at[:-1]
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(start)))
        begin = start[first] - block.bounds[owner[first]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor[at[first]].view(np.int64)), pa.array(keys[owner[first]]), pa.array(begin * 64 + size)], ["anchor", "text_key", "run"])


class BlindTrie:
    """Sorts distinct strings of one length. A node knows where its strings first differ, not what precedes."""

    def __init__(self, text: bytes) -> None:
        self.root: list | bytes = text

    def insert(self, text: bytes) -> None:
        node = self.root
        while isinstance(node, list):
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        depth = next(i for i, (a, b) in enumerate(zip(text, node, strict=True)) if a != b)
        other, above, node = node[depth], None, self.root
        while isinstance(node, list) and node[0] < depth:
            above, node = node, node[1][text[node[0]]]
        if isinstance(node, list) and node[0] == depth:
            node[1][text[depth]] = text
            return
        split = [depth, {other: node, text[depth]: text}]
        if above:
            above[1][text[above[0]]] = split
        else:
            self.root = split

    def __iter__(self) -> Iterator[bytes]:
        stack = [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node, list):
                stack += [node[1][c] for c in sorted(node[1], reverse=True)]
            else:
                yield node


def rank_strings(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Rank of the string of 50 bytes at each start; equal strings share a rank."""
    view = np.lib.stride_tricks.sliding_window_view(data, 8)
    words = [np.ascontiguousarray(view[start + k]).view(">u8").ravel().astype(np.uint64) for k in range(0, SHALLOW, 8)]
    whole = span_hash(running_hash(_CODES[data]), start, start + LENGTH)
    order = np.lexsort((whole, *reversed(words)))
    new, other = np.ones(len(order), bool), np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([w[order][1:] != w[order][:-1] for w in words])
    other[1:] = new[1:] | (whole[order][1:] != whole[order][:-1])
    # One of each set of equal strings stands for all of them; the tries order those of a group.
    one, group = np.flatnonzero(other), np.cumsum(new)[other]
    place = np.arange(len(one))
    edges = np.flatnonzero(np.append(np.insert(np.diff(group) > 0, 0, True), True)) if len(one) else np.zeros(0, np.int64)
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if b - a > 1:
            texts = [data[s : s + LENGTH].tobytes() for s in start[order[one[a:b]]].tolist()]
            trie = BlindTrie(texts[0])
            for text in texts[1:]:
                trie.insert(text)
            ranks = {text: a + k for k, text in enumerate(trie)}
            place[a:b] = [ranks[text] for text in texts]
    rank = np.empty(len(order), np.int64)
    rank[order] = place[np.cumsum(other) - 1]
    return rank


def _passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the surroundings of shared anchors out of the texts."""
    for block in blocks(batches):
        runs = block.batch.column("runs")
        anchor, run = (column.to_numpy() for column in runs.flatten().flatten())
        owner = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
        key, doc_id = (block.batch.column(c).to_numpy() for c in ("text_key", "id"))
        for low in range(0, len(run), RUNS):
            part = slice(low, low + RUNS)
            begin, more = np.divmod(run[part] - 1, 64)
            size, of = more + LENGTH, owner[part]
            ends = np.concatenate([[0], np.cumsum(size)])
            cut = block.data[np.arange(ends[-1]) + np.repeat(block.bounds[of] + begin - ends[:-1], size)]
            passage = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(cut)])
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, (anchor[part], key[of], doc_id[of], begin)), passage], ["anchor", "text_key", "id", "begin", "passage"])


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which parts of the passages a smaller id has; all passages of an anchor are in one partition."""
    rows = [b for b in batches if b.num_rows]
    if not rows:
        return
    table = pa.Table.from_batches(rows)
    # Only passages of one anchor can share strings, so the anchors are dealt to pieces of bounded size.
    pieces = 1 + table.column("passage").nbytes // PIECE_BYTES
    piece = table.column("anchor").to_numpy() % pieces
    for k in range(pieces):
        part = table.filter(pa.array(piece == k))
        if part.num_rows:
            yield _compared(part.combine_chunks())


def _bytes(passages: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of passages one after another, and where each begins and ends."""
    bounds = np.frombuffer(passages.buffers()[1], np.int64)[passages.offset : passages.offset + len(passages) + 1]
    return np.frombuffer(passages.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _hashes(passages: pa.LargeBinaryArray) -> np.ndarray:
    data, bounds = _bytes(passages)
    return span_hash(running_hash(_CODES[data]), bounds[:-1], bounds[1:])


def _compared(table: pa.Table) -> pa.RecordBatch:
    """The parts of passages that a smaller id has, among passages of some anchors."""
    key, doc_id, begin = (table.column(c).to_numpy() for c in ("text_key", "id", "begin"))
    passage = table.column("passage").combine_chunks().cast(pa.large_binary())
    length = np.diff(_bytes(passage)[1])
    # Of equal passages, the one with the smallest id stands for all; the others are repeated whole.
    same = np.concatenate([_hashes(passage.slice(low, RUNS)) for low in range(0, len(passage), RUNS)])
    order = np.lexsort((doc_id, same))
    new = np.ones(len(order), bool)
    new[1:] = same[order][1:] != same[order][:-1]
    first = order[new]
    of = np.empty(len(order), np.int64)
    of[order] = np.cumsum(new) - 1
    data, bounds = _bytes(passage.take(pa.array(first)))
    running = running_hash(_CODES[data])
    size = np.diff(bounds) - LENGTH + 1
    start = np.repeat(bounds[:-1], size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    owner = np.repeat(np.arange(len(first)), size)
    # Strings that stand there once are not repeated, so only the others are put in order.
    whole = span_hash(running, start, start + LENGTH)
    order = np.argsort(whole)
    equal = np.flatnonzero(whole[order][1:] == whole[order][:-1])
    several = np.zeros(len(start), bool)
    several[order[equal]] = several[order[equal + 1]] = True
    start, owner = start[several], owner[several]
    rank = rank_strings(data, start)
    least = np.full(rank.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, rank, doc_id[first][owner])
    taken = np.flatnonzero(least[rank] < doc_id[first][owner])
    # Neighbouring starts of a passage form a run.
    gap = np.ones(len(taken), bool)
    gap[1:] = (np.diff(start[taken]) > 1) | (owner[taken][1:] != owner[taken][:-1])
    a = taken[gap]
    b = taken[np.append(np.flatnonzero(gap)[1:], len(taken)) - 1] if len(taken) else a
    low, high, part = start[a] - bounds[owner[a]], start[b] - bounds[owner[b]] + LENGTH, owner[a]
    copy = np.flatnonzero(doc_id > doc_id[first][of])
    origin = np.flatnonzero(doc_id == doc_id[first][of])
    left, right = np.searchsorted(part, of[origin]), np.searchsorted(part, of[origin], "right")
    n = right - left
    at = np.repeat(left, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    row = np.repeat(origin, n)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(x)) for x in (
            (key[copy], key[row]), (begin[copy], begin[row] + low[at]), (begin[copy] + length[copy], begin[row] + high[at]))],
        ["text_key", "low", "high"])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, runs, copy in zip(*(batch.column(c).to_pylist() for c in ("_text", "_spans", "_copy")), strict=True):
            data, at, parts, merged = text.encode(), 0, [], []
            for low, high in [(0, len(data))] if copy and len(data) >= LENGTH else sorted((r["low"], r["high"]) for r in runs or ()):
                if merged and low <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], high)
                else:
                    merged.append([low, high])
            for low, high in merged:
                parts.append(data[at:low])
                at = high
            kept.append(b"".join([*parts, data[at:]]))
            removed.append(len(data) - len(kept[-1]))
            spans.append(len(merged))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-3], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            [*batch.schema.names[:-3], "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add ``kept`` (the bytes that stay), ``n_removed`` and ``n_spans`` to every row of ``docs`` (doc_id, text).

    Each byte goes that is covered by a string of 50 bytes which also starts in a document
    with a smaller doc_id; all strings are judged on the texts as they come. Rows with the
    same doc_id leave each other alone. A null doc_id is larger than any other, a null text
    is an empty one. Other columns stay; columns with the names added are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("kept", "n_removed", "n_spans")
    text = F.coalesce("text", F.lit(""))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    keyed = docs.select(order.alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    own = Window.partitionBy("anchor")
    anchors = keyed.select("text", "text_key").mapInArrow(_anchors, "anchor long, text_key long, run long")
    shared = anchors.withColumns({"_a": F.min("text_key").over(own), "_b": F.max("text_key").over(own)}).where("_a != _b")
    path = new_work_path(spark, "anchors")
    shared.select("text_key", F.struct("anchor", "run").alias("r")).write.parquet(path)
    runs = spark.read.parquet(path).groupBy("text_key").agg(F.collect_set("r").alias("runs"))
    first = keyed.groupBy("text_key").agg(F.min("id").alias("first_id"))
    wanted = runs.join(first, "text_key")
    passages = keyed.join(wanted, "text_key").where("id = first_id").select("text", "text_key", "id", "runs").mapInArrow(
        _passages, "anchor long, text_key long, id long, begin long, passage binary")
    path = new_work_path(spark, "repeats")
    passages.repartition("anchor").mapInArrow(_repeated, "text_key long, low long, high long").write.parquet(path)
    spans = spark.read.parquet(path).groupBy("text_key").agg(F.collect_list(F.struct("low", "high")).alias("_spans"))
    marked = docs.withColumns({"_key": F.xxhash64(text), "_id": order, "_text": text}).join(
        first.join(spans, "text_key", "left").withColumnRenamed("text_key", "_key"), "_key", "left")
    rows = marked.select(*docs.columns, "_text", "_spans", (F.col("_id") > F.col("first_id")).alias("_copy"))
    return rows.mapInArrow(_cut, T.StructType([
        *docs.schema.fields, T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())]))
