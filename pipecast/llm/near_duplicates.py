"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Chosen-path join: in every run, a set goes into the bucket of one token that a random
order picks from it, so similar sets choose the same token as often as they share tokens.
Large buckets are parted again by a second choice; those that stay large hold much the
same text and are compared in blocks. Runs repeat until the target recall is reached.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipecast.llm.blocks import Block, blocks, mix, running_hash, span_hash
from pipecast.session import checkpoint_root, new_work_path

SHINGLE_WORDS = 5
#: Members of a bucket beyond which it is parted, and sets that one task compares with each other.
BUCKET, BLOCK = 500, 1_000


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin.

    A text of fewer than five words, but not none, has one shingle.
    """
    word, _, first = block.words()
    words = np.diff(first)
    n = np.maximum(words - SHINGLE_WORDS + 1, np.minimum(words, 1))
    begin = np.concatenate([[0], np.cumsum(n)])
    owner = np.repeat(np.arange(len(n)), n)
    at = np.arange(begin[-1]) - begin[owner] + first[owner]
    found = span_hash(running_hash(word), at, at + np.minimum(words, SHINGLE_WORDS)[owner])
    order = np.lexsort((found, owner))
    found, new = found[order], np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(n)))])


def _signer(runs: int):
    """Per text: a key that equal shingle sets share, and the tokens chosen in each run."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, begin = shingles(block)
            some = np.flatnonzero(np.diff(begin))
            picks = np.zeros((len(begin) - 1, 2 * runs), np.int64)
            sums = np.zeros((len(begin) - 1, 2), np.uint64)
            if len(some):
                for k in range(2 * runs):
                    picks[some, k] = np.minimum.reduceat(mix(found ^ np.uint64(0x5851F42D4C957F2D * (k + 1) % 2**64)), begin[some]).view(np.int64)
                for k in range(2):
                    sums[some, k] = np.add.reduceat(mix(found + np.uint64(k + 1)), begin[some])
            text_key = block.batch.column("text_key")
            # Texts without words are alike only if they are equal.
            keys = [f"{a:016x}{b:016x}" if n else f"text {t}" for (a, b), n, t in zip(sums.tolist(), np.diff(begin), text_key.to_pylist(), strict=True)]
            lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * 2 * runs, picks.ravel())
            yield pa.RecordBatch.from_arrays(
                [block.batch.column("doc_id"), text_key, pa.array(keys), pa.array(np.diff(begin)), lists], ["doc_id", "text_key", "key", "size", "picks"])

    return sign


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace texts by their shingles, as 32-bit hashes."""
    for block in blocks(batches):
        found, begin = shingles(block)
        low = (found >> np.uint64(32)).astype(np.uint32)
        sets = [low[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:], strict=True)]
        rest = [block.batch.column(c) for c in ("key", "copies", "leaves")]
        yield pa.RecordBatch.from_arrays([*rest, pa.array(sets, pa.binary())], ["key", "copies", "leaves", "shingles"])


def _similar(sets: list[np.ndarray], least: float) -> np.ndarray:
    """Which of the sets are similar, by exact counts of what they share."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[token] > 1
    token, owner = np.unique(token[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    both, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        a, b = np.searchsorted(token, [low, low + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], token[a:b] - low] = 1
        both += has @ has.T
    out = both >= least * (size[:, None] + size[None, :] - both) - 1e-3
    np.fill_diagonal(out, False)
    return out


def _comparer(least: float):
    """Compare the members of each bucket; rows come sorted by bucket."""

    def links(rows: list[dict]) -> Iterator[tuple[str, str, int]]:
        near = _similar([np.frombuffer(r["shingles"], np.uint32) for r in rows], least)
        run, (a, b) = rows[0]["run"], rows[0]["blocks"]
        side = np.array([r["side"] for r in rows])
        if a != b:
            near &= side[:, None] != side[None, :]
        if run and near.any():
            # A pair that an earlier run has put together was counted there.
            leaves = np.array([r["leaves"][:run] for r in rows])
            i, j = np.nonzero(near)
            near[i, j] = ~((leaves[i] == leaves[j]) & (leaves[i] != 0)).any(1)
        count = near @ np.array([r["copies"] for r in rows])
        label = np.arange(len(rows))
        while True:
            least_near = np.where(near, label[None, :], len(rows)).min(1)
            new = np.minimum(label, least_near)
            new = np.minimum(new, new[new])
            if (new == label).all():
                break
            label = new
        for k in np.flatnonzero(count).tolist():
            yield rows[k]["key"], rows[label[k]]["key"], int(count[k])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        done = lambda found: pa.RecordBatch.from_arrays(
            [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.string(), pa.int64()))], ["key", "root", "links"])
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                row["blocks"] = (row["low"], row["high"])
                if held and (held[0]["leaf"], held[0]["blocks"]) != (row["leaf"], row["blocks"]):
                    found += links(held)
                    held = []
                held.append(row)
            yield done(found)
        if held:
            yield done(list(links(held)))

    return compare


def components(edges: DataFrame) -> DataFrame:
    """The least member reachable from each node of ``edges`` (key, root), by alternating stars."""
    edges = edges.where("key != root").select(F.greatest("key", "root").alias("u"), F.least("key", "root").alias("v")).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("key"), F.col("v").alias("root"))
        state = now


def runs_for(least: float, recall: float) -> int:
    """Runs that find a pair of similarity ``least`` with the chance ``recall``, even if its buckets are parted.

    The two sets must then agree in both choices of a run.
    """
    return math.ceil(math.log(1 - recall) / math.log(1 - least**2))


def near_duplicates(docs: DataFrame, least: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Near-duplicate classes of ``docs`` (doc_id, text): doc_id, text_key, class_key, class_id, n_links.

    Two documents are linked if their shingle sets have at least the similarity ``least``;
    those joined by links, directly or not, are a class, and class_id is its smallest doc_id.
    n_links counts the other documents linked to one, copies included. One row is returned
    per row of ``docs``. A null text is an empty one; texts without words are linked only to
    equal ones. ``recall`` is the chance to find a pair of just that similarity.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    runs = runs_for(least, recall)
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    path = new_work_path(spark, "signatures")
    keyed.mapInArrow(_signer(runs), "doc_id long, text_key long, key string, size long, picks array<long>").write.parquet(path)
    signed = spark.read.parquet(path)
    sets = signed.where("size > 0").groupBy("key").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key")).alias("one"), F.any_value("picks").alias("picks"))

    pick = lambda k: F.element_at("picks", 2 * F.col("run") + k)
    chosen = sets.select("key", "picks", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")).select("key", "run", pick(1).alias("a"), pick(2).alias("b"))
    first = chosen.groupBy("run", "a").agg(F.count("*").alias("n")).where("n > 1")
    leaves = chosen.join(first, ["run", "a"]).select(
        "key", "run", F.when(F.col("n") > BUCKET, F.xxhash64("run", "a", "b")).otherwise(F.xxhash64("run", "a")).alias("leaf"))
    # Buckets of later runs with the same members as an earlier one have nothing new to compare.
    sizes = leaves.groupBy("leaf", "run").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("members")).where("n > 1")
    compared = sizes.groupBy("n", "members").agg(F.min(F.struct("run", "leaf")).alias("one")).select(F.col("one.leaf").alias("leaf"), "n")
    leaves = leaves.join(sizes.select("leaf"), "leaf").join(compared, "leaf", "left").fillna(0, ["n"])
    per_run = F.array(*[F.coalesce(F.max(F.when(F.col("run") == r, F.struct("leaf", "n"))), F.struct(F.lit(0).cast("long").alias("leaf"), F.lit(0).cast("long").alias("n"))) for r in range(runs)])
    members = leaves.groupBy("key").agg(per_run.alias("leaves")).join(sets.select("key", "copies", "one"), "key")

    texts = keyed.withColumnRenamed("doc_id", "_id").join(
        members.withColumn("text_key", F.col("one.text_key")), "text_key").where(F.col("_id").eqNullSafe(F.col("one.doc_id")))
    whole = texts.select("key", "copies", "leaves", "text").mapInArrow(_sets, "key string, copies long, leaves array<struct<leaf:long,n:long>>, shingles binary")
    spread = whole.select("key", "copies", "shingles", F.col("leaves.leaf").alias("leaves"), F.posexplode("leaves").alias("run", "l")).where("l.n > 1")
    n_blocks = F.ceil(F.col("l.n") / BLOCK).cast("int")
    spread = spread.withColumn("side", F.pmod(F.xxhash64("key"), n_blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    spread = spread.select("key", "copies", "shingles", "leaves", "run", F.col("l.leaf").alias("leaf"), "side",
                           F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    parts = spread.repartition("leaf", "low", "high").sortWithinPartitions("leaf", "low", "high", "key")
    path = new_work_path(spark, "links")
    parts.mapInArrow(_comparer(least), "key string, root string, links long").write.parquet(path)
    links = spark.read.parquet(path)

    joined = components(links.select("key", "root"))
    counted = links.groupBy("key").agg(F.sum("links").alias("links"))
    copies = signed.groupBy("key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("least_id"))
    classes = copies.join(joined, "key", "left").join(counted, "key", "left").withColumn("class_key", F.coalesce("root", "key"))
    ids = classes.groupBy("class_key").agg(F.min("least_id").alias("class_id"))
    classes = classes.join(ids, "class_key").select("key", "class_key", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.select("doc_id", "text_key", "key").join(classes, "key").drop("key")


def keep_one_of_each(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Keep one document of each near-duplicate class, that with the smallest doc_id, with all its columns."""
    classes = near_duplicates(docs, least).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"), "class_key").dropDuplicates(["class_key"])
    keyed = docs.withColumn("_text", F.xxhash64(F.coalesce("text", F.lit(""))))
    kept = keyed.join(classes, "_text").where(F.col("doc_id").eqNullSafe(F.col("_id")))
    # Repeated rows are still there more than once.
    return kept.dropDuplicates(["class_key"]).select(*docs.columns)
