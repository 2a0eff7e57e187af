"""Reject documents whose characters or common words are spread unlike those of their language.

Each language has two references, learnt from all its texts: the average share of each
class of characters, and of each of its most common words. A text's own shares are
compared with them by Jensen-Shannon distance (0: equal, 1: nothing in common). Shares of
a short text differ by chance alone, so the distance that its length explains is taken
off, and very short texts aren't compared. Plain rules on length and repetition come first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipecast.llm.blocks import Block, blocks, mix, span_hash, totals
from pipecast.operators.joins import broadcast_if_small
from pipecast.session import new_work_path
from pipecast.sources import write_table

#: Common words per language.
N_COMMON = 100
#: Groups of copies up to this number go to every task; more of them meet their texts in a shuffle.
MOST_GROUPS_SENT = 1_000_000
#: Texts with fewer characters or words than these aren't judged by them.
LEAST_CHARS, LEAST_WORDS = 200, 50
#: Distances from which a text is rejected.
FAR_CHARS, FAR_WORDS = 0.25, 0.25
#: Shares are added up in these parts of one, so that their sums don't depend on the order.
PARTS = 10**6

_SYMBOL, _NO_SPACE, _SAME = np.zeros(256, bool), np.ones(256, bool), np.arange(256, dtype=np.uint8)
_SYMBOL[list(b"#*$%&|<>")] = True
_NO_SPACE[list(b" \t\n\v\f\r")] = False
_CLASSES = [b" \t\v\f\r", b"\n", b"0123456789", b".,;:!?'\"()-", b"aeiou", b"tnshrdl", b"cmfpgwybvk", b"jxqz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&|<>"]
N_CLASSES = len(_CLASSES) + 2
#: Class of each first byte of a character: those above, other ASCII, the rest. Later bytes aren't counted.
_CLASS = np.full(256, N_CLASSES - 2)
for _k, _members in enumerate(_CLASSES):
    _CLASS[list(_members)] = _k
_CLASS[192:], _CLASS[128:192] = N_CLASSES - 1, N_CLASSES


@dataclass
class Reference:
    """Average shares over the texts of a language; the last share of words is that of all others."""

    words: np.ndarray
    word_shares: np.ndarray
    class_shares: np.ndarray


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, in bits, of rows of shares from other shares."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        bits = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return np.sqrt(np.clip(bits.sum(axis=-1) / 2, 0, 1))


def beyond_chance(found: np.ndarray, n: np.ndarray, kinds: int) -> np.ndarray:
    """Distances less what is expected of n draws from the same shares of so many kinds."""
    return np.sqrt(np.maximum(found**2 - (kinds - 1) / (8 * np.log(2) * np.maximum(n, 1)), 0))


def _count(marked: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many are marked in each run [first[i], first[i + 1])."""
    return totals(marked.astype(np.int64), first)


def _shares(owner: np.ndarray, kind: np.ndarray, n: int, kinds: int) -> np.ndarray:
    counts = np.bincount(owner * kinds + kind, minlength=n * kinds).reshape(n, kinds)
    return counts / np.maximum(counts.sum(axis=1), 1)[:, None]


def _owners(first: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def class_shares(block: Block) -> np.ndarray:
    """Share of each class among the characters of every text."""
    kind = _CLASS[block.data]
    counted = kind < N_CLASSES
    return _shares(_owners(block.bounds)[counted], kind[counted], len(block.bounds) - 1, N_CLASSES)


def word_shares(words: np.ndarray, owner: np.ndarray, n: int, common: np.ndarray) -> np.ndarray:
    """Share of each common word (ascending hashes), and of all others, among the words of n texts."""
    at = np.searchsorted(common, words)
    known = np.concatenate([common, np.zeros(1, np.uint64)])[at] == words
    return _shares(owner, np.where(known & (at < len(common)), at, len(common)), n, len(common) + 1)


def _of_text(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)))


def _word_windows(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of three words in a row of one text, and where each window starts."""
    start = np.flatnonzero(owner[2:] == owner[:-2])
    return mix(words[start] + mix(words[start + 1] + mix(words[start + 2]))), start


def plain_measures(block: Block) -> dict[str, np.ndarray]:
    """Number of words (runs without white space), their characters, symbols, repeated lines and repeated words of each text."""
    n, data = len(block.bounds) - 1, block.data
    words, owner, first = block.words(_SAME, _NO_SPACE)
    windows, start = _word_windows(words, owner)
    windows = _of_text(windows, owner[start])
    ordered = np.sort(windows)
    again = start[np.isin(windows, ordered[1:][ordered[1:] == ordered[:-1]])]
    repeated = np.zeros(len(words), np.int64)
    for k in range(3):
        repeated[again + k] = 1

    ends = np.flatnonzero(data == 10)
    starts, ends = np.sort(np.concatenate([block.bounds[:-1], ends + 1])), np.sort(np.concatenate([block.bounds[1:], ends]))
    line_of = np.repeat(np.arange(n), 1 + _count(data == 10, block.bounds))
    in_word = np.concatenate([[0], np.cumsum(_NO_SPACE[data])])
    full = in_word[ends] > in_word[starts]
    lines = _of_text(span_hash(block.byte_hashes(), starts[full], ends[full]), line_of[full])
    first_of_equal = np.unique(lines, return_index=True)[1]
    return {
        "n_words": np.diff(first), "word_chars": _count(_NO_SPACE[data] & (data & 0xC0 != 0x80), block.bounds), "n_symbols": _count(_SYMBOL[data], block.bounds),
        "n_dup_lines": np.bincount(line_of[full], minlength=n) - np.bincount(line_of[full][first_of_equal], minlength=n),
        "n_repeat_words": totals(repeated, first)}


def _least_window(block: Block) -> np.ndarray:
    """The least hash of three words in a row of each text, which copies and most near copies share; 0 if there is none."""
    words, owner, _ = block.words()
    windows, start = _word_windows(words, owner)
    least = np.full(len(block.bounds) - 1, np.iinfo(np.uint64).max)
    np.minimum.at(least, owner[start], windows)
    return np.where(least == np.iinfo(np.uint64).max, np.uint64(0), least).view(np.int64)


def _per_block(docs: DataFrame, found: Callable[[Block], dict], schema: str) -> DataFrame:
    """Columns that a function gives for each block of texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_pydict(found(block))

    return docs.mapInArrow(run, schema)


def _codes(block: Block, languages: list[str]) -> np.ndarray:
    """The number of each text's language; -1 if it isn't listed."""
    number = {name: k for k, name in enumerate(languages)}
    return np.array([number.get(name, -1) for name in block.batch.column("lang").to_pylist()], np.int64)


def _with_copies(docs: DataFrame) -> DataFrame:
    """``docs`` (text, lang), each with the size of its group of copies; null if it has none."""
    kept = {name: docs.schema[name].dataType.simpleString() for name in ("text", "lang")}

    def keyed(block: Block) -> dict:
        return {"key": _least_window(block), **{name: block.batch.column(name) for name in kept}}

    texts = _per_block(docs.select(*kept), keyed, "key long, " + ", ".join(f"{name} {kind}" for name, kind in kept.items()))
    groups = texts.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1")
    groups = write_table(groups, new_work_path(docs.sparkSession, "text_copies"))
    return texts.join(broadcast_if_small(groups, MOST_GROUPS_SENT), "key", "left").drop("key")


def learn_references(docs: DataFrame) -> dict[str, Reference]:
    """References of every language in ``docs`` (text, lang) that has a text long enough to be judged.

    Each text counts alike, whatever its length; a group of copies counts as one text. A
    language's references take about 3 KB, so all of them fit into every task.
    """
    languages = sorted(r["lang"] for r in docs.select("lang").distinct().collect() if r["lang"] is not None)
    docs = _with_copies(docs).where(F.col("lang").isNotNull())

    def weights(block: Block) -> np.ndarray:
        """What each text adds to its language, in parts."""
        return PARTS // block.batch.column("copies").fill_null(1).to_numpy(zero_copy_only=False)

    def word_weights(block: Block) -> dict:
        words, owner, _ = block.words()
        code, weight = _codes(block, languages), weights(block)
        once = np.unique(_of_text(words, owner), return_index=True)[1]
        words, code, weight = words[once], code[owner[once]], weight[owner[once]]
        _, one, group = np.unique(_of_text(words, code), return_index=True, return_inverse=True)
        return {"lang": code[one], "word": words[one].view(np.int64), "weight": np.bincount(group, weight, len(one)).astype(np.int64)}

    common = _per_block(docs, word_weights, "lang long, word long, weight long").groupBy("lang", "word").agg(F.sum("weight").alias("weight"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("weight"), "word"))
    listed = [[] for _ in languages]
    for r in common.withColumn("rank", rank).where(F.col("rank") <= N_COMMON).collect():
        listed[r["lang"]].append(r["word"])
    listed = [np.sort(np.array(words, np.int64).view(np.uint64)) for words in listed]

    def share_sums(block: Block) -> dict:
        words, owner, first = block.words()
        code, weight, classes = _codes(block, languages), weights(block), class_shares(block)
        long = (np.diff(first) >= LEAST_WORDS) & (_n_chars(block) >= LEAST_CHARS)
        out = {"lang": [], "place": [], "parts": []}
        for k in np.unique(code[long]).tolist():
            of = long & (code == k)
            shares = np.hstack([np.ones((of.sum(), 1)), classes[of], _word_shares_of(of, words, owner, listed[k])])
            out["parts"] += np.rint(shares * weight[of][:, None]).sum(axis=0).astype(np.int64).tolist()
            out["place"] += range(shares.shape[1])
            out["lang"] += [k] * shares.shape[1]
        return out

    sums = _per_block(docs, share_sums, "lang long, place long, parts long").groupBy("lang", "place").agg(F.sum("parts").alias("parts")).collect()
    parts = {(r["lang"], r["place"]): r["parts"] for r in sums}
    references = {}
    for k, (name, common) in enumerate(zip(languages, listed, strict=True)):
        if parts.get((k, 0)):
            mean = np.array([parts[k, i] for i in range(1 + N_CLASSES + len(common) + 1)]) / parts[k, 0]
            references[name] = Reference(common, mean[1 + N_CLASSES :], mean[1 : 1 + N_CLASSES])
    return references


def _n_chars(block: Block) -> np.ndarray:
    return _count(block.data & 0xC0 != 0x80, block.bounds)


def _word_shares_of(texts: np.ndarray, words: np.ndarray, owner: np.ndarray, common: np.ndarray) -> np.ndarray:
    """``word_shares`` of the marked texts alone."""
    of = texts[owner]
    return word_shares(words[of], (np.cumsum(texts) - 1)[owner[of]], int(texts.sum()), common)


def distances(block: Block, references: dict[str, Reference]) -> tuple[np.ndarray, np.ndarray]:
    """Distances of each text's characters and words from its language, or from the nearest one if that is far or unknown.

    A text too short for one of them has 0 there; a text of a language without references has none (NaN).
    """
    words, owner, first = block.words()
    classes, n_chars, n_words = class_shares(block), _n_chars(block), np.diff(first)
    names = block.batch.column("lang").to_pylist()
    code, unknown = _codes(block, list(references)), np.array([name is None for name in names], bool)
    found = np.full((2, len(names)), np.nan)
    excess = np.full(len(names), np.inf)

    def compare(texts: np.ndarray, reference: Reference) -> None:
        of_chars = beyond_chance(distance(classes[texts], reference.class_shares), n_chars[texts], N_CLASSES)
        of_words = distance(_word_shares_of(texts, words, owner, reference.words), reference.word_shares)
        of_words = beyond_chance(of_words, n_words[texts], len(reference.word_shares))
        new = np.where([n_chars[texts] < LEAST_CHARS, n_words[texts] < LEAST_WORDS], 0, [of_chars, of_words])
        over = np.maximum(new[0] / FAR_CHARS, new[1] / FAR_WORDS)
        nearer = over < excess[texts]
        at = np.flatnonzero(texts)[nearer]
        found[:, at], excess[at] = new[:, nearer], over[nearer]

    listed = list(references.values())
    for k in np.unique(code[code >= 0]).tolist():
        compare(code == k, listed[k])
    far = (excess >= 1) & ((code >= 0) | unknown)
    for reference in listed if far.any() else []:
        compare(far, reference)
    return found[0], found[1]


def judge_texts(docs: DataFrame) -> DataFrame:
    """Decide which of ``docs`` (doc_id, text, lang) read like texts of their language.

    Returns one row per row of ``docs``: doc_id; n_words, word_chars, n_symbols, n_dup_lines
    and n_repeat_words (see ``plain_measures``); base_failed, for texts of under 50 words or
    with over half of their words in repeated windows of three; char_distance and
    word_distance; and kept. Other columns are left out.

    A null or empty text has no words and fails. Where the language is null, or the text is
    far from it, the nearest language counts. However few texts a language has, they are its
    references. Repeated rows are judged alike; an empty table stays empty.
    """
    references = learn_references(docs)

    def judge(block: Block) -> dict:
        measures = plain_measures(block)
        of_chars, of_words = distances(block, references)
        failed = (measures["n_words"] < LEAST_WORDS) | (2 * measures["n_repeat_words"] > measures["n_words"])
        known = ~np.isnan(of_chars)
        return {
            "doc_id": block.batch.column("doc_id"), **measures, "base_failed": failed,
            "char_distance": pa.array(of_chars, mask=~known), "word_distance": pa.array(of_words, mask=~known),
            "kept": ~failed & ~(of_chars >= FAR_CHARS) & ~(of_words >= FAR_WORDS)}

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {counts}, base_failed boolean, char_distance double, word_distance double, kept boolean"
    return _per_block(docs.select("doc_id", "text", "lang"), judge, schema)
