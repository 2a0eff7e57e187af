"""I-Match fingerprints: hashes of a text's words of middling rarity under many random lexicons.

Words that most texts share, and words that hardly any has, say little about whether two
texts are versions of each other. The rest is dealt into random lexicons; a text's sorted
distinct words of a lexicon give one hash, which stays if an edit spares those words.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipecast.session import new_work_path

NOT_WORD = r"[^\p{L}\p{N}]+"


@dataclass(frozen=True)
class Lexicons:
    """Words count if between ``rarest`` and ``commonest`` of all texts have them.

    ``parts`` lexicons share out all such words, as many share out one of ``step`` words,
    and so on for ``levels``: long texts leave a few words in each lexicon of a later level,
    short ones in those of the first. Texts with under ``few`` such words count all words.
    """

    rarest: float = 0.001
    commonest: float = 0.25
    parts: int = 32
    step: int = 8
    levels: int = 3
    few: int = 8
    slots: int = 1 << 22


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once for an expression that names it several times."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column, lexicons: Lexicons = Lexicons()) -> Column:
    """The distinct lower-case words of a text, as numbers under ``slots``."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD, " ")), " ")
    return F.transform(F.array_remove(F.array_distinct(words), F.lit("")), lambda w: F.pmod(F.xxhash64(w), F.lit(lexicons.slots)).cast("int"))


def word_band(docs: DataFrame, text: str = "text", lexicons: Lexicons = Lexicons()) -> Column:
    """The words of the band, from document counts of the whole table, as a column of one value.

    A bit for each possible word says whether it is in the band, 64 to a number, so the size
    is ``slots`` bits however large the table is.
    """
    spark = docs.sparkSession
    counts = docs.select(F.explode(words_of(F.col(text), lexicons)).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    total = docs.count()
    band = counts.where((F.col("n") >= max(2, lexicons.rarest * total)) & (F.col("n") <= lexicons.commonest * total))
    bit = F.expr("shiftleft(1L, word & 63)")
    bits = band.groupBy(F.shiftright("word", 6).cast("long").alias("id")).agg(F.bit_or(bit).alias("bits"))
    every = spark.range(lexicons.slots // 64).join(bits, "id", "left").select("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    path = new_work_path(spark, "word_band")
    every.agg(F.array_sort(F.collect_list(F.struct("id", "bits")))["bits"].alias("band")).write.parquet(path)
    return spark.read.parquet(path).scalar()


def with_fingerprint(docs: DataFrame, name: str, band: Column, text: str = "text", lexicons: Lexicons = Lexicons()) -> DataFrame:
    """Add the fingerprint of ``text`` to every row: a hash for each lexicon, null where the text has none of its words.

    ``band`` comes from ``word_band``. Equal texts have equal fingerprints; null texts count
    as empty, and a text without words has nulls only.
    """
    parts, step = lexicons.parts, lexicons.step
    inside = lambda w, bits: F.getbit(F.get(bits, F.shiftright(w, 6)), w.bitwiseAND(63)) == 1
    # Sorted distinct words, hashed anew so that lexicons are random sets of words.
    chosen = lambda words, known: F.sort_array(F.transform(
        F.when(F.size(known) >= lexicons.few, known).otherwise(words), lambda w: F.pmod(F.hash(w), F.lit(1 << 30))))
    digest = lambda x: F.when(F.size(x) > 0, F.substring(F.hex(F.xxhash64(x)), -4, 4))
    part = lambda w: F.pmod(F.shiftright(w, 12), F.lit(parts))

    def hashes(words: Column, k: int) -> Column:
        level = F.filter(words, lambda w: F.pmod(w, F.lit(step**k)) == 0)
        # Dealt to groups of four lexicons first, so that a word is not tested against each.
        deal = lambda words, of, n, use: F.transform(
            F.sequence(F.lit(0), F.lit(n - 1)), lambda p: use(F.filter(words, lambda w: of(w) == p)))
        four = lambda words: deal(words, lambda w: part(w).bitwiseAND(3), 4, digest)
        every = lambda words: F.flatten(deal(words, lambda w: F.shiftright(part(w), 2), -(-parts // 4), lambda some: _let(some, four)))
        return F.slice(_let(level, every), 1, parts)

    all_levels = lambda words: F.concat(*[hashes(words, k) for k in range(lexicons.levels)])
    prints = _let(F.col("_band"), lambda bits: _let(words_of(F.col(text), lexicons), lambda words: _let(
        F.filter(words, lambda w: inside(w, bits)), lambda known: _let(chosen(words, known), all_levels))))
    # The band is named once, so Spark puts its value into the expression and not into the rows.
    return docs.withColumn("_band", band).withColumn(name, prints).drop("_band")


def as_string(prints: Column) -> Column:
    """A fingerprint as text: four hex digits for each lexicon, or a point."""
    return F.array_join(prints, "", ".")


def likeness(a: Column, b: Column, lexicons: Lexicons = Lexicons()) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    For each level, the share of equal hashes among lexicons that either text has words of;
    the level with the largest share counts if it has enough of them. Equal ones give 1.
    """
    shares = []
    for k in range(lexicons.levels):
        pairs = F.arrays_zip(F.slice(a, k * lexicons.parts + 1, lexicons.parts).alias("a"), F.slice(b, k * lexicons.parts + 1, lexicons.parts).alias("b"))
        used = F.size(F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
        same = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
        shares.append(F.when(used >= (6 if k else 1), same / used).otherwise(0.0))
    return F.when(as_string(a) == as_string(b), 1.0).otherwise(F.greatest(*shares))
