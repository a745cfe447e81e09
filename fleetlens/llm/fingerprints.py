"""Document fingerprints by consistent weighted sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import WORD_BREAK, stored

SAMPLES = 64
# The smallest of a text's values exceeds this many times the reciprocal of its
# number of words with a chance of exp(-32), about 1e-14.
FARTHEST = 32.0

# A sample's smallest value is kept as one long: ln(a), moved above 0 and
# scaled to 40 bits, above 23 bits that name the term and its step.
LOWEST_LN = 128.0
LN_SCALE = float(2**32)
NAME_BITS = 23


def _numbers(term: Column, k: Column) -> tuple[Column, Column, Column, Column]:
    """Sample ``k``'s hash of a term, and from it exp(-r), exp(-c) and beta."""
    first = F.xxhash64(term, k)
    second = F.xxhash64(first)
    u1 = F.shiftrightunsigned(first, 32) + F.lit(0.5)
    u2 = first.bitwiseAND(F.lit(2**32 - 1)) + F.lit(0.5)
    u3 = F.shiftrightunsigned(second, 43) + F.lit(0.5)
    u4 = F.shiftrightunsigned(second, 22).bitwiseAND(F.lit(2**21 - 1)) + F.lit(0.5)
    beta = second.bitwiseAND(F.lit(2**22 - 1)) * F.lit(2.0**-22)
    return first, u1 * u2 * F.lit(2.0**-64), u3 * u4 * F.lit(2.0**-42), beta


def _draw(term: Column, ln_weight: Column, k: Column) -> Column:
    """Sample ``k``'s value for a term: ln(c / (y * exp(r))) and, below it, the name
    of the term and of its step on the grid."""
    first, exp_r, exp_c, beta = _numbers(term, k)
    r = -F.ln(exp_r)
    ln_c = F.ln(-F.ln(exp_c))
    step = F.floor(ln_weight / r + beta)
    ln_a = ln_c - r * (step - beta + F.lit(1.0))
    order = F.floor((ln_a + F.lit(LOWEST_LN)) * F.lit(LN_SCALE))
    return F.shiftleft(order, NAME_BITS).bitwiseOR((first + step).bitwiseAND(F.lit(2**NAME_BITS - 1)))


def _can_be_least(term: Column, k: Column, weight: Column, farthest: Column) -> Column:
    """Whether sample ``k``'s value c / (y * exp(r)) for a term can lie below
    ``farthest / weight``.

    Takes no logarithm, which is what a draw spends its time on: c is at least
    1 - exp(-c), and y * exp(r) at most weight * exp(r).  For weight 1 it is
    exp(r * (1 - beta)), at most 1 + (1 - beta) * (exp(r) - 1).
    """
    _, exp_r, exp_c, beta = _numbers(term, k)
    share = F.when(weight == 1, F.lit(1.0) - beta).otherwise(F.lit(1.0))
    return exp_r * (F.lit(1.0) - exp_c) < farthest * (exp_r + share * (F.lit(1.0) - exp_r))


def fingerprint_texts(
    docs: DataFrame, texts: Sequence[str], keys: Sequence[str] = ("doc_id",), samples: int = SAMPLES
) -> DataFrame:
    """Per key, one fingerprint for each text column: ``samples`` longs.

    Terms are words, weighted by how often the text has them.  For each sample a
    term draws gamma-distributed r and c and a uniform beta from its hash, and the
    term with the smallest ``c / (y * exp(r))``, where y is its weight rounded down
    on a grid of step r, stands for the text.  Two texts agree in a sample with
    the probability ``sum(min weights) / sum(max weights)``.  Draws that are too large
    to be a text's smallest are left out before they are computed in full.

    All samples are null for a text that is null, empty or white space.  Rows with
    equal keys count as one text that has the words of all of them.  All grouping
    steps use the partitioning of ``docs`` where that is by some of ``keys``.
    """
    sides = range(len(texts))
    numbered = F.explode(F.array(*[F.struct(F.lit(i).alias("side"), F.col(t).alias("text")) for i, t in enumerate(texts)]))
    split = docs.select(*keys, numbered.alias("_t")).select(
        *keys, F.col("_t.side").alias("_side"), F.split(F.coalesce("_t.text", F.lit("")), WORD_BREAK).alias("_words")
    )
    words = split.select(*keys, "_side", F.size("_words").alias("_size"), F.explode("_words").alias("_word"))
    terms = words.select(*keys, F.when(F.col("_word") != "", F.xxhash64("_word")).alias("_term"), "_side", "_size")
    counts = [F.sum((F.col("_side") == i).cast("long")).alias(f"_n{i}") for i in sides]
    weights = terms.groupBy(*keys, "_term").agg(*counts, F.min("_size").alias("_size"))
    # A text has at least these words: the first and the last may be empty.
    least_words = F.greatest(F.col("_size") - 2, F.lit(1))
    most = F.array_max(F.array(*[f"_n{i}" for i in sides]))
    lns = [F.ln(f"_n{i}").alias(f"_ln{i}") for i in sides]
    # One row per draw keeps the generated code small enough to be compiled.
    rounds = F.explode(F.array(*[F.lit(i) for i in range(samples)]))
    bounded = weights.select(*keys, "_term", *lns, most.alias("_most"), (most * F.lit(FARTHEST) / least_words).alias("_farthest"))
    draws = bounded.select("*", rounds.alias("_k")).where(
        F.col("_term").isNull() | _can_be_least(F.col("_term"), F.col("_k"), F.col("_most"), F.col("_farthest"))
    )
    best = draws.groupBy(*keys, "_k").agg(
        *[F.min(_draw(F.col("_term"), F.when(F.col("_term").isNotNull(), F.col(f"_ln{i}")), F.col("_k"))).alias(f"_s{i}") for i in sides]
    )
    found = best.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_k", F.struct(*[f"_s{i}" for i in sides])))).alias("_m"))
    numbers = F.sequence(F.lit(0), F.lit(samples - 1))

    def column(i: int) -> Column:
        return F.transform(numbers, lambda k: F.col("_m")[k][f"_s{i}"])

    return found.select(*keys, *[column(i).alias(t) for i, t in enumerate(texts)])


def likeness(a: Column, b: Column) -> Column:
    """Share of samples in which two fingerprints agree, of those that either has.
    Texts without words are like each other (1) and unlike all others (0)."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda s: s))
    either = F.size(F.filter(F.zip_with(a, b, lambda x, y: F.coalesce(x, y)), lambda s: s.isNotNull()))
    return F.when(either == 0, F.lit(1.0)).otherwise(same / either)


def as_text(fingerprint: Column) -> Column:
    """Four hexadecimal digits for each sample, ``-`` for null."""
    digits = F.transform(fingerprint, lambda s: F.substring(F.lpad(F.hex(F.xxhash64(s)), 16, "0"), 1, 4))
    return F.array_join(F.zip_with(fingerprint, digits, lambda s, d: F.when(s.isNull(), F.lit("-")).otherwise(d)), "")


# Neighbours are found within blocks of 2**8 ids, then among blocks, their
# blocks and so on: no window is longer than 2**19 rows, however ids are spread.
BLOCK_BITS = 8
UPPER_BITS = (18, 19)


def block_edges(ids: DataFrame, key: str) -> DataFrame:
    """Per block of ids: the largest id below the block (null for the lowest block)."""
    level = ids.groupBy(F.shiftright(key, BLOCK_BITS).alias("_block")).agg(F.max(key).alias("_last"))
    return _previous(stored(level, "id_blocks"), UPPER_BITS)


def _previous(level: DataFrame, bits: Sequence[int]) -> DataFrame:
    """Adds ``_below``: ``_last`` of the next lower ``_block``."""
    if not bits:
        return level.withColumn("_below", F.lag("_last").over(Window.orderBy("_block")))
    upper = level.withColumn("_upper", F.shiftright("_block", bits[0]))
    near = upper.withColumn("_near", F.lag("_last").over(Window.partitionBy("_upper").orderBy("_block")))
    above = _previous(upper.groupBy(F.col("_upper").alias("_block")).agg(F.max("_last").alias("_last")), bits[1:])
    above = above.select(F.col("_block").alias("_upper"), F.col("_below").alias("_far"))
    return near.join(above, "_upper").select("_block", "_last", F.coalesce("_near", "_far").alias("_below"))


def with_next_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document beside the next one in descending order of ``key`` (after the
    last: the first): ``_block``, key, text, ``next_id`` and ``next_text``.

    Texts are shuffled once, by block.  The next document of a block's lowest one
    lies in another block, which gets a copy of it.
    """
    docs = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias(text))
    edges = stored(block_edges(docs.select(key), key), "id_edges")
    top = edges.agg(F.max("_last")).first()[0]
    wanted = edges.select("_block", F.coalesce("_below", F.lit(top).cast("long")).alias("_edge"))
    home = docs.select(F.shiftright(key, BLOCK_BITS).alias("_block"), key, text, F.lit(False).alias("_copy"))
    copies = docs.join(wanted, docs[key] == wanted["_edge"]).select("_block", key, text, F.lit(True).alias("_copy"))
    order = Window.partitionBy("_block").orderBy(F.col("_copy").desc(), key)
    beside = home.union(copies).select(
        "*", F.lag(key).over(order).alias("next_id"), F.lag(text).over(order).alias("next_text")
    )
    return beside.where(~F.col("_copy")).drop("_copy")
