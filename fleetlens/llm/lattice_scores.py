"""Scoring texts by a unigram model over the lattice of their subwords."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import WORD_BREAK, ascii_lower, stored

# The end of a text, as a token.
END = ""
# The most frequent words, broadcast when texts are scored: most words of any
# text are among them.  All others take a join by word.
FREQUENT_WORDS = 100_000
LONGEST_FREQUENT = 32
# Share of the text's end among all tokens; chance that a word ends after a piece; rank from which piece weights fall; and
# the weight of a character that no piece has, against the lightest piece.
TEXT_ENDS = 0.01
WORD_ENDS = 0.5
RANK_SHIFT = 50.0
UNKNOWN = 1e-3
WORD_START = "▁"


def piece_chances(scores: Mapping[str, float]) -> tuple[dict[str, float], dict[str, float], float]:
    """Log chances of pieces that start a word and of pieces inside one, from the
    scores of an existing vocabulary, and that of an unknown character.

    A score is minus a piece's rank; weights fall with the rank as word frequencies
    do.  Pieces with A-Z are left out: texts are scored in lower case.
    """
    usable = {p: 1 / (RANK_SHIFT - s) for p, s in scores.items() if p.strip(WORD_START) and -1e8 < s <= 0 and not any("A" <= c <= "Z" for c in p)}
    first = {p[1:]: w for p, w in usable.items() if p.startswith(WORD_START)}
    inner = {p: w for p, w in usable.items() if not p.startswith(WORD_START)}
    unknown = UNKNOWN * min(usable.values(), default=1.0)
    total = [sum(part.values()) + unknown * 0x110000 * UNKNOWN for part in (first, inner)]
    return (
        {p: math.log(w / total[0]) for p, w in first.items()},
        {p: math.log(w / total[1]) for p, w in inner.items()},
        math.log(unknown * UNKNOWN / max(total)),
    )


def word_scorer(scores: Mapping[str, float]) -> Callable[[str], float]:
    """A function from a token to its log chance: that of a word over all its
    segmentations, or that of the end.  The chances of all tokens sum to 1.

    ``forward[j]`` is the log chance of all ways to reach character j; each piece that
    ends there adds its own to that of the place where it starts.
    """
    first, inner, unknown = piece_chances(scores)
    longest = max(map(len, [*first, *inner]), default=1)
    goes_on, ends = math.log(1 - WORD_ENDS), math.log(WORD_ENDS)

    words = math.log(1 - TEXT_ENDS)

    def score(word: str) -> float:
        if word == END:
            return math.log(TEXT_ENDS)
        forward = [0.0]
        for j in range(1, len(word) + 1):
            ways = []
            for i in range(max(0, j - longest), j):
                chance = (inner if i else first).get(word[i:j])
                if chance is None and i == j - 1:
                    chance = unknown
                if chance is not None:
                    ways.append(forward[i] + chance + (goes_on if i else 0.0))
            best = max(ways)
            forward.append(best if len(ways) == 1 else best + math.log(sum(math.exp(w - best) for w in ways)))
        return forward[-1] + ends + words

    return score


def tokens(text: Column) -> Column:
    """Words as written, and the end of the text."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(inner == "", F.array(F.lit(END))).otherwise(F.concat(F.split(inner, WORD_BREAK), F.array(F.lit(END))))


def learn_words(docs: DataFrame, training: Column, text: str, scores: Mapping[str, float]) -> tuple[DataFrame, int]:
    """All words of ``docs``, as written, with what each adds to a text's scores, and the
    number of training tokens.  Words that differ only in the case of A-Z score alike.

    ``known``: whether rows for which ``training`` holds have the word.  ``base``: log10 of
    its chance with one added to all counts.  ``model``: log10 of the lattice's chance,
    in which the whole word is one more arc, weighted by its count, beside its pieces.
    """
    words = docs.select(training.cast("long").alias("n"), F.explode(tokens(F.col(text))).alias("word"))
    written = words.groupBy("word").agg(F.sum("n").alias("n"), F.count("*").alias("uses"))
    alike = Window.partitionBy("lower")
    counts = written.withColumn("lower", ascii_lower(F.col("word"))).select(
        "word", "lower", "uses", F.sum("n").over(alike).alias("seen"), (F.min("word").over(alike) == F.col("word")).alias("first")
    )
    counts = stored(counts, "word_counts")
    total, distinct = counts.where("first and seen > 0").agg(F.sum("seen"), F.count("*")).first()
    total = total or 0
    scores = dict(scores)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = word_scorer(scores)
        spread = distinct + 1
        for batch in batches:
            words, seen = batch.column("lower").to_pylist(), batch.column("seen").to_pylist()
            pieces = [score(w) for w in words]
            model = [
                math.log10((c + spread * math.exp(p)) / (total + spread)) if c or p > -600 else (p + math.log(spread / (total + spread))) / math.log(10)
                for c, p in zip(seen, pieces, strict=True)
            ]
            base = [math.log10((c + 1) / (total + distinct + 1)) for c in seen]
            known = [int(c > 0) for c in seen]
            kept = [batch.column("word"), batch.column("uses")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(known, pa.int64()), pa.array(base), pa.array(model)], names=["word", "uses", "known", "base", "model"])

    return stored(counts.mapInArrow(run, "word string, uses long, known long, base double, model double"), "word_scores"), total


def score_texts(docs: DataFrame, training: Column, scores: Mapping[str, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per key: ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``training`` says which rows the word counts are learned from; all rows are scored.
    ``score`` is the text's log10 probability: the sum over its words of the chance of
    all their segmentations, in which a word seen in training is also a piece by itself.
    Null and empty texts consist of their end.  Rows with equal keys are scored as one.
    """
    words, total = learn_words(docs, training, text, scores)
    short = words.where(F.char_length("word") <= LONGEST_FREQUENT)
    frequent = stored(short.orderBy(F.desc("uses"), "word").limit(FREQUENT_WORDS).drop("uses"), "frequent_words")
    used = docs.select(F.col(key), F.explode(tokens(F.col(text))).alias("word"))
    # FREQUENT_WORDS and LONGEST_FREQUENT bound what is broadcast, whatever the corpus.
    looked_up = used.join(F.broadcast(frequent), "word", "left")
    sums = [F.count("*").alias("n_tokens"), *[F.sum(c).alias(c) for c in ("known", "base", "model")]]
    common = looked_up.where("known is not null").groupBy(key).agg(*sums)
    rare = looked_up.where("known is null").select(key, "word").join(words, "word").groupBy(key).agg(*sums)
    both = common.union(rare).groupBy(key).agg(*[F.sum(c).alias(c) for c in ("n_tokens", "known", "base", "model")])
    return both.select(
        key,
        "n_tokens",
        F.col("known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        F.col("model").alias("score"),
    )
