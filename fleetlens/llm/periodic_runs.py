"""Finding stretches of text that repeat themselves, at every scale from single words up."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from fleetlens.llm.batches import with_computed
from fleetlens.llm.tables import spare_name, stored

# A run has at least so many words, and repeats its period so many times.
LEAST_WORDS = 6
LEAST_REPEATS = 4

TILES = "text_id binary, octave long, anchor long, start long, n_words long, words binary"
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"

_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_ids(text: str | None) -> np.ndarray:
    """A number for each word of ``text``; equal words have equal numbers."""
    known: dict[bytes, int] = {}
    words = (text or "").encode().split()  # bytes are split at ASCII white space alone
    return np.fromiter((known.setdefault(w, len(known)) for w in words), np.int32, len(words))


def repeating_anchors(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Octaves and anchors whose tiles may hold part of a run.

    Octave P has the periods from P up to 2P.  A run of such a period repeats itself
    over 3P words or more, so it covers the P words behind some multiple of 2P, the
    anchor, and the P words before or after these.  All of them then stand again one
    period later, which fingerprints of P words show.  Fingerprints of 2P words come
    from two of P words.
    """
    prints, octave = words.astype(np.uint64) + np.uint64(1), 1
    while len(words) >= max(LEAST_WORDS, LEAST_REPEATS * octave):
        rows = -(-len(prints) // (2 * octave))
        padded = np.zeros((rows + 2) * 2 * octave, np.uint64)  # no fingerprint is 0
        padded[: len(prints)] = prints
        table = padded[: rows * 2 * octave].reshape(rows, 2 * octave)
        row, lag = np.nonzero(table[:, octave:] == table[:, :1])
        if len(row):
            anchor, lag = row * 2 * octave, lag + octave
            again = [(padded[at] == padded[at + lag]) & (padded[at] != 0) for at in (anchor, anchor + octave, np.maximum(anchor - octave, 0))]
            found = anchor[again[0] & (again[1] | again[2])]
            yield from ((octave, int(a)) for a in np.unique(found))
        mixed = (prints[:-octave] ^ (prints[:-octave] >> np.uint64(29))) * _MIX + prints[octave:]
        prints, octave = (mixed ^ (mixed >> np.uint64(32))) * _MIX | np.uint64(1), 2 * octave


def z_function(s: list[int]) -> list[int]:
    """For each position, how many items from there on equal the first ones of ``s``."""
    n = len(s)
    z, left, right = [n] + [0] * (n - 1), 0, 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def _prime_factors(n: int) -> list[int]:
    found, p = [], 2
    while p * p <= n:
        if n % p == 0:
            found.append(p)
            while n % p == 0:
                n //= p
        p += 1
    return found + [n] if n > 1 else found


def solve_tile(words: list[int], anchor: int, octave: int, is_first: bool, is_last: bool) -> Iterator[tuple[int, int, int]]:
    """Parts of runs that cover the ``octave`` words behind ``anchor``: period, start and
    end of the positions whose word stands again one period later.

    One Z-function from the anchor on and one back from it give, for all periods of the
    octave at once, how far the words go on repeating.  Periods that are multiples of a
    smaller one are left out, and so are parts too short for a run, unless they reach
    the border of the tile and may go on in the next.
    """
    ahead = z_function(words[anchor:])
    reach = min(2 * octave - 1, len(words) - anchor)
    behind = z_function(words[:anchor][::-1] + [-1] + words[: anchor + reach][::-1])
    for period in range(octave, min(2 * octave, len(words) - anchor)):
        if ahead[period] < octave or any(ahead[period // p] >= period - period // p for p in _prime_factors(period)):
            continue
        before, after = behind[anchor + 1 + reach - period], ahead[period]
        cut_off = (before == anchor and not is_first) or (anchor + period + after == len(words) and not is_last)
        if cut_off or before + after + period >= max(LEAST_WORDS, LEAST_REPEATS * period):
            yield period, anchor - before, anchor + after


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        names = ["text_id", "octave", "anchor", "start", "n_words", "words"]
        types = [pa.binary(), *[pa.int64()] * 4, pa.binary()]
        columns = zip(*rows, strict=True) if rows else [()] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    for texts in batches:
        rows, size = [], 0
        for text_id, text in zip(texts.column(0), texts.column(1), strict=True):
            words = word_ids(text.as_py())
            for octave, anchor in repeating_anchors(words):
                start = max(0, anchor - 3 * octave)
                tile = words[start : anchor + 5 * octave].tobytes()
                rows.append((text_id.as_py(), octave, anchor, start, len(words), tile))
                size += len(tile)
                if size > 1 << 23:
                    yield batch(rows)
                    rows, size = [], 0
        yield batch(rows)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tiles in batches:
        rows = []
        for t in tiles.to_pylist():
            words = np.frombuffer(t["words"], np.int32).tolist()
            ends = t["start"] == 0, t["start"] + len(words) == t["n_words"]
            for period, a, b in solve_tile(words, t["anchor"] - t["start"], t["octave"], *ends):
                rows.append({"text_id": t["text_id"], "period": period, "a": t["start"] + a, "b": t["start"] + b})
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema([("text_id", pa.binary()), ("period", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])
        )


def runs_of_texts(texts: DataFrame) -> DataFrame:
    """``runs`` by start and period for each ``text_id`` with any, from rows of
    ``text_id`` (binary) and ``text``.

    Texts are cut into overlapping tiles for each octave of periods.  Tiles that repeat
    anything are dealt out, so that a long text is solved by many tasks and copies of a
    text only once, and parts of runs are joined again by text and period.
    """
    tiles = texts.mapInArrow(_cut, TILES).dropDuplicates(["text_id", "octave", "anchor"])
    parts = tiles.mapInArrow(_solve, "text_id binary, period long, a long, b long")
    order = Window.partitionBy("text_id", "period").orderBy("a", "b")
    reached = F.max("b").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("opens", F.when(F.col("a") <= reached, 0).otherwise(1))
    parts = parts.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = parts.groupBy("text_id", "period", "run").agg(F.min("a").alias("start"), F.max("b").alias("b"))
    runs = runs.withColumn("length", F.col("b") + F.col("period") - F.col("start"))
    runs = runs.where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_REPEATS * F.col("period")))
    ordered = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    runs = runs.groupBy("text_id").agg(ordered.alias("runs"))
    fields = F.transform("runs", lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")))
    return runs.select("text_id", fields.alias("runs"))


def find_periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``runs`` (in place of a column of that name): start, length and period, in
    words, of each stretch that repeats its first ``period`` words.

    Words lie between ASCII white space and count from 0.  ``period`` is the smallest
    one, and no neighbouring word continues the stretch.  It has at least six words and
    four periods.  Runs are ordered by start and period.  Texts without any, null and
    empty texts have an empty array; repeated rows stay.

    Only texts that repeat themselves are shuffled; all others pass through.
    """
    docs = docs.drop("runs")
    text_id, repeats = spare_name(docs, "text_id"), spare_name(docs, "repeats")
    digest = F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))

    def look(texts: list[str]) -> list[list[bool]]:
        return [[any(True for _ in repeating_anchors(word_ids(t))) for t in texts]]

    seen = with_computed(docs, text, {repeats: BooleanType()}, lambda: look)
    runs = stored(runs_of_texts(docs.select(digest.alias("text_id"), F.col(text).alias("text"))), "periodic_runs")
    repeating = seen.where(repeats).withColumn(text_id, digest).join(runs.withColumnRenamed("text_id", text_id), text_id, "left")
    none = F.array().cast(RUNS)
    found = repeating.select(*docs.columns, F.coalesce("runs", none).alias("runs"))
    return found.union(seen.where(~F.col(repeats)).select(*docs.columns, none.alias("runs")))


def collapse_runs(found: DataFrame, text: str = "text") -> DataFrame:
    """Texts of :func:`find_periodic_runs` with each run cut down to its first period.

    A word goes if any run holds it behind that run's first period.  What stays is
    joined by single spaces; null texts become empty.
    """
    schema = StructType([StructField(f.name, StringType()) if f.name == text else f for f in found.schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, runs in zip(batch.column(text), batch.column("runs"), strict=True):
                words = (value.as_py() or "").encode().split()
                kept, at = [], 0
                for a, b in sorted((r["start"] + r["period"], r["start"] + r["length"]) for r in runs.as_py()):
                    kept += words[at:a]
                    at = max(at, b)
                out.append(b" ".join(kept + words[at:]).decode())
            columns = [pa.array(out, pa.string()) if n == text else batch.column(n) for n in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return found.mapInArrow(run, schema)
