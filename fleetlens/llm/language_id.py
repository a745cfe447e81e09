"""Language identification: family first, then pairwise classifiers inside it."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from fleetlens.llm.batches import text_bytes, with_computed
from fleetlens.llm.tables import uniform

UNDETERMINED = "und"
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indo-aryan": ("hi", "ur", "bn", "mr", "ne"),
}
FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs}

# Byte trigrams are hashed into this many features.
FEATURES = 4096
# Bounds of the training sample: texts for each language, and for all together.
TEXTS_PER_LANGUAGE = 500
TEXTS_IN_ALL = 4000

# Bytes as classifiers see them: letters in lower case, the rest a space.
_BYTES = np.full(256, 32, np.uint8)
_BYTES[128:] = np.arange(128, 256)
_BYTES[97:123] = _BYTES[65:91] = np.arange(97, 123)


@dataclass
class PairwiseClassifier:
    """One linear classifier for each pair of classes; weights: pairs x features."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    biases: np.ndarray

    def decide(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From texts x pairs scores: each text's class (most votes, then the larger
        sum of margins) and the chance that it beats its closest rival."""
        if len(self.classes) == 1:
            return np.zeros(len(scores), int), np.ones(len(scores))
        chance = 1 / (1 + np.exp(-np.clip(3 * scores, -40, 40)))
        votes = np.zeros((len(scores), len(self.classes)))
        worst = np.ones_like(votes)
        for k, (a, b) in enumerate(self.pairs):
            for c, p in ((a, chance[:, k]), (b, 1 - chance[:, k])):
                votes[:, c] += (p > 0.5) + p * 1e-3
                worst[:, c] = np.minimum(worst[:, c], p)
        best = votes.argmax(axis=1)
        return best, worst[np.arange(len(scores)), best]


@dataclass
class LanguageModel:
    families: PairwiseClassifier
    languages: list[PairwiseClassifier]  # of each family


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Feature of the trigram that starts at each byte (two spaces follow the last)."""
    b = np.concatenate([_BYTES[data], np.array([32, 32], np.uint8)]).astype(np.uint32)
    return ((b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA6B + b[2:] * 0xC2B2AE35) * np.uint32(0x27D4EB2F)) >> np.uint32(20)


def features(texts: list[str]) -> np.ndarray:
    """Trigram frequencies, one row for each text."""
    rows = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(rows, texts, strict=True):
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        if len(data):
            row[:] = np.bincount(_trigrams(data), minlength=FEATURES) / len(data)
    return rows


def fit_svm(x: np.ndarray, sides: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by accelerated
    gradient descent.  ``sides``: 1 or -1 for each row; both sides weigh the same."""
    share = np.where(sides > 0, 0.5 / max(1, (sides > 0).sum()), 0.5 / max(1, (sides < 0).sum()))
    rate = 1 / (2 * float((share * (np.einsum("ij,ij->i", x, x) + 1)).sum()) + penalty)
    sides, share = sides.astype(np.float32), share.astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    b = b_ahead = 0.0
    for t in range(1, steps + 1):
        slack = np.maximum(0, 1 - sides * (x @ ahead + np.float32(b_ahead))) * sides * share
        w_new, b_new = ahead + np.float32(rate) * (2 * (slack @ x) - np.float32(penalty) * ahead), b_ahead + rate * 2 * float(slack.sum())
        ahead, b_ahead = w_new + np.float32(t / (t + 3)) * (w_new - w), b_new + t / (t + 3) * (b_new - b)
        w, b = w_new, b_new
    return w, b


def _fit_pairs(x: np.ndarray, labels: np.ndarray, scale: np.ndarray) -> PairwiseClassifier:
    classes = sorted(set(labels))
    pairs = [(a, b) for a in range(len(classes)) for b in range(a + 1, len(classes))]
    weights, biases = np.zeros((len(pairs), FEATURES)), np.zeros(len(pairs))
    for k, (a, b) in enumerate(pairs):
        rows = np.flatnonzero((labels == classes[a]) | (labels == classes[b]))
        w, biases[k] = fit_svm(x[rows], np.where(labels[rows] == classes[a], 1.0, -1.0))
        weights[k] = w * scale
    return PairwiseClassifier(classes, pairs, weights, biases)


def train_language_model(
    labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageModel | None:
    """Learns from ``labelled`` rows that have a text and a language; None without any.

    The classifiers are fitted on the driver, on a sample of whole texts drawn by
    their hash: about ``per_language`` of each language and ``TEXTS_IN_ALL`` of all.
    Copies of a text count once.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not counts:
        return None
    wanted = min(per_language, max(1, TEXTS_IN_ALL // len(counts)))
    part = F.lit(0.0)
    for name, n in counts.items():
        part = F.when(F.col("lang") == name, F.lit(wanted / n)).otherwise(part)
    drawn = rows.where(uniform(F.col("text")) < part).distinct()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            packed = [features([t])[0].astype(np.float16).tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(packed, pa.binary())], names=["lang", "x"])

    sample = sorted((r["lang"], bytes(r["x"])) for r in drawn.mapInArrow(extract, "lang string, x binary").collect())
    if not sample:
        return None
    x = np.stack([np.frombuffer(b, np.float16) for _, b in sample]).astype(np.float32)
    langs = np.array([name for name, _ in sample])
    scale = 1 / (x.std(axis=0) + 1e-3) / np.sqrt(FEATURES / 16)
    x *= scale
    families = np.array([FAMILY_OF.get(name, name) for name in langs])
    family = _fit_pairs(x, families, scale)
    inside = [_fit_pairs(x[families == f], langs[families == f], scale) for f in family.classes]
    return LanguageModel(family, inside)


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, text: str = "text", language: str = "lang_pred", sureness: str = "score"
) -> DataFrame:
    """Adds the ``language`` and its ``sureness`` (0 to 1: how sure the closest decision
    was), in place of columns of these names.

    A text's trigrams are scored by all classifiers in one pass over its bytes.  The
    family is decided first, and then only languages of that family compete.  A
    text that is null or has no letter, and any text without a model, is ``und``
    with score 0.
    """

    def start() -> Callable[[list[str]], list[list]]:
        if model is None:
            return lambda texts: [[UNDETERMINED] * len(texts), [0.0] * len(texts)]
        parts = [model.families, *model.languages]
        weights = np.concatenate([p.weights for p in parts]).T.astype(np.float32).copy()
        biases = np.concatenate([p.biases for p in parts])
        ends = np.cumsum([len(p.pairs) for p in parts])

        def score(texts: list[str]) -> np.ndarray:
            data, at = text_bytes(pa.array(texts, pa.large_string()))
            sums = np.zeros((len(texts), weights.shape[1]))
            for i in np.flatnonzero(np.diff(at)):
                seen = np.bincount(_trigrams(data[at[i] : at[i + 1]]), minlength=FEATURES)
                sums[i] = (seen @ weights) / (at[i + 1] - at[i])
            return sums + biases

        def compute(texts: list[str]) -> list[list]:
            scores = score(texts)
            family, sure = model.families.decide(scores[:, : ends[0]])
            names, surest = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            for f, part in enumerate(model.languages):
                rows = np.flatnonzero(family == f)
                best, chance = part.decide(scores[rows, ends[f] : ends[f + 1]])
                for i, b, c in zip(rows, best, chance, strict=True):
                    if any(map(str.isalpha, texts[i])):
                        names[i], surest[i] = part.classes[b], float(min(c, sure[i]))
            return [names, surest]

        return compute

    return with_computed(docs, text, {language: StringType(), sureness: DoubleType()}, start)
