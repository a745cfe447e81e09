"""From raw documents to packed training sequences.

``run(spark, data_dir)`` applies the stages to the table of documents.  Every stage
takes ``(spark, docs, data_dir)``, works on all rows that the one before it kept, and
is written before the next one starts, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import language_id, mixing, ngram_join, personal_data, queries
from fleetlens.llm.tables import read_corpus_table, spare_name, stored


def label_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sets ``lang`` to the language of the text; texts without one (null, or without
    any letter) go."""
    language, sureness = spare_name(docs, "lang_pred"), spare_name(docs, "score")
    found = language_id.identify_languages(docs, language_id.train_language_model(docs), language=language, sureness=sureness)
    kept = found.where(F.col(language) != language_id.UNDETERMINED)
    return kept.select(*[F.col(language).alias(c) if c == "lang" else F.col(c) for c in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    return ngram_join.keep_one_of_each(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts the name of its kind in place of each e-mail address, phone number and the like."""
    masked = personal_data.mask_personal_data(docs)
    lengths = F.char_length("text").cast("long").alias("n_chars")
    return masked.select(*[lengths if c == "n_chars" else F.col(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and shuffles documents so that all sources have equal shares."""
    return mixing.mix_sources(docs, number=spare_name(docs, "copy")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in full training sequences."""
    return queries.pack_corpus(docs)


STAGES = [
    ("language", label_languages),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", remove_personal_data),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of the last stage over all documents in ``data_dir``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return STAGES[-1][1](spark, docs, data_dir)
