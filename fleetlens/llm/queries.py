"""Corpus jobs: each applies one operator to a whole table.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (
    fingerprints,
    language_id,
    lattice_scores,
    mixing,
    ngram_join,
    packing,
    periodic_runs,
    personal_data,
    sharding,
    topk_search,
    warc_archive,
    wordpiece_counts,
)
from fleetlens.llm.tables import read_corpus_table, stored
from fleetlens.session import new_run_dir

SHARDS = 24


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, whose last third
    is replaced by the start of the next document, with their likeness."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cut = "cast(floor(char_length(text) / 3) as int)"
    edited = F.expr(f"concat(substring(text, 1, char_length(text) - {cut}), substring(next_text, 1, {cut}))")
    pairs = fingerprints.with_next_text(docs).select("_block", "doc_id", "next_id", "text", edited.alias("edited"))
    found = fingerprints.fingerprint_texts(pairs, ["text", "edited"], ["_block", "doc_id"])
    facts = pairs.select(
        "_block", "doc_id", "next_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")
    )
    table = stored(facts.join(found, ["_block", "doc_id"]).drop("_block"), "fingerprints")
    following = table.select(F.col("doc_id").alias("next_id"), F.col("text").alias("next_fingerprint"))
    return table.join(following, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.as_text(F.col("text")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        fingerprints.likeness(F.col("text"), F.col("next_fingerprint")).alias("near_next"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard among 24 of equal weight, its place there, and its
    shard if one more were added."""
    docs = read_corpus_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    numbered = sharding.number_within(placed, "shard", ["doc_id"], docs.count(), SHARDS)
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def balanced_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shuffled mixture of all sources in equal shares, as large as the corpus."""
    return mixing.mix_sources(read_corpus_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the spans that
    patterns define, and all spans."""
    found = personal_data.find_personal_data(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.joined(of(*personal_data.BASE_KINDS)), 256).alias("base_sha256"), personal_data.joined(spans).alias("spans")
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = wordpiece_counts.sentencepiece_vocabulary(_tokenizer_file("piece_bpe_32k.model"))
    return wordpiece_counts.count_word_pieces(docs, pieces).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of those with a label."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold(5) == 0
    model = language_id.train_language_model(docs.where(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return ngram_join.link_near_duplicates(docs, words=3, similarity=0.9).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of full sequences of 4096 tokens."""
    return digest_of_pieces(pack_corpus(read_corpus_table(spark, data_dir, "documents")))


def pack_corpus(docs: DataFrame) -> DataFrame:
    with open(_tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack_documents(docs, file.read(), end_id=2)


def digest_of_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return topk_search.top_products(vectors, vectors.where("vec_id % 100 = 0"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document, learned from six sevenths of them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold(7) == 2
    pieces = wordpiece_counts.sentencepiece_vocabulary(_tokenizer_file("piece_bpe_32k.model"))
    scored = lattice_scores.score_texts(docs, ~held_out, pieces)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All web pages written to archives and read back: what became of each payload."""
    archives = warc_archive.write_archives(read_corpus_table(spark, data_dir, "pages"), new_run_dir(spark, "warc"))
    return warc_archive.read_archives(archives).select(
        F.col("record").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def digest_of_runs(docs: DataFrame) -> DataFrame:
    """Per document: its number of periodic runs, the longest one, and digests of all
    runs and of the text with each run cut down to its first period."""
    found = periodic_runs.find_periodic_runs(docs.select("doc_id", "text"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length as n, r.start as start, r.period as period)))")
    length = -F.col("longest.n")
    return periodic_runs.collapse_runs(found).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        length.alias("length"),
        "longest.period",
        F.expr("-1000 * longest.n div longest.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
