"""The corpus jobs over stored tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import (byte_bpe, exact_dedup, language, line_dedup, minhash, packing, repeats, simhash, toxicity,
                           winnowing)
from eventflow.sources.tables import read_table

#: Score from which a document counts as toxic.
TOXIC_FROM = 0.7


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays: the one with the largest doc_id."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents that each one shares most of its word pairs with, and whether it is the one to keep."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), width=2)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of what they decode to."""
    coded = byte_bpe.encode(read_table(spark, data_dir, "documents"), decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place for every document's tokens in training sequences of 2048."""
    return packing.pack(packing.token_pieces(read_table(spark, data_dir, "documents")))


def _part(of: int):
    """A document's part out of ``of``, from its id alone, so that it stays the same everywhere."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def site_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page's text without the lines that its site repeats on many pages."""
    return line_dedup.drop_site_boilerplate(read_table(spark, data_dir, "pages"))


def toxicity_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of ``docs``, learned from two of three parts of those labelled."""
    return toxicity.toxicity_scores(docs, labels, docs.where(_part(3) == 0), docs.where(_part(3) == 2))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that count as toxic, learned like :func:`toxicity_of`."""
    return toxicity.drop_toxic(docs, labels, docs.where(_part(3) == 0), docs.where(_part(3) == 2), TOXIC_FROM)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from labelled ones outside the held-out third."""
    scored = toxicity_of(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", F.coalesce(_part(3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    models = language.learn_languages(docs.where(_part(4).isin(0, 1)))
    models = language.calibrate(models, docs.where(_part(4) == 3))
    return language.identify(docs, models).select(
        "doc_id", F.coalesce(_part(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they are.

    The edit replaces the last third with the beginning of the next document, so
    the figures show how well a fingerprint survives a rewrite.
    """
    docs = winnowing.with_next_text(read_table(spark, data_dir, "documents"))
    docs = docs.withColumn("edited", winnowing.edited(F.col("text"), F.col("next_text")))
    docs = winnowing.with_fingerprint(docs, "edited", "changed")
    return docs.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        winnowing.fingerprint_text(F.col("hashes")).alias("fingerprint"),
        winnowing.fingerprint_text(F.col("changed.hash")).alias("edited_fingerprint"),
        winnowing.likeness(F.col("hashes"), F.col("changed.hash")).alias("near_edited"),
        winnowing.likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    left = repeats.drop_repeats(read_table(spark, data_dir, "documents"), repeats.REPEATED_WORDS)
    return left.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    left = repeats.drop_repeats(read_table(spark, data_dir, "documents"), repeats.REPEATED_BYTES)
    return left.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
