"""Jobs over the corpus tables of an input folder, one ``(spark, root) -> DataFrame`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm import language, lines, mixing, packing, paragraphs, quality, simhash, substrings, token_files, vectors, warc
from txnlens.llm.text import written
from txnlens.sources.tables import read_table


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are at most two bits apart."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "held_out", "text"), model, ["doc_id", "held_out"])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Decide how many words of each document a training mix takes, by target share of its source."""
    sized = written(mixing.sizes(read_table(spark, root, "documents")), "mix-sizes")
    return mixing.attach(sized, mixing.mix(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack(read_table(spark, root, "documents"), tokenizer_file())


def repeated_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier one."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return lines.remove_lines(docs, lines.repeated_lines(docs))


def repeated_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """The paragraphs, and the long passages inside others, that repeat an earlier one, with the one that stays."""
    docs = read_table(spark, root, "documents")
    whole = written(paragraphs.repeated_paragraphs(docs), "repeated-paragraphs")
    return whole.withColumn("first_word", F.lit(0).cast("long")).unionByName(paragraphs.repeated_passages(docs, whole))


def repeated_substrings_removed(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without strings of 50 bytes that a smaller doc_id has."""
    return substrings.digest(substrings.remove_repeats(read_table(spark, root, "documents")))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it is kept for training."""
    return quality.judge(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives and read every record back."""
    records = warc.read(warc.write(read_table(spark, root, "pages")))
    return records.select("page_id", "payload_bytes", F.coalesce(F.sha2("payload", 256), "payload_digest")
                          .alias("payload_digest"), "record_type", "refers_to", "url")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Group embeddings of the same label that point almost the same way."""
    return vectors.near_duplicates(read_table(spark, root, "embeddings"))


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents as binary files and read every document back."""
    return token_files.digest(token_files.write(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json")))
