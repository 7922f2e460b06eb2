"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept and the input folder.
All but the last return documents with their columns; the last returns where each piece of each
document lies in the packed sequences.

Null and empty texts have no language and leave with the first stage.  Rows that share a doc_id are
separate documents to it and to packing; the stages between treat them alike.  Further columns are
carried along under any name.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.llm import language, lines, mixing, packing, simhash
from txnlens.llm.jobs import tokenizer_file
from txnlens.llm.text import row_id, small, written
from txnlens.sources.tables import read_table


DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def any_columns(stage: Stage) -> Stage:
    """Let ``stage`` carry further columns along even if they are named like one that it adds itself."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aside = {c: f"_further_{k}" for k, c in enumerate(docs.columns) if c not in DOCUMENT}
        done = stage(spark, docs.withColumnsRenamed(aside) if aside else docs, sf_dir)
        return done.withColumnsRenamed({v: k for k, v in aside.items()}) if aside else done

    return run_stage


@any_columns
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the languages that the labelled documents teach.

    Texts without a letter go, and those that every language codes no shorter than raw bytes.
    """
    found = language.identify(docs, language.train(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("bits_per_byte") < 8)).select(*docs.columns)


@any_columns
def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that repeat an earlier one out of the texts."""
    cleaned = lines.remove_lines(docs, lines.repeated_lines(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@any_columns
def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Documents without an id come last.  Where the first of a group shares its id with others, or has
    none and equals others, these stay too.
    """
    groups = simhash.near_duplicates(docs.select(row_id().alias("doc_id"), "text"))
    extra = written(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_extra")).distinct(), "near-duplicates")
    return docs.join(small(extra), row_id() == F.col("_extra"), "left_anti").select(*docs.columns)


@any_columns
def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source has its target share of the words."""
    mixed = mixing.mix(written(mixing.sizes(docs), "mix-sizes")).where("copies > 0").select("doc_id", "source", "copies")
    taken = mixing.attach(docs, small(written(mixed, "mix-copies")))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("language identification", known_language),
    ("line de-duplication", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("source mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, writing each one's result before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
