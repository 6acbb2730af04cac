"""Jobs ``(spark, data_dir) -> DataFrame`` that apply each operator to the whole of its tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from .decontaminate import contained_items
from .divergence import source_divergence
from .huffman import read_token_files, token_positions, write_token_files
from .jaccard import near_duplicates
from .language import identify, learned_languages
from .lines import cleaned_lines
from .mixing import mixed
from .phrases import collocations
from .quality import quality_posteriors
from .simhash import edited_fingerprints
from .substrings import without_earlier_passages
from .suffixes import without_repeated_strings
from .tokens import token_counts


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def earlier_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its words and those removed because 13 in a row start in an earlier document; digest of the rest."""
    out = without_earlier_passages(table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its bytes and those removed because 200 in a row start elsewhere too; digest of the rest."""
    out = without_repeated_strings(table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in the flattest mix of sources that reads none over 1.5 times, with its epoch, block and slot."""
    return mixed(table(spark, data_dir, "documents"), max_repeats=1.5).select("row.doc_id", "row.source", "epoch", "block", "slot")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited version, and how alike they are."""
    return edited_fingerprints(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the group of texts linked by 75 percent of their five-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior quality of every document, with its source as host and the language within it as path."""
    return quality_posteriors(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), F.col("source"), F.col("lang"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds 75 percent or more of a benchmark item's five-word shingles."""
    return contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    return token_counts(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest is held out."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    languages, model = learned_languages(documents.where(~held_out))
    return identify(documents, languages, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def coded_token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as coded token files, read them back, and give each document's place and checksum."""
    path = run_folder(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), path)
    return token_positions(read_token_files(spark, path))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every source is from the others of its language, and the ten terms that set it apart most."""
    return source_divergence(table(spark, data_dir, "documents"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, and whether enough of it is left once failing lines are gone."""
    out = cleaned_lines(table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two to four words of every language whose words keep together most."""
    return collocations(table(spark, data_dir, "documents"))
