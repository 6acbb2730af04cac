"""From raw documents to mixed, coded training tokens, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes it as
Parquet and hands what it reads back to the next stage.  All but the last keep the columns
of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.llm.decontaminate import without_items
from fieldcast.llm.huffman import read_token_files, token_positions, write_token_files
from fieldcast.llm.jaccard import near_duplicates
from fieldcast.llm.language import has_letter, identify, learned_languages
from fieldcast.llm.mixing import mixed
from fieldcast.llm.queries import table
from fieldcast.llm.repeats import ids_are_unique, without_rejected
from fieldcast.session import run_folder, written_table

#: A text counts as in none of the languages if its best one lies within this part of the way from chance to certainty.
UNCLEAR = 2 / 15


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that read like none of the languages learned from their labels.

    With fewer than two languages there is nothing to tell apart, and only the letters count.
    """
    languages, model = learned_languages(docs)
    if len(languages) < 2:
        return docs.where(has_letter(F.col("text")))
    chance = 1 / len(languages)
    unclear = (F.col("lang_pred") == "und") | (F.col("score") < chance + UNCLEAR * (1 - chance))
    return without_rejected(docs, lambda rows: identify(rows, languages, model).where(unclear))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates; rows equal in doc_id and text count as one document."""
    kept = without_rejected(docs, lambda rows: near_duplicates(rows).where("doc_id <> component_id"))
    return kept if ids_are_unique(docs) else kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_items(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Use every document at least once and repeat small sources, none over 1.5 times."""
    return mixed(docs, max_repeats=1.5).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the coded token files and give each document's place in them, read from the files."""
    path = run_folder(spark, "token-files")
    write_token_files(docs, path)
    return token_positions(read_token_files(spark, path))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
