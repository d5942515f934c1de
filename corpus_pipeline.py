"""Training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, tables_folder)`` and returns the documents it
keeps; ``run`` writes every stage as Parquet and reads it back as the next
one's input, so a lost executor never reaches further back than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.decontamination import find_contamination
from reelhouse.llm.mixing import mix_sources, mixed_documents
from reelhouse.llm.near_dedup import find_near_duplicates
from reelhouse.llm.quality import score_quality, train_quality_model
from reelhouse.llm.token_files import read_token_files, write_token_files
from reelhouse.session import run_dir
from reelhouse.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones, does not reject."""
    model = train_quality_model(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return score_quality(docs, model).filter("quality_score >= 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, linked from a similarity of 0.8 on."""
    dropped = find_near_duplicates(docs, percent=80).filter("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no passage with the benchmark; each is judged by its own text, with or without an id."""
    key = F.xxhash64("text")
    found = find_contamination(docs.select(key.alias("doc_id"), "text"), read_table(spark, root, "benchmark"))
    leaks = found.filter("contaminated").select(F.col("doc_id").alias("leaked_text"))
    return docs.join(leaks, key == leaks["leaked_text"], "left_anti")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Whole documents, as often as the source weights ask for."""
    spans, _ = mix_sources(docs)
    return mixed_documents(docs, spans, whole_texts=True)


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Index of the token files written from the mixed documents."""
    folder = run_dir(spark, "corpus-tokens")
    write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, folder)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix),
    ("token files", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
