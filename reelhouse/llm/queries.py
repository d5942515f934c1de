"""The operators applied to a folder of tables, one function per query taking ``(spark, tables_folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.decontamination import find_contamination
from reelhouse.llm.exact_dedup import find_exact_duplicates
from reelhouse.llm.infill import infill_documents, restored_text
from reelhouse.llm.licenses import scan_licenses
from reelhouse.llm.mixing import mix_sources, words_taken
from reelhouse.llm.near_dedup import find_near_duplicates
from reelhouse.llm.page_text import extract_pages
from reelhouse.llm.ranked_search import search_documents
from reelhouse.llm.sharding import assign_shards
from reelhouse.llm.token_files import read_token_files, write_token_files
from reelhouse.llm.url_filter import filter_urls
from reelhouse.session import run_dir
from reelhouse.sources.tables import read_table

#: Standing decisions on hosts and sections.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every crawled URL, by rule or by its learned page template."""
    return filter_urls(read_table(spark, root, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items."""
    return find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one that stands for all equal texts."""
    return find_exact_duplicates(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document, with at most 32 MB of text in each."""
    return assign_shards(read_table(spark, root, "documents"), max_bytes=32 << 20)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document among near duplicates, and the one of each group that stays."""
    return find_near_duplicates(read_table(spark, root, "documents"))


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document in freshly written token files."""
    folder = run_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_table(spark, root, "documents"), folder, tokenizer)
    return read_token_files(spark, folder)


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that the weighted mixture of all sources takes from every document."""
    return words_taken(*mix_sources(read_table(spark, root, "documents")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_pages(read_table(spark, root, "pages"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licenses(read_table(spark, root, "documents"))


def infill_samples(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document's fill-in-the-middle sample and of the text restored from it."""
    samples = infill_documents(read_table(spark, root, "documents"))
    restored = restored_text(F.col("output"), F.col("form"))
    return samples.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents whose words fit each benchmark item best."""
    return search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
