"""Predefined queries that apply each corpus operator to a full table in a data directory.

The queries return hashes instead of long texts; the underlying operators return the full texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionworth.llm.chat import build_examples_per_speaker
from sessionworth.llm.columns import text_or_empty
from sessionworth.llm.decontamination import find_contamination
from sessionworth.llm.exact_dedup import find_exact_duplicates
from sessionworth.llm.line_dedup import drop_frequent_lines
from sessionworth.llm.near_dedup import find_near_duplicates
from sessionworth.llm.packing import pack_best_fit
from sessionworth.llm.substring_dedup import remove_repeated_substrings
from sessionworth.llm.suffix_dedup import remove_repeated_passages
from sessionworth.llm.tokens import tokenize_into_chunks, tokenizer_path
from sessionworth.llm.toxicity import ToxicityModel
from sessionworth.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from sessionworth.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 1024

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word sequences found in an earlier document."""
    return _build_removal_report(
        remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages found in an earlier document."""
    return _build_removal_report(
        remove_repeated_passages(read_table(spark, data_dir, "documents"))
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the copy to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "recipe"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing lines that occur in ten or more documents."""
    return drop_frequent_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "document"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position after packing into 1,024-token training sequences."""
    chunks = build_training_chunks(read_table(spark, data_dir, "documents"))
    return pack_best_fit(chunks.drop("ids"), SEQUENCE_TOKENS)


def build_training_chunks(documents: DataFrame) -> DataFrame:
    """Tokenize documents into chunks with ``TOKENIZER`` and add a checksum of the token ids."""
    chunks = tokenize_into_chunks(
        documents, tokenizer_path(TOKENIZER), EOS_TOKEN_ID, SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's overlap with the benchmark and the items it matches."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML from each speaker's perspective, with a loss mask."""
    return build_examples_per_speaker(read_table(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES`` or the templates learned from them."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding the ``held_out`` third from training."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = ToxicityModel.fit(
        documents.filter(~_is_held_out()), labels.filter(~_is_held_out())
    )
    scored = model.score(documents)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _build_removal_report(deduplicated: DataFrame) -> DataFrame:
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)
