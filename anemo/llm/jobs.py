"""The operators applied to the text tables of a data folder; each job returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from anemo.llm.decontaminate import find_leaks
from anemo.llm.language_model import score_texts
from anemo.llm.licence_scan import scan_licences
from anemo.llm.main_text import extract_main_text
from anemo.llm.mixing import mix_sizes
from anemo.llm.packing import pack_documents
from anemo.llm.quality_rules import apply_rules
from anemo.llm.ranked_search import search
from anemo.llm.repeated_passages import repeated_passages
from anemo.llm.sharding import shard_documents
from anemo.llm.simhash import near_duplicates
from anemo.llm.tables import read_text_table
from anemo.llm.token_counts import count_tokens


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return extract_main_text(read_text_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    rated = apply_rules(read_text_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return rated.select(*first, "n_lines", "n_stop_words", "n_ellipsis_lines", "n_bullet_lines")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    return mix_sizes(read_text_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document; the vocabulary lies in ``tokenizer_dir`` or else in $TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_text_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return shard_documents(read_text_table(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names."""
    return scan_licences(read_text_table(spark, data_dir, "documents"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 or more words that stand in several documents."""
    return repeated_passages(read_text_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return find_leaks(read_text_table(spark, data_dir, "documents"), read_text_table(spark, data_dir, "benchmark"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_duplicates(read_text_table(spark, data_dir, "documents"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a language model of the corpus finds every document."""
    return score_texts(read_text_table(spark, data_dir, "documents"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return search(read_text_table(spark, data_dir, "documents"), read_text_table(spark, data_dir, "benchmark"))


def training_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, each document ending with token 1."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_text_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"), end_id=1)
