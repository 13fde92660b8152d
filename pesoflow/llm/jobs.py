"""Corpus jobs over a folder of landed tables: one function of (spark, folder) each.

They read whole tables, run one operator and digest its output in plain columns.
Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pesoflow.llm.benchmark_overlap import benchmark_passages
from pesoflow.llm.chat_format import format_turns, read_conversations
from pesoflow.llm.fill_in_middle import fill_in_middle, restore_texts
from pesoflow.llm.main_text import extract_main_text
from pesoflow.llm.near_duplicates import near_duplicate_groups
from pesoflow.llm.personal_data import personal_spans
from pesoflow.llm.quality_rules import base_failed, learn_rules, text_statistics, verdict
from pesoflow.llm.ranked_search import rank_documents
from pesoflow.llm.sequence_packing import pack_documents
from pesoflow.llm.shared import stored
from pesoflow.llm.token_counts import apply_edits, count_tokens, n_tokens
from pesoflow.llm.token_files import read_token_files, token_file_folder, write_token_files
from pesoflow.llm.tokenizing import decode_ids, encode_texts
from pesoflow.llm.url_rules import judge_urls

#: (host, start of the path, allowed): sites whose pages a crawl keeps or leaves.
SITE_RULES = [
    ("org", "/", True),
    ("example.org", "/es/", False),
    ("example.org", "/en/1", False),
    ("com", "/fr/", True),
    ("com", "/de/", False),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _joined(values: F.Column) -> F.Column:
    return F.array_join(values.cast("array<string>"), ",")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to token ids, decode them, and digest both."""
    file = _tokenizer("word_bpe_49k.json")
    encoded = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), file).drop("text")
    return decode_ids(encoded, file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many words lie in passages of which benchmark items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_passages(docs, _table(spark, folder, "benchmark"))
    names = F.array_sort(F.col("overlap.items").cast("array<string>"))
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
        "overlap.passages",
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files in id order and describe what they hold."""
    docs = _table(spark, folder, "documents")
    files = write_token_files(docs, _tokenizer("byte_bpe_50k.json"), 0, token_file_folder(spark))
    read = read_token_files(spark, files)
    return read.select("doc_id", "start", F.size("token_ids").cast("long").alias("n_tokens"), "ids_crc32")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training, then read the output back and digest it."""
    file = _tokenizer("byte_bpe_50k.json")
    return read_conversations(format_turns(conversations, file), file)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the site rules allow."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES).select("page_id", "site.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    rules = learn_rules(docs, _table(spark, folder, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return text_statistics(docs).select("doc_id", *counts, base_failed().alias("base_failed"), verdict(rules).alias("kept"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_spans(_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(count(kind) for kind in ("email", "ip", "card", "phone")),
        F.sha2(listed("fixed"), 256).alias("base_sha256"),
        listed("personal").alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def edited_counts(docs: DataFrame) -> DataFrame:
    """Token counts of documents before and after their edits, and how much was encoded again."""
    file = _tokenizer("byte_bpe_50k.json")
    counted = count_tokens(docs, file).withColumn("n_tokens_before", n_tokens())
    after = apply_edits(counted, file)
    size = F.coalesce(F.char_length("text"), F.lit(0)).cast("long")
    return after.select("doc_id", "n_tokens_before", n_tokens().alias("n_tokens"), size.alias("n_chars"), "n_encoded")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_groups(_table(spark, folder, "documents"), words=3, percent=85)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Turn every document into a fill-in-the-middle example, read it back, and digest both.

    The examples are stored in between. Tasks that passed whole texts through two Python
    workers at once could wait for ever on large tables.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    size = F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n")
    examples = stored(fill_in_middle(docs).select("doc_id", size, "infill"), "infill-examples")
    return restore_texts(examples).select(
        "doc_id",
        "n",
        "infill.form",
        "infill.prefix_chars",
        "infill.middle_chars",
        F.sha2("infill.output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences and describe each piece."""
    pieces = pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), 1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
