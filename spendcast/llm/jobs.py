"""The corpus operators applied to whole tables: each job takes a session and a data folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from . import (byte_pairs, decontaminate, html_extract, infill, line_dedup, packing, phrases, quality, records,
               simhash, surrogates, url_filter, warc)
from .common import read_table

#: Which hosts and sections to crawl: the longest fitting rule decides.
CRAWL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
               ("net/es/", "block"), ("net/fr/", "block")]


def tokenizer_file(name: str) -> str:
    """The path of a tokenizers file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url may be used, and the rule that says so."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict")


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that it or another document already has in like form."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    docs = read_table(spark, folder, "documents")
    return packing.pack(packing.cut_documents(docs, tokenizer_file("word_bpe_49k.json")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose personal data are replaced by surrogates.

    The session's ``spark.spendcast.surrogateKey`` keys them; without it, each run draws its own key.
    """
    secret = spark.conf.get("spark.spendcast.surrogateKey", None) or secrets.token_hex(16)
    return surrogates.replace_entities(read_table(spark, folder, "documents").select("doc_id", "text"), secret)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return html_extract.extract(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written to token files and read back: where each one's ids start, their number and checksum."""
    docs = read_table(spark, folder, "documents")
    target = work_dir(spark, "token-records")
    index = records.with_starts(records.write_records(docs, target, tokenizer_file("byte_bpe_50k.json")))
    files = max(1, index.select("file").distinct().count())
    read = records.read_records(index.repartition(files, "file").sortWithinPartitions("file", "at"), target)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back: size, digest and, for a repeated payload, the page that has it.

    A page without an id is archived too and keeps a null id.
    """
    pages = read_table(spark, folder, "pages")
    target = work_dir(spark, "archives")
    chunks = warc.read_archives(warc.write_archives(warc.find_revisits(pages), target), target)
    kind = pages.schema["page_id"].dataType
    return chunks.where("is_last").select(
        F.col("record_id").try_cast(kind).alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"), "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the verdict on each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                      "n_repeat_words", "base_failed", "kept")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold, and where."""
    return decontaminate.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def byte_pair_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's byte-pair tokens: their number, and digests of the ids and of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def bound_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most closely tied phrases of each language."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document cut in three at line ends for infilling: form, lengths, and digests before and after restoring."""
    found = infill.fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
