"""Jobs over a folder of Parquet tables: each takes ``(spark, root)`` and applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molsieve.llm.byte_bpe import token_digests
from molsieve.llm.host_rules import host_rules
from molsieve.llm.language_network import held_out, predict_languages, train_network
from molsieve.llm.licenses import scan_licenses
from molsieve.llm.mixing import SAMPLE_SHARE, mix_documents
from molsieve.llm.near_duplicates import near_duplicates
from molsieve.llm.packing import pack_documents
from molsieve.llm.personal_data import KINDS, find_personal_data, spans_text
from molsieve.llm.token_files import read_token_files, write_token_files
from molsieve.llm.vector_duplicates import vector_duplicates
from molsieve.llm.web_archives import read_archives, write_archives
from molsieve.session import read_table, shared_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_FILE = "word_bpe_49k.json"


def _vocabulary_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures, whether it fails the text rules, and whether it and its host pass."""
    return host_rules(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles, with the one to keep of each group."""
    return near_duplicates(read_table(spark, root, "documents"), shingle_words=2)


def coded_token_ids(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as files of coded token ids, read them back, and give each document's place and checksum.

    ``tokenizer_dir`` holds the vocabulary file; it defaults to the environment
    variable TOKENIZER_DIR. The files stay in the shared checkpoint folder.
    """
    path = shared_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), _vocabulary_file(TOKENIZER_FILE, tokenizer_dir), path)
    return read_token_files(spark, path, digests=True)


def byte_pair_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document by a multilingual byte-level vocabulary, decode it again, and give digests of both."""
    return token_digests(read_table(spark, root, "documents"), _vocabulary_file(RANK_FILE, tokenizer_dir))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC files, read them back, and give each record's payload size, digest, type and reference."""
    path = shared_path(spark, "web-archives")
    write_archives(read_table(spark, root, "pages"), path)
    return read_archives(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are a known licence text or hold one as a line, by digest of the canonical text."""
    return scan_licenses(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document by a network that learns from two thirds of the labelled ones."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    network = train_network(documents.filter(~held_out(F.col("doc_id"))))
    return predict_languages(documents, network).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document: those of fixed patterns, and those learnt from context."""
    found = find_personal_data(read_table(spark, root, "documents"))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, number))).cast("long").alias(f"n_{kind}")
              for number, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
                        spans_text(F.col("all_spans")).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.93 or more: links per vector, groups, and the one to keep of each."""
    return vector_duplicates(read_table(spark, root, "embeddings"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sampling probability of every document for tempered source, language and topic shares, and whether it is drawn."""
    return mix_documents(read_table(spark, root, "documents"), sample_share=SAMPLE_SHARE)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048, and give each piece's place and checksum."""
    pieces = pack_documents(read_table(spark, root, "documents"), _vocabulary_file(WORD_FILE, tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
