"""From raw documents to token ids: language, near-duplicates, personal data, source mix, encoding.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, root)`` and
returns a DataFrame; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molsieve.llm.byte_bpe import encode_texts
from molsieve.llm.jobs import RANK_FILE
from molsieve.llm.language_network import UNDETERMINED, predict_languages, train_network
from molsieve.llm.mixing import SAMPLE_SHARE, draw, mixing_rates, with_cells
from molsieve.llm.near_duplicates import near_duplicates
from molsieve.llm.personal_data import find_personal_data, redact
from molsieve.session import read_table, shared_path, write_and_read


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one value ``row``, so that columns a step adds cannot clash with those of the documents."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def _keyed_rows(docs: DataFrame) -> DataFrame:
    """:func:`_whole_rows` with a written ``row_key``, for steps that come back to a row: ids can be missing or repeated."""
    return write_and_read(_whole_rows(docs).withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language, and fill in the language of those that come without one.

    The network learns from the documents of this input that have a language.
    If none has, nothing can be recognised and all documents stay.
    """
    network = train_network(docs)
    if network is None:
        return docs
    rows = _whole_rows(docs).withColumn("text", F.col("row.text"))
    found = predict_languages(rows, network, keep=["row"]).filter(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("row", F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, that with the smallest id, of every group that shares four fifths of its five-word shingles.

    Of several rows with that id one stays; rows without an id come last.
    """
    rows = _keyed_rows(docs)
    groups = near_duplicates(rows.select("row_key", "row.text"), id_col="row_key").select("row_key", "component_id", "kept")
    groups = write_and_read(groups, "row-groups")
    # Only groups of several rows matter: their members are those not kept, and what these point to.
    copies = groups.filter(~F.col("kept"))
    members = copies.select("row_key", "component_id").union(copies.select("component_id", "component_id").distinct())
    order = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.col("row_key"))
    placed = members.join(rows.select("row_key", order.alias("place")), "row_key")
    first = placed.groupBy("component_id").agg(F.min("place").alias("first"))
    dropped = placed.join(first, "component_id").filter("place != first").select("row_key")
    return rows.join(write_and_read(dropped, "dropped-rows"), "row_key", "left_anti").select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace e-mail addresses, IP addresses, card and phone numbers in the texts by the name of their kind."""
    rows = _keyed_rows(docs)
    found = (find_personal_data(rows.select("row_key", "row.text"), id_col="row_key")
             .filter(F.size("all_spans") > 0).select("row_key", "all_spans"))
    found = write_and_read(found, "spans")
    text = F.when(F.col("all_spans").isNull(), F.col("row.text")).otherwise(redact(F.col("row.text"), F.col("all_spans")))
    joined = rows.join(found, "row_key", "left").withColumn("text", text)
    changed = F.col("row").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return joined.select(changed.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Draw documents so that sources, languages and topics have their target shares of all words."""
    counted = with_cells(_whole_rows(docs).select("row", *[F.col(f"row.{c}").alias(c) for c in ("doc_id", "text", "source", "lang")]))
    return draw(counted, mixing_rates(counted, sample_share=SAMPLE_SHARE)).filter("sampled").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The ids of every text under the multilingual byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "ends")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written to the shared folder before the next stage."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = shared_path(spark, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
