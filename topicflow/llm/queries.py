"""Ready-to-run jobs: each applies one operator, with its production settings, to a whole table of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.exact_dedup import mark_copies
from topicflow.llm.language_id import fit_languages, identify_language
from topicflow.llm.mixing import mix_sources, text_form
from topicflow.llm.near_dedup import near_duplicates
from topicflow.llm.packing import pack_documents
from topicflow.llm.sharding import assign_shards
from topicflow.llm.substring_dedup import repeated_passages
from topicflow.llm.toxicity import ToxicityModel, fit_toxicity, labelled_sample, score_toxicity
from topicflow.llm.url_filter import judge_urls
from topicflow.llm.vector_search import search_inner_products
from topicflow.llm.warc import read_archives, write_archives
from topicflow.llm.whitening import whiten
from topicflow.session import new_run_dir, read_table

#: Texts of this score or more count as toxic.
TOXIC = 0.7

#: Weights of the training mixture; children that aren't named have 1.
MIXTURE = {"domain": {"standard": 3.0, "long": 2.0}, "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}

#: How often a document may come in the mixture, so that small sources reach their weights too.
EPOCHS = 4

#: Addresses decided by hand, as (verdict, host and path).
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document goes into the training mixture."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs, MIXTURE, max_epochs=EPOCHS).select("doc_id", text_form(F.col("text")).alias("domain"), "lang", "source", "epochs")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return mark_copies(read_table(spark, tables_dir, "documents"))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document, as sizes and a checksum."""
    return repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def held_out(doc_id: Column, parts: int = 3, part: int = 1) -> Column:
    """One of ``parts`` parts of all documents, whose labels no model learns from, to measure models by."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts)) == part


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """A model of the table's labels, without the held-out ones."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return fit_toxicity(labelled_sample(docs, labels, ~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, toxicity_model(spark, tables_dir), score_col="score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded shuffle of all documents into eight shards of equal row counts."""
    return assign_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to take each page, by its address.

    Addresses are judged by the quality labels of the documents that they
    show, whose number stands in the path.
    """
    pages, labels = (read_table(spark, tables_dir, name) for name in ("pages", "labels"))
    known = labels.groupBy("doc_id").agg((F.min("quality") == 0).cast("int").alias("bad"))
    pages = pages.select("page_id", "url", F.regexp_extract("url", r"://[^/?#]*[^?#]*/(\d{1,18})", 1).alias("number"))
    pages = pages.withColumn("doc_id", F.expr("try_cast(number as bigint)")).join(known, "doc_id", "left")
    return judge_urls(pages, URL_RULES, F.col("bad")).select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record, as read back from archives written for this run."""
    archives = write_archives(read_table(spark, tables_dir, "pages"), new_run_dir(spark, "archives"))
    return read_archives(archives, payloads=False).select(
        F.expr("try_cast(record_id as bigint)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def best_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return search_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by what three quarters of the table say about theirs."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    measured = held_out(F.col("doc_id"), parts=4, part=2)
    found = identify_language(docs, fit_languages(docs, ~measured))
    return found.select("doc_id", measured.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.certain")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the four largest principal components, with unit variance."""
    return whiten(read_table(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("bigint"))
