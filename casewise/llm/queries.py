"""Corpus jobs: each reads a table of the store and applies one operator to all of it.

``store`` is a folder with ``documents``, ``benchmark``, ``embeddings``, ``pages``
and ``conversations`` as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm import (bpe, exact_search, histogram_shards, language, lexical_search, license_scan,
                          mixing, page_text, posting_search, simhash, token_links, web_archives)
from casewise.session import stored
from casewise.sources.tables import read_table


def highest_inner_products(spark: SparkSession, store: str) -> DataFrame:
    """The 5 candidates with the highest inner product of quantised vectors, for every 50th vector."""
    vectors = read_table(spark, store, "embeddings").select(
        "vec_id", exact_search.quantise(F.col("embedding")).alias("embedding"))
    return exact_search.exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5).withColumn(
        "score", F.col("score").cast("long"))


def document_shards(spark: SparkSession, store: str) -> DataFrame:
    """Every document's place in 40 shards of equal bytes."""
    docs = read_table(spark, store, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return histogram_shards.shard_by_bytes(docs, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, store: str) -> DataFrame:
    """Licence labels of every document, and where the named licences stand."""
    docs = license_scan.scan_licenses(read_table(spark, store, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", "license.n_words", F.col("license.n_named").alias("n_base"), "license.first_word", "license.last_word",
        F.array_join("license.named_labels", ",").alias("base_labels"), F.array_join("license.labels", ",").alias("labels"),
        "license.score")


def page_articles(spark: SparkSession, store: str) -> DataFrame:
    """Main text of every web page."""
    pages = page_text.extract_main_text(read_table(spark, store, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def duplicate_components(spark: SparkSession, store: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(read_table(spark, store, "documents"), shingle_words=3, max_bits=3)


def similar_vectors(spark: SparkSession, store: str) -> DataFrame:
    """The 5 nearest vectors found by cosine for every 50th vector."""
    vectors = read_table(spark, store, "embeddings")
    return posting_search.nearest_by_cosine(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_languages(spark: SparkSession, store: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    docs = read_table(spark, store, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs, network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_tokens(spark: SparkSession, store: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text they decode to."""
    docs = read_table(spark, store, "documents").select("doc_id", "text")
    return bpe.token_digests(docs, bpe.read_tokenizer()).select("doc_id", "tokens.*")


def source_mix(spark: SparkSession, store: str) -> DataFrame:
    """Words that a weighted mix of the sources takes of every document."""
    return mixing.mix_sources(read_table(spark, store, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def ranked_documents(spark: SparkSession, store: str) -> DataFrame:
    """The 10 documents that match each benchmark item best by their words."""
    return lexical_search.rank_documents(read_table(spark, store, "documents"), read_table(spark, store, "benchmark"), k=10)


def linked_tokens(spark: SparkSession, store: str) -> DataFrame:
    """How two tokenizers' tokens overlap in every document."""
    return token_links.link_tokens(read_table(spark, store, "documents"))


def archived_pages(spark: SparkSession, store: str) -> DataFrame:
    """Every web page as it is read back from the archives that it was written to."""
    archives = stored(web_archives.write_archives(read_table(spark, store, "pages")), "web-archives")
    return web_archives.read_archives(archives)
