"""From raw documents to token ids: language, near-duplicates, source mix, encoding.

Each stage takes what the one before it kept.  The first one numbers the rows, as
ids of documents can be null or repeated; the numbers are written with its result,
and later stages tell rows apart by them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm import bpe, language, mixing, simhash
from casewise.session import cut_lineage, scratch_path

#: A document below this probability of its best language is rejected.
LEAST_LANGUAGE_SCORE = 0.3
#: Number of a row, the same in every read.
ROW = "row_key"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row; one that is not there yet is stored before use."""
    return docs if ROW in docs.columns else cut_lineage(docs.withColumn(ROW, F.monotonically_increasing_id()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; those without letters go."""
    found = language.identify_languages(docs, language.fit_languages(docs))
    kept = found.where(f"lang_pred <> '{language.UNDETERMINED}' and lang_score >= {LEAST_LANGUAGE_SCORE}").select(*docs.columns)
    return kept.withColumn(ROW, F.monotonically_increasing_id())


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of near-duplicates: the one with the smallest id, null last."""
    docs = numbered(docs)
    # Compared field by field, so the row number only decides between equal ids.
    ranked = docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW).alias("place"), "text")
    groups = simhash.near_duplicates(ranked, shingle_words=3, max_bits=3, id_col="place")
    first = groups.where(f"place.{ROW} = component_id.{ROW}").select(f"place.{ROW}")
    return docs.join(first, ROW, "left_semi").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    docs = numbered(docs)
    # A row taken twice shares its number, so the result has none.
    return mixing.mixed_documents(docs, mixing.mix_sources(docs, row_col=ROW), id_col=ROW).drop(ROW)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as token ids."""
    return bpe.encode_texts(docs, bpe.read_tokenizer()).select("doc_id", "lang", "source", "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("identify languages", keep_known_languages),
    ("remove near-duplicates", keep_one_of_near_duplicates),
    ("mix sources", mix_by_source),
    ("encode tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a store; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
