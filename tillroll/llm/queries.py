"""The operators over a folder of Parquet tables.

Each function takes a session and the folder and returns the operator's whole
result, for all rows of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (chunked_bpe, embedding_dedup, html_extraction, language_id, ngram_join, packing,
                          source_mixing, toxicity, url_trust, vector_graph)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, searched among all."""
    embeddings = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    index, shards = vector_graph.build_index(embeddings)
    return vector_graph.nearest(embeddings.where("vec_id % 20 = 0"), index, shards, 20)


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_extraction.extract_main_text(_table(spark, folder, "pages"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with the ones kept from training marked."""
    return language_id.identify_languages(_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    return chunked_bpe.encoding_digests(_table(spark, folder, "documents"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return embedding_dedup.near_duplicates(_table(spark, folder, "embeddings"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    documents = _table(spark, folder, "documents")
    return toxicity.score_toxicity(documents, toxicity.train(documents, _table(spark, folder, "labels")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return url_trust.judge_pages(_table(spark, folder, "pages"))


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of sources takes from every document."""
    return source_mixing.take_words(_table(spark, folder, "documents"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences."""
    pieces = packing.pack(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"),
                         F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
