"""Jobs that run the operators with production settings on a directory of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns an operator's result for every row. Text is reported
as sizes and digests, so runs are cheap to store and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    crc32,
    length,
    lit,
    sha2,
    zeroifnull,
)

from gradfree.llm.bit_slices import build_index, search_index
from gradfree.llm.documents import quantise_embedding, utf8
from gradfree.llm.embeddings import near_duplicate_vectors
from gradfree.llm.minhash import MinHash, near_duplicate_classes
from gradfree.llm.mixing import plan_mixture
from gradfree.llm.packing import PackingConfig, pack_documents
from gradfree.llm.repeats import repeated_spans, remove_spans
from gradfree.llm.sharding import assign_shards
from gradfree.llm.spotsigs import similar_prose_classes
from gradfree.llm.tokens import tokenizer_file
from gradfree.llm.toxicity import ToxicityModel, fit_toxicity
from gradfree.sources.tables import spread

TOXICITY_THRESHOLD = 0.7
MIXTURE = {"weights": (3, 1, 2), "budget": 1.5, "max_copies": 2}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def production_packing_config(tokenizer_dir: str | None = None) -> PackingConfig:
    """Return the config for 4,096-token sequences, with id 2 as the end-of-document token."""
    return PackingConfig(
        tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=2, window=4096
    )


def is_held_out() -> Column:
    """Flag the third of documents whose labels are held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_production_toxicity_model(
    spark: SparkSession, data_dir: str, docs: DataFrame
) -> ToxicityModel:
    """Train the toxicity classifier on labelled documents, excluding the holdout set."""
    return fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by 3-word shingles, at a similarity threshold of 0.85."""
    return near_duplicate_classes(_read_documents(spark, data_dir), MinHash(3, 0.85))


def similar_prose_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with similar prose by spot signatures, at a similarity threshold of 0.8."""
    return similar_prose_classes(_read_documents(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count ``taken`` from each document for a mixture 1.5x the corpus size."""
    plan = plan_mixture(read_corpus_table(spark, data_dir, "documents"), **MIXTURE)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def balanced_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by byte size."""
    content = utf8(col("text"))
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content) + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    assignments = assign_shards(docs, n_shards, size="size")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return every document chunk with its position in the packed training sequences."""
    config = production_packing_config(tokenizer_dir)
    chunks = pack_documents(_read_documents(spark, data_dir), config, with_ids=False)
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    scored = fit_production_toxicity_model(spark, data_dir, docs).transform(
        docs, keep_text=False
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 100 bytes.

    Returns each document's removal counts and a digest of its remaining text.
    """
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    content = utf8(col("text"))
    spans = col("spans")
    n_removed = aggregate(spans, lit(0), lambda acc, span: acc + span.stop - span.start)
    return docs.join(repeated_spans(docs), "doc_id", "left").select(
        "doc_id",
        length(content).cast("long").alias("n_bytes"),
        zeroifnull(n_removed).cast("long").alias("n_removed"),
        zeroifnull(array_size(spans)).cast("long").alias("n_spans"),
        sha2(remove_spans(content, spans), 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and near-duplicate cluster at cosine similarity >= 0.9."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for every 100th id.

    Embeddings are quantised in steps of 1/1024.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vector = quantise_embedding(col("embedding"), 1024).alias("vector")
    queries = embeddings.filter("vec_id % 100 = 0").select(
        col("vec_id").alias("query_id"), vector
    )
    return search_index(
        build_index(spread(embeddings).select("vec_id", vector)), queries, k=10
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"))
