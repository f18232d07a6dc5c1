"""Corpus pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables.
All stages except the last preserve the input columns, regardless of their names. Every stage
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, when, zeroifnull

from gradfree.llm import jobs
from gradfree.llm.documents import temp_column_name
from gradfree.llm.minhash import MinHash, drop_near_duplicates
from gradfree.llm.mixing import mix_sources
from gradfree.llm.packing import pack_documents
from gradfree.llm.repeats import remove_repeats
from gradfree.llm.workspace import materialize, workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the ``labels`` table.

    Null and empty texts are kept. A very long text is dropped only if one of its passages is toxic.
    Scores depend only on the text, so duplicate rows are kept or dropped together, and ids may be
    null or non-unique.
    """
    score_col = temp_column_name("toxicity")
    scored_df = jobs.fit_production_toxicity_model(spark, sf_dir, docs).transform(
        docs, score_col
    )
    return scored_df.filter(col(score_col) < jobs.TOXICITY_THRESHOLD).drop(score_col)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the first per group.

    Texts are compared in full regardless of length, and exact duplicates resolve to the smallest
    id. Null and blank texts are kept, as are rows with a null id. Rows with the same id are kept or
    dropped together.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and drop documents that become empty.

    The first occurrence, ordered by id and then offset, is kept, even within one very long text.
    Texts that were already null or empty are kept, as are rows with a null id. Duplicate rows are
    not matched against each other and have the same passages removed.
    """
    was_empty = temp_column_name("was_empty")
    deduped_df = remove_repeats(
        docs.withColumn(was_empty, zeroifnull(octet_length("text")) == 0)
    )
    deduped_df = deduped_df.filter(col(was_empty) | (col("text") != ""))
    if "n_chars" in docs.columns:
        n_chars = when(col(was_empty), col("n_chars")).otherwise(length("text"))
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.drop(was_empty)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of the word count.

    A null source is treated as its own source, and a null or empty text counts as zero words. Rows
    with the same id, source and text count as one document. Very long texts are never truncated.
    """
    return mix_sources(docs, **jobs.MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks, with their ids, into training sequences.

    Every row is packed, including those with a null or duplicate id. Duplicates go to different
    sequences where possible. A null or empty text produces only the EOS token, and a very long text
    spans multiple sequences.
    """
    return pack_documents(docs, jobs.production_packing_config())


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing each stage's output."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with workspace(spark, "pipeline") as scratch:
        for _, stage in preprocessing_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "sequences")
