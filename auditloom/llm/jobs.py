"""Jobs that run the corpus operators with production settings on the tables in an input directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Each job reads its table in full.
See each operator for how it handles nulls, ties and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, size

from auditloom.llm.ball_tree import exact_top_k
from auditloom.llm.class_lm import score_texts, train_class_model
from auditloom.llm.graph_index import build_index, search_index
from auditloom.llm.lines import dedup_lines
from auditloom.llm.main_text import extract_main_text
from auditloom.llm.minhash import find_near_duplicate_groups
from auditloom.llm.mixing import mix_sources
from auditloom.llm.packing import tokenize_and_chunk, pack_sequences
from auditloom.llm.passages import remove_repeated_passages
from auditloom.llm.steps import in_fold
from auditloom.llm.toxicity import train_toxicity
from auditloom.sources.tables import read_table

TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class bigram model trained on six of seven folds.

    ``score`` and the unigram ``base_score`` are log10 probabilities; compare them on ``held_out`` rows.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = train_class_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the first in each group as kept."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats passages of 50+ bytes from an earlier one, and hash the rest."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within one character edit of an earlier line from every document."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained on the labels from three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the packing of all documents into 1,024-token sequences, with a checksum per chunk."""
    chunks = tokenize_and_chunk(read_table(spark, data_dir, "documents"))
    packed = pack_sequences(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 neighbours of every 20th embedding, by inner product after quantisation."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return exact_top_k(embeddings, _sample_queries(embeddings), NUM_NEIGHBOURS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample per document, with source weights 5, 2 and 1 assigned round-robin."""
    mixed = mix_sources(
        read_table(spark, data_dir, "documents"),
        SOURCE_WEIGHTS,
        carry=["doc_id", "source"],
    )
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours of every 20th embedding, using a graph index of all embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), _sample_queries(embeddings), NUM_NEIGHBOURS
    )


def _sample_queries(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
