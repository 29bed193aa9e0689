"""Five-stage pipeline that turns raw documents into packed training sequences.

Toxicity filtering runs first, so that deduplication never drops a clean line or document in favour of
a toxic one. Duplicate lines and near-duplicate documents are then removed, sources are resampled to
their target weights, and the result is tokenised and packed.

Each stage takes a Spark session, the previous stage's output, and the input directory. All but the
last return the ``documents`` schema and drop any extra columns. Nulls pass through unless a stage
documents otherwise, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, zeroifnull

from auditloom.llm.jobs import SOURCE_WEIGHTS, TOXICITY_THRESHOLD
from auditloom.llm.lines import dedup_lines
from auditloom.llm.minhash import drop_near_duplicates
from auditloom.llm.mixing import mix_sources, materialise_mix
from auditloom.llm.packing import tokenize_and_chunk, pack_sequences
from auditloom.llm.steps import stored_step
from auditloom.llm.toxicity import train_toxicity
from auditloom.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Keep null and empty texts."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    has_no_text = zeroifnull(length("text")) == 0
    return (
        model.score(docs)
        .filter((col("score") < TOXICITY_THRESHOLD) | has_no_text)
        .select(DOCUMENT_COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines and drop documents whose lines were all removed."""
    deduped_df = dedup_lines(docs.select(DOCUMENT_COLUMNS))
    return _recompute_n_chars(deduped_df.filter("n_removed = 0 OR n_removed < n_lines"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one document per near-duplicate group, choosing the smallest id."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return _recompute_n_chars(
        materialise_mix(mix_sources(docs, SOURCE_WEIGHTS, carry=DOCUMENT_COLUMNS))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a packed sequence."""
    packed_df = pack_sequences(tokenize_and_chunk(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stored_step(partial(apply_stage, spark))(docs, sf_dir)
    return docs
