"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All but
the last preserve their input columns, regardless of column names. Every stage processes full
texts of any length and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from parcel_ledger.llm.frames import nest_columns, stored, unnest_columns
from parcel_ledger.llm.mixing import resample_documents
from parcel_ledger.llm.near_dedup import deduplicate_by_cluster, near_duplicate_classes
from parcel_ledger.llm.queries import (
    score_quality_from_labels,
    mix_for_training,
    pack_for_training,
    read_corpus_table,
)
from parcel_ledger.llm.secret_scan import redact_secrets
from parcel_ledger.sources.scratch import scratch_scope


def _select_visible_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Expose only the given columns, nesting the row so an operator cannot overwrite the others."""
    return nest_columns(docs, **{name: col(name) for name in column_names})


def filter_quality(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike the positive examples in ``labels``.

    Null and empty texts are dropped. Only the text is scored, so duplicates get the same result.
    """
    labels = read_corpus_table(spark, corpus_dir, "labels")
    return unnest_columns(
        score_quality_from_labels(
            _select_visible_columns(docs, "doc_id", "text"), labels
        ).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the smallest id per cluster.

    Texts without words and rows with a null id are all kept. Rows sharing an id are deduplicated.
    """
    return deduplicate_by_cluster(docs, near_duplicate_classes(docs, similarity=0.8))


def redact_credentials(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Replace each secret with a redaction marker, keeping every document.

    ``n_chars`` is updated for redacted texts. Other rows, even nulls and duplicates, are unchanged.
    """
    redacted = redact_secrets(_select_visible_columns(docs, "text"))
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        length = when(size("secrets") > 0, F.length("text")).otherwise(
            columns["n_chars"]
        )
        columns["n_chars"] = length
    return redacted.select(*[value.alias(name) for name, value in columns.items()])


def mix_to_weights(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to approximate each source's target weight.

    A null source forms its own group, and duplicate rows are all counted. Texts without words
    contribute nothing to the mix and are dropped.
    """
    return unnest_columns(
        resample_documents(
            mix_for_training(_select_visible_columns(docs, "doc_id", "source", "text"))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a packed sequence.

    Upsampled rows are packed once per copy. A null or empty text becomes a single end token.
    """
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_credentials),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table.

    Each stage's output is written to shared storage and read back. Only the last is retained.
    """
    docs = read_corpus_table(spark, corpus_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_scope() as keep:
        for stage in intermediate_stages:
            docs = stored(stage(spark, docs, corpus_dir))
        return stored(final_stage(spark, docs, corpus_dir), keep)
