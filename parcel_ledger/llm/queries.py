"""Queries that run each corpus operator on a full table in a folder, with production settings.

The operators return texts; these queries return reports of ids, counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    transform,
)

from parcel_ledger.llm.embedding_dedup import link_embeddings
from parcel_ledger.llm.frames import stored
from parcel_ledger.llm.main_text import extract_main_text
from parcel_ledger.llm.mixing import cyclic_weights, mix_sources, word_count
from parcel_ledger.llm.near_dedup import near_duplicate_classes
from parcel_ledger.llm.packing import pack_documents
from parcel_ledger.llm.quality import fit_log_ratios, score_quality
from parcel_ledger.llm.secret_scan import PATTERN_KINDS, find_secrets
from parcel_ledger.llm.sentence_dedup import remove_repeated_sentences
from parcel_ledger.llm.suffix_dedup import remove_repeated_bytes
from parcel_ledger.sources.filesystem import escape_glob
from parcel_ledger.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from ``folder`` without enforcing a schema."""
    return spark.read.parquet(escape_glob(table_path(folder, name)))


def pack_for_training(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences. The folder defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return pack_documents(documents, tokenizer_path, capacity=2048, end_id=0)


def score_quality_from_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score quality, using documents labelled as good and not as toxic for the trusted set."""
    trusted = labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    return score_quality(documents, fit_log_ratios(documents, trusted))


def mix_for_training(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Mix sources to 150% of the corpus size, cycling weights 3, 1, 2, with at most two epochs."""
    weights = cyclic_weights(documents, [3, 1, 2])
    return mix_sources(documents, weights, budget=1.5, max_epochs=2, size=size)


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def _removed_counts() -> list[Column]:
    total = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return [total.alias("n_removed"), F.size("removed").cast("long").alias("n_spans")]


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Report each piece's position in the packed sequences and a checksum of its token ids."""
    pieces = pack_for_training(_texts(spark, folder))
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each embedding's links and connected component at cosine similarity >= 0.95."""
    return link_embeddings(
        read_corpus_table(spark, folder, "embeddings"), min_cosine=0.95
    )


def sentence_span_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text with duplicate sentence spans removed, and the number of bytes removed."""
    deduplicated = remove_repeated_sentences(_texts(spark, folder))
    return deduplicated.select("doc_id", *_removed_counts(), "text")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``; count and hash the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return find_secrets(_texts(spark, folder)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes; report counts and a digest of the kept bytes."""
    deduplicated = remove_repeated_bytes(_texts(spark, folder), min_length=100)
    return deduplicated.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        *_removed_counts(),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics, similarity to trusted text and pass/fail flags."""
    scored = score_quality_from_labels(
        _texts(spark, folder), read_corpus_table(spark, folder, "labels")
    )
    return scored.select(*scored.drop("text", "score").columns, "score")


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's sampled word count in the training mix and its source's target."""
    documents = read_corpus_table(spark, folder, "documents")
    document_sizes = stored(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed = mix_for_training(document_sizes, col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def set_sketch_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's component at Jaccard similarity >= 0.85 on five-word shingles."""
    return near_duplicate_classes(_texts(spark, folder), similarity=0.85)


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
