"""Find near-duplicate documents by LSH banding over SetSketch registers of their word shingles.

1. Sketch every document in one scan and merge documents with identical shingle sets.
2. Bucket documents that match on a band of registers.
3. Within each bucket, use the joint estimate to prune pairs that only share some boilerplate. The
   remaining connected components are the candidate clusters.
4. Compare the full shingle sets within each cluster and keep only the verified links.

Skewed buckets and clusters with thousands of members are first regrouped by their rare shingles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    substring,
    xxhash64,
)

from parcel_ledger.llm.arrays import (
    group_indices,
    ranges,
    run_bounds,
    union_components,
    window_hashes,
)
from parcel_ledger.llm.crowds import split_skewed_groups
from parcel_ledger.llm.frames import broadcast_if_small, stored, use_small_batches
from parcel_ledger.llm.linking import (
    components,
    link_within_groups,
    drop_singleton_groups,
)
from parcel_ledger.llm.set_sketch import REGISTER_TYPE, JointEstimate, sketch
from parcel_ledger.llm.texts import iter_text_chunks
from parcel_ledger.operators.combine import join_group_summary
from parcel_ledger.sources.scratch import storing_only_the_result

_BAND_REGISTERS = 6
# Number of sketch pairs, and of a cluster's shingles, that a task processes per batch.
_PAIR_BATCH_SIZE = 1 << 15
_SHINGLE_BATCH_SIZE = 1 << 12


def _shingle_sets(
    column: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated sorted shingle hash sets and their sizes for each chunk of texts."""
    for _, texts in iter_text_chunks(column, fold_case=True):
        starts, ends = texts.words()
        counts = texts.count(starts)
        # Zero-pad each text's words so that a short text still produces one full shingle.
        offsets = np.cumsum(counts + width) - counts - width
        word_hashes = np.zeros(len(starts) + width * len(texts), np.uint64)
        word_hashes[ranges(offsets, counts)] = texts.hashes(starts, ends)
        sizes = np.maximum(counts - width + 1, counts > 0)
        shingles = window_hashes(word_hashes, width)[ranges(offsets, sizes)]
        text_indices = group_indices(sizes)
        for text_shingles in _split_sets(shingles, sizes):
            text_shingles.sort()
        unique_indices = run_bounds(shingles, text_indices)[:-1]
        yield shingles[unique_indices], np.bincount(
            text_indices[unique_indices], minlength=len(texts)
        )


def _split_sets(shingles: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    return [
        shingles[start:end] for start, end in pairwise([0, *np.cumsum(sizes).tolist()])
    ]


def _build_sketches(documents: DataFrame, width: int, n_registers: int) -> DataFrame:
    @arrow_udf("size long, digest binary, registers binary")
    def sketch_texts(column: pa.Array) -> pa.Array:
        sizes, digests, sketches = [], [], []
        for shingles, counts in _shingle_sets(column, width):
            sizes += counts.tolist()
            digests += [
                hashlib.sha256(hashes).digest()
                for hashes in _split_sets(shingles, counts)
            ]
            sketches += [row.tobytes() for row in sketch(shingles, counts, n_registers)]
        fields = {"size": sizes, "digest": digests, "registers": sketches}
        return pa.record_batch(fields).to_struct_array()

    sketched = documents.select(col("doc_id").cast("long"), sketch_texts("text")).toDF(
        "id", "set"
    )
    return stored(sketched.select("id", "set.*"))


def _build_full_shingle_sets(
    documents: DataFrame, width: int, ids: DataFrame
) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_shingles(column: pa.Array) -> pa.Array:
        values, sizes = map(np.concatenate, zip(*_shingle_sets(column, width)))
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(sizes)), values.view(np.int64)
        )

    texts = documents.select(col("doc_id").cast("long").alias("id"), "text")
    selected_texts = texts.join(broadcast_if_small(ids), "id", "left_semi")
    return stored(
        selected_texts.select(
            "id", compute_shingles("text").alias("shingles")
        ).distinct()
    )


def _connect_by_estimate(
    rows: pa.RecordBatch, bounds: np.ndarray, threshold: Fraction, risk: float
) -> np.ndarray:
    """Compare sketches at increasing row offsets in each group, skipping connected pairs."""
    sizes = rows["size"].to_numpy()
    registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), REGISTER_TYPE)
    registers = registers.reshape(len(rows), -1)
    roots = np.arange(len(rows))
    n_following = np.repeat(bounds[1:], np.diff(bounds)) - roots - 1

    def are_candidates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # Prefilter by Hoeffding's bound and size ratio so that most pairs skip the likelihood test.
        match_rate = (registers[left] == registers[right]).mean(axis=1)
        is_candidate = match_rate >= threshold - math.sqrt(
            -math.log(risk) / (2 * registers.shape[1])
        )
        is_candidate &= _meets_threshold(
            *np.sort([sizes[left], sizes[right]], axis=0), threshold
        )
        left = left[is_candidate]
        right = right[is_candidate]
        estimate = JointEstimate(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        is_candidate[np.flatnonzero(is_candidate)] = estimate.may_reach(
            float(threshold), risk
        )
        return is_candidate

    offset = 0
    while len(active := np.flatnonzero(n_following > offset)):
        step = min(offset + 1, _PAIR_BATCH_SIZE // len(active) + 1)
        counts = np.minimum(n_following[active] - offset, step)
        pairs = np.stack(
            [np.repeat(active, counts), ranges(active + offset + 1, counts)]
        )
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
        union_components(roots, *pairs[:, are_candidates(*pairs)])
        offset += step
    return roots


def _connect_exactly(
    rows: pa.RecordBatch, bounds: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Link each group's sets by exact Jaccard similarity, using an incidence matrix product."""
    roots = np.arange(len(rows))
    for start, end in pairwise(bounds.tolist()):
        sets = rows["shingles"][start:end]
        sizes = sets.value_lengths().to_numpy()
        shingles = sets.flatten().to_numpy()
        order = np.argsort(shingles, kind="stable")
        doc_freqs = np.diff(run_bounds(shingles[order]))
        # Shingles found in only one set or in every set need no matrix column.
        needs_column = (doc_freqs > 1) & (doc_freqs < len(sets))
        overlap = np.full(
            (len(sets), len(sets)), np.count_nonzero(doc_freqs == len(sets))
        )
        row_idx = group_indices(sizes)[order[np.repeat(needs_column, doc_freqs)]]
        col_idx = group_indices(doc_freqs[needs_column])
        for low, high in pairwise(run_bounds(col_idx // _SHINGLE_BATCH_SIZE)):
            incidence = np.zeros(
                (len(sets), col_idx[high - 1] - col_idx[low] + 1), np.float32
            )
            incidence[row_idx[low:high], col_idx[low:high] - col_idx[low]] = 1
            overlap += (incidence @ incidence.T).astype(np.int64)
        local_roots = np.arange(len(sets))
        union_components(
            local_roots,
            *np.nonzero(
                _meets_threshold(overlap, sizes + sizes[:, None] - overlap, threshold)
            ),
        )
        roots[start:end] = start + local_roots
    return roots


def _meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _build_lsh_buckets(sets: DataFrame, n_bands: int) -> DataFrame:
    """Group sets that match on a band of registers into LSH buckets."""
    band_bytes = _BAND_REGISTERS * REGISTER_TYPE.itemsize
    band = substring("registers", col("band") * band_bytes + 1, band_bytes)
    buckets = sets.withColumn("band", explode(lit(list(range(n_bands))))).select(
        xxhash64("band", band).alias("group"),
        "id",
        lit(n_bands * band_bytes).alias("bytes"),
    )
    return drop_singleton_groups(buckets)


def _build_clusters(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Group sets by the connected components of ``links``."""
    roots = components(links)
    members = roots.union(roots.select("root", "root").distinct()).toDF("id", "group")
    return drop_singleton_groups(
        members.join(sets.select("id", (8 * col("size")).alias("bytes")), "id")
    )


@storing_only_the_result
def near_duplicate_classes(
    documents: DataFrame,
    *,
    similarity: float = 0.8,
    shingle_words: int = 5,
    risk: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each text becomes a set of 64-bit hashes of its ``shingle_words``-word shingles, with ASCII
    letters lowercased. A shorter text forms a single shingle. Two documents are linked if the
    Jaccard similarity of their full sets is at least ``similarity``. ``component_id`` is the
    smallest id in the connected component, and that document is marked ``kept``. There are no false
    positives. Each sketch test has a false negative rate below ``risk`` right at the threshold.

    Texts that are null or have no words are never linked. Neither are rows with a null id, which
    get a null component and are kept. Rows that share an id are treated as one document with the
    union of their links.
    """
    if not 0.5 <= similarity <= 1:
        raise ValueError("similarity must be between 0.5 and 1")
    threshold = Fraction(similarity).limit_denominator(10_000)
    band_miss_rate = max(1 - similarity**_BAND_REGISTERS, risk)
    n_bands = math.ceil(math.log(risk) / math.log(band_miss_rate))

    use_small_batches(documents)
    sketches = _build_sketches(documents, shingle_words, n_bands * _BAND_REGISTERS)
    linkable = sketches.filter(col("id").isNotNull() & (col("size") > 0))
    sets = stored(
        linkable.groupBy("digest", "size", "registers").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    duplicate_sets = sets.filter(col("copies") > 1).select(
        "digest", col("id").alias("root"), "copies"
    )
    exact_duplicates = join_group_summary(
        linkable, duplicate_sets, ["digest"], group_size="copies", spread_by="id"
    )

    build_full_sets = partial(_build_full_shingle_sets, documents, shingle_words)
    connect_by_estimate = partial(_connect_by_estimate, threshold=threshold, risk=risk)
    connect_exactly = partial(_connect_exactly, threshold=threshold)
    buckets = split_skewed_groups(
        _build_lsh_buckets(sets, n_bands), build_full_sets, threshold
    )
    candidate_links = link_within_groups(
        buckets, sets.select("id", "size", "registers"), connect_by_estimate
    )
    clusters = split_skewed_groups(
        _build_clusters(sets, candidate_links), build_full_sets, threshold
    )
    verified_links = link_within_groups(
        clusters, build_full_sets(clusters.select("id")), connect_exactly
    )

    roots = components(verified_links.union(exact_duplicates.select("id", "root")))
    return sketches.join(roots, "id", "left").select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        coalesce("root", "id").alias("component_id"),
        isnull("root").alias("kept"),
    )


def deduplicate_by_cluster(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``clusters``, with all their columns.

    For duplicate ids, the row whose text sorts first is kept. All rows with a null id are kept.
    """
    duplicate_ids = stored(
        clusters.filter(isnotnull("doc_id"))
        .groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return documents.join(ids, documents["doc_id"] == ids["doc_id"], how)

    unique_documents = filter_by_ids(duplicate_ids, "left_anti")
    kept_duplicate_ids = duplicate_ids.filter("kept")
    if kept_duplicate_ids.isEmpty():
        return unique_documents
    first_row = min_by(struct("*"), coalesce("text", lit(""))).alias("row")
    deduplicated = (
        filter_by_ids(kept_duplicate_ids, "left_semi").groupBy("doc_id").agg(first_row)
    )
    return unique_documents.union(deduplicated.select("row.*"))
