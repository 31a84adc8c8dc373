"""Exact substring deduplication: remove all repeated passages from a corpus using suffix arrays.

A *window* is any ``min_length`` consecutive bytes of a text. Its *anchor* (minimizer) is the minimum hash
of its byte n-grams, so identical windows have the same anchor regardless of position. Consecutive windows
with the same anchor form a *segment*. Segments can therefore be hash-partitioned by anchor into small
blocks, and each block's suffix array finds all repeats of its windows.

Segments are shuffled as positions and digests. Bytes are fetched only for repeated anchors, and only once
per distinct segment. A skewed anchor with many distinct segments, such as one from a line shared by a third
of the corpus, is split by re-anchoring those segments on longer n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_validate_utf8,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from chalkline.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    find_runs,
    sorted_distinct,
    unpack_column,
)
from chalkline.llm.dedup.suffix_array import lcp_array, suffix_array
from chalkline.llm.hashing import SpanHasher
from chalkline.llm.tasks import (
    SLICE_BYTES,
    slice_batches,
    materialize_and_clean_shuffles,
)
from chalkline.operators.keyed import join_lookup, with_group_stats

MIN_LENGTH = 400
# Target average block size, and the maximum number of distinct segments per anchor in a block.
BLOCK_BYTES, ANCHOR_SEGMENTS = 1 << 18, 2048

_DIGEST_BYTES = 16
_ESCAPES = (("\x01", "\x01a"), ("\ufffd", "\x01b"))
_SEGMENT_SCHEMA = (
    "text_id binary, start int, length int, anchor long, digest binary, recurs boolean"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    block_bytes: int = BLOCK_BYTES,
    anchor_segments: int = ANCHOR_SEGMENTS,
) -> DataFrame:
    """Remove every passage of at least ``min_length`` bytes that is repeated within or across documents.

    Returns each input row as a ``document`` struct, with its UTF-8 length ``n_bytes``, the maximal removed
    ``spans`` (``start``, ``end``) and the remaining byte chunks in ``kept``. All occurrences are removed,
    including the first, and matches never cross document boundaries. Null text is treated as empty.
    Duplicate rows count as repeats of each other, and ``doc_id`` may be null.
    """
    if min_length < 1:
        raise ValueError(f"A passage has at least one byte, not {min_length}.")
    row_key = concat(
        _encode_utf8(col("doc_id").cast("string")), lit(b":"), _encode_utf8(col("text"))
    )
    text_id = substring(unhex(sha2(row_key, 256)), 1, _DIGEST_BYTES)
    keyed_docs = docs.select(struct("*").alias("document"), text_id.alias("text_id"))
    data = _encode_utf8(col("document.text"))
    anchor_lengths = sorted(
        {max(min_length // 4, 1), min_length - min_length // 10, min_length}
    )
    spans = _find_repeated_spans(
        keyed_docs.select("text_id", data.alias("data")),
        min_length,
        anchor_lengths,
        block_bytes,
        anchor_segments,
    )
    docs_with_spans = join_lookup(keyed_docs, _merge_spans(spans), ["text_id"])
    docs_with_spans = docs_with_spans.withColumns(
        {"spans": coalesce("spans", array()), "data": data}
    )
    retained_chunks = _remove_spans(col("data"), col("spans"))
    return docs_with_spans.select(
        "document",
        length("data").cast("long").alias("n_bytes"),
        "spans",
        retained_chunks.alias("kept"),
    )


def strip_repeated_passages(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``docs`` with repeated passages removed from ``text``, updating ``n_chars`` if present.

    Characters split by a span boundary are also removed, and documents left with only whitespace are dropped.
    Documents with no repeated passages, including those with null or empty text, are returned unchanged.
    """
    has_repeats = size("spans") > 0
    docs_with_spans = remove_repeated_passages(docs, min_length)
    docs_with_spans = docs_with_spans.withColumn(
        "rest", when(has_repeats, array_join(transform("kept", _decode_valid_utf8), ""))
    )
    stripped_doc = col("document").withField("text", col("rest"))
    if "n_chars" in docs.columns:
        stripped_doc = stripped_doc.withField(
            "n_chars", length("rest").cast(docs.schema["n_chars"].dataType)
        )
    document = (
        when(has_repeats, stripped_doc).otherwise(col("document")).alias("document")
    )
    return (
        docs_with_spans.filter(~has_repeats | col("rest").rlike(r"\S"))
        .select(document)
        .select("document.*")
    )


def _encode_utf8(text: Column) -> Column:
    return coalesce(text.cast("string").cast("binary"), lit(b""))


def _decode_valid_utf8(data: Column) -> Column:
    """Decode UTF-8, dropping invalid bytes. Spark replaces those with U+FFFD, so existing U+FFFD is escaped first."""
    text = data.cast("string")
    for char, escaped in _ESCAPES:
        text = replace(text, lit(char), lit(escaped))
    text = replace(make_valid_utf8(text), lit("\ufffd"))
    for char, escaped in reversed(_ESCAPES):
        text = replace(text, lit(escaped), lit(char))
    return coalesce(try_validate_utf8(data.cast("string")), text)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the byte chunks before, between and after ``spans``, which must be sorted."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    return zip_with(
        starts, ends, lambda start, end: substring(data, start + 1, end - start)
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted array per text."""
    window_spec = Window.partitionBy("text_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.distinct().withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    return (
        flagged_spans.withColumn("run", count_if("opens").over(window_spec))
        .groupBy("text_id", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("text_id")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _find_repeated_spans(
    texts: DataFrame,
    min_length: int,
    anchor_lengths: Sequence[int],
    block_bytes: int,
    anchor_segments: int,
) -> DataFrame:
    """Return spans (``text_id``, ``start``, ``end``) that together cover exactly the repeated windows in ``texts``."""
    anchor_length, *remaining_lengths = anchor_lengths
    chunks = _split_into_chunks(texts, min_length)
    segments = materialize_and_clean_shuffles(
        chunks.mapInArrow(
            lambda batches: _split_into_segments(batches, min_length, anchor_length),
            _SEGMENT_SCHEMA,
        )
    )
    anchor_flags = segments.groupBy("anchor").agg(
        ((count("*") > 1) | bool_or("recurs")).alias("shared")
    )
    candidates = materialize_and_clean_shuffles(
        join_lookup(
            segments.drop("recurs"),
            anchor_flags.filter("shared").select("anchor"),
            ["anchor"],
            "left_semi",
        )
    )

    first_occurrence = F.min(struct("text_id", "start", "length")).alias("first")
    distinct_segments = candidates.groupBy("anchor", "digest").agg(
        count("*").alias("copies"), first_occurrence
    )
    distinct_segments = with_group_stats(
        distinct_segments,
        ["anchor"],
        crowded=(count("*") > anchor_segments) & lit(bool(remaining_lengths)),
    )
    fetch_request = struct(
        "first.start", "first.length", "anchor", "digest", "copies", "crowded"
    )
    fetch_requests = distinct_segments.groupBy("first.text_id").agg(
        collect_list(fetch_request).alias("requests")
    )
    fetched_segments = transform(
        "requests",
        lambda req: req.withField("data", substring("data", req.start + 1, req.length)),
    )
    distinct_segments = materialize_and_clean_shuffles(
        join_lookup(texts, fetch_requests, ["text_id"], "inner")
        .select(inline(fetched_segments))
        .drop("start")
        .distinct()
    )

    n_bytes, has_skew = distinct_segments.agg(
        F.sum("length"), bool_or("crowded")
    ).first()
    block_id = pmod(xxhash64("anchor"), lit((n_bytes or 0) // block_bytes + 1)).alias(
        "block"
    )
    repeated_spans = (
        distinct_segments.filter(~col("crowded"))
        .select(block_id, "digest", "copies", "data")
        .groupBy("block")
        .applyInArrow(
            lambda table: _find_repeats_in_block(table, min_length),
            "digest binary, low int, high int",
        )
    )
    if has_skew:
        skewed_segments = distinct_segments.filter("crowded")
        duplicate_spans = skewed_segments.filter(col("copies") > 1).select(
            "digest", lit(0), "length"
        )
        segment_texts = skewed_segments.select(col("digest").alias("text_id"), "data")
        repeated_spans = repeated_spans.union(duplicate_spans).union(
            _find_repeated_spans(
                segment_texts,
                min_length,
                remaining_lengths,
                block_bytes,
                anchor_segments,
            )
        )
    return join_lookup(candidates, repeated_spans, ["digest"], "inner").select(
        "text_id",
        (col("start") + col("low")).alias("start"),
        (col("start") + col("high")).alias("end"),
    )


def _split_into_chunks(texts: DataFrame, min_length: int) -> DataFrame:
    """Split texts into bounded, overlapping chunks at ``origin`` offsets. Each window is in exactly one chunk."""
    chunk_offsets = sequence(lit(0), length("data") - min_length, lit(SLICE_BYTES))
    chunks = texts.withColumn(
        "origin", explode(when(length("data") >= min_length, chunk_offsets))
    )
    return chunks.withColumn(
        "data", substring("data", col("origin") + 1, SLICE_BYTES + min_length - 1)
    )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], min_length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments of at most ``min_length`` windows. Each window is in exactly one segment."""
    hasher = SpanHasher()
    for batch in slice_batches(batches, "data"):
        data, sizes = unpack_column(batch["data"], np.uint8)
        offsets = lengths_to_offsets(sizes)
        stops = offsets[:-1] + np.maximum(sizes - min_length + 1, 0)
        hashes = hasher.spans(
            data, slice(len(data) - anchor_length + 1), slice(anchor_length, None)
        )
        anchors = _sliding_minimum(hashes, min_length - anchor_length + 1)
        boundaries = sorted_distinct(
            np.concatenate([np.flatnonzero(run_start_mask(anchors)), offsets, stops])
        )
        row_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        segments_per_run = np.where(
            boundaries[:-1] < stops[row_indices],
            -(-np.diff(boundaries) // min_length),
            0,
        )
        run_ids = parent_indices(segments_per_run)
        starts = boundaries[run_ids] + concat_ranges(0, segments_per_run) * min_length
        ends = np.minimum(starts + min_length, boundaries[run_ids + 1]) + min_length - 1
        view = memoryview(data)
        digests = [
            sha256(view[start:end]).digest()[:_DIGEST_BYTES]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                "text_id": batch["text_id"].take(row_indices[run_ids]),
                "start": (
                    starts
                    + (batch["origin"].to_numpy() - offsets[:-1])[row_indices[run_ids]]
                ).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
                "digest": pa.array(digests, pa.binary()),
                "recurs": _recurring_anchor_mask(anchors[starts], hashes, min_length),
            }
        )


def _recurring_anchor_mask(
    anchors: np.ndarray, hashes: np.ndarray, distance: int
) -> np.ndarray:
    """Flag anchors that recur within ``distance``, since a single segment may then contain duplicate windows."""
    positions = np.flatnonzero(hashes <= anchors.max())
    positions = positions[np.argsort(hashes[positions], kind="stable")]
    is_recurring = ~run_start_mask(hashes[positions])[1:] & (
        np.diff(positions) < distance
    )
    return np.isin(anchors, hashes[positions[1:][is_recurring]])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_repeats_in_block(block: pa.Table, min_length: int) -> pa.Table:
    """Return the segment-relative byte range (``low``, ``high``) covered by each run of repeated windows.

    Identical windows are adjacent in the suffix array. Windows that cross a segment boundary are ignored.
    """
    data, sizes = unpack_column(block["data"], np.uint8)
    suffix_order = suffix_array(data)
    in_bounds = concat_ranges(0, sizes) <= np.repeat(sizes - min_length, sizes)
    occurrences = (np.repeat(block["copies"].to_numpy(), sizes) * in_bounds)[
        suffix_order
    ]
    window_ids = np.cumsum(lcp_array(data, suffix_order) < min_length)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffix_order] = (occurrences > 0) & (
        np.bincount(window_ids, occurrences)[window_ids] > 1
    )

    offsets = lengths_to_offsets(sizes)
    segment_ids = parent_indices(sizes)
    starts, lengths = find_runs(np.where(is_repeated, segment_ids, -1))
    starts, lengths = starts[is_repeated[starts]], lengths[is_repeated[starts]]
    span_starts = (starts - offsets[segment_ids[starts]]).astype(np.int32)
    span_ends = (span_starts + lengths + min_length - 1).astype(np.int32)
    return pa.table(
        {
            "digest": block["digest"].take(segment_ids[starts]),
            "low": span_starts,
            "high": span_ends,
        }
    )
