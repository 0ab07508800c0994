"""Byte-exact substring deduplication: remove every long substring that occurs more than once in a corpus.

Duplicates are found by `prefix_doubling`. Most of a corpus can't be part of a duplicate and is filtered out before
the first iteration: a window whose minimizer occurs nowhere else is unique. This prefilter is only an optimization;
hash collisions never cause false matches. The approach follows Lee et al., "Deduplicating training data makes
language models better", 2022.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from ledgermill.llm.batches import paginate_texts, run_offsets
from ledgermill.llm.expressions import content_digest, text_or_empty
from ledgermill.llm.minimizers import MAX_WINDOW, minimizer_runs
from ledgermill.llm.prefix_doubling import MAX_SEED_RUNS, find_repeated_positions
from ledgermill.llm.spans import merge_spans
from ledgermill.operators.skew import skew_join
from ledgermill.workspace import materialize, materialize_step

# Each text segment is assigned a slot (a range of global positions) of this many times the minimum repeat length.
_SLOT_IN_WINDOWS = 20
_POSITIONS_PER_PARTITION = 1 << 42


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, max_seed_runs: int = MAX_SEED_RUNS
) -> DataFrame:
    """Remove from each UTF-8 text all bytes covered by a substring of ``min_bytes`` that also occurs elsewhere.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``, ``end``),
    and the ``kept`` bytes, which may end mid-character. All occurrences are removed, including the first. They may
    overlap or share a text, but never cross texts. Matching runs on the original input, not on the remaining bytes.

    Texts of any length are searched in full. Null is treated as empty, and texts shorter than ``min_bytes`` are kept.
    Duplicate rows count as repeats regardless of their ids, including null ids. Other columns are ignored, and
    empty input returns no rows.
    """
    if not 1 <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be from 1 to {MAX_WINDOW}")
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("content")
    )
    texts = texts.withColumn("digest", content_digest(col("content")))
    slot_size = _SLOT_IN_WINDOWS * min_bytes
    segments = _split_candidate_spans(
        texts, _find_candidate_spans(texts, min_bytes), min_bytes, slot_size
    )

    repeats = find_repeated_positions(segments, min_bytes, slot_size, max_seed_runs)
    repeat_span = _span(col("position") % slot_size, col("length") + min_bytes - 1)
    by_segment = repeats.groupBy(
        (col("position") - col("position") % slot_size).alias("position")
    )
    segments_with_spans = segments.join(
        by_segment.agg(merge_spans(collect_list(repeat_span)).alias("spans")),
        "position",
        "left",
    )
    segment_spans = when(
        col("copies") > 1, array(_span(lit(0), col("size")))
    ).otherwise(col("spans"))
    exploded = segments_with_spans.select(
        "digest", col("start").alias("base"), inline(segment_spans)
    )
    text_span = _span(col("base") + col("start"), col("end") - col("start"))
    spans_to_remove = materialize_step(
        exploded.groupBy("digest").agg(
            merge_spans(collect_list(text_span)).alias("spans")
        )
    )

    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    with_spans = texts.join(spans_to_remove, "digest", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    with_sizes = with_spans.select(
        "doc_id", F.length("content").cast("long").alias("n_bytes"), "spans", "content"
    )
    return with_sizes.mapInArrow(lambda batches: map(_remove_spans, batches), schema)


def _span(start: Column, length: Column) -> Column:
    return struct(
        start.cast("long").alias("start"), (start + length).cast("long").alias("end")
    )


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return, per ``digest``, the ``spans`` covered by windows whose minimizer occurs at more than one position."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pages in paginate_texts(
                (content.as_py() for content in batch["content"]), window
            ):
                runs = minimizer_runs(pages, max(1, window // 3))
                offsets = run_offsets(runs.page, runs.key)
                page = runs.page[offsets[:-1]]
                yield pa.record_batch(
                    {
                        "key": runs.key[offsets[:-1]],
                        "places": np.diff(offsets),
                        "digest": batch["digest"].take(pages.rows[page]),
                        "start": pages.starts[page] + runs.start[offsets[:-1]],
                        "windows": np.add.reduceat(runs.count, offsets[:-1]),
                    }
                )

    schema = "key long, places long, digest binary, start long, windows long"
    fingerprints = materialize(
        texts.select("digest", "content").mapInArrow(compute_fingerprints, schema)
    )
    repeated_keys = (
        fingerprints.groupBy("key")
        .agg(F.sum("places").alias("all_places"))
        .filter("all_places > 1")
    )
    candidates = skew_join(
        fingerprints, materialize_step(repeated_keys.select("key")), "key"
    )
    candidate_span = _span(col("start"), col("windows") + window - 1)
    return materialize_step(
        candidates.groupBy("digest").agg(
            merge_spans(collect_set(candidate_span)).alias("spans")
        )
    )


def _split_candidate_spans(
    texts: DataFrame, candidates: DataFrame, window: int, slot_size: int
) -> DataFrame:
    """Split each distinct text's candidate spans into segments that fit a slot, with each window in exactly one.

    Each segment has its text's ``digest`` and number of ``copies``, its ``start`` offset in that text, its
    ``content`` and ``size``, and a unique global ``position``.
    """

    def split_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch["spans"].flatten()
            row = batch["spans"].value_parent_indices().to_numpy()
            start = spans.field("start").to_numpy()
            bounds = zip(row.tolist(), start.tolist(), spans.field("end").to_pylist())
            span_contents = (
                batch["content"][i].as_buffer()[low:high].to_pybytes()
                for i, low, high in bounds
            )
            for pages in paginate_texts(span_contents, window, page=slot_size - window):
                yield pa.record_batch(
                    {
                        "digest": batch["digest"].take(row[pages.rows]),
                        "start": start[pages.rows] + pages.starts,
                        "content": pages.contents,
                    }
                )

    joined = texts.join(candidates, "digest").select("digest", "spans", "content")
    segments = joined.mapInArrow(
        split_spans, "digest binary, start long, content binary"
    )
    distinct_segments = segments.groupBy(*segments.columns).agg(
        count("*").alias("copies")
    )
    # The low 33 bits of monotonically_increasing_id hold the row's index within its partition.
    row_index = monotonically_increasing_id() % (1 << 33)
    position = (
        spark_partition_id().cast("long") * (_POSITIONS_PER_PARTITION // slot_size)
        + row_index
    ) * slot_size
    return materialize_step(
        distinct_segments.withColumns(
            {"size": F.length("content"), "position": position}
        )
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    def strip_spans(content: bytes, spans: list[dict[str, int]]) -> bytes:
        keep_starts = [0, *(span["end"] for span in spans)]
        keep_ends = [*(span["start"] for span in spans), len(content)]
        return b"".join(
            content[start:end] for start, end in zip(keep_starts, keep_ends)
        )

    remaining = (
        strip_spans(content.as_py(), spans.as_py())
        for content, spans in zip(batch["content"], batch["spans"])
    )
    return batch.drop_columns("content").append_column(
        "kept", pa.array(remaining, pa.binary(), size=batch.num_rows)
    )
