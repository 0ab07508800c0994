"""Extract regex matches as text spans. Offsets are zero-based code point positions, and ends are exclusive."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from ledgermill.functions.columns import any_of
from ledgermill.llm.expressions import let, prefix_scan


@dataclass(frozen=True)
class Match:
    """A matched ``value``, with the text ``before`` and ``after`` it up to the adjacent matches."""

    value: Column
    before: Column
    after: Column


@dataclass(frozen=True, kw_only=True)
class Detector:
    """Finds the spans of one ``kind``: the leftmost, non-overlapping matches of ``pattern`` that pass ``confirm``.

    Attributes:
        pattern: a Java regular expression that must not match the empty string. Repeated groups should be
            possessive, because Java otherwise recurses once for every repetition.
        confirm: a predicate that validates the matched text. Failed matches are dropped and never rescanned.
        needs: prefilter substrings; every match must contain at least one. Texts containing none are skipped.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column] | None = None
    needs: Sequence[str] = ()

    def details(self, match: Match) -> list[Column]:
        """Return additional fields for the span struct."""
        return []


def find_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return a sorted array of structs: ``start``, ``detector`` (its index), ``end``, ``kind``, then detail fields.

    Runtime is linear in the length of the text, and close to linear in the number of matches.
    """
    per_detector = array(
        *(
            _spans_or_null(text, detector, index)
            for index, detector in enumerate(detectors)
        )
    )
    return sort_array(flatten(array_compact(per_detector)))


def drop_duplicate_spans(
    spans: Column, is_protected: Callable[[Column], Column]
) -> Column:
    """Drop each span with the same start and end as the previous span, unless ``is_protected`` is true for it."""

    def is_duplicate(span: Column, previous: Column) -> Column:
        return span["start"].eqNullSafe(previous["start"]) & span["end"].eqNullSafe(
            previous["end"]
        )

    return let(
        spans,
        lambda arr: F.filter(
            arr, lambda s, i: is_protected(s) | ~is_duplicate(s, get(arr, i - 1))
        ),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans (``start``, ``end``) into a sorted array of disjoint spans."""

    def build_intervals(starts: Column, max_ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(max_ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            max_ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    def merge_sorted(sorted_spans: Column) -> Column:
        running_max = prefix_scan(sorted_spans["end"], greatest)
        return let(
            sorted_spans["start"],
            lambda starts: let(
                running_max, lambda max_ends: build_intervals(starts, max_ends)
            ),
        )

    return let(sort_array(spans), merge_sorted)


def _spans_or_null(text: Column, detector: Detector, detector_index: int) -> Column:
    """Compute spans from cumulative match and gap lengths, because Spark doesn't return match offsets."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            fields = struct(
                (end - length(values[i])).alias("start"),
                lit(detector_index).alias("detector"),
                end.alias("end"),
                lit(detector.kind).alias("kind"),
                *detector.details(Match(values[i], gaps[i], gaps[i + 1])),
            )
            return (
                when(detector.confirm(values[i]), fields)
                if detector.confirm
                else fields
            )

        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return array_compact(
            transform(prefix_scan(offset_deltas, operator.add), build_span)
        )

    def locate_if_matched(values: Column) -> Column:
        return when(
            size(values) > 0,
            let(
                split(text, detector.pattern), lambda gaps: locate_matches(values, gaps)
            ),
        )

    spans = let(regexp_extract_all(text, lit(detector.pattern), 0), locate_if_matched)
    return (
        when(any_of(map(text.contains, detector.needs)), spans)
        if detector.needs
        else spans
    )
