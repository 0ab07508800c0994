"""Secret scanning that links related credential parts.

Strong candidates, such as a long value assigned to ``token``, are always reported. Weak candidates, such as
a username, a short password or a URL, are common in harmless text. They are reported only if an interval join
matches them with a nearby complementary part in the same scope: a secret with a locator (an identifier or endpoint).

Matches never span documents, so the join runs as a sort and sweep within each row. This avoids a shuffle
and never materializes the pairs, whose count can be quadratic.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    length,
    lit,
    pandas_udf,
    regexp_extract,
    reverse,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from ledgermill.functions.columns import with_pushdown_barrier
from ledgermill.llm.expressions import let, prefix_scan, text_or_empty
from ledgermill.llm.spans import Detector, Match, find_spans, drop_duplicate_spans

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
LONE = "lone"
BORDER = "border"
MAX_GAP = 256
PLACEHOLDER = "[REDACTED]"

_ASSIGNMENT_OPERATOR = r"""["']?\x20*+[:=]\x20*+["']?"""
_SECRET_ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_VALUE_CHAR = r"""[^\s"',;<>]"""
# A blank line, a [section] heading, a --- line or a code fence.
_SCOPE_DELIMITER = r"\n[\t\x20]*+(?:\[[\w\x20.-]++\]|---|```\w*+)?[\t\r\x20]*+(?=\n)"
# Offset between consecutive scopes. It exceeds any text length, which prevents links across scopes.
_SCOPE_DISTANCE = 1 << 32


@dataclass(frozen=True, kw_only=True)
class CredentialDetector(Detector):
    """A `Detector` for credential parts with a given ``role``. A ``strong`` part is reported even if unlinked.

    `LONE` parts never link to other parts, and `BORDER` parts mark the end of a scope.
    """

    role: str
    strong: bool = False

    def details(self, match: Match) -> list[Column]:
        return [lit(self.role).alias("role"), lit(self.strong).alias("strong")]


CREDENTIAL_DETECTORS = (
    CredentialDetector(
        kind="assign",
        role=SECRET,
        strong=True,
        pattern=_SECRET_ASSIGNMENT,
        confirm=lambda value: length(regexp_extract(value, _SECRET_ASSIGNMENT, 2))
        >= 12,
        needs=(":", "="),
    ),
    CredentialDetector(
        kind="access",
        role=IDENTIFIER,
        strong=True,
        pattern="AKIA[A-Z0-9]{14,}",
        needs=("AKIA",),
    ),
    CredentialDetector(kind="hex", role=LONE, strong=True, pattern="[0-9a-f]{16,}"),
    CredentialDetector(
        kind="password",
        role=SECRET,
        pattern=rf"(?i)(?:password|passwd|passphrase|pwd|secret|token|(?:api|access|account|secret)_?key)"
        rf"{_ASSIGNMENT_OPERATOR}(?!\[REDACTED\]){_VALUE_CHAR}{{4,}}",
        needs=(":", "="),
    ),
    CredentialDetector(
        kind="opaque",
        role=SECRET,
        pattern=r"(?<![A-Za-z0-9+/_.:-])[A-Za-z0-9+/_-]{32,}+={0,2}",
        confirm=lambda value: value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike("[a-z]{4}[/_-][a-z]{4}"),
    ),
    CredentialDetector(
        kind="url_password",
        role=SECRET,
        pattern=r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)",
        needs=("://",),
    ),
    CredentialDetector(
        kind="login",
        role=IDENTIFIER,
        pattern=rf"(?i)(?:user(?:_?name)?|login|account_?name|(?:access_?key|account|app|client|tenant|user)_?s?id)"
        rf"{_ASSIGNMENT_OPERATOR}{_VALUE_CHAR}{{2,}}",
        needs=(":", "="),
    ),
    CredentialDetector(
        kind="session_access",
        role=IDENTIFIER,
        pattern=r"ASIA[A-Z0-9]{16}\b",
        needs=("ASIA",),
    ),
    CredentialDetector(
        kind="url",
        role=ENDPOINT,
        pattern=rf"\b[a-z][a-z0-9+]{{1,15}}://{_VALUE_CHAR}++",
        needs=("://",),
    ),
    CredentialDetector(
        kind="host",
        role=ENDPOINT,
        pattern=rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}[a-z0-9]{_VALUE_CHAR}++",
        needs=(":", "="),
    ),
    CredentialDetector(
        kind="border",
        role=BORDER,
        pattern=f"{_SCOPE_DELIMITER}(?:{_SCOPE_DELIMITER})*+",
    ),
)


def secret_spans(
    text: Column,
    detectors: Sequence[CredentialDetector] = CREDENTIAL_DETECTORS,
    max_gap: int = MAX_GAP,
) -> Column:
    """Return the text's strong spans and ``linked`` weak spans, in `find_spans` order."""
    candidates = let(text, lambda bound_text: find_spans(bound_text, detectors))
    flagged_spans = let(
        candidates,
        lambda spans: let(
            _scoped_intervals(spans),
            lambda intervals: _link_credential_parts(spans, intervals, max_gap),
        ),
    )
    return drop_duplicate_spans(
        F.filter(flagged_spans, lambda span: span["strong"] | span["linked"]),
        lambda span: span["strong"],
    )


def _scoped_intervals(spans: Column) -> Column:
    """Return each span's interval, offset by scope to prevent cross-scope matches and tagged with its join side."""
    scope_ids = prefix_scan(
        transform(spans, lambda span: (span["role"] == BORDER).cast("long")),
        operator.add,
    )

    def to_interval(span: Column, scope_id: Column) -> Column:
        return struct(
            (scope_id * _SCOPE_DISTANCE + span["start"]).alias("start"),
            (scope_id * _SCOPE_DISTANCE + span["end"]).alias("end"),
            (span["role"] == SECRET).alias("is_secret"),
            span["role"].isin(IDENTIFIER, ENDPOINT).alias("is_locator"),
        )

    return zip_with(spans, scope_ids, to_interval)


def _link_credential_parts(spans: Column, intervals: Column, max_gap: int) -> Column:
    """Add a ``linked`` flag that is true for secrets within ``max_gap`` of a locator, and vice versa."""

    def has_nearby_match(side: str, other_side: str) -> Column:
        def get_other_side_bounds(bound: str) -> Column:
            return transform(
                intervals, lambda interval: when(interval[other_side], interval[bound])
            )

        prev_ends = prefix_scan(get_other_side_bounds("end"), greatest)
        next_starts = reverse(
            prefix_scan(reverse(get_other_side_bounds("start")), least)
        )
        gaps_before = zip_with(
            intervals,
            prev_ends,
            lambda interval, end: when(interval[side], interval["start"] - end),
        )
        gaps_after = zip_with(
            intervals,
            next_starts,
            lambda interval, start: when(interval[side], start - interval["end"]),
        )
        return zip_with(
            gaps_before,
            gaps_after,
            lambda before, after: coalesce(least(before, after) <= max_gap, lit(False)),
        )

    secret_flags = has_nearby_match("is_secret", "is_locator")
    locator_flags = has_nearby_match("is_locator", "is_secret")
    linked_flags = zip_with(
        secret_flags, locator_flags, lambda left, right: left | right
    )
    return zip_with(
        spans, linked_flags, lambda span, is_linked: span.withField("linked", is_linked)
    )


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[CredentialDetector] = CREDENTIAL_DETECTORS,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``role``, ``strong``, ``linked``) for each row.

    Two parts are linked if they are in the same scope and at most ``max_gap`` code points apart. Text is scanned in
    full regardless of length; null or empty text has no spans. Spans of different kinds may overlap, and spans with
    the same start follow the order of ``detectors``. Null IDs and duplicate rows are reported like any other
    row, other columns are ignored, and empty input produces no rows.
    """
    spans = secret_spans(text_or_empty(), detectors, max_gap)
    return docs.select("doc_id", "text").select(
        "doc_id", with_pushdown_barrier(spans).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[CredentialDetector] = CREDENTIAL_DETECTORS,
    max_gap: int = MAX_GAP,
) -> DataFrame:
    """Replace each contiguous range matched by `find_secrets` with `PLACEHOLDER`, preserving all rows and columns.

    Text without secrets, including null and empty text, is left unchanged and is never sent to the Python UDF.
    """

    @pandas_udf("string")
    def mask_texts(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series(
            [
                text and _mask_spans(text, *bounds)
                for text, *bounds in zip(texts, starts, ends)
            ],
            dtype=object,
        )

    text, spans = col("doc.text"), col("spans")
    nested_df = docs.select(struct("*").alias("doc"))
    spans_df = nested_df.withColumn(
        "spans",
        with_pushdown_barrier(
            secret_spans(coalesce(text, lit("")), detectors, max_gap)
        ),
    )
    redacted_text = mask_texts(
        when(size(spans) > 0, text), spans["start"], spans["end"]
    )
    return spans_df.select(
        col("doc").withField("text", coalesce(redacted_text, text)).alias("doc")
    ).select("doc.*")


def _mask_spans(text: str, starts: Sequence[int], ends: Sequence[int]) -> str:
    unmasked_segments, cursor = [], 0
    for start, end in zip(starts, ends):
        if start > cursor or not unmasked_segments:
            unmasked_segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return PLACEHOLDER.join([*unmasked_segments, text[cursor:]])
