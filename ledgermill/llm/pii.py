"""PII detection: regexes find candidate spans, checksums validate them, and context words adjust their scores.

Runs as a single projection of built-in functions, so there are no shuffles, data skew or Python UDFs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    substr,
    substring,
    transform,
    when,
)

from ledgermill.functions.columns import with_pushdown_barrier
from ledgermill.llm.expressions import let, text_or_empty
from ledgermill.llm.spans import Detector, Match, find_spans, drop_duplicate_spans

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.3
# Context words suggesting that a nearby number or address is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "dummy",
    "example",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "version",
)

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}


@dataclass(frozen=True, kw_only=True)
class Recognizer(Detector):
    """A `Detector` with base score ``prior``, raised by nearby ``context`` words and lowered by negative context.

    If ``certain`` is set, its spans are reported regardless of score.
    """

    prior: float
    context: Sequence[str]
    certain: bool = False

    def details(self, match: Match) -> list[Column]:
        window_size = lit(CONTEXT_CHARS)
        context_text = concat_ws(
            " ", right(match.before, window_size), left(match.after, window_size)
        )

        def has_context(words: Sequence[str]) -> Column:
            return context_text.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("double")

        score = (
            self.prior
            + CONTEXT_BONUS * has_context(self.context)
            - CONTEXT_PENALTY * has_context(NEGATIVE_CONTEXT_WORDS)
        )
        clamped_score = F.round(least(greatest(score, lit(0.0)), lit(1.0)), 2)
        return [clamped_score.alias("score"), lit(self.certain).alias("certain")]


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(regexp_replace(value, "[^0-9]", "")).between(min_digits, max_digits)


def _passes_mod10(terms: Column) -> Column:
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in a string pass the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, idx_from_right: Column) -> Column:
        return (
            when(idx_from_right % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _passes_mod10(transform(reverse(_extract_digits(value)), weight_digit))


def passes_mod_97(value: Column) -> Column:
    """Check whether an IBAN, with or without spaces, has valid mod-97 check digits."""
    rotated = concat(substr(value, lit(5)), substring(value, 1, 4))
    numbers = transform(
        regexp_extract_all(rotated, lit("[0-9A-Z]"), 0),
        lambda c: conv(c, 36, 10).cast("int"),
    )
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


def passes_routing_checksum(value: Column) -> Column:
    """Check whether nine digits pass the US bank (ABA) routing number checksum, with repeating weights 3, 7, 1."""
    return _passes_mod10(
        transform(
            _extract_digits(value), lambda digit, i: digit * lit([3, 7, 1])[i % 3]
        )
    )


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


# The lookbehinds and possessive quantifiers do not change what matches. They stop the regex engine from rescanning
# a long run of letters or digits from every starting position.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs=("@",),
        prior=0.8,
        context=("contact", "correo", "courriel", "email", "mail"),
        certain=True,
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        confirm=_is_ip_address,
        prior=0.6,
        context=("address", "client", "host", "ip", "login"),
        certain=True,
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        confirm=lambda value: _has_digit_count(value, 14, 19) & passes_luhn(value),
        prior=0.7,
        context=(
            "amex",
            "card",
            "carte",
            "credit",
            "karte",
            "mastercard",
            "tarjeta",
            "visa",
        ),
        certain=True,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        confirm=lambda value: _has_digit_count(value, 10, 15),
        needs=("+",),
        prior=0.65,
        context=(
            "call",
            "fax",
            "mobile",
            "phone",
            "tel",
            "telefon",
            "teléfono",
            "téléphone",
        ),
        certain=True,
    ),
    Recognizer(
        kind="iban",
        pattern=r"(?=[A-Z]{2}[0-9]{2})\b(?:%s)\b"
        % "|".join(
            rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\x20?[0-9A-Z]){{{length - 4}}}"
            for length, countries in IBAN_COUNTRIES.items()
        ),
        confirm=passes_mod_97,
        prior=0.9,
        context=("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    # Catch card numbers followed by an expiry date or preceded by other digits, where the full run fails validation.
    Recognizer(
        kind="embedded_card",
        pattern=r"[3-6](?<![0-9A-Za-z].)[0-9]{3}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        confirm=passes_luhn,
        prior=0.55,
        context=("card", "credit", "cvc", "cvv", "exp", "mastercard", "visa"),
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?=[0-8])(?<![\w-])(?!000|666)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        needs=("-",),
        prior=0.4,
        context=("social security", "ssn", "taxpayer"),
    ),
    Recognizer(
        kind="routing_number",
        pattern=r"[0-9](?<!\w.)[0-9]{8}\b",
        confirm=passes_routing_checksum,
        prior=0.3,
        context=("aba", "routing", "wire"),
    ),
    Recognizer(
        kind="national_phone",
        pattern=r"(?=[(0-9])(?<![\w+(.-])(?<![0-9]\x20)"
        r"(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}\b",
        prior=0.3,
        context=("call", "fax", "mobile", "phone", "tel"),
    ),
)


def personal_data_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return the PII spans that are marked ``certain`` or score at least ``min_score``, in `find_spans` order."""
    candidates = let(text, lambda bound_text: find_spans(bound_text, recognizers))
    accepted = F.filter(
        candidates, lambda span: span["certain"] | (span["score"] >= min_score)
    )
    return drop_duplicate_spans(accepted, lambda span: span["certain"])


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``score``, ``certain``) for each input row.

    Texts are never truncated, and null or empty text has no spans. Spans of different kinds may overlap, and spans
    with the same start follow the order of ``recognizers``. Null IDs and duplicate rows are processed like any
    other row. Other columns are ignored. Empty input returns no rows.
    """
    spans = personal_data_spans(text_or_empty(), recognizers, min_score)
    return docs.select("doc_id", "text").select(
        "doc_id", with_pushdown_barrier(spans).alias("spans")
    )
