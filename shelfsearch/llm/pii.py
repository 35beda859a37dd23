"""PII detection: regexes find candidate spans, validators check them, and context keywords adjust the score.

Everything uses built-in row-level expressions, so there is no shuffle. The patterns use possessive quantifiers
and lookbehinds so that long runs of letters or digits are matched in linear time without growing the stack.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsearch.llm.arrays import let, prefix_sums, total
from shelfsearch.llm.redaction import redact
from shelfsearch.llm.rows import text_or_empty

CONTEXT_CHARS = 32
CONTEXT_EFFECT = 0.35

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
# Keywords suggesting that a nearby number is not PII.
_NON_PII_KEYWORDS = (
    "version|release|build|section|order|invoice|serial|tracking|isbn|sku|sample|dummy"
)


class Recognizer(NamedTuple):
    """Detection rule for one kind of PII.

    ``pattern`` runs only on texts that match the ``clue`` prefilter. A match that passes the ``confirms`` validator
    gets the base ``score``, which is boosted if a ``context`` keyword appears nearby. Matches from a ``conclusive``
    recognizer are reported regardless of score.
    """

    kind: str
    clue: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: str
    conclusive: bool = False


def _extract_digits(match: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(match, F.lit("[0-9]"), 0), lambda digit: digit.cast("int")
    )


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(F.regexp_replace(match, "[^0-9]", "")).between(
        min_digits, max_digits
    )


def _card_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda match: _digit_count_validator(min_digits, max_digits)(
        match
    ) & passes_luhn(match)


def passes_luhn(match: Column) -> Column:
    """Check whether the digits of ``match`` have a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return total(F.transform(F.reverse(_extract_digits(match)), weight_digit)) % 10 == 0


def passes_mod_97(match: Column) -> Column:
    """Check whether ``match`` has a valid IBAN length and mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    chars = F.regexp_extract_all(
        F.regexp_replace(match, "^(.{4})(.*)", "$2$1"), F.lit("[A-Z0-9]"), 0
    )
    return F.size(chars).between(15, 34) & (
        F.aggregate(chars, F.lit(0), update_remainder) == 1
    )


def passes_routing_check(match: Column) -> Column:
    """Check the ABA routing number checksum: the digits, with repeating weights 3, 7, 1, must sum to a multiple of 10."""
    return (
        total(
            F.transform(
                _extract_digits(match),
                lambda digit, index: digit * F.lit([3, 7, 1])[index % 3],
            )
        )
        % 10
        == 0
    )


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000")


_CARD_KEYWORDS = "card|credit|debit|visa|mastercard|amex|diners|payment|expires|cvv"
_PHONE_KEYWORDS = "phone|telephone|tel|mobile|cell|fax|call|dial|contact"
_LOCAL_PART = "[A-Za-z0-9._%+-]"
# Countries whose IBANs end in a full four-character group, keyed by the number of groups after the first.
# The group count is the only way to tell the end of such an IBAN from a following uppercase word.
_IBAN_COUNTRIES = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    7: "LC",
}
_IBAN_GROUP = "(?: [A-Z0-9]{4})"
_IBAN_FORMS = (
    "[A-Z0-9]{11,30}",
    *(
        f"(?<=(?:{countries})..){_IBAN_GROUP}{{{n_groups}}}"
        for n_groups, countries in _IBAN_COUNTRIES.items()
    ),
    _IBAN_GROUP + "{2,7}(?: [A-Z0-9]{1,3})?",
)

RECOGNIZERS = (
    Recognizer(
        kind="email",
        clue="@",
        pattern=rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirms=F.isnotnull,
        score=0.85,
        context="e-?mail|mailto|contact|write|reach",
        conclusive=True,
    ),
    Recognizer(
        kind="ip",
        clue="[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirms=_is_ipv4_address,
        score=0.6,
        context="ip|address|host|server|client|login|logged",
        conclusive=True,
    ),
    Recognizer(
        kind="card",
        clue="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        confirms=_card_validator(16, 19),
        score=0.65,
        context=_CARD_KEYWORDS,
        conclusive=True,
    ),
    Recognizer(
        kind="phone",
        clue="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirms=_digit_count_validator(8, 15),
        score=0.6,
        context=_PHONE_KEYWORDS,
        conclusive=True,
    ),
    Recognizer(
        kind="iban",
        clue="[0-9]",
        pattern=rf"\b[A-Z]{{2}}[0-9]{{2}}(?:{'|'.join(_IBAN_FORMS)})\b",
        confirms=passes_mod_97,
        score=0.85,
        context="iban|account|bank|transfer|swift|bic",
    ),
    Recognizer(
        kind="short_card",
        clue="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        confirms=_card_validator(13, 15),
        score=0.3,
        context=_CARD_KEYWORDS,
    ),
    Recognizer(
        kind="routing_number",
        clue="[0-9]",
        pattern=r"(?<![\w.-])[0-9]{9}(?![\w-])",
        confirms=passes_routing_check,
        score=0.2,
        context="routing|aba|bank|wire",
    ),
    Recognizer(
        kind="ssn",
        clue="[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirms=_is_social_security_number,
        score=0.5,
        context="ssn|social|security|taxpayer",
    ),
    Recognizer(
        kind="local_phone",
        clue="[0-9]",
        pattern=r"(?<![\w+(.-])(?<![0-9] )(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        confirms=_digit_count_validator(10, 10),
        score=0.35,
        context=_PHONE_KEYWORDS,
    ),
)


def find_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Detect PII and return ``(doc_id, spans)`` for each row of ``docs``; a span is ``(kind, start, end, score)``.

    Offsets are zero-based code point positions and the end is exclusive. Spans are ordered by recognizer and then
    by start. Spans of one kind are leftmost, non-overlapping matches, and substrings of a match that fails
    validation are not retried; spans of different kinds may overlap. Null or empty text has no spans, duplicate
    rows are reported separately, and empty input returns no rows.
    """
    return _with_spans(
        docs.select("doc_id", text_or_empty()), min_score, recognizers
    ).select("doc_id", "spans")


def redact_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Return every row of ``docs`` with the spans detected by ``find_pii`` replaced as described in ``redact``."""
    return redact(docs, lambda texts_df: _with_spans(texts_df, min_score, recognizers))


def _with_spans(
    texts_df: DataFrame, min_score: float, recognizers: Sequence[Recognizer]
) -> DataFrame:
    prefilter_columns = {
        pattern: f"clue_{i}"
        for i, pattern in enumerate(
            sorted({recognizer.clue for recognizer in recognizers})
        )
    }
    texts_df = texts_df.withColumns(
        {
            name: F.col("text").rlike(pattern)
            for pattern, name in prefilter_columns.items()
        }
    )
    span_arrays = (
        F.when(
            F.col(prefilter_columns[recognizer.clue]),
            _find_spans(recognizer, min_score),
        )
        for recognizer in recognizers
    )
    return texts_df.withColumn(
        "spans", F.flatten(F.array_compact(F.array(*span_arrays))).cast(_SPANS_TYPE)
    )


def _find_spans(recognizer: Recognizer, min_score: float) -> Column:
    """Return one recognizer's spans in ``text``, or null. Offsets are prefix sums of the gap and match lengths."""

    def locate_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            match = matches[index]
            context_chars = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ",
                F.right(gaps[index], context_chars),
                F.left(gaps[index + 1], context_chars),
            )
            fields = {
                "kind": F.lit(recognizer.kind),
                "start": end - F.length(match),
                "end": end,
            }
            fields["score"] = _score_with_context(recognizer, context)
            return F.when(
                recognizer.confirms(match),
                F.struct(*(value.alias(name) for name, value in fields.items())),
            )

        ends = prefix_sums(
            F.transform(
                matches, lambda match, index: F.length(gaps[index]) + F.length(match)
            )
        )
        threshold = 0.0 if recognizer.conclusive else min_score
        return F.filter(
            F.transform(ends, build_span),
            lambda candidate: candidate["score"] >= threshold,
        )

    def find_valid_spans(matches: Column) -> Column:
        gaps_expr = F.split("text", recognizer.pattern)
        return F.when(
            F.exists(matches, recognizer.confirms),
            let(gaps_expr, lambda gaps: locate_spans(matches, gaps)),
        )

    return let(
        F.regexp_extract_all("text", F.lit(recognizer.pattern), 0), find_valid_spans
    )


def _score_with_context(recognizer: Recognizer, context: Column) -> Column:
    def has_keyword(keywords: str) -> Column:
        return context.rlike(f"(?i)(?<![a-z])(?:{keywords})(?![a-z])").cast("int")

    adjusted_score = recognizer.score + CONTEXT_EFFECT * (
        has_keyword(recognizer.context) - has_keyword(_NON_PII_KEYWORDS)
    )
    return F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), adjusted_score)), 2)
