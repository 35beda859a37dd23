"""Column expressions for positions, count parsing and formatting, and term weights."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A count in any of the exchange formats: one to nine ASCII digits, possibly with leading zeros.
COUNT_PATTERN = r"\d{1,9}"


def parse_count(text: Column) -> Column:
    """Parse ``text`` as a long, returning null if it is not a valid count."""
    return F.when(text.rlike(rf"\A{COUNT_PATTERN}\z"), text.try_cast("long"))


def to_one_based(offset_col: str) -> Column:
    """Convert the zero-based offset in ``offset_col`` to a one-based position."""
    return (F.col(offset_col) + 1).cast("long")


def digit_count(number: Column) -> Column:
    """Count the decimal digits of a non-negative number."""
    return F.length(number.cast("string"))


def zero_pad_score(score: Column, max_score: Column) -> Column:
    """Format ``score`` as a string, zero-padded to the width of ``max_score``."""
    return F.lpad(score.cast("string"), digit_count(max_score), "0")


def idf(n_docs: int, doc_freq: Column) -> Column:
    """Compute the inverse document frequency of a term that occurs in ``doc_freq`` of ``n_docs`` documents."""
    return F.log(F.lit(float(n_docs)) / doc_freq)


def to_millionths(weight: Column) -> Column:
    """Round ``weight`` to integer millionths, giving a sort key that is robust to floating-point summation order."""
    return F.floor(weight * 1e6 + 0.5)
