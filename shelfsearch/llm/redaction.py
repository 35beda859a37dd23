"""Redact detected spans from text using row-level built-in expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsearch.llm.arrays import let, prefix_sums
from shelfsearch.llm.rows import decodable_text

# Indexing by code point requires a linear scan, so texts are split into blocks of this size to keep scans short.
_BLOCK_CHARS = 256


def redact(docs: DataFrame, add_spans: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace each span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all columns of ``docs``.

    ``add_spans`` takes a DataFrame with ``text`` and adds a ``spans`` column of ``(kind, start, end)``. Overlapping
    spans merge into one placeholder named after the earliest span, or the longest if several share a start. Null
    texts and texts without spans are unchanged.
    """
    doc_spans = add_spans(docs.select(F.struct("*").alias("row"), decodable_text()))
    text = F.when(
        F.size("spans") > 0, _replace_spans(F.col("text"), F.col("spans"))
    ).otherwise(F.col("row.text"))
    return doc_spans.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    def to_sort_key(span: Column) -> Column:
        start, end, kind = (span[name].alias(name) for name in ("start", "end", "kind"))
        return F.struct(start, -span["end"], end, kind)

    def redact_prefix(sorted_spans: Column, blocks: Column) -> Column:
        def redact_segment(span: Column, prev_end: Column) -> Column:
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= prev_end,
                F.concat(
                    _substring_from_blocks(blocks, prev_end, span["start"]), placeholder
                ),
            )

        def build_segments(max_ends: Column) -> Column:
            return F.transform(
                sorted_spans,
                lambda span, i: redact_segment(
                    span, F.zeroifnull(F.get(max_ends, i - 1))
                ),
            )

        return F.array_join(
            let(prefix_sums(sorted_spans["end"], F.greatest), build_segments), ""
        )

    spans_expr = F.sort_array(F.transform(spans, to_sort_key))
    blocks_expr = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    prefix = let(
        spans_expr,
        lambda sorted_spans: let(
            blocks_expr, lambda blocks: redact_prefix(sorted_spans, blocks)
        ),
    )
    return F.concat(prefix, F.substr(text, F.array_max(spans["end"]) + 1))


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    first_block, last_block = (
        F.floor(offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
    )
    block_text = F.array_join(
        F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
    )
    return F.substr(block_text, start % _BLOCK_CHARS + 1, end - start)
