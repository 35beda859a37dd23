"""Parser for logged XML responses from an external autocomplete service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsearch.functions.numbers import to_one_based
from shelfsearch.operators.suggest import MAX_SUGGESTIONS

# Prolog content that is not allowed inside an element: byte order mark, XML declaration and DOCTYPE.
_XML_PROLOG_PATTERN = (
    r"\A\ufeff?(?:<\?xml\s+version[^<>]*\?>)?(?:\s*<!DOCTYPE\s[^<>\[]*>)?"
)


def _extract_suggestions(body: Column) -> Column:
    """Return the ``data`` attribute of each ``suggestion`` element, or null if ``body`` is malformed.

    ``xpath`` fails the job on a single malformed body, and ``from_xml`` ignores content after the first element.
    The body is therefore wrapped in a tag whose name cannot occur in it. ``from_xml`` must parse through to a
    trailing sentinel, and the XPath predicate then requires a single root element with no surrounding text.
    """
    sentinel = F.concat(F.lit("b"), F.md5(body))
    content = F.regexp_replace(body, _XML_PROLOG_PATTERN, "")
    wrapped = F.format_string(
        "<reply><%1$s>%2$s</%1$s><end>%1$s</end></reply>", sentinel, content
    )
    parsed = F.from_xml(
        wrapped, "end string, damage string", {"columnNameOfCorruptRecord": "damage"}
    )
    is_well_formed = parsed == F.struct(
        sentinel.alias("end"), F.lit(None).cast("string").alias("damage")
    )
    single_root_predicate = "count(*) = 1 and not(text()[normalize-space()])"
    return F.when(
        is_well_formed,
        F.xpath(
            wrapped, F.lit(f"/reply/*[1][{single_root_predicate}]//suggestion/@data")
        ),
    )


def parse_suggestions(replies: DataFrame, k: int = MAX_SUGGESTIONS) -> DataFrame:
    """Return the first ``k`` suggestions per reply, lowercased, as ``(reply_id, rank, prefix, suggestion)``.

    Replies with malformed XML or an empty prefix were never displayed, so they produce no rows. Replies that
    declare custom entities are treated as malformed.
    """
    top_suggestions = F.posexplode(
        F.slice(_extract_suggestions(F.col("body")), 1, k)
    ).alias("offset", "data")
    return (
        replies.filter(F.col("prefix") != "")
        .dropDuplicates(["reply_id"])
        .select("reply_id", "prefix", top_suggestions)
        .select(
            "reply_id",
            to_one_based("offset").alias("rank"),
            "prefix",
            F.lower("data").alias("suggestion"),
        )
    )
