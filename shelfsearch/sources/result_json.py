"""Readers and writers for the JSON search result documents consumed by the frontend.

Scores are serialized as strings. With ``padded`` (the default), they are zero-padded to the page's top score width.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsearch.functions.numbers import (
    COUNT_PATTERN,
    to_one_based,
    parse_count,
    zero_pad_score,
)
from shelfsearch.operators.scoring import PAGE_SIZE
from shelfsearch.plans.joins import skew_aware_join
from shelfsearch.plans.scratch import checkpoint, materialize_with_metric
from shelfsearch.sources.files import SharedPath

# JSON keys, spelled as the frontend expects them, and the pattern for entries written by legacy tools.
RESULTS = "results"
TITLE = "title"
SCORE = "occurances"
CONTEXT = "context"
UNESCAPED_ENTRY_PATTERN = rf'(?s)\{{ "{TITLE}":"([^"]*)", "{SCORE}":"({COUNT_PATTERN})", "{CONTEXT}":"(.*?)" \}}'

_ENTRY_SCHEMA = f"struct<{TITLE}: string, {SCORE}: string, {CONTEXT}: string>"
_DOCUMENT_SCHEMA = f"{RESULTS} array<{_ENTRY_SCHEMA}>"
_FIRST_LINE, _LAST_LINE = f'{{"{RESULTS}":[', "]}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _aggregate_page_hits() -> Column:
    return F.sort_array(
        F.collect_list(F.struct("rank", "doc", "score", "context"))
    ).alias("hits")


def _serialize_hits(hits: Column, padded: bool) -> Column:
    def build_entry(hit: Column) -> Column:
        score = (
            zero_pad_score(hit["score"], F.get(hits, 0)["score"])
            if padded
            else hit["score"].cast("string")
        )
        return F.struct(
            hit["doc"].alias(TITLE), score.alias(SCORE), hit["context"].alias(CONTEXT)
        )

    return F.to_json(F.struct(F.transform(hits, build_entry).alias(RESULTS)))


def write_result_file(page: DataFrame, path: str, padded: bool = True) -> None:
    """Write one page of ``(rank, doc, score, context)`` rows as JSON to ``path``, overwriting any existing file."""
    body = (
        page.agg(_aggregate_page_hits())
        .select(_serialize_hits(F.col("hits"), padded))
        .first()[0]
    )
    SharedPath(page.sparkSession, path).write_text(body, replace=True)


def write_result_documents(
    pages: DataFrame, queries: DataFrame, path: str, padded: bool = True
) -> None:
    """Write one ``QUERY_ID<tab>DOCUMENT`` line per query, including zero-hit queries, overwriting existing output."""
    hits = pages.groupBy("query_id").agg(_aggregate_page_hits())
    (
        queries.join(hits, "query_id", "left")
        .sortWithinPartitions("query_id")
        .select(
            F.concat_ws(
                "\t", "query_id", _serialize_hits(F.coalesce("hits", F.array()), padded)
            )
        )
        .write.mode("overwrite")
        .text(path)
    )


def read_result_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_result_documents`` as ``(query_id, body)`` rows."""
    fields = F.split("value", "\t", 2)
    return spark.read.text(path).select(
        fields[0].cast("long").alias("query_id"), fields[1].alias("body")
    )


def write_answers(hits: DataFrame, queries: DataFrame, path: str) -> None:
    """Write one JSON document per ``(match_mode, query_id)`` in ``queries``, partitioned by those columns.

    ``hits`` must have those columns plus ``(rank, doc, score_text, context)``, ranked by ``get_hit_sort_order``.
    Hits are streamed one per line, so a document can list the entire corpus. Existing output is overwritten.
    """
    key_cols = ["match_mode", "query_id"]
    entry = F.to_json(
        F.struct(F.col("doc").alias(TITLE), F.col("score_text").alias(SCORE), CONTEXT)
    )
    entries = hits.select(
        *key_cols,
        "rank",
        F.concat(F.when(F.col("rank") > 1, ",").otherwise(""), entry).alias("line"),
    )
    header_and_footer = F.stack(
        F.lit(2),
        F.lit(0).cast("long"),
        F.lit(_FIRST_LINE),
        F.lit(2**63 - 1),
        F.lit(_LAST_LINE),
    )
    lines = (
        entries.union(queries.select(*key_cols, header_and_footer))
        .repartition(*key_cols)
        .sortWithinPartitions(*key_cols, "rank")
    )
    writer = lines.drop("rank").write.options(
        maxRecordsPerFile=0, partitionOverwriteMode="static"
    )
    writer.mode("overwrite").partitionBy(*key_cols).text(path)


def read_answers(spark: SparkSession, path: str, partition_dir: str = "") -> DataFrame:
    """Read all answers, or one ``partition_dir``, as ``(query_id, match_mode, rank, title, occurances, context)``.

    Entries are parsed line by line and ranked by file position, so a large answer is split across tasks and never
    loaded into a single row. Raises an error if an answer is malformed or truncated.
    """
    key_cols = ["query_id", "match_mode"]
    line = F.col("value")
    reader = spark.read.schema("value string, match_mode string, query_id long").option(
        "basePath", path
    )
    depth_delta = (
        F.when(line == _FIRST_LINE, 1).when(line == _LAST_LINE, -1).otherwise(0)
    )
    entry = F.when(
        depth_delta == 0,
        F.from_json(F.ltrim(line, F.lit(",")), _ENTRY_SCHEMA, {"mode": "FAILFAST"}),
    )
    # Each file split is read sequentially by a single task, so its lines get consecutive IDs.
    lines = reader.text(f"{path}/{partition_dir}").select(
        F.struct(*key_cols, F.col("_metadata.file_block_start").alias("start")).alias(
            "piece"
        ),
        F.monotonically_increasing_id().alias("line_id"),
        depth_delta.alias("nesting"),
        entry.alias("entry"),
    )
    lines, n_unclosed = materialize_with_metric(lines, F.sum("nesting"))
    if n_unclosed:
        raise ValueError(f"An answer in {path}/{partition_dir} is cut short.")
    entries = lines.filter(F.col("nesting") == 0)
    answer_key_cols = [f"piece.{name}" for name in key_cols]
    split_stats = entries.groupBy("piece").agg(
        F.count("*").alias("n_entries"), F.max("line_id").alias("last_id")
    )
    last_rank = F.sum("n_entries").over(
        Window.partitionBy(*answer_key_cols).orderBy("piece.start")
    )
    rank_offsets = split_stats.select(
        "piece", (last_rank - F.col("last_id")).alias("shift")
    )
    entries_with_offsets = skew_aware_join(
        entries, rank_offsets, "piece", spread_by="line_id"
    )
    return entries_with_offsets.select(
        *answer_key_cols, (F.col("line_id") + F.col("shift")).alias("rank"), "entry.*"
    )


def read_answer_page(
    spark: SparkSession,
    path: str,
    query_id: int,
    match_mode: str,
    offset: int = 0,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Read up to ``size`` entries of one answer, skipping the first ``offset``. Only its partition is scanned."""
    entries = read_answers(spark, path, f"match_mode={match_mode}/query_id={query_id}")
    return entries.filter(F.col("rank").between(offset + 1, offset + size)).drop(
        "query_id", "match_mode"
    )


def is_valid_json(body: Column) -> Column:
    """Check whether ``body`` is exactly one strictly valid JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the body is parsed inside an
    array, followed by a sentinel that cannot occur in the body.
    """
    sentinel = F.md5(body)
    values = F.from_json(
        F.concat(F.lit("["), body, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.coalesce(F.get(values, 1) == sentinel, F.lit(False))


def _with_rejection_reason(files: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null when ``body`` is a valid result document."""
    body = F.col("body")
    entries = F.col("parsed")[RESULTS]
    schema = f"{RESULTS} array<map<string, variant>>, damage string"
    parsed = F.from_json(
        body, schema, {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"}
    )

    def has_non_string_value(entry: Column) -> Column:
        return F.exists(
            F.map_values(entry),
            lambda value: ~F.schema_of_variant(value).isin("STRING", "VOID"),
        )

    reason = (
        F.when(body.isNull(), "no_body")
        .when(~is_valid_json(body), "invalid_json")
        .when(
            entries.isNull() | F.col("parsed.damage").isNotNull(), "not_a_result_list"
        )
        .when(F.exists(entries, has_non_string_value), "value_not_text")
    )
    return files.withColumn("parsed", parsed).select(
        *files.columns, reason.alias("reason")
    )


def parse_results(
    files: DataFrame, quarantine_path: str, k: int = PAGE_SIZE
) -> DataFrame:
    """Parse ``(file_id, body)`` rows into the displayed hits, as ``(file_id, rank, doc, score, context)``.

    Like the frontend, this stops at the first null entry or after ``k`` entries. Invalid result documents
    produce no hits and are written to ``quarantine_path`` with a ``reason``.
    """
    validated_files = checkpoint(_with_rejection_reason(files))
    validated_files.filter(F.col("reason").isNotNull()).write.parquet(
        quarantine_path, mode="overwrite"
    )

    first_null_pos = F.array_position(
        F.transform("entries", lambda entry: entry.isNull()), True
    )
    displayed_entries = F.slice(
        "entries",
        1,
        F.least(F.lit(k), F.nullif(first_null_pos, F.lit(0)) - 1).cast("int"),
    )
    return (
        validated_files.filter(F.col("reason").isNull())
        .withColumn("entries", F.from_json("body", _DOCUMENT_SCHEMA)[RESULTS])
        .select("file_id", F.posexplode(displayed_entries).alias("offset", "entry"))
        .select(
            "file_id",
            to_one_based("offset").alias("rank"),
            F.col("entry")[TITLE].alias("doc"),
            parse_count(F.col("entry")[SCORE]).alias("score"),
            F.col("entry")[CONTEXT].alias("context"),
        )
    )


def recover_results(files: DataFrame) -> DataFrame:
    """Recover complete entries from invalid JSON bodies as ``(file_id, entry_no, doc, score, context)``.

    Legacy tools embedded lines in the document without escaping them, so contexts are extracted verbatim.
    """
    raw_entries = F.posexplode(
        F.regexp_extract_all("body", F.lit(UNESCAPED_ENTRY_PATTERN), 0)
    ).alias("offset", "piece")
    return (
        files.filter(~is_valid_json(F.col("body")))
        .select("file_id", raw_entries)
        .select(
            "file_id",
            to_one_based("offset").alias("entry_no"),
            F.regexp_extract("piece", UNESCAPED_ENTRY_PATTERN, 1).alias("doc"),
            F.regexp_extract("piece", UNESCAPED_ENTRY_PATTERN, 2)
            .cast("long")
            .alias("score"),
            F.regexp_extract("piece", UNESCAPED_ENTRY_PATTERN, 3).alias("context"),
        )
    )
