"""Small corpora for the training-data tests. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests import brute_force, samples
from tests.support import data_dir

SCHEMA = "doc_id long, text string, lang string, source string"
FUNCTION_WORDS = {
    "en": "the of and to in is that it for was on with".split(),
    "de": "der die und den von zu das mit sich des auf ist".split(),
}
# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = "row row_key kept count score spans words fingerprint rate bucket ids clauses _metadata a.b".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "\x00 \x0b\x0c é\xa0É   日本語 \U0001f408\x85",
    "x" * 300_000,
]


def generate_prose(
    seed: int, n_words: int = 200, lang: str = "en", theme: str = ""
) -> str:
    """Generate sentences that mix function words with synthetic words prefixed by ``theme``."""
    rng = random.Random(seed)
    function_words = FUNCTION_WORDS[lang]

    def generate_word() -> str:
        if rng.random() < 0.4:
            return rng.choices(
                function_words, [1 / rank for rank in range(1, len(function_words) + 1)]
            )[0]
        return theme + "".join(
            rng.choices(["ba", "ne", "lo", "ri", "tu", "sam", "ker", "vo", "di"], k=3)
        )

    return " ".join(
        generate_word() + ("." if i % 12 == 11 else "") for i in range(n_words)
    )


def make_docs_from_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from ``(doc_id, text[, lang[, source]])`` tuples, adding the conflicting columns."""
    docs = samples.make_df(
        spark, SCHEMA, [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    )
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_docs_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build documents from ``texts`` using ``make_docs_from_rows``, with IDs starting at 0."""
    return make_docs_from_rows(spark, enumerate(texts))


def collect_verified_ids(docs: DataFrame) -> list[int | None]:
    """Assert that the column list and pass-through values are unchanged, then return the sorted document IDs."""
    rows = docs.collect()
    assert docs.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        *CONFLICTING_COLUMN_NAMES,
    ]
    assert all(list(row[4:]) == CONFLICTING_COLUMN_NAMES for row in rows)
    return sorted(
        (row.doc_id for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )


def read_sample_texts(scale: str) -> dict[int, str]:
    """Read the sample table's texts, keyed by document ID."""
    return brute_force.read_column_mapping(
        data_dir(scale), "documents", "doc_id", "text"
    )
