"""Pure-Python reference implementation of the search logic, used to verify the Spark jobs."""

import re
from collections import Counter
from collections.abc import Mapping

import pyarrow.parquet as pq

from shelfsearch.sources.tables import table_path


def tokenize(text: str | None) -> list[str]:
    tokens = re.split("[ \t\n\x0b\f\r]", text or "")
    return [
        term for token in tokens if (term := re.sub("[^a-z0-9_]", "", token.lower()))
    ]


def postings(texts: Mapping[str, str | None]) -> list[tuple[str, str, int]]:
    return [
        (term, doc, tf)
        for doc, text in texts.items()
        for term, tf in Counter(tokenize(text)).items()
    ]


def build_inverted_index(texts: Mapping[str, str | None]) -> dict[str, dict[str, int]]:
    index = {}
    for term, doc, tf in postings(texts):
        index.setdefault(term, {})[doc] = tf
    return index


def rank_hits(
    index: Mapping[str, Mapping[str, int]], query: str | None
) -> list[tuple[str, int]]:
    """Return all ``(doc, score)`` hits in rank order."""
    scores = Counter()
    for term in tokenize(query):
        scores.update(index.get(term, {}))
    return sorted(scores.items(), key=lambda hit: (hit[1], hit[0]), reverse=True)


def edit_distance(left: str, right: str, max_distance: int) -> int:
    """Return the Levenshtein distance. Distances above ``max_distance`` may be reported as any value above it."""
    if abs(len(left) - len(right)) > max_distance:
        return max_distance + 1
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current_row = [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous_row[j] + (left_char != right_char)
            current_row.append(
                min(current_row[-1] + 1, previous_row[j + 1] + 1, substitution_cost)
            )
        previous_row = current_row
    return previous_row[-1]


def read_column_mapping(folder: str, table: str, key_col: str, value_col: str) -> dict:
    arrow_table = pq.read_table(table_path(folder, table), columns=[key_col, value_col])
    return dict(
        zip(arrow_table[key_col].to_pylist(), arrow_table[value_col].to_pylist())
    )
