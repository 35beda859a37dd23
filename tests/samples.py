"""Small test inputs. All data is synthetic, including the malformed files and visitor keystrokes."""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfsearch.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 1, 23, 0, tzinfo=UTC)

PET_BOOKS = {
    "a.txt": "The cat sat.\nA dog, a DOG!\n",
    "b.txt": 'Nothing here\n\n  "Cat," she said -- cat\'s cat.\n',
    "c.txt": "catalog hot-dog\r\ndog cat\r\n",
    "d.txt": "one cat",
    "e.txt": "--- !!!\n",
    "f.txt": "",
}

EDGE_CASE_BOOKS = {
    "null.txt": None,
    "A.txt": "\ufeffcat\rdog\x0bbird\x0cfish\r\n\r\n",
    "my book+1%20#2, é.txt": 'cat\xa0dog cat\x85dog\u2028cat \\ "dog" $1 [cat] (dog)',
    "[odd]*{name}": "\u212aat İbis 日本語 café",
    "\uff5e": "tie",
    "\U0001f408": "tie",
    "notes.gz": "a a a snake_case snakeXcase antidisestablishmentarianism",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def naive_timestamp_at(seconds: float) -> datetime:
    """Return ``timestamp_at(seconds)`` as a naive UTC datetime, matching collected results."""
    return timestamp_at(seconds).replace(tzinfo=None)


def _to_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from ``rows`` given a DDL schema or table name. Omitted trailing columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(SCHEMAS.get(schema, schema), list(rows))
    )


def write_rows(path: Path, schema: str, rows: Sequence[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS.get(schema, schema), rows), path)


def docs(spark: SparkSession, texts: Mapping[str, str | None]) -> DataFrame:
    return make_df(spark, "doc string, text string", texts.items())


def queries(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a DataFrame of saved queries with IDs starting at 1."""
    return make_df(spark, "saved_queries", enumerate(texts, 1))


def make_upload(
    upload_id: int, path: str | None, text: str | None, error_code: int = 0
) -> tuple:
    return (
        upload_id,
        timestamp_at(-40_000 * (upload_id % 5)),
        None,
        path,
        "text/plain",
        error_code,
        text,
    )


_WORDS = [
    "cat",
    "dog",
    "a",
    "Cat,",
    "DOG!",
    "bird",
    "fish",
    "--",
    "catalog",
    "cow",
    "it's",
    "hot-dog",
    "_x_",
    "12",
]

_QUERY_TEXTS = [
    *(
        None,
        "",
        " \t",
        "?! --",
        "cat",
        "CAT, dog",
        "dog cat",
        "dog dog cat",
        "cat\xa0dog",
        "cat\x0bbird",
        "zebra",
    ),
    *(
        "+cat -dog",
        "+cat +cat bird",
        "-cat",
        "+cat -cat",
        "+zebra cat",
        "+ - cow",
        "a a",
        "a cat a",
        '"cat dog"',
    ),
    *(
        "ca*",
        "*og",
        "c*t* **",
        "*a*a*",
        "snake_*",
        "*",
        "*_*",
        "kat ibis",
        "tie",
        "cta",
        "dgo x",
        "xatalgo",
        "it's",
    ),
    *(
        "antidisestablishmentarianizn",
        "ntidisestablishmentarianisms",
        "bird fish cow catalog cat dog a 12",
    ),
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for every table with nulls, duplicates, ties, boundary time gaps and visitor and query skew."""
    rng = random.Random(7)

    def random_text() -> str:
        words = rng.choices(
            _WORDS, [1 / (n + 1) for n in range(len(_WORDS))], k=rng.randrange(1, 25)
        )
        return "".join(
            word + rng.choice([" ", " ", " ", "\n", "\r\n", "\r", "\t "])
            for word in words
        )

    def random_visitor_id() -> int | None:
        return rng.choice([1, 1, 1, 2, 3, None])

    def random_timestamp() -> datetime:
        day = rng.choice([0, 0, 0, 1, 7, 8])
        half_hour = rng.randrange(5)
        return timestamp_at(
            86_400 * day
            + 1800 * half_hour
            + rng.choice([0, 0, 10, 20.000001, 60, 600, 600.000001])
        )

    def random_query() -> str | None:
        return rng.choice(_QUERY_TEXTS) if rng.random() < 0.66 else "dog cat"

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rows[::7] + rows[:1] * 5

    texts = {
        **PET_BOOKS,
        **EDGE_CASE_BOOKS,
        **{f"book{n}.txt": random_text() for n in range(130)},
    }
    doc_names = [*list(texts)[:16], "unknown.txt"]
    paths = [
        None,
        "",
        "in/",
        "a.txt",
        "/in/B.TXT",
        "c:\\in\\x.txt",
        "file:///in/null.txt",
        *["in/book.txt"] * 4,
    ]
    prefixes = [
        None,
        "",
        "c",
        "Ca",
        "cat",
        "cat ",
        "dog C",
        "é",
        "?",
        "hot-d",
        "x\xa0c",
        _QUERY_TEXTS[-1][:34],
    ]
    entry_template = '{ "title":"a.txt", "occurances":"07", "context":"%s" }'
    contexts = [
        "plain",
        'said "so" }',
        "tab\there",
        "bad \\q",
        "good \\n \\u00e9",
        "",
        "two\nlines",
    ]
    bodies = [
        f'{{"results":[{entry_template % "first"}, {entry_template % context} ] }}'
        for context in contexts
    ]
    return {
        "books": [
            (
                name,
                text,
                rng.choice(["x", "X", "", None]),
                rng.choice(
                    [
                        None,
                        timestamp_at(-86_400),
                        timestamp_at(-83_000),
                        timestamp_at(-9e6),
                    ]
                ),
            )
            + (rng.choice(["pets", "farm", "", None]),)
            for name, text in texts.items()
        ],
        "uploads": add_duplicates(
            [
                make_upload(
                    n, rng.choice(paths), random_text(), rng.choice([0, 0, 0, 3])
                )
                for n in range(0, 80, 2)
            ]
            + [
                make_upload(
                    n,
                    f"new{n % 31}.txt",
                    rng.choice([None, "", random_text(), random_text()]),
                )
                for n in range(1, 80, 2)
            ]
        ),
        "removals": add_duplicates(
            [
                (name, timestamp_at(0))
                for name in ("a.txt", "D.TXT", None, "unknown.txt", "notes.gz")
            ]
        ),
        "saved_queries": list(enumerate(_QUERY_TEXTS, -3)),
        "judgments": [
            (
                rng.randrange(-5, 12),
                rng.choice(doc_names),
                rng.choice([0, 1, 2, 3, 7, -1, None]),
            )
            for _ in range(200)
        ],
        "search_requests": add_duplicates(
            [
                (
                    n,
                    random_timestamp(),
                    random_visitor_id(),
                    rng.choice(["verbatim", "normalized"]),
                    random_query(),
                )
                for n in range(300)
            ]
        ),
        "keystrokes": add_duplicates(
            [
                (n, random_timestamp(), random_visitor_id(), rng.choice(prefixes))
                for n in range(300)
            ]
        ),
        "result_opens": add_duplicates(
            [
                (
                    n,
                    random_timestamp(),
                    random_visitor_id(),
                    rng.choice([None, 5, rng.randrange(320), rng.randrange(320)]),
                )
                + (rng.choice(doc_names), rng.choice([1, 2, 9, 0, -1, None]))
                for n in range(400)
            ]
        ),
        "index_lines": [
            ("index.txt", line)
            for line in (
                *(
                    None,
                    "",
                    " ",
                    "cat",
                    "cat old.txt",
                    "cat old.txt 02 a.txt 5 ",
                    "cat\told.txt  7",
                    "Cat old.txt 1 ",
                ),
                *(
                    "dog old.txt 0 ",
                    "dog x.txt 1 my book.txt 2 ",
                    "dog y.txt -1 ",
                    "dog y.txt 1234567890 ",
                ),
                *(
                    "cow y.txt \u0663 ",
                    "cow z.txt 1\u2028",
                    "bird old.txt 1 old.txt 3 lone.txt 999999999",
                ),
            )
        ],
        "count_lines": [
            ("counts.txt", line)
            for line in (
                *(
                    None,
                    "",
                    "old.txt cat\t7",
                    "old.txt cat\t3",
                    "(hdfs://host/b/old.txt bird ,04)",
                    "old.txt \t3",
                ),
                *(
                    "(old.txt fish ,1)",
                    "(dir/ fish ,1)",
                    "(old.txt  ,2)",
                    "my book.txt cat\t1",
                    "x.txt cat 1",
                ),
                *(
                    "x.txt cat\t1 ",
                    "x.txt cat\t1\x85",
                    "x.txt cat\t",
                    "dir/x.txt cat\t2",
                ),
                *("(a.txt cow\t2", "(x.txt a ,1"),
            )
        ],
        "result_files": list(
            enumerate(
                [
                    *bodies,
                    *(
                        None,
                        "",
                        bodies[0][:-20],
                        bodies[0] + " x",
                        '{"error":"no index"}',
                        '{"results":[ ] }',
                    ),
                    *(
                        '{"results":[{"title":"t"},null,{"title":"u"}]}',
                        '{"results":[{"occurances":"x"},{}]}',
                    ),
                    *(
                        '{"results":[{"occurances":7}]}',
                        '{"results":["a"]}',
                        '{"results":{"title":"t"}}',
                    ),
                    f'{{"results":[{", ".join([entry_template % "many"] * 120)} ] }}',
                ]
            )
        ),
        "suggestion_replies": [],
        "documents": [
            (-1, "Tion\nther"),
            (7, None),
            (123456789, "x\r\n ble, BLE"),
            (8, "Tion\nther"),
        ],
    }
