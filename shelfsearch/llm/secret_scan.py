"""Secret detection using regexes for well-known formats and compressibility for everything else.

Identifiers in code and prose consist of substrings that occur elsewhere, so a compressor primed with common
identifiers and the surrounding text encodes them in few bytes. A key is random and compresses to about its own
length. Every long token after a sensitive keyword or inside a private key block is scored this way, and reported
if it is incompressible.
"""

import re
from collections.abc import Iterator, Sequence
from random import Random
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfsearch.llm.redaction import redact
from shelfsearch.llm.rows import decodable_text

PATTERNS = {
    "assign": r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_CHARS = 6
NOVEL = "novel"

# Keywords that are likely to be followed by a credential.
SENSITIVE_WORDS = """
    apikey auth authorization bearer cookie credential key passphrase passwd password pwd salt secret session
    signature token""".split()

# Words commonly used in source code identifiers.
IDENTIFIER_WORDS = """
    access account action add address admin algorithm api application argument array attribute authentication
    authorization base buffer build cache callback certificate change check class client code column command
    config configuration connection content context controller count create credentials current data database
    default delete description development directory document element enabled encoding encryption endpoint
    environment error event example exception expires factory field file filter format function generate get handler
    hash header here host identifier index information initialize input instance interface internal item key length
    list load local login manager message method model module name number object options output parameter parse
    password path placeholder private process production property provider public query read refresh registry
    replace repository request required resource response result secret security server service session set
    settings signature source state status storage store string system table test timeout token type update user
    username validate value variable verify version write your""".split()

# Maximum distance from a sensitive keyword to a candidate's start, and the context size on each side of a candidate.
MAX_KEYWORD_DISTANCE_CHARS = 48
CONTEXT_CHARS = 512

_CANDIDATE = re.compile(
    r"(?a)(?<![\w+/~!#$%^&*.-])[\w+/~!#$%^&*-][\w+/~!#$%^&*.-]{10,}[\w+/~!#$%^&*-]=*"
)
_WORD_OR_NUMBER = re.compile(r"[A-Z]?[a-z]+\W*|[A-Z]+\W*|[0-9TZ\W]+")
_URL_CREDENTIAL_PREFIX = r"://[^\s/:@]{1,64}:"
_SENSITIVE = re.compile(
    rf"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?ai:{'|'.join(SENSITIVE_WORDS)})s?(?![a-z])"
    rf"|{_URL_CREDENTIAL_PREFIX}(?=[^\s/@]{{12,256}}@)"
)
# Separates a keyword from its value on the next line: an assignment, then an optional ( or \ or YAML block indicator.
_VALUE_ON_NEXT_LINE = re.compile(
    r"""["']? {0,8}[:=] {0,8}(?:[(\\]|[|>]-?)?\r?\n[ \t]+["']?"""
)
# The body of a PEM or armored OpenPGP private key, after any headers. Line breaks may be escaped, as in JSON.
_LINE_BREAK = r"(?:[ \t]*+(?:[\r\n]|\\[rn]))++[ \t]*+"
_KEY_LINE = rf"[A-Za-z0-9+/=]++(?={_LINE_BREAK}|-----|\Z)"
_KEY_BLOCK = re.compile(
    rf"-----BEGIN [A-Z0-9 ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----(?:{_LINE_BREAK}[A-Za-z-]{{1,20}}: [^\r\n\\]{{0,200}}){{0,8}}"
    rf"{_LINE_BREAK}({_KEY_LINE}(?:{_LINE_BREAK}{_KEY_LINE})*+)"
)
# Texts that do not match this contain no pattern match or sensitive keyword, so they can be skipped.
_PREFILTER_PATTERN = "|".join(
    [
        f"(?i:{'|'.join(SENSITIVE_WORDS)})",
        _URL_CREDENTIAL_PREFIX,
        PATTERNS["access"],
        PATTERNS["hex"],
    ]
)
_COMPOUND_NAME = r"\b[A-Za-z][a-z]{1,15}+(?:[_A-Z][a-z]{2,15}+){1,6}+\b"
_DICTIONARY_BYTES = 2**15
_COMPRESSION_LEVEL = 15
# Very short input is stored without entropy coding, so every context starts with some plain text.
_PREAMBLE = "the quick brown fox jumps over the lazy dog, and then it runs on into the woods where no one sees it again"
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "novelty": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    """A secret's code point offsets, with ``end`` exclusive. ``novelty`` is set only for ``novel`` spans."""

    kind: str
    start: int
    end: int
    novelty: float | None = None


class NoveltyScorer:
    """Scores strings using a zstandard compressor primed with ``dictionary``."""

    def __init__(self, dictionary: bytes):
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compression_dict.precompute_compress(level=_COMPRESSION_LEVEL)
        self._compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dict_data=compression_dict, write_content_size=False
        )

    def novelty(self, candidate: str, context: str) -> float:
        """Return the compressed bytes per character that ``candidate`` (lowercased if all caps) adds to ``context``."""
        prefix, candidate = f"{_PREAMBLE}\n{context}\n", (
            candidate.lower() if candidate.isupper() else candidate
        )
        base_size, total_size = (
            len(self._compressor.compress(text.encode()))
            for text in (prefix, prefix + candidate)
        )
        return (total_size - base_size) / len(candidate)


def find_secrets(
    docs: DataFrame, min_novelty: float = 0.7, n_identifiers: int = 2000
) -> DataFrame:
    """Return ``(doc_id, spans)`` for each row of ``docs``, with spans sorted by start, then in ``PATTERNS`` order.

    A pattern span covers the whole match; matches are leftmost and do not overlap within a kind. ``novel`` spans are
    added where no pattern span covers them. The compressor is primed with the top ``n_identifiers`` identifiers by
    document frequency. Null or empty text has no spans, duplicate rows are each reported, and empty input returns
    no rows.
    """
    return docs.select(
        "doc_id", _find_spans(docs, min_novelty, n_identifiers).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, min_novelty: float = 0.7, n_identifiers: int = 2000
) -> DataFrame:
    """Return all rows of ``docs`` with the spans from ``find_secrets`` replaced as described in ``redact``."""
    return redact(
        docs,
        lambda texts: texts.withColumn(
            "spans", _find_spans(docs, min_novelty, n_identifiers)
        ),
    )


def _find_spans(docs: DataFrame, min_novelty: float, n_identifiers: int) -> Column:
    """Detect secret spans in the ``text`` column, using a dictionary built from the identifiers in ``docs``."""
    dictionary = build_identifier_dictionary(common_identifiers(docs, n_identifiers))

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        scorer = NoveltyScorer(dictionary)
        scan_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        spans = [
            scan(text.as_py(), scorer, min_novelty) if should_scan else []
            for text, should_scan in zip(texts, scan_mask)
        ]
        return pa.array(spans, _SPANS_TYPE)

    return scan_batch(decodable_text())


def common_identifiers(docs: DataFrame, n_identifiers: int) -> list[str]:
    """Return the top compound identifiers by document frequency. Digits are disallowed to exclude widely copied keys."""
    identifiers = F.array_distinct(
        F.regexp_extract_all("text", F.lit(_COMPOUND_NAME), 0)
    )
    counts = (
        docs.select(F.explode_outer(identifiers).alias("name"))
        .groupBy("name")
        .agg(F.count("name").alias("n_docs"))
    )
    top_identifiers = (
        counts.where(F.col("n_docs") > 1)
        .orderBy(F.desc("n_docs"), "name")
        .limit(n_identifiers)
    )
    return [name for name, _ in top_identifiers.collect()]


def build_identifier_dictionary(identifiers: Sequence[str]) -> bytes:
    """Build a zstandard dictionary from ``identifiers`` and synthetic identifiers in common naming styles."""
    rng = Random(0)

    def generate_identifier() -> str:
        words = rng.sample(IDENTIFIER_WORDS, rng.randint(1, 3))
        camel_case = words[0] + "".join(word.title() for word in words[1:])
        styles = [
            camel_case,
            "_".join(words),
            "_".join(words).upper(),
            "-".join(words),
            ".".join(words),
        ]
        return rng.choice(styles)

    samples = [
        " ".join(generate_identifier() for _ in range(8)).encode() for _ in range(400)
    ]
    trained_dict = zstandard.train_dictionary(
        _DICTIONARY_BYTES,
        samples,
        k=256,
        d=6,
        level=_COMPRESSION_LEVEL,
        split_point=1.0,
    )
    # A dictionary consists of entropy tables followed by raw content, so more content can be appended.
    return trained_dict.as_bytes() + " ".join(["", *reversed(identifiers), ""]).encode()


def scan(text: str, scorer: NoveltyScorer, min_novelty: float) -> list[Span]:
    """Return all secret spans in ``text``, sorted by start offset."""
    spans = [
        Span(kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if kind != "assign" or len(match[1]) >= MIN_ASSIGNED_CHARS
    ]
    covered_mask = bytearray(len(text))
    for _, start, end, _ in spans:
        covered_mask[start:end] = b"\1" * (end - start)
    for start, end in _candidates(text):
        if not all(covered_mask[start:end]):
            novelty = scorer.novelty(
                re.sub(_LINE_BREAK, "", text[start:end]),
                _extract_context(text, start, end),
            )
            if novelty >= min_novelty:
                spans.append(Span(NOVEL, start, end, novelty))
                covered_mask[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span.start)


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield the offsets of private key bodies, then of long tokens (excluding words, numbers and dates) that closely
    follow a sensitive keyword on the same line or are assigned to it on the next line.
    """
    yield from (
        block.span(1)
        for block in _KEY_BLOCK.finditer(text)
        if _CANDIDATE.match(block[1])
    )
    sensitive_mask = bytearray(len(text))
    for keyword in _SENSITIVE.finditer(text):
        trailing_text = text[
            keyword.end() : keyword.end() + MAX_KEYWORD_DISTANCE_CHARS
        ].partition("\n")[0]
        sensitive_mask[keyword.end() : keyword.end() + len(trailing_text)] = (
            b"\1" * len(trailing_text)
        )
        if (
            continuation := _VALUE_ON_NEXT_LINE.match(text, keyword.end())
        ) and continuation.end() < len(text):
            sensitive_mask[continuation.end()] = True
    for token in _CANDIDATE.finditer(text):
        if sensitive_mask[token.start()] and not _WORD_OR_NUMBER.fullmatch(token[0]):
            yield token.span()


def _extract_context(text: str, start: int, end: int) -> str:
    """Return the text around a candidate, removing quoted or assigned copies so a repeated key is still detected."""
    context = f"{text[end : end + CONTEXT_CHARS]}\n{text[max(0, start - CONTEXT_CHARS) : start]}"
    if text[start:end] not in context:
        return context
    return re.sub(rf"""(["'=:] *){re.escape(text[start:end])}""", r"\1", context)
