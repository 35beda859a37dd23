"""Tests for corpus directory scans and the text, JSON and XML formats. The malformed inputs are synthetic."""

import random
from xml.parsers import expat

import pytest

from shelfsearch.operators.indexing import build_index
from shelfsearch.operators.search import batch_search
from shelfsearch.plans import ordering
from shelfsearch.queries import exchange
from shelfsearch.session import override_settings
from shelfsearch.sources import folders, index_text, result_json
from shelfsearch.sources.suggestion_xml import parse_suggestions
from tests import brute_force, samples
from tests.samples import EDGE_CASE_BOOKS, PET_BOOKS
from tests.support import assert_rows, get_executed_plan, collect_sorted_rows


@pytest.fixture
def corpus(tmp_path):
    for name, text in (PET_BOOKS | EDGE_CASE_BOOKS).items():
        (tmp_path / name).write_bytes((text or "").encode())
    return tmp_path


def test_scan_documents_preserves_file_names_and_contents(spark, corpus):
    expected = [
        (name, text) for name, text in (PET_BOOKS | EDGE_CASE_BOOKS).items() if text
    ]
    assert_rows(folders.scan_documents(spark, str(corpus)), expected)


def test_scan_lines_reads_single_files(spark, corpus):
    lines = [("A.txt", "cat"), ("A.txt", "dog\x0bbird\x0cfish"), ("A.txt", "")]
    assert_rows(folders.scan_lines(spark, str(corpus / "A.txt")), lines)
    for name in ("[odd]*{name}", "my book+1%20#2, é.txt", "notes.gz"):
        assert_rows(
            folders.scan_lines(spark, str(corpus / name)),
            [(name, EDGE_CASE_BOOKS[name])],
        )


def test_scan_documents_replaces_invalid_utf8(spark, tmp_path):
    (tmp_path / "latin1.txt").write_bytes(b"caf\xe9 au lait")
    assert_rows(
        folders.scan_documents(spark, str(tmp_path)),
        [("latin1.txt", "caf\ufffd au lait")],
    )


def test_exports_round_trip_and_overwrite_previous_output(spark, tmp_path):
    index_path, counts_path, inverted_path, rejected_path, quarantine_path = (
        str(tmp_path / f"output{n}") for n in range(5)
    )
    index = build_index(samples.docs(spark, PET_BOOKS | {"my book.txt": "cat"}))
    for export, path in {
        index_text.export_index: index_path,
        index_text.export_term_counts: counts_path,
    }.items():
        export(
            build_index(samples.docs(spark, {"earlier": "output"})), path, rejected_path
        )
        export(index, path, rejected_path)
        assert_rows(
            spark.read.parquet(rejected_path), [("my book.txt", "white_space_in_name")]
        )

    assert ("cat a.txt 1 b.txt 2 c.txt 1 d.txt 1 ",) in collect_sorted_rows(
        spark.read.text(index_path)
    )
    assert_rows(
        index_text.import_index(spark, index_path, quarantine_path),
        brute_force.postings(PET_BOOKS),
    )
    index_text.invert_term_counts(spark, counts_path, inverted_path, quarantine_path)
    assert_rows(
        spark.read.text(inverted_path), collect_sorted_rows(spark.read.text(index_path))
    )
    assert spark.read.parquet(quarantine_path).isEmpty()


def test_rejects_malformed_index_lines_entirely(spark):
    reasons = {
        "cat": "term_alone",
        "cat a 1 b": "unpaired_field",
        "cat a 1 b -2": "bad_count",
    }
    valid_lines = [None, " ", "Cat a 02 a 1"]
    parsed = index_text.parse_index_lines(
        samples.make_df(spark, "line string", zip([*reasons, *valid_lines]))
    )
    assert_rows(parsed.rejected, reasons.items())
    assert_rows(parsed.postings, [("Cat", "a", 2)])


def test_rejects_malformed_count_lines_and_skips_empty_terms(spark):
    reasons = {
        "my book cat\t1": "shifted_fields",
        "a cat\tmany": "bad_count",
        "(a cat ,1": "bad_count",
    }
    valid_lines = [None, "", "a \t3", "(x/a  ,3)", "a cat\t1", "(s3://x/a cat ,02)"]
    parsed = index_text.parse_count_lines(
        samples.make_df(spark, "line string", zip([*reasons, *valid_lines]))
    )
    assert_rows(parsed.rejected, reasons.items())
    assert_rows(parsed.postings, [("cat", "a", 2)])


def test_counts_malformed_lines_by_file_and_reason(spark, awkward_dir):
    assert_rows(
        exchange.damaged_index_files(spark, awkward_dir),
        [
            ("index", "index.txt", "term_alone", 1, 1 / 15),
            ("index", "index.txt", "unpaired_field", 2, 2 / 15),
            ("index", "index.txt", "bad_count", 4, 4 / 15),
            ("count", "counts.txt", "shifted_fields", 1, 1 / 17),
            ("count", "counts.txt", "bad_count", 5, 5 / 17),
        ],
    )


@pytest.mark.parametrize(("padded", "five"), [(True, "05"), (False, "5")])
def test_result_pages_round_trip_through_json(spark, tmp_path, padded, five):
    queries_df = samples.queries(spark, "dog " * 5, "kat", "zebra", None)
    path = str(tmp_path / "results")
    pages_df = batch_search(
        build_index(samples.docs(spark, PET_BOOKS | EDGE_CASE_BOOKS)), queries_df
    )
    result_json.write_result_documents(pages_df, queries_df, path, padded)
    documents_df = result_json.read_result_documents(spark, path)
    assert f'"occurances":"{five}"' in collect_sorted_rows(documents_df)[0][1]
    assert collect_sorted_rows(documents_df)[2:] == [
        (3, '{"results":[]}'),
        (4, '{"results":[]}'),
    ]
    assert_rows(
        result_json.parse_results(
            documents_df.toDF("file_id", "body"), str(tmp_path / "bad")
        ),
        collect_sorted_rows(pages_df),
    )


def write_answer(spark, output_dir, n_hits):
    """Write a result set with many tied scores and return the rows expected when reading it back."""
    sorted_hits = sorted(
        ((n % 12 + 1, f'"é{n}".txt') for n in range(n_hits)), reverse=True
    )
    rows = [
        (1, "normalized", rank, doc, str(score), ",\r\n]}\u2028")
        for rank, (score, doc) in enumerate(sorted_hits, 1)
    ]
    schema = "query_id long, match_mode string, rank long, doc string, score_text string, context string"
    queries_df = samples.make_df(
        spark, "query_id long, match_mode string", [(1, "normalized"), (2, "verbatim")]
    )
    result_json.write_answers(
        samples.make_df(spark, schema, rows), queries_df, str(output_dir)
    )
    return rows


def test_reads_large_result_set_across_multiple_partitions(
    spark, tmp_path, monkeypatch
):
    rows = write_answer(spark, tmp_path, 2000)
    monkeypatch.setattr(ordering, "SLICE_ROWS", 200)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_settings(spark, small_partition_conf):
        entries_df = result_json.read_answers(spark, str(tmp_path))
        assert_rows(entries_df, rows)
        assert max(entries_df.rdd.glom().map(len).collect()) < 0.7 * len(rows)
        page_df = result_json.read_answer_page(
            spark, str(tmp_path), 1, "normalized", offset=1500, size=7
        )
        assert_rows(page_df, [row[2:] for row in rows[1500:1507]])
        assert result_json.read_answer_page(
            spark, str(tmp_path), 2, "verbatim"
        ).isEmpty()


@pytest.mark.parametrize(
    ("rest", "error"),
    [("", "cut short"), (',{"title":"b\n]}\n', "MALFORMED")],
    ids=["no end", "torn entry"],
)
def test_read_answers_raises_on_malformed_file(spark, tmp_path, rest, error):
    partition_dir = tmp_path / "match_mode=normalized" / "query_id=1"
    partition_dir.mkdir(parents=True)
    # The corruption is synthetic.
    (partition_dir / "part.txt").write_text(
        '{"results":[\n{"title":"a","occurances":"1","context":""}\n' + rest
    )
    with pytest.raises(Exception, match=error):
        result_json.read_answers(spark, str(tmp_path)).collect()


def test_parses_only_strictly_valid_result_documents(spark, tmp_path):
    valid = '{"results":[{"title":"overridden","title":"t","context":null}]}'
    invalid = [
        *(
            "",
            " ",
            valid[:-1],
            valid + "x",
            valid + valid,
            valid + "]",
            valid + ',"x"]',
            valid.replace('"', "'"),
        ),
        *(
            '{"results":[{"title":"t"},]}',
            '{"results":[],"x":NaN}',
            '{"results":[],"x":"\t"}',
            '{"x":["\\q"]}',
        ),
    ]
    schema_mismatches = [
        "null",
        "7",
        f"[{valid}]",
        '{"Results":[]}',
        '{"results":""}',
        '{"results":[{"title":"t"},1]}',
    ]
    reasons = {
        None: "no_body",
        **dict.fromkeys(invalid, "invalid_json"),
        **dict.fromkeys(schema_mismatches, "not_a_result_list"),
        **dict.fromkeys(
            ['{"results":[{"title":1}]}', '{"results":[null,{"x":{}}]}'],
            "value_not_text",
        ),
    }
    files_df = samples.make_df(
        spark, "result_files", enumerate([f" {valid}\n", *reasons])
    )
    assert_rows(
        result_json.parse_results(files_df, str(tmp_path)), [(0, 1, "t", None, None)]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path)).select("body", "reason"), reasons.items()
    )


def test_parses_suggestions_only_from_well_formed_xml(spark):
    body = (
        '<?xml version="1.0"?><r><suggestion/><suggestion data=" A&amp;B "><x><suggestion data="É&#39;"/></x>'
        '</suggestion><!-- <suggestion data="no"/> --><Suggestion data="no"/><suggestion data=""/>'
        '<suggestion data=""/><suggestion data="fifth"/></r>'
    )
    malformed = [
        None,
        "",
        body[:-2],
        body + "<r/>",
        body.replace("&amp;", "&"),
        "<html>Busy<br></html>",
    ]
    malformed += [
        body + "text",
        f" {body}",
        body + "<!--",
        body + "</reply>",
        body.replace("amp", "nbsp"),
        body + "\x01",
    ]
    malformed += [
        body.replace("<x>", '<x a="1" a="2">'),
        body.replace("<x>", "<x a=1>"),
        body.replace("</x>", ""),
    ]
    rows = [
        (1, "A", body),
        (1, "A", body),
        (2, "", body),
        *((n, "a", text) for n, text in enumerate(malformed, 3)),
    ]
    suggestions_df = parse_suggestions(
        samples.make_df(spark, "suggestion_replies", rows)
    )
    assert_rows(
        suggestions_df,
        [(1, 1, "A", " a&b "), (1, 2, "A", "é'"), (1, 3, "A", ""), (1, 4, "A", "")],
    )
    assert "Python" not in get_executed_plan(suggestions_df)


def test_parse_suggestions_matches_expat_on_truncated_and_fuzzed_xml(spark):
    rng = random.Random(9)
    valid_xml = (
        '<r><!--c--><x a="1"><suggestion data="a&lt;"/>t<![CDATA[<]]></x><?p i?></r>'
    )
    fragments = [
        *"<>/&\"'=!-?]; \x01",
        "<x>",
        "</x>",
        "</r>",
        "<!DOCTYPE r>",
        "&#0;",
        "]]>",
        "xmlns:",
    ]
    bodies = [valid_xml[:offset] for offset in range(len(valid_xml))]
    for offset in rng.choices(range(len(valid_xml) + 1), k=1500):
        bodies.append(
            valid_xml[:offset]
            + rng.choice(fragments)
            + valid_xml[offset + rng.randrange(3) :]
        )

    def parse_with_expat(body):
        suggestions, parser = [], expat.ParserCreate()
        parser.StartElementHandler = lambda name, attrs: suggestions.append(
            name == "suggestion" and attrs.get("data")
        )
        try:
            parser.Parse(body, True)
        except expat.ExpatError:
            return []
        return [data.lower() for data in suggestions if data]

    replies_df = samples.make_df(
        spark, "suggestion_replies", [(n, "a", body) for n, body in enumerate(bodies)]
    )
    expected = [
        (n, data) for n, body in enumerate(bodies) for data in parse_with_expat(body)
    ]
    assert_rows(
        parse_suggestions(replies_df).select("reply_id", "suggestion"), expected
    )
