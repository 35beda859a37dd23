"""Tests for the command-line interface."""

import json
import shlex

import pytest

from shelfsearch import cli
from tests import samples
from tests.samples import PET_BOOKS, make_upload
from tests.support import assert_rows


def write_files(directory, texts):
    directory.mkdir()
    for name, text in texts.items():
        (directory / name).write_bytes(text.encode())


def parse_hits(json_text):
    return [
        (hit["title"], hit["occurances"], bool(hit["context"]))
        for hit in json.loads(json_text)["results"]
    ]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a helper that runs a CLI command, expanding ``~`` to ``tmp_path``, and returns its stdout."""

    def run_command(command):
        cli.main(
            [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)], spark
        )
        return capsys.readouterr().out

    return run_command


def test_build_add_search(run, tmp_path):
    write_files(tmp_path / "books", PET_BOOKS)
    write_files(
        tmp_path / "new",
        {
            "g.txt": "cat " * 10,
            "a.txt": "zebra",
            "f.txt": "cat",
            "h +%20": "",
            "_x": "cat",
        },
    )
    run("build --store ~/store --files ~/books")
    assert (
        run("add --store ~/store --files ~/new")
        == "added: 2\nduplicate: 2\nhidden: 1\n"
    )
    assert run("add --store ~/store --files '~/new/h +%20'") == "duplicate: 1\n"
    assert run("compact --store ~/store").count("retired: ") == 2

    def search(options=""):
        run(
            f"search --store ~/store --query 'cat dog' --output ~/results.json {options}"
        )
        return parse_hits((tmp_path / "results.json").read_text())

    assert search() == [
        ("g.txt", "10", True),
        ("a.txt", "3", True),
        ("c.txt", "2", True),
        ("b.txt", "2", False),
        ("d.txt", "1", False),
    ]
    assert search("--verbatim --offset 2 --page-size 2") == [
        ("c.txt", "02", True),
        ("b.txt", "02", False),
    ]


def test_paginates_published_results(run, tmp_path):
    samples.write_rows(
        tmp_path / "books", "books", [(f"b{n}", "cat " * n) for n in range(1, 131)]
    )
    run("build --store ~/store --table ~/books")
    for queries in ([(9, "cat")], [(1, "cat"), (2, "Cat")]):
        samples.write_rows(tmp_path / "queries", "saved_queries", queries)
        run("publish --store ~/store --queries ~/queries --output ~/answers")
    assert sorted(
        len(parse_hits(file.read_text()))
        for file in tmp_path.glob("answers/*/*/part-*")
    ) == [0, 130, 130, 130]
    page_command = "page --answers ~/answers --query-id"
    assert parse_hits(run(f"{page_command} 2 --offset 2 --page-size 2")) == [
        ("b128", "128", True),
        ("b127", "127", False),
    ]
    assert parse_hits(run(f"{page_command} 1 --offset 128 --verbatim")) == [
        ("b2", "002", False),
        ("b1", "001", False),
    ]
    assert parse_hits(run(f"{page_command} 2 --verbatim")) == []


def test_text_index_import_add_export(spark, run, tmp_path):
    write_files(tmp_path / "old", {"index.txt": "cat old 2 older 0 \ndog torn\n"})
    uploads = [
        make_upload(1, "new", "cat dog"),
        make_upload(2, "old", "emu"),
        make_upload(3, "two words", "emu"),
    ]
    samples.write_rows(tmp_path / "uploads", "uploads", uploads)
    run("import --store ~/store --files ~/old --quarantine ~/damaged")
    assert spark.read.parquet(str(tmp_path / "damaged")).first().line == "dog torn"
    for report in ("added: 1\nduplicate: 1\n", "duplicate: 2\n"):
        assert (
            run("add --store ~/store --uploads ~/uploads --exportable-names")
            == f"{report}white_space_in_name: 1\n"
        )
        run("export --store ~/store --output ~/index --refused ~/refused")
        assert_rows(
            spark.read.text(str(tmp_path / "index")),
            [("cat new 1 old 2 older 0 ",), ("dog new 1 ",)],
        )


def test_replace_and_remove_report_data_left_on_disk(run, tmp_path):
    write_files(tmp_path / "books", PET_BOOKS)
    write_files(tmp_path / "new", {"b.txt": "second edition"})
    samples.write_rows(tmp_path / "names", "removals", [("a.txt",)])
    run("build --store ~/store --files ~/books")
    (first_batch,) = tmp_path.glob("store/batches/*")
    assert "stay in the store's files" in run("replace --store ~/store --files ~/new")
    assert f"retired: {first_batch}\n" in run(
        "remove --store ~/store --names ~/names --purge"
    )


@pytest.mark.parametrize(
    "arguments",
    ["", "rebuild --store s", "build --store s", "search --store s --query cat"],
)
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.split(), spark)
    assert exc_info.value.code == 2


def test_missing_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="Path does not exist"):
        cli.main(
            [
                "build",
                "--store",
                str(tmp_path / "store"),
                "--files",
                str(tmp_path / "books"),
            ],
            spark,
        )


@pytest.mark.parametrize(
    "arguments",
    ["add --files f", "search --query q --output o", "export --output o --refused r"],
)
def test_missing_index_exits_with_error_message(spark, tmp_path, arguments):
    with pytest.raises(SystemExit, match="There is no index"):
        cli.main([*arguments.split(), "--store", str(tmp_path)], spark)
