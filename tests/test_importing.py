"""Tests for importing raw files and running jobs through the CLI."""

import os
import random
import struct

import pytest
from pyspark.errors import PythonException

from starsift.catalog import discover_jobs
from starsift.cli import main
from starsift.plans.importing import import_workbooks
from starsift.sources.default_lists import english_stop_words
from starsift.sources.vector_ranges import read_vector_paths
from tests import files, odd_tables
from tests.support import assert_same_rows, records


def generate_vectors_with_delimiter_bytes(
    count: int, alphabet: bytes
) -> list[tuple[str, list[float]]]:
    """Generate vectors from ``alphabet`` bytes, which can mimic the file format's delimiters."""
    rng = random.Random(0)
    vectors = (
        struct.unpack("<6f", bytes(rng.choices(alphabet, k=24))) for _ in range(count)
    )
    return [
        ("é" * rng.randrange(30) + str(i), list(vector))
        for i, vector in enumerate(vectors)
    ]


@pytest.mark.parametrize("range_bytes", [3, 29, 1000, 1 << 20])
def test_vector_records_are_independent_of_byte_range_size(
    spark, tmp_path, range_bytes
):
    contents = {
        "mixed.bin": (generate_vectors_with_delimiter_bytes(200, b" \nab"), b"\n"),
        "only spaces.bin": (generate_vectors_with_delimiter_bytes(60, b" "), b""),
        "one.bin": (generate_vectors_with_delimiter_bytes(1, b"a"), b"\n"),
    }
    for name, (vectors, line_end) in contents.items():
        (tmp_path / name).write_bytes(
            files.build_vector_file(vectors, line_end) + b"ignored " * 9
        )
    (tmp_path / "none.bin").write_bytes(b"0 6\n")
    expected = [
        (f"file:{tmp_path / name}", record_no, *record)
        for name, (vectors, _) in contents.items()
        for record_no, record in enumerate(vectors)
    ]
    assert_same_rows(
        read_vector_paths(spark, str(tmp_path), range_bytes), expected, tolerance=0
    )


def test_truncated_vector_file_fails_import(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(
        files.build_vector_file(generate_vectors_with_delimiter_bytes(50, b"ab"))[:-9]
    )
    with pytest.raises(PythonException, match="ends after 49 of 50 records"):
        read_vector_paths(spark, str(tmp_path), 500).count()


def test_default_stop_words(spark):
    words = english_stop_words()
    assert (
        len(words) == len(set(words)) == 153
        and "would" not in words
        and "wouldn" in words
    )


def test_import_and_run(spark, tmp_path):
    rows = [
        ("H1", "Title", "The cityview wasn't good", "5", "1"),
        ("H1", "T", "A pool", "2", "1"),
    ]
    contents = {
        "workbooks": files.build_workbook(*rows),
        "vectors": files.build_vector_file(
            [*odd_tables.word_vectors()[:8], ("pool", [0.0] * 300)]
        ),
        "additional": b"Column1\ngood\n",
        "split": b"Word1,Word2\ncity,view\n",
    }
    for option, content in contents.items():
        (tmp_path / option).write_bytes(content)
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "words")
    main(
        [
            "import",
            data_dir,
            *(f"--{option}={tmp_path / option}" for option in contents),
        ]
    )
    assert [tuple(row.values())[:6] for row in records(data_dir, "reviews")] == [
        (1, *rows[0]),
        (2, *rows[1]),
    ]
    assert {row["list_name"] for row in records(data_dir, "word_lists")} == {
        "base",
        "additional",
    }
    vectors = {row["word"]: row["vector"] for row in records(data_dir, "word_vectors")}
    assert vectors["pool"] == pytest.approx(dict(odd_tables.word_vectors())["pool"])

    main(["run", "frequent_words", data_dir, "rare_count=0", "--save", output_dir])
    assert_same_rows(
        spark.read.parquet(output_dir), [("city", 1, 1), ("pool", 1, 2), ("view", 1, 3)]
    )


def test_workbook_ids_are_ordered_by_modification_time_then_name(spark, tmp_path):
    for name, mtime in {"c.xlsx": 1000, "b.xlsx": 2000, "a.xlsx": 2000}.items():
        (tmp_path / name).write_bytes(files.build_workbook())
        os.utime(tmp_path / name, (mtime, mtime))
    import_workbooks(spark, f"{tmp_path}/*.xlsx", str(tmp_path / "data"))
    uploads = records(str(tmp_path / "data"), "workbooks")
    workbook_ids = {row["file_name"][-6:]: row["workbook_id"] for row in uploads}
    assert workbook_ids == {"c.xlsx": 1, "a.xlsx": 2, "b.xlsx": 3}


def test_list_command_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines[1::2])


def test_run_command_rejects_unknown_setting():
    with pytest.raises(SystemExit, match="has no setting colour"):
        main(["run", "clean_text", "anywhere", "colour=red"])
