import pytest

from starsift.plans import lists, vectors
from tests import plain
from tests.support import assert_same_rows, records


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_lexicon_scan(spark, data_dir):
    expected = [
        (name, row_no, kind, row[0])
        for name, kind, rows in plain.load_csv_rows(data_dir)
        for row_no, row in enumerate(rows)
        if kind != "split"
    ]
    assert_same_rows(lists.lexicon_scan(spark, data_dir), expected)


def test_split_rule_scan_quarantines_malformed_lines(spark, data_dir, tmp_path):
    rule_files = [
        (name, rows)
        for name, kind, rows in plain.load_csv_rows(data_dir)
        if kind == "split"
    ]
    expected = [
        (name, rule_no, *row)
        for name, rows in rule_files
        for rule_no, row in enumerate(row for row in rows if len(row) == 2 and all(row))
    ]
    assert_same_rows(lists.split_rule_scan(spark, data_dir, str(tmp_path)), expected)
    n_malformed = spark.read.parquet(str(tmp_path / "malformed_lines")).count()
    assert n_malformed == sum(len(rows) for _, rows in rule_files) - len(expected) > 0


def decode_vector_files(data_dir: str) -> dict[int, list | None]:
    vector_files = sorted(
        records(data_dir, "vector_files"), key=lambda file: file["file_id"]
    )
    return {
        file["file_id"]: plain.parse_vector_records(file["content"])
        for file in vector_files
    }


def test_word_vector_scan_quarantines_corrupt_files(spark, data_dir, tmp_path):
    records_by_file = decode_vector_files(data_dir)
    expected = [
        (file_id, record_no, *record)
        for file_id, file_records in records_by_file.items()
        for record_no, record in enumerate(file_records or [])
    ]
    vectors_df = vectors.word_vector_scan(spark, data_dir, str(tmp_path))
    assert_same_rows(vectors_df, expected, tolerance=0)
    quarantine_df = spark.read.parquet(str(tmp_path / "vectors/part=quarantine"))
    corrupt_ids = [
        (file_id,)
        for file_id, file_records in records_by_file.items()
        if file_records is None
    ]
    assert_same_rows(
        quarantine_df.filter("length(problem) > 0").select("file_id"), corrupt_ids
    )


def test_vector_lookup_uses_first_full_length_vector(spark, data_dir):
    first_by_word = {}
    for file_records in decode_vector_files(data_dir).values():
        for word, vector in file_records or []:
            if len(vector) >= 300:
                first_by_word.setdefault(word, vector[:300])
    words = list(plain.vocabulary(plain.corpus(data_dir)).items())[1:-2]
    expected = [
        (word, token_id, word in first_by_word, first_by_word.get(word, [0.0] * 300))
        for word, token_id in words
    ]
    assert_same_rows(vectors.vector_lookup(spark, data_dir), expected, tolerance=0)
