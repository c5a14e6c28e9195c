import math
import os

import numpy as np
import pytest

from starsift.plans import inputs
from starsift.plans.text import apply_list_edits
from tests import plain
from tests.support import assert_same_rows, to_tuples


def build_confusion_matrix(result, data_dir: str) -> np.ndarray:
    cells = sorted(to_tuples(result))
    assert [cell[:2] for cell in cells] == [
        (t, p) for t in range(1, 6) for p in range(1, 6)
    ]
    ratings = [row["rating"] for row in plain.load_workbook_corpus(data_dir)]
    n_labelled = sum(rating in plain.VALID_RATINGS for rating in ratings)
    matrix = np.reshape([n for _, _, n in cells], (5, 5))
    assert matrix.sum() == math.ceil(n_labelled * 15 / 100)
    return matrix


def test_list_edits_are_atomic_and_idempotent(spark, data_dir, tmp_path, monkeypatch):
    def simulate_failure(*_):
        raise InterruptedError

    for target in (
        "plans.inputs.rules_from_files",
        "operators.corpus_versions.write_facts",
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(f"starsift.{target}", simulate_failure)
            apply_list_edits(spark, data_dir, str(tmp_path))
        assert [path.name for path in tmp_path.glob("version=*")] == ["version=0"]

    rules = plain.rules_from_files(data_dir)
    expected = []
    for review in plain.corpus(data_dir):
        old = review["tokens"]
        new = plain.tokens(review["review_text"], *rules)
        changes = new != old, sorted(set(new) - set(old)), sorted(set(old) - set(new))
        expected.append(
            (review["review_id"], review["rating"], plain.join_words(new), *changes)
        )
    for _ in range(2):
        assert_same_rows(apply_list_edits(spark, data_dir, str(tmp_path)), expected)
    assert len(list(tmp_path.glob("version=*"))) == 2
