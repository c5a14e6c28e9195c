"""Models must score raw text with their training-time rules, even if the word lists change."""

from pathlib import Path

import numpy as np
import pytest
from starsift.plans import inputs, training
from starsift.plans.sequences import encode_sequences
from starsift.plans.text import apply_list_edits, preprocess_corpus
from starsift.plans.vocabulary import build_vocabulary
from starsift.streaming.backfill import stream_preprocess_corpus
from tests import odd_tables, plain
from tests.support import assert_same_rows, to_tuples

EDITS = {
    "word_lists": [("base", "pool"), ("base", "staff")],
    "split_rules": [(1, "vi", "ew")],
}


@pytest.fixture(scope="module")
def edited_dir(tmp_path_factory) -> str:
    """Write the edge-case tables with edited word lists and split rules."""
    return odd_tables.write(tmp_path_factory.mktemp("edited"), **EDITS)


@pytest.fixture(scope="module")
def prepared_dir(spark, odd_dir, tmp_path_factory) -> str:
    out_dir = str(tmp_path_factory.mktemp("prepared"))
    preprocess_corpus(spark, odd_dir, out_dir)
    return out_dir


def load_raw_texts(spark, data_dir: str, corpus_dir: str) -> dict[int, str]:
    corpus_df = inputs.load_corpus_with_rules(spark, data_dir, corpus_dir).reviews
    if "workbook_id" not in corpus_df.columns:
        return {
            row["review_id"]: row["review_text"]
            for row in plain.load_tokenized_reviews(data_dir)
        }
    workbook_rows = plain.load_workbook_corpus(data_dir)
    texts = {
        (row["workbook_id"], row["row_no"]): row["review_text"] for row in workbook_rows
    }
    lineage = to_tuples(corpus_df.select("review_id", "workbook_id", "row_no"))
    return {
        review_id: texts[workbook_id, row_no]
        for review_id, workbook_id, row_no in lineage
    }


@pytest.mark.parametrize(
    ("job", "settings"),
    [
        (training.fine_tune_embeddings, {"max_epochs": 1, "width": 4}),
    ],
)
def test_jobs_save_corpus_text_rules_with_model(
    spark, odd_dir, edited_dir, prepared_dir, tmp_path, job, settings
):
    job(spark, edited_dir, str(tmp_path), prepared_dir, **settings)
    assert inputs.load_text_rules(
        spark, str(tmp_path / "model")
    ) == inputs.load_text_rules(spark, odd_dir)


def test_rejects_vocabulary_with_mismatched_rules(spark, odd_dir, edited_dir, tmp_path):
    preprocess_corpus(spark, odd_dir, str(tmp_path))
    build_vocabulary(spark, edited_dir, str(tmp_path))
    with pytest.raises(
        ValueError, match=r"vocabulary differ in \d+ stop words.*split rules"
    ):
        encode_sequences(spark, odd_dir, str(tmp_path))


def test_rejects_corpus_without_stored_rules(spark, odd_dir, prepared_dir, tmp_path):
    spark.read.parquet(f"{prepared_dir}/corpus").write.parquet(str(tmp_path / "corpus"))
    with pytest.raises(ValueError, match="does not record the text rules"):
        training.train_classifier(spark, odd_dir, prepared_dir=str(tmp_path))


def test_restart_reuses_completed_stages_and_rejects_changed_inputs(
    spark, tmp_path, monkeypatch
):
    def crash(*_, **__):
        raise InterruptedError

    data_dir = odd_tables.write(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(training, "fit_logistic", crash)
        training.train_classifier(spark, data_dir, out_dir, width=8)
    monkeypatch.setattr(inputs, "training_set", crash)
    expected = to_tuples(training.train_classifier(spark, data_dir, out_dir, width=8))
    monkeypatch.setattr(training, "fit_logistic", crash)
    assert_same_rows(
        training.train_classifier(spark, data_dir, out_dir, width=8), expected
    )

    with pytest.raises(ValueError, match="other width;"):
        training.train_classifier(spark, data_dir, out_dir)
    skipped_tables = dict.fromkeys(odd_tables.COLUMNS)
    odd_tables.write(Path(data_dir), **skipped_tables | EDITS)
    with pytest.raises(ValueError, match="other split_rules, stop_words;"):
        training.train_classifier(spark, data_dir, out_dir, width=8)


def test_retrain_after_list_edits(spark, odd_dir, tmp_path):
    rules, stop_words = plain.rules_from_files(odd_dir)
    updated_dir = odd_tables.write(
        tmp_path / "data",
        word_lists=[("base", word) for word in stop_words],
        split_rules=[(idx, *rule) for idx, rule in enumerate(rules)],
    )
    before, after = (
        sorted(
            to_tuples(
                training.train_classifier(spark, path, width=8).filter(
                    "split = 'valid'"
                )
            )
        )
        for path in (odd_dir, updated_dir)
    )
    reviews = {review["review_id"]: review for review in plain.corpus(odd_dir)}
    expected = []
    for (review_id, _, rating, old_probs, old_pred), (*_, new_probs, new_pred) in zip(
        before, after
    ):
        tokens = plain.tokens(reviews[review_id]["review_text"], rules, stop_words)
        changed = tokens != reviews[review_id]["tokens"]
        expected.append(
            (review_id, rating, changed, old_probs, new_probs, old_pred, new_pred)
        )
    assert not np.allclose(
        [row[3] for row in expected], [row[4] for row in expected], atol=0.01
    )
    actual_df = training.retrain_after_list_edits(
        spark, odd_dir, str(tmp_path / "out"), width=8
    )
    assert_same_rows(actual_df, expected, tolerance=1e-6)
