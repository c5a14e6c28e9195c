import math
import warnings
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from starsift.plans import inputs, scoring, training
from starsift.plans.rows import train_valid_split
from starsift.plans.sequences import build_training_set
from tests import odd_tables, plain
from tests.support import assert_same_rows, records, to_tuples


def n_held_out(n_labelled: int) -> int:
    return math.ceil(n_labelled * 15 / 100)


def assert_beats_majority_baseline(ratings: list[int], accuracy: float) -> None:
    assert len(ratings) >= 300
    assert accuracy >= max(Counter(ratings).values()) / len(ratings) + 0.10


def assert_valid_probabilities(probs: list[list[float]], predicted: list[int]) -> None:
    assert np.shape(probs)[1] == 5 and np.min(probs) >= 0
    np.testing.assert_allclose(np.sum(probs, axis=1), 1, atol=1e-9)
    assert (np.argmax(probs, axis=1) + 1).tolist() == list(predicted)


@pytest.fixture(scope="module")
def held_out(spark, medium_dir) -> dict[int, int]:
    valid_df = train_valid_split(spark, medium_dir).filter("split = 'valid'")
    return dict(to_tuples(valid_df.select("review_id", "rating")))


def test_build_training_set(spark, data_dir, tmp_path):
    actual_df = build_training_set(spark, data_dir, str(tmp_path))
    corpus = plain.corpus(data_dir)
    labelled = plain.labelled(data_dir)
    vocabulary = plain.vocabulary(corpus)
    weights = plain.class_weights(labelled)
    splits = {
        row_id: split
        for row_id, _, split in to_tuples(train_valid_split(spark, data_dir))
    }
    expected = [
        (
            review["review_id"],
            splits[review["review_id"]],
            plain.sequence(review["tokens"], vocabulary, 300),
            [float(review["rating"] == rating) for rating in plain.VALID_RATINGS],
            weights[review["rating"]],
        )
        for review in labelled
    ]
    assert_same_rows(actual_df, expected)
    counts = {
        "examples/split=valid": n_held_out(len(labelled)),
        "examples/split=train": len(labelled) - n_held_out(len(labelled)),
        "invalid_ratings": len(corpus) - len(labelled),
        "vocabulary": len(vocabulary),
    }
    assert {
        name: spark.read.parquet(str(tmp_path / name)).count() for name in counts
    } == counts


@pytest.fixture(scope="module")
def classified(spark, medium_dir, tmp_path_factory) -> tuple[list[tuple], str]:
    """Return the default classifier's predictions and model path; fail at the iteration limit."""
    out_dir = tmp_path_factory.mktemp("classifier")
    with warnings.catch_warnings():
        warnings.filterwarnings("error", "the fit reached")
        return (
            to_tuples(training.train_classifier(spark, medium_dir, str(out_dir))),
            f"{out_dir}/model",
        )


def test_warns_when_fit_reaches_max_iterations(spark, odd_dir):
    with pytest.warns(UserWarning, match="the fit reached max_iterations"):
        training.train_classifier(spark, odd_dir, max_iterations=2)


def test_classifier_beats_baseline_and_matches_saved_model(
    spark, medium_dir, held_out, classified
):
    rows, model_dir = classified
    ids, _, _, probs, predicted = zip(*rows)
    assert sorted(ids) == [review["review_id"] for review in plain.labelled(medium_dir)]
    assert_valid_probabilities(probs, predicted)
    assert set(predicted) == {1, 2, 3, 4, 5}
    valid = [row for row in rows if row[1] == "valid"]
    assert {row[0]: row[2] for row in valid} == held_out
    assert_beats_majority_baseline(
        held_out.values(), np.mean([row[2] == row[4] for row in valid])
    )

    reloaded_df = scoring.predict_proba(spark, medium_dir, model_dir)
    reloaded_probs = {
        review_id: values for review_id, values, _ in to_tuples(reloaded_df)
    }
    np.testing.assert_allclose(
        [reloaded_probs[review_id] for review_id in ids], probs, atol=1e-12
    )


def test_validation_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    before = sorted(to_tuples(training.train_classifier(spark, odd_dir)))
    non_duplicate_ids = {row[0] for row in odd_tables.reviews() if row[1] != "H3"}
    valid = [
        (review_id, str(rating))
        for review_id, split, rating, *_ in before
        if split == "valid"
    ]
    review_ids, ratings = zip(*[pair for pair in valid if pair[0] in non_duplicate_ids])
    rotated = dict(zip(review_ids, ratings[1:] + ratings[:1]))
    reviews = [
        (*row[:4], rotated.get(row[0], row[4]), *row[5:])
        for row in odd_tables.reviews()
    ]
    after = training.train_classifier(
        spark, odd_tables.write(tmp_path, reviews=reviews)
    )
    after = sorted(to_tuples(after))
    assert [row[2] for row in after] != [row[2] for row in before]
    np.testing.assert_allclose(
        [row[3] for row in after], [row[3] for row in before], atol=1e-6
    )


def test_training_with_tables_too_large_to_broadcast(spark, odd_dir, request):
    expected = to_tuples(training.train_classifier(spark, odd_dir))
    request.getfixturevalue("no_broadcasts")
    assert_same_rows(
        training.train_classifier(spark, odd_dir), expected, tolerance=1e-6
    )


@pytest.mark.parametrize("ratings", ["3", "12"])
def test_classifier_handles_missing_classes(spark, tmp_path, ratings):
    rows = odd_tables.reviews()
    reviews = [
        (*row[:4], ratings[idx % len(ratings)], *row[5:])
        for idx, row in enumerate(rows)
    ]
    scored_df = training.train_classifier(
        spark, odd_tables.write(tmp_path, reviews=reviews)
    )
    probs, predicted = zip(*to_tuples(scored_df.select("probs", "predicted_rating")))
    assert_valid_probabilities(probs, predicted)
    assert set(map(str, predicted)) <= set(ratings)


def test_training_requires_rated_reviews(spark, tmp_path):
    with pytest.raises(ValueError, match="no validly rated reviews"):
        training.train_classifier(spark, odd_tables.write(tmp_path, reviews=[]))


def test_model_roundtrip_preserves_raw_text_predictions(spark, data_dir):
    rows = to_tuples(training.model_roundtrip(spark, data_dir))
    assert len(rows) == n_held_out(len(plain.labelled(data_dir)))
    np.testing.assert_allclose(
        [row[3] for row in rows], [row[2] for row in rows], atol=1e-12
    )


def test_reloaded_model_beats_majority_baseline(spark, medium_dir):
    rows = to_tuples(training.model_roundtrip(spark, medium_dir))
    is_correct = [
        np.argmax(reloaded_probs) + 1 == rating for _, rating, _, reloaded_probs in rows
    ]
    assert_beats_majority_baseline([row[1] for row in rows], np.mean(is_correct))


def test_unrated_review_predictions_match_default_classifier(
    spark, medium_dir, classified
):
    rated_df = training.rate_unrated_reviews(spark, medium_dir).drop("given_rating")
    expected_df = scoring.predict_proba(spark, medium_dir, classified[1])
    assert_same_rows(
        rated_df, expected_df.join(rated_df, "review_id", "left_semi"), tolerance=1e-3
    )


def test_rate_unrated_reviews(spark, odd_dir):
    rows = to_tuples(training.rate_unrated_reviews(spark, odd_dir))
    reviews = {
        review["review_id"]: review for review in plain.load_tokenized_reviews(odd_dir)
    }
    raw_ratings = [
        (review_id, review["rating"]) for review_id, review in reviews.items()
    ]
    expected = [pair for pair in raw_ratings if pair[1] not in plain.VALID_RATINGS]
    assert_same_rows([row[:2] for row in rows], expected)
    assert_valid_probabilities([row[2] for row in rows], [row[3] for row in rows])
    probs_by_tokens = defaultdict(set)
    for review_id, _, probs, _ in rows:
        probs_by_tokens[tuple(reviews[review_id]["tokens"])].add(tuple(probs))
    assert all(len(distinct_probs) == 1 for distinct_probs in probs_by_tokens.values())


def test_compare_class_weights(spark, medium_dir, held_out):
    rows = {
        row[:2]: row[2:]
        for row in to_tuples(training.compare_class_weights(spark, medium_dir))
    }
    labelled = plain.labelled(medium_dir)
    class_counts = Counter(held_out.values())
    assert len(rows) == 15
    for name, mu in (("none", 1e-9), ("mild", 0.15), ("standard", 0.5)):
        for rating, weight in plain.class_weights(labelled, mu).items():
            actual_weight, n_valid, n_correct, recall = rows[name, int(rating)]
            assert (actual_weight, n_valid) == (
                pytest.approx(weight),
                class_counts[int(rating)],
            )
            assert recall == n_correct / n_valid
        accuracy = sum(rows[name, rating][2] for rating in class_counts) / len(held_out)
        assert_beats_majority_baseline(held_out.values(), accuracy)
    minority_correct = {
        name: rows[name, 1][2] + rows[name, 2][2] for name in ("none", "standard")
    }
    assert minority_correct["standard"] > minority_correct["none"]


def assert_rate_follows_validation_loss(history: list[tuple]) -> None:
    epochs, learning_rates, losses, _, val_losses, _ = zip(*history)
    assert epochs == tuple(range(len(history)))
    assert learning_rates[:4] == (0.001,) * 4
    for e in epochs[4:]:
        plateaued = val_losses[e - 3] - val_losses[e - 1] <= 0.006 * val_losses[e - 1]
        assert learning_rates[e] == pytest.approx(
            learning_rates[e - 1] * (0.75 if plateaued else 1)
        )
    assert 0 < losses[-1] < losses[0] and np.isfinite(history).all()


def test_training_history(spark, medium_dir, held_out):
    history = sorted(to_tuples(training.training_history(spark, medium_dir)))
    assert len(history) == 20
    assert_rate_follows_validation_loss(history)
    assert_beats_majority_baseline(held_out.values(), history[-1][-1])


def reference_training_history(
    spark, data_dir: str, n_epochs: int, n_batches: int
) -> list[tuple]:
    """Run the standard training schedule on a dense matrix of standardised mean embeddings."""
    dataset = inputs.training_set(spark, data_dir)
    batch_sql = f"IF(split = 'train', pmod(xxhash64('batch', 37458, review_id), {n_batches}), -1)"
    rows = to_tuples(
        dataset.examples.selectExpr("sequence", "rating - 1", "class_weight", batch_sql)
    )
    labels, sample_weights, batch_ids = map(np.array, list(zip(*rows))[1:])
    vectors = dataset.embedding_weights().astype(float)
    is_train = batch_ids >= 0
    means = np.array(
        [vectors[row[0]].mean(axis=0) - vectors[row[0]].mean() for row in rows]
    )
    standardised = (means - means[is_train].mean(axis=0)) / means[is_train].std(axis=0)
    layer = plain.SoftmaxLayer(np.zeros((301, 5)), standardised, labels, sample_weights)
    history, lr = [], 0.001
    for epoch in range(n_epochs):
        lr = plain.next_learning_rate(lr, [row[4] for row in history])
        for batch_id in range(n_batches):
            layer.step(batch_ids == batch_id, lr)
        history.append(
            (epoch, lr, *layer.judge(is_train), *layer.judge(~is_train, False))
        )
    return history


def test_training_history_on_edge_case_rows(spark, odd_dir):
    history = sorted(to_tuples(training.training_history(spark, odd_dir)))
    assert_rate_follows_validation_loss(history)
    assert_same_rows(
        history, reference_training_history(spark, odd_dir, 20, 4), tolerance=1e-7
    )


def test_fine_tuning_learns_missing_embeddings(
    spark, medium_dir, tmp_path, held_out, classified
):
    embeddings_df = training.fine_tune_embeddings(spark, medium_dir, str(tmp_path))
    rows_by_word = {row[1]: row for row in to_tuples(embeddings_df)}
    pretrained = {row["word"] for row in records(medium_dir, "word_vectors")}
    train_words = {
        word
        for review in plain.labelled(medium_dir)
        for word in [word for word in review["tokens"] if word in rows_by_word][:299]
        if review["review_id"] not in held_out
    }
    for word, (_, _, was_pretrained, shift, vector) in rows_by_word.items():
        if word.islower():
            assert was_pretrained == (word in pretrained)
            assert (shift > 0) == (word in train_words)
            assert any(vector) == (word in train_words or word in pretrained)
    history = sorted(to_tuples(spark.read.parquet(str(tmp_path / "history"))))
    assert history[-1][2] < history[0][2]
    baseline_losses = [
        -math.log(row[3][row[2] - 1]) for row in classified[0] if row[1] == "valid"
    ]
    assert min(row[4] for row in history) < np.mean(baseline_losses)
    assert_beats_majority_baseline(
        held_out.values(), min(history, key=lambda row: row[4])[-1]
    )
