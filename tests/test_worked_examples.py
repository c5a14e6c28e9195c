"""Tests of job output against hand-computed results on synthetic data."""

from math import inf, log, nan

import pytest

from starsift.catalog import discover_jobs
from tests import odd_tables
from tests.odd_tables import at
from tests.support import assert_same_rows

SURE_FIVE = [0, 0, 0, 0.25, 0.75]
TIED = [0, 0.5, 0, 0, 0.5]
# Run 1 predicts six 5s correctly, one 5 as 2, and one 1 (given zero probability) as 5.
SCORES = [(1, review_id, 5, SURE_FIVE) for review_id in (1, 2, 3, 4, 5, 6, 6)]
SCORES += [(1, 7, 5, TIED), (1, 8, 1, SURE_FIVE), (2, 1, 2, TIED)]
SCORES += [(2, 2, 0, TIED), (2, 3, 2, [0.5, nan]), (3, 1, 2, [None, 1.0])]
# Run 1 logs epoch 2 twice with different losses. Run 2 is not in training_runs and skips epoch 1.
LOSSES = [
    (1, 0, 4.0),
    (1, 1, 2.0),
    (1, 2, 9.0),
    (1, 2, 1.0),
    (1, 3, 1.0),
    (1, 4, 1.0),
    (1, 5, nan),
]
LOSSES += [(1, 6, 3.0), (2, 0, 0.5), (2, 3, 0.5), (2, 4, None)]
CELLS = [
    ("A", " 4.5 ", "1e2"),
    ("A", "five", "-INF"),
    ("B", "nan", None),
    (None, ".5", "4,5"),
]

RUN_1_LOSS = 6 * log(4 / 3) + log(2) + log(1e7)
NOT_STALLED = [(1, 0), (1, 1), (1, 2), (1, 3), (1, 6), (2, 0), (2, 3), (2, 4)]
EXPECTED = {
    "argmax": [(1, review_id, 4, 5) for review_id in (1, 2, 3, 4, 5, 6, 8)]
    + [(1, 7, 1, 2), (2, 1, 1, 2), (2, 2, 1, 2), (2, 3, 1, 2), (3, 1, None, None)],
    "confusion_report": [
        *[(1, 1, 1, 0, 0.0, False), (1, 1, 2, 0, 0.0, False), (1, 1, 5, 1, 1.0, False)],
        *[(1, 2, predicted, 0, None, False) for predicted in (1, 2, 5)],
        *[
            (1, 5, 1, 0, 0.0, False),
            (1, 5, 2, 1, 1 / 7, False),
            (1, 5, 5, 6, 6 / 7, True),
        ],
        (2, 2, 2, 1, 1.0, True),
    ],
    "confusion_matrix": [
        (1, 1, 0),
        (1, 2, 0),
        (1, 5, 1),
        (2, 1, 0),
        (2, 2, 1),
        (2, 5, 0),
    ]
    + [(5, 1, 0), (5, 2, 1), (5, 5, 6)],
    "class_names": [(1, [1, 5]), (2, [2])],
    "class_report": [
        (1, 1, 1, 0, 0.0, None),
        (1, 5, 7, 7, 6 / 7, 6 / 7),
        (2, 2, 1, 1, 1.0, 1.0),
    ],
    "run_metrics": [
        (1, 8, 0.75, RUN_1_LOSS / 8, (RUN_1_LOSS + (log(4) - 1) * log(1e7)) / 8),
        (2, 1, 1.0, log(2), log(2)),
    ],
    "accuracy": [(9, 7 / 9)],
    "cross_entropy": [
        (
            9,
            (RUN_1_LOSS + log(2)) / 9,
            (6 * log(4 / 3) + log(2) + log(4.5) * log(2e7)) / 9,
        )
    ],
    "worst_predictions": [
        (1, 1, 8, 1, 5, 0.0, "text 8"),
        (1, 2, 7, 5, 2, 0.5, "text 7"),
    ],
    "accuracy_by_hotel": [
        ("A", 3, 2, 2 / 3, -1.0),
        ("B", 1, 1, 0.0, 4.0),
        (None, 5, 5, 1.0, 0.0),
    ],
    "loss_plateau": [(1, 4, 1.0, False), (1, 5, 0.0, True)]
    + [(*epoch_key, None, False) for epoch_key in NOT_STALLED],
    "lr_schedule": [(1, epoch, False, False, 1.0) for epoch in range(4)]
    + [(1, 4, True, False, 0.5), (1, 5, True, True, 2.5), (1, 6, False, False, 2.5)],
    "best_epochs": [(2, 0, 0.5, 0.25, 3, 1), (1, 2, 1.0, 0.25, 7, 2)],
    "to_float_or_zero": [(1, 4.5, 100.0), (7, 0.0, -inf), (8, nan, 0.0), (2, 0.5, 0.0)],
    "is_nan": [(1, "val_loss", 8, 1, 0), (2, "val_loss", 3, 0, 1), (1, "acc", 8, 0, 8)]
    + [(2, "acc", 3, 0, 3), (1, "loss", 8, 0, 0), (2, "loss", 3, 0, 0)]
    + [
        (run, name, n, 0, 0)
        for run, n in ((1, 8), (2, 3))
        for name in ("val_acc", "elapsed_us")
    ],
    "downcast_numeric": [
        (run, epoch, at(hour), inf, None, loss, 0.25, 2**31 - 1 if epoch == 0 else None)
        for hour, (run, epoch, loss) in enumerate(LOSSES)
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("worked"),
        run_scores=[(*score, at(0)) for score in SCORES],
        epoch_logs=[
            (run, epoch, at(hour), 1e39, None, loss, 0.25, 2**31 - 1 + epoch)
            for hour, (run, epoch, loss) in enumerate(LOSSES)
        ],
        training_runs=[(1, 1.0, 2, [2, 5])],
        reviews=[
            (review_id, hotel_code, "", f"text {review_id}", rating, date, at(0))
            for review_id, (hotel_code, rating, date) in zip((1, 7, 8, 2), CELLS)
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_result(spark, worked_dir, name):
    assert_same_rows(discover_jobs()[name](spark, worked_dir), EXPECTED[name])
