"""DuckDB reference queries for the jobs that analyse training runs."""

USABLE_SCORES = """
usable AS (
    SELECT DISTINCT run_id, review_id, scored_at, rating AS true_rating,
        list_position(probs, list_max(probs)) AS predicted_rating,
        probs[rating]::DOUBLE AS true_prob,
        -ln(least(greatest(true_prob, 1e-7), 1 - 1e-7)) AS loss
    FROM run_scores
    WHERE rating BETWEEN 1 AND 5 AND len(probs) = 5
        AND len(list_filter(probs, lambda p: NOT isnan(p))) = 5
)"""

LATEST_EPOCHS = """
epochs AS (
    SELECT * FROM epoch_logs
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1
)"""

ARGMAX = """
SELECT DISTINCT run_id, review_id,
    CASE WHEN list_count(probs) = len(probs) THEN list_position(probs, list_max(probs)) - 1 END
        AS class_index,
    class_index + 1 AS predicted_rating
FROM run_scores"""

CONFUSION_REPORT = f"""
WITH {USABLE_SCORES},
classes AS (SELECT DISTINCT run_id, unnest([true_rating, predicted_rating]) AS rating FROM usable),
cells AS (
    SELECT run_id, true_rating, predicted_rating, count(review_id) AS n
    FROM classes AS actual (run_id, true_rating)
    JOIN classes AS predicted (run_id, predicted_rating) USING (run_id)
    LEFT JOIN usable USING (run_id, true_rating, predicted_rating)
    GROUP BY ALL
)
SELECT *, n / nullif(sum(n) OVER (PARTITION BY run_id, true_rating), 0) AS row_share,
    n > max(n) OVER (PARTITION BY run_id) / 2 AS highlighted
FROM cells"""

CONFUSION_MATRIX = f"""
WITH {USABLE_SCORES},
classes AS (
    SELECT list_distinct(list(DISTINCT true_rating) || list(DISTINCT predicted_rating)) AS seen
    FROM usable
),
grid AS (
    SELECT true_rating, unnest(seen) AS predicted_rating
    FROM (SELECT unnest(seen) AS true_rating, seen FROM classes)
)
SELECT true_rating, predicted_rating, count(review_id) AS n
FROM grid LEFT JOIN usable USING (true_rating, predicted_rating) GROUP BY ALL"""

CLASS_NAMES = f"""
WITH {USABLE_SCORES}
SELECT run_id, list_sort(list(DISTINCT true_rating)) AS ratings FROM usable GROUP BY run_id"""

CLASS_REPORT = f"""
WITH {USABLE_SCORES},
actual AS (
    SELECT run_id, true_rating AS rating, count(*) AS n_true,
        count(*) FILTER (predicted_rating = true_rating) AS hits
    FROM usable GROUP BY ALL
),
predicted AS (SELECT run_id, predicted_rating AS rating, count(*) AS n FROM usable GROUP BY ALL)
SELECT run_id, rating, n_true, coalesce(n, 0) AS n_predicted,
    hits / n_true AS recall, hits / n AS "precision"
FROM actual LEFT JOIN predicted USING (run_id, rating)"""

RUN_METRICS = f"""
WITH {USABLE_SCORES}
SELECT run_id, count(*) AS n, avg((true_rating = predicted_rating)::INT) AS accuracy,
    avg(loss) AS cross_entropy, avg(greatest(1, ln(0.5 / share)) * loss) AS weighted_cross_entropy
FROM (
    SELECT *,
        count(*) OVER (PARTITION BY run_id, true_rating) / count(*) OVER (PARTITION BY run_id)
            AS share
    FROM usable
)
GROUP BY run_id"""

ACCURACY = f"""
WITH {USABLE_SCORES}
SELECT count(*) AS n, avg((true_rating = predicted_rating)::INT) AS accuracy FROM usable"""

CROSS_ENTROPY = f"""
WITH {USABLE_SCORES}
SELECT count(*) AS n, avg(loss) AS cross_entropy,
    avg(greatest(1, ln(0.5 / share)) * loss) AS weighted_cross_entropy
FROM (SELECT *, count(*) OVER (PARTITION BY true_rating) / count(*) OVER () AS share FROM usable)"""

WORST_PREDICTIONS = f"""
WITH {USABLE_SCORES}
SELECT run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY true_prob, review_id))::INT AS place,
    review_id, true_rating, predicted_rating, true_prob, review_text
FROM usable LEFT JOIN reviews USING (review_id)
WHERE true_rating <> predicted_rating
QUALIFY place <= 20"""

ACCURACY_BY_HOTEL = f"""
WITH {USABLE_SCORES}
SELECT hotel_code, count(*) AS n, count(DISTINCT review_id) AS n_reviews,
    avg((true_rating = predicted_rating)::INT) AS accuracy,
    avg(predicted_rating - true_rating) AS mean_error
FROM usable LEFT JOIN reviews USING (review_id) GROUP BY hotel_code"""

LOSS_PLATEAU = f"""
WITH {LATEST_EPOCHS},
sound AS (SELECT * FROM epochs WHERE NOT isnan(val_loss))
SELECT e.run_id, e.epoch,
    CASE WHEN e.epoch > 3 THEN earlier.val_loss - recent.val_loss END AS improvement,
    coalesce(improvement <= abs(recent.val_loss) * (0.002::DOUBLE * 3), false) AS plateau
FROM epochs AS e
LEFT JOIN sound AS recent ON recent.run_id = e.run_id AND recent.epoch = e.epoch - 1
LEFT JOIN sound AS earlier ON earlier.run_id = e.run_id AND earlier.epoch = e.epoch - 3"""

LR_SCHEDULE = f"""
WITH {LATEST_EPOCHS},
watched AS (
    SELECT *, CASE WHEN loss_type = 'loss' THEN loss ELSE val_loss END AS x
    FROM epochs JOIN training_runs USING (run_id)
),
sound AS (SELECT * FROM watched WHERE NOT isnan(x)),
flagged AS (
    SELECT e.*,
        e.epoch > e.lookback_epochs AND coalesce(
            earlier.x - recent.x
                <= abs(recent.x) * (coalesce(e.decay_threshold, 0.002) * e.lookback_epochs),
            false) AS decayed,
        e.epoch > e.lookback_epochs AND coalesce(e.epoch IN e.spike_epochs, false) AS spiked
    FROM watched AS e
    LEFT JOIN sound AS recent ON recent.run_id = e.run_id AND recent.epoch = e.epoch - 1
    LEFT JOIN sound AS earlier
        ON earlier.run_id = e.run_id AND earlier.epoch = e.epoch - e.lookback_epochs
)
SELECT run_id, epoch, decayed, spiked,
    base_lr * pow(coalesce(decay_multiple, 0.5), sum(decayed::INT) OVER so_far)
        * pow(coalesce(spike_multiple, 10), sum(spiked::INT) OVER so_far) AS learning_rate
FROM flagged WINDOW so_far AS (PARTITION BY run_id ORDER BY epoch)"""

BEST_EPOCHS = f"""
WITH {LATEST_EPOCHS}
SELECT *, row_number() OVER (ORDER BY val_loss, run_id) AS place
FROM (
    SELECT run_id, epoch AS best_epoch, val_loss, val_acc, n_epochs
    FROM (SELECT *, count(*) OVER (PARTITION BY run_id) AS n_epochs FROM epochs)
    WHERE NOT isnan(val_loss)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_loss, epoch) = 1
)"""
