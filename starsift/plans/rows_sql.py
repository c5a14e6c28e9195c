"""DuckDB reference queries for the row-level jobs."""

from starsift.plans import inputs_sql as steps

DROP_INCOMPLETE = (
    f"SELECT review_id, {steps.REVIEW_COLUMNS} FROM reviews WHERE {steps.IS_COMPLETE}"
)

DEDUP_ROWS = f"""
SELECT min(review_id) AS review_id, {steps.REVIEW_COLUMNS}, count(*) AS n_copies FROM reviews GROUP BY ALL"""

BUCKET_ROWS = f"""
WITH {steps.DEDUPLICATED_REVIEWS}
SELECT review_id, ((review_id % 12 + 12) % 12)::INT AS group_id FROM chosen"""

CLASS_WEIGHTS = f"""
WITH {steps.DEDUPLICATED_REVIEWS}
SELECT rating::INT AS rating, count(*) AS n,
    greatest(1, ln(0.5 * sum(count(*)) OVER () / count(*))) AS weight,
    greatest(1, ln(0.15 * sum(count(*)) OVER () / count(*))) AS mild_weight
FROM chosen WHERE {steps.IS_RATED} GROUP BY rating"""

ONE_HOT_LABELS = """
SELECT review_id, rating, class_index,
    list_transform(range(n_classes), lambda k: (k = class_index)::DOUBLE) AS target
FROM (
    SELECT *, (dense_rank() OVER (ORDER BY rating) - 1)::INT AS class_index,
        count(DISTINCT rating) OVER () AS n_classes
    FROM reviews WHERE rating IS NOT NULL
)"""

GROUPED_APPLY = f"""
SELECT review_id, hotel_code,
    (review_title){steps.NORMALIZE_TEXT}{steps.STRIP_NON_LETTERS} AS processed_text,
    count(*) OVER (PARTITION BY hotel_code) AS group_size,
    row_number() OVER (PARTITION BY hotel_code ORDER BY review_id) - 1 AS group_pos
FROM reviews"""

TO_FLOAT_OR_ZERO = r"""
SELECT review_id, numbers[1] AS rating_value, numbers[2] AS date_value
FROM (
    SELECT review_id, ([rating, review_date])
        .list_transform(lambda cell: regexp_replace(cell, '^[\s\v]+|[\s\v]+$', '', 'g'))
        .list_transform(lambda cell: CASE
            WHEN regexp_full_match(cell, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf(inity)?)')
            THEN cell::DOUBLE ELSE 0 END) AS numbers
    FROM reviews
)"""

DOWNCAST_NUMERIC = """
SELECT TRY_CAST(run_id AS INT) AS run_id, epoch, logged_at,
    coalesce(TRY_CAST(COLUMNS('loss|acc') AS FLOAT), sign(COLUMNS('loss|acc')) * 'inf'::FLOAT),
    TRY_CAST(elapsed_us AS INT) AS elapsed_us
FROM epoch_logs"""

IS_NAN = """
SELECT run_id, column_name, count(*) AS n_rows,
    count(*) FILTER (isnan(value)) AS n_nan, count(*) FILTER (value IS NULL) AS n_null
FROM (
    SELECT run_id, unnest(['loss', 'acc', 'val_loss', 'val_acc', 'elapsed_us']) AS column_name,
        unnest([loss, acc, val_loss, val_acc, elapsed_us::DOUBLE]) AS value
    FROM epoch_logs
)
GROUP BY ALL"""
