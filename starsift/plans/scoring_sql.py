"""DuckDB reference queries for the jobs that use the saved linear model."""

from starsift.plans import inputs_sql as steps

_PREDICTED = f"""{steps.ENCODED_FOR_SAVED_MODEL},
entries AS (
    SELECT tensor_name, unnest(weights)::DOUBLE AS weight, generate_subscripts(weights, 1) - 1 AS i
    FROM model_weights
),
features AS (
    SELECT review_id, dimension, avg(value::DOUBLE) AS feature
    FROM steps JOIN (
        SELECT token_id, unnest(embedding) AS value,
            generate_subscripts(embedding, 1) - 1 AS dimension
        FROM vocabulary
    ) USING (token_id)
    GROUP BY ALL
),
scores AS (
    SELECT review_id, bias.i AS class, sum(feature * kernel.weight) + bias.weight AS score
    FROM features
    JOIN entries AS kernel ON kernel.tensor_name = 'linear_kernel' AND kernel.i // 5 = dimension
    JOIN entries AS bias ON bias.tensor_name = 'linear_bias' AND bias.i = kernel.i % 5
    GROUP BY review_id, bias.i, bias.weight
),
predicted AS (
    SELECT review_id, list_transform(odds, lambda x: x / list_sum(odds)) AS probs,
        list_position(odds, list_max(odds)) AS predicted_rating
    FROM (SELECT review_id, list(exp(score) ORDER BY class) AS odds FROM scores GROUP BY ALL)
)"""

PREDICT_PROBA = (
    f"WITH {_PREDICTED} SELECT review_id, probs, predicted_rating FROM predicted"
)

PREDICTED_RATINGS_BY_HOTEL = f"""
WITH {_PREDICTED}
SELECT hotel_code, count(*) AS n_reviews, avg(predicted_rating) AS mean_predicted,
    avg((predicted_rating <= 2)::INT) AS low_share, count(*) FILTER ({steps.IS_RATED}) AS n_rated,
    avg(CASE WHEN {steps.IS_RATED} THEN rating::INT END) AS mean_rating
FROM (SELECT DISTINCT {steps.REVIEW_COLUMNS}, predicted_rating FROM chosen JOIN predicted USING (review_id))
GROUP BY hotel_code"""
