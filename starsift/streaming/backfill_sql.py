"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from starsift.plans import inputs_sql, runs_sql

STREAM_FREQUENT_WORDS = (
    f"WITH {inputs_sql.WORD_COUNTS} SELECT word, n FROM counts WHERE n > 10"
)

STREAM_CONFUSION_MATRIX = f"""
WITH {runs_sql.USABLE_SCORES}
SELECT make_timestamp(epoch_us(scored_at))::DATE AS score_date, true_rating, predicted_rating,
    count(*) AS n
FROM usable GROUP BY ALL"""

STREAM_LR_SCHEDULE = f"""
SELECT run_id, max(epoch) AS last_epoch, arg_max(learning_rate, epoch) AS learning_rate,
    (count(*) FILTER (decayed))::INT AS n_decays, (count(*) FILTER (spiked))::INT AS n_spikes
FROM ({runs_sql.LR_SCHEDULE}) GROUP BY run_id"""
