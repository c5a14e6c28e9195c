"""Physical plan checks for performance regressions that would otherwise only show up at scale."""

import re

import pytest

from starsift.catalog import discover_jobs
from starsift.operators.labels import filter_rated, compute_class_weights
from starsift.plans import inputs
from starsift.sources.tables import read_table
from starsift.sources.vector_files import read_vector_files
from tests.support import assert_same_rows, create_df, override_conf

JOBS = discover_jobs()


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(name: str, mode: str = "simple") -> str:
        with override_conf(spark, "spark.sql.maxMetadataStringLength", "1000"):
            JOBS[name](spark, odd_dir).explain(mode)
        return capsys.readouterr().out

    return explain


def find_shuffles(plan: str) -> list[str]:
    """Return the shuffles that would also occur at scale, excluding small-table repartitions."""
    return re.findall(r"Exchange (\w+.*)ENSURE_REQUIREMENTS", plan)


@pytest.mark.parametrize(
    "name",
    [
        "encode_tokens",
        "evaluate_saved_model",
        "predict_proba",
        "predicted_ratings_by_hotel",
        "remove_stopwords",
        "split_rule_hits",
        "stem_counts",
        "stopword_impact",
        "unique_tokens",
        "vocab_cap",
        "word_tokenize",
    ],
)
def test_text_is_cleaned_and_scored_only_once(plan_of, name):
    plan = plan_of(name, "formatted")
    assert plan.count("american") == 1
    assert plan.count("over_sequences(") <= 1 and plan.count("translate_elements(") <= 1
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "name", ["clean_text", "word_tokenize", "encode_tokens", "predict_proba"]
)
def test_per_review_jobs_prune_columns_and_avoid_shuffles(plan_of, name):
    plan = plan_of(name)
    assert "ReadSchema: struct<review_id:bigint,review_text:string>" in plan
    assert not find_shuffles(plan)


def test_word_counts_run_in_jvm_with_partial_aggregation(plan_of):
    plan = plan_of("vocab_cap")
    assert len(find_shuffles(plan)) == 2
    assert "partial_min(review_id" in plan and "partial_count(1)" in plan
    assert "IsNotNull(review_text)" in plan
    assert not re.search("Python|SortAggregate|loaded_at", plan)


@pytest.mark.parametrize("name", ["bucket_rows", "class_weights"])
def test_distinct_review_count_does_not_shuffle_on_text(plan_of, name):
    assert not any("review_text" in keys for keys in find_shuffles(plan_of(name)))


@pytest.mark.parametrize("name", ["worst_predictions"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, monkeypatch, name):
    # Checkpointing truncates the lineage, which would hide upstream operators from the plan.
    monkeypatch.setattr("starsift.plans.inputs.checkpoint", lambda df: df)
    assert re.search("WindowGroupLimit .*Partial", plan_of(name))


def test_append_only_store_is_read_without_shuffle(plan_of, no_broadcasts):
    assert not re.search("Exchange|Join", plan_of("ingest_workbooks"))


def test_id_and_rating_scans_prune_tokens_column(spark, odd_dir, capsys):
    labelled_df = filter_rated(inputs.materialize_corpus(spark, odd_dir).reviews)
    labelled_df.select("review_id").explain("formatted")
    compute_class_weights(labelled_df).explain("formatted")
    read_schemas = re.findall("ReadSchema: struct<(.*)>", capsys.readouterr().out)
    assert read_schemas == ["review_id:bigint,rating:string", "rating:string"]


@pytest.mark.parametrize("shared", [True, False])
def test_vector_decoder_emits_only_requested_words(
    spark, odd_dir, request, capsys, shared
):
    if not shared:
        request.getfixturevalue("no_broadcasts")
    files_df = read_table(spark, odd_dir, "vector_files")
    result_df = read_vector_files(
        files_df, create_df(spark, [("pool",), ("unheard",)], "word string")
    )
    assert_same_rows(
        result_df,
        read_vector_files(files_df).filter("word = 'pool' OR problem IS NOT NULL"),
    )
    result_df.explain()
    assert ("Join" not in capsys.readouterr().out) == shared


def test_materialized_tokens_round_trip_through_string_column(spark, odd_dir, capsys):
    materialized_df = inputs.materialize_corpus(spark, odd_dir).reviews.select(
        "review_id", "tokens"
    )
    materialized_df.explain("formatted")
    assert (
        "ReadSchema: struct<review_id:bigint,tokens:string>" in capsys.readouterr().out
    )
    assert_same_rows(
        materialized_df, inputs.corpus(spark, odd_dir).select("review_id", "tokens")
    )
