from starsift.llm.__main__ import JOBS, main
from tests.llm.corpora import write_tables
from tests.support import assert_same_rows


def test_list_shows_every_job_with_settings_and_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == 2 * len(JOBS) and "shard_plan [n_shards=8]" in lines


def test_run_applies_settings_and_saves_result(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", documents=list(enumerate("abcdef")))
    main(
        ["run", "shard_plan", data_dir, "n_shards=2", "--save", str(tmp_path / "plan")]
    )
    shard_counts_df = (
        spark.read.parquet(str(tmp_path / "plan")).groupBy("shard").count()
    )
    assert_same_rows(shard_counts_df, [(0, 3), (1, 3)])
