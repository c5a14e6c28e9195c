"""List the corpus jobs, or run one on the tables in a data directory."""

import argparse
from collections.abc import Sequence

from starsift.cli import add_job_commands
from starsift.llm import queries

JOBS = (
    queries.archive_round_trip,
    queries.main_texts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.personal_data,
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.token_round_trip,
    queries.shard_plan,
    queries.conversation_trie,
    queries.compressed_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starsift.llm", description=__doc__)
    add_job_commands(
        parser.add_subparsers(required=True), {job.__name__: job for job in JOBS}
    )
    options = parser.parse_args(argv)
    options.command(options)


if __name__ == "__main__":
    main()
