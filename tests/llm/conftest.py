import os
from collections.abc import Iterator

import pytest

from tests.support import records, override_conf


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def medium_docs(medium_dir) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in records(medium_dir, "documents")]


@pytest.fixture
def many_tasks(spark, no_broadcasts) -> Iterator[None]:
    """Disable broadcast joins and AQE partition coalescing to simulate a large input."""
    with override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
