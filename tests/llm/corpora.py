"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starsift.sources.tables import table_path

DOCS_SCHEMA = "doc_id bigint, text string"
LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
COLUMNS = {
    "documents": {
        "doc_id": LONG,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": LONG,
    },
    "benchmark": {"item_id": LONG, "text": TEXT},
    "labels": {"doc_id": LONG, "quality": INT, "toxic": INT},
    "pages": {"page_id": LONG, "url": TEXT, "html": TEXT},
    "conversations": {"conv_id": LONG, "turn": LONG, "role": TEXT, "text": TEXT},
    "embeddings": {"vec_id": LONG, "embedding": pa.list_(pa.float32()), "label": INT},
}
# Column names that the operators use internally, plus some that Spark treats specially.
CLASHING_NAMES = (
    "row_key text_hash data digest locator document _metadata fingerprint label count value kind "
    "start words lot row number size matches n_words features _salt first a.b page payload "
    "content original path step shard values carried code error bounds"
).split()


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeioubdklmnrsté", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 9 + ["."]) for word in words)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*", *[lit(name).alias(name) for name in (*CLASHING_NAMES, *extra_names)]
    )


def write_tables(data_dir: Path, clashing: bool = False, **tables: list[tuple]) -> str:
    """Write every table as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        for extra_column in (
            sorted(set(CLASHING_NAMES) - set(columns)) if clashing else ()
        ):
            table = table.append_column(
                extra_column, pa.array([extra_column] * len(rows), TEXT)
            )
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()
