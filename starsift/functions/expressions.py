"""Helpers for building large column expressions efficiently."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform


def constant(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal, sent to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), lambda x: body(x))[0]


def in_list_sql(column_name: str, words: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate over ``words``, which Catalyst turns into a hash set lookup.

    ``Column.isin`` is equivalent but takes a millisecond per word to build.
    """
    literals = ", ".join(_to_sql_literal(word) for word in sorted(set(words)))
    return f"{column_name} IN ({literals})" if literals else "false"


def _to_sql_literal(text: str) -> str:
    return (
        f"'{text}'" if text.isalnum() else f"CAST(X'{text.encode().hex()}' AS STRING)"
    )
