"""Column expressions shared by the operators."""

from lakeml.functions.expressions import (
    INTEGER_TEXT,
    as_text,
    ident,
    run_sql,
    seeded_hash_hex,
    seeded_hash_hex_sql,
    select_sql,
    sql_string,
    strict_int,
    strict_int_sql,
)

__all__ = [
    "INTEGER_TEXT",
    "as_text",
    "ident",
    "run_sql",
    "seeded_hash_hex",
    "seeded_hash_hex_sql",
    "select_sql",
    "sql_string",
    "strict_int",
    "strict_int_sql",
]
