"""String formatting for column names, numbers, product lists and shuffle keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    lit,
    regexp_replace,
    transform,
)


def quoted(name: str) -> str:
    """Backtick-quote a column name, since file headers may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def to_double_literal(number: float) -> str:
    """Format a number as a SQL double literal with full precision."""
    return f"double('{float(number)!r}')"


def format_id_list(ids: str, text_ids: bool = False) -> Column:
    """Format an id array as a Python list literal: [12, 7], or ['a', 'b'] for string ids."""
    items = (
        transform(ids, _to_string_literal)
        if text_ids
        else col(ids).cast("array<string>")
    )
    return concat(lit("["), array_join(items, ", "), lit("]"))


def _to_string_literal(text: Column) -> Column:
    return concat(lit("'"), regexp_replace(text, r"['\\]", r"\\$0"), lit("'"))


def shuffle_key(seed: int, *columns: str) -> Column:
    """Return a pseudo-random sort key that depends only on the seed and the given id columns."""
    return expr(f"md5(concat_ws(':', '{seed}', {', '.join(columns)}))")
