"""Column drops and renames that fail on unknown names.

Spark ignores a name given to ``drop`` or ``withColumnsRenamed`` that the
DataFrame does not have, so a misspelt column silently survives a pipeline.
These helpers raise instead, as data-frame tools that check names do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _unknown(df: DataFrame, names) -> list[str]:
    have = set(df.columns)
    return [n for n in names if n not in have]


def drop_known(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without ``names``; raises ``KeyError`` if any is not a column."""
    missing = _unknown(df, names)
    if missing:
        raise KeyError(f"cannot drop unknown columns: {missing}")
    return df.drop(*names)


def rename_known(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """``df`` with columns renamed ``{old: new}``; raises ``KeyError`` if an
    old name is not a column."""
    missing = _unknown(df, mapping)
    if missing:
        raise KeyError(f"cannot rename unknown columns: {missing}")
    return df.withColumnsRenamed(mapping)
