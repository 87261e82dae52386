"""Column expressions over export file names.

A daily export is named ``<dataset>_all_<ISO date>[_<anything>].csv``.  The
row's partition date is the third ``_``-separated token of the name without
its extension; the row's own timestamp never decides the date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export prefixes and the dataset each one feeds.
DATASET_PREFIXES = {"users_all_": "users", "messages_all_": "messages", "payments_all_": "payments"}


def base_name(path: Column) -> Column:
    """Last segment of a ``/``-separated path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def stem(name: Column) -> Column:
    """File name without its extension (the text from the last dot)."""
    return F.when(name.contains("."), F.left(name, F.length(name) - F.length(F.substring_index(name, ".", -1)) - 1)).otherwise(name)


def extension(name: Column) -> Column:
    """Extension including the dot, or an empty string."""
    return F.regexp_extract(name, r"(\.[^.]*)$", 1)


def date_token(name: Column) -> Column:
    """Third ``_``-separated token of the stem (empty when missing)."""
    text = stem(name)
    rest = F.substr(text, F.length(F.substring_index(text, "_", 2)) + 2)
    return F.substring_index(rest, "_", 1)


def file_date(name: Column) -> Column:
    """Partition date from a file name; null when the token is no valid ISO date.

    Every row of every export passes here, so it takes no pattern and no date format.
    """
    tok = date_token(name)
    return F.when(F.translate(tok, "123456789", "000000000") == "0000-00-00", tok.try_cast("date"))


def is_redelivery(name: Column) -> Column:
    """Whether ``redo`` is among the tokens after the date: the file repeats one sent before."""
    tokens = F.split(stem(name), "_")
    return F.array_contains(F.slice(tokens, F.lit(4), F.greatest(F.size(tokens), F.lit(1))), "redo")


def dataset_of(name: Column) -> Column:
    """Dataset a file name belongs to by its case-sensitive prefix, else null."""
    expr = None
    for prefix, dataset in DATASET_PREFIXES.items():
        cond = name.startswith(prefix)
        expr = F.when(cond, F.lit(dataset)) if expr is None else expr.when(cond, F.lit(dataset))
    return expr
