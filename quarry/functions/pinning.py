"""Computing expensive columns once per row.

Catalyst substitutes a projected expression into every filter and projection that
uses it, and filters get no common-subexpression elimination, so a regex split or a
set of md5 hashes referenced ten times runs ten times per row.  Producing the
columns from a one-element ``inline`` (a generator) stops that: filters above a
generator cannot be pushed into it, so the values are computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pin_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with the named columns added, each evaluated exactly once per row."""
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
