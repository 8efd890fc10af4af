"""Computing expensive per-row columns once.

Catalyst pushes filters below projections by substituting the projected expressions into
the condition. For cheap expressions that is what we want; for a parser (regular
expressions, attribute maps) it means parsing again for the filter and once more for
each output column. :func:`project_once` computes the columns in one code-generated
projection, packs them into a struct and unpacks it with a one-row generator, which
filters cannot be pushed through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_once(df: DataFrame, keep: Sequence[str], columns: Sequence[Column]) -> DataFrame:
    """``keep`` columns plus the aliased ``columns``, each evaluated once per row."""
    packed = df.select(*keep, F.struct(*columns).alias("_once"))
    return packed.select(*keep, F.inline(F.array("_once")))
