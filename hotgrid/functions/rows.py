"""Row selection on decoded columns.

Catalyst pushes a filter below the projection that computes its columns by
copying the projection's expressions into the filter. For cheap columns that
is what you want; for decoded text it repeats the regular expressions and
casts once per reference, and the generated filter code grows with every copy.
:func:`keep_where` evaluates the condition inside a generator instead, so the
decoding runs once per row in a projection (with common subexpressions shared)
and later filters stay on the decoded values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` is TRUE (NULL counts as FALSE), same columns."""
    row = F.struct(*[F.col(c) for c in df.columns])
    row_type = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
    empty = F.array().cast(T.ArrayType(row_type))
    return df.select(F.inline(F.when(condition, F.array(row)).otherwise(empty)))
