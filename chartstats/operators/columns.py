"""Add expensive columns without repeated evaluation or oversized generated code."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

_COLUMNS_PER_STEP = 10


def compute_once(df: DataFrame, column_exprs: Mapping[str, str]) -> DataFrame:
    """Append the given SQL expressions as columns, replacing columns of the same name.

    A plain projection gives the same result but has two drawbacks. Catalyst's predicate pushdown
    duplicates an expression for each reference in a later filter, and whole-stage codegen fuses
    adjacent projections into one Java method, which the JVM will not JIT-compile beyond 8000 bytes.
    A single-row generator blocks pushdown and gets its own method, so the columns are added in
    batches, one generator each. An expression may reference the column it replaces, but no other
    column being replaced.
    """
    names = list(column_exprs)
    existing_columns = set(df.columns)
    for start in range(0, len(names), _COLUMNS_PER_STEP):
        batch = names[start : start + _COLUMNS_PER_STEP]
        replaced_columns = ", ".join(name for name in batch if name in existing_columns)
        passthrough = f"* EXCEPT ({replaced_columns})" if replaced_columns else "*"
        struct_fields = ", ".join(f"{column_exprs[name]} AS {name}" for name in batch)
        df = df.selectExpr(passthrough, f"inline(array(struct({struct_fields})))")
    return df
