"""Helpers for composing Spark SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from chartstats.schema import MEASURES


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for DataFrame methods that require them, such as ``agg``."""
    return [expr(expression) for expression in expressions]


def sum_exprs(columns: Iterable[str]) -> list[str]:
    """Build a sum expression for each column, aliased to the column's name."""
    return [f"sum({name}) AS {name}" for name in columns]


def per_measure(template: str, measures: Iterable[str] = MEASURES) -> list[str]:
    """Render ``template`` once per measure, replacing ``{m}`` with the measure name."""
    return [template.replace("{m}", measure) for measure in measures]


def stack_measures(**templates: str) -> str:
    """Unpivot to one row per measure, with its name in ``measure`` and one column per template."""
    columns = ", ".join(f"{template} AS {name}" for name, template in templates.items())
    structs = per_measure("struct('{m}' AS measure, " + columns + ")")
    return f"inline(array({', '.join(structs)}))"


def double_literal(value: float) -> str:
    """Format ``value`` as a DOUBLE literal that round-trips exactly."""
    return f"double('{float(value)!r}')"


def linear_combination(
    columns: Iterable[str], weights: Iterable[float], intercept: float
) -> str:
    """Build an expression for the weighted sum of ``columns`` plus ``intercept``."""
    terms = [
        f"{column} * {double_literal(weight)}"
        for column, weight in zip(columns, weights)
    ]
    return f"({' + '.join([*terms, double_literal(intercept)])})"
