"""Weighted co-occurrence of the columns of a tall, sparse matrix."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from chartstats.functions.sql import exprs
from chartstats.workspace import Materialized

_CELLS_PER_BLOCK = 20_000
_MAX_DENSE_ENTRIES = 4_000_000


def gram_matrix(
    cells: Materialized, row: str, column: str, weight: str = "1"
) -> DataFrame:
    """Return the non-zero entries of the Gram matrix ``X.T @ X`` as ``a``, ``b``, ``product``.

    ``cells`` must be unique on (row, column), with string column IDs and positive weights. With
    the default weight, ``product`` counts the rows containing both columns. Pairs are never
    exploded per row: each block of rows is multiplied as a matrix, giving one partial sum per pair.
    """

    def multiply_block(block: pd.DataFrame) -> pd.DataFrame:
        rows, row_idx = np.unique(block["row"], return_inverse=True)
        columns, column_idx = np.unique(block["column"], return_inverse=True)
        if (
            len(rows) > 1
            and max(len(rows), len(columns)) * len(columns) > _MAX_DENSE_ENTRIES
        ):
            return pd.concat(
                [multiply_block(block[row_idx % 2 == parity]) for parity in (0, 1)]
            )
        matrix = np.zeros((len(rows), len(columns)))
        matrix[row_idx, column_idx] = block["weight"]
        products = matrix.T @ matrix
        a, b = np.nonzero(products)
        return pd.DataFrame(
            {"a": columns[a], "b": columns[b], "product": products[a, b]}
        )

    n_blocks = cells.n_rows // _CELLS_PER_BLOCK + 1
    return (
        cells.rows.selectExpr(
            f"pmod(xxhash64({row}), {n_blocks}) AS block",
            f"{row} AS row",
            f"{column} AS column",
            f"double({weight}) AS weight",
        )
        .groupBy("block")
        .applyInPandas(multiply_block, "a STRING, b STRING, product DOUBLE")
        .groupBy("a", "b")
        .agg(*exprs("sum(product) AS product"))
    )
