"""Expand ``colspan`` and ``rowspan`` cells into every position they cover, in time linear in the output size.

Each row depends on the previous one, and Spark's array functions would have to copy that state at every step.
The module is pickled by value, so executors don't need this package installed.
"""

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from plazaflow.functions.sheets import CELL_END, ROW_START

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _expand_sheet_spans(sheet: str, spans: list[list[list[int]]] | None) -> str:
    if spans is None:
        return sheet
    # For each column, track the previous row's text and the index of the last row it spans.
    column_state, rows = [], []
    for row_index, (row, row_spans) in enumerate(
        zip(sheet.split(ROW_START)[1:], spans, strict=True)
    ):
        new_cells = (
            (text, row_index + height - 1 if height else len(spans))
            for text, (width, height) in zip(
                row.split(CELL_END), row_spans, strict=False
            )
            for _ in range(max(width, 1))
        )
        while column_state and column_state[-1][1] < row_index:
            column_state.pop()
        column_state = [
            cell if cell[1] >= row_index else next(new_cells, ("", row_index))
            for cell in column_state
        ] + list(new_cells)
        rows.append(ROW_START + "".join(text + CELL_END for text, _ in column_state))
    return "".join(rows)


def fill_spans(tables: Column) -> Column:
    """Expand an array of ``(sheet, spans)`` structs into an array of sheets.

    ``spans`` holds each cell's [colspan, rowspan], or null if the table has none. A rowspan of 0 extends to the end of
    the table. Cells spanning from earlier rows keep their columns, and the current row's cells fill the rest.
    """

    def expand_batch(pages: pa.Array) -> pa.Array:
        sheets = (
            page and [_expand_sheet_spans(**table) for table in page]
            for page in pages.to_pylist()
        )
        return pa.array(sheets, pa.list_(pa.string()))

    return F.arrow_udf(expand_batch, "array<string>")(tables)
