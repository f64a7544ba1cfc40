r"""A sheet is a table serialized as one string: every row starts with a line feed and every cell ends with a tab.

``"\nType\tSingle\t\nCar\t\t"`` has two rows, and its last cell is empty. Cleaning and searching a single string is
much cheaper than processing each cell, and it shuffles less data than nested arrays.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from plazaflow.functions.text import extract_all_groups

ROW_START, CELL_END = "\n", "\t"


def join_cells(cells: Column) -> Column:
    """Join an array of strings into a row. The strings must not contain tabs or line feeds."""
    return F.concat_ws(CELL_END, cells, F.lit(""))


def join_rows(rows: Column) -> Column:
    """Join an array of rows into a sheet. A null array yields an empty sheet."""
    return F.concat_ws(ROW_START, F.lit(""), rows)


def rows_of(sheet: Column) -> Column:
    """Split a sheet into an array of rows."""
    return extract_all_groups(sheet, r"\n([^\n]*)")


def get_header(sheet: Column) -> Column:
    """Return the first row of a sheet."""
    return F.regexp_extract(sheet, r"\A\n([^\n]*)", 1)


def drop_header(sheet: Column) -> Column:
    """Remove the first row of a sheet."""
    return F.regexp_replace(sheet, r"\A\n[^\n]*", "")


def drop_last_row(sheet: Column) -> Column:
    """Remove the last row of a sheet."""
    return F.regexp_replace(sheet, r"\n[^\n]*+\z", "")


def cells_of(row: Column) -> Column:
    """Split a row into an array of cells. Missing values are empty strings."""
    return F.when(row == "", F.array()).otherwise(
        F.split(F.left(row, F.length(row) - 1), CELL_END)
    )


def value_of(cell: Column) -> Column:
    """Return a cell's text, or null if it is empty."""
    return F.nullif(cell, F.lit(""))


def has_values(text: Column) -> Column:
    """Check whether a row or sheet has any non-empty cell."""
    return text.rlike(r"[^\t\n]")


def find_cell_index(cells: Column, text: str) -> Column:
    """Return the 0-based index of the first cell equal to ``text``, or -1 (for which ``get`` returns null)."""
    return F.array_position(cells, text).cast("int") - 1


def get_labels(sheet: Column) -> Column:
    """Return the non-empty values in the first column as an array."""
    return extract_all_groups(sheet, r"\n([^\t\n]+)")


def has_label(sheet: Column, label: str) -> Column:
    """Check whether the first cell of any row equals ``label``."""
    return sheet.rlike(rf"\n{re.escape(label)}\t")


def lookup_value(sheet: Column, label: str) -> Column:
    """Return the value of the second cell in the first row with the given label."""
    return value_of(F.regexp_extract(sheet, rf"\n{re.escape(label)}\t([^\t\n]*)", 1))
