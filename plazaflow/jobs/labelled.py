"""Import source tables that were loaded directly from the site and use its labels as column names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from plazaflow.errors import MissingColumnsError
from plazaflow.plans.pages import CONTACT_LABEL, FACT_SPECS, FEE_HEADERS
from plazaflow.sources import schemas
from plazaflow.sources.addresses import TableAddress, open_table
from plazaflow.sources.tables import conform
from plazaflow.sources.widening import added_column, label_of

# Source column names for the listing grid, and for the columns that have no label on any page.
GRID_TITLES = {
    "sr_no": "Sr No.",
    "state_name": "State",
    "nh_no": "NH-No.",
    "toll_plaza_location": "Toll Plaza Location",
    "section_stretch": "Section / Stretch",
}
PLAZA_TITLES = {"plaza_name": "TollPlazaName", "plaza_num": "TollPlazaNum"}
CONTACT_TITLES = {"contact_name": "contactName", "contact_phone": "contactPhone"}
FEE_ROW_TITLES = {"row_index": "index"}

_FACT_LABELS = {
    name: spec.label for name, spec in FACT_SPECS.items() if spec.label != CONTACT_LABEL
}

# For each table kind: the schema, the plaza key column, and the mapping from target to source column names.
LAYOUTS = {
    "listing": (schemas.LISTING, "toll_plaza_num", GRID_TITLES),
    "revenue": (
        schemas.REVENUE,
        "plaza_num",
        _FACT_LABELS | CONTACT_TITLES | PLAZA_TITLES,
    ),
    "fees": (schemas.FEES, "plaza_num", FEE_HEADERS | FEE_ROW_TITLES | PLAZA_TITLES),
}


def conform_to_schema(df: DataFrame, kind: str) -> DataFrame:
    """Conform a labelled table to the declared schema for ``kind``, filling missing columns with nulls.

    Extra columns are appended as strings, named the same way as undeclared labels in a regular load.
    """
    schema, key_column, source_names = LAYOUTS[kind]
    renamed_df = df.withColumnsRenamed(
        {source_name: name for name, source_name in source_names.items()}
    )
    if key_column not in map(str.lower, renamed_df.columns):
        raise MissingColumnsError(
            f"a {kind} table needs a column {source_names.get(key_column, key_column)}"
        )
    extra_columns = {
        name: added_column(label_of(name) or name)
        for name in renamed_df.columns
        if name.lower() not in schema.names
    }
    extended_schema = StructType(
        [*schema, *(StructField(name, schemas.TEXT) for name in extra_columns.values())]
    )
    return conform(
        renamed_df.toDF(
            *(extra_columns.get(name, name) for name in renamed_df.columns)
        ),
        extended_schema,
    )


def import_labelled(
    spark: SparkSession, kind: str, source: TableAddress, destination: TableAddress
) -> None:
    """Overwrite the destination with a listing, revenue or fee table that uses the site's labels as column names.

    These tables don't record which fetch each row came from, so they support the merge and insights jobs but not
    reports that track a plaza over time.
    """
    open_table(spark, destination).overwrite(
        conform_to_schema(open_table(spark, source).read(), kind)
    )
