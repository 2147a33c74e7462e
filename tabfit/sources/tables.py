"""Declared schemas of the input tables and a reader that applies them.

Declaring the schema skips inference, fixes column types for every later step
and lets the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The ten measures of a cell sample; each appears as mean_<m>, <m>_error and
# worst_<m>.
CELL_MEASURES = (
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
)
CELL_MEASURE_COLUMNS = (
    tuple(f"mean_{m}" for m in CELL_MEASURES)
    + tuple(f"{m}_error" for m in CELL_MEASURES)
    + tuple(f"worst_{m}" for m in CELL_MEASURES)
)

SCHEMAS: dict[str, T.StructType] = {
    "campaign_contacts": _schema(
        ("contact_id", _L),
        ("client_id", _L),
        ("age", _I),
        ("job", _S),
        ("marital", _S),
        ("education", _S),
        ("in_default", _I),
        ("balance", _D),
        ("housing", _I),
        ("loan", _I),
        ("contact", _S),
        ("day", _I),
        ("month", _S),
        ("duration", _I),
        ("campaign", _I),
        ("pdays", _I),
        ("previous", _I),
        ("poutcome", _S),
        ("y", _I),
        ("agent_note", _S),
    ),
    "passengers": _schema(
        ("passenger_id", _L),
        ("survived", _I),
        ("pclass", _I),
        ("name", _S),
        ("sex", _S),
        ("age", _D),
        ("sibsp", _I),
        ("parch", _I),
        ("ticket", _S),
        ("fare", _D),
        ("cabin", _S),
        ("embarked", _S),
    ),
    "housing_tracts": _schema(
        ("tract_id", _L),
        ("crim", _D),
        ("zn", _D),
        ("indus", _D),
        ("chas", _I),
        ("nox", _D),
        ("rm", _D),
        ("age", _D),
        ("dis", _D),
        ("rad", _D),
        ("tax", _D),
        ("ptratio", _D),
        ("b_index", _D),
        ("lstat", _D),
        ("medv", _D),
    ),
    "area_listings": _schema(
        ("listing_id", _L),
        ("avg_area_income", _D),
        ("avg_area_house_age", _D),
        ("avg_area_rooms", _D),
        ("avg_area_bedrooms", _D),
        ("area_population", _D),
        ("price", _D),
        ("address", _S),
    ),
    "shopper_spend": _schema(
        ("shopper_id", _L),
        ("email", _S),
        ("address", _S),
        ("avatar", _S),
        ("avg_session_length", _D),
        ("time_on_app", _D),
        ("time_on_website", _D),
        ("length_of_membership", _D),
        ("yearly_amount_spent", _D),
    ),
    "sparse_samples": _schema(("sample_id", _L), ("line", _S)),
    "cell_measures": _schema(
        ("sample_id", _L), ("row_no", _I), *((c, _D) for c in CELL_MEASURE_COLUMNS)
    ),
    "document_export": _schema(
        ("DOCUMENT_NUMBER", _S),
        ("DOCUMENT_TYPE", _S),
        ("ISSUE_DATE", _S),
        ("AMOUNT", _S),
        ("CURRENCY", _S),
        ("COUNTERPARTY", _S),
        ("STATUS", _S),
        ("LINE_COUNT", _S),
        ("DESCRIPTION", _S),
    ),
    "score_requests": _schema(
        ("request_id", _L),
        ("target", _S),
        ("sent_at", _TS),
        ("received_at", _TS),
        ("line", _S),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
