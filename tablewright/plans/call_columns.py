"""The 37 columns of the service-call feed under their three names.

Each entry: export header caption, table column name, cleaned frame name, and the
table type. Captions are the export's own (including its misspelt ``Neighborhooods``);
table names are those of the Parquet table; frame names are those of the cleaned frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# (export header, table name, frame name, table type), in export column order.
CALL_COLUMNS = [
    ("Call Number", "call_number", "call_number", "bigint"),
    ("Unit ID", "unit_id", "unit_id", "string"),
    ("Incident Number", "incident_number", "incident_number", "bigint"),
    ("Call Type", "call_type", "call_type", "string"),
    ("Call Date", "call_date", "call_date", "string"),
    ("Watch Date", "watch_date", "watch_date", "string"),
    ("Received DtTm", "received_dttm", "received_ts", "string"),
    ("Entry DtTm", "entry_dttm", "entry_ts", "string"),
    ("Dispatch DtTm", "dispatch_dttm", "dispatch_ts", "string"),
    ("Response DtTm", "response_dttm", "response_ts", "string"),
    ("On Scene DtTm", "on_scene_dttm", "on_scene_ts", "string"),
    ("Transport DtTm", "transport_dttm", "transport_ts", "string"),
    ("Hospital DtTm", "hospital_dttm", "hospital_ts", "string"),
    ("Call Final Disposition", "call_final_disposition", "call_final_disposition", "string"),
    ("Available DtTm", "available_dttm", "available_ts", "string"),
    ("Address", "address", "address", "string"),
    ("City", "city", "city", "string"),
    ("Zipcode of Incident", "zipcode_of_incident", "zip_code_of_incident", "string"),
    ("Battalion", "battalion", "battalion", "string"),
    ("Station Area", "station_area", "station_area", "string"),
    ("Box", "box", "box", "string"),
    ("Original Priority", "original_priority", "original_priority", "string"),
    ("Priority", "priority", "priority", "string"),
    ("Final Priority", "final_priority", "final_priority", "string"),
    ("ALS Unit", "als_unit", "als_unit", "boolean"),
    ("Call Type Group", "call_type_group", "call_type_group", "string"),
    ("Number of Alarms", "number_of_alarms", "number_of_alarms", "int"),
    ("Unit Type", "unit_type", "unit_type", "string"),
    ("Unit sequence in call dispatch", "unit_sequence_in_call_dispatch",
     "unit_sequence_in_call_dispatch", "int"),
    ("Fire Prevention District", "fire_prevention_district", "fire_prevention_district", "string"),
    ("Supervisor District", "supervisor_district", "supervisor_district", "string"),
    ("Neighborhooods - Analysis Boundaries", "neighborhood",
     "neighborhood_analysis_boundaries", "string"),
    ("RowID", "row_id", "row_id", "string"),
    ("case_location", "case_location", "case_location", "string"),
    ("data_as_of", "data_as_of", "data_as_of", "string"),
    ("data_loaded_at", "data_loaded_at", "data_loaded_on", "string"),
    ("Analysis Neighborhoods", "analysis_neighborhoods", "analysis_of_neighborhoods", "int"),
]

HEADERS = [c[0] for c in CALL_COLUMNS]
TABLE_NAMES = [c[1] for c in CALL_COLUMNS]
FRAME_NAMES = [c[2] for c in CALL_COLUMNS]
HEADER_OF = {c[1]: c[0] for c in CALL_COLUMNS}

# Columns converted by cleaning: table name -> frame name.
DATE_COLUMNS = {"call_date": "call_date", "watch_date": "watch_date"}
TIME_COLUMNS = {c[1]: c[2] for c in CALL_COLUMNS if c[1].endswith("_dttm")}
# Version-stamp columns: text in the feed, times as yyyy/MM/dd hh:mm:ss a.
VERSION_COLUMNS = ["data_as_of", "data_loaded_at"]

_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "boolean": T.BooleanType(),
          "int": T.IntegerType(), "date": T.DateType()}


def raw_schema() -> T.StructType:
    """Schema of the raw feed: table names, every time still text."""
    return T.StructType([T.StructField(n, _TYPES[t]) for _, n, _, t in CALL_COLUMNS])


def table_schema() -> T.StructType:
    """Schema of the typed Parquet table: the two date columns as DATE, times as text."""
    return T.StructType([
        T.StructField(n, T.DateType() if n in DATE_COLUMNS else _TYPES[t])
        for _, n, _, t in CALL_COLUMNS
    ])


def resolve_columns(df: DataFrame) -> dict[str, str]:
    """Map each table name to the column of ``df`` that holds it.

    ``df`` may use export headers, table names or frame names. A column that cannot be
    found, or that two source columns would both supply, is an error naming it.
    """
    present = df.columns
    mapping: dict[str, str] = {}
    missing, doubled = [], []
    for header, table, frame, _ in CALL_COLUMNS:
        found = [c for c in dict.fromkeys([header, table, frame]) if c in present]
        if not found:
            missing.append(table)
        elif len(found) > 1:
            doubled.append(f"{table} ({', '.join(found)})")
        else:
            mapping[table] = found[0]
    dupes = sorted({c for c in present if present.count(c) > 1})
    if missing or doubled or dupes:
        parts = []
        if missing:
            parts.append("missing columns: " + ", ".join(missing))
        if doubled or dupes:
            parts.append("duplicated columns: " + ", ".join(doubled + dupes))
        raise ValueError("; ".join(parts))
    return mapping
