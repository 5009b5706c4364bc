"""Builders for small test inputs. All events, places and responses in the tests are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seismolake import schemas
from seismolake.functions.times import HOUR_MS, midnight_ms
from seismolake.operators.flatten import flatten

DAY_1 = date(2024, 2, 11)
DAY_2 = date(2024, 2, 12)
DAY_3 = date(2024, 2, 13)
NOON_MS = midnight_ms(DAY_1) + 12 * HOUR_MS


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_feature(event_id, lon=10.0, lat=20.0, depth=5.0, **properties):
    """Build a valid GeoJSON feature with optional property overrides."""
    defaults = {"time": NOON_MS, "updated": NOON_MS + 1000, "mag": 2.0, "sig": 60}
    return {
        "type": "Feature",
        "id": event_id,
        "geometry": {"type": "Point", "coordinates": [lon, lat, depth]},
        "properties": defaults | properties,
    }


def make_record(record_id, run_date, event_id, **fields):
    return {
        "record_id": record_id,
        "run_date": run_date,
        **make_feature(event_id, **fields),
    }


def records(spark, *rows):
    return make_df(spark, rows, schemas.RECORDS)


def make_catalogue(spark, features):
    """Build a flattened event catalogue from features with distinct ids."""
    rows = [
        {"record_id": n, "run_date": DAY_1, **feature}
        for n, feature in enumerate(features)
    ]
    return flatten(records(spark, *rows))


def make_payload(*features):
    return json.dumps({"features": features}, indent=1, ensure_ascii=False)


def make_response(response_id, start, body, status=200, **overrides):
    return {
        "response_id": response_id,
        "request_id": response_id,
        "attempt": 1,
        "start_date": start,
        "end_date": start + timedelta(days=1),
        "fetched_at": datetime(2024, 3, 10, 5, 45, tzinfo=UTC),
        "http_status": status,
        "body": body,
        **overrides,
    }


def responses(spark, *rows):
    return make_df(spark, rows, schemas.RESPONSES)


def gazetteer(spark, *rows):
    return make_df(
        spark, rows, "place_id bigint, country_code string, plat double, plon double"
    )


def list_data_files(directory):
    """Recursively list a directory's data files. Spark gives each file it writes a unique name."""
    return sorted(Path(directory).rglob("part-*"))
