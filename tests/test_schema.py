"""The declared schemas agree with the tables as landed."""

from __future__ import annotations

import pytest

from hackney import schema as S
from hackney.plans.quality import validate_trip_schema
from hackney.sources.tables import taxi_zones, trip_records, trip_text


@pytest.mark.parametrize("table_set", ["sf0.001", "sf0.01", "odd"])
def test_declared_schemas_match_the_tables(spark, tables_root, table_set):
    tables = f"{tables_root}/{table_set}"
    raw = trip_records(spark, tables)
    assert [(f.name, f.dataType) for f in raw.schema.fields] == S.TRIP_FIELDS
    assert all(r.ok for r in validate_trip_schema(raw).collect())
    text = trip_text(spark, tables)
    assert text.columns == [S.SOURCE_FILE, "line_no"] + S.TEXT_FIELDS
    assert all(f.dataType.simpleString() == "string" for f in text.schema.fields if f.name in S.TEXT_FIELDS)
    assert taxi_zones(spark, tables).count() == 265
