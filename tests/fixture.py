"""A small hand-made claims database (made up for the tests) as ``Tables``."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from claimwise.schema import FEED_SCHEMAS, SCHEMAS
from claimwise.sources.tables import Tables

ROWS = {
    "patients": """
1,Eyla,Stone,F,30,Kenya
2,eymen,Kaya,M,41,Kenya
3,Mara,Lind,F,52,Peru
4,Noor,Aziz,F,28,Peru""",
    "insurers": """
1,Acme
2,Borealis
3,Cedar""",
    "hospitals": """
1,North
2,South
3,East
4,West""",
    "claims": """
1,1,1,1,2024-08-01,2024-08-11,approved,100.00
2,1,1,2,2024-09-01,2024-09-04,partially approved,200.00
3,2,2,1,2024-08-05,2024-08-07,rejected,50.00
4,2,2,2,2024-09-05,2024-09-10,rejected,60.00
5,2,2,3,2023-09-10,2023-09-30,rejected,70.00
6,2,3,3,2024-09-20,,,80.00
7,3,1,1,2023-12-28,2024-01-04,approved,40.00
8,3,1,2,2024-01-10,2024-01-13,approved,30.00""",
    "medical_services": """
1,1,lab,40.00
2,1,xray,60.00
3,2,lab,50.00
4,2,surgery,120.00
5,3,lab,50.00
6,4,xray,75.00
7,6,lab,80.00""",
    "service_status": """
1,1,finished,
2,3,pending,
3,3,finished,
4,4,rejected,not covered
5,5,rejected,duplicate
6,5,rejected,
7,6,rejected,duplicate
8,7,pending,""",
    "payments": """
1,1,60.00
2,1,40.00
3,2,120.00
4,7,40.00""",
    "premiums": """
1,1,80.00,monthly
2,1,,monthly
3,2,0.00,monthly
4,2,90.00,monthly
5,3,500.00,yearly""",
}


def _convert(value: str, dtype: str):
    if value == "":
        return None
    if dtype in ("bigint", "int"):
        return int(value)
    if dtype.startswith("decimal"):
        return Decimal(value)
    if dtype == "date":
        return dt.date.fromisoformat(value)
    if dtype == "timestamp":
        return dt.datetime.fromisoformat(value)
    return value


def parse(name: str, text: str, schema=None) -> list[tuple]:
    schema = schema or SCHEMAS[name]
    types = [f.dataType.simpleString() for f in schema.fields]
    rows = []
    for line in text.strip().splitlines():
        values = line.split(",")
        rows.append(tuple(_convert(v, t) for v, t in zip(values, types)))
    return rows


def frame(spark: SparkSession, name: str, text: str):
    schema = SCHEMAS.get(name) or FEED_SCHEMAS[name]
    return spark.createDataFrame(parse(name, text, schema), schema)


def golden_tables(spark: SparkSession, **overrides: str) -> Tables:
    """The fixture database; ``overrides`` replace a table's rows."""
    texts = {**ROWS, **overrides}
    return Tables(**{name: frame(spark, name, texts[name]) for name in SCHEMAS})
