"""Builders for test input rows. All IDs, names and export lines are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comeback.sources import schemas

TABLE_SCHEMAS = {
    "web_sessions": schemas.TRACKED_SESSIONS,
    "session_updates": schemas.SESSION_UPDATES,
    "export_lines": schemas.EXPORT_LINES,
    "visit_scores": schemas.VISIT_SCORES,
    "model_weights": schemas.MODEL_WEIGHTS,
}


def product(name="Mug", category="Home", quantity=None, micros=None) -> dict:
    return {
        "v2productname": name,
        "v2productcategory": category,
        "productquantity": quantity,
        "localproductrevenue": micros,
    }


def hit(action="0", *products, page="/") -> dict:
    return {
        "pagepath": page,
        "ecommerceaction": {"action_type": action},
        "product": list(products),
    }


def session(
    visitor="1",
    visit=1,
    date="20170101",
    *,
    new=1,
    transactions=None,
    bounces=None,
    seconds=None,
    pages=None,
    source="search.example",
    medium="organic",
    channel="Organic Search",
    device="desktop",
    country="Norland",
    hits=(hit(),),
    start=datetime(2017, 1, 1, 12),
) -> dict:
    return {
        "fullvisitorid": visitor,
        "visitid": visit,
        "date": date,
        "visitstarttime": start,
        "channelgrouping": channel,
        "totals": {
            "transactions": transactions,
            "newvisits": new,
            "bounces": bounces,
            "timeonsite": seconds,
            "pageviews": pages,
        },
        "trafficsource": {"source": source, "medium": medium},
        "device": {"devicecategory": device},
        "geonetwork": {"country": country},
        "hits": None if hits is None else list(hits),
    }


def return_purchase(visitor="1", visit=2, date="20170201", **fields) -> dict:
    return session(visitor, visit, date, new=None, transactions=1, **fields)


def update(update_id: int, exported_day: int, visit: dict) -> dict:
    return {
        "update_id": update_id,
        "exported_at": datetime(2017, 9, exported_day),
        **visit,
    }


def score(
    score_id: int, visitor: str, prob, visit=1, scorer="fine", at=datetime(2017, 3, 1)
) -> dict:
    return {
        "score_id": score_id,
        "scorer": scorer,
        "fullvisitorid": visitor,
        "visitid": visit,
        "scored_at": at,
        "prob": prob,
    }


def weight(
    feature,
    value,
    category=None,
    fill=None,
    revision=1,
    name="imported_rich",
    namespace="ecommerce",
):
    return {
        "model_namespace": namespace,
        "model_name": name,
        "revision": revision,
        "feature": feature,
        "category": category,
        "weight": value,
        "fill_value": fill,
    }


def payload(**fields) -> str:
    return json.dumps(
        {"fullVisitorId": "007", "visitId": "1", "date": "20170101"} | fields
    )


def lines(payloads, first_id=1) -> list[dict]:
    return [
        {"line_id": line_id, "file_name": f"part-{line_id % 3}.json", "payload": text}
        for line_id, text in enumerate(payloads, first_id)
    ]


def arrow(rows, schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows, schema: StructType = schemas.TRACKED_SESSIONS
) -> DataFrame:
    return spark.createDataFrame(arrow(rows, schema), schema)


def write_tables(data_dir: Path, **tables) -> str:
    """Write every input table to the data directory as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
