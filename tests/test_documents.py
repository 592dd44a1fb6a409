"""Raw JSON feed documents read back into the same records as the landed tables."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from mobilake import schemas
from mobilake.sources import feeds


def _write(folder: str, name: str, docs: list) -> str:
    path = os.path.join(folder, name)
    os.makedirs(path, exist_ok=True)
    for i, doc in enumerate(docs):
        with open(os.path.join(path, f"doc-{i}.json"), "w", encoding="utf-8") as fh:
            json.dump(doc, fh, indent=2)
    return path


def test_vehicle_documents(spark, scratch):
    # made-up feed documents, one of them broken on purpose
    docs = [
        {"last_updated": 1705312800, "data": {"bikes": [
            {"bike_id": "v1", "lat": 47.376, "lon": 8.535, "is_disabled": False, "is_reserved": False, "provider_id": "rollo"},
            {"bike_id": "v2", "lat": 47.377, "lon": 8.536, "is_disabled": True, "is_reserved": False, "provider_id": "rollo",
             "extra_field": 1}]}},
        {"last_updated": 1705316400, "data": {"bikes": []}},
    ]
    path = _write(scratch, "vehicles", docs)
    with open(os.path.join(path, "doc-broken.json"), "w", encoding="utf-8") as fh:
        fh.write('{"last_updated": 17053')
    read = feeds.read_json_documents(spark, path, schemas.VEHICLE_FEED_DOC)
    rows = sorted((r.last_updated, r.bike_id, r.is_disabled) for r in feeds.vehicle_records_from_documents(
        read.where(F.col("_corrupt_record").isNull())).collect())
    assert rows == [(1705312800, "v1", False), (1705312800, "v2", True)]
    broken = read.where(F.col("_corrupt_record").isNotNull()).select("last_updated", "_corrupt_record").collect()
    assert [r.last_updated for r in broken] == [None]


def test_zone_collection_keeps_file_order_and_missing_properties(spark, scratch):
    collection = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"qname": "A", "qnr": 1, "kname": "K", "knr": 1},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {"qnr": 2},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]]]}},
    ]}
    path = _write(scratch, "zones", [collection])
    docs = spark.read.option("multiLine", True).schema(schemas.struct_type(schemas.ZONE_COLLECTION_DOC)).json(path)
    # the coordinates arrive as raw JSON text because the field is declared as a string
    zones = feeds.read_zone_features(feeds.zone_features_from_collection(docs)).collect()
    assert [(z.feature_no, z.qname, z.qnr, z.kname, z.geometry_type) for z in zones] == [
        (0, "A", 1, "K", "Polygon"), (1, None, 2, None, "MultiPolygon")]
    assert json.loads(zones[1].coordinates) == [[[[0, 0], [1, 0], [1, 1], [0, 0]]]]
