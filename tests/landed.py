"""Builds small landed-table folders for tests. All values are made up for the tests."""

from __future__ import annotations

import calendar
import datetime as dt
import os

from pyspark.sql import SparkSession

from mobilake import schemas

# A diamond-shaped quarter around (8.535, 47.376), inside the city box.
QUARTER = "[[[8.553,47.376],[8.535,47.388],[8.517,47.376],[8.535,47.364],[8.553,47.376]]]"


def epoch(y, mo, d, h=0, mi=0, s=0) -> int:
    """UTC epoch seconds."""
    return calendar.timegm((y, mo, d, h, mi, s, 0, 0, 0))


def provider(pid, name, vtype, op="op"):
    return {"provider_id": pid, "name": name, "vehicle_type": vtype, "operator": op}


def vehicle(lu, bike, pid, lat=47.376, lon=8.535, disabled=False, reserved=False, received=None):
    recv = dt.datetime.fromtimestamp(received or lu + 60, dt.timezone.utc)
    return (lu, recv, bike, pid, lat, lon, disabled, reserved, "vt-E-Scooter", None, None)


def station(sid, pid, renting=True, count=7):
    return {"station_id": sid, "is_installed": True, "is_renting": renting, "is_returning": True,
            "num_bikes_available": count, "provider_id": pid, "num_docks_available": 3}


def weather(dt_epoch, code=800, temp=5.5):
    return (dt_epoch, "Town", {"lat": 47.37, "lon": 8.54}, {"temp": temp, "feels_like": temp - 2, "pressure": 1000, "humidity": 50},
            [{"id": code, "main": "Clear", "description": "clear sky", "icon": "01d"}] if code is not None else [],
            {"speed": 1.0, "deg": 10}, 10000)


def write_landed(spark: SparkSession, folder: str, *, providers=None, vehicles=(), pages=(), stations=(),
                 readings=(), zones=None) -> str:
    """Writes the six landed tables into ``folder``; omitted tables are written empty."""
    os.makedirs(folder, exist_ok=True)

    def put(name, rows):
        df = spark.createDataFrame(list(rows), schemas.struct_type(schemas.LANDED_TABLES[name]))
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))

    put("provider_docs", providers or [])
    put("vehicle_status", vehicles)
    put("station_status_docs", pages)
    put("station_info", stations)
    put("weather_docs", readings)
    put("zone_features", zones if zones is not None else [
        (0, "Feature", {"qname": "Centre", "qnr": 13, "kname": "District 1", "knr": 1, "objid": "1"},
         {"type": "Polygon", "coordinates": QUARTER}),
    ])
    return folder
