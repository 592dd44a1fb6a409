"""Validation rules on hand-built odd records (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from landed import epoch, provider, station, vehicle, write_landed
from mobilake import jobs, schemas
from mobilake.sources import committed

T0 = epoch(2024, 1, 14)
NAN = float("nan")


def test_vehicle_reasons_in_rule_order(spark, scratch):
    lu = epoch(2024, 1, 15, 10)
    rows = [
        vehicle(lu, None, "lumo-escooter"),                      # null_bike_id
        vehicle(lu, "v2", None),                                 # null_provider
        vehicle(lu, "v3", "Lumo-escooter"),                      # unknown_provider (case)
        vehicle(lu, "v4", " lumo-escooter"),                     # unknown_provider (space)
        vehicle(lu, "v5", "lumo-escooter", lat=None),            # null_coordinate
        vehicle(lu, "v6", "lumo-escooter", lon=NAN),             # nan_coordinate
        vehicle(lu, "v7", "lumo-escooter", lat=8.5, lon=47.4),   # outside_box (swapped)
        vehicle(lu, "v8", "lumo-escooter", disabled=None),       # null_flag
        vehicle(lu, "v9", "lumo-escooter"),                      # valid
        vehicle(lu, "v9", "lumo-escooter"),                      # repeats count
    ]
    folder = write_landed(spark, os.path.join(scratch, "d"), vehicles=rows,
                          providers=[(1, T0, {"providers": [provider("lumo-escooter", "Lumo", "E-Scooter")]})])
    quarantine = os.path.join(scratch, "q")
    got = {r.reason: r.n_rows for r in jobs.vehicle_feed_validation(spark, folder, quarantine).collect()}
    assert got == {"null_bike_id": 1, "null_provider": 1, "unknown_provider": 2, "null_coordinate": 1,
                   "nan_coordinate": 1, "outside_box": 1, "null_flag": 1, "valid": 2}
    stored = committed.read_batches(spark, quarantine, schemas.VEHICLE_STATUS + ", reason STRING")
    assert stored.count() == 8 and stored.where("reason = 'valid'").count() == 0


def test_station_reasons_use_the_capacity_in_force(spark, scratch):
    early, late = T0, epoch(2024, 1, 15, 12)
    stations = [("s:1", early, "A", 47.37, 8.53, "p", 10, None), ("s:1", late, "A", 47.37, 8.53, "p", 30, None),
                ("s:2", early, "B", 47.37, 8.53, "p", None, None)]

    def page(doc, t, recs):
        return (doc, t, dt.datetime.fromtimestamp(t, dt.timezone.utc), 60, {"stations": recs})

    pages = [
        page(1, epoch(2024, 1, 13), [station("s:1", "p", count=12)]),       # before every row: earliest cap 10
        page(2, epoch(2024, 1, 15, 10), [station("s:1", "p", count=20),     # cap 10 in force -> over
                                         station("s:2", "p", count=99),     # null capacity -> skipped
                                         station(None, "p"), station("s:9", "p"),
                                         station("s:1", "p", count=None), station("s:1", "p", count=-1),
                                         station("s:1", "p", renting=None, count=5)]),
        page(3, epoch(2024, 1, 15, 13), [station("s:1", "p", count=20)]),   # cap 30 in force -> valid
    ]
    folder = write_landed(spark, os.path.join(scratch, "d"), pages=pages, stations=stations,
                          providers=[(1, T0, {"providers": [provider("p", "P", "Bike")]})])
    got = {r.reason: r.n_rows for r in jobs.station_status_validation(spark, folder, os.path.join(scratch, "q")).collect()}
    assert got == {"over_capacity": 2, "valid": 2, "null_station_id": 1, "unknown_station": 1, "null_count": 1,
                   "negative_count": 1, "null_renting": 1}


def test_valid_and_quarantined_records_together_are_the_feed(spark, sf001, scratch):
    from mobilake.plans import quality

    checked, quarantine = os.path.join(scratch, "c"), os.path.join(scratch, "q")
    counts = {r.reason: r.n_rows for r in jobs.vehicle_feed_validation(spark, sf001, quarantine, checked).collect()}
    ddl = schemas.VEHICLE_STATUS + ", reason STRING"
    valid = quality.valid_rows(committed.read_batches(spark, checked, ddl))
    failing = committed.read_batches(spark, quarantine, ddl)
    feed = spark.read.parquet(os.path.join(sf001, "vehicle_status.parquet")).select(*valid.columns)
    both = valid.unionByName(failing.drop("reason"))
    assert valid.count() == counts["valid"] and failing.count() == sum(counts.values()) - counts["valid"]
    assert both.exceptAll(feed).isEmpty() and feed.exceptAll(both).isEmpty()
