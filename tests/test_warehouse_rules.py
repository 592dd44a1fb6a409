"""Warehouse rules on small hand-built feeds."""

from __future__ import annotations

import datetime as dt

from landed import epoch, provider, station, vehicle, weather, write_landed
from mobilake import jobs

DAY = dt.date(2024, 1, 15)
RUN = dt.date(2024, 1, 16)
T0 = epoch(2024, 1, 14)  # provider list and station snapshot time


def _world(spark, folder, *, providers=None, readings=None, stations=None, pages=None, vehicles=None, later=None):
    providers = providers or [provider("lumo-escooter", "Lumo", "E-Scooter"), provider("bikes", "Bikes", "Bike")]
    docs = [(1, T0, {"providers": providers})]
    if later is not None:
        docs.append((2, T0 + 3600, {"providers": later}))
    station_rows = stations or [("bikes:1", T0, "Baker's Corner", 47.377, 8.536, "bikes", 20, None)]
    # local times are UTC + 1 h: 10:10 UTC is 11:10 local, 10:05 UTC is 11:05 local
    page_rows = pages or [(1, epoch(2024, 1, 15, 10, 5), dt.datetime(2024, 1, 15, 10, 6, tzinfo=dt.timezone.utc), 60,
                           {"stations": [station("bikes:1", "bikes")]})]
    vehicle_rows = vehicles or [vehicle(epoch(2024, 1, 15, 10, 10), "v1", "lumo-escooter")]
    reading_rows = readings or [weather(epoch(2024, 1, 15, 9, 55))]
    return write_landed(spark, folder, providers=docs, vehicles=vehicle_rows,
                        pages=page_rows, stations=station_rows, readings=reading_rows)


def _fact(spark, folder):
    return sorted(
        (r.provider_id, r.nearest_hour, r.weather_id, r.location_id, r.no_of_vehicles)
        for r in jobs.fact_availability(spark, folder, RUN).collect()
    )


def test_scooter_and_station_give_two_fact_rows(spark, scratch):
    folder = _world(spark, scratch)
    h = dt.datetime(2024, 1, 15, 11)
    assert _fact(spark, folder) == [("bikes", h, 1, 13, 7), ("lumo-escooter", h, 1, 13, 1)]


def test_renamed_provider_doubles_station_sum_and_rows(spark, scratch):
    renamed = [provider("lumo-escooter", "Lumo", "E-Scooter"), provider("bikes", "Bikes 2", "Bike")]
    folder = _world(spark, scratch, later=renamed)
    h = dt.datetime(2024, 1, 15, 11)
    assert _fact(spark, folder) == [("bikes", h, 1, 13, 14), ("bikes", h, 1, 13, 14), ("lumo-escooter", h, 1, 13, 1)]


def test_provider_listed_twice_in_one_list_doubles_status_rows(spark, scratch):
    folder = _world(spark, scratch, providers=[
        provider("lumo-escooter", "Lumo", "E-Scooter"), provider("bikes", "Bikes", "Bike"), provider("bikes", "Bikes 2", "Bike"),
    ])
    assert jobs.lake_station_status(spark, folder).count() == 2
    h = dt.datetime(2024, 1, 15, 11)
    assert _fact(spark, folder) == [("bikes", h, 1, 13, 28), ("bikes", h, 1, 13, 28), ("lumo-escooter", h, 1, 13, 1)]


def test_hour_without_reading_has_no_facts_and_two_readings_double(spark, scratch):
    none = _world(spark, scratch + "/none", readings=[weather(epoch(2024, 1, 15, 14, 0))])
    assert _fact(spark, none) == []
    two = _world(spark, scratch + "/two", readings=[weather(epoch(2024, 1, 15, 9, 55)), weather(epoch(2024, 1, 15, 10, 20))])
    rows = _fact(spark, two)
    assert len(rows) == 4 and {r[2] for r in rows} == {1, 2}


def test_null_station_measure_gives_zero(spark, scratch):
    pages = [(1, epoch(2024, 1, 15, 10, 5), dt.datetime(2024, 1, 15, 10, 6, tzinfo=dt.timezone.utc), 60,
              {"stations": [station("bikes:1", "bikes", count=None)]})]
    folder = _world(spark, scratch, pages=pages)
    assert ("bikes", dt.datetime(2024, 1, 15, 11), 1, 13, 0) in _fact(spark, folder)


def test_repeated_snapshot_counts_twice_and_flags_filter(spark, scratch):
    lu = epoch(2024, 1, 15, 10, 10)
    vehicles = [vehicle(lu, "v1", "lumo-escooter"), vehicle(lu, "v1", "lumo-escooter"),
                vehicle(lu, "v2", "lumo-escooter", disabled=True), vehicle(lu, "v3", "lumo-escooter", disabled=None),
                vehicle(lu, "v4", "lumo-escooter", reserved=True)]
    folder = _world(spark, scratch, vehicles=vehicles)
    ff = [r for r in _fact(spark, folder) if r[0] == "lumo-escooter"]
    assert ff == [("lumo-escooter", dt.datetime(2024, 1, 15, 11), 1, 13, 3)]


def test_apostrophe_names_are_kept(spark, scratch):
    folder = _world(spark, scratch)
    names = [r.name for r in jobs.lake_station_loc(spark, folder).collect()]
    assert names == ["Baker's Corner"]


def test_empty_condition_list_gives_null_code(spark, scratch):
    folder = _world(spark, scratch, readings=[weather(epoch(2024, 1, 15, 9, 55), code=None)])
    info = jobs.lake_weather_info(spark, folder).collect()
    assert [(r.weather_id, r.description, r.main) for r in info] == [(None, None, None)]
    dims = jobs.dim_weather(spark, folder, RUN).collect()
    assert [(r.weather_id, r.description) for r in dims] == [(1, None)]


def test_day_load_ignores_the_session_time_zone(spark, scratch):
    folder = _world(spark, scratch)
    expected = _fact(spark, folder)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _fact(spark, folder) == expected
        days = {r.nearest_hour.date() for r in jobs.dim_time(spark, folder, RUN).collect()}
        assert days == {DAY}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
