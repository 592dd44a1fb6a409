"""Defaults shared by the ingest and warehouse jobs.

Every value here is a parameter default: jobs accept their own values so the same code
serves another city, provider set or clock convention.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class BoundingBox:
    """A lat/lon rectangle; membership is strict on all four sides."""

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float


# City box used by every ingest job; points on a bound are outside.
CITY_BOX = BoundingBox(
    min_lat=47.31460345103779,
    max_lat=47.43742324709611,
    min_lon=8.440539921109622,
    max_lon=8.634235720318037,
)

# Free-floating providers the vehicle ingest keeps.
FREE_FLOAT_PROVIDERS = ("lumo-escooter", "vantra", "zeppi-scooters")

# Vehicle types the warehouse reports on (station load, provider dimension, maps).
RELEVANT_TYPES = ("E-Scooter", "Bike", "E-Bike", "E-CargoBike")

# Vehicle types of docked stations whose status is ingested.
STATION_STATUS_TYPES = ("Bike", "E-Bike", "E-CargoBike")

# Vehicle type of the e-bike pilot.
PILOT_TYPE = "E-Bike"

# Hours added to UTC to get the local wall clock stored in the lake.
LOCAL_OFFSET_HOURS = 1
# The superseded ingest and the pilot used a two-hour offset.
LEGACY_OFFSET_HOURS = 2

# Side of a square grid cell, in degrees, used to index zone polygons.
ZONE_CELL_DEGREES = 0.005

# Largest estimated size, in bytes, of a lookup table that may be broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Reference systems the zone reader accepts.
WGS84 = "EPSG:4326"
LV95 = "EPSG:2056"
