"""Readers for the raw inputs, each with a declared schema."""
from tripstar.sources.trips import month_of_file, month_start, scan_trip_months
from tripstar.sources.zones import (read_zone_shapes, scan_zone_lookup,
                                    scan_zone_shapes, zone_lookup_from,
                                    zone_rings_from)

__all__ = [
     "month_of_file", "month_start",
    "scan_trip_months", "read_zone_shapes", "scan_zone_lookup", "scan_zone_shapes",
    "zone_lookup_from", "zone_rings_from",
]
