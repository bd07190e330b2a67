"""tripstar: a Spark-native taxi-trip warehouse.

Monthly trip records are sampled, cleaned and loaded into a star schema
(one fact table, six dimensions) by backfill, increment or file stream;
revenue and tipping reports run over the star; trip requests are geocoded,
placed in zones by a spatial join and estimated from route history.

Everything is expressed with DataFrame / Spark SQL / Structured Streaming
operators so Catalyst plans it and the work scales with the cluster.

Layout:
    sources/    readers for trip months, zone lookup, zone shapes, geocoder answers
    functions/  Column -> Column helpers (dates, keys, codes, text, geometry)
    operators/  DataFrame -> DataFrame building blocks (sampling, cleaning,
                star tables, integrity checks, spatial join, routes, geocoding)
    plans/      user-facing jobs: reports, estimates, warehouse loads, model
    streaming/  file-stream loads and request answering with checkpoints
"""

from tripstar.session import get_session, scratch_root

__all__ = ["get_session", "scratch_root"]
