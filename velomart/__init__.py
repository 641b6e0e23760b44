"""Bike-share analytics on Spark.

Landed station-status snapshots, station records, trip archives and weather
readings become clean, day-partitioned silver tables; from those the library
builds a station dimension, weather-enriched availability facts, monthly trip
summaries and a set of operational and quality reports.  Every transform is a
plain ``DataFrame -> DataFrame`` function; reading and writing stay at the
edges so a caller can compose the pieces in one Spark application.
"""

__version__ = "0.1.0"
