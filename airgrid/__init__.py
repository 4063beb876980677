"""airgrid: monthly air-pollutant exposure per ZIP code, built on Spark.

Hourly sensor readings are typed, reduced to monthly sums per geohash cell and
matched to ZIP centroids by shared geohash prefix, finest tier first.  The
served monthly table then answers day, night, all-day and home/work reports.
"""

__version__ = "0.1.0"
