"""hotelpulse: request-traffic monitoring for a hotel-booking platform on Spark.

The library decodes binary search, booking, proxy, supplier and CMI messages
into keyed request tables, enriches requests with brand, channel and account
dimensions, computes windowed volume, outcome and latency metrics, exports
them as time-series points, and keeps a search archive with exact latency
percentiles.  Every step is a DataFrame transformation; streaming jobs use
Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
