"""railpulse: Spark operators for train punctuality feeds.

The library turns raw per-stop punctuality records into ordered journeys and
routes, validates routes, enriches stops with station, weather and delay
statistics, builds an all-numeric training table and sequence datasets, and
fits, scores and evaluates delay forecasters.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code runs on a laptop and on a large cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
