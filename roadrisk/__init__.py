"""roadrisk: road flood-risk scoring on stock Apache Spark.

The library loads road, hydrography, elevation and boundary layers, moves them
to Albers metres, cuts roads into short pieces, samples terrain, finds exact
distances to the nearest stream and waterbody, combines those into a 0-100
score and summarises the scores on a hexagonal grid.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, joins
and aggregates; see ``roadrisk.plans`` for the end-to-end jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
