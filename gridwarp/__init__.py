"""gridwarp: reprojection of georeferenced rasters as Spark DataFrame plans.

A raster set is a pair of DataFrames: ``rasters`` (one header row per raster)
and ``tiles`` (row-major pixel blocks per band).  Projections are column
expressions, warps are joins and aggregations, and GeoTIFF decoding and
encoding run inside Arrow-batched tasks.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
