"""blueline: incident records and published statistics as a queryable star schema.

The package turns raw police incident feeds (street crimes, outcome updates,
stop-and-search records), boundary polygons and untidy statistical
spreadsheets into clean tables, a star schema and area-level analyses, using
only the Spark DataFrame API.

Layout:

* ``sources``    reading and writing feeds and tables (CSV trees, Parquet).
* ``functions``  Column-level helpers: text, periods, geometry.
* ``operators``  reusable DataFrame operators: reshaping, ordered sheets,
                 keys, joins, the grid spatial join, integrity checks.
* ``plans``      the cleansing, reshaping, modelling and analysis jobs.
* ``streaming``  Structured Streaming variants of the feed aggregations.
"""

__version__ = "0.1.0"
