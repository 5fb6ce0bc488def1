"""lakeprep: turn raw lake files into analysis-ready tables with PySpark.

Three families of jobs live here, all written as DataFrame plans that Catalyst
optimizes and Spark distributes:

* game logs: JSON log records are validated, typed, placed by IP range,
  converted to local time, merged idempotently and measured per gamer;
* trails: GPS points and GeoJSON documents become lines with lengths and bounds;
* product catalog: oddly delimited supplier feeds, product rows and an image
  listing become a web catalog.

Subpackages: ``sources`` (reading files and tables), ``functions`` (column
expressions), ``operators`` (reusable DataFrame operators such as the range
join, ordered neighbours and table writes), ``plans`` (the jobs themselves) and
``streaming`` (Structured Streaming versions of the loads).
"""

__version__ = "0.1.0"
