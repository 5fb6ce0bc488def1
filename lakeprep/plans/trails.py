"""Trail jobs: GPS points and GeoJSON documents as lines with lengths and bounds.

Inputs (Parquet, under ``data_dir``): ``trail_points`` (one vertex per row; the
feed stores longitude in ``latitude`` and latitude in ``longitude``) and
``trail_documents`` (one GeoJSON FeatureCollection text per row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep import workspace
from lakeprep.functions.geo import Shape, coordinate, decimal_text, haversine_m, path_length, wkt_positions
from lakeprep.operators import tables
from lakeprep.operators.ordered import joined_text, neighbour
from lakeprep.sources.feeds import read_text_files
from lakeprep.sources.logs import framed_json, is_whole
from lakeprep.sources.tables import load

BOUNDS = ["min_eastwest", "max_eastwest", "min_northsouth", "max_northsouth"]


def clean_points(points: DataFrame) -> DataFrame:
    """Typed points with the swapped axes put right: point_id, trail_name, lng, lat, coord_pair."""
    lng = coordinate("latitude")
    lat = coordinate("longitude")
    return points.select(
        F.col("sequence_1").alias("point_id"),
        "trail_name",
        lng.alias("lng"),
        lat.alias("lat"),
        F.concat(decimal_text(lng), F.lit(" "), decimal_text(lat)).alias("coord_pair"),
    )


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_points(load(spark, data_dir, "trail_points"))


def trail_points_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trail points, also registered as the temporary view ``trail_points_clean``."""
    cleaned = _points(spark, data_dir)
    cleaned.createOrReplaceTempView("trail_points_clean")
    return cleaned


def _wkt_points(cleaned: DataFrame) -> DataFrame:
    return cleaned.select(
        "point_id", "coord_pair", F.concat(F.lit("POINT("), F.col("coord_pair"), F.lit(")")).alias("trail_point")
    )


def trail_point_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """A WKT point for every cleaned point (NULL when a coordinate is missing)."""
    return _wkt_points(_points(spark, data_dir))


def first_trail_points(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` cleaned points with the smallest point id, as WKT points (a top-n report)."""
    return _wkt_points(_points(spark, data_dir)).orderBy("point_id").limit(n)


def trail_linestring_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trail's usable points in point order as one WKT LINESTRING (NULL if none)."""
    lines = joined_text(_points(spark, data_dir), ["trail_name"], "point_id", "coord_pair", ",", "_line")
    return lines.select("trail_name", F.concat(F.lit("LINESTRING("), "_line", F.lit(")")).alias("my_linestring"))


def trail_linestring_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trail's usable points in point order as GeoJSON LineString text (NULL if none)."""
    pos = F.concat(F.lit("["), decimal_text("lng"), F.lit(","), decimal_text("lat"), F.lit("]"))
    lines = joined_text(_points(spark, data_dir).withColumn("_pos", pos), ["trail_name"], "point_id", "_pos", ",", "_line")
    geometry = F.concat(F.lit('{"coordinates":['), "_line", F.lit('],"type":"LineString"}'))
    return lines.select(F.col("trail_name").alias("feature_name"), geometry.alias("geometry"))


def measured_wkt(lines: DataFrame, text: str = "my_linestring") -> DataFrame:
    """Vertices, length in metres and bounds of the WKT line in ``text``; NULL text gives NULLs."""
    parsed = lines.withColumn("_at", wkt_positions(text))
    x, y = F.transform("_at", lambda p: p[0]), F.transform("_at", lambda p: p[1])
    measures = [F.array_min(x), F.array_max(x), F.array_min(y), F.array_max(y)]
    return parsed.select(
        "trail_name",
        F.array_size("_at").alias("vertex_count"),
        path_length(F.col("_at")).alias("trail_length"),
        *[m.alias(name) for m, name in zip(measures, BOUNDS)],
    )


def stored_wkt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trails' WKT lines as table ``trail_lines``, then measure them from their text alone."""
    stored = tables.create_or_replace(spark, trail_linestring_wkt(spark, data_dir), "trail_lines", workspace.table_root(spark))
    return measured_wkt(stored)


def trail_elevation_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trail: points with an elevation, total climb and descent between them, lowest and highest point.

    Copies of a point count once; a missing, infinite or NaN elevation is skipped.
    """
    height = F.col("elevation")
    finite = F.coalesce(F.abs(height) < float("inf"), F.lit(False))
    points = load(spark, data_dir, "trail_points").select("trail_name", "sequence_1", "elevation").dropDuplicates(["sequence_1"])
    paired = neighbour(points.where(finite), ["trail_name"], ["sequence_1"], ["elevation"])
    step = F.coalesce(F.col("next_elevation") - height, F.lit(0.0))
    rises = paired.select("trail_name", "elevation", F.greatest(step, F.lit(0.0)).alias("_up"), F.greatest(-step, F.lit(0.0)).alias("_down"))
    none = F.lit(None).cast("double")
    skipped = points.where(~finite).select("trail_name", none.alias("elevation"), none.alias("_up"), none.alias("_down"))
    return rises.unionByName(skipped).groupBy("trail_name").agg(
        F.count("elevation").alias("points"),
        F.sum("_up").alias("climb_m"),
        F.sum("_down").alias("descent_m"),
        F.min("elevation").alias("lowest_m"),
        F.max("elevation").alias("highest_m"),
    )


def point_lines(cleaned: DataFrame) -> DataFrame:
    """Per trail: length in metres of the line through its usable points, and its bounds.

    Consecutive points are paired with the balanced ordered-neighbour operator, so
    one very long trail is measured by many tasks; the per-trail sums and extremes
    are then partial-plus-final aggregates.  A trail with no usable point gets
    NULLs, one point gives length 0.
    """
    usable = cleaned.where(F.col("lng").isNotNull() & F.col("lat").isNotNull()).select(
        "trail_name", "point_id", F.col("lng").cast("double").alias("x"), F.col("lat").cast("double").alias("y")
    )
    paired = neighbour(usable, ["trail_name"], ["point_id"], ["x", "y"])
    segments = paired.select(
        "trail_name", "x", "y", haversine_m(F.col("x"), F.col("y"), F.col("next_x"), F.col("next_y")).alias("_seg")
    )
    unusable = cleaned.where(F.col("lng").isNull() | F.col("lat").isNull()).select(
        "trail_name",
        F.lit(None).cast("double").alias("x"),
        F.lit(None).cast("double").alias("y"),
        F.lit(None).cast("double").alias("_seg"),
    )
    return segments.unionByName(unusable).groupBy("trail_name").agg(
        F.min("x").alias("min_eastwest"),
        F.max("x").alias("max_eastwest"),
        F.min("y").alias("min_northsouth"),
        F.max("y").alias("max_northsouth"),
        F.when(F.count("x") > 0, F.coalesce(F.sum("_seg"), F.lit(0.0))).alias("trail_length"),
    )


def trail_wkt_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length in metres of each trail's line through its points, in point order."""
    return point_lines(_points(spark, data_dir)).select("trail_name", F.col("trail_length").alias("length_of_trail"))


def parse_documents(documents: DataFrame) -> DataFrame:
    """(file_name, document text) rows as (file_name, v VARIANT); text that is not JSON is left out."""
    framed = documents.select("file_name", framed_json("document").alias("_framed")).where(is_whole(F.col("_framed")))
    return framed.select("file_name", F.try_variant_get("_framed", "$[0]", "variant").alias("v"))


def documents_from_files(spark: SparkSession, root: str) -> DataFrame:
    """GeoJSON files under ``root`` as (file_name, document) rows, one per file."""
    return read_text_files(spark, root).select(F.col("file_path").alias("file_name"), F.col("body").alias("document"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_documents(load(spark, data_dir, "trail_documents").select("file_name", "document"))


def first_features(docs: DataFrame) -> DataFrame:
    """Per parsed document: the first feature's name, coordinates, geometry, length, properties and CRS."""
    first = F.try_variant_get(F.col("v"), "$.features[0]", "variant")
    geometry = F.try_variant_get(first, "$.geometry", "variant")
    shape = Shape(geometry)
    return docs.select(
        "file_name",
        F.try_variant_get(first, "$.properties.Name", "string").alias("feature_name"),
        F.try_variant_get(geometry, "$.coordinates", "string").alias("feature_coordinates"),
        F.try_variant_get(first, "$.geometry", "string").alias("geometry"),
        shape.length().alias("trail_length"),
        F.try_variant_get(first, "$.properties", "string").alias("feature_properties"),
        F.try_variant_get(F.col("v"), "$.crs.properties.name", "string").alias("specs"),
    )


def all_features(docs: DataFrame) -> DataFrame:
    """Every feature of every parsed document with its type, vertex count, length and bounds."""
    features = docs.select(
        "file_name",
        F.posexplode(F.try_variant_get(F.col("v"), "$.features", "array<variant>")).alias("feature_index", "f"),
    )
    geometry = F.try_variant_get(F.col("f"), "$.geometry", "variant")
    shape = Shape(geometry)
    west, east, south, north = shape.bounds()
    return features.select(
        "file_name",
        F.col("feature_index").cast("int").alias("feature_index"),
        F.try_variant_get(F.col("f"), "$.properties.Name", "string").alias("feature_name"),
        shape.kind.alias("geometry_type"),
        shape.vertex_count().alias("vertex_count"),
        shape.length().alias("trail_length"),
        west.alias("min_eastwest"),
        east.alias("max_eastwest"),
        south.alias("min_northsouth"),
        north.alias("max_northsouth"),
    )


def trail_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the first feature's name, coordinates, geometry, length, properties and the CRS."""
    return first_features(_documents(spark, data_dir))


def trail_document_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature of every document with its type, vertex count, length and bounds."""
    return all_features(_documents(spark, data_dir))


def _document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    first = F.try_variant_get(F.col("v"), "$.features[0]", "variant")
    shape = Shape(F.try_variant_get(first, "$.geometry", "variant"))
    west, east, south, north = shape.bounds()
    return _documents(spark, data_dir).select(
        F.try_variant_get(first, "$.properties.Name", "string").alias("feature_name"),
        west.alias("min_eastwest"),
        east.alias("max_eastwest"),
        south.alias("min_northsouth"),
        north.alias("max_northsouth"),
        shape.length().alias("trail_length"),
    )


def trails_and_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both trail sources in one shape: name, bounds and length of each trail (all rows kept)."""
    from_points = point_lines(_points(spark, data_dir)).select(
        F.col("trail_name").alias("feature_name"), *BOUNDS, "trail_length"
    )
    return _document_lines(spark, data_dir).unionByName(from_points)


def trails_bounding_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """One closed WKT rectangle (NW, NE, SE, SW, NW) around every trail of both sources."""
    extent = trails_and_boundaries(spark, data_dir).agg(
        F.min("min_eastwest").alias("west"),
        F.max("max_eastwest").alias("east"),
        F.min("min_northsouth").alias("south"),
        F.max("max_northsouth").alias("north"),
    )

    def plain(c: str) -> Column:
        """The number in decimal digits; a double's own text has an exponent for small values."""
        text = F.col(c).cast("string")
        digits = F.regexp_replace(F.col(c).cast("decimal(38,20)").cast("string"), r"\.?0+\z", "")
        return F.when(F.contains(text, F.lit("E")), digits).otherwise(text)

    def corner(x: str, y: str):
        return [plain(x), F.lit(" "), plain(y)]

    ring = [
        *corner("west", "north"), F.lit(", "),
        *corner("east", "north"), F.lit(", "),
        *corner("east", "south"), F.lit(", "),
        *corner("west", "south"), F.lit(", "),
        *corner("west", "north"),
    ]
    return extent.select(
        "west", "east", "south", "north", F.concat(F.lit("POLYGON(("), *ring, F.lit("))")).alias("bounding_polygon")
    )


def trail_point_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trail: points, usable points (both coordinates), repeated point ids, missing
    elevations and the elevation range, to check the point feed before lines are built.

    One partial-plus-final aggregate per trail, after a per-(trail, point id) count
    that finds repeats without holding any trail's points in one place.
    """
    points = load(spark, data_dir, "trail_points")
    per_point = points.groupBy("trail_name", "sequence_1").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("_usable"),
        F.count_if(F.col("elevation").isNull()).alias("_no_elevation"),
        F.min("elevation").alias("_low"),
        F.max("elevation").alias("_high"),
    )
    return per_point.groupBy("trail_name").agg(
        F.sum("_copies").cast("bigint").alias("points"),
        F.sum("_usable").cast("bigint").alias("usable_points"),
        F.count_if(F.col("_copies") > 1).cast("bigint").alias("repeated_point_ids"),
        F.sum("_no_elevation").cast("bigint").alias("missing_elevations"),
        F.min("_low").alias("min_elevation"),
        F.max("_high").alias("max_elevation"),
    )
