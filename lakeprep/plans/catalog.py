"""Product catalog jobs: supplier feeds, image metadata and the web catalog.

Inputs (Parquet, under ``data_dir``): ``product_feed_files`` (one row per supplier
text file: file_path, body), ``catalog_products`` (clothing items with an image
URL and price), ``image_files`` (the listing of the image folder) and
``upsell_map`` (accessory codes to suggest with an item).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep import workspace
from lakeprep.operators import tables
from lakeprep.operators.similar_names import closest_names
from lakeprep.sources import feeds
from lakeprep.sources.files import list_files, read_binary_files
from lakeprep.sources.tables import load

SIZES_FOLDER = "feeds/sizes/"
PRODUCT_LINE_FOLDER = "feeds/product_line/"
COORDINATION_FOLDER = "feeds/coordination/"

# Image URLs hold the image path from character 54 on (1-based), up to 50 characters.
URL_PATH_START = 54
URL_PATH_LENGTH = 50


def _feed(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    files = load(spark, data_dir, "product_feed_files").select("file_path", "body")
    return files.where(F.col("file_path").startswith(folder))


def sizes_from_feed(files: DataFrame) -> DataFrame:
    """The size feed: ';' records, first ',' field, spaces trimmed, CR LF pairs deleted, empties dropped."""
    recs = feeds.records(files, ";")
    value = feeds.field(feeds.fields("record", ","), 1)
    cleaned = feeds.strip_crlf(feeds.trim_spaces(value))
    return recs.select(cleaned.alias("sizes_available")).where(F.col("sizes_available") != "")


def product_line_from_feed(files: DataFrame) -> DataFrame:
    """The product-line feed: ';' records, '|' fields, trimmed, CR LF pairs deleted."""
    parts = feeds.fields("record", "|")
    recs = feeds.records(files, ";").withColumn("_f", parts)
    names = ["product_code", "headband_description", "wristband_description"]
    return recs.select(*[feeds.clean_field(feeds.field(F.col("_f"), i + 1), trim=True).alias(n) for i, n in enumerate(names)])


def coordination_from_feed(files: DataFrame) -> DataFrame:
    """The coordination feed: '^' records, '=' fields, untrimmed, CR LF pairs deleted."""
    recs = feeds.records(files, "^").withColumn("_f", feeds.fields("record", "="))
    names = ["product_code", "has_matching_sweatsuit"]
    return recs.select(*[feeds.clean_field(feeds.field(F.col("_f"), i + 1), trim=False).alias(n) for i, n in enumerate(names)])


def product_sizes_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned size values from the size feed files."""
    return sizes_from_feed(_feed(spark, data_dir, SIZES_FOLDER))


def product_line_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned product-line records: product_code, headband_description, wristband_description."""
    return product_line_from_feed(_feed(spark, data_dir, PRODUCT_LINE_FOLDER))


def product_coordination_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned coordination records: product_code, has_matching_sweatsuit."""
    return coordination_from_feed(_feed(spark, data_dir, COORDINATION_FOLDER))


def feed_positional_fields(spark: SparkSession, data_dir: str, width: int = 11) -> DataFrame:
    """The first ``width`` fields of every product-line record by position, spaces trimmed."""
    recs = feeds.records(_feed(spark, data_dir, PRODUCT_LINE_FOLDER), ";").withColumn("_f", feeds.fields("record", "|"))
    cols = [feeds.empty_to_null(feeds.trim_spaces(feeds.field(F.col("_f"), i))).alias(f"c{i}") for i in range(1, width + 1)]
    return recs.select("file_path", "record_no", *cols)


def feed_default_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed file read with default text settings: LF lines, first ',' field as written."""
    files = load(spark, data_dir, "product_feed_files").select("file_path", "body")
    first = feeds.field(feeds.fields("line", ","), 1)
    return feeds.lines(files).select("file_path", "line_no", feeds.empty_to_null(first).alias("c1"))


def feed_records_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records in each feed file under its own record delimiter (known folders only)."""
    files = load(spark, data_dir, "product_feed_files").select("file_path", "body")
    path = F.col("file_path")
    semicolon = path.startswith(SIZES_FOLDER) | path.startswith(PRODUCT_LINE_FOLDER)
    caret = path.startswith(COORDINATION_FOLDER)
    count = F.when(semicolon, feeds.record_count(files, ";")).when(caret, feeds.record_count(files, "^"))
    return files.where(semicolon | caret).select("file_path", count.alias("number_of_rows"))


def image_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """A product name from each image path: upper-cased, '/' deleted, '_' to space, '.PNG' deleted."""
    images = load(spark, data_dir, "image_files")
    name = F.replace(F.replace(F.replace(F.upper("relative_path"), F.lit("/"), F.lit("")), F.lit("_"), F.lit(" ")), F.lit(".PNG"), F.lit(""))
    return images.select("relative_path", name.alias("product_name"))


def image_directory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored ``image_directory`` listing with the folder's current listing.

    The listing (``image_files``) is written to a new folder and the table name is
    switched to it in one catalog step, so readers never see a partial listing.
    """
    listing = load(spark, data_dir, "image_files").select("relative_path", "size", "last_modified")
    return tables.create_or_replace(spark, listing, "image_directory", workspace.table_root(spark))


def match_images(products: DataFrame, images: DataFrame) -> DataFrame:
    """Products joined to their image's metadata through the path inside the URL (exact match)."""
    key = F.substring("direct_url", URL_PATH_START, URL_PATH_LENGTH)
    imgs = images.select(F.col("relative_path").alias("_path"), F.col("size").alias("image_size"), F.col("last_modified").alias("image_last_modified"))
    return (
        products.withColumn("_path", key)
        .join(imgs, "_path")
        .select("color_or_style", "direct_url", "price", "image_size", "image_last_modified")
    )


def product_image_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clothing items with their image's size and time; items without an image are left out."""
    return match_images(load(spark, data_dir, "catalog_products"), load(spark, data_dir, "image_files"))


def with_sizes(matched: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every matched item in every size: the product of the two by definition."""
    return matched.crossJoin(sizes)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item with an image and per available size."""
    matched = product_image_match(spark, data_dir)
    return with_sizes(matched, product_sizes_clean(spark, data_dir)).select(
        "color_or_style", "direct_url", "price", "image_size", "image_last_modified", "sizes_available"
    )


# Upsell text used when an item has no complete accessory description.
DEFAULT_UPSELL = "Consider White, Black or Grey Sweat Accessories"


def website_catalog(
    spark: SparkSession, data_dir: str, max_price: float = 200, max_image_bytes: int = 1_000_000, listing: str = "image_files"
) -> DataFrame:
    """Web catalog rows: sorted size list and upsell text for affordable items with small images.

    The sorted size list is built once, as one row, and attached to each item; an item that
    is listed n times names every size n times.  ``listing`` names the image listing to use.
    """
    matched = match_images(load(spark, data_dir, "catalog_products"), load(spark, data_dir, listing)).where(
        (F.col("price") < max_price) & (F.col("image_size") < max_image_bytes)
    )
    keys = ["color_or_style", "price", "direct_url", "image_last_modified", "image_size"]
    items = matched.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("_times"))
    sizes = product_sizes_clean(spark, data_dir).agg(F.array_sort(F.collect_list("sizes_available")).alias("_sizes"))
    repeated = F.flatten(F.transform("_sizes", lambda size: F.array_repeat(size, F.col("_times"))))
    grouped = items.crossJoin(sizes.where(F.size("_sizes") > 0)).select(*keys, F.array_join(repeated, " | ").alias("size_list"))
    upsells = load(spark, data_dir, "upsell_map").select(
        F.col("sweatsuit_color_or_style").alias("color_or_style"), "upsell_product_code"
    )
    coordination = product_coordination_clean(spark, data_dir).select(
        F.col("product_code").alias("upsell_product_code"), F.col("product_code").alias("_coord_code")
    )
    product_line = product_line_clean(spark, data_dir).select(
        F.col("product_code").alias("_coord_code"), "headband_description", "wristband_description"
    )
    joined = (
        grouped.join(upsells, "color_or_style", "left")
        .join(coordination, "upsell_product_code", "left")
        .join(product_line, "_coord_code", "left")
    )
    bonus = F.concat(F.lit("BONUS: "), F.col("headband_description"), F.lit(" & "), F.col("wristband_description"))
    return joined.select(
        "color_or_style", "price", "direct_url", "size_list", F.coalesce(bonus, F.lit(DEFAULT_UPSELL)).alias("upsell_product_desc")
    )


def feed_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The feed files stored under ``root``: file_path (no leading '/'), size_bytes, last_modified."""
    listing = list_files(spark, root)
    return listing.select(
        F.regexp_replace("relative_path", "^/", "").alias("file_path"),
        F.col("size").alias("size_bytes"),
        "last_modified",
    )


def image_file_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every image file under ``root`` read as one binary row: relative_path and bytes read."""
    return read_binary_files(spark, root)


# Image URLs of the catalog start with this 53-character prefix; the image path follows.
IMAGE_URL_PREFIX = "https://media.shop-example.test/catalog/2026/clothing"


def catalog_items_without_image(spark: SparkSession, data_dir: str, url_prefix: str = IMAGE_URL_PREFIX) -> DataFrame:
    """Clothing items whose URL matches no image file, with the reason.

    Reasons, first that applies: 'no_url'; 'other_host' (the URL does not start
    with ``url_prefix``); 'extension_case' (only a different letter case of
    the path matches a file); 'missing_file'.  Two anti/semi joins on the path,
    no per-item lookups.
    """
    products = load(spark, data_dir, "catalog_products")
    images = load(spark, data_dir, "image_files").select(F.col("relative_path").alias("_path"))
    keyed = products.withColumn("_path", F.substring("direct_url", URL_PATH_START, URL_PATH_LENGTH))
    unmatched = keyed.join(images, "_path", "left_anti")
    lower_images = images.select(F.lower("_path").alias("_lower")).distinct()
    flagged = unmatched.withColumn("_lower", F.lower("_path")).join(
        lower_images.withColumn("_case_match", F.lit(True)), "_lower", "left"
    )
    reason = (
        F.when(F.col("direct_url").isNull(), "no_url")
        .when(~F.col("direct_url").startswith(url_prefix), "other_host")
        .when(F.col("_case_match"), "extension_case")
        .otherwise("missing_file")
    )
    return flagged.select("color_or_style", "direct_url", "price", reason.alias("reason"))


def image_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths added, removed or rewritten (another md5) between the earlier listing of the image folder and the current one.

    One full outer join on the path, so a catalog refresh can touch only what changed.
    """
    old = load(spark, data_dir, "image_files_earlier").select("relative_path", F.col("size").alias("old_size"), F.col("md5").alias("old_md5"))
    new = load(spark, data_dir, "image_files").select("relative_path", F.col("size").alias("new_size"), F.col("md5").alias("new_md5"))
    change = F.when(F.col("old_md5").isNull(), "added").when(F.col("new_md5").isNull(), "removed").otherwise("rewritten")
    changed = old.join(new, "relative_path", "full").where(~F.col("old_md5").eqNullSafe(F.col("new_md5")))
    return changed.select("relative_path", change.alias("change"), "old_size", "new_size", "old_md5", "new_md5")


def website_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web catalog rows to publish or withdraw since the earlier listing of the image folder, with their number.

    Both catalogs are compared as bags of whole rows: one aggregate over their union, no join.
    """
    now = website_catalog(spark, data_dir).withColumn("_count", F.lit(1))
    before = website_catalog(spark, data_dir, listing="image_files_earlier").withColumn("_count", F.lit(-1))
    row = [c for c in now.columns if c != "_count"]
    difference = now.unionByName(before).groupBy(*row).agg(F.sum("_count").alias("_more")).where(F.col("_more") != 0)
    change = F.when(F.col("_more") > 0, "publish").otherwise("withdraw")
    return difference.select(*row, change.alias("change"), F.abs("_more").alias("copies"))


def suggest_images(products: DataFrame, images: DataFrame, most: int = 2) -> DataFrame:
    """For each URL without an image: the unused images whose file name is closest, at most ``most`` edits away.

    Letter case doesn't count.  Equally close images are all suggested, and one image may be suggested for several URLs.
    """
    def named(df: DataFrame, path: str) -> DataFrame:
        return df.withColumn("name", F.lower(F.substring_index(path, "/", -1))).where("name != ''")

    path = F.substring("direct_url", URL_PATH_START, URL_PATH_LENGTH)
    urls = products.where("direct_url IS NOT NULL").select("direct_url", path.alias("relative_path")).distinct()
    files = images.select("relative_path").distinct()
    broken = named(urls.join(files, "relative_path", "left_anti").select("direct_url"), "direct_url")
    free = named(files.join(urls, "relative_path", "left_anti"), "relative_path")
    found = closest_names(broken.select("name"), free.select("name"), most)
    suggested = found.join(broken.withColumnRenamed("name", "asked"), "asked").join(free.withColumnRenamed("name", "held"), "held")
    return suggested.select("direct_url", "relative_path", "distance")


def catalog_image_suggestions(spark: SparkSession, data_dir: str, most: int = 2) -> DataFrame:
    """Unused images that may belong to the clothing items whose URL leads to none, so that the catalog can be repaired."""
    return suggest_images(load(spark, data_dir, "catalog_products"), load(spark, data_dir, "image_files"), most)
