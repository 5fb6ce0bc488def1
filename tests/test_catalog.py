"""The web catalog on a small made-up catalog, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from lakeprep.plans import catalog


def test_website_catalog_rows(spark, scratch_dir):
    prefix = catalog.IMAGE_URL_PREFIX
    at = dt.datetime(2026, 1, 1)
    tables = {
        "catalog_products": ([
            ("Red", f"{prefix}/red.png", Decimal("10.00")), ("Red", f"{prefix}/red.png", Decimal("10.00")), ("Blue", f"{prefix}/blue.png", Decimal("199.99")),
            ("Dear", f"{prefix}/red.png", Decimal("200.00")), ("Free", f"{prefix}/red.png", None), ("Big", f"{prefix}/big.png", Decimal("5.00")), ("Lost", f"{prefix}/none.png", Decimal("5.00")),
        ], "color_or_style string, direct_url string, price decimal(5,2)"),
        "image_files": ([("/red.png", 10, at, "a"), ("/blue.png", 999_999, at, "b"), ("/big.png", 1_000_000, at, "c")], "relative_path string, size long, last_modified timestamp, md5 string"),
        "upsell_map": ([("Red", "A1"), ("Red", "B2"), ("Blue", "C3")], "sweatsuit_color_or_style string, upsell_product_code string"),
        "product_feed_files": ([
            ("feeds/sizes/s.txt", " S ;\r\nL;\r\nM;\r\n", at), ("feeds/product_line/p.txt", "A1|Head|Wrist;\r\nC3|Head;\r\n", at), ("feeds/coordination/c.txt", "A1=Red^\r\nC3=Blue^\r\n", at),
        ], "file_path string, body string, last_modified timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    got = sorted(tuple(r) for r in catalog.website_catalog(spark, scratch_dir).collect())
    twice = "L | L | M | M | S | S"
    assert got == [
        ("Blue", Decimal("199.99"), f"{prefix}/blue.png", "L | M | S", catalog.DEFAULT_UPSELL),
        ("Red", Decimal("10.00"), f"{prefix}/red.png", twice, "BONUS: Head & Wrist"),
        ("Red", Decimal("10.00"), f"{prefix}/red.png", twice, catalog.DEFAULT_UPSELL),
    ]


def test_catalog_changes_turn_the_earlier_catalog_into_the_current_one(spark, data_root):
    for folder in ("sf0.01", "odd"):
        now = Counter(tuple(r) for r in catalog.website_catalog(spark, f"{data_root}/{folder}").collect())
        before = Counter(tuple(r) for r in catalog.website_catalog(spark, f"{data_root}/{folder}", listing="image_files_earlier").collect())
        changes = catalog.website_catalog_changes(spark, f"{data_root}/{folder}").collect()
        publish = {tuple(r)[:5]: r.copies for r in changes if r.change == "publish"}
        withdraw = {tuple(r)[:5]: r.copies for r in changes if r.change == "withdraw"}
        assert publish == now - before and withdraw == before - now
        assert changes
