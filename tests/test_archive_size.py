"""Test that archived pages are compressed on disk."""

import gzip
import json

from landloom.plans.prices import crawl_to_prices
from landloom.queries.inputs import (
    read_crawl_tables,
    listing_files,
    read_map_and_catalog,
)
from landloom.sources.schemas import LISTING_RECORD
from tests.support import assert_same_rows


def test_price_job_archives_gzipped_records_and_reads_them_back(
    spark, awkward_dir, tmp_path
):
    crawl_inputs = [
        *read_crawl_tables(spark, awkward_dir),
        listing_files(spark, awkward_dir),
    ]
    release = crawl_to_prices(
        *crawl_inputs, *read_map_and_catalog(spark, awkward_dir), str(tmp_path)
    )
    archived_keys = []
    for file in tmp_path.glob("archive/*/listings.json/site=*/part-*"):
        decompressed = gzip.decompress(file.read_bytes())
        assert file.stat().st_size < len(decompressed) / 3
        for record in map(json.loads, decompressed.splitlines()):
            assert list(record) == sorted(LISTING_RECORD)
            archived_keys.append(
                (file.parent.name.removeprefix("site="), record["page_id"])
            )
    assert archived_keys
    assert_same_rows(
        release.read("listings").filter("origin = 'new'")["site", "page_id"],
        archived_keys,
    )
