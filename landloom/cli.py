"""Command-line interface: ``python -m landloom JOB --option value ...``.

Each job's options are derived from its function signature, and its help text from its docstring.
"""

from __future__ import annotations

import argparse
import datetime
import functools
import inspect
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from landloom.functions.utm import validate_zone
from landloom.model import Box, TagFilter
from landloom.plans import (
    coordinates,
    crawl,
    extracts,
    history,
    layers,
    loading,
    prices,
)
from landloom.queries.by_name import run_query
from landloom.runtime import build_session
from landloom.sources.archive import read_archived_names, read_listing_files
from landloom.sources.layers import read_layers
from landloom.sources.map_xml import read_documents, stream_documents
from landloom.sources.source_index import read_source, read_tiles
from landloom.sources.tables import read_catalog, read_map, read_parquet, stream_parquet
from landloom.streaming import crawl as crawl_streams
from landloom.streaming import maps as map_streams

JOBS = (
    loading.audit_files,
    loading.resolve_versions,
    loading.load_map,
    loading.copy_map,
    loading.index_gaps,
    loading.merge_map,
    loading.upsert_nodes,
    loading.upsert_way_nodes,
    loading.load_catalog,
    history.record_changes,
    extracts.index_source,
    extracts.split_source,
    extracts.fetch_box,
    extracts.fetch_ids,
    extracts.extract_region,
    extracts.backfill_map,
    layers.build_layers,
    layers.build_layers_by_zone,
    layers.build_grid,
    layers.files_to_layers,
    layers.update_map,
    layers.refresh_layers,
    layers.export_layers,
    layers.export_nodes,
    coordinates.validate_coordinates,
    coordinates.project_nodes,
    coordinates.unproject_points,
    crawl.expand_seeds,
    crawl.resume_frontier,
    crawl.archive_listings,
    crawl.import_listing_files,
    crawl.queue_retries,
    crawl.report_progress,
    crawl.refresh_proxies,
    crawl.convert_listing_files,
    prices.train_price_model,
    prices.estimate_prices,
    prices.crawl_to_prices,
    map_streams.ingest_map,
    map_streams.follow_changes,
    map_streams.track_gaps,
    crawl_streams.archive_new_listings,
    crawl_streams.pair_frames,
    crawl_streams.watch_fetch_health,
    run_query,
)


class Option(NamedTuple):
    """A CLI option: ``parse`` converts the argument; ``read`` loads its path once Spark starts."""

    help: str
    parse: Callable[[str], Any] = str
    read: Callable[[SparkSession, str], Any] | None = None
    nargs: str | None = None


def _table_option(name: str, reader: Callable[..., Any] = read_parquet) -> Option:
    read = functools.partial(reader, name=name)
    return Option(f"Parquet table with the columns of {name}", read=read)


_ARCHIVES_HELP = "archive folders, folders of JSON files, or *.parquet tables of those"

OPTIONS = {
    "documents": Option(
        "folder of map XML files, or a *.parquet table", read=read_documents
    ),
    "document_stream": Option(
        "folder where map XML files arrive", read=stream_documents
    ),
    "tables": Option("folder with the four base tables", read=read_map),
    "tiles": Option("output folder of split-source", read=read_tiles),
    "stored_layers": Option("output folder of a layer build", read=read_layers),
    "catalog": Option(
        "feature catalogue, as CSV or as a *.parquet table", read=read_catalog
    ),
    "listing_files": Option(_ARCHIVES_HELP, read=read_listing_files, nargs="+"),
    "archived": Option(
        f"before the crawl: {_ARCHIVES_HELP}", read=read_archived_names, nargs="+"
    ),
    "source": _table_option("source_elements"),
    "grid_points": _table_option("grid_points"),
    "templates": _table_option("search_templates"),
    "rules": _table_option("site_rules"),
    "fetches": _table_option("page_fetches"),
    "fetch_stream": _table_option("page_fetches", stream_parquet),
    "output": Option("output folder"),
    "model": Option("output folder of train-price-model"),
    "data_dir": Option("folder with the input tables"),
    "name": Option("a function of landloom.queries"),
    "zone": Option(
        "UTM zone; a stored map's own by default", lambda text: validate_zone(int(text))
    ),
    "box": Option("left,bottom,right,top in degrees", Box.parse),
    "filters": Option("tag filters, each key or key=value", TagFilter.parse, nargs="+"),
    "min_bytes": Option("size under which a listing record is rejected", int),
    "max_attempts": Option("tries after which a page is given up", int),
    "cell_size": Option("edge of a cell in metres", float),
    "kind": Option("node, way or relation"),
    "ids": Option("ids of elements of that kind", int, nargs="+"),
    "codes": Option("countries whose proxies may be used", nargs="+"),
    "tiers": Option("anonymity tiers, best first", nargs="+"),
    "salt": Option("text that decides the order of the seeds"),
    "test_from": Option(
        "first day of the held-out listings", datetime.date.fromisoformat
    ),
    "interval": Option("keep running, with a batch this often, such as '5 minutes'"),
    "state_partitions": Option(
        "state stores of a new stream; by default one per core", int
    ),
    "label": Option("text to end the name of the new release with"),
    "until_complete": Option("repeat until no more gaps can be filled"),
    "legacy": Option("assemble relations per relation instead of per feature"),
    "lenient": Option("accept eastings and northings outside their zone"),
    "compress": Option("write the records as gzipped JSON Lines"),
    "fail_on_invalid": Option("stop at an invalid row instead of setting it aside"),
}

# Overrides by type annotation. These accept more inputs than the name-based options above.
OPTIONS_BY_TYPE = {
    "Source": Option(
        "*.parquet table of source elements, or its index or tiles", read=read_source
    ),
    "MapTables | None": Option(
        "folder with base tables; by default the output", read=read_map
    ),
}


def _get_option(parameter: inspect.Parameter) -> Option:
    return OPTIONS_BY_TYPE.get(parameter.annotation) or OPTIONS[parameter.name]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="landloom")
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0]
        command = commands.add_parser(
            _to_kebab_case(job.__name__), help=summary, description=doc
        )
        command.set_defaults(job=job)
        for name, parameter in inspect.signature(job).parameters.items():
            option = _get_option(parameter)
            flag = f"--{_to_kebab_case(name)}"
            if parameter.default is False:
                command.add_argument(flag, action="store_true", help=option.help)
            else:
                is_nullable = parameter.annotation.endswith("| None")
                required = parameter.default is parameter.empty and not is_nullable
                command.add_argument(
                    flag,
                    type=option.parse,
                    nargs=option.nargs,
                    required=required,
                    help=option.help,
                )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    spark = SparkSession.getActiveSession() or build_session()
    job_kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        value = args[name]
        read = _get_option(parameter).read
        if value is not None:
            job_kwargs[name] = read(spark, value) if read else value
        elif parameter.default is parameter.empty:
            job_kwargs[name] = None
    result = job(**job_kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        print(result.path)
