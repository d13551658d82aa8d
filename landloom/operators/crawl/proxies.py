"""Extract usable proxies from fetched proxy lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landloom.operators.crawl.pages import extract_page_tables, extract_table_records
from landloom.operators.ranking import keep_best_tier

# Allowed proxy countries, and anonymity tiers ordered from best to worst.
COUNTRY_CODES = ("AT", "BE", "CZ", "DE", "FR", "HR", "HU", "IT", "LU", "NL", "SI", "SK")
ANONYMITY_TIERS = ("elite proxy", "anonymous")


def proxy_lists(fetches: DataFrame) -> DataFrame:
    """Return the fetched HTML tables that have IP address and port columns."""
    return extract_page_tables(fetches).filter(
        "array_contains(header, 'IP Address') AND array_contains(header, 'Port')"
    )


def select_usable_proxies(
    proxy_tables: DataFrame,
    country_codes: Sequence[str] = COUNTRY_CODES,
    tiers: Sequence[str] = ANONYMITY_TIERS,
) -> DataFrame:
    """Select each list's HTTPS proxies in allowed countries, keeping the best available tier."""
    allowed_proxies = (
        extract_table_records(proxy_tables)
        .filter(
            expr("cells['Https'] = 'yes'") & expr("cells['Code']").isin(*country_codes)
        )
        .selectExpr(
            "fetch_id",
            "row_no",
            "cells['IP Address'] || ':' || cells['Port'] AS proxy",
            "cells['Anonymity'] AS tier",
        )
    )
    return keep_best_tier(
        allowed_proxies.filter("proxy IS NOT NULL"), "fetch_id", "tier", tiers
    )
