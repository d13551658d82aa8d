"""Reference implementations of the crawl and listing archive queries. Each takes the data folder."""

import functools
import itertools
import json
import math
import re
from collections import Counter, namedtuple
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

from tests.brute_force import layers, mercator, pages, plane
from tests.brute_force.common import group_by_key, rows

Link = namedtuple("Link", "seed href found_via rule url page_id")
Stats = namedtuple(
    "Stats", "seed host page_no page_errors link_errors found saved reload seconds"
)
ERRORS = ("no_id", "blank", "small")


def host_of(url):
    return (url.split("/") + ["", ""])[2]


@functools.cache
def expand_seed_urls(folder):
    seeds = {}
    for template_id, template, params in sorted(
        rows(folder, "search_templates"), reverse=True
    ):
        choices = {param["name"]: param["choices"] for param in params or []}
        tokens = re.split(r"\{([^{}]*)\}", template)
        if set(tokens[1::2]) <= set(choices):
            for combination in itertools.product(*choices.values()):
                values = dict(zip(choices, combination))
                expanded_url = "".join(
                    values[t] if i % 2 else t for i, t in enumerate(tokens)
                )
                seeds[re.sub(r"(?a)\s", "", expanded_url)] = template_id
    page_numbers = {
        url: re.findall(r"(?:page|seite)=([0-9]+)", url) + ["-1"] for url in seeds
    }
    return [
        (url, min_template_id, host_of(url), int(page_numbers[url][0][:9]))
        for url, min_template_id in seeds.items()
    ]


@functools.cache
def _fetches_by_url(folder):
    return group_by_key((f.url, f) for f in set(rows(folder, "page_fetches")))


def _find_site_rule(folder, url):
    return next(
        (rule for rule in rows(folder, "site_rules") if rule.host == host_of(url)), None
    )


def tries(folder, url, via):
    return [
        f
        for f in _fetches_by_url(folder).get(url, [])
        if (f.load_via, f.frame_no) == (via, 0)
    ]


@functools.cache
def _get_last_attempt(folder, url, via):
    return max(
        tries(folder, url, via), key=lambda f: (f.attempt, f.fetch_id), default=None
    )


@functools.cache
def _documents(folder, main):
    rule = _find_site_rule(folder, main.url)
    frame_key = ("rendered", main.attempt, 1)
    frames = [
        f
        for f in _fetches_by_url(folder)[main.url]
        if f[2:5] == frame_key and f.html is not None
    ]
    include_iframe = (
        main.load_via == "rendered" and rule and rule.iframe_selector is not None
    )
    return [
        (f.html or "").strip()
        for f in [main, *(sorted(frames)[-1:] if include_iframe else [])]
    ]


def _canonicalize_url(href, host):
    is_relative = not (host in href or href[:4] == "http")
    absolute_url = (
        "https://" + "/".join(f"{host}/{href}".split("//")) if is_relative else href
    )
    return absolute_url.partition("?")[0]


@functools.cache
def links(folder):
    listing_links = []
    for seed, *_ in expand_seed_urls(folder):
        rule = _find_site_rule(folder, seed)
        for via in ("plain", "rendered") if rule else ():
            fetch = _get_last_attempt(folder, seed, via)
            hrefs = {
                h
                for h in pages.parsed(fetch and fetch.html).links
                if re.search(rule.link_pattern, h)
            }
            for href in hrefs:
                url = _canonicalize_url(href, rule.host)
                match = re.search(rule.link_pattern, url)
                page_id = match and match[0].replace("-", "/").rpartition("/")[2]
                listing_links.append(Link(seed, href, via, rule, url, page_id))
            if hrefs:
                break
    return listing_links


def file_name(link):
    return None if link.page_id is None else f"{link.rule.site}_{link.page_id}.json"


def _get_page_fetch(folder, link):
    return _get_last_attempt(folder, link.url, link.rule.load_via)


def _build_record(link, fetch, documents):
    return {
        "base_url": link.rule.host,
        "html": documents,
        "page_id": link.page_id,
        "seed_url": link.seed,
        "timestamp": f"{fetch.fetched_at:%d.%m.%Y %H:%M:%S}",
        "url": link.url,
    }


def verdict(link, fetch, documents):
    if not re.sub(
        '<html xmlns="[^"]*"><head></head><body></body></html>', "", documents[0]
    ):
        return None, "blank"
    size = len(json.dumps(_build_record(link, fetch, documents), indent=4))
    return size, "small" if size < 6200 else "ok"


def _validate_page(folder, link):
    fetch = _get_page_fetch(folder, link)
    return (
        (fetch.fetch_id, *verdict(link, fetch, _documents(folder, fetch)))
        if fetch
        else (None, None, "blank")
    )


@functools.cache
def _outcomes(folder):
    archived = {file.file_name for file in rows(folder, "listing_files")}
    outcomes, first_link_by_listing = {}, {}
    for link in links(folder):
        is_archived = file_name(link) in archived
        outcomes[link] = (
            "no_id"
            if link.page_id is None
            else "archived" if is_archived else _validate_page(folder, link)[2]
        )
    valid_links = [link for link, outcome in outcomes.items() if outcome == "ok"]
    for link in sorted(
        valid_links,
        key=lambda x: (_get_page_fetch(folder, x).fetched_at, x.url, x.seed, x.href),
    ):
        first_link_by_listing.setdefault((link.rule.site, link.page_id), link)
    for link in outcomes:
        if first_link := first_link_by_listing.get((link.rule.site, link.page_id)):
            outcomes[link] = "saved" if first_link == link else "duplicate"
    return outcomes


def extract_links(folder):
    for f in set(rows(folder, "page_fetches")):
        hrefs = pages.parsed(f.html).links if f.frame_no == 0 else []
        yield from (
            (f.fetch_id, link_no, f.url, href) for link_no, href in enumerate(hrefs, 1)
        )


def html_table_rows(folder):
    for f in set(rows(folder, "page_fetches")):
        for row_no, record in enumerate(pages.parsed(f.html).records, 1):
            yield from ((f.fetch_id, row_no, *cell) for cell in record.items())


def refresh_proxy_list(folder):
    for f in set(rows(folder, "page_fetches")):
        proxies_by_tier = group_by_key(
            (r.get("Anonymity"), (f.fetch_id, row_no, f"{r['IP Address']}:{r['Port']}"))
            for row_no, r in enumerate(pages.parsed(f.html).records, 1)
            if {"IP Address", "Port"} <= set(r) and r.get("Https") == "yes"
            if r.get("Code") in "AT BE CZ DE FR HR HU IT LU NL SI SK".split()
        )
        tier = "elite proxy" if "elite proxy" in proxies_by_tier else "anonymous"
        yield from ((*proxy, tier) for proxy in proxies_by_tier.get(tier, []))


def links_with_fallback(folder):
    return [
        (link.seed, link.href, link.rule.site, link.found_via) for link in links(folder)
    ]


def listing_ids(folder):
    return [
        (link.seed, link.href, link.rule.site, link.url, link.page_id, file_name(link))
        for link in links(folder)
    ]


def listing_id_collisions(folder):
    links_by_listing = group_by_key(
        ((link.rule.site, link.page_id), link)
        for link in links(folder)
        if file_name(link)
    )
    for listing_key, listing_links in links_by_listing.items():
        if len(urls := sorted({link.url for link in listing_links})) > 1:
            yield *listing_key, len(urls), urls, len(
                {link.seed for link in listing_links}
            )


def gate_listing_pages(folder):
    return {
        (link.seed, link.url, *_validate_page(folder, link))
        for link in links(folder)
        if file_name(link)
    }


def link_outcomes(folder):
    return [
        (link.seed, link.href, link.url, link.rule.site, link.page_id, o)
        for link, o in _outcomes(folder).items()
    ]


def crawl_listing_archive(folder):
    for link in (
        link for link, outcome in _outcomes(folder).items() if outcome == "saved"
    ):
        record = _build_record(
            link,
            _get_page_fetch(folder, link),
            _documents(folder, _get_page_fetch(folder, link)),
        )
        yield link.rule.site, record.pop("page_id"), *record.values()


def resume_frontier(folder):
    completed_seeds = {link.seed for link in links(folder)}
    for seed, _, host, _ in expand_seed_urls(folder):
        rule = _find_site_rule(folder, seed)
        rendered_fetch = _get_last_attempt(folder, seed, "rendered")
        n_attempts = len(tries(folder, seed, "plain") + tries(folder, seed, "rendered"))
        cases = [
            (not rule, "no_rule", None),
            (not n_attempts, "pending", "plain"),
            (seed in completed_seeds, "done", None),
            (not rendered_fetch, "needs_render", "rendered"),
            (rendered_fetch and rendered_fetch.html is None, "failed", "plain"),
            (True, "no_links", None),
        ]
        yield seed, host, rule and rule.site, n_attempts, *next(
            case[1:] for case in cases if case[0]
        )


def crawl_stats(folder):
    states = {row[0]: row[4] for row in resume_frontier(folder)}
    outcomes_by_seed = group_by_key(
        (link.seed, (link, outcome)) for link, outcome in _outcomes(folder).items()
    )
    for seed, _, host, page_no in expand_seed_urls(folder):
        seed_outcomes = outcomes_by_seed.get(seed, [])
        counts = Counter(outcome for _, outcome in seed_outcomes)
        listing_fetches = [
            _get_page_fetch(folder, link)
            for link, o in seed_outcomes
            if o in ("saved", "blank", "small")
        ]
        yield Stats(
            seed,
            host,
            page_no,
            int(states[seed] in ("no_rule", "failed")),
            sum(counts[error] for error in ERRORS),
            len(seed_outcomes),
            counts["saved"],
            sorted(
                {
                    link.url
                    for link, outcome in seed_outcomes
                    if outcome in ("blank", "small")
                }
            ),
            math.fsum(
                f.elapsed_s or 0
                for f in _fetches_by_url(folder).get(seed, []) + listing_fetches
                if f
            ),
        )


def site_crawl_summary(folder):
    for (host, site), states in group_by_key(
        (r[1:3], r[4]) for r in resume_frontier(folder)
    ).items():
        counts = Counter(
            o for link, o in _outcomes(folder).items() if link.rule.host == host
        )
        n_links = counts.total()
        n_errors = sum(counts[error] for error in ERRORS)
        yield (
            host,
            site,
            len(states),
            states.count("pending"),
            states.count("no_rule") + states.count("failed"),
            n_links,
            counts["saved"],
            counts["archived"],
            counts["duplicate"],
            n_errors,
            n_errors / n_links if n_links else None,
        )


def paging_yield(folder):
    page_stats = [s for s in crawl_stats(folder) if s.page_no != -1]
    for (host, page_no), seeds in group_by_key(
        ((s.host, s.page_no), s) for s in page_stats
    ).items():
        total_saved = sum(s.saved for s in page_stats if s.host == host)
        cumulative_saved = sum(
            s.saved for s in page_stats if s.host == host and s.page_no <= page_no
        )
        yield (
            host,
            page_no,
            len(seeds),
            sum(s.found == 0 for s in seeds),
            sum(s.found for s in seeds),
            sum(s.saved for s in seeds),
            cumulative_saved,
            cumulative_saved / total_saved if total_saved else None,
        )


def retry_queue(folder):
    failed = (
        (link, o) for link, o in _outcomes(folder).items() if o in ("blank", "small")
    )
    queue = group_by_key(
        ((link.rule, link.url, link.page_id, reason), link.seed)
        for link, reason in failed
    )
    for (rule, url, page_id, reason), seeds in queue.items():
        attempts = max(
            (f.attempt for f in tries(folder, url, rule.load_via)), default=0
        )
        yield (
            rule.host,
            url,
            rule.site,
            page_id,
            rule.load_via,
            min(seeds),
            len(set(seeds)),
            reason,
            attempts,
            max(3 - attempts, 0),
        )


def _format_duration(duration):
    minutes, microseconds = divmod(duration // timedelta(microseconds=1), 60_000_000)
    seconds = (
        Decimal(microseconds).scaleb(-6).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    )
    return f"{minutes // 60:02}:{minutes % 60:02}:{seconds:07}"


def crawl_progress(folder):
    stats = list(crawl_stats(folder))
    start = min((f.fetched_at for f in rows(folder, "page_fetches")), default=None)
    saved_fetches = group_by_key(
        (link.seed, _get_page_fetch(folder, link))
        for link, o in _outcomes(folder).items()
        if o == "saved"
    )
    finished = sorted(
        (
            max(
                f.fetched_at
                for f in _fetches_by_url(folder)[s.seed] + saved_fetches.get(s.seed, [])
            ),
            s,
        )
        for s in stats
        if s.seed in _fetches_by_url(folder)
    )
    for index, (end, s) in enumerate(finished):
        yield (
            s.seed,
            end,
            index,
            len(stats),
            100 * index / len(stats),
            s.host.replace("www.", ""),
            s.page_no,
            _format_duration(end - start),
            _format_duration(timedelta(seconds=s.seconds)),
            s.found,
            s.saved,
        )


def _parse_json_object(body):
    try:
        record = json.loads(body or "")
    except ValueError:
        return None
    if not isinstance(record, dict):
        return None
    return record if isinstance(record.get("html"), list) else record | {"html": None}


def _parse_saved_at(record):
    try:
        saved_at = datetime.strptime(record.get("timestamp") or "", "%d.%m.%Y %H:%M:%S")
    except ValueError:
        return None
    return saved_at if len(record["timestamp"]) == 19 else None


def _files(folder):
    for name, body in rows(folder, "listing_files"):
        yield (name, *name.removesuffix(".json").rsplit("_", 1)), _parse_json_object(
            body
        )


def read_listing_archive(folder):
    for identifiers, record in _files(folder):
        status, record = ("corrupt", {}) if record is None else ("ok", record)
        html = record.get("html")
        sizes = (
            (None, None) if html is None else (len(html), len("".join(html).encode()))
        )
        yield *identifiers, status, *map(
            record.get, ["url", "base_url", "seed_url"]
        ), _parse_saved_at(record), *sizes


@functools.cache
def listing_facts(folder, files=_files):
    facts = []
    for identifiers, record in files(folder):
        if record is not None:
            cells, *_ = pages.parsed((record.get("html") or [""])[0]).records + [{}]
            texts = (
                cells.get(column, "").strip()
                for column in "Price Area Rooms Latitude Longitude".split()
            )
            numbers = (
                float(t) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t) else None
                for t in texts
            )
            facts.append((*identifiers, _parse_saved_at(record), *numbers))
    return facts


def _distances(folder, key, files=_files):
    """Yield (file name, node IDs, distances) per geolocated listing, for nodes with this feature key."""
    map_model = layers.built(folder)
    node_ids = sorted(set(map_model.ids("node", key)) & map_model.tables.nodes.keys())
    node_coords = np.array([map_model.tables.nodes[node] for node in node_ids]).reshape(
        -1, 2
    )
    for name, *_, lat, lon in listing_facts(folder, files):
        if mercator.is_in_utm_range(lat, lon):
            yield name, node_ids, np.hypot(
                *(node_coords - mercator.to_metres(lat, lon)).T
            )


def listing_nearest_stop(folder, files=_files):
    for name, stop_ids, distances in _distances(folder, "public_transport", files):
        yield (
            (name, stop_ids[distances.argmin()], float(distances.min()))
            if stop_ids
            else (name, None, None)
        )


def listing_surroundings(folder):
    for key in {entry.featureclass for entry in rows(folder, "map_catalog")}:
        for name, _, distances in _distances(folder, key):
            if n_nearby := int((distances <= 500).sum()):
                yield name, key, n_nearby, float(distances.min())


def _fit_price_model(folder):
    stop_distances = {
        name: distance for name, _, distance in listing_nearest_stop(folder)
    }
    samples = []
    for name, _, _, saved_at, price, area, rooms, *_ in listing_facts(folder):
        if (area or 0) > 0 and None not in (rooms, stop_distances.get(name)):
            is_before_cutoff = saved_at and saved_at < datetime(2024, 2, 1)
            split = (
                "unpriced"
                if (price or 0) <= 0
                else "train" if is_before_cutoff else "test"
            )
            samples.append(
                (
                    name,
                    split,
                    price,
                    [1, math.log(area), rooms, math.log1p(stop_distances[name])],
                )
            )
    train = [
        (features, math.log(price))
        for _, split, price, features in samples
        if split == "train"
    ]
    weights, _, rank, _ = (
        np.linalg.lstsq(*zip(*train)) if train else (None, None, 0, None)
    )
    return samples, lambda features: math.exp(weights @ features) if rank == 4 else None


def listing_price_model(folder):
    samples, predict = _fit_price_model(folder)
    return [(*row[:3], predict(row[3])) for row in samples]


def _new_files(folder):
    for site, page_id, _, html, _, timestamp, _ in crawl_listing_archive(folder):
        yield (f"{site}_{page_id}.json", site, page_id), {
            "html": html,
            "timestamp": timestamp,
        }


def estimates_of_all_listings(folder):
    _, predict = _fit_price_model(folder)
    for origin, files in {"earlier": _files, "new": _new_files}.items():
        nearest_stops = {
            name: rest for name, *rest in listing_nearest_stop(folder, files)
        }
        for facts in listing_facts(folder, files):
            (stop, distance), (area, rooms) = (
                nearest_stops.get(facts[0], (None, None)),
                facts[5:7],
            )
            has_features = (area or 0) > 0 and None not in (rooms, distance)
            price = (
                predict([1, math.log(area), rooms, math.log1p(distance)])
                if has_features
                else None
            )
            yield *facts[:3], origin, *facts[3:], stop, distance, price


def placed_listings(folder):
    in_utm_range = (
        facts
        for facts in listing_facts(folder)
        if mercator.is_in_utm_range(*facts[-2:])
    )
    return {facts: mercator.to_metres(*facts[-2:]) for facts in in_utm_range}


def _contains_point(shape, point):
    is_candidate = (
        shape.holds
        and shape.vertices
        and min(shape.vertices) <= point <= max(shape.vertices)
    )
    return bool(is_candidate and shape.holds(*plane.exact((point,))))


def shape_distances(folder):
    """Return the distance to every line and polygon feature, grouped by listing and feature key."""
    listing_coords = placed_listings(folder)
    distance_pairs = []
    points = np.array([complex(*point) for point in listing_coords.values()]).reshape(
        -1, 1
    )
    for (*element_key, key, _), shape in layers.built(folder).layer_rows():
        if shape.sides:
            a, b = np.array(
                [
                    [complex(*endpoint) for endpoint in segment]
                    for segment in shape.sides
                ]
            ).T
            fractions = ((points - a) / np.where(a == b, 1, b - a)).real.clip(0, 1)
            distances = abs(points - a - fractions * (b - a)).min(axis=1).tolist()
            for (facts, point), distance in zip(listing_coords.items(), distances):
                distance_pairs.append(
                    (
                        (facts[0], key),
                        (
                            0.0 if _contains_point(shape, point) else distance,
                            *element_key,
                        ),
                    )
                )
    return group_by_key(distance_pairs)


def district_price_report(folder):
    map_model = layers.built(folder)
    geolocated_listings = placed_listings(folder).items()
    priced_listings = {
        f: point for f, point in geolocated_listings if min(f[4] or 0, f[5] or 0) > 0
    }
    district_listings = {
        (feature[:2], facts)
        for feature, shape in map_model.layer_rows("polygons")
        for facts, point in priced_listings.items()
        if feature[2] == "boundary" and _contains_point(shape, point)
    }
    unit_prices = group_by_key(
        ((*district, period), price / area)
        for district, (_, _, _, saved_at, price, area, *_) in district_listings
        for period in {"all", f"{saved_at:%Y-%m}" if saved_at else "all"}
    )
    for (kind, district_id, period), values in unit_prices.items():
        names = {
            tag[3]
            for tag in map_model.tables.tags
            if tag[:3] == (district_id, kind, "name")
        } - {None}
        prev_month_values = period != "all" and unit_prices.get(
            (kind, district_id, str(np.datetime64(period) - 1))
        )
        ratio = (
            float(np.median(values) / np.median(prev_month_values))
            if prev_month_values
            else None
        )
        quartiles = np.quantile(values, [0.25, 0.5, 0.75]).tolist()
        yield kind, district_id, min(names, default=None), period, len(
            values
        ), *quartiles, ratio
