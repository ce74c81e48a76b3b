"""Pure-Python reference implementations of the plans that read pages.

Each public method of `ReferencePlans` is named after a plan and produces its expected rows.
"""

import hashlib
import re
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta

from tests import slow_pages
from tests.support import read_table

FEEDS = ("forum", "news")


def _current(captures):
    sorted_captures = sorted(captures, key=lambda capture: capture["capture_id"])
    return {
        (c["url"], c["batch_date"]): c for c in sorted_captures if c["html"] is not None
    }


def _get_post_fields(page):
    return page["title"], page["url"], page["datetime"], page["content"]


def _enumerate_items(page):
    return [] if page is None or page["missing"] else list(enumerate(page["items"]))


def _comments(page):
    return [(pos, item) for pos, item in _enumerate_items(page) if None not in item]


def _run_date(feed, day):
    return day + timedelta(days=feed == "news")


def _fingerprint(row):
    return hashlib.sha256((row[0] + row[3] + row[6]).encode()).hexdigest()


class ReferencePlans:
    def __init__(self, folder):
        self._folder = folder
        self._sources = read_table(folder, "crawl_sources")
        self._listings = read_table(folder, "listing_pages")
        self._lines = read_table(folder, "url_lists")
        self._pages = {
            feed: [
                page | slow_pages.thread(feed, page["html"], page.get("comments_html"))
                for page in read_table(folder, f"{feed}_pages")
            ]
            for feed in FEEDS
        }
        self._current = {feed: _current(pages) for feed, pages in self._pages.items()}

    def _all_pages(self):
        return [(feed, page) for feed in FEEDS for page in self._pages[feed]]

    def _sightings(self, listings, prefixed_feeds=("forum",)):
        for listing in listings:
            date_str = f"{listing['batch_date']:%Y%m%d}"
            for source in self._sources:
                if source["source_url"].replace("{day}", date_str) == listing["url"]:
                    for href, row_class in slow_pages.links(
                        source["feed"], listing["html"]
                    ):
                        url = (
                            source["link_prefix"] + href
                            if source["feed"] in prefixed_feeds
                            else href
                        )
                        if row_class != "best" and url.strip():
                            yield source, listing, url

    def _on_listings(self, feed):
        for source, listing, url in self._sightings(_current(self._listings).values()):
            if source["feed"] == feed:
                yield listing["batch_date"], url

    def _in_lists(self, feed):
        entries = [
            (row["batch_date"], row["url"])
            for row in self._lines
            if row["feed"] == feed
        ]
        return Counter((day, url) for day, url in entries if url and url.strip())

    def _on_time(self, feed):
        return _current(
            page
            for page in self._pages[feed]
            if page["fetched_at"]
            < datetime.combine(_run_date(feed, page["batch_date"]), time(9))
        )

    def _batch(self, feed, visits, captures=None):
        for day, url in visits:
            page = (self._current[feed] if captures is None else captures).get(
                (url, day)
            )
            for _, comment in _comments(page):
                yield day, *_get_post_fields(page), *comment

    def _paired_batch(self, feed):
        visits = list(self._in_lists(feed).elements())
        return self._batch(
            feed, [left for left in visits for right in visits if left == right]
        )

    def forum_url_list_job(self):
        return self._on_listings("forum")

    def news_url_list_job(self):
        return self._on_listings("news")

    def forum_content_job(self):
        return self._paired_batch("forum")

    def news_content_job(self):
        return self._paired_batch("news")

    def forum_collect_job(self):
        return self._batch("forum", set(self._on_listings("forum")))

    def news_collect_job(self):
        return self._batch("news", set(self._on_listings("news")))

    def daily_run_pages_to_warehouse(self):
        for feed in FEEDS:
            day_by_hash = {
                r["dup_hash"]: None
                for r in read_table(self._folder, f"{feed}_warehouse")
            }
            for day, *row in sorted(self._batch(feed, set(self._on_listings(feed)))):
                dup_hash = _fingerprint(row)
                if day_by_hash.setdefault(dup_hash, day) == day:
                    yield feed, day, dup_hash, *row

    def late_capture_repair(self):
        for feed in FEEDS:
            load_by_hash = {
                r["dup_hash"]: None
                for r in read_table(self._folder, f"{feed}_warehouse")
            }
            for phase, captures in {
                "on_time": self._on_time(feed),
                "repair": None,
            }.items():
                for day, *row in sorted(
                    self._batch(feed, self._in_lists(feed), captures)
                ):
                    if load_by_hash.setdefault(_fingerprint(row), (phase, day)) == (
                        phase,
                        day,
                    ):
                        yield feed, phase, day, _fingerprint(row), *row

    def refetch_queue(self):
        rejected = {row[:3]: row[3] for row in self.listed_page_rejects()}
        for feed in FEEDS:
            attempts = Counter(
                (page["batch_date"], page["url"]) for page in self._pages[feed]
            )
            on_time = self._on_time(feed)
            failures = defaultdict(dict)
            for day, url in sorted(self._in_lists(feed)):
                if (feed, day, url) in rejected or (url, day) not in on_time:
                    failures[url][day] = rejected.get((feed, day, url), "late")
                else:
                    failures.pop(url, None)
            for url, reasons in failures.items():
                age = (date(2024, 3, 14) - _run_date(feed, min(reasons))).days
                n_attempts = sum(attempts[day, url] for day in reasons)
                yield feed, url, reasons[max(reasons)], min(reasons), age, len(
                    reasons
                ), n_attempts

    def _links(self, feed):
        for listing in self._listings:
            for pos, link in enumerate(slow_pages.links(feed, listing["html"])):
                yield listing["capture_id"], pos, listing["url"], *link

    def forum_listing_links(self):
        return [(*link, link[-1] == "best") for link in self._links("forum")]

    def news_listing_links(self):
        return [link[:-1] for link in self._links("news")]

    def ordinary_links(self):
        return [link for link in self._links("forum") if link[-1] != "best"]

    def prefixed_links(self):
        prefixes = {
            source["source_url"]: source["link_prefix"] for source in self._sources
        }
        for capture_id, pos, listing_url, href, _ in self._links("forum"):
            if listing_url in prefixes:
                yield capture_id, pos, href, prefixes[listing_url] + href

    def board_url_lists(self):
        for source, listing, url in self._sightings(_current(self._listings).values()):
            if source["feed"] == "forum":
                yield listing["batch_date"], url, source["board"]

    def _posts(self, feed):
        for page in self._pages[feed]:
            if not page["missing"]:
                yield page["capture_id"], page["batch_date"], *_get_post_fields(
                    page
                ), page["is_open"]

    def forum_post_extract(self):
        return [post[:-1] for post in self._posts("forum")]

    def news_article_extract(self):
        return self._posts("news")

    def _page_comments(self, feed):
        for page in self._pages[feed]:
            for pos, comment in _comments(page):
                yield page["capture_id"], pos, page["url"], *comment

    def forum_comment_extract(self):
        return self._page_comments("forum")

    def news_comment_extract(self):
        return self._page_comments("news")

    def byline_times(self):
        return [
            (p["capture_id"], p["byline"], p["datetime"]) for p in self._pages["forum"]
        ]

    def fused_bodies(self):
        return [(p["capture_id"], p["body"], p["content"]) for p in self._pages["news"]]

    def reachable_comment_items(self):
        return [
            (p["capture_id"], p["is_open"], len(p["items"]))
            for p in self._pages["news"]
        ]

    def accepted_captures(self):
        for feed, page in self._all_pages():
            if not page["missing"]:
                yield feed, page["capture_id"], page["batch_date"], page["url"], page[
                    "title"
                ]

    def comment_items(self):
        for feed, page in self._all_pages():
            for pos, item in _enumerate_items(page):
                yield feed, page["capture_id"], pos, page[
                    "batch_date"
                ], *_get_post_fields(page), *item

    def accepted_comments(self):
        return [row for row in self.comment_items() if None not in row]

    def stream_page_extraction(self):
        return self.accepted_comments()

    def third_feed_extract(self):
        for row in read_table(self._folder, "pages"):
            page = slow_pages.parse(row["html"])
            anchors = [a.attributes for a in page.all("nav", "ul", "li", "a")]
            title = page.text("article", "h1")
            content = slow_pages.strip_newlines(page.text("article"))
            hrefs = [anchor["href"] for anchor in anchors if "href" in anchor]
            yield row["page_id"], row["url"], title, content, hrefs

    def listed_page_rejects(self):
        for feed in FEEDS:
            attempts = Counter(
                (page["batch_date"], page["url"]) for page in self._pages[feed]
            )
            for (day, url), n_listed in self._in_lists(feed).items():
                if page := self._current[feed].get((url, day)):
                    reason = page["missing"] and f"no_{page['missing']}"
                else:
                    reason = "fetch_failed" if attempts[day, url] else "not_captured"
                if reason:
                    yield feed, day, url, reason, n_listed, attempts[day, url]

    def extraction_counts(self):
        attempted_urls = defaultdict(set)
        for feed, page in self._all_pages():
            attempted_urls[feed, page["batch_date"]].add(page["url"])
        for (feed, day), urls in attempted_urls.items():
            pages = [self._current[feed].get((url, day)) for url in urls]
            n_posts = sum(page is not None and not page["missing"] for page in pages)
            n_comments = sum(len(_comments(page)) for page in pages)
            n_items = sum(len(_enumerate_items(page)) for page in pages)
            yield feed, day, len(urls), n_posts, n_comments, n_items - n_comments

    def markup_drift(self):
        null_flags = defaultdict(list)
        for feed in FEEDS:
            for (url, day), page in self._current[feed].items():
                site = re.sub("/.*", "", url.partition("://")[2])
                null_flags[feed, site, day].append(
                    [page[field] is None for field in slow_pages.REQUIRED_FIELDS]
                )
        for key, pages in null_flags.items():
            n_incomplete = sum(map(any, pages))
            rate = n_incomplete / len(pages)
            null_counts = map(sum, zip(*pages, strict=True))
            yield *key, len(
                pages
            ), *null_counts, rate, n_incomplete >= 3 and rate >= 0.5

    def listing_dwell(self):
        streaks_by_url = defaultdict(list)
        for day, url in sorted(set(self._on_listings("forum"))):
            if not streaks_by_url[url] or streaks_by_url[url][-1][
                -1
            ] != day - timedelta(days=1):
                streaks_by_url[url].append([])
            streaks_by_url[url][-1].append(day)
        for url, streaks in streaks_by_url.items():
            for streak_number, days in enumerate(streaks, 1):
                yield url, streak_number, days[0], days[-1], len(days)

    def stream_new_urls(self):
        seen = defaultdict(dict)
        for source, listing, url in self._sightings(self._listings, FEEDS):
            seen[source["feed"], url][listing["capture_id"]] = listing["batch_date"]
        return [
            (*key, min(days.values()), max(days.values()), len(days))
            for key, days in seen.items()
        ]
