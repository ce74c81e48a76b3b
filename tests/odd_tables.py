"""Small input tables sampled from a few edge-case values, so duplicates and collisions are common.

All content, including the malformed rows, is synthetic test data.
"""

import hashlib
import itertools
import random
import unicodedata
from datetime import date, datetime, timedelta
from functools import partial

from tests.support import (
    make_capture,
    render_forum_listing,
    render_forum_page,
    render_news_comment_view,
    render_news_listing,
    render_news_page,
)
from threadmill.schemas import COMMENT_COLUMNS

DAYS = [
    date(2024, 2, 29) + timedelta(days=offset) for offset in (0, 1, 2, 3, 5, 10, 11)
]
URLS = {
    "forum": [
        "https://f0.example.com/read?board=import&no=1",
        "https://f0.example.com/read?no=2&board=domestic&board=import",
        'https://f0.example.com/read?board=domestic&q="엔진",오일',
        "https://f0.example.com/read?keyboard=x#top",
        "https://f1.example.com/read?board=import&no=3",
        "https://f1.example.com/read?board=import&no=3 ",
        "https://f1.example.com",
        "no scheme",
    ],
    "news": [f"https://n{n % 2}.example.org/article/{n}" for n in range(6)]
    + ["/relative"],
}
POST_TIMES = {
    "forum": [
        "2024.02.25 23:59",
        "2024.03.04 00:00",
        "2024.03.10 01:45",
        "2024.02.30 10:15",
        "어제",
    ],
    "news": [
        "2024.02.26. 오전 12:05",
        "2024.03.10. 오전 2:30",
        "2024.03.03. 오후 12:05",
        "2024.03.03. 오후 03:05",
        "",
    ],
}
COMMENT_TIMES = {
    "forum": [
        f"24.03.10 {time}" for time in ("01:29", "01:59", "02:30", "03:00", "03:31")
    ]
    + [
        "24.02.25 23:58",
        "24.03.04 00:00",
        "24.03.10 24:00",
        "24.03.10 01:29\n",
        "5분 전",
    ],
    "news": [
        "2024.03.10. 02:45",
        "2024.03.10. 03:15",
        "2024.02.26. 00:00",
        "24.03.10 01:29",
    ],
}
FETCH_MINUTES = [0, 4.99, 5, 150, 539.99, 540, 1980, 4000]
TITLES = ["ab", "a", "", "전기차 보조금", "QuorVex 2.0", "🚗 리콜|＜a＞", "￮", "NULL"]
AUTHORS = ["가나", "가나", "가나", "bo", "Bo", "cy", "di", "🚗", ""]
COMMENTS = [
    "c",
    "bc",
    "",
    " c",
    "@가나 맞아요",
    "@bo 네",
    "@cy",
    "@nobody hello",
    'two\nlines, "quoted" \\ <b> & more',
    "an advert that is long enough to count",
    unicodedata.normalize("NFD", "전기차 리콜"),
]
BODIES = [
    "",
    "b",
    "가람결　quorvex",
    "long " * 3000,
    *(
        f"see {url}　and {URLS['news'][n % 3]}"
        for n, url in enumerate(URLS["forum"][:5])
    ),
]
SOURCES = [
    (
        "https://f0.example.com/board?name=domestic",
        "forum",
        "domestic",
        "https://f0.example.com",
    ),
    (
        "https://f0.example.com/board?name=import",
        "forum",
        "import",
        "https://f0.example.com",
    ),
    (
        "https://f1.example.com/board?name=import",
        "forum",
        "import",
        "https://f1.example.com",
    ),
    ("https://n0.example.org/latest?date={day}", "news", "cars", ""),
    (
        "https://n1.example.org/{day}/latest?date={day}",
        "news",
        "cars",
        "https://n1.example.org",
    ),
]


class _TableGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.capture_ids = iter(self.random.sample(range(10**10, 10**10 + 5000), 5000))

    def pick(self, values, null_rate=0.06):
        return None if self.random.random() < null_rate else self.random.choice(values)

    def comment(self, feed):
        return self.pick(AUTHORS), self.pick(COMMENT_TIMES[feed]), self.pick(COMMENTS)

    def post(self, feed):
        return self.pick(TITLES), self.pick(POST_TIMES[feed]), self.pick(BODIES)

    def flat_rows(self, feed, posts, n_rows):
        """Generate skewed rows: about a third belong to the first post, and a fifth are duplicated."""
        rows = []
        for _ in range(n_rows):
            url, (title, post_time, content) = self.random.choice(
                posts + posts[:1] * (len(posts) // 2)
            )
            row = dict(zip(COMMENT_COLUMNS, self.comment(feed), strict=True))
            row |= {
                "title": title,
                "url": url,
                "datetime": post_time,
                "content": content,
            }
            rows.append(row | {"feed": feed, "batch_date": self.random.choice(DAYS)})
        return rows + rows[: n_rows // 5]

    def stored(self, row):
        text = "".join(
            row[column] or "" for column in ("title", "content", "c_content")
        )
        dup_hash = hashlib.sha256(text.encode()).hexdigest()
        return row | {
            "dup_hash": self.pick(
                [dup_hash] * 8 + [dup_hash.upper(), "", dup_hash + " "]
            ),
            "concatenated": self.pick([text] * 8 + [text[:-1]]),
        }

    def attempts(self, url, day, make_views):
        """Yield zero to three fetch attempts for a page, some of them failed or late."""
        for _ in range(self.random.choice([0, 1, 1, 1, 2, 3])):
            delay = timedelta(minutes=self.random.choice(FETCH_MINUTES))
            views = make_views() if self.random.random() < 0.85 else {"html": None}
            fetched_at = datetime(day.year, day.month, day.day) + delay
            yield make_capture(
                next(self.capture_ids), url, day=day, fetched_at=fetched_at, **views
            )

    def page_views(self, feed):
        comments = [self.comment(feed) for _ in range(self.random.randrange(4))] * 2
        if feed == "forum":
            return {
                "html": self.pick(
                    [render_forum_page(*self.post(feed), comments)] * 9 + [""], 0
                )
            }
        page_html = render_news_page(
            *self.post(feed), comment_link=self.random.random() < 0.8
        )
        inline_comments_html = render_news_comment_view([self.comment(feed)])
        comments_html = self.pick([render_news_comment_view(comments)], 0.3)
        return {
            "html": page_html + inline_comments_html,
            "comments_html": comments_html,
        }

    def listing_views(self, feed, prefix):
        hrefs = [url.removeprefix(prefix) for url in URLS[feed]] + ["", " 　"]
        hrefs = self.random.choices(hrefs, k=6)
        if feed == "news":
            return {"html": render_news_listing(*hrefs)}
        css_classes = [self.pick(["best", "best hot", "Best", ""], 0.5) for _ in hrefs]
        return {"html": render_forum_listing(*zip(hrefs, css_classes, strict=True))}

    def listings(self):
        for (url, feed, _, prefix), day in itertools.product(SOURCES, DAYS):
            make_views = partial(self.listing_views, feed, prefix)
            for date_str in (f"{day:%Y%m%d}", "20240101"):
                yield from self.attempts(
                    url.replace("{day}", date_str), day, make_views
                )

    def pages(self, feed):
        for url, day in itertools.product(URLS[feed], DAYS):
            yield from self.attempts(url, day, lambda: self.page_views(feed))


def generate_edge_case_tables(seed=7):
    """Generate rows for every input table, keyed by table name."""
    generator = _TableGenerator(seed)
    tables = {
        "crawl_sources": SOURCES,
        "listing_pages": list(generator.listings()),
        "url_lists": [(None, "forum", date(2024, 3, 20))],
        "parsed_posts": [],
        "parsed_comments": [],
        "pages": [
            (1, None, None),
            (
                2,
                "u",
                "<nav><ul><li><a href='/a?b&amp;c'>x</a><li><a>y</a></ul></nav><article>",
            ),
            (
                3,
                "u",
                "<article><h1>A &lt; B</h1><p><b>one<br><p>two</article><article>no",
            ),
        ],
    }
    for feed, urls in URLS.items():
        posts = [(urls[0], ("ab", POST_TIMES[feed][0], ""))]
        posts += [(generator.pick(urls), generator.post(feed)) for _ in range(24)]
        posts += [(urls[1], ("a", POST_TIMES[feed][0], "b"))]
        tables[f"{feed}_pages"] = list(generator.pages(feed))
        tables[f"{feed}_batches"] = generator.flat_rows(feed, posts, 300)
        tables[f"{feed}_warehouse"] = [
            generator.stored(row) for row in generator.flat_rows(feed, posts, 150)
        ]
        posts_with_url = [post for post in posts if post[0] is not None]
        tables["parsed_posts"] += generator.flat_rows(feed, posts_with_url, 60)
        tables["parsed_comments"] += generator.flat_rows(feed, posts_with_url, 120)
        sampled_urls = [generator.pick([*urls, "", "　 "]) for _ in range(50)]
        tables["url_lists"] += [
            (url, feed, generator.random.choice(DAYS[2:])) for url in sampled_urls
        ]
    return tables
