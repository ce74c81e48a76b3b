"""Feed configuration: field selectors, timestamp formats and batch date offsets.

Every job takes a `Feed`, so the forum and news feeds share one code path.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from threadmill.functions.markup import Attribute, Each, Exists, Field, Text

# CSS class of a featured row in a board listing.
FEATURED_ROW_CLASS = "best"
# The hour at which the daily load starts.
LOAD_HOUR_UTC = 9


@dataclass(frozen=True)
class TimeFormat:
    """A site's timestamp format.

    `pattern` must match the entire string, and `iso` formats its groups as `yyyy-MM-dd H:mm`.
    For 12-hour formats, `afternoon` is the PM marker.
    """

    pattern: str
    iso: str = "$1-$2-$3 $4:$5"
    afternoon: str | None = None


@dataclass(frozen=True, eq=False)
class Feed:
    """Configuration for one type of source site.

    Attributes:
        name: Value of the `feed` column, also used as the feed's directory name.
        lag_days: Number of days subtracted from the run date to get the batch date.
        list_header: Column header of the feed's CSV URL lists.
        list_file: File name template for daily URL lists stored as flat files.
        batch_file: File name template for daily batches stored as flat files.
        links: Selector for post links on a listing page, each with `href` and `row_class`.
        post: Selectors for the `title`, `datetime` and `content` fields of a post page.
        comments: Selector for comments, each with `c_author`, `c_datetime` and `c_content`.
        comment_link: Selector for the comments link. If a post lacks it, its comments are ignored.
        time_ends_byline: Whether the post time is the last part of a line like `views | time`.
        links_are_urls: Whether links are used as is, without the source's `link_prefix`.
    """

    name: str
    lag_days: int
    list_header: str
    list_file: str
    batch_file: str
    links: Each
    post: Mapping[str, Field]
    comments: Each
    post_time: TimeFormat
    comment_time: TimeFormat
    comment_link: Exists | None = None
    time_ends_byline: bool = False
    links_are_urls: bool = False

    def batch_date(self, run_date: date) -> date:
        """Return the batch date that a run on `run_date` collects and loads."""
        return run_date - timedelta(days=self.lag_days)

    def batch_dates(self, run_dates: Iterable[date]) -> list[date]:
        """Return the sorted, distinct batch dates for `run_dates`."""
        return sorted({self.batch_date(run_date) for run_date in run_dates})

    def run_dates(self, batch_dates: Iterable[date]) -> list[date]:
        """Return the sorted, distinct run dates for `batch_dates`."""
        return sorted({day + timedelta(days=self.lag_days) for day in batch_dates})


# The selectors, file names and headers below must stay compatible with the sites' markup and
# with files in existing installations.
FORUM = Feed(
    name="forum",
    lag_days=0,
    list_header="community_list",
    list_file="{day}_community_URL.csv",
    batch_file="{day}_community.parquet",
    links=Each(
        ".//table[@id='boardlist']/tbody/tr/td[@class='pl14']/a[@class='bsubject'][@href]",
        {
            "href": Attribute(".", "href"),
            "row_class": Attribute(".", "class", levels_up=2),
        },
    ),
    post={
        "title": Attribute(".//div[@class='writerProfile']/dl/dt", "title", default=""),
        "datetime": Text(".//div[@class='writerProfile']//span[@class='countGroup']"),
        "content": Text(".//div[@class='bodyCont']"),
    },
    comments=Each(
        ".//div[@class='commenticontype']/div/ul[@class='basiclist']/li",
        {
            "c_author": Text(".//span[@class='name']"),
            "c_datetime": Text(".//span[@class='date']"),
            "c_content": Text(".//dl/dd"),
        },
    ),
    post_time=TimeFormat(r"(\d{4})\.(\d\d)\.(\d\d) (\d\d):(\d\d)"),
    comment_time=TimeFormat(
        r"(\d\d)\.(\d\d)\.(\d\d) (\d\d):(\d\d)", iso="20$1-$2-$3 $4:$5"
    ),
    time_ends_byline=True,
)

NEWS = Feed(
    name="news",
    lag_days=1,
    list_header="news_url_list",
    list_file="{day}_car_News_URL.csv",
    batch_file="{day}_news.parquet",
    links=Each(
        ".//div[@class='section_latest']/div/div/div/ul/li//div[@class='sa_text']/a[@href]",
        {"href": Attribute(".", "href")},
    ),
    post={
        "title": Text(".//div[@class='media_end_head_title']/h2/span"),
        "datetime": Text(".//div[@class='media_end_head_info_datestamp_bunch']/span"),
        "content": Text(".//div[@class='newsct_article _article_body']"),
    },
    comments=Each(
        ".//div[@class='u_cbox_comment_box u_cbox_type_profile']",
        {
            "c_author": Text(".//span[@class='u_cbox_nick']"),
            "c_datetime": Text(".//span[@class='u_cbox_date']"),
            "c_content": Text(".//span[@class='u_cbox_contents']"),
        },
        view="comments_html",
    ),
    comment_link=Exists(
        ".//div[@class='media_end_head_info_variety_cmtcount _COMMENT_HIDE']/a"
    ),
    post_time=TimeFormat(
        r"(\d{4})\.(\d\d)\.(\d\d)\. (?:오전|오후) ([1-9]|1[0-2]):(\d\d)",
        afternoon="오후",
    ),
    comment_time=TimeFormat(r"(\d{4})\.(\d\d)\.(\d\d)\. (\d\d):(\d\d)"),
    links_are_urls=True,
)

FEEDS = (FORUM, NEWS)
