"""The news datasets that make up the corpus, with their schemas and text columns."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class NewsSource:
    """A news dataset. The article text is the first non-null value among ``text_columns``."""

    name: str
    delivered_as: str
    columns: tuple[str, ...]
    text_columns: tuple[str, ...]

    @property
    def table_schema(self) -> str:
        return ", ".join(
            ["record_id bigint", *(f"{column} string" for column in self.columns)]
        )


WEB_STORIES = NewsSource(
    "web_stories",
    "json_lines",
    ("title", "summary", "site", "published"),
    ("summary", "title"),
)

# Sources are listed in corpus order; column order matches the raw files.
NEWS_SOURCES = (
    WEB_STORIES,
    NewsSource(
        "feed_titles", "csv", ("title", "url", "publisher", "published"), ("title",)
    ),
    NewsSource(
        "radio_headlines", "csv", ("published", "headline_text"), ("headline_text",)
    ),
    NewsSource(
        "press_articles",
        "csv",
        ("published", "title", "article", "publication"),
        ("title",),
    ),
    NewsSource(
        "city_headlines",
        "csv",
        ("published", "edition", "headline_text"),
        ("headline_text",),
    ),
)

HEADLINE_SOURCES = tuple(
    source for source in NEWS_SOURCES if source.delivered_as == "csv"
)
