"""Stored web pages to cards and detail records, then to priced web posts.

Parsing runs in pandas batches on executors (``mapInPandas``) because HTML
cannot be taken apart with SQL expressions; everything after the parse
(top-k per city, joins, price rules, counts) is plain DataFrame work.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope import constants as C
from roomscope.functions import html as H
from roomscope.functions.cleaning import price_first_integer
from roomscope.operators.common import first_per_key, ranked, slices, spread

CLASSIFIED_CARD_SCHEMA = (
    "page_id bigint, pos int, city string, url string, title string, price string, location string"
)
CLASSIFIED_DETAIL_SCHEMA = (
    "page_id bigint, url string, fetched_at timestamp, title string, address string, "
    "attributes array<string>, description string, image_url string"
)
MARKET_CARD_SCHEMA = (
    "page_id bigint, pos int, city string, url string, title string, price string, "
    "location string, img string"
)
MARKET_DETAIL_SCHEMA = "page_id bigint, url string, fetched_at timestamp, status int, details string"


def _pages(pages: DataFrame, source: str, kind: str, ok_only: bool) -> DataFrame:
    cond = (F.col("source") == source) & (F.col("kind") == kind)
    if ok_only:
        cond = cond & (F.col("status") == 200)
    return spread(pages.where(cond).select("page_id", "city", "url", "status", "fetched_at", "html"))


def _classified_cards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in slices(batches):
        rows = []
        for page_id, city, page in zip(b["page_id"], b["city"], b["html"]):
            root = H.parse(page)
            for pos, li in enumerate(root.find_all("li", "row-item"), start=1):
                link = li.find("a", "row-link")
                href = link.attrs.get("href") if link is not None else None
                if not href:
                    continue
                rows.append((
                    page_id, pos, city, href,
                    H.text_joined_stripped(li.find("span", "row-title")),
                    H.text_joined_stripped(li.find("span", "row-price")),
                    H.text_joined_stripped(li.find("span", "row-area")),
                ))
        yield pd.DataFrame(rows, columns=["page_id", "pos", "city", "url", "title", "price", "location"])


def parse_classified_cards(pages: DataFrame) -> DataFrame:
    """Result cards of every status-200 classifieds search page, in page order.

    ``pos`` counts every ``li.row-item`` of the page; cards without a link are
    skipped; a missing or empty title, price or area is ``N/A``.
    """
    return _pages(pages, "classifieds", "search", True).select("page_id", "city", "html") \
        .mapInPandas(_classified_cards, CLASSIFIED_CARD_SCHEMA)


def _classified_details(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in slices(batches):
        rows = []
        for page_id, url, fetched_at, page in zip(b["page_id"], b["url"], b["fetched_at"], b["html"]):
            root = H.parse(page)
            attrs = [
                H.text_joined_stripped(span, missing="")
                for span in root.find_all("span", "attr-value")
                if H.has_ancestor(span, "div", "attr-block")
            ]
            body = root.find("section", id_="post-body")
            description = "N/A" if body is None else H.text_words(
                body, skip=lambda e: e.tag == "div" and "qr-block" in e.classes()
            )
            img = root.find("img")
            rows.append((
                page_id, url, fetched_at,
                H.text_joined_stripped(root.find("span", id_="post-title"), missing="N/A", empty=""),
                H.text_joined_stripped(root.find("div", "map-address"), missing="N/A", empty=""),
                attrs, description,
                img.attrs.get("src") if img is not None else None,
            ))
        yield pd.DataFrame(rows, columns=["page_id", "url", "fetched_at", "title", "address",
                                          "attributes", "description", "image_url"])


def parse_classified_details(pages: DataFrame) -> DataFrame:
    """Title, address, attributes, body and first image of each classifieds detail page."""
    return _pages(pages, "classifieds", "detail", True).select("page_id", "url", "fetched_at", "html") \
        .mapInPandas(_classified_details, CLASSIFIED_DETAIL_SCHEMA)


def _market_cards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in slices(batches):
        rows = []
        for page_id, city, page in zip(b["page_id"], b["city"], b["html"]):
            root = H.parse(page)
            for pos, card in enumerate(root.find_all("div", "mk-card"), start=1):
                link = next((a for a in card.find_all("a") if "href" in a.attrs), None)
                img = next((i for i in card.find_all("img") if "src" in i.attrs), None)
                price = card.find("span", "mk-price")
                title = card.find("span", "mk-title")
                loc = card.find("span", "mk-loc")
                if link is None or img is None or price is None or title is None or loc is None:
                    continue
                href = link.attrs["href"]
                rows.append((
                    page_id, pos, city, C.MARKET_ORIGIN + href.split("?", 1)[0],
                    H.text_raw_stripped(title), H.text_raw_stripped(price),
                    H.text_raw_stripped(loc), img.attrs["src"],
                ))
        yield pd.DataFrame(rows, columns=["page_id", "pos", "city", "url", "title", "price",
                                          "location", "img"])


def parse_market_cards(pages: DataFrame) -> DataFrame:
    """Complete item cards of every status-200 marketplace search page.

    A card needs a link, an image, a price, a title and a location; ``url``
    is the site origin plus the link without its query string.
    """
    return _pages(pages, "marketplace", "search", True).select("page_id", "city", "html") \
        .mapInPandas(_market_cards, MARKET_CARD_SCHEMA)


def _market_details(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in slices(batches):
        details = []
        for status, page in zip(b["status"], b["html"]):
            if status != 200:
                details.append(None)
            else:
                details.append(H.text_words(H.parse(page).find("div", "mk-detail")))
        yield pd.DataFrame({"page_id": b["page_id"], "url": b["url"], "fetched_at": b["fetched_at"],
                            "status": b["status"], "details": details})


def parse_market_details(pages: DataFrame) -> DataFrame:
    """Detail text of every marketplace item page; null for a failed fetch."""
    return _pages(pages, "marketplace", "detail", False).select("page_id", "url", "fetched_at", "status", "html") \
        .mapInPandas(_market_details, MARKET_DETAIL_SCHEMA)


def with_page_info(cards: DataFrame, pages: DataFrame) -> DataFrame:
    """Attach each card's page fetch time."""
    return cards.join(pages.select("page_id", "fetched_at"), "page_id")


def first_cards_per_city(cards: DataFrame, pages: DataFrame, k: int = C.CARDS_PER_CITY) -> DataFrame:
    """The first ``k`` classifieds cards per city by fetch time, page and position."""
    with_time = with_page_info(cards, pages)
    top = ranked(with_time, ["city"], [F.col("fetched_at"), F.col("page_id"), F.col("pos")], k)
    return top.select("city", F.col("rank").cast("int").alias("rank"), "page_id", "pos", "url",
                      "title", "price", "location", "fetched_at")


def latest_ok_detail(details: DataFrame) -> DataFrame:
    """One detail row per url: the latest status-200 fetch, ties by larger page_id."""
    if "status" in details.columns:
        details = details.where(F.col("status") == 200)
    return first_per_key(details.drop("status"), ["url"],
                         [-F.unix_micros("fetched_at"), -F.col("page_id")])


ATTACHED_COLUMNS = ["source", "page_id", "pos", "city", "url", "price", "location", "img",
                    "address", "attributes", "description", "image_url", "details"]


def attach_page_details(classified_cards: DataFrame, classified_details: DataFrame,
                        market_cards: DataFrame, market_details: DataFrame) -> DataFrame:
    """Pair each selected card with one detail page.

    Classifieds cards need a detail row (inner join); marketplace cards keep
    a null ``details`` without one (left join).  Card price and location
    always come from the card.  Both card inputs carry their page's
    ``fetched_at``, which is kept for choosing the first post per url.
    """
    cd = latest_ok_detail(classified_details).select(
        "url", "address", "attributes", "description", "image_url")
    classifieds = classified_cards.join(cd, "url", "inner").select(
        F.lit("classifieds").alias("source"), "page_id", "pos", "city", "url", "price", "location",
        F.lit(None).cast("string").alias("img"), "address", "attributes", "description", "image_url",
        F.lit(None).cast("string").alias("details"), "fetched_at",
    )
    md = latest_ok_detail(market_details).select("url", "details")
    market = market_cards.join(md, "url", "left").select(
        F.lit("marketplace").alias("source"), "page_id", "pos", "city", "url", "price", "location",
        "img", F.lit(None).cast("string").alias("address"),
        F.lit(None).cast("array<string>").alias("attributes"),
        F.lit(None).cast("string").alias("description"), F.lit(None).cast("string").alias("image_url"),
        "details", "fetched_at",
    )
    return classifieds.unionByName(market)


def card_prices_with_floor(attached: DataFrame, floor: int = C.PRICE_FLOOR) -> DataFrame:
    """Cards priced above ``floor`` by the first-integer rule (exactly 200 is dropped)."""
    return attached.withColumn("price_value", price_first_integer("price")).where(
        F.col("price_value") > floor)


def ingest_counts(classified_cards: DataFrame, market_cards: DataFrame) -> DataFrame:
    """Cards per source and city, with source subtotals and a grand total.

    ``level`` is 0 for (source, city), 1 for a source and 2 for everything.
    """
    cards = classified_cards.select(F.lit("classifieds").alias("source"), "city") \
        .unionByName(market_cards.select(F.lit("marketplace").alias("source"), "city"))
    gid = F.grouping_id("source", "city")
    return cards.rollup("source", "city").agg(F.count(F.lit(1)).alias("n"), gid.alias("gid")).select(
        F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int").alias("level"),
        "source", "city", "n",
    )


def web_pipeline(pages: DataFrame, keep=None, details: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Every stage of the web-page chain, keyed by stage name.

    ``keep`` (for example ``DataFrame.checkpoint``) is applied to each parsed
    stage, so a run that uses the parse several times parses each page once.
    ``details`` holds detail pages that were parsed before, by the names of
    their stages.
    """
    keep = keep or (lambda df: df)
    ccards = keep(parse_classified_cards(pages))
    cdetails = details["classified_details"] if details else keep(parse_classified_details(pages))
    mcards = keep(parse_market_cards(pages))
    mdetails = details["market_details"] if details else keep(parse_market_details(pages))
    first = first_cards_per_city(ccards, pages)
    attached = attach_page_details(first, cdetails, with_page_info(mcards, pages), mdetails)
    priced = card_prices_with_floor(attached)
    return {"classified_cards": ccards, "classified_details": cdetails, "market_cards": mcards,
            "market_details": mdetails, "first_cards": first, "attached": attached, "priced": priced}
