"""Pages rendered from known cards parse back to those cards, malformed ones included."""

from datetime import datetime, timezone

import pytest

from roomscope.operators import pages
from roomscope.sources.schemas import WEB_PAGES

T0 = datetime(2024, 1, 29, 10, tzinfo=timezone.utc)

# Made-up pages for the test.
CLASSIFIED_SEARCH = """<html><head><script>var x = '<li class="row-item"><a class="row-link" href="/fake">';</script>
</head><body><ul>
<li class="row-item"><a class="row-link" href="https://c.example/1.html"><span class="row-title"> Sunny &amp; quiet </span></a>
<span class="row-price">$1,200</span><span class="row-area"> Boston, MA </span></li>
<li class="row-item"><a class="row-link" href=""><span class="row-title">no link</span></a></li>
<li class="row-item"><a class="row-link" href="https://c.example/3.html"><span class="row-title">Cafe ☕ room</span></a>
<span class="row-area"></span></li>
<li class="row-item"><a class="row-link" href="https://c.example/4.html"><span class="row-title"><b>Bold</b> part</span></a>
<span class="row-price">700-900</span><span class="row-area">Elm, Boston, MA</span></li>
</ul>"""

CLASSIFIED_DETAIL = """<html><body><h1><span id="post-title"> Big <i>room</i> </span></h1>
<div class="map-address">12 Main St</div>
<div class="attr-block"><div><span class="attr-value">cats ok</span></div><div><span class="attr-value"> w/d in unit </span></div></div>
<span class="attr-value">outside block</span>
<section id="post-body"><div class="qr-block">QR code link</div>
  First line
  <p>Second &lt;para&gt;</p>
</section><img src="https://i.example/a.jpg"><img src="https://i.example/b.jpg"></body></html>"""

MARKET_SEARCH = """<html><body>
<div class="mk-card"><a href="/item/11/?ref=s&amp;sid=2"><img src="https://i.example/11.jpg?w=1&amp;h=2">
<span class="mk-price">$950</span><span class="mk-title"> Room &quot;A&quot; </span><span class="mk-loc">Oak, CA</span></a></div>
<div class="mk-card"><a href="/item/12/"><img src="https://i.example/12.jpg"><span class="mk-price">$1</span>
<span class="mk-title">No location</span></a></div>
<div class="mk-card"><a href="/item/13/"><img src="https://i.example/13.jpg"><span class="mk-price">Free</span>
<span class="mk-title">Third</span><span class="mk-loc"> Pine, CA </span></a></div>
</body>"""

MARKET_DETAIL = """<html><body><div class="mk-detail"><span> Two rooms </span>\n<span>near T</span></div></body></html>"""


@pytest.fixture(scope="module")
def page_table(spark):
    rows = [
        (1, "classifieds", "search", "Boston", "https://c.example/s", 200, T0, CLASSIFIED_SEARCH),
        (2, "classifieds", "search", "Boston", "https://c.example/s2", 500, T0, CLASSIFIED_SEARCH),
        (3, "classifieds", "detail", "Boston", "https://c.example/1.html", 200, T0, CLASSIFIED_DETAIL),
        (4, "marketplace", "search", "Oak", "https://m.example/s", 200, T0, MARKET_SEARCH),
        (5, "marketplace", "detail", "Oak", "https://market.example/item/11/", 200, T0, MARKET_DETAIL),
        (6, "marketplace", "detail", "Oak", "https://market.example/item/13/", 500, T0, "oops"),
        (7, "marketplace", "detail", "Oak", "https://market.example/item/12/", 200, T0, "<html><body>none"),
    ]
    return spark.createDataFrame(rows, WEB_PAGES)


def test_classified_cards(page_table):
    got = sorted(tuple(r) for r in pages.parse_classified_cards(page_table).collect())
    assert got == [
        (1, 1, "Boston", "https://c.example/1.html", "Sunny & quiet", "$1,200", "Boston, MA"),
        (1, 3, "Boston", "https://c.example/3.html", "Cafe ☕ room", "N/A", "N/A"),
        (1, 4, "Boston", "https://c.example/4.html", "Boldpart", "700-900", "Elm, Boston, MA"),
    ]


def test_classified_details(page_table):
    r = pages.parse_classified_details(page_table).collect()
    assert len(r) == 1
    r = r[0]
    assert (r.title, r.address, r.attributes) == ("Bigroom", "12 Main St", ["cats ok", "w/d in unit"])
    assert r.description == "First line Second <para>"
    assert r.image_url == "https://i.example/a.jpg"


def test_market_cards(page_table):
    got = sorted(tuple(r) for r in pages.parse_market_cards(page_table).collect())
    assert got == [
        (4, 1, "Oak", "https://market.example/item/11/", 'Room "A"', "$950", "Oak, CA",
         "https://i.example/11.jpg?w=1&h=2"),
        (4, 3, "Oak", "https://market.example/item/13/", "Third", "Free", "Pine, CA", "https://i.example/13.jpg"),
    ]


def test_market_details(page_table):
    got = {r.page_id: r.details for r in pages.parse_market_details(page_table).collect()}
    assert got == {5: "Two rooms near T", 6: None, 7: ""}


def test_attach_and_floor(page_table):
    stages = pages.web_pipeline(page_table)
    attached = {(r.source, r.url): r for r in stages["attached"].collect()}
    assert set(attached) == {("classifieds", "https://c.example/1.html"),
                             ("marketplace", "https://market.example/item/11/"),
                             ("marketplace", "https://market.example/item/13/")}
    assert attached[("marketplace", "https://market.example/item/13/")].details is None
    assert attached[("classifieds", "https://c.example/1.html")].description == "First line Second <para>"
    priced = {r.url: r.price_value for r in stages["priced"].collect()}
    assert priced == {"https://c.example/1.html": 1200, "https://market.example/item/11/": 950}


def test_ingest_counts_levels(page_table):
    stages = pages.web_pipeline(page_table)
    got = sorted(tuple(r) for r in pages.ingest_counts(stages["classified_cards"], stages["market_cards"]).collect())
    assert got == [(0, "classifieds", "Boston", 3), (0, "marketplace", "Oak", 2),
                   (1, "classifieds", None, 3), (1, "marketplace", None, 2), (2, None, None, 5)]
