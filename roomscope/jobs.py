"""Whole jobs over a folder of the service's Parquet tables.

Each function takes a ``SparkSession`` and the folder that holds the tables
(``listings.parquet``, ``web_pages.parquet``, ...) and returns a DataFrame.
Jobs that persist results write below a fresh folder inside the session's
shared checkpoint folder (see :mod:`roomscope.session`).
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope import constants as C
from roomscope.operators import (
    alerts, analytics, canonical, chat, listing_index, market, merge, pages, places, replies, search, semantic, users,
)
from roomscope.plans import alerts as alerts_plan
from roomscope.plans import answers, catch_up, current, daily, feeds, trends, user_data
from roomscope.plans import ingest
from roomscope.plans import places as places_plan
from roomscope.plans import reports as reports_plan
from roomscope.session import run_dir
from roomscope.sources import handoff, schemas
from roomscope.sources import tables as tables_io
from roomscope.sources.tables import load


# ---------------------------------------------------------------- search

def visible_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Listings that are not hidden by reports."""
    return search.visible_listings(load(spark, tables, "listings"))


def filtered_listing_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten newest visible private rooms with laundry in Boston at 200 to 3000."""
    return search.filtered_listing_search(load(spark, tables, "listings"))


def resolve_search_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Every saved preference as complete search parameters."""
    return search.resolve_search_defaults(load(spark, tables, "user_preferences"))


def refresh_personal_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Every user's ten newest matching listings, all users at once."""
    return search.refresh_personal_feeds(
        load(spark, tables, "user_preferences"), load(spark, tables, "listings")
    )


# ---------------------------------------------------------------- chat

def _chat(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return chat.chat_messages_pipeline(load(spark, tables, "chat_exports"))


def split_chat_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored chat export as numbered lines."""
    return _chat(spark, tables)["lines"]


def parse_chat_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Chat lines assembled into timestamped messages."""
    return _chat(spark, tables)["parsed"]


def recent_chat_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Messages after the last stale one in each file."""
    return _chat(spark, tables)["recent"]


def drop_blocked_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Recent messages without blocked terms."""
    return _chat(spark, tables)["allowed"]


def latest_copy_per_message(spark: SparkSession, tables: str) -> DataFrame:
    """The latest copy of each exact message text."""
    return _chat(spark, tables)["latest"]


def chat_posts_with_contact(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicated messages that carry a phone-like contact."""
    return _chat(spark, tables)["posts"]


def chat_batch_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Chat batch sizes before and after de-duplication, and its time range."""
    stages = _chat(spark, tables)
    return chat.chat_batch_stats(stages["allowed"], stages["latest"])


# ---------------------------------------------------------------- web pages

def _web(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return pages.web_pipeline(load(spark, tables, "web_pages"))


def parse_classified_cards(spark: SparkSession, tables: str) -> DataFrame:
    """Result cards of every stored classifieds search page."""
    return _web(spark, tables)["classified_cards"]


def parse_classified_details(spark: SparkSession, tables: str) -> DataFrame:
    """Fields of every stored classifieds detail page."""
    return _web(spark, tables)["classified_details"]


def parse_market_cards(spark: SparkSession, tables: str) -> DataFrame:
    """Complete item cards of every stored marketplace search page."""
    return _web(spark, tables)["market_cards"]


def parse_market_details(spark: SparkSession, tables: str) -> DataFrame:
    """Detail text of every stored marketplace item page."""
    return _web(spark, tables)["market_details"]


def first_cards_per_city(spark: SparkSession, tables: str) -> DataFrame:
    """The first fifteen classifieds cards per city."""
    return _web(spark, tables)["first_cards"].drop("fetched_at")


def attach_page_details(spark: SparkSession, tables: str) -> DataFrame:
    """Selected cards paired with their detail pages."""
    return _web(spark, tables)["attached"].select(*pages.ATTACHED_COLUMNS)


def card_prices_with_floor(spark: SparkSession, tables: str) -> DataFrame:
    """Web posts priced above the floor."""
    return _web(spark, tables)["priced"].select("source", "page_id", "pos", "url", "price", "price_value")


def ingest_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Extracted cards per source and city with subtotals."""
    stages = _web(spark, tables)
    return pages.ingest_counts(stages["classified_cards"], stages["market_cards"])


# ---------------------------------------------------------------- replies, merges, ingest

def _inputs(spark: SparkSession, tables: str) -> ingest.Inputs:
    return ingest.Inputs(
        pages=load(spark, tables, "web_pages"),
        exports=load(spark, tables, "chat_exports"),
        replies=load(spark, tables, "model_replies"),
    )


def parse_model_replies(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored model reply as typed text fields; rejects are written aside."""
    parsed = replies.parse_model_replies(load(spark, tables, "model_replies"))
    out = run_dir(spark, "parse_model_replies")
    parsed.write.mode("errorifexists").parquet(f"{out}/replies")
    written = spark.read.parquet(f"{out}/replies")
    written.where(~F.col("ok")).write.mode("errorifexists").parquet(f"{out}/rejects")
    return written


def _web_posts(spark: SparkSession, tables: str) -> DataFrame:
    return canonical.web_posts(_web(spark, tables)["priced"])


def build_model_requests(spark: SparkSession, tables: str) -> DataFrame:
    """One model request per post not yet in listings, after the cheap filters."""
    posts = _web_posts(spark, tables)
    listings = load(spark, tables, "listings")
    known = listings.select("listing_url").where(F.col("listing_url").isNotNull()).distinct()
    new_posts = posts.join(known, posts["url"] == known["listing_url"], "left_anti")
    return replies.build_model_requests(new_posts, _chat(spark, tables)["posts"])


def extract_listing_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Model replies for every request, from the built-in keyword extractor."""
    return replies.extract_listing_fields(build_model_requests(spark, tables))


def extract_fields_once(spark: SparkSession, tables: str) -> DataFrame:
    """Model replies for every request, where equal requests are sent once."""
    return answers.extract_fields_once(build_model_requests(spark, tables), f"{run_dir(spark, 'answers')}/replies")


def _canonical_parts(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    chosen = replies.chosen_replies(replies.parse_model_replies(load(spark, tables, "model_replies")))
    web = canonical.canonical_web_rows(_web_posts(spark, tables), chosen)
    chat_rows = canonical.canonical_chat_rows(_chat(spark, tables)["posts"], chosen)
    return web, chat_rows


def canonical_listing_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every selected post and its reply in the listings schema."""
    web, chat_rows = _canonical_parts(spark, tables)
    return canonical.canonical_listing_rows(web, chat_rows).select(*canonical.CANONICAL_COLUMNS)


def _merged(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    web, chat_rows = _canonical_parts(spark, tables)
    listings = load(spark, tables, "listings")
    return merge.merge_by_url(web, listings), merge.merge_by_contact(chat_rows, listings)


def merge_by_url(spark: SparkSession, tables: str) -> DataFrame:
    """Web rows whose url is not yet in listings."""
    return _merged(spark, tables)[0].select(*canonical.CANONICAL_COLUMNS)


def merge_by_contact(spark: SparkSession, tables: str) -> DataFrame:
    """Chat rows that duplicate no listing by phone key, location and price."""
    return _merged(spark, tables)[1].select(*canonical.CANONICAL_COLUMNS)


def assign_room_ids(spark: SparkSession, tables: str) -> DataFrame:
    """New room ids for every row to be inserted."""
    web, chat_rows = _merged(spark, tables)
    rows = web.unionByName(chat_rows)
    return merge.assign_room_ids(rows, load(spark, tables, "listings")).select("source", "post_ref", "room_id")


def _ingest_paths(spark: SparkSession, name: str) -> ingest.IngestPaths:
    run = run_dir(spark, name)
    return ingest.IngestPaths(listings=f"{run}/listings", run=run)


LISTING_OUTPUT = [c for c in ingest.BATCH_COLUMNS if c != "post_ref"]


def ingest_classifieds(spark: SparkSession, tables: str) -> DataFrame:
    """Whole classifieds run; returns the rows appended to listings."""
    paths = _ingest_paths(spark, "ingest_classifieds")
    return ingest.ingest_classifieds(spark, _inputs(spark, tables), load(spark, tables, "listings"), paths) \
        .select(*LISTING_OUTPUT)


def ingest_marketplace(spark: SparkSession, tables: str) -> DataFrame:
    """Whole marketplace run; returns the rows appended to listings."""
    paths = _ingest_paths(spark, "ingest_marketplace")
    return ingest.ingest_marketplace(spark, _inputs(spark, tables), load(spark, tables, "listings"), paths) \
        .select(*LISTING_OUTPUT)


def ingest_chat(spark: SparkSession, tables: str) -> DataFrame:
    """Whole chat run (after both web runs); returns the chat rows appended."""
    paths = _ingest_paths(spark, "ingest_chat")
    inputs = _inputs(spark, tables)
    base = load(spark, tables, "listings")
    ingest.ingest_classifieds(spark, inputs, base, paths)
    ingest.ingest_marketplace(spark, inputs, ingest.current_listings(spark, base, paths), paths)
    return ingest.ingest_chat(spark, inputs, ingest.current_listings(spark, base, paths), paths) \
        .select(*ingest.BATCH_COLUMNS)


def ingest_all_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Full ingest: classifieds, marketplace, chat, then the vector backfill."""
    paths = _ingest_paths(spark, "ingest_all_sources")
    base = load(spark, tables, "listings")
    appended = ingest.ingest_all_sources(spark, _inputs(spark, tables), base, paths)
    semantic.backfill_run(spark, ingest.current_listings(spark, base, paths), f"{paths.run}/vectors",
                          f"{paths.run}/embedding_log")
    return appended.select(*ingest.BATCH_COLUMNS)


def ingest_with_fresh_replies(spark: SparkSession, tables: str) -> DataFrame:
    """Full ingest that also structures posts without a usable stored reply;
    returns every new post and what became of it."""
    paths = _ingest_paths(spark, "ingest_with_fresh_replies")
    inputs = replace(_inputs(spark, tables), extractor=replies.keyword_extractor)
    return ingest.ingest_with_fresh_replies(spark, inputs, load(spark, tables, "listings"), paths)


def _refreshed_listings(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return current.refresh_listings(spark, _inputs(spark, tables), load(spark, tables, "listings"),
                                    load(spark, tables, "room_reports"), _ingest_paths(spark, name))


def current_listings(spark: SparkSession, tables: str) -> DataFrame:
    """The listings table after reports, a full ingest and the vector backfill."""
    return current.with_visibility(_refreshed_listings(spark, tables, "current_listings"))


def catch_up_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest runs of six days made up in order; returns all appended rows."""
    days = [C.AS_OF - timedelta(days=n) for n in range(5, -1, -1)]
    return catch_up.catch_up(spark, _inputs(spark, tables), load(spark, tables, "listings"), run_dir(spark, "catch_up"), days)


def daily_run(spark: SparkSession, tables: str) -> DataFrame:
    """A day of the service: edits, reports and new posts in, alerts and feeds out."""
    run = run_dir(spark, "daily")
    names = ("user_preferences", "preference_changes", "city_states", "listings", "room_reports")
    return daily.daily_run(spark, _inputs(spark, tables), *[load(spark, tables, name) for name in names], run, f"{run}/outbox")


def feed_changes(spark: SparkSession, tables: str) -> DataFrame:
    """What enters or leaves each user's stored feed after a day's reports and new posts."""
    folder = run_dir(spark, "feeds")
    prefs = load(spark, tables, "user_preferences")
    feeds.store_feeds(prefs, feeds.stored_posts(load(spark, tables, "listings")), folder)
    return feeds.update_feeds(prefs, feeds.posts(_refreshed_listings(spark, tables, "feed_changes")), folder)


def user_data_export(spark: SparkSession, tables: str) -> DataFrame:
    """All that is stored about each user, written so that one user's can be fetched alone."""
    names = ("signup_requests", "user_preferences", "preference_changes", "room_reports", "search_questions")
    folder = f"{run_dir(spark, 'user_data')}/documents"
    user_data.store_documents(user_data.user_documents(*[load(spark, tables, name) for name in names]), folder)
    return spark.read.parquet(folder).drop("bucket")


# ---------------------------------------------------------------- embeddings and similarity

def embedding_text(spark: SparkSession, tables: str) -> DataFrame:
    """The embedding text of every listing."""
    return semantic.embedding_text(load(spark, tables, "listings"))


def backfill_listing_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Embed listings without a vector; vectors and a log row are written aside."""
    run = run_dir(spark, "backfill_listing_vectors")
    return semantic.backfill_run(spark, load(spark, tables, "listings"), f"{run}/vectors", f"{run}/embedding_log")


def embedding_run_log(spark: SparkSession, tables: str) -> DataFrame:
    """The log row written by one backfill run."""
    run = run_dir(spark, "embedding_run_log")
    semantic.backfill_run(spark, load(spark, tables, "listings"), f"{run}/vectors", f"{run}/embedding_log")
    return semantic.read_run_log(spark, f"{run}/embedding_log")


def similar_listings_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Ten most similar listings per embedded listing, exact cosine."""
    return semantic.similar_listings_exact(load(spark, tables, "listings"))


def similar_listings_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Ten approximately most similar listings per embedded listing."""
    return semantic.similar_listings_approx(load(spark, tables, "listings"))


def route_questions(spark: SparkSession, tables: str) -> DataFrame:
    """Every free-text question labelled greeting, unrelated or listing search."""
    return semantic.route_questions(load(spark, tables, "search_questions"))


def answer_questions(spark: SparkSession, tables: str) -> DataFrame:
    """Free-text search over listings for every stored question."""
    return semantic.answer_questions(load(spark, tables, "search_questions"), load(spark, tables, "listings"))


def search_listings_by_question(spark: SparkSession, tables: str) -> DataFrame:
    """The best-matching listings, in full, for every stored question."""
    return semantic.search_listings_by_question(load(spark, tables, "search_questions"), load(spark, tables, "listings"))


def indexed_question_search(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored question answered from a stored index, which is built from the
    listings table and then brought up to date with reports and new posts."""
    folder = run_dir(spark, "listing_index")
    listing_index.build_index(load(spark, tables, "listings"), folder)
    now = _refreshed_listings(spark, tables, "indexed_question_search")
    listing_index.update_index(now, folder)
    hits = listing_index.search_index(load(spark, tables, "search_questions"), folder)
    return hits.join(now.select("room_id", "source", "ref"), "room_id").select("query_id", "rank", "score", "source", "ref")


# ---------------------------------------------------------------- reports, preferences, accounts

def _accepted(spark: SparkSession, tables: str) -> DataFrame:
    return users.accept_reports(load(spark, tables, "room_reports")).where("accepted")


def accept_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct report request, accepted or rejected; both sides are written."""
    run = run_dir(spark, "accept_reports")
    reports = load(spark, tables, "room_reports")
    decided = users.accept_reports(reports)
    decided.write.mode("errorifexists").parquet(f"{run}/decisions")
    decided = spark.read.parquet(f"{run}/decisions")
    decided.where("accepted").select("seq", "user_email", "room_id", "comments") \
        .write.mode("append").parquet(f"{run}/feedback")
    decided.where(~F.col("accepted")).write.mode("errorifexists").parquet(f"{run}/rejects")
    return decided.select("seq", "user_email", "room_id", "accepted")


def apply_report_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Every listing's report count after adding the accepted reports."""
    return users.apply_report_counts(load(spark, tables, "listings"), _accepted(spark, tables))


def process_room_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Whole report run; returns the rooms whose counts changed."""
    run = run_dir(spark, "process_room_reports")
    return reports_plan.process_room_reports(
        spark, load(spark, tables, "room_reports"), load(spark, tables, "listings"),
        f"{run}/feedback", f"{run}/rejects", f"{run}/report_counts")


def reported_rooms_per_user(spark: SparkSession, tables: str) -> DataFrame:
    """Rooms reported by each user with a saved search."""
    return users.reported_rooms(load(spark, tables, "user_preferences"), _accepted(spark, tables))


def flag_already_reported(spark: SparkSession, tables: str) -> DataFrame:
    """Personal feed rows flagged when the user already reported the room."""
    feed = search.refresh_personal_feeds(load(spark, tables, "user_preferences"), load(spark, tables, "listings"))
    return users.flag_already_reported(feed, _accepted(spark, tables)) \
        .select("user_email", "rank", "room_id", "reported")


def apply_preference_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Saved searches after full-form edits, written as a new table."""
    run = run_dir(spark, "apply_preference_changes")
    new = users.apply_preference_changes(load(spark, tables, "user_preferences"),
                                         load(spark, tables, "preference_changes"))
    new.write.mode("errorifexists").parquet(f"{run}/user_preferences")
    return spark.read.parquet(f"{run}/user_preferences")


def apply_basic_preference_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Saved searches after short-form edits of known users, written as a new table."""
    run = run_dir(spark, "apply_basic_preference_changes")
    new = users.apply_basic_preference_changes(load(spark, tables, "user_preferences"),
                                               load(spark, tables, "preference_changes"))
    new.write.mode("errorifexists").parquet(f"{run}/user_preferences")
    return spark.read.parquet(f"{run}/user_preferences")


def lookup_preferences(spark: SparkSession, tables: str) -> DataFrame:
    """Full-form preferences of every user who asked a question."""
    return users.lookup_preferences(load(spark, tables, "search_questions"), load(spark, tables, "user_preferences"))


def register_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Sign-up decisions; accepted profiles and rejects are written."""
    run = run_dir(spark, "register_accounts")
    decided = users.register_accounts(load(spark, tables, "signup_requests"))
    decided.write.mode("errorifexists").parquet(f"{run}/decisions")
    decided = spark.read.parquet(f"{run}/decisions")
    decided.where("accepted").drop("accepted").write.mode("append").parquet(f"{run}/profiles")
    decided.where(~F.col("accepted")).write.mode("errorifexists").parquet(f"{run}/rejects")
    return decided


def lookup_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Registered names of users with a saved search."""
    profiles = users.register_accounts(load(spark, tables, "signup_requests")).where("accepted")
    return users.lookup_profiles(load(spark, tables, "user_preferences"), profiles)


# ---------------------------------------------------------------- alerts

def resolve_preference_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Saved state and city checked against the form's list, with the alert key."""
    return alerts.resolve_preference_locations(load(spark, tables, "user_preferences"),
                                               load(spark, tables, "city_states"))


def match_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Matching fresh listings per alert user."""
    return alerts.match_alerts(load(spark, tables, "user_preferences"), load(spark, tables, "city_states"),
                               load(spark, tables, "listings"))


def top_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """The five cheapest alert matches per user."""
    return alerts.top_alerts(load(spark, tables, "user_preferences"), load(spark, tables, "city_states"),
                             load(spark, tables, "listings"))


def alert_digest_text(spark: SparkSession, tables: str) -> DataFrame:
    """One rendered digest per user with matches."""
    listings = load(spark, tables, "listings")
    top = alerts.top_alerts(load(spark, tables, "user_preferences"), load(spark, tables, "city_states"), listings)
    return alerts.alert_digest_text(top, listings)


def send_alert_digests(spark: SparkSession, tables: str) -> DataFrame:
    """The daily alert run, ending in the outbox table."""
    run = run_dir(spark, "send_alert_digests")
    return alerts_plan.send_alert_digests(
        spark, load(spark, tables, "user_preferences"), load(spark, tables, "city_states"),
        load(spark, tables, "listings"), f"{run}/outbox")


def alert_outbox_history(spark: SparkSession, tables: str) -> DataFrame:
    """The outbox after six daily alert runs, of which the last two are repeated
    once users have changed their preferences."""
    prefs = load(spark, tables, "user_preferences")
    changed = apply_preference_changes(spark, tables)
    days = [C.AS_OF_DATE - timedelta(days=n) for n in range(5, -1, -1)]
    return alerts_plan.replay_alert_days(
        spark, [(day, prefs) for day in days] + [(day, changed) for day in days[-2:]],
        load(spark, tables, "city_states"), load(spark, tables, "listings"))


# ---------------------------------------------------------------- places

def _hits(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "place_hits")


def geocode_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Coordinates of every distinct listing location."""
    return places.geocode_locations(load(spark, tables, "listings"), load(spark, tables, "geocodes"))


def places_within_radius(spark: SparkSession, tables: str) -> DataFrame:
    """Every anchor paired with every known place within five kilometres."""
    return places.places_within_radius(_hits(spark, tables))


def neighbourhood_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Places, rooms and rents of every geocoded location."""
    return places.neighbourhood_profiles(load(spark, tables, "geocodes"), _hits(spark, tables), load(spark, tables, "listings"))


def merge_anchors(spark: SparkSession, tables: str) -> DataFrame:
    """Anchor nodes, written as a table."""
    run = run_dir(spark, "merge_anchors")
    places.merge_anchors(_hits(spark, tables)).write.mode("errorifexists").parquet(f"{run}/anchors")
    return spark.read.parquet(f"{run}/anchors")


def merge_places(spark: SparkSession, tables: str) -> DataFrame:
    """Place nodes keyed by name, written as a table."""
    run = run_dir(spark, "merge_places")
    places.merge_places(places.hits_in_range(_hits(spark, tables))) \
        .write.mode("errorifexists").parquet(f"{run}/places")
    return spark.read.parquet(f"{run}/places")


def merge_nearby_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Anchor-to-place edges, appended to an edge table."""
    run = run_dir(spark, "merge_nearby_edges")
    places.merge_nearby_edges(places.hits_in_range(_hits(spark, tables))) \
        .write.mode("append").parquet(f"{run}/nearby")
    return spark.read.parquet(f"{run}/nearby")


def count_nearby(spark: SparkSession, tables: str) -> DataFrame:
    """Hits in range per lookup request."""
    return places.count_nearby(_hits(spark, tables))


def _graph(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    hits = _hits(spark, tables)
    in_range = places.hits_in_range(hits)
    return places.merge_anchors(hits), places.merge_places(in_range), places.merge_nearby_edges(in_range)


def top_places(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best-rated places per anchor and type."""
    return places.top_places(*_graph(spark, tables))


def nearby_places_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Five type buckets of nearby places per anchor."""
    anchors, nodes, edges = _graph(spark, tables)
    return places.nearby_places_by_type(anchors, places.top_places(anchors, nodes, edges))


def listing_nearby_places(spark: SparkSession, tables: str) -> DataFrame:
    """Nearby places by type for every listing location looked up in the graph."""
    top = places.top_places(*_graph(spark, tables))
    return places.listing_nearby_places(load(spark, tables, "listings"), _hits(spark, tables), top)


def build_places_graph(spark: SparkSession, tables: str) -> DataFrame:
    """The whole places write; returns every edge with its place fields."""
    run = run_dir(spark, "build_places_graph")
    return places_plan.build_places_graph(spark, _hits(spark, tables), f"{run}/graph")


# ---------------------------------------------------------------- market and moderation

def standard_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Every listing's city and state as the preference form spells them."""
    return market.standard_locations(load(spark, tables, "listings"), load(spark, tables, "city_states"))


def city_supply_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Visible rooms and saved searches per city of the preference form."""
    return market.city_supply_demand(load(spark, tables, "city_states"), load(spark, tables, "listings"),
                                     load(spark, tables, "user_preferences"))


def moderation_queue(spark: SparkSession, tables: str) -> DataFrame:
    """Rooms hidden by reports, with the main reason given."""
    return market.moderation_queue(load(spark, tables, "room_reports"), load(spark, tables, "listings"))


def price_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Stored posts that the crawl saw again at another price."""
    stages = _web(spark, tables)
    return market.price_changes(stages["classified_cards"], stages["market_cards"], load(spark, tables, "web_pages"),
                                load(spark, tables, "listings"))


def post_histories(spark: SparkSession, tables: str) -> DataFrame:
    """When and at what prices the crawls saw each web post."""
    stages = _web(spark, tables)
    return market.post_histories(stages["classified_cards"], stages["market_cards"], load(spark, tables, "web_pages"),
                                 load(spark, tables, "listings"))


def search_facets(spark: SparkSession, tables: str) -> DataFrame:
    """Visible rooms per place and detail, to offer as search filters."""
    return market.search_facets(load(spark, tables, "listings"), load(spark, tables, "city_states"))


def market_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Four-week supply and rent trends per city, from stored daily summaries."""
    folder = run_dir(spark, "market_days")
    trends.store_days(load(spark, tables, "listings"), load(spark, tables, "city_states"), folder)
    return trends.market_trends(spark, folder)


def consolidate_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Which listings are merged into which; the kept ones are written as a new
    table with their summed report counts."""
    listings = load(spark, tables, "listings")
    run = run_dir(spark, "consolidate_listings")
    market.consolidate_listings(listings).write.parquet(f"{run}/merges")
    merges = spark.read.parquet(f"{run}/merges")
    kept = merges.where("room_id = kept_id").select("room_id", "report_count")
    listings.drop("report_count").join(kept, "room_id").select(*listings.columns).write.parquet(f"{run}/listings")
    return merges


# ---------------------------------------------------------------- analytics

def market_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and price statistics by location, source, room type and overall."""
    return analytics.market_summary(load(spark, tables, "listings"))


def approx_market_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate price quartiles per location."""
    return analytics.approx_market_quantiles(load(spark, tables, "listings"))


def approx_distinct_contacts(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct contacts per source and date."""
    return analytics.approx_distinct_contacts(load(spark, tables, "listings"))


def broker_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Listings grouped into clusters linked by contact or url."""
    run = run_dir(spark, "broker_clusters")
    return analytics.broker_clusters(spark, load(spark, tables, "listings"), run)


def daily_listing_counts(spark: SparkSession, tables: str) -> DataFrame:
    """New listings per day and source."""
    return analytics.daily_listing_counts(load(spark, tables, "listings"))


def listing_quality_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Rule violations per source."""
    return analytics.listing_quality_checks(load(spark, tables, "listings"))


def explode_details(spark: SparkSession, tables: str) -> DataFrame:
    """Listing details flattened into labelled values."""
    return analytics.explode_details(load(spark, tables, "listings"))


def preview_images(spark: SparkSession, tables: str) -> DataFrame:
    """Up to three preview links per listing."""
    return analytics.preview_images(load(spark, tables, "listings"))


def phone_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Every listing's phone key and its frequency."""
    return analytics.phone_keys(load(spark, tables, "listings"))


# ---------------------------------------------------------------- hand-offs and storage

def json_batch_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Listings written twice as a gzipped JSON-lines batch and read back."""
    run = run_dir(spark, "json_batch_round_trip")
    rows = load(spark, tables, "listings").select(*schemas.LISTING_FIELDS)
    handoff.write_json_batch(rows, f"{run}/batch")
    handoff.write_json_batch(rows, f"{run}/batch")
    return handoff.read_json_batch(spark, f"{run}/batch", schemas.LISTINGS_NO_VEC)


def cards_csv_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Marketplace cards written as a CSV hand-off and read back."""
    run = run_dir(spark, "cards_csv_round_trip")
    handoff.write_cards_csv(_web(spark, tables)["market_cards"], f"{run}/cards")
    return handoff.read_cards_csv(spark, f"{run}/cards")


def save_listings_by_date(spark: SparkSession, tables: str) -> DataFrame:
    """Listings persisted partitioned by date and loaded back."""
    run = run_dir(spark, "save_listings_by_date")
    tables_io.save_listings_by_date(load(spark, tables, "listings"), f"{run}/listings")
    return tables_io.load_listings(spark, f"{run}/listings")
