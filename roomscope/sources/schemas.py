"""Declared schemas of every table the service reads or writes.

Every boundary reads with one of these, so no job depends on schema inference.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, DateType, DecimalType, DoubleType, FloatType, IntegerType,
    LongType, StringType, StructField, StructType, TimestampType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(), "BOOLEAN": BooleanType(),
    "DATE": DateType(), "TIMESTAMP": TimestampType(), "DOUBLE": DoubleType(),
    "DECIMAL(5,1)": DecimalType(5, 1), "ARRAY<FLOAT>": ArrayType(FloatType()),
}


def _struct(columns: str) -> StructType:
    """A schema from ``"name TYPE, name TYPE"`` with the column types used here."""
    fields = []
    for part in columns.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name.strip()], True))
    return StructType(fields)

WEB_PAGES = _struct(
    "page_id BIGINT, source STRING, kind STRING, city STRING, url STRING, "
    "status INT, fetched_at TIMESTAMP, html STRING"
)

CHAT_EXPORTS = _struct("file STRING, exported_at TIMESTAMP, body STRING")

MODEL_REPLIES = _struct(
    "reply_id BIGINT, source STRING, post_ref STRING, requested_at TIMESTAMP, reply STRING"
)

LISTING_COLUMNS_DDL = (
    "room_id BIGINT, listing_url STRING, location STRING, price BIGINT, "
    "listing_date DATE, room_count INT, bath_count INT, people_count INT, "
    "description_summary STRING, source STRING, contact STRING, "
    "laundry_available BOOLEAN, report_count INT, image_url STRING, "
    "room_type STRING, other_details STRING"
)
LISTINGS = _struct(LISTING_COLUMNS_DDL + ", listing_vec ARRAY<FLOAT>")
# The listings columns without the vector: what searches and hand-offs carry.
LISTINGS_NO_VEC = _struct(LISTING_COLUMNS_DDL)
LISTING_FIELDS = [f.name for f in LISTINGS_NO_VEC.fields]

SIGNUP_REQUESTS = _struct(
    "seq BIGINT, user_email STRING, first_name STRING, last_name STRING, requested_at TIMESTAMP"
)

PREFERENCE_FIELDS_DDL = (
    "room_type STRING, city STRING, location STRING, amenities BOOLEAN, "
    "getalerts BOOLEAN, bedroom INT, bathroom INT, minprice BIGINT, "
    "maxprice BIGINT, budget DECIMAL(5,1), region STRING, people_count INT"
)
USER_PREFERENCES = _struct("user_email STRING, " + PREFERENCE_FIELDS_DDL)
PREFERENCE_CHANGES = _struct(
    "seq BIGINT, user_email STRING, shape STRING, changed_at TIMESTAMP, " + PREFERENCE_FIELDS_DDL
)
# The nine fields of the full preference form and the four of the short one.
FULL_FORM_FIELDS = [
    "room_type", "city", "location", "amenities", "getalerts",
    "bedroom", "bathroom", "minprice", "maxprice",
]
BASIC_FORM_FIELDS = ["budget", "room_type", "region", "people_count"]
PREFERENCE_COLUMNS = [f.name for f in USER_PREFERENCES.fields]

ROOM_REPORTS = _struct(
    "seq BIGINT, user_email STRING, room_id BIGINT, comments STRING, reported_at TIMESTAMP"
)

SEARCH_QUESTIONS = _struct(
    "query_id BIGINT, user_email STRING, asked_at TIMESTAMP, q STRING, k INT"
)

CITY_STATES = _struct("state STRING, city STRING")

GEOCODES = _struct(
    "location STRING, candidate_rank INT, formatted STRING, lat DOUBLE, lng DOUBLE"
)

PLACE_HITS = _struct(
    "hit_id BIGINT, request_seq BIGINT, anchor_location STRING, anchor_lat DOUBLE, "
    "anchor_lng DOUBLE, place_type STRING, place_id BIGINT, name STRING, "
    "vicinity STRING, rating DOUBLE, lat DOUBLE, lng DOUBLE"
)

# Tables written by the service.
FEEDBACK = _struct("seq BIGINT, user_email STRING, room_id BIGINT, comments STRING")
PROFILES = _struct("seq BIGINT, user_email STRING, first_name STRING, last_name STRING")
EMBEDDING_LOG = _struct(
    "log_time TIMESTAMP, type STRING, status_message STRING, total_embedded BIGINT, "
    "dated_today BIGINT, embedded_now BIGINT, seconds DOUBLE"
)
VECTORS = _struct("room_id BIGINT, listing_vec ARRAY<FLOAT>, from_source BOOLEAN")
MARKET_CARDS_CSV = _struct(
    "title STRING, price STRING, location STRING, url STRING, img STRING"
)

TABLES = {
    "web_pages": WEB_PAGES,
    "chat_exports": CHAT_EXPORTS,
    "model_replies": MODEL_REPLIES,
    "listings": LISTINGS,
    "signup_requests": SIGNUP_REQUESTS,
    "user_preferences": USER_PREFERENCES,
    "preference_changes": PREFERENCE_CHANGES,
    "room_reports": ROOM_REPORTS,
    "search_questions": SEARCH_QUESTIONS,
    "city_states": CITY_STATES,
    "geocodes": GEOCODES,
    "place_hits": PLACE_HITS,
}
