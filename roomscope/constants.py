"""Fixed parameters of the listings service."""

from datetime import date, datetime, timezone

# Time of a run: every "now" in the service reads this value, so that
# results are reproducible.
AS_OF = datetime(2024, 1, 30, 12, 0, 0, tzinfo=timezone.utc)
AS_OF_DATE = date(2024, 1, 30)

# Source labels stored in the listings table.
CLASSIFIEDS = "CLASSIFIEDS"
MARKETPLACE = "MARKETPLACE"
CHAT = "CHAT"

# Web posts priced at or below this floor are dropped before structuring.
PRICE_FLOOR = 200

# A room reported this many times or more is hidden from searches.
HIDE_AT_REPORTS = 3

# Chat look-back: messages older than this many days stop the backwards scan.
CHAT_LOOKBACK_DAYS = 2

# Alerts cover the run date and this many days before it.
ALERT_DAYS = 5
ALERT_TOP_K = 5

# Searches return at most this many rows.
SEARCH_TOP_K = 10

# Search defaults used when a saved preference leaves a field empty.
DEFAULT_LOCATION = "Boston"
DEFAULT_MIN_PRICE = 200
DEFAULT_MAX_PRICE = 3000
DEFAULT_ROOM_TYPE = "Private"
DEFAULT_LAUNDRY = True

# Embedding vector length.
EMBEDDING_DIM = 1024

# Nearby places: the five place types asked for, in write order, and the radius.
PLACE_TYPES = ["restaurant", "cafe", "park", "gym", "supermarket"]
RADIUS_M = 5000.0
EARTH_RADIUS_M = 6371008.8
TOP_PLACES_K = 10

# Chat messages containing any of these terms as whole words are dropped.
BLOCKED_TERMS = ["you removed", "plagiarism", "assignment", "assignments"]

# Site origin prepended to marketplace item links.
MARKET_ORIGIN = "https://market.example"

# Classifieds keeps this many cards per city, in page order.
CARDS_PER_CITY = 15
