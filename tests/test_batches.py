"""Python steps turn few rows at a time into larger results."""

import pandas as pd

from roomscope.operators import pages


def test_parsed_pages_leave_in_pieces():
    # Made-up pages for the test.
    stored = pd.DataFrame({"page_id": range(1200), "url": "u", "fetched_at": pd.Timestamp(2024, 1, 1), "status": 200,
                           "html": '<div class="mk-detail"><span>big room</span></div>'})
    parts = list(pages._market_details(iter([stored])))
    assert max(map(len, parts)) <= 512
    assert [i for part in parts for i in part["page_id"]] == list(range(1200))
    assert all((part["details"] == "big room").all() for part in parts)
