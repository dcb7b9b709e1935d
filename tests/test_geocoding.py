"""Misspelt locations against a plain comparison with all known texts."""

import random
import re

from roomscope.operators import geocoding
from roomscope.operators.market import standard_locations
from roomscope.sources.tables import load


def fold(text):
    return ", ".join(p.strip() for p in re.sub(r"[0-9\-\s]+\Z", "", text.lower()).split(","))


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_locations_equal_brute_force(spark, tables):
    listings, geocodes, cities = (load(spark, tables, t) for t in ("listings", "geocodes", "city_states"))
    rng = random.Random(11)
    texts = {r["location"] for r in listings.select("location").distinct().collect() if r["location"]}
    # Made-up misspellings: up to three random edits each.
    for text in sorted(texts)[:150]:
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "x", "é", " "]) + text[at + rng.randint(0, 1):]
        texts.add(text)
    texts |= {"", " ", "é", "02139", ",", "a,,b", "x" * 20_000}
    known = {}
    for r in geocodes.collect():
        if r["location"] not in known or r["candidate_rank"] < known[r["location"]][0]:
            known[r["location"]] = (r["candidate_rank"], r["lat"], r["lng"])
    every = spark.createDataFrame([(t, t) for t in texts | set(known)], "room_id string, location string")
    place = {r["location"]: r["place"] for r in standard_locations(every, cities).collect()}
    wanted = set()
    for text in texts:
        near = sorted((distance(fold(text), fold(k)), k) for k in known
                      if abs(len(fold(text)) - len(fold(k))) <= 2 and place[text] in (None, place[k]))
        if text in known:
            row = ("exact", text, 0)
        elif near and near[0][0] <= 2:
            row = ("near", near[0][1], near[0][0])
        elif place[text] in known:
            row = ("city", place[text], None)
        else:
            row = (None, None, None)
        wanted.add((text, *row, *known.get(row[1], (None, None, None))[1:]))
    asked = spark.createDataFrame([(t,) for t in texts] + [(None,)], "location string")
    got = geocoding.geocode_any_spelling(asked.union(asked), geocodes, cities).collect()
    assert {tuple(r) for r in got} == wanted and len(got) == len(wanted)
    assert {r["how"] for r in got} == {"exact", "near", "city", None}
