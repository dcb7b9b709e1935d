"""Coordinates for locations however they are spelled.

Texts that no lookup knows are matched to the nearest known one by number of
edits.  Comparing each with all known texts would not scale, so both sides are
expanded into their deletion neighbourhoods: all texts that remain after up to two
characters are deleted.  Two texts within two edits of each other share one of
these, and the pairs that an equi-join finds are checked by their true distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomscope.functions.cleaning import strip_ws
from roomscope.operators.common import first_per_key
from roomscope.operators.market import named_places

MAX_EDITS = 2


def folded_location(location: Column) -> Column:
    """Lower case, no zip code at the end, and one space after each comma."""
    ending = F.regexp_replace(F.lower(location), r"(?U)[0-9\-\s]+\z", "")
    return F.concat_ws(", ", F.transform(F.split(ending, ","), strip_ws))


def _one_less(text: Column) -> Column:
    """All texts that lack one of the text's characters; none if it is empty."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def deletion_neighbourhood(text: Column, edits: int = MAX_EDITS) -> Column:
    """The text and everything that deleting up to ``edits`` characters leaves."""
    level = found = F.array(text)
    for _ in range(edits):
        level = F.array_distinct(F.flatten(F.transform(level, _one_less)))
        found = F.concat(found, level)
    return F.array_distinct(found)


def geocode_any_spelling(locations: DataFrame, geocodes: DataFrame, cities: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Each distinct non-null ``location`` with the geocoded text that it ``matched``.

    ``how`` tells by which rule: ``exact``, the identical text; ``near``, the one
    that takes the fewest ``edits`` (characters inserted, deleted or replaced) once
    both are folded, of equally near ones the first in code-point order; ``city``,
    the city and state that the location names.  A location that names a city is
    only near texts that name the same one.  ``lat`` and ``lng`` are those of the
    text's best candidate.  Without a match all columns but ``location`` are null.
    """
    texts = locations.select("location").where("location is not null").distinct()
    known = first_per_key(geocodes.select("location", "candidate_rank", "lat", "lng"), ["location"], [F.col("candidate_rank")])
    exact = texts.join(known.select("location"), "location", "left_semi").select(
        "location", F.lit("exact").alias("how"), F.col("location").alias("matched"), F.lit(0).alias("edits"))

    rest = named_places(texts.join(known.select("location"), "location", "left_anti"), cities)
    # Spellings that fold to one text and name one place are searched together.
    asked = rest.select(folded_location(F.col("location")).alias("folded"), "place").distinct()
    offered = named_places(known, cities).select(
        F.col("location").alias("matched"), F.col("place").alias("its_place"), folded_location(F.col("location")).alias("its_folded"))
    # Much longer texts are near none, and would have millions of neighbours.
    longest = offered.agg(F.max(F.length("its_folded"))).first()[0] or 0
    searched = asked.where(F.length("folded") <= longest + max_edits)
    left = searched.select("*", F.explode(deletion_neighbourhood(F.col("folded"), max_edits)).alias("part"))
    right = offered.select("*", F.explode(deletion_neighbourhood(F.col("its_folded"), max_edits)).alias("part"))
    pairs = left.join(right, "part").where(F.col("place").isNull() | (F.col("place") == F.col("its_place"))) \
        .withColumn("edits", F.levenshtein("folded", "its_folded")).where(F.col("edits") <= max_edits)
    nearest = pairs.groupBy("folded", "place").agg(F.min(F.struct("edits", "matched")).alias("nearest"))
    spelled = rest.withColumn("folded", folded_location(F.col("location"))).alias("r").join(
        nearest.alias("n"), (F.col("r.folded") == F.col("n.folded")) & F.col("r.place").eqNullSafe(F.col("n.place")), "left")
    by_city = known.select(F.col("location").alias("city_text"))
    found = spelled.select("location", "r.place", "nearest.*").join(by_city, F.col("place") == F.col("city_text"), "left").select(
        "location", F.when(F.col("matched").isNotNull(), "near").when(F.col("city_text").isNotNull(), "city").alias("how"),
        F.coalesce("matched", "city_text").alias("matched"), "edits")
    points = known.select(F.col("location").alias("matched"), "lat", "lng")
    return exact.unionByName(found).join(points, "matched", "left").select("location", "how", "matched", "edits", "lat", "lng")
