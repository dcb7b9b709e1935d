"""Free-text search: routing, over-fetch and report filtering."""

import hashlib
import re

import numpy as np
import regex
from pyspark.sql import functions as F

from roomscope import jobs
from roomscope.sources.tables import load


def test_answers_respect_k_and_reports(spark, tables):
    listings = load(spark, tables, "listings")
    reports = {r.room_id: r.report_count for r in listings.select("room_id", "report_count").collect()}
    ks = {r.query_id: (r.k if r.k is not None else 10) for r in load(spark, tables, "search_questions").collect()}
    rows = jobs.answer_questions(spark, tables).where(F.col("rank").isNotNull()).collect()
    per = {}
    for r in rows:
        per.setdefault(r.query_id, []).append(r)
    for qid, lst in per.items():
        lst.sort(key=lambda r: r.rank)
        assert [r.rank for r in lst] == list(range(1, len(lst) + 1))
        assert len(lst) <= ks[qid]
        assert all((reports[r.room_id] or 0) <= 2 for r in lst)
        scores = [r.score for r in lst]
        assert scores == sorted(scores, reverse=True)


def test_only_found_rows_are_ranked_with_all_their_columns(spark, tables, capsys):
    jobs.search_listings_by_question(spark, tables).explain("formatted")
    steps = re.split(r"\n\n+", capsys.readouterr().out)
    ranking = [step for step in steps if re.match(r"\(\d+\) Window\b", step)]
    assert ranking and not any("description_summary" in step for step in ranking)
