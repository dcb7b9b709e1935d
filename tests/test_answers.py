"""Equal requests are sent to the model once, also over several runs."""

import json

import pandas as pd

from roomscope import jobs
from roomscope.operators import replies


def test_replies_are_those_of_separate_calls(spark, small_tables):
    once = jobs.extract_fields_once(spark, small_tables).drop("asked")
    each = replies.extract_listing_fields(jobs.build_model_requests(spark, small_tables))
    assert sorted(once.collect()) == sorted(each.collect())
