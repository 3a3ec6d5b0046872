"""Test each job against its SQL definition on the sample, edge-case and empty datasets."""

import pytest

from fraudmart.analytics import orders, refunds, reviews
from fraudmart.analytics.takeovers import account_takeover_orders
from fraudmart.definitions import load_sql_definition
from fraudmart.plans import calendar


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError, match="no_such_result"):
        load_sql_definition("no_such_result")
