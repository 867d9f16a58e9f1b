"""JDBC settings come from the environment only."""

from __future__ import annotations

import pytest

from petmart.sources.jdbc import connection_options, sort_key_clause


def test_options_from_environment():
    # made-up connection settings for the test
    env = {"MARTS_JDBC_URL": "jdbc:example://host/db", "MARTS_USER": "u", "MARTS_PASSWORD": "p"}
    assert connection_options("MARTS", env) == {"url": "jdbc:example://host/db", "user": "u", "password": "p"}


def test_missing_url_fails():
    with pytest.raises(ValueError):
        connection_options("MARTS", {})


def test_sort_key_clause_names_the_key():
    assert sort_key_clause(("yr", "mn")).endswith("ORDER BY (yr, mn)")
