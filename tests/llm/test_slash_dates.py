"""Dates with slashes in both orders. All dates are made up for the test."""

from __future__ import annotations

import re

from tickcast.llm import pseudonyms


def test_both_orders_of_day_and_month(spark):
    rows = ["born 12/25/1984", "born 25/12/1984", "born 13/13/1984", "born 02/30/1984"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = [r for r in sorted(pseudonyms.pseudonymize(docs, "k").collect())]
    assert [r.n_pseudonyms for r in found] == [1, 1, 0, 0] and [r.text for r in found[2:]] == rows[2:]
    month, day = map(int, re.fullmatch(r"born (\d\d)/(\d\d)/\d{4}", found[0].text).groups())
    assert found[0].text != rows[0] and month <= 12 < day
    assert found[1].text != rows[1] and int(found[1].text[8:10]) <= 12


def test_dates_of_both_orders_stay_different(spark):
    days = spark.range(1500).selectExpr("date_add(date'1999-01-01', cast(id as int)) as day")
    both = days.selectExpr("date_format(day, 'dd/MM/yyyy') as text").union(days.where("day(day) > 12").selectExpr("date_format(day, 'MM/dd/yyyy')"))
    found = pseudonyms.pseudonymize(both, "k").selectExpr("count(*) n", "count(distinct text) different", "sum(n_pseudonyms) found").first()
    assert found.n == found.different == found.found
