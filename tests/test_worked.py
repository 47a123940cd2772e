"""Check audits, analytics, previews and monitors against hand-computed expected rows."""

import pytest

from adtally.catalog import named_queries
from tests.builders import write_tables
from tests.compare import sort_rows, collect_sorted_rows
from tests.worked import analytics, audits, monitors, previews

CASES = audits.CASES | analytics.CASES | previews.CASES | monitors.CASES


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, tmp_path, ahead, name):
    def run(name):
        return collect_sorted_rows(
            named_queries()[name](
                spark, write_tables(tmp_path / name, **CASES[name][0])
            )
        )

    assert ahead(run) == sort_rows(CASES[name][1])


def test_every_audit_has_a_case():
    assert {
        name
        for name, query in named_queries().items()
        if ".audits." in query.__module__
    } == set(audits.CASES)
