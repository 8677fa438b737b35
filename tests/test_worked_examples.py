"""Test reports against hand-computed results to catch bugs they share with their SQL versions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelhouse.quality.loads import landing_quarantine
from reelhouse.quality.values import quarantine_bad_dates
from reelhouse.reports import all_reports
from reelhouse.sinks.warehouse import OPERATIONS, QUARANTINE, Warehouse
from reelhouse.sources.tables import SourceTables
from tests.support import assert_rows, write_tables
from tests.worked_examples import (
    EXAMPLES,
    INVALID_DATA_TABLES,
    FETCH_TABLES,
    JULY,
    JUNE,
    MAY,
)

REPORTS = all_reports()


@pytest.fixture(scope="module")
def computed(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since small sequential queries leave Spark idle."""
    base_dir = tmp_path_factory.mktemp("examples")

    def run_report(name):
        return REPORTS[name](
            spark, write_tables(base_dir / name, **EXAMPLES[name].tables)
        ).toArrow()

    selected_tests = [
        item for item in request.session.items if "computed" in item.fixturenames
    ]
    report_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_report, name) for name in report_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_returns_expected_rows(computed, name):
    assert_rows(computed[name].result(), EXAMPLES[name].rows)


def test_landing_quarantine_stores_invalid_bodies_and_counts_all_files(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(Warehouse, "temporary", lambda _: warehouse)
    landing_quarantine(spark, write_tables(tmp_path, **FETCH_TABLES))
    bodies_df = warehouse.table(QUARANTINE, "landed_files").read().select("body")
    assert_rows(bodies_df, [('{"id": 3}',), (" ",), ('{"id":2},null]} junk',), ("{}",)])
    assert_rows(
        warehouse.table(OPERATIONS, "landed_file_counts").read(),
        [
            *(
                ("movies", *counts)
                for counts in [(MAY, 2, 0), (JUNE, 1, 1), (JULY, 2, 0)]
            ),
            *(
                ("credits", *counts)
                for counts in [(MAY, 1, 0), (JUNE, 0, 1), (JULY, 1, 2)]
            ),
        ],
    )


def test_quarantine_bad_dates_preserves_full_rows(spark, warehouse, tmp_path):
    quarantine_bad_dates(
        warehouse, SourceTables(spark, write_tables(tmp_path, **INVALID_DATA_TABLES))
    )
    quarantined_df = warehouse.table(QUARANTINE, "bad_dates").read()
    movie_rows = [(1, 10.5, "2021-02-29"), (1, 10.0, "2021-02-29"), (None, None, "")]
    assert_rows(
        quarantined_df.select("id", "vote_average", "release_date"),
        movie_rows + [(3, None, "1994")] * 2,
    )
