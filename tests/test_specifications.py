"""Verify that each job with a SQL specification returns the same result as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cartwake.operators.timeline import SAMPLE_RATE_SETTING
from cartwake.specs import list_spec_names
from tests.support import discover_jobs, assert_matches_specification, settings

JOBS = discover_jobs()
JOBS_WITH_SPECS = [name for name in JOBS if name in list_spec_names()]
CASES = [
    *(("awkward", name) for name in JOBS_WITH_SPECS),
    *(
        ("sample", name)
        for name in ("offline_report_run", "realtime_app_run", "action_log_load")
    ),
    *(("empty", name) for name in JOBS),
]


@pytest.fixture(scope="module")
def shops(awkward_shop, empty_shop, data_root):
    return {
        "awkward": awkward_shop,
        "empty": empty_shop,
        "sample": f"{data_root}/sf0.001",
    }


@pytest.fixture(scope="module")
def results(request, spark, shops):
    """Yield a future per selected case. Small jobs mostly wait, so they run concurrently."""

    def run_job(shop: str, name: str):
        return JOBS[name](spark, shops[shop]).toArrow()

    items = (item for item in request.session.items if item.function is test_result)
    selected = [
        (item.callspec.params["shop"], item.callspec.params["name"]) for item in items
    ]
    with settings(spark, {SAMPLE_RATE_SETTING: "1.0"}), ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_job, *case) for case in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("shop", "name"), CASES)
def test_result(results, shops, shop, name):
    result = results[shop, name].result()
    if name in JOBS_WITH_SPECS:
        assert_matches_specification(result, name, shops[shop])
        assert result.num_rows > 0 or shop == "empty"
    else:
        assert result.num_rows == 0


def test_all_jobs_are_documented():
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in jobs_doc] == []
