"""Tests that stale edition detection shuffles arrivals as sets of dates rather than individual rows."""

from tests.support.compare import explain_plan
from tests.test_query_plans import exchanges_above
from timepoint.analytics.diagnostics import stale_edition_days
from timepoint.plans.study import AnalysisContext


def test_arrivals_are_shuffled_once_by_call_key(spark, folders):
    context = AnalysisContext(spark, folders["odd"])
    (shuffles,) = exchanges_above(
        explain_plan(stale_edition_days(context.arrivals, context.stop_times)),
        "arrivals.parquet",
    )
    (call_key_shuffle,) = (
        shuffle for shuffle in shuffles if "stop_sequence" in shuffle
    )
    assert "archive_date" not in call_key_shuffle
