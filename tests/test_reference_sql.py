"""Each query that has reference SQL returns the same rows as that SQL."""

import pytest

from reelhouse.plans import analysis, dashboard, insights, jobs, payload_rows, quality
from reelhouse.plans.reference_sql import load_all
from tests.compare import duck_rows, same_rows

MODULES = [dashboard, analysis, insights, quality, payload_rows, jobs]
SQL = load_all()


def _query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder_name):
    from tests.conftest import data_root
    folder = f"{data_root()}/{folder_name}"
    df = _query(name)(spark, folder)
    cols, expected = duck_rows(folder, SQL[name])
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    ok, why = same_rows(got, expected)
    assert ok, why
