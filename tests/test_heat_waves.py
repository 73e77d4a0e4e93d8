"""Heat waves against their expected-result SQL."""

import pytest

from garoa.jobs import daily
from tests.oracle import assert_same


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_heat_waves_match_sql(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    found = daily.heat_waves(spark, folder)
    assert_same(found, folder, daily.HEAT_WAVES_SQL)
    assert found.count() > 0
