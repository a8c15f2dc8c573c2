import pytest

from aerolake.plans.panel import HOURLY_CITY_PANEL_SQL, hourly_city_panel
from tests.conftest import sf_dir
from tests.helpers import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_panel_equals_sql(spark, scale):
    assert_same_rows(hourly_city_panel(spark, sf_dir(scale)).collect(), duckdb_rows(HOURLY_CITY_PANEL_SQL, scale))
