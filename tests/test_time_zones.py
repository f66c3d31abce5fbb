"""Results do not depend on the session time zone."""

import pytest

from compare import assert_same_rows, duck
from vitrine.plans import audit, audit_sql, counting, counting_sql, windows, windows_sql


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "query,sql",
    [
        (counting.business_day, counting_sql.BUSINESS_DAY_SQL),
        (audit.display_date_anomalies, audit_sql.DATE_ANOMALIES_SQL),
        (windows.seller_snapshots, windows_sql.SELLER_SNAPSHOTS_SQL),
        (counting.alert_messages, counting_sql.ALERT_MESSAGES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_same_results_in_another_session_zone(new_york, sf001, query, sql):
    assert_same_rows(query(new_york, sf001), duck(sf001), sql)
