"""The block-split scans give the same results when every key spans many blocks.

With the default block sizes the test tables fit in one block, so these runs
shrink the blocks until hot keys cross dozens of them and the carry rows do
the work.
"""

import pytest

from compare import assert_same_rows, duck
from vitrine.params import Params
from vitrine.plans import counting, counting_sql, literal, windows, windows_sql

TINY = Params(rank_block_rows=16, offset_block_width=700, merge_bucket_ms=60_000, clock_block_offsets=50)

CASES = [
    (counting.flattened_events, counting_sql.ARRIVAL_ORDER_SQL),
    (counting.partitioned_flattened_events, counting_sql.PARTITIONED_ORDER_SQL),
    (counting.product_totals, counting_sql.PRODUCT_TOTALS_SQL),
    (counting.grain_totals_one_pass, counting_sql.GRAIN_TOTALS_SQL),
    (windows.running_totals, windows_sql.CHANGELOG_SQL),
    (windows.late_updates, windows_sql.LATE_ROWS_SQL),
    (windows.channel_snapshots, windows_sql.CHANNEL_SNAPSHOTS_SQL),
    (windows.product_snapshots, windows_sql.PRODUCT_SNAPSHOTS_SQL),
    (windows.seller_snapshots_with_tail, windows_sql.SELLER_SNAPSHOTS_WITH_TAIL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_tiny_blocks_match_reference_sql(spark, odd, query, sql):
    assert_same_rows(query(spark, odd, TINY), duck(odd), sql)


def test_tiny_blocks_literal_totals(spark, odd):
    assert_same_rows(literal.literal_channel_totals(spark, odd, TINY), duck(odd), counting_sql.LITERAL_CHANNEL_TOTALS_SQL)
