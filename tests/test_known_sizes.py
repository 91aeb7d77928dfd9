"""Check segment sizes and bin edges against independently computed values, using orders mapped to the wallet schema."""

from datetime import datetime

import pytest

from segmill import RFVConfig, RFVSegmenter
from segmill.functions.scores import SEGMENT_ORDER
from segmill.sources.tables import Wallet
from tests.tables import sample_folder

ACCOUNTS_SQL = """
SELECT int(c_custkey) AS aid, DATE '1994-12-31' - int(c_custkey * 37 % 1000) AS adate, c_acctbal >= 0 AS status
FROM {customer}
"""

# Drop all orders for some customers and keep a single small order for others, so the cohorts are non-empty.
TRANSACTIONS_SQL = """
SELECT int(o_custkey) AS aid, o_orderdate AS tdate,
    float(floor(o_totalprice / if(o_custkey % 10 = 3, 5000, 250)) / 4) AS value,
    CASE o_orderpriority WHEN '1-URGENT' THEN 'pixOut' WHEN '2-HIGH' THEN 'tedOut' WHEN '3-MEDIUM' THEN 'pixIn'
        WHEN '5-LOW' THEN 'bill' ELSE 'card' END AS ttype
FROM (SELECT *, min(o_orderkey) OVER (PARTITION BY o_custkey) AS first_key FROM {orders})
WHERE o_custkey % 20 <> 7 AND (o_custkey % 10 <> 3 OR o_orderkey = first_key)
"""


@pytest.mark.parametrize(
    ("extract", "sizes", "recency_edges"),
    [
        ("sf0.001", (11, 7, 2, 53, 32, 19, 6, 13, 1, 6), (2, 48.8, 175.5, 434, 2094)),
        (
            "sf0.01",
            (122, 80, 47, 480, 357, 175, 69, 107, 25, 54),
            (1, 57, 187, 384.5, 2330),
        ),
        (
            "sf0.1",
            (1332, 825, 535, 4560, 3651, 1768, 748, 1044, 174, 559),
            (1, 58, 183, 381, 2405),
        ),
    ],
)
def test_segment_sizes(spark, extract, sizes, recency_edges):
    source_tables = Wallet(spark, sample_folder(extract))
    accounts = spark.sql(ACCOUNTS_SQL, customer=source_tables.table("customer"))
    transactions = spark.sql(TRANSACTIONS_SQL, orders=source_tables.table("orders"))
    model = RFVSegmenter(RFVConfig(as_of=datetime(2001, 8, 2, 12))).fit(
        accounts, transactions
    )
    assert dict(model.segments().groupBy("group").count().collect()) == dict(
        zip(SEGMENT_ORDER, sizes)
    )
    assert model.edges["r"].edges == pytest.approx(recency_edges)
