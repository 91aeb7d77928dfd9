"""Segmentation queries for alternative datasets and configurations."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from segmill.plans import rescoring, what_if
from segmill.queries import rules_sql as sql
from segmill.queries.extract import ANALYSIS_CONFIG
from segmill.sources.mapped import LedgerMapping
from segmill.sources.tables import Wallet

ORDERS_END_AT = datetime(2001, 8, 2, 12)
EVENTS_END_AT = datetime(2024, 1, 31)
QUARTILES = (0.25, 0.5, 0.75)


def _build_features_sql(tenure: str, as_of: str = sql.COPIED_AT) -> str:
    return f"""{sql.days("max(tdate)", as_of)} AS recency, count(*) / {tenure} AS mfrequency,
        sum(amount::DOUBLE) / {tenure} AS mvalue"""


_TENURE = sql.days("adate", sql.COPIED_AT)


def rfv_scores_trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts over a trailing 90-day window, so older history doesn't mask recent behaviour."""
    wallet = Wallet(spark, data_dir)
    return rescoring.score_trailing_window(
        wallet.accounts, wallet.transactions, ANALYSIS_CONFIG, days=90
    )


RFV_SCORES_TRAILING_WINDOW_SQL = f"""{sql.CURRENT_RULES}
SELECT * EXCLUDE (run), {sql.scores("run")} FROM (
    SELECT run, aid, {_build_features_sql(f"least({_TENURE}, 90)")}
    FROM counted JOIN wallet_accounts USING (aid)
    WHERE status AND {_TENURE} >= 1 AND tdate > {sql.COPIED_AT} - INTERVAL 90 DAY AND tdate <= {sql.COPIED_AT}
    GROUP BY run, aid, adate HAVING count(amount) > 0)
"""


def rfv_scores_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account per transaction type, relative to the other accounts that use that type."""
    wallet = Wallet(spark, data_dir)
    return rescoring.score_by_type(
        wallet.accounts, wallet.transactions, ANALYSIS_CONFIG
    )


RFV_SCORES_BY_TYPE_SQL = f"""{sql.CURRENT_RULES}
SELECT *, {sql.scores("ttype")} FROM (
    SELECT ttype, aid, {_build_features_sql(_TENURE)}
    FROM counted JOIN wallet_accounts USING (aid) WHERE status AND {_TENURE} >= 1 AND ttype IS NOT NULL
    GROUP BY ttype, aid, adate HAVING count(tdate) > 0 AND count(amount) > 0)
"""


def orders_rfv_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFV segments for a shop's customers from their orders."""
    tables = Wallet(spark, data_dir)
    mapping = LedgerMapping(
        aid="o_custkey",
        tdate="o_orderdate",
        value="o_totalprice",
        ttype="o_orderpriority",
    )
    config = replace(ANALYSIS_CONFIG, as_of=ORDERS_END_AT, withdrawal_types=())
    customers = tables.table("customer")
    orders = tables.table("orders")
    return rescoring.segment_orders(
        customers, "c_custkey", orders, mapping, config
    ).segments()


_SHOP_RULES = sql.build_rule_ctes(
    sql.run(as_of=f"TIMESTAMP '{ORDERS_END_AT}'", withdrawals="[]"),
    accounts="""(
        SELECT c_custkey AS aid, min(o_orderdate) AS adate, true AS status
        FROM customer LEFT JOIN orders ON c_custkey = o_custkey GROUP BY c_custkey)""",
    transactions="""(
        SELECT o_custkey AS aid, o_orderdate AS tdate, if(isfinite(o_totalprice), o_totalprice, NULL) AS value,
            o_orderpriority AS ttype FROM orders)""",
)

ORDERS_RFV_SEGMENTS_SQL = (
    f"""{_SHOP_RULES} SELECT aid, r, f, v, rfv, "group" FROM segments"""
)


def events_rfv_tied_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score an event log where nearly all users were recently active, and flag the resulting tied bin edges."""
    mapping = LedgerMapping(
        aid="user_id", tdate="ts", value="value", ttype="event_type"
    )
    events = Wallet(spark, data_dir).table("events")
    return rescoring.score_event_log(
        events, mapping, replace(ANALYSIS_CONFIG, as_of=EVENTS_END_AT)
    )


_EVENTS_END = f"TIMESTAMP '{EVENTS_END_AT}'"

EVENTS_RFV_TIED_EDGES_SQL = f"""
WITH unrepeated AS (
    SELECT user_id, ts AS tdate, if(isfinite(value), abs(value), NULL) AS amount, event_type
    FROM events WHERE user_id IS NOT NULL GROUP BY ALL HAVING count(*) = 1),
features AS (
    SELECT user_id, {_build_features_sql(sql.days("min(tdate)", _EVENTS_END), _EVENTS_END)}
    FROM unrepeated GROUP BY user_id HAVING {sql.days("min(tdate)", _EVENTS_END)} >= 1 AND count(amount) > 0)
SELECT *, {sql.scores("true")}, (
    SELECT concat(
        if(list_unique(quantile_cont(recency::DOUBLE, [0, 0.2, 0.5, 0.75, 1])) < 5, 'r', ''),
        if(list_unique(quantile_cont(mfrequency, [0, 0.25, 0.5, 0.8, 1])) < 5, 'f', ''),
        if(list_unique(quantile_cont(mvalue, [0, 0.25, 0.5, 0.8, 1])) < 5, 'v', ''))
    FROM features) AS tied
FROM features
"""


def rfv_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare segment sizes under alternative bonus limits, withdrawal types and quantile cuts with the defaults."""
    variants = {
        "default": ANALYSIS_CONFIG,
        "bonus_10": replace(ANALYSIS_CONFIG, bonus_max_value=10),
        "bonus_50": replace(ANALYSIS_CONFIG, bonus_max_value=50),
        "pix_only": replace(ANALYSIS_CONFIG, withdrawal_types=("pixOut",)),
        "quartiles": replace(
            ANALYSIS_CONFIG,
            recency_cuts=QUARTILES,
            frequency_cuts=QUARTILES,
            value_cuts=QUARTILES,
        ),
        "narrow_top": replace(
            ANALYSIS_CONFIG,
            recency_cuts=(0.1, 0.5, 0.75),
            frequency_cuts=(0.25, 0.5, 0.9),
            value_cuts=(0.25, 0.5, 0.9),
        ),
    }
    wallet = Wallet(spark, data_dir)
    return what_if.run_settings_sweep(wallet.accounts, wallet.transactions, variants)


_SWEEP_RULES = sql.build_rule_ctes(
    sql.run(),
    sql.run("'bonus_10'", bonus_limit=10),
    sql.run("'bonus_50'", bonus_limit=50),
    sql.run("'pix_only'", withdrawals="['pixOut']"),
    sql.run("'quartiles'", recency_cuts="[25, 50, 75]", other_cuts="[25, 50, 75]"),
    sql.run("'narrow_top'", recency_cuts="[10, 50, 75]", other_cuts="[25, 50, 90]"),
)

RFV_SETTINGS_SWEEP_SQL = f"""{_SWEEP_RULES},
baseline AS (SELECT runs.run, aid, "group", true AS was FROM segments JOIN runs ON segments.run = 'default'),
compared AS (SELECT run, "group", was, rfv FROM segments FULL JOIN baseline USING (run, aid, "group"))
SELECT run AS setting, "group", count(rfv) AS accounts, count(rfv) FILTER (was IS NULL) AS gained,
    count(was) FILTER (rfv IS NULL) AS lost
FROM (SELECT run, unnest((SELECT list(DISTINCT "group") FROM {sql.CODE_GRID})) AS "group" FROM runs)
LEFT JOIN compared USING (run, "group") GROUP BY ALL
"""


def repeat_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that would change segment under the ``keep_one`` and ``keep_all`` deduplication policies."""
    variants = {
        policy: replace(ANALYSIS_CONFIG, repeats=policy)
        for policy in ("drop_all", "keep_one", "keep_all")
    }
    wallet = Wallet(spark, data_dir)
    transitions = what_if.count_variant_transitions(
        wallet.accounts, wallet.transactions, variants
    )
    return transitions.toDF("policy", "default_group", "policy_group", "accounts")


_POLICY_RULES = sql.build_rule_ctes(
    sql.run(),
    *(sql.run(f"'{name}'", repeats=name) for name in ("keep_one", "keep_all")),
)

REPEAT_POLICY_IMPACT_SQL = f"""{_POLICY_RULES},
baseline AS (SELECT runs.run, aid, "group" AS was FROM scored JOIN runs ON scored.run = 'default')
SELECT run AS policy, coalesce(was, 'none') AS default_group, coalesce("group", 'none') AS policy_group,
    count(*) AS accounts
FROM scored FULL JOIN baseline USING (run, aid) WHERE run <> 'default' GROUP BY ALL
"""
