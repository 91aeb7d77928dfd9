"""The segmentation rules in DuckDB SQL, shared by the queries' ``*_SQL`` statements.

The implementation deliberately differs from the library's: cohorts are derived from set operations instead of
flags, and scores from ranks instead of bin edges.
"""

COPIED_AT = "TIMESTAMP '2022-07-01 12:00:00'"
FEED_ENDS_AT = "TIMESTAMP '2022-07-15 12:00:00'"
BACKTEST_CUT = "TIMESTAMP '2022-04-02 12:00:00'"

IS_WITHDRAWAL = "coalesce(ttype IN ('pixOut', 'tedOut'), false)"
VOLUME = "coalesce(sum(amount::DOUBLE), 0)"
SEGMENT_CODE = "concat(r, f, v, rfv)::BIGINT"

GROUP_NAME = """CASE rfv WHEN 0 THEN 'stucked' WHEN 1 THEN 'hibernated' WHEN 2 THEN 'bonus hunter'
    WHEN 12 THEN 'Hero!'
    ELSE (CASE WHEN r = 4 THEN 'awaken' ELSE 'sleepy' END) || ', '
        || (CASE WHEN v = 4 THEN 'high' WHEN f <= 2 AND v <= 2 THEN 'unengaged' ELSE 'median' END) END"""

CODE_GRID = f"""(
    SELECT {SEGMENT_CODE} AS code, r, f, v, rfv, {GROUP_NAME} AS "group" FROM (
        SELECT i // 16 + 1 AS r, i // 4 % 4 + 1 AS f, i % 4 + 1 AS v, r + f + v AS rfv FROM range(64) t(i)
        UNION ALL SELECT 0, 0, 0, i FROM range(3) t(i)))"""

MESSAGES = "(SELECT DISTINCT *, abs(value) AS amount FROM transaction_feed)"

LEDGER_WITH_FEED = f"""(
    SELECT aid, tdate, value, ttype FROM wallet_transactions
    UNION ALL SELECT aid, tdate, value, ttype FROM {MESSAGES})"""

CHANGED_ACCOUNTS = """(
    SELECT aid, adate, status, change_id AS last_change_id FROM (
        SELECT aid, adate, status, NULL::BIGINT AS change_id, 'keep' AS op FROM wallet_accounts
        UNION ALL SELECT aid, adate, status, change_id, op FROM account_changes)
    QUALIFY row_number() OVER (PARTITION BY aid ORDER BY change_id DESC NULLS LAST) = 1 AND op <> 'delete')"""


def days(timestamp: str, as_of: str = "as_of") -> str:
    """Build a SQL expression for the whole days from ``timestamp``, truncated to seconds, to ``as_of``."""
    return f"floor((epoch({as_of}) - floor(epoch({timestamp}))) / 86400)::BIGINT"


def scores(
    partition_by: str,
    recency_cuts: str = "[20, 50, 75]",
    other_cuts: str = "[25, 50, 80]",
) -> str:
    """Build the SQL expressions for the ``r``, ``f`` and ``v`` scores.

    A value is above the bin edge at percentile p if more than p% of the other values are below it.
    """

    def count_edges_below(feature: str, percentiles: str) -> str:
        scaled_rank = (
            f"100 * (rank() OVER (PARTITION BY {partition_by} ORDER BY {feature}) - 1)"
        )
        other_row_count = f"(count(*) OVER (PARTITION BY {partition_by}) - 1)"
        return " + ".join(
            f"({scaled_rank} > {percentiles}[{index}] * {other_row_count})::BIGINT"
            for index in (1, 2, 3)
        )

    return f"""4 - ({count_edges_below("recency", recency_cuts)}) AS r,
        1 + ({count_edges_below("mfrequency", other_cuts)}) AS f,
        1 + ({count_edges_below("mvalue", other_cuts)}) AS v"""


def run(
    name: str = "'default'",
    as_of: str = COPIED_AT,
    bonus_limit: int = 20,
    withdrawals: str = "['pixOut', 'tedOut']",
    recency_cuts: str = "[20, 50, 75]",
    other_cuts: str = "[25, 50, 80]",
    repeats: str = "drop_all",
) -> str:
    """Build a SELECT that returns one row of run settings for ``build_rule_ctes``."""
    return f"""SELECT {name} AS run, {as_of} AS as_of, {bonus_limit} AS bonus_limit,
        {withdrawals}::VARCHAR[] AS withdrawals, {recency_cuts} AS recency_cuts, {other_cuts} AS other_cuts,
        '{repeats}' AS repeats"""


def build_rule_ctes(
    *runs: str,
    accounts: str = "wallet_accounts",
    transactions: str = "wallet_transactions",
    sees_account: str = "true",
    sees_transaction: str = "true",
) -> str:
    """Build a WITH clause that defines ``ledger``, ``features``, ``scored``, ``segments`` and ``first_segments``."""
    return f"""
WITH runs AS ({" UNION ALL ".join(runs or [run()])}),
owners AS (SELECT run, aid, adate, status FROM runs JOIN {accounts} ON {sees_account}),
ledger AS (SELECT run, aid, tdate, abs(value) AS amount, ttype FROM runs JOIN {transactions} ON {sees_transaction}),
hunters AS (
    SELECT run, aid FROM ledger JOIN runs USING (run) WHERE aid IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY run, aid) = 1 AND amount <= bonus_limit AND list_contains(withdrawals, ttype)),
sleepers AS (
    SELECT run, aid FROM (SELECT run, aid FROM owners WHERE status UNION ALL SELECT run, aid FROM ledger)
    WHERE aid IS NOT NULL GROUP BY ALL HAVING count(*) = 1),
counted AS (
    SELECT ledger.* FROM ledger JOIN runs USING (run) ANTI JOIN hunters USING (run, aid) WHERE aid IS NOT NULL
    WINDOW copies AS (PARTITION BY run, aid, tdate, amount, ttype)
    QUALIFY count(*) OVER copies = 1 OR repeats = 'keep_all'
        OR (repeats = 'keep_one' AND row_number() OVER copies = 1)),
features AS (
    SELECT run, aid, {days("max(tdate)")} AS recency,
        count(*) / {days("adate")} AS mfrequency, sum(amount::DOUBLE) / {days("adate")} AS mvalue
    FROM counted JOIN owners USING (run, aid) JOIN runs USING (run)
    WHERE status AND {days("adate")} >= 1
    GROUP BY run, aid, adate, as_of HAVING count(tdate) > 0 AND count(amount) > 0),
scored AS (
    SELECT *, {GROUP_NAME} AS "group" FROM (
        SELECT *, r + f + v AS rfv FROM (
            SELECT features.*, {scores("run", "recency_cuts", "other_cuts")} FROM features JOIN runs USING (run)))),
cohorts AS (
    SELECT run, aid, 0::BIGINT AS r, 0::BIGINT AS f, 0::BIGINT AS v, rfv::BIGINT AS rfv FROM (
        SELECT run, aid, 0 AS rfv FROM owners WHERE NOT status
        UNION ALL SELECT run, aid, 1 FROM sleepers
        UNION ALL SELECT run, aid, 2 FROM hunters)),
segments AS (SELECT * FROM scored UNION ALL BY NAME SELECT *, {GROUP_NAME} AS "group" FROM cohorts),
first_segments AS (SELECT * FROM segments QUALIFY rfv = min(rfv) OVER (PARTITION BY run, aid))"""


CURRENT_RULES = build_rule_ctes()

_POINT_IN_TIME_FILTERS = {
    "sees_account": "adate <= as_of",
    "sees_transaction": "tdate <= as_of",
}
BACKTEST_RULES = build_rule_ctes(run(as_of=BACKTEST_CUT), **_POINT_IN_TIME_FILTERS)

# One run per monthly snapshot, numbered 0 to 11.
MONTHLY_RUNS = (
    run("i", f"{COPIED_AT} - to_months(11 - i::INT)") + " FROM range(12) t(i)"
)
SNAPSHOT_RULES = build_rule_ctes(MONTHLY_RUNS, **_POINT_IN_TIME_FILTERS)

# Append to the output of ``build_rule_ctes``. ``stacked`` unpivots the features to one row per value, and
# ``fitted`` holds each run's inner bin edges.
EDGE_CTES = """
stacked AS (
    SELECT run, aid, unnest(['r', 'f', 'v']) AS metric, unnest([recency::DOUBLE, mfrequency, mvalue]) AS x,
        unnest([r, f, v]) AS score
    FROM scored),
fitted AS (
    SELECT run, metric, n, [
        xs[p * (n - 1) // 100 + 1] + (xs[(p * (n - 1) + 99) // 100 + 1] - xs[p * (n - 1) // 100 + 1])
            * (p * (n - 1) % 100 / 100)
        FOR p IN (CASE metric WHEN 'r' THEN [20, 50, 75] ELSE [25, 50, 80] END)] AS edges
    FROM (SELECT run, metric, count(*) AS n, list(x ORDER BY x) AS xs FROM stacked GROUP BY ALL))"""

BUSINESS_METRICS = f"""count(DISTINCT ledger.aid) AS customers, count(ledger.aid) AS TPN, {VOLUME} AS TPV,
    coalesce(TPV / nullif(TPN, 0), 0) AS ATP,
    coalesce(TPN / nullif(customers, 0), 0) AS TPNperCustomer,
    coalesce(TPV / nullif(customers, 0), 0) AS TPVperCustomer,
    coalesce(count(ledger.aid) FILTER (NOT {IS_WITHDRAWAL}) / nullif(TPN, 0), 0) AS notPixFrac"""

_TYPE_SHARES = ", ".join(
    f"coalesce(sum(amount::DOUBLE) FILTER (ttype = '{ttype}') / nullif(TPV, 0), 0) AS {ttype}TPVshare"
    for ttype in (
        "bill",
        "card",
        "cashback",
        "pixIn",
        "pixOut",
        "tedIn",
        "tedOut",
        "topUp",
    )
)

FEATURE_MEANS = "avg(recency) AS avg_recency, avg(mfrequency) AS avg_mfrequency, avg(mvalue) AS avg_mvalue"


def report(segments_table: str) -> str:
    """Build the query for the ten-row summary report over ``segments_table``."""
    return f"""
SELECT * FROM (
    SELECT "group", {BUSINESS_METRICS}, {_TYPE_SHARES}
    FROM (SELECT DISTINCT "group" FROM {CODE_GRID}) LEFT JOIN {segments_table} USING ("group") LEFT JOIN ledger USING (aid)
    GROUP BY "group")
LEFT JOIN (SELECT "group", {FEATURE_MEANS} FROM {segments_table} GROUP BY "group") USING ("group")"""
