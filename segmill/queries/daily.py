"""Daily segmentation queries: features, bin edges, segments, the summary report and the published tables."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmill.model import RFVSegmenter
from segmill.operators.scoring import edges_to_dataframe
from segmill.operators.segments import get_scheme_lookup
from segmill.operators.summary import order_segments
from segmill.plans.segmentation import compute_account_features, segment_accounts
from segmill.queries import rules_sql as sql
from segmill.queries.extract import (
    ANALYSIS_CONFIG,
    EXTRACTED_AT,
    DAILY_CONFIG,
    fit_wallet_model,
    build_wallet_segmentation,
)
from segmill.sources import archive, catalog
from segmill.sources.raw_accounts import load_accounts
from segmill.sources.scratch import materialize
from segmill.sources.tables import Wallet


def table_inventory(
    spark: SparkSession, database: str, by: Sequence[str] = ("group",)
) -> DataFrame:
    """Return control totals for a published database: row count and sum of rfv or TPN per table and group.

    ``by`` can also include ``snapshot_date``, which is parsed from the table name if the column is missing.
    """

    def read_measures(table_name: str) -> DataFrame:
        table = spark.table(f"{database}.{table_name}")
        if "snapshot_date" not in table.columns:
            table = table.withColumn(
                "snapshot_date",
                F.lit(archive.parse_table_date(table_name, r"\w+")).cast("date"),
            )
        measure_column = (
            "TPN" if table_name.startswith(catalog.SUMMARY_TABLE) else "rfv"
        )
        return table.select(
            F.lit(table_name).alias("table_name"),
            *by,
            F.col(measure_column).alias("measure"),
        )

    measures = reduce(
        DataFrame.union, map(read_measures, catalog.list_table_names(spark, database))
    )
    return measures.groupBy("table_name", *by).agg(
        F.count("*").alias("row_count"), F.sum("measure").alias("total")
    )


def _build_inventory_sql(run: str, suffix: str) -> str:
    return f"""
SELECT unnest(['rfv{suffix}', 'rfv_data{suffix}']) AS table_name, "group", count(*) AS row_count,
    sum(rfv)::BIGINT AS total
FROM segments WHERE run = '{run}' GROUP BY "group"
UNION ALL
SELECT 'rfv_group_summary{suffix}', "group", 1, count(aid)
FROM (SELECT DISTINCT "group" FROM {sql.CODE_GRID})
LEFT JOIN (SELECT * FROM segments JOIN ledger USING (run, aid) WHERE run = '{run}') USING ("group")
GROUP BY "group"
"""


def rfv_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recency, daily frequency and daily value for every account eligible for scoring."""
    wallet = Wallet(spark, folder)
    return compute_account_features(wallet.accounts, wallet.transactions, DAILY_CONFIG)


RFV_FEATURES_SQL = f"{sql.CURRENT_RULES} SELECT * EXCLUDE (run) FROM features"


def rfv_quantile_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five exact bin edges for each score."""
    return edges_to_dataframe(
        spark, build_wallet_segmentation(spark, folder).edges
    ).drop("accounts")


RFV_QUANTILE_EDGES_SQL = sql.CURRENT_RULES + " UNION ALL ".join(
    f"""
SELECT '{metric}' AS metric, unnest(range(5))::INT AS position, unnest({quantiles})::DOUBLE AS q,
    unnest(quantile_cont({feature}::DOUBLE, {quantiles})) AS edge
FROM features HAVING count(*) > 0"""
    for metric, feature, quantiles in (
        ("r", "recency", [0, 0.2, 0.5, 0.75, 1]),
        ("f", "mfrequency", [0, 0.25, 0.5, 0.8, 1]),
        ("v", "mvalue", [0, 0.25, 0.5, 0.8, 1]),
    )
)


def rfv_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's scores and segment, with one row per cohort where cohorts overlap."""
    return build_wallet_segmentation(spark, folder, DAILY_CONFIG).segments()


RFV_SEGMENTS_SQL = (
    f"""{sql.CURRENT_RULES} SELECT aid, r, f, v, rfv, "group" FROM segments"""
)


def rfv_segments_exclusive(spark: SparkSession, folder: str) -> DataFrame:
    """Return mutually exclusive segments for campaign systems, limited to known accounts."""
    return build_wallet_segmentation(
        spark, folder, replace(ANALYSIS_CONFIG, exclusive=True)
    ).segments()


RFV_SEGMENTS_EXCLUSIVE_SQL = f"""{sql.CURRENT_RULES}
SELECT aid, r, f, v, rfv, "group" FROM first_segments JOIN wallet_accounts USING (aid) WHERE status IS NOT NULL
"""


def rfv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the summary report: customers, volume, ticket size, transaction mix and mean features per segment."""
    return fit_wallet_model(spark, folder, DAILY_CONFIG).summary()


RFV_SUMMARY_SQL = sql.CURRENT_RULES + sql.report("segments")


def indexed_frames_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Segment pandas-on-Spark DataFrames and join each segment row to its group totals."""
    wallet = Wallet(spark, folder)
    model = RFVSegmenter(DAILY_CONFIG).fit(
        wallet.accounts.pandas_api(), wallet.transactions.pandas_api()
    )
    segments, report = model.transform()
    return (
        segments.to_spark()
        .join(report.to_spark(), "group")
        .select(*segments.columns, "customers", "TPN", "TPV")
    )


INDEXED_FRAMES_SEGMENTATION_SQL = f"""{sql.CURRENT_RULES}
SELECT aid, r, f, v, rfv, "group", customers, TPN, TPV FROM segments JOIN ({sql.report("segments")}) USING ("group")
"""


def rfv_persist(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six daily tables and return control totals read back from them."""
    model = fit_wallet_model(spark, folder, DAILY_CONFIG)
    with catalog.scratch_database(spark) as database:
        model.persist(database)
        return materialize(table_inventory(spark, database))


RFV_PERSIST_SQL = sql.CURRENT_RULES + "UNION ALL".join(
    _build_inventory_sql("default", suffix) for suffix in ("", "_2022_07_01")
)


def rfv_persist_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate failure recovery: publish one day, partially write the next, then rerun that day."""
    next_day_config = replace(DAILY_CONFIG, as_of=EXTRACTED_AT + timedelta(days=1))
    first_day_model = fit_wallet_model(spark, folder, DAILY_CONFIG)
    next_day_model = fit_wallet_model(spark, folder, next_day_config)
    with catalog.scratch_database(spark) as database:
        first_day_model.persist(database)
        partial_run_snapshot = catalog.write_snapshot(
            next_day_model.segments(),
            catalog.SEGMENT_TABLES[0],
            next_day_config.as_of,
            database,
        )
        catalog.write_table(partial_run_snapshot, catalog.SEGMENT_TABLES[0], database)
        next_day_model.persist(database)
        return materialize(table_inventory(spark, database))


RFV_PERSIST_RESTART_SQL = sql.build_rule_ctes(
    sql.run("'first'"), sql.run("'second'", f"{sql.COPIED_AT} + INTERVAL 1 DAY")
) + "UNION ALL".join(
    _build_inventory_sql(*args)
    for args in (("first", "_2022_07_01"), ("second", "_2022_07_02"), ("second", ""))
)


def dated_tables_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Publish three daily runs, archive those over a week old, and return control totals for the remaining tables."""
    with catalog.scratch_database(spark) as database:
        for day_offset in (0, 1, 8):
            fit_wallet_model(
                spark,
                folder,
                replace(
                    ANALYSIS_CONFIG, as_of=EXTRACTED_AT + timedelta(days=day_offset)
                ),
            ).persist(database)
        archive.archive_dated_tables(
            spark, database, EXTRACTED_AT.date() + timedelta(days=9), retention_days=7
        )
        return materialize(
            table_inventory(spark, database, by=("snapshot_date", "group"))
        )


DATED_TABLES_ARCHIVE_SQL = sql.build_rule_ctes(
    *(
        sql.run(f"'{day}'", f"TIMESTAMP '2022-07-{day} 12:00:00'")
        for day in ("01", "02", "09")
    )
) + " UNION ALL ".join(
    f"SELECT table_name, {date_literal}::DATE AS snapshot_date, * EXCLUDE (table_name) FROM ({_build_inventory_sql(day, suffix)})"
    for day, suffix, date_literal in (
        ("01", "_history", "'2022-07-01'"),
        ("02", "_history", "'2022-07-02'"),
        ("09", "_2022_07_09", "'2022-07-09'"),
        ("09", "", "NULL"),
    )
)


def load_raw_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Load active and blocked accounts from the operational table, excluding house and newly activated accounts."""
    wallet = Wallet(spark, folder)
    return load_accounts(
        wallet.table("raw_accounts"), EXTRACTED_AT, wallet.table("house_accounts")
    )


LOAD_RAW_ACCOUNTS_SQL = f"""
SELECT account_id AS aid, CASE WHEN state = 'Apta' THEN activated_at::DATE::TIMESTAMP END AS adate,
    state = 'Apta' AS status
FROM raw_accounts
WHERE account_id NOT IN (SELECT aid FROM house_accounts)
    AND (state = 'Não Apta' OR (state = 'Apta' AND activated_at < {sql.COPIED_AT} - INTERVAL 24 HOUR))
"""

_RELAXED_RULES = f"""{sql.build_rule_ctes(accounts=f"({LOAD_RAW_ACCOUNTS_SQL})")},
relabelled AS (
    SELECT segments.* REPLACE (label AS "group")
    FROM segments LEFT JOIN segment_maps ON scheme = 'relaxed' AND code = {sql.SEGMENT_CODE})"""


def raw_accounts_rfv_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment the operational table's accounts using labels from the ``relaxed`` lookup."""
    wallet = Wallet(spark, folder)
    segmentation = segment_accounts(
        load_raw_accounts(spark, folder), wallet.transactions, DAILY_CONFIG
    )
    return segmentation.segments(
        get_scheme_lookup(wallet.table("segment_maps"), "relaxed")
    )


RAW_ACCOUNTS_RFV_SEGMENTS_SQL = (
    f"""{_RELAXED_RULES} SELECT aid, r, f, v, rfv, "group" FROM relabelled"""
)


def raw_accounts_rfv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish tables for the operational accounts using the ``relaxed`` lookup and return the summary report."""
    wallet = Wallet(spark, folder)
    model = RFVSegmenter(DAILY_CONFIG).fit(
        load_raw_accounts(spark, folder), wallet.transactions
    )
    with catalog.scratch_database(spark) as database:
        model.persist(
            database, get_scheme_lookup(wallet.table("segment_maps"), "relaxed")
        )
        return order_segments(
            materialize(spark.table(f"{database}.{catalog.SUMMARY_TABLE}")),
            DAILY_CONFIG.segment_order,
        )


RAW_ACCOUNTS_RFV_SUMMARY_SQL = _RELAXED_RULES + sql.report("relabelled")
