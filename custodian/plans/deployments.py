"""Deployment log: typed entries, newest deployment per network, per-network counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian import constants as K
from custodian.functions.timetext import parse_iso

_c = F.col


def read_deployments(log: DataFrame) -> DataFrame:
    return log.select(
        "pos", "network", F.lower("contract_address").alias("ledger"), F.lower("deployer").alias("deployer"),
        parse_iso(_c("timestamp")).alias("deployed_at"), "chain_id", "block_number",
    )


def deployment_records(log: DataFrame) -> DataFrame:
    """Records as the deploy script appends them: chain id 1337 when missing or 0."""
    typed = read_deployments(log).join(log.select("pos", "timestamp"), "pos")
    return typed.select(
        "pos", "network", "ledger", "deployer", "timestamp", "deployed_at",
        F.when(_c("chain_id").isNull() | (_c("chain_id") == 0), F.lit(K.DEFAULT_CHAIN_ID)).otherwise(_c("chain_id")).cast("bigint").alias("chain_id"),
        "block_number",
    )


def latest_deployment(log: DataFrame) -> DataFrame:
    """Per network, the entry with the latest parsed time; the earlier entry wins ties."""
    typed = read_deployments(log).filter(_c("deployed_at").isNotNull())
    cols = ("pos", "ledger", "deployer", "deployed_at", "chain_id", "block_number")
    best = F.max_by(F.struct(*cols), F.struct("deployed_at", (-_c("pos")).alias("p")))
    return typed.groupBy("network").agg(best.alias("b")).select("network", *[_c("b." + c).alias(c) for c in cols])


def deployments_per_network(log: DataFrame) -> DataFrame:
    typed = read_deployments(log)
    return typed.groupBy("network").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("ledger").alias("ledgers"),
        F.sum(_c("deployed_at").isNull().cast("bigint")).alias("unparsed"),
        F.min("deployed_at").alias("first_deployed_at"),
        F.max("deployed_at").alias("last_deployed_at"),
        F.count_distinct(F.when(_c("chain_id") != 0, _c("chain_id"))).alias("chain_ids"),
    )


# Reference SQL (DuckDB, tables as views under their names) for the deployment queries.
_PARSED_SQL = r"""
  CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}') THEN try_cast(timestamp AS DATE)::TIMESTAMPTZ
       WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
       THEN try_cast(replace(replace(timestamp, 'T', ' '), 'Z', '+00') AS TIMESTAMPTZ) END"""

READ_DEPLOYMENTS_SQL = f"""
SELECT pos, network, lower(contract_address) AS ledger, lower(deployer) AS deployer,
       {_PARSED_SQL} AS deployed_at, chain_id, block_number
FROM deployment_log
"""

LATEST_DEPLOYMENT_SQL = f"""
WITH d AS ({READ_DEPLOYMENTS_SQL})
SELECT network, pos, ledger, deployer, deployed_at, chain_id, block_number
FROM (SELECT *, row_number() OVER (PARTITION BY network ORDER BY deployed_at DESC, pos) AS rn
      FROM d WHERE deployed_at IS NOT NULL)
WHERE rn = 1
"""

DEPLOYMENTS_PER_NETWORK_SQL = f"""
WITH d AS ({READ_DEPLOYMENTS_SQL})
SELECT network, count(*) AS entries, count(DISTINCT ledger) AS ledgers,
       sum(CASE WHEN deployed_at IS NULL THEN 1 ELSE 0 END) AS unparsed,
       min(deployed_at) AS first_deployed_at, max(deployed_at) AS last_deployed_at,
       count(DISTINCT CASE WHEN chain_id <> 0 THEN chain_id END) AS chain_ids
FROM d GROUP BY network
"""

DEPLOYMENT_RECORDS_SQL = f"""
SELECT pos, network, lower(contract_address) AS ledger, lower(deployer) AS deployer, timestamp,
       {_PARSED_SQL} AS deployed_at,
       CASE WHEN chain_id IS NULL OR chain_id = 0 THEN 1337 ELSE chain_id END AS chain_id, block_number
FROM deployment_log
"""
