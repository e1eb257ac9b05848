"""Raw loan tables: declared schemas, reading, and catalog or path writes."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw loan tables, as the jobs receive them.
RAW_SCHEMAS: dict[str, str] = {
    "application_train": (
        "SK_ID_CURR bigint, TARGET int, NAME_CONTRACT_TYPE string, CODE_GENDER string, FULL_NAME string, "
        "EMAIL string, AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, DAYS_BIRTH int, "
        "DAYS_EMPLOYED int, ORGANIZATION_TYPE string, EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double"
    ),
    "application_test": (
        "SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, CODE_GENDER string, FULL_NAME string, "
        "EMAIL string, AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, DAYS_BIRTH int, "
        "DAYS_EMPLOYED int, ORGANIZATION_TYPE string, EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double"
    ),
    "installments_payments": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_NUMBER int, DAYS_INSTALMENT double, "
        "DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double"
    ),
    "credit_card_balance": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE int, AMT_BALANCE double, "
        "AMT_CREDIT_LIMIT_ACTUAL double, AMT_DRAWINGS_CURRENT double, NAME_CONTRACT_STATUS string, SK_DPD int"
    ),
    "bureau": (
        "SK_ID_CURR bigint, SK_ID_BUREAU bigint, CREDIT_ACTIVE string, CREDIT_CURRENCY string, DAYS_CREDIT int, "
        "CREDIT_DAY_OVERDUE int, DAYS_CREDIT_ENDDATE double, AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, "
        "AMT_CREDIT_SUM_OVERDUE double, CREDIT_TYPE string, DAYS_CREDIT_UPDATE int"
    ),
    "bureau_balance": "SK_ID_BUREAU bigint, MONTHS_BALANCE int, STATUS string",
    "previous_application": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, AMT_APPLICATION double, "
        "AMT_CREDIT double, NAME_CONTRACT_STATUS string, DAYS_DECISION int"
    ),
    "pos_cash_balance": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE int, CNT_INSTALMENT double, "
        "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD int, SK_DPD_DEF int"
    ),
    "credit_requests": "request_id bigint, sent_at timestamp, received_at timestamp, channel string, payload string",
    "loan_outcomes": "outcome_id bigint, request_id bigint, client_id string, observed_at timestamp, defaulted int",
}


def table_path(root: str, name: str) -> str:
    """Location of a raw table stored as Parquet under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one raw table from ``root``; with ``columns`` only those are scanned."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, logs and stream checkpoints.

    Uses the cluster's ``spark.checkpoint.dir`` when it is set; otherwise a folder
    inside the session's warehouse, which is shared storage on a cluster as well.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/_riskloom"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under ``work_root`` for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def warehouse(spark: SparkSession) -> str:
    """Folder of the session's catalog tables."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def write_table(df: DataFrame, name: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                location: str | None = None) -> None:
    """Replace a catalog table with ``df``; a rerun never duplicates rows.

    Each version goes to a folder of its own, to which the table then points. So a session
    whose catalog has forgotten the table can replace it, and a failed write changes nothing.
    The versions lie below ``location``, by default in the warehouse.
    """
    below = (location or f"{warehouse(df.sparkSession)}/_versions").rstrip("/")
    writer = df.write.format(fmt).mode("overwrite").option("path", f"{below}/{name.lower()}-{uuid.uuid4().hex[:12]}")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def append_table(df: DataFrame, name: str) -> None:
    """Add rows to a catalog table at a fixed place; rows of earlier sessions stay, also where the catalog has lost the table."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        df.write.mode("append").saveAsTable(name)
        return
    location = f"{warehouse(spark)}/{name.lower()}"
    df.write.mode("append").parquet(location)
    spark.catalog.createTable(name, path=location, source="parquet")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name."""
    return spark.table(name)


def output_dir(spark: SparkSession, root: str, label: str) -> str:
    """The lasting folder under ``work_root`` for what a job writes about the tables at ``root``."""
    return f"{work_root(spark)}/{label}-{hashlib.md5(root.rstrip('/').encode()).hexdigest()[:12]}"


def materialize(df: DataFrame, label: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under ``work_root`` and read it back.

    With ``partition_by``, the last columns of ``df``, later filters on those read only the files they need.

    Cuts the lineage of a result reused by several later steps, on shared storage,
    so a lost executor re-reads the files instead of recomputing the whole plan.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
