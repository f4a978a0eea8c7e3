"""Deliveries of loan files: headed CSV in, typed tables out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.expressions import safe_div
from riskframe.session import cut_lineage, fresh_path
from riskframe.sources.catalog import write_table
from riskframe.sources.csv import column_types, csv_scan, csv_sink
from riskframe.sources.tables import read_table

NAMESPACE = "riskframe"
#: What identifies a row of each table that belongs to an applicant.
TABLE_KEYS = {"bureau_credit": ["sk_id_bureau"], "bureau_month": ["sk_id_bureau", "months_balance"], "prior_application": ["sk_id_prev"],
              "card_balance": ["sk_id_prev", "months_balance"], "pos_cash_month": ["sk_id_prev", "months_balance"], "instalment_payment": []}
LOAN_TABLES = ["applicant", "bureau_credit", "bureau_month", "prior_application", "card_balance", "pos_cash_month", "instalment_payment"]


def import_file(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Store a headed CSV delivery as ``riskframe.imported_<name>`` with the types its cells have; returns those per column."""
    cells = csv_scan(spark, path)
    found = cut_lineage(column_types(cells))
    types = {r["column_name"]: r["type"] for r in found.orderBy("position").collect()}
    write_table(csv_scan(spark, path, types), NAMESPACE, f"imported_{name}")
    return found.select(F.lit(name).alias("table_name"), "position", "column_name", "type", "filled", "missing")


def import_loan_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exchange the loan tables as CSV files without declared types and report what each column was found to hold."""
    folder = fresh_path(spark, "deliveries")
    found = []
    for name in LOAN_TABLES:
        csv_sink(read_table(spark, base_dir, name), f"{folder}/{name}")
        found.append(import_file(spark, f"{folder}/{name}", name))
    return reduce(DataFrame.unionByName, found)


def audit_loan_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered table: rows, copies, contradictory keys, rows that reach no applicant, and how many applicants it covers.

    The rows that reach no applicant are set aside as ``riskframe.unlabelled_<table>``.
    """
    known = read_table(spark, base_dir, "applicant").select("sk_id_curr")
    total, known = known.count(), known.distinct()
    links = read_table(spark, base_dir, "bureau_credit").select("sk_id_bureau", "sk_id_curr").join(known, "sk_id_curr").distinct()
    parts = []
    for name, keys in TABLE_KEYS.items():
        rows = read_table(spark, base_dir, name)
        # Equal rows meet before the shuffle; a key left in several groups has rows that contradict each other.
        different = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
        counts = different.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows"), F.count(F.lit(1)).alias("_different"))
        clashes = different.groupBy(*keys).count().where("count > 1") if keys else different.limit(0)
        reach, by = (links, "sk_id_bureau") if name == "bureau_month" else (known, "sk_id_curr")
        aside = write_table(rows.join(reach, by, "left_anti"), NAMESPACE, f"unlabelled_{name}")
        reached = reach.join(rows.select(by).distinct(), by, "left_semi").select("sk_id_curr").distinct()
        # Each side has one row.
        one = [counts, clashes.agg(F.count(F.lit(1)).alias("conflicts")), aside.agg(F.count(F.lit(1)).alias("unlabelled")),
               reached.agg(F.count(F.lit(1)).alias("applicants"))]
        whole = reduce(lambda a, b: a.join(b, "table_name"), [x.withColumn("table_name", F.lit(name)) for x in one])
        parts.append(whole.select("table_name", "n_rows", (F.col("n_rows") - F.col("_different")).alias("copies"), "conflicts", "unlabelled",
                                  "applicants", safe_div("applicants", F.lit(total)).alias("coverage")))
    return reduce(DataFrame.unionByName, parts)


def _audit_sql(name: str, keys: list[str]) -> str:
    owners = ("(SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau_credit WHERE sk_id_curr IN (SELECT sk_id_curr FROM applicant))"
              if name == "bureau_month" else "(SELECT DISTINCT sk_id_curr FROM applicant)")
    by, key = ("sk_id_bureau" if name == "bureau_month" else "sk_id_curr"), ", ".join(keys)
    conflicts = f"(SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {name}) GROUP BY {key} HAVING count(*) > 1))" if keys else "0"
    return f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS n_rows,
  (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS copies, {conflicts} AS conflicts,
  (SELECT count(*) FROM {name} t WHERE NOT EXISTS (SELECT 1 FROM {owners} o WHERE o.{by} = t.{by})) AS unlabelled,
  (SELECT count(DISTINCT o.sk_id_curr) FROM {owners} o WHERE o.{by} IN (SELECT {by} FROM {name})) AS applicants,
  (SELECT count(DISTINCT o.sk_id_curr) FROM {owners} o WHERE o.{by} IN (SELECT {by} FROM {name})) / (SELECT count(*) FROM applicant) AS coverage"""


AUDIT_LOAN_TABLES_SQL = " UNION ALL ".join(_audit_sql(n, k) for n, k in TABLE_KEYS.items())
