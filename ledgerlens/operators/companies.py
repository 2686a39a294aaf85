"""Accounts that belong to one company although its name was typed differently."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import bounded_broadcast


def name_key(name: str | None) -> str | None:
    """``name`` without differences of case, accent encoding and white space; None if nothing is left."""
    folded = unicodedata.normalize("NFD", name or "").casefold()
    return " ".join(unicodedata.normalize("NFC", folded).split()) or None


def company_master(accounts: DataFrame) -> DataFrame:
    """``customer_id, company_id, master_name, company_accounts`` for every account.

    Accounts whose names have one ``name_key`` are one company. Its id is its first
    customer_id and its name the most frequent one as stored, the first of equally
    frequent ones. An account without a name is a company of its own.

    Accounts are counted per spelling before companies are formed, so a company
    with very many accounts is a few rows by then.
    """

    @F.pandas_udf("string")
    def key_of(names: pd.Series) -> pd.Series:
        return names.map(name_key).astype(object)

    keyed = accounts.select("customer_id", "company_name", key_of("company_name").alias("key"))
    spellings = keyed.where("key is not null").groupBy("key", "company_name").agg(
        F.count("*").alias("n"), F.min("customer_id").alias("company_id")
    )
    companies = spellings.groupBy("key").agg(
        F.min("company_id").alias("company_id"), F.sum("n").alias("company_accounts"),
        F.min(F.struct(-F.col("n"), "company_name"))["company_name"].alias("master_name"),
    )
    own = F.col("key").isNull()
    return keyed.join(bounded_broadcast(companies), "key", "left").select(
        "customer_id", F.when(own, F.col("customer_id")).otherwise(F.col("company_id")).alias("company_id"),
        F.when(own, F.col("company_name")).otherwise(F.col("master_name")).alias("master_name"),
        F.coalesce("company_accounts", F.lit(1).cast("bigint")).alias("company_accounts"),
    )


COMPANY_MASTER_SQL = r"""
WITH k AS (
  SELECT customer_id, company_name,
         NULLIF(trim(regexp_replace(replace(lower(nfc_normalize(company_name)), 'ß', 'ss'), '\s+', ' ', 'g')), '') AS key FROM accounts),
g AS (SELECT *, COALESCE('k' || key, 'id' || customer_id) AS company FROM k),
n AS (SELECT company, company_name, COUNT(*) AS n FROM g GROUP BY ALL),
m AS (SELECT company, company_name AS master_name FROM n QUALIFY ROW_NUMBER() OVER (PARTITION BY company ORDER BY n DESC, company_name) = 1),
c AS (SELECT company, MIN(customer_id) AS company_id, COUNT(*) AS company_accounts FROM g GROUP BY company)
SELECT g.customer_id, c.company_id, m.master_name, c.company_accounts FROM g JOIN c USING (company) JOIN m USING (company)
"""
