"""Account snapshots: the newest account row per customer, eligibility and
register coverage.

The newest row is picked with a ``max`` over a struct whose leading fields are
the ordering (update time, then account id). That is an ordinary aggregate, so
Spark combines it map-side: a distributor owning a large share of all accounts
still arrives at the shuffle as one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import digits_to_long


def typed_accounts(accounts: DataFrame) -> DataFrame:
    """Account rows with ``customer_id`` read as an integer; rows whose id is
    not a whole number are dropped."""
    return accounts.withColumn("customer_id", digits_to_long("customer_id")).where(F.col("customer_id").isNotNull())


def newest_account(accounts: DataFrame, region: str | None = None) -> DataFrame:
    """One row per customer: greatest ``updated_at`` (NULL oldest), ties to the
    greater ``account_id``. With ``region`` only that region's rows compete.

    Returns every account column; identical repeated rows count once."""
    acc = typed_accounts(accounts)
    if region is not None:
        acc = acc.where(F.col("company_region") == region)
    rest = [c for c in acc.columns if c not in ("customer_id", "updated_at", "account_id")]
    best = acc.groupBy("customer_id").agg(
        F.max(F.struct("updated_at", "account_id", *rest)).alias("_a")
    )
    return best.select("customer_id", *[F.col(f"_a.{c}").alias(c) for c in ("account_id", "updated_at", *rest)])


def latest_account(accounts: DataFrame, region: str = "kenya") -> DataFrame:
    """The chosen account of each customer within one region, with the account
    type exposed as ``product_type`` (credit rows carry their own type)."""
    return newest_account(accounts, region).select(
        "customer_id",
        "account_id",
        "current_account_status",
        F.col("account_type").alias("product_type"),
        "account_created_at",
        "phone_number",
    )


def eligible_customers(
    accounts: DataFrame,
    region: str = "kenya",
    product_type: str = "PAYG",
    statuses: tuple[str, ...] = ("Current", "Arrears", "Pending Repossession"),
) -> DataFrame:
    """Customers whose newest account over all regions is in ``region`` and who
    hold any account of ``product_type`` in one of ``statuses``."""
    acc = typed_accounts(accounts)
    newest = newest_account(accounts).where(F.col("company_region") == region)
    holders = (
        acc.where((F.col("account_type") == product_type) & F.col("current_account_status").isin(*statuses))
        .select("customer_id")
        .distinct()
    )
    return newest.join(holders, "customer_id", "left_semi").select(
        "customer_id", F.col("account_id").alias("newest_account_id")
    )


def register_coverage(register: DataFrame, accounts: DataFrame) -> DataFrame:
    """Listed customers without accounts and account owners missing from the
    register, one row per id found on either side."""
    listed = (
        register.select(digits_to_long("customerid").alias("customer_id"))
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.lit(True).alias("in_register"))
    )
    owners = (
        typed_accounts(accounts)
        .groupBy("customer_id")
        .agg(F.count_distinct("account_id").alias("n_accounts"))
    )
    both = listed.join(owners, "customer_id", "full_outer")
    n = F.coalesce(F.col("n_accounts"), F.lit(0)).cast("bigint")
    return both.select(
        "customer_id",
        F.coalesce(F.col("in_register"), F.lit(False)).alias("in_register"),
        (n > 0).alias("has_account"),
        n.alias("n_accounts"),
    )
