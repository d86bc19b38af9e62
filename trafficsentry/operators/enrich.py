"""Attach subscribers, clients, plans and client types to flagged hourly groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["Id", "UID", "Type", "IdPlan", "TurnOn", "Hacked", "Traffic"]


def party_ids(df: DataFrame) -> DataFrame:
    """A client-type table's ids as UID: its UID column, else its Id column."""
    if "UID" in df.columns:
        return df.select(F.col("UID").alias("UID"))
    return df.select(F.col("Id").alias("UID"))


def client_types(individuals: DataFrame | None, companies: DataFrame | None) -> DataFrame | None:
    """Clients tagged 'P' (individuals) or 'C' (companies); repeats stay, null ids go.

    Returns None when neither table exists.
    """
    parts = []
    if individuals is not None:
        parts.append(party_ids(individuals).withColumn("Type", F.lit("P")))
    if companies is not None:
        parts.append(party_ids(companies).withColumn("Type", F.lit("C")))
    if not parts:
        return None
    return reduce(lambda a, b: a.unionByName(b), parts).where(F.col("UID").isNotNull())


def subscriber_links(subscribers: DataFrame, *more: F.Column) -> DataFrame:
    """Subscriber-to-client links under the report's names: IdSubscriber, UID."""
    return subscribers.select(
        F.col("IdOnPSX").cast("bigint").alias("IdSubscriber"),
        F.col("IdClient").alias("UID"),
        *more,
    )


def client_plans(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("Id").alias("UID"), F.col("IdPlan").cast("int").alias("IdPlan"))


def subscriber_directory(subscribers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every subscriber link with its client's plan; links without an account keep a null plan."""
    links = subscriber_links(subscribers)
    return links.join(client_plans(accounts), "UID", "left").select("IdSubscriber", "UID", "IdPlan")


def plan_states(plans: DataFrame) -> DataFrame:
    """Plan id and whether the plan is switched on.

    The plan table is small; the planner broadcasts it from its file size or,
    under adaptive execution, from its measured shuffle size.
    """
    return plans.select(F.col("Id").cast("int").alias("IdPlan"), F.col("Enabled").alias("TurnOn"))


def report_directory(subscribers: DataFrame, accounts: DataFrame, plans: DataFrame,
                     types: DataFrame | None) -> DataFrame:
    """Subscriber id -> (UID, Type, IdPlan, TurnOn) rows that a flagged group turns into.

    Only links with a client and an account with a plan can produce report rows,
    so those joins are inner; unknown plans keep a null TurnOn; clients without
    a type get '1', and every row gets '0' when there is no type data at all.
    Accounts without a plan column take the plan from the subscriber table.
    Repeated or conflicting rows on any side multiply, as the report requires.
    """
    known = F.col("IdSubscriber").isNotNull() & F.col("UID").isNotNull()
    if "IdPlan" in accounts.columns:
        links = subscriber_links(subscribers).where(known).join(client_plans(accounts), "UID", "inner")
    else:
        # The plan is named by the subscriber link; an account only repeats rows.
        plan = F.col("IdPlan").cast("int").alias("IdPlan")
        links = subscriber_links(subscribers, plan).where(known).join(accounts.select(F.col("Id").alias("UID")), "UID", "left")
    directory = links.where(F.col("IdPlan").isNotNull()).join(plan_states(plans), "IdPlan", "left")
    if types is None or types.isEmpty():
        directory = directory.withColumn("Type", F.lit("0"))
    else:
        directory = (
            directory.join(types, "UID", "left")
            .withColumn("Type", F.coalesce(F.col("Type"), F.lit("1")))
        )
    return directory.select("IdSubscriber", "UID", "Type", "IdPlan", "TurnOn")


def attach_report(groups: DataFrame, directory: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Report rows for sustained-flagged groups; keep names group columns to carry along."""
    keep = keep or []
    narrow = groups.select("IdSubscriber", "Traffic", *[c for c in keep if c not in ("IdSubscriber", "Traffic")])
    joined = narrow.join(directory, "IdSubscriber", "inner")
    return joined.select(
        *keep,
        F.col("IdSubscriber").alias("Id"), "UID", "Type", "IdPlan", "TurnOn",
        F.lit(True).alias("Hacked"), "Traffic",
    )
