"""Entity resolution of customer accounts into households, so that reports can count distinct buyers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starloom.operators.compare import union_with_label
from starloom.operators.graph import connected_components
from starloom.operators.lookups import skew_aware_join, filter_by_keys
from starloom.runtime.scratch import materialize
from starloom.sources.tables import Sources


def customer_households(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each customer to a household: a connected component of accounts sharing a person, address or card.

    The household id is its lowest customer id. Accounts that share an identifier are linked to the lowest id among
    them rather than pairwise, so an address used by thousands of accounts adds only one edge per account.
    """
    sources = Sources(spark, source_dir)
    identifiers = materialize(_get_account_identifiers(sources))
    identifier_stats = identifiers.groupBy("kind", "thing").agg(
        F.min("customer_id").alias("b"), count("*").alias("holders")
    )
    edges = skew_aware_join(
        identifiers,
        identifier_stats.where("holders > 1"),
        ["kind", "thing"],
        "inner",
        skewed_like=identifiers,
    )
    members = materialize(
        connected_components(edges.selectExpr("customer_id as a", "b"))
    )

    households = members.groupBy("component").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    assignments = skew_aware_join(
        members, households, "component", skewed_like=members
    ).withColumnRenamed("node", "customer_id")
    customers = sources["sales_customer"].join(assignments, "customer_id", "left")
    return customers.selectExpr(
        "customer_id",
        "coalesce(lowest, customer_id) as household_id",
        "coalesce(size, 1) as household_size",
    )


def _get_account_identifiers(sources: Sources) -> DataFrame:
    """Return account identifiers by type (`kind`) and value (`thing`), ignoring unknown accounts, addresses and cards."""
    customers = sources["sales_customer"]
    person_accounts = customers.where("person_id is not null")
    # One account per person is enough here, since the person id already links the others.
    primary_accounts = person_accounts.groupBy(
        col("person_id").alias("business_entity_id")
    ).agg(F.min("customer_id").alias("customer_id"))
    entity_addresses = sources["business_entity_address"].select(
        "business_entity_id", "address_id"
    )
    addresses = filter_by_keys(
        entity_addresses, sources["postal_address"].select("address_id")
    )
    addresses = skew_aware_join(
        addresses,
        primary_accounts,
        "business_entity_id",
        "inner",
        skewed_like=entity_addresses,
    )
    payments = (
        sources["sales_order_header"].select("customer_id", "credit_card_id").dropna()
    )
    cards = payments.distinct()
    for key, reference_df in (
        ("customer_id", customers),
        ("credit_card_id", sources["credit_card"]),
    ):
        cards = skew_aware_join(
            cards, reference_df.select(key), key, "inner", skewed_like=payments
        )
    identifiers_by_kind = {
        "person": person_accounts.selectExpr("customer_id", "person_id as thing"),
        "address": addresses.selectExpr("customer_id", "address_id as thing"),
        "card": cards.selectExpr("customer_id", "credit_card_id as thing"),
    }
    return union_with_label(identifiers_by_kind, "kind")
