"""Identity resolution: link accounts that share an email address or a payment card."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import ascii_lower
from starmart.operators.components import components_by_shared_value
from starmart.operators.joins import semi_join_on_key
from starmart.operators.skew import salted_lookup
from starmart.plans.conformed import with_owners, with_payment_methods
from starmart.runtime.workspace import stage_as_table

CARD = "CARD"


def _email_identifiers(df: DataFrame) -> DataFrame:
    identifier = F.concat(F.lit("email:"), ascii_lower(F.trim("email"))).alias(
        "identifier"
    )
    return df.filter(F.col("email").contains("@")).select("user_id", identifier)


def _card_identifiers(
    registrations: DataFrame, subscriptions: DataFrame, payment_details: DataFrame
) -> DataFrame:
    code_col = "payment_method_code"
    value_col = "payment_method_value"
    payment_usage = subscriptions.select(
        "user_registration_id", "payment_detail_id"
    ).distinct()
    cards = with_payment_methods(
        payment_usage, payment_details, code_col, value_col
    ).filter((F.col(code_col) == CARD) & F.col(value_col).isNotNull())
    identifier = F.concat(F.lit("card:"), F.col(value_col)).alias("identifier")
    return with_owners(cards, registrations).select("user_id", identifier)


def linked_accounts(
    accounts: DataFrame,
    registrations: DataFrame,
    subscriptions: DataFrame,
    payment_details: DataFrame,
) -> DataFrame:
    """Return each account holder with their group's ID (its lowest user ID) and size.

    Links are transitive, but only through users who have an account. Emails are matched after
    trimming and ASCII lowercasing; cards must match exactly.
    """
    users = accounts.select("user_id").dropna().distinct()
    registered_emails = salted_lookup(
        _email_identifiers(registrations), users, "user_id", "inner"
    )
    cards = semi_join_on_key(
        _card_identifiers(registrations, subscriptions, payment_details),
        users,
        "user_id",
    )
    identifiers = _email_identifiers(accounts).union(registered_emails).union(cards)
    components = components_by_shared_value(identifiers, "user_id", "identifier")
    members = stage_as_table(components.toDF("user_id", "group_id"), "members")
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return users.join(
        salted_lookup(members, group_sizes, "group_id"), "user_id", "left"
    ).select(
        "user_id",
        F.coalesce("group_id", "user_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
