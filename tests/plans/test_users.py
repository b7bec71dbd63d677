"""Test account linking and user sampling. All addresses and card numbers are synthetic."""

import math
from collections import Counter

import pytest

from starmart.plans.users import queries, sampling
from starmart.sources.extracts import Extracts
from starmart.sources.layouts import (
    ACCOUNTS,
    PAYMENT_DETAILS,
    REGISTRATIONS,
    SESSIONS,
    SUBSCRIPTIONS,
)
from tests.support.compare import sort_nulls_first, rows, sorted_rows
from tests.support.groups import find_connected_components
from tests.support.landing import select, write_landing

SHARED_IDENTIFIERS_SQL = """
    SELECT list(DISTINCT user_id) FROM (
        SELECT user_id, 'self' AS kind, user_id::TEXT AS value FROM accounts
        UNION ALL
        SELECT user_id, 'email',
               translate(trim(email, ' '),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FROM (FROM accounts UNION ALL BY NAME FROM registrations) WHERE email LIKE '%@%'
        UNION ALL
        SELECT user_id, 'card', payment_method_value FROM subscriptions
        JOIN owners USING (user_registration_id) JOIN payment_methods USING (payment_detail_id)
        WHERE payment_method_code = 'CARD')
    WHERE value IS NOT NULL AND user_id IN (SELECT user_id FROM accounts)
    GROUP BY kind, value
"""


@pytest.fixture(params=["sample", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_linked_accounts_match_connected_components(spark, folder):
    components = find_connected_components(
        ids for (ids,) in select(folder, SHARED_IDENTIFIERS_SQL)
    )
    sizes = Counter(components.values())
    expected = sorted(
        (user, component, sizes[component]) for user, component in components.items()
    )
    assert sorted_rows(queries.linked_accounts(spark, folder)) == expected


def test_links_are_transitive_via_cards_but_not_via_users_without_accounts(
    spark, tmp_path
):
    emails = {1: "a@x", 2: " A@X ", 3: "b@x", 4: "c@x", 5: "plain", 6: "plain"}
    registrations = [
        (2, 2, None),
        (3, 3, None),
        (4, 4, None),
        (8, 9, "b@x"),
        (9, 9, "c@x"),
    ]
    cards = {2: "0001", 3: "0001", 4: "a@x"}
    extracts = {
        ACCOUNTS: [{"user_id": user, "email": email} for user, email in emails.items()],
        REGISTRATIONS: [
            dict(zip(("user_registration_id", "user_id", "email"), row))
            for row in registrations
        ],
        SUBSCRIPTIONS: [
            {"user_registration_id": n, "payment_detail_id": n} for n in cards
        ],
        PAYMENT_DETAILS: [
            {
                "payment_detail_id": n,
                "payment_method_code": "CARD",
                "payment_method_value": card,
            }
            for n, card in cards.items()
        ],
    }
    linked = queries.linked_accounts(spark, write_landing(tmp_path, extracts))
    assert sorted_rows(linked) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]


def test_sample_extract_contains_exactly_the_sampled_users_rows(
    spark, folder, tmp_path
):
    counts = sorted_rows(
        queries.user_sample_extract(spark, folder, str(tmp_path), share=0.3)
    )
    user_filter = f"user_id IN {tuple(row[0] for row in counts)}"
    plans_sql = (
        f"user_plan p JOIN owners o USING (user_registration_id) WHERE {user_filter}"
    )
    details_sql = "user_payment_detail WHERE payment_detail_id IN (SELECT payment_detail_id FROM {})"
    expected_queries = {
        **{
            name: f"FROM {name} WHERE {user_filter}"
            for name in (ACCOUNTS, REGISTRATIONS, SESSIONS)
        },
        SUBSCRIPTIONS: f"SELECT p.* FROM {plans_sql}",
        PAYMENT_DETAILS: f"FROM {details_sql.format(plans_sql)}",
    }
    sampled_extracts = Extracts.from_parquet(spark, str(tmp_path))
    for name, query in expected_queries.items():
        assert sorted_rows(sampled_extracts.raw(name)) == sort_nulls_first(
            select(folder, query)
        )

    user_plans_sql = f"{plans_sql} AND o.user_id = u.user_id"
    assert counts == select(
        folder,
        f"""SELECT user_id, n,
                   (SELECT count(*) FROM user_registration WHERE user_id = u.user_id),
                   (SELECT count(*) FROM user_play_session WHERE user_id = u.user_id),
                   (SELECT count(*) FROM {user_plans_sql}), (SELECT count(*) FROM {details_sql.format(user_plans_sql)})
            FROM (SELECT user_id, count(*) AS n FROM user_account WHERE {user_filter} GROUP BY 1) u
            ORDER BY user_id""",
    )


def test_sampling_is_uniform_and_depends_only_on_id_and_seed(spark):
    def sample_ids(num_users: int, fraction: float, seed: int) -> set[int]:
        ids = spark.range(num_users)
        return {
            user
            for (user,) in rows(ids.filter(sampling.is_sampled(ids.id, fraction, seed)))
        }

    sampled = sample_ids(20_000, 0.1, 0)
    lower_half = {user for user in sampled if user < 10_000}
    for half in (lower_half, sampled - lower_half):
        assert abs(len(half) - 1000) <= 1.5 * math.sqrt(10_000)
    assert sample_ids(10_000, 0.1, 0) == lower_half
    assert sampled < sample_ids(20_000, 0.2, 0)
    assert len(sampled & sample_ids(20_000, 0.1, 1)) < 300
    assert (len(sample_ids(500, 0, 0)), len(sample_ids(500, 1, 0))) == (0, 500)
