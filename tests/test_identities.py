"""Tests for identity resolution of anonymous actions."""

from __future__ import annotations

from cartwake.operators.joins import lookup_join
from cartwake.plans.warehouse import identities
from cartwake.sources.tables import ACTIONS, read_table
from tests.shop import make_action, write_shop
from tests.support import rows


def test_only_anonymous_rows_are_joined_with_all_columns(spark, tmp_path, monkeypatch):
    log = [
        make_action("s", second, user_id=user)
        for second, user in enumerate([None, 1, 2, None])
    ]
    log += [make_action("known", user_id=3), make_action("unknown")]
    joined_row_counts = []

    def lookup_join_spy(facts_df, *args):
        if "search_keyword" in facts_df.columns:
            joined_row_counts.append(facts_df.count())
        return lookup_join(facts_df, *args)

    monkeypatch.setattr(identities, "lookup_join", lookup_join_spy)
    actions_df = read_table(spark, write_shop(tmp_path, user_visit_action=log), ACTIONS)
    resolved_df = identities.resolve_users(actions_df)
    assert rows(resolved_df.select("action_id", "user_id", "user_source")) == [
        (1, 1, "later"),
        (2, 1, "own"),
        (3, 2, "own"),
        (4, 2, "earlier"),
        (5, 3, "own"),
        (6, None, "guest"),
    ]
    assert joined_row_counts == [3]
