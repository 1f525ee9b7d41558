"""Plan checks: equi-joins only, no Python in the hot path, filters and columns at the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from matchday import jobs

READ_ONLY = [
    "tournament_teams", "team_players", "team_tournaments", "match_schedule", "match_cards",
    "match_calendar", "matches_due", "reminder_recipients", "reminder_outbox_all_days", "standings",
    "fixtures", "top_scorers", "top_assists", "team_staff", "current_captain", "squad",
    "player_goals", "player_assists", "yellow_cards", "red_cards", "red_cards_once",
    "player_stat_lines", "team_matches", "team_reports", "match_summary", "match_captains",
    "match_goalkeepers", "goal_timeline", "booking_timeline", "substitutions", "match_reports",
    "result_deltas", "player_request_history", "pending_requests", "account_directory",
]

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_nested_loops_or_python(spark, small, name):
    plan = plan_text(getattr(jobs, name)(spark, small))
    assert not [op for op in FORBIDDEN if op in plan]


def test_day_filter_and_columns_reach_the_scan(spark, small):
    plan = plan_text(jobs.matches_due(spark, small))
    scan = [line for line in plan.splitlines() if "PushedFilters" in line and "play_date" in line]
    assert scan and "EqualTo(play_date" in scan[0]
    schema = [line for line in plan.splitlines() if "ReadSchema" in line and "play_date" in line]
    assert schema and "goal_score" not in schema[0] and "audience" not in schema[0]


def test_replayed_posts_collapse_before_the_shuffle(spark, small):
    from matchday.plans import results
    from matchday.sources.league import read_league

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        results.result_posts(read_league(spark, small)).explain()
    lines = buf.getvalue().splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(seq" in line)
    # The plan prints top-down: the partial aggregate below the exchange combines copies first.
    assert any("partial_first" in line for line in lines[exchange + 1:])


def test_match_reports_deal_out_each_part_by_match_once(spark, small):
    plan = plan_text(jobs.match_reports(spark, small))
    dealt = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(match_no")]
    # The headers, captains, goalkeepers, goals, bookings and substitutions.
    assert len(dealt) == 6
