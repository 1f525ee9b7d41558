"""Parameters of the pages: id lists, orders, k, days and dates."""

from __future__ import annotations
from matchday.plans import catalog, teams, tournaments
from matchday.sources.league import read_league


def test_id_lists_act_as_filters_without_repeats(spark, small):
    db = read_league(spark, small)
    ids = [r["tr_id"] for r in db.tournament.select("tr_id").collect()][:2]
    info = catalog.tournament_info(db, ids + ids + [-1]).collect()
    assert sorted(r["tr_id"] for r in info) == sorted(ids)
    as_frame = catalog.tournament_info(db, spark.createDataFrame([(ids[0],), (ids[0],)], "x bigint"))
    assert [r["tr_id"] for r in as_frame.collect()] == [ids[0]]
    staff = teams.team_staff(db, spark.createDataFrame([(-5,)], "id bigint")).collect()
    assert [(r["team_id"], r["team_name"], r["manager"]) for r in staff] == [(-5, "Unknown", "N/A")]


def test_orders_change_only_the_reading_order(spark, small):
    db = read_league(spark, small)
    by_name = [r["tr_name"] for r in catalog.list_tournaments(db, "name").collect()]
    names = [n for n in by_name if n is not None]
    assert names == sorted(names) and by_name[len(names):] == [None] * (len(by_name) - len(names))
    by_id = [r["tr_id"] for r in catalog.list_tournaments(db, "id").collect()]
    assert by_id == sorted(by_id)
    newest = tournaments.fixtures(db, descending=True).collect()
    oldest = tournaments.fixtures(db).collect()
    assert sorted(newest) == sorted(oldest)
    first_tr = newest[0]["tr_id"]
    dates = [r["play_date"] for r in newest if r["tr_id"] == first_tr]
    assert dates == sorted(dates, reverse=True)
    listed = teams.team_matches(db, ordered=True, descending=True).collect()
    assert sorted(listed) == sorted(teams.team_matches(db).collect())
