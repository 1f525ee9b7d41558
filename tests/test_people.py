"""Merging people entered several times, on a small league made up for the tests."""

from __future__ import annotations

from leagues import D, event, league, match
from matchday import jobs
from matchday.plans.people import duplicate_people
from matchday.sources.snapshot import publish, read_snapshot
from matchday.session import fresh_dir

PEOPLE = [
    (1, " Ana  Diaz", None, " ", None),
    (2, "ana diaz", D(2001, 1, 1), "A@x.org ", None),
    (3, "ANA DIAZ ", D(2002, 1, 1), "a@X.org", (9, "GK")),
    (4, "Ana Díaz", None, "a@x.org", None),
    (5, "Ana Diaz", None, None, (1, "DF")),
    (6, None, None, "a@x.org", None),
    (7, "", None, "a@x.org", None),
]


def test_merging_moves_every_id_and_merges_nobody_twice(spark):
    db = league(
        spark, person=PEOPLE, team_player=[(1, 7, 1), (2, 7, 2), (2, 7, 2), (3, 8, 1), (99, 7, 1)], team_support=[(3, 7, 1, "CH")],
        match_played=[match(1, D(2026, 1, 1), 7, 8, best=2)], match_side=[(1, 7, 3, 2), (1, 8, 5, None)], match_event=[event(1, "goal", 7, 3), event(1, "goal", 7, None)],
    )
    assert {tuple(row) for row in duplicate_people(db).collect()} == {(1, 1, 3), (2, 1, 3), (3, 1, 3)}
    source, target = fresh_dir(spark, "people"), fresh_dir(spark, "merged")
    publish(spark, {name: db[name] for name in db.names()}, source)
    rows = {row.person_id: row for row in jobs.merge_people(spark, source, target).collect()}
    assert set(rows) == {1, 4, 5, 6, 7}
    assert rows[1] == (1, " Ana  Diaz", D(2001, 1, 1), "A@x.org ", (9, "GK"), 2) and rows[5].n_merged == 0
    merged = read_snapshot(spark, target)
    assert sorted(tuple(row) for row in merged.team_player.collect()) == [(1, 7, 1), (1, 7, 2), (1, 7, 2), (1, 8, 1), (99, 7, 1)]
    assert merged.team_support.first().support_id == merged.match_played.first().player_of_match == 1
    assert sorted(tuple(row) for row in merged.match_side.collect()) == [(1, 7, 1, 1), (1, 8, 5, None)]
    assert {row.player_id for row in merged.match_event.collect()} == {1, None}
    assert not duplicate_people(merged).count()


def test_rebuilt_counters_replace_the_stored_ones(spark, small):
    target = fresh_dir(spark, "rebuilt")
    report = jobs.rebuild_standings(spark, small, target)
    assert {row.agrees for row in report.collect()} <= {True, False} and report.count() == read_snapshot(spark, small).tournament_team.count()
    assert jobs.rebuild_standings(spark, target).where("not agrees").count() == 0
