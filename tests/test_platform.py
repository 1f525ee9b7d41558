"""Importing the platform's own tables, on rows made up for the tests."""

from __future__ import annotations

from leagues import D
from matchday import jobs
from matchday.session import fresh_dir

TABLES = {
    "goals": ("event_id long, match_no long, team_id long, player_id long, minute long", [(1, 20, 7, 3, 10), (1, 10, 7, 3, 10), (1, 10, 7, 3, 10), (None, 11, 7, 4, None)]),
    "assists": ("event_id long, team_id long, player_id long", [(1, 7, 4), (1, 7, 4), (2, 7, 4), (None, 7, 5)]),
    "bookings": ("match_no long, team_id long, player_id long, minute long, sent_off string", [(10, 7, 3, 5, "Y")]),
    "substitutions": ("match_no long, team_id long, player_id long, minute long, in_out string", []),
    "people": ("person_id long, name string, date_of_birth date, email string", [(3, "a", D(2000, 1, 1), None), (4, "b", None, "x")]),
    "players": ("person_id long, jersey_no long, position_to_play string", [(3, 9, "GK"), (3, 8, "DF"), (5, 1, "MF")]),
    "captains": ("match_no long, team_id long, player_captain long", [(10, 7, 3), (10, 7, 4), (10, 8, 5)]),
    "goalkeepers": ("match_no long, team_id long, player_gk long", [(10, 7, 6), (11, 8, 2)]),
}


def test_tables_are_merged_and_lost_assists_kept_aside(spark):
    target = fresh_dir(spark, "imported")
    events = jobs.import_platform_tables(spark, {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in TABLES.items()}, target)
    assert sorted((tuple(row) for row in events.collect()), key=repr) == sorted([
        (20, 1, "goal", 7, 3, 10, None, None), (10, 1, "goal", 7, 3, 10, None, None), (10, 1, "goal", 7, 3, 10, None, None),
        (11, None, "goal", 7, 4, None, None, None), (10, 1, "assist", 7, 4, None, None, None), (10, 1, "assist", 7, 4, None, None, None),
        (10, None, "booking", 7, 3, 5, "Y", None),
    ], key=repr)

    def rows(name):
        return sorted((tuple(row) for row in spark.read.parquet(f"{target}/{name}.parquet").collect()), key=repr)

    assert rows("lost_assists") == [(2, 7, 4), (None, 7, 5)]
    assert rows("person") == [(3, "a", D(2000, 1, 1), None, (8, "DF")), (4, "b", None, "x", None)]
    assert rows("match_side") == [(10, 7, 3, 6), (10, 7, 4, 6), (10, 8, 5, None), (11, 8, None, 2)]
