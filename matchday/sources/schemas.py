"""Declared schemas of the league tables.

Every job reads its inputs with these types instead of inferring them, so a
file with other columns or types is reported instead of silently coerced.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_STR = T.StringType()
_DATE = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PLAYER = _struct(("jersey_no", _LONG), ("position_to_play", _STR))

RESULT_POST = _struct(
    ("tr_id", _LONG),
    ("play_date", _DATE),
    ("team1_id", _LONG),
    ("team2_id", _LONG),
    ("venue_id", _LONG),
    ("captain1_id", _LONG),
    ("captain2_id", _LONG),
    ("player_of_match", _LONG),
    ("audience", _LONG),
    ("stop1_sec", _LONG),
    ("stop2_sec", _LONG),
    ("goal_score", _STR),
    ("results", _STR),
    ("decided_by", _STR),
)

REQUEST_POST = _struct(
    ("player_name", _STR),
    ("tr_id", _LONG),
    ("team_id", _LONG),
    ("jersey_no", _STR),
    ("position_to_play", _STR),
)

TEAM_POST = _struct(
    ("tr_id", _LONG),
    ("team_name", _STR),
    ("team_group", _STR),
    ("coach_name", _STR),
    ("captain_name", _STR),
    ("goalkeepers", T.ArrayType(_STR)),
    ("goalkeeper_jerseys", T.ArrayType(_STR)),
    ("defenders", T.ArrayType(_STR)),
    ("defender_jerseys", T.ArrayType(_STR)),
    ("midfielders", T.ArrayType(_STR)),
    ("midfielder_jerseys", T.ArrayType(_STR)),
    ("forwards", T.ArrayType(_STR)),
    ("forward_jerseys", T.ArrayType(_STR)),
)

TABLES: dict[str, T.StructType] = {
    "tournament": _struct(
        ("tr_id", _LONG), ("tr_name", _STR), ("start_date", _DATE), ("end_date", _DATE)
    ),
    "team": _struct(("team_id", _LONG), ("team_name", _STR)),
    "tournament_team": _struct(
        ("team_id", _LONG),
        ("tr_id", _LONG),
        ("team_group", _STR),
        ("match_played", _LONG),
        ("won", _LONG),
        ("draw", _LONG),
        ("lost", _LONG),
        ("goal_for", _LONG),
        ("goal_against", _LONG),
        ("goal_diff", _LONG),
        ("points", _LONG),
        ("group_position", _LONG),
    ),
    "person": _struct(
        ("person_id", _LONG),
        ("name", _STR),
        ("date_of_birth", _DATE),
        ("email", _STR),
        ("player", PLAYER),
    ),
    "team_player": _struct(("player_id", _LONG), ("team_id", _LONG), ("tr_id", _LONG)),
    "team_support": _struct(
        ("support_id", _LONG), ("team_id", _LONG), ("tr_id", _LONG), ("support_type", _STR)
    ),
    "venue": _struct(("venue_id", _LONG), ("venue_name", _STR), ("venue_status", _STR)),
    "match_played": _struct(
        ("match_no", _LONG),
        ("play_stage", _STR),
        ("play_date", _DATE),
        ("team_id1", _LONG),
        ("team_id2", _LONG),
        ("results", _STR),
        ("decided_by", _STR),
        ("goal_score", _STR),
        ("venue_id", _LONG),
        ("audience", _LONG),
        ("player_of_match", _LONG),
        ("stop1_sec", _LONG),
        ("stop2_sec", _LONG),
    ),
    "match_side": _struct(
        ("match_no", _LONG), ("team_id", _LONG), ("player_captain", _LONG), ("player_gk", _LONG)
    ),
    "match_event": _struct(
        ("match_no", _LONG),
        ("event_id", _LONG),
        ("kind", _STR),
        ("team_id", _LONG),
        ("player_id", _LONG),
        ("minute", _LONG),
        ("sent_off", _STR),
        ("in_out", _STR),
    ),
    "player_request": _struct(
        ("request_id", _LONG),
        ("player_name", _STR),
        ("jersey_no", _LONG),
        ("position_to_play", _STR),
        ("team_id", _LONG),
        ("tr_id", _LONG),
        ("request_status", _STR),
    ),
    "form_post": _struct(
        ("seq", _LONG),
        ("posted_at", T.TimestampType()),
        ("form", _STR),
        ("result", RESULT_POST),
        ("request", REQUEST_POST),
        ("decision", _struct(("request_id", _LONG))),
        ("signup", _struct(("username", _STR), ("fullname", _STR), ("email", _STR))),
        ("promotion", _struct(("username", _STR))),
        ("tournament", _struct(("tr_name", _STR), ("start_date", _DATE), ("end_date", _DATE))),
        ("deletion", _struct(("tr_id", _LONG))),
        ("team", TEAM_POST),
    ),
}

ACCOUNT = _struct(("username", _STR), ("fullname", _STR), ("email", _STR), ("role", _STR))


def same_shape(actual: T.DataType, declared: T.DataType) -> bool:
    """True when two types agree in field names, order and types, ignoring nullability."""
    if isinstance(declared, T.StructType):
        if not isinstance(actual, T.StructType) or len(actual.fields) != len(declared.fields):
            return False
        return all(
            a.name == d.name and same_shape(a.dataType, d.dataType)
            for a, d in zip(actual.fields, declared.fields)
        )
    if isinstance(declared, T.ArrayType):
        return isinstance(actual, T.ArrayType) and same_shape(
            actual.elementType, declared.elementType
        )
    if isinstance(declared, T.TimestampType):
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    return actual == declared
