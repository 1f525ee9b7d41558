"""The whole log of submissions applied in order, every form seeing what earlier posts changed.

Posts are not replayed one by one. Each row of a table has a life: it begins
with the post that made it (or was there before) and ends with the post that
deleted its tournament. Whether a post is accepted is then a question about the
rows alive at its ``seq``, which a join answers for all posts of a form at once.
The forms depend on one another in one direction only: tournaments and teams
first, then requests, decisions and results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.dates import DEFAULT_AS_OF
from matchday.operators.ordering import next_ids, running_offset
from matchday.operators.people import players
from matchday.operators.posts import posts
from matchday.plans.accounts import ADMIN, AccountStore
from matchday.plans.registration import SQUAD_LISTS, RegisteredTeams, added_tournaments
from matchday.plans.requests import Decisions, SubmittedRequests, check_fields, found_decisions, request_posts
from matchday.plans.results import RecordedResults, apply_deltas, referenced_pairs, result_posts, validate_results
from matchday.session import materialize, stored
from matchday.sources.league import League

FORMS = ["result", "request", "approve", "reject", "signup", "promotion", "tournament", "deletion", "team"]


def alive(asked: DataFrame, lives: DataFrame) -> DataFrame:
    """The rows of ``asked`` (a ``seq`` and keys) whose keys have a life in ``lives`` at that ``seq``.

    ``lives`` has the keys, ``born`` and ``died``; null means before all posts
    and never. The post that ends a life still finds it.
    """
    same = [F.col(f"a.{key}") == F.col(f"l.{key}") for key in asked.columns if key != "seq"]
    begun = F.col("l.born").isNull() | (F.col("l.born") < F.col("a.seq"))
    lasting = F.col("l.died").isNull() | (F.col("l.died") >= F.col("a.seq"))
    found = asked.alias("a").join(lives.alias("l"), [*same, begun & lasting], "left_semi")
    return found.distinct()


class PostLog:
    """Every post of a league's log with its outcome, and the tables after all of them.

    ``outcomes`` has ``seq, form, accepted, new_id, error`` for each post;
    ``tables`` holds the tables that posts change, ``added`` the rows appended
    to those that only grow, ``accounts`` the account store. ``existing`` are
    accounts from before.
    """

    def __init__(self, db: League, existing: DataFrame | None = None, as_of: dt.date = DEFAULT_AS_OF):
        db = db.replace(form_post=stored(db.form_post, "posts"))
        deletions = posts(db.form_post, "deletion", "deletion").select("seq", "tr_id")
        self.deletions = materialize(deletions)
        self.first_ends = self.deletions.groupBy("tr_id").agg(F.min("seq").alias("died"))

        tournaments = self._with_end(self._numbered_tournaments(db))
        tours = self._stored_lives(db.tournament, "tr_id").union(tournaments.select("tr_id", "born", "died"))

        teams = next_ids(posts(db.form_post, "team", "team"), "seq", db.team, "team_id")
        teams = self._with_end(teams.select("seq", "team_id", "tr_id"))
        entries = self._stored_lives(db.tournament_team, "team_id", "tr_id").union(teams.select("team_id", "tr_id", "born", "died"))

        requests = request_posts(db)
        asked = requests.select("seq", "team_id", "tr_id")
        submitted = SubmittedRequests(db, check_fields(db, requests, alive(asked.drop("team_id"), tours), alive(asked, entries)))

        # New people are numbered over approvals and registrations together.
        born = submitted.outcomes.select("request_id", F.col("seq").alias("born"))
        found = found_decisions(db.replace(player_request=submitted.player_request)).join(born, "request_id", "left")
        found = materialize(found.where("born is null or born < seq").drop("born"))
        squad = sum((F.size(F.coalesce(names, F.array())) for _, names, _ in SQUAD_LISTS), F.lit(2))
        sizes = posts(db.form_post, "team", "team").select("seq", squad.alias("registered"), F.lit(0).alias("approved")).union(
            found.where("form = 'approve'").select("seq", F.lit(0), F.lit(2))
        )
        sizes = materialize(running_offset(running_offset(sizes, "seq", F.col("registered"), "_registered"), "seq", F.col("approved"), "_approved"))
        first_registered, first_approved = self._first_id_shifts(db, sizes)
        registered = RegisteredTeams(db, as_of, sizes.select("seq", (F.col("_approved") + first_registered).alias("shift")))
        shifts = sizes.select("seq", (F.col("_registered") + first_approved).alias("shift"))
        decided = Decisions(db.replace(player_request=submitted.player_request), found=found.join(shifts, "seq", "left"))

        squads = registered.people.where("role = 'player'").join(teams.select("team_id", "died"), "team_id")
        squads = squads.select(F.col("person_id").alias("player_id"), "team_id", "tr_id", F.col("seq").alias("born"), "died")
        joined = self._with_end(decided.approvals).select(F.col("person_id").alias("player_id"), "team_id", "tr_id", "born", "died")
        new_roster = materialize(squads.unionByName(joined))

        results = materialize(result_posts(db))
        asked_roster, asked_entries = referenced_pairs(results, "seq")
        roster = self._stored_lives(db.team_player, "player_id", "team_id").unionByName(new_roster.drop("tr_id"))
        roster = roster.join(asked_roster.select("team_id", "player_id").distinct(), ["team_id", "player_id"], "left_semi")
        people = players(db.person).select(F.col("person_id").alias("player_id"), F.lit(None).cast("bigint").alias("_since"))
        people = people.union(new_roster.select("player_id", "born"))
        # Someone listed before their person row exists counts from when it does.
        roster = roster.join(people, "player_id").withColumn("born", F.greatest("born", "_since")).drop("_since")
        checked = validate_results(db, results, alive(asked_roster, roster), alive(asked_entries, entries))
        recorded = RecordedResults(db, checked=checked)

        accounts, judged = self._accounts(db, existing)
        self.accounts = accounts
        self.outcomes = self._outcomes(db, tours, tournaments, teams, submitted, found, decided, recorded, judged)

        kept = {name: db[name].join(self.first_ends, "tr_id", "left_anti") for name in ("tournament", "tournament_team", "team_player", "team_support")}
        staying = teams.where("died is null").select("team_id")
        new_entries = registered.new_entries.join(staying, "team_id", "left_semi")
        self.tables = {
            "tournament": kept["tournament"].unionByName(tournaments.where("died is null").select(*db.tournament.columns)),
            "tournament_team": apply_deltas(kept["tournament_team"].unionByName(new_entries), recorded.deltas),
            "team_player": kept["team_player"].unionByName(new_roster.where("died is null").select(*db.team_player.columns)),
            "team_support": kept["team_support"].unionByName(registered.new_support.join(staying, "team_id", "left_semi")),
            "player_request": decided.player_request,
        }
        self.added = {
            "team": registered.new_team,
            "person": registered.new_person.unionByName(decided.new_people),
            "match_played": recorded.new_matches,
            "match_side": recorded.new_sides,
        }

    def _stored_lives(self, table: DataFrame, *keys: str) -> DataFrame:
        """Lives of rows that were there before all posts."""
        return table.join(self.first_ends, "tr_id", "left").select(*keys, F.lit(None).cast("bigint").alias("born"), "died")

    def _with_end(self, rows: DataFrame) -> DataFrame:
        """New ``rows`` (seq, tr_id) with ``born``, their seq, and ``died``, the next deletion of their tournament."""
        ends = self.deletions.select("tr_id", "seq", F.lit(True).alias("_ends"))
        later = Window.partitionBy("tr_id").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
        marked = rows.withColumn("_ends", F.lit(False)).unionByName(ends, allowMissingColumns=True)
        # A null tournament can't be deleted.
        died = F.when(F.col("tr_id").isNotNull(), F.min(F.when(F.col("_ends"), F.col("seq"))).over(later))
        return materialize(marked.withColumn("died", died).withColumn("born", F.col("seq")).where("not _ends").drop("_ends"))

    def _numbered_tournaments(self, db: League) -> DataFrame:
        """Posted tournaments with their ids, each one above the highest that exists at the time.

        Only deleting the tournament with the highest id changes what comes
        next. Each turn finds the first such deletion that the numbers so far
        don't heed, and numbers later posts anew.
        """
        created = added_tournaments(db).withColumn("n", F.lit(1)).unionByName(self.deletions.select("seq", F.col("tr_id").alias("target")).withColumn("n", F.lit(0)), allowMissingColumns=True)
        events = materialize(running_offset(created, "seq", F.col("n"), "before"))
        top, since, count = db.tournament.agg(F.coalesce(F.max("tr_id"), F.lit(0))).first()[0], None, 0
        last = events.where("n = 1").agg(F.max("seq")).first()[0]
        while last is not None:
            after = F.lit(True) if since is None else F.col("seq") > since
            due = events.where(after & (F.col("n") == 0) & (F.col("seq") < last) & (F.col("target") == top + F.col("before") - count))
            cut = due.orderBy("seq").select("seq", "before").first()
            if cut is None:
                break
            since, count = cut
            ids = self._stored_lives(db.tournament, "tr_id").union(
                self._with_end(events.where((F.col("n") == 1) & (F.col("seq") < since)).select("seq", "tr_id")).select("tr_id", "born", "died")
            )
            top = ids.where(F.col("died").isNull() | (F.col("died") > since)).agg(F.coalesce(F.max("tr_id"), F.lit(0))).first()[0]
            again = (F.col("n") == 1) & (F.col("seq") > since)
            events = materialize(events.withColumn("tr_id", F.when(again, top + F.col("before") - count + 1).otherwise(F.col("tr_id"))))
        return events.where("n = 1").select("seq", *db.tournament.columns)

    @staticmethod
    def _first_id_shifts(db: League, sizes: DataFrame) -> tuple[int, int]:
        """Approvals start from 1029 where there is no person yet, registrations from 0; who comes first decides for all."""
        first = sizes.orderBy("seq").select("approved").first() if db.person.isEmpty() else None
        if first is None:
            return 0, 0
        return (1029, 0) if first.approved else (0, -1029)

    @staticmethod
    def _accounts(db: League, existing: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        """The account store after all posts, and the outcomes of sign-ups and promotions."""
        store = AccountStore(db, existing)
        signups = materialize(store.signups)
        known = signups.where("accepted").select("username", F.col("seq").alias("born"))
        if existing is not None:
            known = known.union(existing.select("username", F.lit(None).cast("bigint")))
        promotions = posts(db.form_post, "promotion", "promotion").select("seq", "username")
        lives = known.withColumn("died", F.lit(None).cast("bigint"))
        found = alive(promotions, lives).withColumn("found", F.lit(True))
        promotions = materialize(promotions.join(found.select("seq", "found"), "seq", "left"))
        promoted = promotions.where("found").select("username").distinct().withColumn("_promoted", F.lit(True))
        role = F.when(F.col("_promoted"), F.lit(ADMIN)).otherwise(F.col("role"))
        accounts = store.registered.join(promoted, "username", "left").withColumn("role", role).drop("_promoted")
        outcomes = signups.select("seq", F.lit("signup").alias("form"), "accepted", F.col("reason").alias("error")).union(
            promotions.select("seq", F.lit("promotion"), F.coalesce("found", F.lit(False)), F.lit(None).cast("string"))
        )
        return accounts, outcomes

    def _outcomes(self, db, tours, tournaments, teams, submitted, found, decided, recorded, judged) -> DataFrame:
        def rows(df: DataFrame, form: str, new_id: str | None = None, error: str | None = None) -> DataFrame:
            return df.select(
                "seq",
                F.lit(form).alias("form"),
                (F.col(error).isNull() if error else F.lit(True)).alias("accepted"),
                (F.col(new_id) if new_id else F.lit(None)).cast("bigint").alias("new_id"),
                (F.col(error) if error else F.lit(None)).cast("string").alias("error"),
            )

        there = alive(self.deletions, tours).select("seq", F.lit(True).alias("_there"))
        deleted = self.deletions.join(there, "seq", "left")
        every = posts(db.form_post, ["approve", "reject"], "decision").select("seq", "form")
        known = found.select("seq", F.lit(True).alias("_there")).join(decided.approvals.select("seq", "person_id"), "seq", "left")
        decisions = every.join(known, "seq", "left").withColumnRenamed("person_id", "new_id")
        looked_up = deleted.select("seq", F.lit("deletion").alias("form"), "_there", F.lit(None).cast("bigint").alias("new_id")).unionByName(
            decisions.select("seq", "form", "_there", "new_id")
        )
        return (
            rows(tournaments, "tournament", "tr_id")
            .union(rows(teams, "team", "team_id"))
            .union(rows(submitted.outcomes, "request", "request_id", "error"))
            .union(rows(recorded.outcomes, "result", "match_no", "error"))
            .union(looked_up.select("seq", "form", F.coalesce("_there", F.lit(False)), "new_id", F.lit(None).cast("string")))
            .union(judged.select("seq", "form", "accepted", F.lit(None).cast("bigint"), "error"))
        )


def apply_all_posts(db: League) -> DataFrame:
    """Per post of any form: whether it was accepted, the id it created, and why not."""
    return PostLog(db).outcomes
