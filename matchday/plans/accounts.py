"""The account store: sign-ups, promotions and the administrator's directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.operators.posts import posts
from matchday.sources.league import League

TAKEN = "Username already exists"
MISSING = "missing"
USER, ADMIN = "user", "admin"


class AccountStore:
    """Sign-up posts applied in seq order to a store, then every promotion post.

    The store is empty unless ``existing`` accounts are given. A sign-up is
    accepted when its username (compared exactly: case and blanks matter) is
    not in the store and has no earlier accepted sign-up. Only the lowest seq per username
    can be accepted, and that minimum is an aggregate joined back, so a
    username posted very many times never gathers in one task.
    """

    def __init__(self, db: League, existing: DataFrame | None = None):
        signups = posts(db.form_post, "signup", "signup")
        first = (
            signups.filter(F.col("username").isNotNull())
            .groupBy("username")
            .agg(F.min("seq").alias("_first"))
        )
        judged = signups.join(first, "username", "left")
        if existing is not None:
            taken = existing.select("username").distinct().withColumn("_taken", F.lit(True))
            judged = judged.join(taken, "username", "left")
        else:
            judged = judged.withColumn("_taken", F.lit(None).cast("boolean"))
        accepted = (
            F.col("username").isNotNull()
            & (F.col("seq") == F.col("_first"))
            & F.col("_taken").isNull()
        )
        self.signups = judged.select(
            "seq",
            "username",
            accepted.alias("accepted"),
            F.when(F.col("username").isNull(), F.lit(MISSING))
            .when(~accepted, F.lit(TAKEN))
            .alias("reason"),
        )
        registered = judged.filter(accepted).select(
            "username", "fullname", "email", F.lit(USER).alias("role")
        )
        if existing is not None:
            registered = existing.select("username", "fullname", "email", "role").unionByName(
                registered
            )
        self.registered = registered
        promotions = posts(db.form_post, "promotion", "promotion").select("seq", "username")
        names = registered.select("username").withColumn("_known", F.lit(True))
        self.promotions = promotions.join(names, "username", "left").select(
            "seq", "username", F.col("_known").isNotNull().alias("found")
        )
        promoted = promotions.select("username").distinct().withColumn("_promoted", F.lit(True))
        self.accounts = registered.join(promoted, "username", "left").select(
            "username",
            "fullname",
            "email",
            F.when(F.col("_promoted"), F.lit(ADMIN)).otherwise(F.col("role")).alias("role"),
        )


def register_accounts(db: League) -> DataFrame:
    """Per sign-up post: whether it was accepted and why not."""
    return AccountStore(db).signups


def promote_accounts(db: League) -> DataFrame:
    """Per promotion post: whether its username names an account."""
    return AccountStore(db).promotions


def directory(accounts: DataFrame) -> DataFrame:
    """Accounts with a readable role label and whether they can still be promoted."""
    admin = F.col("role") == ADMIN
    return accounts.select(
        "username",
        "fullname",
        "email",
        F.when(admin, F.lit("Admin")).otherwise(F.lit("User")).alias("role_label"),
        (~F.coalesce(admin, F.lit(False))).alias("can_promote"),
    )


def account_directory(db: League) -> DataFrame:
    """The directory of the store after all sign-ups and promotions."""
    return directory(AccountStore(db).accounts)
