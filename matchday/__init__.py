"""matchday: tournament analytics on Spark.

League tables, fixtures, leaderboards, squads, discipline records, match
timelines and reminder lists for every competition at once, plus the table
maintenance jobs (results, registrations, join requests, accounts) in batch
and as Structured Streaming queries.
"""

__version__ = "0.1.0"
