"""Relational building blocks shared by the plans: players and names, the two
sides of a match, ranking and top-k, ordered rule chains, form posts and
numbering in a global order."""
