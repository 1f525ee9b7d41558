"""Operators that prepare web text for training language models.

Each module holds one operator with a general interface and, beside it, a job
of (session, folder of tables) that applies it to a whole table.
"""
