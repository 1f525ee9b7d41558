"""Form posts: the submissions a maintenance job applies, one form per job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def posts(form_post: DataFrame, forms: str | list[str], payload: str) -> DataFrame:
    """Posts of the given form(s), one row per ``seq``, with the payload struct flattened.

    Rows sharing a ``seq`` are replays of one post, so they count once. The
    result carries ``seq``, ``posted_at``, ``form`` and the payload's fields.
    """
    forms = [forms] if isinstance(forms, str) else list(forms)
    return (
        form_post.filter(F.col("form").isin(forms))
        .select("seq", "posted_at", "form", f"{payload}.*")
        .dropDuplicates(["seq"])
    )
