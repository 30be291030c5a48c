"""View, like and CTR expressions. Action matching is case- and whitespace-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_view() -> Column:
    """Return whether a feed row is a view."""
    return F.col("action") == "view"


def is_like() -> Column:
    """Return whether a feed row is a like."""
    return F.col("action") == "like"


def count_views() -> Column:
    """Return an aggregate expression that counts views."""
    return F.count_if(is_view())


def count_likes() -> Column:
    """Return an aggregate expression that counts likes."""
    return F.count_if(is_like())


def pooled_ctr(condition: Column | None = None) -> Column:
    """Return an aggregate of total ``likes`` over total ``views``, null if there are no views.

    This is a ratio of sums, so active users carry more weight than in a mean of per-user CTRs.
    """
    likes, views = F.col("likes"), F.col("views")
    if condition is not None:
        likes = F.when(condition, likes)
        views = F.when(condition, views)
    return F.try_divide(F.sum(likes), F.sum(views))


def smoothed_ctr(overall_ctr: Column, strength: float) -> Column:
    """Return a user's CTR, smoothed toward ``overall_ctr`` with ``strength`` pseudo-views."""
    return F.try_divide(
        F.col("likes") + strength * overall_ctr, F.col("views") + strength
    )


def linearized_likes(control_ctr: Column) -> Column:
    """Return a user's likes minus those expected at ``control_ctr`` (Budylin et al. 2018)."""
    return F.col("likes") - control_ctr * F.col("views")
