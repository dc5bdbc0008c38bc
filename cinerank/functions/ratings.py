"""Rating validity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The valid rating values: half stars from 0.5 to 5.0.
HALF_STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def is_half_star(rating: Column) -> Column:
    """True when ``rating`` is one of the ten half-star values (null stays null)."""
    return rating.isin(HALF_STARS)


def valid_row_filter(user_id: Column, movie_id: Column, rating: Column) -> Column:
    """Both ids present and the rating a half-star value, as a filter.

    Plain null checks and an IN list, so the Parquet reader gets them as
    pushed filters and skips row groups.
    """
    return user_id.isNotNull() & movie_id.isNotNull() & rating.isNotNull() & is_half_star(rating)


def is_valid_rating_row(user_id: Column, movie_id: Column, rating: Column) -> Column:
    """Both ids present and the rating a half-star value; never null (for use as a value)."""
    return F.coalesce(valid_row_filter(user_id, movie_id, rating), F.lit(False))
