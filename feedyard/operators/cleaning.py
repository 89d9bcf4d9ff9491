"""The three cleaners: raw feed records (all text) to typed tables.

Each cleaner is one ``select`` of built-in expressions, keeps every input row
and can carry extra columns (``keep``) such as topic partition and offset.
The same functions clean batch reads and streaming reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.feeds import FEEDS, GEO, PIN, USER, Feed
from feedyard.functions.columns import (
    blank_to_null, coordinate_pair, full_name, parse_count, parse_timestamp,
    placeholder_to_null, strip_text, to_int, to_long,
)


def _fields(feed: Feed) -> dict[str, Column]:
    """Each wire field with ``""`` turned into NULL, then its placeholder into NULL."""
    out = {}
    for name in feed.fields:
        c = blank_to_null(F.col(name))
        if name in feed.placeholders:
            c = placeholder_to_null(c, feed.placeholders[name])
        out[name] = c
    return out


def _keep(keep: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in keep]


def clean_pin(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Posts: blanks and placeholders to NULL, counts expanded, save prefix removed.

    ``downloaded`` is dropped; ``index`` becomes the BIGINT key ``ind``.
    """
    f = _fields(PIN)
    return raw.select(
        *_keep(keep),
        to_long(f["index"]).alias("ind"),
        f["unique_id"].alias("unique_id"),
        f["title"].alias("title"),
        f["description"].alias("description"),
        parse_count(f["follower_count"]).alias("follower_count"),
        f["poster_name"].alias("poster_name"),
        f["tag_list"].alias("tag_list"),
        f["is_image_or_video"].alias("is_image_or_video"),
        f["image_src"].alias("image_src"),
        strip_text(f["save_location"]).alias("save_location"),
        f["category"].alias("category"),
    )


def clean_geo(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Locations: coordinate pair of doubles and the post time parsed as UTC."""
    f = _fields(GEO)
    return raw.select(
        *_keep(keep),
        to_long(f["ind"]).alias("ind"),
        f["country"].alias("country"),
        coordinate_pair(f["latitude"], f["longitude"]).alias("coordinates"),
        parse_timestamp(f["timestamp"]).alias("timestamp"),
    )


def clean_user(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Users: display name from both name parts, 32-bit age and parsed join time."""
    f = _fields(USER)
    return raw.select(
        *_keep(keep),
        to_long(f["ind"]).alias("ind"),
        full_name(f["first_name"], f["last_name"]).alias("user_name"),
        to_int(f["age"]).alias("age"),
        parse_timestamp(f["date_joined"]).alias("date_joined"),
    )


CLEANERS = {"pin": clean_pin, "geo": clean_geo, "user": clean_user}


def clean_feed(raw: DataFrame, feed: Feed | str, keep: Sequence[str] = ()) -> DataFrame:
    name = feed if isinstance(feed, str) else feed.name
    FEEDS[name]  # unknown feed names fail here
    return CLEANERS[name](raw, keep)
