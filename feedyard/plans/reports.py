"""The reports: category popularity, most-followed posters, sign-ups and medians.

Inputs are the clean tables.  Reports over joined feeds count every pair of
rows sharing a non-NULL ``ind`` (m and n copies give m*n), but compute it from
per-key counts (:func:`~feedyard.operators.joins.pair_counts`) so repeated or
hot keys never expand into m*n rows.  NULL group keys form their own groups.
Each report ends with the sort order its readers expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.functions.columns import age_group, utc_year
from feedyard.operators.joins import pair_counts
from feedyard.operators.quantiles import weighted_lower_median
from feedyard.operators.ranking import numbered, top_k, top_per_group


def _counted_categories(pairs: DataFrame, group: str) -> DataFrame:
    """Joined rows with a non-NULL category per ``(group, category)``."""
    counted = F.when(F.col("category").isNotNull(), F.col("pairs")).otherwise(F.lit(0))
    return pairs.groupBy(group, "category").agg(F.sum(counted).cast("bigint").alias("category_count"))


def _with_user_groups(user: DataFrame) -> DataFrame:
    return user.select("ind", age_group(F.col("age")).alias("age_group"),
                       utc_year(F.col("date_joined")).alias("year_joined"))


# Posts and locations -------------------------------------------------------

def category_counts_by_country(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Posts per country and category (a NULL-category group counts 0); by country."""
    pairs = pair_counts(pin, ["category"], geo, ["country"])
    return (_counted_categories(pairs, "country")
            .select("country", "category", "category_count")
            .orderBy(F.col("country").asc_nulls_first(), F.col("category").asc_nulls_first()))


def category_maxima_by_country(counts: DataFrame) -> DataFrame:
    """Per country the greatest category name and, independently, the greatest count."""
    return (counts.groupBy("country")
                  .agg(F.max("category").alias("category"),
                       F.max("category_count").alias("category_count"))
                  .orderBy(F.col("country").asc_nulls_first()))


def top_category_by_country(counts: DataFrame) -> DataFrame:
    """The most posted categories of each country, ties kept; by country, category."""
    return (top_per_group(counts, ["country"], "category_count")
            .select("country", "category", "category_count")
            .orderBy(F.col("country").asc_nulls_first(), F.col("category").asc_nulls_first()))


def category_counts_by_year(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Posts per post year and category; by category."""
    years = geo.select("ind", utc_year(F.col("timestamp")).alias("post_year"))
    pairs = pair_counts(pin, ["category"], years, ["post_year"])
    return (_counted_categories(pairs, "post_year")
            .select("post_year", "category", "category_count")
            .orderBy(F.col("category").asc_nulls_first(), F.col("post_year").asc_nulls_first()))


def top_category_by_year(counts: DataFrame) -> DataFrame:
    """The most posted categories of each post year, ties kept; by year, NULL first."""
    return (top_per_group(counts, ["post_year"], "category_count")
            .select("post_year", "category", "category_count")
            .orderBy(F.col("post_year").asc_nulls_first(), F.col("category").asc_nulls_first()))


def poster_followers_by_country(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Each poster's largest follower count per country; by country.

    Copies of a key do not change a maximum, so each side is reduced to its
    distinct values per key before the join.
    """
    posters = (pin.where(F.col("ind").isNotNull())
                  .groupBy("ind", "poster_name")
                  .agg(F.max("follower_count").alias("follower_count")))
    countries = geo.where(F.col("ind").isNotNull()).select("ind", "country").distinct()
    return (posters.join(countries, "ind")
                   .groupBy("country", "poster_name")
                   .agg(F.max("follower_count").alias("follower_count"))
                   .orderBy(F.col("country").asc_nulls_first(),
                            F.col("poster_name").asc_nulls_first()))


def top_poster_by_country(followers: DataFrame) -> DataFrame:
    """The most followed posters of each country, ties kept; NULL counts never win."""
    return (top_per_group(followers, ["country"], "follower_count")
            .select("country", "poster_name", "follower_count")
            .orderBy(F.col("country").asc_nulls_first(), F.col("poster_name").asc_nulls_first()))


def _follower_order():
    """Most followers first (NULL last); ties by country, then poster, NULL last."""
    return (F.col("follower_count").desc_nulls_last(), F.col("country").asc_nulls_last(),
            F.col("poster_name").asc_nulls_last())


def top_poster_overall(followers: DataFrame) -> DataFrame:
    """The single most followed poster and country; ties to the smaller country, then name."""
    return top_k(followers, _follower_order(), 1).select("country", "poster_name", "follower_count")


def top_k_posters_by_followers(followers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most followed poster-country pairs, numbered from 1."""
    best = top_k(followers, _follower_order(), k)
    return (numbered(best, _follower_order())
            .select(F.col("position").cast("int").alias("position"), "country", "poster_name",
                    "follower_count")
            .orderBy("position"))


# Posts and users -------------------------------------------------------------

def category_counts_by_age_group(pin: DataFrame, user: DataFrame) -> DataFrame:
    """Posts per user age group and category; by category."""
    groups = user.select("ind", age_group(F.col("age")).alias("age_group"))
    pairs = pair_counts(pin, ["category"], groups, ["age_group"])
    return (_counted_categories(pairs, "age_group")
            .select("age_group", "category", "category_count")
            .orderBy(F.col("category").asc_nulls_first(), F.col("age_group").asc_nulls_first()))


def top_category_by_age_group(counts: DataFrame) -> DataFrame:
    """The most posted categories of each age group, ties kept; by age group."""
    return (top_per_group(counts, ["age_group"], "category_count")
            .select("age_group", "category", "category_count")
            .orderBy(F.col("age_group").asc_nulls_first(), F.col("category").asc_nulls_first()))


def _median_followers(pin: DataFrame, user: DataFrame, keys: list[str]) -> DataFrame:
    pairs = pair_counts(pin, ["follower_count"], _with_user_groups(user), keys)
    return weighted_lower_median(pairs, keys, "follower_count", "pairs", "median_follower_count")


def median_followers_by_age_group(pin: DataFrame, user: DataFrame) -> DataFrame:
    """Lower median follower count per age group over joined rows; by age group.

    Computed exactly from the weighted value distribution, so it also meets
    any rank-error bound of an approximate median; memory per group is its
    distinct follower counts.
    """
    return (_median_followers(pin, user, ["age_group"])
            .orderBy(F.col("age_group").asc_nulls_first()))


def median_followers_by_join_year(pin: DataFrame, user: DataFrame) -> DataFrame:
    """Lower median follower count per user join year over joined rows; by year."""
    return (_median_followers(pin, user, ["year_joined"])
            .orderBy(F.col("year_joined").asc_nulls_first()))


def median_followers_by_age_group_and_join_year(pin: DataFrame, user: DataFrame) -> DataFrame:
    """Lower median follower count per age group and join year; by both."""
    return (_median_followers(pin, user, ["age_group", "year_joined"])
            .orderBy(F.col("age_group").asc_nulls_first(), F.col("year_joined").asc_nulls_first()))


# Users -----------------------------------------------------------------------

def users_joined_by_year(user: DataFrame) -> DataFrame:
    """User rows with a non-NULL key per join year, repeats counted; by year."""
    return (user.select(utc_year(F.col("date_joined")).alias("year_joined"), "ind")
                .groupBy("year_joined").agg(F.count("ind").alias("number_users_joined"))
                .orderBy(F.col("year_joined").asc_nulls_first()))


# Names of the reports the scheduled batch run produces, in run order.
REPORTS = (
    "category_counts_by_country", "category_maxima_by_country", "top_category_by_country",
    "category_counts_by_year", "top_category_by_year", "poster_followers_by_country",
    "top_poster_by_country", "top_poster_overall", "category_counts_by_age_group",
    "top_category_by_age_group", "median_followers_by_age_group", "users_joined_by_year",
    "median_followers_by_join_year", "median_followers_by_age_group_and_join_year",
)


# Shared pair tables for the batch run -----------------------------------------

GEO_PAIR_COLUMNS = ("category", "poster_name", "follower_count")
USER_PAIR_COLUMNS = ("category", "follower_count")


def posts_geo_pairs(pin: DataFrame, geo: DataFrame) -> DataFrame:
    """Joined post-location row counts per key and every value the reports group on."""
    places = geo.select("ind", "country", utc_year(F.col("timestamp")).alias("post_year"))
    return pair_counts(pin, GEO_PAIR_COLUMNS, places, ["country", "post_year"])


def posts_user_pairs(pin: DataFrame, user: DataFrame) -> DataFrame:
    """Joined post-user row counts per key and every value the reports group on."""
    return pair_counts(pin, USER_PAIR_COLUMNS, _with_user_groups(user), ["age_group", "year_joined"])


def reports_from_pairs(geo_pairs: DataFrame, user_pairs: DataFrame,
                       user: DataFrame) -> dict[str, DataFrame]:
    """Every report of the scheduled batch run from the two shared pair tables.

    Each report is one aggregation over a stored pair table, so the feeds are
    joined twice in total rather than once per report.
    """
    by_country = (_counted_categories(geo_pairs, "country")
                  .select("country", "category", "category_count")
                  .orderBy(F.col("country").asc_nulls_first(), F.col("category").asc_nulls_first()))
    by_year = (_counted_categories(geo_pairs, "post_year")
               .select("post_year", "category", "category_count")
               .orderBy(F.col("category").asc_nulls_first(), F.col("post_year").asc_nulls_first()))
    followers = (geo_pairs.groupBy("country", "poster_name")
                 .agg(F.max("follower_count").alias("follower_count"))
                 .orderBy(F.col("country").asc_nulls_first(), F.col("poster_name").asc_nulls_first()))
    by_age = (_counted_categories(user_pairs, "age_group")
              .select("age_group", "category", "category_count")
              .orderBy(F.col("category").asc_nulls_first(), F.col("age_group").asc_nulls_first()))

    def median(keys: list[str]) -> DataFrame:
        out = weighted_lower_median(user_pairs, keys, "follower_count", "pairs",
                                    "median_follower_count")
        return out.orderBy(*[F.col(k).asc_nulls_first() for k in keys])

    return {
        "category_counts_by_country": by_country,
        "category_maxima_by_country": category_maxima_by_country(by_country),
        "top_category_by_country": top_category_by_country(by_country),
        "category_counts_by_year": by_year,
        "top_category_by_year": top_category_by_year(by_year),
        "poster_followers_by_country": followers,
        "top_poster_by_country": top_poster_by_country(followers),
        "top_poster_overall": top_poster_overall(followers),
        "category_counts_by_age_group": by_age,
        "top_category_by_age_group": top_category_by_age_group(by_age),
        "median_followers_by_age_group": median(["age_group"]),
        "users_joined_by_year": users_joined_by_year(user),
        "median_followers_by_join_year": median(["year_joined"]),
        "median_followers_by_age_group_and_join_year": median(["age_group", "year_joined"]),
    }


def all_reports(pin: DataFrame, geo: DataFrame, user: DataFrame) -> dict[str, DataFrame]:
    """Every report of the scheduled batch run, keyed by name, from clean tables."""
    return reports_from_pairs(posts_geo_pairs(pin, geo), posts_user_pairs(pin, user), user)
