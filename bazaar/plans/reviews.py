"""Product reviews: staging, fact, rating reports, keyword triage, verification.

Reports pre-aggregate reviews per product or per reviewer before joining the
catalog or the customer profiles, so joins see one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import (
    dec,
    exact_ratio,
    flag,
    lit_date,
    matched_words,
    month_start,
    safe_ratio,
    trim_spaces,
    week_start,
)
from bazaar.operators.stats import null_safe_join
from bazaar.plans import silver
from bazaar.plans import sqltext as sql
from bazaar.plans.silver import AS_OF, Date

# Words that flag a review for a response when they appear as whole words.
RESPONSE_KEYWORDS = ("broken", "refund", "terrible")


def stg_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with trimmed title and text, positive flag and text length."""
    text = trim_spaces("review_text")
    return reviews.select(
        "review_id",
        "product_id",
        "customer_id",
        "rating",
        trim_spaces("review_title").alias("review_title"),
        text.alias("review_text"),
        "review_date",
        flag(F.col("rating") >= 4).alias("is_positive_review"),
        F.char_length(text).cast("int").alias("review_length"),
    )


def rating_category(rating: Column) -> Column:
    return (
        F.when(rating.between(1, 2), "Poor")
        .when(rating == 3, "Average")
        .when(rating.between(4, 5), "Good")
    )


def fct_reviews(stg: DataFrame, as_of: Date = AS_OF) -> DataFrame:
    """Staged reviews with age in days and rating category."""
    return stg.select(
        "*",
        F.datediff(lit_date(as_of), F.col("review_date")).cast("int").alias("review_age_days"),
        rating_category(F.col("rating")).alias("rating_category"),
    )


def _rating_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.count_if(F.col("rating") >= 4).alias("positive"),
    )


def rpt_product_ratings(fct: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Per staged product with reviews, plus one group for unknown products."""
    per_product = _rating_stats(fct, ["product_id"])
    products = stg_products.select(
        F.col("product_id").alias("p_id"), "product_name", "product_category", "brand"
    )
    joined = per_product.join(products, F.col("product_id") == F.col("p_id"), "left")
    merged = joined.groupBy(
        F.col("p_id").alias("product_id"), "product_name", "product_category", "brand"
    ).agg(
        F.sum("n").alias("total_reviews"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rating_n").alias("rating_n"),
        F.min("min_rating").alias("min_rating"),
        F.max("max_rating").alias("max_rating"),
        F.sum("positive").alias("positive_review_count"),
    )
    return merged.select(
        "product_id",
        "product_name",
        "product_category",
        "brand",
        "total_reviews",
        F.when(F.col("rating_n") > 0, exact_ratio("rating_sum", "rating_n", 2, scale=0))
        .cast(dec(2))
        .alias("avg_rating"),
        F.col("min_rating").cast("int").alias("min_rating"),
        F.col("max_rating").cast("int").alias("max_rating"),
        "positive_review_count",
        safe_ratio("positive_review_count", "total_reviews", 1, factor=100, scale=0)
        .cast(dec(1))
        .alias("positive_review_pct"),
    )


def top_rated_products(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best products by rounded mean rating, ties by product id.

    ``orderBy().limit()`` plans as a distributed top-k, so only ``k`` rows
    per partition travel; the rank is numbered over those ``k`` rows.
    """
    top = (
        ratings.where(F.col("product_id").isNotNull() & F.col("avg_rating").isNotNull())
        .orderBy(F.col("avg_rating").desc(), F.col("product_id").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("avg_rating").desc(), F.col("product_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rating_rank"),
        "product_id",
        "product_name",
        "total_reviews",
        "avg_rating",
        "positive_review_pct",
    )


def rpt_customer_review_activity(fct: DataFrame, stg_customers: DataFrame, as_of: Date = AS_OF) -> DataFrame:
    """Per reviewer profile: review count, mean rating, dates and reviewer type."""
    per_customer = fct.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_reviews_written"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
        F.min("review_date").alias("first_review_date"),
        F.max("review_date").alias("last_review_date"),
    )
    profiles = stg_customers.select(
        F.col("customer_id").alias("c_id"), "first_name", "last_name", "email"
    ).distinct()
    joined = per_customer.join(profiles, F.col("customer_id") == F.col("c_id"), "left")
    s, n = F.col("rating_sum"), F.col("rating_n")
    reviewer_type = (
        F.when((n > 0) & (s < n * 3), "Harsh Critic")
        .when((n > 0) & (s >= n * 4), "Enthusiastic Reviewer")
        .otherwise("Balanced Reviewer")
    )
    return joined.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "total_reviews_written",
        F.when(n > 0, exact_ratio(s, n, 2, scale=0)).cast(dec(2)).alias("avg_rating_given"),
        "first_review_date",
        "last_review_date",
        F.datediff(lit_date(as_of), F.col("last_review_date")).cast("int").alias("days_since_last_review"),
        reviewer_type.alias("reviewer_type"),
    )


def reviews_needing_response(stg: DataFrame, keywords: tuple[str, ...] = RESPONSE_KEYWORDS) -> DataFrame:
    """Reviews whose title or text holds a keyword as a whole word, any case.

    A plain substring test on the lower-cased text first drops the reviews
    that cannot match, so the whole-word regular expressions only run on the
    few candidates.
    """
    texts = [F.col("review_title"), F.col("review_text")]
    candidate = F.lit(False)
    for text in texts:
        lowered = F.lower(text)
        for word in keywords:
            candidate = candidate | F.coalesce(lowered.contains(word.lower()), F.lit(False))
    matched = matched_words(texts, keywords)
    return (
        stg.where(candidate)
        .select("review_id", "product_id", "customer_id", "rating", "review_date", matched.alias("matched_keywords"))
        .where(F.col("matched_keywords").isNotNull())
    )


def review_velocity(stg: DataFrame) -> DataFrame:
    """Review counts and mean rating per Monday week and per calendar month.

    Each review is expanded to its two periods so both grains come from one
    scan and one aggregation.
    """
    periods = F.explode(
        F.array(
            F.struct(F.lit("week").alias("grain"), week_start("review_date").alias("period_start")),
            F.struct(F.lit("month").alias("grain"), month_start("review_date").alias("period_start")),
        )
    )
    expanded = stg.where(F.col("review_date").isNotNull()).select("rating", periods.alias("p"))
    agg = expanded.groupBy(F.col("p.grain").alias("grain"), F.col("p.period_start").alias("period_start")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
    )
    return agg.select(
        "grain",
        "period_start",
        "review_count",
        F.when(F.col("rating_n") > 0, exact_ratio("rating_sum", "rating_n", 2, scale=0))
        .cast(dec(2))
        .alias("avg_rating"),
    )


def rpt_rating_distribution(stg: DataFrame) -> DataFrame:
    """Reviews at each rating 1 to 5, zero-filled, with share of rated reviews."""
    spark = stg.sparkSession
    levels = spark.range(1, 6).select(F.col("id").cast("int").alias("rating"))
    counts = stg.where(F.col("rating").between(1, 5)).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    filled = levels.join(counts, "rating", "left").select(
        "rating", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("review_count")
    )
    total = F.sum("review_count").over(Window.partitionBy())
    return filled.select(
        "rating",
        "review_count",
        safe_ratio(F.col("review_count"), total, 2, factor=100, scale=0).cast(dec(2)).alias("pct_of_rated"),
    )


def first_purchases(stg_lines: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Earliest non-cancelled order date per (customer, product)."""
    orders = stg_orders.where(~F.col("is_cancelled")).select("order_id", "customer_id", "order_date")
    return (
        stg_lines.select("order_id", "product_id")
        .join(orders, "order_id", "inner")
        .groupBy("customer_id", "product_id")
        .agg(F.min("order_date").alias("first_purchase_date"))
    )


def verified_purchases(stg: DataFrame, stg_lines: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Flag each review whose author bought the product on or before the review."""
    bought = first_purchases(stg_lines, stg_orders)
    joined = stg.select("review_id", "product_id", "customer_id", "review_date").join(
        bought, ["customer_id", "product_id"], "left"
    )
    return joined.select(
        "review_id",
        "product_id",
        "customer_id",
        "review_date",
        flag(F.col("first_purchase_date") <= F.col("review_date")).alias("is_verified_purchase"),
    )


__all__ = [
    "RESPONSE_KEYWORDS",
    "fct_reviews",
    "first_purchases",
    "null_safe_join",
    "rating_category",
    "review_velocity",
    "reviews_needing_response",
    "rpt_customer_review_activity",
    "rpt_product_ratings",
    "rpt_rating_distribution",
    "stg_reviews",
    "top_rated_products",
    "verified_purchases",
]


# ------------------------------------------------------- reference SQL (DuckDB)

STG_REVIEWS_SQL = """
SELECT review_id, product_id, customer_id, rating, trim(review_title, ' ') AS review_title,
       trim(review_text, ' ') AS review_text, review_date, coalesce(rating >= 4, false) AS is_positive_review,
       CAST(length(trim(review_text, ' ')) AS INTEGER) AS review_length
FROM reviews
"""

FCT_REVIEWS_SQL = f"""
SELECT *, CAST(DATE '2025-01-01' - review_date AS INTEGER) AS review_age_days,
       CASE WHEN rating BETWEEN 1 AND 2 THEN 'Poor' WHEN rating = 3 THEN 'Average'
            WHEN rating BETWEEN 4 AND 5 THEN 'Good' END AS rating_category
FROM ({STG_REVIEWS_SQL})
"""

RPT_PRODUCT_RATINGS_SQL = f"""
WITH f AS ({FCT_REVIEWS_SQL}), p AS ({silver.STG_PRODUCTS_SQL})
SELECT p.product_id, p.product_name, p.product_category, p.brand, count(*) AS total_reviews,
       CAST(CASE WHEN count(f.rating) > 0 THEN {sql.rdiv('sum(f.rating)', 'count(f.rating)', 2)} END AS DECIMAL(18,2))
           AS avg_rating,
       min(f.rating) AS min_rating, max(f.rating) AS max_rating, count(CASE WHEN f.rating >= 4 THEN 1 END) AS positive_review_count,
       CAST({sql.rdiv('100 * count(CASE WHEN f.rating >= 4 THEN 1 END)', 'count(*)', 1)} AS DECIMAL(18,1)) AS positive_review_pct
FROM f LEFT JOIN p ON f.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.product_category, p.brand
"""

TOP_RATED_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, product_id) AS INTEGER) AS rating_rank, product_id,
       product_name, total_reviews, avg_rating, positive_review_pct
FROM ({RPT_PRODUCT_RATINGS_SQL})
WHERE product_id IS NOT NULL AND avg_rating IS NOT NULL
ORDER BY avg_rating DESC, product_id
LIMIT 10
"""

RPT_CUSTOMER_REVIEW_ACTIVITY_SQL = f"""
WITH f AS ({FCT_REVIEWS_SQL}), c AS ({silver.STG_CUSTOMERS_SQL}),
a AS (SELECT customer_id, count(*) AS n, sum(rating) AS rs, count(rating) AS rn, min(review_date) AS fd,
             max(review_date) AS ld FROM f GROUP BY customer_id),
prof AS (SELECT DISTINCT customer_id, first_name, last_name, email FROM c)
SELECT a.customer_id, prof.first_name, prof.last_name, prof.email, a.n AS total_reviews_written,
       CAST(CASE WHEN rn > 0 THEN {sql.rdiv('rs', 'rn', 2)} END AS DECIMAL(18,2)) AS avg_rating_given,
       fd AS first_review_date, ld AS last_review_date,
       CAST(DATE '2025-01-01' - ld AS INTEGER) AS days_since_last_review,
       CASE WHEN rn > 0 AND rs < 3 * rn THEN 'Harsh Critic' WHEN rn > 0 AND rs >= 4 * rn THEN 'Enthusiastic Reviewer'
            ELSE 'Balanced Reviewer' END AS reviewer_type
FROM a LEFT JOIN prof ON a.customer_id = prof.customer_id
"""

def _hit_sql(word: str) -> str:
    pattern = "(?i)(^|[^\\pL\\p{Nd}_])" + word + "([^\\pL\\p{Nd}_]|$)"
    return (
        f"(coalesce(regexp_matches(review_title, '{pattern}'), false)"
        f" OR coalesce(regexp_matches(review_text, '{pattern}'), false))"
    )


REVIEWS_NEEDING_RESPONSE_SQL = f"""
SELECT review_id, product_id, customer_id, rating, review_date, kw AS matched_keywords
FROM (SELECT *, array_to_string(list_filter([
          CASE WHEN {_hit_sql('broken')} THEN 'broken' END,
          CASE WHEN {_hit_sql('refund')} THEN 'refund' END,
          CASE WHEN {_hit_sql('terrible')} THEN 'terrible' END], lambda x: x IS NOT NULL), ',') AS kw
      FROM ({STG_REVIEWS_SQL}))
WHERE kw <> ''
"""

REVIEW_VELOCITY_SQL = f"""
WITH r AS (SELECT * FROM ({STG_REVIEWS_SQL}) WHERE review_date IS NOT NULL),
u AS (SELECT 'week' AS grain, CAST(date_trunc('week', review_date) AS DATE) AS period_start, rating FROM r
      UNION ALL
      SELECT 'month', CAST(date_trunc('month', review_date) AS DATE), rating FROM r)
SELECT grain, period_start, count(*) AS review_count,
       CAST(CASE WHEN count(rating) > 0 THEN {sql.rdiv('sum(rating)', 'count(rating)', 2)} END AS DECIMAL(18,2))
           AS avg_rating
FROM u GROUP BY grain, period_start
"""

RPT_RATING_DISTRIBUTION_SQL = f"""
WITH r AS ({STG_REVIEWS_SQL}),
lv AS (SELECT CAST(x AS INTEGER) AS rating FROM range(1, 6) t(x)),
c AS (SELECT rating, count(*) AS n FROM r WHERE rating BETWEEN 1 AND 5 GROUP BY rating),
t AS (SELECT coalesce(sum(n), 0) AS total FROM c)
SELECT lv.rating, coalesce(c.n, 0) AS review_count,
       CAST(CASE WHEN t.total > 0 THEN {sql.rdiv('100 * coalesce(c.n, 0)', 't.total', 2)} ELSE 0 END AS DECIMAL(18,2))
           AS pct_of_rated
FROM lv LEFT JOIN c ON lv.rating = c.rating CROSS JOIN t
"""

VERIFIED_PURCHASES_SQL = f"""
WITH r AS ({STG_REVIEWS_SQL}), li AS ({silver.STG_ORDER_ITEMS_SQL}), o AS ({silver.STG_ORDERS_SQL})
SELECT r.review_id, r.product_id, r.customer_id, r.review_date,
       EXISTS (SELECT 1 FROM li JOIN o ON li.order_id = o.order_id
               WHERE li.product_id = r.product_id AND o.customer_id = r.customer_id AND NOT o.is_cancelled
                 AND o.order_date <= r.review_date) AS is_verified_purchase
FROM r
"""

CHECK_UNIQUE_COMBINATION_SQL = f"""
SELECT product_id, customer_id, count(*) AS review_rows FROM ({STG_REVIEWS_SQL})
GROUP BY product_id, customer_id HAVING count(*) > 1
"""
