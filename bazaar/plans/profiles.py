"""Customer profiles over time, and profiles that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import digits_only, lit_date, surrogate_key, trim_spaces
from bazaar.operators.graph import linked_groups, star_links
from bazaar.plans.silver import STG_CUSTOMERS_SQL

FIRST_DAY, LAST_DAY = "1900-01-01", "9999-12-31"
PROFILE_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "phone_clean",
    "date_of_birth",
    "created_at",
    "customer_lifetime_value",
    "acquisition_channel",
)


def dim_customer_history(stg_customers: DataFrame) -> DataFrame:
    """Type-2 history: one validity interval for each state of a customer's profile.

    The last version of a day counts for that day, and a version without ``updated_at`` is the oldest.  Versions that
    change nothing extend the interval before them.  Exports are reduced to one a day before a customer's versions are
    put in order, so the number of copies of a profile doesn't matter.
    """
    valid_from = F.coalesce(F.col("updated_at").cast("date"), lit_date(FIRST_DAY)).alias("valid_from")
    version = F.struct(F.col("updated_at").isNotNull(), "updated_at", F.struct(*PROFILE_COLUMNS).alias("profile"))
    days = stg_customers.groupBy("customer_id", valid_from).agg(F.max(version)["profile"].alias("profile"))
    in_order = Window.partitionBy("customer_id").orderBy("valid_from")
    changed = days.withColumn("before", F.lag("profile").over(in_order)).where(~F.col("profile").eqNullSafe(F.col("before")))
    following = F.lead("valid_from").over(in_order)
    return changed.withColumn("next_from", following).select(
        surrogate_key(F.col("customer_id"), F.col("valid_from")).alias("customer_sk"),
        "customer_id",
        "profile.*",
        "valid_from",
        F.coalesce(F.date_sub("next_from", 1), lit_date(LAST_DAY)).alias("valid_to"),
        F.col("next_from").isNull().alias("is_current"),
    )


def customer_identities(customers: DataFrame) -> DataFrame:
    """Customers that share an email or phone, directly or through others, under their smallest id.

    All versions of a profile count.  A placeholder that very many profiles hold links them all.
    """
    values = F.array(
        F.concat(F.lit("email "), F.nullif(F.lower(trim_spaces("email")), F.lit(""))),
        F.concat(F.lit("phone "), F.nullif(digits_only("phone"), F.lit(""))),
    )
    contacts = customers.select("customer_id", F.explode(values).alias("contact"))
    groups = linked_groups(star_links(contacts, "customer_id", "contact"))
    known = customers.select("customer_id").distinct().join(groups, F.col("customer_id") == F.col("member"), "left")
    identities = known.select("customer_id", F.coalesce("group", "customer_id").alias("identity_id"))
    sizes = identities.groupBy("identity_id").agg(F.count("*").alias("profile_count"))
    return identities.join(sizes, "identity_id").select("customer_id", "identity_id", "profile_count")


DIM_CUSTOMER_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT customer_id, {', '.join(PROFILE_COLUMNS)}, updated_at,
                  coalesce(CAST(updated_at AS DATE), DATE '{FIRST_DAY}') AS valid_from FROM ({STG_CUSTOMERS_SQL})),
d AS (SELECT *, struct_pack({', '.join(f'{c} := {c}' for c in PROFILE_COLUMNS)}) AS profile FROM v
      QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY updated_at DESC NULLS LAST) = 1),
c AS (SELECT * FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
      QUALIFY row_number() OVER w = 1 OR profile IS DISTINCT FROM lag(profile) OVER w),
n AS (SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS next_from FROM c)
SELECT md5(customer_id || '-' || strftime(valid_from, '%Y-%m-%d')) AS customer_sk, customer_id, {', '.join(PROFILE_COLUMNS)},
       valid_from, coalesce(CAST(next_from - INTERVAL 1 DAY AS DATE), DATE '{LAST_DAY}') AS valid_to, next_from IS NULL AS is_current
FROM n
"""

CUSTOMER_IDENTITIES_SQL = """
WITH RECURSIVE contacts AS (
  SELECT DISTINCT customer_id, 'email ' || lower(trim(email, ' ')) AS contact FROM raw_customers WHERE trim(email, ' ') <> ''
  UNION SELECT customer_id, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g') FROM raw_customers
  WHERE regexp_replace(phone, '[^0-9]', '', 'g') <> ''),
reached AS (
  SELECT DISTINCT customer_id, customer_id AS other FROM raw_customers
  UNION SELECT r.customer_id, b.customer_id FROM reached r
  JOIN contacts a ON a.customer_id = r.other JOIN contacts b ON b.contact = a.contact)
SELECT customer_id, min(other) AS identity_id, count(*) AS profile_count FROM reached GROUP BY customer_id
"""
