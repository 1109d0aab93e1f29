"""Reference SQL (DuckDB dialect) stating what the jobs in :mod:`tidemark.jobs` return.

Each constant is a self-contained query over the delivery histories registered as
views ``raw_orders``, ``raw_customers``, ``raw_order_items``, ``raw_payments``,
``raw_reviews``, ``raw_products``, ``raw_sellers`` and ``raw_geolocation``.  The
tests run these in DuckDB and compare them with the Spark jobs row for row.  They
are written independently of the Spark code (plain SQL: window ranking, NOT EXISTS,
COUNT DISTINCT), so agreement means two formulations give one answer.

Money and coordinates are summed as DOUBLE, so totals agree up to rounding.
"""

from __future__ import annotations

from collections.abc import Callable

# ---------------------------------------------------------------- parse grammars


def _int(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END)"


def _dbl(c: str) -> str:
    v = f"TRY_CAST(trim({c}) AS DOUBLE)"
    return (
        f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite({v}) THEN {v} END)"
    )


def _ts(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END)"
    )


def _trunc_int(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+([.][0-9]+)?') "
        f"THEN TRY_CAST(regexp_extract(trim({c}), '^([+-]?[0-9]+)', 1) AS INTEGER) END)"
    )


def _bad(c: str, parsed: str) -> str:
    return f"({c} IS NOT NULL AND {parsed} IS NULL)"


def _money_sum(x: str) -> str:
    return f"SUM({x})"


def _money_mean(x: str) -> str:
    return f"AVG({x})"


LINEAGE = "ingestion_timestamp, ingestion_date, batch_id, source_file"

# ---------------------------------------------------------------- typed histories

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def _typed_orders(time: Callable[[str], str]) -> str:
    return f"""
SELECT order_id, customer_id, order_status,
       {", ".join(f"{time(c)} AS {c}" for c in ORDER_TIMES)},
       {LINEAGE},
       ({" OR ".join(_bad(c, time(c)) for c in ORDER_TIMES)}) AS corrupt
FROM raw_orders
"""


TYPED_ORDERS = _typed_orders(_ts)

TYPED_ITEMS = f"""
SELECT order_id, {_int("order_item_id")} AS order_item_id, product_id, seller_id,
       {_ts("shipping_limit_date")} AS shipping_limit_date,
       {_dbl("price")} AS price, {_dbl("freight_value")} AS freight_value,
       {LINEAGE},
       ({_bad("order_item_id", _int("order_item_id"))} OR {_bad("shipping_limit_date", _ts("shipping_limit_date"))}
        OR {_bad("price", _dbl("price"))} OR {_bad("freight_value", _dbl("freight_value"))}) AS corrupt
FROM raw_order_items
"""

TYPED_PAYMENTS = f"""
SELECT order_id, {_int("payment_sequential")} AS payment_sequential, payment_type,
       {_int("payment_installments")} AS payment_installments, {_dbl("payment_value")} AS payment_value,
       {LINEAGE},
       ({_bad("payment_sequential", _int("payment_sequential"))}
        OR {_bad("payment_installments", _int("payment_installments"))}
        OR {_bad("payment_value", _dbl("payment_value"))}) AS corrupt
FROM raw_payments
"""

TYPED_REVIEWS = f"""
SELECT review_id, order_id, {_int("review_score")} AS review_score, review_comment_title, review_comment_message,
       {_ts("review_creation_date")} AS review_creation_date, {_ts("review_answer_timestamp")} AS review_answer_timestamp,
       {LINEAGE},
       ({_bad("review_score", _int("review_score"))} OR {_bad("review_creation_date", _ts("review_creation_date"))}
        OR {_bad("review_answer_timestamp", _ts("review_answer_timestamp"))}) AS corrupt
FROM raw_reviews
"""

TYPED_PRODUCTS = f"""
SELECT product_id, product_category_name,
       {", ".join(f"{_int(c)} AS {c}" for c in PRODUCT_MEASURES)},
       {LINEAGE},
       ({" OR ".join(_bad(c, _int(c)) for c in PRODUCT_MEASURES)}) AS corrupt
FROM raw_products
"""

TYPED_GEOLOCATION = f"""
SELECT geolocation_zip_code_prefix, {_dbl("geolocation_lat")} AS geolocation_lat,
       {_dbl("geolocation_lng")} AS geolocation_lng, geolocation_city, geolocation_state,
       {LINEAGE},
       ({_bad("geolocation_lat", _dbl("geolocation_lat"))} OR {_bad("geolocation_lng", _dbl("geolocation_lng"))}) AS corrupt
FROM raw_geolocation
"""

# Validity of a parsed row, per table.
ORDERS_VALID = (
    "order_id IS NOT NULL AND customer_id IS NOT NULL AND (order_delivered_customer_date IS NULL "
    "OR coalesce(order_delivered_customer_date >= order_purchase_timestamp, false))"
)
ITEMS_VALID = (
    "order_id IS NOT NULL AND product_id IS NOT NULL AND coalesce(price > 0, false) "
    "AND coalesce(freight_value >= 0, false)"
)
PAYMENTS_VALID = "coalesce(payment_value > 0, false) AND coalesce(payment_installments >= 1, false)"
REVIEWS_VALID = "order_id IS NOT NULL AND review_score IS NOT NULL"
GEOLOCATION_VALID = (
    "coalesce(geolocation_lat BETWEEN -90 AND 90, false) AND coalesce(geolocation_lng BETWEEN -180 AND 180, false)"
)


def _latest(source: str, key: str, ties: str, columns: str) -> str:
    return f"""
SELECT {columns} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key}
           ORDER BY ingestion_date DESC, batch_id DESC, {ties}) AS rn
  FROM ({source})
) WHERE rn = 1
"""


def _asc(*columns: str) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in columns)


# ---------------------------------------------------------------- silver


def _silver_orders(typed: str) -> str:
    return _latest(
        f"""SELECT *, (order_status = 'delivered') AND order_delivered_customer_date IS NULL AS is_delivery_date_missing
        FROM ({typed}) WHERE NOT corrupt AND {ORDERS_VALID}""",
        "order_id",
        _asc("customer_id", "order_status", *ORDER_TIMES, "is_delivery_date_missing", "ingestion_timestamp"),
        f"order_id, customer_id, order_status, {', '.join(ORDER_TIMES)}, is_delivery_date_missing, ingestion_timestamp",
    )


SILVER_ORDERS_SQL = _silver_orders(TYPED_ORDERS)

SILVER_CUSTOMERS_SQL = _latest(
    """SELECT customer_id, customer_unique_id, customer_zip_code_prefix, lower(customer_city) AS customer_city,
              upper(customer_state) AS customer_state, ingestion_timestamp, ingestion_date, batch_id
       FROM raw_customers""",
    "customer_id",
    _asc("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state", "ingestion_timestamp"),
    "customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, ingestion_timestamp",
)

SILVER_SELLERS_SQL = _latest(
    """SELECT seller_id, seller_zip_code_prefix, lower(seller_city) AS seller_city,
              upper(seller_state) AS seller_state, ingestion_timestamp, ingestion_date, batch_id
       FROM raw_sellers""",
    "seller_id",
    _asc("seller_zip_code_prefix", "seller_city", "seller_state", "ingestion_timestamp"),
    "seller_id, seller_zip_code_prefix, seller_city, seller_state, ingestion_timestamp",
)

SILVER_PRODUCTS_SQL = _latest(
    f"""SELECT * REPLACE (coalesce(product_category_name, 'unknown') AS product_category_name)
        FROM ({TYPED_PRODUCTS}) WHERE NOT corrupt""",
    "product_id",
    _asc("product_category_name", *PRODUCT_MEASURES, "ingestion_timestamp"),
    f"product_id, product_category_name, {', '.join(PRODUCT_MEASURES)}, ingestion_timestamp",
)

SILVER_ORDER_ITEMS_SQL = _latest(
    f"SELECT * FROM ({TYPED_ITEMS}) WHERE NOT corrupt AND {ITEMS_VALID}",
    "order_id, order_item_id",
    _asc("product_id", "seller_id", "shipping_limit_date", "price", "freight_value", "ingestion_timestamp"),
    "order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, ingestion_timestamp",
)

SILVER_PAYMENTS_SQL = _latest(
    f"SELECT * FROM ({TYPED_PAYMENTS}) WHERE NOT corrupt AND {PAYMENTS_VALID}",
    "order_id, payment_sequential",
    _asc("payment_type", "payment_installments", "payment_value", "ingestion_timestamp"),
    "order_id, payment_sequential, payment_type, payment_installments, payment_value, ingestion_timestamp",
)

SILVER_REVIEWS_SQL = _latest(
    f"SELECT * FROM ({TYPED_REVIEWS}) WHERE NOT corrupt AND {REVIEWS_VALID}",
    "review_id, order_id",
    _asc(
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
        "ingestion_timestamp",
    ),
    "review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, "
    "review_answer_timestamp, ingestion_timestamp",
)

SILVER_GEOLOCATION_SQL = f"""
SELECT geolocation_zip_code_prefix, {_money_mean("geolocation_lat")} AS geolocation_lat,
       {_money_mean("geolocation_lng")} AS geolocation_lng, geolocation_city, geolocation_state
FROM (
  SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
         lower(geolocation_city) AS geolocation_city, upper(geolocation_state) AS geolocation_state
  FROM ({TYPED_GEOLOCATION}) WHERE NOT corrupt AND {GEOLOCATION_VALID}
)
GROUP BY geolocation_zip_code_prefix, geolocation_city, geolocation_state
"""

SILVER_CTES = f"""
silver_orders AS ({SILVER_ORDERS_SQL}),
silver_customers AS ({SILVER_CUSTOMERS_SQL}),
silver_sellers AS ({SILVER_SELLERS_SQL}),
silver_products AS ({SILVER_PRODUCTS_SQL}),
silver_order_items AS ({SILVER_ORDER_ITEMS_SQL}),
silver_payments AS ({SILVER_PAYMENTS_SQL}),
silver_reviews AS ({SILVER_REVIEWS_SQL})
"""

# ---------------------------------------------------------------- star

STAR_CTES = f"""WITH {SILVER_CTES},
dim_customer AS (SELECT DISTINCT customer_unique_id FROM silver_customers),
dim_product AS (SELECT product_id, product_category_name AS category FROM silver_products),
dim_seller AS (SELECT seller_id, seller_city, seller_state FROM silver_sellers),
dim_location AS (
  SELECT customer_city AS city, customer_state AS state FROM silver_customers
  UNION
  SELECT seller_city, seller_state FROM silver_sellers
),
dim_delivery AS (
  SELECT order_id, order_purchase_timestamp,
         CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER)
           AS delivery_days,
         order_delivered_customer_date, order_approved_at, order_delivered_carrier_date,
         order_estimated_delivery_date, is_delivery_date_missing
  FROM silver_orders WHERE order_status = 'delivered'
),
dim_reviews AS (SELECT order_id, CAST(AVG(review_score) AS DOUBLE) AS review_score FROM silver_reviews GROUP BY order_id),
payments_per_order AS (
  SELECT order_id, {_money_sum("payment_value")} AS payment_value FROM silver_payments GROUP BY order_id
),
orders_enriched AS (
  SELECT o.*, c.customer_unique_id, c.customer_city, c.customer_state
  FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id
),
fact_order_items AS (
  SELECT i.order_id, i.order_item_id, e.order_purchase_timestamp, e.order_status, i.product_id, i.seller_id,
         e.customer_unique_id, e.customer_city, e.customer_state, i.price, i.freight_value
  FROM silver_order_items i JOIN orders_enriched e ON i.order_id = e.order_id
),
fact_orders AS (
  SELECT e.order_id, e.order_purchase_timestamp, e.order_status, e.customer_unique_id, e.customer_city,
         e.customer_state, p.payment_value, r.review_score
  FROM orders_enriched e
  LEFT JOIN payments_per_order p ON e.order_id = p.order_id
  LEFT JOIN dim_reviews r ON e.order_id = r.order_id
),
single_seller_reviews AS (
  SELECT order_id, review_score FROM dim_reviews
  WHERE order_id IN (SELECT order_id FROM fact_order_items GROUP BY order_id HAVING COUNT(DISTINCT seller_id) = 1)
),
single_product_reviews AS (
  SELECT order_id, review_score FROM dim_reviews
  WHERE order_id IN (SELECT order_id FROM fact_order_items GROUP BY order_id HAVING COUNT(DISTINCT product_id) = 1)
),
cohort_assignment AS (
  SELECT order_id, customer_unique_id, first_purchase,
         CAST(date_trunc('month', first_purchase) AS DATE) AS month,
         CAST(12 * (year(order_purchase_timestamp) - year(first_purchase))
              + month(order_purchase_timestamp) - month(first_purchase) AS INTEGER) AS months_passed
  FROM (
    SELECT order_id, customer_unique_id, order_purchase_timestamp,
           min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id) AS first_purchase
    FROM fact_orders
    WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
  )
)
"""


def _from_star(select: str) -> str:
    return STAR_CTES + select


DIM_CUSTOMER_SQL = _from_star("SELECT * FROM dim_customer")
DIM_PRODUCT_SQL = _from_star("SELECT * FROM dim_product")
DIM_SELLER_SQL = _from_star("SELECT * FROM dim_seller")
DIM_LOCATION_SQL = _from_star("SELECT * FROM dim_location")
DIM_DELIVERY_SQL = _from_star("SELECT * FROM dim_delivery")
DIM_REVIEWS_SQL = _from_star("SELECT * FROM dim_reviews")
PAYMENTS_PER_ORDER_SQL = _from_star("SELECT * FROM payments_per_order")
ORDERS_ENRICHED_SQL = _from_star("SELECT * FROM orders_enriched")
FACT_ORDER_ITEMS_SQL = _from_star("SELECT * FROM fact_order_items")
FACT_ORDERS_SQL = _from_star("SELECT * FROM fact_orders")
SINGLE_SELLER_REVIEWS_SQL = _from_star("SELECT * FROM single_seller_reviews")
SINGLE_PRODUCT_REVIEWS_SQL = _from_star("SELECT * FROM single_product_reviews")
COHORT_ASSIGNMENT_SQL = _from_star("SELECT * FROM cohort_assignment")

ORDER_BASKETS_SQL = _from_star(
    """SELECT order_id, COUNT(*) AS items_numb, COUNT(DISTINCT seller_id) AS sellers_per_order
       FROM fact_order_items GROUP BY order_id"""
)

# ---------------------------------------------------------------- marts

MART_SALES_DAILY_SQL = _from_star(
    f"""
SELECT CAST(o.order_purchase_timestamp AS DATE) AS day,
       COUNT(*) AS total_orders,
       COUNT(*) FILTER (WHERE o.order_status = 'delivered') AS orders_delivered,
       {_money_sum("CASE WHEN o.order_status = 'delivered' THEN o.payment_value END")} AS total_payments,
       {_money_mean("CASE WHEN o.order_status = 'delivered' THEN o.payment_value END")} AS avg_payments,
       {_money_mean("o.review_score")} AS avg_review,
       SUM(coalesce(n.items, 0)) / COUNT(*) AS items_per_order
FROM fact_orders o
LEFT JOIN (SELECT order_id, COUNT(*) AS items FROM fact_order_items GROUP BY order_id) n ON o.order_id = n.order_id
GROUP BY CAST(o.order_purchase_timestamp AS DATE)
"""
)

MART_SELLER_METRICS_SQL = _from_star(
    f"""
SELECT i.seller_id,
       COUNT(i.order_item_id) AS items_ordered,
       COUNT(*) FILTER (WHERE i.order_status = 'delivered') AS items_sold,
       coalesce({_money_sum("CASE WHEN i.order_status = 'delivered' THEN i.price END")}, 0.0) AS total_revenue,
       {_money_mean("CASE WHEN i.order_status = 'delivered' THEN i.price END")} AS avg_revenue,
       {_money_mean("s.review_score")} AS avg_review_score,
       100.0 * COUNT(*) FILTER (WHERE i.order_status = 'canceled') / COUNT(*) AS cancellation_rate,
       AVG(d.delivery_days) AS avg_delivery_days
FROM fact_order_items i
LEFT JOIN single_seller_reviews s ON i.order_id = s.order_id
LEFT JOIN dim_delivery d ON i.order_id = d.order_id
GROUP BY i.seller_id
"""
)

MART_PRODUCT_METRICS_SQL = _from_star(
    f"""
SELECT m.*, coalesce(p.category, '') AS category
FROM (
  SELECT i.product_id,
         COUNT(*) AS total_orders,
         100.0 * COUNT(*) FILTER (WHERE i.order_status = 'canceled') / COUNT(*) AS cancelation_rate,
         coalesce({_money_sum("CASE WHEN i.order_status = 'delivered' THEN i.price END")}, 0.0) AS total_revenue,
         {_money_mean("i.price")} AS avg_price,
         {_money_mean("s.review_score")} AS avg_review_score
  FROM fact_order_items i LEFT JOIN single_product_reviews s ON i.order_id = s.order_id
  GROUP BY i.product_id
) m LEFT JOIN dim_product p ON m.product_id = p.product_id
"""
)

MART_CUSTOMER_METRICS_SQL = _from_star(
    f"""
, per_order AS (
  SELECT customer_unique_id, order_id, COUNT(order_item_id) AS items, COUNT(DISTINCT seller_id) AS sellers
  FROM fact_order_items GROUP BY customer_unique_id, order_id
), per_person_items AS (
  SELECT p.customer_unique_id, SUM(p.items) AS total_items, COUNT(*) AS orders_with_items,
         AVG(p.sellers) AS sellers_per_order,
         (SELECT COUNT(DISTINCT f.seller_id) FROM fact_order_items f
          WHERE f.customer_unique_id IS NOT DISTINCT FROM p.customer_unique_id) AS total_sellers
  FROM per_order p GROUP BY p.customer_unique_id
)
SELECT o.customer_unique_id,
       COUNT(*) AS total_orders,
       {_money_sum("o.payment_value")} AS total_spent,
       {_money_mean("o.payment_value")} AS avg_order_value,
       MIN(o.order_purchase_timestamp) AS first_purchase_date,
       MAX(o.order_purchase_timestamp) AS last_purchase_date,
       CAST(date_diff('day', CAST(MIN(o.order_purchase_timestamp) AS DATE), CAST(MAX(o.order_purchase_timestamp) AS DATE))
            AS INTEGER) AS lifetime_days,
       {_money_mean("o.review_score")} AS avg_review_score,
       CAST(coalesce(ANY_VALUE(x.total_items), 0) AS BIGINT) AS total_items,
       coalesce(ANY_VALUE(x.total_items) / ANY_VALUE(x.orders_with_items), 0.0) AS items_per_order,
       CAST(coalesce(ANY_VALUE(x.total_sellers), 0) AS BIGINT) AS total_sellers,
       coalesce(ANY_VALUE(x.sellers_per_order), 0.0) AS sellers_per_order
FROM fact_orders o
LEFT JOIN per_person_items x ON o.customer_unique_id IS NOT DISTINCT FROM x.customer_unique_id
GROUP BY o.customer_unique_id
"""
)

MART_CITY_METRICS_SQL = _from_star(
    f"""
SELECT c.*, CAST(coalesce(s.n, 0) AS BIGINT) AS sellers_in_city
FROM (
  SELECT o.customer_city AS city, o.customer_state AS state,
         COUNT(*) AS total_orders,
         {_money_sum("CASE WHEN o.order_status = 'delivered' THEN o.payment_value END")} AS total_payments,
         {_money_mean("CASE WHEN o.order_status = 'delivered' THEN o.payment_value END")} AS avg_payments,
         COUNT(DISTINCT o.customer_unique_id) AS total_customers,
         {_money_mean("o.review_score")} AS avg_review_score,
         AVG(d.delivery_days) AS avg_delivery_days,
         CAST(quantile_cont(d.delivery_days, 0.5) AS DOUBLE) AS median_delivery_days,
         100.0 * COUNT(*) FILTER (WHERE d.order_id IS NOT NULL
                                  AND d.order_delivered_customer_date > d.order_estimated_delivery_date) / COUNT(*)
           AS late_delivery_rate
  FROM fact_orders o LEFT JOIN dim_delivery d ON o.order_id = d.order_id
  GROUP BY o.customer_city, o.customer_state
) c
LEFT JOIN (SELECT seller_city, seller_state, COUNT(*) AS n FROM dim_seller GROUP BY seller_city, seller_state) s
  ON c.city = s.seller_city AND c.state = s.seller_state
"""
)

MART_COHORT_SQL = _from_star(
    """
, active AS (
  SELECT month, months_passed, COUNT(DISTINCT customer_unique_id) AS active_users
  FROM cohort_assignment GROUP BY month, months_passed
)
SELECT a.month, a.months_passed, a.active_users, z.active_users AS cohort_size,
       100.0 * a.active_users / z.active_users AS retention_rate
FROM active a JOIN active z ON a.month = z.month AND z.months_passed = 0
ORDER BY a.month, a.months_passed
"""
)

# ---------------------------------------------------------------- reports

REPORT_CATEGORY_CANCELLATIONS_SQL = _from_star(
    """
SELECT coalesce(p.category, '') AS category, COUNT(*) AS items,
       COUNT(*) FILTER (WHERE i.order_status = 'canceled') AS canceled_items,
       100.0 * COUNT(*) FILTER (WHERE i.order_status = 'canceled') / COUNT(*) AS cancellation_rate
FROM fact_order_items i LEFT JOIN dim_product p ON i.product_id = p.product_id
GROUP BY coalesce(p.category, '')
"""
)

REPORT_STATE_DELIVERY_SQL = _from_star(
    """
SELECT o.customer_state, COUNT(*) AS delivered_orders, AVG(d.delivery_days) AS avg_delivery_days
FROM fact_orders o JOIN dim_delivery d ON o.order_id = d.order_id
WHERE d.delivery_days IS NOT NULL
GROUP BY o.customer_state
"""
)

REPORT_MONTHLY_ORDERS_SQL = _from_star(
    """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, COUNT(*) AS orders
FROM fact_orders GROUP BY 1
"""
)

# ---------------------------------------------------------------- quality and integrity

_AUDITS = (
    ("orders", "raw_orders", TYPED_ORDERS, ORDERS_VALID, "silver_orders"),
    ("customers", "raw_customers", "SELECT *, false AS corrupt FROM raw_customers", "true", "silver_customers"),
    ("order_items", "raw_order_items", TYPED_ITEMS, ITEMS_VALID, "silver_order_items"),
    ("payments", "raw_payments", TYPED_PAYMENTS, PAYMENTS_VALID, "silver_payments"),
    ("reviews", "raw_reviews", TYPED_REVIEWS, REVIEWS_VALID, "silver_reviews"),
    ("products", "raw_products", TYPED_PRODUCTS, "true", "silver_products"),
    ("sellers", "raw_sellers", "SELECT *, false AS corrupt FROM raw_sellers", "true", "silver_sellers"),
)


def _audit_row(name: str, typed: str, valid: str, kept: str) -> str:
    return f"""
SELECT '{name}' AS table_name, r.n AS rows_read, r.corrupt AS rows_corrupt, r.invalid AS rows_invalid,
       r.n - r.corrupt - r.invalid - k.n AS rows_superseded, k.n AS rows_kept
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE corrupt) AS corrupt,
             COUNT(*) FILTER (WHERE NOT corrupt AND NOT ({valid})) AS invalid
      FROM ({typed})) r,
     (SELECT COUNT(*) AS n FROM {kept}) k
"""


SILVER_AUDIT_SQL = (
    f"WITH {SILVER_CTES}, silver_geolocation AS ({SILVER_GEOLOCATION_SQL})\n"
    + "\nUNION ALL\n".join(_audit_row(n, t, v, k) for n, _, t, v, k in _AUDITS)
    + "\nUNION ALL\n"
    + _audit_row("geolocation", TYPED_GEOLOCATION, GEOLOCATION_VALID, "silver_geolocation")
)

# (table, typed history, [(column, check, failure predicate on parsed rows)]).
_QUALITY_CHECKS = (
    (
        "orders",
        "raw_orders",
        TYPED_ORDERS,
        [(c, "unparsable", _bad(f"r.{c}", _ts(f"r.{c}"))) for c in ORDER_TIMES],
        [
            ("order_id", "null", "order_id IS NULL"),
            ("customer_id", "null", "customer_id IS NULL"),
            (
                "order_delivered_customer_date",
                "chronology",
                "NOT (order_delivered_customer_date IS NULL "
                "OR coalesce(order_delivered_customer_date >= order_purchase_timestamp, false))",
            ),
        ],
    ),
    (
        "order_items",
        "raw_order_items",
        TYPED_ITEMS,
        [
            ("order_item_id", "unparsable", _bad("r.order_item_id", _int("r.order_item_id"))),
            ("shipping_limit_date", "unparsable", _bad("r.shipping_limit_date", _ts("r.shipping_limit_date"))),
            ("price", "unparsable", _bad("r.price", _dbl("r.price"))),
            ("freight_value", "unparsable", _bad("r.freight_value", _dbl("r.freight_value"))),
        ],
        [
            ("order_id", "null", "order_id IS NULL"),
            ("product_id", "null", "product_id IS NULL"),
            ("price", "bounds", "NOT coalesce(price > 0, false)"),
            ("freight_value", "bounds", "NOT coalesce(freight_value >= 0, false)"),
        ],
    ),
    (
        "payments",
        "raw_payments",
        TYPED_PAYMENTS,
        [
            ("payment_sequential", "unparsable", _bad("r.payment_sequential", _int("r.payment_sequential"))),
            ("payment_installments", "unparsable", _bad("r.payment_installments", _int("r.payment_installments"))),
            ("payment_value", "unparsable", _bad("r.payment_value", _dbl("r.payment_value"))),
        ],
        [
            ("payment_value", "bounds", "NOT coalesce(payment_value > 0, false)"),
            ("payment_installments", "bounds", "NOT coalesce(payment_installments >= 1, false)"),
        ],
    ),
    (
        "reviews",
        "raw_reviews",
        TYPED_REVIEWS,
        [
            ("review_score", "unparsable", _bad("r.review_score", _int("r.review_score"))),
            ("review_creation_date", "unparsable", _bad("r.review_creation_date", _ts("r.review_creation_date"))),
            (
                "review_answer_timestamp",
                "unparsable",
                _bad("r.review_answer_timestamp", _ts("r.review_answer_timestamp")),
            ),
        ],
        [
            ("order_id", "null", "order_id IS NULL"),
            ("review_score", "null", "review_score IS NULL"),
        ],
    ),
    (
        "products",
        "raw_products",
        TYPED_PRODUCTS,
        [(c, "unparsable", _bad(f"r.{c}", _int(f"r.{c}"))) for c in PRODUCT_MEASURES],
        [],
    ),
    (
        "geolocation",
        "raw_geolocation",
        TYPED_GEOLOCATION,
        [
            ("geolocation_lat", "unparsable", _bad("r.geolocation_lat", _dbl("r.geolocation_lat"))),
            ("geolocation_lng", "unparsable", _bad("r.geolocation_lng", _dbl("r.geolocation_lng"))),
        ],
        [
            ("geolocation_lat", "bounds", "NOT coalesce(geolocation_lat BETWEEN -90 AND 90, false)"),
            ("geolocation_lng", "bounds", "NOT coalesce(geolocation_lng BETWEEN -180 AND 180, false)"),
        ],
    ),
)


def _quality_rows() -> str:
    parts = []
    for table, raw, typed, parse_checks, rule_checks in _QUALITY_CHECKS:
        for column, check, failed in parse_checks:
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name, "
                f"COUNT(*) AS checked, COUNT(*) FILTER (WHERE {failed}) AS failed FROM {raw} r"
            )
        for column, check, failed in rule_checks:
            parts.append(
                f"SELECT '{table}', '{column}', '{check}', COUNT(*), COUNT(*) FILTER (WHERE {failed}) "
                f"FROM ({typed}) WHERE NOT corrupt"
            )
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_REPORT_SQL = _quality_rows()

REFERENTIAL_ORPHANS_SQL = f"""WITH {SILVER_CTES}
SELECT 'items_without_order' AS check_name, COUNT(*) AS row_count FROM silver_order_items i
  WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'items_without_product', COUNT(*) FROM silver_order_items i
  WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = i.product_id)
UNION ALL SELECT 'items_without_seller', COUNT(*) FROM silver_order_items i
  WHERE NOT EXISTS (SELECT 1 FROM silver_sellers s WHERE s.seller_id = i.seller_id)
UNION ALL SELECT 'orders_without_customer', COUNT(*) FROM silver_orders o
  WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'payments_without_order', COUNT(*) FROM silver_payments p
  WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = p.order_id)
UNION ALL SELECT 'reviews_without_order', COUNT(*) FROM silver_reviews r
  WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = r.order_id)
UNION ALL SELECT 'orders_without_items', COUNT(*) FROM silver_orders o
  WHERE NOT EXISTS (SELECT 1 FROM silver_order_items i WHERE i.order_id = o.order_id)
UNION ALL SELECT 'orders_without_payment', COUNT(*) FROM silver_orders o
  WHERE NOT EXISTS (SELECT 1 FROM silver_payments p WHERE p.order_id = o.order_id)
UNION ALL SELECT 'orders_without_review', COUNT(*) FROM silver_orders o
  WHERE NOT EXISTS (SELECT 1 FROM silver_reviews r WHERE r.order_id = o.order_id)
"""

# ---------------------------------------------------------------- row operators

CAST_STANDARD_SQL = f"SELECT * EXCLUDE (corrupt) FROM ({TYPED_PRODUCTS}) WHERE NOT corrupt"

CAST_CUSTOM_SQL = f"""
SELECT * EXCLUDE (corrupt) FROM (
  SELECT product_id, product_category_name,
         {", ".join(f"{_trunc_int(c)} AS {c}" for c in PRODUCT_MEASURES)},
         {LINEAGE},
         ({" OR ".join(_bad(c, _trunc_int(c)) for c in PRODUCT_MEASURES)}) AS corrupt
  FROM raw_products
) WHERE NOT corrupt
"""

CAST_TIMESTAMP_SQL = f"SELECT * EXCLUDE (corrupt) FROM ({TYPED_ORDERS}) WHERE NOT corrupt"

CAST_SPLIT_SQL = f"SELECT * EXCLUDE (corrupt) FROM ({TYPED_ITEMS}) WHERE NOT corrupt"

NORMALIZE_PLACE_SQL = (
    "SELECT * REPLACE (lower(customer_city) AS customer_city, upper(customer_state) AS customer_state) "
    "FROM raw_customers"
)

REQUIRE_COLUMNS_SQL = "SELECT * FROM raw_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL"

AMOUNT_BOUNDS_SQL = f"SELECT * EXCLUDE (corrupt) FROM ({TYPED_PAYMENTS}) WHERE NOT corrupt AND {PAYMENTS_VALID}"

COORDINATE_BOUNDS_SQL = (
    f"SELECT * EXCLUDE (corrupt) FROM ({TYPED_GEOLOCATION}) WHERE NOT corrupt AND {GEOLOCATION_VALID}"
)

DELIVERY_CHRONOLOGY_SQL = f"""
SELECT * EXCLUDE (corrupt) FROM ({TYPED_ORDERS})
WHERE NOT corrupt AND (order_delivered_customer_date IS NULL
      OR coalesce(order_delivered_customer_date >= order_purchase_timestamp, false))
"""

MISSING_DELIVERY_FLAG_SQL = f"""
SELECT order_id, customer_id, order_status, {", ".join(ORDER_TIMES)},
       (order_status = 'delivered') AND order_delivered_customer_date IS NULL AS is_delivery_date_missing,
       {LINEAGE}
FROM ({TYPED_ORDERS}) WHERE NOT corrupt
"""

FILL_CATEGORY_SQL = (
    "SELECT * REPLACE (coalesce(product_category_name, 'unknown') AS product_category_name) FROM raw_products"
)

LATEST_PER_KEY_SQL = _latest(
    "SELECT * FROM raw_customers",
    "customer_id",
    _asc("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
    "customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, " + LINEAGE,
)

# ---------------------------------------------------------------- stored tables


def _reason(condition: str, label: str) -> str:
    return f"CASE WHEN {condition} THEN '{label}' END"


_ITEM_CAST_REASONS = [
    (_bad("order_item_id", _int("order_item_id")), "order_item_id:unparsable"),
    (_bad("price", _dbl("price")), "price:unparsable"),
    (_bad("freight_value", _dbl("freight_value")), "freight_value:unparsable"),
    (_bad("shipping_limit_date", _ts("shipping_limit_date")), "shipping_limit_date:unparsable"),
]
_ITEM_RULE_REASONS = [
    ("order_id IS NULL", "order_id:null"),
    ("product_id IS NULL", "product_id:null"),
    (f"NOT coalesce({_dbl('price')} > 0, false)", "price:bounds"),
    (f"NOT coalesce({_dbl('freight_value')} >= 0, false)", "freight_value:bounds"),
]


def _reason_list(reasons) -> str:
    items = ", ".join(_reason(c, label) for c, label in reasons)
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


QUARANTINE_SINK_SQL = f"""
SELECT * EXCLUDE (cast_reasons, rule_reasons),
       CASE WHEN len(cast_reasons) > 0 THEN 'cast' ELSE 'rule' END AS stage,
       CASE WHEN len(cast_reasons) > 0 THEN cast_reasons ELSE rule_reasons END AS reasons
FROM (
  SELECT *, {_reason_list(_ITEM_CAST_REASONS)} AS cast_reasons, {_reason_list(_ITEM_RULE_REASONS)} AS rule_reasons
  FROM raw_order_items
)
WHERE len(cast_reasons) > 0 OR len(rule_reasons) > 0
"""

STAR_REFRESH_SQL = _from_star(
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
        for t in (
            "dim_customer",
            "dim_product",
            "dim_seller",
            "dim_location",
            "dim_delivery",
            "dim_reviews",
            "fact_order_items",
            "fact_orders",
        )
    )
)

MART_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM ({sql})"
    for name, sql in (
        ("mart_sales_daily", MART_SALES_DAILY_SQL),
        ("mart_seller_metrics", MART_SELLER_METRICS_SQL),
        ("mart_product_metrics", MART_PRODUCT_METRICS_SQL),
        ("mart_customer_metrics", MART_CUSTOMER_METRICS_SQL),
        ("mart_city_metrics", MART_CITY_METRICS_SQL),
        ("mart_cohort", MART_COHORT_SQL),
    )
)

FACT_MONTH_LAYOUT_SQL = _from_star(
    """SELECT *, CAST(year(order_purchase_timestamp) * 100 + month(order_purchase_timestamp) AS INTEGER)
              AS purchase_month
       FROM fact_orders"""
)

FACT_MONTH_SLICE_SQL = _from_star(
    """SELECT * FROM fact_order_items
       WHERE order_purchase_timestamp >= TIMESTAMP '2018-05-01 00:00:00'
         AND order_purchase_timestamp < TIMESTAMP '2018-06-01 00:00:00'"""
)

SILVER_SNAPSHOT_SQL = (
    f"WITH {SILVER_CTES}, silver_geolocation AS ({SILVER_GEOLOCATION_SQL})\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM silver_{name}"
        for name in ("orders", "customers", "order_items", "payments", "reviews", "products", "sellers", "geolocation")
    )
)

SELLER_LATE_DELIVERY_SQL = _from_star(
    """
SELECT i.seller_id, COUNT(*) AS delivered_items,
       COUNT(*) FILTER (WHERE d.order_delivered_customer_date > d.order_estimated_delivery_date) AS late_items,
       100.0 * COUNT(*) FILTER (WHERE d.order_delivered_customer_date > d.order_estimated_delivery_date) / COUNT(*)
         AS late_rate,
       AVG(CASE WHEN d.order_delivered_customer_date > d.order_estimated_delivery_date
                THEN CAST(date_diff('day', CAST(d.order_estimated_delivery_date AS DATE),
                                    CAST(d.order_delivered_customer_date AS DATE)) AS INTEGER) END) AS avg_days_late
FROM fact_order_items i JOIN dim_delivery d ON i.order_id = d.order_id
WHERE d.order_delivered_customer_date IS NOT NULL
GROUP BY i.seller_id
"""
)

PAYMENT_TYPE_MIX_SQL = _from_star(
    """
SELECT *, 100.0 * payment_total / SUM(payment_total) OVER (PARTITION BY month) AS amount_share
FROM (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, p.payment_type,
         SUM(p.payment_value) AS payment_total, COUNT(DISTINCT p.order_id) AS orders
  FROM silver_payments p JOIN fact_orders o ON p.order_id = o.order_id
  GROUP BY 1, 2
)
"""
)

BUYER_SELLER_DISTANCE_SQL = _from_star(
    f"""
, centroid AS (
  SELECT geolocation_zip_code_prefix AS zip, AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng
  FROM ({SILVER_GEOLOCATION_SQL}) GROUP BY 1
), item AS (
  SELECT i.order_id, i.order_item_id, i.seller_id, c.customer_zip_code_prefix, s.seller_zip_code_prefix,
         CASE WHEN a.zip IS NULL OR b.zip IS NULL THEN NULL WHEN a.zip = b.zip THEN 0.0
              ELSE 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(a.lat - b.lat) / 2), 2)
                + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lng - b.lng) / 2), 2)))) END AS km
  FROM fact_order_items i
  LEFT JOIN silver_orders o ON i.order_id = o.order_id
  LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
  LEFT JOIN silver_sellers s ON i.seller_id = s.seller_id
  LEFT JOIN centroid a ON c.customer_zip_code_prefix = a.zip
  LEFT JOIN centroid b ON s.seller_zip_code_prefix = b.zip
)
SELECT order_id, order_item_id, seller_id, customer_zip_code_prefix, seller_zip_code_prefix,
       km AS distance_km,
       CASE WHEN seller_id IS NOT NULL THEN AVG(km) OVER (PARTITION BY seller_id) END AS seller_avg_distance_km
FROM item
"""
)

_STATES = _latest(
    f"""SELECT *, (order_status = 'delivered') AND order_delivered_customer_date IS NULL AS is_delivery_date_missing
        FROM ({TYPED_ORDERS}) WHERE NOT corrupt AND {ORDERS_VALID}""",
    "order_id, batch_id",
    _asc("customer_id", "order_status", *ORDER_TIMES, "is_delivery_date_missing", "ingestion_timestamp"),
    f"order_id, customer_id, order_status, {', '.join(ORDER_TIMES)}, is_delivery_date_missing, ingestion_timestamp, batch_id",
)
_STATE = f"ROW(customer_id, order_status, {', '.join(ORDER_TIMES)}, is_delivery_date_missing)"

ORDER_HISTORY_SQL = f"""
WITH states AS ({_STATES}),
marked AS (
  SELECT *, row_number() OVER w = 1 OR lag({_STATE}) OVER w IS DISTINCT FROM {_STATE} AS starts
  FROM states WINDOW w AS (PARTITION BY order_id ORDER BY batch_id)
)
SELECT order_id, customer_id, order_status, {", ".join(ORDER_TIMES)}, is_delivery_date_missing,
       ingestion_timestamp AS valid_from, lead(ingestion_timestamp) OVER w AS valid_to,
       lead(batch_id) OVER w IS NULL AS is_current
FROM marked WHERE starts WINDOW w AS (PARTITION BY order_id ORDER BY batch_id)
"""

BOUGHT_TOGETHER_SQL = _from_star(
    """, basket AS (SELECT DISTINCT order_id, product_id FROM fact_order_items),
product AS (SELECT product_id, COUNT(*) AS n FROM basket GROUP BY 1),
pair AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together * (SELECT COUNT(DISTINCT order_id) FROM basket)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pair JOIN product a ON a.product_id = product_a JOIN product b ON b.product_id = product_b
"""
)

REVIEW_WORDS_SQL = f"""
WITH review AS (
  SELECT row_number() OVER () AS id, review_score,
         lower(concat_ws(' ', review_comment_title, review_comment_message)) AS text FROM ({SILVER_REVIEWS_SQL})
),
spoken AS (SELECT DISTINCT id, review_score, unnest(regexp_extract_all(text, '[\\p{{L}}\\p{{M}}]+')) AS word FROM review)
SELECT word, COUNT(*) AS reviews, AVG(review_score) AS avg_score FROM spoken GROUP BY word
"""

CANONICAL_PLACES_SQL = f"""WITH {SILVER_CTES},
place AS (
  SELECT customer_city AS city, customer_state AS state FROM silver_customers
  UNION ALL SELECT seller_city, seller_state FROM silver_sellers
),
used AS (
  SELECT city, state, COUNT(*) AS uses, regexp_replace(trim(strip_accents(city)), '\\s+', ' ', 'g') AS plain
  FROM place GROUP BY city, state
)
SELECT city, state, first_value(city) OVER (PARTITION BY state, plain ORDER BY uses DESC, city) AS canonical_city, uses
FROM used
"""


def _ts_of_any_layout(c: str) -> str:
    iso = f"replace({c}, 'T', ' ')"
    day_first = (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} ([01][0-9]|2[0-3]):[0-5][0-9]') "
        f"THEN CAST(try_strptime({c}, '%d/%m/%Y %H:%M') AS TIMESTAMP) END)"
    )
    return f"coalesce({_ts(iso)}, {day_first})"


QUARANTINE_REPLAY_SQL = f"""
WITH replayed AS ({_silver_orders(_typed_orders(_ts_of_any_layout))}), before AS ({SILVER_ORDERS_SQL})
SELECT *, NOT EXISTS (SELECT 1 FROM before WHERE before IS NOT DISTINCT FROM replayed) AS recovered FROM replayed
"""

# Every job with reference SQL, by job name.
REFERENCE_SQL: dict[str, str] = {
    "cast_standard": CAST_STANDARD_SQL,
    "cast_timestamp": CAST_TIMESTAMP_SQL,
    "cast_split": CAST_SPLIT_SQL,
    "cast_custom": CAST_CUSTOM_SQL,
    "normalize_place": NORMALIZE_PLACE_SQL,
    "require_columns": REQUIRE_COLUMNS_SQL,
    "amount_bounds": AMOUNT_BOUNDS_SQL,
    "coordinate_bounds": COORDINATE_BOUNDS_SQL,
    "delivery_chronology": DELIVERY_CHRONOLOGY_SQL,
    "missing_delivery_flag": MISSING_DELIVERY_FLAG_SQL,
    "fill_category": FILL_CATEGORY_SQL,
    "latest_per_key": LATEST_PER_KEY_SQL,
    "silver_orders": SILVER_ORDERS_SQL,
    "silver_customers": SILVER_CUSTOMERS_SQL,
    "silver_sellers": SILVER_SELLERS_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_order_items": SILVER_ORDER_ITEMS_SQL,
    "silver_payments": SILVER_PAYMENTS_SQL,
    "silver_reviews": SILVER_REVIEWS_SQL,
    "silver_geolocation": SILVER_GEOLOCATION_SQL,
    "silver_audit": SILVER_AUDIT_SQL,
    "data_quality_report": DATA_QUALITY_REPORT_SQL,
    "referential_orphans": REFERENTIAL_ORPHANS_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_seller": DIM_SELLER_SQL,
    "dim_location": DIM_LOCATION_SQL,
    "dim_delivery": DIM_DELIVERY_SQL,
    "dim_reviews": DIM_REVIEWS_SQL,
    "payments_per_order": PAYMENTS_PER_ORDER_SQL,
    "orders_enriched": ORDERS_ENRICHED_SQL,
    "fact_order_items": FACT_ORDER_ITEMS_SQL,
    "fact_orders": FACT_ORDERS_SQL,
    "single_seller_reviews": SINGLE_SELLER_REVIEWS_SQL,
    "single_product_reviews": SINGLE_PRODUCT_REVIEWS_SQL,
    "order_baskets": ORDER_BASKETS_SQL,
    "cohort_assignment": COHORT_ASSIGNMENT_SQL,
    "mart_sales_daily": MART_SALES_DAILY_SQL,
    "mart_seller_metrics": MART_SELLER_METRICS_SQL,
    "mart_product_metrics": MART_PRODUCT_METRICS_SQL,
    "mart_customer_metrics": MART_CUSTOMER_METRICS_SQL,
    "mart_city_metrics": MART_CITY_METRICS_SQL,
    "mart_cohort": MART_COHORT_SQL,
    "report_category_cancellations": REPORT_CATEGORY_CANCELLATIONS_SQL,
    "report_state_delivery": REPORT_STATE_DELIVERY_SQL,
    "report_monthly_orders": REPORT_MONTHLY_ORDERS_SQL,
    "quarantine_sink": QUARANTINE_SINK_SQL,
    "star_refresh": STAR_REFRESH_SQL,
    "mart_refresh": MART_REFRESH_SQL,
    "fact_month_layout": FACT_MONTH_LAYOUT_SQL,
    "fact_month_slice": FACT_MONTH_SLICE_SQL,
    "incremental_silver_merge": SILVER_ORDERS_SQL,
    "incremental_mart_refresh": MART_SALES_DAILY_SQL,
    "silver_snapshot": SILVER_SNAPSHOT_SQL,
    "seller_late_delivery": SELLER_LATE_DELIVERY_SQL,
    "payment_type_mix": PAYMENT_TYPE_MIX_SQL,
    "buyer_seller_distance": BUYER_SELLER_DISTANCE_SQL,
    "order_history": ORDER_HISTORY_SQL,
    "quarantine_replay": QUARANTINE_REPLAY_SQL,
    "bought_together": BOUGHT_TOGETHER_SQL,
    "review_words": REVIEW_WORDS_SQL,
    "canonical_places": CANONICAL_PLACES_SQL,
}
