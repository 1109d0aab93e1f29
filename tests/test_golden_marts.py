"""Five made-up orders whose mart rows were worked out by hand.

Sellers s1, s2 live in alpha/AA and s3 in gamma/CC; product p1 is 'toys', p2
'unknown' and p3 is missing from the catalogue.  All dates are in 2018.
"""

import datetime as dt

import pytest

from tidemark.plans.star import build_star
from tidemark.plans.warehouse import build_mart


def T(month, day, hour=0):
    return dt.datetime(2018, month, day, hour)


BATCH = dt.datetime(2018, 11, 1)

ORDERS = [
    # order, customer, status, purchased, delivered, estimated
    ("o1", "c1", "delivered", T(1, 31, 23), T(2, 2, 1), T(2, 5)),
    ("o2", "c2", "delivered", T(2, 1, 1), T(2, 6, 10), T(2, 6)),
    ("o3", "c3", "canceled", T(1, 31, 10), None, T(2, 10)),
    ("o4", "c4", "delivered", T(2, 1, 12), None, T(2, 10)),
    ("o5", "c5", "shipped", T(4, 10, 9), None, T(4, 20)),
]
CUSTOMERS = [
    ("c1", "u1", "alpha", "AA"),
    ("c2", "u1", "alpha", "AA"),
    ("c3", "u2", "alpha", "AA"),
    ("c4", "u3", "beta", "BB"),
    ("c5", "u2", "beta", "BB"),
]
ITEMS = [
    ("o1", 1, "p1", "s1", 10.0),
    ("o1", 2, "p1", "s1", 10.0),
    ("o2", 1, "p1", "s1", 20.0),
    ("o2", 2, "p2", "s2", 30.0),
    ("o3", 1, "p3", "s3", 40.0),
    ("o5", 1, "p2", "s1", 50.0),
]
PAYMENTS = [("o1", 1, 15.0), ("o1", 2, 5.0), ("o2", 1, 50.0), ("o3", 1, 40.0), ("o5", 1, 50.0)]
REVIEWS = [("r1", "o1", 5), ("r2", "o1", 4), ("r3", "o2", 1), ("r4", "o5", 3)]
SELLERS = [("s1", "alpha", "AA"), ("s2", "alpha", "AA"), ("s3", "gamma", "CC")]
PRODUCTS = [("p1", "toys"), ("p2", "unknown")]


@pytest.fixture(scope="module")
def star(spark):
    frames = {
        "orders": spark.createDataFrame(
            [(o, c, s, p, None, None, d, e, s == "delivered" and d is None, BATCH) for o, c, s, p, d, e in ORDERS],
            "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
            "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
            "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, "
            "is_delivery_date_missing boolean, ingestion_timestamp timestamp_ntz",
        ),
        "customers": spark.createDataFrame(
            [(c, u, "01001", city, state, BATCH) for c, u, city, state in CUSTOMERS],
            "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
            "customer_city string, customer_state string, ingestion_timestamp timestamp_ntz",
        ),
        "order_items": spark.createDataFrame(
            [(o, n, p, s, None, price, 1.0, BATCH) for o, n, p, s, price in ITEMS],
            "order_id string, order_item_id int, product_id string, seller_id string, "
            "shipping_limit_date timestamp_ntz, price double, freight_value double, ingestion_timestamp timestamp_ntz",
        ),
        "payments": spark.createDataFrame(
            [(o, n, "credit_card", 1, v, BATCH) for o, n, v in PAYMENTS],
            "order_id string, payment_sequential int, payment_type string, payment_installments int, "
            "payment_value double, ingestion_timestamp timestamp_ntz",
        ),
        "reviews": spark.createDataFrame(
            [(r, o, s, None, None, None, None, BATCH) for r, o, s in REVIEWS],
            "review_id string, order_id string, review_score int, review_comment_title string, "
            "review_comment_message string, review_creation_date timestamp_ntz, "
            "review_answer_timestamp timestamp_ntz, ingestion_timestamp timestamp_ntz",
        ),
        "sellers": spark.createDataFrame(
            [(s, "01001", city, state, BATCH) for s, city, state in SELLERS],
            "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string, "
            "ingestion_timestamp timestamp_ntz",
        ),
        "products": spark.createDataFrame(
            [(p, c, None, None, None, None, None, None, None, BATCH) for p, c in PRODUCTS],
            "product_id string, product_category_name string, product_name_lenght int, "
            "product_description_lenght int, product_photos_qty int, product_weight_g int, product_length_cm int, "
            "product_height_cm int, product_width_cm int, ingestion_timestamp timestamp_ntz",
        ),
    }
    return build_star(frames.__getitem__)


def rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, v) for v in r[:key]))


def close(got, want):
    assert len(got) == len(want), (got, want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(b, float):
                assert a == pytest.approx(b), (g, w)
            else:
                assert a == b, (g, w)


def test_sales_daily(star):
    close(
        rows(build_mart(star, "mart_sales_daily"), 1),
        [
            (dt.date(2018, 1, 31), 2, 1, 20.0, 20.0, 4.5, 1.5),
            (dt.date(2018, 2, 1), 2, 2, 50.0, 50.0, 1.0, 1.0),
            (dt.date(2018, 4, 10), 1, 0, None, None, 3.0, 1.0),
        ],
    )


def test_seller_metrics(star):
    close(
        rows(build_mart(star, "mart_seller_metrics"), 1),
        [
            ("s1", 4, 3, 40.0, 40 / 3, 4.0, 0.0, 3.0),
            ("s2", 1, 1, 30.0, 30.0, None, 0.0, 5.0),
            ("s3", 1, 0, 0.0, None, None, 100.0, None),
        ],
    )


def test_product_metrics(star):
    close(
        rows(build_mart(star, "mart_product_metrics"), 1),
        [
            ("p1", 3, 0.0, 40.0, 40 / 3, 4.5, "toys"),
            ("p2", 2, 0.0, 30.0, 40.0, 3.0, "unknown"),
            ("p3", 1, 100.0, 0.0, 40.0, None, ""),
        ],
    )


def test_customer_metrics(star):
    close(
        rows(build_mart(star, "mart_customer_metrics"), 1),
        [
            ("u1", 2, 70.0, 35.0, T(1, 31, 23), T(2, 1, 1), 1, 2.75, 4, 2.0, 2, 1.5),
            ("u2", 2, 90.0, 45.0, T(1, 31, 10), T(4, 10, 9), 69, 3.0, 2, 1.0, 2, 1.0),
            ("u3", 1, None, None, T(2, 1, 12), T(2, 1, 12), 0, None, 0, 0.0, 0, 0.0),
        ],
    )


def test_city_metrics(star):
    close(
        rows(build_mart(star, "mart_city_metrics"), 2),
        [
            ("alpha", "AA", 3, 70.0, 35.0, 2, 2.75, 3.5, 3.5, 100 / 3, 2),
            ("beta", "BB", 2, None, None, 2, 3.0, None, None, 0.0, 0),
        ],
    )


def test_cohort(star):
    jan, feb = dt.date(2018, 1, 1), dt.date(2018, 2, 1)
    got = [tuple(r) for r in build_mart(star, "mart_cohort").collect()]
    close(got, [(jan, 0, 2, 2, 100.0), (jan, 1, 1, 2, 50.0), (jan, 3, 1, 2, 50.0), (feb, 0, 1, 1, 100.0)])
