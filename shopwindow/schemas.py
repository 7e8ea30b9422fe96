"""Fixed schemas shared by batch and streaming jobs.

Nothing in the package infers a schema: logs are all-text, topics carry
binary payloads and the metrics table has a fixed seven-column layout.
"""

from pyspark.sql import types as T

# Field order of one line of the shop event log (after the optional line number).
LOG_FIELDS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

# Positions of time, type, product and price in a raw comma-split line.
TIME_POS, TYPE_POS, PRODUCT_POS, PRICE_POS = 0, 1, 2, 6

LOG_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in LOG_FIELDS])

SHOP_LOG_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType(), True)] + list(LOG_TEXT_SCHEMA.fields)
)

# A topic message: the shape of the event topic and the notification topic.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("offset", T.LongType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("broker_time", T.TimestampType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# The event topic as a stream read it, with the trigger of each message.
TRIGGERED_SCHEMA = T.StructType(
    [
        T.StructField("offset", T.LongType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

WINDOW_COLS = ["start_event_time", "end_event_time"]

# Window measures, in table order.
MEASURES = [
    "nr_of_events",
    "nr_items_viewed",
    "nr_items_put_in_cart",
    "nr_items_sold",
    "value_items_sold_in_cent",
]

# Primary key of the metrics table: a window and its event count (= version).
METRICS_KEY = ["start_event_time", "end_event_time", "nr_of_events"]

METRICS_COLS = WINDOW_COLS + MEASURES

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("start_event_time", T.TimestampType(), True),
        T.StructField("end_event_time", T.TimestampType(), True),
    ]
    + [T.StructField(m, T.LongType(), True) for m in MEASURES]
)

# The stored metrics table is partitioned by the UTC date of the window start.
STORED_METRICS_SCHEMA = T.StructType(
    list(METRICS_SCHEMA.fields) + [T.StructField("window_date", T.DateType(), True)]
)

SHARED_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("props", T.StringType(), True),
    ]
)

# Event types that carry a measure; anything else only counts as an event.
VIEW, CART, PURCHASE = "view", "cart", "purchase"
KNOWN_EVENT_TYPES = [VIEW, CART, PURCHASE]
