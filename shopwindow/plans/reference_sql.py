"""Reference SQL (DuckDB dialect) stating what each job returns.

Tests run these statements over the same Parquet tables, registered as views
under their table names, and compare the rows with the Spark jobs. They are a
second, independent statement of the rules, not an execution path: queries whose
result is approximate or open (quantiles, streaming revisions, CSV field
re-reading) have none.
"""

from __future__ import annotations

# --- shared building blocks -------------------------------------------------

# A JSON string literal: unescaped characters other than quote, backslash and
# controls, or a permitted escape.
JSON_STRING_RE = r'^"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"$'
LOG_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$"
ISO_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"
PLAIN_DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?$"


# UTF-8 with each invalid byte sequence replaced by U+FFFD (maximal subparts):
# the payload's hex is cut into valid sequences, truncated prefixes of valid
# sequences, and single bytes; anything but a valid sequence becomes EFBFBD.
UTF8_VALID_HEX = (
    "[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9A-C][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]|E[EF][89AB][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F](?:[89AB][0-9A-F]){2}|F[1-3](?:[89AB][0-9A-F]){3}|F48[0-9A-F](?:[89AB][0-9A-F]){2}"
)
UTF8_PREFIX_HEX = (
    "E0[AB][0-9A-F]|E[1-9A-C][89AB][0-9A-F]|ED[89][0-9A-F]|E[EF][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?"
    "|F48[0-9A-F](?:[89AB][0-9A-F])?"
)


def _utf8_text(col: str) -> str:
    tokens = f"regexp_extract_all(hex({col}), '{UTF8_VALID_HEX}|{UTF8_PREFIX_HEX}|[0-9A-F]{{2}}')"
    repaired = (
        f"decode(unhex(array_to_string(list_transform({tokens}, "
        f"lambda t: CASE WHEN regexp_full_match(t, '{UTF8_VALID_HEX}') THEN t ELSE 'EFBFBD' END), '')))"
    )
    return f"coalesce(try(decode({col})), {repaired})"


def _log_time(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '{LOG_TIME_RE}') "
        f"THEN try_strptime(substr({col}, 1, 19), '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ END"
    )


def _price_decimal(col: str) -> str:
    trimmed = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({trimmed}, '{PLAIN_DECIMAL_RE}') "
        f"THEN try_cast({trimmed} AS DECIMAL(38,18)) END"
    )


def _cents(col: str) -> str:
    return f"try_cast(round({_price_decimal(col)} * 100, 0) AS BIGINT)"


def _trunc_div(expr: str, unit: int) -> str:
    return f"(CASE WHEN ({expr}) < 0 THEN -((-({expr})) // {unit}) ELSE ({expr}) // {unit} END)"


# Messages decoded into shop events: text, unquoted line, comma fields, types.
DECODED_MESSAGES_CTE = f"""
msg AS (
  SELECT "partition", "offset", broker_time, value, {_utf8_text("value")} AS text FROM shop_messages
),
unwrapped AS (
  SELECT *, CASE WHEN text IS NULL THEN NULL
                 WHEN NOT starts_with(text, '"') THEN text
                 WHEN regexp_matches(text, '{JSON_STRING_RE}') THEN json_extract_string(text, '$')
            END AS line
  FROM msg
),
parts AS (SELECT *, string_split(line, ',') AS f FROM unwrapped),
decoded AS (
  SELECT "partition", "offset", broker_time, value, text, line,
         f[1] AS time_text, f[2] AS event_type, f[3] AS product_id, f[7] AS price_text,
         {_log_time("replace(f[1], '\"', '')")} AS event_time,
         {_cents("f[7]")} AS price_cents
  FROM parts
)"""

LOG_EVENTS_CTE = f"""
log_events AS (
  SELECT line_no, {_log_time("event_time")} AS event_time, event_type, product_id,
         {_cents("price")} AS price_cents, price, user_session
  FROM shop_log
)"""


def _window_measures(source: str, size: int) -> str:
    return f"""
SELECT to_timestamp(b) AS start_event_time, to_timestamp(b + {size}) AS end_event_time,
       count(event_type)::BIGINT AS nr_of_events,
       (count(*) FILTER (WHERE event_type = 'view' AND product_id IS NOT NULL))::BIGINT AS nr_items_viewed,
       (count(*) FILTER (WHERE event_type = 'cart' AND product_id IS NOT NULL))::BIGINT AS nr_items_put_in_cart,
       (count(*) FILTER (WHERE event_type = 'purchase' AND product_id IS NOT NULL))::BIGINT AS nr_items_sold,
       coalesce(sum(price_cents) FILTER (WHERE event_type = 'purchase'), 0)::BIGINT AS value_items_sold_in_cent
FROM (SELECT *, (floor(epoch(event_time) / {size}) * {size})::BIGINT AS b
      FROM {source} WHERE event_time IS NOT NULL)
GROUP BY b"""


# The newest version of every stored window (highest count, then tie-break).
LATEST_CTE = """
latest AS (
  SELECT start_event_time, end_event_time, nr_of_events, nr_items_viewed,
         nr_items_put_in_cart, nr_items_sold, value_items_sold_in_cent
  FROM (SELECT *, row_number() OVER (
          PARTITION BY start_event_time, end_event_time
          ORDER BY nr_of_events DESC NULLS LAST, nr_items_viewed DESC NULLS LAST,
                   nr_items_put_in_cart DESC NULLS LAST, nr_items_sold DESC NULLS LAST,
                   value_items_sold_in_cent DESC NULLS LAST) AS rn
        FROM metric_versions)
  WHERE rn = 1
)"""

# One row per stored key, ties broken as in LATEST_CTE.
DISTINCT_VERSIONS_CTE = """
versions AS (
  SELECT start_event_time, end_event_time, nr_of_events, nr_items_viewed,
         nr_items_put_in_cart, nr_items_sold, value_items_sold_in_cent
  FROM (SELECT *, row_number() OVER (
          PARTITION BY start_event_time, end_event_time, nr_of_events
          ORDER BY nr_items_viewed DESC NULLS LAST, nr_items_put_in_cart DESC NULLS LAST,
                   nr_items_sold DESC NULLS LAST, value_items_sold_in_cent DESC NULLS LAST) AS rn
        FROM metric_versions)
  WHERE rn = 1
)"""


def _iso(col: str) -> str:
    return (
        f"CASE WHEN json_type({col}) = 'VARCHAR' AND regexp_matches(json_extract_string({col}, '$'), '{ISO_RE}') "
        f"THEN try_cast(json_extract_string({col}, '$') AS TIMESTAMPTZ) END"
    )


# Notices decoded into the window key they name.
DECODED_NOTICES_CTE = f"""
ntext AS (
  SELECT "partition", "offset", broker_time, {_utf8_text("value")} AS text FROM metric_notices
),
nobj AS (
  SELECT *, CASE WHEN json_valid(text) AND json_type(text::JSON) = 'OBJECT' THEN text::JSON END AS j
  FROM ntext
),
nfields AS (
  SELECT *, {_iso("j->'start_event_time'")} AS s,
            {_iso("j->'end_event_time'")} AS e,
            CASE WHEN json_type(j->'nr_of_events') IN ('BIGINT', 'UBIGINT')
                 THEN try_cast(json_extract_string(j, '$.nr_of_events') AS BIGINT) END AS n
  FROM nobj
),
notices AS (
  SELECT "partition", "offset", broker_time, text,
         coalesce(s IS NOT NULL AND e IS NOT NULL AND n IS NOT NULL, false) AS valid,
         CASE WHEN s IS NOT NULL AND e IS NOT NULL AND n IS NOT NULL THEN s END AS start_event_time,
         CASE WHEN s IS NOT NULL AND e IS NOT NULL AND n IS NOT NULL THEN e END AS end_event_time,
         CASE WHEN s IS NOT NULL AND e IS NOT NULL AND n IS NOT NULL THEN n END AS nr_of_events
  FROM nfields
)"""


def _day_first(col: str) -> str:
    return f"strftime({col}, '%d/%m/%Y %H:%M:%S')"


def _amount(col: str) -> str:
    return f"({col}::DECIMAL(21,0) / 100)::DECIMAL(20,2)"


def _report(prefix: str = "") -> str:
    p = prefix

    def shown(c: str) -> str:
        return f"coalesce(({c})::VARCHAR, 'null')"

    labels = [
        ("Number of events", f"{p}nr_of_events"),
        ("Number of items viewed", f"{p}nr_items_viewed"),
        ("Number of items put in cart", f"{p}nr_items_put_in_cart"),
        ("Number of items sold", f"{p}nr_items_sold"),
    ]
    lines = " || ".join(
        f"chr(10) || rpad('{label}', 36, ' ') || ': ' || {shown(col)}" for label, col in labels
    )
    value = shown(_amount(f"{p}value_items_sold_in_cent"))
    return (
        f"'Metrics for events from ' || {_day_first(p + 'start_event_time')} || ' to ' || "
        f"{_day_first(p + 'end_event_time')} || ':' || {lines} || chr(10) || "
        f"rpad('Value of items sold', 36, ' ') || ': ' || {value}"
    )


def _warning(prefix: str = "") -> str:
    return (
        f"'Metrics for events from ' || {_day_first(prefix + 'start_event_time')} || ' to ' || "
        f"{_day_first(prefix + 'end_event_time')} || ' could not be found!'"
    )


# --- topic queries -------------------------------------------------------

DECODED_MESSAGES = f"""WITH {DECODED_MESSAGES_CTE}
SELECT "partition", "offset", event_time, event_type, product_id, price_cents FROM decoded"""

WINDOW_METRICS_60S = f"WITH {DECODED_MESSAGES_CTE}{_window_measures('decoded', 60)}"

GAP_FILLED_WINDOWS_60S = f"""WITH {DECODED_MESSAGES_CTE},
w AS ({_window_measures('decoded', 60)}),
k AS (SELECT epoch(start_event_time)::BIGINT AS b, * FROM w),
span AS (SELECT min(b) AS lo, max(b) AS hi FROM k),
spine AS (SELECT unnest(generate_series(lo, hi, 60)) AS b FROM span)
SELECT to_timestamp(spine.b) AS start_event_time, to_timestamp(spine.b + 60) AS end_event_time,
       coalesce(nr_of_events, 0)::BIGINT AS nr_of_events,
       coalesce(nr_items_viewed, 0)::BIGINT AS nr_items_viewed,
       coalesce(nr_items_put_in_cart, 0)::BIGINT AS nr_items_put_in_cart,
       coalesce(nr_items_sold, 0)::BIGINT AS nr_items_sold,
       coalesce(value_items_sold_in_cent, 0)::BIGINT AS value_items_sold_in_cent
FROM spine LEFT JOIN k USING (b)"""

EVENT_TYPE_SPELLINGS = f"""WITH {DECODED_MESSAGES_CTE}
SELECT event_type, count(*)::BIGINT AS events, count(event_time)::BIGINT AS timed,
       coalesce(event_type IN ('view', 'cart', 'purchase'), false) AS known
FROM decoded GROUP BY event_type"""

REPEATED_PAYLOADS = f"""
SELECT {_utf8_text("value")} AS value, copies, first_broker_time, last_broker_time
FROM (SELECT value, count(*)::BIGINT AS copies,
             min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time
      FROM shop_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2)"""

# A line read as quoted CSV: every field follows a comma (one is prepended);
# a field is either double-quoted with inner quotes doubled, or text up to the
# next comma. Quotes are then removed and doubled quotes undone.
CSV_FIELD_RE = r',("(?:[^"]|"")*"|[^,]*)'


def _csv_field(tokens: str, i: int) -> str:
    t = f"{tokens}[{i + 1}]"
    return (
        f"CASE WHEN len({tokens}) <= {i} THEN NULL "
        f"WHEN starts_with({t}, '\"') THEN replace(substr({t}, 2, length({t}) - 2), '\"\"', '\"') "
        f"ELSE {t} END"
    )


SHIFTED_FIELDS = f"""WITH {DECODED_MESSAGES_CTE},
fieldsets AS (
  SELECT "partition", "offset", f, regexp_extract_all(',' || line, '{CSV_FIELD_RE}', 1) AS c
  FROM parts WHERE line IS NOT NULL AND contains(line, '"')
),
readings AS (
  SELECT "partition", "offset", f[2] AS s1, f[3] AS s2, f[7] AS s6,
         {_csv_field("c", 1)} AS c1, {_csv_field("c", 2)} AS c2, {_csv_field("c", 6)} AS c6
  FROM fieldsets
)
SELECT "partition", "offset", s6 AS split_price, c6 AS csv_price FROM readings
WHERE s1 IS DISTINCT FROM c1 OR s2 IS DISTINCT FROM c2 OR s6 IS DISTINCT FROM c6"""

# Events behind the watermark of one-second triggers: a batch is filtered with
# the latest event time of batches at least two triggers earlier, minus 60 s.
LATE_DROPS = f"""WITH {DECODED_MESSAGES_CTE.replace("shop_messages", "shop_batches").replace("broker_time", "batch_id")},
per_batch AS (SELECT batch_id, max(event_time) AS latest FROM decoded GROUP BY batch_id),
marks AS (
  SELECT batch_id,
         greatest(max(latest) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 60 SECOND, to_timestamp(0)) AS watermark,
         greatest(max(latest) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
           - INTERVAL 60 SECOND, to_timestamp(0)) AS closed
  FROM per_batch
)
SELECT "partition", "offset", batch_id, event_time, event_type, watermark
FROM decoded JOIN marks USING (batch_id)
WHERE to_timestamp((floor(epoch(event_time) / 60) * 60)::BIGINT + 60) <= closed"""

# For every delay that some event needs, what is dropped with it: counted anew for each.
LOSS_BY_DELAY = f"""WITH {DECODED_MESSAGES_CTE.replace("shop_messages", "shop_batches").replace("broker_time", "batch_id")},
per_batch AS (SELECT batch_id, max(event_time) AS latest FROM decoded GROUP BY batch_id),
marks AS (
  SELECT batch_id, max(latest) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS latest
  FROM per_batch
),
needs AS (
  SELECT event_type, price_cents,
         greatest(coalesce(epoch(latest)::BIGINT - (floor(epoch(event_time) / 60) * 60)::BIGINT - 60 + 1, 0), 0) AS need
  FROM decoded JOIN marks USING (batch_id) WHERE event_time IS NOT NULL
),
by_need AS (
  SELECT need, count(event_type) AS n, coalesce(sum(price_cents) FILTER (WHERE event_type = 'purchase'), 0) AS v
  FROM needs GROUP BY need
)
SELECT a.need AS delay_s, coalesce(sum(b.n), 0)::BIGINT AS dropped_events, coalesce(sum(b.v), 0)::BIGINT AS dropped_value_in_cent
FROM by_need a LEFT JOIN by_need b ON b.need > a.need GROUP BY a.need"""

PAYLOAD_TEXT = f"""WITH {DECODED_MESSAGES_CTE}
SELECT "partition", "offset", text AS line FROM decoded"""

UNWRAPPED_LINES = f"""WITH {DECODED_MESSAGES_CTE}
SELECT "partition", "offset", line FROM decoded"""

COMMA_FIELDS = f"""WITH {DECODED_MESSAGES_CTE}
SELECT "partition", "offset", time_text, event_type, product_id, price_text FROM decoded"""

QUARANTINED_MESSAGES = f"""WITH {DECODED_MESSAGES_CTE}
SELECT "partition", "offset",
       CASE WHEN value IS NULL THEN 'no_value'
            WHEN starts_with(text, '"') AND line IS NULL THEN 'bad_json'
            WHEN event_time IS NULL THEN 'no_time'
            ELSE 'no_type' END AS reason,
       text AS line
FROM decoded WHERE event_time IS NULL OR event_type IS NULL"""

_AHEAD_US = "epoch_us(event_time) - epoch_us(broker_time)"
EVENTS_AHEAD_OF_ARRIVAL = f"""WITH {DECODED_MESSAGES_CTE}
SELECT "partition", "offset", event_time, broker_time, {_trunc_div(_AHEAD_US, 1000000)}::BIGINT AS ahead_s
FROM decoded WHERE event_time IS NOT NULL AND {_AHEAD_US} > 3600000000"""

_LAG_MS = _trunc_div("epoch_us(broker_time) - epoch_us(event_time)", 1000)
ARRIVAL_LAG_PER_HOUR = f"""WITH {DECODED_MESSAGES_CTE},
lagged AS (SELECT to_timestamp((floor(epoch(event_time) / 3600) * 3600)::BIGINT) AS hour, {_LAG_MS} AS lag
           FROM decoded WHERE event_time IS NOT NULL)
SELECT hour, count(*)::BIGINT AS events, max(lag)::BIGINT AS max_lag_ms,
       (count(*) FILTER (WHERE lag > 60000))::BIGINT AS over_60s,
       (count(*) FILTER (WHERE lag > 3600000))::BIGINT AS over_1h
FROM lagged GROUP BY hour"""

LATE_ARRIVALS_PER_WINDOW = f"""WITH {DECODED_MESSAGES_CTE},
w AS (SELECT *, (floor(epoch(event_time) / 60) * 60)::BIGINT AS b FROM decoded WHERE event_time IS NOT NULL)
SELECT to_timestamp(b) AS start_event_time, to_timestamp(b + 60) AS end_event_time,
       count(event_type)::BIGINT AS late_events,
       coalesce(sum(price_cents) FILTER (WHERE event_type = 'purchase'), 0)::BIGINT AS late_value_in_cent
FROM w WHERE epoch_us(broker_time) >= (b + 120) * 1000000
GROUP BY b"""

# --- log queries ---------------------------------------------------------

LOG_TIMES = f"SELECT line_no, {_log_time('event_time')} AS event_time FROM shop_log"

LOG_CENTS = f"SELECT line_no, {_cents('price')} AS price_cents FROM shop_log"

TYPED_LOG_EVENTS = f"""WITH {LOG_EVENTS_CTE}
SELECT line_no, event_time, event_type, product_id, price_cents, user_session FROM log_events"""

PURCHASE_LINES = "SELECT line_no, event_time, price FROM shop_log WHERE event_type = 'purchase'"

LOG_WINDOW_METRICS_1H = f"WITH {LOG_EVENTS_CTE}{_window_measures('log_events', 3600)}"

HOURS_OUT_OF_LINE = f"""WITH w AS (SELECT * FROM ({LOG_WINDOW_METRICS_1H})),
span AS (SELECT unnest(generate_series(min(start_event_time), max(start_event_time), INTERVAL 1 HOUR)) AS hour FROM w),
series AS (SELECT hour, coalesce(nr_of_events, 0) AS n FROM span LEFT JOIN w ON start_event_time = hour),
usual AS (SELECT hour, n, median(n) OVER (PARTITION BY extract(hour FROM hour)) AS u FROM series)
SELECT hour, n AS nr_of_events, u::DOUBLE AS usual_nr_of_events FROM usual WHERE n > 3 * u OR 3 * n < u"""


def _hourly(column: str, where: str, measure: str, with_amount: bool = False) -> str:
    amount_agg = f", sum({_price_decimal('price')}) AS a" if with_amount else ""
    amount_col = ", round(coalesce(a, 0), 2)::DECIMAL(20,2) AS value_of_items_sold" if with_amount else ""
    return f"""WITH t AS (SELECT {_log_time('event_time')} AS ts, event_type, price FROM shop_log),
h AS (SELECT (floor(epoch(ts) / 3600) * 3600)::BIGINT AS b, {measure} AS n{amount_agg}
      FROM t WHERE ts IS NOT NULL AND {where} GROUP BY b),
span AS (SELECT min(b) AS lo, max(b) AS hi FROM h),
spine AS (SELECT unnest(generate_series(lo, hi, 3600)) AS b FROM span)
SELECT to_timestamp(spine.b) AS hour, coalesce(n, 0)::BIGINT AS {column}{amount_col}
FROM spine LEFT JOIN h USING (b) ORDER BY hour"""


HOURLY_EVENT_COUNTS = _hourly(
    "number_of_events", "true", "count(*) FILTER (WHERE event_type IS NOT NULL AND event_type <> '')"
)
HOURLY_VIEW_COUNTS = _hourly("number_of_items_viewed", "event_type = 'view'", "count(*)")
HOURLY_CART_COUNTS = _hourly("number_of_items_put_in_cart", "event_type = 'cart'", "count(*)")
HOURLY_SALES = _hourly("number_of_items_sold", "event_type = 'purchase'", "count(*)", True)

HOURLY_ROLLUP = f"""WITH t AS (SELECT {_log_time('event_time')} AS ts, event_type, price FROM shop_log),
h AS (SELECT (floor(epoch(ts) / 3600) * 3600)::BIGINT AS b,
             count(*) AS rows_,
             count(*) FILTER (WHERE event_type IS NOT NULL AND event_type <> '') AS ev,
             count(*) FILTER (WHERE event_type = 'view') AS vw,
             count(*) FILTER (WHERE event_type = 'cart') AS ct,
             count(*) FILTER (WHERE event_type = 'purchase') AS sd,
             sum({_price_decimal('price')}) FILTER (WHERE event_type = 'purchase') AS amt
      FROM t WHERE ts IS NOT NULL GROUP BY b),
span AS (SELECT min(b) AS lo, max(b) AS hi,
                min(b) FILTER (WHERE vw > 0) AS lo_v, max(b) FILTER (WHERE vw > 0) AS hi_v,
                min(b) FILTER (WHERE ct > 0) AS lo_c, max(b) FILTER (WHERE ct > 0) AS hi_c,
                min(b) FILTER (WHERE sd > 0) AS lo_s, max(b) FILTER (WHERE sd > 0) AS hi_s FROM h),
spine AS (SELECT unnest(generate_series(lo, hi, 3600)) AS b, * EXCLUDE (lo, hi), lo, hi FROM span)
SELECT to_timestamp(spine.b) AS hour,
       CASE WHEN spine.b BETWEEN lo AND hi THEN coalesce(ev, 0) END::BIGINT AS number_of_events,
       CASE WHEN spine.b BETWEEN lo_v AND hi_v THEN coalesce(vw, 0) END::BIGINT AS number_of_items_viewed,
       CASE WHEN spine.b BETWEEN lo_c AND hi_c THEN coalesce(ct, 0) END::BIGINT AS number_of_items_put_in_cart,
       CASE WHEN spine.b BETWEEN lo_s AND hi_s THEN coalesce(sd, 0) END::BIGINT AS number_of_items_sold,
       CASE WHEN spine.b BETWEEN lo_s AND hi_s THEN round(coalesce(amt, 0), 2)::DECIMAL(20,2) END AS value_of_items_sold
FROM spine LEFT JOIN h USING (b) ORDER BY hour"""

_SLICED = f"""WITH t AS (SELECT line_no, {_log_time('event_time')} AS ts FROM shop_log),
t0 AS (SELECT min(epoch(ts))::BIGINT AS t0 FROM t),
sliced AS (SELECT line_no, ts, floor((epoch(ts)::BIGINT - t0) / 14400)::BIGINT AS slice FROM t, t0)"""

LINE_SLICES = f"{_SLICED}\nSELECT line_no, slice FROM sliced"

SLICE_SIZES = f"""{_SLICED}
SELECT slice, count(*)::BIGINT AS lines, min(ts) AS first_time, max(ts) AS last_time
FROM sliced WHERE slice IS NOT NULL GROUP BY slice"""

OUT_OF_ORDER_LINES = f"""WITH t AS (SELECT line_no, {_log_time('event_time')} AS event_time FROM shop_log),
timed AS (SELECT * FROM t WHERE event_time IS NOT NULL),
scan AS (SELECT *, max(event_time) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
         FROM timed)
SELECT line_no, event_time, prior_max,
       {_trunc_div('epoch_us(prior_max) - epoch_us(event_time)', 1000000)}::BIGINT AS behind_s
FROM scan WHERE event_time < prior_max"""

ODD_PRICES = f"""SELECT line_no, price, {_cents('price')} AS price_cents,
       CASE WHEN regexp_matches(replace(price, '.', ''), '^[+-]?[0-9]+$')
            THEN try_cast(replace(price, '.', '') AS INTEGER)::BIGINT END AS point_deleted
FROM shop_log
WHERE price IS NOT NULL AND NOT regexp_matches(price, '^-?[0-9]+\\.[0-9]{{2}}$')"""

# --- metrics table and notices ---------------------------------------------

LATEST_VERSIONS = f"WITH {LATEST_CTE}\nSELECT * FROM latest"

VERSION_HISTORY = """
SELECT start_event_time, end_event_time, count(DISTINCT nr_of_events)::BIGINT AS versions,
       min(nr_of_events) AS first_events, max(nr_of_events) AS last_events,
       max(nr_of_events) - min(nr_of_events) AS late_events
FROM metric_versions GROUP BY start_event_time, end_event_time"""

_SUMS = """sum(nr_of_events)::BIGINT AS nr_of_events, sum(nr_items_viewed)::BIGINT AS nr_items_viewed,
       sum(nr_items_put_in_cart)::BIGINT AS nr_items_put_in_cart, sum(nr_items_sold)::BIGINT AS nr_items_sold,
       sum(value_items_sold_in_cent)::BIGINT AS value_items_sold_in_cent"""

HOURLY_TOTALS_OF_LATEST = f"""WITH {LATEST_CTE}
SELECT to_timestamp(b) AS start_event_time, to_timestamp(b + 3600) AS end_event_time, {_SUMS}
FROM (SELECT *, (floor(epoch(start_event_time) / 3600) * 3600)::BIGINT AS b FROM latest) GROUP BY b"""

DAILY_TOTALS_OF_LATEST = f"""WITH {LATEST_CTE}
SELECT start_event_time::DATE AS day, count(*)::BIGINT AS windows, {_SUMS}
FROM latest GROUP BY day"""

STREAM_VS_RECOUNT = f"""WITH {LATEST_CTE}, {DECODED_MESSAGES_CTE},
stored AS (
  SELECT to_timestamp(b) AS start_event_time, to_timestamp(b + 3600) AS end_event_time, {_SUMS}
  FROM (SELECT *, (floor(epoch(start_event_time) / 3600) * 3600)::BIGINT AS b FROM latest) GROUP BY b),
recount AS ({_window_measures('decoded', 3600)})
SELECT coalesce(s.start_event_time, r.start_event_time) AS start_event_time,
       coalesce(s.end_event_time, r.end_event_time) AS end_event_time,
       s.nr_of_events AS stored_nr_of_events, s.nr_items_viewed AS stored_nr_items_viewed,
       s.nr_items_put_in_cart AS stored_nr_items_put_in_cart, s.nr_items_sold AS stored_nr_items_sold,
       s.value_items_sold_in_cent AS stored_value_items_sold_in_cent,
       r.nr_of_events AS recount_nr_of_events, r.nr_items_viewed AS recount_nr_items_viewed,
       r.nr_items_put_in_cart AS recount_nr_items_put_in_cart, r.nr_items_sold AS recount_nr_items_sold,
       r.value_items_sold_in_cent AS recount_value_items_sold_in_cent
FROM stored s FULL OUTER JOIN recount r
  ON s.start_event_time = r.start_event_time AND s.end_event_time = r.end_event_time
WHERE s.nr_of_events IS DISTINCT FROM r.nr_of_events
   OR s.nr_items_viewed IS DISTINCT FROM r.nr_items_viewed
   OR s.nr_items_put_in_cart IS DISTINCT FROM r.nr_items_put_in_cart
   OR s.nr_items_sold IS DISTINCT FROM r.nr_items_sold
   OR s.value_items_sold_in_cent IS DISTINCT FROM r.value_items_sold_in_cent"""

METRIC_VIOLATIONS = """WITH g AS (
  SELECT start_event_time, end_event_time, nr_of_events, count(*) AS n,
         count(*) FILTER (WHERE start_event_time IS NULL OR end_event_time IS NULL OR nr_of_events IS NULL
                          OR nr_items_viewed IS NULL OR nr_items_put_in_cart IS NULL OR nr_items_sold IS NULL
                          OR value_items_sold_in_cent IS NULL) AS nulls,
         count(*) FILTER (WHERE coalesce(nr_of_events NOT BETWEEN -2147483648 AND 2147483647, false)
                          OR coalesce(nr_items_viewed NOT BETWEEN -2147483648 AND 2147483647, false)
                          OR coalesce(nr_items_put_in_cart NOT BETWEEN -2147483648 AND 2147483647, false)
                          OR coalesce(nr_items_sold NOT BETWEEN -2147483648 AND 2147483647, false)
                          OR coalesce(value_items_sold_in_cent NOT BETWEEN -2147483648 AND 2147483647, false)) AS oor
  FROM metric_versions GROUP BY start_event_time, end_event_time, nr_of_events)
SELECT 'null' AS rule, start_event_time, end_event_time, nr_of_events, nulls::BIGINT AS rows FROM g WHERE nulls > 0
UNION ALL
SELECT 'duplicate_key', start_event_time, end_event_time, nr_of_events, n::BIGINT FROM g WHERE n > 1
UNION ALL
SELECT 'out_of_range', start_event_time, end_event_time, nr_of_events, oor::BIGINT FROM g WHERE oor > 0"""

METRICS_OF_ONE_WEEK = """
SELECT * FROM metric_versions
WHERE start_event_time >= TIMESTAMPTZ '2026-03-10 00:00:00+00' AND start_event_time < TIMESTAMPTZ '2026-03-17 00:00:00+00'"""

METRICS_WITH_DATE = "SELECT *, start_event_time::DATE AS window_date FROM metric_versions"

NOTIFICATION_MESSAGES = """
SELECT start_event_time, end_event_time, nr_of_events,
       '{"start_event_time":"' || strftime(start_event_time, '%Y-%m-%dT%H:%M:%S.%gZ') ||
       '","end_event_time":"' || strftime(end_event_time, '%Y-%m-%dT%H:%M:%S.%gZ') ||
       '","nr_of_events":' || nr_of_events::VARCHAR || '}' AS value
FROM metric_versions"""

NOTICE_KEYS = f"""WITH {DECODED_NOTICES_CTE}
SELECT "partition", "offset", valid, start_event_time, end_event_time, nr_of_events FROM notices"""

REJECTED_NOTICES = f"""WITH {DECODED_NOTICES_CTE}
SELECT "partition", "offset", broker_time, text AS value FROM notices WHERE NOT valid"""

_RESOLVED = f"""WITH {DECODED_NOTICES_CTE}, {DISTINCT_VERSIONS_CTE},
resolved AS (
  SELECT n."partition", n."offset", n.broker_time, v.*
  FROM notices n JOIN versions v
    ON n.start_event_time = v.start_event_time AND n.end_event_time = v.end_event_time
   AND n.nr_of_events = v.nr_of_events
  WHERE n.valid)"""

RESOLVED_NOTICES = f"""{_RESOLVED}
SELECT "partition", "offset", start_event_time, end_event_time, nr_of_events, nr_items_viewed,
       nr_items_put_in_cart, nr_items_sold, value_items_sold_in_cent FROM resolved"""

_ORPHANS = f"""WITH {DECODED_NOTICES_CTE},
orphans AS (
  SELECT n."partition", n."offset", n.start_event_time, n.end_event_time, n.nr_of_events
  FROM notices n
  WHERE n.valid AND NOT EXISTS (
    SELECT 1 FROM metric_versions m
    WHERE m.start_event_time = n.start_event_time AND m.end_event_time = n.end_event_time
      AND m.nr_of_events = n.nr_of_events))"""

ORPHAN_NOTICES = f"{_ORPHANS}\nSELECT * FROM orphans"

UNANNOUNCED_VERSIONS = f"""WITH {DECODED_NOTICES_CTE}, {DISTINCT_VERSIONS_CTE}
SELECT v.* FROM versions v
WHERE NOT EXISTS (
  SELECT 1 FROM notices n
  WHERE n.valid AND n.start_event_time = v.start_event_time
    AND n.end_event_time = v.end_event_time AND n.nr_of_events = v.nr_of_events)"""

NOTICE_REPORTS = f"""{_RESOLVED}
SELECT "partition", "offset", {_report()} AS report FROM resolved"""

ORPHAN_WARNINGS = f"""{_ORPHANS}
SELECT "partition", "offset", {_warning()} AS warning FROM orphans"""

REPEATED_NOTICES = f"""WITH {DECODED_NOTICES_CTE}
SELECT start_event_time, end_event_time, nr_of_events, count(*)::BIGINT AS deliveries,
       min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time
FROM notices WHERE valid GROUP BY start_event_time, end_event_time, nr_of_events HAVING count(*) >= 2"""

NOTICE_DELAYS = f"""{_RESOLVED}
SELECT "partition", "offset", end_event_time, broker_time,
       {_trunc_div('epoch_us(broker_time) - epoch_us(end_event_time)', 1000)}::BIGINT AS delay_ms
FROM resolved"""

NOTICE_OUTCOMES = f"""WITH {DECODED_NOTICES_CTE}, {DISTINCT_VERSIONS_CTE}
SELECT n."partition", n."offset",
       CASE WHEN NOT n.valid THEN 'rejected' WHEN v.nr_of_events IS NOT NULL THEN 'report' ELSE 'orphan' END AS status,
       CASE WHEN NOT n.valid THEN NULL
            WHEN v.nr_of_events IS NOT NULL THEN {_report('v.')}
            ELSE {_warning('n.')} END AS text
FROM notices n LEFT JOIN versions v
  ON n.start_event_time = v.start_event_time AND n.end_event_time = v.end_event_time
 AND n.nr_of_events = v.nr_of_events"""

CURRENT_WINDOW_REPORTS = f"""WITH {LATEST_CTE}
SELECT start_event_time, end_event_time, {_report()} AS report FROM latest"""

WINDOW_BOUND_TEXTS = f"""
SELECT DISTINCT start_event_time, end_event_time,
       {_day_first('start_event_time')} AS from_text, {_day_first('end_event_time')} AS to_text
FROM metric_versions"""

WINDOW_AMOUNTS = f"""
SELECT DISTINCT start_event_time, end_event_time, value_items_sold_in_cent,
       {_amount('value_items_sold_in_cent')} AS amount
FROM metric_versions"""


MISSED_WINDOWS = f"""WITH recount AS ({WINDOW_METRICS_60S}),
newest AS (
  SELECT start_event_time, end_event_time, max(nr_of_events) AS stored_nr_of_events
  FROM metric_versions GROUP BY ALL
)
SELECT recount.*, stored_nr_of_events
FROM recount LEFT JOIN newest USING (start_event_time, end_event_time)
WHERE stored_nr_of_events IS NULL OR nr_of_events > stored_nr_of_events"""

SESSIONS_PER_DAY = f"""WITH typed AS ({TYPED_LOG_EVENTS}),
visits AS (
  SELECT user_session, min(event_time) AS first_time,
         count(*) FILTER (event_type = 'view') > 0 AS viewed,
         count(*) FILTER (event_type = 'cart') > 0 AS carted,
         count(*) FILTER (event_type = 'purchase') > 0 AS bought
  FROM typed WHERE event_time IS NOT NULL AND user_session <> '' GROUP BY user_session
)
SELECT (first_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS sessions,
       count(*) FILTER (viewed) AS viewed, count(*) FILTER (carted) AS carted,
       count(*) FILTER (bought) AS bought, count(*) FILTER (carted AND NOT bought) AS abandoned
FROM visits GROUP BY day"""


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name."""
    return {
        "window_metrics": WINDOW_METRICS_60S,
        "stream_window_metrics": WINDOW_METRICS_60S,
        "gap_filled_window_metrics": GAP_FILLED_WINDOWS_60S,
        "event_type_profile": EVENT_TYPE_SPELLINGS,
        "decode_messages": DECODED_MESSAGES,
        "message_text": PAYLOAD_TEXT,
        "unwrap_payload": UNWRAPPED_LINES,
        "extract_fields": COMMA_FIELDS,
        "undecodable_messages": QUARANTINED_MESSAGES,
        "shifted_field_messages": SHIFTED_FIELDS,
        "late_event_drops": LATE_DROPS,
        "lateness_budget": LOSS_BY_DELAY,
        "unusual_hours": HOURS_OUT_OF_LINE,
        "duplicate_messages": REPEATED_PAYLOADS,
        "future_events": EVENTS_AHEAD_OF_ARRIVAL,
        "arrival_lag_by_hour": ARRIVAL_LAG_PER_HOUR,
        "late_arrivals": LATE_ARRIVALS_PER_WINDOW,
        "parse_event_time": LOG_TIMES,
        "price_to_cents": LOG_CENTS,
        "decode_log_events": TYPED_LOG_EVENTS,
        "filter_event_type": PURCHASE_LINES,
        "log_window_metrics": LOG_WINDOW_METRICS_1H,
        "hourly_events": HOURLY_EVENT_COUNTS,
        "hourly_views": HOURLY_VIEW_COUNTS,
        "hourly_carts": HOURLY_CART_COUNTS,
        "hourly_sales": HOURLY_SALES,
        "hourly_rollup_report": HOURLY_ROLLUP,
        "replay_log_in_slices": LINE_SLICES,
        "replay_slice_sizes": SLICE_SIZES,
        "out_of_order_log_lines": OUT_OF_ORDER_LINES,
        "price_format_audit": ODD_PRICES,
        "latest_metrics": LATEST_VERSIONS,
        "upsert_window_metrics": LATEST_VERSIONS,
        "metric_version_history": VERSION_HISTORY,
        "metrics_hourly_rollup": HOURLY_TOTALS_OF_LATEST,
        "daily_metrics_from_latest": DAILY_TOTALS_OF_LATEST,
        "reconcile_stream_with_batch": STREAM_VS_RECOUNT,
        "check_metrics": METRIC_VIOLATIONS,
        "scan_metrics_range": METRICS_OF_ONE_WEEK,
        "store_metrics_by_date": METRICS_WITH_DATE,
        "encode_notifications": NOTIFICATION_MESSAGES,
        "decode_notifications": NOTICE_KEYS,
        "split_malformed_notifications": REJECTED_NOTICES,
        "resolve_notifications": RESOLVED_NOTICES,
        "orphan_notifications": ORPHAN_NOTICES,
        "unannounced_revisions": UNANNOUNCED_VERSIONS,
        "render_reports": NOTICE_REPORTS,
        "render_orphan_warnings": ORPHAN_WARNINGS,
        "repeated_notifications": REPEATED_NOTICES,
        "notification_latency": NOTICE_DELAYS,
        "report_notifications": NOTICE_OUTCOMES,
        "report_current_windows": CURRENT_WINDOW_REPORTS,
        "window_bounds_text": WINDOW_BOUND_TEXTS,
        "cents_to_amount": WINDOW_AMOUNTS,
        "backfill_missed_windows": MISSED_WINDOWS,
        "daily_session_funnel": SESSIONS_PER_DAY,
    }
