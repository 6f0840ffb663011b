"""Shared common table expressions (CTEs) for building the DuckDB reference queries.

They favour readability, using full-table windows and joins, and share no logic with the Spark
code they validate.
"""

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?"
    r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?"
)

FUNNEL_COUNTS = """
    count(*) FILTER (event_type = 'view') AS view_count,
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_count,
    count(*) FILTER (event_type = 'buy') AS buy_count"""

TYPED_FUNNEL_COUNTS = """
    sum((event_type = 'view')::INT)::BIGINT AS view_count,
    sum((event_type = 'add_to_cart')::INT)::BIGINT AS add_to_cart_count,
    sum((event_type = 'buy')::INT)::BIGINT AS buy_count"""

FUNNEL_RATES = """
    add_to_cart_count / (view_count + 1) AS view_to_cart_rate,
    buy_count / (add_to_cart_count + 1) AS cart_to_buy_rate"""


def parse_timestamp(column: str) -> str:
    """Return SQL that parses a string column into a UTC timestamp."""
    text = f"trim({column}, ' ')"
    return rf"""
    CASE WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') AND NOT starts_with({text}, '0000')
    THEN try_cast(left({text}, 19) AS TIMESTAMP)
        + to_microseconds(rpad(regexp_extract({text}, '\.(\d+)', 1), 6, '0')::BIGINT)
        - to_minutes(CASE WHEN {text}[-6] IN ('+', '-')
            THEN {text}[-6:-4]::INT * 60 + ({text}[-6] || {text}[-2:])::INT ELSE 0 END)
    END"""


def clip_and_round(expr: str) -> str:
    """Return SQL that clips a prediction at zero and rounds it to two decimal places."""
    return f"round_even(greatest(coalesce({expr}, 0), 0) * 100, 0) / 100"


def log(prefix: str, source: str, types_from: str | None = None) -> str:
    """Build the CTEs derived from an event log.

    These include ``<prefix>_log``, ``_sessions``, ``_users``, ``_pairs`` and ``_features``.
    """
    return f"""
{prefix}_log AS (
    SELECT *, {parse_timestamp("event_time")} AS instant,
        CASE WHEN isfinite(session_value) THEN session_value END AS label
    FROM {source}),
{prefix}_types AS (
    SELECT coalesce(list(DISTINCT event_type ORDER BY event_type), []) AS types
    FROM {types_from or source} WHERE event_type IS NOT NULL),
{prefix}_sessions AS (
    SELECT user_session,
        count(*) AS event_rows,
        count(product_id) AS total_events,
        count(DISTINCT product_id) AS unique_products,
        count(DISTINCT category_id) AS unique_categories,
        unique_products / nullif(total_events, 0) AS product_diversity,
        unique_categories / nullif(total_events, 0) AS category_diversity,
        histogram(event_type) AS per_type,
        {TYPED_FUNNEL_COUNTS}, {FUNNEL_RATES},
        min(instant) AS start_time,
        max(instant) AS end_time,
        (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS session_duration_sec,
        total_events / if(session_duration_sec = 0, 1, session_duration_sec) AS events_per_sec,
        hour(start_time)::INT AS start_hour,
        (isodow(start_time) - 1)::INT AS start_day_of_week,
        month(start_time)::INT AS start_month,
        count(label) AS labelled_events,
        min(label) AS min_value,
        max(label) AS max_value,
        avg(label) AS session_value,
        count(DISTINCT user_id) AS user_count,
        max(user_id) AS deciding_user
    FROM {prefix}_log WHERE user_session IS NOT NULL GROUP BY user_session),
{prefix}_users AS (
    SELECT user_id,
        count(DISTINCT user_session) AS session_count,
        count(product_id) AS product_events,
        product_events / nullif(session_count, 0) AS user_avg_events,
        histogram(event_type) AS per_type,
        {TYPED_FUNNEL_COUNTS}
    FROM {prefix}_log WHERE user_id IS NOT NULL GROUP BY user_id),
{prefix}_pairs AS (
    SELECT user_id, s.*
    FROM (SELECT DISTINCT user_session, user_id FROM {prefix}_log)
    JOIN {prefix}_sessions s USING (user_session)),
{prefix}_by_id AS (
    SELECT user_session, user_id, user_count, deciding_user,
        if(user_id IS NULL, NULL, lag(user_session) OVER by_id) AS prev_session,
        if(user_id IS NULL, NULL, lag(session_value) OVER by_id) AS prev_value
    FROM {prefix}_pairs WINDOW by_id AS (PARTITION BY user_id ORDER BY user_session)),
{prefix}_shared AS (
    SELECT user_session, user_count, deciding_user, prev_session, prev_value AS prev_session_value
    FROM {prefix}_by_id WHERE user_id IS NOT DISTINCT FROM deciding_user),
{prefix}_by_time AS (
    SELECT user_session, user_id, start_time,
        lag(if(is_offered, user_session, NULL) IGNORE NULLS) OVER by_time AS prev_session,
        lag(if(is_offered, session_value, NULL) IGNORE NULLS) OVER by_time AS prev_value
    FROM (SELECT *, user_id IS NOT NULL AND labelled_events > 0 AS is_offered FROM {prefix}_pairs)
    WINDOW by_time AS (PARTITION BY user_id ORDER BY start_time NULLS LAST, user_session)),
{prefix}_features AS (
    SELECT user_session, user_id, total_events, unique_products, unique_categories,
        if(p.view_count IS NULL, NULL, [coalesce(p.per_type[t], 0)::BIGINT FOR t IN types])
            AS type_counts,
        session_duration_sec, events_per_sec, view_to_cart_rate, cart_to_buy_rate,
        product_diversity, category_diversity, start_hour, start_day_of_week, start_month,
        session_value, user_avg_events,
        if(u.view_count IS NULL, NULL, [coalesce(u.per_type[t], 0)::BIGINT FOR t IN types])
            AS user_type_counts,
        prev_session_value
    FROM (SELECT *, (FROM {prefix}_types) AS types FROM {prefix}_pairs) p
    LEFT JOIN {prefix}_users u USING (user_id)
    JOIN {prefix}_shared USING (user_session))"""


def least_squares_cte(name: str, source: str, a: str, b: str, c: str) -> str:
    """Build a CTE that regresses ``session_value`` on three columns per ``grp`` in ``source``.

    The columns must be linearly independent. The CTE ``name`` contains ``intercept``, ``wa``,
    ``wb`` and ``wc``, solved using Cramer's rule.
    """
    return f"""
{name} AS (
    SELECT grp,
        aa * (bb * cc - bc * bc) - ab * (ab * cc - bc * ac) + ac * (ab * bc - bb * ac) AS det,
        (ay * (bb * cc - bc * bc) - ab * (yb * cc - bc * cy) + ac * (yb * bc - bb * cy))
            / det AS wa,
        (aa * (yb * cc - bc * cy) - ay * (ab * cc - bc * ac) + ac * (ab * cy - yb * ac))
            / det AS wb,
        (aa * (bb * cy - yb * bc) - ab * (ab * cy - yb * ac) + ay * (ab * bc - bb * ac))
            / det AS wc,
        mean_y - wa * mean_a - wb * mean_b - wc * mean_c AS intercept
    FROM (
        SELECT grp, avg({a}) AS mean_a, avg({b}) AS mean_b, avg({c}) AS mean_c,
            avg(session_value) AS mean_y,
            var_pop({a}) AS aa, var_pop({b}) AS bb, var_pop({c}) AS cc,
            covar_pop({a}, {b}) AS ab, covar_pop({a}, {c}) AS ac, covar_pop({b}, {c}) AS bc,
            covar_pop({a}, session_value) AS ay, covar_pop({b}, session_value) AS yb,
            covar_pop({c}, session_value) AS cy
        FROM {source} GROUP BY grp))"""


def select_training_folds(source: str) -> str:
    """Return a subquery that selects, for each held-out fold ``grp``, all other folds' rows."""
    return f"""(
        FROM (SELECT *, unnest((SELECT list(DISTINCT fold) FROM {source})) AS grp FROM {source})
        WHERE grp <> fold)"""


UNLABELLED_EVENTS = "(SELECT *, NULL::DOUBLE AS session_value FROM test_events)"
TRAIN_CTES = log("train", "train_events")
TEST_CTES = log("test", UNLABELLED_EVENTS)

FOLDS_CTE = """
folded AS (
    SELECT *, (ntile(5) OVER (ORDER BY user_session, user_id NULLS FIRST) - 1)::INT AS fold
    FROM train_pairs WHERE session_value IS NOT NULL)"""
