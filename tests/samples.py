"""Small event logs and tables for tests. All data, including the malformed text, is synthetic."""

import csv
import io
import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sessionworth.operators.small import create_small_dataframe
from sessionworth.schema import BASE_MODELS, EVENT_COLUMNS, EVENT_SCHEMA, LABEL

TRAIN = [
    # s1 has a full funnel; s2 sorts after it by ID but has an earlier timestamp.
    ("2025-06-03 10:00:00", "view", "p1", "c1", "u1", "s1", 30.0),
    ("2025-06-03 10:00:30", "view", "p2", "c1", "u1", "s1", 30.0),
    ("2025-06-03 10:01:00", "add_to_cart", "p2", "c1", "u1", "s1", 30.0),
    ("2025-06-03 10:01:40", "buy", "p2", "c1", "u1", "s1", 30.0),
    ("2025-06-02 09:00:00", "view", "p1", "c1", "u1", "s2", 5.0),
    # s3 has two users and two labels, and runs from Sunday into Monday.
    ("2025-06-08 23:59:50", "view", "p3", "c2", "u2", "s3", 10.0),
    ("2025-06-09 00:00:10", "add_to_cart", "p3", "c2", "u1", "s3", 20.0),
    # In order: unparseable timestamp, null product, null event type and user, null session.
    ("not-a-time", "view", "p4", "c2", "u2", "s4", 8.0),
    ("2025-07-01 12:00:00", "remove", None, None, "u3", "s5", 2.0),
    ("2025-07-01 13:00:00", None, "p5", "c3", None, "s6", 4.0),
    ("2025-07-02 08:00:00", "view", "p6", "c3", "u2", None, 99.0),
]
TEST = [
    ("2025-07-07 08:00:00", "view", "p1", "c1", "u1", "t1", None),
    ("2025-07-07 08:00:04", "wishlist", "p1", "c1", "u1", "t1", None),
    ("not-a-time", "buy", "p2", "c1", "u9", "t2", None),
]

_EDGE_CASE_IDS = ["", " ", "a", "A", "a ", "\u00e9", "e\u0301", 'it\'s "x", ${y}\\']
_EDGE_CASE_IDS += [
    "\uffee",
    "\U0001f6d2",
]  # Code point order and UTF-16 order differ for these.
_EVENT_TYPES = [
    *["view"] * 8,
    "add_to_cart",
    "add_to_cart",
    "buy",
    "VIEW",
    "buy ",
    "a.b`c",
    "",
    None,
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024-02-30 10:00:00",
    "2024-04-09",
    "09/04/2024 10:00",
]
_COLUMNS = (*EVENT_COLUMNS, LABEL)


def event(
    session, user="u", time=None, kind="view", product="p", category="c", value=None
):
    """Build an event row, using defaults for any unspecified fields."""
    return time, kind, product, category, user, session, value


def make_events_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, EVENT_SCHEMA)


def generate_edge_case_events(
    seed: int, count: int, extra_types: Sequence[str] = ()
) -> list[tuple]:
    """Generate events with user and session skew, duplicates, ties, nulls and edge-case strings."""
    rng = random.Random(seed)
    sessions = [
        *_EDGE_CASE_IDS,
        *(f"s{i}" for i in range(10 * seed, 10 * seed + count // 3)),
        None,
    ]
    users = [
        *_EDGE_CASE_IDS,
        *(f"u{i}" for i in range(5 * seed, 5 * seed + count // 8)),
        None,
        None,
    ]
    user_by_session = {
        session: rng.choice([rng.choice(users)] * 2 + ["guest"]) for session in sessions
    }

    def generate_timestamp() -> str | None:
        offset = timedelta(hours=6 * rng.randrange(20), seconds=rng.randrange(2))
        timestamp = datetime(2024, 4, 8) + offset
        formats = [
            "{:%F %T}",
            " {:%F %T} ",
            "{:%FT%T}.5Z",
            "{:%F %T}.000001999",
            "{:%F %T}-03:30",
        ]
        return (
            rng.choice(_INVALID_TIMESTAMPS)
            if rng.random() < 0.2
            else rng.choice(formats).format(timestamp)
        )

    rows = []
    for _ in range(count):
        session = "s5hot" if rng.random() < 0.2 else rng.choice(sessions)
        use_random_user = session == "s5hot" or rng.random() < 0.1
        user = (
            rng.choice(users[len(users) // 6 :])
            if use_random_user
            else user_by_session[session]
        )
        amounts = [round(rng.uniform(-5, 90), 2) for _ in range(4)]
        value = rng.choice([None, nan, inf, 0.0, *amounts])
        product_and_category = rng.choice([*_EDGE_CASE_IDS, None, None]), rng.choice(
            ["c", "C", "", None]
        )
        rows.append(
            event(
                session,
                user,
                generate_timestamp(),
                rng.choice([*_EVENT_TYPES, *extra_types]),
                *product_and_category,
                value,
            )
        )
    return rows + [event("copied", "bot", "2024-04-09 00:00:00", value=1.5)] * (
        count // 4
    )


def write_edge_case_tables(data_dir: Path) -> None:
    """Write an edge-case Parquet file for every table that the built-in queries read."""
    rng = random.Random(0)
    delivery_times = [datetime(2024, 5, day, 2, tzinfo=UTC) for day in (2, 3)]
    late_events = _make_events_table(generate_edge_case_events(3, 60, ["late_only"]))
    tables = {
        "train_events": _make_events_table(
            generate_edge_case_events(1, 400, ["train_only"])
        ),
        "test_events": _make_events_table(
            generate_edge_case_events(2, 150, ["test_only"])
        ).drop_columns(LABEL),
        "late_events": late_events.append_column(
            "delivered_at", [rng.choices(delivery_times, k=len(late_events))]
        ),
        "csv_lines": _make_csv_lines(),
        "past_oof_scores": _make_out_of_fold_scores(rng),
        "past_test_scores": _make_test_scores(rng),
        "search_trials": _make_search_trials(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")


def csv_line(fields: Sequence, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def write_csv(path: Path, rows) -> str:
    path.write_text("".join(csv_line(row) + "\r\n" for row in rows))
    return str(path)


def _make_events_table(rows: Sequence[tuple]) -> pa.Table:
    return pa.table(list(map(list, zip(*rows, strict=True))), names=_COLUMNS)


def _make_csv_lines() -> pa.Table:
    rows = generate_edge_case_events(4, 40)
    header = ",".join(_COLUMNS)
    malformed_lines = ["", " ", "a,b", ",,,,,,", ",,,,,,,"]
    malformed_lines += ['"open,a', 'a"b,c', '"a"b,c', '"","NA",NaN,null,Na']
    labels = [" 1.25e2 ", "+.5", "5."]
    labels += ["12,50", '"12,50"', "1e999", "Infinity", "1d", "0x1p3", "1_0"]
    files = [
        [
            header,
            *map(csv_line, rows),
            *malformed_lines,
            *(f",,,,,s,{label}" for label in labels),
        ],
        [csv_line(row[::-1], csv.QUOTE_ALL) for row in [_COLUMNS, *rows[:9]]],
        [
            "\ufeff" + csv_line(EVENT_COLUMNS, csv.QUOTE_ALL),
            *(csv_line(r[:6]) for r in rows[:9]),
        ],
        [f",user_id,{header}", *(f"0,first,{csv_line(row)}" for row in rows[:9])],
        [header.replace("user_id", "User_Id"), "", *map(csv_line, rows[:2])],
        [f'"{header}', csv_line(rows[0])],
        ["", header],
        [header],
    ]
    return pa.Table.from_pylist(
        [
            {"file_id": file_id, "line_no": file_id + 2 * line_index, "line": line}
            for file_id, lines in enumerate(files)
            for line_index, line in reversed(list(enumerate(lines)))
        ]
    )


def _add_noise(rng: random.Random, value: float) -> float | None:
    return rng.choice([None, nan, -inf]) if rng.random() < 0.1 else rng.gauss(value, 4)


def _make_out_of_fold_scores(rng: random.Random) -> pa.Table:
    rows = []
    for _ in range(300):
        session_value = rng.uniform(-5, 40)
        key = {
            "user_session": f"s{rng.randrange(200)}",
            "user_id": rng.choice(["u", "U", None]),
        }
        values = {
            name: _add_noise(rng, session_value) for name in (LABEL, *BASE_MODELS)
        }
        rows.append(key | {"fold": rng.choice([-1, 0, 0, 7])} | values)
    table = pa.Table.from_pylist(rows + rows[:20])
    return table.set_column(2, "fold", table["fold"].cast(pa.int32()))


def _make_test_scores(rng: random.Random) -> pa.Table:
    rows = [
        {
            "user_session": rng.choice(_EDGE_CASE_IDS),
            "user_id": rng.choice(["u", "U", None]),
            "model": rng.choice([*BASE_MODELS, "Subsampled"]),
            "prediction": _add_noise(rng, 1),
        }
        for _ in range(200)
    ]
    return pa.Table.from_pylist(rows + rows[:20])


def _make_search_trials(rng: random.Random) -> pa.Table:
    invalid_fold_mses = [
        None,
        [],
        [1.0] * 4,
        [1.0] * 6,
        [1.0] * 4 + [None],
        [nan] * 5,
        [-inf] * 5,
    ]
    int_type, float_type = pa.int32(), pa.float64()
    params_type = pa.struct(
        {
            "trees": int_type,
            "learning_rate": float_type,
            "max_depth": int_type,
            "max_leaves": int_type,
        }
        | {
            "row_fraction": float_type,
            "column_fraction": float_type,
            "l2_penalty": float_type,
        }
    )
    studies = [
        (1, "advanced", "leaf_capped", 60),
        (1, "advanced", "other", 3),
        (2, "basic", "subsampled", 25),
    ]
    rows = [
        {
            "search_id": search_id,
            "preset": preset,
            "model": model,
            "trial_id": 2 * trial,
            "fold_mse": (
                rng.choice(invalid_fold_mses)
                if model == "other" or rng.random() < 0.4
                else [float(rng.randrange(8 - trial // 10, 12))] * 5
            ),
        }
        for search_id, preset, model, num_trials in studies
        for trial in range(num_trials)
    ]
    trial_params = [
        rng.choice([None, {"trees": i, "learning_rate": nan}]) for i in range(len(rows))
    ]
    table = pa.Table.from_pylist(rows).append_column(
        "params", pa.array(trial_params, params_type)
    )
    return pa.concat_tables([table, table[:30]])
