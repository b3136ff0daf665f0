"""Edge-case test tables. All names, URLs and malformed strings are synthetic."""

from math import inf, nan

from tests.building import parse_utc, with_row_ids

MAX_INT64 = 2**63 - 1
LARGE_ID = 7_000_000_001

RATINGS = with_row_ids(
    [
        (1, 10, 5.0, parse_utc("2024-01-01")),
        (1, 10, 3.0, parse_utc("2024-01-01")),
        (1, 10, 4.0, None),
        (1, 10, 99.0, parse_utc("2025-06-01")),
        (1, 11, 5.0, parse_utc("2024-01-01T23:59:59.999999")),
        (1, 11, 5.0, parse_utc("2024-01-01T23:59:59.999999")),
        (1, 12, 0.5, parse_utc("2024-01-31T20:00")),
        (1, 13, 2.0, parse_utc("2024-12-31T23:59:59")),
        (1, LARGE_ID, 2.5, parse_utc("2025-01-01")),
        (2, 10, 4.0, parse_utc("1969-12-31T23:59:59.5")),
        (2, 11, 4.0, parse_utc("2025-03-09T02:30")),
        (2, 12, 4.0, None),
        (2, 99, 1.0, parse_utc("2025-03-09T02:30")),
        (3, 10, 1.0, parse_utc("2025-03-09T02:30")),
        (3, 12, 3.7, parse_utc("2025-03-10")),
        (3, 13, 3.5, parse_utc("2025-03-10")),
        (3, 99, 5.0, parse_utc("2025-03-11")),
        (-4, -14, 2.0, parse_utc("2025-04-01")),
        (-4, 13, 2.0, parse_utc("2025-04-01")),
        (-4, LARGE_ID, 4.5, parse_utc("2025-04-01")),
        (MAX_INT64, 10, 3.0, parse_utc("2025-05-01")),
        (MAX_INT64, 99, 3.0, parse_utc("2025-05-01")),
        (10, 10, 2.0, None),
        *[
            (8, mid, 3.0, parse_utc("2025-05-02"))
            for mid in (10, 11, 12, 13, -14, 99, LARGE_ID)
        ],
        *[(6, mid, None, None) for mid in (10, 11, 12, 13, -14, 15, LARGE_ID)],
        (None, 10, 4.0, parse_utc("2025-05-01")),
        (None, None, None, None),
        (5, None, 4.0, parse_utc("2025-05-01")),
        (5, 10, nan, parse_utc("2025-05-01")),
        (5, 11, inf, parse_utc("2024-05-01")),
        (5, 12, -inf, parse_utc("2025-05-01")),
        (5, 13, 0.0, parse_utc("2025-05-01")),
        (5, 77, 5.0000001, parse_utc("2025-05-01")),
    ]
)


def _make_message(
    value: str | None, received_at: str, sent_at: str | None = None, topic: str = "web"
) -> tuple:
    return (
        topic,
        None,
        value,
        sent_at and parse_utc(f"2026-01-{sent_at}"),
        parse_utc(f"2026-01-{received_at}"),
    )


_MESSAGES = with_row_ids(
    [
        _make_message("1::12::3", "01T23:00:01"),
        _make_message("1::10::5", "01T23:00:02", "01T22:59:59"),
        _make_message("1::11::5::more::", "01T23:00:59.999999", topic="app"),
        _make_message("1::10::5", "01T23:00:30"),
        _make_message("1::13::4", "01T23:01:00", "01T22:51:00"),
        _make_message("1::12::5", "01T23:02:00", "01T22:51:59.999999"),
        _make_message("2::10::3::99", "01T23:00:10", "02T05:00:00"),
        _make_message("2::15::1", "01T23:59:59"),
        _make_message("2::11::4", "02T00:00:00"),
        _make_message("2::13::4", "02T00:01:00"),
        _make_message("3::99::4", "01T23:00:20"),
        _make_message("3::10::1", "01T23:00:21"),
        _make_message("3::10::2", "01T23:00:21"),
        _make_message("+007::0010::+5", "01T23:30:00", topic="a b/c+%"),
        _make_message("7::11::5", "01T23:31:00", topic=""),
        _make_message("7::13::2", "01T23:32:00"),
        _make_message("7::10::5", "01T23:33:00"),
        _make_message("-4::-14::-1", "02T00:30:00"),
        _make_message("5::13::0", "02T00:30:00"),
        _make_message("5::12::10", "02T01:30:00"),
        _make_message(f"{MAX_INT64}::{LARGE_ID}::5", "02T01:30:00"),
        _make_message(f"{MAX_INT64 + 1}::10::5", "02T01:30:00"),
        _make_message(f"{-MAX_INT64 - 1}::10::5", "02T01:30:00"),
        *[
            _make_message(text, "02T02:00:00")
            for text in (
                None,
                "",
                "heartbeat: ok",
                "::",
                "4::12",
                "::1::2",
                "3::x::4",
                "1:::2::3",
                "9::10::3:::4",
                "5::12::4.5",
                "5::12:: -4.50\t",
                "5::12::4.",
                f"5::12::{MAX_INT64 + 1}",
                f"5::12::{MAX_INT64 + 1}.5",
                "5::12::4,5",
                "5::12::1e1",
                "5::12::NaN",
                "5::12::５",
                "6:: 7 ::2",
                "6::7::2\n",
                "6::7::2\r",
                "6::7:: 2",
                "7::2::",
                "ERROR not saved\n\tat Cache::load\r\n9::10::4\r9::11::2::☆",
            )
        ],
    ]
)

_UPDATES = with_row_ids(
    [
        (
            " FC10\t",
            " Amélie 　 Two ",
            "(1999)",
            None,
            "|Bo| Al |Bo||al",
            parse_utc("2025-02-01"),
        ),
        ("fc10", "Older", "2001", "Someone", "Cy", parse_utc("2025-01-01")),
        ("fc11", "First of equals", "19990", "A", None, parse_utc("2025-01-01")),
        ("fc11", " ", "12 1997–1999", " Di\nRector ", " | ", parse_utc("2025-01-01")),
        ("fc11", "Undated", "unknown", None, "", None),
        ("FC500", "謡淆", "１９９９", None, "Solo", None),
        ("fc501", None, None, None, None, None),
        (None, "No code", "0099", None, None, parse_utc("2025-01-01")),
        ("　 ", "Blank code", None, None, None, parse_utc("2025-01-01")),
    ]
)

_FETCHES = with_row_ids(
    [
        ("fc10", 200, "https://img.example/old", parse_utc("2025-01-01")),
        ("\tFC10 ", 200, " https://img.example/new ", parse_utc("2025-01-02")),
        ("fc10", 404, "https://img.example/placeholder", parse_utc("2025-01-03")),
        ("fc10", 200, " \t", parse_utc("2025-01-04")),
        ("fc11", 200, "https://img.example/a", None),
        ("fc11", 200, "https://img.example/b", None),
        ("fc12", None, None, parse_utc("2025-01-01")),
        ("fc12", 200, None, parse_utc("2025-01-01")),
        ("fc500", 200, "https://img.example/500", parse_utc("2025-01-01")),
        ("fc999", 200, "https://img.example/999", parse_utc("2025-01-01")),
        (None, 200, "https://img.example/none", parse_utc("2025-01-01")),
        ("  ", 200, "https://img.example/blank", parse_utc("2025-01-01")),
    ]
)

_LINES = [
    "user::movie::stars::time",
    None,
    " \r",
    "1::10::1::1704067200",
    "1::12::4.5::1800000000\r",
    "1::13::1::1",
    "2::12::1::0",
    " 20 :: 10 :: 3 :: 5 ",
    "20::10::4::5",
    "5::10::2::7",
    "21::10::4::17040672000",
    "21::10::5.5::1",
    "21::10::.5::1",
    "+21::10::4::1",
    f"{MAX_INT64}::011::0.50::1",
    f"{MAX_INT64 + 1}::10::4::1",
    "21::x::4::1",
    "21::10::4",
    "21::10::4::1::",
    "21,10,4,1",
]

# Synthetic test records; two are intentionally invalid UTF-8.
_RECORD_VALUES = [
    b"1::10::5",
    b"2::11::4",
    b"\xff::10::5",
    None,
    b"3::10::2::\xff",
    b"1::12::3",
]

EDGE_CASE_TABLES = {
    "ratings": RATINGS,
    "rating_messages": _MESSAGES + [_MESSAGES[i] for i in (1, 1, 5, 10, 23, 29, 32)],
    "broker_records": with_row_ids(
        [
            (
                None,
                value,
                topic,
                partition,
                offset,
                parse_utc(f"2026-01-01T23:0{offset % 3}"),
            )
            for topic, partition in (
                ("log_web", 0),
                ("log_web", 1),
                ("log_app", 0),
                ("LOG_APP", 0),
            )
            for offset, value in enumerate(_RECORD_VALUES, LARGE_ID)
        ]
    ),
    "broker_commits": with_row_ids(
        [
            ("recommender", "log_web", 0, LARGE_ID + 5, None),
            ("recommender", "log_web", 0, LARGE_ID + 1, None),
            ("recommender", "log_app", 0, LARGE_ID + 99, None),
            ("archiver", "log_web", 1, LARGE_ID + 99, None),
        ]
    ),
    "rating_dump_lines": with_row_ids([("delivery.dat", line) for line in _LINES]),
    "movies": [
        (10, "fc10", 'Quote ", comma ', 1990, "Old Hand", ["Zed", "Zed"]),
        (11, "fc11", "Kept", None, None, []),
        (12, "fc12", None, 2000, "Nobody", None),
        (13, "fc13", "Unfetched", 2001, None, [None]),
        (LARGE_ID, "FC-upper", "Wide", 2002, "W", ["W"]),
    ],
    "movie_updates": _UPDATES + _UPDATES[:1] + _UPDATES[-1:],
    "poster_fetches": _FETCHES + _FETCHES[:2],
    "user_factors": [
        (1, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (3, [0.0, 0.0]),
        (-4, [3.0, 6.0]),
        (6, [-1.0, -2.0]),
        (7, [0.1, -0.7]),
        (LARGE_ID, [4.0, 3.0]),
    ],
    "movie_factors": [
        (10, [3.0, 4.0]),
        (11, [0.3, 0.4]),
        (12, [0.0, 0.0]),
        (13, [3.0, 4.0]),
        (-14, [-3.0, -4.0]),
        (15, [3.0, 4.0 + 1e-12]),
        (LARGE_ID, [4.0, -3.0]),
    ],
    "sim_movies": [
        (10, 11, 0.96),
        (10, 11, 0.96),
        (10, 11, 0.2),
        (10, 13, 0.96),
        (10, 15, 0.5),
        (11, 11, 1.0000000000000002),
        (11, 15, 0.9999999999999999),
        (12, 10, -1.0),
        (12, 12, -1.0),
        (13, 13, 1.0),
        (-14, 88, 0.95),
        (88, 88, 1.0),
        (LARGE_ID, 10, 0.9499999999999999),
        (LARGE_ID, 11, 4.9e-324),
    ],
    "recommend": [
        (1, 10, 0.0),
        (1, 10, 0.0),
        (1, 10, -1.0),
        (1, 11, 10.0),
        (1, 13, 2.0),
        (1, None, 4.0),
        (2, 11, 3.0),
        (5, 10, 0.0),
        (5, 88, -1.0),
        (6, None, 0.0),
        *[(MAX_INT64, mid, 1.0) for mid in range(80, 95)],
    ],
    "model_requests": with_row_ids(
        [
            *[
                ("predict", uid, mid, None)
                for uid in (1, 1, 3, 5, None)
                for mid in (10, 99, None)
            ],
            *[
                (kind, uid, mid, num)
                for kind in ("movies", "audience", "similar", "Movies", None)
                for uid, mid in ((1, 10), (3, 12), (5, 99), (None, None))
                for num in (None, -1, 0, 1, 2, 2, 3, 2**31 - 1)
            ],
        ]
    ),
}
