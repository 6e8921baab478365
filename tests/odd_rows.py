"""Generate small random tables from a few edge-case values to force ties, collisions and nulls.

All names, titles and pages are synthetic, and many are intentionally malformed.
"""

from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import list_row, make_timestamp

_WEEK_FIELDS = {"chart_name": pa.string(), "chart_date": pa.date32()}
_ENTRY_FIELDS = {
    "position": pa.int32(),
    "song_title": pa.string(),
    "artist": pa.string(),
}
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
SCHEMAS = {
    "chart_catalog": {"chart_no": pa.int64(), "chart_name": pa.string()}
    | {"chart_length": pa.int32(), "aliases": pa.list_(pa.string())},
    "load_requests": {"request_id": pa.int64()}
    | dict.fromkeys(
        ["chart", "mode", "start_date", "end_date", "single_date"], pa.string()
    ),
    "raw_pages": {
        "run_id": pa.int64(),
        **_WEEK_FIELDS,
        "attempt": pa.int32(),
        "status": pa.int32(),
    }
    | {"fetched_at": _TIMESTAMP_TYPE, "html": pa.string()},
    "snapshot_feed": {
        "message_id": pa.int64(),
        **_WEEK_FIELDS,
        "sent_at": _TIMESTAMP_TYPE,
    }
    | {"entries": pa.list_(pa.struct(_ENTRY_FIELDS))},
    "charts": {"chart_id": pa.int64(), **_WEEK_FIELDS},
    "entries": {"entry_id": pa.int64(), "chart_id": pa.int64(), **_ENTRY_FIELDS},
    "chart_history": _WEEK_FIELDS | _ENTRY_FIELDS,
    "week_removals": _WEEK_FIELDS,
    "credit_labels": {"artist": pa.string(), "is_one_act": pa.bool_()},
}

CATALOG = [
    (5, "pop-5", 5, ["pop", "shared"]),
    (2, "folk-3", 3, ["shared", "pop-1"]),
    (9, "pop-1", 1, []),
    (7, "_a/b 100%+é.12", 12, [None, "odd"]),
    (8, "007", 4, []),
    (11, "unused-50", 50, []),
]
_CHARTS = [name for _, name, _, _ in CATALOG[:5]] * 4 + ["POP-5", "pop-5 ", "jazz", ""]
_NAMES = [
    *[
        "Amy",
        "Bob",
        "Cy",
        "Sandy",
        "Andy",
        "amy",
        "",
        " Dee ",
        "Zoë",
        "Zoe\u0308",
        "😀",
        "\uffee",
    ],
    *[
        "The Owls",
        "His Band",
        "Co.",
        "Malcolm X",
        "Josephine Q",
        "Josefine Q",
        "Josephine  Q",
    ],
    *["Josephina Q", "Josephin😀 Q", "Line\nBreak", "a-", "!-!"],
]
_CREDIT_SEPARATORS = [
    *[
        " & ",
        "&",
        ", ",
        " And ",
        " and ",
        "And ",
        " x ",
        " X ",
        "/",
        " + ",
        "--",
        " Ft. ",
    ],
    *[
        ", And ",
        " Featuring ",
        " feat. ",
        "\u00a0FEAT\t",
        " With ",
        " Duet With ",
        " A Duet With ",
    ],
]
_TITLES = [
    *[
        "Blue Sky",
        "blue  sky",
        "Blue Sky\u00a0",
        "NEWBlue Sky",
        "NEW DAY",
        "NEW  Day",
        "RENEW",
    ],
    *["NEW", "RE-\nENTRY Rain", "Rain", "", " ", "Café", "Cafe\u0301", "<b> & 'q'"],
    *["😀", "\uffee", "x" * 3000],
]
_BASE_DATE = date(2025, 7, 5)
_MODES = ["range", None, "all", "single", "missing", "new", "older"] * 3 + ["ALL", ""]
_BAD_DATES = [
    "OLDEST",
    "TODAY",
    None,
    None,
    "oldest",
    "",
    "2025-02-30",
    "1958-08-01",
    "2026-01-08",
]
_BAD_DATES += [
    "2025-6-7",
    " 2025-06-07",
    "2025-06-07\n",
    "２０２５-06-07",
    "2025-06",
    "0000-00-00",
]


class _RandomRowGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.credits = [self.new_credit() for _ in range(120)]
        self.songs = [
            (self.choice(_TITLES), self.choice(self.credits)) for _ in range(200)
        ]
        self.songs[10:13] = [
            ("Rain", credit) for credit in ["Amy & Bob", "Bob, Amy", "Amy/Bob"]
        ]

    def new_credit(self) -> str:
        credit = self.choice(_NAMES)
        for _ in range(self.choice([0, 1, 1, 2, 4])):
            guest = self.choice(_CREDIT_SEPARATORS) + self.choice(_NAMES)
            credit += f" ({guest.lstrip()})" if self.random() < 0.2 else guest
        return credit

    def maybe(self, value: object, null_probability: float = 0.03) -> object:
        return None if self.random() < null_probability else value

    def day(self) -> date:
        base = self.choice([_BASE_DATE] * 8 + [date(1959, 12, 26), date(2031, 1, 4)])
        return base + timedelta(
            weeks=self.randint(-12, 12), days=self.choice([0] * 9 + [3])
        )

    def week(self) -> tuple[str, date]:
        return self.choice(_CHARTS), self.day()

    def song(self) -> tuple[str, str]:
        return self.choice(self.songs[: self.choice([3, 30, 200])])

    def entry(self) -> tuple[int, str, str]:
        return self.choice([1, 1, 2, 2, 3, 4, 5, 11, 12, 0, 255]), *self.song()

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def typed_date(self) -> str | None:
        return (
            self.choice(_BAD_DATES) if self.random() < 0.25 else self.day().isoformat()
        )

    def request(self, request_id: int) -> tuple:
        chart = self.choice(
            _CHARTS + ["Shared", "POP", "odd", None, "-", "%", "_", ".", "o"]
        )
        mode = self.choice(_MODES)
        start = self.typed_date()
        end = start if self.random() < 0.3 else self.typed_date()
        return request_id, chart, mode, start, end, self.typed_date()

    def body(self) -> str | None:
        rows = ["<div><p>advert</div>"] * self.choice([0, 0, 0, 1, 49, 50, 51])
        for position in range(1, self.choice([2, 6, 14, 14, 14])):
            malformed_position = self.choice(
                [f"0{position}", f"+{position}", position - 1, "-", "", "٣", 2**31]
            )
            title, credit = self.song()
            displayed_position = (
                malformed_position if self.random() < 0.08 else position
            )
            rows.append(list_row(displayed_position, title, self.maybe(credit)))
        html = f"<main>{''.join(rows)}</main><aside>{list_row(1) * self.randint(0, 3)}</aside>"
        truncated = html[: html.index(">", self.randrange(len(html))) + 1]
        return self.choice(
            [html] * 9 + [html.replace("</li>", ""), truncated, "", None]
        )

    def responses(self) -> list[tuple]:
        keys = [(self.randint(1, 3), *self.week()) for _ in range(300)]
        return [
            (*key, attempt, status, make_timestamp(self.uniform(0, 90)), self.body())
            for key in dict.fromkeys(keys)
            for attempt in self.sample(range(7), self.randint(1, 3))
            for status in [self.choice([200, 200, 200, 203, 399, 400, 429, None])]
        ]

    def message(self, message_id: int) -> tuple:
        entries = [
            self.maybe(tuple(self.maybe(value, 0.01) for value in self.entry()), 0.01)
            for _ in range(self.randint(0, 7))
        ]
        week = map(self.maybe, self.week())
        return (
            message_id,
            *week,
            make_timestamp(self.randint(0, 2)),
            self.maybe(entries),
        )


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, enforcing only its key and not-null constraints."""
    rng = _RandomRowGenerator(seed)
    weeks = dict.fromkeys(rng.week() for _ in range(110))
    weeks = [
        (name, day)
        for name, day in weeks
        if name != "007" and abs(day - _BASE_DATE).days < 50
    ]
    history = [tuple(map(rng.maybe, (*rng.week(), *rng.entry()))) for _ in range(1500)]
    removals = [tuple(map(rng.maybe, rng.week())) for _ in range(60)]
    return {
        "chart_catalog": CATALOG,
        "load_requests": [rng.request(request_id) for request_id in range(-5, 300)],
        "raw_pages": rng.with_repeats(rng.responses()),
        "snapshot_feed": rng.with_repeats([rng.message(n) for n in range(-3, 250)]),
        "charts": [(2 * n, *week) for n, week in enumerate(weeks)],
        "entries": [
            (n, 2 * rng.randint(3, len(weeks) + 3), *rng.entry()) for n in range(120)
        ],
        "chart_history": rng.with_repeats(history),
        "week_removals": rng.with_repeats(removals),
        "credit_labels": [
            (
                rng.choice(rng.credits + ["Never & Charted"]),
                rng.maybe(rng.random() < 0.3, 0.2),
            )
            for _ in range(150)
        ],
    }


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    columns = SCHEMAS[table_name]
    records = [dict(zip(columns, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to `folder` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)
