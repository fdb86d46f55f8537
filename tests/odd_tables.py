"""Small input tables covering edge cases. All text is synthetic and deliberately corrupted."""

import math
import random
from datetime import date, timedelta

from chartstats.schema import FIELD_TYPES, MEASURES
from tests.helpers import HEADER, csv_line, make_entry, export_lines, utc

_MARKETS = ["AA", "BB", "CC", "DD", "EE", "FF", "GG", "IE", "ZZ"]
_EDGE_CASE_COUNTRIES = [
    "",
    "",
    "",
    " ",
    " IE ",
    "IE\t",
    "ie",
    "IE\xa0",
    "COUNTRY",
    "XX",
    "a/b",
    "🎶",
    "ｚ",
]
_EDGE_CASE_NUMBERS = [
    "",
    " 2 ",
    '"3"',
    '"""4"""',
    r'"\"5\""',
    "1.5d",
    "0x1.8p3",
    "nan",
    '"0,7"',
]
_EDGE_CASE_NUMBERS += ["+.5", "x"]
_EDGE_CASE_TITLES = [
    '"a, b"',
    '"a ""x"", b"',
    r'"a \"x\", b"',
    r'"ends\\"',
    "back\\",
    "un, quoted",
    '"two\nlines"',
    '"three\n\nlines, here"',
    f'"holds\n{csv_line()}\na whole record"',
    'in"si,de"field',
    "ü" * 3000,
    "",
]


def build_edge_case_tables(seed):
    rng = random.Random(seed)
    files = _generate_files(rng)
    logged_file_ids = [*list(files)[1:], 77, 78]
    lines = export_lines(dict(list(files.items())[:4]), step=1 << 20)
    lines += export_lines(dict(list(files.items())[4:]))
    rng.shuffle(lines)
    return {
        "export_lines": lines,
        "export_files": [
            (
                file_id,
                rng.choice(["a.csv", "a.csv", "A.csv", "b.csv"]),
                rng.choice(["north", "south", None]),
                utc(2024, 1, rng.randint(1, 3), 23, 30),
            )
            for file_id in logged_file_ids
        ],
        "upload_texts": list(enumerate(_generate_uploads(rng))),
        "chart_entries": _entries(rng),
        "markets": [
            (code, f"Market {code}", ["North", "South", "East", None][i % 4])
            for i, code in enumerate(_MARKETS)
        ],
    }


def _random_country(rng):
    return rng.choice(
        rng.choices([["IE"], _MARKETS[:-1], _EDGE_CASE_COUNTRIES], [2, 2, 1])[0]
    )


def _random_record(rng):
    fields = {name: rng.randint(1, 40) / 8 for name in MEASURES}
    fields.update(
        country=_random_country(rng),
        daily_rank=rng.choice(
            [1, 2, 3, " 4 ", "+5", "1234567890", "99999999999", "1.0"]
        ),
        plays=rng.choice([7, -1, "", "9" * 18, "9" * 19]),
        chart_code=rng.choice(["top", "top", "viral", " top", ""]),
        chart_date=rng.choice(
            ["2024-01-02", " 2024-03-09", "2024-02-30", "2024-1-5", ""]
        ),
        is_major=rng.choice(["TRUE", " false", "yes", "1"]),
    )
    if rng.random() < 0.3:
        fields["title"] = rng.choice(_EDGE_CASE_TITLES)
    if rng.random() < 0.3:
        fields[rng.choice([*MEASURES, "valence"])] = rng.choice(_EDGE_CASE_NUMBERS)
    if rng.random() < 0.02:
        fields["tempo"] = rng.choice(["NaN", "-Infinity", "1e400"])
    record = csv_line(**fields)
    invalid_records = [
        record + ",extra",
        record[:-2],
        record[:9],
        "",
        " ",
        HEADER,
        HEADER.upper(),
    ]
    return (
        rng.choice(invalid_records)
        if rng.random() < 0.15 and '"' not in record
        else record
    )


def _text(rng, n_records, line_ending="\n"):
    return "\n".join(
        [HEADER, *(_random_record(rng) for _ in range(n_records))]
    ).replace("\n", line_ending)


def _generate_files(rng):
    first, second, third = (_text(rng, 40).split("\n") for _ in range(3))
    return {
        -5: first,
        0: _text(rng, 30, "\r\n").split("\n"),
        3: [*second[:9], 'a stray " quote', *second[9:]],
        4: [*third, 'cut "off', csv_line(), ""],
        9: first,
        10: first[::-1],
        11: [*second[20:], *third[1:12]],
        12: [f" {HEADER} ", csv_line(title="alone")],
        1 << 40: [*_text(rng, 25).split("\n")[1:], " ", "", ""],
    }


def _generate_uploads(rng):
    short_csv = "Tempo, COUNTRY ,duration,energy,loudness,speechiness,energy"
    short_csv += "\n1,IE,2,3,4,5,6\n1, ,2,3,4,5"
    return [
        *(
            None,
            "",
            "\n\n",
            "\r\n",
            '"open\nheader',
            "country,duration\nIE,1",
            f" \n{short_csv}",
        ),
        *(
            short_csv,
            short_csv,
            f"\n\n{short_csv}\n\n",
            f'{short_csv}\n"1,AA,2,3,4,5\n1,AA,2,3,4,5',
        ),
        *(
            f'"two\nlines",{HEADER}\nx,{csv_line()}',
            _text(rng, 40),
            _text(rng, 20, "\r\n") + "\r",
        ),
    ]


def _entries(rng):
    def random_measures():
        return {
            "duration": float(rng.randint(100_000, 300_000)),
            "energy": rng.randint(0, 1000) / 1000,
            "loudness": -rng.randint(0, 20_000) / 1000,
            "speechiness": rng.randint(0, 400) / 1000,
            "tempo": rng.randint(60_000, 180_000) / 1000,
        }

    measures_by_track = {f"t{i}": random_measures() for i in range(30)}
    measures_by_track.update({f"twin{i}": measures_by_track["t0"] for i in range(8)})
    rows = []
    for entry_id in rng.sample(range(-100, 10_000), 900):
        track_id = rng.choice(list(measures_by_track))
        day_offset = rng.choice([d for d in range(70) if d % 23 > 1])
        row = make_entry(
            entry_id,
            track_id=track_id,
            title=rng.choice([track_id, track_id.upper()]),
            artists=rng.choice(["A", "A, B", " B ,B,, a", "", "\xe9, e\u0301"]),
            daily_rank=rng.randint(1, 3),
            chart_code=rng.choice(["top", "viral", "Top"]),
            plays=rng.choice([-1, 0, 5, 10**12, rng.randint(1, 999)]),
            country=_random_country(rng),
            chart_date=date(2024, 1, 1) + timedelta(day_offset),
            popularity=rng.randint(0, 100),
            loaded_at=utc(2024, 1, 1, 23)
            + timedelta(day_offset + rng.choice([1, 1, 7, 8])),
            **measures_by_track[track_id],
        )
        if rng.random() < 0.1:
            row[rng.choice(MEASURES)] = rng.choice(
                [math.nan, -math.inf, 5e8, -7e5, -0.0, 0.0]
            )
        row.update({name: None for name in FIELD_TYPES if rng.random() < 0.03})
        rows += [row] * rng.choice([1] * 9 + [3])
    null_measures = dict.fromkeys(MEASURES)
    rows += [make_entry(20_000, track_id="silent", country=None, **null_measures)]
    rows += [make_entry(20_001, track_id="silent", country=" ", **null_measures)]
    rows += [
        make_entry(
            20_002, country="ZZ", chart_date=date(2023, 6, 1), **measures_by_track["t1"]
        )
    ] * 400
    rng.shuffle(rows)
    return rows
