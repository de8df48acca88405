"""Generators for small test datasets. All rows, including the malformed lines, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelroute.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")

EDGE_CASE_TITLES = [
    "",
    " ",
    "NULL",
    "null",
    "\\N",
    "\\",
    "\\\\t",
    "a\\",
    "\\s",
    "tab\there",
    "two\nlines",
    "cr\rhere",
    '"quoted"',
    'in"side',
    " padded ",
    "Red, White",
    ",lead",
    "a;b",
    "Twin",
    "twin",
    "Caf\u00e9",
    "Cafe\u0301",
    "\uff5e",
    "\U0001f3ac",
    "x" * 300,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "array<float>": pa.list_(pa.float32()),
}

# Covers non-contiguous IDs, sets of different sizes, exact ties, duplicate centroids and an outlier centroid.
_START_CENTROIDS = [
    (3, 10, 1998.0, 3.0),
    (3, 2, 2000.0, 3.0),
    (3, 7, 2002.0, 3.0),
    (3, 11, 2004.0, 3.0),
    (3, 12, 2900.0, 3.0),
    (8, 0, 2001.3, 2.1),
    (8, 1, 2001.3, 2.1),
    (8, 2, 2003.7, 4.4),
    (2**40, 5, 1999.9, 1.7),
]


def write_dataset(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table as up to three Parquet files. Omitted tables are empty, except ``start_centroids``."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        )
        rows = tables.get(name, _START_CENTROIDS if name == "start_centroids" else [])
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(min(3, max(1, len(rows)))):
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows[part::3]], schema
            )
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


def edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with nulls, ties, duplicates, extreme values, malformed lines and hot keys (a third of rows)."""
    rng = random.Random(seed)
    flights = _flights(rng)
    return {
        "ratings": _ratings(rng),
        "titles": [_title_row(rng) for _ in range(60)],
        "title_updates": [
            (*_title_row(rng), rng.choice([-1, 0, 1, 2, 2, 3, 10])) for _ in range(150)
        ],
        "rating_lines": _number_lines(_rating_lines(rng)),
        "title_lines": [(3 * i, line) for i, line in enumerate(_title_lines(rng))],
        "flights": flights,
        "flight_lines": _number_lines(_flight_lines(rng, flights)),
        "corpus_lines": _number_lines(
            [_random_text(rng, " \t\f") for _ in range(120)] + ["", " ", "map " * 2000]
        ),
        "documents": _documents(rng),
        "train_points": _points(rng, 400),
        "query_points": _points(rng, 150)
        + [(10**12, "far away", -(2**31), 3.0), (10**12 + 1, "", 2**31 - 1, 1.0)],
        "point_lines": _number_lines(_point_lines(rng)),
        "embeddings": _embeddings(rng),
    }


def single_row_tables() -> dict[str, list[tuple]]:
    """Return one valid row per table, to cover inputs with fewer than k rows and no possible pairs."""
    day = date(2007, 7, 1)
    flight = (1, 2007, 7, day, "ORD", "DEN", 700, 900, 5.0, False, False)
    return {
        "ratings": [(1, 2, 3, day, day)],
        "titles": [(1, 1999, "Only")],
        "title_updates": [(1, None, "Still only", 1)],
        "rating_lines": _number_lines(["1,2,3,2007-07-01"]),
        "title_lines": [(1, b"2,1999,Unrated")],
        "flights": [flight],
        "flight_lines": _number_lines([flight_line(flight)]),
        "corpus_lines": _number_lines(["one"]),
        "documents": [(1, "one", "en")],
        "train_points": [(1, "Only", 2000, 3.0)],
        "query_points": [(1, "Other", 2001, 4.0)],
        "point_lines": _number_lines(["Only\t2000\t3.0"]),
        "embeddings": [(1, [0.5] * 64, 4)],
    }


def flight_line(flight: tuple, city: str = '"Some ""Big"" City, XY"') -> str:
    """Format a flight as a raw CSV line with 47 fields."""
    (
        _,
        year,
        month,
        day,
        origin,
        dest,
        dep_time,
        arr_time,
        delay,
        cancelled,
        diverted,
    ) = flight
    values = {0: year, 2: month, 5: day, 12: city, 18: city, 37: delay}
    values |= {
        index: code and f'"{code}"' for index, code in ((11, origin), (17, dest))
    }
    values |= {
        index: None if time is None else f'"{time:04}"'
        for index, time in ((24, dep_time), (35, arr_time))
    }
    values |= {
        index: None if flag is None else f"{flag:.2f}"
        for index, flag in ((41, cancelled), (43, diverted))
    }
    return ",".join(
        "" if values.get(index) is None else str(values[index]) for index in range(47)
    )


def _number_lines(lines: Sequence[str]) -> list[tuple]:
    return [(2 * i + 1, f"file-{i // 50}.txt", line) for i, line in enumerate(lines)]


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _movie_id(rng: random.Random) -> int:
    return rng.choice(
        [1, rng.randrange(40), _maybe_edge_case(rng, rng.randrange(40), 10**17, -5)]
    )


def _ratings(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(700):
        day = date(2002, 12, 25) + timedelta(rng.choice([0, 7, rng.randrange(1100)]))
        movie_id = _movie_id(rng)
        user_id = rng.choice([2**40, rng.randrange(12), rng.randrange(150)])
        rating = rng.randint(1, 5)
        fields = (
            _maybe_edge_case(rng, movie_id, None),
            _maybe_edge_case(rng, user_id, None),
            _maybe_edge_case(rng, rating, None, 0, 99),
        )
        rows.append(
            (
                *fields,
                _maybe_edge_case(rng, day, None),
                day + timedelta(rng.choice([0, 0, 1, 2, -3, 400])),
            )
        )
    return rows + rows[:30] + [(2, 5, 4, date(2004, 2, 29), date(2004, 3, 1))] * 350


def _title_row(rng: random.Random) -> tuple:
    title = rng.choice(
        [rng.choice(EDGE_CASE_TITLES), rng.choice(EDGE_CASE_TITLES), "Twin"]
    )
    return (
        _maybe_edge_case(rng, _movie_id(rng), None),
        rng.choice([None, 1990, 2010]),
        _maybe_edge_case(rng, title, None),
    )


def _rating_lines(rng: random.Random) -> list[str]:
    lines = [",".join(map(str, row[:4])) for row in _ratings(rng)[::2]]
    return lines + [
        "",
        " ",
        ",,,",
        "movie_id,user_id,rating,date",
        "007,0008,3,2004-02-29",
        "1,2,3,2005-02-29",
        "1,2,3,2005-2-3",
        "1,2,3,0000-01-01",
        "1,2,3,1582-10-10",
        "1,2,3,2005-01-01 ",
        "1,2,3,2005-01-01T00",
        "1,2,3,2005-01-01\u2028",
        "1,2,3,2005-01-01,",
        "1,2,3",
        "+1,2,3,2005-01-01",
        "1,2, 3,2005-01-01",
        "1,2,03,2005-01-01",
        "1,2,6,x",
        '"1",2,3,2005-01-01',
        "\u0661,2,3,2005-01-01",
        f"{'9' * 18},2,3,2005-01-01",
        f"{'0' * 19},2,3,2005-01-01",
    ]


def _title_lines(rng: random.Random) -> list[bytes]:
    titles = [
        title.encode("latin-1", "replace")
        for title in EDGE_CASE_TITLES
        if not {"\n", "\r"} & set(title)
    ]
    titles += [b"\x85\x80\xff", b"\xc3\xa9"]
    years = [b"1999", b"2001", b"NULL", b"", b"199?", b"0007", b"19999"]
    lines = [
        b"%03d,%s,%s" % (_movie_id(rng), rng.choice(years), rng.choice(titles))
        for _ in range(70)
    ]
    return [
        b"movie_id,release_year,title",
        b"",
        b"4,2000",
        b",,",
        b" 5,2000,Padded id",
        *lines,
    ]


def _flights(rng: random.Random) -> list[tuple]:
    days = [date(2007, 5, 31), date(2007, 6, 1), date(2007, 6, 1), date(2007, 6, 2)]
    days += [date(2008, 5, 31), date(2008, 6, 1)]
    hubs = ["DEN", "DEN", "DEN", "ATL", "ORD", "JFK"]

    def random_hhmm() -> int | None:
        valid_time = 100 * rng.randrange(24) + rng.choice([0, 0, 30, rng.randrange(60)])
        return _maybe_edge_case(
            rng, valid_time, None, 2400, 975, 2515, -1, 2**31 - 1, -(2**31)
        )

    rows = []
    for _ in range(900):
        day = rng.choice(days)
        hub = _maybe_edge_case(rng, rng.choice(hubs), None, "den", " DEN")
        route = rng.choice([("ORD", hub), (hub, "JFK"), (hub, rng.choice(hubs))])
        delay = _maybe_edge_case(
            rng, rng.choice([0.0, rng.randrange(-40, 400) / 4]), None, NAN, INF, -INF
        )
        status_flags = _maybe_edge_case(rng, False, True, None), _maybe_edge_case(
            rng, False, True, None
        )
        rows.append(
            (
                day.year,
                day.month,
                _maybe_edge_case(rng, day, None),
                *route,
                random_hhmm(),
                random_hhmm(),
                delay,
                *status_flags,
            )
        )
    rows += [(2007, 6, days[1], "ORD", "DEN", 500, 700, 0.0, False, False)] * 40
    rows += [(2007, 6, days[1], "DEN", "JFK", 800, 1100, 0.0, False, False)] * 40
    # Add a six-leg itinerary that arrives earlier than the direct flight.
    stops = ["ORD", "C1", "C2", "C3", "C4", "C5", "C6"]
    legs = [
        (*route, 100 * n, 100 * n + 50)
        for n, route in enumerate(zip(stops, stops[1:]), 1)
    ]
    legs.append(("ORD", "C6", 1, 2300))
    rows += [(2007, 9, date(2007, 9, 9), *leg, 0.0, False, False) for leg in legs]
    rng.shuffle(rows)
    return [(flight_id, *row) for flight_id, row in enumerate(rows)]


def _flight_lines(rng: random.Random, flights: Sequence[tuple]) -> list[str]:
    flight = (0, 2007, 6, date(2007, 6, 1), "ORD", "DEN", 100, 200, 1.5, False, False)
    line = flight_line(flight, city="City")
    fields = line.replace('"', "").split(",")
    return [flight_line(row) for row in flights[:500]] + [
        "",
        "," * 46,
        ",".join(f'"f{index}"' for index in range(47)),
        ",".join(f'"{field}"' for field in fields),
        ",".join(fields[:44]),
        ",".join(fields[:43]),
        line + '"open',
        line + 'a"b',
        line + '"a"b',
        line + "$1\\",
        line + '"' + 'long, ""quoted"" ' * 3000 + '"',
        line + "," * 20000,
        line.replace('"DEN"', '"D,""N"'),
        line.replace("0.00", "-0"),
        line.replace("0.00", "1e0"),
        line.replace("-01", "-31"),
        *(flight_line(flight)[: rng.randrange(100)] for _ in range(10)),
    ]


def _random_text(rng: random.Random, separators: str) -> str:
    words = [
        "map",
        "Map",
        "map,",
        '"map"',
        'm"q',
        "n\\t",
        "o",
        "P",
        "Queen",
        "quiet",
        "the",
        "\u043cap",
        "\uff4dap",
    ]
    words += [
        "a\vmap",
        "no\u00a0break",
        "\U0001f3acmap",
        "p\U0001f3ac",
        "p\uff5e",
        "pa",
        "pb",
        "pc",
        "l",
        "r",
    ]
    return "".join(
        rng.choice(words) + rng.choice(separators) * rng.randint(1, 2)
        for _ in range(rng.randrange(12))
    )


def _documents(rng: random.Random) -> list[tuple]:
    return [(0, None, "en")] + [
        (n, _random_text(rng, " \n\r"), rng.choice(["en", "EN", None]))
        for n in range(1, 60)
    ]


def _points(rng: random.Random, n: int) -> list[tuple]:
    def random_point() -> tuple:
        title = rng.choice([rng.choice(EDGE_CASE_TITLES), "t" * rng.randrange(25)])
        valid_rating = rng.choice([2.2, 3.2, rng.uniform(1, 5), rng.uniform(1, 3)])
        rating = _maybe_edge_case(rng, valid_rating, None, NAN, INF, -INF, 0.0, 1e-5)
        year = _maybe_edge_case(rng, rng.randrange(1996, 2008), None, 1970)
        return (
            ("Twin", 2003, rating)
            if rng.random() < 0.33
            else (_maybe_edge_case(rng, title, None), year, rating)
        )

    return [
        (point_id, *random_point()) for point_id in rng.sample(range(-50, 10 * n), n)
    ]


def _point_lines(rng: random.Random) -> list[str]:
    lines = ["\t".join(map(str, row[1:])) for row in _points(rng, 300)]
    return [line for line in lines if not {"\n", "\r"} & set(line)] + [
        "",
        "\t",
        "2001",
        "2001\t3",
        "\t2001\t3",
        "title\tyear\trating",
        "A\t2001",
        "A\t2001\t3.5\t",
        "A\t2003.0\t3",
        "A\t7\t1\t2004\t4.5",
        "A\t2001\t3,25",
        "A\t2001\t.5",
        "A\t2001\t5.",
        "A\t02001\t-0",
        "A\t2001\t3 ",
    ]


def _embeddings(rng: random.Random) -> list[tuple]:
    vectors = [
        [rng.gauss(mean, 1) for _ in range(64)] for mean in (0, 0, 3) for _ in range(30)
    ]
    vectors += [vectors[0]] * 45 + [
        [20.0 + (dim == hot_dim) for dim in range(64)] for hot_dim in range(12)
    ]
    vectors += [[0.0] * 64, [-0.0] * 64, None, [], [1.0] * 63, [1.0] * 65]
    vectors += [
        [1.0] * 63 + [invalid_value] for invalid_value in (None, NAN, INF, -INF)
    ]
    rng.shuffle(vectors)
    return [
        (3 * i, vector, _maybe_edge_case(rng, rng.randrange(-1, 4), None))
        for i, vector in enumerate(vectors)
    ]
