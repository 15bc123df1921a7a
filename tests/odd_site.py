"""A small rating-site dataset with edge cases in every table. All data, including malformed lines, is synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from itemrank.queries.site import TABLES

LOWEST, HIGHEST = -(2**63), 2**63 - 1
MOVIES = [LOWEST, -7, 0, *range(1, 40), 2**32 + 1, HIGHEST]
USERS = [LOWEST, -3, 0, *range(1, 25), 2**32 + 1, HIGHEST]
UNKNOWN_MOVIES = [900, 901, 902]

SCORES = [0.5, 1.0, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0] * 3 + [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -1.0,
    0.0,
    10.0,
]
NEW_YEAR = 1_704_067_200
TIMES = [
    None,
    -(2**31),
    -1,
    0,
    NEW_YEAR - 1,
    NEW_YEAR,
    NEW_YEAR + 1,
    NEW_YEAR + 40 * 86_400,
    2**31 - 1,
]
WORDS = [
    "the",
    "The",
    "THE",
    "hero",
    "hero,",
    "Élan",
    "élan",
    "no break",
    "かな",
    "a|b",
    '"q"',
    "x\\y",
    "🎬",
]
WHITESPACE_SEPARATORS = [" ", " ", "  ", "\t", "\n", "\r\n", "\x0b", "\f"]
GENRES = [
    "Action",
    " action ",
    "Music",
    "Musical",
    "Sci-Fi",
    "Award Show",
    "WAR",
    "",
    "a.c",
    "Drama\t",
    "Comédie",
]
LABELS = [
    "Action",
    "Music",
    "music",
    "Science",
    "War",
    "a.c",
    "%",
    "n|M",
    "COMÉDIE",
    "",
    "Drama",
]
PEOPLE = ["Ann Lee", " ann lee", "Bo Ray", "Action", "", "Cy Ott", "Di Um"]
TAGS = [
    "good",
    "Good",
    "good ",
    "",
    None,
    "a|b",
    'say "hi"',
    "back\\slash",
    "🎬",
    "￿",
    "no break",
    "z" * 3000,
]

MALFORMED_NUMBERS = [
    "",
    " ",
    "12.0",
    "guest",
    "1e3",
    "0x10",
    "1_0",
    "٣",
    '"5"',
    "+",
    "- 1",
    "5d",
    " 7",
    "7\x7f",
]
EDGE_CASE_INTEGERS = [
    "+5",
    "007",
    " 5\t",
    "\x015",
    "-0",
    str(HIGHEST),
    str(HIGHEST + 1),
    str(2**31),
    *MALFORMED_NUMBERS,
]
EDGE_CASE_DECIMALS = [
    ".5",
    "5.",
    "-2E-1",
    "1e400",
    "NaN",
    "Infinity",
    "inf",
    ".",
    "1e",
    "4.5f",
    "0x1p3",
    *MALFORMED_NUMBERS,
]
MALFORMED_LINES = [
    "",
    " ",
    "uid,mid,score,timestamp",
    "1;2;3.0;4",
    "1,2,3",
    ",,,",
    "^^^^^^^^^",
    "5^too^few",
]

MESSAGE = '{"event_id":1,"uid":2,"mid":3,"score":4.5,"timestamp":1704067200}'
EDGE_CASE_JSON_NUMBERS = [
    "2.0",
    "2e0",
    "-0",
    "02",
    "+2",
    "NaN",
    "1e999",
    str(HIGHEST + 1),
]
EDGE_CASE_JSON_VALUES = [
    "null",
    '"2"',
    "true",
    "[2]",
    '{"uid":2}',
    *EDGE_CASE_JSON_NUMBERS,
]
EDGE_CASE_PAYLOADS = [
    *(None, "", " ", "null", "7", "not json", "{}"),
    *(
        MESSAGE,
        MESSAGE,
        f" \n{MESSAGE}\t",
        MESSAGE[:-1],
        f"[{MESSAGE}]",
        MESSAGE * 2,
        f"{MESSAGE},{MESSAGE}",
    ),
    *(
        f"{MESSAGE} x",
        f"{MESSAGE}]",
        f"{MESSAGE},",
        MESSAGE.replace('"', "'"),
        MESSAGE.replace("uid", "UID"),
    ),
    MESSAGE.replace("{", '{"uid":"early",'),
    MESSAGE.replace("}", ',"uid":77}'),
    MESSAGE.replace("}", ',"uid":null}'),
    MESSAGE.replace("}", ',"extra":{"mid":9,"mid":8,"list":[1,{}]}}'),
    MESSAGE.replace('"uid":2', '"\\u0075id":78'),
    MESSAGE.replace("1704067200", str(2**31)),
    MESSAGE.replace("1704067200", "-1"),
    *(MESSAGE.replace('"uid":2', f'"uid":{value}') for value in EDGE_CASE_JSON_VALUES),
    *(MESSAGE.replace("4.5", value) for value in EDGE_CASE_JSON_VALUES),
]


def write(folder: Path, rows_by_table: dict[str, list[tuple]]) -> None:
    """Write every site table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in TABLES.items():
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )


def tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    ratings = [
        (
            _sample_user_id(rng),
            _sample_movie_id(rng),
            rng.choice(SCORES),
            rng.choice(TIMES),
        )
        for _ in range(700)
    ]
    ratings += [
        (500, 800, None, 5),
        (501, 801, 0.0, 5),
        (1, 801, 0.0, None),
        *((2, mid, 3.0, 9) for mid in MOVIES),
    ]
    tags = [
        (
            _sample_user_id(rng),
            _sample_movie_id(rng),
            rng.choice(TAGS),
            rng.choice(TIMES),
        )
        for _ in range(120)
    ]
    return {
        "movies": _add_duplicates(
            rng,
            [_make_catalogue_row(rng, mid) for mid in MOVIES + MOVIES[:6] + [1] * 15],
        ),
        "ratings": _add_duplicates(rng, ratings),
        "movie_tags": _add_duplicates(rng, tags),
        "genre_labels": [(label,) for label in LABELS],
        "movie_lines": _add_line_numbers(rng, _make_movie_lines(rng)),
        "rating_lines": _add_line_numbers(
            rng, _make_csv_lines(rng, ["1", "2.5", "4.0", "5"], EDGE_CASE_DECIMALS)
        ),
        "tag_lines": _add_line_numbers(
            rng,
            _make_csv_lines(
                rng, ["good", "new", " New\t", ""], ["a,b", '"a,1"', "x,5"]
            ),
        ),
        "rating_events": _add_duplicates(
            rng, [_make_event(rng, event_id) for event_id in range(-5, 400)]
        ),
        "rating_messages": _add_line_numbers(
            rng, EDGE_CASE_PAYLOADS + [_make_message(rng, i) for i in range(60)]
        ),
        "movie_vectors": _make_vectors(rng, MOVIES + UNKNOWN_MOVIES),
        "user_vectors": _make_vectors(rng, USERS + [600, 601]),
        "older_movie_vectors": _make_vectors(rng, MOVIES[::-1] + [950]),
    }


def _sample_user_id(rng: random.Random) -> int:
    return 1 if rng.random() < 1 / 3 else rng.choice(USERS)


def _sample_movie_id(rng: random.Random) -> int:
    return 1 if rng.random() < 1 / 3 else rng.choice(MOVIES + UNKNOWN_MOVIES)


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _add_line_numbers(rng: random.Random, lines: list) -> list[tuple]:
    return [(3 * i + 1, line) for i, line in enumerate(_add_duplicates(rng, lines))]


def _inject_nulls(rng: random.Random, values: tuple) -> tuple:
    return tuple(None if rng.random() < 0.06 else value for value in values)


def _make_movie_text_fields(
    rng: random.Random, separators: list[str]
) -> tuple[str, ...]:
    words = rng.choices(WORDS + [f"word{i}" for i in range(30)], k=rng.randrange(12))
    description = (
        "".join(word + rng.choice(separators) for word in words)
        if rng.random() < 2 / 3
        else "the stock plot"
    )
    list_fields = (
        "|".join(rng.choices(values, k=rng.randrange(4)))
        for values in (GENRES, PEOPLE, PEOPLE)
    )
    return (
        rng.choice([*WORDS, '{"index":{', ""]),
        description,
        "90 minutes",
        "",
        "1999",
        "English",
        *list_fields,
    )


def _make_catalogue_row(rng: random.Random, mid: int) -> tuple:
    return mid, *_inject_nulls(rng, _make_movie_text_fields(rng, WHITESPACE_SEPARATORS))


def _make_movie_lines(rng: random.Random) -> list[str]:
    ids = (
        [str(_sample_movie_id(rng)) for _ in range(50)]
        + [str(mid) for mid in UNKNOWN_MOVIES * 2]
        + EDGE_CASE_INTEGERS
    )
    lines = [
        "^".join([mid, *_make_movie_text_fields(rng, [" ", "\t"])])
        + rng.choice(["", " ", "^extra"])
        for mid in ids
    ]
    return lines + MALFORMED_LINES


def _make_csv_lines(
    rng: random.Random, typical_values: list[str], edge_case_values: list[str]
) -> list[str]:
    lines = [
        f"{_sample_user_id(rng)},{_sample_movie_id(rng)},{rng.choice(typical_values)},{rng.choice(TIMES[1:])}"
        for _ in range(200)
    ]
    lines += [f"3,4,{value},5" for value in edge_case_values] + ["3,4,1,5,extra,fields"]
    lines += [
        line
        for number in EDGE_CASE_INTEGERS
        for line in (f"{number},4,1,5", f"3,{number},1,5", f"3,4,1,{number}")
    ]
    return lines + MALFORMED_LINES


def _make_event(rng: random.Random, event_id: int) -> tuple:
    base_times = [
        datetime(2024, 1, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(1970, 1, 1),
    ]
    event_time = rng.choice(base_times) + timedelta(
        microseconds=rng.choice([-1, 0, 0, 1, 500_000, 1_000_000])
    )
    return event_id, *_inject_nulls(
        rng,
        (
            rng.choice([_sample_user_id(rng), 700]),
            _sample_movie_id(rng),
            rng.choice(SCORES),
            event_time,
        ),
    )


def _make_message(rng: random.Random, index: int) -> str:
    values = (
        index // 2,
        _sample_user_id(rng),
        _sample_movie_id(rng),
        rng.choice(SCORES),
        rng.choice(TIMES),
    )
    return json.dumps(
        dict(zip(("event_id", "uid", "mid", "score", "timestamp"), values))
    )


def _make_vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    centroids = [[rng.gauss(0, 1) for _ in range(32)] for _ in range(4)]
    vectors = [
        [value + rng.gauss(0, 0.4) for value in rng.choice(centroids)] for _ in ids
    ]
    vectors[10:15] = [None, [], [1.0] * 31, [1.0] * 33, [0.0] * 32]
    vectors[15:18] = [
        [1.0] * 31 + [invalid_value] for invalid_value in (None, math.nan, math.inf)
    ]
    vectors[5:9] = [
        vectors[4],
        vectors[4],
        [4 * value for value in vectors[4]],
        [-value for value in vectors[4]],
    ]
    return list(zip(ids, vectors))
