"""Test data. All people, films and corrupted values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from castledger.schemas import ACTORS_HEADER, DIRECTORS_HEADER, Topic
from castledger.sources.exports import ExportPaths
from castledger.sources.topics import FolderBroker

START_TIME = datetime(2024, 3, 4, 22, 0, tzinfo=UTC)

_MESSAGE_SCHEMA = pa.schema(
    {
        "msg_offset": pa.int64(),
        "msg_time": pa.timestamp("us", "UTC"),
        "value": pa.binary(),
    }
)
SCHEMAS = {
    "raw_directors": pa.schema(dict.fromkeys(DIRECTORS_HEADER, pa.string())),
    "raw_actors": pa.schema(dict.fromkeys(ACTORS_HEADER, pa.string())),
    "raw_movies_genres": pa.schema(
        dict.fromkeys(["index", "id", "genre", "year"], pa.string())
    ),
    "msg_movies": _MESSAGE_SCHEMA,
    "msg_roles": _MESSAGE_SCHEMA,
    "msg_directors": _MESSAGE_SCHEMA,
    "export_lines": pa.schema(
        {"line_no": pa.int64(), "file_name": pa.string(), "line": pa.string()}
    ),
    "feed_lines": pa.schema(
        {"line_no": pa.int64(), "topic": pa.string(), "line": pa.string()}
    ),
}

DIRECTORS_CSV = """\
,index,id,first_name,last_name,gender,year
0,0,10,Gia,Uhl,F,1999
1,1,11,Hal,Voss,M,2001
2,2,12,Ida,,F,2000
3,3,13,Joy,West,F,
4,4,14,Kay,Young,F,1980
"""
ACTORS_CSV = """\
index,id,first_name,last_name,gender,year
0,1,Ann,Lee,F,1999
1,2,,Ray,F,1999
2,3,Bo,Kim,M,1999
3,4,Cy,Orr,f,1999
4,5,Di,Poe,F,2000.0
5,6,Eve,Sun,F,
6,x,Fay,Tan,F,2001
7,1,Ann,Lee,F,1999
"""
GENRES_CSV = """\
index,id,genre,year
0,1,Drama,1999
1,1,Comedy,1999
2,2,,2000
3,3,"Action, Short",n/a
"""


def write_exports(output_dir: Path) -> ExportPaths:
    paths = [output_dir / f"{name}.csv" for name in ("directors", "actors", "genres")]
    for path, text in zip(paths, (DIRECTORS_CSV, ACTORS_CSV, GENRES_CSV)):
        path.write_text(text)
    return ExportPaths(*map(str, paths))


def _write(rows: Sequence[tuple], schema: pa.Schema, path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        temp_path,
    )
    temp_path.rename(path)


def write_snapshot(output_dir: Path, **datasets: Sequence[tuple]) -> str:
    """Write the given datasets as a snapshot and return its path. Omitted datasets are written empty."""
    for name, schema in SCHEMAS.items():
        _write(datasets.get(name, []), schema, output_dir / f"{name}.parquet")
    return str(output_dir)


def messages(
    *payloads: str | bytes, first_offset: int = 0, at: timedelta = timedelta()
) -> list[tuple]:
    """Build message rows with consecutive offsets, all timestamped ``START_TIME + at``."""
    values = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    return [
        (offset, START_TIME + at, value)
        for offset, value in enumerate(values, first_offset)
    ]


def publish_messages(broker: FolderBroker, topic: Topic, rows: Sequence[tuple]) -> None:
    """Append messages to a topic as a single Parquet file."""
    topic_dir = Path(broker.location(topic).path)
    _write(
        rows,
        _MESSAGE_SCHEMA,
        topic_dir / f"{len(list(topic_dir.glob('*.parquet')))}.parquet",
    )


class _AdversarialValueGenerator:
    """Generates random values with many edge cases and key skew: a third of the numbers hit one hot key."""

    ODD_NUMBERS = [
        "",
        " ",
        "n/a",
        "1e3",
        "7.",
        ".9",
        "-.",
        "+007",
        " 7\t",
        "\x0b7",
        "7\xa0",
        "７",
        "-3",
        "7.0.1",
    ]
    EXTREMES = ["2147483647", "-2147483648", "2147483648", "0", "-1"]
    ODD_SCORES = [
        "",
        "NaN",
        "7,3",
        "-1",
        "10.5",
        "0",
        "10",
        "-0",
        "1e1",
        " 7.3 ",
        ".5",
        "2001",
    ]
    FIRST_NAMES = [
        "Ann",
        "ann ",
        "Änn",
        "Bo",
        " ",
        "",
        None,
        'Di "Dee"',
        "E,ve",
        "back\\slash",
        "#Fay",
    ]
    LAST_NAMES = [
        "Lee",
        "Le",
        "Lea",
        "Leee",
        " LEE",
        "eLe",
        "Lée",
        "L",
        "x",
        "李",
        "𝓛ee",
        "",
        None,
        "o" * 300,
    ]
    GENRES = [
        "Drama",
        "drama",
        "Comedy",
        "Drama, Short",
        " ",
        "",
        None,
        "War",
        "𝓦ar",
        "ﬁlm noir",
    ]
    ROLES = [
        "Nurse",
        " nurse",
        "NURSE\r",
        "Old  Man",
        "old\tman",
        "",
        " ",
        "A;B",
        "Zoë",
        "Nurse\xa0",
    ]

    def __init__(self, seed: int) -> None:
        self.draw = random.Random(seed)

    def number(self, valid_range: range) -> str:
        pools = [[valid_range[7]], valid_range, self.ODD_NUMBERS, self.EXTREMES]
        return str(self.draw.choice(self.draw.choices(pools, [33, 55, 7, 5])[0]))

    def film(self) -> str:
        return self.number(range(60))

    def year(self) -> str:
        return self.number(range(1985, 2012))

    def person(self, ids: range) -> tuple:
        gender = self.draw.choice(
            ["F", "F", "F", "M", "M", "M", "M", "f", " F", "", None]
        )
        names = self.draw.choice(self.FIRST_NAMES), self.draw.choice(self.LAST_NAMES)
        return self.number(ids), *names, gender, self.year()

    def line(self, topic: str) -> str:
        rng = self.draw
        if topic == "movies":
            score = (
                rng.choice(self.ODD_SCORES)
                if rng.random() < 0.3
                else rng.choice(["6.1", "7.3", "7.3", "8"])
            )
            title = rng.choice(
                [
                    "Alpha",
                    "",
                    "One;Two",
                    '"Quoted", The',
                    "Élan",
                    "A; B;C",
                    "Beta",
                    "Gamma",
                ]
            )
            fields = [self.film(), title, self.year(), score, self.number(range(9))]
        elif topic == "roles":
            fields = [self.film(), self.number(range(120)), rng.choice(self.ROLES)]
        else:
            fields = [self.film(), self.number(range(30))]
        variants = [fields, fields[:-1], [*fields, "extra"], [], ["id", "x", "y"]]
        return ";".join(rng.choices(variants, [88, 4, 4, 2, 2])[0])

    def topic(self, lines: list[str]) -> list[tuple]:
        """Build messages timestamped within a microsecond of five-minute marks, where time-based rules have boundaries."""
        rng, offset, rows = self.draw, -5, []
        for line in lines:
            offset += rng.choices([1, 100, 2**54], [60, 39.7, 0.3])[0]
            start = (
                START_TIME
                if rng.random() < 0.9
                else datetime(1969, 12, 31, 22, tzinfo=UTC)
            )
            timestamp = start + timedelta(
                minutes=5 * rng.randrange(50), microseconds=rng.choice([-1, 0, 0, 1])
            )
            rows.append(
                (offset, timestamp, (line + rng.choice(["\n"] * 9 + [""])).encode())
            )
        rng.shuffle(rows)
        return rows

    def export_line(self, file_name: str) -> str:
        fields = ["0"] * (2 if file_name == "directors" else 1) + [
            field or "" for field in self.person(range(150))
        ]
        sanitized = [field.replace('"', "").replace("\\", "") for field in fields]
        quoted = [
            f'"{field}"' if "," in field or self.draw.random() < 0.2 else field
            for field in sanitized
        ]
        return ",".join(
            self.draw.choices(
                [quoted, quoted[:-2], [*quoted, "extra"], [], [" \t"]], [85, 5, 5, 3, 2]
            )[0]
        )


def generate_adversarial_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate a small catalogue with nulls, duplicates, ties, extreme numbers and boundary timestamps."""
    generator = _AdversarialValueGenerator(seed)
    actors = [(str(index), *generator.person(range(120))) for index in range(300)]
    directors = [
        (str(index), str(index), *generator.person(range(30))) for index in range(80)
    ]
    genres = [
        (
            str(index),
            generator.film(),
            generator.draw.choice(generator.GENRES),
            generator.year(),
        )
        for index in range(250)
    ]
    shared_cast_roles = [
        f"{film};{actor};Twin"
        for film in range(70, 76)
        for actor in range(film // 2, film // 2 + film % 3 + 5)
    ]
    file_names = generator.draw.choices(
        ["actors", "directors", "other"], [6, 3, 1], k=120
    )
    topics = generator.draw.choices(["movies", "roles", "directors", "other"], k=150)
    return {
        "raw_actors": [
            *actors,
            *actors[:10],
            *[("0", "7", "Ann", "Lee", "F", "1992")] * 60,
            (None,) * 6,
        ],
        "raw_directors": [*directors, *directors[:5], (None,) * 7],
        "raw_movies_genres": [*genres, *genres[:5], (None,) * 4],
        "msg_movies": generator.topic([generator.line("movies") for _ in range(300)]),
        "msg_roles": generator.topic(
            [generator.line("roles") for _ in range(1200)] + shared_cast_roles
        ),
        "msg_directors": generator.topic(
            [generator.line("directors") for _ in range(200)]
        ),
        "export_lines": [
            (line_no, name, generator.export_line(name))
            for line_no, name in enumerate(file_names)
        ],
        "feed_lines": [
            (line_no, topic, generator.line(topic))
            for line_no, topic in enumerate(topics)
        ],
    }
