"""Small tables of edge-case rows. All values, including malformed text, are synthetic test data."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablelab.cars.records import NUMERIC_COLUMNS, PREDICTORS
from tablelab.profiles.records import COLUMNS, ESSAY_COLUMNS, TEXT_COLUMNS

NAN, INF = float("nan"), float("inf")

_ARCHIVE = {
    "file_id": pa.int64(),
    "written_at": pa.timestamp("us"),
    "arrived_at": pa.timestamp("us"),
    "csv_text": pa.string(),
}
_SCHEMAS = {
    "member_profiles": {
        "profile_id": pa.int64(),
        "age": pa.int32(),
        **dict.fromkeys(TEXT_COLUMNS, pa.string()),
    },
    "cars": {
        "car_id": pa.int64(),
        "model_name": pa.string(),
        **dict.fromkeys(NUMERIC_COLUMNS, pa.float64()),
    },
    "car_designs": {
        "design_id": pa.int64(),
        "model_name": pa.string(),
        **dict.fromkeys(PREDICTORS, pa.float64()),
    },
    "classifier_scores": {
        "case_id": pa.int64(),
        "classifier_name": pa.string(),
        "fold": pa.int32(),
        "outcome": pa.float64(),
        "score": pa.float64(),
    },
    "stop_words": {"word": pa.string(), "origin": pa.string()},
    "profile_files": _ARCHIVE,
    "car_files": _ARCHIVE,
    "profile_dump": {"piece_id": pa.int64(), "csv_text": pa.string()},
}

_NUMBER_TEXTS = (
    *(
        "-1",
        "-1 ",
        "-1.0",
        "70",
        " 65.5 ",
        "1e+05",
        "+.5",
        "5.",
        "-0",
        "20000",
        "35000",
    ),
    *(
        None,
        "",
        " ",
        "missing",
        "NA",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "40,000",
        "5'11\"",
    ),
    *("\t7", "7\n", "٧"),
)
_LEVELS = (
    *(None, "missing", "", " ", "often", "Often", "a_b"),
    *("it's", "a\\", "${env:HOME}", "`", "é", "😀"),
)
_WORDS = (
    *("hiking", "Summit", "TRAIL", "novels", "poetry"),
    *("don't", "either|or", "like", "About", "abc"),
    *(
        "<br />",
        "<a\nhref='x'>",
        "<",
        ">",
        "&nbsp;",
        "&NBSP;",
        "&amp;",
        "café",
        "İnce",
        "Kelvin",
    ),
    *("\n", "\r\n", "\t", ",", '"', '""', "\\", '\\"', "4you", "😀", "é", "#"),
)
_EDGE_CASE_ESSAYS = (
    None,
    None,
    "",
    " ",
    "missing",
    "Missing",
    "NA",
    "null",
    "\\N",
    "\r",
    "x\r",
)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``folder`` as Parquet; those missing from ``tables`` are written empty."""
    for name, fields in _SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(fields))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with null and non-finite numbers, duplicates, code-like categories and malformed CSV."""
    rng = random.Random(7)
    cars = [{"car_id": i // 2, **_make_car(rng)} for i in range(300)]
    duplicate_car = {
        "car_id": 0,
        "model_name": "copied",
        **dict.fromkeys(NUMERIC_COLUMNS, 4.0),
    }
    scores = [
        {
            "case_id": case_id,
            "classifier_name": rng.choice([None, "", "a", "A", "a", "a"]),
            "fold": rng.choice([None, 1, 2, 3]),
            "outcome": rng.choice([0.0, -0.0, 0.0, 1.0, 1.0, 0.5, 2.0, NAN, None]),
            "score": rng.choice(
                [0.0, -0.0, 0.5, -3.0, 9.0, NAN, INF, None, *_uniform(rng, 8)]
            ),
        }
        for case_id in range(600)
    ]
    single_class_row = {
        "case_id": 0,
        "classifier_name": "one",
        "fold": 1,
        "outcome": 1.0,
        "score": 0.2,
    }
    profile_ids = [-(2**63), -1, 2**63 - 1, *range(150)]
    csv_profile_ids = [
        None,
        "x",
        "1.0",
        " 12 ",
        "+7",
        str(2**63),
        5,
        5,
        *range(2**40, 2**40 + 120),
    ]
    csv_profiles = [
        {
            **_make_profile(rng, profile_id),
            "age": rng.choice([None, "30.0", " 41", 2**31, *range(18, 40)]),
        }
        for profile_id in csv_profile_ids
    ]
    dirty_values = [None, "NA", " NA ", "NaN", "?", "21,5", " 6 ", "1e2", '1"', "1\n2"]
    csv_cars = [
        [
            rng.choice(dirty_values) if rng.random() < 0.06 else rng.randint(3, 9)
            for _ in NUMERIC_COLUMNS
        ]
        for _ in range(200)
    ]
    profile_files = _make_archive_files(
        rng, COLUMNS, [[row[c] for c in COLUMNS] for row in csv_profiles]
    )
    dump = profile_files[5]["csv_text"]
    return {
        "member_profiles": [
            _make_profile(rng, profile_id) for profile_id in profile_ids
        ],
        "cars": cars + [duplicate_car] * 150,
        "car_designs": [
            {"design_id": n, **(duplicate_car if n % 3 else _make_car(rng))}
            for n in range(150)
        ],
        "classifier_scores": [*scores, *scores[:50], single_class_row],
        "stop_words": [
            {"word": "ABOUT", "origin": "english"},
            {"word": "don't", "origin": "english"},
            {"word": "like", "origin": "analyst"},
            {"word": "like", "origin": "analyst"},
        ],
        "profile_files": profile_files,
        "profile_dump": [
            {"piece_id": start, "csv_text": dump[start : start + 97]}
            for start in reversed(range(0, len(dump), 97))
        ],
        "car_files": _make_archive_files(
            rng, NUMERIC_COLUMNS, [*csv_cars, [None] * len(NUMERIC_COLUMNS)]
        ),
    }


def make_constant_tables() -> dict[str, list[dict]]:
    """Build tables with constant non-key columns, so statistics that need variance are undefined."""
    rng = random.Random(7)
    profile = {
        "age": 30,
        **dict.fromkeys(TEXT_COLUMNS, "0.1"),
        "job": "student",
        "essay0": "hiking",
    }
    profiles = [{"profile_id": profile_id, **profile} for profile_id in range(40)]
    car = {"model_name": "only", **dict.fromkeys(NUMERIC_COLUMNS, 0.1)}
    return {
        "member_profiles": profiles,
        "cars": [{"car_id": car_id, **car} for car_id in range(7)],
        "car_designs": [{"design_id": 1, **car}],
        "classifier_scores": [{"case_id": 1, "fold": 1, "outcome": 1.0, "score": 0.1}],
        "profile_files": _make_archive_files(
            rng, COLUMNS, [[row[c] for c in COLUMNS] for row in profiles]
        ),
        "car_files": _make_archive_files(
            rng, NUMERIC_COLUMNS, [[0.1] * len(NUMERIC_COLUMNS)]
        ),
    }


def _uniform(rng: random.Random, count: int) -> list[float]:
    return [rng.random() for _ in range(count)]


def _make_car(rng: random.Random) -> dict:
    def make_measurement() -> float | None:
        is_edge_case = rng.random() < 0.04
        return (
            rng.choice([None, NAN, INF, -INF, -0.0, 0.0])
            if is_edge_case
            else rng.randint(0, 60) / 10
        )

    car = {name: make_measurement() for name in NUMERIC_COLUMNS}
    car["cyl"] = rng.choice(
        [4.0, 4.0, 4.0, 6.0, 6.0, 8.0, 8.0, 2.5, 0.0, -0.0, None, NAN, INF]
    )
    return {
        "model_name": rng.choice(
            [None, "", "big", "big", "Big", f"rare{rng.random()}"]
        ),
        **car,
    }


def _make_profile(rng: random.Random, profile_id: object) -> dict:
    def make_essay() -> str | None:
        if rng.random() < 0.4:
            return rng.choice(_EDGE_CASE_ESSAYS)
        return "".join(
            word + rng.choice(["", " ", " "]) for word in rng.choices(_WORDS, k=6)
        )

    profile = {
        "profile_id": profile_id,
        "age": rng.choice([None, 0, 130, *range(18, 40)]),
    }
    profile |= {column: rng.choice(_LEVELS) for column in TEXT_COLUMNS}
    profile |= {column: rng.choice(_NUMBER_TEXTS) for column in ("height", "income")}
    profile |= {
        column: None if profile_id == 5 else make_essay() for column in ESSAY_COLUMNS
    }
    profile["job"] = rng.choice(
        [None, "student", "retired", "Student", " law", "law", "É", "art"]
    )
    return profile


def _make_archive_files(
    rng: random.Random, header: tuple[str, ...], records: list[list]
) -> list[dict]:
    def format_csv_row(fields: list) -> str:
        texts = ["" if field is None else str(field) for field in fields]
        return ",".join(
            (
                '"' + text.replace('"', '""') + '"'
                if rng.random() < 0.1
                or text[:1] == '"'
                or any(char in text for char in ",\r\n")
                else text
            )
            for text in texts
        )

    header_line = ",".join(header)
    csv_texts = ["", header_line, header_line + "\r\n"]
    for start, line_endings in enumerate([["\n"], ["\r\n"], ["\r\n", "\n"]]):
        lines = [header_line]
        for fields in records[start::3]:
            output_fields = rng.choice(
                [fields[:2], fields[:7], [*fields, "x"], *[fields] * 20]
            )
            lines.append(format_csv_row(output_fields))
            lines += [""] * (rng.random() < 0.05)
        csv_texts.append(
            "".join(text + rng.choice(line_endings) for text in lines[:-1]) + lines[-1]
        )
    csv_texts.append(csv_texts[3])
    first_day = datetime(2024, 3, 1, 23, 30)
    return [
        {
            "file_id": file_id,
            "written_at": first_day + timedelta(days=file_id % 3),
            "arrived_at": first_day + timedelta(days=file_id % 3 + 40 * (file_id % 2)),
            "csv_text": text,
        }
        for file_id, text in enumerate(csv_texts)
    ]
