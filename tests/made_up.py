"""Builders for test input tables. All names, keys and malformed response bodies are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchmart import schemas

SCHEMAS = {
    "feed_responses": schemas.RESPONSE_SCHEMA,
    "match_documents": schemas.DELIVERY_SCHEMA,
    **{f"raw_{name}": schema for name, schema in schemas.RAW_TABLE_SCHEMAS.items()},
}

# Half an hour before daylight saving time starts in the test time zone.
BASE_TIMESTAMP = datetime(2023, 3, 26, 0, 30)


def write_parquet_file(path: Path, rows: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are empty and omitted values are null."""
    for name, schema in SCHEMAS.items():
        write_parquet_file(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def match(
    match_id: object,
    home: int,
    away: int,
    score: str,
    day: str | None = "2022-08-06",
    **overrides,
) -> dict:
    """Build a raw row or document for a finished match, given a score such as `2:1`."""
    home_goals, away_goals = score.split(":")
    return {
        "match_id": str(match_id),
        "league_id": "1",
        "league_year": "2022/2023",
        "match_date": day,
        "match_status": "Finished",
        "match_round": "1",
        "match_hometeam_id": str(home),
        "match_hometeam_name": f"Team {home}",
        "match_hometeam_score": home_goals,
        "match_awayteam_id": str(away),
        "match_awayteam_name": f"Team {away}",
        "match_awayteam_score": away_goals,
        **overrides,
    }


def make_response(response_id: int, body: list | str | None, **overrides) -> dict:
    return {
        "response_id": response_id,
        "request_id": response_id,
        "league_id": "1",
        "date_from": date(2022, 8, 5),
        "date_to": date(2022, 8, 31),
        "request_url": "https://feed.invalid/?APIkey=made-up-key&league_id=1",
        "fetched_at": BASE_TIMESTAMP + timedelta(minutes=response_id),
        "status_code": 200,
        "body": json.dumps(body) if isinstance(body, list) else body,
        **overrides,
    }


def make_delivery(
    delivery_id: int, offset_minutes: float, document: dict, delay_minutes: float = 0
) -> dict:
    fetched_at = BASE_TIMESTAMP + timedelta(minutes=offset_minutes)
    received_at = fetched_at + timedelta(minutes=delay_minutes)
    return {
        "delivery_id": delivery_id,
        "fetched_at": fetched_at,
        "received_at": received_at,
        **document,
    }


_EDGE_CASE_NUMBERS = [
    " 3 ",
    "+2",
    "02",
    "-1",
    "0",
    "-",
    "1.0",
    "\t4",
    "4\n",
    "٣",
    "2147483648",
    "9" * 20,
]
_EDGE_CASE_NAMES = [
    ' a,"b" ',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "#ż😀",
    "￮",
    "ANN",
    " ann ",
    "back\\",
    "x" * 256,
]
_NAMES = ["Ann", "Bo", "Émile"]


def _make_number_pools(
    max_value: int, min_value: int = 1
) -> tuple[list[str], list[str]]:
    return [
        str(number) for number in range(min_value, max_value + 1)
    ], _EDGE_CASE_NUMBERS


# Field name suffix -> (typical values, edge cases). Typical values have low cardinality to force collisions.
_VALUE_POOLS = {
    "match_id": _make_number_pools(90),
    "league_id": _make_number_pools(2),
    "team_id": _make_number_pools(6),
    "country_id": _make_number_pools(2),
    "_id": _make_number_pools(8, 0),
    "player_key": _make_number_pools(14, 0),
    "lineup_number": _make_number_pools(30),
    "lineup_position": _make_number_pools(12, 0),
    "match_round": _make_number_pools(16, 12),
    "_score": _make_number_pools(2, 0),
    "score": (["1 - 0", "1 - 1", "2 - 1"], ["-"]),
    "league_year": (["2021/2022", "2022/2023"], ["2022/2023 "]),
    "match_date": (
        [f"2022-08-{day:02}" for day in range(1, 10)],
        ["TBC", "2022-02-30", " 2022-08-09", "2022-8-9", "0000-00-00", "2022-08-09T10"],
    ),
    "match_time": (["15:00", "19:45:30"], ["25:00", " 09:00 ", "9:00"]),
    "match_status": (
        ["Finished"] * 8 + ["Postponed", "Half Time", "67"],
        ["finished", "Finished ", "45+"],
    ),
    "score_info_time": (["1st Half", "2nd Half"], ["Extra Time"]),
    "time": (
        ["3", "15", "16", "45", "45+2", "90+1", "105"],
        ["90+", "67'", "+3", "4+x", "1+2+3", "-5", " 7 + 1"],
    ),
    "card": (["yellow card"] * 5 + ["red card"], ["Yellow Card"]),
    "info": (["Penalty", None], ["penalty"]),
    "_scorer": ([*_NAMES, "Bo (o.g)"], ["Bo (o.g.)", "(O.G)"]),
    "_system": (["4-4-2", "3-5-2"], ["4-4-2 "]),
    "": (_NAMES, _EDGE_CASE_NAMES),
}


class _DirtyRowGenerator(random.Random):
    """Generates random rows in which about one value in twelve is missing or an edge case."""

    def row(self, fields: tuple[str, ...] | list[str], missing_values: list) -> dict:
        values = {field: self._value(field, missing_values) for field in fields}
        if self.random() < 0.9:
            empty_side_prefix = self.choice(["home_", "away_"])
            values |= {
                field: self.choice(missing_values)
                for field in fields
                if field.startswith(empty_side_prefix)
            }
        return values

    def document(self) -> dict:
        def make_struct_array(fields: tuple[str, ...]) -> list | None:
            return self.maybe(
                [self.row(fields, ["", None]) for _ in range(self.randrange(4))]
            )

        def make_lineup() -> dict | None:
            array_fields = ("starting_lineups", "substitutes", "coach")
            return self.maybe(
                {
                    name: make_struct_array(schemas.PLAYER_FIELDS)
                    for name in array_fields
                }
            )

        pitch = self.maybe({"surface": "", "covered": self.random() < 0.5})
        return {
            **self.row(schemas.MATCH_FIELDS, ["", None]),
            "venue": self.maybe(
                {"city": "Ys", "capacity": self.maybe(500), "pitch": pitch}
            ),
            "goalscorer": make_struct_array(schemas.GOAL_FIELDS),
            "cards": make_struct_array(schemas.CARD_FIELDS),
            "lineup": self.maybe({"home": make_lineup(), "away": make_lineup()}),
        }

    def body(self) -> str | None:
        schema_drifts = [
            {},
            {},
            {"lineup": []},
            {"match_id": 7},
            {"cards": "none"},
            {"odds": [{"a": {"b": 2}}, None, 1]},
        ]
        documents = [
            self.document() | self.choice(schema_drifts)
            for _ in range(self.randrange(6))
        ]
        sparse_documents = [
            {key: value for key, value in doc.items() if self.random() > 0.02}
            for doc in documents
        ]
        payload = json.dumps(
            [self.maybe(doc) for doc in sparse_documents], indent=self.choice([None, 1])
        )
        return (
            payload
            if self.random() < 0.8
            else self.choice([payload[:-1], payload + "]", "", None, '{"error": 1}'])
        )

    def maybe(self, value: object) -> object:
        return None if self.random() < 0.1 else value

    def _value(self, field: str, missing_values: list) -> str | None:
        typical_values, edge_cases = next(
            pools for suffix, pools in _VALUE_POOLS.items() if field.endswith(suffix)
        )
        return self.choice(
            self.choices([typical_values, edge_cases, missing_values], [92, 5, 3])[0]
        )


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with many nulls, unparseable values, duplicates and ties."""
    generator = _DirtyRowGenerator(seed)
    tables = {}
    for name, schema in schemas.RAW_TABLE_SCHEMAS.items():
        row_count = {"matches": 150, "goalscorer": 200, "cards": 1500}.get(
            name, 100 if "coach" in name else 400
        )
        rows = [generator.row(schema.names, [None]) for _ in range(row_count)]
        tables[f"raw_{name}"] = rows + generator.sample(rows, row_count // 10)

    deliveries = [
        make_delivery(
            delivery_id,
            30 * generator.randrange(12),
            generator.document(),
            generator.choice([0, 0, 10, 10.001, 120, -1]),
        )
        for delivery_id in range(250)
    ]
    tables["match_documents"] = deliveries + generator.sample(deliveries, 25)

    def make_random_response(response_id: int) -> dict:
        start_date = date(2022, 7, 20) + timedelta(days=generator.randrange(330))
        return make_response(
            response_id,
            generator.body(),
            request_id=generator.randrange(35),
            league_id=generator.choice(["1", "2", " 2"]),
            date_from=start_date,
            date_to=start_date + timedelta(days=generator.randrange(-3, 60)),
            request_url=generator.choice(
                ["x", "x?", "x?APIkey=k", "x?a=1?&APIkey=k&&apikey=2&MyAPIkey=3"]
            ),
            fetched_at=BASE_TIMESTAMP
            + timedelta(days=20 * generator.randrange(4), hours=1),
            status_code=generator.choice([200] * 6 + [429, None]),
            error_text=generator.choice(
                [None, "at x?APIkey=k&b=1 and APIkey=é k\vAPIkey="]
            ),
        )

    tables["feed_responses"] = [
        make_random_response(response_id) for response_id in range(60)
    ]
    return tables
