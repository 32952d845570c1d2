"""Small synthetic input tables for tests, with a high rate of deliberately corrupted values.

Every field is sampled from a short list of valid and invalid values, so that ties, duplicates and
nulls occur in all combinations.
"""

import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlake.sources.inputs import INPUT_SCHEMAS, input_path

BLANKS = [None, "", " ", "\t", "-", "nan", "None", " null "]
CLUBS = ["Stand-in"] * 12 + ["São Bento", "Alfa", "Beta", "Gama"] * 5 + BLANKS
CLUBS += [
    "SAO  BENTO",
    "são bento ",
    "Sa\u0303o\u00a0Bento",
    "São Bnto",
    " alfa",
    "教练",
    "NaN",
]
PEOPLE = (
    ["Ana", "Bia", "Émile Zé", "Caio"] * 4 + ["ana ", "𝓐da", 'O\'Neil, "Jr"'] + BLANKS
)
STADIUMS = ["Arena Um", "arena um ", "Campo, Dois", 'Praça "Três"', "x" * 1500] + BLANKS
SCORES = ["0", "1", "2", "3"] * 12 + [
    " 2 ",
    "+2",
    "-1",
    "2.0",
    "007",
    "2147483647",
    "2147483648",
]
SCORES += ["W.O.", "1\n", "\u00a01", "٣", "1e1", "", None]
DATES = [
    "21/05/19",
    "21/05/2019",
    "1/5/2019",
    "2/6/20",
    "29/02/24",
    "3/8/68",
    "15/8/69",
] * 4
DATES += [
    "29/02/23",
    "31/4/2019",
    "21/05/19 ",
    "21/05/19\n",
    "2019-05-21",
    "1/1/019",
    "0/1/20",
]
DATES += ["1/1/0000", "1/13/20", "1/1/9999", "", None]
MINUTES = [
    "1'",
    "15'",
    "16'",
    "45'",
    "45+2'",
    "46'",
    "90'",
    "90+3'",
    "90+0'",
    "93'",
    "120'",
] * 4
MINUTES += [
    "0",
    " 7’",
    "0007",
    "121'",
    "30' (P)",
    "1+2",
    "45 +2",
    "+5",
    "9" * 30,
    "?",
    "",
    None,
]
STATS = [
    "Shots",
    "Shots on target",
    "Possession",
    "Passes",
    "Pass accuracy",
    "Fouls",
    "Corners",
]
VALUES = ["3", "12", "54%", "104.2", "1.005"] * 5 + [
    "50,5%",
    "1.234,5",
    " 55 ",
    "5%5",
    "-2.5",
]
VALUES += [
    ".5",
    "5.",
    "+7",
    "1e3",
    "1e999",
    "NaN",
    "Infinity",
    "0x1F",
    "1d",
    "None",
    "",
    None,
]
COMPETITIONS = ["cup"] * 3 + ["liga-a", "liga b+c%41"]
SEASONS = [2021, 2022, 2024, 2025]
EVENT_TYPES = ["goal"] * 5 + [
    "red",
    "RED",
    "GOAL",
    "yellow",
    "full_time",
    "Full_Time",
    "var",
    None,
]
START = datetime(2024, 12, 31, 22, tzinfo=timezone.utc)


def write_tables(data_dir, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, ddl in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(table, input_path(str(data_dir), name))
    return str(data_dir)


class AdversarialDataGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        matches = [
            self.delivery(record_id)
            for record_id in self.sample(range(-500, 10**6), 700)
        ]
        return {
            "raw_matches": matches,
            "season_files": self.season_files(),
            "match_lines": self.match_lines(),
            "csv_lines": self.csv_lines(),
            "match_events": self.match_events(),
            "audit_log": self.audit_log(),
        }

    def maybe(self, value):
        return None if self.random() < 0.05 else value

    def some(self, factory, max_size: int):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_size))]
        )

    def pair(self, factory):
        return self.maybe({"home": factory(), "away": factory()})

    def names(self, values):
        return self.pair(lambda: self.choice(values))

    def time(self) -> datetime:
        return START + timedelta(hours=self.randint(0, 4))

    def card(self):
        position = self.choice(["DF", "", None])
        number = self.choice(["4", "9", "-", None])
        player = self.choice(PEOPLE)
        time = self.choice(MINUTES)
        return {"player": player, "position": position, "number": number, "time": time}

    def side_cards(self):
        return self.maybe(
            {"yellow": self.some(self.card, 3), "red": self.some(self.card, 2)}
        )

    def scorer(self):
        return {
            "player": self.choice(PEOPLE),
            "gols": self.some(lambda: self.choice(MINUTES), 2),
        }

    def statistic(self):
        name = self.choice(STATS * 3 + ["shots", "Shots ", "", " ", None])
        return {"home": self.choice(VALUES), "stat": name, "away": self.choice(VALUES)}

    def match(self) -> dict:
        """Generate a match record in the season document format."""
        match = {
            "clubs": self.names(CLUBS),
            "goals": self.names(SCORES),
            "cards": self.pair(self.side_cards),
            "hour": self.choice(["19:00", "", None]),
            "date": self.choice(DATES),
            "coach": self.names(PEOPLE[:2] * 12 + PEOPLE),
            "formation": self.names(["4-4-2", "4-3-3", " ", None]),
            "goalsPlayer": self.pair(lambda: self.some(self.scorer, 3)),
            "stadium": self.choice(STADIUMS),
            "stats": self.some(self.statistic, 16),
        }
        if self.random() < 0.4:
            goals = {
                side: self.choices(MINUTES, k=self.randint(0, 4))
                for side in ("home", "away")
            }
            match["goals"] = {
                side: str(len(minutes)) for side, minutes in goals.items()
            }
            match["goalsPlayer"] = {
                side: [{"player": "Ana", "gols": minutes}]
                for side, minutes in goals.items()
            }
        return match

    def delivery(self, record_id: int) -> dict:
        match = self.match()
        return match | {
            "record_id": record_id,
            "competition": self.choice(COMPETITIONS),
            "season": self.choice(SEASONS),
            "round_no": self.choice([0, 1, 2, 5]),
            "hour_text": match["hour"],
            "date_text": match["date"],
            "goals_player": match["goalsPlayer"],
            "source_file": "made-up.json",
            "ingested_at": self.time(),
        }

    def misshapen_match(self) -> dict:
        match = self.match()
        for field in self.sample(sorted(match), self.randint(0, 2)):
            match[field] = self.choice(["", [], {}, None, 3, True, "[]"])
        if self.random() < 0.2:
            match["goals"] = {"home": self.choice([2, 2.0, 2.5, -1, True]), "away": 0}
        if self.random() < 0.3:
            match["attendance"] = self.choice([1200, "1200", 12.5, None])
        match.pop(self.choice([*match, *"no such field"]), None)
        return match if self.random() < 0.98 else {}

    def season_files(self) -> list[dict]:
        def make_json(**extra) -> str:
            labels = self.sample(
                ["1", "1a Rodada", "Rodada 02", "3ª rodada (fase 2)", "0"], 3
            )
            rounds = {
                label: [self.misshapen_match() for _ in range(self.randint(0, 9))]
                for label in labels
            }
            dump_options = self.choice([{"indent": 2}, {"ensure_ascii": False}])
            return json.dumps(rounds | extra, **dump_options)

        contents = {
            f"{name}-{year}.json": make_json()
            for name in COMPETITIONS
            for year in SEASONS
        }
        for name in (
            "cup-2021 (1).json",
            "_a/b:c-2020.json",
            ".é*[x]-120215.json",
            "cup-21.json",
        ):
            contents[name] = make_json()
        for name in (
            "cup-2021.json.tmp",
            "cup-2021.JSON",
            "cup2021.json",
            "cup-2021.json.gz",
        ):
            contents[name] = make_json()
        edge_cases = [
            make_json(notes="[{}]", meta={"a": []}, other=None),
            make_json(final=[]),
            "{}",
            "[{}]",
        ]
        edge_cases += [
            make_json(**{"9": [{}, "text"]}),
            make_json(**{"9": [None]}),
            make_json()[:-9],
            "",
        ]
        edge_cases += [
            make_json() + " x",
            make_json() + "{}",
            f" {make_json()}\n",
            "null",
            '{}, "x"',
            "{}]",
        ]
        contents |= {
            f"odd{index}-2019.json": text for index, text in enumerate(edge_cases)
        }
        arrivals = [
            datetime(year, 1, 1, tzinfo=timezone.utc) for year in (2022, 2023, 2024)
        ]
        return [
            {"file_name": name, "arrived_at": self.choice(arrivals), "content": content}
            for name, content in contents.items()
        ]

    def match_lines(self) -> list[dict]:
        def make_line() -> str:
            keys = {
                "competition": self.choice(COMPETITIONS * 4 + [None, 7, ""]),
                "season": self.choice(SEASONS * 5 + [2026, "2024", 2024.5, None]),
                "round": self.choice([0, 1, 2, 5] * 5 + [-1, "1", True]),
            }
            return json.dumps(self.misshapen_match() | keys, ensure_ascii=False)

        lines = [make_line() for _ in range(400)]
        lines += lines[:20] + [
            "",
            "null",
            "[]",
            "upstream timeout",
            make_line()[:50],
            make_line() + "}",
        ]
        return [
            {"line_id": line_id, "landed_at": self.time(), "line": text}
            for line_id, text in zip(self.sample(range(10**6), len(lines)), lines)
        ]

    def csv_lines(self) -> list[dict]:
        def make_field(values) -> str:
            text = (self.choice(values) or "").replace("\n", "")
            quoted = '"' in text or "," in text or self.random() < 0.2
            return '"{}"'.format(text.replace('"', '""')) if quoted else text

        key_fields = [
            ["1", "2", "03", "9" * 18] * 6 + ["9" * 19, " 1", "-1", ""],
            ["1", "2", "5"],
        ]
        fields_by_kind = {
            "matches": [
                DATES,
                ["19:00", "#", "\\"],
                CLUBS,
                CLUBS,
                SCORES,
                SCORES,
                STADIUMS,
            ],
            "goals": [CLUBS, PEOPLE, MINUTES],
            "cards": [
                CLUBS,
                ["yellow", "red", "Red", ""],
                PEOPLE,
                ["4"],
                ["DF"],
                MINUTES,
            ],
            "stats": [CLUBS, VALUES + ["9" * 10], *[VALUES] * 5],
            "other": [CLUBS],
        }
        rows = []
        for kind, fields in fields_by_kind.items():
            for league in self.sample(
                ["cup-2021", "cup-2024", "liga-a-2022", "new-2024"], 3
            ):
                lines = [
                    ",".join(map(make_field, key_fields + fields)) for _ in range(40)
                ]
                lines += [
                    "",
                    "match_no,round",
                    lines[1],
                    lines[2] + ",",
                    lines[3] + ',"open',
                ]
                lines.append(lines[4].rpartition(",")[0] + ',"open')
                rows += [
                    {
                        "file_name": f"{league}-{kind}.csv",
                        "line_no": line_no,
                        "line": line,
                    }
                    for line_no, line in enumerate(lines, 1)
                ]
        return rows

    def match_events(self) -> list[dict]:
        delays = [0, 1, 599, 600] * 6 + [
            601,
            7200,
            200_000,
            -30,
            -900,
            -20_000,
            -(10**8),
        ]
        events = []
        for event_id in self.sample(range(10**6), 900):
            fixture = self.choice([0] * 12 + list(range(1, 25)))
            event_time = START + timedelta(
                hours=3 * fixture, minutes=self.randrange(0, 95, 5)
            )
            received_at = event_time + timedelta(seconds=self.choice(delays))
            events.append(
                {
                    "event_id": event_id,
                    "fixture_id": fixture**7,
                    "competition": self.choice(COMPETITIONS),
                    "season": self.choice(SEASONS),
                    "round_no": 1,
                    "home": self.choice(CLUBS[:14] + [None]),
                    "away": self.choice(CLUBS[:20]),
                    "side": self.choice(["home", "away"] * 3 + ["HOME", None]),
                    "event_type": self.choice(EVENT_TYPES),
                    "event_time": self.maybe(event_time),
                    "received_at": received_at,
                }
            )
        return events + self.choices(events, k=200)

    def audit_log(self) -> list[dict]:
        def make_timestamp() -> str:
            date_hour = self.choice(["2025-01-31T23", "2025-02-01T00"])
            return f"{date_hour}:0{self.randint(0, 9)}:00{self.choice(['', '', '.5', '.000001'])}"

        bad_times = [
            None,
            "",
            "2025-02-30T00:00:00",
            "2025-01-01 00:00:00",
            "2025-01-01T24:00:00",
        ]
        bad_times += [
            "2025-01-01T00:00:00Z",
            "2025-01-01T00:00:00.1234567",
            "2025-01-01T00:00:60",
        ]
        messages = ["A: x", "B: y: z", "plain", ":", "", 'a\n"b"\r\\ é\u2028', None]
        records = [
            {
                "execution_id": str(self.randint(1, 60)),
                "stage": self.choice(["GOLD", "SILVER"]),
                "task_name": self.choice(["a", "b", "A "]),
                "start_time": (
                    make_timestamp() if self.random() < 0.8 else self.choice(bad_times)
                ),
                "end_time": (
                    make_timestamp() if self.random() < 0.8 else self.choice(bad_times)
                ),
                "status": self.choice(
                    ["SUCCESS", "FAILED"] * 4 + ["SUCCESS", "failed"]
                ),
                "records_processed": self.choice(
                    [0, 0, 70, 100, 130, 131, -5, 2**55, None]
                ),
                "source_path": self.choice(["in", "", None]),
                "target_path": self.choice(["x", "y", "", None]),
                "message": self.choice(messages),
                "log_time": make_timestamp(),
            }
            for _ in range(400)
        ]
        return records + self.choices(records, k=60)
