"""Generate a small snapshot of edge cases: ties, boundary values, duplicates and nulls.

All data is synthetic, and the malformed JSON is intentional.
"""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from logweir.plans.snapshot import NOW, TABLE_SCHEMAS
from tests.support import make_arrow_table

MEBIBYTE = 1 << 20

# Timestamps at rule boundaries: a midnight, the retention cutoff, the replay start and the start of the last hour.
ANCHOR_TIMES = [NOW - timedelta(hours=hours) for hours in (60, 24, 12, 2, 2, 1)]
OFFSETS_US = [
    0,
    0,
    -1,
    1,
    999,
    1_000,
    99_999,
    100_000,
    2_000_000,
    2_001_000,
    -10_000_000,
    60_000_000,
    60_000_001,
]

SOURCES = [
    "run-a",
    "Run-A  ",
    " run-a",
    "RUN-B",
    "café",
    "CAFÉ ",
    "",
    'say "hi"',
    "svc",
]
LEVELS = ["Error", "ERROR ", " Error", "info", ""]
KEYS = [None, None, "", "tenant-0", "Tenant-0 ", "tenant-1", "ténant-1", "～", "😀"]
TEXTS = [
    "m",
    "m",
    'a "Message": b\\',
    "line\nbreak\ttab",
    "😀 é \x00  ",
    "nan, ]",
    "​",
    "\x1c",
]
BLANK_STRINGS = ["", " ", "\t\n", " 　", "\u0085"]
BOUNDARY_LENGTH_STRINGS = [
    "x" * 50,
    "x" * 51,
    "x" * 100,
    "x" * 100 + " ",
    "😀" * 50,
    "a" + "😀" * 50,
    "é" * 100,
    "y" * 257,
]
WRONG_TYPE_VALUES = [5, 1.5, True, [], ["m"], {"message": "m"}]
MALFORMED_BODIES = [
    None,
    "",
    " \t",
    " ",
    "{bad",
    "{'message':'m'}",
    '{"message":"m",}',
    '{"message":"m"} x',
    '{"message":"m"}]',
    '{"message":"m"},1',
    '{"message":"m"}{}',
    '{"message":NaN}',
    '{"message":"a\tb"}',
    '{"message":01}',
    "[1]",
    "null",
    '"text"',
    "7",
    '[{"message":"m"}]',
    '{"message":"m"',
    "{}",
    ' {"message":"m"}\r\n',
]
TIMESTAMP_STRINGS = [
    "2026-02-13T10:00:00Z",
    "2026-02-13 10:00:00",
    "2026-02-13T10:00:00.123456789+05:45",
    "2026-02-13T23:59:59.9-14:00",
    "2026-02-13",
    "02/13/2026 10:00:00",
    "2024-02-29T00:00:00",
    "0001-01-01",
    "9999-12-31T23:59:59.999999Z",
    "1969-12-31T23:59:59.9995Z",
    "2026-02-30",
    "2026",
    "2026-02-13T24:00:00",
    "2026-02-13T10:00:60",
    "0000-01-01",
    "2026-02-13T10:00:00+14:01",
    " 2026-02-13",
    "2026-02-13\n",
    "13/02/2026 10:00:00",
    "2026-02-13T10:00",
    "",
    None,
    5,
    "2026-02-13T10:00:00.1234567890Z",
    "2026-02-13Z",
]


def write_snapshot(snapshot_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


class EdgeCaseTableGenerator(random.Random):
    def build(self) -> dict[str, list[dict]]:
        logs = [self.log_row(row_id) for row_id in self.sample(range(-5, 2000), 400)]
        return {
            "ingest_requests": self.requests(),
            "topic_messages": self.with_repeats(self.messages(logs)),
            "consumer_batches": [self.attempt(batch_id) for batch_id in range(80)],
            "event_logs": logs,
            "legacy_logs": [
                {**self.choice(logs[:25]), "row_id": n, "created_at": self.moment()}
                for n in range(90)
            ],
            "load_runs": [self.run(run_index) for run_index in range(9)],
            "request_samples": [
                self.request_sample(sample_id) for sample_id in range(300)
            ],
            "metric_samples": self.with_repeats([self.reading() for _ in range(700)]),
        }

    def moment(self) -> datetime:
        return self.choice(ANCHOR_TIMES) + timedelta(
            microseconds=self.choice(OFFSETS_US) + self.choice(OFFSETS_US)
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5) + [rows[7]] * 20
        self.shuffle(rows)
        return rows

    def event_id(self, pool_size: int) -> str:
        base_id = (
            "hot"
            if self.random() < 0.2
            else f"{self.choice('eé')}{self.randrange(pool_size)}"
        )
        return self.choice([base_id, base_id, base_id.upper(), base_id + " "])

    def field(self, typical_values: list):
        pool = self.choices(
            [
                typical_values,
                BLANK_STRINGS,
                BOUNDARY_LENGTH_STRINGS,
                WRONG_TYPE_VALUES,
                [None],
            ],
            [40, 1, 3, 1, 1],
        )[0]
        return self.choice(pool)

    def document(self, fields: Mapping[str, list], case_transforms) -> str:
        """Generate a JSON object whose keys may be missing, duplicated, escaped or cased differently."""
        members = ['"other":{"id":7,"message":[null]}']
        for name, typical_values in fields.items():
            for _ in range(self.choice([0, 1, 1, 1, 1, 1, 1, 2])):
                key = self.choice(case_transforms)(name)
                key = f"\\u{ord(key[0]):04X}{key[1:]}" if self.random() < 0.1 else key
                members.append(
                    f'"{key}" : {json.dumps(self.field(typical_values), ensure_ascii=self.random() < 0.5)}'
                )
        self.shuffle(members)
        return "{" + ",".join(members) + "}"

    def requests(self) -> list[dict]:
        def make_event_body() -> str:
            fields = {
                "message": TEXTS,
                "source": SOURCES,
                "level": LEVELS,
                "partitionKey": KEYS,
            }
            return self.document(fields, [str, str.upper, str.lower, str.capitalize])

        def make_batch_body() -> str:
            elements = (
                self.choices([make_event_body(), "null", "5"], [30, 1, 1])[0]
                for _ in range(self.randrange(5))
            )
            duplicate_member = self.choice(["", "", '"EVENTS":5,'])
            return f'{{{duplicate_member}"{self.choice(["events", "Events"])}":[{",".join(elements)}]}}'

        too_many_events_body = json.dumps({"events": [{"message": "m"}] * 501})
        large_messages_body = json.dumps(
            {
                "events": [
                    {"message": "é" * (MEBIBYTE // 2) + suffix} for suffix in ("", "x")
                ]
            }
        )
        bodies = [("single", make_event_body()) for _ in range(150)] + [
            ("batch", make_batch_body()) for _ in range(200)
        ]
        bodies += [
            (endpoint, body)
            for body in MALFORMED_BODIES
            for endpoint in ("single", "batch")
        ]
        bodies += [
            ("batch", too_many_events_body),
            ("batch", too_many_events_body),
            ("batch", large_messages_body),
            ("Batch", too_many_events_body),
            ("other", make_event_body()),
        ]
        bodies += [
            ("batch", json.dumps({"events": non_array}))
            for non_array in ('[{"message":"m"}]', {"message": "m"}, None)
        ]
        return [
            {
                "request_id": request_id,
                "api_instance": self.choice(["api-0", "api-0", "API-0"]),
                "endpoint": endpoint,
                "received_at": self.moment(),
                "body": body,
            }
            for request_id, (endpoint, body) in zip(
                self.sample(range(-9, 900), len(bodies)), bodies
            )
        ]

    def messages(self, logs: list[dict]) -> list[dict]:
        def make_body() -> str | None:
            random_value = self.random()
            if random_value < 0.15:
                return self.choice(MALFORMED_BODIES)
            if random_value < 0.2:
                return json.dumps(
                    {
                        "message": "z"
                        * self.choice(
                            [300_000, 500_000, 700_000, MEBIBYTE - 255, MEBIBYTE]
                        )
                    }
                )
            if random_value < 0.35:
                row = self.choice(logs)
                field_to_column = {
                    "Id": "event_id",
                    "Source": "source",
                    "Level": "level",
                    "Message": "message",
                }
                extra_fields = {
                    "PartitionKey": row["partition_key"],
                    "Timestamp": row["event_ts"].isoformat(),
                }
                return json.dumps(
                    {
                        **{
                            name: row[column]
                            for name, column in field_to_column.items()
                        },
                        **extra_fields,
                    }
                )
            fields = {
                "source": SOURCES,
                "level": LEVELS,
                "message": TEXTS,
                "partitionKey": KEYS,
                "timestamp": TIMESTAMP_STRINGS,
            }
            case_transforms = [
                str,
                str,
                lambda name: name[0].upper() + name[1:],
                str.upper,
            ]
            return self.document(
                {"id": [self.event_id(200)], **fields}, case_transforms
            )

        property_choices = [
            None,
            {},
            {"CorrelationId": None},
            *(
                {"CorrelationId": correlation_id}
                for correlation_id in ("a", "a", "a", "A", "")
            ),
        ]
        return [
            {
                "partition_id": partition,
                "sequence_number": sequence,
                "broker_offset": sequence * 10,
                "broker_key": self.choice([*KEYS, "k" * 101]),
                "enqueued_at": self.moment(),
                "properties": self.choice(property_choices),
                "body": make_body(),
            }
            for partition, count in ((0, 300), (1, 120), (2, 60), (77, 1))
            for sequence in [*self.sample(range(-3, 400), count), 2**40]
        ]

    def attempt(self, batch_id: int) -> dict:
        first_seq = self.randrange(-5, 200)
        started_at = self.moment()
        batch_size = self.choice([-2, 0, 1, 5, 64, 130, 2**41])
        return {
            "batch_id": batch_id,
            "consumer_group": self.choice(
                ["logs-consumer", "logs-consumer", "Logs-Consumer", "archive-consumer"]
            ),
            "partition_id": self.choice([0, 0, 1, 5]),
            "worker": self.choice(["w0", "w1", "W1"]),
            "first_sequence": first_seq,
            "last_sequence": first_seq + batch_size - 1,
            "started_at": started_at,
            "finished_at": self.choice(
                [
                    None,
                    *(
                        started_at + timedelta(microseconds=offset)
                        for offset in OFFSETS_US
                    ),
                ]
            ),
            "checkpointed": batch_size < 1000 and self.random() < 0.7,
        }

    def log_row(self, row_id: int) -> dict:
        created_at = self.moment()
        nearby_timestamps = [
            created_at - timedelta(microseconds=offset) for offset in OFFSETS_US
        ]
        return {
            "row_id": row_id,
            "event_id": self.event_id(100),
            "source": self.choice(SOURCES),
            "level": self.choice(LEVELS),
            "message": self.choice(TEXTS + BLANK_STRINGS),
            "partition_key": self.choice(KEYS),
            "event_ts": self.choice(
                [
                    *nearby_timestamps,
                    self.moment(),
                    datetime(1969, 12, 31, 23, 59, 59, 999_500, UTC),
                ]
            ),
            "enqueued_at": self.choice([*nearby_timestamps, None, self.moment()]),
            "created_at": created_at,
            "sequence_number": self.choice([None, self.randrange(400)]),
        }

    def run(self, run_index: int) -> dict:
        source_lists = [
            ["run-a", "RUN-A ", "run-b"],
            ["Run-B"],
            [],
            [None, "café"],
            ["nobody"],
            [""],
            ["svc", " run-a"],
        ]
        return {
            "run_id": f"r{run_index}",
            "test_type": self.choice(["steady", "spike", "client", "Steady"]),
            "sources": source_lists[run_index % len(source_lists)],
            "started_at": self.moment(),
            "duration_s": [300, 60, 0, 2, 150, 200_000, -5][run_index % 7],
            "reported_at": self.choice(ANCHOR_TIMES),
            "store_tier": self.choice([None, "small"]),
        }

    def request_sample(self, sample_id: int) -> dict:
        run_id = self.choice(["r0", "r0", "R0", "r1", "r2", "r3", "r6", "r7"])
        return {
            "sample_id": sample_id,
            "run_id": run_id,
            "endpoint": self.choice(["single", "batch"]),
            "started_at": self.moment(),
            "n_events": self.randrange(6),
            "latency_ms": (
                None
                if run_id == "r3"
                else self.choice([None, -4, 0, 1, 100, 500, 2000, 70_000])
            ),
            "status": self.choice([None, 199, 200, 202, 202, 202, 299, 300, 429, 500]),
        }

    def reading(self) -> dict:
        anchor = self.choice(ANCHOR_TIMES)
        mean_pct = 85 if anchor.hour % 4 else 15
        return {
            "resource": self.choice(["pool", "pool", "Pool"]),
            "tier": self.choice(["api", "store"]),
            "metric": self.choice(["cpu", "cpu", "CPU"]),
            "sampled_at": self.choice(
                [self.moment(), anchor + timedelta(seconds=self.randrange(-1500, 1500))]
            ),
            "pct": self.choices(
                [self.gauss(mean_pct, 20), None, float("nan")], [20, 1, 1]
            )[0],
        }
