"""Small, fully synthetic tables covering the edge cases that the schemas allow.

Timestamps fall on a coarse grid or a microsecond off it, to produce ties and hit every boundary.
"""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime, timedelta
from random import Random

from tickflow.operators import samples
from tickflow.plans.defaults import (
    DEFAULT_AS_OF,
    DEFAULT_ASSET,
    LAKE_START,
    POLLS_END,
    RESTART_AT,
)
from tickflow.schemas import EVENTS, MESSAGE_FIELDS, QUOTE_FIELDS

# The last two sort in opposite orders by code point and by UTF-16 code unit.
ASSETS = (DEFAULT_ASSET, "Zorvane", "a", "a ", "a¶", "", "～", "\U0001f600")
PRODUCERS = ("p1", "P1", "", None)
CONSUMERS = ("spark-a", "spark-b", "Spark-c")
EDGE_CASE_NUMBERS = (None, 0.0, -3.0, math.nan, math.inf)
EXTREME_TIMESTAMPS = (
    datetime(1969, 12, 31, 23, 59, 59, 500, UTC),
    datetime(2199, 1, 1, tzinfo=UTC),
)

# Deliberately malformed payloads, timestamp strings and response bodies.
BAD_PAYLOADS = (
    None,
    b"",
    b" ",
    b"null",
    b"[]",
    b"7",
    b'{"id": "\xff"}',
    b"{}{}",
    b"{'id': 'a'}",
)
BAD_TIMES = (
    None,
    "2025",
    "2025-03-05T10:00:00",
    "2025-02-30T10:00:00Z",
    17,
    "2025-03-05 10:00:00Z",
)
BAD_BODIES = (None, "", "{}", "[]", "null", '[{"id": "a"}', '[{"id": "a"}] x', "<html>")


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every exported table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    ticks = generator.ticks()
    events = [generator.event(tick) for tick in generator.sample(ticks, 200)]
    events_by_key = {(row["id"], row["event_time"]): row for row in events}
    metadata_by_event_id = {
        row["event_id"]: generator.receipt(row)
        for row in events[40:]
        if row["event_id"]
    }
    return {
        "raw_ticks": generator.with_copies(ticks),
        "tick_records": generator.records(ticks),
        "poll_responses": generator.with_copies(
            [generator.poll(poll_id) for poll_id in range(90)]
        ),
        "served_events": [row for key, row in events_by_key.items() if None not in key],
        "served_metadata": list(metadata_by_event_id.values()),
        "staged_events": generator.with_copies(
            [generator.event(t) for t in generator.choices(ticks, k=300)]
        ),
        "stream_progress": generator.with_copies(generator.reports()),
        "metric_samples": generator.with_copies(generator.samples()),
    }


class _EdgeCaseGenerator(Random):
    def mostly(self, default, *edge_cases, share=0.08):
        return self.choice(edge_cases) if self.random() < share else default

    def near(self, origin: datetime, seconds: float) -> datetime:
        jitter_us = self.mostly(0, -1, 1, 500_000, share=0.3)
        return origin + timedelta(seconds=seconds, microseconds=jitter_us)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def ticks(self) -> list[dict]:
        time_ranges = (
            (LAKE_START, -4, 14),
            (DEFAULT_AS_OF - timedelta(days=1), -12, 2),
            (DEFAULT_AS_OF, -70, 6),
        )
        prices, rows = dict.fromkeys(ASSETS, 100.0), []
        for origin, start, stop in time_ranges:
            for step in range(start, stop):
                market_move = self.choice((-1, 0, 1))
                for asset_index, asset in enumerate(ASSETS):
                    prices[asset] += (
                        market_move if asset_index < 4 else self.choice((-0.5, 0, 0.5))
                    )
                    event_time = self.mostly(
                        self.near(origin, 30 * step),
                        None,
                        *EXTREME_TIMESTAMPS,
                        share=0.02,
                    )
                    for _ in range(self.mostly(1, 0, 2, 3, share=0.25)):
                        sent_at = origin + timedelta(seconds=30 * step)
                        rows.append(
                            self.tick(
                                len(rows), asset, event_time, sent_at, prices[asset]
                            )
                        )
        return rows

    def tick(
        self,
        index: int,
        asset: str,
        event_time: datetime | None,
        sent_at: datetime,
        price: float,
    ):
        delay = self.mostly(0, -30, 120, 420, 421, 600, 1020, 1021, 1500, share=0.2)
        return {
            "event_id": self.mostly(
                f"e{index}", None, "", f"e{index - 1}", f"e{index // 2}"
            ),
            "event_time": event_time,
            "producer_time": self.mostly(
                self.near(sent_at, self.choice((0, delay))), None
            ),
            "producer_id": self.mostly(PRODUCERS[index // 150 % 2], *PRODUCERS),
            "id": self.mostly(asset, None, share=0.02),
            "symbol": self.mostly("sym", None, "SYM", "é", "é"),
            "current_price": self.mostly(
                price, price * 1.1, price * 3, *EDGE_CASE_NUMBERS
            ),
            "market_cap": self.mostly(price * 1e6, *EDGE_CASE_NUMBERS),
            "total_volume": self.mostly(price * (1 + len(asset)), *EDGE_CASE_NUMBERS),
            "high_24h": self.mostly(price + 2, None, 400.0),
            "low_24h": self.mostly(price - 2, None, 0.0),
            "last_updated": event_time and event_time.isoformat(),
            "kafka_timestamp": self.near(sent_at, delay),
            "kafka_partition": index % 3,
            "kafka_offset": 2**33 + index,
            "event_date": event_time and event_time.date(),
        }

    def event(self, tick: dict) -> dict:
        ingestion_delay = self.choice((-1, 0, 120, 1200, 1201))
        return {name: tick.get(name) for name in EVENTS.columns} | {
            "price": self.mostly(tick["current_price"], 1.0, None),
            "ingestion_time": self.mostly(
                self.near(tick["kafka_timestamp"], ingestion_delay), None
            ),
        }

    def receipt(self, event: dict) -> dict:
        return {
            "event_id": event["event_id"],
            "processing_time": event["ingestion_time"],
            "run_id": self.mostly(self.randrange(9), None),
            "lateness_sec": self.mostly(self.randrange(-5, 900), None),
            "ingestion_delay_sec": self.mostly(self.randrange(-5, 30), None),
            "data_status": self.mostly("fresh", "late", "Late", None, share=0.4),
        }

    def records(self, ticks: list[dict]) -> list[dict]:
        """Generate Kafka records with one payload per event_id, so deduplication may keep any copy."""
        replayed_ticks = {tick["event_id"]: tick for tick in self.sample(ticks, 40)}
        payloads = [
            (self.randrange(-40, 20), self.payload(tick))
            for tick in replayed_ticks.values()
        ]
        for index in range(160):
            step = index // 3 - 40
            event_time = self.near(
                RESTART_AT, 30 * step - self.mostly(0, 600, 630, 660, share=0.3)
            )
            new_tick = self.tick(
                index, self.choice(ASSETS), event_time, event_time, 5.0
            )
            payloads.append((step, self.payload(new_tick | {"event_id": f"n{index}"})))
        duplicates = self.choices(payloads, k=50)
        payloads += [
            (step + self.choice((0, 9, 50)), payload) for step, payload in duplicates
        ]
        payloads += [(0, payload) for payload in BAD_PAYLOADS]
        return [
            {
                "kafka_partition": self.randrange(3),
                "kafka_offset": index * self.mostly(1, 1_000_003, share=0.03),
                "kafka_timestamp": self.near(RESTART_AT, 30 * step),
                "payload": payload,
            }
            for index, (step, payload) in enumerate(payloads, 1)
        ]

    def payload(self, tick: dict) -> bytes:
        fields = {name: _to_json_value(tick[name]) for name in MESSAGE_FIELDS}
        for name in ("event_time", "producer_time"):
            fields[name] = self.mostly(fields[name], *BAD_TIMES)
        text = json.dumps(self.drifted(fields), ensure_ascii=False)
        return self.mostly(
            text, text[:-1], text + "x", f" {text}\n", f"[{text}]"
        ).encode()

    def drifted(self, fields: dict) -> dict:
        """Simulate schema drift: occasionally drop a field, add one or change a numeric field's type."""
        mutations = (
            {"current_price": "1.5"},
            {"market_cap": True},
            {"low_24h": [1]},
            {"ID": {}},
        )
        dropped_field = self.mostly(None, *fields)
        remaining_fields = {
            name: value for name, value in fields.items() if name != dropped_field
        }
        return remaining_fields | self.mostly(
            {}, *mutations, {"current_price": "NaN"}, share=0.15
        )

    def poll(self, poll_id: int) -> dict:
        fetched_at = self.near(POLLS_END, 30 * (poll_id // 2 - 43))
        assets = self.choices(ASSETS, k=9) + [
            f"x{n}" for n in range(self.choice((0, 20)))
        ]
        quotes = []
        for asset in assets:
            event_time = fetched_at.replace(microsecond=0)
            tick = self.tick(
                poll_id, asset, event_time, event_time, float(self.randrange(95, 105))
            )
            quote = self.drifted(
                {name: _to_json_value(tick[name]) for name in QUOTE_FIELDS}
            )
            quotes.append(self.mostly(quote, None, 5, "a", [quote], {}, share=0.03))
        return {
            "poll_id": poll_id,
            "producer_id": self.choice(PRODUCERS[:3]),
            "fetched_at": fetched_at,
            "requested_ids": self.mostly([*assets[2:], None, "unknown"], None, []),
            "status_code": self.mostly(200, 429, 500, None, share=0.3),
            "body": self.mostly(json.dumps(quotes), *BAD_BODIES, share=0.2),
        }

    def reports(self) -> list[dict]:
        return [
            {
                "consumer": consumer,
                "run_uuid": self.mostly(f"run-{step // 15}", "other"),
                "batch_id": self.mostly(step, 0, step - 1, share=0.3),
                "batch_time": self.near(DEFAULT_AS_OF, 30 * (step - 40)),
                "num_input_rows": self.mostly(self.randrange(50), None),
                "input_rows_per_second": self.mostly(self.random(), None, math.nan),
                "processed_rows_per_second": self.mostly(self.random(), None, math.nan),
                "duration_ms": self.mostly(
                    {"triggerExecution": self.duration()}, None, {"a": 1}
                ),
                "sources": self.mostly(
                    [self.source(), self.source()], None, [], [None]
                ),
            }
            for consumer in CONSUMERS
            for step in range(40)
        ]

    def duration(self) -> int | None:
        return self.mostly(
            self.randrange(9000), None, 0, -2000, 5000, 30_000, 10**8, share=0.4
        )

    def source(self) -> dict:
        def generate_offsets(*choices: int) -> dict | None:
            partitions = {
                key: self.mostly(self.choice(choices), None) for key in ("0", "00")
            }
            return self.mostly(
                {"t": partitions}, None, {}, {"t": None}, {"T": partitions}
            )

        return {
            "end_offset": generate_offsets(0, 1),
            "latest_offset": generate_offsets(0, 20, 79, 80),
        }

    def samples(self) -> list[dict]:
        gauges = (samples.LAG, samples.BATCH_DURATION, samples.MEMORY_BYTES)
        counters = (samples.TOPIC_OFFSET, samples.CPU_SECONDS)
        seconds = [
            *range(-21_690, -21_540, 10),
            *range(-900, -600, 5),
            *range(-540, 40, 20),
        ]
        rows = []
        for metric in (*gauges, *counters):
            for name in (*CONSUMERS, None):
                value = 0.0
                for second in seconds[: self.choice((12, None, None))]:
                    if metric in counters:
                        value = self.mostly(value + self.randrange(9), 1.0)
                    else:
                        value = self.mostly(value, 0.0, 19.0, 79.5, 80.0, 99.0)
                    rows += self.scrapes(
                        metric, name, self.near(DEFAULT_AS_OF, second), value
                    )
        return rows

    def scrapes(
        self, metric: str, name: str | None, ts: datetime, value: float
    ) -> list[dict]:
        labels = [("name", name), ("name-2", "x"), ("topic", "t")]
        labels += self.mostly([], [("job", None)])
        values = self.mostly(
            [value], [], [None], [math.nan], [value, value - 1], [value, math.nan]
        )
        return [
            {
                "metric": metric,
                "labels": self.sample(labels, len(labels)),
                "ts": ts,
                "value": sample_value,
            }
            for sample_value in values
        ]


def _to_json_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.isoformat()
    return None if isinstance(value, float) and not math.isfinite(value) else value
