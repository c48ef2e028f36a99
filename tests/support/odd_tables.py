"""Small input tables of edge-case rows. All values, corrupt text and credentials are synthetic test data.

Timestamps are coarse-grained so that ties and exact boundary values are common. The hourly prices span
several time buckets and include gaps longer than one bucket.
"""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from quotelake.sources.dataset import TABLE_SCHEMAS
from tests.support.rows import (
    make_arrow_table,
    at,
    bar,
    to_iso,
    message,
    to_epoch_millis,
    quote,
    response,
    tick,
)

HOT = "hot"
COINS = [
    HOT,
    "007",
    "7",
    "Hot",
    "a/b:c=d",
    " padded ",
    " ",
    "ü😀",
    "￿",
    "x" * 300,
    "%41",
    "__HIVE_DEFAULT_PARTITION__",
]
NAMES = ["Name", "Name", "Name", "name", 'Quo"te {x}\t\n', "é", "é"]
NON_FINITE = [math.nan, math.inf, -math.inf]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025-02-30T10:00:00Z",
    "2025-01-01T10:00:00",
    " 2025-01-01T10:00:00Z",
    "2025-01-01",
]
URLS = [
    "https://quotes.example/m?page=1&api_key=made-up&x=key#token=1",
    "https://quotes.example/key=1/m?TOKEN=&monkey&a=b=token=c",
    "https://quotes.example/m",
]
MALFORMED_BYTES = [None, b"", b"\xff\xfe", b" "]
MALFORMED_MESSAGES = [
    *MALFORMED_BYTES,
    "null",
    "{}",
    "[]",
    "[{}]",
    '{"id": "hot"',
    '{"id": "hot"} x',
    "é" * 300,
]
MALFORMED_BODIES = [
    None,
    "",
    " null ",
    "[]",
    "[ ]",
    "{}",
    '[{"id": "hot"}',
    '[{"id": "hot"}] x',
    "😀" * 300,
    "[1]",
]
TICKS_FROM_HOUR, LAST_BAR_HOUR = -120, -115


class EdgeCaseGenerator(random.Random):
    def mostly(self, default: object, *edge_cases: object) -> object:
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def coin(self) -> str:
        return HOT if self.random() < 0.35 else self.choice(COINS)

    def price(self) -> float:
        return self.mostly(self.randrange(90, 110) / 8, 0.0, -1.0, 500.0)

    def quote_time(self, hours: float) -> str | None:
        timestamp = at(hours - self.mostly(0, 1 / 6, 1, 26) + self.mostly(0, 1e-6))
        tz = timezone(timedelta(minutes=self.choice([0, 0, 330, -480])))
        return self.mostly(to_iso(timestamp.astimezone(tz)), *INVALID_TIMESTAMPS)

    def ticks(self) -> list[dict]:
        rows, offset = [], 99_700
        for step in range(700):
            hours = TICKS_FROM_HOUR + step // 3 / 2 + self.mostly(0, 1 / 6)
            offset += self.mostly(1, 2, 5, 250_000)
            row = tick(
                offset,
                self.mostly(self.coin(), None, ""),
                hours,
                self.mostly(self.price(), None, *NON_FINITE),
                kafka_partition=step // 40 % 3,
                symbol=self.mostly("sym", "SYM", " ", "", None),
                name=self.choice(NAMES),
                market_cap=self.mostly(
                    self.randrange(4) * 1000.5, None, -7.9, 2.0**63, *NON_FINITE
                ),
                market_cap_rank=self.mostly(3, None),
                total_volume=self.mostly(self.random() * 100, None, *NON_FINITE),
                price_change_percentage_24h=self.mostly(0.1, None, math.nan),
                last_updated=self.quote_time(hours),
                ingest_timestamp=self.mostly(
                    to_epoch_millis(at(hours)), None, 2**63 - 1, -(2**63), -5_000_001
                ),
            )
            rows += [row] * (2 if step // 4 % 9 == 0 else 1)
        rows += [tick(1, HOT, -100, kafka_partition=2**40)] * 350
        return self.sample(rows, len(rows))

    def quote(self, hours: float) -> dict:
        mistyped_values = (None, "12.5", " 7 ", "n/a", True, {"usd": 1}, [1])
        fields = quote(
            self.mostly(self.coin(), 7, None, "", False, {"id": "hot"}),
            hours,
            self.mostly(self.price(), 3, 1.5e-9, *mistyped_values),
            symbol=self.mostly("sym", 404, "", None),
            name=self.choice(NAMES),
            market_cap=self.mostly(
                self.choice([10, 10.7, -10.7, 1e17]),
                2**63 - 1,
                2**63,
                10**30,
                *mistyped_values,
            ),
            market_cap_rank=self.mostly(1, 2.9, 2**31, *mistyped_values),
            total_volume=self.mostly(5, *mistyped_values),
            high_24h=self.mostly(2.5, *mistyped_values),
            ath_date=self.mostly("2021-03-04T05:06:07.123456+01:00", "unknown", 5),
            last_updated=self.quote_time(hours),
            ingestTimestamp=self.mostly(
                to_epoch_millis(at(hours)), 10**18, *mistyped_values
            ),
            sourceUrl=self.mostly(self.choice(URLS), 5, None),
        )
        fields.update(
            self.mostly({}, {"ID": "other"}, {"venue": {"id": "nested"}}, {"": None})
        )
        return dict(
            self.sample(sorted(fields.items()), len(fields) - self.mostly(0, 1, 3))
        )

    def messages(self) -> list[dict]:
        return [
            message(
                99_900 + 3 * step + 200_000 * (step // 200),
                self.mostly(self.quote(step // 20), *MALFORMED_MESSAGES),
                step // 10 / 2 - self.mostly(0, 3),
                kafka_partition=step % 4,
                msg_key=self.mostly(self.coin().encode(), None, b"\xff"),
            )
            for step in range(560)
        ]

    def responses(self) -> list[dict]:
        rows = []
        for response_id in self.sample(range(90), 90):
            hours = response_id // 3 + self.mostly(0, 1e-7)
            elements = [
                self.mostly(self.quote(response_id // 3), None, 5, [], '{"id": "hot"}')
                for _ in range(8)
            ]
            body = (
                MALFORMED_BODIES[response_id]
                if response_id < len(MALFORMED_BODIES)
                else json.dumps(elements, indent=response_id % 2)
            )
            status = self.mostly(200, None, 401, 429, 503)
            poll_fields = {"poll_id": response_id // 4, "attempt": self.randint(1, 3)}
            rows.append(
                response(
                    response_id,
                    body,
                    hours,
                    status_code=status,
                    request_url=self.choice(URLS),
                    **poll_fields,
                )
            )
        return rows

    def bars(self) -> list[dict]:
        hour_range = range(LAST_BAR_HOUR - 3200, LAST_BAR_HOUR + 1)
        market_returns = {
            hour: self.gauss(0, 0.01) * self.mostly(1, 5) for hour in hour_range
        }
        hours_by_coin = {
            HOT: [hour for hour in hour_range if self.random() < 0.97],
            "007": [hour for hour in hour_range if self.random() < 0.03],
            "7": [
                *range(hour_range[0] - 6000, hour_range[0] - 5950),
                *hour_range[-40:],
            ],
            "Hot": hour_range[-1500:],
            "a/b:c=d": hour_range[-3:],
            "watched-but-never-quoted": hour_range[-2:],
            "": hour_range[-5:],
            "ended": hour_range[:60],
            "single": hour_range[-1:],
        }
        rows = []
        for index, coin in enumerate(dict.fromkeys([*hours_by_coin, *COINS])):
            price = 10.0
            noise_scale = (0.1, 1.5, 1.0, 0.2)[index % 4]
            for hour in hours_by_coin.get(coin, hour_range[-120:]):
                price *= math.exp(
                    market_returns.get(hour, 0) + self.gauss(0, 0.01) * noise_scale
                )
                observed_price = (
                    price
                    if self.random() < 0.99
                    else self.choice([0.0, -1.0, *NON_FINITE])
                )
                market_cap = self.mostly(
                    float(self.randrange(4)), None, -1.0, *NON_FINITE
                )
                rows.append(
                    bar(
                        coin,
                        hour,
                        observed_price,
                        market_cap,
                        self.mostly(self.random(), None, *NON_FINITE),
                    )
                )
        rows += [bar("flat", hour, 0.1, 5.0, 1.0) for hour in hour_range[-100:]]
        rows += [
            bar("rising", hour, 2.0**step, 9.0, 1.0)
            for step, hour in enumerate(hour_range[-60:])
        ]
        rows += self.sample(rows, 200) + [rows[-1]] * 2000
        return self.sample(rows, len(rows))

    def catalog(self) -> list[dict]:
        categories = ["Base", "base ", None, " BASE", "", "unknown", "base"]
        price_extremes = [None, math.nan, 500.0, 12.0, 0.0, math.inf]
        return [
            {
                "coin_id": coin,
                "symbol": self.mostly("old", None),
                "name": "Old",
                "category": categories[index % len(categories)],
                "total_supply": self.choice([None, 10.0]),
                "max_supply": self.choice([None, 20.0]),
                "ath": price_extremes[index % len(price_extremes)],
                "ath_date": self.mostly(at(-9000), None),
                "atl": self.choice(price_extremes),
                "atl_date": at(-8000),
                "blurb": "text",
            }
            for index, coin in enumerate(
                [*COINS[:-2], "flat", "rising", "never-quoted"]
            )
        ]

    def commits(self) -> list[dict]:
        return [
            {
                "commit_id": commit_id,
                "consumer_group": self.choice(
                    ["bronze", "bronze", "Bronze", "monitor"]
                ),
                "kafka_partition": self.choice([0, 1, 2, 9]),
                "next_offset": self.choice(
                    [5, 100_002, 100_200, 200_000, 300_701, 900_000]
                ),
                "committed_at": at(self.randrange(3)),
            }
            for commit_id in range(30)
        ]

    def camel_case_ticks(self) -> list[dict]:
        def sample_timestamp(hours: float) -> int | None:
            return self.choice(
                [
                    to_epoch_millis(at(hours)),
                    to_epoch_millis(at(hours)),
                    None,
                    1000 * to_epoch_millis(at(hours)),
                ]
            )

        rows = [
            {
                "coinId": self.mostly(self.coin(), None, ""),
                "symbol": self.mostly("sym", " ", "", None),
                "name": self.choice(NAMES),
                "currentPrice": self.mostly(self.price(), None, *NON_FINITE),
                "marketCap": self.choice([None, 2.5]),
                "totalVolume": self.choice([None, 2.5]),
                "kafkaPartition": self.choice([None, 0, 1]),
                "kafkaOffset": self.choice([None, 0, 1]),
                "ingestTimestamp": sample_timestamp(0),
                "kafkaTimestamp": sample_timestamp(1),
                "processingTimestamp": sample_timestamp(2),
                **{"year": 2025, "month": self.mostly(1, 13), "day": 2, "hour": 3},
            }
            for _ in range(150)
        ]
        return rows + rows[:20] * 2


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    generator = EdgeCaseGenerator(seed)
    watchlist = [
        HOT,
        HOT,
        None,
        "007",
        "a/b:c=d",
        "x" * 300,
        "HOT",
        "ü😀",
        "watched-but-never-quoted",
    ]
    return {
        "market_ticks": generator.ticks(),
        "topic_messages": generator.messages(),
        "api_responses": generator.responses(),
        "price_archive": generator.bars(),
        "coin_catalog": generator.catalog(),
        "offset_commits": generator.commits(),
        "coin_watchlist": [{"coin_id": coin} for coin in watchlist],
        "legacy_ticks": generator.camel_case_ticks(),
    }


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    for table_name, rows in generate_edge_case_rows(seed).items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[table_name]),
            output_dir / f"{table_name}.parquet",
        )
