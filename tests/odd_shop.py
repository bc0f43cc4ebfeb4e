"""Generate synthetic shop tables covering the edge cases their schemas allow.

The data is skewed: one bot accounts for a third of the sessions, half of which are exact duplicates.
Every nullable field is sometimes null. The export lines are deliberately corrupted for the tests.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql.types import ArrayType, DataType, StructType

from comeback.sources.schemas import EXPORTED_VISIT
from tests.builders import (
    hit,
    lines,
    payload,
    product,
    score,
    session,
    update,
    weight,
    write_tables,
)

BOT_VISITOR_ID = "555"
DAYS = [
    date(2016, 7, 31),
    date(2016, 8, 1),
    date(2016, 10, 15),
    date(2016, 11, 1),
    date(2016, 11, 28),
]
DAYS += [
    date(2016, 11, 29),
    date(2017, 4, 30),
    date(2017, 5, 1),
    date(2017, 5, 31),
    date(2017, 6, 30),
]
DAYS += [
    date(2017, 7, 1),
    date(2017, 7, 2),
    date(2017, 7, 3),
    date(2017, 8, 1),
    date(2017, 8, 2),
]
EDGE_CASE_DATES = [
    None,
    "",
    "2017-05-01",
    "20170132",
    "20170229",
    "20170501 ",
    "20170701\n",
    "00000101",
    "２０１７0101",
]
EDGE_CASE_VISITOR_IDS = [None, "", "007", "7", "4", "45", "a-", "a"]
EDGE_CASE_ACTIONS = [
    None,
    "",
    "03",
    "2.5",
    "n/a",
    "10",
    "9",
    "-1",
    " 2",
    "2\n",
    "1234567890",
    "٣",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "null",
    "-",
    "=",
    "__unknown",
    "Café",
    "Café",
    "￮",
    "😀",
    "it's `a.b`",
]

INVALID_LINES = {
    "": "malformed",
    "   ": "malformed",
    "null": "malformed",
    "17": "malformed",
    "export interrupted": "malformed",
    f"[{payload()}]": "malformed",
    payload()[:-1]: "malformed",
    payload() + payload(): "malformed",
    payload() + "," + payload(): "malformed",
    payload() + "]} trailing": "malformed",
    payload() + " trailing": "malformed",
    payload().replace('"', "'"): "malformed",
    payload(totals=[]): "malformed",
    payload(totals=""): "malformed",
    payload(device=3): "malformed",
    payload(hits={}): "malformed",
    payload(hits=""): "malformed",
    payload(hits=["page"]): "malformed",
    payload(hits=[[]]): "malformed",
    payload(hits=[{"product": {}}]): "malformed",
    payload(channelGrouping={"name": "Direct"}): "malformed",
    payload(visitId=[1], date=None): "malformed",
    payload(hits=[{"product": [{"v2ProductName": ["Mug"]}]}]): "malformed",
    "{}": "missing_id",
    payload(fullVisitorId=""): "missing_id",
    payload(visitId=None, date="never"): "missing_id",
    payload().replace("fullVisitorId", "fullvisitorid"): "missing_id",
    payload(date=None): "bad_date",
    payload(date="20170229", visitId="many"): "bad_date",
    payload(date="20170101 "): "bad_date",
    payload(date="20170101\n"): "bad_date",
    payload(visitId=""): "bad_number",
    payload(visitId=" 1"): "bad_number",
    payload(visitId=True): "bad_number",
    payload(totals={"pageviews": 3.5}): "bad_number",
    payload(totals={"bounces": str(2**63)}): "bad_number",
    payload(totals={"bounces": 2**63}): "bad_number",
    payload(
        hits=[None, {"product": [None, {"localProductRevenue": "12,99"}]}]
    ): "bad_number",
}
VALID_LINES = [
    payload(),
    payload(),
    f"  {payload()} ",
    payload(visitId=-(2**63), totals={"pageviews": str(2**63 - 1)}),
    payload(fullVisitorId=12, date=20170101),
    payload(
        channelGrouping='{"looks": "like JSON"}',
        trafficSource={"source": "[1]", "medium": None},
    ),
    payload(
        totals=None,
        hits=[None, {"product": None}, {"product": [None]}],
        unparsed={"values": [1]},
    ),
    payload(
        geoNetwork={"country": "Côte 😀"},
        hits=[{"eCommerceAction": {"action_type": "n/a"}}],
    ),
]


class EdgeCaseShopGenerator:
    def __init__(self, seed: int = 0) -> None:
        self.random = random.Random(seed)

    def write(self, data_dir: Path) -> str:
        sessions = self.sessions(700)
        json_lines = [
            json.dumps(self.exported(row, EXPORTED_VISIT)) for row in sessions
        ]
        return write_tables(
            data_dir,
            web_sessions=sessions,
            session_updates=self.updates(sessions),
            export_lines=lines(
                [
                    *VALID_LINES,
                    *json_lines,
                    *INVALID_LINES,
                    *INVALID_LINES,
                    *VALID_LINES,
                ]
            ),
            visit_scores=self.scores(sessions),
            model_weights=self.weights(),
        )

    def mostly(self, default, alternatives=(None,), probability=0.08):
        return (
            self.random.choice(alternatives)
            if self.random.random() < probability
            else default
        )

    def text(self, *common_values: str):
        return self.mostly(self.random.choice(common_values), EDGE_CASE_STRINGS)

    def line(self):
        revenue_micros = self.random.choice(
            [None, None, 0, 5_000, -5_000, 1_005_000, -12_500_000, 19_990_001]
        )
        quantity = self.random.choice([None, 1, 2, -1])
        return self.mostly(
            product(
                self.text(*"ABCDEFG"),
                self.text("Home", "Office"),
                quantity,
                revenue_micros,
            )
        )

    def hit(self, engagement: float):
        action = self.mostly(
            str(int(7 * engagement * self.random.random() ** 0.3)), EDGE_CASE_ACTIONS
        )
        base_hit = hit(
            action,
            *(self.line() for _ in range(self.random.randrange(3))),
            page=self.text("/", "/cart"),
        )
        return self.mostly(
            base_hit,
            [None, base_hit | {"product": None}, base_hit | {"ecommerceaction": None}],
        )

    def visit(
        self, visitor_id, visit_id, engagement: float, new_visits, transactions
    ) -> dict:
        day = self.random.choice(DAYS)
        start = datetime(day.year, day.month, day.day) + timedelta(
            seconds=self.random.choice([0, 0.5, 86399])
        )
        row = session(
            visitor_id,
            self.mostly(visit_id, [None, 6, 56, -1], 0.05),
            self.mostly(f"{day:%Y%m%d}", EDGE_CASE_DATES),
            new=self.mostly(new_visits, [0, 2], 0.03),
            transactions=self.mostly(transactions, [0, -1], 0.05),
            bounces=self.mostly(None, [1], 0.6 - engagement / 2),
            seconds=self.mostly(
                int(600 * engagement * self.random.random()), [None, -1, -60, -61, 900]
            ),
            pages=self.mostly(self.random.randrange(1, 6)),
            source=self.text("search.example", "(direct)"),
            medium=self.text("organic", "cpc"),
            channel=self.text("Direct", "Social"),
            device=self.text("desktop", "mobile"),
            country=self.text("Norland", "Norland", "Sudland", "Ostland"),
            hits=self.mostly(
                [self.hit(engagement) for _ in range(self.random.randrange(1, 5))],
                [None, []],
            ),
            start=self.mostly(start),
        )
        return row | self.mostly(
            {},
            [
                {name: None}
                for name in ("totals", "trafficsource", "device", "geonetwork")
            ],
        )

    def sessions(self, num_visitors: int) -> list[dict]:
        rows = [session("4", 56), session("45", 6), session("a-", 1), session("a", -1)]
        for i in range(num_visitors):
            visitor_id = self.mostly(f"{i:04d}", EDGE_CASE_VISITOR_IDS, 0.05)
            engagement = self.random.random()
            for visit_id in range(self.random.choice([0, 1, 1, 1, 1, 1, 2])):
                rows.append(
                    self.visit(
                        visitor_id, visit_id, engagement, 1, self.mostly(None, [1])
                    )
                )
            for visit_id in range(self.random.randrange(3)):
                rows.append(
                    self.visit(
                        visitor_id,
                        visit_id + 1,
                        engagement,
                        None,
                        self.mostly(None, [1, 2], engagement**3),
                    )
                )
        rows += self.random.sample(rows, 40)
        rows += [
            row | {"hits": [hit("3", page="/other")]}
            for row in self.random.sample(rows, 40)
        ]
        bot_sessions = [
            self.visit(BOT_VISITOR_ID, visit_id, 0.2, visit_id % 2 or None, None)
            for visit_id in range(len(rows) // 4)
        ]
        rows += bot_sessions + [
            session(BOT_VISITOR_ID, 0, "20161101", seconds=900)
        ] * len(bot_sessions)
        return self.random.sample(rows, len(rows))

    def updates(self, sessions: list[dict]) -> list[dict]:
        rows = []
        for update_id, original in enumerate(
            self.random.choices(sessions[:300], k=400)
        ):
            new_visits = self.mostly(None, [1], 0.4)
            transactions = self.mostly(None, [1], 0.4)
            updated = self.visit(
                f"new{update_id % 20}", 1, 0.7, new_visits, transactions
            )
            key = self.mostly(
                {name: original[name] for name in ("fullvisitorid", "visitid", "date")},
                [{}],
                0.2,
            )
            rows.append(update(update_id, self.random.randint(1, 3), updated | key))
        rows += [rows[0]] * 200 + self.random.sample(rows, 30)
        return self.random.sample(rows, len(rows))

    def scores(self, sessions: list[dict]) -> list[dict]:
        rows = []
        for row in sessions:
            if row["fullvisitorid"] is None or row["visitid"] is None:
                continue
            signal = min(max((row["totals"] or {}).get("timeonsite") or 0, 0) / 1000, 1)
            predictions = {
                "fine": signal,
                "coarse": round(signal, 1),
                "": self.mostly(None, [0.5]),
                "a/b é": 0.25,
            }
            for scorer, prob in predictions.items():
                scored_at = (row["visitstarttime"] or datetime(2017, 3, 1)) - timedelta(
                    days=self.random.choice([0, 1, 30])
                )
                prob = self.mostly(prob, [None, float("nan"), -1.0, 6.1, 0.0, 1.0, 0.5])
                rows.append(
                    score(
                        len(rows),
                        row["fullvisitorid"],
                        prob,
                        row["visitid"],
                        scorer,
                        scored_at,
                    )
                )
        return self.random.sample(rows, len(rows))

    def weights(self) -> list[dict]:
        """Generate model weights as multiples of a power of two, so floating-point sums are exact in any order."""
        common_categories = {
            "source": "(direct)",
            "medium": "cpc",
            "devicecategory": "mobile",
            "country": "Norland",
        }
        rows = [weight("intercept", 1.0, name="", namespace="../up")]
        for model_key in (
            {"revision": 2},
            {"revision": 9},
            {"revision": 10},
            {"revision": 11, "namespace": "sandbox"},
        ):
            rows += [
                weight("intercept", -2.5, **model_key),
                weight("bounces", -0.5, **model_key),
                weight("time_on_site", model_key["revision"] / 2048, **model_key),
                weight("latest_ecommerce_progress", 0.25, **model_key),
                weight("pageviews", 0.125, fill=3.5, **model_key),
                weight("pageviews", -0.0625, "second row", **model_key),
                weight("shoe_size", 9.0, **model_key),
            ]
            for feature, common_category in common_categories.items():
                for category in [
                    common_category,
                    *self.random.sample(EDGE_CASE_STRINGS, 8),
                ]:
                    rows.append(
                        weight(
                            feature,
                            self.random.randint(-8, 8) / 16,
                            category,
                            **model_key,
                        )
                    )
        return rows

    def exported(self, value, data_type: DataType):
        """Recursively convert a session to the export format, encoding most integers as strings."""
        if isinstance(value, dict) and isinstance(data_type, StructType):
            return {
                field.name: self.exported(value[field.name.lower()], field.dataType)
                for field in data_type
            }
        if isinstance(value, list) and isinstance(data_type, ArrayType):
            return [self.exported(item, data_type.elementType) for item in value]
        return self.mostly(str(value), [value]) if isinstance(value, int) else value
