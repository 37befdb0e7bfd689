"""Generator for a small edge-case dataset full of nulls, ties, duplicates, updates and malformed records.

All data is synthetic, and the malformed lines and documents are intentional.
Values are drawn from small pools so that rows collide on every key and hit every boundary.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from tallyhouse.sources.schemas import SOURCES
from tests.support import at, write_data_folder

# Analytics window and load boundaries, a daylight-saving gap, and extreme clock skew.
ANCHOR_TIMES = [
    *map(
        at,
        [
            "2024-01-01",
            "2024-03-10 02:00",
            "2024-05-20",
            "2024-05-27",
            "2024-06-01",
            "2024-06-24",
        ],
    ),
    *map(at, ["2024-06-25", "2024-07-01", "1969-12-31 23:45", "2031-02-03"]),
]
OFFSETS = [
    *[
        timedelta(seconds=seconds)
        for seconds in (0, 0, 0, -1, 0.25, 600, 1800, 1800.25, 3599)
    ],
    *[timedelta(hours=hours) for hours in (48, 48.9, 49, 7 * 24, 28 * 24, 35 * 24)],
]
LOAD_TIMES = [
    "2024-03-01",
    "2024-05-31 23:00",
    "2024-06-01",
    "2024-06-24",
    "2024-06-30",
    "2024-07-01",
    "2024-07-02 05:00",
]
TEXTS = [
    "",
    " ",
    "plain",
    ' "quoted", with comma ',
    "back\\slash\\",
    "two\nlines",
    "a\r\nb\rc",
    "Żółć 学校 😀",
    "007",
]
EVENT_TYPES = [
    *[
        "install",
        "referral_applied",
        "onboarding_complete",
        "school_linked",
        "reward_awarded",
        "reward_redeemed",
    ],
    *[
        "app_open",
        "app_open",
        "incentive_viewed",
        "invite_sent",
        "APP_OPEN",
        "app_open ",
        "",
    ],
    *["receipt_scan_started", "receipt_scan_completed"] * 3,
]
METADATA = [
    *[
        '{"reward_type":"referrer_bonus"}',
        '{"reward_type":"referred_bonus"}',
        '{"reward_type": "spaced"}',
    ],
    *['{"reward_type":"","reward_type":"second"', '{"note":"a\\"b,\nc"}', "{}", ""],
]
NUMBERS = [
    "",
    "-4",
    "007",
    "+1",
    " 2",
    "1.5",
    "1.",
    "1e3",
    "n/a",
    "٣",
    "2147483648",
    "9223372036854775808",
]
TIMES = [
    "",
    "2024-03-10 02:30:00",
    "2024-02-30 00:00:00",
    "2024-07-01",
    "2024-07-01 24:00:00",
    "2024-7-1 1:00:00",
]


class EdgeCaseGenerator(random.Random):
    """Generates edge-case rows for each input table."""

    def pick(self, options, null: float = 0.08):
        return None if self.random() < null else self.choice(options)

    def time(self, null: float = 0.08, anchor=None):
        return (
            None
            if self.random() < null
            else (anchor or self.choice(ANCHOR_TIMES)) + self.choice(OFFSETS)
        )

    def user(self):
        return 1 if self.random() < 0.25 else self.pick(range(-2, 90))

    def email(self):
        address = f"{self.choice('aé')}{self.randrange(70)}@example.test"
        return self.pick([address, address, address.upper(), f" {address} ", "", "  "])

    def delivered(self, id_col: str, ids, make_row) -> list[dict]:
        """Generate rows for each ID across one to three loads, including duplicates and partial updates."""
        rows = []
        for record_id in ids:
            row = make_row()
            for load_time in self.sample(LOAD_TIMES, self.choice([1, 1, 2, 3])):
                rows += [
                    {**row, id_col: record_id, "_ingested_at": load_time}
                ] * self.choice([1, 1, 1, 3])
                row = row | {
                    name: value
                    for name, value in make_row().items()
                    if self.random() < 0.2
                }
        self.shuffle(rows)
        return rows

    def schools(self):
        return [
            {name: self.pick(TEXTS) for name in ("name", "address", "city", "zip_code")}
            | {"state": self.pick(["CA", "CA", "ca", "TX"]), "created_at": self.time()}
            for _ in range(25)
        ]

    def product(self):
        return {
            "name": self.pick(["Oats", "Oats", "Oats", "oats", "Oats "]),
            "category": self.pick(["Snacks", "Snacks", "snacks", "Dairy"]),
            "price": self.pick([0.0, 0.1, 0.3, 0.7, 1.5, 2.5, 9.99]),
            "points_per_dollar": self.pick([1, 2, 3, 5]),
        }

    def products(self):
        return [self.product() | {"created_at": self.time()} for _ in range(20)]

    def product_extracts(self):
        rows = []
        for product_id in [*range(8), 2**40]:
            versions = [self.product(), self.product(), dict.fromkeys(self.product())]
            for extracted_at in self.sample(ANCHOR_TIMES, self.randrange(1, 10)):
                row = self.choice(versions) | {
                    "product_id": product_id,
                    "extracted_at": extracted_at,
                }
                rows += [row] * self.choice([1, 2])
        return rows

    def app_users(self):
        return [
            {
                "user_id": user_id,
                "first_name": self.pick(TEXTS),
                "last_name": self.pick(TEXTS),
                "email": self.email(),
                "school_id": self.pick(range(28)),
                "created_at": self.time(),
                "user_type": self.pick(["parent", "Parent", "teacher"]),
                "is_verified": self.pick([0, 1]),
                "device_id": self.pick(
                    ["", " ", "a1@example.test", *[f"d{self.randrange(50)}"] * 12]
                ),
                "marketing_channel": self.pick(["organic", "referral", ""]),
            }
            for user_id in range(-1, 80)
        ]

    def referrals(self):
        def make_row():
            return {
                "referrer_user_id": self.user(),
                "referred_email": self.email(),
                "referred_user_id": self.user(),
                "referral_code": self.pick(TEXTS),
                "sent_at": self.time(anchor=self.pick(ANCHOR_TIMES[3:5], null=0.3)),
                "converted_at": self.time(null=0.3),
                "status": self.pick(
                    ["converted"] * 5 + ["Converted", "clicked", "sent"]
                ),
            }

        return self.delivered("referral_id", [*range(200), 2**45, -(2**45)], make_row)

    def purchases(self):
        def make_row():
            return {
                "user_id": self.user(),
                "product_id": self.pick(range(23)),
                "quantity": self.pick([-1, 0, 1, 2, 3, 144]),
                "price_paid": self.pick([0.1, 0.2, 0.3, -5.0, 19.99]),
                "points_earned": self.pick([0, 3, 2**31 - 1]),
                "purchased_at": self.time(),
                "day_of_week": self.pick(["Monday", ""]),
                "hour_of_day": self.pick(range(24)),
            }

        return self.delivered("purchase_id", [*range(120), 2**50], make_row)

    def app_events(self, referrals):
        def make_row():
            if self.random() < 0.4:
                event = {
                    "user_id": self.user(),
                    "referral_id": self.pick([3, 999], null=0.9),
                    "event_at": self.time(),
                }
                return event | {
                    "event_type": self.pick(EVENT_TYPES),
                    "metadata_json": self.pick(METADATA),
                }
            referral = self.choice(referrals[:50])
            return {
                "user_id": referral[
                    self.choice(["referred_user_id"] * 5 + ["referrer_user_id"])
                ],
                "referral_id": referral["referral_id"],
                "event_at": self.time(
                    anchor=ANCHOR_TIMES[referral["referral_id"] % len(ANCHOR_TIMES)]
                ),
                "event_type": self.choice(EVENT_TYPES[:6]),
                "metadata_json": self.pick(METADATA),
            }

        return self.delivered("event_id", [*range(1500), 2**63 - 1, -(2**63)], make_row)

    def landed_line(self, source: str) -> str:
        fields = []
        for field in SOURCES[source]:
            valid_value, edge_cases = {
                "string": (self.choice(["", " x ", 'say "hi", twice', "a\\"]), [""]),
                "timestamp_ntz": ("2024-07-01 08:30:00", TIMES),
            }.get(field.dataType.typeName(), (str(self.randrange(100, 140)), NUMBERS))
            text = self.choice(edge_cases) if self.random() < 0.1 else valid_value
            needs_quotes = "," in text or self.random() < 0.2
            fields.append('"' + text.replace('"', '""') + '"' if needs_quotes else text)
        line = ",".join(fields)
        offset = self.randrange(len(line))
        return self.choice(
            [line] * 12
            + ["", line + ",", line[:offset], f'{line[:offset]}"{line[offset:]}']
        )

    def landing_lines(self):
        return [
            {
                "file_name": f"{feed}/{file_no}.csv",
                "line_no": line_no,
                "feed": feed,
                "landed_at": LOAD_TIMES[-1 - file_no // 2],
                "line_text": self.landed_line(source),
            }
            for feed, source in (("events", "app_events"), ("purchases", "purchases"))
            for file_no in range(3)
            for line_no in range(1, 100)
        ]

    def partial(self, **fields) -> dict:
        """Return a JSON object with some fields randomly omitted or set to null."""
        return {
            name: self.pick([value], null=0.05)
            for name, value in fields.items()
            if self.random() > 0.05
        }

    def document(self, kind: str) -> dict:
        def make_step():
            name = self.choice("aab")
            code = self.choice([0, 0, 0, 1])
            seconds = self.choice([1, 1.5, 2.0, 4.0, 9.5])
            return self.partial(
                name=name, cmd=["run", name], return_code=code, duration_seconds=seconds
            )

        def make_result():
            unique_id = self.choice(
                ["test.p.name.1f", "test.p", "model.p.name", "test", ""]
            )
            node = self.partial(
                unique_id="test.q.other",
                name="given",
                resource_type=self.choice(["test", "seed"]),
            )
            return self.partial(
                **self.choice([{"unique_id": unique_id}, {"node": node}]),
                status=self.choice(
                    ["pass", "success", "warn", "fail", "error", "skipped", "PASS"]
                ),
                execution_time=self.choice([0, 0.25]),
                message=self.choice([*TEXTS, "😀" * 301]),
                failures=self.choice([0, 2**40]),
                thread_id="main",
            )

        def make_columns():
            base = [
                {"column": name, "type": "BIGINT", "nullable": "YES"} for name in "xy"
            ]
            extra = self.partial(
                column=self.choice("xyz"),
                type=self.choice(["BIGINT", "TEXT"]),
                nullable="YES",
            )
            return self.choice(
                [base, base, base[::-1], [*base, extra], [extra, *base], [extra], []]
            )

        if kind == "manifest":
            steps = [make_step() for _ in range(self.randrange(5))]
            status = self.choice(["success", "failed"])
            return self.partial(
                status=status, failed_step="a", duration_seconds=3, steps=steps
            )
        if kind == "results":
            return self.partial(
                results=[make_result() for _ in range(self.randrange(6))]
            )
        schemas = self.partial(
            main=self.partial(t=make_columns(), u=make_columns()),
            raw=self.partial(t=make_columns()),
        )
        return self.partial(captured_at_utc="now", schemas=schemas)

    def run_artifacts(self):
        rows = []
        for run_no in range(90):
            run_id = f"202401{1 + run_no // 7:02}T{run_no % 7:02}0000Z"
            for kind in self.sample(
                ["manifest", "schema", "results"], self.choice([2, 3, 3, 3])
            ):
                text = json.dumps(
                    self.document(kind),
                    indent=self.choice([None, 1]),
                    ensure_ascii=self.random() < 0.5,
                )
                offset = self.randrange(len(text))
                malformed = [
                    text[:offset],
                    text[:-1],
                    text + "}",
                    text + text,
                    f"[{text}]",
                    text.replace('"', "'"),
                ]
                body = self.choice([f" {text}\n"] * 30 + [*malformed, "", "null", "{}"])
                rows.append(
                    {
                        "file_name": f"{kind}_{run_id}.json",
                        "run_id": run_id,
                        "kind": kind,
                        "body": body,
                    }
                )
        return rows

    def run_logs(self):
        fragments = [
            "\n",
            "\n",
            "\r\n",
            "\r",
            "ERROR",
            " an error ",
            "err",
            "or",
            "\x1b[31m",
            " ",
            "\x0b",
            "fine",
        ]
        texts = [
            "",
            "\n",
            "error\n" * 1205,
            *["".join(self.choices(fragments, k=30)) for _ in range(15)],
        ]
        return [
            {"run_id": f"r{run_no}", "log_text": text}
            for run_no, text in enumerate(texts)
        ]

    def data_contracts(self):
        names = [
            "raw.referrals",
            "stg_app_events",
            "dim_user",
            "fct_purchase",
            "fct_rewards",
            "DIM_USER",
            "schools",
        ]
        fields = [
            "purchase_date",
            "created_at",
            "event_at",
            "awarded_at",
            "user_id",
            "_ingested_at",
            "EVENT_AT",
        ]
        tests = ["not_null(user_id)", "unique(user_id)", "unique(referral_id)"]
        tests += ["unique(USER_ID)", "unique( x)", "", None]
        return [
            {
                "name": self.choice(names),
                "layer": self.pick(["raw", "marts"]),
                "freshness_field": self.pick(fields),
                "sla": self.pick(
                    [
                        {
                            "fresh_within_days": self.pick([0, 2, 3]),
                            "min_rows": self.pick([1, 81, 2**40]),
                        }
                    ]
                ),
                "critical_tests": self.pick([self.choices(tests, k=self.randrange(4))]),
            }
            for _ in range(30)
        ]


def write_edge_case_folder(folder: Path, seed: int = 1) -> str:
    generator = EdgeCaseGenerator(seed)
    names = [
        "schools",
        "products",
        "product_extracts",
        "app_users",
        "referrals",
        "purchases",
        "landing_lines",
    ]
    tables = {
        name: getattr(generator, name)()
        for name in [*names, "run_artifacts", "run_logs", "data_contracts"]
    }
    return write_data_folder(
        folder, app_events=generator.app_events(tables["referrals"]), **tables
    )
