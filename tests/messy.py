"""Generate a small random export with frequent ties, nulls, duplicates and boundary values.

All data is synthetic, including the deliberately malformed JSON.
"""

import hashlib
import json
from datetime import UTC, datetime, timedelta
from itertools import product
from random import Random

from pageledger.functions.states import JOB_STATUSES, STATUS_AFTER_EVENT
from tests import tables
from tests.tables import ago

SOURCES = ["helpdesk", "helpdesk", "slow", "slow", "paused", "gone"]
INCIDENTS = [
    "",
    "a",
    "A",
    " a",
    "é",
    "e\u0301",
    "\U0001f600",
    "\uffee",
    "7",
    *"bcdefghijklm",
]
ORDERS = [None, "", "o1", "o2", "o3", "a", "TRKA1"]
REQUESTS = [f"r{n}" for n in range(12)]
PAGES = list(product(REQUESTS, range(7)))
TEXTS = [
    None,
    "",
    " ",
    "x",
    "X ",
    'say "hi",\\\r\nbye\r',
    "#\t\u2028",
    "null",
    "[1]",
    "UNRESOLVED",
]
ERRORS = [
    None,
    "",
    " HTTP  500 after 12 s\nmore",
    "http 502 after 3 s ",
    "ÉCHEC\t1\r\n2",
]
BIGINT_VALUES = [None, 0, -1, 2**53 + 1, 2**63 - 1]

ONE_MICROSECOND = timedelta(microseconds=1)
TIME_THRESHOLDS = [
    ago(),
    ago(seconds=60),
    ago(seconds=300),
    ago(minutes=15),
    ago(minutes=30),
    ago(days=90),
]
TIME_THRESHOLDS += [
    ago(seconds=120),
    ago(seconds=600),
    datetime(2025, 3, 1, tzinfo=UTC),
    ago(hours=12),
]
BOUNDARY_TIMESTAMPS = [
    threshold + offset
    for threshold in TIME_THRESHOLDS
    for offset in (-ONE_MICROSECOND, timedelta(0), ONE_MICROSECOND)
]

MALFORMED_KEY_LISTS = [
    "",
    "{}",
    "null",
    '["a"]',
    '{"incident_ids": ["a"]} and more',
    '{"incident_ids": ["a"], "order_ids": ["o',
    '{"incident_ids": "a", "order_ids": ["o1"]}',
    '{"incident_ids": {"a": 1}, "order_ids": ["o2"]}',
    '{"Incident_ids": ["a"]}',
    "{'incident_ids': ['a']}",
]
MALFORMED_BODIES = [
    b"",
    b"<html>",
    b"[]",
    b"{}",
    b'{"incidents":null,"count":0}',
    b'{"incidents":7}',
    b'{"incidents":[{"id":"\xff"}]}',
    b'{"incidents":[{"id":"a"',
    b'{"incidents":[1]}',
]
EDGE_CASE_FIELDS = [
    {"id": None},
    {"issue_name": "x"},
    {"orderid": "o"},
    {"agingScore": "3"},
    {"queue": 3},
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table. Only the tables' key constraints are guaranteed to hold."""
    rng = _RandomDataGenerator(seed)
    jobs = [rng.job(*page) for page in rng.sample(PAGES, 70)]
    writes = _deduplicate(
        [rng.write(*rng.choice(PAGES)) for _ in range(90)], "raw_uri", "written_at"
    )
    landing_rows = [rng.landed(*rng.choice(PAGES)) for _ in range(400)]
    export = {
        "source_registry": [
            tables.source("helpdesk", commands=rng.commands()),
            tables.source(
                "slow", batch_cap=2, min_interval_s=70.0, commands=rng.commands()
            ),
            tables.source(
                "paused", paused=True, updated_at=ago(), commands=rng.commands()
            ),
            tables.source("idle", paused=False),
        ],
        "incidents": [rng.incident(key) for key in INCIDENTS[:-2]],
        "incident_threads": [
            rng.thread(key) for key in ["", *(f"t{n}" for n in range(30))]
        ],
        "submissions": rng.repeated([rng.submission(f"s{n}") for n in range(40)]),
        "fetch_requests": [
            rng.request(request_id) for request_id in REQUESTS[1:] + ["jobless"]
        ],
        "page_jobs": jobs,
        "raw_pages": rng.repeated(writes),
        "raw_manifest": _deduplicate(
            [rng.listing(*rng.choice(PAGES)) for _ in range(70)], "raw_uri"
        ),
        "landing_rows": rng.repeated(
            _deduplicate(landing_rows, "id", "threads_id", "_raw_uri", "_ingested_at")
        ),
        "job_events": rng.repeated(
            [rng.event(n) for n in rng.sample(range(-50, 9000), 400)]
        ),
        "queue_entries": [rng.entry(n) for n in range(120)],
        "worker_heartbeats": rng.repeated(
            [
                {"worker_id": rng.randrange(16), "beat_at": rng.moment()}
                for _ in range(70)
            ]
        ),
        "customer": [{"c_custkey": key} for key in rng.sample(range(-5, 200), 120)],
        "orders": [rng.order(key) for key in range(60)],
        "lineitem": rng.repeated([rng.line() for _ in range(150)]),
    }
    for request_id in (f"finished{n}" for n in range(8)):
        export["fetch_requests"].append(rng.request(request_id))
        export["page_jobs"] += [
            {
                **rng.job(request_id, page_no),
                "status": rng.choice(["done", "done", "dead"]),
            }
            for page_no in range(2)
        ]
        drifted_records = [
            {"id": "a", "Late.Field": value}
            for value in rng.sample([*TEXTS, 7, [1]], 3)
        ]
        export["raw_pages"].append(
            {**rng.write(request_id, 0), "body": tables.body(*drifted_records)}
        )
    return export


def _deduplicate(rows: list[dict], *key_columns: str) -> list[dict]:
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


class _RandomDataGenerator(Random):
    def moment(self) -> datetime:
        return self.choice(BOUNDARY_TIMESTAMPS)

    def maybe(self, value):
        return None if self.random() < 0.25 else value

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 3)
        self.shuffle(rows)
        return rows

    def uri(self, request_id: str, page_no: int) -> str:
        day = self.choice(["2025-04-14"] * 5 + ["2025-04-15"])
        return (
            f"raw/source=helpdesk/dt={day}/request={request_id}/page={page_no:05d}.json"
        )

    def key_lists(self) -> str:
        if self.random() < 0.2:
            return self.choice(MALFORMED_KEY_LISTS)
        return json.dumps(
            {
                "incident_ids": self.choices(
                    [*INCIDENTS, None, 7], k=self.choice([0, 1, 2, 3, 50, 51])
                ),
                "order_ids": self.choices(ORDERS, k=self.choice([0, 0, 2])),
            }
        )

    def commands(self) -> list:
        return [
            self.maybe(
                {
                    "paused": self.maybe(self.random() < 0.5),
                    "issued_at": self.maybe(self.moment()),
                }
            )
            for _ in range(30)
        ]

    def incident(self, incident_id: str) -> dict:
        return {
            "id": incident_id,
            "order_id": self.choice(ORDERS),
            "order_item_id": self.choice(BIGINT_VALUES),
            "tracking_id": self.choice(
                [None, "", "TRKA1", "TRKB", "trka1", " TRK", "\U0001f600abcd"]
            ),
            "issue_name": self.choice(TEXTS),
            "subject": self.choice(TEXTS),
            "resolution_deadline_breach": self.maybe(self.random() < 0.5),
            "updated_on": self.maybe(self.moment()),
        }

    def thread(self, thread_id: str) -> dict:
        return {
            "thread_id": thread_id,
            "incident_id": self.choice(INCIDENTS),
            "communication_id": self.choice(BIGINT_VALUES),
            "created_at": self.maybe(self.choice(TIME_THRESHOLDS[:2])),
            "system_thread": self.maybe(self.random() < 0.5),
            "thread_entry_type_name": self.choice(TEXTS),
            "updated_by": self.choice(TEXTS),
        }

    def submission(self, request_id: str) -> dict:
        row = tables.submission(request_id, self.choice([*SOURCES, None, "Helpdesk"]))
        return {
            **row,
            "query_spec": self.maybe(self.key_lists()),
            "received_at": self.moment(),
        }

    def request(self, request_id: str) -> dict:
        return tables.request(
            request_id,
            self.randrange(4),
            source=self.choice(SOURCES),
            query_spec=self.key_lists(),
            status=self.choice(["open", "open", "closed"]),
            created_at=self.choice(TIME_THRESHOLDS[:2]),
            closed_at=self.maybe(self.moment()),
        )

    def job(self, request_id: str, page_no: int) -> dict:
        return tables.job(
            f"{request_id}-{page_no}",
            self.choice(
                [*JOB_STATUSES, "pending", "in_progress", "in_progress", "Done"]
            ),
            request_id=request_id,
            page_no=page_no,
            source=self.choice(SOURCES),
            page_payload=self.key_lists(),
            attempts=self.randrange(7),
            owner=self.choice(TEXTS),
            lease_expires_at=self.maybe(self.moment()),
            raw_uri=self.maybe(self.uri(request_id, page_no)),
            raw_written_at=self.maybe(self.moment()),
            loaded_at=self.maybe(self.maybe(self.moment())),
            record_count=self.maybe(self.randrange(8)),
            last_error=self.choice(TEXTS),
            created_at=self.moment(),
            updated_at=self.moment(),
        )

    def body(self) -> bytes:
        if self.random() < 0.2:
            return self.choice(MALFORMED_BODIES)
        records = [
            {
                "id": self.choice(INCIDENTS),
                "issue.name": self.choice(TEXTS),
                "orderId": self.choice(ORDERS),
                "orderItemId": self.choice(BIGINT_VALUES),
                "updatedOn": self.choice(
                    [None, "2025-03-01T05:30:00.25+05:30", "2025-03-01T00:00:00Z"]
                ),
                "threads.id": self.choice([None, "", "t1"]),
                **(self.choice(EDGE_CASE_FIELDS) if self.random() < 0.15 else {}),
            }
            for _ in range(self.randrange(4))
        ]
        document = {"incidents": records, "count": self.maybe(self.randrange(4))}
        return json.dumps(
            document, indent=self.maybe(1), ensure_ascii=self.random() < 0.5
        ).encode()

    def write(self, request_id: str, page_no: int) -> dict:
        return {
            "raw_uri": self.uri(request_id, page_no),
            "source": self.choice([*SOURCES, ""]),
            "request_id": request_id,
            "page_no": page_no,
            "written_at": self.moment(),
            "body": b"{}" if self.random() < 0.2 else self.body(),
        }

    def listing(self, request_id: str, page_no: int) -> dict:
        return {
            **self.write(request_id, page_no),
            "job_id": f"{request_id}-{page_no}",
            "record_count": self.randrange(4),
            "byte_size": self.choice([2, 2, 3]),
            "sha256": hashlib.sha256(self.choice([b"{}", b"[]"])).hexdigest(),
        }

    def landed(self, request_id: str, page_no: int) -> dict:
        return {
            "id": self.choice(["a"] * 10 + INCIDENTS[2:]),
            "threads_id": self.choice([None, "", "t1", "t2", "t3"]),
            "orderid": self.choice(ORDERS),
            "updatedon": self.maybe(self.moment()),
            "resolutiondeadline": self.maybe(self.moment()),
            "agingscore": self.choice(BIGINT_VALUES),
            "status_statustype": self.choice(
                ["UNRESOLVED", "UNRESOLVED", "unresolved", None]
            ),
            **{
                name: self.choice(TEXTS)
                for name in ("queue", "trackingid", "status_status")
            },
            "_request_id": request_id,
            "_page_no": page_no,
            "_raw_uri": self.uri(request_id, page_no),
            "_ingested_at": self.maybe(self.moment()),
        }

    def event(self, event_id: int) -> dict:
        request_id, page_no = self.choice(PAGES[:30])
        return tables.event(
            event_id,
            f"{request_id}-{page_no}",
            self.choice(
                [
                    *STATUS_AFTER_EVENT,
                    "claimed",
                    "claimed",
                    "raw_written",
                    "loaded",
                    "odd",
                ]
            ),
            self.moment(),
            request_id=request_id,
            page_no=page_no - 1,
            source=self.choice(SOURCES),
            owner=self.choice([None, "w1", "w2"]),
            error_text=self.choice(ERRORS),
        )

    def entry(self, entry_id: int) -> dict:
        row = tables.entry(
            entry_id,
            "{}-{}".format(*self.choice(PAGES)),
            self.choice(["todo", "doing", "doing", "succeeded", "failed"]),
            task_name=self.choice(["fetch_page", "fetch_page", "sweep"]),
            worker_id=self.maybe(self.randrange(18)),
        )
        return {
            **row,
            "args": self.choice([row["args"]] * 6 + [row["args"][:-1], "{}", "[]"]),
        }

    def order(self, order_key: int) -> dict:
        return {
            "o_orderkey": order_key,
            "o_custkey": self.maybe(self.randrange(-5, 200)),
            "o_orderstatus": self.choice(TEXTS),
        }

    def line(self) -> dict:
        return {
            "l_orderkey": self.randrange(70),
            "l_linenumber": self.maybe(self.randrange(2)),
            "l_shipdate": self.maybe(self.moment().replace(tzinfo=None)),
        }
