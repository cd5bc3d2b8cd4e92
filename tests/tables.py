"""Row factories with defaults and Parquet writers for building small test exports."""

import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pageledger.policy import DEFAULT_NOW as NOW
from pageledger.storage.ledger import SCHEMAS


def ago(**duration: float) -> datetime:
    """Return the jobs' default reference time minus the given duration."""
    return NOW - timedelta(**duration)


def write_export(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all tables, empty unless rows are given. The registry defaults to one active source."""
    tables.setdefault("source_registry", [source()])
    for name in SCHEMAS:
        append_export_file(folder, name, tables.pop(name, []))
    assert not tables, f"no such tables: {list(tables)}"
    return str(folder)


def append_export_file(folder: Path | str, name: str, rows: Sequence[dict]) -> None:
    """Append rows to an exported table as a new Parquet part file."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name])), path
    )


def source(name: str = "helpdesk", **columns) -> dict:
    return {"source": name, "batch_cap": 50, "min_interval_s": 1.0, **columns}


def incident(incident_id: str, **columns) -> dict:
    return {"id": incident_id, "updated_on": ago(days=1), **columns}


def threads(incident_id: str, count: int) -> list[dict]:
    return [
        {"thread_id": f"{incident_id}-{n}", "incident_id": incident_id}
        for n in range(count)
    ]


def submission(
    request_id: str, source_name: str | None = "helpdesk", **key_lists
) -> dict:
    return {
        "request_id": request_id,
        "source": source_name,
        "query_spec": json.dumps(key_lists),
        "received_at": ago(hours=1),
    }


def request(request_id: str, total_pages: int = 1, **columns) -> dict:
    return {
        "request_id": request_id,
        "source": "helpdesk",
        "query_spec": "{}",
        "total_pages": total_pages,
        "status": "open",
        "created_at": ago(hours=2),
        **columns,
    }


def job(
    job_id: str, status: str = "pending", keys: Sequence = ("A",), **columns
) -> dict:
    return {
        "job_id": job_id,
        "request_id": f"request-{job_id}",
        "source": "helpdesk",
        "page_no": 0,
        "page_payload": json.dumps({"incident_ids": list(keys)}),
        "status": status,
        "attempts": 0 if status == "pending" else 1,
        "created_at": ago(hours=2),
        "updated_at": ago(hours=1),
        **columns,
    }


def entry(entry_id: int, job_id: str, status: str = "todo", **columns) -> dict:
    return {
        "entry_id": entry_id,
        "queue_name": "helpdesk",
        "task_name": "fetch_page",
        "args": json.dumps({"job_id": job_id}),
        "status": status,
        "attempts": 0,
        **columns,
    }


def event(
    event_id: int, job_id: str, event_type: str, event_at: datetime, **columns
) -> dict:
    return {
        "event_id": event_id,
        "job_id": job_id,
        "request_id": f"request-{job_id}",
        "source": "helpdesk",
        "page_no": 0,
        "event_type": event_type,
        "event_at": event_at,
        **columns,
    }


def body(*records: dict) -> bytes:
    return json.dumps({"incidents": list(records), "count": len(records)}).encode()


def uri(name: str, day: str = "2025-04-15") -> str:
    return f"raw/source=helpdesk/dt={day}/request=request-{name}/page=00000.json"


def make_raw_write(name: str, content: bytes, **columns) -> dict:
    return {
        "raw_uri": uri(name),
        "source": "helpdesk",
        "request_id": f"request-{name}",
        "page_no": 0,
        "written_at": ago(hours=1),
        "body": content,
        **columns,
    }


def landed(
    incident_id: str, thread_id: str | None = "t", name: str = "j", **columns
) -> dict:
    return {
        "id": incident_id,
        "threads_id": thread_id,
        "updatedon": ago(days=1),
        "_request_id": f"request-{name}",
        "_page_no": 0,
        "_raw_uri": uri(name),
        "_ingested_at": ago(hours=1),
        **columns,
    }
