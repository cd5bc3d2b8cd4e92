"""Tests for lossless JSON and CSV round trips. The edge-case strings are synthetic."""

import csv
from itertools import product

import pytest

from pageledger.plans import exports
from pageledger.scratch import new_scratch_path
from pageledger.sources.csv_download import write_download
from pageledger.sources.helpdesk import HELPDESK
from pageledger.storage.ledger import Ledger
from tests.compare import values
from tests.tables import incident

TEXT_FRAGMENTS = [
    "",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\t",
    "#",
    "\0",
    "\ufeff",
    "\u2028",
    "\U0001f600",
    "a",
]
TEXTS = [
    None,
    "null",
    "\\N",
    "x" * 20_000,
    *map("".join, product(TEXT_FRAGMENTS, repeat=3)),
]


def through_csv_files(spark, data_dir: str):
    download_dir = new_scratch_path(spark, "download")
    write_download(exports.build_full_export(Ledger(spark, data_dir)), download_dir)
    return exports.load_csv_files(spark, data_dir, download_dir=download_dir)


@pytest.mark.parametrize("job", [exports.export_incident_threads, through_csv_files])
def test_round_trip_preserves_edge_case_strings(spark, export, job):
    ids = list(dict.fromkeys(TEXTS[1:]))
    data_dir = export(
        incidents=[incident(key, subject=text) for key, text in zip(ids, TEXTS)],
        incident_threads=[
            {"thread_id": key, "incident_id": key, "updated_by": key} for key in ids
        ],
    )
    loaded_rows = values(job(spark, data_dir), "id", "subject", "threads_updatedby")
    assert loaded_rows == sorted(zip(ids, TEXTS, ids))


def test_json_export_has_dotted_names_and_explicit_nulls(
    spark, export, store, published_json
):
    data_dir = export(
        incidents=[incident("A", order_item_id=2**53 + 1, payment_id="private")]
    )
    exports.export_incident_threads(spark, data_dir, store)
    assert published_json("incident_export") == [
        {
            **dict.fromkeys(HELPDESK.export_names),
            "id": "A",
            "orderItemId": 2**53 + 1,
            "updatedOn": "2025-04-14T12:00:00.000000+00:00",
        }
    ]


def test_rejects_files_with_invalid_headers_and_loads_valid_files(
    spark, export, store, published, tmp_path, monkeypatch
):
    columns = HELPDESK.export_names
    headers = {
        "good one": columns,
        "reordered": columns[::-1],
        "short": columns[:-1],
        "wide": [*columns, "mood"],
        "recased": ["ID", *columns[1:]],
    }
    download_dir = tmp_path / "download"
    download_dir.mkdir()
    for name, header in headers.items():
        with open(download_dir / f"{name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, header, extrasaction="ignore")
            writer.writeheader()
            writer.writerow({"id": name, "agingScore": 3})

    data_dir = export()
    monkeypatch.setattr(
        type(spark.range(0)), "collect", lambda _: pytest.fail("rows collected")
    )
    loaded_df = exports.load_csv_files(
        spark, data_dir, store, download_dir=str(download_dir)
    )
    assert values(loaded_df, "id", "agingscore") == [("good one", 3), ("reordered", 3)]
    files = values(Ledger(spark, data_dir, store).read("landing_rows"), "_raw_uri")
    assert [file.rsplit("/", 1)[1] for file in files] == [
        "good%20one.csv",
        "reordered.csv",
    ]
    assert values(
        published("download_headers").filter("NOT accepted"), "missing", "unknown"
    ) == [
        ([], ["mood"]),
        (["id"], ["ID"]),
        (["threads.updatedBy"], []),
    ]


@pytest.mark.parametrize("line", ["A,many" + "," * 33, "A,1", "A,1" + "," * 34])
def test_load_fails_on_malformed_csv_row(spark, export, store, tmp_path, line):
    (tmp_path / "download").mkdir()
    (tmp_path / "download/a.csv").write_text(
        f"{','.join(HELPDESK.export_names)}\n{line}\n"
    )
    with pytest.raises(Exception, match="a.csv cannot be read"):
        exports.load_csv_files(
            spark, export(), store, download_dir=str(tmp_path / "download")
        )
