"""Tests for ingesting folders of source files into stored tables and reports."""

import json
from pathlib import Path

import pytest

from ledgerloom.operators.extras import enrich_with_extras
from ledgerloom.operators.transactions import TRANSACTION_COLUMNS
from ledgerloom.plans import ingest
from ledgerloom.plans.analytics_report import run_analytics
from ledgerloom.queries.cleaning import export_clean_json
from ledgerloom.sources.workbooks import read_workbooks
from tests.builders import make_sheet_xml, make_uuid, write_tree, make_xlsx
from tests.compare import assert_rows

ACCEPTED_WITHOUT_RECORDS = {"c/none.json", "7/header only.csv", "header only.xlsx"}


def test_ingests_single_files_with_extra_columns(store, tmp_path):
    transaction_row = [
        make_uuid(1),
        None,
        "2025-01-05 10:00:00",
        *[None] * 5,
        " urgent ",
    ]
    workbook = make_xlsx(
        make_sheet_xml([*TRANSACTION_COLUMNS, "note"], transaction_row)
    )
    root = write_tree(
        tmp_path, {"c.json": b'[{"office": "North"}]', "t.xlsx": workbook}
    )
    with store.change() as txn:
        ingest.ingest_clients_and_transactions(txn, f"{root}/c.json", f"{root}/t.xlsx")
    clients_df = store.read("clients").select("extras", "source_path")
    assert_rows(clients_df, [({"office": "North"}, "c.json")])
    assert_rows(store.read("transactions").select("extras"), [({"note": "urgent"},)])


def test_deeply_nested_value_is_preserved_in_extras(store, tmp_path):
    nested_json = "[" * 600 + "]" * 600
    records = [
        f'[{{"id": "{make_uuid(n)}", "x": {x}}}]'
        for n, x in enumerate([nested_json, 1])
    ]
    files = {f"{n}.json": record.encode() for n, record in enumerate(records)}
    with store.change() as txn:
        clients_df = ingest.ingest_clients(txn, write_tree(tmp_path / "json", files))
    assert_rows(
        clients_df.select("client_id", "extras.x"),
        [(make_uuid(0), nested_json), (make_uuid(1), "1")],
    )


def test_reads_workbook_with_out_of_order_rows(spark):
    rows = {5: "last", 1: "name", 2: "first", 7: ""}
    sheet_xml = "".join(
        make_sheet_xml([text]).replace("<row>", f'<row r="{n}">')
        for n, text in rows.items()
    )
    workbooks_df = spark.createDataFrame(
        [("a.xlsx", make_xlsx(sheet_xml))], ["path", "body"]
    )
    result_df = read_workbooks(workbooks_df, ["name"]).records.select(
        "sheet_row", "name"
    )
    assert_rows(result_df, [(2, "first"), (3, None), (4, None), (5, "last")])


def test_joined_export_keeps_all_columns_and_overwrites_previous_output(
    spark, store, tmp_path
):
    header = [*TRANSACTION_COLUMNS, "note", " age ", "City", "", "note"]
    extra_values = [" a\nb ", "N/A", "c", "unnamed", "repeated"]
    transaction_rows = [
        [
            make_uuid(1),
            make_uuid(7),
            "2025-01-05 10:00:00",
            "1,5",
            *[None] * 4,
            *extra_values,
        ],
        [make_uuid(2), make_uuid(8), "2025-01-05 10:00:00"],
    ]
    extra_fields = '"id": 1.50, "note": " ", "city": {"b": 1, "a": "я"}'
    client_json = f'[{{"client_id": "{make_uuid(7)}", {extra_fields}}}]'
    input_dirs = (
        write_tree(
            tmp_path / "json", {"c.json": client_json.encode(), "cut.json": b"[{"}
        ),
        write_tree(
            tmp_path / "xlsx",
            {"t.xlsx": make_xlsx(make_sheet_xml(header, *transaction_rows))},
        ),
    )
    output_dir = tmp_path / "new" / "parents" / "joined"
    for _ in range(2):
        ingest.publish_joined_records(store, *input_dirs, str(output_dir))

    lines = [
        line
        for part_file in output_dir.rglob("[!._]*")
        for line in part_file.read_bytes().splitlines()
    ]
    matched, unmatched = sorted(
        map(json.loads, lines), key=lambda record: record["transaction_id"]
    )
    assert matched.keys() == unmatched.keys() and matched["age_x"] is None
    assert (matched["amount"], matched["transaction_date"]) == (
        1.5,
        "2025-01-05 10:00:00",
    )
    extras = dict(
        note_x="a\nb", City="c", id="1.50", note_y=" ", city_y='{"a":"я","b":1}'
    )
    published_df = ingest.read_published_extras(spark, str(output_dir))
    assert_rows(
        published_df.select("transaction_id", "column_name", "value"),
        [
            *((make_uuid(1), *extra) for extra in extras.items()),
            (make_uuid(2), None, None),
        ],
    )
    assert_rows(
        store.read("rejected_client_files").select("source_path"), [("cut.json",)]
    )


@pytest.mark.parametrize("header_bytes", [2**20, 0])
def test_colliding_extra_columns_get_unique_names(spark, monkeypatch, header_bytes):
    monkeypatch.setattr("ledgerloom.operators.extras.HEADER_BYTES", header_bytes)
    transaction_extras = {"a": "1", "a_x": "2", "net_worth": "3"}
    client_extras = {"a": "4", "a_x_x": "5"}
    transactions_df = spark.createDataFrame(
        [("t1", "c", transaction_extras), ("t2", "unknown", {})],
        "transaction_id string, client_id string, extras map<string,string>",
    )
    clients_df = spark.createDataFrame(
        [("c", 1.0, client_extras)], ["client_id", "net_worth", "extras"]
    )
    extras_by_id = dict(
        enrich_with_extras(transactions_df, clients_df)
        .select("transaction_id", "extras")
        .collect()
    )
    assert extras_by_id["t1"] == {
        "a_x_x_x": "1",
        "a_x": "2",
        "net_worth_x": "3",
        "a_y": "4",
        "a_x_x": "5",
    }
    assert extras_by_id["t2"] == (
        dict.fromkeys(extras_by_id["t1"]) if header_bytes else None
    )


def test_json_export_is_unescaped_utf8_and_keeps_null_fields(spark, odd_dir, store):
    counts = [export_clean_json(spark, odd_dir, store.root).count() for _ in range(2)]
    part_files = Path(store.root, "clients_json").glob("*.json")
    text = "".join(part_file.read_text(encoding="utf-8") for part_file in part_files)
    exported_df = spark.read.json(
        f"{store.root}/transactions_json", recursiveFileLookup=True
    )
    assert counts[0] == counts[1] == exported_df.count()
    assert "Женщина" in text and '"age":null' in text
    assert {len(json.loads(line)) for line in text.splitlines()} == {4}
