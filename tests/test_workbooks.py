"""Tests for reading and writing xlsx workbooks."""

from __future__ import annotations

import io
import random
import zipfile
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfcast.errors import DataQualityError
from shelfcast.operators.skew import MAX_GROUP_ROWS_SETTING
from shelfcast.plans.forecasting.reports import (
    get_published_workbooks_dir,
    report_workbooks_per_customer,
)
from shelfcast.plans.ingest.workbooks import (
    master_build_from_workbooks,
    workbook_cell_scan,
    workbook_validation,
)
from shelfcast.schemas import HEADERS, LAYOUTS
from shelfcast.sources import workbooks
from shelfcast.sources.workbook_sink import read_back, write_workbooks
from tests.compare import assert_same_rows, run_reference_sql
from tests.tables import REGISTRY, write_input_tables, read_rows, values, week
from tests.xlsx_samples import (
    get_workbook_epoch,
    make_raw_workbook,
    read_sheets,
    workbook,
)

CELL_COLUMNS = ["sheet_row", "sheet_column", "header", "kind", "cell_text"]


def collect_cells(spark, *contents):
    files_df = spark.createDataFrame(
        list(enumerate(contents)), "file_id int, content binary"
    )
    return values(workbooks.scan_cells(files_df), "file_id", *CELL_COLUMNS)


def test_reads_all_cell_types(spark):
    strings_xml = '<si><t>SKU</t></si><si><r><t>ZQ</t></r><r><t xml:space="preserve"> 1 </t></r><rPh><t>x</t></rPh></si>'
    sheet_xml = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="B3" s="2"/><c r="AB3"><v>1.50E+2</v></c></row>'
        '<row><c t="e"><f>1/0</f><v>#DIV/0!</v></c><c><f>1+1</f><v>2</v></c><c t="str"><f>""</f><v></v></c>'
        '<c t="b"><v>1</v></c><c t="inlineStr"><is><t>a_x000D_b</t></is></c><c><f>A1</f></c></row>'
    )
    assert collect_cells(spark, make_raw_workbook(sheet_xml, strings_xml)) == [
        (0, 3, 1, "SKU", "text", "ZQ 1 "),
        (0, 3, 28, None, "number", "1.50E+2"),
        (0, 4, 1, "SKU", "error", "#DIV/0!"),
        (0, 4, 2, None, "number", "2"),
        (0, 4, 3, None, "text", ""),
        (0, 4, 4, None, "text", "TRUE"),
        (0, 4, 5, None, "text", "a\rb"),
    ]


@pytest.mark.parametrize("held_rows", [2, 1000])
def test_corrupt_files_yield_no_rows(spark, monkeypatch, held_rows):
    monkeypatch.setattr(workbooks, "_HELD_ROWS", held_rows)
    rows_xml = "".join(
        f'<row r="{row_number}"><c><v>{row_number}</v></c></row>'
        for row_number in range(2, 7)
    )
    # These corruption cases are synthetic.
    bad_rows = [
        "<row>",
        '<row><c t="s"><v>5</v></c></row>',
        '<row r="6"><c><v>1</v></c></row>',
    ]
    corrupt_files = [
        b"",
        b"PK\x03\x04",
        make_raw_workbook(rows_xml)[:-30],
        *(make_raw_workbook(rows_xml + bad_row) for bad_row in bad_rows),
    ]
    assert collect_cells(spark, make_raw_workbook(rows_xml), *corrupt_files) == [
        (0, n, 1, None, "number", str(n)) for n in range(2, 7)
    ]


@pytest.mark.parametrize(
    "method",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_corrupt_archives_never_yield_partial_results(spark, method):
    source = zipfile.ZipFile(io.BytesIO(workbook([["SKU"], ["X"], ["Y"]])))
    buffer = io.BytesIO()
    rng = random.Random(0)
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name in source.namelist():
            archive.writestr(name, source.read(name))
    # Simulate corruption by changing a single byte at each offset in turn.
    intact = buffer.getvalue()
    corrupt_files = [
        intact[:i] + bytes([intact[i] ^ rng.randint(1, 255)]) + intact[i + 1 :]
        for i in range(len(intact))
    ]
    cells = defaultdict(list)
    for file_id, *_, text in collect_cells(spark, intact, *corrupt_files):
        cells[file_id].append(text)
    assert (
        0 in cells
        and len(cells) < len(intact)
        and all(texts == ["X", "Y"] for texts in cells.values())
    )


def test_cell_scan_matches_reference_reader(spark, plans, data_dir):
    expected = []
    for file in read_rows(data_dir, "feed_workbooks"):
        cells = next(iter(read_sheets(file["content"])), {})
        headers = {
            column: text for (row, column), (_, text) in cells.items() if row == 1
        }
        expected += [
            (file["file_id"], *pos, headers.get(pos[1]), *cell)
            for pos, cell in cells.items()
            if pos[0] > 1
        ]
    assert (
        values(workbook_cell_scan(spark, data_dir), "file_id", *CELL_COLUMNS)
        == sorted(expected)
        != []
    )
    plans.assert_scalable()


def test_validation_reports_first_error_per_file(spark, plans, odd_dir):
    report_df = workbook_validation(spark, odd_dir)
    assert values(
        report_df, "status", "missing_headers", "data_rows", "copy_of", by="file_id"
    ) == [
        ("ok", None, 7, None),
        ("ok", None, 1, None),
        ("ok", None, 1, None),
        ("ok", None, 7, 1),
        ("unregistered", None, None, 1),
        ("missing_columns", "Week End,Retail Units,Direct Units", 1, 3),
        ("unreadable", None, None, None),
        ("unregistered", None, None, None),
        ("ok", None, 0, None),
        ("missing_columns", "SKU,Week Start,Net Units", 0, None),
    ]
    plans.assert_scalable()


def test_sheet_rows_are_cleaned_like_feed_rows(spark, plans, odd_dir, tmp_path):
    master_df = master_build_from_workbooks(spark, odd_dir, str(tmp_path))
    cleaned_rows = [
        (2, "007", date(2020, 12, 13), 2),
        (3, "12345", date(2020, 12, 6), 0),
        (4, " X ", None, 0),
    ]
    assert values(master_df, "file_id", "sheet_row", "sku", "week_end", "units") == [
        *((1, *row) for row in cleaned_rows),
        (2, 2, "X", date(2020, 12, 13), 1),
        (3, 2, "X", date(2021, 1, 3), 5),
        *((4, *row) for row in cleaned_rows),
    ]
    skipped_df = spark.read.parquet(str(tmp_path / "skipped_workbooks"))
    assert values(skipped_df, "file_id", "status") == [
        (5, "unregistered"),
        (6, "missing_columns"),
        (7, "unreadable"),
        (8, "unregistered"),
        (10, "missing_columns"),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).filter(
        "file_id = 1"
    )
    expected_reasons = [
        (5, "null_sku"),
        (7, "blank_sku"),
        (8, "bad_date"),
        (9, "bad_date"),
    ]
    assert values(quarantine_df, "sheet_row", "reason") == expected_reasons
    plans.assert_scalable()


def test_master_from_workbooks_matches_master_from_equivalent_feeds(
    spark, sample_dir, tmp_path
):
    registry = read_rows(sample_dir, "feed_registry")
    layouts = {
        row["feed_id"]: layout
        for row in registry
        for layout in LAYOUTS
        if layout.name == row["layout"]
    }
    feeds = defaultdict(list)
    for file in read_rows(sample_dir, "feed_workbooks"):
        layout, cells = layouts.get(file["feed_id"]), next(
            iter(read_sheets(file["content"])), {}
        )
        columns = {
            text: column
            for (row, column), (_, text) in reversed(cells.items())
            if row == 1
        }
        if not layout or any(
            HEADERS[name] not in columns for name in layout.needed_columns
        ):
            continue
        for row in {row for row, _ in cells} - {1}:
            record = {
                "row_seq": file["file_id"] * 10_000 + row,
                "feed_id": file["feed_id"],
            }
            for name in layout.needed_columns:
                cell_type, record[name] = cells.get(
                    (row, columns[HEADERS[name]]), (None, None)
                )
                if (name, cell_type) == (layout.date_column, "number"):
                    record[name] = str(
                        get_workbook_epoch(file["content"])
                        + timedelta(int(float(record[name])))
                    )
            feeds[layout.table.name].append(
                tuple(map(record.get, layout.table.columns))
            )

    feeds_dir = write_input_tables(
        tmp_path, feed_registry=[tuple(row.values()) for row in registry], **feeds
    )
    expected = run_reference_sql("master_build", feeds_dir).drop_columns("layout")
    master_df = master_build_from_workbooks(spark, sample_dir)
    assert len(expected) > 100
    assert_same_rows(
        master_df.selectExpr(
            "file_id * 10000 + sheet_row AS row_seq", *master_df.columns[2:]
        ),
        expected,
    )


def test_loads_workbook_directory_with_custom_headers(spark, configure, tmp_path):
    configure({f"{workbooks.HEADER_SETTING}.sku": "Article"})
    files = {
        "2/week_9.xlsx": [["Article", "Week End", "Net Units"], ["X", 45661, 4]],
        "late/week_3.XLSX": [["Article", "Week Start", "Net Units"], ["Y", 45661, 5]],
        "2/usual.xlsx": [["SKU", "Week End", "Net Units"], ["Z", 45661, 6]],
        "2/notes.txt": [["Article", "Week End", "Net Units"], ["Z", 45661, 7]],
    }
    for name, sheet in files.items():
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_bytes(workbook(sheet))
    input_dir = write_input_tables(
        tmp_path / "in",
        feed_registry=REGISTRY,
        workbook_senders=[("2", 2), ("late/week_3.XLSX", 3)],
    )
    master_df = master_build_from_workbooks(
        spark, input_dir, str(tmp_path / "out"), str(tmp_path / "inbox")
    )
    assert values(master_df, "customer", "sku", "week_end") == [
        ("Birch", "X", week(0)),
        ("Cedar", "Y", week(1)),
    ]
    assert pq.read_table(tmp_path / "out/skipped_workbooks")[
        "missing_headers"
    ].to_pylist() == ["Article"]


def test_sender_is_mapped_explicitly_not_inferred_from_path(spark, tmp_path):
    names = [
        "acme_fy25.xlsx",
        "other_25.xlsx",
        "2025/25/acme.xlsx",
        "25/acme.xlsx",
        "b é/deep/a.xlsx",
        "b é/lent.xlsx",
    ]
    inbox = tmp_path / "in box"
    for index, name in enumerate(names):
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / name).write_bytes(
            workbook([["SKU", "Week End", "Net Units"], ["X", 45661, index]])
        )
    registry = [(7, "Acme", "week_end"), (25, "Bystander", "week_end"), *REGISTRY]
    senders = [
        ("acme_fy25.xlsx", 7),
        ("b é/", 2),
        ("b é/lent.xlsx", 7),
        ("acme_fy25.xlsx", 7),
    ]
    input_dir = write_input_tables(
        tmp_path / "in", feed_registry=registry, workbook_senders=senders
    )
    master_df = master_build_from_workbooks(
        spark, input_dir, str(tmp_path / "out"), str(inbox)
    )
    assert values(master_df, "units", "customer") == [
        (0, "Acme"),
        (4, "Birch"),
        (5, "Acme"),
    ]
    skipped = values(
        spark.read.parquet(str(tmp_path / "out/skipped_workbooks")),
        "file_name",
        "status",
    )
    assert skipped == [(name, "unmapped") for name in sorted(names[1:4])]
    assert (
        len({row["row_seq"] for row in read_rows(tmp_path / "out", "master_history")})
        == 3
    )

    (tmp_path / "senders.csv").write_text(
        "file,feed_id\nacme_fy25.xlsx,7\nacme_fy25.xlsx,25\n"
    )
    with pytest.raises(DataQualityError, match="several feeds"):
        master_build_from_workbooks(
            spark,
            input_dir,
            workbook_dir=str(inbox),
            senders_path=str(tmp_path / "senders.csv"),
        )


def test_rerun_drops_removed_customers_and_failed_run_publishes_nothing(
    spark, odd_dir, tmp_path, monkeypatch
):
    def run_report(*customers):
        input_dir = write_input_tables(
            tmp_path / "in",
            master_history=[
                (n, name, "X", week(0), 1) for n, name in enumerate(customers)
            ],
        )
        report_workbooks_per_customer(
            spark, input_dir, str(tmp_path), f"{odd_dir}/saved_model.parquet", horizon=1
        )

    def list_published_customers():
        return sorted(
            path.name[0]
            for path in Path(
                get_published_workbooks_dir(spark, str(tmp_path))
            ).iterdir()
        )

    run_report("A", "B")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            "shelfcast.plans.forecasting.reports.read_back", lambda *args: 1 / 0
        )
        run_report("C")
    assert list_published_customers() == ["A", "B"]
    run_report("A")
    assert list_published_customers() == ["A"]


def test_each_workbook_contains_only_its_customer_rows(
    spark, plans, sample_dir, tmp_path
):
    manifest = report_workbooks_per_customer(spark, sample_dir, str(tmp_path)).toArrow()
    assert_same_rows(
        manifest.drop_columns("file_name"),
        run_reference_sql("report_summary_per_customer", sample_dir),
    )
    report = run_reference_sql("forecast_report", sample_dir).sort_by("sort_position")
    records = [
        list(row.values())
        for row in report.drop_columns(["first_week_end", "sort_position"]).to_pylist()
    ]
    for row in manifest.to_pylist():
        (sheet,) = read_sheets(
            Path(
                get_published_workbooks_dir(spark, str(tmp_path)), row["file_name"]
            ).read_bytes()
        )
        expected = [
            value
            for record in records
            if record[0] == row["customer"]
            for value in record
        ]
        assert list(sheet.values())[15:] == [
            ("text" if isinstance(v, str) else "number", str(v)) for v in expected
        ]
    plans.assert_scalable()


def test_long_reports_split_across_sheets_and_rerun_overwrites(
    spark, configure, odd_dir, tmp_path
):
    output_dir = tmp_path / "100% é"
    report_workbooks_per_customer(spark, odd_dir, str(output_dir), horizon=1)
    configure({MAX_GROUP_ROWS_SETTING: 3})
    manifest = report_workbooks_per_customer(
        spark, odd_dir, str(output_dir), sheet_rows=3
    ).toArrow()
    assert_same_rows(
        manifest.drop_columns("file_name"),
        run_reference_sql("report_summary_per_customer", odd_dir),
    )
    assert len({name.lower() for name in manifest["file_name"].to_pylist()}) == len(
        manifest
    )
    published_dir = Path(get_published_workbooks_dir(spark, str(output_dir)))
    assert len(list(published_dir.iterdir())) == len(manifest)
    for row in manifest.to_pylist():
        path = published_dir / row["file_name"]
        row_counts = [max(sheet)[0] for sheet in read_sheets(path.read_bytes())]
        assert row_counts == [3] * (row["sku_rows"] // 2) + [2] * (row["sku_rows"] % 2)
        assert zipfile.ZipFile(path).testzip() is None


def test_arbitrary_text_round_trips(spark, tmp_path):
    texts = [
        "007",
        " pad ",
        "<a&b>]]>",
        "_x0041_",
        "_x005F_x0041_",
        "\r\n\t\x00\x1f\uffff",
        "\U0001f373",
        "=1+1",
        "",
    ]
    rows = [("../key", line, text, None) for line, text in enumerate(texts, 1)]
    df = spark.createDataFrame(rows, "key string, line int, text string, gap int")
    cells_df = read_back(
        write_workbooks(df, str(tmp_path), "key", "line"), str(tmp_path)
    ).filter("header <> 'key'")
    assert values(cells_df, "cell_text", by="sheet_row") == [(text,) for text in texts]
