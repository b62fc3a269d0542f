import csv
import io
import random

from stallwatch.operators import deliveries
from stallwatch.plans import preparation
from stallwatch.schema import PRICE_FIELDS, REQUIRED_FIELDS
from stallwatch.sources import published
from tests.building import to_csv_text, make_deliveries, line, make_series, table

HEADER = ",".join(REQUIRED_FIELDS)


def test_headers_are_validated_per_file(spark):
    statuses = {
        None: "empty",
        "\ufeff\r\n\n": "empty",
        HEADER: "accepted",
        f'\ufeff\n\r\n{HEADER.upper().replace("_", " ")},"Notes,\nmore"\r\n': "accepted",
        HEADER.replace("pricetype", "Price Type"): "missing_columns",
        HEADER.replace(",", ";"): "missing_columns",
        "price, PRICE ": "repeated_column",
    }
    report = (
        deliveries.build_header_report(
            table(spark, "price_files", make_deliveries(statuses))
        )
        .orderBy("file_id")
        .collect()
    )
    assert [row.status for row in report] == list(statuses.values())
    assert (report[0].column_names, report[0].missing_columns) == ("", HEADER)
    assert (report[3].column_names, report[3].missing_columns) == (
        f"{HEADER},notes,\nmore",
        "",
    )
    assert report[4].missing_columns == "pricetype"


def test_parsed_records_match_python_csv_reader(spark):
    # Field values are randomly generated to exercise quoting.
    rng = random.Random(2)
    contents = []
    expected = set()
    for file_id in range(1, 41):
        columns = rng.sample([*REQUIRED_FIELDS, rng.choice(["currency", "remark"])], 14)
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writerow(columns)
        for _ in range(rng.randrange(12)):
            num_fields = rng.choice([14, 14, 14, 0, 1, 5, 15])
            writer.writerow(
                "".join(rng.choices('ab ,"\n\r\\é\U0001f33e', k=rng.randrange(4)))
                for _ in range(num_fields)
            )
        contents.append(buffer.getvalue())
        records = [
            record
            for record in csv.reader(io.StringIO(buffer.getvalue(), newline=""))
            if record
        ][1:]
        for record_no, record in enumerate(records, 1):
            if len(record) <= len(columns):
                fields = dict(zip(columns, record))
                expected.add(
                    (
                        file_id,
                        record_no,
                        *(fields.get(name) or None for name in PRICE_FIELDS),
                    )
                )
    actual = deliveries.get_loaded_records(
        deliveries.parse_accepted_records(
            table(spark, "price_files", make_deliveries(contents))
        )
    ).collect()
    assert set(map(tuple, actual)) == expected and len(actual) == len(expected) > 100


def test_malformed_quoting_and_large_fields_do_not_affect_other_files(spark):
    large_value = 'said "so", twice\n' * 20_000
    contents = [
        f'{HEADER}\n"never closed,1\n5" nails,2\n',
        to_csv_text([line(priceflag=large_value), line()]),
    ]
    records_df = deliveries.parse_accepted_records(
        table(spark, "price_files", make_deliveries(contents))
    )
    assert dict(
        records_df.filter("file_id = 2").select("record_no", "priceflag").collect()
    ) == {1: large_value, 2: "observed"}


def test_folder_of_files_is_prepared_as_single_export(spark, tmp_path):
    lines = make_series([10, 20, 30, 40])
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "a.csv").write_text(to_csv_text(lines[:2]) + "," * 16)
    (inbox / "b.csv").write_text(
        "\ufeff" + to_csv_text(lines[1:], list(reversed(PRICE_FIELDS)))
    )
    (inbox / "c.CSV").write_text(to_csv_text(lines, REQUIRED_FIELDS[:-2]))
    (inbox / "notes.txt").write_text("not a delivery")
    paths = [str(tmp_path / name) for name in ("ml_ready", "reference", "loaded")]
    prepared_df = preparation.prepare_deliveries(spark, str(inbox), *paths).rows
    assert sorted(
        prepared_df.select(
            "file_id", "record_no", "previous_price", "next_month_price"
        ).collect()
    ) == [
        (1, 2, 10, 30),
        (2, 2, 20, 40),
    ]
    (rejected,) = published.read_table(spark, paths[2], "rejected_files").collect()
    assert (
        rejected.file_name.endswith("c.CSV")
        and rejected.missing_columns == "pricetype,price"
    )
    assert published.read_table(spark, paths[2], "overlong_records").collect() == [
        (1, 3, "more_fields_than_header", "," * 16)
    ]


def test_loads_files_in_subfolders_and_reports_empty_file(spark, tmp_path):
    subfolder = tmp_path / "in box" / "Süd"
    subfolder.mkdir(parents=True)
    (subfolder / "a.csv").write_text("")
    (subfolder / "b.csv").write_text(to_csv_text(make_series([10, 20])))
    loaded = preparation.load_deliveries(
        spark, f"file://{subfolder.parent}", str(tmp_path / "loaded")
    )
    assert sorted(loaded["records"].select("file_id", "price").collect()) == [
        (2, "10"),
        (2, "20"),
    ]
    (rejected,) = loaded["rejected_files"].collect()
    assert (rejected.file_id, rejected.status) == (
        1,
        "empty",
    ) and rejected.file_name.endswith("/a.csv")
