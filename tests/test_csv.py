"""Tests for CSV file I/O and for parsing against a character-by-character reference parser."""

from __future__ import annotations

import bz2
import gzip
import random

import pytest

from tests.support import arrow_schema, export_lines, rows, sorted_rows, write_shop
from tillworks.errors import ExportRefusedError
from tillworks.operators.frames import small_frame
from tillworks.plans.loading.roundtrip import warehouse_csv_roundtrip
from tillworks.schema import CATEGORIES, RAW_SCHEMAS, TABLES, USERS
from tillworks.sources.csv_files import read_export_folder, read_unloaded_table
from tillworks.sources.exports import checked_records, raw_records, typed_rows
from tillworks.sources.shop import Shop
from tillworks.storage.warehouse import Warehouse


def create_lines_df(spark, *files):
    return small_frame(spark, export_lines({1: files}), RAW_SCHEMAS["export_lines"])


def reference_split_line(line):
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character != '"':
            if state == "closed":
                return None
            fields[-1] += character
            state = "bare" if state == "start" else state
        elif state == "bare":
            return None
        else:
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
    return None if state == "quoted" else fields


def test_field_splitting_matches_reference_parser(spark):
    # Synthetic test lines, deliberately malformed.
    rng = random.Random(1)
    tokens = [
        '"',
        '""',
        ",",
        ",",
        ',"',
        '",',
        "a",
        " ",
        "é",
        "🙂",
        "\\",
        "\r",
        "\0",
        "NULL",
    ]
    lines = ["".join(rng.choices(tokens, k=rng.randrange(1, 12))) for _ in range(4000)]
    lines.append('1,"' + 'long, ""text"" ' * 20_000 + '",x' + "," * 20_000)
    records_df = raw_records(
        create_lines_df(spark, ("categories", "\n".join(["name,id,slug", *lines])))
    )
    expected = [reference_split_line(line) or [] for line in lines]
    expected = [
        [values[1], values[2], values[0]] if len(values) >= 3 else None
        for values in expected
    ]
    assert [row.fields for row in records_df.orderBy("line_no").collect()] == expected
    assert sum(fields is not None for fields in expected) > 200


def test_columns_are_mapped_by_header_per_file(spark):
    expected_by_header = {
        "id,slug,name": ["a", "b", "c"],
        '"name",extra,"id",slug': ["c", "d", "a"],
        "id,slug,name,id": ["d", "b", "c"],
        "id,slug,name,x,beyond the record": ["a", "b", "c"],
        "id,slug,name,x,id": None,
        "ID,slug,name": None,
        "id, slug,name": None,
        'id,slug,name,bro"ken': None,
        "": None,
    }
    lines_df = create_lines_df(
        spark,
        *(("categories", f"{header}\n\na,b,c,d") for header in expected_by_header),
    )
    records_df = raw_records(lines_df.where("line_text <> ''")).orderBy("file_id")
    assert [row.fields for row in records_df.collect()] == list(
        expected_by_header.values()
    )


COERCION_CASES = {
    ("orders", "id"): {
        " +007 ": "7",
        "-0": "0",
        "-9223372036854775808": "-9223372036854775808",
        **dict.fromkeys(
            ["", "9223372036854775808", "1.0", "1e3", "\t1", "٣", "- 1", "1L"]
        ),
    },
    ("order_items", "quantity"): {"2147483647": "2147483647", "2147483648": None},
    ("countries", "population"): {
        "4294967295": "4294967295",
        "4294967296": None,
        "-1": None,
    },
    ("countries", "code"): {"": "", "🙂🙂": "🙂🙂", " a": " a", "QM ": None},
    ("products", "price"): {
        "11": "11.00",
        "19.995": "20.00",
        "-0.005": "-0.01",
        "-0.004": "0.00",
        "0" * 50 + "1.004" + "9" * 50: "1.00",
        "99999999.994": "99999999.99",
        **dict.fromkeys(["", "99999999.995", ".5", "5.", "1e2", "NaN", "9" * 60]),
    },
    ("orders", "order_date"): {
        "0001-01-01": "0001-01-01",
        "1582-10-10": "1582-10-10",
        "2024-02-29": "2024-02-29",
        **dict.fromkeys(
            ["", "0000-01-01", "2023-02-29", "2024", "2024-1-1", " 2024-01-01"]
        ),
    },
}


@pytest.mark.parametrize(("table_name", "column"), COERCION_CASES)
def test_type_coercion_is_strict(spark, table_name, column):
    cases = COERCION_CASES[table_name, column]
    columns = TABLES[table_name].columns
    lines = [columns, *([text] * len(columns) for text in cases)]
    content = "\n".join(",".join(fields) for fields in lines)
    records_df = checked_records(create_lines_df(spark, (table_name, content))).orderBy(
        "line_no"
    )
    values = [row["values"][columns.index(column)] for row in records_df.collect()]
    assert dict(zip(cases, values, strict=True)) == cases


def test_line_numbers_are_preserved_across_partitions(spark, set_conf, tmp_path):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    category_lines = [
        "id,slug,name",
        *(f"{n},slug-{n},Näme" if n % 9 else "" for n in range(400)),
    ]
    (tmp_path / "export_no=3" / "orders").mkdir(parents=True)
    (tmp_path / "categories.csv").write_bytes(
        "\r\n".join(category_lines).encode("utf-8-sig")
    )
    (tmp_path / "export_no=3" / "orders" / "part 1.csv").write_text("id\n1\n")
    (tmp_path / "rates.csv").write_text("code,rate\n")
    (tmp_path / "users.txt").write_text("not a CSV file\n")
    lines_df = read_export_folder(spark, str(tmp_path))
    assert sorted_rows(lines_df.select(arrow_schema("export_lines").names)) == [
        *(
            (1, line_no, 1, "categories", line)
            for line_no, line in enumerate(category_lines, 1)
        ),
        (2, 1, 3, "orders", "id"),
        (2, 2, 3, "orders", "1"),
    ]


def test_quoted_newlines_join_lines_but_unmatched_quotes_do_not(spark, tmp_path):
    content = 'id,name\r\n1,"two\r\n\r\n""lines"""\r\n2,5" nail\r\n3,fine\r\n4,6" nail\r\n5,"open'
    (tmp_path / "products.csv").write_bytes(content.encode())
    assert sorted_rows(
        read_export_folder(spark, str(tmp_path)).select("line_no", "line_text")
    ) == [
        (1, "id,name"),
        (2, '1,"two\r\n\r\n""lines"""'),
        (5, '2,5" nail'),
        (6, "3,fine"),
        (7, '4,6" nail'),
        (8, '5,"open'),
    ]


def read_landed_lines(spark, export_dir, **options):
    lines_df = read_export_folder(spark, str(export_dir), **options)
    return sorted_rows(lines_df.select("file_id", "line_no", "line_text"))


def test_unmatched_quote_affects_only_its_line_and_field_length_is_unlimited(
    spark, tmp_path
):
    records = [
        "id,slug,name",
        '1,a,5" nail',
        '2,b,"open',
        '3,c,"two\nlines"',
        '4,d,"x\n","y\nz"',
    ]
    records += ['5,e,"' + "6,f,not a record\n" * 20_000 + '"', "7,g,last"]
    (tmp_path / "categories.csv").write_text("\n".join(records))
    assert [text for _, _, text in read_landed_lines(spark, tmp_path)] == records
    single_line_rows = read_landed_lines(spark, tmp_path, multiline=False)
    assert [text for _, _, text in single_line_rows] == "\n".join(records).split("\n")


def reference_join_lines(lines):
    start = 0
    while start < len(lines):
        stop = start + 1
        while stop < len(lines) and reference_split_line(
            "\n".join(lines[start:stop]) + '"'
        ):
            stop += 1
        if not reference_split_line("\n".join(lines[start:stop])):
            stop = start + 1
        yield start + 1, "\n".join(lines[start:stop])
        start = stop


@pytest.mark.usefixtures("like_a_cluster")
def test_record_splitting_matches_reference_parser(spark, tmp_path):
    # Synthetic test files, deliberately malformed.
    rng, expected = random.Random(3), []
    for file_id, tokens in enumerate(
        [['"', '""', ",", ',"', '",', "a"], ['"', "", ","]], 1
    ):
        lines = ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(3000)]
        (tmp_path / f"users-{file_id}.csv").write_text("\n".join(lines) + "\n")
        expected += [(file_id, *record) for record in reference_join_lines(lines)]
    assert read_landed_lines(spark, tmp_path) == expected


def test_loads_nested_and_compressed_files_and_logs_ignored_files(
    spark, tmp_path, caplog
):
    export_dir = tmp_path / "export_no=9" / "products"
    table_by_file = {
        "orders.csv": "orders",
        "orders-2.csv.gz": "orders",
        "orders/month=1/part [0].CSV.bz2": "orders",
        "today/users.csv": "users",
        **dict.fromkeys(
            ["product_details.csv", "rates.csv", "users_old.csv", "orders/notes.txt"]
        ),
    }
    for name in table_by_file:
        compress = {"gz": gzip.compress, "bz2": bz2.compress}.get(
            name.split(".")[-1], bytes
        )
        (export_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (export_dir / name).write_bytes(compress(name.encode()))
    lines_df = read_export_folder(spark, str(export_dir)).select(
        "line_text", "table_name", "export_no"
    )
    assert sorted_rows(lines_df) == sorted(
        (name, table, 1) for name, table in table_by_file.items() if table
    )
    assert all(
        (f"{name} is ignored" in caplog.text) == (not table)
        for name, table in table_by_file.items()
    )

    (export_dir / "orders-3.csv.zip").write_bytes(b"PK")
    with pytest.raises(ExportRefusedError, match="orders-3.csv.zip"):
        read_export_folder(spark, str(export_dir))


def test_newest_only_skips_older_exports(spark, tmp_path):
    # The older export is a synthetic test file, deliberately corrupt.
    for export_no, name in ((9, "users.csv.gz"), (10, "users.csv")):
        (tmp_path / f"export_no={export_no}").mkdir()
        (tmp_path / f"export_no={export_no}" / name).write_text("plain text")
    assert read_landed_lines(spark, tmp_path, newest_only=True) == [
        (1, 1, "plain text")
    ]


def test_csv_roundtrip_preserves_arbitrary_text(spark, tmp_path):
    # Synthetic test names that exercise CSV edge cases.
    rng = random.Random(2)
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "\0",
        "#",
        "﻿",
        " ",
        "🙂",
        "a",
    ]
    names = ["", "NULL", '""', "\\N", *tokens]
    names += ["".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(3000)]
    users = [
        (n, name, f"{name}{n}", name[:2], "0001-01-01") for n, name in enumerate(names)
    ]
    orders = [
        (-(2**63), 2**63 - 1, "1582-10-10", "-9999999999.99"),
        (1, 1, "9999-12-31", 0),
    ]
    data_dir = write_shop(tmp_path / "data", users=users, orders=orders)
    target_dir = str(tmp_path / "target")

    report = {
        name: stats
        for name, *stats in rows(warehouse_csv_roundtrip(spark, data_dir, target_dir))
    }
    for name in ("users", "orders"):
        reloaded_df = Warehouse(spark, target_dir).read(name)
        original_df = Shop(spark, data_dir).table(name)
        assert (
            reloaded_df.toArrow()
            .sort_by("id")
            .equals(original_df.toArrow().sort_by("id"))
        )
    assert report["users"] == [len(names), 0, sum(map(len, names))]
    assert report["products"] == [0, 0, 0]

    [unload_dir] = (tmp_path / "target").glob("unload-*")
    loaded_users_df = typed_rows(
        checked_records(read_export_folder(spark, str(unload_dir))), USERS
    )
    assert sorted_rows(loaded_users_df.drop("created_at")) == [
        user[:4] for user in users
    ]


@pytest.mark.parametrize(
    "content", ["id,slug,name\nx,a,b", "id,slug,name\n1,a", "id,slug\n1,a"]
)
def test_malformed_unloaded_file_raises(spark, tmp_path, content):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises(
        Exception, match="invalid value|MALFORMED|FAILED_READ|UNRESOLVED_COLUMN"
    ):
        read_unloaded_table(spark, str(tmp_path), CATEGORIES).collect()
