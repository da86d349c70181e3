"""Tests for JSON document decoding, file loading, streaming ingestion and field profiling."""

import json
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from tests import plain_decoding
from tests.building import NOON, at, event, create_df, make_product
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    collect_dicts,
    collect_tuples,
)
from tillhouse.documents import queries
from tillhouse.documents.decoding import decode
from tillhouse.documents.screening import RAW_QUARANTINE
from tillhouse.plans.json_load import load_export_folder, load_json_files
from tillhouse.plans.queries import json_files_to_staging
from tillhouse.quality.queries import document_schema_drift
from tillhouse.schemas import (
    BOOLEAN,
    COLLECTIONS,
    EVENTS,
    ORDERS,
    PRODUCTS,
    RAW_DOCUMENT_SCHEMA,
    USERS,
    schema,
)
from tillhouse.sources.json_files import export_documents, read_exported_documents
from tillhouse.sources.tables import Table
from tillhouse.sql_text import load_sql
from tillhouse.streaming.queries import stream_ingest
from tillhouse.warehouse.staging import Staging
from tillhouse.warehouse.store import Warehouse

# Synthetic test data: JSON values of every type and deliberately malformed bodies.
EDGE_CASE_VALUES = r"""
    30 30.0 30.5 3e1 1.5e9 -0 0 1 1.0 2 2147483647 2147483648 -2147483648 1e300 1739449274 1739449274.5 -86400
    30.0000000000000000001 99999999999999999999999999999999999999999 253402300800 true false null [] [1] {} {"a":1}
    "30" "30.0" "30.5" "-7" "+7" "007" "3e1" "9,50" ".5" "5." "" "x" "NaN" "30\n" "\u0663" "1" "0" "1.0" "2"
    "TRUE" "Yes" "on" "OFF" "t" "N" "maybe" "caf\u00e9\ud83d\ude00" "1739449274" "2026-01-05" "2026-01-05T10:00Z"
    "2026-01-05T10:00:00" "2026-01-05\u002010:00:00.5" "2026-01-05T10:00:00.123456789Z" "2026-01-05T10:00:00+05:30"
    "2026-01-05T10:00:00-23:00" "2026-01-05T10:00:00+24:00" "2026-01-05T10:00:00+0530" "2026-02-30T10:00:00Z"
    "2024-02-29T23:59:59Z" "2026-01-05T25:00:00Z" "2026-01-05T10:00:60Z" "0000-01-01T00:00:00Z" "2026-01-05t10:00:00z"
    [{"product_id":"p","quantity":"2","price":1,"total":"2.0"}] [null,3,[],{"quantity":1.5}] "[]"
""".split()
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "null",
    "12",
    "{}",
    '[{"user_id": "u"}]',
    '{"user_id": "u"',
    '{"user_id": "u"} trailing',
    '{"user_id": "u"}{"user_id": "v"}',
    '{"user_id": "u"}, 1',
    '{"user_id": "u"}]',
    '{"user_id": "u"}]}',
    '{"user_id": "u"}, {"age": 1}',
    '{"user_id": "u", "age": 30, "age": 30}',
    '{"user_id": "u", "app": {"v": 1, "v": 2}, "age": 30}',
    '{"user_id": "a \\"quoted\\" \\\\", "_seal": 1, "note": "{[", "age": "30"}',
    '{"user_id": "u", "note": ' + "7" * 1200 + "}",
    '"text"',
    '""',
    "[]",
    '{"user_id": "u", "app": {"a": 1 "b": 2}, "age": 30}',
    '{"user_id": "u", "app": [1, }, "age": 30}',
    '{"user_id": "bad \\x escape", "age": 30}',
    '{"user_id": "raw\ttab", "age": 30}',
    '{"user_id": "u", "age": 030}',
    '{"user_id": "u",}',
    "{'user_id': 'u'}",
    '{"user_id": "u", "age": NaN}',
    '{"User_Id": "u", "app": {"user_id": "v"}}',
    '\n {"user\\u005fid" :\r\n\t"u", "": 1} \n',
]


@pytest.fixture(scope="module")
def raw(data_dir) -> list[dict]:
    """Return the raw sample documents, edge cases for each collection and a document from an unknown collection."""
    rows = pq.read_table(f"{data_dir}/shop_documents.parquet").to_pylist()
    for collection in COLLECTIONS:
        generated_bodies = [
            "{"
            + ",".join(f'"{name}":{value}' for name in collection.fields.names)
            + "}"
            for value in EDGE_CASE_VALUES
        ]
        for body in generated_bodies + EDGE_CASE_BODIES:
            rows.append(
                {
                    "doc_seq": -len(rows),
                    "arrived_at": NOON,
                    "collection": collection.name,
                    "body": body,
                }
            )
    return [
        *rows,
        {"doc_seq": 0, "arrived_at": NOON, "collection": "Users" * 60, "body": "{}"},
    ]


@pytest.fixture(scope="module")
def raw_dir(raw, tmp_path_factory) -> str:
    """Write the raw documents and the four typed tables produced by the Python reference decoder to Parquet."""
    folder = tmp_path_factory.mktemp("raw")
    pq.write_table(
        pa.Table.from_pylist(raw, to_arrow_schema(RAW_DOCUMENT_SCHEMA)),
        folder / "shop_documents.parquet",
    )
    for collection in COLLECTIONS:
        raw_rows = [row for row in raw if row["collection"] == collection.name]
        decoded_rows = [
            row | plain_decoding.decode(row["body"], collection) for row in raw_rows
        ]
        arrow_schema = to_arrow_schema(schema(collection.schema, decoded=BOOLEAN))
        pq.write_table(
            pa.Table.from_pylist(decoded_rows, arrow_schema),
            folder / f"shop_{collection.name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize(
    ("query", "collection"),
    [
        (queries.decode_user_documents, USERS),
        (queries.decode_product_documents, PRODUCTS),
        (queries.decode_order_documents, ORDERS),
        (queries.decode_event_documents, EVENTS),
    ],
)
def test_decoding_matches_python_reference(spark, raw_dir, query, collection):
    expected = pq.read_table(f"{raw_dir}/shop_{collection.name}.parquet").drop_columns(
        "arrived_at"
    )
    assert_same_rows(query(spark, raw_dir).toArrow(), expected)


def test_decoding_fuzzed_bodies_matches_python_reference(spark, raw):
    # Synthetic test data: order bodies with one character deleted, inserted or replaced.
    rng, fuzzed_bodies = random.Random(5), []
    bodies = [
        row["body"]
        for row in raw
        if row["collection"] == ORDERS.name and row["doc_seq"] > 0 and row["body"]
    ]
    for body in rng.choices(bodies, k=20_000):
        position = rng.randrange(len(body))
        fuzzed_bodies.append(
            body[:position]
            + rng.choice(["", *'{}[]",:.-\\ 0e'])
            + body[position + rng.randrange(2) :]
        )
    for row in collect_dicts(
        decode(
            create_df(spark, "body string", zip(fuzzed_bodies)).repartition(8), ORDERS
        )
    ):
        assert row == {"body": row["body"]} | plain_decoding.decode(row["body"], ORDERS)


def test_decode_coerces_compatible_types_and_rejects_others(spark):
    body = '{"user_id": 12, "age": "30", "is_active": "on", "created_at": "2026-01-05T10:00:00+02:00"}'
    (row,) = collect_dicts(decode(create_df(spark, "body string", [(body,)]), USERS))
    assert (row["user_id"], row["age"], row["is_active"], row["decoded"]) == (
        None,
        30,
        True,
        False,
    )
    assert row["created_at"] == at("2026-01-05 08:00")


def test_decode_ignores_deeply_nested_unknown_field(spark):
    body = '{"app": ' + "[" * 5000 + "]" * 5000 + ', "age": 30}'
    assert collect_tuples(
        decode(create_df(spark, "body string", [(body,)]), USERS), "age"
    ) == [(30,)]


def test_field_profile_matches_python_reference(spark, raw, raw_dir):
    arrival_times = defaultdict(list)
    for row in {row["doc_seq"]: row for row in raw}.values():
        parsed = plain_decoding.parse(row["body"])
        field_types = (
            {"": "unreadable"}
            if parsed is None
            else {k: plain_decoding.TYPE_NAMES[type(v)] for k, v in parsed.items()}
        )
        for field, json_type in field_types.items():
            arrival_times[row["collection"], field, json_type].append(row["arrived_at"])
    expected = sorted(
        (*key, len(times), min(times), max(times))
        for key, times in arrival_times.items()
    )
    assert collect_tuples(document_schema_drift(spark, raw_dir)) == expected


def test_file_load_accounts_for_every_document(spark, raw_dir):
    database, expected = connect_duckdb(raw_dir), []
    for name in sorted(collection.name for collection in COLLECTIONS):
        outcomes = (
            database.sql(load_sql(f"checked_{name}"))
            .select("decoded, errors = ''")
            .fetchall()
        )
        database.sql(
            f"CREATE OR REPLACE VIEW shop_{name} AS FROM '{raw_dir}/shop_{name}.parquet' WHERE decoded"
        )
        staged_count = len(database.sql(load_sql(f"staged_{name}")))
        invalid_count = outcomes.count((True, False))
        valid_count = outcomes.count((True, True))
        expected.append(
            (
                name,
                len(outcomes),
                len(outcomes) - invalid_count - valid_count,
                invalid_count,
                valid_count,
                staged_count,
            )
        )
    assert collect_tuples(json_files_to_staging(spark, raw_dir)) == expected


def test_empty_export_reports_zero_counts(spark, empty_dir):
    assert [
        row[1:] for row in collect_tuples(json_files_to_staging(spark, empty_dir))
    ] == [(0, 0, 0, 0, 0)] * 4


def test_stream_routes_every_document_to_one_output(spark, raw_dir):
    database = connect_duckdb(raw_dir)
    accepted_sql = " UNION ".join(
        f"SELECT doc_seq FROM ({load_sql(f'checked_{c.name}')}) WHERE decoded AND errors = ''"
        for c in COLLECTIONS
    )
    expected = database.sql(
        f"""SELECT collection, arrived_at::DATE AS arrival_date,
            count(a.doc_seq) AS accepted, count(*) - count(a.doc_seq) AS quarantined
        FROM shop_documents d LEFT JOIN ({accepted_sql}) a ON a.doc_seq = d.doc_seq GROUP BY ALL"""
    )
    assert_same_rows(stream_ingest(spark, raw_dir).toArrow(), expected.to_arrow_table())


def test_export_round_trip_preserves_bodies(spark, raw, tmp_path):
    documents_df = create_df(spark, RAW_DOCUMENT_SCHEMA, raw)
    export_documents(documents_df, f"{tmp_path}/files")
    reloaded_df = read_exported_documents(spark, f"{tmp_path}/files")
    assert collect_tuples(reloaded_df, *RAW_DOCUMENT_SCHEMA.names) == collect_tuples(
        create_df(spark, RAW_DOCUMENT_SCHEMA, raw[:-1])
    )


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    folder = tmp_path / "files" / "collection=users"
    folder.mkdir(parents=True)
    # Synthetic test data: a non-JSON line and an envelope whose body is missing its fields.
    (folder / "part.json").write_text(
        'export interrupted\n{"doc_seq": 1, "body": "{}"}\n'
    )
    report_df = load_json_files(spark, f"{tmp_path}/files", f"{tmp_path}/staging", NOON)
    assert collect_tuples(report_df.where(col("documents") > 0)) == [
        ("users", 2, 2, 0, 0, 0)
    ]
    quarantine_df = Table(spark, f"{tmp_path}/staging", RAW_QUARANTINE).read()
    assert collect_tuples(quarantine_df, "body", "outcome") == [
        ("export interrupted", "undecodable"),
        ("{}", "undecodable"),
    ]


def test_mongodb_dump_is_merged_in_object_id_order(spark, tmp_path):
    folder = tmp_path / "files" / "collection=products"
    folder.mkdir(parents=True)
    # Synthetic test data: two versions of the same product, newest first.
    versions = [
        ("69b54dc0aaaaaaaaaa000002", "7", "15"),
        ("69b54dc0aaaaaaaaaa000001", "9", "14"),
    ]
    documents = [
        make_product(
            _id={"$oid": oid},
            stock={"$numberLong": stock},
            created_at={"$date": f"2026-03-{day}T12:00:00Z"},
        )
        for oid, stock, day in versions
    ]
    (folder / "part.json").write_text("\n".join(map(json.dumps, documents)))
    assert collect_tuples(
        read_exported_documents(spark, f"{tmp_path}/files"), "arrived_at"
    ) == [(NOON,), (NOON,)]
    load_json_files(spark, f"{tmp_path}/files", f"{tmp_path}/staging", NOON)
    assert collect_tuples(
        Staging(spark, f"{tmp_path}/staging").products.read(), "stock", "created_at"
    ) == [(7, NOON)]


def write_json_lines(path, documents: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(json.dumps(document, default=str) + "\n" for document in documents)
    )


def test_lines_without_ids_are_numbered_per_file_across_partitions(
    spark, tmp_path, settings
):
    write_json_lines(
        tmp_path / "files" / "products" / "a.json",
        [make_product(stock=stock) for stock in range(500)],
    )
    write_json_lines(tmp_path / "files" / "reviews" / "a.json", [make_product()])
    with settings({"spark.sql.files.maxPartitionBytes": "9k"}):
        raw_rows = collect_tuples(
            read_exported_documents(spark, f"{tmp_path}/files"), "doc_seq", "body"
        )
    assert [(doc_seq, json.loads(body)["stock"]) for doc_seq, body in raw_rows] == list(
        enumerate(range(500), 1)
    )
    report_df = load_json_files(spark, f"{tmp_path}/files", f"{tmp_path}/staging", NOON)
    assert collect_tuples(report_df.where(col("documents") > 0)) == [
        ("products", 500, 0, 0, 500, 1)
    ]
    assert collect_tuples(
        Staging(spark, f"{tmp_path}/staging").products.read(), "stock"
    ) == [(499,)]


def test_late_export_file_is_loaded_once_and_merged_in_filename_order(spark, tmp_path):
    export_dir = tmp_path / "export"
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    write_json_lines(
        export_dir / "products" / "m.json",
        [make_product(stock=1), make_product(stock=2), {"broken": True}],
    )
    write_json_lines(export_dir / "events" / "m.json", [event(page="/m")])
    load_export_folder(str(export_dir), warehouse, NOON)
    earlier_versions = [
        make_product(stock=stock, created_at=at("2025-01-01")) for stock in (7, 8, 9)
    ]
    write_json_lines(export_dir / "products" / "a.json", earlier_versions)
    write_json_lines(
        export_dir / "events" / "a.json", [event("other"), event(page="/a")]
    )
    counts = dict(
        collect_tuples(load_export_folder(str(export_dir), warehouse, at("2026-03-15")))
    )

    assert (counts["products"], counts["events"]) == (3, 2)
    assert collect_tuples(warehouse.staging.products.read(), "stock", "created_at") == [
        (2, at("2025-01-01"))
    ]
    assert collect_tuples(warehouse.staging.events.read(), "event_id", "page") == [
        ("e1", "/a"),
        ("other", "/"),
    ]
    assert collect_tuples(warehouse.raw_quarantine.read(), "body") == [
        ('{"broken": true}',)
    ]


def test_missing_export_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no export"):
        load_json_files(spark, f"{tmp_path}/nothing", f"{tmp_path}/staging", NOON)
