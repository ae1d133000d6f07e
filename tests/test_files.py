import datetime
import json

from shoplake import schemas
from shoplake.sources import files
from shoplake.sources.tables import read_path


def test_json_lines_and_documents(spark, tmp_path):
    # Made-up user documents for the test.
    users = [{"id": 1, "name": "Ája", "birth_number": "850101/1234", "jobs": ["Kuchař"]},
             {"id": 2, "name": "Bob", "birth_number": "9001011234", "city": "Brno"}]
    lines = tmp_path / "lines"
    lines.mkdir()
    (lines / "part.json").write_text("\n".join(json.dumps(u, ensure_ascii=False) for u in users), encoding="utf-8")
    docs = tmp_path / "docs"
    docs.mkdir()
    for u in users:
        (docs / f"{u['id']}.json").write_text(json.dumps(u, indent=2, ensure_ascii=False), encoding="utf-8")
    a = files.read_json(spark, str(lines), schemas.USERS)
    b = files.read_json(spark, str(docs), schemas.USERS, multi_line=True)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    assert {r.name for r in a.collect()} == {"Ája", "Bob"}


def test_inference_with_hint_and_saved_schema(spark, tmp_path):
    # Made-up documents whose birth numbers are all digits.
    path = tmp_path / "users"
    path.mkdir()
    (path / "a.json").write_text("\n".join(json.dumps({"id": i, "birth_number": 8501011234 + i, "jobs": ["x"]})
                                           for i in range(3)))
    inferred = files.infer_json_schema(spark, str(path))
    hinted = files.infer_json_schema(spark, str(path), hints={"birth_number": "string"})
    types = {r.field: r.data_type for r in files.schema_table(spark, hinted).collect()}
    assert inferred["birth_number"].dataType.simpleString() == "bigint"
    assert types == {"birth_number": "string", "id": "bigint", "jobs": "array<string>"}
    saved = str(tmp_path / "schema.json")
    files.save_schema(spark, hinted, saved)
    assert files.load_schema(spark, saved) == hinted


def test_csv_round_trip_keeps_nulls_and_microseconds(spark, tmp_path):
    rows = [(1, 10, datetime.datetime(2020, 1, 2, 3, 4, 5, 123456), 99.0), (2, None, None, None)]
    df = spark.createDataFrame(rows, schemas.ORDERS)
    out = str(tmp_path / "orders_csv")
    files.write_csv(df, out)
    back = files.read_csv(spark, out, schemas.ORDERS)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    # Read in place without options, each whole line is one column and every
    # part file's header line is a row.
    assert read_path(spark, out, "csv").where("_c0 NOT LIKE 'orderId|%'").count() == 2


def test_read_path_parquet(spark, sf001):
    assert read_path(spark, f"{sf001}/vip_users.parquet").count() == \
        spark.read.parquet(f"{sf001}/vip_users.parquet").count()


def test_table_paths_resolve_files_and_folders(spark, sf001, tmp_path):
    from shoplake.sources.tables import table_path
    from shoplake.streaming.runner import stream_source_path
    assert table_path(sf001, "vip_users", spark).endswith("/vip_users.parquet")
    folder = tmp_path / "tables"
    spark.read.parquet(f"{sf001}/vip_users.parquet").write.parquet(str(folder / "vip_users"))
    assert table_path(str(folder), "vip_users", spark) == f"{folder}/vip_users"
    single = f"{sf001}/vip_users.parquet"
    assert stream_source_path(single, spark) == single[:-1] + "[t]"
    assert stream_source_path(f"{folder}/vip_users", spark) == f"{folder}/vip_users"
