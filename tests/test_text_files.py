import datetime as dt

from pyspark.sql import types as T

from sparkmine.sources.text_files import read_csv_lines, read_json_lines, split_faulty

ITEMS = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType()), T.StructField("price", T.DoubleType()), T.StructField("at", T.TimestampType())])


def test_json_lines(spark, tmp_path):
    # Made-up lines: three sound ones and five with deliberate faults.
    lines = [
        '{"name": "a, \\"b\\"\\r\\n ü ", "n": 3, "price": 4.0, "at": "2021-03-04 05:06:07.000008"}',
        '{"name": null, "n": null, "price": 5, "at": null, "more": 1}',
        "{}",
        '{"name": "cut off", "n": 3, "pri',
        '{"name": "text", "n": 3, "price": "n/a"}',
        '{"name": "part", "n": 3.5}',
        "[1, 2]",
        '{"name": "time", "at": "soon"}',
    ]
    (tmp_path / "a.jsonl").write_bytes("\n".join(lines[:4]).encode())
    (tmp_path / "b.jsonl").write_bytes("\n".join([*lines[4:], ""]).encode())
    rows = read_json_lines(spark, f"{tmp_path}/*.jsonl", ITEMS)
    got = {r.line: (r.reason, r.name, r.n, r.price, r["at"]) for r in rows.where("reason is not null").collect()}
    none = (None,) * 4
    assert got == {line: (reason, *none) for line, reason in zip(lines[3:], ["not_json", "bad_value", "bad_value", "not_json", "bad_value"])}
    sound = split_faulty(rows, str(tmp_path / "faulty"))
    assert {tuple(r) for r in sound.collect()} == {('a, "b"\r\n ü ', 3, 4.0, dt.datetime(2021, 3, 4, 5, 6, 7, 8)), (None, None, 5.0, None), none}
    assert {r.line for r in spark.read.parquet(str(tmp_path / "faulty")).collect()} == set(lines[3:])


def test_csv_lines(spark, tmp_path):
    # Made-up lines with quoted commas and quotes, an empty field, short and long lines and bad numbers.
    header = '"name","n","price","at"'
    sound = ['" a, ""b"" ","03","1.5","2021-03-04 05:06:07"', ',"4","2",', '"","-5","2",']
    faulty = {'"short","1","2"': "bad_length", '"long","1","2","2021-03-04 05:06:07","5"': "bad_length", '"word","returned, -1","2",': "bad_number", '"part","1.5","2",': "bad_number", '"space"," 1","2",': "bad_number"}
    (tmp_path / "a.csv").write_text("\n".join([header, *sound, *list(faulty)[:2]]) + "\n")
    (tmp_path / "b.csv").write_text("\n".join([header, *list(faulty)[2:]]) + "\n")
    rows = read_csv_lines(spark, f"{tmp_path}/*.csv", ITEMS)
    assert {r.line: r.reason for r in rows.where("reason is not null").collect()} == faulty
    assert rows.where("reason is null").count() == 3 and rows.select("n").where("n is null").count() == 5
    got = {tuple(r)[:3] for r in rows.where("reason is null").collect()}
    assert got == {(' a, "b" ', 3, 1.5), (None, 4, 2.0), ("", -5, 2.0)}
