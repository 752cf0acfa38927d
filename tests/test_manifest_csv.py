from fundusflow.plans import grading
from fundusflow.sources import manifest as mf

# Made-up manifest files in three layouts, with lines that cannot be read.
FILES = {
    "full.csv": "id_code,diagnosis,source_file,graded_at,delivered_at\n"
                "000000000012,1,a.csv,2026-01-02 03:04:05.000006,2026-01-03 00:00:00\n"
                "000000000013,two,a.csv,,\n"
                "000000000014,3,a.csv,yesterday,\n"
                "000000000015,3\n",
    "with space/turned.csv": 'delivered_at,diagnosis,id_code\n2026-01-04 00:00:00,2," 000000000012.PNG"\n,4,000000000016\n',
    "with space/plain.csv": "id_code,diagnosis\n000000000017,0\n000000000018,0,1\n000000000019,\n",
}


def test_headers_name_columns_and_unreadable_lines_are_rejected_whole(spark, tmp_path):
    (tmp_path / "in" / "with space").mkdir(parents=True)
    for name, text in FILES.items():
        (tmp_path / "in" / name).write_text(text)
    rows, unread = mf.read_manifest_csv(spark, str(tmp_path / "in" / "*"))
    assert {(r["id_code"], r["diagnosis"]) for r in rows.collect()} == {
        ("000000000012", 1), (" 000000000012.PNG", 2), ("000000000016", 4), ("000000000017", 0), ("000000000019", None)}
    assert {r["line"] for r in unread.collect()} == {
        "000000000013,two,a.csv,,", "000000000014,3,a.csv,yesterday,", "000000000015,3", "000000000018,0,1"}
    out = str(tmp_path / "out")
    current = {r["id_code"]: r for r in grading.ingest_manifest_csv(spark, str(tmp_path / "in" / "*"), out).collect()}
    assert {i: r["diagnosis"] for i, r in current.items()} == {"000000000012": 1, "000000000016": 4, "000000000017": 0}
    assert current["000000000012"]["graded_at"].microsecond == 6
    assert spark.read.parquet(f"{out}/rejected_lines").count() == 4
