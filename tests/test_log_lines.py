"""Raw log files: parsing and auditing against Python's own CSV reader."""

from __future__ import annotations

import csv

from viewrank.sources import log_lines

# Made-up log files: a byte-order mark, carriage returns, swapped columns,
# quoted fields, truncated and over-long lines, blank and repeated lines.
FILES = {
    "logs/2024-01-01/0000.csv": [
        "\ufeffsession_id,url,timestamp,partition",
        "s1,https://shop.test/A1,1704067200000,2024-01-01",
        "s1,https://shop.test/A1,1704067200000,2024-01-01",
        "",
        's2,"https://shop.test/B1?q=a,b",1704067201000,2024-01-01',
        's3,"say ""hi""", 17 ,2024-01-01',
        "s4,https://shop.test/C1,1704067202000",
        "s5,https://shop.test/C1,1704067202000,2024-01-01,web",
        ",,,",
    ],
    "logs/2024-01-02/0000.csv": [
        "url,session_id,timestamp,partition\r",
        "https://shop.test/A2,s9,1.5e12,2024-01-02\r",
        "https://shop.test/A2,s9,x,not-a-day\r",
        "\r",
        '"unclosed,s9,1,2024-01-02\r',
    ],
    "logs/2024-01-03/0000.csv": [
        "session_id,url,timestamp",
        "s1,https://shop.test/A1,1",
    ],
}


def frame(spark):
    rows = [(f, i + 1, line) for f, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def brute_force():
    good = []
    for name, lines in FILES.items():
        text = [ln[:-1] if ln.endswith("\r") else ln for ln in lines]
        header = text[0].lstrip("\ufeff").split(",")
        header_ok = sorted(header) == sorted(log_lines.LOG_COLUMNS)
        for no, ln in enumerate(text[1:], start=2):
            if ln == "" or not header_ok:
                continue
            try:
                fields = next(csv.reader([ln], strict=True))
            except csv.Error:
                continue
            if len(fields) != 4 or ln.count('"') % 2:
                continue
            rec = dict(zip(header, [f if f != "" else None for f in fields]))
            ts = rec["timestamp"].strip() if rec["timestamp"] else None
            ts = int(ts) if ts and ts.lstrip("-").isdigit() else None
            day = rec["partition"]
            day = day if day and len(day) == 10 and day[4] == "-" else None
            good.append((name, no, rec["session_id"], rec["url"], ts, day))
    return sorted(good, key=repr)


def test_parse_matches_python_csv(spark):
    parsed = log_lines.parse_log_lines(frame(spark))
    got = log_lines.good_views(parsed).collect()
    got = sorted(
        ((r[0], r[1], r[2], r[3], r[4], r[5].isoformat() if r[5] else None) for r in got), key=repr
    )
    assert got == brute_force()
    reasons = {(r["file"], r["line_no"]): r["reason"] for r in parsed.filter("status = 'quarantined'").collect()}
    assert reasons[("logs/2024-01-01/0000.csv", 7)] == "field_count"
    assert reasons[("logs/2024-01-03/0000.csv", 2)] == "bad_header"


def test_audit_counts(spark):
    audit = {r["file"]: r for r in log_lines.audit_log_files(frame(spark)).collect()}
    first = audit["logs/2024-01-01/0000.csv"]
    assert first["header"] == "session_id,url,timestamp,partition" and first["has_bom"] and not first["has_cr"]
    assert (first["data_lines"], first["malformed"], first["blank"], first["repeated"]) == (7, 2, 1, 1)
    second = audit["logs/2024-01-02/0000.csv"]
    assert second["has_cr"] and not second["has_bom"]
    assert (second["data_lines"], second["malformed"], second["blank"], second["repeated"]) == (3, 1, 1, 0)


def test_one_file_is_read_in_many_ranges(spark, tmp_path):
    # Made-up lines of very different lengths, so ranges end inside lines and some hold none.
    files = {
        "a/0000.csv": ["session_id,url,timestamp,partition", *(f"s{i},{'u' * (i * 37 % 900)},{i},2024-01-01" for i in range(3000)), ""],
        "b/0000.csv": ["url,session_id,timestamp,partition\r", "", "x,y,1,2024-01-02\r", "", "last"],
        "b/one.csv": ["only a header"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines) + ("" if name == "b/0000.csv" else "\n"), newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        read = log_lines.read_log_lines(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {name: [] for name in files}
    for row in read.orderBy("line_no").collect():
        got["/".join(row["file"].split("/")[-2:])].append((row["line_no"], row["line"]))
    assert got == {name: list(enumerate(lines, 1)) for name, lines in files.items()}
    assert log_lines.good_views(log_lines.parse_log_lines(read)).count() == 3001
