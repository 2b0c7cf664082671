"""Text-file folders read back exactly: CRLF, quoted headers, reordered columns, split files."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from restwave.config import CARDIAC
from restwave.sources.files import read_event_folder, read_frame_folder, read_main_design, read_pilot_design
from restwave.sources.frames import FRAME_VALUES


def _latest(base, table, value_cols):
    con = duckdb.connect()
    cols = ", ".join(value_cols)
    return con.execute(
        f"SELECT file_name, line_no, {cols} FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY file_name, line_no ORDER BY landed_at DESC) rn FROM '{base}/{table}.parquet') "
        f"WHERE rn = 1 ORDER BY file_name, line_no"
    ).fetchall()


def test_event_folder_round_trip(spark, small_dir, scratch):
    rows = _latest(small_dir, "heartbeats", ["cardiac"])
    files = {}
    for name, line, value in rows:
        files.setdefault(name, []).append((line, value))
    chosen = sorted(files, key=lambda n: -len(files[n]))[:4]
    folder = os.path.join(scratch, "ppg")
    os.makedirs(folder)
    for name in chosen:
        lines = sorted(files[name])
        body = '"cardiac"\r\n' + "".join(("" if v is None else str(v)) + "\r\n" for _, v in lines)
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(body)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_event_folder(spark, folder, CARDIAC).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = sorted((r["file_name"], r["line_no"], r["cardiac"]) for r in got)
    want = sorted((n, line, v) for n in chosen for line, v in files[n])
    assert got == want
    assert all(r is not None for r in got)


def test_frame_folder_matches_columns_by_name(spark, small_dir, scratch):
    rows = _latest(small_dir, "confound_frames", FRAME_VALUES)
    files = {}
    for r in rows:
        files.setdefault(r[0], []).append(r[1:])
    chosen = sorted(files)[:3]
    folder = os.path.join(scratch, "frames")
    os.makedirs(folder)
    orders = [FRAME_VALUES, list(reversed(FRAME_VALUES)), ["extra"] + [c.upper() for c in FRAME_VALUES]]
    for name, header in zip(chosen, orders):
        lines = sorted(files[name])
        out = ["\t".join(header)]
        for line in lines:
            values = dict(zip(FRAME_VALUES, line[1:]))
            values["extra"] = "x"
            out.append("\t".join("n/a" if values.get(h.lower()) is None else str(values[h.lower()]) for h in header))
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("\r\n".join(out) + "\r\n")
    got = read_frame_folder(spark, folder).collect()
    by_key = {(r["file_name"], r["line_no"]): r for r in got}
    assert len(by_key) == sum(len(files[n]) for n in chosen)
    for name in chosen:
        for line in files[name]:
            r = by_key[(name, line[0])]
            for col, want in zip(FRAME_VALUES, line[1:]):
                if col == "framewise_displacement":
                    assert r[col] == ("n/a" if want is None else want)
                elif want is None:
                    assert r[col] is None
                else:
                    assert abs(r[col] - want) < 1e-9


def test_design_lists(spark, scratch):
    # made-up design lists for the test, in the two delivered formats
    pilot = os.path.join(scratch, "pilot.csv")
    with open(pilot, "w", newline="") as fh:
        fh.write("id;order_1fullsleepfirst_2sleepdeprivedfirst\r\n8001;1\r\n8002;2\r\n8003;\r\n")
    main = os.path.join(scratch, "main.csv")
    with open(main, "w", newline="") as fh:
        fh.write('"id","first_condition"\r\n"SLB_001","fullsleep"\r\n"SLB_002","sleepdeprived"\r\n')
    p = sorted(tuple(r) for r in read_pilot_design(spark, pilot).collect())
    assert p == [(8001, 1), (8002, 2), (8003, None)]
    m = sorted(tuple(r) for r in read_main_design(spark, main).collect())
    assert m == [("SLB_001", "fullsleep"), ("SLB_002", "sleepdeprived")]
    assert read_pilot_design(spark, pilot).where(F.col("id") == 8001).count() == 1
