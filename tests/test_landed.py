"""Parsing and validation of landed text lines."""

from __future__ import annotations

import datetime as dt

from runlife.plans import jobs

T = dt.datetime(2025, 3, 1)
GOOD = ["7", "12"] + ["-0.0007", "4.7060e+01", "100.0"] + ["518.67"] * 20 + ["NaN"]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, landed_at timestamp_ntz")


def test_remaining_life_from_text_files(spark, scratch_dir):
    # Made-up readings: a train engine, a labelled and an unlabelled test engine, and an impossible cycle.
    rest = " ".join(["1.5"] * 24)
    files = {
        "train_F01_a.txt": [f"1 {c} {rest}" for c in (1, 2, 5)],
        "test_F01_a.txt": [f"1 3 {rest}", f"2 4 {rest}", f"1 1 {rest}", f"1 {10**30} {rest}"],
        "rul_F01_a.txt": ["7 "],
    }
    for name, lines in files.items():
        with open(f"{scratch_dir}/{name}", "w") as file:
            file.write("\n".join(lines) + "\n")
    rows = jobs.text_folder_rul(spark, scratch_dir, f"{scratch_dir}/out").collect()
    assert sorted((r.file_name[:5], r.unit_no, r.cycle, r.rul) for r in rows if r.rul is not None) == [
        ("test_", 1, 1, 9), ("test_", 1, 3, 7), ("train", 1, 1, 4), ("train", 1, 2, 3), ("train", 1, 5, 0)
    ]
    assert [(r.unit_no, r.cycle) for r in rows if r.rul is None] == [(2, 4)]
    bad = spark.read.parquet(f"{scratch_dir}/out/quarantine").collect()
    assert [(r.line_no, r.reason) for r in bad] == [(4, "engine number or cycle is out of range")]
