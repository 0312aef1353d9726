"""Raw trace directories and gazetteer files read into the table shapes."""

from __future__ import annotations

import os

from geotally.operators import cities, points
from geotally.sources.trajectory_files import read_gazetteer_file, read_trace_files

# Made-up trace file in the collection's layout: six preamble lines, then fixes.
PREAMBLE = "TRACKLOG\nWGS 84\nAltitude is in Feet\nReserved 3\n0,2,255,My Track,0,0,2,8421376\n0\n"
FIXES = ("12.500125,-45.250250,0,77,42162.4739930556,2015-06-07,11:22:33\r\n"
         "12.500250,-45.250375,0,78,42162.4740625000,2015-06-07,11:22:39 \n"
         "bad line\n")


def test_trace_directory_reads_like_the_table(spark, out_dir):
    for user, name in [("000", "20150607112233.plt"), ("007", "a.plt"), (".hidden", "b.plt"),
                       ("007", "20150607112233 (1)+x%.plt")]:
        d = os.path.join(out_dir, user, "Trajectory")
        os.makedirs(d, exist_ok=True)
        with open(os.path.join(d, name), "w", newline="") as fh:
            fh.write(PREAMBLE + FIXES)
    lines = read_trace_files(spark, out_dir)
    rows = {(r.user_dir, r.file_name, r.line_no): r.line for r in lines.collect()}
    assert rows[("000", "20150607112233.plt", 7)].endswith("11:22:33\r")
    assert rows[("007", "a.plt", 9)] == "bad line"
    assert max(k[2] for k in rows) == 9
    assert ("007", "20150607112233 (1)+x%.plt", 7) in rows
    pts = points.extract_points(lines).collect()
    assert sorted((p.user_id, p.line_no) for p in pts) == [
        ("000", 7), ("000", 8), ("007", 7), ("007", 7), ("007", 8), ("007", 8)]
    assert {p.time for p in pts} == {"11:22:33", "11:22:39"}
    assert [r.reason for r in points.trace_line_rejects(lines).collect()] == ["fields"] * 3


def test_gazetteer_file(spark, out_dir):
    path = os.path.join(out_dir, "cities.txt")
    rows = ["\t".join(["1", "Beijing", "Beijing", "", "39.9", "116.4", "P", "PPLC", "CN", "",
                       "22"] + [""] * 8),
            "\t".join(["2", "Twin", "Twin", "", "1.0", "2.0", "P", "PPL", "GB", "", "01"]
                      + [""] * 8)]
    with open(path, "w") as fh:
        fh.write("\n".join(rows) + "\n")
    gaz = read_gazetteer_file(spark, path)
    assert [r.line_no for r in gaz.orderBy("line_no").collect()] == [1, 2]
    assert sorted(r.name for r in cities.prepare_cities(gaz).collect()) == ["Beijing", "Twin"]
