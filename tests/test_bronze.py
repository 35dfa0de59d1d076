import csv
import io
import math
import os

from triplake.sources.bronze import read_bronze_cells, read_bronze_csv
from triplake.schema import TRIP_FIELDS

HEADER = ",".join(TRIP_FIELDS)

# Two small bronze files, made up for the tests: a byte-order mark, CRLF
# endings, a quoted comma, blank lines, a repeated header, short and long
# lines, and cells that are not numbers.
FILE_A = "\ufeff" + HEADER + "\r\n" + "\r\n".join(
    [
        "k1,12.5,2013-01-02 10:00:00 UTC,-73.9,40.7,-73.8,40.6,1",
        "k2, 12.5 ,2013-01-02 10:00:00 UTC,-73.9,40.7,-73.8,40.6,2",
        "",
        '"k,3",$7.00,"2013-01-02, late",-73.9,40.7,-73.8,40.6,1',
        HEADER,
        "k4,12,5,2013-01-03 10:00:00 UTC,-73.9,40.7,-73.8,40.6,3",
        "k5,NaN,  2013-01-04 ,one,-73.98.1,,40.6",
        "k6,\uff11\uff12,2013-01-05 10:00:00 UTC,-73.9,40.7,-73.8,40.6,2,extra,cells",
        " k7 ,\xa09.5,2013-01-06,-73.9,40.7,-73.8,40.6,1",
    ]
) + "\r\n"
FILE_B = HEADER + "\n" + "k8,3.0,2014-01-01 00:00:00 UTC,-73.9,40.7,-73.8,40.6,1\n\n"


def _write(folder):
    for name, text in [("train-a.csv", FILE_A), ("train-b.csv", FILE_B)]:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)


def _number(cell):
    if cell is None:
        return None
    t = cell.strip()
    if t == "NaN":
        return float("nan")
    try:
        if t and all(ch in "0123456789+-.eE" for ch in t):
            return float(t)
    except ValueError:
        return None
    return None


def _brute_force(texts):
    """Rows the bronze reader must give, computed with Python's csv module."""
    rows = []
    for text in texts:
        lines = text.lstrip("\ufeff").splitlines()[1:]
        for line in lines:
            if not line.strip():
                continue
            cells = next(csv.reader(io.StringIO(line)))
            cells = (cells + [None] * 8)[:8]
            cells = [None if c == "" else c for c in cells]
            rows.append(tuple(c if i in (0, 2) else _number(c) for i, c in enumerate(cells)))
    return rows


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else repr(v) for v in row)


def test_bronze_csv_matches_brute_force(spark, tmp_dir):
    _write(tmp_dir)
    got = sorted((tuple(r) for r in read_bronze_csv(spark, tmp_dir).collect()), key=_key)
    want = sorted(_brute_force([FILE_A, FILE_B]), key=_key)
    assert [_key(r) for r in got] == [_key(r) for r in want]


def test_bronze_csv_keeps_text_and_repeated_header(spark, tmp_dir):
    _write(tmp_dir)
    rows = {r["key"]: r for r in read_bronze_csv(spark, tmp_dir).collect()}
    assert rows["k,3"]["pickup_datetime"] == "2013-01-02, late" and rows["k,3"]["fare_amount"] is None
    assert rows["k2"]["fare_amount"] == 12.5 and rows[" k7 "]["fare_amount"] == 9.5
    assert rows["key"]["fare_amount"] is None
    assert rows["k5"]["pickup_datetime"] == "  2013-01-04 " and rows["k5"]["passenger_count"] is None
    assert rows["k6"]["fare_amount"] is None and rows["k6"]["passenger_count"] == 2.0
    assert len(rows) == 9


def test_bronze_cells_take_names_from_the_header(spark, tmp_dir):
    _write(tmp_dir)
    cells = read_bronze_cells(spark, tmp_dir)
    assert cells.columns == TRIP_FIELDS
    assert cells.count() == 9
