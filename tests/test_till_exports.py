"""Till export parsing against an independent parse with Python's csv module."""

import csv
import decimal

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tillsight.plans import jobs
from tillsight.schema import INPUT_COLUMNS, TILL_HEADER_NAMES
from tillsight.sources.till_csv import parse_till_exports

INTEGERS = {"customer_id", "sale_ymd", "sale_month"}
DECIMALS = {"quantity": 3, "amount": 2, "unit_price": 2}


def _fields(text):
    try:
        rows = list(csv.reader([text], strict=True))
    except csv.Error:
        return None
    if len(rows) != 1:
        return None
    # RFC 4180: a quote may not appear inside an unquoted field.
    for raw_field in _raw_fields(text):
        if raw_field is None:
            return None
    return rows[0]


def _raw_fields(text):
    out, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j = i + 1
            while True:
                k = text.find('"', j)
                if k < 0:
                    return [None]
                if k + 1 < n and text[k + 1] == '"':
                    j = k + 2
                    continue
                break
            out.append(text[i : k + 1])
            i = k + 1
            if i < n and text[i] != ",":
                return [None]
        else:
            k = text.find(",", i)
            field = text[i:] if k < 0 else text[i:k]
            if '"' in field:
                return [None]
            out.append(field)
            i = n if k < 0 else k
        if i >= n:
            return out
        i += 1
        if i == n:
            out.append("")
            return out


def _number(text, kind):
    t = text.strip()
    if t == "":
        return True, None
    try:
        if kind in INTEGERS:
            if not t.lstrip("+-").isdigit() or t.count("+") + t.count("-") > 1:
                return False, None
            return True, int(t)
        if any(c not in "0123456789.+-" for c in t) or t.lstrip("+-") in ("", "."):
            return False, None
        return True, decimal.Decimal(t).quantize(decimal.Decimal(1).scaleb(-DECIMALS[kind]))
    except (ValueError, decimal.InvalidOperation):
        return False, None


def brute_force(rows):
    """Parsed rows and quarantined keys from (file_id, line_no, raw) tuples."""
    files = {}
    for fid, no, raw in rows:
        files.setdefault(fid, {})[no] = bytes(raw).decode("gbk", errors="replace")
    parsed, quarantined, empty = [], [], 0
    for fid, lines in files.items():
        header = lines.get(0)
        pos = None
        if header is not None:
            names = [TILL_HEADER_NAMES.get(h.strip(), "") for h in (_fields(header.removesuffix("\r")) or [])]
            if len(names) == 17 and sorted(names) == sorted(INPUT_COLUMNS):
                pos = [names.index(c) for c in INPUT_COLUMNS]
        for no, text in lines.items():
            if no == 0:
                continue
            text = text.removesuffix("\r")
            if text == "":
                empty += 1
                continue
            fields = _fields(text)
            if pos is None or fields is None or len(fields) != 17:
                quarantined.append((fid, no))
                continue
            out, ok = [fid, no], True
            for c, p in zip(INPUT_COLUMNS, pos):
                v = fields[p]
                if c in INTEGERS or c in DECIMALS:
                    good, val = _number(v, c)
                    ok = ok and good
                    out.append(val)
                else:
                    out.append(v if v != "" else None)
            if ok:
                parsed.append(tuple(out))
            else:
                quarantined.append((fid, no))
    return parsed, quarantined, empty


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_parse_matches_brute_force(spark, folder):
    table = pq.read_table(f"{data_dir(folder)}/till_exports.parquet").to_pylist()
    exp_parsed, exp_quarantined, exp_empty = brute_force([(r["file_id"], r["line_no"], r["raw"]) for r in table])
    result = parse_till_exports(spark.read.parquet(f"{data_dir(folder)}/till_exports.parquet"))
    assert_same_rows(spark_rows(result.lines), exp_parsed, folder)
    got_q = sorted((r.file_id, r.line_no) for r in result.quarantine.collect())
    assert got_q == sorted(exp_quarantined)
    counts = {r.outcome: r.n_lines for r in result.counts.collect()}
    assert counts.get("empty", 0) == exp_empty
    assert counts.get("parsed", 0) + counts.get("quarantined", 0) + counts.get("empty", 0) == sum(
        1 for r in table if r["line_no"] > 0
    )


def _gbk(text):
    return text.encode("gbk")


HEADER_ORDER = list(TILL_HEADER_NAMES)


def _line(values, order):
    return ",".join(values[TILL_HEADER_NAMES[h]] for h in order)


def test_odd_lines(spark):
    # Made-up export lines for the test: reordered header, quoted commas and quotes,
    # a CR ending, padded numbers, bad numbers, a cut-off line and an empty line.
    base = {
        "customer_id": "6200000000000001", "major_code": "10", "major_name": "Produce",
        "mid_code": "1001", "mid_name": "Fresh produce", "minor_code": "100101", "minor_name": "Apples ",
        "sale_ymd": "20160229", "sale_month": "201602", "product_code": "1001010001", "spec": "",
        "product_type": "fresh", "unit": "kg", "quantity": "1.250", "amount": "3.10", "unit_price": "2.50",
        "promo": "否",
    }
    order = list(reversed(HEADER_ORDER))
    rows = [(7, 0, _gbk(",".join(order) + "\r"))]
    good = dict(base, spec='"12 x 330ml, ""big"" pack"', quantity=" 2.000 ")
    rows.append((7, 1, _gbk(_line(good, order) + "\r")))
    rows.append((7, 2, _gbk(_line(dict(base, amount="N/A"), order))))
    rows.append((7, 3, _gbk(_line(dict(base, quantity='"1,5"'), order))))
    rows.append((7, 4, _gbk(_line(base, order)[:40])))
    rows.append((7, 5, b""))
    rows.append((7, 6, _gbk(_line(dict(base, customer_id="", amount="-3.10"), order))))
    rows.append((7, 7, _gbk(_line(dict(base, spec='"open quote'), order))))
    df = spark.createDataFrame(rows, "file_id bigint, line_no int, raw binary")
    result = parse_till_exports(df)
    got = {r.line_no: r for r in result.lines.collect()}
    assert sorted(got) == [1, 6]
    assert got[1].spec == '12 x 330ml, "big" pack'
    assert got[1].quantity == decimal.Decimal("2.000")
    assert got[1].minor_name == "Apples "
    assert got[6].customer_id is None and got[6].amount == decimal.Decimal("-3.10")
    assert sorted(r.line_no for r in result.quarantine.collect()) == [2, 3, 4, 7]
    exp_parsed, exp_quarantined, exp_empty = brute_force(rows)
    assert sorted(q[1] for q in exp_quarantined) == [2, 3, 4, 7] and exp_empty == 1


def test_ingest_job_writes_tables(spark):
    written = jobs.ingest_till_exports(spark, data_dir("sf0.001"))
    assert written.count() > 0
    assert set(written.columns) == {"file_id", "line_no", *INPUT_COLUMNS}


def test_read_sales_csv_files(spark, scratch_dir):
    # Write the export lines of the odd tables back out as GBK CSV files, one per file_id.
    table = pq.read_table(f"{data_dir('odd')}/till_exports.parquet").to_pylist()
    files = {}
    for r in sorted(table, key=lambda r: (r["file_id"], r["line_no"])):
        files.setdefault(r["file_id"], []).append(bytes(r["raw"]))
    for fid, raws in files.items():
        with open(f"{scratch_dir}/export-{fid}.csv", "wb") as out:
            out.write(b"\n".join(raws) + b"\n")
    from tillsight.sources.till_csv import read_sales_csv

    result = read_sales_csv(spark, scratch_dir)
    expected = parse_till_exports(spark.read.parquet(f"{data_dir('odd')}/till_exports.parquet"))
    assert_same_rows(spark_rows(result.lines), spark_rows(expected.lines.drop("file_id", "line_no")), "csv files")
    assert result.quarantine.count() == expected.quarantine.count()


def test_odd_lines_are_quarantined_and_do_not_end_the_job(spark):
    """Made-up lines: broken characters, very long quoted fields and very many commas."""
    header = ",".join(TILL_HEADER_NAMES).encode("GBK")
    names = list(TILL_HEADER_NAMES.values())
    values = {"customer_id": "1", "sale_ymd": "20160101", "sale_month": "201601", "quantity": "1", "amount": "2", "unit_price": "2"}
    good = lambda **changed: ",".join((values | changed).get(n, "x") for n in names).encode("GBK")
    long = '"' + "a,\"\"" * 250_000 + '"'
    lines = [header, good(spec=long), good() + b"\r\r", good() + b"\xff\xff", good() + b"\xa8", b'"' + b"a" * 1_000_000, b"," * 100_000]
    rows = [(1, i, bytearray(raw)) for i, raw in enumerate(lines)]
    parsed = parse_till_exports(spark.createDataFrame(rows, "file_id long, line_no int, raw binary"))
    kept = {r.line_no: r for r in parsed.lines.collect()}
    assert sorted(kept) == [1, 2]
    assert kept[1].spec == 'a,"' * 250_000
    assert kept[2].promo == "x\r"
    assert sorted(r.line_no for r in parsed.quarantine.collect()) == [3, 4, 5, 6]
