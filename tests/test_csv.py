"""CSV reading: permissive parsing, line positions, line checks."""

import os
from docframe.sources.csv import read_csv, read_csv_lines, read_csv_strings

# Made-up landed lines covering the parser's edge cases.
DIRTY = [
    "1,  rep1,abc ,10,20170105",
    "2,rep2,abc,25 ,20170209",
    ",rep3,abc,30,20170301",
    "4,,,,",
    "5,rep5,xyz,oops,20170401",
    "6,rep6,xyz",
    "7,rep7,xyz,7,20170501,extra",
    '8,"rep, eight",xyz,8,20171',
    "9,rep9,xyz, 9,2017",
    "",
    "ID,Name,Department,SaleNo,Date",
    "10, rep10, home goods, 12.5, 20170229\r",
]
PARSED = [
    (1, "rep1", "abc ", 10, "20170105"),
    (2, "rep2", "abc", None, "20170209"),
    (None, "rep3", "abc", 30, "20170301"),
    (4, None, None, None, None),
    (5, "rep5", "xyz", None, "20170401"),
    (6, "rep6", "xyz", None, None),
    (7, "rep7", "xyz", 7, "20170501"),
    (8, "rep, eight", "xyz", 8, "20171"),
    (9, "rep9", "xyz", 9, "2017"),
    (None, "Name", "Department", None, "Date"),
    (10, "rep10", "home goods", None, "20170229"),
]


def write(root, name, lines):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


def key(row):
    return tuple((v is None, v) for v in row)


def test_read_csv_is_permissive(spark, tmp_path):
    write(str(tmp_path), "landing/a.csv", DIRTY)
    rows = [tuple(r) for r in read_csv(spark, str(tmp_path)).collect()]
    assert sorted(rows, key=key) == sorted(PARSED, key=key)


def test_string_schema_keeps_trailing_blanks(spark, tmp_path):
    write(str(tmp_path), "a.csv", DIRTY[:2])
    df = read_csv_strings(spark, str(tmp_path))
    assert df.columns == ["ID", "name", "Department", "SaleNo", "Date"]
    assert sorted(tuple(r) for r in df.collect()) == [("1", "rep1", "abc ", "10", "20170105"),
                                                    ("2", "rep2", "abc", "25 ", "20170209")]


def test_lines_carry_file_and_line_number(spark, tmp_path):
    write(str(tmp_path), "landing/2017-01-01/a.csv", DIRTY)
    write(str(tmp_path), "landing/2017-01-02/b.csv", DIRTY[:3])
    out = read_csv_lines(spark, str(tmp_path))
    got = sorted((r["file_name"], r["line_no"]) for r in out.collect())
    a = [("landing/2017-01-01/a.csv", i + 1) for i, line in enumerate(DIRTY) if line]
    b = [("landing/2017-01-02/b.csv", i + 1) for i in range(3)]
    assert got == sorted(a + b)
    assert sorted((tuple(r)[2:] for r in out.collect()), key=key) == \
        sorted(PARSED + [tuple(p) for p in PARSED[:3]], key=key)


def test_line_numbers_survive_files_split_across_tasks(spark, tmp_path):
    lines = [f"{i},rep{i},dept,{i % 50},20170101" for i in range(1, 30001)]
    write(str(tmp_path), "big.csv", lines)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_csv_lines(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4
        bad = df.where("ID != line_no").count()
        assert bad == 0 and df.count() == 30000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_line_numbers_with_mixed_file_sizes_packed_into_tasks(spark, tmp_path):
    sizes = [1, 7, 2500, 40, 12000, 3, 800, 9000, 1]
    for n, size in enumerate(sizes):
        write(str(tmp_path), f"landing/d{n % 3}/f{n}.csv",
              [f"{i},r{n},dept,{n},20170101" for i in range(1, size + 1)])
    conf = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "100"}
    previous = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        df = read_csv_lines(spark, str(tmp_path))
        assert df.where("ID != line_no").count() == 0
        counts = {r["file_name"]: r["n"] for r in df.groupBy("file_name").count().withColumnRenamed("count", "n").collect()}
        assert counts == {f"landing/d{n % 3}/f{n}.csv": size for n, size in enumerate(sizes)}
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


def python_fault(line):
    """The line rules applied directly, one line at a time."""
    import datetime
    import re
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return "empty"
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    if len(fields) != 5:
        return "field_count"

    def clean(f):
        f = f.lstrip(" \t")
        return f[1:-1].replace('""', '"') if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f

    def plain_int(f):
        return bool(re.fullmatch(r"[+-]?[0-9]+", f)) and -2**31 <= int(f) < 2**31

    id_, _, _, sale_no, date = (clean(f) for f in fields)
    if not plain_int(id_):
        return "bad_id"
    if sale_no != "" and not plain_int(sale_no):
        return "bad_saleno"
    if not re.fullmatch(r"[0-9]{8}", date):
        return "bad_date"
    try:
        datetime.datetime.strptime(date, "%Y%m%d")
    except ValueError:
        return "bad_date"
    return None


def test_backslash_before_closing_quote_is_ordinary(spark, tmp_path):
    # Made-up line: a quoted name that ends in a backslash.
    (tmp_path / "a b+c.csv").write_text('1,"a\\",toys,5,20170101\n')
    from docframe.sources.csv import read_csv, read_csv_lines

    assert tuple(read_csv(spark, str(tmp_path)).first()) == (1, "a\\", "toys", 5, "20170101")
    assert read_csv_lines(spark, str(tmp_path)).first()["file_name"] == "a b+c.csv"
