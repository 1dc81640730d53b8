"""Loaders: declared schemas keep ids as text, Latin-1 decodes, bad rows are quarantined with a reason."""

from __future__ import annotations

import os

from kindred.sources import loaders
from kindred.sources.io import csv_scan, csv_sink


def test_seed_list_from_csv(spark, scratch_dir):
    path = os.path.join(scratch_dir, "seeds.csv")
    # Made-up seed rows, with the kinds of damage a hand-kept list shows.
    with open(path, "w", newline="", encoding="utf-8") as fh:
        fh.write("source,sourcesystemid\r\nLubes,945\r\nLubes,000945\r\nAF,007\r\naf,12\r\nAF, 12\r\nAF,12.0\r\nAF,\r\n")
    loaded = loaders.seed_list_job(spark, path, os.path.join(scratch_dir, "out"))
    rows = sorted(tuple(r) for r in loaded.rows.collect())
    assert rows == [("AF", "000007", 1), ("Lubes", "000945", 2)]
    reasons = [(r["sourcesystemid"], r["reason"]) for r in loaded.quarantine.collect()]
    assert [r for _, r in reasons].count("unknown source") == 1
    assert len(reasons) == 4
    assert os.path.isdir(os.path.join(scratch_dir, "out", "quarantine"))


def test_firmographics_latin1(spark, scratch_dir):
    path = os.path.join(scratch_dir, "firmo.csv")
    header = ",".join(loaders.FIRMOGRAPHICS.fieldNames())
    n = len(loaders.FIRMOGRAPHICS.fieldNames())
    good = ["A123", "CAF\xc9 ROSS\xc9", "012345678", "", "1", "0742010"] + [""] * (n - 6)
    bad = ["A124 ", "X"] + [""] * (n - 2)
    with open(path, "wb") as fh:
        fh.write((header + "\n" + ",".join(good) + "\n" + ",".join(bad) + "\n").encode("latin-1"))
    loaded = loaders.firmographics_job(spark, path, os.path.join(scratch_dir, "out"))
    row = loaded.rows.collect()
    assert len(row) == 1 and row[0]["BE_Company_Name"] == "CAFÉ ROSSÉ" and row[0]["BE_ABI_Number"] == "012345678"
    assert row[0]["BE_Primary_SIC_Code"] == "0742010"
    assert loaded.quarantine.count() == 1


def test_csv_round_trip_keeps_quotes_and_spaces(spark, scratch_dir):
    df = spark.createDataFrame([(0, ' a"b ', "00123"), (1, "", None)], "index long, x string, y string")
    out = os.path.join(scratch_dir, "csv")
    csv_sink(df, out, index_col="index")
    back = csv_scan(spark, out, schema=df.schema).orderBy("index").collect()
    assert back[0]["x"] == ' a"b ' and back[0]["y"] == "00123"
    assert back[1]["y"] is None


def test_enterprise_links_collapse(spark, sf001):
    from kindred.sources.io import read_table

    links = loaders.load_enterprise_links(read_table(spark, sf001, "enterprise_links"))
    assert links.where("n_rows > 1").count() > 0
    assert links.count() == links.select("CustomerKey_DimCustomer", "CustomerEnterpriseKey").distinct().count()


def test_command_line_sales_extract(spark, sf0001, scratch_dir):
    import glob

    from kindred.__main__ import main

    out = os.path.join(scratch_dir, "extract")
    main(["sales-extract", "--tables", sf0001, "--out", out, "--as-of", "2019-03-20"])
    files = glob.glob(os.path.join(out, "part-*.csv"))
    assert files
    with open(files[0], encoding="utf-8") as fh:
        assert fh.readline().startswith("Source,SourceSystemID,CustomerAddressKey")


def test_csv_columns_are_found_by_name(spark, scratch_dir):
    import pytest

    path = os.path.join(scratch_dir, "links.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("customerenterprisekey,Extra,CustomerKey_DimCustomer\n900,x,1\nNA,,2\n")
    rows = loaders.read_extract(spark, path, "enterprise_links", "csv").collect()
    assert sorted((r["CustomerKey_DimCustomer"], r["CustomerEnterpriseKey"]) for r in rows if r["CustomerEnterpriseKey"]) == [(1, 900)]
    assert [r["CustomerKey_DimCustomer"] for r in rows if r["CustomerEnterpriseKey"] is None] == [2]
    with pytest.raises(ValueError, match="sourcesystemid"):
        loaders.read_extract(spark, path, "seed_customers", "csv")


def test_one_large_csv_file_is_read_by_many_tasks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "many-links.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("CustomerEnterpriseKey,CustomerKey_DimCustomer\n" + "".join(f"{k},{k}\n" for k in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        for fmt in ("csv", "csv-latin1"):
            links = loaders.read_extract(spark, path, "enterprise_links", fmt, multi_line=False)
            assert links.rdd.getNumPartitions() > 1
            assert links.distinct().count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_export_with_names_that_differ_in_case(spark, scratch_dir):
    from pyspark.sql import functions as F

    df = spark.range(2).select("id", F.lit(1).alias("Code_a"), F.lit(2).alias("Code_A"))
    csv_sink(df, os.path.join(scratch_dir, "cased"), index_col="id")
    text = spark.read.text(os.path.join(scratch_dir, "cased")).collect()
    assert {r[0] for r in text} == {"id,Code_a,Code_A", "0,1,2", "1,1,2"}
