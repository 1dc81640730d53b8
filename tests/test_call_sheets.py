"""Call sheets: each candidate's warehouse against SQL, ranks, and the written sheets."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kindred.plans import call_sheets
from kindred.plans.modelling import score_candidates_from_tables
from kindred.plans.profiling import KEY
from kindred.sources.io import csv_scan
from tests.oracle import duck


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("sheets") / "out")


@pytest.fixture(scope="module")
def sheets(spark, sf001, folder):
    return call_sheets.call_sheets_job(spark, sf001, folder).toPandas()


def test_every_scored_candidate_is_on_the_sheet_of_its_area(spark, sf001, sheets):
    expected = set(duck(sf001).sql(call_sheets.CANDIDATE_WAREHOUSES_SQL).fetchall())
    plain = lambda v: None if v is None or v != v else v
    found = {(None if (w := plain(r.WarehouseKey)) is None else int(w), plain(r.WarehouseName), r.CustomerEnterpriseKey, r.BE_Company_Name) for r in sheets.itertuples()}
    assert found <= expected and len({w for w, *_ in found}) > 3
    scores = score_candidates_from_tables(spark, sf001).toPandas()
    assert sorted(zip(scores[KEY], scores["score"].round(9))) == sorted(zip(sheets[KEY], sheets["score"].round(9)))


def test_sheets_are_ranked_by_score(sheets):
    for _, sheet in sheets.groupby("WarehouseKey", dropna=False):
        ordered = sheet.sort_values("call_rank")
        assert ordered["call_rank"].tolist() == list(range(1, len(sheet) + 1))
        assert ordered["score"].is_monotonic_decreasing


def test_one_folder_for_each_warehouse(spark, sheets, folder):
    names = {n for n in os.listdir(folder) if n.startswith("sheet=")}
    assert names == {"sheet=none" if k != k else f"sheet={int(k)}" for k in sheets["WarehouseKey"].unique()}
    key = sheets["WarehouseKey"].dropna().iloc[0]
    written = csv_scan(spark, os.path.join(folder, f"sheet={int(key)}"))
    assert written.count() == (sheets["WarehouseKey"] == key).sum() and "call_rank" in written.columns


def test_areas_take_the_busiest_warehouse_and_then_the_smallest_key(spark):
    lines = [(1, 1, 20190101, 7, "12345"), (2, 1, 20190101, 3, "123"), (3, 1, 20190101, 3, "99999"), (3, 1, 20190101, 3, "99999"),
             (4, 1, 20190101, 9, "99911"), (5, 1, 20190101, 9, "99911"), (6, 6559, 20190101, 3, "99911"), (7, 1, 20170101, 3, "99911"), (8, 1, 20190101, 3, "12")]
    df = spark.createDataFrame(lines, "SalesLineKey long, CustomerKey long, InvoiceDateKey int, WarehouseKey long, CustomerAddrPostalCode string")
    assert {tuple(r) for r in call_sheets.area_warehouses(df).collect()} == {("123", 3), ("999", 9)}
