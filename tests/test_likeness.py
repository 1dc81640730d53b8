"""A saved model scores as the fitted one did, also on a stream that stops and starts again."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from kindred.plans.likeness import Likeness, LikenessModel
from kindred.plans.modelling import score_candidates_from_tables
from kindred.plans.profiling import KEY, load_enriched, prepare_candidates
from kindred.sources.io import read_table
from kindred.streaming.arrivals import start_arrival_scoring


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    return Likeness().fit(load_enriched(spark, sf001))


@pytest.fixture(scope="module")
def saved(fitted, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models") / "one")
    fitted.save(path)
    return path


def scores(frame):
    return sorted((r[KEY], r["score"]) for r in frame.select(KEY, "score").collect())


def test_loaded_model_scores_exactly_the_same(spark, sf001, fitted, saved):
    candidates = prepare_candidates(read_table(spark, sf001, "prospects")).withColumn("score", F.lit("own"))
    loaded = LikenessModel.load(saved)
    assert loaded.model_id == fitted.model_id and loaded.spec == fitted.spec
    assert scores(loaded.transform(candidates)) == scores(fitted.transform(candidates)) == scores(score_candidates_from_tables(spark, sf001))


def test_missing_or_incomplete_models_are_errors(spark, saved, tmp_path):
    with pytest.raises(ValueError):
        LikenessModel.load(str(tmp_path / "none"))
    shutil.copytree(os.path.join(saved, "nodes"), tmp_path / "half" / "nodes")
    with pytest.raises(ValueError):
        LikenessModel.load(str(tmp_path / "half"))
    with pytest.raises(ValueError):
        LikenessModel.load(saved).write().overwrite()


def test_deliveries_are_scored_once_across_restarts(spark, sf001, saved, tmp_path):
    landing, out, progress = (str(tmp_path / n) for n in ("landing", "scores", "checkpoint"))
    parts = read_table(spark, sf001, "prospects").randomSplit([0.5, 0.3, 0.2], seed=1)
    for part in parts:  # the stream ends after each delivery and starts again for the next
        part.coalesce(2).write.mode("append").parquet(landing)
        start_arrival_scoring(spark, landing, saved, out, progress, max_files_per_trigger=1).awaitTermination()
    start_arrival_scoring(spark, landing, saved, out, progress).awaitTermination()
    found = spark.read.parquet(out)
    assert scores(found) == scores(score_candidates_from_tables(spark, sf001))
    assert found.select("model_id").distinct().count() == 1
