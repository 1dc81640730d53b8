"""Score candidates with a saved model as deliveries arrive."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from kindred.plans.likeness import LikenessModel
from kindred.plans.profiling import KEY, prepare_candidates
from kindred.sources.schemas import PROSPECTS
from kindred.streaming.sales_stream import landed_files, start_appending


def start_arrival_scoring(
    spark: SparkSession,
    source: str,
    model_path: str,
    output_dir: str,
    checkpoint_dir: str,
    group: str = "AF",
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append a score for each complete candidate of ``group`` that newly landed files bring.

    Nothing is fitted: encoding and forest come from the saved model, so equal candidates score the same in
    every delivery. Each file's candidates are scored exactly once across stops and restarts. A missing
    or incomplete model is an error. Columns: CustomerEnterpriseKey, score, model_id.
    """
    model = LikenessModel.load(model_path)
    candidates = prepare_candidates(landed_files(spark, source, PROSPECTS, max_files_per_trigger), group)
    return start_appending(model.transform(candidates).select(KEY, "score", "model_id"), output_dir, checkpoint_dir, "arrival_scores", available_now, interval)
