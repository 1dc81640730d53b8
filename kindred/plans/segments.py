"""Candidate scores by customer segment: which offer suits whom.

Customers of each product segment are taken from the sales of the trailing year. Each segment has
its own encoding and forest, fitted on its customers alone; the forests of all segments grow in one job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.codes import plain_digits, text_is
from kindred.operators.features import FeatureSpec
from kindred.operators.windows import row_index_within
from kindred.plans.linking import enrich_seed_customers
from kindred.plans.modelling import ForestParams, fit_models
from kindred.plans.profiling import KEY, prepare_candidates
from kindred.plans.sales import SalesCriteria
from kindred.session import cut_lineage
from kindred.sources.io import read_table

SEGMENTS = ("PASSENGER CAR", "COMMERCIAL", "INDUSTRIAL")


def segment_seeds(lines: DataFrame, segments: tuple[str, ...] = SEGMENTS, criteria: SalesCriteria = SalesCriteria()) -> DataFrame:
    """Distinct customers with qualifying lines of each segment: segment, source and sourcesystemid.

    A line qualifies if it passes all sales criteria, with the segment as the wanted product subcategory.
    """
    segment = F.coalesce(*[F.when(text_is("ProductSubCategory", s), F.lit(s)) for s in segments])
    others = reduce(lambda a, b: a & b, [test for name, test in criteria.tests() if name != "subcategory"])
    return lines.where(others & segment.isNotNull()).select(
        segment.alias("segment"), F.lit(criteria.source_tag).alias("source"), plain_digits("CustomerID").alias("sourcesystemid")).distinct()


def with_score_rank(scores: DataFrame, by: str) -> DataFrame:
    """Add ``score_rank``: 1 and the number of rows of the same ``by`` with a higher score; equal scores share a rank."""
    numbered = row_index_within(scores.withColumn("_below", -F.col("score")), [by], ["_below", KEY], "_n", start=1)
    ranks = numbered.groupBy(F.col(by).alias("_by"), F.col("score").alias("_score")).agg(F.min("_n").alias("score_rank"))
    return numbered.join(ranks, (F.col(by) == F.col("_by")) & (F.col("score") == F.col("_score"))).select(*scores.columns, "score_rank")


def segment_prospecting(seeds: DataFrame, dim: DataFrame, links: DataFrame, firmographics: DataFrame, prospects: DataFrame,
                        segments: tuple[str, ...] = SEGMENTS, params: ForestParams = ForestParams()) -> DataFrame:
    """Every complete candidate scored by its likeness to the customers of each segment, with its rank there.

    ``seeds`` has the columns of :func:`segment_seeds`. A segment with fewer than two complete training rows
    gives no rows. Columns: segment, CustomerEnterpriseKey, score, score_rank.
    """
    seeds = cut_lineage(seeds, "segment-seeds")
    fitted = {}
    for segment in segments:
        own = seeds.where(F.col("segment") == segment).drop("segment")
        enriched = cut_lineage(enrich_seed_customers(own, dim, links, firmographics), "segment-enriched")
        fitted[segment] = enriched, FeatureSpec.fit(enriched)
    candidates = prepare_candidates(prospects)
    scores = [model.score(candidates).select(F.lit(segment).alias("segment"), KEY, "score") for segment, model in fit_models(fitted, params).items()]
    if not scores:
        return prospects.sparkSession.createDataFrame([], f"segment string, {KEY} string, score double, score_rank long")
    return with_score_rank(cut_lineage(reduce(DataFrame.unionByName, scores), "segment-scores"), "segment")


def segment_prospecting_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Scores by segment, with the segments' customers taken from the invoice lines."""
    dim, links, firmographics, prospects = (read_table(spark, root, n) for n in ("dim_customers", "enterprise_links", "firmographics", "prospects"))
    return segment_prospecting(segment_seeds(read_table(spark, root, "invoice_lines")), dim, links, firmographics, prospects)
