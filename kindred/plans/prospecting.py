"""The prospecting run: from the seed list and raw extracts to the three deliverables.

One run enriches the seed customers, fits the encoding and the forest once on
them, and writes

* ``balanced_training_set/`` — the SMOTE-balanced training table as a headed CSV
  with a row index (keys and score removed), for an external modelling tool;
* ``candidate_scores/`` — enterprise key and score of every complete candidate;
* ``contact_list/`` — the spreadsheet-safe contact list, with a row index.

It returns the contact list. Every input is read with its declared schema, and
the as-of year, seeds and thresholds are parameters (:class:`RunConfig`).
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators.features import EncodingRule
from kindred.operators.smote import TooFewRows
from kindred.operators.windows import row_index
from kindred.plans.linking import enrich_seed_customers
from kindred.plans.modelling import (
    ForestParams,
    SeedModel,
    balanced_rows,
    balanced_training_set,
    balanced_wide,
    contact_list,
)
from kindred.plans.profiling import prepare_candidates
from kindred.session import cut_lineage, new_run_dir
from kindred.sources.io import csv_sink, read_table, table_path
from kindred.sources.loaders import read_extract

log = logging.getLogger(__name__)


@dataclass
class RunConfig:
    """Parameters of one prospecting run."""

    as_of_year: int = 2019
    density: float = 0.5
    group: str = "AF"
    forest: ForestParams = field(default_factory=ForestParams)
    smote_k: int = 5
    smote_seed: int = 12
    sic_chars: int = 4
    naics_chars: int = 6
    encoding_rules: list[EncodingRule] | None = None  # None: the standard rules
    label_threshold: float = 0.0


@dataclass
class RunResult:
    contact_list: DataFrame
    scores: DataFrame
    balanced: DataFrame | None
    output_dir: str
    balance_error: str | None = None


def run_prospecting(
    seeds: DataFrame,
    dim: DataFrame,
    links: DataFrame,
    firmographics: DataFrame,
    prospects: DataFrame,
    output_dir: str,
    config: RunConfig = RunConfig(),
) -> RunResult:
    """Run the whole job and write its three results under ``output_dir``."""
    enriched = enrich_seed_customers(seeds, dim, links, firmographics, config.sic_chars, config.naics_chars)
    model = SeedModel.fit(enriched, config.forest, density=config.density, as_of_year=config.as_of_year,
                          rules=config.encoding_rules)

    balanced = None
    balance_error = None
    try:
        rows = cut_lineage(balanced_rows(model, k=config.smote_k, seed=config.smote_seed,
                                         threshold=config.label_threshold))
        balanced = balanced_training_set(model, rows=rows)
        csv_sink(balanced_wide(model, rows), os.path.join(output_dir, "balanced_training_set"), index_col="index")
    except TooFewRows as err:
        # Too few rows of one label to oversample: the other results are still produced.
        balance_error = str(err)
        log.warning("balanced training table not written: %s", err)
        note = seeds.sparkSession.createDataFrame([(balance_error,)], "error string")
        note.coalesce(1).write.mode("overwrite").text(os.path.join(output_dir, "balanced_training_set_error"))

    candidates = prepare_candidates(prospects, config.group, config.sic_chars, config.naics_chars)
    scores = cut_lineage(model.score(candidates))
    csv_sink(scores, os.path.join(output_dir, "candidate_scores"))

    contacts = cut_lineage(contact_list(scores, links, dim))
    # Export order: most customer-like first; the other columns make the order total.
    ordered = contacts.withColumn("_order", -F.col("score"))
    indexed = row_index(ordered, ["_order"] + list(contacts.columns), "index").drop("_order")
    csv_sink(indexed, os.path.join(output_dir, "contact_list"), index_col="index", quote_all=True)
    return RunResult(contacts, scores, balanced, output_dir, balance_error)


def run_from_csv(spark: SparkSession, extracts: str, dim: DataFrame, output_dir: str,
                 config: RunConfig = RunConfig(), multi_line: bool = True) -> RunResult:
    """The run from raw CSV extracts: seed_customers.csv, enterprise_links.csv, prospects.csv (UTF-8) and
    firmographics.csv (ISO-8859-1) under ``extracts``, each a file or a folder of files, and the customer dimension.
    Without ``multi_line``, fields hold no line breaks and large files are read in parallel."""
    seeds, links, prospects = (read_extract(spark, table_path(extracts, name, "csv"), name, "csv", multi_line)
                               for name in ("seed_customers", "enterprise_links", "prospects"))
    firmographics = read_extract(spark, table_path(extracts, "firmographics", "csv"), "firmographics", "csv-latin1", multi_line)
    return run_prospecting(seeds, dim, links, firmographics, prospects, output_dir, config)


def prospecting_run_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The run over the tables under ``root``, writing into a fresh folder of the shared work area."""
    out = new_run_dir(spark, "prospecting-run")
    tables = [read_table(spark, root, n)
              for n in ("seed_customers", "dim_customers", "enterprise_links", "firmographics", "prospects")]
    return run_prospecting(*tables, output_dir=out).contact_list
