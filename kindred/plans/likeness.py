"""The customer-likeness model as a Spark ML estimator, so that a fitted model can be kept and used again.

Encoding and forest are saved together. A model is loaded whole or not at all: the description, which
names the number of tree nodes, is written last.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.operators.columns import quoted
from kindred.operators.features import EncodingRule, Feature, FeatureSpec, FittedRule
from kindred.operators.iforest import IsolationForestModel
from kindred.plans.modelling import ForestParams, SeedModel
from kindred.plans.profiling import CANDIDATE_REQUIRED


class LikenessModel(Model, MLWritable, MLReadable):
    """A fitted encoding and forest. ``model_id`` is new with every fit and stays with the saved model.

    ``transform`` keeps the rows that are complete (``required`` columns and numeric features) and adds ``score`` and
    ``model_id``, in place of columns that have these names. It works on streams as well.
    """

    def __init__(self, spec: FeatureSpec, forest: IsolationForestModel, model_id: str | None = None, required: list[str] | None = None) -> None:
        super().__init__()
        self.spec, self.forest = spec, forest
        self.model_id = model_id or uuid.uuid4().hex
        self.required = CANDIDATE_REQUIRED if required is None else required

    def _transform(self, dataset: DataFrame) -> DataFrame:
        kept = [quoted(c) for c in dataset.columns if c not in ("score", "model_id")]
        encoded = self.spec.transform(dataset, kept, self.required, features_col="_features")
        return self.forest.score(encoded, "_features").drop("_features").withColumn("model_id", F.lit(self.model_id))

    def write(self) -> "_Writer":
        return _Writer(self)

    @classmethod
    def read(cls) -> "_Reader":
        return _Reader()


class Likeness(Estimator):
    """Fits a :class:`LikenessModel` on enriched seed enterprises."""

    def __init__(self, params: ForestParams = ForestParams(), density: float = 0.5, as_of_year: int = 2019,
                 rules: list[EncodingRule] | None = None, required: list[str] | None = None) -> None:
        super().__init__()
        self.forest, self.density, self.as_of_year, self.rules, self.required = params, density, as_of_year, rules, required

    def _fit(self, dataset: DataFrame) -> LikenessModel:
        model = SeedModel.fit(dataset, self.forest, self.density, self.as_of_year, self.rules)
        return LikenessModel(model.spec, model.forest, required=self.required)


class _Writer(MLWriter):
    def __init__(self, model: LikenessModel) -> None:
        super().__init__()
        self.model = model

    def overwrite(self) -> "_Writer":
        raise ValueError("a saved model is never replaced; save to a new folder")

    def saveImpl(self, path: str) -> None:
        forest, spark = self.model.forest, self.sparkSession
        about = {"model_id": self.model.model_id, "required": self.model.required, "spec": asdict(self.model.spec), "nodes": len(forest.nodes),
                 "forest": {k: getattr(forest, k) for k in ("trees", "sample_size", "depth_limit", "n_features", "seed")}}
        forest.node_table(spark).coalesce(1).write.parquet(os.path.join(path, "nodes"))
        spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(os.path.join(path, "model"))


class _Reader(MLReader):
    def load(self, path: str) -> LikenessModel:
        try:
            lines = self.sparkSession.read.text(os.path.join(path, "model"), wholetext=True).collect()
            nodes = [tuple(r) for r in self.sparkSession.read.parquet(os.path.join(path, "nodes")).collect()]
        except AnalysisException as missing:
            raise ValueError(f"no complete model in {path}") from missing
        about = json.loads(lines[0][0]) if lines else {"nodes": None}
        if about["nodes"] != len(nodes):
            raise ValueError(f"the model in {path} is incomplete")
        spec = about["spec"]
        spec["rules"] = [FittedRule(**r | {"rule": EncodingRule(**r["rule"])}) for r in spec["rules"]]
        spec["features"] = [Feature(**f) for f in spec["features"]]
        return LikenessModel(FeatureSpec(**spec), IsolationForestModel.from_nodes(nodes, **about["forest"]), about["model_id"], about["required"])
