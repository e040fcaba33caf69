"""Scaling customer features by training-year standard deviations (not centred)."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class ScalerModel:
    """Divides each column by the sample sd seen when fitting."""
    sds: dict[str, float | None]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({
            c: (F.col(c).cast("double") / F.lit(s)) if s else F.lit(None).cast("double")
            for c, s in self.sds.items()})

    def inverse(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.col(c) * F.lit(s) for c, s in self.sds.items() if s})

    def to_json(self) -> str:
        return json.dumps({"sds": self.sds})

    @staticmethod
    def from_json(text: str) -> "ScalerModel":
        return ScalerModel(json.loads(text)["sds"])

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "model STRING").coalesce(1) \
            .write.mode("overwrite").json(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ScalerModel":
        return ScalerModel.from_json(spark.read.json(path).first().model)


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> ScalerModel:
    """Sample sd of each column; a zero or undefined sd scales to null."""
    r = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in cols]).first()
    sds = {}
    for c in cols:
        v = r[c]
        sds[c] = float(v) if v is not None and v > 0 else None
    return ScalerModel(sds)
