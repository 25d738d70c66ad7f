"""Feature encoding for the delay model as a persistable Spark ML estimator.

``FlightFeatureEncoder`` fits, on training rows only: exact medians of the numeric inputs,
their mean and population deviation after filling (scale 1 for a constant column), the most
frequent value of each categorical input (ties to the smallest), the sorted categories of the
one-hot inputs and first-appearance codes of the airports.  Fitting is three aggregates whose
results are small (one row, or one row per category); only those fitted statistics reach the
driver.  The fitted model applies them with column expressions and writes a dense
``features`` vector (numeric, then one-hot, then ordinal), so scoring stays in the JVM and
works on streams.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens import schemas as S


class _EncoderParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric inputs", TypeConverters.toListString)
    oneHotCols = Param(Params._dummy(), "oneHotCols", "one-hot inputs", TypeConverters.toListString)
    ordinalCols = Param(Params._dummy(), "ordinalCols", "first-appearance coded inputs", TypeConverters.toListString)
    orderCol = Param(Params._dummy(), "orderCol", "column ordering first appearances", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output vector column", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=S.NUMERIC_FEATURES, oneHotCols=S.ONE_HOT_FEATURES,
                         ordinalCols=S.ORDINAL_FEATURES, orderCol="FlightDate", outputCol="features")


def fit_medians(df: DataFrame, cols: list[str]) -> dict:
    """Exact medians (mean of the two middle values for an even count); null when no values."""
    if not cols:
        return {}
    row = df.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: (None if row[c] is None else float(row[c])) for c in cols}


def fill_medians(df: DataFrame, medians: dict) -> list[Column]:
    return [F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double")) if m is not None
            else F.col(c).cast("double") for c, m in medians.items()]


def fit_scaling(df: DataFrame, medians: dict) -> dict:
    if not medians:
        return {}
    filled = fill_medians(df, medians)
    aggs = []
    for c, expr in zip(medians, filled):
        aggs += [F.avg(expr).alias(f"m_{c}"), F.stddev_pop(expr).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    out = {}
    for c in medians:
        std = row[f"s_{c}"]
        out[c] = {"mean": row[f"m_{c}"], "scale": 1.0 if not std else float(std)}
    return out


def fit_modes(df: DataFrame, cols: list[str]) -> dict:
    """Most frequent non-null value per column; ties go to the smallest value."""
    if not cols:
        return {}
    row = df.agg(*[F.mode(F.col(c), deterministic=True).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def fill_modes(modes: dict) -> dict:
    return {c: (F.coalesce(F.col(c), F.lit(m)) if m is not None else F.col(c)) for c, m in modes.items()}


def fit_categories(df: DataFrame, one_hot: list[str], ordinal: list[str], order_col: str, modes: dict) -> tuple:
    """Sorted categories of the one-hot inputs, and airport codes in order of first appearance
    (earliest ``order_col``, ties by code)."""
    filled = fill_modes(modes)
    if not one_hot + ordinal:
        return {}, {}
    structs = [F.struct(F.lit(c).alias("column"), filled[c].cast("string").alias("value")) for c in one_hot + ordinal]
    stacked = df.select(F.col(order_col).alias("_order"), F.inline(F.array(*structs)))
    firsts = (stacked.where(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.min("_order").alias("first")).collect())
    cats: dict = {c: [] for c in one_hot}
    seen: dict = {c: [] for c in ordinal}
    for r in firsts:
        if r["column"] in cats:
            cats[r["column"]].append(r["value"])
        else:
            seen[r["column"]].append((r["first"], r["value"]))
    cats = {c: sorted(v) for c, v in cats.items()}
    codes = {c: [v for _, v in sorted(pairs, key=lambda p: (p[0] is not None, p[0], p[1]))]
             for c, pairs in seen.items()}
    return cats, codes


class FlightFeatureEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, numericCols=None, oneHotCols=None, ordinalCols=None, orderCol=None, outputCol=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, df: DataFrame) -> "FlightFeatureEncoderModel":
        numeric = [c for c in self.getOrDefault("numericCols") if c in df.columns]
        one_hot = [c for c in self.getOrDefault("oneHotCols") if c in df.columns]
        ordinal = [c for c in self.getOrDefault("ordinalCols") if c in df.columns]
        order_col = self.getOrDefault("orderCol")
        medians = fit_medians(df, numeric)
        scaling = fit_scaling(df, medians)
        modes = fit_modes(df, one_hot + ordinal)
        cats, codes = fit_categories(df, one_hot, ordinal, order_col, modes)
        state = {"numeric": [{"feature": c, "median": medians[c], **scaling[c]} for c in numeric],
                 "modes": modes, "one_hot": {c: cats[c] for c in one_hot},
                 "ordinal": {c: codes[c] for c in ordinal},
                 "one_hot_order": one_hot, "ordinal_order": ordinal}
        model = FlightFeatureEncoderModel(state=json.dumps(state), outputCol=self.getOrDefault("outputCol"))
        return self._copyValues(model)


class FlightFeatureEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    state = Param(Params._dummy(), "state", "fitted statistics as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, state=None, outputCol=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    @property
    def fitted(self) -> dict:
        return json.loads(self.getOrDefault("state"))

    def feature_names(self) -> list[str]:
        st = self.fitted
        names = [n["feature"] for n in st["numeric"]]
        for c in st["one_hot_order"]:
            names += [f"{c}_{v}" for v in st["one_hot"][c]]
        return names + list(st["ordinal_order"])

    def encoded_columns(self) -> list[Column]:
        st = self.fitted
        modes = fill_modes(st["modes"])
        cols = []
        for n in st["numeric"]:
            x = F.col(n["feature"]).cast("double")
            if n["median"] is not None:
                x = F.coalesce(x, F.lit(n["median"]))
            cols.append((x - F.lit(n["mean"])) / F.lit(n["scale"]) if n["mean"] is not None else x)
        for c in st["one_hot_order"]:
            v = modes[c].cast("string")
            cols += [F.when(v == F.lit(cat), F.lit(1.0)).otherwise(F.lit(0.0)) for cat in st["one_hot"][c]]
        for c in st["ordinal_order"]:
            codes = st["ordinal"][c]
            if codes:
                lookup = F.create_map(*[x for i, code in enumerate(codes) for x in (F.lit(code), F.lit(float(i)))])
                cols.append(F.coalesce(F.try_element_at(lookup, modes[c].cast("string")), F.lit(float(len(codes)))))
            else:
                cols.append(F.lit(0.0))
        return cols

    def _transform(self, df: DataFrame) -> DataFrame:
        out = self.getOrDefault("outputCol")
        return df.withColumn(out, array_to_vector(F.array(*self.encoded_columns())))
