"""Per-instrument autoregressive forecasting on scaled closes.

The pipeline for every symbol at once:

1. scale the close to [0, 1] over the symbol's whole series (min-max);
2. number the rows and split them 70/15/15 in date order;
3. build samples: the previous ``lookback`` scaled closes within the same
   split as inputs, the current scaled close as label;
4. fit one least-squares model per symbol on its training samples;
5. score samples natively: intercept plus the dot product of the lags and
   the coefficients (``zip_with`` + ``aggregate``), mapped back to prices.

Only step 4 leaves the JVM: one grouped pandas call per symbol whose input is
the symbol's training samples, bounded by the length of its series (one row
per day or per hour), never by the size of the raw data. The models are a
small table (one row per symbol) joined back on ``symbol``. When only each
symbol's last prediction is needed, :func:`fit_predict_last` fits and scores
in the same grouped call instead, so the samples are built once.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The grouped fit runs in Python workers; ship its code with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOOKBACK = 60
TRAIN_SHARE = 0.7
TEST_START_SHARE = 0.85

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("n_train", T.LongType()),
    ]
)


def _scaled(x: Column, lo: Column, hi: Column) -> Column:
    return F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def unscale(x: Column | str, lo: Column | str, hi: Column | str) -> Column:
    """Map a scaled value back to its units: x*(max - min) + min, without clipping."""
    x, lo, hi = (F.col(c) if isinstance(c, str) else c for c in (x, lo, hi))
    return x * (hi - lo) + lo


def feature_ranges(df: DataFrame, cols: list[str], key: str = "symbol") -> DataFrame:
    """Least and greatest non-null value of each column per symbol, one row per (symbol, feature)."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    wide = df.groupBy(key).agg(*aggs)
    stacked = wide.select(
        key,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.col(f"{c}__min").cast("double").alias("min_value"),
                        F.col(f"{c}__max").cast("double").alias("max_value"),
                    )
                    for c in cols
                ]
            )
        ).alias("_r"),
    )
    return stacked.select(key, "_r.feature", "_r.min_value", "_r.max_value")


def _bounds(feature: str) -> tuple[Column, Column]:
    found = F.try_element_at("_ranges", F.lit(feature))
    return found["lo"], found["hi"]


def minmax_scale(df: DataFrame, cols: list[str], key: str = "symbol", ranges: DataFrame | None = None) -> DataFrame:
    """Scale each column to [0, 1] per symbol over all its rows; a constant column becomes 0.

    Uses whole-partition windows, so the ranges come from the same pass as the
    rows (no join back to an aggregate). Nulls stay null. With ``ranges``, a table
    as :func:`feature_ranges` returns it, rows are scaled by those instead, for example by
    the ranges a model was trained with: new values may then lie outside [0, 1], and a
    column without a range becomes null.
    """
    if ranges is not None:
        pair = F.struct(F.col("min_value").alias("lo"), F.col("max_value").alias("hi"))
        known = ranges.where(F.col("feature").isin(cols)).groupBy(key).agg(
            F.map_from_entries(F.collect_list(F.struct("feature", pair))).alias("_ranges")
        )
        joined = df.join(known, key, "left").withColumns({c: _scaled(F.col(c), *_bounds(c)) for c in cols})
        return joined.select(*df.columns)
    whole = Window.partitionBy(key)
    scaled = {c: _scaled(F.col(c), F.min(c).over(whole), F.max(c).over(whole)) for c in cols}
    return df.withColumns(scaled)


def feature_drift(rows: DataFrame, cols: list[str], key: str = "symbol", tolerance: float = 1e-9) -> DataFrame:
    """How far each feature left its training range afterwards, one row per symbol and feature.

    ``rows`` has the columns of :func:`chrono_split`. A value counts as ``below`` or ``above``
    if it passes the bound by more than ``tolerance`` of the bound's size. Without any training value
    the bounds are null and nothing counts; without later values, or with a constant training
    feature, the scaled extremes are null.
    """
    trained = rows.where(F.col("split") == "train").groupBy(key).agg(
        F.array(
            *[F.struct(F.min(c).cast("double").alias("lo"), F.max(c).cast("double").alias("hi")) for c in cols]
        ).alias("bound")
    )
    later = F.when(F.col("split") != "train", F.array(*[F.col(c).cast("double") for c in cols]))
    # Bounds meet the rows before these are stacked, so that only partial counts are shuffled by feature.
    paired = rows.select(key, F.coalesce(later, F.array_repeat(F.lit(None).cast("double"), len(cols))).alias("value"))
    stacked = paired.join(trained, key).select(key, F.posexplode(F.arrays_zip("value", "bound")))
    stacked = stacked.select(key, "pos", "col.value", "col.bound.lo", "col.bound.hi")
    value, lo, hi = F.col("value"), F.col("lo"), F.col("hi")
    counted = stacked.groupBy(key, "pos").agg(
        F.min("lo").alias("min_value"),
        F.max("hi").alias("max_value"),
        F.count("value").alias("days"),
        F.count_if(value < lo - tolerance * F.abs(lo)).alias("below"),
        F.count_if(value > hi + tolerance * F.abs(hi)).alias("above"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    width = F.col("max_value") - F.col("min_value")
    return counted.select(
        key,
        F.get(F.array(*[F.lit(c) for c in cols]), F.col("pos")).alias("feature"),
        "min_value",
        "max_value",
        "days",
        "below",
        "above",
        F.try_divide(F.col("least") - F.col("min_value"), width).alias("least_scaled"),
        F.try_divide(F.col("greatest") - F.col("min_value"), width).alias("greatest_scaled"),
    )


def split_label(i: Column, n: Column, train: float = TRAIN_SHARE, test_start: float = TEST_START_SHARE) -> Column:
    """train if i <= train*n, test if i >= test_start*n, else validation (double arithmetic)."""
    i, n = i.cast("double"), n.cast("double")
    return (
        F.when(i <= F.lit(train) * n, F.lit("train"))
        .when(i >= F.lit(test_start) * n, F.lit("test"))
        .otherwise(F.lit("validation"))
    )


def split_start(split: Column, n: Column, train: float = TRAIN_SHARE, test_start: float = TEST_START_SHARE) -> Column:
    """First row index of a row's split, from the same double-precision bounds."""
    n = n.cast("double")
    return (
        F.when(split == "train", F.lit(0))
        .when(split == "validation", F.floor(F.lit(train) * n) + 1)
        .otherwise(F.ceil(F.lit(test_start) * n))
    )


def chrono_split(df: DataFrame, key: str = "symbol", time_col: str = "date") -> DataFrame:
    """Add ``row_index`` (0-based in time order), ``n`` and ``split`` per series."""
    w = Window.partitionBy(key).orderBy(time_col)
    whole = Window.partitionBy(key)
    numbered = df.withColumns(
        {"row_index": (F.row_number().over(w) - 1).cast("int"), "n": F.count("*").over(whole)}
    )
    return numbered.withColumn("split", split_label(F.col("row_index"), F.col("n")))


def scaled_series(df: DataFrame, key: str = "symbol", time_col: str = "date", value: str = "close") -> DataFrame:
    """The value of every row scaled over its series, with row numbers, split and the series' range.

    Output: key, time, value, ``min_value``, ``max_value``, ``s`` (scaled),
    ``row_index``, ``n``, ``split``. All from one window specification.
    """
    w = Window.partitionBy(key).orderBy(time_col)
    whole = Window.partitionBy(key)
    lo, hi = F.min(value).over(whole), F.max(value).over(whole)
    base = df.select(key, time_col, value).withColumns(
        {
            "min_value": lo,
            "max_value": hi,
            "row_index": (F.row_number().over(w) - 1).cast("int"),
            "n": F.count("*").over(whole),
        }
    )
    return base.withColumns(
        {
            "s": _scaled(F.col(value), F.col("min_value"), F.col("max_value")),
            "split": split_label(F.col("row_index"), F.col("n")),
        }
    )


def lag_samples(series: DataFrame, key: str = "symbol", time_col: str = "date", lookback: int = LOOKBACK) -> DataFrame:
    """Supervised samples: rows with at least ``lookback`` earlier rows in their own split.

    ``lags`` holds the scaled values of the ``lookback`` rows just before the
    sample, oldest first; ``label`` is the sample's own scaled value. Splits
    are contiguous in time, so "same split" is a row-index test and the lags
    come from one sliding frame of the symbol's window.
    """
    w = Window.partitionBy(key).orderBy(time_col)
    frame = w.rowsBetween(-lookback, -1)
    with_lags = series.withColumns(
        {
            "_pos": F.col("row_index") - split_start(F.col("split"), F.col("n")),
            "lags": F.transform(F.collect_list(F.struct(F.col("s").alias("v"))).over(frame), lambda x: x["v"]),
        }
    )
    return with_lags.where(F.col("_pos") >= lookback).withColumn("label", F.col("s")).drop("_pos")


def recent_lags(series: DataFrame, key: str = "symbol", time_col: str = "date", lookback: int = LOOKBACK) -> DataFrame:
    """For the last row of every series with at least ``lookback`` rows: its last ``lookback`` scaled values."""
    w = Window.partitionBy(key).orderBy(time_col)
    frame = w.rowsBetween(-(lookback - 1), 0)
    lags = F.transform(F.collect_list(F.struct(F.col("s").alias("v"))).over(frame), lambda x: x["v"])
    last = series.withColumn("lags", lags).where(
        (F.col("row_index") == F.col("n") - 1) & (F.col("n") >= lookback)
    )
    return last


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Least squares with intercept on one symbol's training samples.

    Lags and labels are centred on their means and solved with ``lstsq``,
    which returns the least-norm coefficients when the lags are collinear; the
    intercept makes the fit pass through the means.
    """
    symbol = pdf["symbol"].iloc[0]
    x = np.array([np.asarray(v, dtype="float64") for v in pdf["lags"]], dtype="float64")
    y = pdf["label"].to_numpy(dtype="float64", na_value=np.nan)
    keep = np.isfinite(y) & np.isfinite(x).all(axis=1)
    x, y = x[keep], y[keep]
    if len(y) == 0:
        return pd.DataFrame(columns=["symbol", "intercept", "coefficients", "n_train"])
    x_mean, y_mean = x.mean(axis=0), y.mean()
    coef, *_ = np.linalg.lstsq(x - x_mean, y - y_mean, rcond=None)
    intercept = float(y_mean - x_mean @ coef)
    return pd.DataFrame(
        {"symbol": [symbol], "intercept": [intercept], "coefficients": [coef.tolist()], "n_train": [len(y)]}
    )


def fit_autoregression(samples: DataFrame, key: str = "symbol") -> DataFrame:
    """One model per symbol with training samples: intercept, coefficients (oldest lag first), n_train."""
    train = samples.where(F.col("split") == "train")
    if key != "symbol":
        train = train.withColumnRenamed(key, "symbol")
    # Selecting ``symbol`` without an alias keeps its attribute, so the grouped
    # fit reuses the samples' partitioning by symbol instead of shuffling again.
    models = train.select("symbol", "lags", "label").groupBy("symbol").applyInPandas(_fit_group, MODEL_SCHEMA)
    return models.withColumnRenamed("symbol", key) if key != "symbol" else models


def _sequential_dot(coef: list[float], lags) -> float | None:
    """Sum of products in lag order, the same additions as :func:`dot`; None when a lag is missing."""
    acc = 0.0
    for c, v in zip(coef, lags):
        if v is None:
            return None
        acc += c * float(v)
    return acc


def _fit_predict_last_group(pdf: pd.DataFrame, time_col: str) -> pd.DataFrame:
    """Fit on one symbol's training samples and score its last row when that row is a test sample."""
    empty = pd.DataFrame({"symbol": pd.Series(dtype=object), time_col: pd.Series(dtype=object),
                          "prediction": pd.Series(dtype="float64")})
    last = pdf[(pdf["split"] == "test") & (pdf["row_index"] == pdf["n"] - 1)]
    if last.empty:
        return empty
    model = _fit_group(pdf[pdf["split"] == "train"])
    if model.empty:
        return empty
    row = last.iloc[0]
    total = _sequential_dot(model["coefficients"].iloc[0], row["lags"])
    prediction = None
    if total is not None:
        scaled = float(model["intercept"].iloc[0]) + total
        lo, hi = float(row["min_value"]), float(row["max_value"])
        prediction = scaled * (hi - lo) + lo
    return pd.DataFrame({"symbol": [row["symbol"]], time_col: [row[time_col]], "prediction": [prediction]})


def fit_predict_last(samples: DataFrame, time_col: str = "date") -> DataFrame:
    """The model's prediction of each symbol's last row, when that row is a test sample, in price units.

    Equal to :func:`fit_autoregression` followed by :func:`predict` on the
    last sample, but fitted and scored in one grouped pass: the samples are
    computed once and no model table is joined back. Only training samples
    and the last row enter the pass, so a group stays bounded by the length
    of the symbol's series. ``samples`` comes from :func:`lag_samples` keyed
    by ``symbol``.
    """
    needed = samples.where(
        (F.col("split") == "train") | ((F.col("split") == "test") & (F.col("row_index") == F.col("n") - 1))
    ).select("symbol", time_col, "split", "row_index", "n", "lags", "label", "min_value", "max_value")
    schema = T.StructType(
        [
            T.StructField("symbol", T.StringType()),
            T.StructField(time_col, samples.schema[time_col].dataType),
            T.StructField("prediction", T.DoubleType()),
        ]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _fit_predict_last_group(pdf, time_col)

    return needed.groupBy("symbol").applyInPandas(run, schema)


def dot(a: Column, b: Column) -> Column:
    """Sum of element-wise products of two arrays, in order."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def predict(samples: DataFrame, models: DataFrame, key: str = "symbol") -> DataFrame:
    """Add ``predicted_scaled`` = intercept + coefficients . lags; symbols without a model drop out.

    Predictions are one step ahead from actual past values and never feed
    back as inputs.
    """
    joined = samples.join(models.select(key, "intercept", "coefficients"), key)
    return joined.withColumn("predicted_scaled", F.col("intercept") + dot(F.col("coefficients"), F.col("lags")))


def backtest_table(scored_test: DataFrame, key: str = "symbol", time_col: str = "date") -> DataFrame:
    """Predicted against actual per test day, scaled and in price units, numbered from day 1."""
    w = Window.partitionBy(key).orderBy(time_col)
    return scored_test.select(
        key,
        time_col,
        F.row_number().over(w).cast("int").alias("day"),
        "predicted_scaled",
        F.col("label").alias("actual_scaled"),
        unscale("predicted_scaled", "min_value", "max_value").alias("predicted"),
        unscale("label", "min_value", "max_value").alias("actual"),
    )


def forecast_errors(scored: DataFrame, value: str = "close", key: str = "symbol") -> DataFrame:
    """Mean squared and mean absolute error per symbol and split, in price units."""
    err = unscale("predicted_scaled", "min_value", "max_value") - F.col(value)
    return scored.groupBy(key, "split").agg(
        F.count("*").alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
    )
