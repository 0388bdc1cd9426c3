"""Fit, store and score regression models per (market, target) design.

Fits run as grouped pandas functions: one group is one design (with its validation
folds), bounded by the months of the span. The output of a fit is a single
long "model store" table holding, by ``kind``:

* ``pred``: a prediction for every design date of the group, with its role/split;
* ``term``: linear coefficients with the column means and stds they apply to;
* ``node``: tree nodes (feature, threshold, children, value, impurity gain).

Integer columns that do not apply to a row kind (fold outside validation, tree
fields outside node rows) hold -1.

The store is written under the checkpoint folder, so scoring, importances, metrics
and scenarios are Spark queries over saved models rather than refits.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.operators import learners as L
from demandlens.operators.design import LABEL
from demandlens.session import scratch_path, spread

LINEAR = ("ols", "elastic_net")
FAMILIES = (*LINEAR, "random_forest", "gbt", "sampled_gbt")

DEFAULT_PARAMS: dict[str, dict] = {
    "ols": {},
    "elastic_net": {"alpha": 1.0, "l1_ratio": 0.5},
    "random_forest": {"n_trees": 100, "max_depth": None, "min_split": 2, "min_leaf": 1, "feature_fraction": 1.0, "seed": 42},
    "gbt": {"n_trees": 100, "rate": 0.1, "max_depth": 3, "subsample": 1.0, "feature_fraction": 1.0, "seed": 42},
    "sampled_gbt": {"n_trees": 100, "rate": 0.3, "max_depth": 6, "subsample": 0.8, "feature_fraction": 0.8, "seed": 42},
}

STORE_SCHEMA = T.StructType(
    [
        T.StructField("market_id", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("role", T.StringType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("term", T.StringType()),
        T.StructField("coef", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("gain", T.DoubleType()),
    ]
)
_COLS = [f.name for f in STORE_SCHEMA.fields]


def fit_models(family: str, x: np.ndarray, y: np.ndarray, train: np.ndarray, params: dict) -> list:
    """Fit one family on dense arrays, once for each line of ``train`` (which rows to use).

    A model is a linear (b0, w) pair or a tree ensemble.
    """
    p = {**DEFAULT_PARAMS[family], **(params or {})}
    if family == "ols":
        return [L.ols_min_norm(x[rows], y[rows]) for rows in train]
    if family == "elastic_net":
        return [L.elastic_net(x[rows], y[rows], p["alpha"], p["l1_ratio"]) for rows in train]
    if family == "random_forest":
        return L.random_forests(x, y, train, p["n_trees"], p["max_depth"], p["min_split"], p["min_leaf"], p["feature_fraction"], p["seed"])
    if family in ("gbt", "sampled_gbt"):
        return L.boosted_trees(
            x, y, train, p["n_trees"], p["rate"], p["max_depth"], p["subsample"], p["feature_fraction"],
            p.get("min_split", 2), p.get("min_leaf", 1), p["seed"],
        )
    raise ValueError(f"unknown model family {family!r}")


def fit_model(family: str, x: np.ndarray, y: np.ndarray, params: dict):
    """One model of ``fit_models`` on all rows."""
    return fit_models(family, x, y, np.ones((1, y.size), dtype=bool), params)[0]


def predict(model, x: np.ndarray) -> np.ndarray:
    if isinstance(model, tuple):
        b0, w = model
        return b0 + x @ w
    return model.predict(x)


def _node_rows(model: L.Ensemble, names: list[str]) -> dict:
    """The nodes of all trees of a model as columns of the store."""
    sizes = [len(t.value) for t in model.trees]
    found = {c: np.concatenate([getattr(t, c) for t in model.trees]) for c in ("feature", "threshold", "left", "right", "value", "gain")}
    return {
        "kind": "node", "tree": np.repeat(np.arange(len(sizes)), sizes), "node": np.concatenate([np.arange(k) for k in sizes]),
        "term": np.array([*names, None], dtype=object)[found.pop("feature")], **found,
        "coef": 1.0 / len(sizes) if model.average else model.rate, "mean": model.base,
    }


def _fitter(families: list[tuple[str, str, dict]], standardize: bool, keep_models: bool, has_fold: bool):
    """Fits of one design. Its folds come together, so that their trees grow side by side."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        folds = pdf["fold"] if has_fold else pd.Series(-1, index=pdf.index)
        roles = pdf[["date", "role"]].assign(fold=folds).drop_duplicates(["fold", "date"]).pivot(index="fold", columns="date", values="role")
        cells = pdf.drop_duplicates(["date", "name"]) if has_fold else pdf
        wide = cells.pivot(index="date", columns="name", values="value").sort_index()
        names = sorted(c for c in wide.columns if c != LABEL)
        x = wide[names].to_numpy(dtype=float)
        y = wide[LABEL].to_numpy(dtype=float)
        roles = roles[(roles == "train").any(axis=1)]
        if roles.empty:
            return pd.DataFrame(columns=_COLS)
        train = (roles == "train").to_numpy()
        head = {"market_id": int(pdf["market_id"].iloc[0]), "target": pdf["target"].iloc[0]}
        scales = [L.scale_params(x[rows]) if standardize else (np.zeros(len(names)), np.ones(len(names))) for rows in train]
        scaled = [L.zscore(x, *scale) if standardize else x for scale in scales]
        out = []
        for label, family, params in families:
            if has_fold and not keep_models and family not in LINEAR:
                # The scale of a column does not change how trees split the rows.
                models, seen = fit_models(family, x, y, train, params), [x] * len(train)
            else:
                models, seen = [fit_model(family, xm[rows], y[rows], params) for xm, rows in zip(scaled, train)], scaled
            for fold, role, model, xm, (mean, std) in zip(roles.index, roles.to_numpy(), models, seen, scales):
                own = {**head, "fold": int(fold), "model": label}
                here = pd.notna(role)
                out.append({**own, "kind": "pred", "date": wide.index.to_numpy()[here], "role": role[here], "label": y[here],
                            "prediction": predict(model, xm[here])})
                if not keep_models:
                    continue
                if isinstance(model, tuple):
                    b0, w = model
                    out.append({**own, "kind": "term", "term": ["intercept", *names], "coef": [b0, *w], "mean": [0.0, *mean], "std": [1.0, *std]})
                else:
                    out.append({**own, **_node_rows(model, names)})
        res = pd.concat([pd.DataFrame(o) for o in out], ignore_index=True).reindex(columns=_COLS)
        for c in ("tree", "node", "left", "right", "fold"):
            res[c] = res[c].astype("float64").fillna(-1).astype("int32")
        for c in ("model", "kind", "role", "term", "date", "target"):
            res[c] = res[c].astype(object).where(res[c].notna(), None)
        return res

    return run


def fit_groups(
    rows: DataFrame,
    families: list[tuple[str, str, dict]],
    standardize: bool,
    keep_models: bool = True,
    by_fold: bool = False,
) -> DataFrame:
    """Fit every family on each group's train rows and score all of its rows.

    ``rows``: (market_id, target[, fold], date, role, name, value) in long design form.
    ``families``: (output name, family, params). Columns are z-scored with the train
    rows' mean and population std when ``standardize``.
    """
    keys = ["market_id", "target"]
    cols = keys + (["fold"] if by_fold else []) + ["date", "role", "name", "value"]
    return spread(rows.select(*cols), *keys).groupBy(*keys).applyInPandas(
        _fitter(families, standardize, keep_models, by_fold), STORE_SCHEMA
    )


def fit_chosen(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Fit one model per design: ``chosen`` has its family and parameters (as JSON)."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        family, params = pdf["family"].iloc[0], json.loads(pdf["params"].iloc[0])
        return _fitter([(family, family, params)], False, True, False)(pdf)

    keys = ["market_id", "target"]
    rows = rows.select(*keys, "date", "role", "name", "value").join(chosen, keys)
    return spread(rows, *keys).groupBy(*keys).applyInPandas(run, STORE_SCHEMA)


def save_store(store: DataFrame, path: str | None = None) -> DataFrame:
    """Write a model store (partitioned by kind) and read it back as the saved models."""
    spark = store.sparkSession
    path = path or scratch_path(spark, "models")
    store.write.mode("overwrite").partitionBy("kind").parquet(path)
    return load_store(spark, path)


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table under the working folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def with_split(design: DataFrame, split: DataFrame) -> DataFrame:
    """Attach the holdout split to every design row as its role."""
    return design.join(split.withColumnRenamed("split", "role"), ["market_id", "target", "date"])


def predictions(store: DataFrame) -> DataFrame:
    return store.filter(F.col("kind") == "pred").select(
        "market_id", "target", "fold", "model", "date", "role", "label", "prediction"
    )


def stored_items(store: DataFrame) -> DataFrame:
    """The store as one row per prediction, linear term and tree node, each with its ``value``.

    Node values of boosted models include the learning rate, and their start value is a tree
    of one node after the others, so a prediction is the sum of the leaves reached.
    """
    keys = ["market_id", "target", "model"]
    none = F.lit(None)
    boosted, split = F.col("model") != "random_forest", F.col("term").isNotNull()

    def items(kind: str, rows: DataFrame, **own) -> DataFrame:
        columns = {
            "date": "date", "term": "string", "mean": "double", "std": "double", "tree": "int", "node": "int", "feature": "string",
            "threshold": "double", "left_node": "int", "right_node": "int", "gain": "double", "value": "double",
        }
        return rows.select(*keys, F.lit(kind).alias("kind"), *(own.get(c, none).cast(t).alias(c) for c, t in columns.items()))

    nodes = store.filter(F.col("kind") == "node")
    starts = nodes.filter(boosted).groupBy(*keys).agg(F.max("tree").alias("last"), F.first("mean").alias("start"))
    column = F.when(F.col("term") != "intercept", F.lit(True))
    parts = [
        items("prediction", store.filter(F.col("kind") == "pred"), date=F.col("date"), value=F.col("prediction")),
        items("term", store.filter(F.col("kind") == "term"), term=F.col("term"), value=F.col("coef"),
              mean=F.when(column, F.col("mean")), std=F.when(column, F.col("std"))),
        items("node", nodes, tree=F.col("tree"), node=F.col("node"), feature=F.col("term"),
              value=F.when(boosted, F.col("value") * F.col("coef")).otherwise(F.col("value")),
              **{c: F.when(split, F.col(s)) for c, s in (("threshold", "threshold"), ("left_node", "left"), ("right_node", "right"), ("gain", "gain"))}),
        items("node", starts, tree=F.col("last") + 1, node=F.lit(0), value=F.col("start")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def linear_terms(store: DataFrame) -> DataFrame:
    return store.filter(F.col("kind") == "term").select("market_id", "target", "model", "term", "coef", "mean", "std")


def score_linear(rows: DataFrame, terms: DataFrame, keys: list[str]) -> DataFrame:
    """Linear predictions of long rows ``keys + (name, value)`` from stored terms.

    prediction = intercept + Σ coef · z, z = (value − mean) / std (0 where std is 0).
    """
    t = terms.filter(F.col("term") != "intercept").select("market_id", "target", "model", F.col("term").alias("name"), "coef", "mean", "std")
    z = F.when(F.col("std") > 0, (F.col("value") - F.col("mean")) / F.col("std")).otherwise(F.lit(0.0))
    s = rows.join(t, ["market_id", "target", "name"]).groupBy(*keys, "model").agg(F.sum(F.col("coef") * z).alias("_s"))
    icpt = terms.filter(F.col("term") == "intercept").select("market_id", "target", "model", F.col("coef").alias("_b0"))
    return s.join(icpt, ["market_id", "target", "model"]).select(*keys, "model", (F.col("_b0") + F.col("_s")).alias("prediction"))


def feature_importance(store: DataFrame, design_names: DataFrame) -> DataFrame:
    """Impurity-based importance of every design column per tree model, ranked.

    Per tree, gains are summed by column and normalized; the model's importance is the
    mean over its trees, renormalized to sum to 1 (all 0 if no tree split).
    """
    nodes = store.filter((F.col("kind") == "node") & F.col("term").isNotNull())
    per_tree = nodes.groupBy("market_id", "target", "model", "tree", F.col("term").alias("feature")).agg(F.sum("gain").alias("g"))
    tw = Window.partitionBy("market_id", "target", "model", "tree")
    norm = per_tree.withColumn("g", F.try_divide(F.col("g"), F.sum("g").over(tw)))
    n_trees = store.filter(F.col("kind") == "node").groupBy("market_id", "target", "model").agg(F.count_distinct("tree").alias("nt"))
    avg = norm.groupBy("market_id", "target", "model", "feature").agg(F.sum(F.coalesce("g", F.lit(0.0))).alias("g")).join(
        n_trees, ["market_id", "target", "model"]
    ).withColumn("g", F.col("g") / F.col("nt"))
    mw = Window.partitionBy("market_id", "target", "model")
    imp = avg.withColumn("importance", F.coalesce(F.try_divide(F.col("g"), F.sum("g").over(mw)), F.lit(0.0)))
    every = n_trees.select("market_id", "target", "model").join(design_names, ["market_id", "target"])
    full = every.join(imp.select("market_id", "target", "model", "feature", "importance"), ["market_id", "target", "model", "feature"], "left")
    full = full.withColumn("importance", F.coalesce("importance", F.lit(0.0)))
    rw = Window.partitionBy("market_id", "target", "model").orderBy(F.col("importance").desc(), F.col("feature").asc())
    return full.withColumn("rank", F.row_number().over(rw).cast("int")).select(
        "market_id", "target", "model", "feature", "importance", "rank"
    )
