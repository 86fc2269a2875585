"""Machine learning on daily machine features: scrap risk, output forecast, fault risk and machine groups.

Models are Spark MLlib pipelines fitted on days before a cutoff date and
scored on later days, so nothing from the scored days reaches the model.
Features for a day use only data known before that day starts.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from plantlens.config import ANALYSIS_PERIOD, Period
from plantlens.functions.numeric import ratio
from plantlens.functions.time import iso_weekday
from plantlens.operators.intervals import downtime_episodes, state_intervals
from plantlens.operators.oee import state_time
from plantlens.operators.stats import confusion_counts, regression_errors
from plantlens.plans.common import clean_decl, with_line
from plantlens.plans.efficiency import machine_oee
from plantlens.session import materialize
from plantlens.sources.clean import readings, readings_feed
from plantlens.sources.readers import PlantTables
from plantlens.sources.writers import overwrite_table, table_path
from plantlens.streaming.sinks import read_table

CUTOFF = "2023-01-01"
SCRAP_FEATURES = ("good_lag1", "good_lag7", "scrap_rate_lag1", "temp_lag1", "fault_us_lag1", "weekday")


def _shifted(df: DataFrame, days: int, cols: dict[str, str]) -> DataFrame:
    """``df`` keyed by ``(machine_id, day)`` moved ``days`` later, with columns renamed."""
    return df.select("machine_id", F.date_add("day", days).alias("day"),
                     *[F.col(src).alias(dst) for src, dst in cols.items()])


def feature_table(t: PlantTables, cutoff: str = CUTOFF, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """One row per machine and UTC day with declarations: targets, lagged features and a train flag."""
    daily = (clean_decl(t, period).groupBy("machine_id", F.to_date("ts").alias("day"))
             .agg(F.sum("total_qty").alias("_total"), F.sum("scrap_qty").alias("_scrap"))
             .select("machine_id", "day", (F.col("_total") - F.col("_scrap")).alias("good"),
                     ratio("_scrap", "_total").alias("scrap_rate")))
    temp = (readings(t.spark, t.root, ("temp_c",)).groupBy("machine_id", F.to_date("ts").alias("day"))
            .agg(F.avg("value").alias("temp")))
    fault = state_time(state_intervals(t.state_events(), period)).select("machine_id", "day", "fault_us")
    keys = ["machine_id", "day"]
    out = (daily
           .join(_shifted(daily, 1, {"good": "good_lag1", "scrap_rate": "scrap_rate_lag1"}), keys, "left")
           .join(_shifted(daily, 7, {"good": "good_lag7"}), keys, "left")
           .join(_shifted(temp, 1, {"temp": "temp_lag1"}), keys, "left")
           .join(_shifted(fault, 1, {"fault_us": "fault_us_lag1"}), keys, "left"))
    return out.select(
        "machine_id", "day", "good", "scrap_rate", (F.col("scrap_rate") > 0.05).alias("label_high_scrap"),
        "good_lag1", "good_lag7", "scrap_rate_lag1", "temp_lag1",
        F.coalesce("fault_us_lag1", F.lit(0)).alias("fault_us_lag1"),
        iso_weekday("day").alias("weekday"), (F.col("day") < F.to_date(F.lit(cutoff))).alias("is_train"))


def daily_feature_table(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """The daily machine feature table with its train/test split by date."""
    return feature_table(PlantTables(spark, root), cutoff)


def _model_inputs(df: DataFrame, numeric: tuple[str, ...]) -> DataFrame:
    """Fill NULL numeric features with -1 and add a 0/1 missing indicator for each, so no row is dropped."""
    for c in numeric:
        df = (df.withColumn(f"{c}_missing", F.col(c).isNull().cast("double"))
                .withColumn(f"{c}_x", F.coalesce(F.col(c).cast("double"), F.lit(-1.0))))
    return df


def _scrap_pipeline(numeric: tuple[str, ...], seed: int) -> Pipeline:
    inputs = [f"{c}_x" for c in numeric] + [f"{c}_missing" for c in numeric] + ["machine_type_idx"]
    return Pipeline(stages=[
        StringIndexer(inputCol="machine_type", outputCol="machine_type_idx", handleInvalid="keep"),
        VectorAssembler(inputCols=inputs, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed,
                      maxBins=64),
    ])


def _with_type(features: DataFrame, t: PlantTables) -> DataFrame:
    return with_line(features, t, "machine_type").withColumn(
        "machine_type", F.coalesce(F.col("machine_type"), F.lit("unknown")))


def fit_scrap_risk(t: PlantTables, seed: int = 7) -> tuple[PipelineModel, DataFrame]:
    """Fit the scrap-risk model on training days; returns the model and the prepared feature rows."""
    rows = materialize(_model_inputs(_with_type(feature_table(t), t), SCRAP_FEATURES))
    train = (rows.where(F.col("is_train") & F.col("label_high_scrap").isNotNull())
             .withColumn("label", F.col("label_high_scrap").cast("double")))
    return _scrap_pipeline(SCRAP_FEATURES, seed).fit(train), rows


def _inputs_stamp(t: PlantTables, *settings: object) -> str:
    """A name for the present state of the files a model is fitted on, and its settings.

    Only the files' paths, sizes and times of change are read, not their rows.
    """
    info = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    feeds = [t.declarations(), t.state_events(), t.machines(), readings_feed(t.spark, t.root)]
    files = reduce(DataFrame.union, [f.select(F.xxhash64(*info).alias("file")).distinct() for f in feeds])
    state = files.agg(F.count("file"), F.bit_xor("file")).first()
    return hashlib.sha1(repr((*state, *settings)).encode()).hexdigest()[:16]


def scored_scrap_risk(t: PlantTables, seed: int = 7) -> tuple[PipelineModel, DataFrame]:
    """The scrap-risk model for the present input and its scores of the test days.

    The model is fitted once and saved with its scores; jobs on the same input
    read them.  When a feed's files change, the next job fits a new model.  A
    marker is written last, so a fit that was stopped is not taken for a whole one.
    """
    spark = t.spark
    base = table_path(spark, t.root, f"models/scrap_risk/{_inputs_stamp(t, SCRAP_FEATURES, CUTOFF, ANALYSIS_PERIOD, seed)}")
    if not read_table(spark, f"{base}/complete", StructType([StructField("id", LongType())])).head(1):
        model, rows = fit_scrap_risk(t, seed)
        model.write().overwrite().save(f"{base}/model")
        scored = (model.transform(rows.where(~F.col("is_train")))
                  .select("machine_id", "day", F.col("label_high_scrap").alias("label"),
                          vector_to_array("probability")[1].alias("probability")))
        overwrite_table(scored, f"{base}/scores")
        overwrite_table(spark.range(1), f"{base}/complete")
    return PipelineModel.load(f"{base}/model"), spark.read.parquet(f"{base}/scores")


def scrap_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a test day's scrap rate exceeds 5%, from a model fitted on earlier days."""
    return scored_scrap_risk(PlantTables(spark, root))[1]


def scrap_risk_importances(spark: SparkSession, root: str) -> DataFrame:
    """Relative importance of each input of the scrap-risk model, summing to 1.

    A feature's importance adds up its value and its missing-value indicator.
    """
    model, _ = scored_scrap_risk(PlantTables(spark, root))
    weights = model.stages[-1].featureImportances.toArray().tolist()
    n = len(SCRAP_FEATURES)
    names = list(SCRAP_FEATURES) + list(SCRAP_FEATURES) + ["machine_type"]
    totals: dict[str, float] = {}
    for name, w in zip(names, weights[: 2 * n + 1]):
        totals[name] = totals.get(name, 0.0) + float(w)
    norm = sum(totals.values()) or 1.0
    rows = [(name, totals.get(name, 0.0) / norm) for name in [*SCRAP_FEATURES, "machine_type"]]
    return spark.createDataFrame(rows, "feature string, importance double")


FORECAST_FEATURES = ("good_lag1", "good_lag7", "weekday", "fault_us_lag1")


def next_day_output_forecast(spark: SparkSession, root: str, seed: int = 11) -> DataFrame:
    """Forecast of each machine's good pieces per test day from one model pooled over machines.

    A gradient-boosted model with absolute loss is fitted on training days.
    The last fifth of the training days is held out to choose how much to
    trust it against yesterday's value (a blend weight in steps of 0.25);
    the final model is refitted on all training days.
    """
    t = PlantTables(spark, root)
    rows = _model_inputs(_with_type(feature_table(t), t), ("good_lag7",))
    rows = materialize(rows.where(F.col("good_lag1").isNotNull())
                       .withColumn("label", F.col("good").cast("double")))
    inputs = ["good_lag1", "good_lag7_x", "good_lag7_missing", "weekday", "fault_us_lag1", "machine_type_vec"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="machine_type", outputCol="machine_type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["machine_type_idx"], outputCols=["machine_type_vec"]),
        VectorAssembler(inputCols=inputs, outputCol="features"),
        GBTRegressor(labelCol="label", featuresCol="features", lossType="absolute", maxIter=40, maxDepth=4,
                     seed=seed),
    ])
    train = rows.where(F.col("is_train"))
    split = train.agg(F.percentile_approx(F.unix_date("day"), 0.8).alias("d")).first()["d"]
    fit_part = train.where(F.unix_date("day") < split)
    hold = train.where(F.unix_date("day") >= split)
    held = pipeline.fit(fit_part).transform(hold)
    weights = [0.0, 0.25, 0.5, 0.75, 1.0]
    errors = held.agg(*[F.avg(F.abs(F.col("label") - (w * F.col("prediction") + (1 - w) * F.col("good_lag1"))))
                        .alias(f"w{i}") for i, w in enumerate(weights)]).first()
    best = min(range(len(weights)), key=lambda i: (errors[f"w{i}"], -i))
    w = weights[best]
    model = pipeline.fit(train)
    scored = model.transform(rows.where(~F.col("is_train")))
    return scored.select("machine_id", "day", F.col("good").alias("actual"),
                         (w * F.col("prediction") + (1 - w) * F.col("good_lag1")).alias("forecast"))


def naive_forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the yesterday-equals-today forecast of good output on test days, per line."""
    t = PlantTables(spark, root)
    rows = with_line(feature_table(t), t).where(~F.col("is_train") & F.col("good_lag1").isNotNull())
    err = (F.col("good") - F.col("good_lag1")).cast("double")
    return rows.groupBy("line_code").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"))


def forecast_accuracy_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error of the pooled output forecast per production line, next to the naive forecast's error.

    Both forecasts are scored on the same test machine days (those whose
    previous day's output is known).  ``skill`` is ``1 - mae / naive_mae``:
    above 0 when the model beats yesterday-equals-today, NULL when the naive
    error is 0.
    """
    t = PlantTables(spark, root)
    scored = next_day_output_forecast(spark, root)
    naive = feature_table(t).select("machine_id", "day", "good_lag1")
    rows = with_line(scored.join(naive, ["machine_id", "day"]), t)
    rows = rows.where(F.col("forecast").isNotNull() & F.col("good_lag1").isNotNull())
    model = regression_errors(rows, ["line_code"], "actual", "forecast")
    base = regression_errors(rows, ["line_code"], "actual", "good_lag1").select(
        F.col("line_code").alias("_line"), *[F.col(c).alias(f"naive_{c}") for c in ("mae", "rmse", "bias")])
    return (model.join(base, model["line_code"].eqNullSafe(base["_line"]), "left").drop("_line")
            .withColumn("skill", F.lit(1.0) - F.try_divide(F.col("mae"), F.col("naive_mae"))))


def scrap_risk_confusion(spark: SparkSession, root: str, cut: float = 0.5) -> DataFrame:
    """Confusion counts, precision and recall of the scrap-risk model per machine type on held-out days."""
    t = PlantTables(spark, root)
    typed = _with_type(scrap_risk_model(spark, root), t)
    return confusion_counts(typed, ["machine_type"], "label", "probability", cut)


FAULT_FEATURES = ("faults_7d", "faults_30d", "fault_us_d", "days_since_fault", "temp_d", "vibration_d",
                  "maint_30d", "corrective_30d", "planned_us_d", "weekday_next")


def fault_features(t: PlantTables, cutoff: str = CUTOFF, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """One row per machine and day with planned time: history features up to the day and next-day label."""
    iv = state_intervals(t.state_events(), period)
    days = state_time(iv).where(F.col("planned_us") > 0).select("machine_id", "day", "fault_us", "planned_us")
    days = days.where(F.col("day") < F.date_sub(period.end_date(), 1))
    starts = (downtime_episodes(iv, ("FAULT",)).groupBy("machine_id", F.to_date("start_ts").alias("day"))
              .agg(F.count(F.lit(1)).alias("n_start")))
    found = readings(t.spark, t.root, ("temp_c", "vibration_mm_s"))
    sensors = (found.groupBy("machine_id", F.to_date("ts").alias("day"))
               .agg(F.avg(F.when(F.col("signal") == "temp_c", F.col("value"))).alias("temp_d"),
                    F.avg(F.when(F.col("signal") == "vibration_mm_s", F.col("value"))).alias("vibration_d")))
    maint = (t.maintenance().groupBy("machine_id", F.to_date("opened_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("n_maint"),
                  F.count(F.when(F.upper(F.trim("kind")) == "CORRECTIVE", 1)).alias("n_corr")))
    # A calendar of every machine day in the period carries the rolling sums; it is bounded by machines x days.
    cal = (days.select("machine_id").distinct()
           .select("machine_id", F.explode(F.sequence(period.start_date(), F.date_sub(period.end_date(), 1)))
                   .alias("day")))
    cal = (cal.join(starts, ["machine_id", "day"], "left").join(maint, ["machine_id", "day"], "left")
           .fillna(0, ["n_start", "n_maint", "n_corr"]))
    w = Window.partitionBy("machine_id").orderBy(F.unix_date("day"))
    cal = (cal.withColumn("faults_7d", F.sum("n_start").over(w.rangeBetween(-6, 0)))
              .withColumn("faults_30d", F.sum("n_start").over(w.rangeBetween(-29, 0)))
              .withColumn("maint_30d", F.sum("n_maint").over(w.rangeBetween(-29, 0)))
              .withColumn("corrective_30d", F.sum("n_corr").over(w.rangeBetween(-29, 0)))
              .withColumn("_last_fault", F.last(F.when(F.col("n_start") > 0, F.col("day")), ignorenulls=True)
                          .over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("days_since_fault", F.date_diff("day", "_last_fault"))
              .withColumn("label", F.lead("n_start").over(w) > 0))
    out = (days.join(cal, ["machine_id", "day"]).join(sensors, ["machine_id", "day"], "left")
           .select("machine_id", "day", "label", "faults_7d", "faults_30d", F.col("fault_us").alias("fault_us_d"),
                   "days_since_fault", "temp_d", "vibration_d", "maint_30d", "corrective_30d",
                   F.col("planned_us").alias("planned_us_d"),
                   iso_weekday(F.date_add("day", 1)).alias("weekday_next"),
                   (F.col("day") < F.to_date(F.lit(cutoff))).alias("is_train")))
    return out


def fault_risk_next_day(spark: SparkSession, root: str, seed: int = 5) -> DataFrame:
    """Probability of a fault on the next day for each machine day with planned time, scored on test days."""
    t = PlantTables(spark, root)
    rows = materialize(_model_inputs(_with_type(fault_features(t), t), FAULT_FEATURES))
    train = rows.where(F.col("is_train")).withColumn("label_d", F.col("label").cast("double"))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="machine_type", outputCol="machine_type_idx", handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_x" for c in FAULT_FEATURES] + [f"{c}_missing" for c in FAULT_FEATURES]
                        + ["machine_type_idx"], outputCol="features"),
        GBTClassifier(labelCol="label_d", featuresCol="features", maxIter=40, maxDepth=4, seed=seed),
    ])
    model = pipeline.fit(train)
    scored = model.transform(rows.where(~F.col("is_train")))
    return scored.select("machine_id", "day", "label", vector_to_array("probability")[1].alias("probability"))


CLUSTER_FEATURES = ("availability", "performance", "quality", "mttr_minutes")


def machine_clusters(spark: SparkSession, root: str, k: int = 4, seeds: int = 8,
                     period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Groups of machines alike in availability, performance, quality and repair time (k-means).

    Features are standardised to mean 0 and population deviation 1 over the
    machines; the best of several seeded k-means runs (lowest within-cluster
    sum of squares) is kept, and clusters are numbered by their smallest machine id.
    The machine table is small (one row per machine), so the window statistics
    over it are cheap.
    """
    from plantlens.plans.efficiency import reliability_by_machine

    m = machine_oee(PlantTables(spark, root), period).select("machine_id", "availability", "performance",
                                                            "quality")
    rel = reliability_by_machine(spark, root, period).select(
        "machine_id", F.coalesce("mttr_minutes", F.lit(0.0)).alias("mttr_minutes"))
    feats = m.join(rel, "machine_id").dropna(subset=list(CLUSTER_FEATURES))
    everyone = Window.partitionBy(F.lit(1))
    for c in CLUSTER_FEATURES:
        sd = F.stddev_pop(c).over(everyone)
        feats = feats.withColumn(f"{c}_z", F.when(sd > 0, (F.col(c) - F.avg(c).over(everyone)) / sd)
                                 .otherwise(F.lit(0.0)))
    vec = VectorAssembler(inputCols=[f"{c}_z" for c in CLUSTER_FEATURES], outputCol="features").transform(feats)
    vec = materialize(vec.select("machine_id", "features"))
    n = vec.count()
    kk = max(1, min(k, n))
    best, best_rank = None, None
    for s in range(seeds):
        model = KMeans(k=kk, seed=s, maxIter=100, tol=0.0, featuresCol="features").fit(vec)
        cost = model.summary.trainingCost
        # Machines with equal features can leave fewer clusters than asked for.
        rank = (-len(model.clusterCenters()), cost)
        if best_rank is None or rank < best_rank:
            best, best_rank = model, rank
    assigned = best.transform(vec).select("machine_id", F.col("prediction").alias("_c"))
    order = assigned.groupBy("_c").agg(F.min("machine_id").alias("_first"))
    order = order.withColumn("cluster", (F.row_number().over(Window.orderBy("_first")) - 1).cast("int"))
    return assigned.join(order, "_c").select("machine_id", "cluster")
