"""Model jobs judged by held-out behaviour: scored only on days after the training cutoff."""

from pyspark.sql import functions as F

from plantlens.plans import ml


def test_forecast_beats_naive_forecast_on_held_out_days(spark, sf01):
    acc = ml.forecast_accuracy_by_line(spark, sf01).collect()
    assert acc
    for r in acc:
        assert r.n > 0 and r.mae <= r.rmse
        assert r.mae < r.naive_mae, r


def test_scrap_risk_confusion_counts_every_labelled_test_day(spark, sf01):
    conf = ml.scrap_risk_confusion(spark, sf01)
    totals = conf.agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "tn", "fn")]).first()
    features = ml.daily_feature_table(spark, sf01)
    labelled = features.where(~F.col("is_train") & F.col("label_high_scrap").isNotNull()).count()
    assert sum(totals) == labelled
    positives = totals.tp + totals.fn
    precision = totals.tp / (totals.tp + totals.fp)
    assert precision > positives / labelled
