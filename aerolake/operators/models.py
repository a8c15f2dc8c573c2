"""Learning jobs: per-city forecast correction and next-day air-quality prediction.

Both train on earlier days and report accuracy on later, held-out days. The
forecast correction is ordinary least squares solved per city from
covariances that Spark aggregates map-side, so even a city holding a third
of all rows reduces to one small row of moments before any shuffle.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions import local_time, null_if_nan
from aerolake.operators.timeseries import instant_means


def forecast_pairs(forecast_hourly: DataFrame, historical_hourly: DataFrame) -> DataFrame:
    """Forecast rows with the temperature later observed for their hour: ``city, date_retrieved, forecast, lead, observed``."""
    observed = instant_means(historical_hourly, "temperature_2m", "observed")
    fc = forecast_hourly.select(
        "city", "date_retrieved", local_time("time").alias("instant"), null_if_nan("temperature_2m").alias("forecast")
    ).where(F.col("forecast").isNotNull())
    pairs = fc.join(observed, ["city", "instant"], "inner")
    return pairs.select(
        "city",
        "date_retrieved",
        "forecast",
        F.datediff(F.to_date("instant"), F.col("date_retrieved")).cast("double").alias("lead"),
        "observed",
    )


def fit_forecast_correction(pairs: DataFrame) -> DataFrame:
    """Per city, ``observed ≈ intercept + forecast_coef * forecast + lead_coef * lead`` by least squares.

    With a single lead value (or collinear inputs) the lead term is dropped;
    with a constant forecast the model is the mean observed value.
    """
    m = pairs.groupBy("city").agg(
        F.count(F.lit(1)).alias("train_pairs"),
        F.avg("forecast").alias("mf"), F.avg("lead").alias("ml"), F.avg("observed").alias("my"),
        F.var_pop("forecast").alias("vf"), F.var_pop("lead").alias("vl"),
        F.covar_pop("forecast", "lead").alias("cfl"),
        F.covar_pop("forecast", "observed").alias("cfy"), F.covar_pop("lead", "observed").alias("cly"),
    )
    det = F.col("vf") * F.col("vl") - F.col("cfl") * F.col("cfl")
    full = det > F.lit(1e-9) * F.col("vf") * F.col("vl")
    b_full = (F.col("cfy") * F.col("vl") - F.col("cly") * F.col("cfl")) / det
    c_full = (F.col("vf") * F.col("cly") - F.col("cfl") * F.col("cfy")) / det
    b_simple = F.when(F.col("vf") > 0, F.col("cfy") / F.col("vf")).otherwise(F.lit(0.0))
    b = F.when(full, b_full).otherwise(b_simple)
    c = F.when(full, c_full).otherwise(F.lit(0.0))
    out = m.withColumn("forecast_coef", b).withColumn("lead_coef", c)
    out = out.withColumn(
        "intercept", F.col("my") - F.col("forecast_coef") * F.col("mf") - F.col("lead_coef") * F.col("ml")
    )
    return out.select("city", "train_pairs", "intercept", "forecast_coef", "lead_coef")


def later_quarter(days: DataFrame, column: str) -> datetime.date | None:
    """The day that begins the last quarter of the time that ``column`` spans; None for no days."""
    low, high = days.agg(F.min(column), F.max(column)).first()
    return high - (high - low) / 4 if low else None


def forecast_bias_model(forecast_hourly: DataFrame, historical_hourly: DataFrame, test_from: datetime.date | str | None = None) -> DataFrame:
    """Fit per-city corrections on hours observed before ``test_from``; score later fetches.

    Without ``test_from``, the fetches of the last quarter of the days are held out.

    Returns the coefficients with held-out pairs and the mean absolute error
    of the raw and of the corrected forecast.
    """
    pairs = forecast_pairs(forecast_hourly, historical_hourly).checkpoint()
    cut = F.lit(test_from or later_quarter(forecast_hourly, "date_retrieved")).cast("date")
    model = fit_forecast_correction(pairs.where(F.date_add("date_retrieved", F.col("lead").cast("int")) < cut))
    test = pairs.where(F.col("date_retrieved") >= cut).join(model, "city", "inner")
    corrected = F.col("intercept") + F.col("forecast_coef") * F.col("forecast") + F.col("lead_coef") * F.col("lead")
    scores = test.groupBy("city").agg(
        F.count(F.lit(1)).alias("test_pairs"),
        F.avg(F.abs(F.col("forecast") - F.col("observed"))).alias("mae_raw"),
        F.avg(F.abs(corrected - F.col("observed"))).alias("mae_corrected"),
    )
    return model.join(scores, "city", "left").select(
        "city", "train_pairs", "intercept", "forecast_coef", "lead_coef",
        F.coalesce("test_pairs", F.lit(0)).alias("test_pairs"), "mae_raw", "mae_corrected",
    )


AQI_FEATURES = ["temp_avg", "total_precipitation", "avg_windspeed", "pm10_avg", "pm2_5_avg", "aqi_simplified"]


def next_day_examples(gold: DataFrame) -> DataFrame:
    """One example per (city, day) with a scored next day: today's mean roll-ups and tomorrow's AQI."""
    day = gold.groupBy("city", "date").agg(*[F.avg(c).alias(c) for c in AQI_FEATURES])
    tomorrow = day.select("city", F.date_sub("date", 1).alias("date"), F.col("aqi_simplified").alias("label"))
    ex = day.join(tomorrow, ["city", "date"], "inner").where(F.col("label").isNotNull())
    # Missing inputs become 0 plus a flag, so no example is dropped for a gap in one input.
    for c in AQI_FEATURES:
        ex = ex.withColumn(f"{c}_missing", F.col(c).isNull().cast("double")).withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    return ex


def next_day_aqi_model(gold: DataFrame, test_from: datetime.date | str | None = None, reg_param: float = 1e-3) -> DataFrame:
    """Train a linear model of tomorrow's AQI on days before ``test_from``; evaluate on the rest.

    Without ``test_from``, the last quarter of the days is held out. A day whose next day is
    held out belongs to neither part.
    Returns one row per split ('train', 'test') with the number of examples,
    the model's RMSE and MAE, and the RMSE of carrying today's AQI forward.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    ex = next_day_examples(gold).checkpoint()
    inputs = AQI_FEATURES + [f"{c}_missing" for c in AQI_FEATURES]
    data = VectorAssembler(inputCols=inputs, outputCol="features").transform(ex)
    cut = F.lit(test_from or later_quarter(ex, "date")).cast("date")
    train = data.where(F.date_add("date", 1) < cut)
    test = data.where(F.col("date") >= cut)
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, solver="normal").fit(train)
    parts = []
    for name, split in (("train", train), ("test", test)):
        pred = model.transform(split)
        err = F.col("prediction") - F.col("label")
        parts.append(
            pred.agg(
                F.lit(name).alias("split"),
                F.count(F.lit(1)).alias("examples"),
                F.sqrt(F.avg(err * err)).alias("rmse"),
                F.avg(F.abs(err)).alias("mae"),
                F.sqrt(F.avg(F.pow(F.col("aqi_simplified") - F.col("label"), 2))).alias("persistence_rmse"),
            )
        )
    return parts[0].unionByName(parts[1])
