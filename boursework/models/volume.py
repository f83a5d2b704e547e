"""Forecast each ticker's next daily volume from its own history."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boursework.models.linear import fit_linear_score
from boursework.operators.common.reuse import materialized
from boursework.operators.prices.series import ticker_history_window


def forecast_volume(volumes: DataFrame, test_from: date) -> DataFrame:
    """Forecast ``actual``, defined as ln(1 + volume), for dates on or after ``test_from``.

    A single regression is trained on earlier dates, using each ticker's last value and its weekly,
    monthly and expanding means. Zero-volume days carry no information about the level, so they
    are excluded from both features and training. ``previous`` is the naive baseline forecast.
    """
    nonzero_log_volume = F.when(F.col("actual") > 0, F.col("actual"))
    history_window = ticker_history_window().rowsBetween(Window.unboundedPreceding, -1)
    features = {
        "last_traded": F.last(nonzero_log_volume, ignorenulls=True).over(
            history_window
        ),
        "week_mean": F.avg(nonzero_log_volume).over(
            ticker_history_window().rowsBetween(-5, -1)
        ),
        "month_mean": F.avg(nonzero_log_volume).over(
            ticker_history_window().rowsBetween(-20, -1)
        ),
        "overall_mean": F.avg(nonzero_log_volume).over(history_window),
    }
    dataset = materialized(
        volumes.select("ticker", "date", F.log1p("volume").alias("actual"))
        .withColumns(
            {"previous": F.lag("actual").over(ticker_history_window()), **features}
        )
        .filter(F.col("previous").isNotNull())
        .fillna(0.0, subset=list(features))
    )
    is_test = F.col("date") >= test_from.isoformat()
    regression = LinearRegression(labelCol="actual", solver="normal", regParam=1e-3)
    score = fit_linear_score(
        regression,
        dataset.filter(~is_test & nonzero_log_volume.isNotNull()),
        list(features),
    )
    predicted = F.col("week_mean") if score is None else score
    return dataset.filter(is_test).select(
        "ticker", "date", "actual", "previous", predicted.alias("predicted")
    )
