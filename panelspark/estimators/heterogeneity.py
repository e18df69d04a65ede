"""Heterogeneous treatment effect estimation with the R-learner (Nie and Wager, 2021)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    avg,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    stddev_samp,
    struct,
    when,
)

from panelspark.estimators.regression import (
    FOLDS,
    cross_fit,
    fit_logistic,
    assign_fold,
    sigmoid,
)
from panelspark.functions.numeric import clip, null_to_zero
from panelspark.sources.scratch import materialize

# Ridge penalty on the effect model's slopes, comparable to adding this many units with a constant effect.
EFFECT_SHRINKAGE = 50.0
_MIN_PROPENSITY = 0.01


def estimate_heterogeneous_effects(
    units: DataFrame,
    unit: str,
    treatment: str,
    change: str,
    features: Sequence[str],
    ridge: float = EFFECT_SHRINKAGE,
) -> DataFrame:
    """Add each unit's ``propensity``, ``predicted_effect`` and ``predicted_change`` in the absence of treatment.

    Units with ``treatment`` 0 or 1 are used for training; those with a null treatment are only scored. The change
    and the treatment are first residualized on ``features``. The effect is then fitted as the linear function of the
    features that best maps treatment residuals to change residuals. It is cross-fitted, and null if there are no
    treated or no control units. Null features are mean-imputed. ``units`` is scanned multiple times.
    """
    labelled = units.filter(col(treatment).isNotNull())
    share_treated, *moments = labelled.agg(
        avg(treatment), *(struct(avg(name), stddev_samp(name)) for name in features)
    ).first()
    prediction_cols = ("propensity", "predicted_effect", "predicted_change")
    if share_treated in (None, 0, 1):
        return units.withColumns(
            dict.fromkeys(prediction_cols, lit(None).cast("double"))
        )

    scaled = {
        f"_z_{name}": null_to_zero((col(name) - mean) / stddev)
        for name, (mean, stddev) in zip(features, moments)
        if stddev
    }
    # As with the two models below, each fold's propensity model is trained only on the other folds.
    holdout_fold = assign_fold(unit)
    other_folds = explode(array_remove(sequence(lit(0), lit(FOLDS - 1)), holdout_fold))
    train_df = labelled.withColumns(scaled).withColumn("_model", other_folds)
    log_odds = fit_logistic(
        train_df,
        col(treatment),
        list(scaled),
        col("_model"),
        ridge=1.0,
        may_separate=True,
    )
    propensity = coalesce(sigmoid(log_odds), lit(share_treated))
    df = units.withColumns(scaled | {"_model": holdout_fold}).withColumns(
        {
            "propensity": clip(propensity, _MIN_PROPENSITY, 1 - _MIN_PROPENSITY),
            "_observed": when(col(treatment).isNotNull(), col(change)),
        }
    )
    expected = cross_fit(df, unit, "_observed", [*scaled, "propensity"], ridge=1.0)
    treatment_residual = col(treatment) - col("propensity")
    df = materialize(
        df.withColumn("_expected", expected).withColumn(
            "_ratio", (col(change) - col("_expected")) / treatment_residual
        )
    )
    effect = cross_fit(
        df,
        unit,
        "_ratio",
        list(scaled),
        weight=treatment_residual * treatment_residual,
        ridge=ridge,
    )
    untreated_change = col("_expected") - col("propensity") * col("predicted_effect")
    predictions = df.withColumn("predicted_effect", effect).withColumn(
        "predicted_change", untreated_change
    )
    return predictions.select(*units.columns, *prediction_cols)
