"""30-day readmission risk prediction using logistic regression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    lit,
    log1p,
    when,
    zeroifnull,
)

from chartlake.functions.times import MICROS_PER_DAY, instant, micros_between
from chartlake.models.holdout import is_held_out
from chartlake.operators.frames import lookup_join
from chartlake.reports.encounters import flag_readmissions
from chartlake.session import materialize

# Ages outside this range (in years) come from placeholder birth dates and are treated as missing.
PLAUSIBLE_AGE_RANGE = (0, 120)


def build_stay_features(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return each inpatient stay with its outcome and the `features` available at discharge.

    The features are patient age, a missing-age indicator, length of stay and the number of prior
    admissions. The split is by patient, so all of a patient's stays have the same `held_out` value.
    """
    birth_dates = patients.select(
        col("resource_id").alias("patient_id"), instant("birth_date").alias("born_at")
    )
    raw_age = micros_between("born_at", "discharged_at") / (365.25 * MICROS_PER_DAY)
    age = when(raw_age.between(*PLAUSIBLE_AGE_RANGE), raw_age)
    stay_days = micros_between("admitted_at", "discharged_at") / MICROS_PER_DAY
    features = array(
        zeroifnull(age),
        age.isNull().cast("double"),
        log1p(stay_days),
        log1p("earlier_stays"),
    )
    return (
        lookup_join(flag_readmissions(encounters), birth_dates, ["patient_id"], "left")
        .withColumns(
            {
                "held_out": is_held_out("patient_id"),
                "features": array_to_vector(features),
            }
        )
        .select("encounter_id", "readmitted", "held_out", "features")
    )


def predict_readmission_risk(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Predict `risk` for every stay using a model trained without the held-out patients.

    Falls back to the smoothed readmission rate if the training set does not contain both classes.
    """
    stays = materialize(build_stay_features(patients, encounters))
    train_df = stays.filter("NOT held_out").withColumn(
        "label", col("readmitted").cast("double")
    )
    num_stays, num_readmissions = train_df.agg(
        count("*"), count_if("readmitted")
    ).first()
    if 0 < num_readmissions < num_stays:
        model = LogisticRegression(
            regParam=0.01, tol=1e-3, maxIter=30, family="binomial"
        ).fit(train_df)
        # `model.transform` would serialize the session into tasks, which fails once it has observed any metric.
        terms = (
            vector_to_array("features")[i] * float(weight)
            for i, weight in enumerate(model.coefficients)
        )
        scored = stays.withColumn(
            "risk", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
        )
    else:
        scored = stays.withColumn("risk", lit((num_readmissions + 1) / (num_stays + 2)))
    return scored.select("encounter_id", "readmitted", "held_out", "risk")
