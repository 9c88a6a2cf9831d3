"""Anomaly detection for transfer requests, based on each sender's history.

The committed debits in the log give each account a profile of amounts, hours and recipients. A request
gets one p-value per feature: the probability of a value at least as extreme for that account. Profiles
are shrunk towards bank-wide priors, whose influence fades as the account's history grows, so an account
with little history is scored leniently.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from quipuline.functions.money import is_positive
from quipuline.plans.bank import terms
from quipuline.plans.bank.log_reports import with_account_number
from quipuline.plans.bank.requests import TRANSFER_COLUMNS
from quipuline.sources.scratch import materialize
from quipuline.sources.tables import read_tables

HOURS = range(24)
# Weight of the bank-wide priors in each account's amount, hour and recipient distributions, in transfers.
PRIOR_TRANSFERS = 8.0
# Variance floor for log amounts, so that small changes to a fixed standing order are not flagged.
MIN_VARIANCE = 0.01
# A feature is reported as a reason when its p-value is below this threshold.
REASON_THRESHOLD = 0.05
REASON_BY_P_VALUE_COLUMN = {
    "p_monto": "MONTO",
    "p_hora": "HORA",
    "p_destino": "DESTINO",
}


def flag_unusual_transfers(
    spark: SparkSession, data_dir: str, level: float = 0.01
) -> DataFrame:
    """Score every request against its sender's history, and flag those with a ``probabilidad`` below ``level``.

    The false positive rate is about ``level`` or lower. ``motivos`` lists the anomalous features of a flagged
    request. A request without a positive amount is scored on hour and recipient only.
    """
    requests, log, accounts = read_tables(
        spark, data_dir, "solicitudes", "transacciones_log", "cuentas"
    )
    history = materialize(build_transfer_history(log, accounts), "history")
    pair_counts = history.dropna(subset="cuenta_destino").groupBy(
        "cuenta_origen", "cuenta_destino"
    )
    pair_counts = materialize(pair_counts.agg(count("*").alias("times")), "partners")
    profiles = materialize(_build_sender_profiles(history, pair_counts), "habits")

    scored = (
        requests.select(*TRANSFER_COLUMNS, "ts")
        .distinct()
        .join(pair_counts, ["cuenta_origen", "cuenta_destino"], "left")
        .join(profiles, "cuenta_origen", "left")
        .fillna(0, ["sent", "mean", "squares", "paired", "one_offs"])
        .withColumns(_feature_p_values(_compute_global_priors(profiles)))
    )
    is_anomaly = col("probabilidad") < level
    reasons = (
        when(is_anomaly & (col(name) < REASON_THRESHOLD), label)
        for name, label in REASON_BY_P_VALUE_COLUMN.items()
    )
    return scored.select(
        *TRANSFER_COLUMNS,
        "ts",
        *REASON_BY_P_VALUE_COLUMN,
        _combined_p_value().alias("probabilidad")
    ).withColumns({"inusual": is_anomaly, "motivos": array_compact(array(*reasons))})


def _combined_p_value() -> Column:
    """Combine the three feature p-values into one.

    Fisher's method detects several mild deviations, while the minimum p-value detects a single strong one.
    The smaller result is used, with a Bonferroni correction for multiple testing.
    """
    neg_log_sum = -sum(
        F.log(greatest(name, lit(1e-300))) for name in REASON_BY_P_VALUE_COLUMN
    )
    fisher_p = exp(-neg_log_sum) * (1 + neg_log_sum + neg_log_sum**2 / 2)
    bonferroni_p = len(REASON_BY_P_VALUE_COLUMN) * least(*REASON_BY_P_VALUE_COLUMN)
    return least(2 * fisher_p, 2 * bonferroni_p, lit(1.0))


def build_transfer_history(log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per committed transaction and sender, with log amount, hour and recipient (if unambiguous)."""
    committed = log.filter(
        (col("estado") == terms.LEG_COMMITTED) & is_positive(col("monto"))
    )
    legs = with_account_number(committed, accounts)
    debits = (
        legs.filter(col("tipo_operacion") == terms.DEBIT)
        .groupBy("transaccion_id", col("numero_cuenta").alias("cuenta_origen"))
        .agg(
            F.log(F.max("monto")).alias("log_amount"),
            F.hour(F.min("timestamp_inicio")).alias("hour"),
        )
    )
    unique_recipient = when(
        F.min("numero_cuenta") == F.max("numero_cuenta"), F.min("numero_cuenta")
    )
    credits = legs.filter(col("tipo_operacion") == terms.CREDIT).groupBy(
        "transaccion_id"
    )
    return debits.join(
        credits.agg(unique_recipient.alias("cuenta_destino")), "transaccion_id", "left"
    ).drop("transaccion_id")


def _build_sender_profiles(history: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Aggregate each sender's log-amount moments, hourly transfer counts and number of one-time recipients."""
    amounts_and_hours = history.groupBy("cuenta_origen").agg(
        count("*").alias("sent"),
        avg("log_amount").alias("mean"),
        (var_pop("log_amount") * count("*")).alias("squares"),
        array(*(count_if(col("hour") == hour) for hour in HOURS)).alias("hours"),
    )
    recipient_stats = pair_counts.groupBy("cuenta_origen").agg(
        F.sum("times").alias("paired"), count_if(col("times") == 1).alias("one_offs")
    )
    return amounts_and_hours.join(recipient_stats, "cuenta_origen", "left")


def _compute_global_priors(profiles: DataFrame) -> dict:
    """Estimate the bank-wide priors, falling back to neutral defaults when the log has too little data."""
    # Weight accounts sublinearly by volume, so that busy ones do not dominate the hourly prior.
    account_weight = 1 / sqrt("sent")
    mean, between_var, within_var, one_time_rate, hour_weights = profiles.agg(
        avg("mean"),
        var_samp("mean"),
        try_divide(F.sum("squares"), F.sum(col("sent") - 1)),
        (F.sum("one_offs") + 1) / (F.sum("paired") + 1),
        array(
            *(
                coalesce(F.sum(col("hours")[h] * account_weight), lit(0.0)) + 1 / 24
                for h in HOURS
            )
        ),
    ).first()
    return {
        "mean": mean or 0.0,
        "between": 100.0 if between_var is None else max(between_var, MIN_VARIANCE),
        "within": 1.0 if within_var is None else max(within_var, MIN_VARIANCE),
        "one_offs": one_time_rate or 1.0,
        "hours": [weight / sum(hour_weights) for weight in hour_weights],
    }


def _feature_p_values(priors: dict) -> dict[str, Column]:
    num_transfers = col("sent")

    # Amount: model the log amount as normal, but take the p-value from the heavier-tailed logistic distribution.
    degrees_of_freedom = greatest(num_transfers - 1, lit(0)) + PRIOR_TRANSFERS
    variance = (
        col("squares") + PRIOR_TRANSFERS * priors["within"]
    ) / degrees_of_freedom
    posterior_var = 1 / (num_transfers / variance + 1 / priors["between"])
    posterior_mean = posterior_var * (
        num_transfers * col("mean") / variance + priors["mean"] / priors["between"]
    )
    z_score = F.abs(F.log("monto") - posterior_mean) / sqrt(variance + posterior_var)
    amount_p = coalesce(2 / (1 + exp(z_score * math.pi / math.sqrt(3))), lit(1.0))

    # Hour: the total probability of all hours in which the account is no more active than in the request's hour.
    counts = coalesce("hours", array_repeat(lit(0), len(HOURS)))
    hour_weights = [counts[h] + PRIOR_TRANSFERS * priors["hours"][h] for h in HOURS]
    observed_weight = (
        counts[F.hour("ts")] + PRIOR_TRANSFERS * lit(priors["hours"])[F.hour("ts")]
    )
    hour_p = sum(
        when(weight <= observed_weight, weight).otherwise(0.0)
        for weight in hour_weights
    ) / sum(hour_weights)

    # Recipient: the probability of a new one is the share of past transfers to one-time recipients (Good-Turing).
    new_recipient_p = (col("one_offs") + PRIOR_TRANSFERS * priors["one_offs"]) / (
        col("paired") + PRIOR_TRANSFERS
    )
    return dict(
        zip(
            REASON_BY_P_VALUE_COLUMN,
            [
                amount_p,
                hour_p,
                when(col("times").isNull(), new_recipient_p).otherwise(1.0),
            ],
        )
    )
