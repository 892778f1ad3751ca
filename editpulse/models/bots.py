"""Detect automated accounts from their behaviour, since not all of them set the bot flag."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.records import is_non_empty
from editpulse.functions.times import HOUR, MINUTE, floor_to, has_event_time
from editpulse.models.classifier import fit_probability_column
from editpulse.sources.tables import EDITS
from editpulse.storage.workspace import materialize

TYPES = ("new", "log", "categorize")


def account_behaviour(edits: DataFrame) -> DataFrame:
    """Aggregate edit volume, rate and type counts for each account with a non-null bot flag.

    `is_bot` is the majority vote of its flags. `held_out` marks a deterministic 25% holdout set.
    """
    minute = F.when(has_event_time(), floor_to("timestamp", MINUTE)).alias("minute")
    counts = {
        "total_edits": F.count("*"),
        "flags": F.count("bot"),
        "bot_flags": F.count_if("bot"),
        **{name: F.count_if(F.col("type") == name) for name in TYPES},
    }
    minute_counts = (
        edits.filter(is_non_empty("user"))
        .groupBy("user", minute)
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    sums = [F.sum(name).alias(name) for name in counts]
    hourly_counts = minute_counts.groupBy("user", floor_to("minute", HOUR)).agg(
        *sums,
        F.count("*").alias("active_minutes"),
        F.max("total_edits").alias("busiest_minute"),
    )
    accounts = hourly_counts.groupBy("user").agg(
        *sums,
        F.sum("active_minutes").alias("active_minutes"),
        F.max("busiest_minute").alias("busiest_minute"),
        F.count("*").alias("active_hours"),
    )
    return accounts.filter(F.col("flags") > 0).withColumns(
        {
            "is_bot": 2 * F.col("bot_flags") > F.col("flags"),
            "held_out": F.md5("user") < "4",
        }
    )


def _features() -> list[Column]:
    total_edits = F.col("total_edits")
    active_minutes = F.col("active_minutes")
    return [
        F.log(total_edits),
        1 / total_edits,
        F.log("busiest_minute"),
        F.log(total_edits / active_minutes),
        active_minutes / total_edits,
        F.log(active_minutes / F.col("active_hours")),
        *[F.col(name) / total_edits for name in TYPES],
    ]


def score_accounts(edits: DataFrame) -> DataFrame:
    """Predict each account's bot probability without using its flags or name as features.

    Held-out accounts are excluded from training, so their scores can be used to evaluate the model.
    """
    accounts = materialize(account_behaviour(edits), "accounts")
    score = fit_probability_column(
        accounts.filter(~F.col("held_out")), "is_bot", _features()
    )
    return accounts.select(
        "user", "total_edits", "is_bot", "held_out", score.alias("score")
    )


def bot_account_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bot classifier on the edit history and score its accounts."""
    return score_accounts(EDITS.read(spark, data_dir))
