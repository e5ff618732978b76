"""Classify name service calls by outcome and select the prediction for each name pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.json import has_path_sql, read_json
from rollbook.operators.joins import lookup_join
from rollbook.operators.keyed import latest_per_key
from rollbook.schemas import NAME_PAIR, PREDICTED_COLUMNS, PREDICTION
from rollbook.sources.records import has_both_names, name_pairs

# Maps each JSON response key to its column in the stored table.
REPLY_KEYS = {
    "likelyGender": "predicted_gender",
    "score": "predicted_gender_score",
    "probabilityCalibrated": "predicted_gender_probability",
}

TOO_MANY_REQUESTS = 429

# IDs reflect arrival order, so they are only a tiebreaker for equal timestamps.
CALL_ORDER = ("called_at", "call_id")


def decode_replies(calls: DataFrame) -> DataFrame:
    """Add each call's ``outcome`` and the prediction columns, which are null unless the outcome is ``ok``.

    A call is ``ok`` if it returned status 200 and a JSON object with all ``REPLY_KEYS``, even if their values are null.
    The other outcomes are ``bad_reply``, ``rate_limited``, ``http_error``, ``timeout`` and ``request_error``.
    """
    schema_ddl = ", ".join(
        f"{key} {PREDICTION[column].dataType.simpleString()}"
        for key, column in REPLY_KEYS.items()
    )
    parsed_body = F.when(
        F.col("status_code") == 200, read_json(F.col("body"), schema_ddl)
    )
    has_all_keys = " AND ".join(
        has_path_sql("body", key, value=f"reply.{key}") for key in REPLY_KEYS
    )
    outcome_sql = f"""
        CASE
            WHEN reply IS NOT NULL AND {has_all_keys} THEN 'ok'
            WHEN status_code = 200 THEN 'bad_reply'
            WHEN status_code = {TOO_MANY_REQUESTS} THEN 'rate_limited'
            WHEN status_code IS NOT NULL THEN 'http_error'
            WHEN error_kind = 'timeout' THEN 'timeout'
            ELSE 'request_error'
        END
    """
    prediction_exprs = (
        f"if(outcome = 'ok', reply.{key}, NULL) AS {column}"
        for key, column in REPLY_KEYS.items()
    )
    classified = calls.withColumn("reply", parsed_body).withColumn(
        "outcome", F.expr(outcome_sql)
    )
    return classified.selectExpr("* EXCEPT (reply)", *prediction_exprs)


def ok_calls(calls: DataFrame) -> DataFrame:
    """Return the successful calls for non-null name pairs, with the prediction columns. Duplicates are kept."""
    decoded = decode_replies(
        calls.filter((F.col("status_code") == 200) & has_both_names())
    )
    # Avoid filtering on ``outcome``: predicate pushdown would repeat the JSON parsing for every key.
    valid_prediction = F.when(
        F.col("outcome") == "ok", F.array(F.struct(*PREDICTED_COLUMNS))
    )
    return decoded.select(
        *NAME_PAIR, "call_id", "called_at", F.inline(valid_prediction)
    )


def get_latest_predictions(calls: DataFrame) -> DataFrame:
    """Return the prediction columns from the latest successful call for each name pair."""
    return latest_per_key(ok_calls(calls), NAME_PAIR, CALL_ORDER).select(
        *NAME_PAIR, *PREDICTED_COLUMNS
    )


def select_preferred_calls(calls: DataFrame, *columns: str) -> DataFrame:
    """Select decoded ``columns`` from each name pair's latest successful call, falling back to its latest call."""
    order_by = ("is_ok", *CALL_ORDER)
    decoded = decode_replies(calls.filter(has_both_names())).withColumn(
        "is_ok", F.col("outcome") == "ok"
    )
    preferred = decoded.groupBy(*NAME_PAIR).agg(
        F.max_by(F.struct(*columns), F.struct(*order_by)).alias("best")
    )
    return preferred.select(*NAME_PAIR, "best.*")


def with_predictions(
    df: DataFrame, predictions: DataFrame, *, split_hot_names: bool = True
) -> DataFrame:
    """Left join predictions on the exact name pair and add an ``answered`` flag. No rows are dropped or duplicated.

    Disable ``split_hot_names`` only if ``df`` is not skewed by name pair. The join then reuses the existing
    partitioning of ``predictions``, which avoids shuffling them a second time.
    """
    flagged = predictions.withColumn("answered", F.lit(True))
    if split_hot_names:
        joined = lookup_join(df, flagged, NAME_PAIR)
    else:
        joined = df.join(flagged, list(NAME_PAIR), "left").select(
            *df.columns, *flagged.drop(*NAME_PAIR).columns
        )
    return joined.withColumn("answered", F.col("answered").isNotNull())


def get_answered_pairs(calls: DataFrame) -> DataFrame:
    """Return the distinct name pairs with at least one successful call."""
    return name_pairs(ok_calls(calls))
