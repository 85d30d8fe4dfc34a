"""Model scoring for the gold table, open tickets and JSON scoring requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultdesk.functions.decision import (
    PROBABILITY_COLUMNS,
    MAX_PROBABILITY,
    most_probable_branch,
)
from faultdesk.functions.expressions import all_of, columns, case_when
from faultdesk.functions.quality import IS_VALID_OPEN_TICKET
from faultdesk.ml.features import ALL_INPUTS, Inputs
from faultdesk.ml.forest import PREDICTION_COLUMN, Classifier
from faultdesk.ml.pilot import recommendation_columns
from faultdesk.operators.layers import with_recommended_action, with_derived_signals
from faultdesk.sources.scratch import materialize

RECORDS_PATH = "$.dataframe_records"

OK = "ok"
BAD_BODY = "cuerpo_invalido"
BAD_RECORD = "registro_invalido"


def score_or_null(
    classifier: Classifier | None, df: DataFrame, prediction_col: str
) -> DataFrame:
    """Apply ``Classifier.score``, or add null scores if there was no data to train a classifier."""
    if classifier:
        return classifier.score(df, prediction_col)
    null_probs = (f"double(NULL) AS {name}" for name in PROBABILITY_COLUMNS)
    return df.selectExpr("*", *null_probs, f"string(NULL) AS {prediction_col}")


def ticket_scores(gold_df: DataFrame, classifier: Classifier | None) -> DataFrame:
    """Return each ticket's predicted action and probabilities alongside the rule-based action."""
    scored_df = score_or_null(classifier, gold_df, "accion_predicha")
    return scored_df.select(
        "ticket", "accion_recomendada", "accion_predicha", *PROBABILITY_COLUMNS
    )


def score_open_tickets(
    bronze_df: DataFrame,
    outcome_model: Classifier | None,
    version: int | None,
    min_wait_score: float = 0.8,
) -> DataFrame:
    """Score open tickets with the outcome model, alongside the rule's action and cause.

    A low-confidence wait becomes a dispatch flagged for review. Without a model, every ticket
    falls back to the rule-based action and is flagged for review.
    """
    open_df = with_recommended_action(
        with_derived_signals(bronze_df.filter(IS_VALID_OPEN_TICKET))
    )
    prediction_cols = columns(
        accion_modelo=most_probable_branch(), score=MAX_PROBABILITY
    )
    return (
        score_or_null(outcome_model, open_df, PREDICTION_COLUMN)
        .select(
            "*", F.lit(version).cast("int").alias("version_modelo"), *prediction_cols
        )
        .select(
            "ticket",
            "hora_caida",
            "version_modelo",
            *PROBABILITY_COLUMNS,
            *recommendation_columns(min_wait_score),
        )
    )


def parse_requests(requests_df: DataFrame, inputs: Inputs) -> DataFrame:
    """Parse requests into one row per record, with ``posicion``, ``estado`` and typed inputs.

    A record is valid if it has every input with the correct JSON type. A body without records
    yields a single row. Bodies are parsed as variants because a fixed schema would silently coerce
    numbers to strings and discard a whole body over one malformed record.

    For duplicate JSON keys, the last value is used. Spark only supports this through a session
    config, which this function enables and does not restore.
    """
    requests_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The variant parser ignores trailing content, so wrap the body in an array to detect it.
    is_single_value = "json_array_length(concat('[', cuerpo, ', 0]')) = 2"
    records_expr = (
        f"try_variant_get(try_parse_json(cuerpo), '{RECORDS_PATH}', 'array<variant>')"
    )
    records_df = requests_df.selectExpr(
        "solicitud_id",
        f"posexplode_outer(IF({is_single_value}, {records_expr}, NULL)) AS (place, record)",
    )
    fields = [
        *(
            _parse_field(name, "double", "BIGINT|DECIMAL|DOUBLE")
            for name in inputs.numbers
        ),
        *(_parse_field(name, "boolean", "BOOLEAN") for name in inputs.flags),
        *(_parse_field(name, "string", "STRING") for name in inputs.categories),
    ]
    has_all_inputs = all_of(f"{name} IS NOT NULL" for name in inputs.names)
    status = case_when(
        {BAD_BODY: "place IS NULL", OK: has_all_inputs}, otherwise=BAD_RECORD
    )
    return records_df.selectExpr("solicitud_id", "place", *fields).selectExpr(
        "solicitud_id",
        "nvl(place, 0) AS posicion",
        f"{status} AS estado",
        *inputs.names,
    )


def answer_requests(requests_df: DataFrame, classifier: Classifier | None) -> DataFrame:
    """Return each record's predicted action and score; null if invalid or without a classifier."""
    inputs = classifier.encoding.inputs if classifier else ALL_INPUTS
    records_df = materialize(parse_requests(requests_df, inputs))
    base_cols = ("solicitud_id", "posicion", "estado")
    unscored_df = records_df.selectExpr(
        *base_cols, "string(NULL) accion_predicha", "double(NULL) score"
    )
    if classifier is None:
        return unscored_df
    scored_df = classifier.score(records_df.filter(f"estado = '{OK}'"))
    predictions_df = scored_df.selectExpr(
        *base_cols, PREDICTION_COLUMN, MAX_PROBABILITY
    )
    return unscored_df.filter(f"estado != '{OK}'").union(predictions_df)


def _parse_field(name: str, data_type: str, json_types: str) -> str:
    value = f"try_variant_get(record, '$.{name}')"
    has_type = f"schema_of_variant({value}) RLIKE '^({json_types})'"
    return f"IF({has_type}, try_cast({value} AS {data_type}), NULL) AS {name}"
