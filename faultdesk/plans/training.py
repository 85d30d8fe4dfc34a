"""Jobs that train, evaluate and register models, and load them for scoring."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from faultdesk.functions.decision import PROBABILITY_COLUMNS, SHORT_NAMES
from faultdesk.functions.expressions import explode_rows, columns, is_in, quoted
from faultdesk.ml.evaluation import confusion_counts, holdout_report, summary_metrics
from faultdesk.ml.features import (
    INPUTS_WITHOUT_OWN_OUTCOME,
    Encoding,
    Inputs,
    with_category_indices,
)
from faultdesk.ml.forest import (
    ACTION_MODEL_CONFIG,
    OUTCOME_MODEL_CONFIG,
    PREDICTION_COLUMN,
    Classifier,
    ModelConfig,
)
from faultdesk.ml.pilot import VERSION_KEY, pilot_confusion_counts
from faultdesk.ml.registry import ModelRegistry
from faultdesk.ml.scoring import answer_requests, score_open_tickets, ticket_scores
from faultdesk.ml.split import TEST, TRAIN, stratified_split
from faultdesk.plans.reporting import write_reports
from faultdesk.session import repartition_by_row_count, run_concurrently
from faultdesk.sources.files import Folder
from faultdesk.sources.lakehouse import Lakehouse
from faultdesk.sources.scratch import materialize
from faultdesk.sources.tables import AppendOnlyTable

# Target rows per task when verifying saved versions, which scores each row with four forests.
COMPARED_ROWS_PER_TASK = 200_000

_METRICS = ("recall_despachar", "accuracy", "f1_macro")
_CONFUSION_MATRIX_COLUMNS = tuple(f"pred_{name}" for name in SHORT_NAMES)
_EVALUATION_SCHEMA = {
    "version": "int",
    "clase": "string",
    **dict.fromkeys(["n_filas", "soporte", *_CONFUSION_MATRIX_COLUMNS], "bigint"),
    **dict.fromkeys(["precision", "recall", "f1"], "double"),
}
_RELOAD_CHECK_SCHEMA = (
    "pedido string, version int, n_entradas int, n_filas bigint, n_diferencias bigint"
)


def get_action_model_registry(lake: Lakehouse) -> ModelRegistry:
    """Return the model registry for the action classifier."""
    return ModelRegistry(lake.spark, f"{lake.root}/models/action")


def get_outcome_model_registry(lake: Lakehouse) -> ModelRegistry:
    """Return the model registry for the outcome classifier."""
    return ModelRegistry(lake.spark, f"{lake.root}/models/outcome")


def get_evaluation_log(lake: Lakehouse) -> AppendOnlyTable:
    """Return the log of per-class metrics and confusion matrices for each action model version."""
    log = lake.log(
        "gold", "evaluaciones_modelo", "Held-out results of each model version", "gold"
    )
    log.create(_EVALUATION_SCHEMA)
    return log


def train_action_classifier(
    lake: Lakehouse, config: ModelConfig = ACTION_MODEL_CONFIG
) -> DataFrame:
    """Train on 75% of the gold table, save the model and evaluate it on the holdout set.

    The run's parameters and metrics are appended to ``metricas_modelo`` and its per-class results
    to the evaluation log; the result combines the metrics and per-class results. If gold is empty,
    no version is saved and the result is empty.
    """
    split_df = _build_train_test_split(lake.gold.read(), config)
    if split_df.isEmpty():
        return _summarize_by_action(
            get_evaluation_log(lake).read_batches([]),
            dict.fromkeys(_METRICS, 0.0),
            config,
        )
    classifier = Classifier.fit(split_df.filter(f"particion = '{TRAIN}'"), config)
    version = get_action_model_registry(lake).save(classifier)

    predictions_df = classifier.score(split_df.filter(f"particion = '{TEST}'"))
    counts = materialize(
        confusion_counts(predictions_df, config.label, PREDICTION_COLUMN)
    )
    class_counts_df = split_df.groupBy(*columns(clase=config.label)).agg(
        *columns(n_filas="count(*)")
    )
    report_df = holdout_report(class_counts_df, counts).select(
        *columns(version=str(version)), "*"
    )
    saved_report_df = get_evaluation_log(lake).append(report_df)
    return _summarize_by_action(
        saved_report_df, _record_run(lake, version, config, counts).asDict(), config
    )


def train_outcome_classifier(
    lake: Lakehouse, silver: DataFrame, config: ModelConfig = OUTCOME_MODEL_CONFIG
) -> int | None:
    """Train on all closed tickets and return the saved version, or None if there are none."""
    labelled_df = silver.filter(is_in(config.label, config.classes))
    train_df = materialize(labelled_df.select(config.label, *config.inputs.names))
    if train_df.isEmpty():
        return None
    return get_outcome_model_registry(lake).save(Classifier.fit(train_df, config))


def write_open_ticket_scores(lake: Lakehouse, bronze: DataFrame) -> DataFrame:
    """Score open tickets with the latest saved outcome model and write the recommendations."""
    registry = get_outcome_model_registry(lake)
    version = max(registry.versions(), default=None)
    recommendations_df = score_open_tickets(
        bronze, registry.load(version) if version else None, version
    )
    return write_reports(lake, "model", {"open_tickets": recommendations_df})[
        "open_tickets"
    ].read()


def write_ticket_scores(lake: Lakehouse, version: int | None = None) -> DataFrame:
    """Score the gold table with a saved model (latest by default) and write the predictions."""
    scores = ticket_scores(
        lake.gold.read(), get_action_model_registry(lake).load(version)
    )
    return write_reports(lake, "model", {"scores": scores})["scores"].read()


def write_scoring_responses(
    lake: Lakehouse, requests_df: DataFrame, version: int | None = None
) -> DataFrame:
    """Score requests with a saved model (latest by default) and write the responses."""
    responses_df = answer_requests(
        requests_df, get_action_model_registry(lake).load(version)
    )
    return write_reports(lake, "model", {"answers": responses_df})["answers"].read()


def verify_saved_versions(
    gold: DataFrame, registry: ModelRegistry, config: ModelConfig = ACTION_MODEL_CONFIG
) -> DataFrame:
    """Save and reload two models, one with and one without the features that leak the outcome.

    The first is loaded by version number and the second as the latest version. For each, the result
    counts the gold rows whose prediction changed after reloading. Empty gold gives an empty result.
    """
    spark = gold.sparkSession
    split_df = _build_train_test_split(gold, config)
    if split_df.isEmpty():
        return spark.createDataFrame([], _RELOAD_CHECK_SCHEMA)
    train_df = split_df.filter(f"particion = '{TRAIN}'")
    configs = [config, replace(config, inputs=INPUTS_WITHOUT_OWN_OUTCOME)]
    trained_models = run_concurrently(
        spark, lambda model_config: Classifier.fit(train_df, model_config), configs
    )
    first_version, _ = (registry.save(classifier) for classifier in trained_models)
    requested_versions = {
        str(first_version): first_version,
        "ultima": registry.latest(),
    }
    loaded_models = run_concurrently(spark, registry.load, requested_versions.values())

    before_save = {
        f"before_{i}": classifier for i, classifier in enumerate(trained_models)
    }
    after_reload = {
        f"after_{i}": classifier for i, classifier in enumerate(loaded_models)
    }
    predictions_df = _with_predictions(split_df, before_save | after_reload)
    mismatch_exprs = {
        f"changed_{i}": f"count_if(before_{i} != after_{i})"
        for i in range(len(loaded_models))
    }
    return predictions_df.agg(*columns(n_filas="count(*)", **mismatch_exprs)).select(
        explode_rows(
            {
                "pedido": quoted(request),
                "version": str(version),
                "n_entradas": str(len(loaded_models[i].encoding.inputs.names)),
                "n_filas": "n_filas",
                "n_diferencias": f"changed_{i}",
            }
            for i, (request, version) in enumerate(requested_versions.items())
        )
    )


def record_pilot_metrics(
    lake: Lakehouse, scores: DataFrame, run_name: str
) -> DataFrame:
    """Idempotently log each pilot model version's metrics under ``run_name`` and return them."""
    log = lake.log(
        "gold", "metricas_piloto", "Metrics of the trial's models", "pilot_scores"
    )
    metrics_df = summary_metrics(pilot_confusion_counts(scores), VERSION_KEY)
    log.append_new(
        metrics_df.select(*columns(corrida=quoted(run_name)), "*"),
        ["corrida", *VERSION_KEY],
    )
    return log.read().filter(f"corrida = {quoted(run_name)}").drop("corrida")


def save_encoding(lake: Lakehouse, name: str, rows: DataFrame, inputs: Inputs) -> None:
    """Fit a feature encoding and save it as ``name``, so later batches are encoded consistently."""
    with _encodings(lake).replacing(_validate_name(name)) as path:
        Encoding.fit(rows, inputs).save(path)


def load_encoding(lake: Lakehouse, name: str) -> Encoding:
    """Load the feature encoding saved as ``name``."""
    return Encoding.load(lake.spark, f"{_encodings(lake).path}/{_validate_name(name)}")


def _encodings(lake: Lakehouse) -> Folder:
    return Folder(lake.spark, f"{lake.root}/models/encodings")


def _validate_name(name: str) -> str:
    if not name.isidentifier():
        raise ValueError(f"{name!r} is no name for an encoding")
    return name


def _build_train_test_split(gold: DataFrame, config: ModelConfig) -> DataFrame:
    dataset_df = gold.select("ticket", config.label, *config.inputs.names)
    return materialize(
        stratified_split(dataset_df, config.label, seed=config.seed).drop("ticket")
    )


def _record_run(
    lake: Lakehouse, version: int, config: ModelConfig, counts: DataFrame
) -> Row:
    parameters = columns(
        version=str(version),
        origen=quoted(lake.gold.name),
        n_arboles=str(config.trees),
        profundidad_max=str(config.max_depth),
        semilla=str(config.seed),
        filas_por_clase=str(config.rows_per_class),
        n_entradas=str(len(config.inputs.names)),
    )
    log = lake.log(
        "gold", "metricas_modelo", "Parameters and metrics of each training run", "gold"
    )
    return log.append(summary_metrics(counts).select(*parameters, "*")).first()


def _summarize_by_action(
    report_df: DataFrame, metrics: Mapping[str, float], config: ModelConfig
) -> DataFrame:
    """Return each action's total and test row counts, confusion matrix row and run metrics."""
    return (
        report_df.filter(is_in("clase", config.classes))
        .selectExpr(
            f"clase AS {config.label}",
            "n_filas",
            "soporte AS n_test",
            *_CONFUSION_MATRIX_COLUMNS,
        )
        .withColumns({name: F.lit(metrics[name]) for name in _METRICS})
    )


def _with_predictions(
    rows: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Add one prediction column per classifier, named by its key, to materialized rows.

    All category indices are joined first. A later join could shuffle and undo the repartitioning
    into small tasks, and a join between two forests would give each its own Python worker.
    """
    encodings = {
        f"_places_{name}": classifier.encoding
        for name, classifier in classifiers.items()
    }
    scored_df = repartition_by_row_count(
        with_category_indices(rows, encodings), COMPARED_ROWS_PER_TASK, rows.count()
    )
    for (name, classifier), indices_column in zip(classifiers.items(), encodings):
        scored_df = classifier.score(scored_df, name, indices_column).drop(
            indices_column, *PROBABILITY_COLUMNS
        )
    return scored_df
