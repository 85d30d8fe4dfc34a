"""Feature encoding: convert ticket columns to numeric feature vectors for the classifiers."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultdesk.functions.decision import ACTIONS, DecisionBranches
from faultdesk.functions.expressions import (
    array_of,
    explode_rows,
    columns,
    is_true,
    is_in,
    quoted,
)
from faultdesk.functions.numbers import deviation, finite_or_null
from faultdesk.operators.keyed import join_null_safe, join_salted
from faultdesk.operators.ordered import with_global_row_number
from faultdesk.schema import CATEGORICAL_COLUMNS, FLAG_COLUMNS, NUMERIC_COLUMNS
from faultdesk.sources.files import Folder
from faultdesk.sources.scratch import materialize

_VOCABULARY_SCHEMA = "variable string, valor string, indicador int"


class Inputs(NamedTuple):
    """A model's input columns, grouped by type: numeric, boolean and categorical."""

    numbers: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        """All input column names, in feature vector order."""
        return self.numbers + self.flags + self.categories

    def without(self, *names: str) -> "Inputs":
        """Return a copy that excludes the given columns."""
        return Inputs(
            *(tuple(name for name in group if name not in names) for group in self)
        )


ALL_INPUTS = Inputs(NUMERIC_COLUMNS, FLAG_COLUMNS, CATEGORICAL_COLUMNS)
# Avoid target leakage: the duration and the sector's rate depend on the ticket's own outcome.
INPUTS_WITHOUT_OWN_OUTCOME = ALL_INPUTS.without(
    "tiempo_resolucion_min", "pct_autorrestablecimiento_sector"
)
INPUTS_AT_OPENING = INPUTS_WITHOUT_OWN_OUTCOME.without("n_fallas_sector")
SILVER_INPUTS = ALL_INPUTS.without(
    "pct_autorrestablecimiento_sector", "n_fallas_sector"
)


@dataclass(frozen=True)
class Encoding:
    """Fitted standard scaling and one-hot encoding.

    A standard deviation of 0 marks a column that was constant or empty during fitting. Categories
    are free text and may have high cardinality, so they stay in a DataFrame: ``vocabulary`` maps
    each ``variable`` and ``valor`` to a zero-based ``indicador``, ordered by column and then by
    value in byte order.
    """

    means: dict[str, float]
    deviations: dict[str, float]
    flags: list[str]
    categories: list[str]
    indicator_count: int
    vocabulary: DataFrame = field(compare=False)

    @classmethod
    def fit(cls, df: DataFrame, inputs: Inputs = ALL_INPUTS) -> "Encoding":
        """Fit means, population standard deviations and the vocabulary, ignoring invalid values."""
        vocabulary = _fit_vocabulary(df, inputs.categories)
        column_lists = list(inputs.flags), list(inputs.categories)
        return cls(
            *_fit_scaler(df, inputs.numbers),
            *column_lists,
            vocabulary.count(),
            vocabulary,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoding":
        """Load an encoding written by ``save``."""
        params_json = Folder(spark, path).read_text("encoding.json")
        if not params_json:
            raise LookupError(f"No encoding has been saved in {path}")
        vocabulary = spark.read.schema(_VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary")
        return cls(**json.loads(params_json), vocabulary=vocabulary)

    def save(self, path: str) -> None:
        """Write the vocabulary and all fitted parameters losslessly to a new folder."""
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        params = {
            name: value for name, value in vars(self).items() if name != "vocabulary"
        }
        Folder(self.vocabulary.sparkSession, path).write_text(
            "encoding.json", json.dumps(params)
        )

    @property
    def inputs(self) -> Inputs:
        """The input columns that the encoding requires."""
        return Inputs(tuple(self.means), tuple(self.flags), tuple(self.categories))

    def scaled(self) -> dict[str, str]:
        """Return a z-score expression per numeric column; null, NaN and infinity map to null."""
        return {
            name: (
                f"({finite_or_null(name)} - {self.means[name]!r}D) / {stddev!r}D"
                if stddev
                else f"IF({finite_or_null(name)} IS NULL, NULL, 0D)"
            )
            for name, stddev in self.deviations.items()
        }

    def plain_values(self) -> list[str]:
        """Return expressions for the numeric and boolean features at the start of the vector.

        Missing numeric values are imputed with the mean.
        """
        numeric_exprs = (f"coalesce({expr}, 0D)" for expr in self.scaled().values())
        return [*numeric_exprs, *(f"double({is_true(flag)})" for flag in self.flags)]

    def with_indicators(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a one-hot array of the fitted categories; null or unseen values encode as zeros."""
        index_cols = [f"_place_of_{column}" for column in self.categories]
        indexed_df = df
        for column, index_col in zip(self.categories, index_cols):
            lookup_df = self.vocabulary.filter(f"variable = {quoted(column)}").drop(
                "variable"
            )
            indexed_df = join_salted(
                indexed_df, lookup_df.toDF(column, index_col), [column], probe=df
            )
        is_set = is_true(f"n IN ({', '.join(index_cols) or 'NULL'})")
        indicators = f"transform(array_repeat(0, {self.indicator_count}), (_, n) -> int({is_set}))"
        return indexed_df.withColumn(output_col, F.expr(indicators)).drop(*index_cols)

    def with_vector(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array of the numeric (mean-imputed), boolean and one-hot features."""
        vector = f"concat({array_of(self.plain_values())}, CAST({output_col} AS ARRAY<DOUBLE>))"
        return self.with_indicators(df, output_col).withColumn(
            output_col, F.expr(vector)
        )

    def feature_names(self) -> DataFrame:
        """Return the feature name (``variable``) for each zero-based index (``posicion``)."""
        dense_names = [*self.means, *self.flags]
        dense_expr = (
            f"posexplode({array_of(map(quoted, dense_names))}) AS (posicion, variable)"
        )
        one_hot_df = self.vocabulary.selectExpr(
            f"indicador + {len(dense_names)}", "concat(variable, '_', valor)"
        )
        return (
            self.vocabulary.sparkSession.range(1)
            .selectExpr(dense_expr)
            .union(one_hot_df)
        )


def with_category_indices(
    df: DataFrame, encodings: Mapping[str, Encoding]
) -> DataFrame:
    """Add an array of category indices (``indicador``) per encoding, named by its mapping key.

    Null or unseen values map to -1. Each categorical column is joined once, even if several
    encodings use it.
    """
    vocabularies = (
        encoding.vocabulary.withColumn("owner", F.lit(name))
        for name, encoding in encodings.items()
    )
    vocabulary_df = reduce(DataFrame.unionByName, vocabularies)
    index_cols = {
        name: {column: f"{name}_of_{column}" for column in encoding.categories}
        for name, encoding in encodings.items()
    }
    indexed_df = df
    for column in dict.fromkeys(
        column for aliases in index_cols.values() for column in aliases
    ):
        index_aggs = {
            aliases[column]: f"max(indicador) FILTER (WHERE owner = {quoted(name)})"
            for name, aliases in index_cols.items()
            if column in aliases
        }
        grouped = vocabulary_df.filter(f"variable = {quoted(column)}").groupBy(
            F.col("valor").alias(column)
        )
        indexed_df = join_salted(
            indexed_df, grouped.agg(*columns(**index_aggs)), [column], probe=df
        )
    for name, aliases in index_cols.items():
        indices = array_of(
            f"coalesce({index_col}, -1)" for index_col in aliases.values()
        )
        indexed_df = indexed_df.withColumn(name, F.expr(indices)).drop(
            *aliases.values()
        )
    return indexed_df


def standardize(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Return each ticket's numeric columns, standardized with the fitted encoding."""
    return df.select("ticket", *columns(**encoding.scaled()))


def one_hot_encode(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Return each ticket's categorical columns as a single one-hot array."""
    return encoding.with_indicators(df, "indicadores").select("ticket", "indicadores")


def build_feature_matrix(gold_df: DataFrame, encoding: Encoding) -> DataFrame:
    """Return each ticket's action label index and feature vector."""
    label_expr = label_index("accion_recomendada", ACTIONS)
    encoded_df = encoding.with_vector(gold_df, "entradas")
    return encoded_df.select("ticket", *columns(etiqueta=label_expr), "entradas")


def label_index(label_col: str, classes: DecisionBranches) -> str:
    """Return a SQL expression for the label's zero-based index in ``classes``."""
    return f"int(array_position({array_of(map(quoted, classes))}, {label_col})) - 1"


def add_class_weights(
    df: DataFrame, label_col: str, classes: DecisionBranches = ACTIONS
) -> DataFrame:
    """Add balanced weights (``peso``): observed classes have equal totals and rows average 1."""
    counts_df = df.filter(is_in(label_col, classes)).groupBy(label_col).count()
    weights_df = counts_df.select(
        label_col, *columns(peso="sum(count) OVER () / count(*) OVER () / count")
    )
    return join_null_safe(df, F.broadcast(weights_df), [label_col])


def _fit_scaler(
    df: DataFrame, numeric_cols: tuple[str, ...]
) -> tuple[dict[str, float], dict[str, float]]:
    if not numeric_cols:
        return {}, {}
    finite_exprs = [finite_or_null(name) for name in numeric_cols]
    means, stddevs = df.selectExpr(
        array_of(f"nvl(avg({expr}), 0D)" for expr in finite_exprs),
        array_of(map(deviation, finite_exprs)),
    ).first()
    return dict(zip(numeric_cols, means)), dict(zip(numeric_cols, stddevs))


def _fit_vocabulary(df: DataFrame, categorical_cols: tuple[str, ...]) -> DataFrame:
    if not categorical_cols:
        return df.sparkSession.createDataFrame([], _VOCABULARY_SCHEMA).limit(0)
    unpivot_expr = explode_rows(
        {"columna": str(i), "variable": quoted(name), "valor": name}
        for i, name in enumerate(categorical_cols)
    )
    values_df = df.select(unpivot_expr).filter("valor IS NOT NULL").distinct()
    numbered_df = with_global_row_number(values_df, ["columna", "valor"], "n")
    return materialize(
        numbered_df.selectExpr("variable", "valor", "int(n - 1) AS indicador")
    )
