"""Encode raw columns as model features.

Numeric features pass through, with missing values imputed by the training mean. String features are one-hot encoded
over the categories seen in training, including null and the empty string. Unseen categories encode as all zeros.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    concat,
    get,
    lit,
    nanvl,
    pmod,
    try_divide,
    when,
)
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from comeback.functions.shapes import explode_structs, array_literal, named, record
from comeback.ml.model import MAX_TERMS, NUMBER, TEXT, Term, collect_terms
from comeback.session import create_small_df

VECTOR = "_features"
# Up to this many categories, a linear search is cheaper than building and probing a hash table.
MAX_SEARCHED_VALUES = 512


def feature_kind(field: StructField) -> str:
    if isinstance(field.dataType, NumericType | BooleanType):
        return NUMBER
    if isinstance(field.dataType, StringType):
        return TEXT
    raise TypeError(
        f"the feature {field.name!r} is {field.dataType.simpleString()}, neither a number nor a text"
    )


def nan_to_null(feature: str) -> Column:
    return nanvl(named(feature).cast("double"), lit(None))


def impute_numeric(term: Term) -> Column:
    """Cast the term's column to double, replacing null and NaN with its fill value (0 if unset)."""
    return coalesce(nan_to_null(term.feature), lit(term.fill_value or 0.0))


def fit_encoding(
    rows: DataFrame, features: Sequence[str], label: Column, max_terms: int = MAX_TERMS
) -> tuple[Term, ...]:
    """Fit the encoding in a single aggregation and return its terms, without model weights."""
    return build_terms(
        rows,
        features,
        collect_terms(aggregate_feature_stats(rows, features, label), max_terms),
    )


def aggregate_feature_stats(
    rows: DataFrame,
    features: Sequence[str],
    label: Column,
    frequency: Column | int = 1,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute ``rows``, ``positives`` and ``mean`` for each numeric feature and each category of a string feature.

    Each row counts as ``frequency`` identical rows. ``extra_aggs`` may reference the columns ``label``, ``copies``
    (the frequency) and ``value``.
    """
    structs = (
        record(
            position=position,
            category=named(name) if kind == TEXT else lit(None).cast("string"),
            value=nan_to_null(name) if kind == NUMBER else lit(None).cast("double"),
        )
        for position, (name, kind) in enumerate(
            _infer_feature_kinds(rows, features).items()
        )
    )
    melted = rows.select(
        label.alias("label"),
        lit(frequency).cast("long").alias("copies"),
        explode_structs(structs),
    )
    value, weight = F.col("value"), F.col("copies")
    mean = try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))
    return melted.groupBy("position", "category").agg(
        F.sum(weight).alias("rows"),
        F.sum(when(F.col("label") == 1, weight).otherwise(0)).alias("positives"),
        coalesce(mean, lit(0.0)).alias("mean"),
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
    )


def build_terms(
    rows: DataFrame, features: Sequence[str], feature_stats: Iterable[Row]
) -> tuple[Term, ...]:
    """Build terms in vector slot order: numeric features, then each feature's categories by descending frequency."""
    kinds = _infer_feature_kinds(rows, features)
    numeric_terms = {
        name: Term(NUMBER, name, None, 0, 0, 0.0)
        for name in features
        if kinds[name] == NUMBER
    }
    categorical_terms = []
    for stats in sorted(
        feature_stats, key=lambda row: (row.position, -row.rows, _token(row.category))
    ):
        name = features[stats.position]
        if name in numeric_terms:
            numeric_terms[name] = Term(
                NUMBER, name, None, stats.rows, stats.positives, stats.mean
            )
        else:
            categorical_terms.append(
                Term(TEXT, name, stats.category, stats.rows, stats.positives)
            )
    return (*numeric_terms.values(), *categorical_terms)


def _infer_feature_kinds(rows: DataFrame, features: Sequence[str]) -> dict[str, str]:
    return dict(
        zip(features, map(feature_kind, rows.select(*map(named, features)).schema))
    )


class Vocabulary:
    """The known categories of each categorical feature, with shuffle-free lookups."""

    def __init__(self, terms: Iterable[Term]) -> None:
        self.categories: dict[str, list[str | None]] = {}
        for feature, category in dict.fromkeys(
            (term.feature, term.category) for term in terms if term.kind == TEXT
        ):
            self.categories.setdefault(feature, []).append(category)
        self.index_columns = {
            feature: f"_index_{position}"
            for position, feature in enumerate(self.categories)
        }

    def index(self, rows: DataFrame) -> DataFrame:
        """Add a vocabulary index column per categorical feature. Unseen categories get the index after the last.

        Small vocabularies use an array search. Larger ones, whose size has already been checked, use a broadcast join.
        """
        index_exprs = {}
        for feature, column in self.index_columns.items():
            tokens = [_token(category) for category in self.categories[feature]]
            if len(tokens) <= MAX_SEARCHED_VALUES:
                position = array_position(
                    array_literal(tokens, "string"), _token_column(feature)
                )
                index_exprs[column] = pmod(position - 1, len(tokens) + 1).cast("int")
            else:
                lookup = broadcast(
                    create_small_df(
                        rows.sparkSession,
                        enumerate(tokens),
                        f"{column} int, _token string",
                    )
                )
                rows = (
                    rows.withColumn("_token", _token_column(feature))
                    .join(lookup, "_token", "left")
                    .drop("_token")
                )
                index_exprs[column] = coalesce(column, lit(len(tokens)))
        return rows.withColumns(index_exprs)

    def pick(
        self, feature: str, values: Mapping[str | None, float], default: float | None
    ) -> Column:
        """Look up each row's category in ``values``, or use ``default``. Requires the columns added by ``index``."""
        values_by_index = [
            values.get(category, default) for category in self.categories[feature]
        ] + [default]
        return get(
            array_literal(values_by_index, "double"), self.index_columns[feature]
        )


def _token(category: str | None) -> str:
    """Return a null-safe lookup and join key: a sentinel for null, or the value with a prefix to avoid collisions."""
    return "-" if category is None else f"={category}"


def _token_column(feature: str) -> Column:
    return coalesce(concat(lit(_token("")), named(feature)), lit(_token(None)))


def encode_long_format(
    rows: DataFrame, terms: Sequence[Term], *keep_cols: str
) -> DataFrame:
    """Return one row per input row and encoded feature: ``feature``, ``category``, ``encoded_value`` and ``slot``."""
    vocabulary = Vocabulary(terms)
    structs = [
        record(
            feature=term.feature,
            category=None,
            encoded_value=impute_numeric(term),
            slot=slot,
        )
        for slot, term in enumerate(terms)
        if term.kind == NUMBER
    ]
    for feature in vocabulary.categories:
        slots = {
            term.category: slot
            for slot, term in enumerate(terms)
            if term.feature == feature
        }
        slot = vocabulary.pick(feature, slots, None)
        structs.append(
            record(
                feature=feature, category=named(feature), encoded_value=1.0, slot=slot
            )
        )
    typed = (
        col.cast(
            "struct<feature string, category string, encoded_value double, slot long>"
        )
        for col in structs
    )
    return (
        vocabulary.index(rows)
        .select(*keep_cols, explode_structs(typed))
        .filter(F.col("slot").isNotNull())
    )


def encode_as_vectors(
    train_df: DataFrame, terms: Sequence[Term], *keep_cols: str
) -> DataFrame:
    """Encode the rows that ``terms`` were fitted on as sparse vectors, in slot order, in the ``VECTOR`` column.

    Numeric features are centred on the training mean, so a constant feature is exactly zero in every row.
    """
    vocabulary = Vocabulary(terms)
    numeric_cols = {
        f"_number_{slot}": impute_numeric(term) - term.fill_value
        for slot, term in enumerate(terms)
        if term.kind == NUMBER
    }
    rows = vocabulary.index(train_df).withColumns(numeric_cols)
    # Declaring the cardinality saves the encoder a pass over the data. It drops the last index (unseen categories).
    index_cols = {
        column: F.col(column).alias(
            column,
            metadata={"ml_attr": {"type": "nominal", "num_vals": len(values) + 1}},
        )
        for column, values in zip(
            vocabulary.index_columns.values(), vocabulary.categories.values()
        )
    }
    rows = rows.select(*keep_cols, *numeric_cols, *index_cols.values())
    one_hot_cols = [f"{column}_flags" for column in index_cols]
    if index_cols:
        rows = (
            OneHotEncoder(
                inputCols=list(index_cols), outputCols=one_hot_cols, dropLast=True
            )
            .fit(rows)
            .transform(rows)
        )
    vectors = VectorAssembler(
        inputCols=[*numeric_cols, *one_hot_cols], outputCol=VECTOR
    ).transform(rows)
    return vectors.select(*keep_cols, VECTOR).withMetadata(
        VECTOR, {"ml_attr": {"num_attrs": len(terms)}}
    )
