"""Apply models as native column expressions that run in generated code. Only large vocabularies need a join.

Scoring has two steps so that callers can deduplicate in between, while each row is only a few
integers. `encode` adds ``code_<i>`` for each model feature, and `predict` turns those into:

- `prediction`: the index of the highest score, with ties going to the lowest index
- `predicted_label` and `confidence`: the label and probability at that index
- `labels`, `scores`, `probabilities`: arrays in the model's label order

Rows with unseen values are retained, with nulls in every output except `labels`. Columns that the caller
does not select are never computed. Use `encode_scorable_rows` to drop rows with unseen values: filtering on
an output column would make Spark inline the whole scoring expression into the predicate.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwright.functions.text import (
    MAX_STRING_LITERALS,
    NOT_FOUND,
    all_present,
    string_to_index,
    require_string_columns,
    string_array,
    index_to_string,
)
from bandwright.model import LEVELS_SCHEMA, Feature, Model, Task
from bandwright.operators.lookups import MaterializedTable, lookup_join
from bandwright.sources.folders import materialize
from bandwright.sources.tables import create_local_df

# Score used to mask out a label that the model does not use.
_NEGATIVE_INFINITY = "double('-inf')"

_PREDICTED_LABEL = {"predicted_label": "get(labels, prediction)"}


def code_columns(model: Model) -> list[str]:
    return _numbered_names("code", len(model.features))


def encode(df: DataFrame, model: Model) -> DataFrame:
    """Add each feature's code from the model's vocabulary. Unseen values map to `NOT_FOUND`."""
    require_string_columns(df, model.feature_names)
    table_backed_features = [
        feature for feature in model.features if feature.levels_table
    ]
    code_exprs = {}
    for code_col, feature in zip(code_columns(model), model.features):
        if _can_inline_levels(feature):
            code_exprs[code_col] = string_to_index(feature.levels, feature.name)
            continue
        # A large lookup scans its input more than once; materialize so chained lookups don't multiply the scans.
        if feature in table_backed_features[1:]:
            df = materialize(df)
        df = lookup_join(
            df.drop(code_col),
            load_levels(df.sparkSession, feature).toDF(feature.name, code_col),
            feature.name,
        )
        code_exprs[code_col] = F.coalesce(code_col, F.lit(NOT_FOUND))
    return df.withColumns(code_exprs)


def decode(encoded_df: DataFrame, model: Model) -> DataFrame:
    """Add each feature's original value from its code. This is the inverse of `encode`."""
    for code_col, feature in zip(code_columns(model), model.features):
        if _can_inline_levels(feature):
            encoded_df = encoded_df.withColumn(
                feature.name, index_to_string(feature.levels, code_col)
            )
        else:
            levels_df = load_levels(encoded_df.sparkSession, feature).toDF(
                feature.name, code_col
            )
            encoded_df = lookup_join(materialize(encoded_df), levels_df, code_col)
    return encoded_df


def is_known(model: Model) -> Column:
    """Return a predicate that is true for encoded rows with no unseen values."""
    return F.expr(_all_found_sql(code_columns(model)))


def encode_scorable_rows(
    df: DataFrame, model: Model, required_cols: Sequence[str]
) -> DataFrame:
    """Encode `df`, dropping rows that have unseen values or are missing any of `required_cols`."""
    # Filter by exploding to zero or one row. Spark would push down a regular filter and compute the codes twice.
    one_if_known = F.explode(F.when(is_known(model), F.expr("array(true)")))
    return (
        encode(df.filter(all_present(required_cols)), model)
        .withColumn("is_known", one_if_known)
        .drop("is_known")
    )


def predict(encoded_df: DataFrame, model: Model) -> DataFrame:
    """Add the model's scores and prediction to encoded rows."""
    scored_df = softmax_regression(
        encoded_df.withColumn("labels", string_array(model.labels)),
        intercepts=[_double_literal(intercept) for intercept in model.intercepts],
        slopes=[
            [_double_literal(slope) for slope in feature.slopes]
            for feature in model.features
        ],
    )
    return _with_sql_columns(scored_df, _PREDICTED_LABEL)


def score(df: DataFrame, model: Model) -> DataFrame:
    """Apply `encode` followed by `predict`."""
    return predict(encode(df, model), model)


def score_by_key(df: DataFrame, models: DataFrame, key: str, task: Task) -> DataFrame:
    """Score each row with the model matching its join `key`. All outputs are null for unmatched rows.

    Models are joined as data, so the query plan does not grow with their number. Each model may use any subset
    of the task's features and classes, in any order. Unused features get code 0 and weight 0.
    """
    class_ids = range(len(task.classes))
    feature_ids = range(len(task.features))
    feature_exprs = (
        f"get(filter(features, f -> f.name = '{name}'), 0) AS f{i}"
        for i, name in enumerate(task.features)
    )
    features_df = models.selectExpr(key, "labels", "intercepts", *feature_exprs)
    param_exprs = {
        **{
            f"levels_{i}": f"slice(f{i}.levels, 1, {MAX_STRING_LITERALS})"
            for i in feature_ids
        },
        **{f"table_{i}": f"f{i}.levels_table" for i in feature_ids},
        **{
            f"slope_{i}_{k}": f"try_divide(get(f{i}.weights, {k}), f{i}.deviation)"
            for i in feature_ids
            for k in class_ids
        },
        **{f"intercept_{k}": f"get(intercepts, {k})" for k in class_ids},
    }
    # Each path points to megabytes of levels, so there are few enough paths to collect.
    stats_exprs = (
        f"struct(max(size(levels_{i})) AS n_listed, collect_set(table_{i}) AS paths)"
        for i in feature_ids
    )
    params_table = MaterializedTable(
        _with_sql_columns(features_df, param_exprs).select(key, "labels", *param_exprs),
        extents=F.expr(f"struct({', '.join(stats_exprs)})"),
    )
    large_vocabs = {
        name: _load_levels_by_key(
            features_df.select(key, f"f{i}.levels", f"f{i}.levels_table"), key, paths
        )
        for i, (name, (n_inline, paths)) in enumerate(
            zip(task.features, params_table.measures["extents"])
        )
        if n_inline == MAX_STRING_LITERALS or paths
    }
    encoded_df = encode_by_key(
        params_table.look_up(df.drop("labels"), key), key, task.features, large_vocabs
    )
    code_exprs = {
        f"code_{i}": F.expr(
            f"if(isnotnull(labels) AND isnull(levels_{i}), 0, code_{i})"
        )
        for i in feature_ids
    }
    scored_df = softmax_regression(
        encoded_df.withColumns(code_exprs),
        intercepts=[
            f"coalesce(intercept_{k}, {_NEGATIVE_INFINITY})" for k in class_ids
        ],
        slopes=[
            [f"coalesce(slope_{i}_{k}, 0D)" for k in class_ids] for i in feature_ids
        ],
    )
    return _with_sql_columns(scored_df, _PREDICTED_LABEL).drop(*param_exprs)


def encode_by_key(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    large_vocabs: Mapping[str, DataFrame],
) -> DataFrame:
    """Add ``code_<i>`` for each column from the vocabulary for the row's `key`. Unseen values map to `NOT_FOUND`.

    Each row holds a prefix of its vocabulary in the array ``levels_<i>``. Columns whose array may be truncated
    are joined to their full vocabulary in `large_vocabs` instead, a table of `key`, `category` and `code`.
    """
    code_exprs, should_materialize = {}, False
    for i, name in enumerate(columns):
        code_exprs[f"code_{i}"] = (
            f"int(zeroifnull(array_position(levels_{i}, `{name}`))) - 1"
        )
        if name in large_vocabs:
            lookup = MaterializedTable(
                large_vocabs[name].selectExpr(
                    f"struct(`{key}`, category) AS entry", f"code AS found_{i}"
                )
            )
            # A large lookup scans its input more than once; materialize so chained lookups don't multiply the scans.
            df = materialize(df) if should_materialize else df
            df = lookup.look_up(
                df.withColumn("entry", F.struct(key, F.col(name).alias("category"))),
                "entry",
            )
            code_exprs[f"code_{i}"], should_materialize = (
                f"ifnull(found_{i}, {NOT_FOUND})",
                not lookup.is_small,
            )
    return _with_sql_columns(df, code_exprs).drop(
        "entry", *_numbered_names("found", len(columns))
    )


def explain(scored_df: DataFrame, model: Model) -> DataFrame:
    """Add the `runner_up` label, the `margin` over it, and the feature that contributes most to that margin.

    A feature's contribution is its scaled code times the difference between its weights for the two labels.
    Ties go to the earlier label and the earlier feature.
    """
    other_scores_sql = ", ".join(
        f"if(prediction = {k}, NULL, scores[{k}])" for k in range(len(model.labels))
    )
    contributions = []
    for code_col, feature in zip(code_columns(model), model.features):
        slopes = f"array({', '.join(map(_double_literal, feature.slopes))})"
        # Adding zero normalizes -0.0 to 0.0.
        contributions.append(
            f"{code_col} * (get({slopes}, prediction) - get({slopes}, second_best)) + 0D"
        )
    ranked_df = _with_sql_columns(
        scored_df,
        {"other_scores": f"CAST(array({other_scores_sql}) AS array<double>)"},
        {"second_best": _argmax_sql("other_scores")},
        {"contributions": f"array({', '.join(contributions)})"},
        {
            "runner_up": "get(labels, second_best)",
            "margin": "array_max(scores) - array_max(other_scores)",
            "top_contribution": "array_max(contributions)",
        },
    )
    top_feature = index_to_string(
        model.feature_names, F.expr(_argmax_sql("contributions"))
    )
    return ranked_df.withColumn("top_feature", top_feature).drop(
        "other_scores", "second_best"
    )


def load_levels(spark: SparkSession, feature: Feature) -> DataFrame:
    """Load a feature's inline or table-backed vocabulary as a DataFrame with `LEVELS_SCHEMA`."""
    if feature.levels_table:
        return spark.read.schema(LEVELS_SCHEMA).parquet(feature.levels_table)
    records = [
        {"category": level, "code": code} for code, level in enumerate(feature.levels)
    ]
    return create_local_df(spark, records, LEVELS_SCHEMA)


def _load_levels_by_key(
    features_df: DataFrame, key: str, paths: Sequence[str]
) -> DataFrame:
    """Load one feature's vocabulary for many models, given each model's `key`, `levels` and `levels_table`."""
    levels_df = features_df.selectExpr(
        key, "posexplode(levels) AS (code, category)"
    ).select(key, "category", "code")
    if paths:
        reader = features_df.sparkSession.read.schema(LEVELS_SCHEMA)
        tables = (
            reader.parquet(path).withColumn("path", F.lit(path)) for path in paths
        )
        stored_levels_df = reduce(lambda a, b: a.union(b), tables)
        path_keys_df = features_df.groupBy(F.col("levels_table").alias("path")).agg(
            F.collect_list(key).alias("owners")
        )
        joined_df = lookup_join(
            stored_levels_df, path_keys_df.filter("path IS NOT NULL"), "path"
        )
        levels_df = levels_df.union(
            joined_df.select(F.explode("owners"), "category", "code")
        )
    return levels_df


def softmax_regression(
    encoded_df: DataFrame, intercepts: Sequence[str], slopes: Sequence[Sequence[str]]
) -> DataFrame:
    """Add the numeric outputs from parameters given as SQL expressions; ``slopes[i][k]`` is for feature i, label k.

    All intermediate values are non-nullable numbers. This keeps the generated code small enough for
    the JVM to JIT-compile, which gives a 10x speedup.
    """
    code_cols = _numbered_names("code", len(slopes))
    input_cols = _numbered_names("input", len(slopes))
    score_cols = _numbered_names("score", len(intercepts))
    logits = (
        " + ".join([b, *(f"{w[k]} * {x}" for w, x in zip(slopes, input_cols))])
        for k, b in enumerate(intercepts)
    )
    # Subtract the maximum score to prevent overflow in exp.
    exp_terms = [f"exp({name} - top_score)" for name in score_cols]
    argmax_clauses = " ".join(
        f"WHEN {name} THEN {k}" for k, name in enumerate(score_cols)
    )
    output_exprs = {
        "prediction": f"CASE top_score {argmax_clauses} END",
        "confidence": "1 / total_odds",
        "scores": f"array({', '.join(score_cols)})",
        "probabilities": f"array({', '.join(f'{term} / total_odds' for term in exp_terms)})",
    }
    scored_df = _with_sql_columns(
        encoded_df,
        {name: f"double({code_col})" for name, code_col in zip(input_cols, code_cols)},
        dict(zip(score_cols, logits)),
        {"top_score": f"greatest({_NEGATIVE_INFINITY}, {', '.join(score_cols)})"},
        {"total_odds": " + ".join(exp_terms)},
        {
            name: f"if({_all_found_sql(code_cols)}, {expr}, NULL)"
            for name, expr in output_exprs.items()
        },
    )
    return scored_df.drop(*input_cols, *score_cols, "top_score", "total_odds")


def _with_sql_columns(df: DataFrame, *projections: dict[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions. Each projection may reference columns from earlier ones."""
    df = df.drop(*(name for projection in projections for name in projection))
    for projection in projections:
        df = df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in projection.items())
        )
    return df


def _can_inline_levels(feature: Feature) -> bool:
    return not feature.levels_table and len(feature.levels) <= MAX_STRING_LITERALS


def _numbered_names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}_{i}" for i in range(count)]


def _all_found_sql(code_cols: Sequence[str]) -> str:
    return " AND ".join(f"{code_col} <> {NOT_FOUND}" for code_col in code_cols)


def _argmax_sql(array_col: str) -> str:
    return f"int(array_position({array_col}, array_max({array_col}))) - 1"


def _double_literal(number: float) -> str:
    return f"{float(number)!r}D"
