"""Parse and audit the JSON metadata that devices save for locally trained models.

Files may be empty, truncated or have a different schema. Leaf fields are declared as variants, so
a value of the wrong type becomes null without affecting its sibling fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    from_json,
    is_variant_null,
    isnull,
    least,
    lit,
    nanvl,
    schema_of_variant,
    try_element_at,
    try_variant_get,
    when,
    xxhash64,
)

from daytally.functions.rules import first_matching_name
from daytally.functions.text import parse_date
from daytally.models import CANDIDATES, MODES
from daytally.models.features import get_mode_features
from daytally.models.metrics import FIT_METRICS, select_simplest_model

RESELECTION_MARGIN = 0.02

METADATA_SCHEMA = """
    mode string, selected_model variant, source variant, split_date variant, features variant,
    train_period variant, test_period variant, n_train variant, n_test variant,
    cv map<string, variant>, test_metrics map<string, variant>
"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


def parse_model_files(model_files: DataFrame) -> DataFrame:
    """Add a parsed ``metadata`` column, null unless the file is a single valid JSON object."""
    metadata = from_json("metadata_json", METADATA_SCHEMA, _STRICT_JSON_OPTIONS)
    return model_files.withColumn("metadata", when(_is_single_json_object(), metadata))


def find_unreadable_files(model_files: DataFrame) -> DataFrame:
    """Return the files that are not a single valid JSON object, unchanged."""
    return model_files.filter(~_is_single_json_object())


def extract_candidate_metrics(model_files: DataFrame) -> DataFrame:
    """Return one row per readable file and tested model, with its metrics and training details."""
    period_cols = (
        parse_date(_get_string(col(f"metadata.{split}_period"), f"$[{index}]")).alias(
            f"{split}_{bound}"
        )
        for split in ("train", "test")
        for index, bound in enumerate(["start", "end"])
    )
    return (
        parse_model_files(model_files)
        .select("*", explode("metadata.test_metrics").alias("model_name", "tested"))
        .select(
            "user_id",
            "model_mode",
            "model_name",
            _selected_model().eqNullSafe(col("model_name")).alias("is_selected"),
            _cv_rmse(col("model_name")).alias("cv_rmse"),
            *(
                _get_number(col("tested"), f"$.{name}").alias(f"test_{name}")
                for name in FIT_METRICS
            ),
            _get_string(col("metadata.source")).alias("data_source"),
            *(
                _count(col(f"metadata.{name}")).alias(name)
                for name in ("n_train", "n_test")
            ),
            *period_cols,
        )
    )


def reselect_models(
    model_files: DataFrame, margin: float = RESELECTION_MARGIN
) -> DataFrame:
    """Select each file's simplest model with a CV RMSE within a relative margin of the best."""
    rmse_cols = {name: col(name) for name in CANDIDATES}
    valid_rmse_cols = {
        name: when((c >= 0) & (c < float("inf")), c) for name, c in rmse_cols.items()
    }
    chosen_model = col("chosen_model")
    return (
        parse_model_files(model_files)
        .withColumns({name: _cv_rmse(lit(name)) for name in CANDIDATES})
        .withColumns(valid_rmse_cols)
        .withColumn(
            "chosen_model", explode(array(select_simplest_model(rmse_cols, margin)))
        )
        .filter(chosen_model.isNotNull())
        .select(
            "user_id",
            "model_mode",
            least(*CANDIDATES).alias("best_rmse"),
            chosen_model,
            coalesce(
                *(when(chosen_model == name, c) for name, c in rmse_cols.items())
            ).alias("chosen_rmse"),
            (~_selected_model().eqNullSafe(chosen_model)).alias("differs"),
        )
    )


def audit_model_files(
    app_users: DataFrame, model_files: DataFrame, daily_records: DataFrame
) -> DataFrame:
    """Report, per user and mode, whether the saved model is valid and up to date with the data."""
    metadata = col("metadata")
    mode = col("model_mode")
    expected_features = coalesce(
        *(when(mode == name, lit(get_mode_features(name))) for name in MODES)
    )
    saved_features = try_variant_get(metadata["features"], "$", "array<string>")
    failure_rules = {
        "unreadable": metadata.isNull(),
        "wrong_mode": ~metadata["mode"].eqNullSafe(mode),
        "incomplete": _is_absent(metadata["split_date"])
        | _is_absent(metadata["source"]),
        "other_features": ~saved_features.eqNullSafe(expected_features),
    }
    file_key = ["user_id", "model_mode"]
    validation_df = parse_model_files(model_files).select(
        *file_key, first_matching_name(failure_rules).alias("fault")
    )
    change_counts_df = (
        model_files.join(daily_records, "user_id", "left")
        .groupBy(*file_key)
        .agg(count_if(col("updated_at") > col("saved_at")).alias("changed_records"))
    )
    freshness_rules = {
        "absent": isnull("changed_records"),
        "stale": col("changed_records") > 0,
    }
    status = coalesce("fault", first_matching_name(freshness_rules, "ok"))
    return (
        app_users.select("user_id", explode(lit(MODES)).alias("model_mode"))
        .join(validation_df.join(change_counts_df, file_key), file_key, "left")
        .select(*file_key, status.alias("status"), "changed_records")
    )


def _is_single_json_object() -> Column:
    """Check that ``metadata_json`` contains exactly one JSON object.

    Spark's parser ignores anything after the first value, so the text is parsed as an array
    element followed by a sentinel.
    """
    json_text = col("metadata_json")
    sentinel = xxhash64(json_text).cast("string")
    json_array = concat(lit("["), json_text, lit(","), sentinel, lit("]"))
    trailing_items = F.slice(
        from_json(json_array, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return json_text.rlike(r"\A\s*\{") & trailing_items.eqNullSafe(array(sentinel))


def _selected_model() -> Column:
    return _get_string(col("metadata.selected_model"))


def _cv_rmse(model_name: Column) -> Column:
    return _get_number(try_element_at("metadata.cv", model_name), "$.rmse_mean")


def _is_absent(variant: Column) -> Column:
    return variant.isNull() | is_variant_null(variant)


def _get_typed_value(
    variant: Column, path: str, type_pattern: str, target_type: str
) -> Column:
    actual_type = schema_of_variant(try_variant_get(variant, path, "variant"))
    return when(
        actual_type.rlike(f"^({type_pattern})"),
        try_variant_get(variant, path, target_type),
    )


def _get_string(variant: Column, path: str = "$") -> Column:
    return _get_typed_value(variant, path, "STRING", "string")


def _get_number(variant: Column, path: str = "$") -> Column:
    return nanvl(
        _get_typed_value(variant, path, "BIGINT|DECIMAL|DOUBLE", "double"), lit(None)
    )


def _count(variant: Column) -> Column:
    return when(_get_number(variant) % 1 == 0, try_variant_get(variant, "$", "bigint"))
