"""Validate raw agent responses against the decision schema using only JVM-native Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift import policy
from cardsift.functions.logic import optimizer_barrier, first_match, null_to_false

# Match an opening brace followed only by strict JSON strings and unquoted text. Spark's JSON functions
# validate the structure, but accept single quotes and unescaped control characters.
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_TOKENS_PATTERN = rf"""\A[ \t\r\n]*+\{{(?:{_JSON_STRING_PATTERN}|[^"']++)*+\z"""


def validate_responses(df: DataFrame) -> DataFrame:
    """Validate ``response``, adding ``error`` (the first failed check) and a ``decision`` struct (null if invalid)."""
    response = F.col("response")
    # Variants preserve each value's JSON type: "90" stays a string, and 90.0 is not coerced to an integer.
    variant_schema = ", ".join(f"{key} variant" for key in policy.DECISION_KEYS)
    parsed = F.struct(
        F.json_object_keys(response).alias("keys"),
        F.from_json(response, variant_schema).alias("values"),
    )
    decision = F.struct(
        _extract_value("decision", "STRING"),
        _extract_value("confidence", "BIGINT").try_cast("int").alias("confidence"),
        _extract_value("pattern_matched", "STRING"),
        _extract_value("justification", "STRING"),
        _extract_string_array("tools_used"),
    )
    return (
        df.withColumn(
            "_parsed",
            optimizer_barrier(F.when(_is_single_json_object(response), parsed)),
        )
        .withColumn("decision", optimizer_barrier(decision))
        .withColumn(
            "error", _first_validation_error(F.col("_parsed.keys"), F.col("decision"))
        )
        .withColumn("decision", F.when(F.col("error").isNull(), F.col("decision")))
        .drop("_parsed")
    )


def _is_single_json_object(text: Column) -> Column:
    """Check for exactly one JSON object. Spark ignores trailing content, so wrap it in an array and count elements."""

    def wrapped_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    return (
        text.rlike(_JSON_TOKENS_PATTERN)
        & (wrapped_array_length("]") == 1)
        & (wrapped_array_length(",0]") == 2)
    )


def _cast_if_type(variant: Column, data_type: str) -> Column:
    return F.when(
        F.schema_of_variant(variant) == data_type, variant.try_cast(data_type)
    )


def _extract_value(key: str, data_type: str) -> Column:
    return _cast_if_type(F.col(f"_parsed.values.{key}"), data_type).alias(key)


def _extract_string_array(key: str) -> Column:
    """Extract an array, replacing non-string elements with null. Return null if the value is not an array."""
    elements = F.col(f"_parsed.values.{key}").try_cast("array<variant>")
    return F.transform(
        elements, lambda element: _cast_if_type(element, "STRING")
    ).alias(key)


def _first_validation_error(keys: Column, decision: Column) -> Column:
    tools = decision["tools_used"]
    checks = {
        "NOT_OBJECT": keys.isNotNull(),
        "KEYS": F.sort_array(keys) == F.lit(sorted(policy.DECISION_KEYS)),
        "DECISION": decision["decision"].isin(*policy.DECISIONS),
        "CONFIDENCE": decision["confidence"].between(0, 100),
        "PATTERN": decision["pattern_matched"].isin(*policy.PATTERNS),
        "JUSTIFICATION": F.length(decision["justification"]).between(
            1, policy.MAX_JUSTIFICATION_LENGTH
        ),
        "TOOLS": F.array_distinct(F.array_compact(tools)) == tools,
    }
    return first_match(
        (~null_to_false(is_valid), error_code)
        for error_code, is_valid in checks.items()
    )
