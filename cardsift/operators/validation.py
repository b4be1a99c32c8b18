"""Input validation: all 30 inputs must be finite, and time and amount must be non-negative."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions import sql
from cardsift.operators.columns import require_columns
from cardsift.plans.staging import local_table
from cardsift.schema import ID, INPUTS, LABEL, NON_NEGATIVE


class ValidationRule(NamedTuple):
    """A column-level rule. `broken` is a SQL predicate that is true on violation and never null."""

    column: str
    name: str
    broken: str


def input_rules(allow_missing: bool = False) -> list[ValidationRule]:
    """Return the input rules in column order. Set `allow_missing` if values will be imputed."""
    rules = []
    for column in INPUTS:
        if not allow_missing:
            rules.append(
                ValidationRule(column, "missing", f"not {sql.is_finite(column)}")
            )
        if column in NON_NEGATIVE:
            rules.append(
                ValidationRule(
                    column, "negative", f"({sql.is_finite(column)} and {column} < 0)"
                )
            )
    return rules


LABEL_RULES = (
    ValidationRule(LABEL, "missing", f"{LABEL} is null"),
    ValidationRule(LABEL, "not_binary", f"coalesce({LABEL} not in (0, 1), false)"),
)


def is_labelled() -> Column:
    return F.col(LABEL).isin(0, 1)


def is_valid(allow_missing: bool = False) -> Column:
    return F.expr(
        f"not ({' or '.join(rule.broken for rule in input_rules(allow_missing))})"
    )


def input_errors(allow_missing: bool = False) -> Column:
    """Return an array of violations formatted as '<column>:<rule>', empty for a valid row."""
    errors = [
        f"if({rule.broken}, '{rule.column}:{rule.name}', null)"
        for rule in input_rules(allow_missing)
    ]
    return F.expr(f"array_except({sql.array(errors)}, array(string(null)))")


def validate_rows(df: DataFrame) -> DataFrame:
    """Apply the input rules and add the `valid` and `errors` columns."""
    require_columns(df, INPUTS)
    return df.withColumn("errors", input_errors()).withColumn(
        "valid", F.size("errors") == 0
    )


def validation_report(df: DataFrame, id_column: str = ID) -> DataFrame:
    """Report the violation count and first violating row ID for each input and label rule."""
    require_columns(df, (*INPUTS, LABEL))
    rules = [*input_rules(), *LABEL_RULES]
    rules_df = local_table(
        df.sparkSession,
        [(index, rule.column, rule.name) for index, rule in enumerate(rules)],
        "rule int, column_name string, rule_name string",
    )
    checks_sql = sql.array(rule.broken for rule in rules)
    violations_df = (
        df.selectExpr(id_column, f"posexplode({checks_sql}) as (rule, broken)")
        .filter("broken")
        .groupBy("rule")
        .agg(F.count("*").alias("n"), F.min(id_column).alias("first_id"))
    )
    return rules_df.join(F.broadcast(violations_df), "rule", "left").selectExpr(
        "column_name",
        "rule_name",
        "coalesce(n, 0) as n_violations",
        f"try_divide(100D * coalesce(n, 0), {df.count()}) as violation_pct",
        f"first_id as first_{id_column}",
        "n is null as passed",
    )
