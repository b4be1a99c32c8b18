"""Parse CSV files of precomputed features, resolving columns from each file's header."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions import sql, text
from cardsift.sources.uploads import (
    field_at,
    read_file_layouts,
    read_records_with_layout,
)


def parse_feature_lines(
    lines_df: DataFrame, features: Mapping[str, str], id_column: str
) -> DataFrame:
    """Add the id, the `features`, `missing_features` and `errors` to every record.

    `features` maps header names to output columns. A feature absent from a file defaults to 0.
    An empty field or one of `text.NULL_MARKERS` becomes null and is listed in `missing_features`.
    `errors` lists parse failures: 'bad_quoting', 'field_count', or '<name>:unreadable' for an
    invalid id or a value that is not a finite number.
    """
    # Put the id last in `places` so that the feature indices are unchanged.
    records_df = read_records_with_layout(
        lines_df, read_file_layouts(lines_df, [*features, id_column])
    )
    raw_id = field_at(F.element_at("places", -1))
    record_id = F.when(
        text.is_full_match(raw_id, text.INTEGER_PATTERN), raw_id.try_cast("long")
    )
    raw_values = F.transform(
        F.slice("places", 1, len(features)),
        lambda pos: F.coalesce(field_at(pos), F.lit("0")),
    )

    def is_missing(index: Column) -> Column:
        return F.col("_texts")[index].isin("", *text.NULL_MARKERS)

    def is_invalid(index: Column) -> Column:
        is_finite = F.coalesce(
            F.abs(F.col("_numbers")[index]) < float("inf"), F.lit(False)
        )
        return ~is_finite & ~is_missing(index)

    error_codes = F.lit([f"{name}:unreadable" for name in features])
    errors = F.array_prepend(
        F.filter(error_codes, lambda _, i: is_invalid(i)),
        F.when(record_id.isNull(), f"{id_column}:unreadable"),
    )
    is_well_formed = F.isnull("problem")
    missing_features = F.array_sort(
        F.filter(F.lit(list(features)), lambda _, i: is_missing(i))
    )
    return (
        records_df.withColumn("_texts", F.when(is_well_formed, raw_values))
        .withColumn("_numbers", F.transform("_texts", lambda field: text.number(field)))
        .select(
            *lines_df.columns,
            F.when(is_well_formed, record_id).alias(id_column),
            *sql.to_aliased_columns(
                {name: f"_numbers[{i}]" for i, name in enumerate(features.values())}
            ),
            missing_features.alias("missing_features"),
            F.when(is_well_formed, F.array_compact(errors))
            .otherwise(F.array("problem"))
            .alias("errors"),
        )
    )
