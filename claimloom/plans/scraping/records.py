"""Apply a set of named scraping rules to a table of pages."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    to_json,
    transform,
)

from claimloom.functions import evaluate_once
from claimloom.functions.html import Rule, scrape


def scrape_records(pages: DataFrame, config: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per page, rule, record and non-null field, keeping all page columns except `html`.

    `config` maps each rule name to its JSON definition. Each page is parsed once regardless of the number
    of rules, and records are numbered from 1 in document order. Nested fields are serialized as JSON.
    """
    rules = {
        name: Rule.from_config(rule_config) for name, rule_config in config.items()
    }
    if not rules or not all(rule.fields for rule in rules.values()):
        raise ValueError("give at least one rule, and give every rule some fields")

    def build_rule_records(name: str, rule: Rule) -> Column:
        def build_record_struct(record: Column, index: Column) -> Column:
            values = [
                to_json(record[field]) if field_rule.fields else record[field]
                for field, field_rule in rule.fields.items()
            ]
            fields = map_from_arrays(lit(list(rule.fields)), array(*values))
            return struct(
                lit(name).alias("rule_name"),
                (index + 1).alias("record_no"),
                fields.alias("_fields"),
            )

        return transform(col("_found")[name], build_record_struct)

    passthrough_columns = [name for name in pages.columns if name != "html"]
    return (
        pages.select(
            *passthrough_columns,
            evaluate_once(scrape("html", Rule(fields=rules))[0]).alias("_found")
        )
        .select(
            *passthrough_columns,
            inline(
                concat(
                    *[build_rule_records(name, rule) for name, rule in rules.items()]
                )
            )
        )
        .select(
            *passthrough_columns,
            "rule_name",
            "record_no",
            explode("_fields").alias("field_name", "field_value")
        )
        .where("field_value IS NOT NULL")
    )
