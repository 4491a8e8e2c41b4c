"""Predefined scraping query over the web pages in a data directory."""

import json
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.scraping.records import scrape_records
from claimloom.sources.datasets import read_table


def configured_page_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's titles, navigation links and paragraphs using the rules in `article_rules.json`."""
    config = json.loads(
        resources.files(__package__).joinpath("article_rules.json").read_text("utf-8")
    )
    return scrape_records(read_table(spark, data_dir, "pages"), config)
