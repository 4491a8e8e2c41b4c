"""Job that exports the daily list of accounts for chart retrieval."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from claimloom.plans.worklist.orders import (
    LOOKBACK_DAYS,
    PRACTICE_ID,
    OrderBook,
    worklist,
)
from claimloom.sources.stored import Run

log = logging.getLogger(__name__)


def write_worklist(
    tables: OrderBook,
    output: str,
    today: date,
    practice_id: int = PRACTICE_ID,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Write a practice's `accounts` under `output`, log the count, and return them."""
    accounts = Run(output).save(
        "accounts", worklist(tables, today, practice_id, lookback_days)
    )
    log.info(
        "practice %s has %d accounts on its worklist", practice_id, accounts.count()
    )
    return accounts
