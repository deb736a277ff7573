"""Retry failed jobs. Every job here commits atomically, so a retry does not duplicate writes."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import timedelta
from typing import TypeVar

MAX_RETRIES = 3
RETRY_DELAY = timedelta(minutes=1)

Result = TypeVar("Result")
log = logging.getLogger(__name__)


def with_retries(
    name: str,
    task: Callable[[], Result],
    retries: int = MAX_RETRIES,
    delay: timedelta = RETRY_DELAY,
) -> Result:
    """Run ``task`` and return its result, retrying up to ``retries`` times on failure."""
    for attempt in range(1, retries + 1):
        try:
            return task()
        except Exception as error:
            log.warning(
                "%s failed, retry %d of %d in %s: %s",
                name,
                attempt,
                retries,
                delay,
                error,
            )
            time.sleep(delay.total_seconds())
    return task()
