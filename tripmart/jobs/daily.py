"""Daily pipeline that runs Bronze, Silver and Gold in sequence."""

import logging
import time
from collections.abc import Callable

from tripmart.jobs.bronze import run_bronze
from tripmart.jobs.gold import run_gold
from tripmart.jobs.run import Run
from tripmart.jobs.silver import run_silver
from tripmart.operators.quality import TRIP_RULES, Rules
from tripmart.sources.lake import Lake
from tripmart.sources.landing import Landing
from tripmart.sources.serving import ServingDatabase
from tripmart.sources.tables import check_mode

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 300


def run_daily(
    lake: Lake,
    landing: Landing,
    mode: str = "overwrite",
    run: Run | None = None,
    database: ServingDatabase | None = None,
    *,
    only_new: bool = False,
    evolve: bool = False,
    rules: Rules = TRIP_RULES,
    strict: bool = False,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> dict[str, float]:
    """Run the three stages in order, and return their combined metrics.

    Stages exchange data only through stored tables. A failed stage is retried once, and downstream stages run
    only if it succeeds. In append mode, resume an interrupted run by rerunning it with the same batch id.
    """
    check_mode(mode)
    run = run or Run.new()
    stages = {
        "Bronze": lambda: run_bronze(lake, landing, mode, run, only_new, evolve),
        "Silver": lambda: run_silver(lake, mode, run, rules, strict),
        "Gold": lambda: run_gold(lake, mode, run, database),
    }
    metrics: dict[str, float] = {}
    for stage_name, run_stage in stages.items():
        metrics |= _with_retry(stage_name, run_stage, retry_delay_seconds)
    return metrics


def _with_retry(
    stage_name: str, run_stage: Callable[[], dict[str, float]], delay_seconds: float
) -> dict[str, float]:
    try:
        return run_stage()
    except Exception as error:
        log.warning(
            "%s failed and will be tried again in %s seconds: %s",
            stage_name,
            delay_seconds,
            error,
        )
    time.sleep(delay_seconds)
    return run_stage()
