"""Quality-gated pipeline: load a batch, validate the last day, and publish silver only on success.

A backlog of any size takes the same small number of Spark jobs as a single batch, and gives the
same result as processing the batches sequentially. Each batch gets a row in ``run_log``:

* ``refused``: the batch violated a constraint, so none of its rows were loaded;
* ``blocked``: the batch was loaded but validation failed, so silver was not updated;
* ``published``: silver now reflects all of bronze up to and including this batch.

A restart gives the same result as an uninterrupted run. Bronze's high-water mark is saved first, so
rows loaded by an interrupted job are still attributed to their batch. The log is written before
silver and records the highest bronze ID each passing batch approves for publishing, so an
interrupted publish can be completed.
"""

import logging
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, when

from hyetal.functions import rain
from hyetal.operators import gate, intake
from hyetal.operators.hourly import (
    get_changes_up_to,
    build_hourly_history,
    summarize_load_deltas,
)
from hyetal.operators.intake import BATCH_KEY
from hyetal.operators.ordering import with_running_sums
from hyetal.operators.rules import STANDARD_RULES, violates_any, explode_rule_results
from hyetal.plans import publish
from hyetal.plans.load import Backlog, build_load_report, store_backlog
from hyetal.plans.progress import Progress
from hyetal.plans.validate import with_run_name
from hyetal.session import checkpoint, checkpoint_with_metrics
from hyetal.sources.merging import append_missing
from hyetal.sources.tables import Table
from hyetal.sources.warehouse import Warehouse, read_date_range

logger = logging.getLogger(__name__)

_RULE_COUNTERS = {f"rule_{rule.rule_id}": rule for rule in STANDARD_RULES}


def ingest(warehouse: Warehouse, arrivals: DataFrame) -> None:
    """Run the pipeline for every batch in ``arrivals`` that is not yet in the run log.

    A refused or blocked batch does not stop later batches. To resubmit a corrected batch, give it
    a higher ``attempt``. Late rows for a logged batch are never dropped: they are loaded for the
    next batch to validate and publish, or go to ``refused`` if they or their batch are rejected.
    """
    publish_pending(warehouse)
    checked = intake.check_constraints(arrivals)
    backlog, logged = _split_new_and_logged(
        Backlog.of(intake.get_batch_statuses(checked)), warehouse.table("run_log")
    )
    if logged:
        inserted = store_backlog(warehouse, checked, logged)
        if not inserted.isEmpty():
            warehouse.table("load_log").append(
                build_load_report(logged, inserted).filter("inserted > 0")
            )
    if backlog.count:
        _process_backlog(warehouse, checked, backlog)


def publish_pending(warehouse: Warehouse) -> None:
    """Build silver from bronze if it does not exist, and complete any interrupted publish."""
    if not warehouse.table("silver").exists:
        publish.rebuild_silver(warehouse)
    if (start_id := Progress(warehouse).backlog_start) is not None:
        (cleared_id,) = warehouse.read("run_log").agg(F.max("cleared_id")).first()
        if cleared_id is not None and cleared_id >= start_id:
            publish.refresh_silver(warehouse, cleared_id)


def _split_new_and_logged(
    backlog: Backlog, run_log: Table
) -> tuple[Backlog, Backlog | None]:
    """Split the backlog into new and already logged batches. Rejected batches stay rejected."""
    if not run_log.folders(backlog.run_dates):
        return backlog, None
    outcomes = run_log.read(backlog.run_dates).select(*BATCH_KEY, "outcome")
    new = Backlog.of(backlog.batches.join(outcomes, list(BATCH_KEY), "left_anti"))
    if new.count == backlog.count:
        return new, None
    still_accepted = col("accepted") & (col("outcome") != "refused")
    logged = backlog.batches.join(outcomes, list(BATCH_KEY)).withColumn(
        "accepted", still_accepted
    )
    return new, Backlog.of(logged.drop("outcome"))


def _process_backlog(
    warehouse: Warehouse, checked: DataFrame, backlog: Backlog
) -> None:
    progress = Progress(warehouse)
    if progress.backlog_start is None:
        progress.save(backlog_start=progress.last_id)
    start_id = progress.backlog_start
    store_backlog(warehouse, checked, backlog)

    checks, metrics = checkpoint_with_metrics(
        _check_batches(warehouse.table("bronze"), backlog, start_id),
        passes=count_if("passed"),
    )
    results_table = warehouse.table("validation_results")
    append_missing(results_table, _build_rule_results(checks), [*BATCH_KEY, "rule_id"])

    # Read silver once and reuse the result for both the run log and the publish step.
    unpublished, published = publish.get_unpublished_readings(warehouse)
    history = checkpoint(
        build_hourly_history(
            published, _with_batch_key(unpublished, start_id), BATCH_KEY
        )
    )
    deltas = summarize_load_deltas(history, BATCH_KEY)
    log_rows = _build_run_log_rows(
        checks, deltas, start_id, *publish.get_silver_totals(warehouse)
    )
    cleared_id = warehouse.table("run_log").append(
        log_rows, due_id=F.max("cleared_id")
    )["due_id"]
    if cleared_id is not None:
        publish.publish_changes(
            warehouse, get_changes_up_to(history, cleared_id), cleared_id
        )
    Progress(warehouse).save(backlog_start=None)
    logger.info("Published %d of %d batches.", metrics["passes"], backlog.count)


def _with_batch_key(bronze_rows: DataFrame, start_id: int) -> DataFrame:
    """Add each row's batch key columns, set to null for rows loaded before the backlog."""
    in_backlog = col("id") > start_id
    return bronze_rows.withColumns(
        {
            "run_ts": when(in_backlog, col("ingestion_ts")),
            "attempt": when(in_backlog, col("attempt")),
        }
    )


def _check_batches(bronze: Table, backlog: Backlog, start_id: int) -> DataFrame:
    """Return the post-load validation counts and a ``passed`` flag for each batch."""
    stored = read_date_range(bronze, gate.window_start(backlog.first_run).date())
    recent = _with_batch_key(
        gate.filter_validation_window(stored, backlog.first_run), start_id
    )
    counters = {"element_count": lit(True), "unexpected": violates_any()}
    counters |= {name: rule.broken() for name, rule in _RULE_COUNTERS.items()}
    checks = gate.add_window_counts_per_load(backlog.batches, recent, counters)
    return checks.withColumn("passed", col("accepted") & (col("unexpected") == 0))


def _build_rule_results(checks: DataFrame) -> DataFrame:
    rule_results = explode_rule_results(
        STANDARD_RULES, [col(name) for name in _RULE_COUNTERS]
    )
    suite_success = col("passed").alias("suite_success")
    return with_run_name(
        checks.filter("accepted").select(*BATCH_KEY, suite_success, rule_results)
    )


def _build_run_log_rows(
    checks: DataFrame,
    deltas: DataFrame,
    start_id: int,
    initial_hours: int,
    initial_mm: Decimal,
) -> DataFrame:
    """Build one log row per batch, with silver's totals as of the most recent passing batch.

    Passing batches also get a ``cleared_id``, the highest bronze ID approved for publishing.
    """
    passed = col("passed")
    accepted = col("accepted")
    sums = {
        "passes": passed.cast("int"),
        "hours": col("new_hours"),
        "mm": col("mm_change"),
    }
    # Use a full join to keep the deltas from rows blocked by earlier validation failures.
    timeline = with_running_sums(
        checks.join(deltas, list(BATCH_KEY), "full"), BATCH_KEY, sums
    )

    since_pass_window = Window.partitionBy("passes")
    hours_delta, mm_delta = (
        coalesce(F.max(when(passed, col(name))).over(since_pass_window), lit(0))
        for name in ("hours", "mm")
    )
    until_pass_window = Window.partitionBy(
        col("passes") - coalesce(passed.cast("int"), lit(0))
    )
    cleared_id = greatest(F.max("last_id").over(until_pass_window), lit(start_id))
    timeline = timeline.withColumn("cleared_id", when(passed, cleared_id))
    return timeline.filter(accepted.isNotNull()).select(
        *BATCH_KEY,
        when(passed, "published")
        .when(accepted, "blocked")
        .otherwise("refused")
        .alias("outcome"),
        "attempted",
        coalesce("inserted", lit(0)).alias("inserted"),
        when(accepted, col("element_count")).alias("checked"),
        when(accepted, col("unexpected")).alias("unexpected"),
        (hours_delta + initial_hours).alias("silver_rows"),
        (mm_delta + lit(initial_mm)).cast(rain.TOTAL_MM).alias("silver_mm"),
        "cleared_id",
    )
