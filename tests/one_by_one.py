"""The gated pipeline in plain Python, one batch after the other, as a yardstick for the jobs."""

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

from hyetal.sources.warehouse import Warehouse
from tests.rows import sort_rows, collect_sorted_rows


def get_earliest_per_hour(bronze: dict) -> dict:
    silver = {}
    for (city, time), amount in sorted(bronze.items()):
        silver.setdefault(
            (city, time.replace(minute=0, second=0, microsecond=0)), amount
        )
    return silver


def is_invalid_reading(time, amount) -> bool:
    return time.year < 2025 or not 0 <= amount <= 500


def run_reference_pipeline(
    rainfall: list[tuple], arrivals: list[tuple]
) -> dict[str, list[tuple]]:
    """The rows that bronze, silver and the run log must hold in the end."""
    bronze = {(city, time): amount for _, city, time, amount, _ in rainfall}
    silver, log = get_earliest_per_hour(bronze), []
    batches = defaultdict(dict)
    for seq, run_ts, *reading in arrivals:
        batches[run_ts][seq] = reading

    for run_ts, batch in sorted(batches.items()):
        rows = [batch[seq] for seq in sorted(batch)]
        if any(None in row or len(row[0]) > 64 or abs(row[2]) >= 10000 for row in rows):
            figures = ("refused", len(rows), 0, None, None)
        else:
            before = len(bronze)
            for city, time, amount in rows:
                bronze.setdefault((city, time), amount)
            recent = [
                (t, v)
                for (_, t), v in bronze.items()
                if t >= run_ts - timedelta(days=1)
            ]
            bad = sum(is_invalid_reading(*reading) for reading in recent)
            silver = silver if bad else get_earliest_per_hour(bronze)
            outcome = "blocked" if bad else "published"
            figures = (outcome, len(rows), len(bronze) - before, len(recent), bad)
        log.append((run_ts, *figures, len(silver), sum(silver.values(), Decimal(0))))
    return {
        "bronze": to_sorted_rows(bronze),
        "silver": to_sorted_rows(silver),
        "run_log": log,
    }


def to_sorted_rows(table: dict) -> list[tuple]:
    return sort_rows((*key, amount) for key, amount in table.items())


def read_warehouse_state(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """A warehouse's tables in the form that ``run_pipeline`` gives."""
    return {
        "bronze": collect_sorted_rows(
            warehouse.read("bronze"), "city", "record_ts", "rainfall_mm"
        ),
        "silver": collect_sorted_rows(
            warehouse.read("silver"), "city", "hour_ts", "rainfall_mm"
        ),
        "run_log": collect_sorted_rows(
            warehouse.read("run_log").drop("attempt", "cleared_id", "run_date")
        ),
    }
